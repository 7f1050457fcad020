"""End-to-end batch jobs: export ingest, the five analyses and the report datasets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.temporal import MONTH_NAMES
from blotter.operators.zones import (
    densest_zones,
    fit_zones,
    point_features,
    sparsest_zones,
    zone_cost,
)
from blotter.operators.feed import upsert_feed_into_incidents
from blotter.operators.versions import latest_per_key
from blotter.plans import analyses as an
from blotter.plans import reports as rp
from blotter.sources import export as ex
from blotter.sources.csv_files import read_incidents_from_csv, rejected_csv_rows
from blotter.sources.results import RESULT_FOLDERS, read_result, read_zone_ranking, write_result
from blotter.sources.tables import CANONICAL_COLUMNS

log = logging.getLogger(__name__)


def ingest_export_files(
    lines: DataFrame,
    layout: ex.ExportLayout = ex.STANDARD_LAYOUT,
    table_path: str | None = None,
    quarantine_path: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read export lines once, set bad lines aside and keep the current version of every record.

    When paths are given, the quarantine and the current incident table are
    written as Parquet and the table is read back from storage, which also
    cuts the lineage for later steps.
    """
    classified = ex.classify_lines(lines, layout)
    if quarantine_path and table_path:
        classified = classified.persist()  # both tables are written from it
    current = ex.current_from_export(ex.good_rows(classified, layout))
    try:
        if quarantine_path:
            ex.bad_rows(classified).write.mode(mode).parquet(quarantine_path)
        if table_path:
            current.write.mode(mode).parquet(table_path)
            return lines.sparkSession.read.parquet(table_path)
        return current
    finally:
        if quarantine_path and table_path:
            classified.unpersist()


def five_analyses(current: DataFrame, k: int = 9, max_rounds: int = 20) -> tuple[dict[str, DataFrame], float]:
    """The six results of the five questions, sharing one zone fit; and the zone cost."""
    spark = current.sparkSession
    points = point_features(current)
    model = fit_zones(points, k, max_rounds)
    zones = model.zones(spark)
    cost_row = zone_cost(model, points).first() if model.centres else None
    cost = float(cost_row["cost"]) if cost_row and cost_row["cost"] is not None else 0.0
    results = {
        "category_ranking": an.category_ranking(current),
        "time_band_counts": an.time_band_counts(current),
        "densest_zones": densest_zones(zones),
        "sparsest_zones": sparsest_zones(zones),
        "outcomes_by_location": an.outcomes_by_location(current),
        "top_months": an.top_months(current),
    }
    return results, cost


def incident_batch_run(
    lines: DataFrame,
    out_dir: str,
    mode: str = "errorifexists",
    layout: ex.ExportLayout = ex.STANDARD_LAYOUT,
    k: int = 9,
    max_rounds: int = 20,
) -> DataFrame:
    """Read raw export lines, answer the five questions and write six result folders.

    The ingested table is written once under ``out_dir/_incidents`` (bad lines
    under ``out_dir/_quarantine``) so the analyses scan it instead of
    re-parsing the text. Returns ``result, rows`` per folder written; the
    zone cost is logged.
    """
    base = out_dir.rstrip("/")
    current = ingest_export_files(
        lines, layout, table_path=f"{base}/_incidents", quarantine_path=f"{base}/_quarantine", mode=mode
    )
    return _write_and_count(current, base, mode, k, max_rounds)


def csv_batch_run(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    mode: str = "errorifexists",
    layout: ex.ExportLayout = ex.STANDARD_LAYOUT,
    k: int = 9,
    max_rounds: int = 20,
) -> DataFrame:
    """Read export CSV files by path, answer the five questions and write six result folders.

    ``mode`` is Spark's save mode for everything written below ``out_dir``.
    The current incidents and the rejected rows are kept beside the results.
    Returns ``result, rows`` per folder, as :func:`incident_batch_run` does.
    """
    base = out_dir.rstrip("/")
    rejected_csv_rows(spark, csv_path, layout).write.mode(mode).parquet(f"{base}/_quarantine")
    rows = read_incidents_from_csv(spark, csv_path, layout, with_place=True)
    # Of lines that share an update time, the last one in the last file counts.
    current = latest_per_key(rows, ["incident_id"], ["updated_at", "place"], [*CANONICAL_COLUMNS, "place"])
    current.select(*CANONICAL_COLUMNS).write.mode(mode).parquet(f"{base}/_incidents")
    return _write_and_count(spark.read.parquet(f"{base}/_incidents"), base, mode, k, max_rounds)


def _write_and_count(current: DataFrame, base: str, mode: str, k: int, max_rounds: int) -> DataFrame:
    spark = current.sparkSession
    results, cost = five_analyses(current, k, max_rounds)
    log.info("zone cost (square degrees): %s", cost)
    paths = write_result(results, base, mode)
    counts = [
        spark.read.text(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(folder).alias("result"), F.col("rows").cast("bigint")
        )
        for folder, path in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_analysis_folders(current: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Run the five analyses on ``current`` and write their six result folders."""
    results, cost = five_analyses(current)
    log.info("zone cost (square degrees): %s", cost)
    return write_result(results, out_dir, mode)


def report_generation_run(
    spark: SparkSession,
    folders: dict[str, str],
    out_dir: str,
    cap: int = rp.DEFAULT_CAP,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read the six result folders and write three chart series and two marker documents.

    Returns ``name, items``: the number of labels or markers in each output.
    """
    rows = read_result(spark, folders).persist()
    try:
        charts, locations, zones = _report_parts(spark, rows, folders, cap)
        _write_report(charts, locations, zones, out_dir, mode)
        chart_items = charts.select(F.concat(F.lit("chart_"), F.col("chart")).alias("name"),
                                    F.col("size").cast("bigint").alias("items"))
        loc_items = locations.agg(F.count(F.lit(1)).alias("items")).select(
            F.lit("circles").alias("name"), F.col("items").cast("bigint"))
        zone_items = zones.agg(F.count(F.lit(1)).alias("items")).select(
            F.lit("zones").alias("name"), F.col("items").cast("bigint"))
        out = chart_items.unionByName(loc_items).unionByName(zone_items)
        return spark.createDataFrame(out.collect(), "name string, items bigint")
    finally:
        rows.unpersist()


def _report_parts(
    spark: SparkSession, rows: DataFrame, folders: dict[str, str], cap: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Chart series, location markers and zone markers of the six results, read back as ``rows``."""
    def part(folder):
        return rows.where(F.col("result") == F.lit(folder))

    q1 = part("q1").select(F.col("label").alias("category"), "n")
    q2 = part("q2").select(F.col("label").alias("band"), "n",
                           F.split(F.col("label"), "-")[0].try_cast("int").alias("band_start"))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    q5 = part("q5").select(F.col("label").alias("month_name"), "n",
                           F.array_position(names, F.col("label")).cast("int").alias("month"))
    charts = rp.chart_series(q1, q2, q5)
    locations = rp.location_markers(part("q4").select("solved", "lat", "lon", "n"), cap)

    def zone_part(folder):
        return read_zone_ranking(spark, folders[folder]).select(
            "zone_id", F.col("lat").alias("center_lat"), F.col("lon").alias("center_lon"),
            F.lit(0).cast("bigint").alias("n"),
        )

    zones = rp.zone_markers(zone_part(RESULT_FOLDERS["densest_zones"]), zone_part(RESULT_FOLDERS["sparsest_zones"]))
    return charts, locations, zones


def _write_report(charts: DataFrame, locations: DataFrame, zones: DataFrame, out_dir: str, mode: str) -> None:
    base = out_dir.rstrip("/")
    rp.write_charts(charts, base, mode)
    rp.write_documents(rp.marker_document(locations, zones), base, mode)


def csv_report_run(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    mode: str = "errorifexists",
    cap: int = rp.DEFAULT_CAP,
    layout: ex.ExportLayout = ex.STANDARD_LAYOUT,
) -> DataFrame:
    """From export CSV files by path to the charts and map markers of a report, in one job.

    Runs :func:`csv_batch_run` below ``out_dir`` and builds the report in
    ``out_dir/report`` from the six folders that it wrote. Returns one row per
    item of the report, written to ``out_dir/report/items``: ``output`` (``q1``,
    ``q2``, ``q5``, ``circles`` or ``zones``), its ``position`` there from 1, and
    ``label``, ``lat``, ``lon``, ``flag`` and ``n`` as far as the output has them.
    """
    base = out_dir.rstrip("/")
    csv_batch_run(spark, csv_path, base, mode, layout)
    folders = {folder: f"{base}/{folder}" for folder in RESULT_FOLDERS.values()}
    rows = read_result(spark, folders).persist()
    try:
        charts, locations, zones = _report_parts(spark, rows, folders, cap)
        _write_report(charts, locations, zones, f"{base}/report", mode)
        items = rp.report_items(charts, locations, zones)
        items.write.mode(mode).parquet(f"{base}/report/items")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{base}/report/items")


def counted_results(current: DataFrame) -> dict[str, DataFrame]:
    """The four results that count incidents by category, band, outcome and place, and month."""
    return {
        "category_ranking": an.category_ranking(current),
        "time_band_counts": an.time_band_counts(current),
        "outcomes_by_location": an.outcomes_by_location(current),
        "top_months": an.top_months(current),
    }


def moved_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Items of the counted results whose count differs between two incident tables.

    One row per item: ``result`` (the name of its folder), ``label`` (category,
    band or month; NULL for places), ``solved``, ``lat`` and ``lon`` (places
    only), ``old_n`` and ``new_n``, NULL where a side does not list the item.
    Only counts are compared, so nothing but aggregates is shuffled.
    """
    labels = {"category_ranking": "category", "time_band_counts": "band", "top_months": "month_name"}
    item = ["result", "label", "solved", "lat", "lon"]
    counts = None
    for side, incidents in (("old_n", old), ("new_n", new)):
        for name, df in counted_results(incidents).items():
            label = F.col(labels[name]) if name in labels else F.lit(None)
            place = [F.col(c) if name not in labels else F.lit(None) for c in item[2:]]
            part = df.select(
                F.lit(RESULT_FOLDERS[name]).alias("result"), label.cast("string").alias("label"),
                *[p.cast(t).alias(c) for p, t, c in zip(place, ("boolean", "double", "double"), item[2:], strict=True)],
                *[(F.col("n") if s == side else F.lit(None)).cast("bigint").alias(s) for s in ("old_n", "new_n")],
            )
            counts = part if counts is None else counts.union(part)
    both = counts.groupBy(*item).agg(F.max("old_n").alias("old_n"), F.max("new_n").alias("new_n"))
    return both.where(~F.col("old_n").eqNullSafe(F.col("new_n")))


def update_results_run(
    incidents: DataFrame,
    feed: DataFrame,
    out_dir: str,
    mode: str = "errorifexists",
    cap: int = rp.DEFAULT_CAP,
) -> DataFrame:
    """Merge newly arrived reports into the current incidents, renew results and report, list what moved.

    Below ``out_dir`` it writes the merged table (``_incidents``), the six result
    folders, the charts and marker documents (``report``) and the counts that
    differ from those of ``incidents`` (``moved``), which it returns (see
    :func:`moved_counts`). With ``mode='overwrite'`` these replace the results of
    the day before; ``incidents`` must then be stored elsewhere, as Spark cannot
    replace a table that it still reads. Reports that were merged before, and
    repeated deliveries, move nothing.
    """
    spark, base = incidents.sparkSession, out_dir.rstrip("/")
    upsert_feed_into_incidents(incidents, feed).select(*CANONICAL_COLUMNS).write.mode(mode).parquet(f"{base}/_incidents")
    merged = spark.read.parquet(f"{base}/_incidents")
    report_generation_run(spark, write_analysis_folders(merged, base, mode), f"{base}/report", cap, mode)
    moved_counts(incidents, merged).write.mode(mode).parquet(f"{base}/moved")
    return spark.read.parquet(f"{base}/moved")
