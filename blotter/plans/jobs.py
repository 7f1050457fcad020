"""Runnable jobs: each takes a session and a folder of input tables and returns a DataFrame.

The folder holds one ``<table>.parquet`` per input table (``incident_reports``,
``export_lines``, ``report_feed``). Every job reads whole tables with their
fixed schemas and leaves planning to Spark; jobs that write files put them
in a fresh folder below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import cleaning as cl
from blotter.operators import hot_cells as hc
from blotter.operators import sketches as sk
from blotter.operators import zones as zn
from blotter.operators.comparison import compare_tables
from blotter.operators.feed import feed_current_records as _feed_current
from blotter.operators.feed import feed_lateness_percentiles as _lateness
from blotter.operators.feed import late_arrivals_by_day as _late_arrivals
from blotter.operators.feed import record_version_history as _history
from blotter.operators.feed import upsert_feed_into_incidents as _upsert
from blotter.operators.near_repeats import near_repeats
from blotter.operators.ranking import bottom_k as _bottom_k
from blotter.operators.ranking import count_by as _count_by
from blotter.operators.ranking import sort_by_count as _sort_by_count
from blotter.operators.ranking import top_k as _top_k
from blotter.plans import analyses as an
from blotter.plans import batch as bt
from blotter.plans import places as pl
from blotter.plans import reports as rp
from blotter.plans import trends as tr
from blotter.session import run_dir
from blotter.sources import export as ex
from blotter.sources.results import read_result, write_result
from blotter.sources.snapshot import parse_report_snapshot as _parse
from blotter.sources.tables import CANONICAL_COLUMNS, read_table
from blotter.streaming.feed import (
    FeedTables,
    feed_table_source,
    save_centres,
    start_feed_dedup,
    start_feed_upsert,
    start_windowed_counts,
    start_zone_assignment,
    windowed_counts_table,
)


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_reports")


def _current(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """The current version of every record, with ``fields`` only or all of them."""
    parsed = _parse(_reports(spark, tables_dir))
    return an.current_incidents(parsed, fields) if fields else an.current_incidents(parsed)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_feed")


def _stored(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the stored table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def _answer(df: DataFrame, job: str, out_dir: str | None, *order: Column) -> DataFrame:
    """Write an analysis result as a table and return the stored rows in ``order``."""
    stored = _stored(df, out_dir or f"{run_dir(df.sparkSession, job)}/result")
    return stored.orderBy(*order) if order else stored


def _stored_current(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The current incidents, written once for a job that reads them several times."""
    return _stored(_current(spark, tables_dir), f"{run_dir(spark, job)}/incidents")


def _fit(spark: SparkSession, tables_dir: str, k: int = 9):
    """Stored current incidents, their points and the zones fitted on these."""
    current = _stored_current(spark, tables_dir, "zones")
    points = zn.point_features(current)
    return current, points, zn.fit_zones(points, k)


def _zone_model(spark: SparkSession, tables_dir: str, k: int = 9) -> zn.ZoneModel:
    """The fitted zones alone, for jobs that read no incident afterwards."""
    return zn.fit_zones(zn.point_features(_current(spark, tables_dir, "lat", "lon")), k)


# Parsing and versions ------------------------------------------------------

def parse_report_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse(_reports(spark, tables_dir))


def current_incidents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current version of every record as a table and return it."""
    path = out_dir or f"{run_dir(spark, 'current_incidents')}/incidents"
    return _stored(_current(spark, tables_dir), path)


def keep_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.keep_non_empty(_reports(spark, tables_dir))


def keep_valid_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.keep_valid_flag(_reports(spark, tables_dir))


def keep_valid_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.keep_valid_points(_reports(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.exact_duplicate_rows(_reports(spark, tables_dir))


def data_quality_summary(
    spark: SparkSession, tables_dir: str, max_share: float = 0.5, action: str = "warn"
) -> DataFrame:
    """Field-check counts of the snapshot; warns (or fails) when a share passes ``max_share``."""
    summary = cl.data_quality_summary(_reports(spark, tables_dir))
    rows = summary.collect()
    cl.enforce_quality(rows, max_share, action)
    return spark.createDataFrame(rows, summary.schema)


# Raw export lines ----------------------------------------------------------

def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.drop_header_rows(_lines(spark, tables_dir))


def fields_from_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.fields_from_start(ex.drop_header_rows(_lines(spark, tables_dir)))


def fields_from_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.fields_from_end(ex.drop_header_rows(_lines(spark, tables_dir)))


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.read_incidents(_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected export lines to a quarantine table and return it."""
    path = out_dir or f"{run_dir(spark, 'quarantine_bad_lines')}/quarantine"
    return _stored(ex.quarantine_bad_lines(_lines(spark, tables_dir)), path)


def ingest_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "ingest_export_files")
    return bt.ingest_export_files(
        _lines(spark, tables_dir), table_path=f"{base}/incidents", quarantine_path=f"{base}/quarantine"
    )


# The five questions --------------------------------------------------------

def category_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the result as a table (at ``out_dir`` if given) and return it."""
    return _answer(an.category_ranking(_current(spark, tables_dir, "category")), "category_ranking", out_dir, F.col("n").desc(), F.col("category"))


def time_band_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the result as a table (at ``out_dir`` if given) and return it."""
    return _answer(an.time_band_counts(_current(spark, tables_dir, "occurred_at")), "time_band_counts", out_dir, F.col("band_start"))


def outcomes_by_location(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the result as a table (at ``out_dir`` if given) and return it."""
    return _answer(an.outcomes_by_location(_current(spark, tables_dir, "solved", "lat", "lon")), "outcomes_by_location", out_dir)


def top_months(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the result as a table (at ``out_dir`` if given) and return it."""
    return _answer(an.top_months(_current(spark, tables_dir, "occurred_at")), "top_months", out_dir, F.col("n").desc(), F.col("month"))


def fit_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _zone_model(spark, tables_dir)
    return model.zones(spark)


def densest_zones(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the zones as a table (at ``out_dir`` if given) and return them."""
    zones = zn.densest_zones(_zone_model(spark, tables_dir).zones(spark))
    return _answer(zones, "densest_zones", out_dir, F.col("n").desc(), F.col("zone_id"))


def sparsest_zones(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the zones as a table (at ``out_dir`` if given) and return them."""
    zones = zn.sparsest_zones(_zone_model(spark, tables_dir).zones(spark))
    return _answer(zones, "sparsest_zones", out_dir, F.col("n").asc(), F.col("zone_id"))


def zone_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, points, model = _fit(spark, tables_dir)
    if not model.centres:
        return zn.empty_cost(spark)
    return zn.zone_cost(model, points)


# Generic operators on the current data --------------------------------------

def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = an.current_reports(_reports(spark, tables_dir), ["incident_id", "district"])
    return _count_by(rows, "district")


def _block_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = an.current_reports(_reports(spark, tables_dir), ["incident_id", "block"])
    return _count_by(rows, "block")


def sort_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sort_by_count(_block_counts(spark, tables_dir), "block")


def top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return _top_k(_block_counts(spark, tables_dir), "block", k)


def bottom_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    current = _current(spark, tables_dir, "category").where(F.col("category").isNotNull())
    return _bottom_k(_count_by(current, "category"), "category", k)


# Sketches ------------------------------------------------------------------

def approx_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_category_counts(_current(spark, tables_dir, "category"))


def approx_distinct_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_distinct_positions(_current(spark, tables_dir, "category", "lat", "lon"))


def approx_top_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = an.current_reports(_reports(spark, tables_dir), ["incident_id", "block"])
    return sk.approx_heavy_hitters(rows, "block", min_share=0.01)


def sampled_zone_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = zn.point_features(_current(spark, tables_dir, "lat", "lon"))
    stored = _stored(points, f"{run_dir(spark, 'sampled_zone_fit')}/points")
    _, out = zn.sampled_zone_fit(stored, fraction=0.25, seed=11)
    return out


# Per-row time columns and time breakdowns ------------------------------------

def with_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.with_hour(_parse(_reports(spark, tables_dir)))


def with_time_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.with_time_band(_parse(_reports(spark, tables_dir)))


def with_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.with_month(_parse(_reports(spark, tables_dir)))


def with_month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.with_month_name(_parse(_reports(spark, tables_dir)))


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.hourly_counts(_current(spark, tables_dir, "occurred_at"))


def time_band_counts_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.time_band_counts_by_category(_current(spark, tables_dir, "occurred_at", "category"))


def top_months_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_months_by_year(_current(spark, tables_dir, "occurred_at"))


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.monthly_counts(_current(spark, tables_dir, "occurred_at"))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.daily_counts(_current(spark, tables_dir, "occurred_at"))


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.weekday_hour_counts(_current(spark, tables_dir, "occurred_at"))


def solved_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.solved_share_by_category(_current(spark, tables_dir, "category", "solved"))


def solved_share_by_time_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.solved_share_by_time_band(_current(spark, tables_dir, "occurred_at", "solved"))


def category_ranking_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.category_ranking_by_year(_current(spark, tables_dir, "occurred_at", "category"))


def location_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.location_hotspots(_current(spark, tables_dir, "solved", "lat", "lon"))


def repeat_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.repeat_locations(_current(spark, tables_dir, "occurred_at", "lat", "lon"))


def grid_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.grid_cell_counts(_current(spark, tables_dir, "solved", "lat", "lon"))


def significant_hot_cells(spark: SparkSession, tables_dir: str, min_z: float = 1.96) -> DataFrame:
    """Areas of the city that are busier than chance allows."""
    return hc.significant_hot_cells(an.grid_cell_counts(_current(spark, tables_dir, "solved", "lat", "lon")), min_z)


def near_repeat_incidents(spark: SparkSession, tables_dir: str, radius: int = 2000, window_days: int = 14) -> DataFrame:
    """Incidents that soon follow others of their category close by."""
    return near_repeats(_current(spark, tables_dir, "occurred_at", "category", "lat", "lon"), radius, window_days)


def danger_areas(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dangerous parts of the city, in their true shape, as a table and return them."""
    current = _stored(_current(spark, tables_dir, "category", "solved", "lat", "lon"), f"{run_dir(spark, 'danger_areas')}/incidents")
    scored = hc.significant_hot_cells(an.grid_cell_counts(current))
    return _answer(pl.danger_areas(scored, current), "danger_areas", out_dir)


def private_map_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write map cells that stand for five incidents or more as a table and return them."""
    return _answer(pl.private_map_cells(_current(spark, tables_dir, "lat", "lon")), "private_map_cells", out_dir)


def recover_positions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current incidents with lacking positions filled in from their block; return the incidents that lacked one."""
    current = an.current_reports(_reports(spark, tables_dir), [*CANONICAL_COLUMNS, "block"])
    filled = _answer(pl.with_recovered_positions(current), "recover_positions", out_dir)
    return filled.where(F.col("support").isNotNull()).select("incident_id", "block", "lat", "lon", "support")


# Developments --------------------------------------------------------------

def clearance_time_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long incidents take to be recorded as solved."""
    return tr.clearance_time_by_category(_parse(_reports(spark, tables_dir)))


def weekly_category_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a category runs far above its recent level."""
    return tr.weekly_category_alerts(_current(spark, tables_dir, "occurred_at", "category"))


def forecast_category_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's months of 2024, forecast from the years before."""
    return tr.forecast_category_months(_current(spark, tables_dir, "occurred_at", "category"))


def period_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last four weeks by district and category, beside the weeks before and last year's."""
    return tr.period_comparison(an.current_reports(_reports(spark, tables_dir), ["incident_id", "occurred_at", "category", "district"]))


def category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that are spelled in several ways, and the spelling to merge them under."""
    return tr.category_spellings(an.category_ranking(_current(spark, tables_dir, "category")))


def solved_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each incident of 2024 is to be solved, judged by the years before."""
    parsed = _parse(_reports(spark, tables_dir))
    return tr.solved_chance(parsed, an.current_incidents(parsed, ["occurred_at", "category"]))


# Zones ---------------------------------------------------------------------

def point_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zn.point_features(_current(spark, tables_dir, "lat", "lon"))


def assign_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, _, model = _fit(spark, tables_dir)
    return zn.assign_zones(current, model)


def zone_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, _, model = _fit(spark, tables_dir)
    return zn.zone_sizes(zn.assign_zones(current, model))


def attach_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, _, model = _fit(spark, tables_dir)
    sizes = zn.zone_sizes(zn.assign_zones(current, model))
    return zn.attach_centers(sizes, model.centres_frame(spark))


def points_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, _, model = _fit(spark, tables_dir)
    return zn.points_with_zones(current, model)


def unseeded_zone_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zn.unseeded_zone_fit(zn.point_features(_current(spark, tables_dir, "lat", "lon")))


def zone_fit_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = zn.point_features(_current(spark, tables_dir, "lat", "lon")).persist()
    try:
        models = zn.fit_zones_many(points, range(2, 16))
        costs = zn.zone_costs(models, points).collect()
    finally:
        points.unpersist()
    rows = [(r["k"], r["zones"], float(r["cost"] or 0.0)) for r in costs]
    return spark.createDataFrame(sorted(rows), "k int, zones int, cost double")


def fit_zones_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _zone_model(spark, tables_dir)
    return zn.fit_history(model, spark)


def zone_counts_by_time_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, _, model = _fit(spark, tables_dir)
    timed = current.where(F.col("occurred_at").isNotNull())
    return an.zone_counts_by_time_band(timed, model)


def zone_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, _, model = _fit(spark, tables_dir)
    return an.zone_monthly_trend(current, model)


def outcomes_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, _, model = _fit(spark, tables_dir)
    return an.outcomes_by_zone(current, model)


def zone_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, _, model = _fit(spark, tables_dir)
    return an.zone_category_mix(current, model)


# Results, charts and maps --------------------------------------------------

def _results(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    results, _ = bt.five_analyses(_stored_current(spark, tables_dir, "results"))
    return results


def write_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six result folders and return their ``result, line`` rows as written."""
    results = _results(spark, tables_dir)
    out = run_dir(spark, "write_result")
    paths = write_result(results, out)
    return read_back_lines(spark, paths)


def read_back_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    frames = [spark.read.text(p).select(F.lit(f).alias("result"), F.col("value").alias("line"))
              for f, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six result folders for the current data, then read them back typed."""
    out = run_dir(spark, "read_result")
    paths = write_result(_results(spark, tables_dir), out)
    return read_result(spark, paths)


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _stored(_current(spark, tables_dir, "occurred_at", "category"), f"{run_dir(spark, 'chart_series')}/incidents")
    return rp.chart_series(an.category_ranking(current), an.time_band_counts(current), an.top_months(current))


def location_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.location_markers(an.outcomes_by_location(_current(spark, tables_dir, "solved", "lat", "lon")))


def cap_per_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.outcome_layers(an.outcomes_by_location(_current(spark, tables_dir, "solved", "lat", "lon")))


def zone_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = _zone_model(spark, tables_dir)
    zones = model.zones(spark)
    return rp.zone_markers(zn.densest_zones(zones), zn.sparsest_zones(zones))


def marker_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, _, model = _fit(spark, tables_dir)
    zones = model.zones(spark)
    locations = rp.location_markers(an.outcomes_by_location(current))
    docs = rp.marker_document(locations, rp.zone_markers(zn.densest_zones(zones), zn.sparsest_zones(zones)))
    paths = rp.write_documents(docs, run_dir(spark, "marker_document"))
    return read_back_lines(spark, paths).toDF("name", "document")


def incident_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.incident_batch_run(_lines(spark, tables_dir), run_dir(spark, "incident_batch_run"))


def report_generation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_dir(spark, "report_generation_run")
    folders = bt.write_analysis_folders(_stored_current(spark, tables_dir, "report_generation_run"), f"{base}/results")
    return bt.report_generation_run(spark, folders, f"{base}/reports")


# Feed ----------------------------------------------------------------------

def feed_current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed_current(_feed(spark, tables_dir))


def upsert_feed_into_incidents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the current incident table, write the merged table and return it."""
    path = out_dir or f"{run_dir(spark, 'upsert_feed_into_incidents')}/incidents"
    return _stored(_upsert(_parse(_reports(spark, tables_dir)), _feed(spark, tables_dir)), path)


def late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _late_arrivals(_feed(spark, tables_dir))


def feed_lateness_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed health: how late first deliveries arrive, by day."""
    return _lateness(_feed(spark, tables_dir))


def record_version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of every record with its span of validity as a table and return it."""
    path = out_dir or f"{run_dir(spark, 'record_version_history')}/versions"
    return _stored(_history(_parse(_reports(spark, tables_dir)), _feed(spark, tables_dir)), path)


def compare_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that newly exported files add to the snapshot, lack or change."""
    return compare_tables(
        _current(spark, tables_dir), ingest_export_files(spark, tables_dir), "incident_id",
        ["occurred_at", "category", "solved", "lat", "lon"], ["updated_at"],
    )


def refresh_zone_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = _upsert(_parse(_reports(spark, tables_dir)), _feed(spark, tables_dir))
    model = zn.fit_zones(zn.point_features(merged))
    save_centres(model, f"{run_dir(spark, 'refresh_zone_fit')}/centres")
    return model.zones(spark)


def update_results_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily update: results of the snapshot are written, then replaced by those that include the feed."""
    current = _stored_current(spark, tables_dir, "update_results_run")
    base = run_dir(spark, "update_results_run")
    write_result(bt.counted_results(current), base)
    return bt.update_results_run(current, _feed(spark, tables_dir), base, mode="overwrite")


# Streams over the feed -----------------------------------------------------

FEED_TABLE = "report_feed.parquet"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _feed_upsert(spark: SparkSession, tables_dir: str, job: str) -> str:
    work = run_dir(spark, job)
    _run(start_feed_upsert(spark, work_dir=work, **feed_table_source(spark, f"{tables_dir}/{FEED_TABLE}")))
    return work


def streaming_current_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = _feed_upsert(spark, tables_dir, "streaming_current_incidents")
    return FeedTables(spark, work).current.read()


def streaming_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = _feed_upsert(spark, tables_dir, "streaming_category_counts")
    counts = FeedTables(spark, work).category_counts.read()
    return counts.orderBy(F.col("n").desc(), F.col("category").asc())


def streaming_time_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = _feed_upsert(spark, tables_dir, "streaming_time_band_counts")
    return FeedTables(spark, work).band_counts.read().orderBy("band_start")


def streaming_outcomes_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = _feed_upsert(spark, tables_dir, "streaming_outcomes_by_location")
    return FeedTables(spark, work).outcome_counts.read()


def streaming_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_dir(spark, "streaming_feed_dedup")
    _run(start_feed_dedup(spark, work_dir=work, **feed_table_source(spark, f"{tables_dir}/{FEED_TABLE}")))
    return FeedTables(spark, work).deliveries.read()


def streaming_windowed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_dir(spark, "streaming_windowed_counts")
    _run(start_windowed_counts(spark, work_dir=work, **feed_table_source(spark, f"{tables_dir}/{FEED_TABLE}")))
    return windowed_counts_table(spark, work).orderBy("day", "category")


def streaming_zone_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_dir(spark, "streaming_zone_assignment")
    model = _zone_model(spark, tables_dir)
    save_centres(model, f"{work}/centres")
    _run(start_zone_assignment(spark, centres_path=f"{work}/centres", out_dir=work, **feed_table_source(spark, f"{tables_dir}/{FEED_TABLE}")))
    return spark.read.parquet(f"{work}/labels")
