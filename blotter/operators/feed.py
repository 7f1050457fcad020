"""The report feed: canonical messages, current records and merging into the incident table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.parsing import both_finite, non_empty
from blotter.functions.temporal import clock_micros
from blotter.operators.percentiles import exact_percentiles
from blotter.operators.versions import earliest_per_key, latest_per_key
from blotter.sources.tables import CANONICAL_COLUMNS

FEED_COLUMNS = ["incident_id", "msg_id", "occurred_at", "category", "solved", "lat", "lon", "updated_at"]
# A feed record's current version: the latest update, then the greatest message id.
FEED_VERSION_ORDER = ["updated_at", "msg_id"]


def canonical_feed(feed: DataFrame) -> DataFrame:
    """Feed messages as canonical rows (with ``msg_id``); non-finite positions become NULL pairs."""
    lat, lon = both_finite(F.col("latitude"), F.col("longitude"))
    return feed.select(
        F.col("id").alias("incident_id"),
        "msg_id",
        "occurred_at",
        non_empty("primary_type").alias("category"),
        F.col("arrest").alias("solved"),
        lat.alias("lat"),
        lon.alias("lon"),
        F.col("updated_on").alias("updated_at"),
    )


def feed_current_records(feed: DataFrame) -> DataFrame:
    """One row per record id: the message with the greatest ``updated_at``, then ``msg_id``."""
    return latest_per_key(canonical_feed(feed), ["incident_id"], FEED_VERSION_ORDER, FEED_COLUMNS)


def _all_versions(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows of both inputs; ``_from_feed`` and ``msg_id`` order those of equal ``updated_at``."""
    snap = incidents.select(
        *CANONICAL_COLUMNS, F.lit(0).alias("_from_feed"), F.lit(None).cast("bigint").alias("msg_id"),
        F.lit("snapshot").alias("source"),
    )
    msgs = canonical_feed(feed).select(
        *CANONICAL_COLUMNS, F.lit(1).alias("_from_feed"), "msg_id", F.lit("feed").alias("source"),
    )
    return snap.unionByName(msgs)


def upsert_feed_into_incidents(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge feed messages into the incidents by record id.

    ``incidents`` are canonical rows, one or several versions of each record:
    the current version is picked from both inputs in one shuffle.

    The version with the greatest ``updated_at`` wins; on a tie a feed message
    beats the snapshot and the greatest ``msg_id`` beats other messages. The
    merge is a max per key, so repeated deliveries and re-applying a feed
    leave the table unchanged.
    """
    merged = latest_per_key(
        _all_versions(incidents, feed), ["incident_id"], ["updated_at", "_from_feed", "msg_id"],
        ["incident_id", "updated_at", "_from_feed", "msg_id", "occurred_at", "category", "solved", "lat", "lon",
         "source"],
    )
    return merged.select(*CANONICAL_COLUMNS, "source")


def record_version_history(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every record with the span of time in which it was current.

    ``incidents`` are canonical rows, all versions of each record. A version is a
    record and an ``updated_at``; rows without one are left out. Where rows share
    a version, a feed message beats the snapshot and the greatest ``msg_id`` beats
    other messages. ``version`` counts from 1; ``valid_to`` is the next version's
    ``valid_from``, NULL for the current one, so a past state of the table is the
    rows with ``valid_from <= moment`` and ``valid_to`` after it or NULL.
    """
    fields = ["occurred_at", "category", "solved", "lat", "lon"]
    dated = _all_versions(incidents, feed).where(F.col("updated_at").isNotNull())
    versions = latest_per_key(dated, ["incident_id", "updated_at"], ["_from_feed", "msg_id"],
                              ["incident_id", "updated_at", "_from_feed", "msg_id", *fields])
    line = Window.partitionBy("incident_id").orderBy("updated_at")
    return versions.select(
        "incident_id", F.row_number().over(line).alias("version"), F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(line).alias("valid_to"), *fields,
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery (``id``, ``updated_on``): its earliest arrival, ties smallest ``msg_id``."""
    return earliest_per_key(
        feed, ["id", "updated_on"], ["received_at", "msg_id"],
        ["id", "updated_on", "msg_id", "received_at", "occurred_at"],
    )


def late_arrivals_by_day(feed: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per arrival day: distinct deliveries, those later than ``lateness_days``, and those without a time."""
    firsts = first_deliveries(feed)
    late = F.col("received_at") > F.col("occurred_at") + F.make_dt_interval(days=F.lit(lateness_days))
    return (
        firsts.groupBy(F.to_date("received_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_n"),
            F.count_if(F.col("occurred_at").isNull()).alias("no_time_n"),
        )
        .orderBy("day")
    )


def feed_lateness_percentiles(feed: DataFrame, percents: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """Per arrival day: delays between incident and first delivery, as exact percentiles in seconds.

    ``n`` counts the deliveries whose incident has a time; a day without any has NULL percentiles.
    """
    delay = clock_micros("received_at") - clock_micros("occurred_at")
    delays = first_deliveries(feed).select(F.to_date("received_at").alias("day"), delay.alias("delay"))
    days = delays.groupBy("day").agg(F.count("delay").alias("n"))
    found = exact_percentiles(delays, "day", "delay", percents).drop("n")
    seconds = [(F.col(f"p{p}") / 1e6).alias(f"p{p}_seconds") for p in percents]
    return days.join(found, "day", "left").select("day", "n", *seconds).orderBy("day")
