"""How categories develop: clearance times, alerts, forecasts, period reports, spellings and chances of being solved."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blotter.functions.temporal import clock_micros, month_of, week_of, year_of
from blotter.operators.percentiles import exact_percentiles
from blotter.operators.versions import latest_per_key
from blotter.plans.analyses import current_incidents
from blotter.session import ensure_checkpoint_dir

DAY_MICROS = 86_400_000_000.0


def clearance_time_by_category(parsed: DataFrame, fast_days: int = 30) -> DataFrame:
    """Days from an incident to the first version that calls it solved: median, and how many take ``fast_days`` at most.

    ``parsed`` holds all versions of every record. Counted are incidents that are
    solved now and have a category, a time and a dated version that says so.
    """
    solved = current_incidents(parsed, ["occurred_at", "category", "solved"]).where(F.col("solved") & F.col("category").isNotNull() & F.col("occurred_at").isNotNull())
    first = parsed.where(F.col("solved")).groupBy("incident_id").agg(F.min("updated_at").alias("first")).where(F.col("first").isNotNull())
    times = solved.join(first, "incident_id").select("category", (clock_micros("first") - clock_micros("occurred_at")).alias("taken"))
    fast = times.groupBy("category").agg(F.count_if(F.col("taken") <= F.lit(int(fast_days * DAY_MICROS))).alias("fast_n"))
    medians = exact_percentiles(times, "category", "taken", [50])
    return medians.join(fast, "category").select("category", "n", (F.col("p50") / DAY_MICROS).alias("median_days"), "fast_n")


def weekly_category_alerts(current: DataFrame, weeks: int = 8, min_n: int = 10, factor: float = 2.0) -> DataFrame:
    """Incidents per category and week (by its Monday) beside the mean of the ``weeks`` before; high ones are alerts.

    Weeks without incidents count as 0 in the mean and have no row. The first
    ``weeks`` calendar weeks of the data are left out. An alert has ``min_n``
    incidents and ``factor`` times the mean, at least. The window runs on weekly
    counts, never on incidents.
    """
    ensure_checkpoint_dir(current.sparkSession)
    rows = current.where(F.col("category").isNotNull() & F.col("occurred_at").isNotNull())
    counts = rows.groupBy("category", week_of("occurred_at").alias("week")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    start = F.date_add(F.lit(counts.agg(F.min("week")).first()[0]).cast("date"), 7 * weeks)
    before = Window.partitionBy("category").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -1)
    expected = F.coalesce(F.sum("n").over(before), F.lit(0)) / F.lit(float(weeks))
    listed = counts.select("category", "week", "n", expected.alias("expected")).where(F.col("week") >= start)
    return listed.withColumn("alert", (F.col("n") >= min_n) & (F.col("n") >= factor * F.col("expected")))


def forecast_category_months(current: DataFrame, cutoff: date = date(2024, 1, 1), months: int = 12) -> DataFrame:
    """A forecast of every category's incidents in the ``months`` from ``cutoff`` on, beside what happened.

    The forecast is the category's mean month, where each year counts half as much
    as the one after it, times the share that the calendar month usually has of a
    year over all categories. It reads incidents before ``cutoff`` alone, the first
    day of a month. Single categories are too small for a season of their own.
    """
    ensure_checkpoint_dir(current.sparkSession)
    rows = current.where(F.col("category").isNotNull() & F.col("occurred_at").isNotNull())
    month = (year_of("occurred_at") * 12 + month_of("occurred_at") - 1).alias("month")
    counts = rows.groupBy("category", month).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    now = cutoff.year * 12 + cutoff.month - 1
    past = counts.where(F.col("month") < now)

    # Twelve sums and the first month of the data come to the driver, whatever the number of incidents.
    sums = {r["m"]: r["n"] for r in past.groupBy((F.col("month") % 12).alias("m")).agg(F.sum("n").alias("n")).collect()}
    first = past.agg(F.min("month")).first()[0]
    seen = range(now if first is None else first, now)
    mean = sum(sums.values()) / max(len(seen), 1)
    times = [sum(m % 12 == k for m in seen) for k in range(12)]
    season = [sums.get(k, 0) / times[k] / mean if times[k] else 1.0 for k in range(12)]
    years_ago = F.floor((F.lit(now - 1) - F.col("month")) / 12)
    weights = sum(0.5 ** ((now - 1 - m) // 12) for m in seen)

    levels = past.groupBy("category").agg((F.sum(F.col("n") * F.pow(F.lit(0.5), years_ago)) / F.lit(weights or 1.0)).alias("level"))
    ahead = levels.select("category", "level", F.explode(F.sequence(F.lit(now), F.lit(now + months - 1))).alias("month"))
    forecast = F.col("level") * F.element_at(F.array(*map(F.lit, season)), (F.col("month") % 12 + 1).cast("int"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return ahead.join(counts, ["category", "month"], "left").select(
        "category", first_day.alias("month"), F.coalesce("n", F.lit(0)).cast("bigint").alias("actual"), forecast.alias("forecast")
    )


def period_comparison(current: DataFrame, last_day: date = date(2024, 12, 31), days: int = 28) -> DataFrame:
    """Incidents of the last ``days`` beside those of the days before and of the same weekdays a year earlier.

    ``current`` has ``occurred_at``, ``category`` and ``district``. There is one row
    per district and category, per district, per category and for all (``level``
    says which); columns a level does not use are NULL, as is an unknown district.
    The levels are summed from counts per district and category, not from incidents.
    """
    ago = F.datediff(F.lit(last_day), F.to_date("occurred_at"))
    rows = current.where(F.col("category").isNotNull() & F.col("occurred_at").isNotNull()).select("district", "category", ago.alias("ago"))
    starts = {"n": 0, "before_n": days, "last_year_n": 364}
    within = {name: F.col("ago").between(start, start + days - 1) for name, start in starts.items()}
    counts = rows.where(within["n"] | within["before_n"] | within["last_year_n"]).groupBy("district", "category").agg(*[F.count_if(c).alias(name) for name, c in within.items()])
    levels = counts.cube("district", "category").agg(*[F.sum(name).alias(name) for name in starts], F.grouping_id().alias("unused"))
    level = F.element_at(F.array(*map(F.lit, ("both", "district", "category", "all"))), (F.col("unused") + 1).cast("int"))
    change = F.when(F.col("before_n") > 0, (F.col("n") - F.col("before_n")) / F.col("before_n"))
    return levels.select(level.alias("level"), "district", "category", *starts, change.alias("change"))


@F.pandas_udf(StringType())
def spelling_root(text: pd.Series) -> pd.Series:
    """Letters and digits of the text in upper case and composed form: equal for spellings of one name."""
    composed = text.map(lambda t: unicodedata.normalize("NFC", t.upper()))
    return composed.map(lambda t: "".join(c for c in t if unicodedata.category(c)[0] in "LN"))


def category_spellings(ranking: DataFrame) -> DataFrame:
    """Each category of ``ranking`` (``category, n``) with the spelling to merge it under and the incidents of all its spellings.

    Texts are spellings of one category when they differ only in case, spaces and
    punctuation. The commonest is the main one, the smaller text of equally common ones.
    """
    rooted = ranking.select("category", "n", spelling_root("category").alias("root"))
    same = Window.partitionBy("root")
    main = F.first("category").over(same.orderBy(F.col("n").desc(), "category"))
    return rooted.select("category", "n", main.alias("main_category"), F.sum("n").over(same).alias("main_n"))


def solved_chance(parsed: DataFrame, current: DataFrame, cutoff: datetime = datetime(2024, 1, 1), weight: float = 5.0) -> DataFrame:
    """The estimated chance that each incident from ``cutoff`` on is solved, learned from what was known before it.

    It is the solved share of the category's earlier incidents, mixed with ``weight``
    incidents of the overall share, so that rare categories stay near that share.
    Outcomes recorded from ``cutoff`` on are not read; without any earlier, the
    chance is NULL.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    # Versions are marked and not filtered: Spark would move a filter below the parsing and read every time text many times over.
    before = lambda time: F.coalesce(F.col(time) < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    marked = parsed.withColumn("early", before("occurred_at") & before("updated_at"))
    known = latest_per_key(marked, ["incident_id"], ["early", "updated_at"], ["incident_id", "early", "occurred_at", "category", "solved"])
    known = known.where(F.col("early") & F.col("solved").isNotNull())
    by_category = known.groupBy("category").agg(F.count(F.lit(1)).alias("n"), F.count_if("solved").alias("solved_n")).checkpoint()
    n, solved_n = by_category.agg(F.sum("n"), F.sum("solved_n")).first()
    share = F.lit(solved_n / n if n else None).cast("double")
    rates = by_category.select(F.col("category").alias("known"), ((F.col("solved_n") + weight * share) / (F.col("n") + weight)).alias("rate"))
    new = current.where(F.col("occurred_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    return new.join(rates, F.col("category").eqNullSafe(F.col("known")), "left").select("incident_id", F.coalesce("rate", share).alias("chance"))
