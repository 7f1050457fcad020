"""Allow and block rules for web addresses, matched by hashed expressions.

Every address is expanded into the host suffixes and path prefixes that a rule
could name. Expressions and rules meet in an equi-join on a short hash prefix;
the full digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that the join uses.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url))).otherwise("")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` by ``rules`` (``host``, ``path``, ``verdict``).

    A rule fits its host and all subdomains where the address's path starts with
    the rule's. The longest fitting rule wins, a block before an allow of equal
    length. Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of
    the winner, else null) and ``verdict`` (``default`` without a rule), one row
    per row of ``pages``. A null address, or one without ``://``, has an empty
    host and path. Rules with a null host or path fit nothing.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).withColumn("digest", _digest(F.col("host"), F.col("path")))
    # The shapes of rules: as many as there are pairs of a label count and a path length.
    shapes = [(r["labels"], r["letters"]) for r in rules.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("letters")).distinct().collect()]
    judged = pages.select("page_id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"))
    if not shapes:
        return judged.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    shape = F.explode(F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("letters")) for a, b in shapes]))
    expressions = (
        judged.select("host", "path").distinct().select("host", "path", shape.alias("shape"))
        .where((_labels(F.col("host")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.letters")))
        .select("host", "path", _digest(F.expr("substring_index(host, '.', -shape.labels)"), F.expr("left(path, shape.letters)")).alias("digest"))
    )
    named = rules.select(F.left("digest", F.lit(PREFIX_DIGITS)).alias("short"), F.col("digest").alias("full"), F.concat("host", "path").alias("rule"), "verdict")
    winner = F.max(F.struct(F.length("rule").alias("letters"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"))
    decided = (
        expressions.withColumn("short", F.left("digest", F.lit(PREFIX_DIGITS))).join(named, "short")
        .where(F.col("digest") == F.col("full")).groupBy("host", "path").agg(winner.alias("winner"))
    )
    return judged.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("winner.rule").alias("rule"), F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    )
