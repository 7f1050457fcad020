"""Document fingerprints: bottom-k sketches of word shingles, in SQL functions only.

A fingerprint holds the k smallest hashes of a text's distinct shingles. Those of
parts merge into that of the whole, and two of them estimate resemblance,
containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Hashes kept, and their bits.
K, HASH_BITS = 128, 48


def with_sketch(df: DataFrame, text: str, sketch: str, width: int = 5, k: int = K) -> DataFrame:
    """Add the bottom-k sketch of a text column: rising hashes of runs of ``width`` words.

    A text of fewer words has one shingle, one without words has none; null is
    as empty. Words are split at white space, in lower case.
    """
    words, hashes = f"{sketch}_words", f"{sketch}_hashes"
    spaced = F.translate(F.lower(F.coalesce(F.col(text), F.lit(""))), "\t\n\x0b\x0c\r", " " * 5)
    split = df.withColumn(words, F.filter(F.split(spaced, " "), lambda w: w != ""))
    hashed = split.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w))).drop(words)
    run = lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(hashes, i + j) for j in range(width)]), 64 - HASH_BITS)
    last = F.greatest(F.size(hashes) - F.lit(width), F.lit(0))
    shingles = F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(0), last), run))
    return hashed.withColumn(sketch, F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)).drop(hashes)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all of both texts; two empty texts are alike."""
    both = merged(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * float(1 << HASH_BITS) / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has, too; 1 if a has none."""
    share = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k) / distinct_shingles(a, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), share))


def printed(a: Column) -> Column:
    """A sketch as text (base 64)."""
    return F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")))


def in_ranges(df: DataFrame, key: str, range_rows: int = 5000, most_ranges: int = 10_000) -> DataFrame:
    """Deal rows into ranges of a numeric key, so that each row can meet the one that follows it.

    Adds ``place`` (the key; null comes first), ``range`` and ``copied``. Each
    range also holds copies of the rows with the next range's first key, and the
    last range those of the first. Only the bounds of ranges reach the driver.
    """
    placed = df.withColumn("place", F.coalesce(F.col(key), F.lit(-(1 << 63))))
    parts = min(most_ranges, df.count() // range_rows + 1)
    cuts = placed.select(F.percentile_approx("place", [i / parts for i in range(1, parts)], 20 * parts)).first()[0] if parts > 1 else []
    cuts = sorted(set(cuts or []))
    # Two short searches for the range in place of one long one.
    step = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[i : i + step] for i in range(0, len(cuts), step)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    below = lambda bounds: F.size(F.filter(bounds, lambda b: b <= F.col("place")))
    if groups:
        coarse = below(longs([g[0] for g in groups]))
        dealt = placed.withColumn("coarse", coarse)
        fine = below(F.get(F.array(*map(longs, groups)), F.col("coarse") - 1))
        dealt = dealt.withColumn("range", F.when(F.col("coarse") == 0, 0).otherwise((F.col("coarse") - 1) * step + fine)).drop("coarse")
    else:
        dealt = placed.withColumn("range", F.lit(0))
    firsts = [tuple(r) for r in dealt.groupBy("range").agg(F.min("place")).orderBy("range").collect()]
    heads = df.sparkSession.createDataFrame([(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "place long, range int")
    copies = placed.join(F.broadcast(heads), "place").withColumn("copied", F.lit(True))
    return dealt.withColumn("copied", F.lit(False)).unionByName(copies)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited text whose second half comes from the next document.

    The last ``floor(n_chars / 2)`` characters give way to as many from the start
    of the next document by ``doc_id`` (after the last, the first). Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (estimated
    resemblance to the edited text and to the next document), one row per row of
    ``docs``. Null texts are empty; rows with equal ids follow by text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = with_sketch(in_ranges(texts, "doc_id").repartition("range"), "text", "sketch")
    order = Window.partitionBy("range").orderBy("copied", "place", "text")
    followed = sketched.select("*", F.lead("text").over(order).alias("next_text"), F.lead("sketch").over(order).alias("next_sketch")).where(~F.col("copied"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    both = with_sketch(followed.withColumn("edited", edited), "edited", "edited_sketch")
    return both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("sketch")).alias("fingerprint"), printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"), resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
