"""Document quality by ordinal regression on graded ratings.

A cumulative-link model gives all grades one weight per hashed text feature and
an ordered threshold between neighbouring grades, so that every rating teaches
the same scale. It yields the expected grade and the probability of at least a
given grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import text as tx

#: Weights, as a power of two.
BITS = 18


#: Steps in which shares of a text's characters and words are told apart.
STEPS = 12


def _shares(data: np.ndarray, at: np.ndarray, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Traits of the whole text, in steps: capitals and symbols by character, repeated words by word."""
    n, size = len(at) - 1, np.maximum(np.diff(at), 1)
    text_of = np.repeat(np.arange(n), np.diff(at))
    capital = np.bincount(text_of, (data >= 65) & (data <= 90), n) / size
    symbol = np.bincount(text_of, tx.NOT_ALPHANUMERIC[data] & ~tx.WHITE_SPACE[data], n) / size
    count = np.maximum(np.bincount(rows, minlength=n), 1)
    order = np.lexsort((words, rows))
    again = np.r_[False, (words[order][1:] == words[order][:-1]) & (rows[order][1:] == rows[order][:-1])] if len(words) else np.zeros(0, bool)
    repeated = np.bincount(rows[order], again, n) / count
    length = np.log2(count).astype(np.int64)
    step = lambda x: np.minimum((np.sqrt(x) * STEPS).astype(np.int64), STEPS - 1)
    return np.stack([step(capital), STEPS + step(symbol), 2 * STEPS + length * STEPS + step(repeated)], axis=1)


def text_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text and their rows: words, their first and last letters, and traits of the whole text."""
    starts, ends, rows = tx.word_spans(data, at, tx.WHITE_SPACE)
    low = tx.LOWER[data]
    words = tx.span_hashes(low, starts, ends)
    traits = _shares(data, at, words, rows)
    heads, tails = ~tx.span_hashes(low, starts, np.minimum(ends, starts + 5)), tx.mix(tx.span_hashes(low, np.maximum(starts, ends - 3), ends))
    hashes = np.concatenate([words, heads, tails, tx.mix(traits.ravel().astype(np.uint64) + np.uint64(1))])
    rows = np.concatenate([rows, rows, rows, np.repeat(np.arange(len(traits)), traits.shape[1])])
    keys = np.unique((rows.astype(np.uint64) << np.uint64(BITS)) | (hashes >> np.uint64(64 - BITS)))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int32), (keys >> np.uint64(BITS)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """``P(grade >= j) = sigmoid(weights . features - thresholds[j - 1])`` with rising thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each of n texts."""
        score = np.bincount(rows, self.weights[features], n)
        return _sigmoid(score[:, None] - self.thresholds)

    @classmethod
    def fit(cls, texts: list[np.ndarray], grades: np.ndarray, levels: int, epochs: int = 12, rate: float = 0.05, sparse: float = 1e-3, seed: int = 3) -> OrdinalModel:
        """Maximum likelihood by adaptive gradient steps over small batches of the texts' features."""
        rng, size = np.random.default_rng(seed), 1 << BITS
        share = np.array([(grades >= j).mean() for j in range(1, levels)]).clip(1e-3, 1 - 1e-3)
        weights, thresholds = np.zeros(size), np.maximum.accumulate(-np.log(share / (1 - share)))
        seen, seen_t = np.full(size, 1e-6), np.full(levels - 1, 1e-6)
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 64)):
                features, rows = np.concatenate([texts[i] for i in batch]), np.repeat(np.arange(len(batch)), [len(texts[i]) for i in batch])
                score, y = np.bincount(rows, weights[features], len(batch)), grades[batch]
                # P(y) = above(y) - above(y + 1), where above(0) is 1 and above(levels) is 0
                above = np.c_[np.ones(len(batch)), _sigmoid(score[:, None] - thresholds), np.zeros(len(batch))]
                slope, i = above * (1 - above), np.arange(len(batch))
                p = np.maximum(above[i, y] - above[i, y + 1], 1e-9)
                pull = (slope[i, y] - slope[i, y + 1]) / p
                used, where = np.unique(features, return_inverse=True)
                step = np.bincount(where, pull[rows]) / len(batch)
                seen[used] += step * step
                pace = rate / np.sqrt(seen[used])
                moved = weights[used] + pace * step
                weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparse, 0)  # without a steady pull, a weight stays 0
                push = np.array([((y == j) * slope[:, j] / p - (y == j - 1) * slope[:, j] / p).sum() for j in range(1, levels)]) / len(batch)
                seen_t += push * push
                thresholds = np.maximum.accumulate(thresholds - rate * push / np.sqrt(seen_t))
        return cls(weights, thresholds)


def rated_texts(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """About ``sample_rows`` documents with a grade: 0 toxic, 1 poor, 2 good.

    Of several labels of a document the worst counts. Without a usable label a
    document has no grade. The sample follows a hash of the id.
    """
    toxic, quality = F.max("toxic"), F.min("quality")
    grade = F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)
    graded = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(grade.alias("grade")).where(F.col("grade").isNotNull())
    share = sample_rows / max(1, graded.count())
    few = graded.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    return docs.select("doc_id", "text").join(few, "doc_id").select("text", "grade")


def fit_quality(rated: DataFrame, levels: int = 3) -> OrdinalModel | None:
    """Fit a model to a bounded table of ``text`` and ``grade``; None if it has no rows."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            for begin, end, data, at in tx.slices(batch.column(0)):
                ids, rows = text_features(data, at)
                found += [x.tobytes() for x in np.split(ids, np.searchsorted(rows, np.arange(1, end - begin)))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["grade", "features"])

    table = rated.select("text", "grade").mapInArrow(features, "grade int, features binary").toArrow().sort_by([("grade", "ascending"), ("features", "ascending")])
    if not len(table):
        return None
    return OrdinalModel.fit([np.frombuffer(x.as_py(), np.int32) for x in table.column("features")], table.column("grade").to_numpy(), levels)


def tail_probabilities(model: OrdinalModel):
    """A column function: for a text, the probabilities of at least grade 1, 2, ...; a null text is empty."""
    levels = len(model.thresholds)

    @F.arrow_udf("array<double>")
    def tails(texts: pa.Array) -> pa.Array:
        out = [np.zeros((0, levels))]
        for begin, end, data, at in tx.slices(texts):
            out.append(model.tails(*text_features(data, at), end - begin))
        flat = np.concatenate(out)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * levels), pa.array(flat.ravel()))

    return tails


def grade_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> DataFrame:
    """Grade every text, learning from about ``sample_rows`` labelled documents.

    Returns, one row per row of ``docs``: ``doc_id``, ``expected_grade`` (0 to 2),
    ``not_toxic`` and ``good`` (probabilities of at least grade 1 and 2) and
    ``kept`` (a good grade is the likelier). Without labels nothing is known:
    the numbers are null and every document is kept.
    """
    model = fit_quality(rated_texts(docs, labels, sample_rows))
    if model is None:
        unknown = [F.lit(None).cast("double").alias(c) for c in ("expected_grade", "not_toxic", "good")]
        return docs.select("doc_id", *unknown, F.lit(True).alias("kept"))
    graded = docs.select("doc_id", tail_probabilities(model)("text").alias("tails"))
    return graded.select(
        "doc_id", (F.col("tails")[0] + F.col("tails")[1]).alias("expected_grade"),
        F.col("tails")[0].alias("not_toxic"), F.col("tails")[1].alias("good"), (F.col("tails")[1] >= 0.5).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> DataFrame:
    """Rows of ``docs`` whose text ``grade_documents`` would keep, with all their columns."""
    model = fit_quality(rated_texts(docs, labels, sample_rows))
    return docs if model is None else docs.where(tail_probabilities(model)("text")[1] >= 0.5)
