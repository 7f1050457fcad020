"""Stretches of a text that repeat themselves, found word by word.

Words that equal those ``lag`` words earlier lie on a diagonal of the text laid
against itself. For each word the match lengths of the lags active at it grow by
one; a lag that the word does not continue ends, and if it was long enough it is
a run. A word's active lags are few: for contexts of 16, 32, 64 and more words up
to it, only the nearest earlier place counts, and only if it is no further away
than the context is long. That is exact. If a context as long as a run's period
also stood nearer, the run would have a smaller period; so the nearest place is
one period away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import text as tx

#: The shortest run in words, and in periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Every run has at least so many words that equal those one period earlier.
CONTEXT = min(max(MIN_WORDS - period, (MIN_PERIODS - 1) * period) for period in range(1, MIN_WORDS))

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def recurrences(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words whose context stands nearby before: their numbers in order, how many words earlier, the context's width."""
    found = [(np.zeros(0, np.int64),) * 3]
    size = np.bincount(rows)
    place = np.arange(len(words)) - (np.cumsum(size) - size)[rows]
    context, width = tx.mix(words + rows.astype(np.uint64)), 1
    live = np.ones(len(size), bool)
    while live.any():
        if width >= CONTEXT:
            at = np.flatnonzero((place >= width - 1) & live[rows])
            at = at[np.argsort(context[at], kind="stable")]
            again = context[at[1:]] == context[at[:-1]]
            word, lag = at[1:][again], np.diff(at)[again]
            near = (lag <= width) & ((lag > width // 2) | (width == CONTEXT))
            found.append((word[near], lag[near], np.full(near.sum(), width)))
            live = (np.bincount(rows[word], minlength=len(size)) > 0) & (size > MIN_PERIODS * width)
        context = np.r_[context[:width], tx.mix(context[width:] + tx.mix(context[:-width] + np.uint64(width)))]
        width *= 2
    word, lag, widths = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(word, kind="stable")
    return word[order], lag[order], widths[order]


def runs(recurring: Iterable[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """First word, length and period of every run, as soon as it ends.

    ``recurring`` holds (word number, lag, context width) in the order of the
    words: the word and its context also stand ``lag`` words earlier.
    """
    active: dict[int, int] = {}
    grown: dict[int, int] = {}
    here = -1

    def ended(lags: dict[int, int], end: int) -> Iterator[tuple[int, int, int]]:
        for lag, matched in lags.items():
            if matched + lag >= max(MIN_WORDS, MIN_PERIODS * lag):
                yield end - matched - lag, matched + lag, lag

    for word, lag, width in recurring:
        if word != here:
            yield from ended({k: n for k, n in active.items() if k not in grown}, here)
            active, grown = grown, {}
            if word != here + 1:
                yield from ended(active, here + 1)
                active = {}
            here = word
        grown[lag] = active.get(lag, width - 1) + 1
    yield from ended({k: n for k, n in active.items() if k not in grown}, here)
    yield from ended(grown, here + 1)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """The texts made of the given words of n rows, with one space between words."""
    inner = np.r_[rows[1:] == rows[:-1], False][: len(rows)]
    sizes = ends - starts + inner
    out = tx.ragged(np.r_[data, np.uint8(32)], starts, sizes)
    out[np.cumsum(sizes)[inner] - 1] = 32
    edges = np.r_[0, np.cumsum(np.bincount(rows, sizes, n).astype(np.int64))]
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(edges), pa.py_buffer(out))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its runs, and its text with each run cut down to one period.

    Words are split at white space. A run is a stretch of at least 24 words and
    three times its smallest period that no neighbouring word continues. Returns
    ``doc_id``, ``n_words``, ``runs`` (``start`` from word 0, ``length`` and
    ``period``, ordered by start, then period) and ``text``: the words that no run
    has after its first period, joined by one space. Null and blank texts have no
    words, no runs and an empty text. Rows are handled one by one, whether ids
    repeat or are null.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, at in tx.slices(batch.column(1)):
                n = end - begin
                starts, ends, rows = tx.word_spans(data, at, tx.WHITE_SPACE)
                found = np.array(sorted(((s, p, m) for s, m, p in runs(zip(*(x.tolist() for x in recurrences(tx.span_hashes(data, starts, ends), rows)), strict=True)))), np.int64).reshape(-1, 3)
                first, period, length = found.T
                # one more for each run that has the word after its first period
                inside = np.zeros(len(rows) + 1, np.int64)
                np.add.at(inside, first + period, 1)
                np.add.at(inside, first + length, -1)
                kept = np.cumsum(inside[:-1]) == 0
                size = np.bincount(rows, minlength=n)
                owner = rows[first]
                edges = pa.array(np.r_[0, np.cumsum(np.bincount(owner, minlength=n))].astype(np.int32))
                parts = [pa.array(x) for x in (first - (np.cumsum(size) - size)[owner], length, period)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], pa.array(size), pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(parts, fields=list(_RUNS.value_type))), _joined(data, starts[kept], ends[kept], rows[kept], n).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "text"],
                )

    return docs.select("doc_id", "text").mapInArrow(collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of each text (see ``collapse_runs``), its most repetitive run, and digests of all runs and of what is left.

    The most repetitive run has the greatest ``length / period``, compared as
    exact fractions, the first of equal ones; texts without runs have nulls.
    """
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    best = F.reduce("runs", F.get("runs", F.lit(0)), more)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
