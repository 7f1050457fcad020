"""Repeated passages, found by sorting suffixes with a difference cover.

Every window of ``LENGTH`` bytes names one of its short runs as its anchor, by
hash, so equal windows have equal anchors at equal places. Anchors deal the
suffixes into buckets that are sorted apart. Where an anchor's whole
surroundings recur, so do all its windows. Otherwise the suffixes around the
anchor are sorted: first those at the places of a difference cover, once, with
the lengths of their common prefixes; then the rest, block by block, by the few
bytes before the next cover place and the rank there, which settles long ties.
An anchor with very many surroundings, such as the edge of a common passage,
would fill one task: its windows are dealt one by one, by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import text as tx
from blotter.llm.storage import stored

#: Bytes of a passage; bytes of an anchor; anchors that a window chooses from.
LENGTH, RUN = 100, 20
CHOICE = LENGTH - RUN + 1
#: Every difference modulo 13 is one of two of these.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: One text in SAMPLED tells which anchors are common: those with this many surroundings in the sample, or in a
#: small one with more than one in COMMON_SHARE of all.
SAMPLED, LEAST_COMMON, MOST_UNCOMMON, COMMON_SHARE = 16, 32, 1024, 2048
#: Bits for a position where the smallest hash of a window is sought.
_PLACE_BITS = 24

_ANCHORS = "route long, bucket long, around long, place long, key long, first int, before int, windows int"
_FINDS = "place long, key long, bucket long, first int, before int, windows int, whole boolean"


def anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each run of windows with one anchor: first window, windows, bytes before the anchor, its hash, hash of all bytes."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    if len(data) >= 1 << _PLACE_BITS:  # a very long text goes in parts that share all but one byte of a window
        cut = (1 << _PLACE_BITS) - 1
        parts = [anchors(data[a : a + cut], np.clip(at - a, 0, len(data[a : a + cut]))) for a in range(0, len(data) - LENGTH + 1, cut - LENGTH + 1)]
        starts = range(0, len(data) - LENGTH + 1, cut - LENGTH + 1)
        return tuple(np.concatenate([p[i] + (a if i == 0 else 0) for p, a in zip(parts, starts, strict=True)]) if i < 3 else np.concatenate([p[i] for p in parts]) for i in range(5))
    ends = np.arange(RUN, len(data) + 1)
    hashes = tx.span_hashes(data, ends - RUN, ends)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    wide = 1
    while 2 * wide <= CHOICE:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    least = np.minimum(least[: len(least) - (CHOICE - wide)], least[CHOICE - wide :])
    text_end = np.repeat(at[1:], np.diff(at))[: len(least)]
    windows = np.flatnonzero(np.arange(len(least)) + LENGTH <= text_end)
    chosen = (least[windows] & low).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (windows[1:] != windows[:-1] + 1)][: len(windows)])
    first, count = windows[new], np.diff(np.r_[new, len(windows)])
    before = chosen[new] - first
    around = tx.span_hashes(data, first, first + count + LENGTH - 1)
    return first, count, before, hashes[chosen[new]], tx.mix(around + before.astype(np.uint64))


def _first_of_kind(kinds: list[np.ndarray], order: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A sorting by kind, then order, and which sorted entries are the first of a kind (or the same place again)."""
    by = np.lexsort((*order[::-1], *kinds[::-1]))
    new = np.zeros(len(by), bool)
    new[:1] = True
    for k in kinds:
        new[1:] |= k[by][1:] != k[by][:-1]
    begin = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
    return by, new | np.logical_and.reduce([o[by] == o[begin] for o in order])


def repeated_windows(rows: np.ndarray, first: np.ndarray, windows: np.ndarray, order: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows that an earlier row holds at the same column: columns and their rows.

    ``rows`` are the bytes around anchors, all anchors in one column; row i has
    ``windows[i]`` windows from column ``first[i]`` on.
    """
    width = rows.shape[1]
    padded = np.zeros((len(rows), width + 8 * (LENGTH // 8 + 1)), np.uint8)
    padded[:, :width] = rows
    word = lambda column: np.ascontiguousarray(padded[:, column : column + 8]).view(">u8").ravel().astype(np.uint64)
    rank_at, rank, common = -1, np.zeros(0, np.int64), np.zeros(0, np.int64)
    for column in range(int((first + windows).max(initial=0)) - 1, -1, -1):  # one block of suffixes at a time
        if column % PERIOD in COVER or rank_at < 0:
            sorted_rows = np.lexsort([word(column + i) for i in range(0, LENGTH, 8)][::-1])
            differ = padded[sorted_rows[1:], column : column + LENGTH] != padded[sorted_rows[:-1], column : column + LENGTH]
            common = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
            rank = np.empty(len(rows), np.int64)
            rank[sorted_rows] = np.arange(len(rows))
            rank_at = column
        here = np.flatnonzero((first <= column) & (column < first + windows))
        if len(here) > 1:
            ahead = rank_at - column
            tie = np.r_[0, np.cumsum(common < LENGTH - ahead)][rank[here]]
            head = word(column)[here] >> np.uint64(8 * (8 - ahead)) if ahead else np.zeros(len(here), np.uint64)
            by, new = _first_of_kind([tie, head], [o[here] for o in order])
            again = here[by[~new]]
            yield np.full(len(again), column), again


def _gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    batches = [b for b in batches if len(b)]
    return pa.Table.from_batches(batches).combine_chunks() if batches else None


def single_windows(data: np.ndarray, first: np.ndarray, windows: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """The windows of runs one by one, in the form of ``anchors``, each with hashes of its own bytes for the anchor's."""
    step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    start = np.repeat(first, windows) + step
    hashes = tx.span_hashes(data, np.r_[start, start], np.r_[start + LENGTH, start + LENGTH // 2])
    return start, np.ones(len(start), np.int64), np.repeat(before, windows) - step, hashes[: len(start)], hashes[len(start) :]


def common_anchors(docs: DataFrame) -> np.ndarray:
    """Hashes, in order, of the anchors whose surroundings are too many for one task, judged by a sample of ``docs``.

    They are only dealt differently: what is found does not depend on the sample.
    """

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, at in tx.slices(batch.column(0)):
                _, _, _, bucket, around = anchors(data, at)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(around.view(np.int64))], ["bucket", "around"])

    sample = docs.where(F.pmod(F.xxhash64("place", "key"), F.lit(SAMPLED)) == 0).select("text")
    kinds = sample.mapInArrow(surroundings, "bucket long, around long").distinct().groupBy("bucket").count()
    # All rare anchors make one row, without a hash.
    sums = kinds.groupBy(F.when(F.col("count") >= LEAST_COMMON, F.col("bucket")).alias("bucket")).agg(F.sum("count").alias("n"))
    often = sums.orderBy(F.desc("n")).limit(1 << 16).collect()
    least = min(MOST_UNCOMMON, sum(r["n"] for r in often) // COMMON_SHARE)
    return np.sort(np.array([r["bucket"] for r in often if r["bucket"] is not None and r["n"] >= least], np.int64).view(np.uint64))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Find every passage of ``LENGTH`` bytes that also starts earlier.

    ``docs`` has ``place`` and ``key``, which order the texts, ``text`` without
    nulls, and any other columns. Adds ``spans``: of runs of such passages, the
    ``first`` byte at which one starts and how many start there in a row
    (``windows``); null if there are none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for begin, _, data, at in tx.slices(batch.column(2)):
                found = anchors(data, at)
                many = np.isin(found[3], common)
                if many.any():
                    single = single_windows(data, *(x[many] for x in found[:3]))
                    found = tuple(np.r_[x[~many], y] for x, y in zip(found, single, strict=True))
                first, windows, before, bucket, around = found
                row = np.searchsorted(at, first, "right") - 1
                first = first - at[row]
                place, key = places[begin + row], keys[begin + row]
                # What recurs within the slice goes on alone; of each kind the earliest meets the other slices'.
                by, new = _first_of_kind([bucket, around], [place, key, first])
                route = np.where(new, bucket[by].view(np.int64), tx.mix(around[by] + np.arange(len(by), dtype=np.uint64)).view(np.int64))
                columns = [route, np.where(new, bucket[by].view(np.int64), 0), np.where(new, around[by].view(np.int64), 0), place[by], key[by], first[by].astype(np.int32), np.where(new, before[by], -1).astype(np.int32), windows[by].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["route", "bucket", "around", "place", "key", "first", "before", "windows"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _gathered(batches)
        if table is None:
            return
        bucket, around, place, key, first, before, windows = (table.column(i).to_numpy() for i in range(1, 8))
        known = before < 0
        fresh = np.flatnonzero(~known)
        by, new = _first_of_kind([bucket[fresh], around[fresh]], [place[fresh], key[fresh], first[fresh]])
        by = fresh[by]
        # Kinds of surroundings of an anchor: if there are several, their earliest windows have to be compared.
        kinds = by[new]
        several = np.zeros(len(kinds), bool)
        same = bucket[kinds][1:] == bucket[kinds][:-1]
        several[1:] |= same
        several[:-1] |= same
        whole, part = np.r_[np.flatnonzero(known), by[~new]], kinds[several]
        rows = np.r_[whole, part]
        columns = [place[rows], key[rows], bucket[rows], first[rows], before[rows], windows[rows], np.arange(len(rows)) < len(whole)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "key", "bucket", "first", "before", "windows", "whole"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(batch.schema.get_field_index("wanted"))
            row, want = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy())), wanted.flatten()
            data, at = tx.buffers(batch.column(batch.schema.get_field_index("text")))
            bucket, first, before, windows = (want.field(i).to_numpy() for i in range(4))
            sizes = (windows + LENGTH - 1).astype(np.int64)
            pieces = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(np.r_[0, np.cumsum(sizes)]), pa.py_buffer(tx.ragged(data, at[row] + first, sizes))])
            of = [batch.column(batch.schema.get_field_index(c)).to_numpy()[row] for c in ("place", "key")]
            yield pa.RecordBatch.from_arrays([*map(pa.array, (bucket, *of, first, before, windows)), pieces.cast(pa.binary())], ["bucket", "place", "key", "first", "before", "windows", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _gathered(batches)
        if table is None:
            return
        place, key, first, before, windows = (table.column(i).to_numpy() for i in range(1, 6))
        raw = table.column(6).combine_chunks().cast(pa.large_binary())
        at, flat = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1], np.frombuffer(raw.buffers()[2], np.uint8)
        # Anchors stand in one column, so windows of one kind do, too.
        left = CHOICE - 1 - before
        sizes = np.diff(at)
        rows = np.zeros((len(table), CHOICE - 1 + LENGTH), np.uint8)
        rows[np.repeat(np.arange(len(table)), sizes), np.repeat(left - at[:-1], sizes) + np.arange(at[0], at[-1])] = flat[at[0] : at[-1]]
        for column, row in repeated_windows(rows, left, windows, [place, key, first]):
            columns = [place[row], key[row], (first[row] + column - left[row]).astype(np.int32), np.ones(len(row), np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "key", "first", "windows"])

    names = ["place", "key", "text"]
    common = common_anchors(docs)
    found = docs.select(*names).mapInArrow(find, _ANCHORS).repartition("route").mapInArrow(settle, _FINDS)
    finds = stored(found, "repeats")
    texts = docs.repartition("place", "key")
    wanted = finds.where("not whole").groupBy("place", "key").agg(F.collect_list(F.struct("bucket", "first", "before", "windows")).alias("wanted"))
    # Both joins read all columns, so that the texts are shuffled once for the two of them.
    pieces = texts.join(wanted, ["place", "key"]).mapInArrow(cut, "bucket long, place long, key long, first int, before int, windows int, bytes binary")
    parts = pieces.repartition("bucket").mapInArrow(compare, "place long, key long, first int, windows int")
    spans = finds.where("whole").select("place", "key", "first", "windows").union(parts)
    return texts.join(spans.groupBy("place", "key").agg(F.collect_list(F.struct("first", "windows")).alias("spans")), ["place", "key"], "left")


def merged_spans(spans: pa.ListArray, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of repeated bytes of a text."""
    found = spans[row].values
    if found is None or not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, windows = found.field(0).to_numpy().astype(np.int64), found.field(1).to_numpy()
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + windows + LENGTH - 1)[order])
    new = np.r_[True, starts[1:] > ends[:-1]]
    return starts[new], ends[np.r_[new[1:], True]]


def _ordered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``place`` and ``key``, and no null texts."""
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    return texts.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("key", F.xxhash64("text"))


def _without(data: bytes, begins: np.ndarray, ends: np.ndarray) -> bytes:
    return b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(data)], strict=True))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What is left of every text without the passages that also start earlier.

    Texts are taken as UTF-8 bytes in the order of ``doc_id``. Every byte of a
    passage of ``LENGTH`` bytes that also starts earlier, in a text before or in
    the same one, is removed. Returns per row of ``docs``: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``
    (of the bytes left). Null texts are empty and a null id comes first. Rows
    with equal id and text count as one text and get the same result; those
    with equal ids only are ordered by a hash of the text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, text in enumerate(batch.column(1)):
                data = text.as_buffer().to_pybytes()
                begins, ends = merged_spans(batch.column(2), row)
                out.append((len(data), int((ends - begins).sum()), len(begins), hashlib.sha256(_without(data, begins, ends)).hexdigest()))
            kinds = [pa.int64()] * 3 + [pa.string()]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True))], ["place", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    spans = repeated_spans(_ordered(docs.select("doc_id", "text")).drop("doc_id"))
    found = spans.select("place", "text", "spans").mapInArrow(digest, "place long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return found.select(F.nullif("place", F.lit(-(1 << 63))).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` whose texts have lost the passages that also start earlier (see ``repeat_digests``).

    A character goes only if all its bytes do. Texts without a repeat stay as
    they are, null included; of the columns only ``text`` changes.
    """

    @F.arrow_udf("string")
    def shorten(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for row, text in enumerate(texts):
            data = text.as_buffer().to_pybytes()
            begins, ends = merged_spans(spans, row)
            inner = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
            for i, (a, b) in enumerate(zip(begins.tolist(), ends.tolist(), strict=True)):
                while inner(a):
                    a += 1
                while inner(b):
                    b -= 1
                begins[i], ends[i] = a, b
            out.append(_without(data, begins, ends).decode())
        return pa.array(out, pa.string())

    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    whole = docs.select("doc_id", "text", F.struct(F.col("text").isNull().alias("none"), *rest).alias("rest"))
    found = repeated_spans(_ordered(whole))
    text = F.when(F.col("rest.none"), None).when(F.col("spans").isNull(), F.col("text")).otherwise(shorten("text", "spans")).alias("text")
    columns = {c: F.col("rest").getField(c).alias(c) for c in rest} | {"doc_id": F.col("doc_id"), "text": text}
    return found.select(*[columns[c] for c in docs.columns])
