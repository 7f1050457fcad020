"""Scoring texts with an interpolated bigram model (deleted interpolation).

Maximum-likelihood estimates of a word given the one before, of the word alone
and of any word are mixed. The weights depend on how often the context was seen
and are learned by expectation-maximisation on documents whose counts are left
out of the estimates. Documents are dealt into blocks; a block asks once for the
count of each distinct n-gram, the parts of the model add up all blocks' counts
and answer in the same order, so neither side ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import text as tx
from blotter.llm.storage import stored

#: Text in a block, in bytes; one fold in FOLDS is held out, and fold HELD teaches the weights.
BLOCK_BYTES, FOLDS, HELD = 6 << 20, 10, 1
_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)
_NO_ID = -(1 << 63)
_PACKED = "block long, ids binary, folds binary, sizes binary, texts binary"


def _planes(x: np.ndarray) -> bytes:
    """Integers byte by byte of equal weight, which compresses the many high zeros."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _from_planes(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).ravel()


class Tokens(NamedTuple):
    """The tokens of a block: keys of the word, its context and both; the document of each; ids and folds of documents."""

    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray
    doc: np.ndarray
    ids: np.ndarray
    folds: np.ndarray

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys of words and pairs, and where each word, then each pair, stands among them."""
        return np.unique(np.r_[self.word, self.pair], return_inverse=True)


def _tokens(block: pa.Table) -> Tokens:
    parts, ids, folds, docs = [], [], [], 0
    for i in range(len(block)):
        id_, fold, sizes, texts = (block.column(c)[i].as_py() for c in ("ids", "folds", "sizes", "texts"))
        at = np.r_[0, np.cumsum(np.frombuffer(sizes, np.int64))]
        data = np.frombuffer(zstandard.decompress(texts), np.uint8)
        words, rows = tx.word_hashes(data, at)
        n = len(at) - 1
        # every document ends with an end, and its first token follows a start
        rows, words = np.r_[rows, np.arange(n)], np.r_[words, np.full(n, _END)]
        by = np.argsort(rows, kind="stable")
        rows, words = rows[by], words[by] & ~np.uint64(1)
        context = np.r_[_START & ~np.uint64(1), words[:-1]][: len(words)]
        context[np.r_[True, rows[1:] != rows[:-1]][: len(rows)]] = _START & ~np.uint64(1)
        parts.append((words, context, tx.mix(context + tx.mix(words)) | np.uint64(1), rows + docs))
        ids.append(np.frombuffer(id_, np.int64))
        folds.append(np.frombuffer(fold, np.uint8))
        docs += n
    return Tokens(*(np.concatenate(c) for c in zip(*parts, strict=True)), np.concatenate(ids), np.concatenate(folds))


def _blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Documents packed by block. Those that teach the weights have blocks of their own, from ``blocks`` on."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = tx.buffers(batch.column(1))
            ids, folds, dealt = batch.column(0).to_numpy(), batch.column(2).to_numpy(), batch.column(3).to_numpy()
            out = []
            for block in np.unique(dealt):
                rows = np.flatnonzero(dealt == block)
                sizes = at[rows + 1] - at[rows]
                texts = zstandard.compress(tx.ragged(data, at[rows], sizes).tobytes(), 3)
                out.append((int(block), ids[rows].tobytes(), folds[rows].astype(np.uint8).tobytes(), sizes.tobytes(), texts))
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, [pa.int64(), *[pa.binary()] * 4], strict=True)], ["block", "ids", "folds", "sizes", "texts"])

    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(HELD + 1))
    any_block = lambda n: F.pmod(F.xxhash64("doc_id", "text"), F.lit(n))
    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), "text", fold.alias("fold"), F.when(fold == HELD, blocks + any_block(blocks // FOLDS + 1)).otherwise(any_block(blocks)).alias("block"))
    return rows.mapInArrow(pack, _PACKED)


def _count_table(packed: DataFrame, parts: int) -> DataFrame:
    """For each block and part of the model, the counts of the block's keys in their order, and sums over the part."""

    def ask(block: pa.Table) -> pa.Table:
        tokens = _tokens(block)
        keys, at = tokens.keys()
        fold = np.tile(tokens.folds[tokens.doc], 2)
        main = np.bincount(at[(fold != 0) & (fold != HELD)], minlength=len(keys)).astype(np.uint32)
        held = np.bincount(at[fold == HELD], minlength=len(keys)).astype(np.uint32)
        part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(part, np.arange(parts + 1))
        spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        number = block.column("block")[0].as_py()
        return pa.table({
            "part": pa.array([p for p, _, _ in spans], pa.int64()), "block": pa.array([number] * len(spans), pa.int64()),
            "keys": pa.array([_planes(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in spans], pa.binary()),
            "main": pa.array([_planes(main[a:b]) for _, a, b in spans], pa.binary()), "held": pa.array([_planes(held[a:b]) for _, a, b in spans], pa.binary()),
        })

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(_from_planes(x.as_py(), np.uint64), dtype=np.uint64) for x in asked.column("keys")]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = lambda name: np.bincount(at, np.concatenate([_from_planes(x.as_py(), np.uint32) for x in asked.column(name)]), len(distinct)).astype(np.int64)
        main, word = total("main"), distinct & np.uint64(1) == 0
        every = main + total("held")
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        n = len(asked)
        once = lambda x: pa.array([int(x), *[0] * (n - 1)], pa.int64())
        return pa.table({
            "part": asked.column("part"), "block": asked.column("block"),
            "main": pa.array([_planes(main[i].astype(np.uint32)) for i in np.split(at, cuts)], pa.binary()),
            "every": pa.array([_planes(every[i].astype(np.uint32)) for i in np.split(at, cuts)], pa.binary()),
            "main_tokens": once(main[word].sum()), "main_kinds": once((main[word] > 0).sum()), "tokens": once(every[word].sum()), "kinds": once((every[word] > 0).sum()),
        })

    asked = packed.groupBy("block").applyInArrow(ask, "part long, block long, keys binary, main binary, held binary")
    return asked.groupBy("part").applyInArrow(answer, "part long, block long, main binary, every binary, main_tokens long, main_kinds long, tokens long, kinds long")


def _estimates(block: pa.Table, answers: pa.Table, column: str, all_tokens: int) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens with the count of the word, the frequency class of the context, and the estimates by pair and by word."""
    tokens = _tokens(block)
    keys, at = tokens.keys()
    answers = answers.sort_by("part")
    counts = np.concatenate([_from_planes(x.as_py(), np.uint32) for x in answers.column(column)]).astype(np.float64)
    word, pair = counts[at[: len(tokens.word)]], counts[at[len(tokens.word) :]]
    # A word is a context as often as it is a token; the start, as there are ends.
    seen = np.searchsorted(keys, np.where(tokens.context == (_START & ~np.uint64(1)), _END & ~np.uint64(1), tokens.context))
    context = counts[seen]
    level = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)
    return tokens, word, level, pair / np.maximum(context, 1), word / max(all_tokens, 1)


def learn_weights(level: np.ndarray, pair: np.ndarray, word: np.ndarray, flat: float, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Weights of the three estimates for each frequency class, by expectation-maximisation."""
    levels = 66
    weights = np.full((levels, 3), 1 / 3)
    estimates = np.stack([pair, word, np.full(len(pair), flat)], axis=1)
    for _ in range(rounds):
        share = weights[level] * estimates
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(level, share[:, i], levels) for i in range(3)], axis=1) + [0.1, 1, 1]
        weights = sums / sums.sum(axis=1, keepdims=True)
    # The counts that the weights are used with are larger: a context may then be in a class that no token taught.
    taught = np.bincount(level, n, levels) > 0
    if taught[1:].any():
        seen = 1 + np.flatnonzero(taught[1:])
        nearest = seen[np.abs(np.arange(levels)[:, None] - seen).argmin(axis=1)]
        weights = weights[np.where(taught, np.arange(levels), nearest)]
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]  # without a context there is no estimate by pair
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model of the documents that are not held out.

    Tokens are words, split at white space, ASCII in lower case, and one end per
    text. A document is held out if crc32 of its id is divisible by ``FOLDS``.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (single words with 0.1 added to
    each count) and ``score``, one row per row of ``docs``. Null texts are
    empty; a row without an id is never held out.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    packed = _blocks(docs, blocks)
    answers = stored(_count_table(packed, blocks), "language-model")
    sums = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("main_tokens", "main_kinds", "tokens", "kinds")]).first()

    def tally(block: pa.Table, found: pa.Table) -> pa.Table:
        _, _, level, pair, word = _estimates(block, found, "main", sums["main_tokens"])
        # Estimates in steps of a quarter of a doubling; -1 stands for none.
        step = lambda p: np.where(p > 0, np.round(-4 * np.log2(np.maximum(p, 1e-300))).astype(np.int64), -1)
        kinds, n = np.unique(np.stack([level, step(pair), step(word)]), axis=1, return_counts=True)
        return pa.table(dict(zip(("level", "pair", "word", "n"), map(pa.array, (*kinds, n)), strict=True)))

    held = _blocks(docs.where(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD), blocks)
    tallied = held.groupBy("block").cogroup(answers.where(F.col("block") >= blocks).select("part", "block", "main").groupBy("block")).applyInArrow(tally, "level long, pair long, word long, n long")
    # Classes and steps bound the rows that reach the driver.
    level, pair, word, n = (np.array(c) for c in tallied.groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).toArrow().columns)
    chance = lambda step: np.where(step < 0, 0.0, 2.0 ** (-step / 4))
    weights = learn_weights(level.astype(np.int64), chance(pair), chance(word), 1 / (sums["main_kinds"] + 1), n)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        tokens, count, level, pair, word = _estimates(block, found, "every", sums["tokens"])
        mixed = weights[level, 0] * pair + weights[level, 1] * word + weights[level, 2] / (sums["kinds"] + 1)
        base = (count + 0.1) / (sums["tokens"] + 0.1 * (sums["kinds"] + 1))
        by_doc = lambda x: np.bincount(tokens.doc, x, len(tokens.ids))
        return pa.table({
            "id": pa.array(tokens.ids), "held_out": pa.array(tokens.folds == 0), "n_tokens": pa.array(by_doc(None).astype(np.int64)),
            "n_known": pa.array(by_doc(count > 0).astype(np.int64)), "base_score": pa.array(by_doc(np.log10(base))), "score": pa.array(by_doc(np.log10(mixed))),
        })

    scored = packed.groupBy("block").cogroup(answers.select("part", "block", "every").groupBy("block")).applyInArrow(score, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(sums["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")
