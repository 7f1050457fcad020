"""Byte-level BPE encoding and decoding by a pair occurrence index.

Texts are cut at white space into pieces that the tokenizer's split pattern
never joins. The distinct new pieces of a batch are encoded together: an index
maps each adjacent pair to all its positions, the merge ranks in use are
applied in ascending order, each at all its positions at once, and only the
lists of the pairs beside a merge change. Known pieces are looked up.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from blotter.llm import text as tx

#: How byte-level tokenizers of this family split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Pieces remembered by a worker; beyond it the memory starts anew.
KNOWN_PIECES = 1_500_000


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for a vocabulary file of the tokenizers library (its JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        content = [b""] * self.size
        for token, i in vocab.items():
            content[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            content[i] = token
        self.token_bytes = np.frombuffer(b"".join(content), np.uint8)
        self.token_sizes = np.array([len(x) for x in content])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left, self.right, self.made = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]).reshape(-1, 3).T.copy()
        pairs = self.left * self.size + self.right
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = np.r_[pairs[self.pair_ranks], np.iinfo(np.int64).max]
        self.pair_ranks = np.r_[self.pair_ranks, -1]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a * self.size + b
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each; no word is empty."""
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        n, first = len(symbols), np.cumsum([0, *map(len, words)])
        symbols = np.r_[symbols, -1]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[first[1:] - 1], before[first[:-1]], after[n] = n, n, n
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = self._ranks(symbols[places], symbols[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, a, b in zip(ranks[np.r_[0, cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(ranks)], strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[a:b])

        add(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            places = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            a, b = self.left[rank], self.right[rank]
            places = places[(symbols[places] == a) & (symbols[after[places]] == b)]
            if a == b and len(places) > 1:  # of overlapping pairs the leftmost merges first
                taken, free = -1, []
                for place, following in zip(places.tolist(), after[places].tolist(), strict=True):
                    if place != taken:
                        free.append(place)
                        taken = following
                places = np.array(free)
            if not len(places):
                continue
            gone = after[places]
            symbols[places], symbols[gone] = self.made[rank], -2
            after[places] = after[gone]
            before[after[places]] = places
            left = before[places]
            near = np.concatenate([left[left < n], places[after[places] < n]])
            add(np.unique(near) if len(near) > 1 else near)
        alive = symbols[:n] >= 0
        return symbols[:n][alive].astype(np.int32), np.add.reduceat(alive, first[:-1], dtype=np.int64)

    def _pieces(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Starts of the pieces: rows, white space after other characters, and special tokens."""
        padded = np.r_[np.zeros(2, np.uint8), data]
        space = tx.WHITE_SPACE[padded]
        # last bytes of white space beyond ASCII; where in doubt, the piece goes on
        last = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
        before_last = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
        start = space[2:] & ~space[1:-1] & ~(last[padded[1:-1]] & before_last[padded[:-2]])
        start[at[:-1][at[:-1] < len(data)]] = True
        for token in self.special:
            raw, k = data.tobytes(), -1
            while (k := raw.find(token, k + 1)) >= 0:
                if np.searchsorted(at, k, "right") == np.searchsorted(at, k + len(token) - 1, "right"):
                    start[k] = True
                    start[k + 1 : k + len(token)] = False
                    start[k + len(token) : k + len(token) + 1] = True
                    k += len(token) - 1
        return np.flatnonzero(start)

    def _learn(self, pieces: list[bytes], keys: np.ndarray) -> None:
        words: dict[bytes, int] = {}
        parts, counts = [], []
        for piece in pieces:
            found = [piece] if piece in self.special else [x.encode() for x in SPLIT.findall(piece.decode())]
            counts.append(len(found))
            parts += [words.setdefault(x, len(words)) for x in found]
        ids, sizes = self.merge(list(words))
        for token, i in self.special.items():
            if token in words:  # stands only for the whole token: its characters never form one word of the split pattern
                k = words[token]
                a = int(sizes[:k].sum())
                ids, sizes[k] = np.r_[ids[:a], np.int32(i), ids[a + sizes[k] :]], 1
        starts = np.cumsum(sizes) - sizes
        parts = np.array(parts)
        of = np.repeat(np.arange(len(pieces)), counts)
        new_sizes = np.bincount(of, sizes[parts], len(pieces)).astype(np.int64)
        new_starts = len(self.ids) + np.cumsum(new_sizes) - new_sizes
        self.ids = np.r_[self.ids, tx.ragged(ids, starts[parts], sizes[parts])]
        keys = np.r_[self.keys, keys]
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.sizes = keys[order], np.r_[self.starts, new_starts][order], np.r_[self.sizes, new_sizes][order]

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode a text column, slice by slice: the ids end to end, and where each text's ids begin and end."""
        if len(self.keys) > KNOWN_PIECES:
            self._forget()
        parts, new_keys, new_pieces = [], [np.zeros(0, np.uint64)], []
        for _, _, data, at in tx.slices(column):
            starts = self._pieces(data, at)
            ends = np.r_[starts[1:], len(data)][: len(starts)]
            keys, first, which = np.unique(tx.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            parts.append((keys, which.astype(np.int32), np.searchsorted(starts, at, "left")))
            unknown = ~np.isin(keys, self.keys, assume_unique=True)
            new, raw = first[unknown], data.tobytes()
            new_keys.append(keys[unknown])
            new_pieces += [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        keys, first = np.unique(np.concatenate(new_keys), return_index=True)
        if len(keys):
            self._learn([new_pieces[i] for i in first.tolist()], keys)
        for keys, which, cuts in parts:
            entry = np.searchsorted(self.keys, keys)[which]
            sizes = self.sizes[entry]
            yield tx.ragged(self.ids, self.starts[entry], sizes).astype(np.uint32), np.r_[0, np.cumsum(sizes)][cuts]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return tx.ragged(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes()


_loaded: dict[str, ByteBpe] = {}


def shared_bpe(vocabulary: str) -> ByteBpe:
    """The worker's encoder for a vocabulary; later tasks of the worker use it again."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteBpe(vocabulary)
    return _loaded[key]


def encode_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode every text and decode it again; one row per row of ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text). A
    null text counts as empty; other columns are not read.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared_bpe(vocabulary.value)
        for batch in batches:
            sizes, ids_sha, text_sha = [], [], []
            for ids, cuts in bpe.encode(batch.column(1)):
                text = memoryview(bpe.decode(ids))
                ends = np.r_[0, np.cumsum(bpe.token_sizes[ids])][cuts].tolist()
                cuts = cuts.tolist()
                for a, b, c, d in zip(cuts, cuts[1:], ends, ends[1:], strict=False):
                    sizes.append(b - a)
                    ids_sha.append(hashlib.sha256(ids[a:b]).hexdigest())
                    text_sha.append(hashlib.sha256(text[c:d]).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
