"""Documents joined by the Jaccard similarity of their word n-grams, with PartEnum signatures.

Sets alike enough differ in a bounded number of n-grams, at most ``k`` for sizes
up to a given one. The hash range of all n-grams is cut into ``k / 2`` groups
and a few more, so in some groups such sets differ once at most. Each group has
three parts; every two of them give a signature, and one difference leaves one
of the three signatures equal. Bands of sizes have a ``k`` of their own: a set
signs for its own band and the next, where it meets larger sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from blotter.llm import text as tx
from blotter.llm.similar_sets import Keys, linked_sets

#: Groups that give signatures. Larger sets are cut into more groups than this, half of which are equal in alike sets:
#: all but one in 10^9 pairs that differ as much as allowed agree in these already (fewer groups: all pairs do).
GROUPS = 28
#: The parts of a group whose n-grams make up each of its signatures.
PAIRS_OF_PARTS = ((0, 1), (0, 2), (1, 2))


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Upper ends of the size bands up to ``largest`` and one more; sets of ``percent`` similarity are at most one band apart."""
    ends = [1]
    while len(ends) < 2 or ends[-2] < largest:
        ends.append(max(ends[-1] + 1, 100 * ends[-1] // percent))
    return np.array(ends)


def signatures(percent: int) -> Keys:
    """Signatures of which two different sets of ``percent`` similarity or more share at least one."""

    def sign(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        size = np.bincount(rows, minlength=n)
        ends = size_bands(percent, int(size.max(initial=1)))
        found, owner = [], []
        for ahead in (0, 1):
            band = np.searchsorted(ends, size) + ahead
            k = 2 * ends[band] * (100 - percent) // (100 + percent)
            cuts = np.where((size > 0) & (k > 0), k // 2 + 2 + k // 16, 0)
            groups = np.minimum(cuts, GROUPS)
            # n-grams are in order of their hashes, so those of a part stand together
            part = ((hashes >> np.uint64(32)) * (3 * cuts[rows]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            used = part < 3 * groups[rows]
            first = np.cumsum(3 * groups) - 3 * groups
            edges = np.searchsorted((first[rows] + part)[used], np.arange(3 * groups.sum() + 1))
            total = np.r_[np.uint64(0), np.cumsum(tx.mix(hashes[used]))]
            sums, held = (total[edges[1:]] - total[edges[:-1]]).reshape(-1, 3), np.diff(edges).reshape(-1, 3)
            row = np.repeat(np.arange(n), groups)
            number = np.arange(len(row)) - np.repeat(np.cumsum(groups) - groups, groups)
            base = tx.mix((band[row] << 32 | number << 2).astype(np.uint64))
            keys = np.stack([tx.mix(tx.mix(base + np.uint64(i) + sums[:, a]) + sums[:, b]) for i, (a, b) in enumerate(PAIRS_OF_PARTS)], axis=1)
            empty = np.stack([held[:, a] + held[:, b] == 0 for a, b in PAIRS_OF_PARTS], axis=1)
            # Signatures without n-grams say little. They count only for a set that could agree with another in these alone.
            agreeing = 3 * cuts - 2 * np.minimum(k, cuts) - np.clip(k - cuts, 0, cuts)
            needed = (np.bincount(row, empty.sum(axis=1), n) >= agreeing) & (groups == cuts)
            kept = ~empty | needed[row][:, None]
            found.append(keys[kept])
            owner.append(np.repeat(row, 3)[kept.ravel()])
        owners = np.concatenate(owner)
        return np.concatenate(found)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=n)

    return sign


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents linked by sets of ``width``-word n-grams whose similarity is ``percent`` or more.

    Words are split at white space, ASCII in lower case; a document with fewer
    words has them all as its one n-gram. Returns per row of ``docs``:
    ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id`` (the
    smallest id it reaches by links, itself included). Null and blank texts have
    an empty set and link with nothing. Rows that share an id are one document;
    a row without an id has no component.
    """
    return linked_sets(docs, width, percent, signatures(percent))
