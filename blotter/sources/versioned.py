"""Keyed tables kept as immutable folders, each holding the changes of a run of batches.

A writer never changes a folder it has finished. The changes of batch ``n`` go
to ``batches=d<n>-<n>-<pieces>-<token>``; several batches merged into one, to
``batches=v<first>-<last>-<pieces>-<token>``. Spark's job commit marks either complete
with a ``_SUCCESS`` file, and incomplete folders are ignored. The table is the
fewest complete folders that hold all batches, merged by a max (or min) per key:

* a batch writes only its own rows, not the whole table;
* a job that stops halfway through a write leaves the previous state in
  force, and a replayed batch adds rows that the merge collapses again;
* :meth:`VersionedTable.settle` merges the last 10 batches after every tenth,
  the last 100 after every hundredth and so on. A row is so rewritten once for
  each digit of the number of batches, however large the table is, and a
  reader finds few folders;
* every folder is split into pieces by a hash of the key, and a lookup reads
  only the pieces in which its keys can be.

Keyed tables merge by the greatest (or least) ``order`` per key; count tables
(``pick='sum'``) hold signed count changes and merge by a sum per key. A
batch counts once however often it was replayed, and :meth:`VersionedTable.read`
can return the table as of an earlier batch, so a replayed batch sees exactly
the state its first attempt saw.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from blotter.operators.versions import earliest_per_key, latest_per_key

#: Columns that stand in the names of folders, not in the table: a folder's batches, and the piece by which it is split.
BATCHES, PIECE = "batches", "key_piece"


class Folder(NamedTuple):
    """A complete folder: the batches it holds, in how many pieces, and where."""

    first: int
    last: int
    pieces: int
    path: str
    merged: bool


def covering(folders: list[Folder], as_of: int | None = None) -> list[Folder]:
    """The fewest of ``folders`` that hold every batch up to ``as_of`` once, oldest first."""
    found: list[Folder] = []
    for folder in sorted(folders, key=lambda f: (-f.last, f.first, f.path)):
        if (as_of is None or folder.last <= as_of) and (not found or folder.last < found[-1].first):
            found.append(folder)
    return found[::-1]


class VersionedTable:
    """A keyed table made of folders of changes.

    ``pieces`` applies to a new table; one that exists keeps its own number.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        pick: str = "latest",
        pieces: int = 16,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.keys = list(keys)
        self.order = list(order)
        self.mode = pick
        self.pick = earliest_per_key if pick == "earliest" else latest_per_key
        self.new_pieces = pieces
        self._made: set[str] = set()

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path, path.getFileSystem(conf)

    def folders(self) -> list[Folder]:
        """All complete folders, merged or not, in no order."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            kind, numbers = name[len(BATCHES) + 1:][:1], name[len(BATCHES) + 2:].split("-")[:3]
            if not name.startswith(f"{BATCHES}=") or len(numbers) < 3 or not all(n.isdigit() for n in numbers):
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(Folder(*map(int, numbers), f"{self.root}/{name}", kind == "v"))
        return out

    def latest(self) -> tuple[int, str] | None:
        """The newest merged folder in force, as its last batch and path."""
        merged = [f for f in covering(self.folders()) if f.merged]
        return (merged[-1].last, merged[-1].path) if merged else None

    def deltas(self) -> list[str]:
        """Folders of single batches in force, oldest first."""
        return [f.path for f in covering(self.folders()) if not f.merged]

    def _piece(self, pieces: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(pieces)).cast("int")

    def _rows(self, folders: list[Folder]) -> DataFrame:
        """Stored rows with the piece they lie in."""
        schema = StructType([*self.schema.fields]).add(BATCHES, StringType()).add(PIECE, IntegerType())
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*[f.path for f in folders])

    def _merge(self, rows: DataFrame) -> DataFrame:
        if self.mode == "sum":
            value = [c for c in self.columns if c not in self.keys][0]
            return (rows.groupBy(*self.keys).agg(F.sum(value).alias(value))
                    .where(F.col(value) != 0).select(*self.columns))
        return self.pick(rows, self.keys, self.order, self.columns)

    def read(self, as_of: int | None = None) -> DataFrame:
        """The table, or what it was after batch ``as_of``."""
        return self._merge(self._rows(covering(self.folders(), as_of)).select(*self.columns))

    def read_keys(self, keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """The rows of the given keys only, as of ``as_of``.

        Only the pieces that can hold these keys are read, and rows of other
        keys are left out before the merge.
        """
        folders = covering(self.folders(), as_of)
        rows = self._rows(folders)
        if folders:
            # At most one number for each piece.
            touched = [r[0] for r in keys.select(self._piece(folders[-1].pieces)).distinct().collect()]
            rows = rows.where(F.col(PIECE).isin(touched))
        return self._merge(rows.join(keys, self.keys, "left_semi").select(*self.columns))

    def _write(self, df: DataFrame, kind: str, first: int, last: int) -> str:
        existing = self.folders()
        pieces = existing[0].pieces if existing else self.new_pieces
        path = f"{self.root}/{BATCHES}={kind}{first:012d}-{last:012d}-{pieces}-{uuid.uuid4().hex[:12]}"
        # Rows of a piece go to one file if they are few, to several if they are many.
        split = df.select(*self.columns, self._piece(pieces).alias(PIECE)).hint("rebalance", F.col(PIECE))
        split.write.partitionBy(PIECE).parquet(path)
        self._made.add(path)
        return path

    def write_delta(self, df: DataFrame, number: int) -> str:
        """Write the changes of batch ``number``; merged with the table on read."""
        return self._write(df, "d", number, number)

    def compact(self, last: int, batches: int | None = None) -> str:
        """Merge the folders of the last ``batches`` batches up to ``last`` (all of them by default) into one."""
        first = 0 if batches is None else max(0, last + 1 - batches)
        recent = [f for f in covering(self.folders(), last) if f.last >= first]
        first = min([first, *(f.first for f in recent)])
        return self._write(self._merge(self._rows(recent).select(*self.columns)), "v", first, last)

    def settle(self, batch: int, every: int = 10) -> None:
        """Merge what is due after ``batch`` and delete what was replaced.

        After every ``every``-th batch the last ``every`` are merged, after every
        ``every`` squared that many, and so on. Only folders that this object
        wrote are deleted, and none that the table had in force after one of the
        last ``every`` batches: readers may still use those, and a batch that is
        replayed needs the state before it.
        """
        if every < 2:
            return
        span = 1
        while (batch + 1) % (span * every) == 0:
            span *= every
        if span > 1:
            self.compact(batch, span)
            folders = self.folders()
            needed = {f.path for n in range(max(0, batch - every), batch + 1) for f in covering(folders, n)}
            _, _, fs = self._fs()
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
            for old in [f.path for f in folders if f.path in self._made and f.path not in needed]:
                fs.delete(path(old), True)
                self._made.remove(old)
