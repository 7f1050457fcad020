"""Tables stored batch by batch: merging, lookups by piece, earlier states and clean-up."""

import os

from pyspark.sql import types as T

from blotter.sources.versioned import Folder, VersionedTable, covering

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType())])


def _table(spark, folder, **options):
    return VersionedTable(spark, f"{folder}/table", SCHEMA, ["id"], ["n"], **options)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_covering_takes_every_batch_once():
    single = [Folder(n, n, 1, f"d{n}", False) for n in range(13)]
    merged = [Folder(0, 3, 1, "v0-3", True), Folder(4, 7, 1, "v4-7", True), Folder(0, 11, 1, "v0-11", True)]
    again = Folder(5, 5, 1, "d5-again", False)
    everything = [*single, *merged, again]
    assert [f.path for f in covering(everything)] == ["v0-11", "d12"]
    assert [f.path for f in covering(everything, 8)] == ["v0-3", "v4-7", "d8"]
    assert [f.path for f in covering(everything, 5)] == ["v0-3", "d4", "d5"]
    assert covering(everything, -1) == [] == covering([])


def test_merged_batches_keep_the_table_and_replaced_folders_go(spark, scratch_dir):
    table, want, states = _table(spark, scratch_dir, pieces=4), {}, []
    for batch in range(9):
        changes = [(key, batch) for key in range(batch, batch + 5)]
        table.write_delta(spark.createDataFrame(changes, SCHEMA), batch)
        want |= dict(changes)
        states.append(sorted(want.items()))
        table.settle(batch, every=3)
        assert _rows(table.read()) == states[-1]
        assert batch == 0 or _rows(table.read(as_of=batch - 1)) == states[-2]
    assert table.latest()[0] == 8 and table.deltas() == []
    left = os.listdir(f"{scratch_dir}/table")
    assert len(left) < 9 and not any(name.startswith("batches=d000000000000-") for name in left)


def test_only_own_folders_are_deleted(spark, scratch_dir):
    first = _table(spark, scratch_dir, pieces=1)
    for batch in range(3):
        first.write_delta(spark.createDataFrame([(batch, 1)], SCHEMA), batch)
    before = set(os.listdir(f"{scratch_dir}/table"))
    second = _table(spark, scratch_dir)
    for batch in range(3, 8):
        second.write_delta(spark.createDataFrame([(batch, 1)], SCHEMA), batch)
        second.settle(batch, every=2)
    assert before <= set(os.listdir(f"{scratch_dir}/table"))
    assert _rows(second.read()) == [(n, 1) for n in range(8)]


def test_a_lookup_reads_only_the_pieces_of_its_keys(spark, scratch_dir):
    table = _table(spark, scratch_dir, pieces=8)
    table.write_delta(spark.range(1000).selectExpr("id", "id as n"), 0)
    table.write_delta(spark.createDataFrame([(7, 5000), (8, 1)], SCHEMA), 1)
    found = _table(spark, scratch_dir, pieces=3).read_keys(spark.createDataFrame([(7,), (5000,)], "id long"))
    assert _rows(found) == [(7, 5000)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [key_piece" in plan
    pieces = {name for _, names, _ in os.walk(f"{scratch_dir}/table") for name in names if name.startswith("key_piece=")}
    assert len(pieces) == 8


def test_counts_add_up_and_zeros_vanish(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/table", SCHEMA, ["id"], pick="sum", pieces=2)
    for batch, rows in enumerate([[(1, 2), (None, 1)], [(1, -2), (2, 1)], [], [(2, 3)]]):
        table.write_delta(spark.createDataFrame(rows, SCHEMA), batch)
        table.settle(batch, every=2)
    assert sorted(map(tuple, table.read().collect()), key=repr) == [(2, 4), (None, 1)]
    assert _rows(table.read(as_of=-1)) == []
