"""What jobs write can be read back, and odd inputs do not stop them."""

import pytest
from pyspark.sql import functions as F

from blotter.__main__ import main
from blotter.operators import zones as zn
from blotter.plans import analyses as an
from blotter.plans import jobs
from blotter.sources.tables import CANONICAL_COLUMNS

HEADER = ("ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,Domestic,Beat,"
          "District,Ward,Community Area,FBI Code,X Coordinate,Y Coordinate,Year,Updated On,Latitude,Longitude,Location")


@pytest.mark.parametrize("name", ["category_ranking", "time_band_counts", "outcomes_by_location", "top_months",
                                  "densest_zones", "sparsest_zones"])
def test_answers_are_stored(spark, data_dir, scratch_dir, name):
    returned = getattr(jobs, name)(spark, f"{data_dir}/odd", f"{scratch_dir}/{name}").collect()
    assert returned and sorted(returned, key=repr) == sorted(spark.read.parquet(f"{scratch_dir}/{name}").collect(), key=repr)


def test_far_positions_are_left_out_of_zones(spark):
    current = spark.createDataFrame(
        [(1, 41.5, -87.5), (2, 41.6, -87.6), (3, 99999999999999.0, -87.6), (4, None, None)],
        "incident_id long, lat double, lon double",
    ).withColumn("solved", F.lit(True))
    model = zn.fit_zones(zn.point_features(current), k=2)
    assert sorted(model.sizes) == [1, 1]
    assert {r["incident_id"] for r in zn.assign_zones(current, model).collect()} == {1, 2}
    assert an.grid_cell_counts(current).agg(F.sum("n")).first()[0] == 2


def test_costs_of_several_fits(spark):
    points = spark.createDataFrame([(0.001 * i, 0.0, 1000 * i, 0, 1) for i in range(100)],
                                   "lat double, lon double, x long, y long, weight long")
    centres = [(0.0, 0.0), (1000.0, 0.0)]
    cost = {r["k"]: r["cost"] for r in zn.zone_costs({k: zn.ZoneModel(k, centres[:k], [1] * k) for k in (1, 2)}, points).collect()}
    assert cost[1] == pytest.approx(sum((0.001 * i) ** 2 for i in range(100)))
    assert cost[2] == pytest.approx(sum((0.001 * (i - 1)) ** 2 for i in range(1, 100)))


def test_batch_run_on_csv_files(spark, scratch_dir, capsys):
    # Made-up records: two versions of record 1, one of record 2, and a line cut short.
    def line(record, category, arrest, updated, lat):
        return (f'{record},JA1,03/05/2020 01:10:00 PM,B,0110,{category},"a, b",STREET,{arrest},false,0111,1,1,1,06,1,1,2020,'
                f'{updated},{lat},-87.5,"({lat}, -87.5)"')

    rows = [HEADER, line(1, "THEFT", "false", "03/06/2020 01:00:00 PM", 41.5), line(1, "ASSAULT", "true", "03/07/2020 01:00:00 PM", 41.5),
            line(2, "ASSAULT", "true", "03/07/2020 01:00:00 PM", 41.6), "3,JA3,cut short"]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(f"{scratch_dir}/in")
    for mode in ("errorifexists", "overwrite"):
        assert main(["csv_batch_run", f"{scratch_dir}/in", "--out", f"{scratch_dir}/out", "--mode", mode]) == 0
    assert [r[0] for r in spark.read.text(f"{scratch_dir}/out/q1").collect()] == ["(ASSAULT,2)"]
    assert [r[0] for r in spark.read.text(f"{scratch_dir}/out/q2").collect()] == ["(12-16,2)"]
    assert [r[0] for r in spark.read.text(f"{scratch_dir}/out/q5").collect()] == ["(March,2)"]
    assert spark.read.parquet(f"{scratch_dir}/out/_quarantine").count() == 1


def test_slim_and_full_current_rows_agree(spark, data_dir):
    tables = f"{data_dir}/odd"
    full = jobs.current_incidents(spark, tables)
    assert full.columns == list(CANONICAL_COLUMNS)
    pick = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert pick(an.category_ranking(full)) == pick(jobs.category_ranking(spark, tables))
    assert pick(an.outcomes_by_location(full)) == pick(jobs.outcomes_by_location(spark, tables))


# Made-up export rows: band edges, quoted commas, a time that daylight saving skips, bad positions, an upper-case flag.
EDGE_ROWS = [
    ("01/05/2016 12:00:00 AM", "THEFT", "D", "false", "41.7", "-87.6"),
    ("01/06/2016 03:59:59 AM", "THEFT", "D", "false", "41.7", "-87.6"),
    ("01/07/2016 04:00:00 AM", "THEFT", "D", "true", "41.7", "-87.6"),
    ("01/08/2016 07:59:59 AM", "THEFT", "D", "false", "41.70", "-87.60"),
    ("01/09/2016 08:00:00 AM", "BATTERY", '"SCHOOL, PUBLIC, YARD"', "true", "41.8", "-87.7"),
    ("03/13/2016 02:30:00 AM", "BATTERY", "D", "true", "41.8", "-87.7"),
    ("03/14/2016 11:59:59 AM", "BATTERY", '"SAID ""STOP"", RAN"', "false", "41.83", "-87.7"),
    ("03/15/2016 12:00:00 PM", "ASSAULT", "D", "false", "41.9", "-87.8"),
    ("03/16/2016 04:00:00 PM", "ASSAULT", "D", "true", "", ""),
    ("07/04/2016 07:59:59 PM", "ROBBERY", "D", "TRUE", "41.7", "-87.6"),
    ("07/05/2016 08:00:00 PM", "ROBBERY", "D", "false", "n/a", "n/a"),
    ("12/31/2016 11:59:59 PM", "", "D", "false", "41.9", "-87.8"),
]
