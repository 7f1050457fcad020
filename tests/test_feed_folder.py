"""Streams read a feed table alike, whether it is one file or a folder of part files."""

import pytest
from pyspark.errors import AnalysisException

from blotter.plans import jobs


@pytest.mark.parametrize("job", [jobs.streaming_category_counts, jobs.streaming_feed_dedup])
def test_folder_and_file_give_equal_rows(spark, data_dir, scratch_dir, job):
    whole = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{whole}/report_feed.parquet").repartition(3).write.parquet(f"{scratch_dir}/report_feed.parquet")
    one, many = (sorted(map(str, job(spark, d).collect())) for d in (whole, scratch_dir))
    assert one and one == many


def test_absent_table_is_an_error(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        jobs.streaming_category_counts(spark, scratch_dir)
