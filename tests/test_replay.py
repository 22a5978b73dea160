"""Tests for partitioning a stored table into delivery batches for replay."""

from tallyforge.streaming.replay import _write_parquet
from tests.support import assert_same_rows
from tests.task_log import task_usage


def test_partitioned_write_does_not_buffer_rows_for_sorting(spark, tmp_path):
    df = spark.range(900).selectExpr("id", "id % 3 AS delivery")
    output_dir = str(tmp_path / "out")
    original_conf = spark.conf.getAll
    with task_usage(spark, tmp_path) as usage:
        _write_parquet(df, output_dir, ["delivery"])
    assert usage.task_memory == 0
    assert spark.conf.getAll == original_conf
    assert_same_rows(spark.read.parquet(output_dir), df)
