"""Tests for group-level streaming state."""

from pyspark.sql.functions import spark_partition_id

from tallyforge.streaming import football
from tallyforge.streaming.live_table import LiveTable


def run_memory_comparison(spark, state_dir, match_id_expr, event_id_expr):
    memory = football.scoreboard().memory
    state_table = LiveTable(spark, str(state_dir), memory.layout)
    ids_df = spark.range(600).selectExpr(
        f"{match_id_expr} AS match_id", f"{event_id_expr} AS event_id"
    )
    events_df = state_table.read().unionByName(ids_df, allowMissingColumns=True)
    state_table.apply(events_df.where("event_id % 3 = 0"), 0)
    compared_df = memory.compare(events_df.union(events_df), state_table).persist()
    try:
        return compared_df.withColumn("task", spark_partition_id()).toPandas()
    finally:
        compared_df.unpersist()


def test_events_of_same_match_are_shuffled_to_one_partition(spark, tmp_path):
    events_pdf = run_memory_comparison(spark, tmp_path, "id % 20", "id")
    assert (
        len(events_pdf) == 600
        and (events_pdf.known == (events_pdf.event_id % 3 == 0)).all()
    )
    assert (events_pdf.groupby("match_id").task.nunique() == 1).all()


def test_match_with_wide_event_id_range_is_split_across_partitions(spark, tmp_path):
    events_pdf = run_memory_comparison(spark, tmp_path, "1L", "id * 100000")
    assert len(events_pdf) == 600 and events_pdf.task.value_counts().max() < 300
