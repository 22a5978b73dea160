"""Tests for the streaming state used to deduplicate previously seen rows."""

from tallyforge.streaming.job import Memory
from tallyforge.streaming.live_table import TableSpec, LiveTable
from tests.support import assert_same_rows, get_executed_plan


def test_state_keys_are_not_broadcast_even_when_files_are_small(spark, tmp_path):
    memory = Memory.of_rows(TableSpec("id bigint"))
    state_table = LiveTable(spark, str(tmp_path), memory.layout)
    state_table.apply(spark.range(1000), 0)
    unseen_df = memory.compare(spark.range(998, 1002), state_table)
    assert "Broadcast" not in get_executed_plan(unseen_df)
    assert_same_rows(unseen_df, [(1000,), (1001,)])
