"""Tests that the event store deduplicates and partitions events in a single shuffle."""

import pytest

from tallyforge.plans.football import loading
from tests.support import make_table_df
from tests.task_log import task_usage


def test_load_shuffles_full_rows_only_once(spark, tmp_path):
    defaults_df = make_table_df(spark, "match_events", [{"season": "2017-2018"}]).drop(
        "event_id", "sub_event"
    )
    # Use hash digests to simulate text that compresses poorly.
    text_expr = (
        "concat_ws('', transform(sequence(1, 8), n -> sha2(concat(id, '/', n), 512)))"
    )
    wide_df = spark.range(3000).selectExpr(
        "id AS event_id", f"{text_expr} AS sub_event"
    )
    wide_df.crossJoin(defaults_df).write.parquet(str(tmp_path / "events"))
    events_df = spark.read.parquet(str(tmp_path / "events"))
    with task_usage(spark, tmp_path) as baseline_metrics:
        events_df.repartition("event_id").write.format("noop").mode("append").save()
    store = loading.EventStore(spark, str(tmp_path / "store"))
    with task_usage(spark, tmp_path) as load_metrics:
        store.load(events_df)
    assert store.read().count() == 3000
    assert load_metrics.shuffled_bytes < 1.3 * baseline_metrics.shuffled_bytes


@pytest.mark.parametrize(
    "repeats",
    [
        [{"competition": "A"}] * 2,
        [{"competition": "A"}] * 9,
        [{"competition": "A"}, {"competition": "B"}],
        [{"competition": "A"}, {"season": "A"}],
    ],
    ids=["copies", "more_than_a_task", "other_competition", "other_null"],
)
def test_load_deduplicates_by_event_id(spark, tmp_path, monkeypatch, repeats):
    monkeypatch.setattr(loading, "ROWS_PER_TASK", 4)
    unique_rows = [
        {"event_id": event_id, "competition": "A"} for event_id in range(1, 30)
    ]
    store = loading.EventStore(spark, str(tmp_path))
    store.load(
        make_table_df(
            spark,
            "match_events",
            unique_rows + [row | {"event_id": 0} for row in repeats],
        )
    )
    assert sorted(row.event_id for row in store.read().collect()) == list(range(30))
