"""Tests for late data, duplicates, restarts and failure recovery in the streaming jobs."""

import os
import re
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from tallyforge.plans.power.estimates import LAST_MONTH_START
from tallyforge.plans.power.readings import SENSOR_COLUMNS
from tallyforge.sources import filesystem
from tallyforge.sources.tables import read_table
from tallyforge.streaming import articles, football, power, queries, sales, sql
from tallyforge.streaming.live_table import TOMBSTONE_COLUMN, TableSpec, LiveTable
from tallyforge.streaming.replay import replay
from tests.support import assert_same_rows, run_sql, make_table_df, utc


class StreamJobHarness:
    """Run a streaming job once per input batch, with its own input directory and output table."""

    def __init__(self, spark, job, folder):
        self.spark = spark
        self.job = job
        self.last_run = None
        self.inbox = str(folder / "inbox")
        self.table_path = str(folder / "table")

    def deliver(self, df):
        df.write.mode("append").parquet(self.inbox)
        return self.run()

    def run(self):
        self.last_run = self.job.start(self.spark, self.inbox, self.table_path)
        self.last_run.awaitTermination()
        return self.job.read(self.spark, self.table_path)


def test_live_table_upserts_deletes_compacts_and_skips_replayed_batches(
    spark, tmp_path
):
    live_table = LiveTable(
        spark,
        str(tmp_path),
        TableSpec("key string, value int", ["key"], lambda: F.ascii("key")),
        compact_every=3,
    )
    assert live_table.read().isEmpty()
    batches = [
        {"a": 1, None: 1},
        {"a": None, "b": 2},
        {None: 3},
        {"a": 4, "b": None},
        {},
        {"c": 6},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        batch_df = spark.createDataFrame(
            rows, f"key string, value int, {TOMBSTONE_COLUMN} boolean"
        )
        live_table.apply(batch_df, batch_id)
        live_table.apply(batch_df.withColumn("value", lit(-1)), batch_id)
        expected |= changes
        assert_same_rows(
            live_table.read(), [row for row in expected.items() if row[1] is not None]
        )
    partition_dirs = {Path(file).parent for file in live_table.read().inputFiles()}
    assert max(Counter(path.name for path in partition_dirs).values()) <= 2
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        live_table.apply(batch_df, 0)


@pytest.mark.parametrize(
    "finished", range(3), ids=["nothing", "table", "table_and_memory"]
)
@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (football.scoreboard, "match_events", sql.SCOREBOARD),
        (articles.word_counts, "article_exports", sql.WORD_COUNTS),
        (power.charging_sessions, "power_readings", sql.CHARGING_SESSIONS),
    ],
    ids=["scoreboard", "word_counts", "charging_sessions"],
)
def test_mid_batch_failure_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, job, source, statement, finished
):
    first, second, third = read_table(spark, awkward_dir, source).randomSplit(
        [1.0] * 3, seed=1
    )
    harness = StreamJobHarness(spark, job(), tmp_path)
    harness.deliver(first)
    create_marker = filesystem.create_marker
    markers = []

    def failing_create_marker(*args):
        if len(markers) < finished:
            markers.append(create_marker(*args))
        if len(markers) == finished:
            raise OSError("storage lost")

    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "create_marker", failing_create_marker)
        with pytest.raises(StreamingQueryException, match="storage lost"):
            harness.deliver(second)
    harness.run()
    assert_same_rows(
        harness.deliver(third.union(second)), run_sql(statement, awkward_dir)
    )


def test_late_reading_merges_two_sessions_across_midnight(spark, tmp_path):
    def ts(minute):
        return utc("2025-06-01T23:55:00") + timedelta(minutes=minute)

    def deliver(*minutes):
        base_reading = {"building_id": 1, "power_ev_charging": 6000.0}
        rows = [base_reading | {"measured_at": ts(minute)} for minute in minutes]
        return harness.deliver(make_table_df(spark, "power_readings", rows)).drop(
            "building_id", "peak_w"
        )

    harness = StreamJobHarness(spark, power.charging_sessions(), tmp_path)
    assert_same_rows(deliver(0, 10), [(ts(0), ts(0), 1, 0.1), (ts(10), ts(10), 1, 0.1)])
    assert_same_rows(deliver(5, 10), [(ts(0), ts(10), 3, 0.3)])
    assert_same_rows(
        deliver(-5, 16), [(ts(-5), ts(10), 4, 0.4), (ts(16), ts(16), 1, 0.1)]
    )


def test_newer_revision_retracts_words_and_stale_revision_is_ignored(spark, tmp_path):
    def deliver(year, text):
        revision = f"<timestamp>{year}-01-01T00:00:00Z</timestamp><text>{text}</text>"
        export = (
            f"<export><page><id>1</id><revision>{revision}</revision></page></export>"
        )
        return harness.deliver(
            make_table_df(spark, "article_exports", [{"xml_text": export}])
        )

    harness = StreamJobHarness(spark, articles.word_counts(), tmp_path)
    assert_same_rows(deliver(2023, "apple apple berry"), [("apple", 2), ("berry", 1)])
    assert_same_rows(deliver(2025, "apple cherry"), [("apple", 1), ("cherry", 1)])
    assert_same_rows(deliver(2024, "zebra"), [("apple", 1), ("cherry", 1)])
    assert_same_rows(deliver(2026, ""), [])


def test_duplicates_are_dropped_before_updating_state(spark, tmp_path):
    reading = {"building_id": 1, "measured_at": utc("2025-06-01T10:00:00")}
    reading_df = make_table_df(
        spark, "power_readings", [dict.fromkeys(SENSOR_COLUMNS, 1.0) | reading]
    )
    duplicates_df = reading_df.selectExpr(
        "*", "explode(sequence(1, 100000)) AS copy"
    ).drop("copy")
    harness = StreamJobHarness(spark, power.hourly_power(), tmp_path)
    assert_same_rows(
        harness.deliver(duplicates_df), [(*reading.values(), 1, 6.0, 6.0, 1.0)]
    )
    assert (
        LiveTable(spark, f"{harness.table_path}/memory", harness.job.memory.layout)
        .read()
        .count()
        == 1
    )
    assert not harness.last_run.lastProgress.stateOperators


@pytest.mark.parametrize(
    "job",
    [
        power.hourly_power,
        power.charging_sessions,
        lambda: power.weekend_scoring(None, LAST_MONTH_START),
    ],
    ids=["hourly_power", "charging_sessions", "weekend_scoring"],
)
def test_single_day_batch_does_not_read_or_rewrite_unrelated_partitions(
    spark, tmp_path, job
):
    def deliver(*timestamps):
        rows = [
            dict.fromkeys(SENSOR_COLUMNS, 2000.0)
            | {"building_id": 1, "measured_at": utc(ts)}
            for ts in timestamps
        ]
        return harness.deliver(make_table_df(spark, "power_readings", rows))

    harness = StreamJobHarness(spark, job(), tmp_path)
    deliver("2025-05-05T10:00")
    old_files = {
        file: file.read_bytes()
        for file in Path(harness.table_path).rglob("part-*.parquet")
    }
    # Temporarily corrupt these files so that any attempt to read them fails.
    for file, content in old_files.items():
        file.write_bytes(bytes(len(content)))
    deliver("2025-10-06T10:00")
    result_df = deliver("2025-10-06T10:00", "2025-10-06T12:00")
    for file, content in old_files.items():
        file.write_bytes(content)
    (partition,) = {file.parent.name for file in old_files}
    assert (
        set(Path(harness.table_path).rglob(f"{partition}/part-*.parquet"))
        == old_files.keys()
    )
    assert result_df.count() == 3


@pytest.mark.parametrize(
    "query",
    [
        function
        for name, function in vars(queries).items()
        if name.startswith("stream_")
    ],
)
def test_streaming_plans_have_no_python_operators(
    spark, awkward_dir, monkeypatch, query
):
    plans, original_apply = [], LiveTable.apply

    def capture_plans_and_apply(live_table, changes_df, batch_id):
        plans.append(changes_df._jdf.queryExecution().toString())
        plans.extend(
            stream._jsq.explainInternal(False) for stream in spark.streams.active
        )
        original_apply(live_table, changes_df, batch_id)

    monkeypatch.setattr(LiveTable, "apply", capture_plans_and_apply)
    monkeypatch.setattr(queries, "replay", partial(replay, deliveries=1))
    query(spark, awkward_dir)
    assert plans and not re.search("Python|Pandas|InArrow", "".join(plans))


def test_goals_are_kept_in_state_while_players_table_is_empty(spark, tmp_path):
    def deliver(event_id, players):
        make_table_df(spark, "players", players).write.mode("append").parquet(
            players_path
        )
        goal = {
            "event_id": event_id,
            "event_player_id": 7,
            "tags": ["Goal", "Accurate"],
        }
        return harness.deliver(make_table_df(spark, "match_events", [goal])).select(
            "player_id", "goals"
        )

    players_path = str(tmp_path / "players")
    harness = StreamJobHarness(
        spark, football.build_scorer_counts_job(players_path), tmp_path
    )
    assert_same_rows(deliver(1, []), [])
    assert_same_rows(deliver(2, [{"player_id": 7}]), [(7, 2)])


def test_files_are_processed_regardless_of_modification_time(spark, tmp_path):
    harness = StreamJobHarness(spark, sales.sales_totals(), tmp_path)
    Path(harness.inbox).mkdir()
    for releases, modified_at in enumerate(
        (utc("2025-06-01"), utc("2020-06-01")), start=1
    ):
        file = Path(harness.inbox, f"{releases}.csv")
        file.write_text("header\nGame|PS2|Action|Acme|Lab||0.5|||2005-01-01\n")
        os.utime(file, (modified_at.timestamp(),) * 2)
        assert_same_rows(
            harness.run().select("publisher", "releases"), [("Acme", releases)]
        )


def test_running_job_ingests_new_files_without_changing_session_conf(
    spark, awkward_dir, tmp_path
):
    conf_before = spark.conf.getAll
    input_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    job = power.hourly_power()
    input_dir.mkdir()
    query = job.start(spark, str(input_dir), table_path, every="200 milliseconds")
    try:
        read_table(spark, awkward_dir, "power_readings").write.mode("append").parquet(
            str(input_dir)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read(spark, table_path), run_sql(sql.HOURLY_POWER, awkward_dir)
    )
    assert spark.conf.getAll == conf_before
