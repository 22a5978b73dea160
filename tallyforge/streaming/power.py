"""Hourly aggregates, charging sessions and weekend predictions from streamed minute readings."""

from datetime import datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
)

from tallyforge.functions.dates import (
    SECONDS_PER_MINUTE,
    epoch_day,
    hour_start,
    add_seconds,
)
from tallyforge.functions.numbers import all_present, nan_to_null, row_sum
from tallyforge.operators.timeline import merge_spans
from tallyforge.plans.power.readings import (
    CONSUMER_COLUMNS,
    FEATURES,
    READING_KEY,
    WATT_MINUTES_PER_KWH,
    build_model_inputs,
)
from tallyforge.plans.power.weekend import predict_weekend
from tallyforge.streaming.feeds import read_parquet_stream
from tallyforge.streaming.job import Memory, StreamJob
from tallyforge.streaming.live_table import TOMBSTONE_COLUMN, TableSpec, LiveTable

DAYS_PER_PARTITION = 7

_READING_KEY_SCHEMA = "building_id bigint, measured_at timestamp"
_SESSION_KEY_COLUMNS = ["building_id", "started_at"]
_SESSION_AGGREGATIONS = {"readings": F.sum, "energy_kwh": F.sum, "peak_w": F.max}


def hourly_power(days_per_part: int = DAYS_PER_PARTITION) -> StreamJob:
    """Build a job that aggregates consumption and solar power per building and UTC hour.

    Late readings are included regardless of their delay.
    """
    group_keys = ["building_id", "hour_start"]
    partitioning = {"position": partial(epoch_day, "hour_start"), "span": days_per_part}

    def read_updates(spark: SparkSession, input_dir: str) -> DataFrame:
        complete_readings = read_parquet_stream(
            spark, input_dir, "power_readings"
        ).filter(all_present(CONSUMER_COLUMNS))
        return complete_readings.select(
            *READING_KEY,
            hour_start("measured_at").alias("hour_start"),
            row_sum(CONSUMER_COLUMNS).alias("consumption_w"),
            nan_to_null("power_solar_plant").alias("solar_w"),
        )

    def aggregate_hourly(readings: DataFrame, table: LiveTable) -> DataFrame:
        return readings.groupBy(*group_keys).agg(
            count("*").alias("readings"),
            avg("consumption_w").alias("mean_w"),
            F.max("consumption_w").alias("max_w"),
            avg("solar_w").alias("mean_solar_w"),
        )

    state_schema = f"{_READING_KEY_SCHEMA}, hour_start timestamp, consumption_w double, solar_w double"
    output_schema = (
        "building_id bigint, hour_start timestamp, readings bigint, mean_w double, max_w double, "
        "mean_solar_w double"
    )
    state = Memory.of_groups(TableSpec(state_schema, **partitioning), group_keys)
    return StreamJob(
        TableSpec(output_schema, group_keys, **partitioning),
        read_updates,
        state,
        aggregate_hourly,
    )


def _explode_days(intervals: DataFrame, margin_seconds: int = 0) -> DataFrame:
    start = add_seconds("started_at", -margin_seconds)
    end = add_seconds("ended_at", margin_seconds)
    return intervals.withColumn(
        "day", explode(sequence(epoch_day(start), epoch_day(end)))
    )


def charging_sessions(
    min_watts: float = 1000.0,
    max_pause_minutes: int = 5,
    days_per_part: int = DAYS_PER_PARTITION,
) -> StreamJob:
    """Build a job that maintains each building's EV charging sessions, including open ones.

    Spark's session windows only emit once the watermark passes, which would drop late rows.
    Instead, each new charging reading starts as its own session and is merged with the stored
    sessions for its day. Stored sessions that are extended backwards or merged into an earlier one
    are tombstoned. A session is stored once per day it spans, so a late reading can find it
    regardless of its length.
    """
    max_gap_seconds = max_pause_minutes * SECONDS_PER_MINUTE
    watts = nan_to_null("power_ev_charging")

    def read_updates(spark: SparkSession, input_dir: str) -> DataFrame:
        return (
            read_parquet_stream(spark, input_dir, "power_readings")
            .filter(watts >= min_watts)
            .select(
                "building_id",
                col("measured_at").alias("started_at"),
                col("measured_at").alias("ended_at"),
                lit(1).cast("bigint").alias("readings"),
                (watts / WATT_MINUTES_PER_KWH).alias("energy_kwh"),
                watts.alias("peak_w"),
            )
        )

    def merge_sessions(new_sessions: DataFrame, table: LiveTable) -> DataFrame:
        affected_days = (
            _explode_days(new_sessions, max_gap_seconds)
            .select("building_id", "day")
            .distinct()
        )
        sessions_by_day = table.read(
            affected_days,
            lambda df: df.join(affected_days, affected_days.columns, "left_semi"),
        )
        existing_sessions = sessions_by_day.drop("day").distinct()
        intervals = existing_sessions.unionByName(new_sessions)
        sessions = merge_spans(
            intervals, ["building_id"], max_gap_seconds, _SESSION_AGGREGATIONS
        )
        # Keep a deleted session's end time so that a tombstone is written for each day it spans.
        previous_ends = existing_sessions.select(
            *_SESSION_KEY_COLUMNS, col("ended_at").alias("former_end")
        )
        return _explode_days(
            sessions.join(previous_ends, _SESSION_KEY_COLUMNS, "full")
            .withColumn("ended_at", coalesce("ended_at", "former_end"))
            .withColumn(TOMBSTONE_COLUMN, isnull("readings"))
            .drop("former_end")
        )

    def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
        return sessions.filter(col("day") == epoch_day("started_at")).drop("day")

    key_schema = "building_id bigint, started_at timestamp"
    output_schema = f"{key_schema}, ended_at timestamp, readings bigint, energy_kwh double, peak_w double, day int"
    output_spec = TableSpec(
        output_schema,
        [*_SESSION_KEY_COLUMNS, "day"],
        partial(col, "day"),
        days_per_part,
    )
    state = Memory.of_rows(
        TableSpec(key_schema, (), partial(epoch_day, "started_at"), days_per_part)
    )
    return StreamJob(
        output_spec, read_updates, state, merge_sessions, deduplicate_sessions
    )


def weekend_scoring(
    model_path: str | None,
    training_cutoff: datetime,
    days_per_part: int = DAYS_PER_PARTITION,
) -> StreamJob:
    """Build a job that appends one prediction per complete reading, using a saved model.

    ``seen_in_training`` flags readings taken before ``training_cutoff``. Predictions are null if
    no model is given.
    """
    model = PipelineModel.load(model_path) if model_path else None
    partitioning = {
        "position": partial(epoch_day, "measured_at"),
        "span": days_per_part,
    }

    def read_updates(spark: SparkSession, input_dir: str) -> DataFrame:
        inputs = build_model_inputs(
            read_parquet_stream(spark, input_dir, "power_readings")
        )
        return inputs.select(*READING_KEY, *FEATURES, "label")

    def score_readings(new_readings: DataFrame, table: LiveTable) -> DataFrame:
        seen_in_training = (col("measured_at") < training_cutoff).alias(
            "seen_in_training"
        )
        return predict_weekend(model, new_readings).select(
            *READING_KEY, "label", seen_in_training, "predicted_label"
        )

    output_schema = f"{_READING_KEY_SCHEMA}, label string, seen_in_training boolean, predicted_label string"
    state = Memory.of_rows(TableSpec(_READING_KEY_SCHEMA, **partitioning))
    return StreamJob(
        TableSpec(output_schema, **partitioning), read_updates, state, score_readings
    )
