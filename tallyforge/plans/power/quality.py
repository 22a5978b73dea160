"""Sensor data quality checks on deduplicated readings: missing values, outages and stuck values."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    isnan,
    isnull,
    lag,
    last,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyforge.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    seconds_between,
    add_seconds,
)
from tallyforge.functions.numbers import is_known, nan_to_null
from tallyforge.operators.timeline import find_gaps, merge_spans, with_lookback
from tallyforge.plans.power.readings import SENSOR_COLUMNS, deduplicate_readings


def profile_sensors(readings: DataFrame) -> DataFrame:
    """Compute missing value counts and the min, mean and max per building and sensor.

    ``only_missing`` counts rows that would be dropped as incomplete because of this sensor alone.
    All sensors are profiled in a single aggregation, and only the results are unpivoted.
    """

    def build_profile(sensor: str) -> Column:
        value = nan_to_null(sensor)
        return struct(
            lit(sensor).alias("sensor"),
            count("*").alias("readings"),
            count_if(isnull(sensor)).alias("null_values"),
            count_if(isnan(sensor)).alias("nan_values"),
            count_if(value.isNull() & (col("missing") == 1)).alias("only_missing"),
            F.min(value).alias("min_value"),
            avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
        )

    return (
        deduplicate_readings(readings, *SENSOR_COLUMNS)
        .withColumn(
            "missing", sum((~is_known(sensor)).cast("int") for sensor in SENSOR_COLUMNS)
        )
        .groupBy("building_id")
        .agg(array(*map(build_profile, SENSOR_COLUMNS)).alias("profiles"))
        .select("building_id", inline_outer("profiles"))
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find gaps between each building's consecutive readings and count the missing minutes."""
    gap_minutes = ceil(
        seconds_between("last_before", "first_after") / SECONDS_PER_MINUTE
    )
    gaps_df = find_gaps(readings, ["building_id"], "measured_at", SECONDS_PER_MINUTE)
    return gaps_df.withColumn("missing_minutes", gap_minutes - 1)


def _unpivot_sensors(df: DataFrame, value_col: str) -> DataFrame:
    """Unpivot to one row per non-null sensor value, filtering out all-null rows first."""
    return (
        df.filter(coalesce(*SENSOR_COLUMNS).isNotNull())
        .unpivot(["building_id", "measured_at"], SENSOR_COLUMNS, "sensor", value_col)
        .filter(col(value_col).isNotNull())
    )


def find_stuck_sensor_runs(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs of consecutive minutes in which a sensor reports the same nonzero value.

    Only the few readings that repeat the previous minute's value are kept and merged into runs.
    """
    if min_readings < 2:
        raise ValueError("a run needs at least two readings")

    def find_repeated_values(series: WindowSpec) -> dict[str, Column]:
        is_consecutive = (
            seconds_between(lag("measured_at").over(series), "measured_at")
            == SECONDS_PER_MINUTE
        )
        return {
            sensor: when(
                is_consecutive
                & (col(sensor) == lag(sensor).over(series))
                & (col(sensor) != 0),
                nan_to_null(sensor),
            )
            for sensor in SENSOR_COLUMNS
        }

    deduped_df = deduplicate_readings(readings, *SENSOR_COLUMNS)
    repeats_df = with_lookback(
        deduped_df,
        ["building_id"],
        "measured_at",
        SECONDS_PER_MINUTE,
        find_repeated_values,
    )
    run_keys = ["building_id", "sensor", "stuck_value"]
    spans_df = _unpivot_sensors(repeats_df, "stuck_value").select(
        *run_keys,
        col("measured_at").alias("started_at"),
        col("measured_at").alias("ended_at"),
        lit(1).alias("repeats"),
    )
    return (
        merge_spans(spans_df, run_keys, SECONDS_PER_MINUTE, {"repeats": F.sum})
        .withColumn("started_at", add_seconds("started_at", -SECONDS_PER_MINUTE))
        .withColumn("readings", col("repeats") + 1)
        .filter(col("readings") >= min_readings)
        .select(
            "building_id", "sensor", "started_at", "ended_at", "readings", "stuck_value"
        )
    )


def _last_known_readings(series: WindowSpec) -> dict[str, Column]:
    """Return the time (epoch microseconds) and value of each sensor's previous known reading."""
    preceding_window = series.rowsBetween(Window.unboundedPreceding, -1)

    def get_last_known(sensor: str, column: Column) -> Column:
        return last(when(is_known(sensor), column), ignorenulls=True).over(
            preceding_window
        )

    return {
        f"last_{sensor}": struct(
            get_last_known(sensor, unix_micros("measured_at")).alias("time"),
            get_last_known(sensor, col(sensor)).alias("value"),
        )
        for sensor in SENSOR_COLUMNS
    }


def _preceding_gap(sensor: str, max_seconds: int) -> Column:
    """Return the endpoints of a sensor's gap of up to ``max_seconds`` before a row, or null."""
    current_us = unix_micros("measured_at")
    previous_us = col(f"last_{sensor}.time")
    next_minute_us = (
        previous_us
        - pmod(previous_us, lit(SECONDS_PER_MINUTE * MICROS_PER_SECOND))
        + SECONDS_PER_MINUTE * MICROS_PER_SECOND
    )
    return when(
        is_known(sensor)
        & (next_minute_us < current_us)
        & (current_us - previous_us <= max_seconds * MICROS_PER_SECOND),
        struct(
            previous_us.alias("from_time"),
            col(f"last_{sensor}.value").alias("from_value"),
            next_minute_us.alias("first_minute"),
            current_us.alias("to_time"),
            col(sensor).alias("to_value"),
        ),
    )


def interpolate_gaps(readings: DataFrame, max_minutes: int = 6) -> DataFrame:
    """Linearly interpolate missing minutes between known values at most ``max_minutes`` apart."""
    max_seconds = max_minutes * SECONDS_PER_MINUTE
    deduped_df = deduplicate_readings(readings, *SENSOR_COLUMNS)
    gaps_df = with_lookback(
        deduped_df, ["building_id"], "measured_at", max_seconds, _last_known_readings
    ).withColumns(
        {sensor: _preceding_gap(sensor, max_seconds) for sensor in SENSOR_COLUMNS}
    )
    missing_minutes = sequence(
        "first_minute", col("to_time") - 1, lit(SECONDS_PER_MINUTE * MICROS_PER_SECOND)
    )
    fraction = (col("minute") - col("from_time")) / (col("to_time") - col("from_time"))
    interpolated_value = (
        col("from_value") + (col("to_value") - col("from_value")) * fraction
    )
    return (
        _unpivot_sensors(gaps_df, "hole")
        .select("building_id", "sensor", "hole.*")
        .withColumn("minute", explode(missing_minutes))
        .select(
            "building_id",
            "sensor",
            timestamp_micros("minute").alias("measured_at"),
            F.round(interpolated_value, 6).alias("filled_value"),
        )
    )
