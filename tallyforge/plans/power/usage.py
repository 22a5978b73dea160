"""Power consumption metrics per building. Days, hours and months are in UTC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    percentile_approx,
    signum,
    stddev_pop,
    struct,
    try_divide,
    weekday,
    when,
)

from tallyforge.functions.dates import (
    SECONDS_PER_MINUTE,
    calendar_date,
    hour_of_day,
    month_start,
)
from tallyforge.functions.numbers import all_present, nan_to_null, row_sum
from tallyforge.operators.ordered import OrderedGroups
from tallyforge.operators.ranking import top_k
from tallyforge.operators.timeline import with_rolling_stats
from tallyforge.plans.power.readings import (
    CONSUMER_COLUMNS,
    COOLING_COLUMNS,
    ELEVATOR_COLUMNS,
    POWER_COLUMNS,
    READING_KEY,
    SENSOR_COLUMNS,
    WATT_MINUTES_PER_KWH,
    WEATHER_COLUMNS,
    compute_consumption,
    day_label,
    deduplicate_readings,
)

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_daily_balance(readings: DataFrame) -> DataFrame:
    """Compute each building's daily kWh by consumer, solar output, and grid import and export."""
    solar = col("power_solar_plant")
    net_load = row_sum(CONSUMER_COLUMNS) - solar
    power_exprs = {
        "cooling_kwh": row_sum(COOLING_COLUMNS),
        "ventilation_kwh": col("power_ventilation"),
        "elevator_kwh": row_sum(ELEVATOR_COLUMNS),
        "ev_charging_kwh": col("power_ev_charging"),
        "solar_kwh": solar,
        "grid_kwh": greatest(net_load, lit(0.0)),
        "surplus_kwh": greatest(-net_load, lit(0.0)),
    }
    energy_aggs = [
        (F.sum(power) / WATT_MINUTES_PER_KWH).alias(name)
        for name, power in power_exprs.items()
    ]
    return (
        deduplicate_readings(
            readings.filter(all_present(POWER_COLUMNS)), *POWER_COLUMNS
        )
        .groupBy("building_id", calendar_date("measured_at").alias("day"))
        .agg(count("*").alias("readings"), *energy_aggs)
    )


def compute_weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute mean, exact median and maximum consumption per building and hour of the week.

    The median is selected by position from sorted rows, so no group has to fit in memory.
    """
    group_keys = ["building_id", "weekday_int", "hour"]
    calendar_cols = {
        "weekday_int": weekday(calendar_date("measured_at")),
        "hour": hour_of_day("measured_at"),
    }
    by_consumption = OrderedGroups.of(
        compute_consumption(readings).withColumns(calendar_cols),
        group_keys,
        ["consumption_w", "measured_at"],
        sized_by=readings.withColumns(calendar_cols).select(group_keys),
    )
    is_median_row = (2 * col("position") - col("size")).between(0, 2)
    return (
        by_consumption.with_position("position")
        .with_size("size")
        .rows.groupBy(*group_keys)
        .agg(
            count("*").alias("readings"),
            avg("consumption_w").alias("mean_w"),
            avg(when(is_median_row, col("consumption_w"))).alias("median_w"),
            F.max("consumption_w").alias("max_w"),
        )
    )


def _compute_rolling_consumption(
    readings: DataFrame, window_minutes: int, own_row: bool
) -> DataFrame:
    consumption = compute_consumption(readings)
    window_seconds = window_minutes * SECONDS_PER_MINUTE
    group_keys = ["building_id"]
    return with_rolling_stats(
        consumption, group_keys, "measured_at", "consumption_w", window_seconds, own_row
    )


def find_monthly_peaks(readings: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Return each building's monthly peak rolling mean and its end time, using full windows only."""
    rolling_means = (
        _compute_rolling_consumption(readings, window_minutes, own_row=True)
        .filter(col("recent.rows") >= window_minutes)
        .select("building_id", month_start("measured_at"), "recent.mean", "measured_at")
        .toDF("building_id", "month", "peak_w", "peak_at")
    )
    order = [F.round("peak_w", 3).desc(), asc("peak_at")]
    return top_k(rolling_means, ["building_id", "month"], order, 1).drop("place")


def detect_spikes(
    readings: DataFrame,
    window_minutes: int = 60,
    z_threshold: float = 4.0,
    min_readings: int = 20,
    min_stddev_w: float = 1.0,
) -> DataFrame:
    """Return readings whose absolute z-score over the preceding window exceeds ``z_threshold``."""
    baseline = col("recent.mean")
    stddev = col("recent.deviation")
    z_score = try_divide(col("consumption_w") - baseline, stddev)
    return (
        _compute_rolling_consumption(readings, window_minutes, own_row=False)
        .filter((col("recent.rows") >= min_readings) & (stddev > min_stddev_w))
        .select(
            *READING_KEY,
            "consumption_w",
            baseline.alias("baseline_w"),
            z_score.alias("z_score")
        )
        .filter(F.abs(nan_to_null("z_score")) > z_threshold)
    )


def compute_weather_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each weather and power column pair, per building.

    Each pair uses only rows where both values are present. The coefficient is null unless both
    columns vary over those rows.
    """
    both_present = all_present(["x", "y"])
    x = when(both_present, col("x"))
    y = when(both_present, col("y"))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # In ANSI mode Spark's corr fails on a constant column, so compute the correlation manually.
    raw_corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clipped_corr = when(F.abs(raw_corr) > 1, signum(raw_corr)).otherwise(raw_corr)
    return (
        deduplicate_readings(readings, *SENSOR_COLUMNS)
        .unpivot(["building_id", *POWER_COLUMNS], WEATHER_COLUMNS, "weather", "x")
        .unpivot(["building_id", "weather", "x"], POWER_COLUMNS, "power", "y")
        .groupBy("building_id", "weather", "power")
        .agg(
            count(x).alias("readings"),
            when(both_vary, clipped_corr).alias("correlation"),
        )
    )


def estimate_power_quantiles(readings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate quantiles of each power column per building, for weekdays and weekends.

    Each estimate is an observed value with a relative rank error of at most 1 / ``accuracy``.
    Readings are not deduplicated, so only quantile sketches are shuffled.
    """

    def summarize_sensor(sensor: str) -> Column:
        value = nan_to_null(sensor)
        estimates = percentile_approx(value, list(QUANTILES.values()), accuracy)
        quantile_cols = [
            estimates[index].alias(name) for index, name in enumerate(QUANTILES)
        ]
        return struct(count(value).alias("readings"), *quantile_cols).alias(sensor)

    return (
        readings.groupBy("building_id", day_label())
        .agg(*map(summarize_sensor, POWER_COLUMNS))
        .unpivot(["building_id", "label"], POWER_COLUMNS, "sensor", "summary")
        .select("building_id", "sensor", "label", "summary.*")
        .filter(col("readings") > 0)
    )
