"""Month classification, cooling power regression and load forecasting on deduplicated readings."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    lit,
    month,
    signum,
    sinh,
    try_divide,
    zeroifnull,
)

from tallyforge.functions.dates import calendar_date, hour_of_day, hour_start
from tallyforge.functions.numbers import (
    MAX_FINITE_VALUE,
    all_present,
    clip_infinities,
    row_sum,
)
from tallyforge.models.forest import Forest, fit_classifier
from tallyforge.models.training import fit, predict
from tallyforge.operators.joins import lookup
from tallyforge.plans.power.readings import (
    COOLING_COLUMNS,
    LOCAL_TIMEZONE,
    READING_KEY,
    SENSOR_COLUMNS,
    WEATHER_COLUMNS,
    compute_consumption,
    day_label,
    is_held_out_day,
    deduplicate_readings,
)
from tallyforge.sources.scratch import materialize

MONTH_FEATURES = [*WEATHER_COLUMNS, "power_solar_plant"]
MONTH_FOREST = Forest(trees=20, depth=6)
COOLING_FEATURES = [*WEATHER_COLUMNS, "power_ventilation", "power_solar_plant"]
COOLING_FOREST = Forest(trees=10, depth=8)
LAST_MONTH_START = datetime(2025, 10, 1, tzinfo=UTC)


def predict_month(readings: DataFrame, forest: Forest = MONTH_FOREST) -> DataFrame:
    """Predict the month of each reading on held-out days from weather and solar power."""
    examples_df = (
        deduplicate_readings(
            readings.filter(all_present(MONTH_FEATURES)), *MONTH_FEATURES
        )
        .withColumn("month", month(calendar_date("measured_at")))
        .withColumn("label", col("month").cast("string"))
    )
    model = fit_classifier(
        examples_df.filter(~is_held_out_day()), MONTH_FEATURES, forest
    )
    test_df = examples_df.filter(is_held_out_day())
    predictions_df = predict(
        model, test_df, predicted_month=col("predicted_label").cast("int")
    )
    return predictions_df.select(*READING_KEY, "month", "predicted_month")


def predict_cooling_power(
    readings: DataFrame, forest: Forest = COOLING_FOREST
) -> DataFrame:
    """Predict cooling power for each complete reading on held-out days with one global model.

    The target is transformed with the inverse hyperbolic sine, which grows like a logarithm but
    allows negative values, so that sensor spikes do not bias the predictions upward.
    """
    complete_df = readings.filter(all_present(SENSOR_COLUMNS))
    examples_df = deduplicate_readings(
        complete_df, *COOLING_FEATURES, row_sum(COOLING_COLUMNS).alias("cooling_w")
    )
    stages = [
        VectorAssembler(inputCols=COOLING_FEATURES, outputCol="features"),
        RandomForestRegressor(
            numTrees=forest.trees,
            maxDepth=forest.depth,
            seed=forest.seed,
            featureSubsetStrategy="all",
            minInstancesPerNode=10,
        ),
    ]
    watts_per_kw = 1000.0
    cooling_kw = clip_infinities("cooling_w") / watts_per_kw
    # Spark's asinh loses all precision for large negative values, so use abs and restore the sign.
    label = (signum(cooling_kw) * asinh(F.abs(cooling_kw))).alias("label")
    train_df = examples_df.filter(~is_held_out_day()).select(*COOLING_FEATURES, label)
    model = fit(Pipeline(stages=stages), train_df)
    predicted_watts = sinh("prediction") * watts_per_kw
    predictions_df = predict(
        model, examples_df.filter(is_held_out_day()), predicted_w=predicted_watts
    )
    return predictions_df.select(*READING_KEY, "cooling_w", "predicted_w")


def _smoothed_mean(
    total_col: str, weight: Column | str, prior: Column, prior_weight: Column | float
) -> Column:
    """Shrink ``total_col / weight`` toward ``prior``, returning the prior if there is no weight."""
    smoothed = try_divide(
        col(total_col) + prior * prior_weight, zeroifnull(weight) + prior_weight
    )
    return coalesce(smoothed, prior)


def forecast_hourly_load(
    readings: DataFrame,
    start: datetime = LAST_MONTH_START,
    timezone: str = LOCAL_TIMEZONE,
    prior_hours: float = 3.0,
) -> DataFrame:
    """Return each building's actual and forecast hourly load from ``start`` onward.

    Usage follows local office hours, so the forecast is the building's mean before ``start`` for
    the same local hour and day type. Sparse history is smoothed toward the global profile, scaled
    to the building's load level and weighted as ``prior_hours`` hours of observations. New
    buildings fall back to the global profile. With no history at all, the forecast is 0.
    """
    profile_keys = ["label", "local_hour"]
    hourly_df = materialize(
        compute_consumption(readings)
        .groupBy("building_id", hour_start("measured_at").alias("measured_at"))
        .agg(avg("consumption_w").alias("actual_w"))
        .select("*", day_label(timezone))
        .withColumn("local_hour", hour_of_day("measured_at", timezone)),
        "hourly-loads",
    )
    is_historical = col("measured_at") < hour_start(lit(start))
    history_df = (
        hourly_df.filter(is_historical & (F.abs("actual_w") < MAX_FINITE_VALUE))
        .groupBy("building_id", *profile_keys)
        .agg(F.sum("actual_w").alias("load"), count("*").alias("hours"))
    )
    total_load = F.sum("load").alias("load")
    total_hours = F.sum("hours").alias("hours")
    global_mean = lit(history_df.agg(F.sum("load") / F.sum("hours")).first()[0] or 0.0)
    global_profile_df = (
        history_df.groupBy(*profile_keys)
        .agg(total_load, total_hours)
        .select(
            *profile_keys,
            _smoothed_mean("load", "hours", global_mean, 1.0).alias("common_w")
        )
    )
    scale_factors_df = (
        lookup(history_df, global_profile_df, profile_keys)
        .groupBy("building_id")
        .agg(total_load, F.sum(col("hours") * col("common_w")).alias("expected"))
        .select(
            "building_id",
            _smoothed_mean("load", "expected", lit(1.0), global_mean).alias("level"),
        )
    )

    forecast_df = lookup(
        hourly_df.filter(~is_historical),
        history_df,
        ["building_id", *profile_keys],
        "left",
    )
    forecast_df = lookup(
        lookup(forecast_df, scale_factors_df, ["building_id"], "left"),
        global_profile_df,
        profile_keys,
        "left",
    )
    prior = coalesce("common_w", global_mean) * coalesce("level", lit(1.0))
    return forecast_df.select(
        "building_id",
        col("measured_at").alias("hour_start"),
        "actual_w",
        _smoothed_mean("load", "hours", prior, prior_hours).alias("forecast_w"),
    )
