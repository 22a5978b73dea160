"""Column definitions and feature engineering for power readings.

Rows with the same building and time are duplicates. Power is in watts, averaged over the minute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, dayofmonth, when

from tallyforge.functions.dates import calendar_date
from tallyforge.functions.numbers import all_present, row_sum

READING_KEY = ["building_id", "measured_at"]
WEATHER_COLUMNS = ["temperature", "humidity"]
COOLING_COLUMNS = ["power_water_cooling_01", "power_water_cooling_02"]
ELEVATOR_COLUMNS = ["power_elevator_01", "power_elevator_02"]
CONSUMER_COLUMNS = [
    *COOLING_COLUMNS,
    "power_ventilation",
    *ELEVATOR_COLUMNS,
    "power_ev_charging",
]
POWER_COLUMNS = [*CONSUMER_COLUMNS, "power_solar_plant"]
SENSOR_COLUMNS = [*WEATHER_COLUMNS, *POWER_COLUMNS]

# Maps each weekend model feature to the sensor columns summed to compute it.
FEATURE_SENSORS = {
    "power_water_cooling": COOLING_COLUMNS,
    "power_ventilation": ["power_ventilation"],
    "power_elevator": ELEVATOR_COLUMNS,
    "power_ev_charging": ["power_ev_charging"],
    "power_solar_plant": ["power_solar_plant"],
}
FEATURES = list(FEATURE_SENSORS)

WEEKDAY, WEEKEND = LABELS = ("weekday", "weekend")
LOCAL_TIMEZONE = "Europe/Helsinki"
WATT_MINUTES_PER_KWH = 60_000

_SATURDAY = 5


def deduplicate_readings(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct rows of the reading key and ``columns``, projecting before the shuffle."""
    return readings.select(*READING_KEY, *columns).distinct()


def compute_consumption(readings: DataFrame, *columns: Column | str) -> DataFrame:
    """Sum the six consumers as ``consumption_w`` for each distinct reading that has all of them."""
    complete_df = readings.filter(all_present(CONSUMER_COLUMNS))
    return deduplicate_readings(
        complete_df, row_sum(CONSUMER_COLUMNS).alias("consumption_w"), *columns
    )


def day_label(timezone: str = "UTC") -> Column:
    """Return 'weekend' for readings on a Saturday or Sunday in ``timezone``, else 'weekday'."""
    weekday = F.weekday(calendar_date("measured_at", timezone))
    return when(weekday >= _SATURDAY, WEEKEND).otherwise(WEEKDAY).alias("label")


def is_held_out_day(timezone: str = "UTC") -> Column:
    """Return whether the reading is held out from training (every fifth day of the month)."""
    return dayofmonth(calendar_date("measured_at", timezone)) % 5 == 0


def build_model_inputs(
    readings: DataFrame,
    required_sensors: Sequence[str] = tuple(SENSOR_COLUMNS),
    timezone: str = "UTC",
) -> DataFrame:
    """Build the five features, day of week and label for rows with all ``required_sensors``."""
    day = calendar_date("measured_at", timezone)
    return readings.filter(all_present(required_sensors)).select(
        *READING_KEY,
        *(
            row_sum(sensors).alias(feature)
            for feature, sensors in FEATURE_SENSORS.items()
        ),
        F.weekday(day).alias("weekday_int"),
        date_format(day, "EEEE").alias("weekday"),
        day_label(timezone),
    )


def build_local_model_inputs(
    readings: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Build deduplicated model inputs using local dates, keeping rows with missing weather data."""
    inputs_df = build_model_inputs(
        deduplicate_readings(readings, *POWER_COLUMNS), POWER_COLUMNS, timezone
    )
    local_date = calendar_date("measured_at", timezone).alias("local_date")
    return inputs_df.select(
        *READING_KEY, *FEATURES, local_date, "weekday_int", "weekday", "label"
    )


def build_labeled_examples(readings: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return the features and label of each distinct, complete reading."""
    return deduplicate_readings(build_model_inputs(readings), *FEATURES).select(
        "*", day_label(timezone)
    )
