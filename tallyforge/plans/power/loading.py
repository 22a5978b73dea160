"""Ingest Parquet batches of per-minute readings into a single table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, date_format

from tallyforge.functions.dates import calendar_date
from tallyforge.functions.numbers import all_present
from tallyforge.plans.power.readings import (
    SENSOR_COLUMNS,
    day_label,
    deduplicate_readings,
)
from tallyforge.sources.tables import read_readings
from tallyforge.sources.versioned import overwrite_table


def load_readings(
    spark: SparkSession, deliveries: Sequence[str], table_path: str
) -> DataFrame:
    """Union and deduplicate the input batches, then overwrite the table with the result.

    Timestamps without a time zone are interpreted as UTC. Sensor values are left unchanged.
    """
    combined_df = reduce(
        DataFrame.unionByName, (read_readings(spark, path) for path in deliveries)
    )
    return overwrite_table(
        deduplicate_readings(combined_df, *SENSOR_COLUMNS), table_path
    )


def compute_daily_coverage(readings: DataFrame) -> DataFrame:
    """Return total and complete reading counts and the time range per building and UTC day."""
    day = calendar_date("measured_at")
    weekday = date_format(day, "EEEE").alias("weekday")
    return readings.groupBy("building_id", day.alias("day"), weekday, day_label()).agg(
        count("*").alias("readings"),
        count_if(all_present(SENSOR_COLUMNS)).alias("usable"),
        F.min("measured_at").alias("first_at"),
        F.max("measured_at").alias("last_at"),
    )
