"""Schemas and readers for the Parquet input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

TABLE_SCHEMAS = {
    "game_sales": {
        "title": "string",
        "console": "string",
        "genre": "string",
        "publisher": "string",
        "developer": "string",
        "na_sales": "double",
        "jp_sales": "double",
        "pal_sales": "double",
        "other_sales": "double",
        "release_date": "date",
    },
    "game_sales_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "raw_line": "string",
    },
    "match_events": {
        "event_id": "bigint",
        "competition": "string",
        "season": "string",
        "match_id": "bigint",
        "home_team": "string",
        "away_team": "string",
        "event_name": "string",
        "sub_event": "string",
        "event_team": "string",
        "event_player_id": "bigint",
        "event_period": "string",
        "event_time": "double",
        "tags": "array<string>",
        "start_position": "struct<x: double, y: double>",
        "end_position": "struct<x: double, y: double>",
    },
    "players": {
        "player_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "birth_area": "string",
        "player_role": "string",
        "foot": "string",
    },
    "event_kinds": {"kind_id": "bigint", "event_name": "string", "sub_event": "string"},
    "tag_names": {"tag_id": "bigint", "tag_name": "string"},
    "article_pages": {
        "page_id": "bigint",
        "title": "string",
        "revision": "struct<timestamp: timestamp, text: string>",
    },
    "article_exports": {"export_id": "bigint", "xml_text": "string"},
    "power_readings": {
        "building_id": "bigint",
        "measured_at": "timestamp",
        "temperature": "double",
        "humidity": "double",
        "power_water_cooling_01": "double",
        "power_water_cooling_02": "double",
        "power_ventilation": "double",
        "power_elevator_01": "double",
        "power_elevator_02": "double",
        "power_ev_charging": "double",
        "power_solar_plant": "double",
    },
}

# Maps the camelCase columns of football feeds to the names that the jobs use.
_FOOTBALL_COLUMN_RENAMES = {
    "matchId": "match_id",
    "eventId": "event_id",
    "homeTeam": "home_team",
    "awayTeam": "away_team",
    "event": "event_name",
    "subEvent": "sub_event",
    "eventTeam": "event_team",
    "eventPlayerId": "event_player_id",
    "eventPeriod": "event_period",
    "eventTime": "event_time",
    "startPosition": "start_position",
    "endPosition": "end_position",
    "enPosition": "end_position",
    "playerId": "player_id",
    "firstName": "first_name",
    "lastName": "last_name",
    "birthArea": "birth_area",
    "role": "player_role",
}


def to_ddl_schema(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def table_path(data_dir: str, name: str) -> str:
    """Return the path under ``data_dir`` of a table in ``TABLE_SCHEMAS``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(to_ddl_schema(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_football_table(spark: SparkSession, path: str) -> DataFrame:
    """Read events or players from any Parquet path, renaming camelCase columns to snake_case."""
    return spark.read.parquet(path).withColumnsRenamed(_FOOTBALL_COLUMN_RENAMES)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read per-minute power readings from any Parquet path.

    A ``timestamp`` column is renamed to ``measured_at``, and timestamps without a time zone are
    treated as UTC. If the ``building_id`` column is missing, it defaults to 0.
    """
    # Parquet stores both timestamp types as the same number, so the read schema converts them.
    fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in spark.read.parquet(path).schema
    ]
    readings = spark.read.schema(StructType(fields)).parquet(path)
    readings = readings.withColumnRenamed("timestamp", "measured_at")
    if "building_id" in readings.columns:
        return readings
    return readings.select(lit(0).cast("bigint").alias("building_id"), "*")
