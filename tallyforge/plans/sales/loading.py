"""Ingest raw sales files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tallyforge.operators.joins import lookup
from tallyforge.operators.ranking import top_k
from tallyforge.sources.sales_csv import (
    SALES_SCHEMA,
    parse_sales_lines,
    read_sales_files,
)
from tallyforge.sources.scratch import materialize
from tallyforge.sources.tables import to_ddl_schema
from tallyforge.sources.versioned import VersionedTable, overwrite_table

GAME_KEY = ["title", "console"]


def load_sales(spark: SparkSession, sales_path: str, table_path: str) -> DataFrame:
    """Load sales files into a typed table, overwriting it. Malformed fields become null."""
    return overwrite_table(read_sales_files(spark, sales_path), table_path)


def load_valid_lines(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load the valid lines, quarantine the invalid ones and return the quarantine table."""
    parsed = parse_sales_lines(lines)
    is_valid = col("reason").isNull()
    overwrite_table(parsed.filter(is_valid).select(*SALES_SCHEMA), table_path)
    rejects = parsed.filter(~is_valid).select(
        "file_id", "line_no", "raw_line", "reason"
    )
    return overwrite_table(rejects, quarantine_path)


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines and keep the valid ones with a non-null title and console."""
    return (
        parse_sales_lines(lines).filter(col("reason").isNull()).dropna(subset=GAME_KEY)
    )


def merge_into_catalogue(lines: DataFrame, catalogue_path: str) -> DataFrame:
    """Upsert games into the catalogue and return the full updated table.

    Games are keyed by title and console. A game's last valid line replaces all its catalogue rows.
    ``change`` is 'updated', 'inserted' or 'kept'. Merging the same lines again leaves the sales
    data unchanged, and an interrupted merge leaves the existing catalogue intact.
    """
    catalogue = VersionedTable(
        lines.sparkSession, catalogue_path, to_ddl_schema(SALES_SCHEMA)
    ).read()
    latest_lines = top_k(
        filter_accepted_lines(lines), GAME_KEY, [desc("file_id"), desc("line_no")], 1
    )
    incoming = materialize(latest_lines.select(*SALES_SCHEMA), "delivered-games")

    existing_keys = catalogue.select(
        *GAME_KEY, lit("updated").alias("change")
    ).distinct()
    upserts = incoming.join(existing_keys, GAME_KEY, "left").fillna(
        {"change": "inserted"}
    )
    unaffected = lookup(catalogue, incoming.select(GAME_KEY), GAME_KEY, "left_anti")
    merged = unaffected.withColumn("change", lit("kept")).unionByName(upserts)
    return overwrite_table(merged, catalogue_path)
