"""Read and write pipe-delimited sales files with a header and the catalogue's ten columns.

Input arrives as files or as a table of raw lines (file_id, line_no, raw_line). Both go through
Spark's CSV parser and the same type conversions, so every job parses fields consistently. An
empty, missing or unparseable field becomes null without affecting the rest of its line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    dense_rank,
    floor,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tallyforge.functions.parsing import parse_date, parse_number
from tallyforge.operators.joins import lookup
from tallyforge.sources.scratch import materialize
from tallyforge.sources.tables import TABLE_SCHEMAS, to_ddl_schema

SALES_SCHEMA = TABLE_SCHEMAS["game_sales"]
SEPARATOR = "|"
LINES_PER_FILE = 2_000_000

_RAW_SCHEMA = to_ddl_schema(dict.fromkeys(SALES_SCHEMA, "string"))
_CSV_OPTIONS = {"sep": SEPARATOR, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_PARSERS = {"double": parse_number, "date": parse_date}


def _parse_column(name: str) -> Column:
    parse = _PARSERS.get(SALES_SCHEMA[name])
    return parse(col(name)) if parse else col(name)


def _parse_columns() -> list[Column]:
    return [_parse_column(name).alias(name) for name in SALES_SCHEMA]


def _has_parse_error(data_type: str) -> Column:
    columns = [
        name for name, column_type in SALES_SCHEMA.items() if column_type == data_type
    ]
    error_flags = [
        col(name).isNotNull() & _parse_column(name).isNull() for name in columns
    ]
    return array_contains(array(*error_flags), True)


def scan_sales_files(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read all sales files under ``path`` as typed rows, using a batch or streaming reader."""
    reader = reader.schema(_RAW_SCHEMA).options(
        header=True, recursiveFileLookup=True, **_CSV_OPTIONS
    )
    return reader.csv(path).select(_parse_columns())


def read_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales file, or a directory of them, as typed rows."""
    return scan_sales_files(spark.read, path)


def read_sales_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as numbered raw lines. File IDs start at 1, in path order.

    Each task numbers the lines in its own file blocks. Only one row per block is sorted, to
    compute that block's line offset.
    """
    block_keys = ["file_path", "file_block_start"]
    raw_lines = spark.read.text(path, recursiveFileLookup=True).select(
        *(f"_metadata.{name}" for name in block_keys),
        monotonically_increasing_id().alias("tick"),
        col("value").alias("raw_line"),
    )
    lines = materialize(raw_lines, "sales-lines")
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy(*block_keys)
    )
    block_offsets = lines.groupBy(*block_keys).agg(
        dense_rank().over(Window.orderBy("file_path")).cast("bigint").alias("file_id"),
        (running_count - F.max("tick")).alias("offset"),
    )
    return lookup(lines, materialize(block_offsets, "sales-blocks"), block_keys).select(
        "file_id", (col("tick") + col("offset")).alias("line_no"), "raw_line"
    )


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed columns and a rejection ``reason``, null for valid lines.

    The reason is the first of 'field_count', 'bad_number' and 'bad_date' that applies.
    """
    options = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "miscounted"}
    fields = from_csv("raw_line", f"{_RAW_SCHEMA}, miscounted string", options)
    reason = (
        when(col("miscounted").isNotNull(), "field_count")
        .when(_has_parse_error("double"), "bad_number")
        .when(_has_parse_error("date"), "bad_date")
    )
    # The inline generator keeps Spark from reparsing the line for each field a later filter uses.
    return (
        lines.filter((col("line_no") > 1) & col("raw_line").rlike(r"\S"))
        .select("file_id", "line_no", "raw_line", inline(array(fields)))
        .select(
            "file_id", "line_no", "raw_line", *_parse_columns(), reason.alias("reason")
        )
    )


def write_sales_files(
    lines: DataFrame,
    folder: str,
    subfolders: Sequence[str] = (),
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write a table of raw lines to a new directory, one file per file_id.

    Files longer than ``lines_per_file`` are split into parts, each with a header, so that no
    single task has to write a huge file. ``subfolders`` lists additional columns of ``lines``
    to partition the output by.
    """
    partition_columns = [*subfolders, "file_id", "part"]
    lines_with_part = lines.withColumn(
        "part", floor((col("line_no") - 1) / lines_per_file)
    )
    header = {"line_no": lit(1), "raw_line": lit(SEPARATOR.join(SALES_SCHEMA))}
    (
        lines_with_part.filter(col("line_no") > 1)
        .select(*partition_columns, "line_no", "raw_line")
        .unionByName(
            lines_with_part.select(*partition_columns).distinct().withColumns(header)
        )
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .text(folder)
    )
