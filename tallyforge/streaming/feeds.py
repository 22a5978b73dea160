"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyforge.operators.partitioning import shuffle_partition_count
from tallyforge.sources.tables import TABLE_SCHEMAS, to_ddl_schema

BATCH_BYTES_PER_TASK = 128 * 1024 * 1024


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in micro-batches sized to the cluster.

    By default Spark ignores files more than a week older than the newest one. Late-arriving files
    often keep their original modification times, so the age limit is effectively disabled.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=shuffle_partition_count(spark) * BATCH_BYTES_PER_TASK,
        maxFileAge="36500d",
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Stream Parquet files from a directory using the schema declared for ``table_name``."""
    return (
        create_stream_reader(spark)
        .schema(to_ddl_schema(TABLE_SCHEMAS[table_name]))
        .parquet(input_dir)
    )
