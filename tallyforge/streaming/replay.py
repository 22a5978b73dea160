"""Replay a stored table through a streaming job, for backfills or testing on historical data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from tallyforge.session import settings
from tallyforge.sources import filesystem
from tallyforge.sources.scratch import allocate_scratch_dir
from tallyforge.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3
OPEN_FILES_PER_TASK = 8


def _write_parquet(rows: DataFrame, folder: str, subfolders: Sequence[str]) -> None:
    """Write partitioned Parquet with concurrent writers, so tasks need not buffer and sort rows."""
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)}
    with settings(rows.sparkSession, writer_conf):
        rows.write.parquet(folder, partitionBy=list(subfolders))


def replay(
    job: StreamJob,
    rows: DataFrame,
    deliveries: int = NUM_REPLAY_BATCHES,
    unit: Column | None = None,
    write_files: Callable[[DataFrame, str, Sequence[str]], None] = _write_parquet,
) -> DataFrame:
    """Replay all rows through the job in ``deliveries`` batches and return the output table.

    Rows are assigned to batches round-robin in a single pass. If the integer column ``unit`` is
    given, rows with the same value go to the same batch. The job stops after each batch and resumes
    from its checkpoint for the next, as it would when run on a schedule.
    """
    spark = rows.sparkSession
    scratch_dir = allocate_scratch_dir(spark, "replay")
    staging_dir, input_dir, table_path = (
        f"{scratch_dir}/{name}" for name in ("pending", "inbox", "table")
    )
    unit = col("_metadata.row_index") if unit is None else unit
    write_files(
        rows.withColumn("delivery", pmod(unit, lit(deliveries))),
        staging_dir,
        ["delivery"],
    )
    for batch_dir in filesystem.list_names(spark, staging_dir, "delivery="):
        filesystem.move(spark, f"{staging_dir}/{batch_dir}", f"{input_dir}/{batch_dir}")
        job.start(spark, input_dir, table_path).awaitTermination()
    return job.read(spark, table_path)
