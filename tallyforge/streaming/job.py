"""Run streaming jobs that read files from an input directory and write to a ``LiveTable``."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyforge.operators.joins import lookup
from tallyforge.session import is_local, settings
from tallyforge.streaming.live_table import TableSpec, LiveTable

IDS_PER_RANGE = 250_000

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_CONFIG_PREFIX = "spark.sql.streaming.stateStore"


def _get_local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    """Return configs for one state store per core (not 200) and fewer checkpoint shell calls."""
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


def _get_state_store_defaults(
    spark: SparkSession, keeps_running: bool
) -> dict[str, str]:
    """Return defaults for the state store configs that the session has not set.

    State is stored in RocksDB, with row count tracking disabled to avoid an extra read. Only
    long-running jobs use changelog checkpointing. A scheduled job would have to replay the
    changelog on every start, so it checkpoints snapshots instead.
    """
    defaults = {
        f"{_STATE_STORE_CONFIG_PREFIX}.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_CONFIG_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        f"{_STATE_STORE_CONFIG_PREFIX}.rocksdb.changelogCheckpointing.enabled": str(
            keeps_running
        ).lower(),
        **(_get_local_mode_defaults(spark) if is_local(spark) else {}),
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame and unpersist it when the block exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Memory:
    """State that a job carries across batches, stored in a separate table.

    ``reduce`` drops redundant rows within a batch. ``compare`` checks the result against the state
    table and returns the rows to process. Those rows are then written to the state table, except
    any that an optional ``known`` column flags as already stored.
    """

    layout: TableSpec
    reduce: Callable[[DataFrame], DataFrame]
    compare: Callable[[DataFrame, LiveTable], DataFrame]

    @classmethod
    def of_rows(cls, spec: TableSpec) -> "Memory":
        """Create state that deduplicates rows across batches on the columns in ``spec``."""

        def filter_new_rows(rows: DataFrame, state_table: LiveTable) -> DataFrame:
            existing = state_table.read(rows)
            # Force a sort-merge join: keys compress so well that Spark would broadcast millions.
            return lookup(rows, existing.hint("merge"), existing.columns, "left_anti")

        return cls(spec, DataFrame.distinct, filter_new_rows)

    @classmethod
    def of_groups(
        cls, spec: TableSpec, group_keys: Sequence[str], id_column: str | None = None
    ) -> "Memory":
        """Create state that returns all distinct rows seen so far for each group in a batch.

        Repartitioning by group colocates its rows, so shared values compress well and the job can
        aggregate locally. For potentially large groups, set ``id_column`` to an integer column
        that identifies rows within a group; each group is then split into ID ranges.
        """

        def load_affected_groups(rows: DataFrame, state_table: LiveTable) -> DataFrame:
            existing = lookup(
                state_table.read(rows),
                rows.select(*group_keys).distinct(),
                group_keys,
                "left_semi",
            )
            flagged = existing.withColumn("known", lit(True))
            range_columns = (
                {"_range": floor(col(id_column) / IDS_PER_RANGE)} if id_column else {}
            )
            return (
                flagged.unionByName(rows, allowMissingColumns=True)
                .withColumns(range_columns)
                .repartition(*group_keys, *range_columns)
                .groupBy(*rows.columns, *range_columns)
                .agg((count("known") > 0).alias("known"))
                .select(*rows.columns, "known")
            )

        return cls(spec, lambda rows: rows, load_affected_groups)

    def additions(self, compared: DataFrame) -> DataFrame:
        """Return the rows from ``compare`` that should be written to the state table."""
        new_rows = (
            compared.filter(~col("known")) if "known" in compared.columns else compared
        )
        return new_rows.select(StructType.fromDDL(self.layout.schema).names)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains an output table.

    ``updates`` builds a stream from the input directory. Without ``memory``, batches are written
    unchanged. With it, ``merge`` turns the output of ``memory.compare`` into changes to the current
    table. ``present`` optionally transforms the stored rows on read.
    """

    layout: TableSpec
    updates: Callable[[SparkSession, str], DataFrame]
    memory: Memory | None = None
    merge: Callable[[DataFrame, LiveTable], DataFrame] | None = None
    present: Callable[[DataFrame], DataFrame] | None = None

    def read(self, spark: SparkSession, table_path: str) -> DataFrame:
        """Return the job's current output. Safe to call while the job is running."""
        rows = LiveTable(spark, table_path, self.layout).read()
        return self.present(rows) if self.present else rows

    def start(
        self,
        spark: SparkSession,
        input_dir: str,
        table_path: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        ``every`` is the trigger interval, such as '1 minute'. If omitted, the job processes the
        available files and stops. The checkpoint and state are stored under ``table_path`` because
        they are tied to that table's batch IDs.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with settings(
            spark, _get_state_store_defaults(spark, keeps_running=bool(every))
        ):
            return (
                self.updates(spark, input_dir)
                .writeStream.outputMode("update")
                .foreachBatch(partial(self._store, table_path))
                .trigger(**trigger)
                .start(checkpointLocation=f"{table_path}/_checkpoint")
            )

    def _store(self, table_path: str, batch: DataFrame, batch_id: int) -> None:
        table = LiveTable(batch.sparkSession, table_path, self.layout)
        if self.memory is None:
            if table.holds(batch_id):
                # An already applied batch must still be evaluated so that Spark commits its state.
                batch.write.format("noop").mode("append").save()
            table.apply(batch, batch_id)
            return
        state_table = LiveTable(
            batch.sparkSession, f"{table_path}/memory", self.memory.layout
        )
        # Update the state table last, so a batch retried after a failure sees the same state.
        with (
            _persisted(self.memory.reduce(batch)) as rows,
            _persisted(self.memory.compare(rows, state_table)) as compared,
        ):
            table.apply(self.merge(compared, table), batch_id)
            state_table.apply(self.memory.additions(compared), batch_id)
