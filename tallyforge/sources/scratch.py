"""Store intermediate results in a shared scratch directory so that they survive executor loss."""

import atexit
import logging
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tallyforge.session import is_local
from tallyforge.sources import filesystem

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_scratch_dirs_by_app_id: dict[str, set[str]] = defaultdict(set)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    root_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if root_dir:
        return root_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallyforge-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def _get_app_scratch_dirs(spark: SparkSession) -> set[str]:
    return _scratch_dirs_by_app_id[spark.sparkContext.applicationId]


def allocate_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root and register it for cleanup."""
    path = f"{get_scratch_root(spark).rstrip('/')}/{purpose}-{uuid4().hex}"
    _get_app_scratch_dirs(spark).add(path)
    return path


def _remove_scratch_dir(spark: SparkSession, path: str) -> None:
    _get_app_scratch_dirs(spark).remove(path)
    filesystem.remove_tree(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this application allocated within the block.

    DataFrames may read from them lazily, so write or show results inside the block.
    """
    existing_dirs = set(_get_app_scratch_dirs(spark))
    try:
        yield
    finally:
        for path in _get_app_scratch_dirs(spark) - existing_dirs:
            _remove_scratch_dir(spark, path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    Reading from Parquet also gives Spark accurate size statistics, so downstream joins broadcast
    the result only if it is small.
    """
    return _write_and_read(rows, allocate_scratch_dir(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Eagerly cache a DataFrame for the duration of the block and yield its row count.

    Lineage is preserved, so lost partitions are recomputed. Plans built inside the block see the
    DataFrame's actual size and partitioning.
    """
    try:
        yield rows.persist().count()
    finally:
        rows.unpersist()


class IterationState:
    """The state of an iterative job, checkpointed on each iteration to truncate its lineage."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: str | None = None

    def save(self, rows: DataFrame, **metric_exprs: Column) -> tuple[DataFrame, dict]:
        """Replace the previous checkpoint and return the saved rows and their aggregate metrics."""
        spark = rows.sparkSession
        previous_dir, self._folder = self._folder, allocate_scratch_dir(
            spark, self._purpose
        )
        checkpointed = _write_and_read(rows, self._folder)
        if previous_dir:
            _remove_scratch_dir(spark, previous_dir)
        agg_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
        metrics = checkpointed.agg(*agg_exprs).first().asDict()
        _log.info("%s: %s", self._purpose, metrics)
        return checkpointed, metrics
