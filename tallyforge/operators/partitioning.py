"""Helpers for detecting data skew and increasing the parallelism of small scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallyforge.sources.scratch import materialize

HOT_GROUP_SETTING = "spark.tallyforge.minHotGroupRows"
MIN_HOT_GROUP_ROWS = 250_000


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan so that expensive per-row processing uses all cores.

    A single split of compressed text can take minutes to parse. Scans with more partitions than
    cores are returned unchanged, so this shuffles the output of at most one wave of tasks.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )


def hot_group_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the hot-group threshold: mean rows per shuffle partition, subject to a configured minimum.

    There are always fewer hot groups than shuffle partitions.
    """
    min_rows = int(spark.conf.get(HOT_GROUP_SETTING, str(MIN_HOT_GROUP_ROWS)))
    return max(min_rows, total_rows // shuffle_partition_count(spark))


def find_hot_keys(keys_df: DataFrame) -> DataFrame | None:
    """Return the hot keys, which are few enough to broadcast, or None if there are none."""
    key_counts = keys_df.groupBy(*keys_df.columns).count()
    total_rows, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    if not total_rows:
        return None
    threshold = hot_group_threshold(keys_df.sparkSession, total_rows)
    if max_count <= threshold:
        return None
    return broadcast(
        materialize(key_counts.filter(col("count") > threshold), "hot-keys")
    )
