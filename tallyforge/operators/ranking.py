"""Rank rows within groups without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyforge.operators.joins import lookup


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``place``.

    Spark applies the limit in each partition before the shuffle (for ``k`` up to
    spark.sql.optimizer.windowGroupLimitThreshold), so only candidate rows are shuffled.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one place, not {k}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Intended for data where rows sharing a key are duplicates.

    Like ``distinct``, this also drops duplicates before the shuffle, but it compares only the
    keys, which is faster for wide or nested rows.
    """
    return top_k(df, keys, [col(key) for key in keys], 1).drop("place")


def with_rank(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str], name: str
) -> DataFrame:
    """Add each row's rank in its group by descending score. Ties share a rank, as in SQL ``RANK``.

    Only the distinct scores in each group are sorted, which suits low-cardinality scores such as
    counts and rounded totals. The input is read twice.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, score_cols))
    higher_score_count = F.sum("count").over(window) - col("count")
    ranks = (
        df.groupBy(*keys, *score_cols)
        .count()
        .select(*keys, *score_cols, (higher_score_count + 1).cast("int").alias(name))
    )
    return lookup(df, ranks, [*keys, *score_cols])
