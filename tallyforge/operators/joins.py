"""Joins against lookup tables that have at most one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyforge.operators.partitioning import shuffle_partition_count


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise the null-safe condition
    forces a new shuffle on both sides, which adaptive query execution (AQE) needs to split a skewed
    key. AQE cannot do this in a plain join with a table that was just aggregated by the same key.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salt_key(df: DataFrame, *id_cols: Column | str) -> Column:
    """Return a salt that hashes ``id_cols`` evenly into as many buckets as shuffle partitions."""
    return pmod(xxhash64(*id_cols), lit(shuffle_partition_count(df.sparkSession)))


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted ``lookup`` that spreads each key across all tasks without relying on AQE.

    Lookup rows are replicated only for the salt values that occur with their key, so rare keys add
    no unnecessary copies. ``df`` is read twice.
    """
    salted_df = df.withColumn("_salt", salt_key(df, id_col))
    salted_lookup_df = lookup(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return lookup(salted_df, salted_lookup_df, [*keys, "_salt"], how).drop("_salt")
