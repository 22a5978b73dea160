"""Deterministic sampling based on a seeded hash of each row's ID columns.

Unlike ``randomSplit`` and ``sample``, results are unaffected by input order, partitioning or task
retries, and duplicate rows are always assigned to the same split.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from tallyforge.operators.ordered import OrderedGroups


def _uniform_hash(id_cols: Sequence[str], seed: int) -> Column:
    """Hash the ID columns to a uniformly distributed value between 0 and 1."""
    return xxhash64(lit(seed), *id_cols) / 2.0**64 + 0.5


def assign_train_test_split(
    id_cols: Sequence[str], test_fraction: float, seed: int
) -> Column:
    """Label each row 'test' with probability ``test_fraction``, otherwise 'train'."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"the test share must lie from 0 to 1, not {test_fraction}")
    return when(_uniform_hash(id_cols, seed) < test_fraction, "test").otherwise("train")


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_cols: Sequence[str],
    fraction: Fraction,
    seed: int,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up; add its full size as ``stratum_rows``.

    ``sized_by`` is forwarded to ``OrderedGroups.of``.
    """
    hashed_df = df.withColumn("_lot", _uniform_hash(id_cols, seed))
    row_index = col("_position") - 1
    return (
        OrderedGroups.of(hashed_df, strata_cols, ["_lot", *id_cols], sized_by=sized_by)
        .with_size("stratum_rows")
        .with_position("_position")
        .rows.filter(
            row_index * fraction.denominator < col("stratum_rows") * fraction.numerator
        )
        .drop("_lot", "_position")
    )
