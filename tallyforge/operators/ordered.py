"""Skew-aware window functions for groups of any size.

A standard window sorts each group in a single task. ``OrderedGroups`` checks group sizes first and
uses a standard window for normal-sized groups. Hot groups are range-partitioned into consecutive
slices; each slice is processed independently, then adjusted using one-row summaries of the
preceding slices. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tallyforge.operators.joins import lookup
from tallyforge.operators.partitioning import find_hot_keys, shuffle_partition_count
from tallyforge.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows with methods for adding window columns."""

    keys: Sequence[str]
    order: Sequence[str]
    descending: bool
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        descending: bool = False,
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group rows by ``keys``; the ``order`` columns must uniquely identify rows within a group.

        Triggers a Spark job to count rows per group. If ``df`` is expensive to compute, pass
        ``sized_by``: a cheaper DataFrame containing only a subset (possibly empty) of the key
        columns, with at least as many rows per key.
        """
        groups = cls(keys, order, descending, df)
        sized_by = df.select(*keys) if sized_by is None else sized_by
        hot_keys = find_hot_keys(sized_by)
        if hot_keys is None:
            return groups
        if sized_by.columns:
            normal_df = lookup(df, hot_keys, sized_by.columns, "left_anti")
            hot_df = lookup(df, hot_keys, sized_by.columns, "left_semi")
        else:
            normal_df, hot_df = df.filter(lit(False)), df
        partitioned_df = hot_df.repartitionByRange(
            shuffle_partition_count(df.sparkSession), *keys, *groups._sorting()
        )
        # Range boundaries are sampled, so materialize the slices to keep repeated reads consistent.
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id()), "slices"
        )
        return replace(groups, whole=normal_df, sliced=sliced_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE_COLUMN))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null value before each row."""
        last_by = min_by if self.descending else max_by
        last_in_slice = last_by(value, when(value.isNotNull(), struct(*self.order)))
        return self._with(
            name,
            within=lambda window: _last_non_null(value).over(
                window.rowsBetween(*_PRECEDING_FRAME)
            ),
            across=lambda window: _last_non_null(last_in_slice).over(
                window.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine=coalesce,
        )

    def with_running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add a running sum that includes the current row. ``value`` must not be null."""
        return self._with(
            name,
            within=lambda window: F.sum(value).over(
                window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            across=lambda window: F.sum(F.sum(value)).over(
                window.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine=lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
        )

    def with_position(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self.with_running_sum(name, lit(1))

    def with_size(self, name: str) -> OrderedGroups:
        """Add the number of rows in each row's group."""
        return self._with(
            name,
            within=lambda window: count("*").over(
                window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            across=lambda window: F.sum(count("*")).over(
                window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
            combine=lambda slice_size, group_size: group_size,
        )

    def _sorting(self) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in self.order]

    def _with(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        across: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add a column that combines window results ``within`` each slice and ``across`` slices."""
        group_window = Window.partitionBy(*self.keys).orderBy(*self._sorting())
        normal_df = self.whole.withColumn(name, within(group_window))
        if self.sliced is None:
            return replace(self, whole=normal_df)
        slice_keys = [*self.keys, _SLICE_COLUMN]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self._sorting())
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        summary_df = self.sliced.groupBy(*slice_keys).agg(
            across(summary_window).alias(_CARRY_COLUMN)
        )
        sliced_df = (
            lookup(self.sliced, materialize(summary_df, "slice-summaries"), slice_keys)
            .withColumn(name, combine(within(slice_window), col(_CARRY_COLUMN)))
            .drop(_CARRY_COLUMN)
        )
        return replace(self, whole=normal_df, sliced=sliced_df)
