"""Time-series operators that partition each series by day or smaller buckets for parallelism."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lag,
    lead,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    unix_seconds,
    var_pop,
    when,
    zeroifnull,
)

from tallyforge.functions.dates import (
    MICROS_PER_SECOND,
    epoch_day,
    seconds_between,
    add_seconds,
)

Aggregates = Mapping[str, Callable[[str], Column]]

_DAY_COLUMN = "_day"


def _explode_by_day(df: DataFrame, start: Column | str, end: Column | str) -> DataFrame:
    return df.withColumn(
        _DAY_COLUMN, explode(sequence(epoch_day(start), epoch_day(end)))
    )


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback_seconds: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that need at most ``lookback_seconds`` of history per series.

    ``build_columns`` receives a window ordered by epoch microseconds. Each day's trailing rows are
    replicated into the next day's partition, so results are exact across midnight. Rows older than
    the lookback may or may not be in the window.
    """
    window = Window.partitionBy(*keys, _DAY_COLUMN).orderBy("_micros")
    return (
        _explode_by_day(df, time_col, add_seconds(time_col, lookback_seconds))
        .withColumn("_micros", unix_micros(time_col))
        .withColumns(dict(build_columns(window)))
        .filter(col(_DAY_COLUMN) == epoch_day(time_col))
        .drop(_DAY_COLUMN, "_micros")
    )


def _moments(value: Column, window: WindowSpec) -> Column:
    """Return the count, sum and population variance of the values in a window."""
    aggregates = {"rows": F.count, "total": F.sum, "variance": var_pop}
    return struct(
        *(agg(value).over(window).alias(name) for name, agg in aggregates.items())
    )


def _combine_moments(older: Column, newer: Column) -> Column:
    """Combine two ``_moments`` structs into a count, mean and sample standard deviation."""
    count = older["rows"] + newer["rows"]
    total = zeroifnull(older["total"]) + zeroifnull(newer["total"])
    mean_diff = try_divide(newer["total"], newer["rows"]) - try_divide(
        older["total"], older["rows"]
    )
    sum_squared_deviations = (
        zeroifnull(older["variance"] * older["rows"])
        + zeroifnull(newer["variance"] * newer["rows"])
        + zeroifnull(
            try_divide(mean_diff * mean_diff * older["rows"] * newer["rows"], count)
        )
    )
    return struct(
        count.alias("rows"),
        try_divide(total, count).alias("mean"),
        when(count > 1, sqrt(sum_squared_deviations / (count - 1))).alias("deviation"),
    )


def with_rolling_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    seconds: int,
    own_row: bool,
) -> DataFrame:
    """Add ``recent``: the rolling count, mean and sample standard deviation over the last ``seconds``.

    For a row at time t, the window is (t - seconds, t] if ``own_row`` is true, else [t - seconds, t).

    Spark recomputes a sliding frame for every row, which is quadratic for a dense series. To avoid
    this, time is divided into buckets of one window length. Each row's window then covers the end
    of one bucket and the start of the next, and both parts are running aggregates.
    """
    start, end = (
        (1 - seconds * MICROS_PER_SECOND, 0)
        if own_row
        else (-seconds * MICROS_PER_SECOND, -1)
    )
    bucket = floor(unix_seconds(time_col) / seconds)
    bucket_window = Window.partitionBy(*keys, "_block")
    suffix_window = bucket_window.orderBy(desc("_at")).rangeBetween(
        Window.unboundedPreceding, -start
    )
    prefix_window = bucket_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, end
    )
    is_replica = col("_block") != bucket
    return (
        df.withColumn("_block", explode(array(bucket, bucket + 1)))
        .withColumn("_at", unix_micros(time_col))
        .withColumn("_older", _moments(when(is_replica, col(value_col)), suffix_window))
        .filter(~is_replica)
        .withColumn("_newer", _moments(col(value_col), prefix_window))
        .select(
            *df.columns, _combine_moments(col("_older"), col("_newer")).alias("recent")
        )
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold_seconds: int
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in each series, as (last_before, first_after).

    Intraday gaps are detected within each daily partition. Only the first and last timestamps of
    each day are compared across the whole series, to find gaps between days.
    """
    window = Window.partitionBy(*keys, _DAY_COLUMN).orderBy("first_after")
    prev_time, next_time = (
        offset_fn("first_after").over(window) for offset_fn in (lag, lead)
    )
    is_gap = seconds_between("last_before", "first_after") > threshold_seconds
    return (
        df.select(*keys, col(time_col).alias("first_after"))
        .distinct()
        .withColumn(_DAY_COLUMN, epoch_day("first_after"))
        .withColumns(
            {
                "last_before": prev_time,
                "at_edge": prev_time.isNull() | next_time.isNull(),
            }
        )
        .filter(col("at_edge") | is_gap)
        .withColumn(_DAY_COLUMN, when(~col("at_edge"), col(_DAY_COLUMN)))
        .select(
            *keys,
            coalesce("last_before", prev_time).alias("last_before"),
            "first_after",
        )
        .filter(is_gap)
    )


def _merge_spans_per_group(
    spans: DataFrame, keys: Sequence[str], max_gap_seconds: int, aggregates: Aggregates
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_prev_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", seconds_between(max_prev_end, "started_at") > max_gap_seconds
        )
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(agg(name).alias(name) for name, agg in aggregates.items()),
        )
        .drop("_span")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap_seconds: int, aggregates: Aggregates
) -> DataFrame:
    """Merge spans (started_at, ended_at) in each series that are at most ``max_gap_seconds`` apart.

    ``aggregates`` maps each additional column to an aggregate function, which must support
    re-aggregating partial results, like sum and max. Spans are first merged within each day they
    overlap. Only those near midnight, at most two per day, are then merged across the whole series.
    """
    day_keys = [*keys, _DAY_COLUMN]
    is_first_day = col(_DAY_COLUMN) == epoch_day("started_at")
    exploded_spans = _explode_by_day(spans, "started_at", "ended_at").withColumns(
        {name: when(is_first_day, col(name)) for name in aggregates}
    )
    is_within_day = epoch_day(add_seconds("started_at", -max_gap_seconds)) == epoch_day(
        add_seconds("ended_at", max_gap_seconds)
    )
    daily_spans = _merge_spans_per_group(
        exploded_spans, day_keys, max_gap_seconds, aggregates
    )
    daily_spans = daily_spans.withColumn(
        _DAY_COLUMN, when(is_within_day, col(_DAY_COLUMN))
    )
    return _merge_spans_per_group(
        daily_spans, day_keys, max_gap_seconds, aggregates
    ).drop(_DAY_COLUMN)
