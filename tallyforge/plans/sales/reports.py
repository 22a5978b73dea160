"""Reports on the sales catalogue.

Missing sales count as 0, rows are not deduplicated, and strings are compared exactly, with null
treated as a distinct value. Totals are rounded only after the final aggregation.
"""

import re
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    grouping_id,
    inline,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
    year,
)

from tallyforge.functions.numbers import percent, row_sum, two_decimals
from tallyforge.operators.joins import lookup
from tallyforge.operators.ranking import top_k, with_rank
from tallyforge.plans.sales.loading import GAME_KEY
from tallyforge.sources.sales_csv import SALES_SCHEMA, read_sales_files
from tallyforge.sources.scratch import materialize

REGION_SALES_COLUMNS = {
    "na": "na_sales",
    "jp": "jp_sales",
    "pal": "pal_sales",
    "other": "other_sales",
}
REGION_NAMES = {"na": "north_america", "jp": "japan", "pal": "pal", "other": "other"}
REPORT_REGION = "jp"
REPORT_CONSOLE = "PS2"


class Years(NamedTuple):
    """An inclusive range of release years."""

    first: int
    last: int


REPORT_YEARS = Years(2001, 2010)


def worldwide_sales() -> Column:
    """Return the row-wise sum of sales across all four regions."""
    return row_sum(REGION_SALES_COLUMNS.values())


def _fill_missing_sales(sales: DataFrame) -> DataFrame:
    return sales.fillna(0.0, subset=list(REGION_SALES_COLUMNS.values()))


def _regional_sums() -> list[Column]:
    return [
        F.sum(sales_col).alias(region)
        for region, sales_col in REGION_SALES_COLUMNS.items()
    ]


def filter_release_window(sales: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Return the releases within ``years``, with missing sales filled with 0.

    The filter compares dates rather than years to allow predicate pushdown to the Parquet scan.
    """
    in_window = col("release_date").between(
        date(years.first, 1, 1), date(years.last, 12, 31)
    )
    columns = ["console", "publisher", *REGION_SALES_COLUMNS.values(), "release_date"]
    return _fill_missing_sales(sales.filter(in_window)).select(columns)


def _compute_yearly_totals(
    sales: DataFrame, years: Years, region: str, console: str
) -> DataFrame:
    """Compute ``unrounded`` regional sales followed by three rounded totals, per publisher and year."""
    if region not in REGION_SALES_COLUMNS:
        raise ValueError(
            f"no region is called {region}; choose from {', '.join(REGION_SALES_COLUMNS)}"
        )
    region_total = F.sum(REGION_SALES_COLUMNS[region])
    console_total = F.sum(when(col("console") == console, worldwide_sales()))
    console_name = re.sub(r"\W", "_", console.lower())
    return (
        filter_release_window(sales, years)
        .groupBy("publisher", year("release_date").alias("year"))
        .agg(
            region_total.alias("unrounded"),
            two_decimals(region_total).alias(f"{REGION_NAMES[region]}_total"),
            two_decimals(F.sum(worldwide_sales())).alias("global_total"),
            two_decimals(console_total).alias(f"{console_name}_total"),
        )
    )


def get_top_publisher_yearly_totals(
    sales: DataFrame,
    years: Years = REPORT_YEARS,
    region: str = REPORT_REGION,
    console: str = REPORT_CONSOLE,
) -> DataFrame:
    """Return yearly regional, global and console totals for a region's best-selling publisher.

    The totals are named like japan_total, global_total and ps2_total; the last is null in a year
    without a release on the console. Ties are broken by name, ascending. If releases with a null
    publisher outsell every named publisher, the report is empty.

    Each publisher's yearly rows are collected into an array before ranking, so the input is
    scanned only once.
    """
    yearly_totals = _compute_yearly_totals(sales, years, region, console)
    year_struct = struct("year", "publisher", *yearly_totals.columns[-3:])
    return (
        yearly_totals.groupBy("publisher")
        .agg(
            two_decimals(F.sum("unrounded")).alias("in_region"),
            collect_list(year_struct).alias("years"),
        )
        .orderBy(desc("in_region"), asc_nulls_last("publisher"))
        .limit(1)
        .filter(col("publisher").isNotNull())
        .select(inline("years"))
        .orderBy("year")
    )


def build_sales_report(
    spark: SparkSession,
    sales_path: str,
    years: Years = REPORT_YEARS,
    region: str = REPORT_REGION,
    console: str = REPORT_CONSOLE,
) -> DataFrame:
    """Read a directory of delimited sales files and return the top publisher's yearly totals."""
    return get_top_publisher_yearly_totals(
        read_sales_files(spark, sales_path), years, region, console
    )


def get_top_publishers_by_region(
    sales: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Return the top publisher per region and worldwide. Ties are broken by name, ascending."""
    totals = (
        filter_release_window(sales, years)
        .groupBy("publisher")
        .agg(
            count("*").alias("releases"),
            *_regional_sums(),
            F.sum(worldwide_sales()).alias("global"),
        )
        .unpivot(
            ["publisher", "releases"],
            [*REGION_SALES_COLUMNS, "global"],
            "region",
            "total",
        )
        .select(
            "region", "publisher", two_decimals(col("total")).alias("total"), "releases"
        )
    )
    order = [desc("total"), asc_nulls_last("publisher")]
    return top_k(totals, ["region"], order, 1).drop("place")


def compute_publisher_yearly_stats(
    sales: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Compute each publisher's yearly totals, rank in Japan and year-over-year change."""
    prev_year_window = (
        Window.partitionBy("publisher").orderBy("year").rangeBetween(-1, -1)
    )
    yoy_change = two_decimals(
        col("global_total") - F.max("global_total").over(prev_year_window)
    )
    totals = _compute_yearly_totals(sales, years, REPORT_REGION, REPORT_CONSOLE).drop(
        "unrounded"
    )
    yearly_stats = materialize(
        totals.withColumn("global_change", yoy_change), "publisher-years"
    )
    ranked = with_rank(yearly_stats, ["year"], ["japan_total"], "japan_rank")
    return ranked.select(*totals.columns, "japan_rank", "global_change")


def compute_console_shares(sales: DataFrame) -> DataFrame:
    """Compute each console's sales and market share per release year and region."""
    market_keys = ["year", "region"]
    console_totals = (
        _fill_missing_sales(sales.filter(col("release_date").isNotNull()))
        .groupBy(year("release_date").alias("year"), "console")
        .agg(*_regional_sums())
        .unpivot(["year", "console"], list(REGION_SALES_COLUMNS), "region", "sold")
    )
    market_totals = console_totals.groupBy(*market_keys).agg(
        two_decimals(F.sum("sold")).alias("market_total")
    )
    return (
        lookup(console_totals, market_totals, market_keys)
        .select(
            *market_keys,
            "console",
            two_decimals(col("sold")).alias("total"),
            "market_total",
        )
        .withColumn("share_pct", percent(col("total"), col("market_total")))
    )


def compute_subtotals(sales: DataFrame) -> DataFrame:
    """Aggregate regional sales by genre and console, with subtotals for each and a grand total.

    ``level`` distinguishes a subtotal from a null in the data. The cube expands each input row
    into four, so it runs on pre-aggregated totals instead of individual releases.
    """
    levels = array(*map(lit, ("genre_console", "genre", "console", "all")))
    regional_aggs = [
        two_decimals(F.sum(region)).alias(f"{region}_total")
        for region in REGION_SALES_COLUMNS
    ]
    cube = (
        _fill_missing_sales(sales)
        .groupBy("genre", "console")
        .agg(count("*").alias("releases"), *_regional_sums())
        .cube("genre", "console")
        .agg(
            F.sum("releases").alias("releases"),
            *regional_aggs,
            two_decimals(F.sum(row_sum(REGION_SALES_COLUMNS))).alias("global_total"),
            grouping_id().cast("int").alias("summed_over"),
        )
    )
    return cube.select(levels[col("summed_over")].alias("level"), "*").drop(
        "summed_over"
    )


def get_top_titles(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each genre's ``top_n`` best-selling titles, with sales summed across consoles."""
    title_totals = (
        _fill_missing_sales(sales.dropna(subset=["genre", "title"]))
        .groupBy("genre", "title")
        .agg(
            two_decimals(F.sum(worldwide_sales())).alias("global_total"),
            count_distinct("console").alias("consoles"),
            F.min("release_date").alias("first_release"),
        )
    )
    top_titles = top_k(
        title_totals, ["genre"], [desc("global_total"), asc("title")], top_n
    )
    return top_titles.select(
        "genre", "place", "title", "global_total", "consoles", "first_release"
    )


def find_spelling_variants(sales: DataFrame) -> DataFrame:
    """Find publisher names that differ from their canonical spelling only in case or spacing.

    The reports compare names exactly, so a variant's sales are missing from its publisher's totals.
    The canonical spelling (``usual_spelling``) is the one with the most releases. Ties are broken
    by name, ascending.
    """
    publisher = col("publisher")
    spellings = materialize(
        _fill_missing_sales(sales.filter(publisher.isNotNull()))
        .groupBy(publisher)
        .agg(
            count("*").alias("releases"),
            two_decimals(F.sum(worldwide_sales())).alias("global_total"),
        )
        .withColumn("folded", regexp_replace(lower(trim(publisher)), " +", " ")),
        "spellings",
    )
    canonical_name = min_by(publisher, struct(-col("releases"), publisher)).alias(
        "usual_spelling"
    )
    return (
        lookup(spellings, spellings.groupBy("folded").agg(canonical_name), ["folded"])
        .filter(publisher != col("usual_spelling"))
        .select(publisher, "usual_spelling", "releases", "global_total")
    )


def find_duplicate_games(sales: DataFrame) -> DataFrame:
    """Find games, keyed by title and console, that appear more than once in the catalogue.

    ``versions`` counts the distinct rows among a game's ``listings``, so 1 means exact duplicates.
    The reports sum all listings; ``surplus_total`` is the excess over the best-selling listing.
    """
    total_sales = F.sum(worldwide_sales() * col("count"))
    max_sales = F.max(worldwide_sales())
    return (
        _fill_missing_sales(
            sales.dropna(subset=GAME_KEY).groupBy(*SALES_SCHEMA).count()
        )
        .groupBy(*GAME_KEY)
        .agg(
            F.sum("count").alias("listings"),
            count("*").alias("versions"),
            two_decimals(F.min(worldwide_sales())).alias("lowest_total"),
            two_decimals(max_sales).alias("highest_total"),
            two_decimals(total_sales - max_sales).alias("surplus_total"),
        )
        .filter(col("listings") > 1)
    )
