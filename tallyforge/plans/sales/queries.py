"""Sales job entry points. Jobs read from ``data_dir`` and write to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from tallyforge.plans.sales import estimates, loading, reports
from tallyforge.plans.sales.history import SalesHistory
from tallyforge.sources.sales_csv import write_sales_files
from tallyforge.sources.scratch import allocate_scratch_dir
from tallyforge.sources.tables import read_table
from tallyforge.sources.versioned import overwrite_table


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_sales")


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_sales_lines")


def unpack_sales_files(spark: SparkSession, data_dir: str) -> str:
    """Recreate the raw sales files from the lines table and return their directory."""
    sales_dir = allocate_scratch_dir(spark, "sales-files")
    write_sales_files(_read_sales_lines(spark, data_dir), sales_dir)
    return sales_dir


def sales_report_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly totals for Japan's top publisher of 2001-2010 from the raw sales files."""
    return reports.build_sales_report(spark, unpack_sales_files(spark, data_dir))


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales files into a typed table. Malformed fields become null."""
    sales_dir = unpack_sales_files(spark, data_dir)
    return loading.load_sales(spark, sales_dir, allocate_scratch_dir(spark, "sales"))


def sales_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines a permissive load would corrupt, with their location and reject reason."""
    lines = _read_sales_lines(spark, data_dir)
    output_dir = allocate_scratch_dir(spark, "sales-screening")
    return loading.load_valid_lines(
        lines, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )


def sales_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming lines into a copy of the game catalogue and return the result."""
    catalogue_path = allocate_scratch_dir(spark, "catalogue")
    overwrite_table(_read_catalogue(spark, data_dir), catalogue_path)
    return loading.merge_into_catalogue(
        _read_sales_lines(spark, data_dir), catalogue_path
    )


def sales_release_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the releases from 2001-2010, with missing sales filled with zero."""
    return reports.filter_release_window(_read_catalogue(spark, data_dir))


def top_publisher_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling publisher of 2001-2010 in each region and worldwide."""
    return reports.get_top_publishers_by_region(_read_catalogue(spark, data_dir))


def publisher_yearly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's yearly totals, rank in Japan and year-over-year change."""
    return reports.compute_publisher_yearly_stats(_read_catalogue(spark, data_dir))


def console_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each console's market share per region and release year."""
    return reports.compute_console_shares(_read_catalogue(spark, data_dir))


def genre_console_sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate regional sales by genre and console, with subtotals and a grand total."""
    return reports.compute_subtotals(_read_catalogue(spark, data_dir))


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten best-selling titles across all consoles."""
    return reports.get_top_titles(_read_catalogue(spark, data_dir))


def publisher_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publisher name variants and the sales each one leaves out of its publisher's totals."""
    return reports.find_spelling_variants(_read_catalogue(spark, data_dir))


def sales_repeated_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate games in the catalogue and the sales overcounted as a result."""
    return reports.find_duplicate_games(_read_catalogue(spark, data_dir))


def sales_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files out of order and return each game's versions and changed columns."""
    history = SalesHistory(spark, allocate_scratch_dir(spark, "sales-history"))
    for remainder in (0, 1):
        history.load(
            _read_sales_lines(spark, data_dir).filter(
                pmod("file_id", lit(2)) == remainder
            )
        )
    return history.versions()


def japan_sales_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Japan sales for every game, including missing values and holdout years."""
    return estimates.estimate_japan_sales(_read_catalogue(spark, data_dir))
