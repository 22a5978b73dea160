"""Queries that replay a source table through a streaming job and return the job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyforge.plans.power.estimates import LAST_MONTH_START
from tallyforge.plans.power.readings import build_labeled_examples
from tallyforge.sources.sales_csv import write_sales_files
from tallyforge.sources.scratch import allocate_scratch_dir
from tallyforge.sources.tables import read_table, table_path
from tallyforge.streaming import articles, football, power, sales
from tallyforge.streaming.replay import replay


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read match events without the position columns, which are costly to replay and unused."""
    return read_table(spark, data_dir, "match_events").drop(
        "start_position", "end_position"
    )


def stream_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly sales totals per publisher from a stream of sales files."""
    lines = read_table(spark, data_dir, "game_sales_lines")
    return replay(
        sales.sales_totals(), lines, unit=col("file_id"), write_files=write_sales_files
    )


def stream_scorer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goal counts with player names from a stream with late and duplicate events."""
    job = football.build_scorer_counts_job(table_path(data_dir, "players"))
    return replay(job, _read_events(spark, data_dir))


def stream_match_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's score and clock from a stream of out-of-order events."""
    return replay(football.scoreboard(), _read_events(spark, data_dir))


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across the latest article revisions in a stream of XML exports."""
    return replay(
        articles.word_counts(), read_table(spark, data_dir, "article_exports")
    )


def stream_hourly_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly consumption and solar power per building, including late readings."""
    return replay(power.hourly_power(), read_table(spark, data_dir, "power_readings"))


def stream_ev_charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's EV charging sessions, which late readings may extend or merge."""
    return replay(
        power.charging_sessions(), read_table(spark, data_dir, "power_readings")
    )
