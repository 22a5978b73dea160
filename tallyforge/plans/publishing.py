"""Resumable publishing of the four main reports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyforge.plans.articles.queries import unpack_export_files
from tallyforge.plans.articles.vocabulary import build_words_report
from tallyforge.plans.football.scorers import build_scorers_report
from tallyforge.plans.power.weekend import weekend_report
from tallyforge.plans.sales.queries import unpack_sales_files
from tallyforge.plans.sales.reports import build_sales_report
from tallyforge.sources import filesystem
from tallyforge.sources.scratch import allocate_scratch_dir
from tallyforge.sources.tables import table_path
from tallyforge.sources.versioned import VersionedTable

_RUN_PREFIX = "run-"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportInputs:
    """Input paths for the reports: two raw file directories and three Parquet locations."""

    sales_files: str
    events: str
    players: str
    export_files: str
    readings: str


REPORTS: dict[str, Callable[[SparkSession, ReportInputs], DataFrame]] = {
    "sales_report_from_csv": lambda spark, inputs: build_sales_report(
        spark, inputs.sales_files
    ),
    "top_scorers_report": lambda spark, inputs: build_scorers_report(
        spark, inputs.events, inputs.players
    ),
    "top_words_from_xml": lambda spark, inputs: build_words_report(
        spark, inputs.export_files
    ),
    "weekend_classifier_report": lambda spark, inputs: weekend_report(
        spark, inputs.readings
    ),
}


def get_report_table(spark: SparkSession, output: str, report: str) -> VersionedTable:
    """Return the versioned output table for a report."""
    return VersionedTable(spark, f"{output}/{report}")


def _begin_run(spark: SparkSession, output: str) -> str:
    run_id = f"{_RUN_PREFIX}{len(filesystem.list_names(spark, f'{output}/_runs', _RUN_PREFIX)) + 1}"
    filesystem.create_marker(spark, f"{output}/_runs/{run_id}")
    return run_id


def _get_report_status(table: VersionedTable, report: str) -> DataFrame:
    version = table.latest()
    report_df = table.read(version)
    return report_df.agg(
        lit(report).alias("report"),
        lit(int(version.tag.removeprefix(_RUN_PREFIX))).alias("finished_in_run"),
        count("*").alias("row_count"),
        lit(report_df.columns).alias("column_names"),
    )


def publish_reports(
    spark: SparkSession,
    inputs: ReportInputs,
    output: str,
    stop_after: str | None = None,
) -> DataFrame:
    """Write the reports missing from ``output`` in order; return a status row per report reached.

    A report counts as finished once its write is complete, even if it is empty. After a failure,
    or a planned stop after the report named by ``stop_after``, the next run skips the finished
    reports and computes only the remaining ones.
    """
    if stop_after is not None and stop_after not in REPORTS:
        raise ValueError(
            f"no report is called {stop_after}; choose from {', '.join(REPORTS)}"
        )
    run_id = _begin_run(spark, output)
    statuses = []
    for report, build_report in REPORTS.items():
        table = get_report_table(spark, output, report)
        if table.exists():
            _log.info("%s is finished already", report)
        else:
            table.write(build_report(spark, inputs), tag=run_id)
        statuses.append(_get_report_status(table, report))
        if report == stop_after:
            break
    return reduce(DataFrame.unionByName, statuses)


def unpack_inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    """Unpack the raw files from the tables in ``data_dir`` and return all report input paths."""
    return ReportInputs(
        sales_files=unpack_sales_files(spark, data_dir),
        events=table_path(data_dir, "match_events"),
        players=table_path(data_dir, "players"),
        export_files=unpack_export_files(spark, data_dir),
        readings=table_path(data_dir, "power_readings"),
    )


def publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four reports in two runs: stop after the top scorers report, then resume."""
    inputs = unpack_inputs(spark, data_dir)
    output = allocate_scratch_dir(spark, "reports")
    publish_reports(spark, inputs, output, stop_after="top_scorers_report")
    return publish_reports(spark, inputs, output)
