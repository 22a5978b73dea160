"""Tests for publishing the four reports, including interrupted and failed runs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyforge.plans import publishing
from tallyforge.plans.articles.sql import TOP_WORDS
from tallyforge.plans.football.sql import TOP_SCORERS
from tallyforge.plans.sales.sql import JAPAN_TOP_PUBLISHER_YEARLY_TOTALS
from tests.support import assert_same_rows, collect_records, run_sql

EXPECTED_SQL_BY_QUERY = {
    "sales_report_from_csv": JAPAN_TOP_PUBLISHER_YEARLY_TOTALS,
    "top_scorers_report": TOP_SCORERS,
    "top_words_from_xml": TOP_WORDS,
}


def test_two_runs_publish_all_reports(spark, sample_dir):
    statuses = collect_records(publishing.publish_all_reports(spark, sample_dir))
    assert [status["finished_in_run"] for status in statuses] == [1, 1, 2, 2]
    for status in statuses[:3]:
        expected = run_sql(EXPECTED_SQL_BY_QUERY[status["report"]], sample_dir)
        assert (status["row_count"], status["column_names"]) == (
            len(expected),
            list(expected[0]),
        )
    assert statuses[3]["row_count"] == 7


def test_empty_report_is_marked_finished(spark, empty_dir):
    statuses_df = publishing.publish_all_reports(spark, empty_dir)
    expected = [(1, 0), (1, 0), (2, 0), (2, 0)]
    assert_same_rows(statuses_df.select("finished_in_run", "row_count"), expected)


def test_restart_reruns_only_unfinished_reports(spark, awkward_dir, tmp_path):
    inputs = publishing.unpack_inputs(spark, awkward_dir)
    output_dir = str(tmp_path)
    with pytest.raises(AnalysisException):
        publishing.publish_reports(
            spark, replace(inputs, export_files=f"{output_dir}/absent"), output_dir
        )
    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(output_dir).rglob("*.parquet")
    }
    spark.range(3).write.parquet(f"{output_dir}/top_words_from_xml/version=1")

    statuses_df = publishing.publish_reports(
        spark, replace(inputs, events=f"{output_dir}/absent"), output_dir
    )
    assert [status["finished_in_run"] for status in collect_records(statuses_df)] == [
        1,
        1,
        2,
        2,
    ]
    assert mtimes == {file: file.stat().st_mtime_ns for file in mtimes}
    for report_name, expected_sql in EXPECTED_SQL_BY_QUERY.items():
        published_df = publishing.get_report_table(
            spark, output_dir, report_name
        ).read()
        assert_same_rows(published_df, run_sql(expected_sql, awkward_dir))
