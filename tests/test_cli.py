"""End-to-end CLI tests, from argument parsing to written or printed results."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyforge.catalog import discover_queries
from tallyforge.cli import main
from tallyforge.plans.articles import queries as articles
from tallyforge.plans.articles import sql as articles_sql
from tallyforge.plans.football import sql as football_sql
from tallyforge.plans.publishing import unpack_inputs
from tallyforge.plans.sales import sql as sales_sql
from tallyforge.sources.scratch import get_scratch_root
from tallyforge.sources.tables import TABLE_SCHEMAS, table_path
from tallyforge.sources.versioned import VersionedTable, overwrite_table
from tallyforge.streaming import sql as streaming_sql
from tests.support import assert_same_rows, run_sql

EXPECTED_SQL_BY_COMMAND = {
    "query league_standings {data}": football_sql.STANDINGS,
    "sales-report {sales_files} --last-year 2010": sales_sql.JAPAN_TOP_PUBLISHER_YEARLY_TOTALS,
    "scorers-report {events} {players}": football_sql.TOP_SCORERS,
    "words-report {export_files}": articles_sql.TOP_WORDS,
    "load-sales {sales_files} {table}; load-sales {sales_files} {table}": sales_sql.LOADED_SALES,
    "screen-sales {sales_files} {table} {table}-bad": (
        "SELECT * REPLACE (dense_rank() OVER (ORDER BY file_id) AS file_id) "
        f"FROM ({sales_sql.REJECTED_LINES})"
    ),
    "check-events {events} {players} {event_kinds} {tag_names} {table}": (
        football_sql.RULE_VIOLATION_COUNTS
    ),
    "audit-exports {article_exports} {table}": articles_sql.EXPORT_AUDIT,
    "load-articles {export_files} {table}": articles_sql.LOADED_ARTICLES,
    "load-editors {export_files} {table}-profile {table}": articles_sql.EDITOR_TOTALS,
    "record-sales {game_sales_lines} {table}; record-sales {game_sales_lines} {table}": (
        sales_sql.GAME_VERSIONS
    ),
    "load-events {events} {table}; load-events {events} {table} --season 2016-2017": (
        football_sql.STORED_EVENT_COUNTS
    ),
    "store-pages {article_pages} {table}; merge-articles {export_files} {table}": (
        articles_sql.MERGED_REVISIONS
    ),
    "index-words {article_pages} {table}; find-word {table} apple": (
        f"SELECT * FROM ({articles_sql.WORD_POSITIONS}) WHERE word = 'apple'"
    ),
    "stream scorer-counts {data}/match_* {table} --players {players}": streaming_sql.SCORER_COUNTS,
}


@pytest.fixture(scope="module")
def locations(spark, awkward_dir):
    table_paths = {name: table_path(awkward_dir, name) for name in TABLE_SCHEMAS}
    return {
        "data": awkward_dir,
        **table_paths,
        **vars(unpack_inputs(spark, awkward_dir)),
    }


@pytest.mark.parametrize(
    "commands", EXPECTED_SQL_BY_COMMAND, ids=lambda commands: commands.split()[0]
)
def test_commands_write_results_and_clean_up_scratch_files(
    spark, locations, tmp_path, commands
):
    initial_scratch_paths = set(Path(get_scratch_root(spark)).iterdir())
    for i, command in enumerate(commands.split(";")):
        output_path = str(tmp_path / f"result-{i}")
        main(
            [
                *command.format(table=tmp_path / "table", **locations).split(),
                "--output",
                output_path,
            ]
        )
    expected = run_sql(EXPECTED_SQL_BY_COMMAND[commands], locations["data"])
    assert_same_rows(spark.read.parquet(output_path), expected)
    assert set(Path(get_scratch_root(spark)).iterdir()) == initial_scratch_paths


def test_prints_result_when_output_path_is_omitted(locations, capsys):
    main(["weekend-report", locations["readings"], "--trees", "2", "--depth", "3"])
    assert "overall_auc" in capsys.readouterr().out


def test_sales_files_are_merged_into_existing_catalogue(spark, locations, tmp_path):
    overwrite_table(spark.read.parquet(locations["game_sales"]), str(tmp_path))
    main(["merge-sales", locations["sales_files"], str(tmp_path)])
    expected = run_sql(sales_sql.MERGED_CATALOGUE, locations["data"])
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), expected)


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        discover_queries()
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("query nothing here", "no query is called"),
        ("stream nothing in out", "no stream is called"),
        ("stream scorer-counts in out", "needs --players"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(command.split())


def test_scorers_report_filters_by_competition_and_limits_rows(
    spark, locations, tmp_path
):
    base_args = ["scorers-report", locations["events"], locations["players"]]
    output_path = tmp_path / "out"
    main(
        [
            *base_args,
            "--competition",
            "Italian Serie A",
            "--places",
            "2",
            "--output",
            str(output_path),
        ]
    )
    top_scorers = run_sql(football_sql.TOP_SCORERS, locations["data"])
    serie_a_scorers = [
        row for row in top_scorers if row["competition"] == "Italian Serie A"
    ]
    assert_same_rows(spark.read.parquet(str(output_path)), serie_a_scorers[:2])
    with pytest.raises(ValueError, match="at least one place"):
        main([*base_args, "--places", "0"])


def test_profile_exports_infers_fields_from_directory(spark, locations, tmp_path):
    main(
        [
            "profile-exports",
            locations["export_files"],
            "--output",
            str(tmp_path / "out"),
        ]
    )
    expected_df = articles.articles_xml_inferred_fields(spark, locations["data"])
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected_df)


def test_naive_timestamps_are_read_as_utc(spark, locations, tmp_path):
    aware_path = locations["readings"]
    naive_path = str(tmp_path / "clocks.parquet")
    readings = pq.read_table(aware_path)
    naive_timestamps = readings["measured_at"].cast(pa.timestamp("us"))
    pq.write_table(readings.set_column(1, "timestamp", naive_timestamps), naive_path)
    report_paths = [str(tmp_path / name) for name in ("of-instants", "of-clocks")]
    for input_path, report_path in zip(
        (aware_path, naive_path), report_paths, strict=True
    ):
        main(["weekend-report", input_path, "--output", report_path])
    assert_same_rows(*map(spark.read.parquet, report_paths))
    main(["load-readings", str(tmp_path / "table"), naive_path, aware_path])
    stored_df = VersionedTable(spark, str(tmp_path / "table")).read()
    assert_same_rows(stored_df, spark.read.parquet(aware_path).distinct())
