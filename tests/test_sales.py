"""Tests for sales jobs using hand-crafted rows."""

from datetime import date

from tallyforge.plans.sales import loading, reports
from tallyforge.sources.sales_csv import parse_sales_lines
from tallyforge.sources.tables import read_table
from tallyforge.sources.versioned import VersionedTable, overwrite_table
from tests.support import NAN, assert_same_rows, collect_records, make_table_df


def make_release(publisher, release_date, jp_sales, **extra_fields):
    return {
        "publisher": publisher,
        "release_date": release_date and date.fromisoformat(release_date),
        "jp_sales": jp_sales,
        **extra_fields,
    }


def build_leader_report(spark, *releases, **options):
    return reports.get_top_publisher_yearly_totals(
        make_table_df(spark, "game_sales", releases), **options
    )


def test_top_publisher_report_filters_to_decade_and_leaves_missing_ps2_totals_null(
    spark,
):
    report_df = build_leader_report(
        spark,
        make_release(
            "Acme", "2010-12-31", 1.0, console="PS2", na_sales=0.5, pal_sales=NAN
        ),
        make_release("Acme", "2010-01-01", None, console="ps2", other_sales=0.25),
        make_release("Acme", "2001-01-01", 2.0),
        make_release("Other", "2005-05-05", 2.99),
        *(
            make_release("Other", release_date, 9.0)
            for release_date in ("2000-12-31", "2011-01-01", None)
        ),
    )
    expected = [(2001, "Acme", 2.0, 2.0, None), (2010, "Acme", 1.0, 1.75, 1.5)]
    assert_same_rows(report_df, expected, ordered=True)


def test_ties_at_two_decimals_are_broken_by_ascending_publisher_name(spark):
    sales_by_publisher = {"b": 1.004, None: 1.003, "B": 0.996}
    releases = [
        make_release(publisher, "2005-01-01", sales)
        for publisher, sales in sales_by_publisher.items()
    ]
    report_df = build_leader_report(spark, *releases)
    assert [row["publisher"] for row in collect_records(report_df)] == ["B"]


def test_report_is_empty_when_top_publisher_is_null(spark):
    releases = make_release(None, "2005-01-01", 2.0), make_release(
        "Acme", "2005-01-01", 1.0
    )
    assert build_leader_report(spark, *releases).isEmpty()


def test_year_range_is_configurable(spark):
    releases = make_release("Old", "1995-01-01", 1.0), make_release(
        "New", "2005-01-01", 2.0
    )
    report_df = build_leader_report(spark, *releases, years=reports.Years(1990, 1999))
    assert_same_rows(report_df, [(1995, "Old", 1.0, 1.0, None)])


def test_region_and_console_are_configurable(spark):
    east_release = make_release("East", "2005-01-01", 9.0, na_sales=1.0)
    west_release = make_release(
        "West", "2005-01-01", 0.5, na_sales=2.0, console="Box 2.0"
    )
    report_df = build_leader_report(
        spark, east_release, west_release, region="na", console="Box 2.0"
    )
    assert report_df.columns[2:] == [
        "north_america_total",
        "global_total",
        "box_2_0_total",
    ]
    assert_same_rows(report_df, [(2005, "West", 2.0, 2.5, 2.5)])


def test_every_data_line_is_either_loaded_or_quarantined(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "game_sales_lines")
    paths = [str(tmp_path / name) for name in ("accepted", "quarantine")]
    for _ in range(2):
        loading.load_valid_lines(lines_df, *paths)
    counts = [VersionedTable(spark, path).read().count() for path in paths]
    assert all(counts) and sum(counts) == parse_sales_lines(lines_df).count()


def test_catalogue_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "game_sales_lines")
    overwrite_table(read_table(spark, awkward_dir, "game_sales"), str(tmp_path))
    first_merge_df, second_merge_df = (
        loading.merge_into_catalogue(lines_df, str(tmp_path)) for _ in range(2)
    )
    assert {row["change"] for row in collect_records(first_merge_df)} == {
        "kept",
        "updated",
        "inserted",
    }
    assert {row["change"] for row in collect_records(second_merge_df)} == {
        "kept",
        "updated",
    }
    assert_same_rows(second_merge_df.drop("change"), first_merge_df.drop("change"))
