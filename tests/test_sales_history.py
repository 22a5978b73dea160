"""Tests for sales correction history and missing sales estimates, using synthetic data."""

import numpy as np
import pandas as pd
import pytest

from tallyforge.plans.sales import estimates, queries
from tallyforge.plans.sales.history import SalesHistory
from tests.support import NAN, assert_same_rows, collect_records, run_sql, make_table_df


def test_late_file_splits_version_and_reload_is_idempotent(spark, tmp_path):
    def load(*deliveries):
        lines = [
            {
                "file_id": file_id,
                "line_no": 2,
                "raw_line": f"Game|PS2||||NaN|{jp_sales}|||",
            }
            for file_id, jp_sales in deliveries
        ]
        history.load(make_table_df(spark, "game_sales_lines", lines))
        return history.versions().select(
            "jp_sales", "version", "from_file_id", "to_file_id", "changed"
        )

    history = SalesHistory(spark, str(tmp_path))
    assert_same_rows(load((1, "0.5"), (3, "0.50")), [(0.5, 1, 1, None, [])])
    expected = [
        (0.5, 1, 1, 2, []),
        (None, 2, 2, 3, ["jp_sales"]),
        (0.5, 3, 3, None, ["jp_sales"]),
    ]
    assert_same_rows(load((2, "")), expected)
    assert_same_rows(load((1, "0.5"), (2, "")), expected)
    assert_same_rows(history.as_of(2).select("title", "jp_sales"), [("Game", None)])


@pytest.mark.parametrize(
    ("folder", "at_most"), [("sample_dir", 0.85), ("large_sample_dir", 0.75)]
)
def test_estimates_beat_median_baseline_on_held_out_years(
    spark, request, folder, at_most
):
    folder = request.getfixturevalue(folder)
    pdf = pd.DataFrame(collect_records(queries.japan_sales_estimates(spark, folder)))
    assert len(pdf) == len(run_sql("SELECT DISTINCT * FROM game_sales", folder))
    assert (
        np.isfinite(pdf.estimated_jp_sales).all() and pdf.estimated_jp_sales.min() >= 0
    )
    assert ((pdf.part == "missing") == pdf.jp_sales.isna()).all()
    test_pdf = pdf[pdf.part == "test"]
    median = pdf[pdf.part == "train"].jp_sales.median()
    mae = (test_pdf.estimated_jp_sales - test_pdf.jp_sales).abs().mean()
    assert mae <= at_most * (median - test_pdf.jp_sales).abs().mean()


def test_estimates_need_only_one_training_row_and_handle_invalid_features(spark):
    rows = [
        {"na_sales": value, "publisher": "Unseen"}
        for value in (NAN, None, -1.0, float("inf"))
    ]
    untrained_df = estimates.estimate_japan_sales(
        make_table_df(spark, "game_sales", rows)
    )
    assert_same_rows(
        untrained_df.select("part", "estimated_jp_sales"), [("missing", None)] * 4
    )
    trained_df = estimates.estimate_japan_sales(
        make_table_df(spark, "game_sales", [*rows, {"jp_sales": 0.5}])
    )
    assert_same_rows(trained_df.select("estimated_jp_sales"), [(0.5,)] * 5)
