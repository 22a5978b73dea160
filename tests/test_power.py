"""Tests for data splits, sampling, sketches and models on the power readings."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallyforge.plans.power import battery, drift, estimates, queries, sql
from tallyforge.plans.power.readings import (
    FEATURES,
    POWER_COLUMNS,
    READING_KEY,
    SENSOR_COLUMNS,
)
from tallyforge.sources.tables import read_table
from tallyforge.streaming.sql import HOURLY_POWER
from tests import brute_force
from tests.support import assert_same_rows, collect_records, run_sql, make_table_df, utc

MODEL_QUERIES = [
    queries.power_feature_drift,
    queries.month_classifier,
    queries.cooling_power_regression,
    queries.hourly_load_forecast,
]


def to_pandas(df):
    return pd.DataFrame(collect_records(df))


def prepare_readings(data_dir, from_clause="once WHERE complete"):
    readings_pdf = pd.DataFrame(
        run_sql(f"WITH {sql.READINGS_CTE} SELECT * FROM {from_clause}", data_dir)
    )
    return readings_pdf.assign(held_out=readings_pdf.measured_at.dt.day % 5 == 0)


def join_with_expected(actual_pdf, expected_pdf, on=tuple(READING_KEY)):
    """Join actual and expected rows, asserting that both have the same unique join keys."""
    assert len(actual_pdf) == len(expected_pdf)
    joined_pdf = actual_pdf.merge(
        expected_pdf, on=list(on), suffixes=("", "_expected"), validate="1:1"
    )
    assert len(joined_pdf) == len(expected_pdf)
    return joined_pdf


def make_office_readings(building_id, start_date, num_days, weekday_w, weekend_w):
    """Generate four readings per day for a building where only ventilation power varies."""
    timestamps = [
        utc(start_date) + timedelta(hours=6 * step) for step in range(4 * num_days)
    ]
    return [
        dict.fromkeys(SENSOR_COLUMNS, 0.0)
        | {
            "building_id": building_id,
            "measured_at": timestamp,
            "power_ventilation": weekend_w if timestamp.weekday() >= 5 else weekday_w,
        }
        for timestamp in timestamps
    ]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    unpivoted_pdf = prepare_readings(data_dir, "all_rows").melt(
        ["building_id", "label"], POWER_COLUMNS, "sensor"
    )
    groups = unpivoted_pdf.dropna().groupby(["building_id", "sensor", "label"]).value
    quantile_rows = collect_records(queries.approx_power_quantiles(spark, data_dir))
    assert len(quantile_rows) == groups.ngroups
    for row in quantile_rows:
        sorted_values = np.sort(
            groups.get_group((row["building_id"], row["sensor"], row["label"]))
        )
        assert row["readings"] == len(sorted_values)
        for column, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = np.flatnonzero(sorted_values == row[column]) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_values)).min()
                <= 0.002 * len(sorted_values) + 1
            )


def make_utc_offset_office_readings(spark, **overrides):
    """Generate 90 days of readings for an office whose weekend starts on Friday at 21:00 UTC."""
    rows = make_office_readings(1, "2025-05-01", 90, 9000.0, 3000.0)
    shifted_rows = [
        row | {"measured_at": row["measured_at"] - timedelta(hours=3)} for row in rows
    ]
    return make_table_df(
        spark, "power_readings", [row | overrides for row in shifted_rows]
    )


def test_drift_is_detected_only_in_changed_feature_and_month(spark):
    baseline_rows = make_office_readings(
        1, "2025-08-04", 14, 9000.0, 3000.0
    ) + make_office_readings(2, "2025-09-01", 7, 9000.0, 3000.0)
    drifted_rows = make_office_readings(1, "2025-10-06", 7, 3000.0, 3000.0)
    incomplete_rows = make_office_readings(3, "2025-10-06", 1, math.nan, None)
    readings_df = make_table_df(
        spark, "power_readings", baseline_rows + 2 * drifted_rows + incomplete_rows
    )
    low_bin_shares = (1, 2 / 7)
    high_bin_shares = (0, 5 / 7)
    stability_index = sum(
        (current - baseline)
        * math.log((current + drift.SMOOTHING) / (baseline + drift.SMOOTHING))
        for current, baseline in (low_bin_shares, high_bin_shares)
    )
    expected = [
        (
            month,
            feature,
            row_count,
            stability_index if (month, feature) == (10, "power_ventilation") else 0.0,
        )
        for month, row_count in ((8, 56), (9, 28), (10, 28))
        for feature in sorted(FEATURES)
    ]
    drift_df = drift.compute_feature_drift(readings_df).withColumn(
        "month", F.month("month")
    )
    assert_same_rows(drift_df, expected, ordered=True)
    no_baseline_df = drift.compute_feature_drift(
        readings_df, trained_until=utc("2025-01-01")
    )
    assert_same_rows(
        no_baseline_df.select("stability_index"), [(None,)] * len(expected)
    )


def test_month_classifier_accuracy_is_twice_random_baseline(spark, sample_dir):
    readings_pdf = prepare_readings(sample_dir, "once").dropna(
        subset=estimates.MONTH_FEATURES
    )
    joined_pdf = join_with_expected(
        to_pandas(queries.month_classifier(spark, sample_dir)),
        readings_pdf[readings_pdf.held_out],
    )
    assert (joined_pdf.month == joined_pdf.measured_at.dt.month).all()
    assert (joined_pdf.predicted_month == joined_pdf.month).mean() >= 0.33


def test_month_unseen_in_training_is_still_scored(spark):
    rows = make_office_readings(1, "2025-06-01", 3, 1.0, 1.0) + make_office_readings(
        1, "2025-07-05", 1, 1.0, 1.0
    )
    predictions_df = estimates.predict_month(
        make_table_df(spark, "power_readings", rows)
    )
    assert_same_rows(predictions_df.select("month", "predicted_month"), [(7, 6)] * 4)


def test_cooling_regression_mae_is_at_most_half_of_mean_baseline(spark, sample_dir):
    readings_pdf = prepare_readings(sample_dir)
    predictions_pdf = to_pandas(queries.cooling_power_regression(spark, sample_dir))
    joined_pdf = join_with_expected(
        predictions_pdf, readings_pdf[readings_pdf.held_out]
    )
    assert (joined_pdf.cooling_w == joined_pdf.power_water_cooling).all()
    assert np.isfinite(joined_pdf.predicted_w).all()
    baseline_mae = (
        (
            joined_pdf.cooling_w
            - readings_pdf[~readings_pdf.held_out].power_water_cooling.mean()
        )
        .abs()
        .mean()
    )
    assert (
        joined_pdf.cooling_w - joined_pdf.predicted_w
    ).abs().mean() <= 0.5 * baseline_mae


def test_forecast_beats_mean_baseline(spark, sample_dir):
    loads_pdf = pd.DataFrame(run_sql(HOURLY_POWER, sample_dir))
    is_train = loads_pdf.hour_start < estimates.LAST_MONTH_START
    forecast_pdf = to_pandas(queries.hourly_load_forecast(spark, sample_dir))
    joined_pdf = join_with_expected(
        forecast_pdf, loads_pdf[~is_train], on=["building_id", "hour_start"]
    )
    assert (
        np.allclose(joined_pdf.actual_w, joined_pdf.mean_w)
        and np.isfinite(joined_pdf.forecast_w).all()
    )
    baseline_mae = (
        (joined_pdf.actual_w - loads_pdf[is_train].mean_w.mean()).abs().mean()
    )
    assert (
        joined_pdf.actual_w - joined_pdf.forecast_w
    ).abs().mean() <= 0.85 * baseline_mae


def test_forecast_avoids_data_leakage_and_covers_new_buildings(spark):
    past_rows = make_office_readings(1, "2025-09-20", 11, 100.0, 100.0)
    future_rows = make_office_readings(
        1, "2025-10-01", 1, 555.0, 555.0
    ) + make_office_readings(2, "2025-10-27", 1, 777.0, 777.0)
    for history, forecast_w in ((past_rows, 100.0), ([], 0.0)):
        forecast_df = estimates.forecast_hourly_load(
            make_table_df(spark, "power_readings", history + future_rows)
        )
        expected = [(1, 555.0, forecast_w)] * 4 + [(2, 777.0, forecast_w)] * 4
        assert_same_rows(forecast_df.drop("hour_start"), expected)


@pytest.mark.parametrize("query", MODEL_QUERIES, ids=lambda query: query.__name__)
def test_models_handle_edge_case_and_empty_tables(
    unusual_session, awkward_dir, empty_dir, query
):
    edge_case_df, empty_case_df = (
        query(unusual_session, input_dir) for input_dir in (awkward_dir, empty_dir)
    )
    assert edge_case_df.dtypes == empty_case_df.dtypes
    assert collect_records(edge_case_df) and len(collect_records(empty_case_df)) <= len(
        FEATURES
    )


def assert_battery_matches_simulation(spark, rows, capacities):
    actual = collect_records(
        battery.simulate_batteries(
            make_table_df(spark, "power_readings", rows), capacities
        )
    )
    actual = {tuple(row.values())[:3]: tuple(row.values())[3:] for row in actual}
    expected = dict(
        entry
        for capacity in capacities
        for entry in brute_force.simulate_battery(rows, capacity)
    )
    assert actual.keys() == expected.keys()
    for key, metrics in expected.items():
        assert actual[key] == pytest.approx(metrics, abs=5.1e-7)


def test_battery_matches_minute_by_minute_simulation(spark, data_dir):
    rows = collect_records(read_table(spark, data_dir, "power_readings"))
    assert_battery_matches_simulation(spark, rows, battery.CAPACITIES_KWH)


def test_frequently_cycled_battery_carries_charge_across_months(spark):
    rng = random.Random(1)
    rows = [
        row
        | {
            "power_solar_plant": rng.choice(
                [rng.uniform(0, 60_000)] * 20 + [math.inf, None]
            )
        }
        for start_date, num_days in (("2025-05-01", 70), ("2025-10-01", 40))
        for row in make_office_readings(1, start_date, num_days, 30_000.0, 30_000.0)
    ]
    assert_battery_matches_simulation(spark, rows[::-1] + rows[:50], (1, 3, 80))
    assert battery.simulate_batteries(
        make_table_df(spark, "power_readings", [])
    ).isEmpty()
