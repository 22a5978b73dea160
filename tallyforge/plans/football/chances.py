"""Match outcome models: shot-based expected points and in-play win probabilities.

Duplicate events are counted once.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyforge.models.training import class_probability, fit, predict
from tallyforge.operators.joins import lookup
from tallyforge.plans.football.events import (
    CURRENT_SEASON,
    LEAGUE_KEY,
    MATCH_COLUMNS,
    PERIODS,
    PREVIOUS_SEASON,
    event_side,
    home_goal_delta,
    is_goal,
    is_event_type,
    filter_valid_matches,
    is_on_pitch,
    match_outcome,
)
from tallyforge.plans.football.matches import POINTS_PER_WIN
from tallyforge.plans.football.pitch import zone_id
from tallyforge.sources.scratch import materialize

OUTCOMES = ("home", "draw", "away")
MINUTES = (0, 15, 30)
HALF_MINUTES = 45

_SIDES = (("home", "away"), ("away", "home"))
# Shrink a club's form towards 0 as if it had played this many additional draws.
_FORM_SHRINKAGE = 4


def outcome_chances(
    chances: np.ndarray, home_shots: np.ndarray, away_shots: np.ndarray
) -> list:
    """Return home win, draw and away win probabilities from shot counts per scoring probability.

    The goal difference distribution is the inverse Fourier transform of a product with one factor
    per entry in ``chances``. It is truncated more than ten standard deviations either side of the
    mean, where the tail mass is below double precision, so the cost grows only with the square
    root of the shot count.
    """
    mean = round(chances @ (home_shots - away_shots))
    half_width = 40 + math.ceil(
        10 * math.sqrt((chances * (1 - chances)) @ (home_shots + away_shots))
    )
    goal_diffs = np.arange(mean - half_width, mean + half_width + 1)
    roots_of_unity = np.exp(-2j * np.pi * np.arange(half_width + 1) / len(goal_diffs))
    shot_transform = 1 + chances * (roots_of_unity[:, None] - 1)
    transform = (
        shot_transform**home_shots * shot_transform.conj() ** away_shots
    ).prod(axis=1)
    distribution = np.fft.irfft(transform, len(goal_diffs))[
        goal_diffs % len(goal_diffs)
    ]
    distribution[(goal_diffs > home_shots.sum()) | (-goal_diffs > away_shots.sum())] = 0
    return [
        distribution[np.sign(goal_diffs) == sign].sum().clip(0, 1)
        for sign in (1, 0, -1)
    ]


def _compute_outcome_probabilities(matches: pa.Array) -> pa.Array:
    offsets = np.cumsum(matches.value_lengths())[:-1]
    columns = (
        np.split(field.to_numpy(), offsets) for field in matches.flatten().flatten()
    )
    return pa.array(map(outcome_chances, *columns), pa.list_(pa.float64()))


def compute_expected_points(events: DataFrame) -> DataFrame:
    """Compute expected goals and expected points per competition, season and club.

    Shots are treated as independent, each scoring with the conversion rate of its zone. A match
    without shots is a draw with probability 1.
    """
    is_shot = (
        is_event_type("Shot") & is_on_pitch("start_position") & event_side().isNotNull()
    )
    shot_columns = {
        "event_id": col("event_id"),
        "side": event_side(),
        "zone": zone_id("start_position"),
        "goal": is_goal(),
    }
    # Null out non-shot events so they deduplicate to one row per match before the shuffle.
    projected = filter_valid_matches(events).select(
        *MATCH_COLUMNS,
        *(when(is_shot, value).alias(name) for name, value in shot_columns.items()),
    )
    shot_counts = (
        projected.distinct()
        .groupBy(*MATCH_COLUMNS, "zone")
        .agg(
            count_if(col("side") > 0).alias("home"),
            count_if(col("side") < 0).alias("away"),
            count_if("goal").alias("goals"),
        )
    )
    shot_counts = materialize(shot_counts, "shots-by-zone")
    conversion_rate = zeroifnull(
        try_divide(F.sum("goals"), F.sum(col("home") + col("away")))
    )
    zone_rates = broadcast(
        shot_counts.groupBy("zone").agg(conversion_rate.alias("chance"))
    )
    matches = (
        lookup(shot_counts, zone_rates, ["zone"])
        .groupBy(*MATCH_COLUMNS)
        .agg(
            collect_list(struct("chance", "home", "away")).alias("zones"),
            *(F.sum(col("chance") * col(side)).alias(side) for side, _ in _SIDES),
        )
    )
    probabilities = {
        name: col("outcomes")[index] for index, name in enumerate(OUTCOMES)
    }
    club_structs = [
        struct(
            col(f"{side}_team").alias("club"),
            col(side).alias("expected_for"),
            col(opponent).alias("expected_against"),
            (POINTS_PER_WIN * probabilities[side] + probabilities["draw"]).alias(
                "expected_points"
            ),
        )
        for side, opponent in _SIDES
    ]
    sums = [
        F.sum(f"expected_{name}").alias(f"expected_{name}")
        for name in ("for", "against", "points")
    ]
    return (
        matches.withColumn(
            "outcomes",
            arrow_udf(_compute_outcome_probabilities, "array<double>")("zones"),
        )
        .select(*LEAGUE_KEY, inline(array(*club_structs)))
        .groupBy(*LEAGUE_KEY, "club")
        .agg(count("*").alias("played"), *sums)
    )


def _build_match_timelines(events: DataFrame) -> DataFrame:
    """Return each match's final home lead and snapshots of the home lead in goals and shots."""
    shot_side = when(is_event_type("Shot"), event_side())
    is_goal_or_shot = home_goal_delta().isNotNull() | shot_side.isNotNull()
    event_columns = [
        when(is_goal_or_shot, col(name)).alias(name)
        for name in ("event_id", "event_period", "event_time")
    ]
    projected = events.select(
        *MATCH_COLUMNS,
        *event_columns,
        home_goal_delta().alias("gain"),
        shot_side.alias("shot"),
    )

    def build_snapshot(half: int, minute: int) -> Column:
        period = col("event_period")
        is_before = col("event_time") < 60 * minute
        has_occurred = period.isin(*PERIODS[:half]) | (
            (period == PERIODS[half]) & is_before
        )
        return struct(
            lit(PERIODS[half]).alias("event_period"),
            lit(minute).alias("minute"),
            lit(1 - (half + minute / HALF_MINUTES) / 2).alias("share_left"),
            zeroifnull(F.sum(when(has_occurred, col("gain")))).alias("home_lead"),
            zeroifnull(F.sum(when(has_occurred, col("shot")))).alias("shot_lead"),
        )

    snapshots = array(
        *(build_snapshot(*cutoff) for cutoff in product(range(len(PERIODS)), MINUTES))
    )
    return (
        projected.distinct()
        .groupBy(*MATCH_COLUMNS)
        .agg(zeroifnull(F.sum("gain")).alias("final_lead"), snapshots.alias("moments"))
    )


def _with_form(matches: DataFrame, is_training: Column) -> DataFrame:
    """Add ``form``: the home club's goal difference per training match minus the away club's.

    Each training match is excluded from its own form to prevent target leakage.
    """
    signs = {"home_team": 1, "away_team": -1}
    club_structs = [
        struct(col(team).alias("club"), (sign * col("final_lead")).alias("lead"))
        for team, sign in signs.items()
    ]
    club_totals = (
        matches.filter(is_training).select(inline(array(*club_structs))).groupBy("club")
    )
    club_totals = club_totals.agg(
        count("*").alias("played"), F.sum("lead").alias("lead")
    )
    training_flag = is_training.cast("int")
    enriched = matches.withColumn("form", lit(0.0))
    for team, sign in signs.items():
        leave_one_out_diff = sign * col("lead") - training_flag * col("final_lead")
        mean_diff = zeroifnull(
            leave_one_out_diff / (col("played") - training_flag + _FORM_SHRINKAGE)
        )
        enriched = lookup(
            enriched, club_totals.withColumnRenamed("club", team), [team], "left"
        )
        enriched = enriched.withColumn("form", col("form") + mean_diff).drop(
            "played", "lead"
        )
    return enriched


def predict_win_probabilities(
    events: DataFrame,
    training_season: str = PREVIOUS_SEASON,
    prediction_season: str = CURRENT_SEASON,
) -> DataFrame:
    """Predict each match's home win, draw and away win probabilities at 15-minute intervals.

    A multinomial logistic regression is fitted on the training season. Its features are derived
    from the current lead in goals and shots, the time remaining, and the clubs' training-season
    form. Without training data, all three outcomes are equally likely.
    """
    is_training = col("season") == training_season
    season_events = events.filter(
        col("season").isin(training_season, prediction_season)
    )
    timelines = materialize(
        _build_match_timelines(filter_valid_matches(season_events)), "match-courses"
    )
    matches = _with_form(timelines, is_training)
    lead = col("home_lead")
    time_scale = sqrt("share_left")
    features = {
        "hold": lead / time_scale,
        "gap": F.abs(lead) / time_scale,
        "lateness": 1 / time_scale,
        "edge": col("form") * time_scale,
        "pressure": col("shot_lead") * time_scale,
    }
    snapshots = matches.select("*", inline("moments")).withColumns(
        {**features, "outcome": match_outcome(col("final_lead"))}
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        StringIndexerModel.from_labels(list(OUTCOMES), "outcome", "label"),
        LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4),
    ]
    model = fit(
        Pipeline(stages=stages),
        snapshots.filter(is_training).select(*features, "outcome"),
    )
    probabilities = {
        f"p_{name}": coalesce(class_probability(index), lit(1 / len(OUTCOMES)))
        for index, name in enumerate(OUTCOMES)
    }
    predictions = predict(
        model, snapshots.filter(col("season") == prediction_season), **probabilities
    )
    return predictions.select(
        *MATCH_COLUMNS, "event_period", "minute", "home_lead", "outcome", *probabilities
    )
