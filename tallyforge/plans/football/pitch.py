"""Shot location, expected threat and expected goals metrics from deduplicated events.

Coordinates range from 0 to 100, and the event's club attacks towards x = 100, y = 50. The pitch is
divided into a 10 x 10 grid of zones.
"""

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    count,
    count_if,
    floor,
    hypot,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from tallyforge.functions.numbers import percent
from tallyforge.models.training import class_probability, fit, predict
from tallyforge.plans.football.events import (
    CURRENT_SEASON,
    PREVIOUS_SEASON,
    has_player,
    has_tag,
    is_goal,
    is_event_type,
    is_on_pitch,
    deduplicate_events,
    get_player_names,
)

GRID_SIZE = 10
NUM_ZONES = GRID_SIZE * GRID_SIZE
SHOT_TAGS = ("Header", "Left foot", "Right foot", "Fast break", "Under pressure")

# Standard pitch and goal dimensions, in metres.
PITCH_LENGTH = 105.0
PITCH_WIDTH = 68.0
GOAL_WIDTH = 7.32


def _grid_index(coordinate: str) -> Column:
    return least(floor(col(coordinate) / (100 / GRID_SIZE)), lit(GRID_SIZE - 1)).cast(
        "int"
    )


def zone_id(position: str) -> Column:
    """Return the ID of the zone containing a pitch position."""
    return _grid_index(f"{position}.x") * GRID_SIZE + _grid_index(f"{position}.y")


def _filter_shots(events: DataFrame) -> DataFrame:
    return events.where(is_event_type("Shot") & is_on_pitch("start_position"))


def aggregate_shots_by_zone(events: DataFrame) -> DataFrame:
    """Compute shots, goals and conversion rate per competition and zone."""
    zone_columns = [
        _grid_index(f"start_position.{axis}").alias(f"zone_{axis}") for axis in "xy"
    ]
    return (
        deduplicate_events(
            _filter_shots(events),
            "competition",
            *zone_columns,
            is_goal().alias("is_goal"),
        )
        .groupBy("competition", "zone_x", "zone_y")
        .agg(count("*").alias("shots"), count_if("is_goal").alias("goals"))
        .withColumn("conversion_pct", percent(col("goals"), col("shots")))
    )


def compute_zone_threat(events: DataFrame) -> DataFrame:
    """Compute the probability that a sequence of accurate passes from each zone ends in a goal.

    Events are aggregated to counts per start zone and outcome. This yields at most 100 * 102
    rows regardless of input size, so a single task solves the resulting 100 linear equations.
    """
    goal_state = NUM_ZONES
    turnover_state = NUM_ZONES + 1
    is_move = is_event_type("Pass") & has_tag("Accurate") & is_on_pitch("end_position")
    outcome = when(is_move, zone_id("end_position")).when(
        is_event_type("Shot") & is_goal(), goal_state
    )
    actions = events.where(
        col("event_name").isin("Pass", "Shot") & is_on_pitch("start_position")
    )
    transition_counts = (
        deduplicate_events(
            actions,
            zone_id("start_position").alias("zone"),
            outcome.otherwise(turnover_state).alias("outcome"),
        )
        .groupBy("zone", "outcome")
        .count()
    )
    # Add a zero-count row so the full grid is returned even when there are no actions.
    transition_counts = transition_counts.union(
        events.sparkSession.sql("VALUES (0, 0, 0)")
    )

    def solve_threat(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        count_matrix = np.zeros((NUM_ZONES, NUM_ZONES + 2), dtype=np.int64)
        np.add.at(
            count_matrix,
            (counts_pdf["zone"], counts_pdf["outcome"]),
            counts_pdf["count"].to_numpy(),
        )
        moves = count_matrix[:, :NUM_ZONES]
        goals = count_matrix[:, goal_state]
        totals = count_matrix.sum(axis=1)
        # Zones from which no goal can be reached have threat 0; the rest have a unique solution.
        reaches_goal = goals > 0
        for _ in range(NUM_ZONES):
            reaches_goal |= moves[:, reaches_goal].any(axis=1)
        threat = np.zeros(NUM_ZONES)
        threat[reaches_goal] = np.linalg.solve(
            (np.diag(totals) - moves)[np.ix_(reaches_goal, reaches_goal)],
            goals[reaches_goal],
        )
        columns = (
            *np.divmod(np.arange(NUM_ZONES), GRID_SIZE),
            totals,
            goals,
            moves.sum(axis=1),
        )
        return pd.DataFrame(dict(enumerate((*columns, threat.clip(0, 1)))))

    schema = "zone_x int, zone_y int, actions bigint, goals bigint, moves bigint, threat double"
    return transition_counts.groupBy().applyInPandas(solve_threat, schema)


def _shot_features() -> dict[str, Column]:
    dx = (100 - col("start_position.x")) * PITCH_LENGTH / 100
    dy = (col("start_position.y") - 50) * PITCH_WIDTH / 100
    distance = hypot(dx, dy)
    return {
        "distance": distance,
        "goal_angle": atan2(GOAL_WIDTH * dx, distance**2 - (GOAL_WIDTH / 2) ** 2),
        "headed": col("sub_event").eqNullSafe("Headed shot"),
        **{tag.lower().replace(" ", "_"): has_tag(tag) for tag in SHOT_TAGS},
    }


def _predict_goal_probabilities(
    events: DataFrame,
    training_season: str,
    prediction_season: str,
    *extra_columns: Column | str,
) -> DataFrame:
    features = _shot_features()
    featurized_shots = _filter_shots(events).withColumns(
        {**features, "is_goal": is_goal()}
    )
    shots = deduplicate_events(
        featurized_shots, "season", "is_goal", *features, *extra_columns
    )
    training_shots = shots.where(col("season") == training_season)
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.001, tol=1e-4),
    ]
    label = col("is_goal").cast("double").alias("label")
    model = fit(Pipeline(stages=stages), training_shots.select(*features, label))
    prediction_shots = shots.where(col("season") == prediction_season)
    return predict(model, prediction_shots, goal_probability=class_probability(1))


def predict_expected_goals(
    events: DataFrame,
    training_season: str = PREVIOUS_SEASON,
    prediction_season: str = CURRENT_SEASON,
) -> DataFrame:
    """Predict each shot's goal probability (xG) in one season with a model trained on another.

    The model is a logistic regression on shot distance, the angle subtended by the goal, and how
    the shot was taken.
    """
    shots = _predict_goal_probabilities(events, training_season, prediction_season)
    return shots.select("event_id", "is_goal", "goal_probability")


def compute_finishing_stats(
    events: DataFrame,
    players: DataFrame,
    training_season: str = PREVIOUS_SEASON,
    prediction_season: str = CURRENT_SEASON,
) -> DataFrame:
    """Compare goals from shots with expected goals for each shooter in ``players``.

    ``z_score`` is goals minus expected goals, in standard deviations. It distinguishes good
    finishers from high-volume shooters. Without training shots, ``expected_goals`` and
    ``z_score`` are null.
    """
    shooter_id = when(has_player(), col("event_player_id")).alias("player_id")
    probability = col("goal_probability")
    goals = count_if("is_goal")
    goals_stddev = sqrt(F.sum(probability * (1 - probability)))
    return (
        _predict_goal_probabilities(
            events, training_season, prediction_season, shooter_id
        )
        .groupBy("player_id")
        .agg(
            count("*").alias("shots"),
            goals.alias("goals"),
            F.sum(probability).alias("expected_goals"),
            try_divide(goals - F.sum(probability), goals_stddev).alias("z_score"),
        )
        .join(get_player_names(players), "player_id")
        .select("player_id", "player", "shots", "goals", "expected_goals", "z_score")
    )
