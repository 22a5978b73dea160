"""Scorer counts and match scores from a stream with out-of-order and duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallyforge.functions.numbers import nan_to_null
from tallyforge.plans.football.events import (
    LEAGUE_KEY,
    MATCH_COLUMNS,
    PERIODS,
    event_club,
    event_player,
    home_goal_delta,
    is_goal,
    filter_valid_matches,
    get_player_names,
    score_aggregates,
)
from tallyforge.sources.tables import read_football_table
from tallyforge.streaming.feeds import read_parquet_stream
from tallyforge.streaming.job import Memory, StreamJob
from tallyforge.streaming.live_table import TableSpec, LiveTable

PLAYERS_PER_PARTITION = 100_000
MATCHES_PER_PARTITION = 10_000


def build_scorer_counts_job(
    players_path: str, players_per_part: int = PLAYERS_PER_PARTITION
) -> StreamJob:
    """Build a job that counts each known player's goals per competition, season and club.

    Only goal events are stored as state, and only updated counts are joined to the players table.
    """
    scorer_keys = [*LEAGUE_KEY, "club", "player_id"]
    key_schema = "competition string, season string, club string, player_id bigint"
    partitioning = {"position": lambda: col("player_id"), "span": players_per_part}

    def read_updates(spark: SparkSession, input_dir: str) -> DataFrame:
        goals = read_parquet_stream(spark, input_dir, "match_events").filter(is_goal())
        return goals.select(*LEAGUE_KEY, event_club(), event_player(), "event_id")

    def count_goals_by_player(goals: DataFrame, table: LiveTable) -> DataFrame:
        names = get_player_names(read_football_table(goals.sparkSession, players_path))
        counts = goals.groupBy(*scorer_keys).agg(count("*").alias("goals"))
        return counts.join(names, "player_id").select(*scorer_keys, "player", "goals")

    state_spec = TableSpec(f"{key_schema}, event_id bigint", **partitioning)
    state = Memory.of_groups(state_spec, scorer_keys, "event_id")
    output_spec = TableSpec(
        f"{key_schema}, player string, goals bigint", scorer_keys, **partitioning
    )
    return StreamJob(output_spec, read_updates, state, count_goals_by_player)


def scoreboard(matches_per_part: int = MATCHES_PER_PARTITION) -> StreamJob:
    """Build a job that maintains each match's score, event count and clock.

    The clock is the maximum event time in the latest half, so late events never move it backwards.
    """
    key_schema = "match_id bigint, competition string, season string, home_team string, away_team string"
    partitioning = {"position": lambda: col("match_id"), "span": matches_per_part}

    def read_updates(spark: SparkSession, input_dir: str) -> DataFrame:
        return filter_valid_matches(
            read_parquet_stream(spark, input_dir, "match_events")
        ).select(
            *MATCH_COLUMNS,
            "event_id",
            "event_period",
            "event_time",
            home_goal_delta().alias("home_gain"),
        )

    def aggregate_scores(events: DataFrame, table: LiveTable) -> DataFrame:
        max_times = {
            period: F.max(
                when(col("event_period") == period, nan_to_null("event_time"))
            )
            for period in reversed(PERIODS)
        }
        started_periods = [
            when(max_time.isNotNull(), period) for period, max_time in max_times.items()
        ]
        return events.groupBy(*MATCH_COLUMNS).agg(
            *score_aggregates(),
            count("*").alias("events"),
            coalesce(*started_periods).alias("last_period"),
            coalesce(*max_times.values()).alias("last_time"),
        )

    event_schema = (
        "event_id bigint, event_period string, event_time double, home_gain int"
    )
    score_schema = "home_goals bigint, away_goals bigint, events bigint, last_period string, last_time double"
    state = Memory.of_groups(
        TableSpec(f"{key_schema}, {event_schema}", **partitioning),
        ["match_id"],
        "event_id",
    )
    return StreamJob(
        TableSpec(f"{key_schema}, {score_schema}", MATCH_COLUMNS, **partitioning),
        read_updates,
        state,
        aggregate_scores,
    )
