"""Scorer rankings, goal timing and matching of goals to goalkeeper events.

Goals are aggregated before joining to players, so the join input has one row per scorer and Spark
can choose the join strategy from runtime sizes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from tallyforge.functions.dates import SECONDS_PER_MINUTE
from tallyforge.functions.numbers import is_known, percent
from tallyforge.operators.ordered import OrderedGroups
from tallyforge.operators.ranking import top_k, with_rank
from tallyforge.plans.football.events import (
    HALF_KEY,
    LEAGUE_KEY,
    PERIODS,
    event_club,
    event_player,
    has_tag,
    is_goal,
    is_event_type,
    is_own_goal,
    deduplicate_events,
    get_player_names,
)
from tallyforge.sources.scratch import materialize
from tallyforge.sources.tables import read_football_table

REPORT_COMPETITIONS = ("Spanish La Liga", "Italian Serie A")
REPORT_TOP_N = 7
QUARTER_HOURS = (0, 15, 30, 45)


def get_distinct_goals(events: DataFrame) -> DataFrame:
    """Return deduplicated goal events with the columns needed for scorer rankings."""
    return deduplicate_events(
        events.filter(is_goal()), *LEAGUE_KEY, "event_team", "event_player_id", "tags"
    )


def _count_goals(events: DataFrame) -> DataFrame:
    goals = events.filter(is_goal()).select("competition", event_club(), event_player())
    return goals.groupBy(goals.columns).agg(count("*").alias("goals"))


def count_goals_by_player(events: DataFrame, players: DataFrame) -> DataFrame:
    """Count goals per competition and club for each scorer in ``players``.

    Counts span all seasons, and events are not deduplicated.
    """
    return (
        _count_goals(events)
        .join(players, "player_id")
        .select("competition", "club", "player_id", "first_name", "last_name", "goals")
    )


def get_top_scorers(
    events: DataFrame,
    players: DataFrame,
    competitions: Sequence[str] = REPORT_COMPETITIONS,
    top_n: int = REPORT_TOP_N,
    season: str | None = None,
) -> DataFrame:
    """Return each competition's top scorers in ``players``, by descending goals for a single club.

    Events are not deduplicated, and counts span all seasons unless ``season`` is given. Ties are
    broken by name, then club. All competitions are ranked in a single scan.
    """
    filtered_events = events.filter(col("competition").isin(*competitions))
    if season is not None:
        filtered_events = filtered_events.filter(col("season") == season)
    goal_counts = _count_goals(filtered_events).join(
        get_player_names(players), "player_id"
    )
    order_by = [desc("goals"), asc_nulls_last("player"), asc_nulls_last("club")]
    return (
        top_k(goal_counts, ["competition"], order_by, top_n)
        .orderBy(array_position(lit(list(competitions)), col("competition")), "place")
        .select("competition", "player", "club", "goals")
    )


def build_scorers_report(
    spark: SparkSession,
    events_path: str,
    players_path: str,
    season: str | None = None,
    competitions: Sequence[str] = REPORT_COMPETITIONS,
    top_n: int = REPORT_TOP_N,
) -> DataFrame:
    """Read events and players from Parquet and return the top scorers per competition."""
    events, players = (
        read_football_table(spark, path) for path in (events_path, players_path)
    )
    return get_top_scorers(events, players, competitions, top_n, season)


def get_season_top_scorers(
    events: DataFrame, players: DataFrame, top_n: int = REPORT_TOP_N
) -> DataFrame:
    """Return the top scorers in ``players`` per competition and season, including ties.

    Each player's goals are summed across clubs.
    """
    goals = deduplicate_events(
        events.filter(is_goal()).dropna(subset=LEAGUE_KEY),
        *LEAGUE_KEY,
        event_player(),
        event_club(),
    )
    scorers = (
        goals.groupBy(*LEAGUE_KEY, "player_id")
        .agg(sort_array(collect_set("club")).alias("clubs"), count("*").alias("goals"))
        .join(get_player_names(players), "player_id")
        .select(*LEAGUE_KEY, "player_id", "player", "clubs", "goals")
    )
    ranked = with_rank(materialize(scorers, "scorers"), LEAGUE_KEY, ["goals"], "place")
    return ranked.filter(col("place") <= top_n)


def count_goals_by_interval(events: DataFrame) -> DataFrame:
    """Count goals per competition, half and 15-minute bucket; bucket 45 covers all added time."""
    event_time = col("event_time")
    timed_goals = events.filter(
        is_goal()
        & col("competition").isNotNull()
        & col("event_period").isin(*PERIODS)
        & is_known("event_time")
        & (event_time >= 0)
    )
    interval_start = greatest(
        *(
            when(event_time >= minute * SECONDS_PER_MINUTE, minute)
            for minute in QUARTER_HOURS
        )
    )
    intervals = [
        struct(
            lit(period).alias("event_period"),
            lit(minute).alias("from_minute"),
            count_if(
                (col("event_period") == period) & (col("reached") == minute)
            ).alias("goals"),
        )
        for period in PERIODS
        for minute in QUARTER_HOURS
    ]
    return (
        deduplicate_events(
            timed_goals, "competition", "event_period", interval_start.alias("reached")
        )
        .groupBy("competition")
        .agg(array(*intervals).alias("intervals"), count("*").alias("all_goals"))
        .select("competition", inline("intervals"), "all_goals")
        .withColumn("share_pct", percent(col("goals"), col("all_goals")))
        .drop("all_goals")
    )


def join_goals_with_keepers(
    events: DataFrame, max_delay_seconds: float = 5.0
) -> DataFrame:
    """Join each goal or own goal to the next conceding goalkeeper event in the same half.

    This is an as-of join with a tolerance of ``max_delay_seconds``. To avoid generating candidate
    pairs, both event types are sorted together by descending time and each goal takes the nearest
    preceding goalkeeper row.
    """
    is_scoring_event = is_goal() | is_own_goal()
    is_timed = col("event_period").isNotNull() & is_known("event_time")
    is_failed_save = is_event_type("Save attempt") & has_tag("Goal") & is_timed
    goal_and_keeper_events = deduplicate_events(
        events.filter(is_scoring_event | is_failed_save),
        *HALF_KEY,
        "event_time",
        "event_player_id",
        is_own_goal().alias("own_goal"),
        (~is_scoring_event).alias("by_keeper"),
    )
    order_by = ["event_time", "by_keeper", "event_id"]
    keeper_event = when(
        col("by_keeper"), struct("event_id", "event_player_id", "event_time")
    )
    delay = col("keeper.event_time") - col("event_time")
    return (
        OrderedGroups.of(
            goal_and_keeper_events,
            HALF_KEY,
            order_by,
            descending=True,
            sized_by=events.select("match_id"),
        )
        .with_previous("keeper", keeper_event)
        .rows.filter(~col("by_keeper"))
        .withColumn("keeper", when(delay <= max_delay_seconds, col("keeper")))
        .select(
            "event_id",
            "match_id",
            "own_goal",
            col("keeper.event_id").alias("keeper_event_id"),
            col("keeper.event_player_id").alias("keeper_id"),
            delay.alias("delay_seconds"),
        )
    )
