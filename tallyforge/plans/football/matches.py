"""Match results, standings and ratings derived from deduplicated events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    struct,
    trim,
    when,
)

from tallyforge.operators.linear import MAX_TASK_TERMS, TERM_COLUMNS, solve_systems
from tallyforge.operators.ordered import OrderedGroups
from tallyforge.operators.ranking import with_rank
from tallyforge.plans.football.events import (
    LEAGUE_KEY,
    MATCH_COLUMNS,
    home_goal_delta,
    filter_valid_matches,
    deduplicate_events,
    match_outcome,
    score_aggregates,
)
from tallyforge.sources.scratch import materialize

POINTS_PER_WIN = 3


def compute_results(events: DataFrame) -> DataFrame:
    """Compute each match's final score, including own goals, and outcome ('home', 'away', 'draw').

    Only goals keep their event IDs during deduplication, so all other events in a match collapse
    into one row before the shuffle.
    """
    goal_id = when(col("home_gain").isNotNull(), col("event_id"))
    home_lead = col("home_goals") - col("away_goals")
    return (
        filter_valid_matches(events)
        .withColumn("home_gain", home_goal_delta())
        .select(*MATCH_COLUMNS, "home_gain", goal_id.alias("goal_id"))
        .distinct()
        .groupBy(*MATCH_COLUMNS)
        .agg(*score_aggregates())
        .withColumn("outcome", match_outcome(home_lead))
    )


def find_missing_return_fixtures(events: DataFrame) -> DataFrame:
    """Find fixtures that have no events although the reverse fixture exists in the same season.

    Clubs play each other home and away, so these matches are missing from the feed and their
    goals are missing from all rankings. ``first_leg_id`` identifies the existing match, which
    supplies the spelling of the names. Name matching ignores case and surrounding spaces.
    """
    *league, home, away = (lower(trim(name)) for name in MATCH_COLUMNS[1:])
    # min() over structs uses a sort-based aggregate, so reduce events to fixtures first.
    fixtures = filter_valid_matches(events).groupBy(*MATCH_COLUMNS[1:])
    return (
        materialize(
            fixtures.agg(F.min("match_id").alias("match_id")), "played-fixtures"
        )
        .filter(home != away)
        .groupBy(*league, least(home, away), greatest(home, away))
        .agg(
            (bool_or(home < away) != bool_or(home > away)).alias("one_way"),
            F.min(struct(*MATCH_COLUMNS)).alias("first"),
        )
        .filter("one_way")
        .select(
            "first.competition",
            "first.season",
            "first.away_team",
            "first.home_team",
            "first.match_id",
        )
        .toDF(*LEAGUE_KEY, "home_team", "away_team", "first_leg_id")
    )


def _unpivot_matches_by_club(events: DataFrame) -> DataFrame:
    """Unpivot each match result into two rows, one per club."""
    club_results = [
        struct(
            col(f"{side}_team").alias("club"),
            col(f"{opponent_side}_team").alias("opponent"),
            col(f"{side}_goals").alias("goals_for"),
            col(f"{opponent_side}_goals").alias("goals_against"),
        )
        for side, opponent_side in (("home", "away"), ("away", "home"))
    ]
    return compute_results(events).select(*LEAGUE_KEY, inline(array(*club_results)))


def _goal_difference() -> Column:
    return col("goals_for") - col("goals_against")


def _club_record_aggregates() -> list[Column]:
    return [
        count("*").alias("played"),
        count_if(_goal_difference() > 0).alias("won"),
        count_if(_goal_difference() == 0).alias("drawn"),
        count_if(_goal_difference() < 0).alias("lost"),
    ]


def compute_standings(events: DataFrame) -> DataFrame:
    """Rank clubs per competition and season by points, goal difference and goals scored."""
    goal_totals = [F.sum(name).alias(name) for name in ("goals_for", "goals_against")]
    points = POINTS_PER_WIN * col("won") + col("drawn")
    club_records = (
        _unpivot_matches_by_club(events)
        .groupBy(*LEAGUE_KEY, "club")
        .agg(*_club_record_aggregates(), *goal_totals)
        .withColumns({"points": points, "margin": _goal_difference()})
    )
    order_by = ["points", "margin", "goals_for"]
    return with_rank(
        materialize(club_records, "club-records"), LEAGUE_KEY, order_by, "place"
    ).drop("margin")


def find_comebacks(events: DataFrame) -> DataFrame:
    """Find matches in which the winner trailed at some point, with the largest deficit."""
    # Sort goals with a null period or time last.
    time_sort_key = struct(
        isnull("event_period").alias("no_period"),
        "event_period",
        isnull("event_time").alias("no_time"),
        "event_time",
    )
    goal_events = filter_valid_matches(events).filter(home_goal_delta().isNotNull())
    goals = deduplicate_events(
        goal_events,
        *MATCH_COLUMNS,
        time_sort_key.alias("moment"),
        home_goal_delta().alias("home_gain"),
    )
    home_won = F.sum("home_gain") > 0
    away_won = F.sum("home_gain") < 0
    winner = when(home_won, col("home_team")).otherwise(col("away_team"))
    deficit = when(home_won, -F.min("home_lead")).when(away_won, F.max("home_lead"))
    return (
        OrderedGroups.of(
            goals,
            MATCH_COLUMNS,
            ["moment", "event_id"],
            sized_by=events.select("match_id"),
        )
        .with_running_sum("home_lead", col("home_gain"))
        .rows.groupBy(*MATCH_COLUMNS)
        .agg(
            winner.alias("winner"),
            *score_aggregates(),
            deficit.alias("largest_deficit"),
        )
        .filter(col("largest_deficit") > 0)
    )


def compute_colley_ratings(
    events: DataFrame, max_task_terms: int = MAX_TASK_TERMS
) -> DataFrame:
    """Compute Colley ratings, which adjust for opponent strength, per competition and season.

    For every club, (2 + played) * rating = 1 + (won - lost) / 2 + its opponents' ratings summed
    over its matches. Ratings average 0.5.
    """
    head_to_head = materialize(
        _unpivot_matches_by_club(events)
        .groupBy(*LEAGUE_KEY, "club", "opponent")
        .agg(*_club_record_aggregates()),
        "fixtures",
    )
    played, won, lost = map(col, ("played", "won", "lost"))
    club_records = head_to_head.groupBy(*LEAGUE_KEY, "club").agg(
        F.sum(played).alias("played"),
        F.sum(won).alias("won"),
        F.sum(lost).alias("lost"),
    )
    diagonal_terms = club_records.select(
        *LEAGUE_KEY, "club", "club", 2 + played, 1 + (won - lost) / 2
    )
    opponent_terms = head_to_head.select(
        *LEAGUE_KEY, "club", "opponent", -played, lit(0.0)
    )
    terms = diagonal_terms.union(opponent_terms).toDF(*LEAGUE_KEY, *TERM_COLUMNS)
    ratings = solve_systems(terms, LEAGUE_KEY, max_task_terms).toDF(
        *LEAGUE_KEY, "club", "rating"
    )
    return club_records.join(ratings, [*LEAGUE_KEY, "club"])
