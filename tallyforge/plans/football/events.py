"""Shared column expressions and filters for football events. All string comparisons are exact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, concat, count_if, lit, when

LEAGUE_KEY = ["competition", "season"]
MATCH_COLUMNS = ["match_id", *LEAGUE_KEY, "home_team", "away_team"]
HALF_KEY = ["match_id", "event_period"]
PERIODS = ("1H", "2H")
CURRENT_SEASON = "2017-2018"
PREVIOUS_SEASON = "2016-2017"
UNIDENTIFIED_PLAYER = 0


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and the given columns, keeping one row per event.

    Rows with the same id are exact duplicates. Projecting first keeps the shuffle small, and
    duplicates within a partition are removed before the shuffle.
    """
    return events.select("event_id", *columns).distinct()


def has_tag(tag: str) -> Column:
    """Return whether the event's tags contain ``tag``; never null."""
    return array_contains("tags", tag).eqNullSafe(True)


def is_event_type(event_name: str) -> Column:
    """Return whether the event is of the given type; never null."""
    return col("event_name").eqNullSafe(event_name)


def is_goal() -> Column:
    """Return whether the event is a scored goal.

    The conceding goalkeeper's event is also tagged 'Goal', but not 'Accurate'.
    """
    return has_tag("Goal") & has_tag("Accurate")


def is_own_goal() -> Column:
    """Return whether the event is an own goal."""
    return has_tag("Own goal")


def has_player() -> Column:
    """Return whether the event has an identified player; null if the player id is null."""
    return col("event_player_id") != UNIDENTIFIED_PLAYER


def event_player() -> Column:
    """Alias ``event_player_id`` to the output column ``player_id``."""
    return col("event_player_id").alias("player_id")


def event_club() -> Column:
    """Alias ``event_team`` to the output column ``club``."""
    return col("event_team").alias("club")


def get_player_names(players: DataFrame) -> DataFrame:
    """Return ``player_id`` and the full name as ``player``, which is null if either part is."""
    full_name = concat("first_name", lit(" "), "last_name")
    return players.select("player_id", full_name.alias("player"))


def filter_valid_matches(events: DataFrame) -> DataFrame:
    """Keep events with non-null match columns and different home and away clubs."""
    return events.dropna(subset=MATCH_COLUMNS).filter(
        col("home_team") != col("away_team")
    )


def event_side() -> Column:
    """Return 1 for a home team event, -1 for an away team event, and null otherwise."""
    team = col("event_team")
    return when(team == col("home_team"), 1).when(team == col("away_team"), -1)


def home_goal_delta() -> Column:
    """Return 1 for a goal credited to the home team, -1 for the away team, and null otherwise."""
    return when(is_own_goal(), -event_side()).when(is_goal(), event_side())


def match_outcome(home_lead: Column) -> Column:
    """Map the home team's goal difference to 'home', 'away' or 'draw'."""
    return when(home_lead > 0, "home").when(home_lead < 0, "away").otherwise("draw")


def score_aggregates() -> list[Column]:
    """Return the ``home_goals`` and ``away_goals`` aggregates over a ``home_gain`` column."""
    delta = col("home_gain")
    return [
        count_if(delta > 0).alias("home_goals"),
        count_if(delta < 0).alias("away_goals"),
    ]


def is_on_pitch(position: str) -> Column:
    """Return whether both coordinates of a position column are between 0 and 100 inclusive."""
    return col(f"{position}.x").between(0, 100) & col(f"{position}.y").between(0, 100)
