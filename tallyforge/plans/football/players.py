"""Player statistics and the club transfer graph, computed from deduplicated events."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    size,
    sort_array,
    when,
)

from tallyforge.functions.numbers import percent
from tallyforge.models.training import SEED, fit, predict
from tallyforge.operators.graph import connected_components, neighbour_counts
from tallyforge.operators.joins import lookup
from tallyforge.plans.football.events import (
    CURRENT_SEASON,
    LEAGUE_KEY,
    event_club,
    event_player,
    has_player,
    has_tag,
    is_goal,
    is_event_type,
    is_own_goal,
    deduplicate_events,
    get_player_names,
)
from tallyforge.sources.scratch import materialize

STYLE_EVENT_TYPES = ("Pass", "Duel", "Shot", "Foul", "Save attempt")


def compute_season_stats(
    events: DataFrame, players: DataFrame, season: str = CURRENT_SEASON
) -> DataFrame:
    """Compute season statistics for all ``players``, with zero counts for those without events."""
    stat_flags = {
        "passes": is_event_type("Pass"),
        "shots": is_event_type("Shot"),
        "fouls": is_event_type("Foul"),
        "goals": is_goal(),
        "own_goals": is_own_goal(),
    }
    flagged_events = events.filter(col("season") == season).withColumns(stat_flags)
    player_stats = (
        deduplicate_events(flagged_events, event_player(), "match_id", *stat_flags)
        .groupBy("player_id")
        .agg(
            count_distinct("match_id").alias("matches"),
            count("*").alias("events"),
            *(count_if(name).alias(name) for name in stat_flags),
        )
    )
    player_attributes = players.select("player_id", "player_role", "birth_area")
    return player_attributes.join(player_stats, "player_id", "left").fillna(
        0, ["matches", "events", *stat_flags]
    )


def find_multi_club_players(events: DataFrame, players: DataFrame) -> DataFrame:
    """Find players with events for multiple clubs in a season, even if absent from ``players``."""
    valid_events = events.filter(has_player()).dropna(subset=["season", "event_team"])
    return (
        deduplicate_events(valid_events, "season", event_player(), event_club())
        .groupBy("season", "player_id", "club")
        .count()
        .groupBy("season", "player_id")
        .agg(
            sort_array(collect_list("club")).alias("clubs"),
            F.sum("count").alias("events"),
        )
        .filter(size("clubs") > 1)
        .join(get_player_names(players), "player_id", "left")
        .select("season", "player_id", "player", "clubs", "events")
    )


def compute_save_rates(events: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each goalkeeper's save percentage alongside the league-wide percentage."""
    save_attempts = events.filter(is_event_type("Save attempt")).dropna(
        subset=LEAGUE_KEY
    )
    attempt_counts = (
        deduplicate_events(
            save_attempts, *LEAGUE_KEY, event_player(), has_tag("Goal").alias("beaten")
        )
        .groupBy(*LEAGUE_KEY, "player_id")
        .agg(count("*").alias("attempts"), count_if("beaten").alias("conceded"))
    )
    goalkeepers = players.filter(col("player_role") == "Goalkeeper")
    keeper_stats = attempt_counts.join(goalkeepers, "player_id", "left_semi")
    saves = col("attempts") - col("conceded")
    league_rates = keeper_stats.groupBy(*LEAGUE_KEY).agg(
        percent(F.sum(saves), F.sum("attempts")).alias("league_save_pct")
    )
    return lookup(keeper_stats, league_rates, LEAGUE_KEY).select(
        *attempt_counts.columns,
        percent(saves, col("attempts")).alias("save_pct"),
        "league_save_pct",
    )


def find_transfer_groups(events: DataFrame) -> DataFrame:
    """Return each club's neighbour count and connected component in the transfer graph.

    Clubs are adjacent if they share a player. Each component is labelled with its
    lexicographically smallest club name.
    """
    appearances = materialize(
        events.filter(col("event_team").isNotNull())
        .select(when(has_player(), col("event_player_id")), "event_team")
        .toDF("group", "node")
        .distinct(),
        "appearances",
    )
    memberships = appearances.filter(col("group").isNotNull())
    clubs = (
        appearances.select("node")
        .distinct()
        .join(connected_components(memberships), "node", "left")
        .select("node", coalesce("component", "node").alias("group_name"))
    )
    group_sizes = clubs.groupBy("group_name").agg(count("*").alias("group_size"))
    return (
        lookup(
            clubs.join(neighbour_counts(memberships), "node", "left"),
            group_sizes,
            ["group_name"],
        )
        .fillna({"neighbours": 0})
        .select(col("node").alias("club"), "neighbours", "group_name", "group_size")
    )


def cluster_playing_styles(
    events: DataFrame, num_clusters: int = 4, min_events: int = 20, seed: int = SEED
) -> DataFrame:
    """Cluster players with k-means on their share of events of each ``STYLE_EVENT_TYPES`` type."""
    shares = array(
        *(
            count_if(is_event_type(event_type)) / count("*")
            for event_type in STYLE_EVENT_TYPES
        )
    )
    profiles = materialize(
        deduplicate_events(events.filter(has_player()), event_player(), "event_name")
        .groupBy("player_id")
        .agg(count("*").alias("events"), shares.alias("shares"))
        .filter(col("events") >= min_events),
        "player-profiles",
    ).withColumn("features", array_to_vector("shares"))
    model = fit(
        KMeans(k=num_clusters, seed=seed),
        profiles.repartition("player_id").select("features"),
    )
    return predict(model, profiles, cluster=col("prediction").cast("int")).drop(
        "features"
    )
