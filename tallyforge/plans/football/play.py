"""Passing, possession and tag co-occurrence metrics from deduplicated events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    size,
    struct,
    when,
)

from tallyforge.functions.numbers import percent
from tallyforge.operators.joins import lookup
from tallyforge.operators.ordered import OrderedGroups
from tallyforge.plans.football.events import (
    HALF_KEY,
    LEAGUE_KEY,
    event_club,
    has_player,
    has_tag,
    is_goal,
    is_event_type,
    deduplicate_events,
)


def compute_pass_accuracy(events: DataFrame) -> DataFrame:
    """Compute each club's pass accuracy per season, both overall and as a per-match average."""
    passes = events.filter(is_event_type("Pass")).dropna(
        subset=[*LEAGUE_KEY, "event_team"]
    )
    return (
        deduplicate_events(
            passes,
            *LEAGUE_KEY,
            event_club(),
            "match_id",
            has_tag("Accurate").alias("arrived")
        )
        .groupBy(*LEAGUE_KEY, "club", "match_id")
        .agg(count("*").alias("passes"), count_if("arrived").alias("arrived"))
        .groupBy(*LEAGUE_KEY, "club")
        .agg(
            F.sum("passes").alias("passes"),
            F.sum("arrived").alias("accurate_passes"),
            percent(F.sum("arrived"), F.sum("passes")).alias("accuracy_pct"),
            count("*").alias("matches"),
            avg(percent(col("arrived"), col("passes"))).alias("mean_match_pct"),
        )
    )


def _order_events_by_half(events: DataFrame, *columns: Column | str) -> OrderedGroups:
    """Order events by time within each half, dropping those missing a period, time or club."""
    valid_events = events.dropna(subset=["event_period", "event_time", "event_team"])
    distinct_events = deduplicate_events(
        valid_events, *HALF_KEY, "event_time", event_club(), *columns
    )
    order_by = ["event_time", "event_id"]
    return OrderedGroups.of(
        distinct_events, HALF_KEY, order_by, sized_by=events.select("match_id")
    )


def find_possession_spells(events: DataFrame) -> DataFrame:
    """Sessionize each half into spells of consecutive events by one club, numbered from 1."""
    possession_changed = ~col("club").eqNullSafe(col("club_before"))
    return (
        _order_events_by_half(
            events,
            is_event_type("Pass").alias("is_pass"),
            is_event_type("Shot").alias("is_shot"),
        )
        .with_previous("club_before", col("club"))
        .with_running_sum("spell_no", possession_changed.cast("int"))
        .rows.groupBy(*HALF_KEY, col("spell_no").cast("int").alias("spell_no"), "club")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("events"),
            count_if("is_pass").alias("passes"),
            bool_or("is_shot").alias("has_shot"),
        )
    )


def count_passing_pairs(events: DataFrame) -> DataFrame:
    """Count completed passes and assists per season, club, passer and receiver.

    An accurate pass is completed if the next event is by another player of the same club.
    """
    ordered_events = _order_events_by_half(
        events,
        "season",
        when(has_player(), col("event_player_id")).alias("player_id"),
        (is_event_type("Pass") & has_tag("Accurate")).alias("accurate_pass"),
        is_goal().alias("is_goal"),
    )
    return (
        ordered_events.with_previous(
            "before", struct("season", "club", "player_id", "accurate_pass")
        )
        .rows.filter(
            col("before.accurate_pass")
            & (col("before.club") == col("club"))
            & (col("before.player_id") != col("player_id"))
        )
        .groupBy(
            col("before.season").alias("season"),
            "club",
            col("before.player_id").alias("passer_id"),
            col("player_id").alias("receiver_id"),
        )
        .agg(count("*").alias("passes"), count_if("is_goal").alias("assists"))
    )


def count_tag_pairs(events: DataFrame) -> DataFrame:
    """Count tag pair co-occurrences and each tag's total occurrences per event type.

    Events are pre-aggregated by tag list, so pairs are generated once per distinct list rather
    than once per event.
    """
    tag_list_counts = (
        deduplicate_events(events.filter(size("tags") > 0), "event_name", "tags")
        .groupBy("event_name", "tags")
        .count()
        .withColumn("tags", array_distinct(array_compact("tags")))
    )
    exploded_tags = tag_list_counts.withColumn("tag_a", explode_outer("tags"))
    tag_counts = exploded_tags.groupBy("event_name", "tag_a").agg(
        F.sum("count").alias("a_events")
    )
    pair_counts = (
        exploded_tags.withColumn("tag_b", explode_outer("tags"))
        .filter(col("tag_a") < col("tag_b"))
        .groupBy("event_name", "tag_a", "tag_b")
        .agg(F.sum("count").alias("both_events"))
    )
    pair_counts = lookup(pair_counts, tag_counts, ["event_name", "tag_a"])
    return lookup(
        pair_counts,
        tag_counts.toDF("event_name", "tag_b", "b_events"),
        ["event_name", "tag_b"],
    )
