"""Validate football events and store them partitioned by competition and season."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    left,
    lit,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyforge.functions.numbers import is_known
from tallyforge.operators.joins import lookup
from tallyforge.operators.ranking import deduplicate_by_key
from tallyforge.plans.football.events import (
    LEAGUE_KEY,
    PERIODS,
    UNIDENTIFIED_PLAYER,
    has_player,
    is_on_pitch,
)
from tallyforge.sources.scratch import materialize
from tallyforge.sources.tables import TABLE_SCHEMAS, to_ddl_schema
from tallyforge.sources.versioned import VersionedTable, overwrite_table

EVENT_LAYOUT = TABLE_SCHEMAS["match_events"]
ROWS_PER_TASK = 500_000

_PARTITION_COLUMNS = {name: f"{name}_folder" for name in LEAGUE_KEY}
_ALL_SEASONS = "all"
_SEASON_PREFIX = "season-"


def _sanitize_partition_value(text: Column) -> Column:
    """Return a filesystem-safe partition value for pruning; data files keep the original value.

    Empty strings become null: Spark writes both to the same partition, so they must sort together.
    """
    sanitized = left(regexp_replace(text, "[^A-Za-z0-9-]", "_"), lit(100))
    return when(text != "", sanitized)


def _deduplicate_and_partition(events: DataFrame) -> DataFrame:
    """Deduplicate events, add partition columns and range-partition the rows for writing.

    Each task has a bounded size and covers few output partitions. Duplicates normally share a
    competition and season, so the range shuffle also colocates them. A separate deduplication
    shuffle runs only if an event ID spans competitions or seasons, or has more than
    ``ROWS_PER_TASK`` rows.
    """
    league_hash = xxhash64(*LEAGUE_KEY, isnull("season"))
    id_stats = events.groupBy("event_id").agg(
        count("*").alias("copies"),
        (F.min(league_hash) != F.max(league_hash)).alias("scattered"),
    )
    total_rows, max_copies, spans_leagues = id_stats.agg(
        F.sum("copies"), F.max("copies"), F.max("scattered")
    ).first()
    if total_rows and (spans_leagues or max_copies > ROWS_PER_TASK):
        events = deduplicate_by_key(events, ["event_id"])
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil((total_rows or 0) / ROWS_PER_TASK), parallelism)
    range_keys = [*LEAGUE_KEY, "event_id"]
    partition_exprs = {
        partition_col: _sanitize_partition_value(col(name))
        for name, partition_col in _PARTITION_COLUMNS.items()
    }
    partitioned = events.repartitionByRange(num_partitions, *range_keys).withColumns(
        partition_exprs
    )
    # Put the partition columns first so the writer can reuse the deduplication sort.
    return deduplicate_by_key(partitioned, [*partition_exprs, "event_id", *LEAGUE_KEY])


class EventStore:
    """Deduplicated event storage, partitioned by competition and season.

    Loading a season atomically replaces that entire season, removing any competitions absent
    from the new data. Files for other seasons are not modified.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = EVENT_LAYOUT | dict.fromkeys(_PARTITION_COLUMNS.values(), "string")
        self._table = VersionedTable(spark, path, to_ddl_schema(schema))

    def load(self, events: DataFrame) -> None:
        """Overwrite the entire store."""
        self._write(events, _ALL_SEASONS)

    def load_season(self, events: DataFrame, season: str) -> None:
        """Overwrite one season, ignoring input events from other seasons."""
        self._write(events.filter(col("season") == season), _SEASON_PREFIX + season)

    def read(
        self, competition: str | None = None, season: str | None = None
    ) -> DataFrame:
        """Read stored events, pruning partitions when filtering by competition or season."""
        events = self._current()
        for name, value in zip(LEAGUE_KEY, (competition, season), strict=True):
            if value:
                events = events.filter(
                    col(_PARTITION_COLUMNS[name])
                    == _sanitize_partition_value(lit(value))
                )
            if value is not None:
                events = events.filter(col(name) == value)
        return events.select(*EVENT_LAYOUT)

    def summary(self) -> DataFrame:
        """Count stored events, matches and players per competition and season."""
        return (
            self.read()
            .groupBy(*LEAGUE_KEY, "match_id", "event_player_id")
            .count()
            .groupBy(*LEAGUE_KEY)
            .agg(
                F.sum("count").alias("events"),
                count_distinct("match_id").alias("matches"),
                count_distinct(when(has_player(), col("event_player_id"))).alias(
                    "players"
                ),
            )
        )

    def _write(self, events: DataFrame, tag: str) -> None:
        typed_events = events.select(
            [col(name).cast(dtype) for name, dtype in EVENT_LAYOUT.items()]
        )
        self._table.write(
            _deduplicate_and_partition(typed_events),
            tag,
            partition_by=list(_PARTITION_COLUMNS.values()),
        )

    def _current(self) -> DataFrame:
        active_dfs, replaced_seasons = [], []
        for version in self._table.history():
            version_df = self._table.read(version)
            if version.tag == _ALL_SEASONS:
                active_dfs.append(
                    version_df.filter(
                        isnull("season") | ~col("season").isin(replaced_seasons)
                    )
                )
                break
            season = version.tag.removeprefix(_SEASON_PREFIX)
            if season not in replaced_seasons:
                replaced_seasons.append(season)
                active_dfs.append(version_df)
        if not active_dfs:
            raise FileNotFoundError(f"{self._table.path} holds no finished load")
        return reduce(DataFrame.unionByName, active_dfs)


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition that a valid event must satisfy."""
    required_columns = [*LEAGUE_KEY, "home_team", "away_team"]
    ends_off_pitch = [~col(f"end_position.{axis}").between(0, 100) for axis in "xy"]
    return {
        "missing_context": ~reduce(or_, map(isnull, required_columns)),
        "foreign_team": col("event_team").isin(col("home_team"), col("away_team")),
        "bad_period": col("event_period").isin(*PERIODS),
        "bad_time": is_known("event_time") & (col("event_time") >= 0),
        "bad_position": is_on_pitch("start_position")
        & ~or_(*ends_off_pitch).eqNullSafe(True),
        "unknown_player": col("player_listed")
        | (col("event_player_id") == UNIDENTIFIED_PLAYER),
        "unknown_kind": col("kind_listed"),
        "unknown_tag": isnull("tag_unlisted"),
    }


def _with_flag(rows: DataFrame, flag_name: str) -> DataFrame:
    return rows.withColumn(flag_name, lit(True))


def find_invalid_events(
    events: DataFrame, players: DataFrame, event_kinds: DataFrame, tag_names: DataFrame
) -> DataFrame:
    """Return events that fail validation, with their ``broken_rules`` and a ``rows`` count.

    An event's first occurrence is one record. Any duplicates are collapsed into a second record,
    which also fails the 'repeat' rule.
    """
    invalid_tag_lists = (
        events.select("tags")
        .distinct()
        .withColumn("tag_name", explode("tags"))
        .join(tag_names, "tag_name", "left_anti")
        .select("tags")
        .distinct()
    )
    invalid_tag_lists = _with_flag(
        materialize(invalid_tag_lists, "bad-tag-lists"), "tag_unlisted"
    )
    known_event_types = _with_flag(
        event_kinds.select("event_name", "sub_event").distinct(), "kind_listed"
    )
    known_players = _with_flag(
        players.select("player_id").toDF("event_player_id"), "player_listed"
    )

    enriched = events.groupBy(*events.columns).count()
    enriched = lookup(enriched, known_event_types, ["event_name", "sub_event"], "left")
    enriched = lookup(enriched, invalid_tag_lists, ["tags"], "left")
    enriched = lookup(enriched, known_players, ["event_player_id"], "left")

    violations = [
        when(~condition.eqNullSafe(True), rule)
        for rule, condition in _build_validation_rules().items()
    ]
    violation_records = [
        struct(
            array_compact(array(*rules)).alias("broken_rules"), row_count.alias("rows")
        )
        for rules, row_count in (
            (violations, lit(1)),
            ([lit("repeat"), *violations], col("count") - 1),
        )
    ]
    return (
        enriched.filter((col("count") > 1) | coalesce(*violations).isNotNull())
        .select(*events.columns, inline(array(*violation_records)))
        .filter((col("rows") > 0) & (size("broken_rules") > 0))
    )


def quarantine_invalid_events(
    invalid_events: DataFrame, quarantine_path: str
) -> DataFrame:
    """Write the output of ``find_invalid_events`` and return the invalid row count per rule."""

    def count_violations(rule: str) -> Column:
        row_count = when(array_contains("broken_rules", rule), col("rows"))
        return zeroifnull(F.sum(row_count)).alias(rule)

    rules = ("repeat", *_build_validation_rules())
    totals = overwrite_table(invalid_events, quarantine_path).agg(
        *map(count_violations, rules)
    )
    return totals.unpivot([], totals.columns, "rule", "bad_rows")
