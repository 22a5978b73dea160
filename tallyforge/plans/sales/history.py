"""Version history of each game's sales record (SCD Type 2), for point-in-time queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, desc, size, struct, when

from tallyforge.operators.joins import lookup
from tallyforge.operators.ordered import OrderedGroups
from tallyforge.operators.ranking import top_k
from tallyforge.plans.sales.loading import GAME_KEY, filter_accepted_lines
from tallyforge.sources.sales_csv import SALES_SCHEMA
from tallyforge.sources.scratch import materialize
from tallyforge.sources.versioned import VersionedTable

_LISTING_COLUMNS = [*SALES_SCHEMA, "from_file_id", "line_no"]


def _assign_versions(listings: DataFrame) -> DataFrame:
    """Assign version numbers per game. ``changed`` is null unless a listing starts a version."""
    previous = col("before")
    column_diffs = [
        when(~previous[name].eqNullSafe(col(name)), name) for name in SALES_SCHEMA
    ]
    changed_cols = when(previous.isNull(), array()).otherwise(
        array_compact(array(*column_diffs))
    )
    is_new_version = previous.isNull() | (size(changed_cols) > 0)
    game_keys = listings.select(GAME_KEY)
    versioned = (
        OrderedGroups.of(listings, GAME_KEY, ["from_file_id"], sized_by=game_keys)
        .with_previous("before", struct(*SALES_SCHEMA))
        .with_running_sum("version", is_new_version.cast("int"))
        .rows.withColumns(
            {
                "changed": when(is_new_version, changed_cols),
                "version": col("version").cast("int"),
            }
        )
        .drop("before")
    )
    start_file_id = when(col("changed").isNotNull(), col("from_file_id"))
    latest_first = OrderedGroups.of(
        versioned, GAME_KEY, ["from_file_id"], descending=True, sized_by=game_keys
    )
    return latest_first.with_previous("to_file_id", start_file_id).rows


@dataclass(frozen=True)
class SalesHistory:
    """Sales history table stored at ``path``.

    Unchanged listings are also retained, because one can become the start of a version if a
    late-arriving file with different values sorts immediately before it.
    """

    spark: SparkSession
    path: str

    def load(self, lines: DataFrame) -> None:
        """Merge incoming files into the history. Loading is idempotent and order-independent.

        The last valid line per game and file is used. Versions are recomputed only for games in
        the incoming batch, and an interrupted load leaves the existing history intact.
        """
        table = VersionedTable(self.spark, self.path)
        incoming = filter_accepted_lines(lines).withColumnRenamed(
            "file_id", "from_file_id"
        )
        listings = incoming.select(_LISTING_COLUMNS)
        unaffected = None
        if table.exists():
            incoming_keys = materialize(
                incoming.select(GAME_KEY).distinct(), "delivered-games"
            )
            existing = table.read()
            listings = listings.union(
                lookup(existing, incoming_keys, GAME_KEY, "left_semi").select(
                    _LISTING_COLUMNS
                )
            )
            unaffected = lookup(existing, incoming_keys, GAME_KEY, "left_anti")
        deduplicated = top_k(
            listings, [*GAME_KEY, "from_file_id"], [desc("line_no")], 1
        ).drop("place")
        versioned = _assign_versions(materialize(deduplicated, "listings"))
        table.write(
            versioned if unaffected is None else versioned.unionByName(unaffected)
        )

    def versions(self) -> DataFrame:
        """Return each game version with its values, start and end file IDs, and changed columns."""
        version_starts = (
            VersionedTable(self.spark, self.path)
            .read()
            .filter(col("changed").isNotNull())
        )
        return version_starts.select(
            *SALES_SCHEMA, "version", "from_file_id", "to_file_id", "changed"
        )

    def as_of(self, file_id: int) -> DataFrame:
        """Return a snapshot of the loaded games as of ``file_id``, inclusive."""
        is_expired = (col("to_file_id") <= file_id).eqNullSafe(True)
        is_active = (col("from_file_id") <= file_id) & ~is_expired
        return self.versions().filter(is_active).select(*SALES_SCHEMA)
