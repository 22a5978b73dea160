"""Merge-on-read tables that apply each streaming batch exactly once."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, floor, lit, pmod, zeroifnull

from tallyforge.operators.ranking import top_k
from tallyforge.sources import filesystem
from tallyforge.sources.versioned import VersionedTable

TOMBSTONE_COLUMN = "_removed"
COMPACTION_INTERVAL = 16
MAX_PARTITIONS = 4096

_MANIFEST_FILE = "_layers.json"

DeltasByPartition = Mapping[str, list[str]]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key columns and partitioning.

    ``position`` returns an integer derived from a row's key, such as its day, and each partition
    covers ``span`` consecutive positions. Partition IDs wrap around at ``MAX_PARTITIONS``, which
    bounds the partition count even for sparse IDs. A table without keys is append-only.
    """

    schema: str
    keys: Sequence[str] = ()
    position: Callable[[], Column] | None = None
    span: int = 1

    def place(self) -> dict[str, Column]:
        """Return the column expressions for a row's position and partition ID."""
        position = zeroifnull(self.position() if self.position else lit(0)).cast(
            "bigint"
        )
        partition_id = pmod(floor(position / self.span), lit(MAX_PARTITIONS))
        return {"_position": position, "part": partition_id}


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table where each batch writes its changed rows as per-partition deltas.

    Reads return the latest row for each key, excluding rows where ``TOMBSTONE_COLUMN`` is true.
    A partition is compacted once it has ``compact_every`` deltas. Each write records the active
    deltas in a manifest and is tagged with its batch ID, so a batch that Spark retries after a
    failure is not applied twice.
    """

    spark: SparkSession
    path: str
    layout: TableSpec
    compact_every: int = COMPACTION_INTERVAL

    def read(
        self,
        prune_by: DataFrame | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows.

        ``prune_by`` limits the scan to the partitions and position range of its rows, so rows at
        other positions may still be returned. ``narrow`` filters by key before deduplication, so
        only the matching rows are shuffled.
        """
        deltas, position_filter = self._layers(), lit(True)
        if prune_by is not None and deltas:
            with_partitions = prune_by.withColumns(self.layout.place())
            bounds = with_partitions.agg(
                collect_set("part"), F.min("_position"), F.max("_position")
            )
            partition_ids, min_position, max_position = bounds.first()
            deltas = {
                name: deltas[name]
                for name in map("part={}".format, partition_ids)
                if name in deltas
            }
            position_filter = col("_position").between(min_position, max_position)
        stored = self._stored(deltas).filter(position_filter)
        return self._resolved(narrow(stored) if narrow else stored, deltas)

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied; raise if a later one has."""
        latest_version = next(self._versions.history(), None)
        last_batch_id = int(latest_version.tag) if latest_version else -1
        if batch_id < last_batch_id:
            raise RuntimeError(f"{self.path} is ahead of its checkpoint")
        return batch_id == last_batch_id

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes idempotently, compacting partitions as needed."""
        if self.holds(batch_id):
            return
        self._write(changes, batch_id, self._layers())
        deltas = self._layers()
        if to_compact := {
            name: versions
            for name, versions in deltas.items()
            if len(versions) >= self.compact_every
        }:
            retained = {
                name: versions
                for name, versions in deltas.items()
                if name not in to_compact
            }
            self._write(
                self._resolved(self._stored(to_compact), to_compact), batch_id, retained
            )

    @property
    def _versions(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path)

    def _layers(self) -> DeltasByPartition:
        """Read the manifest mapping each partition directory to its active version directories."""
        latest_version = next(self._versions.history(), None)
        if latest_version is None:
            return {}
        return json.loads(
            filesystem.read_text(
                self.spark, f"{latest_version.folder}/{_MANIFEST_FILE}"
            )
        )

    def _write(
        self, rows: DataFrame, batch_id: int, base_deltas: DeltasByPartition
    ) -> None:
        def write_manifest(version_dir: str) -> None:
            version = version_dir.rpartition("/")[2]
            partitions = filesystem.list_names(self.spark, version_dir, "part=")
            deltas = {
                **base_deltas,
                **{name: [*base_deltas.get(name, []), version] for name in partitions},
            }
            filesystem.write_text(
                self.spark, f"{version_dir}/{_MANIFEST_FILE}", json.dumps(deltas)
            )

        rebalanced = rows.withColumns(self.layout.place()).hint("rebalance", "part")
        sorted_rows = rebalanced.sortWithinPartitions("part", "_position")
        self._versions.write(
            sorted_rows, str(batch_id), ["part"], before_finishing=write_manifest
        )

    def _stored(self, deltas: DeltasByPartition) -> DataFrame:
        schema = f"{self.layout.schema}, {TOMBSTONE_COLUMN} boolean, _position bigint, version bigint, part int"
        paths = [
            f"{self.path}/{version}/{name}"
            for name in deltas
            for version in deltas[name]
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _resolved(self, rows: DataFrame, deltas: DeltasByPartition) -> DataFrame:
        if self.layout.keys and any(len(versions) > 1 for versions in deltas.values()):
            rows = top_k(rows, self.layout.keys, [desc("version")], 1).drop("place")
        current = rows.filter(~col(TOMBSTONE_COLUMN).eqNullSafe(True))
        return current.drop(TOMBSTONE_COLUMN, "_position", "version", "part")
