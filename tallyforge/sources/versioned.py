"""Versioned Parquet tables with atomic commits.

Each write goes to a new ``version=N`` subdirectory and ends with a commit marker. Readers only see
committed versions, so an interrupted job leaves the previous version current, and a job can read
the table that it is replacing. Files are never overwritten or deleted. Concurrent writers are not
supported.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyforge.sources import filesystem

_VERSION_PREFIX = "version="
_COMMIT_MARKER_PREFIX = "_FINISHED-"

_log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A committed version's directory and the tag supplied by its writer."""

    folder: str
    tag: str


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``. Provide ``schema`` to skip schema inference."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None

    def history(self) -> Iterator[Version]:
        """Yield committed versions, newest first."""
        for number in sorted(self._numbers(), reverse=True):
            version_dir = self._folder(number)
            for marker in filesystem.list_names(
                self.spark, version_dir, _COMMIT_MARKER_PREFIX
            ):
                yield Version(
                    version_dir, unquote(marker.removeprefix(_COMMIT_MARKER_PREFIX))
                )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self.history())

    def latest(self) -> Version:
        """Return the latest committed version."""
        version = next(self.history(), None)
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no finished table")
        return version

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet((version or self.latest()).folder)

    def write(
        self,
        df: DataFrame,
        tag: str = "all",
        partition_by: Sequence[str] = (),
        before_finishing: Callable[[str], None] | None = None,
    ) -> Version:
        """Write and commit ``df`` as the next version.

        ``before_finishing`` is a pre-commit callback that can add files to the version directory.
        """
        version_dir = self._folder(max(self._numbers(), default=0) + 1)
        df.write.parquet(version_dir, partitionBy=list(partition_by))
        if before_finishing:
            before_finishing(version_dir)
        filesystem.create_marker(
            self.spark, f"{version_dir}/{_COMMIT_MARKER_PREFIX}{quote(tag, safe='')}"
        )
        _log.info("finished %s (%s)", version_dir, tag)
        return Version(version_dir, tag)

    def _numbers(self) -> list[int]:
        names = filesystem.list_names(self.spark, self.path, _VERSION_PREFIX)
        return [int(name.removeprefix(_VERSION_PREFIX)) for name in names]

    def _folder(self, number: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{number}"


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Commit ``df`` as the latest version of the table at ``path`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    return table.read(table.write(df))
