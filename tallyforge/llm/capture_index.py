"""A two-level index that maps URLs to the locations of their captures in WARC files.

Captures are sorted by a key that starts with the reversed host, so a site and its subdomains are
stored together. Each shard is a file of compressed blocks of CDXJ lines, with a sparse sidecar
index that holds the first key and the byte range of every block. A lookup binary-searches the
shards, then their blocks, and reads only the matching byte ranges.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from tallyforge.llm.blocks import (
    BlockWriter,
    map_rows,
    open_input,
    open_output,
    read_block,
)
from tallyforge.operators.partitioning import shuffle_partition_count
from tallyforge.sources.filesystem import list_names, qualify_path

BLOCK_LINES = 1000
_DETAILS_SCHEMA = (
    "page_id bigint, url string, record_type string, digest string, "
    "filename string, offset bigint, length bigint"
)
CAPTURE_SCHEMA = f"timestamp string, {_DETAILS_SCHEMA}"

_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)([^/?#]*)([^?#]*)\??([^#]*)"


def _reverse_host(host: Column) -> Column:
    normalized_host = regexp_replace(host, r"^www[0-9]*\.|\.$", "")
    return array_join(reverse(split(normalized_host, r"\.")), ",")


def url_key(url: Column) -> Column:
    """Build the SURT-style sort key for a URL.

    ``https://www.Example.org/a?y=1&x=2#top`` becomes ``org,example)/a?x=2&y=1``. The URL is
    lowercased and its query parameters are sorted. The scheme, user info, ``www``, default ports,
    fragment, spaces and control characters are removed. A null URL is treated as an empty string.
    """
    cleaned = lower(regexp_replace(coalesce(url, lit("")), r"[\x00-\x20\x7F]", ""))
    host, port, path, query = (
        regexp_extract(cleaned, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        _reverse_host(host),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )


def _search_shard(shard_path: str, key_ranges: Iterable[dict]) -> Iterator[str]:
    """Yield the shard's lines with keys in ``[low, high)`` for each key range."""
    with open_input(f"{shard_path}.idx") as file:
        block_index = [line.split("\t") for line in file.read().decode().split("\n")]
    first_keys = [entry[0] for entry in block_index]
    with open_input(shard_path) as file:

        @lru_cache(2)
        def read_lines(block: int) -> list[str]:
            return (
                read_block(file, *map(int, block_index[block][1:]))
                .decode()
                .split("\n")[:-1]
            )

        for low, high in map(itemgetter("low", "high"), key_ranges):
            first_block = max(bisect_left(first_keys, low) - 1, 0)
            for block in range(first_block, bisect_left(first_keys, high)):
                lines = read_lines(block)
                yield from lines[bisect_left(lines, low) : bisect_left(lines, high)]


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index in a folder. Its ``shards`` table, written last, lists the committed files."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether the folder already contains a ``shards`` table."""
        return bool(list_names(self.spark, self.folder, "shards"))

    def shards(self) -> DataFrame:
        """Read the manifest: each shard's ``first_key``, ``last_key`` and file name (``shard``)."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def write(self, captures_df: DataFrame, block_lines: int = BLOCK_LINES) -> None:
        """Write an index of ``CAPTURE_SCHEMA`` rows to a new folder. The input is scanned twice.

        Range partitioning uses more columns than the key, so a hot URL can span multiple shards.
        """
        folder = qualify_path(self.spark, self.folder)

        def write_shard(rows: Iterator[dict]) -> Iterator[dict]:
            if (first := next(rows, None)) is None:
                return
            block_index = []
            with BlockWriter(folder, ".cdx.gz") as writer:
                for block in batched(chain([first], rows), block_lines):
                    lines = "".join(map("{key} {timestamp} {json}\n".format_map, block))
                    offset, length = writer.append(lines.encode())
                    block_index.append(f"{block[0]['key']}\t{offset}\t{length}")
            with open_output(f"{folder}/{writer.name}.idx") as file:
                file.write("\n".join(block_index).encode())
            yield {
                "first_key": first["key"],
                "last_key": block[-1]["key"],
                "shard": writer.name,
            }

        keyed_df = captures_df.withColumn("key", url_key(col("url")))
        sort_cols = ["key", "timestamp", "filename", "offset"]
        sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        details = to_json(struct(*captures_df.drop("timestamp").columns))
        lines_df = sorted_df.select("key", "timestamp", details.alias("json"))
        shards_df = map_rows(
            lines_df, write_shard, "first_key string, last_key string, shard string"
        )
        shards_df.write.parquet(f"{folder}/shards")

    def _within(self, ranges_df: DataFrame) -> DataFrame:
        """Return the captures in each distinct key range ``[low, high)``.

        The shard manifest is serialized in the task closure. It has one entry per sort task, so its
        size is bounded by the number of shuffle partitions at write time.
        """
        folder = qualify_path(self.spark, self.folder)
        shards = sorted(map(tuple, self.shards().collect()))
        first_keys, last_keys, shard_names = (
            zip(*shards, strict=True) if shards else ((), (), ())
        )

        def route_to_shards(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                first_shard = bisect_left(last_keys, row["low"])
                for name in shard_names[
                    first_shard : bisect_left(first_keys, row["high"])
                ]:
                    yield {"shard": name, **row}

        def search_shards(rows: Iterator[dict]) -> Iterator[dict]:
            for shard, key_ranges in groupby(rows, itemgetter("shard")):
                for line in _search_shard(f"{folder}/{shard}", key_ranges):
                    key, timestamp, capture_json = line.split(" ", 2)
                    yield {"url_key": key, "timestamp": timestamp, "json": capture_json}

        distinct_df = ranges_df.toDF("low", "high").distinct()
        routed_df = map_rows(
            distinct_df, route_to_shards, "shard string, low string, high string"
        )
        tasks_per_shard = math.ceil(
            shuffle_partition_count(self.spark) / max(len(shard_names), 1)
        )
        salt = pmod(F.hash("low"), lit(tasks_per_shard))
        sorted_df = routed_df.repartition("shard", salt).sortWithinPartitions(
            "shard", "low"
        )
        matches_df = map_rows(
            sorted_df, search_shards, "url_key string, timestamp string, json string"
        )
        parsed_df = matches_df.withColumn("capture", from_json("json", _DETAILS_SCHEMA))
        return parsed_df.select("url_key", "timestamp", "capture.*")

    def captures_of(self, urls_df: DataFrame, url_col: str = "url") -> DataFrame:
        """Look up captures by URL key, returning each matching capture once."""
        keys_df = urls_df.select(url_key(col(url_col)).alias("key"))
        # "!" sorts immediately after the space that terminates the key in a CDXJ line.
        return self._within(keys_df.select("key", concat("key", lit("!"))))

    def captures_under(
        self, domains_df: DataFrame, domain_col: str = "domain"
    ) -> DataFrame:
        """Return the captures for each domain and all its subdomains, on any port."""
        host = _reverse_host(lower(domain_col))
        # The host is followed by ")" and a path, "," and a subdomain, or ":" and a port.
        ranges = [
            struct(*(concat(host, lit(char)) for char in pair))
            for pair in (")*", ",-", ":;")
        ]
        return self._within(
            domains_df.filter(host.isNotNull()).select(inline(array(*ranges)))
        )
