"""A persistent inverted index mapping words to pages and positions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    pmod,
    posexplode,
    sort_array,
)

from tallyforge.functions.words import DEFAULT_WORD_RULE, WordRule
from tallyforge.operators.partitioning import shuffle_partition_count
from tallyforge.plans.articles.pages import distinct_articles
from tallyforge.sources.versioned import VersionedTable

_SCHEMA = (
    "word string, page_id bigint, occurrences bigint, positions array<int>, shard int"
)
_SHARDS_PREFIX = "shards-"


def _shard_id(word: Column, shards: int) -> Column:
    return pmod(F.hash(word), lit(shards))


class WordIndex:
    """Inverted index with one row per word and page, holding the word's 1-based token positions.

    Words are hash-partitioned into shard directories and sorted within each file. A lookup reads
    one partition and skips most of its data using Parquet statistics. A very common word spans many
    rows rather than one large row, and the number of tasks writing a shard scales with its size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA)

    def build(
        self,
        pages: DataFrame,
        rule: WordRule = DEFAULT_WORD_RULE,
        shards: int | None = None,
    ) -> None:
        """Build the index, replacing any existing one. Defaults to one shard per shuffle partition."""
        shards = shards or shuffle_partition_count(pages.sparkSession)
        postings = (
            distinct_articles(pages)
            .select("page_id", posexplode(rule.words("text")).alias("offset", "word"))
            .groupBy("word", "page_id")
            .agg(
                count("*").alias("occurrences"),
                sort_array(collect_list(col("offset") + 1)).alias("positions"),
            )
            .withColumn("shard", _shard_id(col("word"), shards))
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard", "word", "page_id")
        )
        self._table.write(postings, f"{_SHARDS_PREFIX}{shards}", partition_by=["shard"])

    def read(self) -> DataFrame:
        """Read the entire index."""
        return self._table.read().drop("shard")

    def look_up(self, word: str) -> DataFrame:
        """Return the postings for ``word``."""
        version = self._table.latest()
        shard = _shard_id(lit(word), int(version.tag.removeprefix(_SHARDS_PREFIX)))
        postings = self._table.read(version)
        return postings.filter((col("shard") == shard) & (col("word") == word)).drop(
            "shard"
        )
