"""Streaming word counts over the latest revision of each article in incoming XML exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, zeroifnull

from tallyforge.functions.words import DEFAULT_WORD_RULE, WordRule
from tallyforge.sources.article_xml import extract_articles
from tallyforge.streaming.feeds import read_parquet_stream
from tallyforge.streaming.job import Memory, StreamJob
from tallyforge.streaming.live_table import TOMBSTONE_COLUMN, TableSpec, LiveTable

PAGES_PER_PARTITION = 100_000


def word_counts(
    rule: WordRule = DEFAULT_WORD_RULE, pages_per_part: int = PAGES_PER_PARTITION
) -> StreamJob:
    """Build a job that maintains word counts, retracting the words of superseded revisions.

    A page's latest revision is chosen by timestamp, then by text, with nulls sorting lowest. That
    revision is stored as state, so each batch only tokenizes the pages that changed.
    """

    def read_updates(spark: SparkSession, input_dir: str) -> DataFrame:
        articles = extract_articles(
            read_parquet_stream(spark, input_dir, "article_exports")
        )
        revision = struct("revised_at", "text").alias("revision")
        return articles.filter(col("page_id").isNotNull()).select("page_id", revision)

    def get_latest_revisions(revisions: DataFrame) -> DataFrame:
        return revisions.groupBy("page_id").agg(F.max("revision").alias("revision"))

    def filter_newer_revisions(
        revisions: DataFrame, state_table: LiveTable
    ) -> DataFrame:
        previous = state_table.read(
            revisions, lambda df: df.join(revisions, "page_id", "left_semi")
        )
        joined = revisions.join(previous.toDF("page_id", "former"), "page_id", "left")
        return joined.filter(col("former").isNull() | (col("revision") > col("former")))

    def compute_updated_totals(changed_pages: DataFrame, table: LiveTable) -> DataFrame:
        weighted_texts = [
            struct(col(f"{name}.text").alias("text"), lit(weight).alias("weight"))
            for name, weight in (("revision", 1), ("former", -1))
        ]
        words = rule.explode(
            changed_pages.select(inline(array(*weighted_texts))), "weight"
        )
        changes = (
            words.groupBy("word")
            .agg(F.sum("weight").alias("change"))
            .filter("change != 0")
        )
        current_totals = table.read(
            narrow=lambda df: df.join(changes, "word", "left_semi")
        )
        total = zeroifnull("total_count") + col("change")
        return changes.join(current_totals, "word", "left").select(
            "word", total.alias("total_count"), (total == 0).alias(TOMBSTONE_COLUMN)
        )

    state_spec = TableSpec(
        "page_id bigint, revision struct<revised_at: timestamp, text: string>",
        ["page_id"],
        lambda: col("page_id"),
        pages_per_part,
    )
    output_spec = TableSpec("word string, total_count bigint", ["word"])
    return StreamJob(
        output_spec,
        read_updates,
        Memory(state_spec, get_latest_revisions, filter_newer_revisions),
        compute_updated_totals,
    )
