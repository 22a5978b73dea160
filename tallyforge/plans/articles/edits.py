"""Preview how incoming revisions would change the stored articles before merging them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    first,
    inline,
    least,
    lit,
    struct,
    when,
)

from tallyforge.functions.words import DEFAULT_WORD_RULE, WordRule
from tallyforge.plans.articles.loading import latest_version_agg, versions
from tallyforge.plans.articles.pages import flattened


def _version_words(version: str, rule: WordRule) -> Column:
    return struct(
        lit(version).alias("version"), rule.words(f"{version}.text").alias("words")
    )


def pending_edits(
    incoming_pages: DataFrame,
    stored_articles: DataFrame,
    rule: WordRule = DEFAULT_WORD_RULE,
) -> DataFrame:
    """Count words before, after, added and removed for each stored page that a merge would update.

    Word counts are compared regardless of order, so moving a paragraph has no effect, while a
    blanked or overwritten page stands out. A single shuffle co-locates each page's versions.
    Only updated pages are tokenized, and their words are counted without another shuffle.
    """
    stored_version = when(col("stored"), struct("text"))
    updated_pages = (
        versions(flattened(incoming_pages), stored_articles)
        .groupBy("page_id")
        .agg(
            first(stored_version, ignorenulls=True).alias("old"),
            latest_version_agg().alias("new"),
        )
        .filter(col("old").isNotNull() & ~col("new.stored"))
    )
    tokenized_versions = array(_version_words("old", rule), _version_words("new", rule))
    old_count, new_count = col("old"), col("new")
    return (
        updated_pages.select("page_id", "new.title", inline(tokenized_versions))
        .withColumn("word", explode_outer("words"))
        .groupBy("page_id", "title", "word")
        .agg(
            *(
                count(when(col("version") == version, col("word"))).alias(version)
                for version in ("old", "new")
            )
        )
        .groupBy("page_id", "title")
        .agg(
            F.sum(old_count).alias("words_before"),
            F.sum(new_count).alias("words_after"),
            F.sum(new_count - least(old_count, new_count)).alias("words_added"),
            F.sum(old_count - least(old_count, new_count)).alias("words_removed"),
        )
    )
