"""Per-article word statistics and keyword extraction. Duplicate pages are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    asc,
    col,
    count_distinct,
    element_at,
    greatest,
    ifnull,
    lit,
    log,
    octet_length,
    reduce,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tallyforge.functions.words import DEFAULT_WORD_RULE, WordRule
from tallyforge.operators.joins import lookup
from tallyforge.operators.ranking import top_k
from tallyforge.plans.articles.pages import flattened, page_word_counts
from tallyforge.sources.scratch import materialize


def _most_frequent_word(sorted_words: Column) -> Column:
    """Return the most frequent word in a sorted array, choosing the first in case of a tie."""

    def make_state(
        last_word: Column, count: Column, top_word: Column, max_count: Column
    ) -> Column:
        return struct(
            last_word.alias("last"),
            count.alias("run"),
            top_word.alias("top"),
            max_count.alias("most"),
        )

    def update_state(acc: Column, word: Column) -> Column:
        count = when(word == acc["last"], acc["run"] + 1).otherwise(1)
        top_word = when(count > acc["most"], word).otherwise(acc["top"])
        return make_state(word, count, top_word, greatest(count, acc["most"]))

    null_word = lit(None).cast("string")
    zero = lit(0)
    return reduce(
        sorted_words, make_state(null_word, zero, null_word, zero), update_state
    )["top"]


def word_stats(pages: DataFrame, rule: WordRule = DEFAULT_WORD_RULE) -> DataFrame:
    """Compute each page's word counts, mean word length, and longest and most frequent words.

    Ties are broken alphabetically. Statistics are computed per row before deduplication, so neither
    page text nor word arrays are shuffled.
    """
    words, lengths = col("words"), col("lengths")
    sorted_words = sort_array(rule.words(ifnull("text", lit(""))))
    total_length = reduce(lengths, lit(0), lambda acc, length: acc + length)
    longest_position = array_position(lengths, array_max(lengths)).cast("int")
    return (
        flattened(pages)
        .withColumn("words", sorted_words)
        .withColumn("lengths", transform(words, octet_length))
        .select(
            "page_id",
            "title",
            size(words).cast("bigint").alias("words"),
            size(array_distinct(words)).cast("bigint").alias("distinct_words"),
            try_divide(total_length, size(words)).alias("mean_length"),
            element_at(words, longest_position).alias("longest_word"),
            _most_frequent_word(words).alias("top_word"),
        )
        .distinct()
    )


def extract_keywords(
    pages: DataFrame, per_page: int = 5, rule: WordRule = DEFAULT_WORD_RULE
) -> DataFrame:
    """Return the words with the highest TF-IDF in each page, breaking ties alphabetically."""
    word_counts = materialize(page_word_counts(pages, rule), "page-word-counts")
    page_count = word_counts.agg(count_distinct("page_id")).scalar()
    tf_idf = col("occurrences") * log(page_count / col("count"))
    scored = lookup(
        word_counts, word_counts.groupBy("word").count(), ["word"]
    ).withColumn("score", tf_idf)
    keywords = top_k(
        scored, ["page_id"], [F.round("score", 9).desc(), asc("word")], per_page
    )
    return keywords.select("page_id", "place", "word", "occurrences", "score")
