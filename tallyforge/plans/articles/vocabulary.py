"""Corpus-wide word counts. Frequent words are partially aggregated per task before any shuffle."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    col,
    count,
    desc,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    size,
    spark_partition_id,
)

from tallyforge.functions.words import DEFAULT_WORD_RULE, WordRule, pieces
from tallyforge.operators.joins import lookup
from tallyforge.operators.ranking import top_k
from tallyforge.plans.articles.pages import dated_articles, distinct_articles, flattened
from tallyforge.sources.article_files import read_article_files
from tallyforge.sources.scratch import materialize

# 2**14 registers give a standard error below 1 percent.
_HLL_BITS = 14
_SKETCH_MERGE_PARTITIONS = 256


def get_top_words(
    articles: DataFrame, k: int = 10, rule: WordRule = DEFAULT_WORD_RULE
) -> DataFrame:
    """Return the top ``k`` words in ``text`` by descending count, breaking ties alphabetically."""
    totals = rule.explode(articles).groupBy("word").agg(count("*").alias("total_count"))
    return totals.orderBy(desc("total_count"), "word").limit(k)


def build_words_report(
    spark: SparkSession,
    exports_path: str,
    k: int = 10,
    rule: WordRule = DEFAULT_WORD_RULE,
) -> DataFrame:
    """Return the ``k`` most frequent words in a directory of XML exports."""
    return get_top_words(read_article_files(spark, exports_path), k, rule)


def compute_word_frequencies(
    pages: DataFrame, rule: WordRule = DEFAULT_WORD_RULE
) -> DataFrame:
    """Return each word's total count, including duplicate rows, and its distinct page count."""
    articles = (
        flattened(pages)
        .groupBy("page_id")
        .agg(first("text").alias("text"), count("*").alias("copies"))
    )
    return (
        rule.explode(articles, "page_id", "copies")
        .groupBy("page_id", "word")
        .agg(F.sum("copies").alias("occurrences"))
        .groupBy("word")
        .agg(F.sum("occurrences").alias("total_count"), count("*").alias("articles"))
    )


def compute_whole_word_stop_frequencies(
    pages: DataFrame, rule: WordRule = DEFAULT_WORD_RULE
) -> DataFrame:
    """Count words, excluding stop words only on whole-word matches.

    ``holds_stop_word`` flags words, such as 'mayor', that the default substring match would drop.
    """
    return (
        replace(rule, whole_word_stop=True)
        .explode(flattened(pages))
        .groupBy("word")
        .agg(count("*").alias("total_count"))
        .withColumn("holds_stop_word", rule.holds_stop_word(col("word")))
    )


def get_monthly_top_words(
    pages: DataFrame, k: int = 10, rule: WordRule = DEFAULT_WORD_RULE
) -> DataFrame:
    """Return the ``k`` most frequent words among the pages last revised in each month."""
    words = rule.explode(dated_articles(pages).dropDuplicates(["page_id"]), "month")
    totals = words.groupBy("month", "word").agg(count("*").alias("total_count"))
    top_words = top_k(totals, ["month"], [desc("total_count"), asc("word")], k)
    return top_words.select("month", "place", "word", "total_count")


def find_collocations(
    pages: DataFrame, min_count: int = 5, rule: WordRule = DEFAULT_WORD_RULE
) -> DataFrame:
    """Return bigrams and their ``lift``, the ratio of observed to expected count.

    Bigrams never span a token that ``rule`` rejects. Those below ``min_count`` are omitted but
    still contribute to the totals used to compute lift.
    """
    adjacent_tokens = arrays_zip(
        col("pieces").alias("first_word"),
        F.slice("pieces", 2, size("pieces")).alias("second_word"),
    )
    bigrams = materialize(
        distinct_articles(pages)
        .select(pieces("text").alias("pieces"))
        .select(inline(adjacent_tokens))
        .filter(rule.is_word(col("first_word")) & rule.is_word(col("second_word")))
        .groupBy("first_word", "second_word")
        .agg(count("*").alias("pair_count")),
        "word-pairs",
    )
    first_counts = bigrams.groupBy("first_word").agg(
        F.sum("pair_count").alias("starts")
    )
    second_counts = bigrams.groupBy("second_word").agg(
        F.sum("pair_count").alias("ends")
    )
    frequent = bigrams.filter(col("pair_count") >= min_count)
    expected_count = (
        col("starts") / first_counts.agg(F.sum("starts")).scalar() * col("ends")
    )
    return lookup(
        lookup(frequent, first_counts, ["first_word"]), second_counts, ["second_word"]
    ).select(*bigrams.columns, (col("pair_count") / expected_count).alias("lift"))


def estimate_vocabulary_growth(
    pages: DataFrame, rule: WordRule = DEFAULT_WORD_RULE
) -> DataFrame:
    """Estimate the monthly and cumulative distinct word counts by revision month.

    Tasks shuffle one HyperLogLog sketch per month instead of the words. The cumulative window
    processes only one row per month.
    """
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rule.explode(dated_articles(pages), "month")
        .groupBy("month")
        .agg(hll_sketch_agg("word", _HLL_BITS).alias("sketch"))
        .select(
            "month",
            hll_sketch_estimate("sketch").alias("distinct_words"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "distinct_so_far"
            ),
        )
    )


def estimate_frequent_words(
    pages: DataFrame, one_in: int = 1000, rule: WordRule = DEFAULT_WORD_RULE
) -> DataFrame:
    """Find words with a relative frequency of at least 1 / ``one_in``, using fixed-size sketches.

    A frequent-items sketch never underestimates. With 8 * ``one_in`` counters it overestimates by
    less than half the threshold, so no frequent word is missed and none below half the threshold
    is reported. Per-task sketches are merged in two stages.
    """
    num_counters = 8 * one_in
    return (
        rule.explode(flattened(pages))
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            count("*").alias("words"),
        )
        # Group by a constant so that empty input yields no rows instead of failing the merge.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("words").alias("total_words"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})")), "total_words"
        )
        .toDF("word", "estimated_count", "total_words")
        .filter(col("estimated_count") * one_in >= col("total_words"))
    )
