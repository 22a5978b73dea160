"""Topic modelling for articles with latent Dirichlet allocation (LDA).

Words are hashed into a fixed number of buckets, which covers the full vocabulary while keeping the
model small enough to broadcast. Topics are labelled with words rather than buckets: a word's weight
in a topic is the sum over pages of its count times the topic's share of that page.
"""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    sort_array,
    struct,
    unwrap_udt,
)

from tallyforge.functions.words import DEFAULT_WORD_RULE, WordRule
from tallyforge.models.allocation import infer_topic_distributions, fit_topics
from tallyforge.models.training import SEED
from tallyforge.operators.joins import lookup
from tallyforge.operators.ranking import top_k
from tallyforge.plans.articles.pages import page_word_counts
from tallyforge.sources.scratch import materialize

HASH_BUCKETS = 2**17

_RESULT_SCHEMA = (
    "page_id bigint, title string, topic int, share double, leading_words array<string>"
)


def _get_top_topic_words(
    counts: DataFrame, distributions: DataFrame, num_topics: int, k: int
) -> DataFrame:
    """Return the top ``k`` words of each topic, in descending order of weight."""
    weight_aggs = [
        F.sum(col("mix")[topic] * col("occurrences")) for topic in range(num_topics)
    ]
    weights = (
        counts.join(distributions, "page_id")
        .groupBy("word")
        .agg(array(*weight_aggs).alias("weights"))
        .select("word", posexplode("weights").alias("topic", "weight"))
    )
    top_words = top_k(weights, ["topic"], [F.round("weight", 6).desc(), asc("word")], k)
    sorted_words = sort_array(collect_list(struct("place", "word")))
    return top_words.groupBy("topic").agg(sorted_words["word"].alias("leading_words"))


def compute_topic_distributions(
    pages: DataFrame,
    topics: int = 8,
    leading_words: int = 10,
    iterations: int = 30,
    buckets: int = HASH_BUCKETS,
    rule: WordRule = DEFAULT_WORD_RULE,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per page and topic, with the topic's ``share`` and ``leading_words``.

    Each training iteration uses the full corpus. A page's shares sum to 1. Words found in more than
    half of the pages (and in more than two) are dropped because they do not distinguish topics.
    Pages with no remaining words get null shares; if no page has any, the result is empty.
    """
    titles = pages.select("page_id", "title").distinct()
    counts = materialize(page_word_counts(pages, rule), "page-word-counts")
    common_words = (
        counts.groupBy("word")
        .count()
        .filter(col("count") > max(2, titles.count() // 2))
    )
    counts = lookup(
        counts, materialize(common_words, "common-words"), ["word"], "left_anti"
    )

    repeated_words = array_repeat("word", col("occurrences").cast("int"))
    documents = counts.groupBy("page_id").agg(
        flatten(collect_list(repeated_words)).alias("words")
    )
    hashing_tf = HashingTF(inputCol="words", outputCol="features", numFeatures=buckets)
    hashed = hashing_tf.transform(documents).select(
        "page_id", unwrap_udt("features").alias("bag")
    )
    term_vectors = materialize(
        hashed.select("page_id", "bag.indices", "bag.values"), "word-bags"
    )
    if term_vectors.isEmpty():
        return pages.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    model = fit_topics(term_vectors, buckets, topics, iterations, seed)
    distributions = materialize(
        infer_topic_distributions(term_vectors, model, "page_id"), "topic-mixes"
    )

    null_shares = array_repeat(lit(None).cast("double"), topics)
    shares = titles.join(distributions, "page_id", "left").select(
        "page_id",
        "title",
        posexplode(coalesce("mix", null_shares)).alias("topic", "share"),
    )
    labelled = shares.join(
        broadcast(_get_top_topic_words(counts, distributions, topics, leading_words)),
        "topic",
    )
    return labelled.select("page_id", "title", "topic", "share", "leading_words")
