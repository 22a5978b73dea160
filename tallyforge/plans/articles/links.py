"""Analyze links between articles, written as [[Target]], [[Target|label]] or [[Target#section]]."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    trim,
)

from tallyforge.operators.graph import page_rank
from tallyforge.operators.joins import lookup
from tallyforge.plans.articles.pages import flattened
from tallyforge.sources.scratch import materialize

_LINK_PATTERN = r"\[\[([^\[\]|#]*+)[^\[\]]*+\]\]"


def _extract_links(articles: DataFrame, source_col: str) -> DataFrame:
    """Extract distinct (source, target) links from article text, using ``source_col`` as the source."""
    raw_target = explode(regexp_extract_all("text", lit(_LINK_PATTERN))).alias(
        "written"
    )
    raw_links = articles.select(col(source_col).alias("source"), raw_target)
    return raw_links.select("source", trim("written").alias("target")).distinct()


def compute_pagerank(pages: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over titles, using only distinct links that exactly match another title."""
    articles = flattened(pages).filter(col("title").isNotNull())
    titles = articles.select(col("title").alias("target")).distinct()
    links = _extract_links(articles, "title").filter(col("source") != col("target"))
    edges = materialize(lookup(links, titles, ["target"], "left_semi"), "links")
    return page_rank(titles.toDF("node"), edges, damping).withColumnRenamed(
        "node", "title"
    )


def find_broken_links(pages: DataFrame) -> DataFrame:
    """Find link targets that match no article title, with the number of ``pages`` linking to each.

    ``likely_title`` is the lexicographically smallest case-insensitive title match, if any.
    """
    articles = flattened(pages)
    titles = articles.select(col("title").alias("target"))
    links = _extract_links(articles, "page_id").filter(col("target") != "")
    target_counts = links.groupBy("target").agg(count("*").alias("pages"))
    broken_links = target_counts.join(titles.distinct(), "target", "left_anti")
    lowercase_target = lower("target").alias("folded")
    suggestions = titles.groupBy(lowercase_target).agg(
        F.min("target").alias("likely_title")
    )
    return (
        broken_links.select("*", lowercase_target)
        .join(suggestions, "folded", "left")
        .drop("folded")
    )
