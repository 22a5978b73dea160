"""Article jobs that read tables from a data directory and write to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.partitioning import repartition_small_scan
from tallyforge.plans.articles import (
    content,
    editors,
    edits,
    fields,
    links,
    loading,
    topics,
    vocabulary,
)
from tallyforge.plans.articles.index import WordIndex
from tallyforge.sources.article_files import write_export_files
from tallyforge.sources.article_xml import extract_articles
from tallyforge.sources.scratch import allocate_scratch_dir
from tallyforge.sources.tables import read_table


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_pages")


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "article_exports"))


def unpack_export_files(spark: SparkSession, data_dir: str) -> str:
    """Write the exports table back out as XML files and return their directory."""
    exports_dir = allocate_scratch_dir(spark, "export-files")
    write_export_files(_read_exports(spark, data_dir), exports_dir)
    return exports_dir


def top_words_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words in the XML exports, excluding short words, months and seasons."""
    return vocabulary.build_words_report(spark, unpack_export_files(spark, data_dir))


def articles_xml_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages of the XML exports into a table of id, title, revision date and text."""
    exports_dir = unpack_export_files(spark, data_dir)
    return loading.load_articles(
        spark, exports_dir, allocate_scratch_dir(spark, "articles")
    )


def articles_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the article table, keeping the latest revision of each page."""
    table_path = allocate_scratch_dir(spark, "revisions")
    loading.store_pages(_read_pages(spark, data_dir), table_path)
    return loading.merge_revisions(
        extract_articles(_read_exports(spark, data_dir)), table_path
    )


def article_pending_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the exports would add to and remove from each page they update."""
    return edits.pending_edits(
        _read_pages(spark, data_dir), extract_articles(_read_exports(spark, data_dir))
    )


def articles_xml_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's status and missing page values, and quarantine malformed files."""
    return loading.audit_exports(
        _read_exports(spark, data_dir), allocate_scratch_dir(spark, "export-quarantine")
    )


def articles_xml_inferred_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and inferred type of each field in the exported pages."""
    return fields.profile_fields(_read_exports(spark, data_dir))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and document frequency of every word."""
    return vocabulary.compute_word_frequencies(_read_pages(spark, data_dir))


def word_frequencies_whole_word_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, excluding months and seasons only on whole-word matches."""
    return vocabulary.compute_whole_word_stop_frequencies(
        repartition_small_scan(_read_pages(spark, data_dir))
    )


def top_words_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words among the articles last revised in each month."""
    return vocabulary.get_monthly_top_words(_read_pages(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bigrams with their counts and lift."""
    return vocabulary.find_collocations(_read_pages(spark, data_dir))


def approx_vocabulary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of each revision month and its cumulative growth."""
    return vocabulary.estimate_vocabulary_growth(
        repartition_small_scan(_read_pages(spark, data_dir))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that account for at least 0.1% of all occurrences, with estimated counts."""
    return vocabulary.estimate_frequent_words(
        repartition_small_scan(_read_pages(spark, data_dir))
    )


def article_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's word count, vocabulary size, word length and most frequent word."""
    return content.word_stats(_read_pages(spark, data_dir))


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top five keywords by TF-IDF."""
    return content.extract_keywords(_read_pages(spark, data_dir))


def article_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank in the link graph."""
    return links.compute_pagerank(_read_pages(spark, data_dir))


def broken_article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link targets that match no article, with the likely intended title."""
    return links.find_broken_links(_read_pages(spark, data_dir))


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's topic distribution, with the top words of each topic."""
    return topics.compute_topic_distributions(_read_pages(spark, data_dir))


def word_article_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return a positional inverted index of the articles."""
    index = WordIndex(spark, allocate_scratch_dir(spark, "word-index"))
    index.build(_read_pages(spark, data_dir))
    return index.read()


def article_editors_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the XML files with an inferred schema and count edits and pages per editor."""
    exports_dir = unpack_export_files(spark, data_dir)
    output_dir = allocate_scratch_dir(spark, "inferred-pages")
    pages = editors.load_with_inferred_schema(
        spark, exports_dir, f"{output_dir}/profile", f"{output_dir}/pages"
    )
    return editors.editor_totals(pages)
