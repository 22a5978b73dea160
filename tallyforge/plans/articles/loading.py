"""Audit XML exports and load their pages into tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    ifnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyforge.functions.dates import calendar_date
from tallyforge.plans.articles.pages import distinct_articles
from tallyforge.sources.article_files import read_article_files
from tallyforge.sources.article_xml import page_to_article, parse_exports
from tallyforge.sources.scratch import materialize
from tallyforge.sources.versioned import VersionedTable, overwrite_table

ARTICLE_SCHEMA = "page_id bigint, title string, revised_at timestamp, text string"


def load_articles(spark: SparkSession, exports_path: str, table_path: str) -> DataFrame:
    """Load XML files into a table of id, title, UTC date and text. Reruns overwrite the table."""
    articles = read_article_files(spark, exports_path).select(
        col("page_id").alias("id"),
        "title",
        calendar_date("revised_at").alias("date"),
        "text",
    )
    return overwrite_table(articles, table_path)


def store_pages(pages: DataFrame, table_path: str) -> DataFrame:
    """Initialize the target table for ``merge_revisions`` with one row per page."""
    return overwrite_table(distinct_articles(pages), table_path)


def versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored articles with incoming ones that have a page id, adding a ``stored`` flag."""
    incoming = incoming.filter(col("page_id").isNotNull()).withColumn(
        "stored", lit(False)
    )
    return stored.withColumn("stored", lit(True)).unionByName(incoming)


def latest_version_agg() -> Column:
    """Return an aggregate that selects the latest of a page's ``versions`` as a struct."""
    return F.max(struct("revised_at", "stored", "text", "title"))


def merge_revisions(articles: DataFrame, table_path: str) -> DataFrame:
    """Upsert the latest revision of each page and return the full updated table.

    Null timestamps sort as oldest. Ties prefer the stored revision, then the incoming revision
    with the greatest text, then title, so the merge is order-independent and idempotent.
    ``change`` is 'kept', 'updated' or 'inserted'. An interrupted run leaves the table unchanged.
    """
    stored = VersionedTable(articles.sparkSession, table_path, ARTICLE_SCHEMA).read()
    change_type = when(col("newest.stored"), "kept").when(col("known"), "updated")
    merged = (
        versions(stored, articles)
        .groupBy("page_id")
        .agg(latest_version_agg().alias("newest"), bool_or("stored").alias("known"))
        .withColumn("change", change_type.otherwise("inserted"))
        .select("page_id", "newest.title", "newest.revised_at", "newest.text", "change")
    )
    return overwrite_table(merged, table_path)


def audit_exports(exports: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each export's ``status``, page count and null counts for id, timestamp and text.

    The status is 'missing', 'ill_formed' or 'ok'. Malformed exports are written unchanged to
    the quarantine table.
    """
    status = (
        when(~ifnull("xml_text", lit("")).rlike(r"\S"), "missing")
        .when(col("well_formed"), "ok")
        .otherwise("ill_formed")
    )

    def count_pages_missing(field: str) -> Column:
        return array_size(
            F.filter("page", lambda page: page_to_article(page)[field].isNull())
        )

    counts = {
        "pages": array_size("page"),
        "no_id": count_pages_missing("page_id"),
        "no_timestamp": count_pages_missing("revised_at"),
        "no_text": count_pages_missing("text"),
    }
    audit = parse_exports(exports).select(
        "export_id",
        status.alias("status"),
        *(
            zeroifnull(count).cast("bigint").alias(name)
            for name, count in counts.items()
        ),
        when(status == "ill_formed", col("xml_text")).alias("xml_text"),
    )
    audit = materialize(audit, "export-audit")
    overwrite_table(
        audit.select("export_id", "xml_text").dropna(subset="xml_text"), quarantine_path
    )
    return audit.drop("xml_text")
