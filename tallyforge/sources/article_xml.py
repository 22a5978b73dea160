"""Parse XML article exports, each a root element containing ``<page>`` elements.

Each page yields an article with page_id, title, revised_at and text. Attributes are ignored, values
are trimmed, and only the last revision is used. Missing, empty or unparseable values become null. A
malformed export yields no articles, not even those before the error. Element names must match
exactly, including case and namespace prefix. Internally declared entities are expanded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_xml,
    inline,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    struct,
    try_element_at,
    when,
)

from tallyforge.functions.parsing import parse_instant, parse_whole_number
from tallyforge.sources.xml_entities import XML_MISC_PATTERN, expand_entities

PAGE_SCHEMA = (
    "id string, title string, revision array<struct<timestamp string, text string>>"
)
CORRUPT_RECORD_COLUMN = "_corrupt_record"
XML_OPTIONS = {
    "excludeAttribute": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

_ROOT_START_PATTERN = rf"(?s)\A\uFEFF?{XML_MISC_PATTERN}(?:<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>{XML_MISC_PATTERN})?<([^\s/>]++)"
_CONTENT_AFTER_EMPTY_ROOT_PATTERN = rf"""{_ROOT_START_PATTERN}(?>[^"'/>]+|"[^"]*"|'[^']*')*+/>{XML_MISC_PATTERN}(?!\z)"""

_KNOWN_TAG_PATTERN = r"(?:page|id|title|revision|timestamp|text)(?=[\s/>])"
_CDATA_OR_LAST_OR_MISCASED_TAG_PATTERN = rf"(?s)<(?:!\[CDATA\[.*?\]\]>|/([^\s>]++)(?=\s*>{XML_MISC_PATTERN}\z)|/?(?!{_KNOWN_TAG_PATTERN})((?i){_KNOWN_TAG_PATTERN}))"


def _rewrite_for_strict_parsing(xml_text: Column) -> Column:
    """Double selected tag names, in a single scan, to work around Spark's lenient XML parser.

    Spark would match 'Title' as 'title', and it stops parsing at the end of the root. Once doubled,
    the first start tag and the final end tag match only if they belong to the same element, so any
    content after the root causes a parse error.
    """
    root_renamed = regexp_replace(xml_text, _ROOT_START_PATTERN, "$0$1")
    rewritten = regexp_replace(
        root_renamed, _CDATA_OR_LAST_OR_MISCASED_TAG_PATTERN, "$0$1$2"
    )
    return when(
        ~xml_text.rlike(_CONTENT_AFTER_EMPTY_ROOT_PATTERN), rewritten
    ).otherwise("")


def _parse_xml(exports: DataFrame) -> DataFrame:
    """Add the ``expanded`` XML text, the parsed ``page`` array and the corrupt record column."""
    schema = f"page array<struct<{PAGE_SCHEMA}>>, {CORRUPT_RECORD_COLUMN} string"
    document = from_xml(
        _rewrite_for_strict_parsing(col("expanded")), schema, XML_OPTIONS
    )
    expanded = exports.withColumn("expanded", expand_entities(col("xml_text")))
    # The inline generator keeps Spark from reparsing the document for each downstream reference.
    return expanded.select("*", inline(array(document)))


def parse_exports(exports: DataFrame) -> DataFrame:
    """Add a ``well_formed`` flag and ``page``, the array of page elements under the root."""
    well_formed = col(CORRUPT_RECORD_COLUMN).isNull()
    return _parse_xml(exports).select(
        *exports.columns,
        well_formed.alias("well_formed"),
        when(well_formed, col("page")).alias("page"),
    )


def select_well_formed_xml(exports: DataFrame) -> DataFrame:
    """Return the ``xml_text`` of well-formed exports, with declared entities expanded."""
    valid_exports = _parse_xml(exports.select("xml_text").dropna()).filter(
        col(CORRUPT_RECORD_COLUMN).isNull()
    )
    return valid_exports.select(make_valid_utf8("expanded").alias("xml_text"))


def page_to_article(page: Column) -> Column:
    """Convert a parsed page element to a typed article struct."""
    revision = try_element_at(page["revision"], lit(-1))
    return struct(
        parse_whole_number(page["id"]).alias("page_id"),
        nullif(page["title"], lit("")).alias("title"),
        parse_instant(revision["timestamp"]).alias("revised_at"),
        nullif(revision["text"], lit("")).alias("text"),
    )


def extract_articles(exports: DataFrame) -> DataFrame:
    """Extract one row per article from the ``xml_text`` of a batch or streaming DataFrame."""
    pages = parse_exports(exports).select(explode("page").alias("page"))
    return pages.select(page_to_article(col("page")).alias("article")).select(
        "article.*"
    )
