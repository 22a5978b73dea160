"""Expand entities declared in a document's internal DTD subset, which Spark's parser ignores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    get,
    lit,
    octet_length,
    reduce,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

MAX_ENTITY_DEPTH = 16
MAX_EXPANDED_BYTES = 64 * 1024 * 1024

# Content that XML allows around the root element: whitespace, processing instructions and comments.
XML_MISC_PATTERN = r"(?>\s+|<\?.*?\?>|<!--.*?-->)*+"

_QUOTED_PATTERN = r"""(?:"[^"]*+"|'[^']*+')"""
_INTERNAL_SUBSET_PATTERN = (
    rf"""(?><!--.*?-->|<\?.*?\?>|{_QUOTED_PATTERN}|[^\]"'<]++|<)*+"""
)
_DOCTYPE_PATTERN = rf"""(?s)\A(\uFEFF?{XML_MISC_PATTERN})<!DOCTYPE\s(?:[^\[>"']++|{_QUOTED_PATTERN})++\[({_INTERNAL_SUBSET_PATTERN})\]\s*>"""
_ENTITY_DECLARATION_PATTERN = rf"""(?s)<!--.*?-->|<!ENTITY\s+([^\s%]++)\s+(?:(["'])(.*?)\2|SYSTEM|PUBLIC)|{_QUOTED_PATTERN}"""
_TOKEN_PATTERN = r"(?s)<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)|&[^\s&<;]++;|[^&<]++|."


def _build_replacement_text(value: Column) -> Column:
    """Build an entity's replacement text, resolving character references to '<' and '&' once.

    Unless the text contains markup, quotes are escaped so that they cannot end an attribute value.
    """
    with_markup = regexp_replace(value, "&#(0*60|x0*3[cC]);", "<")
    resolved = regexp_replace(with_markup, "&#(0*38|x0*26);", "&")
    escaped = regexp_replace(regexp_replace(resolved, '"', "&quot;"), "'", "&apos;")
    return when(resolved.contains("<"), resolved).otherwise(escaped)


def _expand_once(state: Column, _: Column) -> Column:
    def expand_token(token: Column) -> Column:
        position = array_position(state["references"], token).cast("int")
        return coalesce(get(state["values"], position - 1), token)

    tokens = regexp_extract_all(state["text"], lit(_TOKEN_PATTERN), 0)
    zero = lit(0).cast("bigint")
    size = reduce(
        tokens, zero, lambda acc, token: acc + octet_length(expand_token(token))
    )
    text = when(
        size <= MAX_EXPANDED_BYTES, array_join(transform(tokens, expand_token), "")
    )
    return state.withField("text", text.otherwise(""))


def has_declarations(xml_text: Column) -> Column:
    """Check for an internal DTD subset, whose entities may enlarge the document when expanded."""
    return xml_text.rlike(_DOCTYPE_PATTERN)


def expand_entities(xml_text: Column) -> Column:
    """Remove the internal DTD subset and expand the entities that it declares.

    External entities are never fetched and expand to an empty string. The result is malformed XML
    if entities are recursive, nest deeper than ``MAX_ENTITY_DEPTH`` or expand the document beyond
    ``MAX_EXPANDED_BYTES``.
    """
    subset = regexp_extract(xml_text, _DOCTYPE_PATTERN, 2)
    names, values = (
        regexp_extract_all(subset, lit(_ENTITY_DECLARATION_PATTERN), group)
        for group in (1, 3)
    )
    initial_state = struct(
        regexp_replace(xml_text, _DOCTYPE_PATTERN, "$1<!DOCTYPE export>").alias("text"),
        transform(names, lambda name: concat(lit("&"), name, lit(";"))).alias(
            "references"
        ),
        transform(values, _build_replacement_text).alias("values"),
    )
    passes = F.slice(names, 1, MAX_ENTITY_DEPTH)
    expanded = reduce(passes, initial_state, _expand_once)["text"]
    return when(has_declarations(xml_text), expanded).otherwise(xml_text)
