"""Field profiling, schema inference and parsing for pages in XML exports.

Spark's built-in inference gives types but no counts, merges names that differ only in case, and
misreads titles such as 'T1' as timestamps. Instead, each task counts the elements in its pages, and
a single aggregation by path produces both types and counts. Spark's parser then loads the pages
with that schema. Exports go through the same well-formedness check as in every other job.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    from_xml,
    lit,
    lower,
    reduce,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallyforge.functions.parsing import (
    parse_date,
    parse_instant,
    parse_number,
    parse_whole_number,
)
from tallyforge.sources.article_xml import XML_OPTIONS, select_well_formed_xml

MAX_FIELDS = 10_000
VALUE_TAG = "#text"

_TYPED_VALUE_PATTERN = re.compile(r"[0-9+\-.,:eETZ]+|NaN|(?i:true|false)")
_WHITESPACE = " \t\r\n"
_NON_ELEMENT_PATTERN = r"<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>"
_XML_TOKEN_PATTERN = re.compile(
    rf"""{_NON_ELEMENT_PATTERN}|<(?P<tag>[^!/][^{_WHITESPACE}/>]*+)?(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>|[^<]++""",
    re.DOTALL,
)
# Named entities such as &amp; need no decoding: the value is inferred as a string either way.
_CHAR_REFERENCE_PATTERN = re.compile(r"&#(x?)([0-9a-fA-F]+);")
# Trim text only after concatenating its fragments, to preserve whitespace around child elements.
_LOAD_OPTIONS = XML_OPTIONS | {
    "mode": "FAILFAST",
    "valueTag": VALUE_TAG,
    "ignoreSurroundingSpaces": "false",
}
_VALUE_COUNTS_SCHEMA = pa.schema(
    {
        "steps": pa.string(),
        "value": pa.string(),
        "is_parent": pa.bool_(),
        "repeats": pa.bool_(),
        "pages": pa.int64(),
    }
)


def _parse_boolean(text: Column) -> Column:
    return when(text.rlike(r"(?i)\A(true|false)\z"), text).cast("boolean")


# Candidate types for inference, narrowest first.
PARSERS = {
    "bigint": parse_whole_number,
    "double": parse_number,
    "boolean": _parse_boolean,
    "date": parse_date,
    "timestamp": parse_instant,
}


def _parse_xml_root(xml_text: str) -> Element:
    """Parse a well-formed export into an element tree. A strict parser might reject XML Spark accepts."""
    builder, stack = TreeBuilder(), []
    for match in _XML_TOKEN_PATTERN.finditer(xml_text):
        token, tag = match[0], match["tag"]
        if tag:
            stack.append(builder.start(tag, {}))
        if token.startswith("</") or (tag and token.endswith("/>")):
            builder.end(stack.pop().tag)
            if not stack:
                break
        elif token.startswith("<![CDATA["):
            builder.data(token.removeprefix("<![CDATA[").removesuffix("]]>"))
        elif stack and not token.startswith("<"):
            builder.data(_CHAR_REFERENCE_PATTERN.sub(_decode_char_reference, token))
    return builder.close()


def _decode_char_reference(reference: re.Match) -> str:
    return chr(int(reference[2], 16 if reference[1] else 10))


def _iter_pages(batch: pa.RecordBatch) -> Iterator[Element]:
    """Yield the page elements under each document root, preserving the original tag names."""
    for xml_text in batch["xml_text"]:
        yield from _parse_xml_root(xml_text.as_py()).iterfind("page")


def _get_direct_text(element: Element) -> str:
    fragments = (element.text, *(child.tail for child in element))
    return "".join(filter(None, fragments)).strip(_WHITESPACE)


def _count_field_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pages per batch, path and value, counting only a page's first non-empty value per path.

    Only values that might have a non-string type are emitted. All plain text is counted as ''.
    """
    for batch in batches:
        page_counts = Counter()
        for page in _iter_pages(batch):
            populated_paths, stack = set(), [("", page)]
            while stack:
                prefix, parent = stack.pop()
                tag_counts = Counter(child.tag for child in parent)
                for child in parent:
                    path = prefix + child.tag
                    text = _get_direct_text(child)
                    value = (
                        (text if _TYPED_VALUE_PATTERN.fullmatch(text) else "")
                        if text
                        else None
                    )
                    is_first = bool(text) and path not in populated_paths
                    page_counts[
                        path, value, len(child) > 0, tag_counts[child.tag] > 1
                    ] += is_first
                    if text:
                        populated_paths.add(path)
                    if len(child):
                        stack.append((f"{path}/", child))
        rows = [(*key, page_count) for key, page_count in page_counts.items()]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_VALUE_COUNTS_SCHEMA))
        )


def profile_elements(exports: DataFrame) -> DataFrame:
    """Profile every element under ``page``, keyed by its slash-separated path in ``steps``."""
    value = col("value")
    candidate_types = [
        when(
            (F.count(value) > 0) & (F.count(parse(value)) == F.count(value)), type_name
        )
        for type_name, parse in PARSERS.items()
    ]
    return (
        select_well_formed_xml(exports)
        .mapInArrow(_count_field_values, from_arrow_schema(_VALUE_COUNTS_SCHEMA))
        .groupBy("steps")
        .agg(
            F.sum("pages").alias("filled_pages"),
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
            bool_or("is_parent").alias("is_parent"),
            bool_or("repeats").alias("repeats"),
        )
    )


def get_leaf_elements(profile: DataFrame) -> DataFrame:
    """Return the profiled elements that never have children, with a dot-separated ``path``."""
    path = translate("steps", "/", ".").alias("path")
    return profile.where(~col("is_parent")).select(
        path, "filled_pages", "inferred_type"
    )


def profile_fields(exports: DataFrame) -> DataFrame:
    """Return each leaf path under ``page``, the number of pages populating it, and its inferred type."""
    return get_leaf_elements(profile_elements(exports))


@dataclass(frozen=True)
class _Field:
    """Maps an XML element to a column: a struct if it has ``children``, an array if it repeats."""

    tag: str
    kind: str
    repeats: bool
    children: Mapping[str, "_Field"]

    def text_type(self) -> DataType:
        child_fields = [
            StructField(child.tag, child.text_type())
            for child in self.children.values()
        ]
        element_type = StructType(child_fields) if child_fields else StringType()
        return (
            ArrayType(element_type)
            if self.repeats or self.tag == VALUE_TAG
            else element_type
        )

    def typed(self, parent: Column) -> Column:
        def parse_element(text: Column) -> Column:
            if not self.children:
                text = btrim(text, lit(_WHITESPACE))
                return PARSERS[self.kind](text) if self.kind in PARSERS else text
            child_cols = [
                child.typed(text).alias(name) for name, child in self.children.items()
            ]
            return when(text.isNotNull(), struct(*child_cols))

        raw_value = parent[self.tag]
        if self.tag == VALUE_TAG:
            return parse_element(concat_ws("", raw_value))
        return (
            transform(raw_value, parse_element)
            if self.repeats
            else parse_element(raw_value)
        )


def _build_tag_aliases(tags: Iterable[str]) -> dict[str, str]:
    """Alias case variants of a tag by repeating the name until unique, as Spark's parser ignores case."""
    ordered_tags = ["page", *sorted(set(tags) - {"page"}, reverse=True)]
    aliases = {}
    seen = set()
    used_names = set(map(str.lower, ordered_tags))
    for tag in ordered_tags:
        if tag.lower() in seen:
            aliases[tag] = next(
                tag * n for n in count(2) if (tag * n).lower() not in used_names
            )
            used_names.add(aliases[tag].lower())
        seen.add(tag.lower())
    return aliases


def _apply_tag_aliases(xml_text: Column, aliases: Mapping[str, str]) -> Column:
    """Rename aliased tags, as well as variants such as 'Page' that would be parsed as a page."""
    repeats_by_pattern = {
        re.escape(tag): len(alias) // len(tag) - 1 for tag, alias in aliases.items()
    }
    replacements = [
        [
            rf"(?s){_NON_ELEMENT_PATTERN}|</?({tag_pattern})(?=[\s/>])",
            "$0" + "$1" * extra_repeats,
        ]
        for tag_pattern, extra_repeats in (
            repeats_by_pattern | {"(?!page)(?i:page)": 1}
        ).items()
    ]
    return reduce(
        lit(replacements),
        xml_text,
        lambda text, rule: regexp_replace(text, rule[0], rule[1]),
    )


def _infer_child_fields(
    parent_path: str,
    elements: list[Row],
    expected_types: Mapping[str, str],
    aliases: Mapping[str, str],
) -> dict[str, _Field]:
    fields, name_counts = {}, Counter()
    for element in elements:
        prefix, _, tag = element.steps.rpartition("/")
        if prefix != parent_path:
            continue
        inferred = element.inferred_type
        type_name = (
            inferred
            if expected_types.get(element.steps, inferred) == inferred
            else "string"
        )
        children = (
            _infer_child_fields(element.steps, elements, expected_types, aliases)
            if element.is_parent
            else {}
        )
        if children and element.filled_pages:
            children[VALUE_TAG] = _Field(VALUE_TAG, type_name, False, {})
        name_counts[tag.lower()] += 1
        name = (
            tag
            if name_counts[tag.lower()] == 1
            else f"{tag}#{name_counts[tag.lower()]}"
        )
        fields[name] = _Field(
            aliases.get(tag, tag), type_name, element.repeats, children
        )
    return fields


def parse_pages_with_inferred_schema(
    exports: DataFrame, profile: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Return one row per page, with typed, nested columns for all elements from ``profile_elements``.

    Missing elements are null, and empty elements are '' in string columns. Elements listed in
    ``expected_types`` remain strings unless their inferred type matches the expected one. Text in
    mixed content is concatenated into a ``#text`` field, excluding whitespace-only fragments such
    as indentation. Names that differ only in case get a numeric suffix, as in ``ID#2``.
    """
    elements = (
        profile.orderBy(lower("steps"), desc("steps")).limit(MAX_FIELDS + 1).collect()
    )
    if len(elements) > MAX_FIELDS:
        raise ValueError(
            f"the pages have over {MAX_FIELDS} different fields, too many for a table"
        )
    aliases = _build_tag_aliases(
        element.steps.rpartition("/")[2] for element in elements
    )
    fields = _infer_child_fields("", elements, expected_types, aliases)
    page_field = _Field(
        "page", "string", True, fields or {"id": _Field("id", "string", False, {})}
    )
    schema = StructType([StructField(page_field.tag, page_field.text_type())])
    parsed_xml = from_xml(
        _apply_tag_aliases(col("xml_text"), aliases), schema, _LOAD_OPTIONS
    )
    raw_pages = select_well_formed_xml(exports).select(
        explode(parsed_xml[page_field.tag]).alias("page")
    )
    return raw_pages.select(
        *(
            field.typed(col("page")).alias(name)
            for name, field in page_field.children.items()
        )
    )
