"""Differential tests of Spark XML parsing against expat on fuzzed exports, some malformed."""

import random
import re
from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat

import pytest

from tallyforge.sources.article_files import read_article_files, write_export_files
from tallyforge.sources.article_xml import extract_articles, parse_exports
from tests.support import assert_same_rows, make_table_df, utc

VALUES_BY_TAG = {
    "id": ["1", " 22\n", "x", "", "<![CDATA[3]]>", "4<!-- note -->5", "&#54;"],
    "title": [
        "T1",
        "1984",
        " a  b ",
        "",
        " ",
        "null",
        "A &amp; B",
        "<![CDATA[ <ID> ]]>",
        "é😀",
    ],
    "timestamp": ["2025-03-01T08:15:00Z", "\t2025-03-01T08:15:00Z ", "unknown", ""],
    "text": [
        "one\ntwo",
        "a\r\nb&#13;c",
        "",
        "\n",
        "x <![CDATA[&y]]> z",
        "a<?skip?>b",
        "\xa0n\xa0",
    ],
}
IGNORED_XML_FRAGMENTS = [
    *[""] * 6,
    *("\n  ", "<!-- c -->", "loose", "<minor/>", "<who><id>9</id></who>"),
    *("<ID>8</ID>", "<Page/>", "<Text >loud</Text>", "<x:id xmlns:x='urn:x'>7</x:id>"),
]
ATTRIBUTES = ["", "", "", ' id="5"', " xml:space='preserve' bytes=\"1\""]


def generate_element(rng, tag):
    children = {
        "export": ["page"] * rng.randrange(4),
        "page": ["title", "id", *["revision"] * rng.randrange(1, 3)],
        "revision": ["id", "timestamp", "text"],
    }.get(tag)
    if children is None:
        content = rng.choice(VALUES_BY_TAG[tag])
    else:
        sampled = [
            child
            for child in rng.sample(children, len(children))
            if rng.random() < 0.75
        ]
        content = "".join(
            rng.choice(IGNORED_XML_FRAGMENTS) + generate_element(rng, child)
            for child in sampled
        )
        content += rng.choice(IGNORED_XML_FRAGMENTS)
    start = tag + rng.choice(ATTRIBUTES)
    return (
        f"<{start}/>"
        if not content and rng.random() < 0.5
        else f"<{start}>{content}</{tag}>"
    )


def generate_export_xml(rng):
    text = generate_element(rng, "export")
    pos = rng.randrange(len(text))
    corrupted = [
        text[:pos],
        text[:pos] + text[pos + 1 :],
        text[:pos] + rng.choice("<&\x01") + text[pos:],
    ]
    return rng.choice([text] * 9 + corrupted)


def root_of(text):
    """Parse as XML 1.0 without namespace processing; return the root, or None if malformed."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    return builder.close()


def page_to_article(page):
    def get_text(path):
        return (page.findtext(path) or "").strip(" \t\r\n") or None

    page_id = get_text("id") or ""
    timestamp = get_text("revision[last()]/timestamp") or ""
    return (
        int(page_id) if page_id.isdigit() else None,
        get_text("title"),
        (
            utc(timestamp)
            if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", timestamp)
            else None
        ),
        get_text("revision[last()]/text"),
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [generate_export_xml(rng) for _ in range(400)]


@pytest.fixture(scope="module")
def exports(spark, texts):
    return make_table_df(
        spark, "article_exports", [{"xml_text": text} for text in texts]
    )


@pytest.fixture(scope="module")
def articles(texts):
    roots = [root for root in map(root_of, texts) if root is not None]
    return [page_to_article(page) for root in roots for page in root.findall("page")]


def test_well_formed_flag_matches_reference_parser(exports, texts):
    expected = [(text, root_of(text) is not None) for text in texts]
    assert_same_rows(parse_exports(exports).select("xml_text", "well_formed"), expected)


def test_extracted_articles_match_reference_parser(exports, articles):
    assert_same_rows(extract_articles(exports), articles)


def test_whole_file_and_chunked_reads_match_reference_parser(
    spark, exports, articles, tmp_path
):
    export_dir = str(tmp_path / "files")
    write_export_files(exports, export_dir)
    assert_same_rows(read_article_files(spark, export_dir), articles)
    assert_same_rows(
        read_article_files(spark, export_dir, whole_file_bytes=0), articles
    )
