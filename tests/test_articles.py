"""Tests for article jobs on hand-written rows, and for jobs with no SQL equivalent."""

import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyforge.plans.articles import (
    editors,
    edits,
    fields,
    loading,
    queries,
    sql,
    topics,
    vocabulary,
)
from tallyforge.plans.articles.index import WordIndex
from tallyforge.sources.article_xml import extract_articles
from tallyforge.sources.tables import read_table
from tallyforge.sources.versioned import VersionedTable
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_records,
    run_sql,
    make_table_df,
    utc,
)

MONTHLY_WORDS_SQL = f"""
WITH pages AS (
    SELECT date_trunc('month', timezone('UTC', revision.timestamp))::DATE AS month,
           revision.text AS text
    FROM article_pages
), {sql.build_words_cte("pages")}
SELECT month, list(DISTINCT word) AS words FROM words WHERE month IS NOT NULL
GROUP BY month ORDER BY month
"""


def make_pages_df(spark, texts):
    rows = [
        {"page_id": page_id, "revision": {"text": text}}
        for page_id, text in enumerate(texts)
    ]
    return make_table_df(spark, "article_pages", rows)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_collocations_allow_only_empty_tokens_between_words(spark):
    pages_df = make_pages_df(
        spark, ["apple ... \n berry the apple berry mayor apple", "berry berry"]
    )
    expected = [("apple", "berry", 2, 1.0), ("berry", "berry", 1, 1.0)]
    assert_same_rows(vocabulary.find_collocations(pages_df, min_count=1), expected)


def test_link_rank_matches_reference_pagerank(spark, data_dir):
    pages = run_sql(
        "SELECT title, revision.text FROM article_pages WHERE title NOTNULL", data_dir
    )
    titles = {page["title"] for page in pages}
    edges = {
        (page["title"], re.split("[|#]", link)[0].strip(" "))
        for page in pages
        for link in re.findall(r"\[\[([^\[\]]*)\]\]", page["text"] or "")
    }
    edges = {
        (source, target) for source, target in edges if target in titles - {source}
    }
    expected = brute_force.page_rank(titles, edges) if titles else []
    assert_same_rows(queries.article_link_rank(spark, data_dir), expected)


def test_vocabulary_estimates_are_within_tolerance(spark, data_dir):
    estimates = collect_records(
        queries.approx_vocabulary_by_month(spark, data_dir).orderBy("month")
    )
    seen_words = set()
    for estimate, exact in zip(
        estimates, run_sql(MONTHLY_WORDS_SQL, data_dir), strict=True
    ):
        seen_words.update(exact["words"])
        assert estimate == {
            "month": exact["month"],
            "distinct_words": pytest.approx(len(exact["words"]), rel=0.05, abs=2),
            "distinct_so_far": pytest.approx(len(seen_words), rel=0.05, abs=2),
        }


def assert_frequent_words(actual_rows, exact_counts, one_in):
    total = sum(exact_counts.values())
    estimates = {row["word"]: row["estimated_count"] for row in actual_rows}
    assert all(row["total_words"] == total for row in actual_rows)
    assert estimates.keys() >= {
        word for word, count in exact_counts.items() if count * one_in >= total
    }
    for word, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[word])
            <= total / (2 * one_in)
            <= exact_counts[word]
        )


def test_frequent_words_are_found(spark, data_dir):
    exact_counts = {
        row["word"]: row["total_count"]
        for row in run_sql(sql.WORD_FREQUENCIES, data_dir)
    }
    assert_frequent_words(
        collect_records(queries.approx_frequent_words(spark, data_dir)),
        exact_counts,
        1000,
    )


def test_frequent_words_are_found_among_many_rare_words(spark):
    words = ["".join(letters) for letters in product("bcdfghk", repeat=5)][:16_000]
    words += ["borderline"] * 400 + ["scarce"] * 199 + ["common"] * 3401
    random.Random(1).shuffle(words)
    pages_df = make_pages_df(spark, [" ".join(words[start::20]) for start in range(20)])
    assert_frequent_words(
        collect_records(vocabulary.estimate_frequent_words(pages_df, one_in=50)),
        Counter(words),
        50,
    )


@pytest.mark.parametrize("buckets", [topics.HASH_BUCKETS, 29, 16])
def test_topic_model_recovers_synthetic_topics(spark, buckets):
    rng = random.Random(2)
    topic_words = [
        [stem + letter for letter in "bcdfghklnp"]
        for stem in ("fruit", "stone", "river")
    ]
    texts = [
        " ".join(rng.choices(topic_words[page_id % 3], k=60)) for page_id in range(90)
    ]
    topics_by_page = defaultdict(list)
    pages_df = make_pages_df(spark, [*texts, None, "the"])
    for row in collect_records(
        topics.compute_topic_distributions(pages_df, topics=3, buckets=buckets)
    ):
        topics_by_page[row["page_id"]].append(row)
    for page_id in range(90):
        top_topic = max(topics_by_page[page_id], key=lambda row: row["share"])
        assert (
            top_topic["share"] > 0.9
            and sorted(top_topic["leading_words"]) == topic_words[page_id % 3]
        )
        assert sum(row["share"] for row in topics_by_page[page_id]) == pytest.approx(1)
    assert [row["share"] for row in topics_by_page[90] + topics_by_page[91]] == [
        None
    ] * 6


def test_no_words_are_dropped_when_vocabulary_exceeds_hash_buckets(spark):
    rare_words = ["".join(letters) for letters in product("bcd", repeat=6)]
    texts = [
        f"{word} " + "apple apple berry " * (page_id % 2)
        for page_id, word in enumerate(rare_words)
    ]
    options = {"topics": 2, "leading_words": 2, "iterations": 3, "buckets": 64}
    topic_rows = collect_records(
        topics.compute_topic_distributions(make_pages_df(spark, texts), **options)
    )
    assert sum(row["share"] for row in topic_rows) == pytest.approx(len(texts))
    assert ["apple", "berry"] in [row["leading_words"] for row in topic_rows]


def test_empty_input_produces_no_topics(spark, empty_dir):
    assert queries.article_topics(spark, empty_dir).isEmpty()


def test_word_lookup_uses_partition_pruning_and_predicate_pushdown(spark, tmp_path):
    index = WordIndex(spark, str(tmp_path))
    index.build(
        make_pages_df(spark, ["Apple of berry, mayor apple", None, "cherry apple"]),
        shards=5,
    )
    postings_df = index.look_up("apple")
    assert_same_rows(postings_df, [("apple", 0, 2, [1, 3]), ("apple", 2, 1, [2])])
    assert re.search(
        r"PartitionFilters: \[[^\]]*\(shard#\d+ = \d\)", get_executed_plan(postings_df)
    )
    assert "EqualTo(word,apple)" in get_executed_plan(postings_df)


def test_merge_revisions_is_order_independent_and_idempotent(
    spark, sample_dir, tmp_path
):
    exports_df = read_table(spark, sample_dir, "article_exports")
    loading.store_pages(read_table(spark, sample_dir, "article_pages"), str(tmp_path))
    is_later_export = col("export_id") > 20
    for batch_df in (
        exports_df.where(is_later_export),
        exports_df.where(~is_later_export),
        exports_df,
    ):
        merged_df = loading.merge_revisions(extract_articles(batch_df), str(tmp_path))
    expected = [
        row | {"change": "kept"} for row in run_sql(sql.MERGED_REVISIONS, sample_dir)
    ]
    assert_same_rows(merged_df, expected)


def test_pending_edits_ignore_word_order(spark):
    pages_df = make_pages_df(
        spark, ["apple apple melon", "apple melon", "apple", None, None, "apple"]
    )
    june, july = utc("2025-06-01"), utc("2025-07-01")
    incoming_revisions = [
        (0, "Superseded", june, "grape"),
        *[(0, "Edited", july, "Lemon, melon and apple")] * 2,
        (1, "Reordered", july, "melon apple"),
        (2, "Emptied", july, None),
        (3, "Written", july, "apple"),
        (4, None, july, None),
        (5, "No newer", None, "melon"),
        (6, "Unknown", july, "melon"),
        (None, "Without id", july, "melon"),
    ]
    articles_df = spark.createDataFrame(incoming_revisions, loading.ARTICLE_SCHEMA)
    expected = [
        (0, "Edited", 3, 3, 1, 1),
        (1, "Reordered", 2, 2, 0, 0),
        (2, "Emptied", 1, 0, 0, 1),
        (3, "Written", 0, 1, 1, 0),
        (4, None, 0, 0, 0, 0),
    ]
    assert_same_rows(
        edits.pending_edits(pages_df.union(pages_df), articles_df), expected
    )


def test_malformed_exports_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    exports_df = read_table(spark, awkward_dir, "article_exports")
    malformed_df = loading.audit_exports(exports_df, str(tmp_path)).where(
        "status = 'ill_formed'"
    )
    quarantined_df = VersionedTable(spark, str(tmp_path)).read()
    assert quarantined_df.count() == 2
    assert_same_rows(
        quarantined_df, exports_df.join(malformed_df, "export_id", "left_semi")
    )


def test_fields_are_inferred_from_all_pages(spark):
    xml_texts = [
        """<export><siteinfo><base>x</base></siteinfo>
           <page><id> 1 </id><title>1984</title><tag>a</tag><tag>b</tag><note>text</note>
             <revision><minor/><timestamp>2025-03-01T08:15:00Z</timestamp></revision></page>
           <page><id>2</id><ID>1.5</ID><title>T1</title><tag> </tag></page></export>""",
        """<wiki xmlns="urn:wiki"><page><id/><note><by kind="x">true</by></note>
           <big>99999999999999999999</big><day>2025-03-01</day></page></wiki>""",
        "<export><page><lost>1</lost></page>",
        "<export/>",
        None,
    ]
    exports_df = make_table_df(
        spark, "article_exports", [{"xml_text": xml_text} for xml_text in xml_texts]
    )
    expected = [
        ("id", 2, "bigint"),
        ("ID", 1, "double"),
        ("title", 2, "string"),
        ("tag", 1, "string"),
        ("note.by", 1, "boolean"),
        ("big", 1, "double"),
        ("day", 1, "date"),
        ("revision.minor", 0, "string"),
        ("revision.timestamp", 1, "timestamp"),
    ]
    assert_same_rows(fields.profile_fields(exports_df), expected)


def test_field_profile_counts_match_loaded_articles(spark, data_dir):
    profile = collect_records(queries.articles_xml_inferred_fields(spark, data_dir))
    non_null_counts = Counter({row["path"]: row["filled_pages"] for row in profile})
    articles = run_sql(sql.LOADED_ARTICLES, data_dir)
    for path, column in (("title", "title"), ("revision.text", "text")):
        assert non_null_counts[path] == sum(
            article[column] is not None for article in articles
        )


def test_audit_load_and_profile_handle_internal_xml_entity_consistently(
    spark, tmp_path
):
    revision_xml = (
        "<revision><timestamp>20250301T081500Z</timestamp><text>&e;</text></revision>"
    )
    xml_text = f'<!DOCTYPE export [<!ENTITY e "hello">]><export><page>{revision_xml}</page></export>'
    exports_df = make_table_df(
        spark, "article_exports", [{"export_id": 1, "xml_text": xml_text}]
    )
    assert_same_rows(
        loading.audit_exports(exports_df, str(tmp_path)), [(1, "ok", 1, 1, 0, 0)]
    )
    assert_same_rows(
        extract_articles(exports_df), [(None, None, utc("2025-03-01T08:15"), "hello")]
    )
    expected = [("revision.timestamp", 1, "timestamp"), ("revision.text", 1, "string")]
    assert_same_rows(fields.profile_fields(exports_df), expected)


def load_inferred(spark, base_dir, pages_xml):
    (base_dir / "files").mkdir()
    (base_dir / "files" / "a.xml").write_text(f"<export>{pages_xml}</export>")
    (base_dir / "files" / "cut off.xml").write_text(
        "<export><page><lost>1</lost></page>"
    )
    return editors.load_with_inferred_schema(
        spark, *(str(base_dir / name) for name in ("files", "profile", "pages"))
    )


def test_all_page_fields_are_stored_with_inferred_types(spark, tmp_path):
    pages_xml = """<page><id>1</id><ID>1.5</ID><a.b>true</a.b><n>2</n><n>3</n><note>own</note></page>
               <page><title>1984</title><note><day>2025-03-01</day></note></page>"""
    stored_df = load_inferred(spark, tmp_path, pages_xml)
    assert dict(stored_df.dtypes) == {
        "a.b": "boolean",
        "id": "bigint",
        "ID#2": "double",
        "n": "array<bigint>",
        "note": "struct<day:date,#text:string>",
        "title": "string",
    }
    assert stored_df.where("id = 1").first() == (
        True,
        1,
        1.5,
        [2, 3],
        (None, "own"),
        None,
    )
    assert VersionedTable(spark, str(tmp_path / "profile")).read().count() == 6
    assert editors.editor_totals(stored_df).isEmpty()


def test_text_after_child_element_is_stored_with_inferred_type(spark, tmp_path):
    pages_xml = """<page><id>1</id><comment>a<b/>c</comment><n>1<b/>x</n></page>
               <page><id>2</id><comment> d <b/>e<b/> &amp; f </comment><m><b/>&#55;</m></page>"""
    stored_df = load_inferred(spark, tmp_path, pages_xml)
    text_columns = [
        col(name)[fields.VALUE_TAG].alias(name) for name in ("comment", "n", "m")
    ]
    assert_same_rows(
        stored_df.select("id", *text_columns),
        [(1, "ac", "1x", None), (2, "d e & f", None, 7)],
    )


def test_xml_1_1_export_is_profiled_and_loaded(spark):
    # The synthetic title contains a control character, which only XML 1.1 allows.
    xml_text = (
        '<?xml version="1.1"?><export><page><title>a&#1;b</title></page></export>'
    )
    exports_df = make_table_df(spark, "article_exports", [{"xml_text": xml_text}])
    pages_df = fields.parse_pages_with_inferred_schema(
        exports_df, fields.profile_elements(exports_df), {}
    )
    assert_same_rows(extract_articles(exports_df).select("title"), [("a\x01b",)])
    assert_same_rows(pages_df, [("a\x01b",)])


def test_column_names_preserve_case_and_namespace_prefix(spark, tmp_path):
    pages_xml = """<Page><id>9</id></Page><PAGE/><page><id>1</id><ID>2</ID><Id>3</Id><idid>4</idid>
               <x:id a="/>">5</x:id><Page>6</Page><_a><![CDATA[<ID>]]></_a></page>"""
    expected = {
        "id": 1,
        "Id#2": 3,
        "ID#3": 2,
        "idid": 4,
        "x:id": 5,
        "Page": 6,
        "_a": "<ID>",
    }
    assert collect_records(load_inferred(spark, tmp_path, pages_xml)) == [expected]


def test_editor_totals_count_each_revision_and_keep_numeric_usernames_as_strings(
    spark, tmp_path
):
    def make_revision(revision_id, username, extra_xml=""):
        editor_xml = (
            f"<contributor><username>{username}</username><id>9</id></contributor>"
            if username
            else ""
        )
        return f"<revision><id>{revision_id}</id>{editor_xml}{extra_xml}</revision>"

    timestamp_xml = "<timestamp>2025-06-01T00:00:00Z</timestamp>"
    first_page_xml = (
        make_revision(1, "007", f"<minor/>{timestamp_xml}")
        + make_revision(2, "7")
        + make_revision("2.5", "7")
    )
    second_page_xml = make_revision(
        3, "007", "<minor>1</minor><timestamp>never</timestamp>"
    ) + make_revision(4, None)
    stored_df = load_inferred(
        spark,
        tmp_path,
        f"<page><id>1</id>{first_page_xml}</page>" * 2
        + f"<page>{second_page_xml}</page>",
    )
    expected = [
        (9, "007", 2, 2, 1, utc("2025-06-01"), utc("2025-06-01")),
        (9, "7", 1, 0, 1, None, None),
        (None, None, 1, 0, 0, None, None),
    ]
    assert_same_rows(editors.editor_totals(stored_df), expected)
