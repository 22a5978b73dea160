"""Tests for source files, stored tables and scratch space. Malformed inputs are synthetic."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    assert_true,
    col,
    length,
    spark_partition_id,
    zeroifnull,
)

from tallyforge.session import settings
from tallyforge.sources import scratch
from tallyforge.sources.article_files import read_article_files, write_export_files
from tallyforge.sources.article_xml import extract_articles, parse_exports
from tallyforge.sources.sales_csv import (
    SALES_SCHEMA,
    read_sales_files,
    read_sales_lines,
    write_sales_files,
)
from tallyforge.sources.tables import read_readings, read_table
from tallyforge.sources.versioned import VersionedTable, overwrite_table
from tests.support import NAN, assert_same_rows, collect_records, make_table_df, utc

HEADER = "|".join(SALES_SCHEMA)
PAGE = "<page><id>1</id></page>"

WELL_FORMED_PAGE_COUNTS = {
    f"<export>{PAGE}{PAGE}</export>": 2,
    f"\N{BYTE ORDER MARK}<?xml version='1.0'?>\n<export>{PAGE}</export>": 1,
    f"<!-- <page> --><a xmlns='urn:a'>{PAGE}</a ><!-- </b> -->\n": 1,
    f"<!DOCTYPE export [<!ELEMENT export ANY>]><export>{PAGE}</export>": 1,
    f"<export><siteinfo>{PAGE}</siteinfo><page/></export>": 1,
    "<export note='a/>b'/> <?done?>": 0,
    "<export></export>": 0,
    PAGE: 0,
    f"<!DOCTYPE export [<!ENTITY one '{PAGE}'>]><export>&one;{PAGE}&one;</export>": 3,
}
MALFORMED_XML = [
    f"<export>{PAGE}",
    f"<export>{PAGE}<page><id>",
    f"<export>{PAGE}</export>junk",
    f"<export>{PAGE}</export><export>{PAGE}</export>",
    f"<export>{PAGE}</other>",
    f"<export>{PAGE}<page><title>a &nbsp; b</title></page></export>",
    f"<export>{PAGE}<page><comment>a & b</comment></page></export>",
    f"<export><siteinfo><a></b></siteinfo>{PAGE}</export>",
    f"junk<export>{PAGE}</export>",
    "<export/>junk",
    f"<!DOCTYPE export [<!ENTITY a '&b;'><!ENTITY b '&a;'>]><export>{PAGE}&a;</export>",
    f"<!DOCTYPE export [<!-- <!ENTITY a 'x'> -->]><export>{PAGE}&a;</export>",
    "plain text",
    "",
]


def list_data_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def make_exports_df(spark, texts):
    rows = [
        {"export_id": export_id, "xml_text": text}
        for export_id, text in enumerate(texts)
    ]
    return make_table_df(spark, "article_exports", rows)


def test_invalid_sales_fields_do_not_affect_rest_of_row(spark, tmp_path):
    lines = [
        HEADER,
        '"A | B"|PS2| Action |Zénith|C:\\|0,25|NaN|-1||2007-02-30',
        "",
        "Cut|Box",
        "#Long|a|b|c|d|1|2|3|4|2001-01-01|surplus",
    ]
    (tmp_path / "sales.csv").write_text("\r\n".join(lines), encoding="utf-8")
    expected = [
        ("A | B", "PS2", " Action ", "Zénith", "C:\\", None, NAN, -1.0, None, None),
        ("Cut", "Box", *[None] * 8),
        ("#Long", "a", "b", "c", "d", 1.0, 2.0, 3.0, 4.0, date(2001, 1, 1)),
    ]
    assert_same_rows(read_sales_files(spark, str(tmp_path / "sales.csv")), expected)


def test_writes_one_ordered_sales_file_per_file_id(spark, tmp_path):
    rows = [
        {"file_id": file_id, "line_no": line_no, "raw_line": f"{file_id}.{line_no}"}
        for file_id, line_count in ((1, 12), (2, 1))
        for line_no in range(line_count, 0, -1)
    ]
    write_sales_files(
        make_table_df(spark, "game_sales_lines", rows), str(tmp_path / "files")
    )
    assert [file.read_text().splitlines() for file in list_data_files(tmp_path)] == [
        [HEADER, *(f"1.{line_no}" for line_no in range(2, 13))],
        [HEADER],
    ]


def test_large_sales_file_is_split_without_data_loss(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "game_sales_lines")
    whole_dir = str(tmp_path / "whole")
    split_dir = str(tmp_path / "parts")
    write_sales_files(lines_df, whole_dir)
    write_sales_files(lines_df, split_dir, lines_per_file=50)
    assert (
        max(len(file.read_bytes().splitlines()) for file in list_data_files(split_dir))
        == 51
    )
    assert_same_rows(
        read_sales_files(spark, split_dir), read_sales_files(spark, whole_dir)
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "a.csv": [HEADER, "", *map(str, range(500))],
        "b.csv": [HEADER, "same", "same"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    expected = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files.values(), start=1)
        for line_no, line in enumerate(lines, start=1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_same_rows(read_sales_lines(spark, str(tmp_path)), expected)


def test_only_well_formed_exports_have_pages(spark):
    parsed_df = parse_exports(
        make_exports_df(spark, [*WELL_FORMED_PAGE_COUNTS, *MALFORMED_XML])
    )
    expected = [
        (text, True, page_count) for text, page_count in WELL_FORMED_PAGE_COUNTS.items()
    ]
    expected += [(text, False, 0) for text in MALFORMED_XML]
    actual_df = parsed_df.select(
        "xml_text", "well_formed", zeroifnull(array_size("page"))
    )
    assert_same_rows(actual_df, expected)


def test_extracts_page_fields(spark):
    pages = """
        <page><title> T1 </title><id> 5 </id>
          <revision><timestamp>2030-01-01T00:00:00Z</timestamp><text>old</text></revision>
          <revision><id>6</id><contributor><id>7</id></contributor>
            <timestamp>2025-03-01T08:15:00Z</timestamp>
            <text bytes="9" xml:space="preserve"> a &lt;b&gt;&#13;<![CDATA[</page> &amp;]]> </text>
          </revision></page>
        <page><title>1984</title><revision><id>6</id><timestamp>unknown</timestamp>
          <text>null</text></revision></page>
        <page><title/><id>x</id><revision><text deleted="deleted"/></revision></page>
        <page><id>8</id></page>"""
    expected = [
        (5, "T1", utc("2025-03-01T08:15:00"), "a <b>\r</page> &amp;"),
        (None, "1984", None, "null"),
        (None, None, None, None),
        (8, None, None, None),
    ]
    assert_same_rows(
        extract_articles(make_exports_df(spark, [f"<wiki>{pages}</wiki>"])), expected
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 5000, 10**9])
def test_whole_file_and_chunked_reads_match(
    spark, sample_dir, tmp_path, whole_file_bytes
):
    malformed_df = make_exports_df(
        spark, [f"<export>{PAGE}<page><id>2</id><title>cut", None]
    )
    exports_df = read_table(spark, sample_dir, "article_exports").union(malformed_df)
    export_dir = str(tmp_path / "files")
    write_export_files(exports_df, export_dir)
    assert len(list_data_files(export_dir)) == exports_df.count()
    actual_df = read_article_files(spark, export_dir, whole_file_bytes)
    assert_same_rows(actual_df, extract_articles(exports_df))


@pytest.mark.parametrize("title", ["plain", "<![CDATA[</page><page>]]>"])
def test_large_file_is_split_across_partitions(spark, tmp_path, title):
    pages = [f"<page><id>{i}</id><title>{title}</title></page>\n" for i in range(3000)]
    (tmp_path / "dump [1].xml").write_text(
        f"<export><siteinfo/>{''.join(pages)}</export>\n"
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        articles_df = read_article_files(spark, str(tmp_path), whole_file_bytes=1000)
        partition_counts_df = articles_df.groupBy(spark_partition_id()).count()
        assert max(row["count"] for row in partition_counts_df.collect()) < 500
        expected = [
            (i, title.removeprefix("<![CDATA[").removesuffix("]]>"))
            for i in range(3000)
        ]
        assert_same_rows(articles_df.select("page_id", "title"), expected)


@pytest.mark.parametrize(
    ("chunk_characters", "block_bytes"), [(0, "1m"), (70, "1m"), (9999, "2k")]
)
def test_chunked_parsing_matches_whole_file_parsing_for_any_chunk_boundary(
    spark, tmp_path, chunk_characters, block_bytes
):
    cdata_page = "<page><id>2</id><title><![CDATA[</page><page><id>3</id></page>]]></title></page>"
    entity_page = "<page><title>&e;</title></page>"
    article_counts = {
        f"<export>{PAGE}{cdata_page}{PAGE}</export>": 3,
        f"<export><!-- {PAGE * 200} -->{PAGE}<?skip {PAGE * 3}?></export>": 1,
        f"<export>{PAGE}<page><id>4</id></page ><page/><pages a='/>'/></export>": 3,
        f"<export><group>{PAGE * 200}</group>{PAGE}</export>": 1,
        f"<export><page>{PAGE * 200}<id>5</id></page>{PAGE}</export>": 2,
        f'<!DOCTYPE export [<!ENTITY e "it\'s">]><export>{entity_page * 100}</export>': 100,
        f"<export>{PAGE}{PAGE}{PAGE}": 0,
        f"<export>{PAGE}{cdata_page}": 0,
        f"<export>{PAGE * 200}<page><title>a & b</title></page>{PAGE}</export>": 0,
        f"<export><a>{PAGE * 200}</b></export>": 0,
        PAGE * 200: 0,
    }
    article_counts |= WELL_FORMED_PAGE_COUNTS | dict.fromkeys(MALFORMED_XML, 0)
    for i, text in enumerate(article_counts):
        (tmp_path / f"export {i}.xml").write_text(text)
    expected = collect_records(extract_articles(make_exports_df(spark, article_counts)))
    assert len(expected) == sum(article_counts.values())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        chunked_df = read_article_files(
            spark, str(tmp_path), whole_file_bytes=0, chunk_characters=chunk_characters
        )
    assert_same_rows(chunked_df, expected)


def test_decodes_internal_entities_but_blocks_xxe_and_entity_bombs(spark, tmp_path):
    (tmp_path / "outside").write_text("fetched")
    declarations = f"""<!ENTITY who 'w&#246;rld'> <!ENTITY e 'hello "&who;" &#38;#60;'>
        <!ENTITY who 'again'> <!ENTITY file SYSTEM "{(tmp_path / 'outside').as_uri()}">"""
    entity_bomb = "".join(f"<!ENTITY e{n + 1} '{f'&e{n};' * 10}'>" for n in range(9))
    texts = [
        f'<!DOCTYPE a [{subset}]><a b="&e;"><page><title>{title}</title></page></a>'
        for subset, title in (
            (declarations, "&e;&file; &amp;e; <![CDATA[&e;]]>"),
            (f"<!ENTITY e ''><!ENTITY e0 '{'x' * 100_000}'>{entity_bomb}", "&e3;"),
        )
    ]
    titles_df = extract_articles(make_exports_df(spark, texts)).select("title")
    assert_same_rows(titles_df, [('hello "wörld" < &e; &e;',)])


def test_entity_expansion_is_consistent_for_small_and_large_files(spark, tmp_path):
    # A synthetic export of about 4 MiB that expands to over 70 MiB.
    page = f"<page><title>{'a' * 60_000}{'&e;' * 128}</title></page>"
    doctype = f"<!DOCTYPE export [<!ENTITY e '{'b' * 8192}'>]>"
    (tmp_path / "growing.xml").write_text(f"{doctype}<export>{page * 70}</export>")
    (tmp_path / "cut off.xml").write_text(f"{doctype}<export>{page * 20}")
    (tmp_path / "plain.xml").write_text(f"<export>{' ' * 2**21}{PAGE}</export>")
    for read_options in ({}, {"whole_file_bytes": 0}):
        articles_df = read_article_files(spark, str(tmp_path), **read_options)
        assert_same_rows(
            articles_df.select(length("title")), [(60_000 + 2**20,)] * 70 + [(None,)]
        )


def test_timestamp_ntz_is_read_as_utc_in_any_session_time_zone(
    unusual_session, tmp_path
):
    ntz_df = unusual_session.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00' AS timestamp"
    )
    ntz_df.write.parquet(str(tmp_path / "readings"))
    readings_df = read_readings(unusual_session, str(tmp_path / "readings"))
    assert_same_rows(readings_df, [(0, utc("2025-03-09T02:30:00"))])


def test_failed_overwrite_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    overwrite_table(spark.range(3), path)
    failing_df = spark.range(100).filter(assert_true(col("id") < 99, "lost").isNull())
    with pytest.raises(Exception, match="lost"):
        overwrite_table(failing_df, path)
    spark.range(50).write.parquet(f"{path}/version=7")
    assert VersionedTable(spark, path).read().count() == 3
    overwrite_table(VersionedTable(spark, path).read().filter("id > 0"), path)
    assert VersionedTable(spark, path).read().count() == 2


def test_reading_table_without_committed_version_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path / "absent")).read()


def test_scratch_scope_uses_shared_dir_and_removes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(scratch.SCRATCH_DIR_CONFIG_KEY))
    outer_df = scratch.materialize(spark.range(2), "earlier")
    with scratch.scratch_scope(spark):
        (shared_dir / "foreign").mkdir()
        paths_before = set(shared_dir.iterdir())
        state = scratch.IterationState("loop")
        df, _ = state.save(spark.range(3), total=F.sum("id"))
        _, metrics = state.save(df.withColumn("id", col("id") + 1), total=F.sum("id"))
        assert metrics == {"total": 6}
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before
    assert outer_df.count() == 2


def test_cluster_requires_configured_scratch_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SCRATCH_DIR_CONFIG_KEY):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
