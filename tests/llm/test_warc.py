"""Tests for WARC archives and the capture index, using synthetic pages and hosts."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tallyforge.llm import queries, sql
from tallyforge.llm.capture_index import url_key
from tallyforge.llm.warc import WebArchive, resolve_revisits
from tallyforge.session import settings
from tests.llm.corpus import LARGE_SCALE_CONFIG, EDGE_CASE_TEXTS, prose, write_corpus
from tests.support import assert_same_rows, run_sql

HOT_URL = "http://hot.example/"
EDGE_CASE_URLS = [
    None,
    "",
    "not a url",
    "http://bücher.example/\U0001f600\uffff",
    "http://a.example/\r\nWARC-Type: x",
]
PAGES = [
    *((n, f"https://s{n % 7}.site.example/{n}", prose(n, 40)) for n in range(200)),
    *((n, HOT_URL, prose(n % 2, 400)) for n in range(200, 300)),
    *(
        (300 + n, EDGE_CASE_URLS[n % len(EDGE_CASE_URLS)], text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    (400, "http://site.example:8080", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (401, "http://sites.example/", prose(9, 300_000)),
    *(
        (410 + n, "http://edge.example/", "é" * 499 + "x" * (1 + n % 2))
        for n in range(4)
    ),
]


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


@pytest.fixture
def archive(spark, tmp_path):
    web_archive = WebArchive(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        web_archive.write(make_pages_df(spark, PAGES), file_bytes=5000, block_lines=4)
    return web_archive


def ids(captures_df):
    return sorted(row.page_id for row in captures_df.collect())


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user:pw@WWW.Example.org:443/A/b?y=1&x=2#top": "org,example)/a/b?x=2&y=1",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.org?q": "org,example)/?q",
        "http://[::1]/a b": "[::1])/ab",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_round_trip_ignores_orphan_files_from_failed_tasks(spark, archive):
    for file in list(Path(archive.folder).rglob("*.gz*")):
        file.with_name(f"lost-{file.name}").write_bytes(file.read_bytes()[:-9])
    restored_df = resolve_revisits(
        archive.read(archive.index.captures_of(make_pages_df(spark, PAGES)))
    )
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert_same_rows(
        restored_df.select("page_id", "url", col("payload").cast("string")), expected
    )


def test_files_decompress_to_valid_warc_records_with_standard_gzip(archive):
    files = list(Path(archive.folder, "warc").iterdir())
    record_count = 0
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and header.count(b"\nWARC-Type: ") == 1
            )
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
            record_count = record_count + 1
    assert record_count == len(PAGES) and len(files) > 10


def test_lookups_span_shards_and_read_only_required_blocks(spark, archive):
    shards_with_hot_url = 0
    for block_index_path in Path(archive.folder, "index").glob("*.idx"):
        entries = [
            line.split("\t") for line in block_index_path.read_text().split("\n")
        ]
        shards_with_hot_url += any(key == "example,hot)/" for key, _, _ in entries)
        # Corrupt one host's blocks so the lookup fails if it reads any of them.
        with block_index_path.with_suffix("").open("r+b") as shard:
            for key, offset, length in entries:
                if key.startswith("example,site,s5)"):
                    shard.seek(int(offset))
                    shard.write(bytes(int(length)))
    urls = [
        HOT_URL,
        HOT_URL + "#again",
        "https://s3.site.example/3",
        "http://absent.example",
        "z.zz",
        "a.aa",
    ]
    captures_df = archive.index.captures_of(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    assert ids(captures_df) == [3, *range(200, 300)] and shards_with_hot_url > 1


def test_domain_lookup_matches_subdomains_and_ports_but_not_longer_names(
    spark, archive
):
    domains_df = spark.createDataFrame([("Site.example",), (None,)], "domain string")
    assert ids(archive.index.captures_under(domains_df)) == [*range(200), 400]


def test_write_handles_null_ids_duplicate_rows_and_column_name_collisions(
    spark, tmp_path
):
    rows = [(page_id, "http://a.example", "x" * 1000) for page_id in (None, 1, 1, 2, 2)]
    pages_df = make_pages_df(spark, rows).withColumns(
        {"payload": lit(0), "original": lit(0)}
    )
    web_archive = WebArchive(spark, str(tmp_path / "a crawl #1"))
    web_archive.write(pages_df)
    restored_df = resolve_revisits(
        web_archive.read(web_archive.index.captures_of(pages_df))
    )
    expected = [(None, "revisit", 2), *[(1, "revisit", 2), (2, "response", None)] * 2]
    assert_same_rows(
        restored_df.select("page_id", "record_type", "original_page_id"), expected
    )
    with pytest.raises(FileExistsError):
        web_archive.write(pages_df)


def test_revisits_of_skewed_payload_are_distributed_across_tasks(spark, tmp_path):
    html_expr = "repeat(string(if(id % 99 = 1, id, 0)), 1000) AS html"
    pages_df = spark.range(6000).selectExpr(
        "id AS page_id", "concat('a.example/', id) AS url", html_expr
    )
    web_archive = WebArchive(spark, str(tmp_path))
    with settings(spark, LARGE_SCALE_CONFIG):
        web_archive.write(pages_df)
    revisits_df = web_archive.index.captures_of(pages_df).filter(
        "record_type = 'revisit'"
    )
    revisits_per_file = [
        row["count"] for row in revisits_df.groupBy("filename").count().collect()
    ]
    assert (
        sum(revisits_per_file)
        == pages_df.filter("page_id % 99 != 1").count() - 1
        > 2 * max(revisits_per_file)
    )


def test_archive_round_trip_matches_reference_sql(
    unusual_session, sample_dir, tmp_path
):
    for data_dir in (sample_dir, write_corpus(tmp_path, pages=PAGES)):
        assert_same_rows(
            queries.archive_round_trip(unusual_session, data_dir),
            run_sql(sql.ARCHIVED_PAGES_SQL, data_dir),
        )
