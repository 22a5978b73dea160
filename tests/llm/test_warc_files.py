"""Tests for indexing third-party WARC files, using synthetic records and simulated corruption."""

import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from tallyforge.llm.warc import WebArchive, resolve_revisits
from tests.support import assert_same_rows

RANDOM_PAYLOAD = random.Random(0).randbytes(2_500_000)
PAYLOAD_DIGEST = hashlib.sha1(RANDOM_PAYLOAD).hexdigest()


def make_warc_record(record_type, record_id, url, body=b"", extra=""):
    """Build a WARC 1.0 record with a lowercase header name, a folded header and an angle-bracketed URL."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    header = (
        f"WARC/1.0\r\nwarc-type:{record_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Date: 2024-05-0{record_id}T10:20:30.5Z\r\nWARC-Target-URI:\r\n <{url}>\r\n{extra}"
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_web_archive(spark, base_dir, files):
    (crawl_dir := base_dir / "a crawl").mkdir()
    for name, content in files.items():
        (crawl_dir / name).parent.mkdir(exist_ok=True)
        (crawl_dir / name).write_bytes(content)
    return WebArchive(spark, str(base_dir / "indexed"), str(crawl_dir))


def get_site_captures(spark, archive):
    return archive.index.captures_under(
        spark.createDataFrame([("a.example",)], "domain string")
    )


def test_indexes_only_responses_and_revisits_across_files(spark, tmp_path):
    home_url = "http://a.example/"
    blog_url = "http://blog.a.example/x"
    first_file_records = [
        make_warc_record("request", 1, home_url),
        make_warc_record(
            "response",
            2,
            home_url,
            RANDOM_PAYLOAD,
            f"WARC-Payload-Digest: SHA1:{PAYLOAD_DIGEST}\r\n",
        ),
        make_warc_record(
            "response", 3, blog_url, b"\r\n\r\n", "WARC-Payload-Digest: sha256:00\r\n"
        ),
    ]
    second_file_records = [
        make_warc_record("response", 4, "http://b.example/"),
        make_warc_record(
            "revisit", 5, home_url, extra="WARC-Refers-To: <urn:test:2>\r\n"
        ),
    ]
    files = {
        "0.warc.gz": b"".join(map(gzip.compress, first_file_records)),
        "later/0.warc.gz": b"".join(map(gzip.compress, second_file_records)),
        "empty.warc.gz": b"",
        "notes.txt": b"no archive",
    }
    archive = make_web_archive(spark, tmp_path, files)
    archive.index_files()
    captures_df = get_site_captures(spark, archive)
    expected = [
        (home_url, "20240502102030", PAYLOAD_DIGEST),
        (blog_url, "20240503102030", None),
        (home_url, "20240505102030", None),
    ]
    assert_same_rows(captures_df.select("url", "timestamp", "digest"), expected)
    payloads = (
        resolve_revisits(archive.read(captures_df)).select("url", "payload").collect()
    )
    assert sorted(payloads) == [
        (home_url, RANDOM_PAYLOAD),
        (home_url, RANDOM_PAYLOAD),
        (blog_url, b"\r\n\r\n"),
    ]


@pytest.mark.parametrize(
    "damage", ["cut short", "compressed as a whole", "not compressed"]
)
def test_corrupt_file_raises_with_filename_and_writes_no_index(spark, tmp_path, damage):
    valid_record = make_warc_record("response", 1, "http://a.example/")
    corrupt_contents = {
        "cut short": gzip.compress(valid_record) + gzip.compress(valid_record)[:-5],
        "compressed as a whole": gzip.compress(valid_record * 2),
        "not compressed": valid_record,
    }
    archive = make_web_archive(
        spark, tmp_path, {"bad.warc.gz": corrupt_contents[damage]}
    )
    with pytest.raises(PythonException, match="bad.warc.gz cannot be indexed"):
        archive.index_files()
    assert not archive.index.exists()


def test_empty_directory_produces_empty_index(spark, tmp_path):
    archive = make_web_archive(spark, tmp_path, {})
    archive.index_files()
    assert get_site_captures(spark, archive).count() == 0
