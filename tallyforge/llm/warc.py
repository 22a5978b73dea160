"""Web archives in the WARC 1.1 format, with revisit records and a capture index.

Each record is a separate gzip member, so the index can store its offset and readers can fetch only
the byte ranges they need.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)

from tallyforge.llm.blocks import (
    BlockWriter,
    map_rows,
    open_input,
    read_block,
    scan_blocks,
)
from tallyforge.llm.capture_index import BLOCK_LINES, CAPTURE_SCHEMA, CaptureIndex
from tallyforge.operators.joins import lookup, salt_key, salted_lookup
from tallyforge.operators.partitioning import shuffle_partition_count
from tallyforge.operators.ranking import deduplicate_by_key
from tallyforge.sources.filesystem import qualify_path
from tallyforge.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to string, "
    "digest string, payload binary"
)
_READ_SPAN_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 20


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[^\x21-\x7E]+", lambda match: quote(match.group()), url or "about:blank"
    )


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {page['url']!r} {digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _format_record(page: dict, digest: str, date: str) -> bytes:
    """Serialize a page as a response, or as a headers-only revisit if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest + date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest + date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _parse_header_fields(record_prefix: bytes, record_size: int) -> dict[str, str]:
    """Parse WARC header fields, keyed by lower-case name, and validate the record's size."""
    header = record_prefix.partition(b"\r\n\r\n")[0]
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    version, *lines = unfolded.split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    block_bytes = record_size - len(header) - 2 * len(b"\r\n\r\n")
    if (
        not version.startswith("WARC/")
        or int(fields.get("content-length", -1)) != block_bytes
    ):
        raise ValueError("a gzip member holds something other than one WARC record")
    return fields


def _sha1_to_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()


def _extract_record_metadata(fields: dict[str, str]) -> dict:
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "record_type": fields["warc-type"],
        "digest": _sha1_to_hex(fields.get("warc-payload-digest", "")),
    }


def _parse_record(record: bytes) -> dict:
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _parse_header_fields(header, len(record))
    payload = rest[:-4]
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    return _extract_record_metadata(fields) | {
        "record_id": fields["warc-record-id"],
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload if fields["warc-type"] == "response" else None,
    }


def _read_captures(warc_dir: str, filename: str) -> Iterator[dict]:
    """Yield a ``CAPTURE_SCHEMA`` row for each response and revisit record in a file."""
    try:
        for block in scan_blocks(f"{warc_dir}/{filename}", _MAX_HEADER_BYTES):
            fields = _parse_header_fields(block.head, block.size)
            if fields["warc-type"] in ("response", "revisit"):
                yield _extract_record_metadata(fields) | {
                    "timestamp": re.sub(r"\D", "", fields["warc-date"])[:14],
                    "url": fields["warc-target-uri"].strip("<>"),
                    "filename": filename,
                    "offset": block.offset,
                    "length": block.length,
                }
    except (KeyError, ValueError, zlib.error) as error:
        raise ValueError(
            f"{warc_dir}/{filename} cannot be indexed: {error!r}"
        ) from error


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: the (page_id, url) of the page that each row duplicates, or null.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks. The join key
    is salted so that heavily duplicated payloads are spread across all tasks.
    """
    is_large = F.length("payload") >= min_revisit_bytes
    content_hash = when(is_large, sha2("payload", 256))
    salted = pages.withColumns(
        {"content": content_hash, "lane": salt_key(pages, "page_id", "url")}
    )
    page_key = struct("page_id", "url")
    content_window = Window.partitionBy("content")
    originals = (
        salted.filter(is_large)
        .groupBy("content", "lane")
        .agg(
            F.max(F.max(page_key)).over(content_window).alias("original"),
            F.sum(count("*")).over(content_window).alias("copies"),
        )
        .filter("copies > 1")
    )
    joined = lookup(
        salted, materialize(originals, "originals"), ["content", "lane"], "left"
    )
    original = when(col("original") != page_key, col("original")).alias("original")
    return joined.select(*pages.columns, original)


@dataclass(frozen=True)
class WebArchive:
    """A directory with a capture index in ``index`` and WARC files in ``warc`` or at ``files``."""

    spark: SparkSession
    folder: str
    files: str | None = None

    @property
    def index(self) -> CaptureIndex:
        """The capture index, whose rows can be passed to ``read``."""
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def _files_folder(self) -> str:
        return qualify_path(self.spark, self.files or f"{self.folder}/warc").rstrip("/")

    def _require_new(self) -> None:
        if self.index.exists():
            raise FileExistsError(f"{self.folder} already holds an archive")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        """Write rows of ``page_id``, ``url`` and ``html`` to a new archive and index them.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
        (then URL; nulls sort lowest) is written as a response and the others as revisits. A null
        ``html`` becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null
        id is omitted from the header. Payloads have no size limit, and duplicate rows produce
        duplicate records. Other columns are ignored, and an empty input produces an empty archive.
        ``captured_at`` defaults to the current time.
        """
        self._require_new()
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        warc_dir = self._files_folder()
        date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
        timestamp = f"{capture_time:%Y%m%d%H%M%S}"

        def write_files(rows: Iterator[dict]) -> Iterator[dict]:
            for first_row in rows:
                with BlockWriter(warc_dir, ".warc.gz") as writer:
                    for page in chain([first_row], rows):
                        digest = hashlib.sha1(page["payload"]).hexdigest()
                        offset, length = writer.append(
                            _format_record(page, digest, date)
                        )
                        yield {
                            "timestamp": timestamp,
                            "page_id": page["page_id"],
                            "url": page["url"],
                            "record_type": (
                                "revisit" if page["original"] else "response"
                            ),
                            "digest": digest,
                            "filename": writer.name,
                            "offset": offset,
                            "length": length,
                        }
                        if writer.size >= file_bytes:
                            break

        normalized = pages.select(
            col("page_id").cast("bigint"),
            make_valid_utf8("url").alias("url"),
            coalesce("html", lit("")).cast("binary").alias("payload"),
        )
        captures = map_rows(
            _with_originals(normalized, min_revisit_bytes), write_files, CAPTURE_SCHEMA
        )
        self.index.write(materialize(captures, "captures"), block_lines)

    def index_files(self, block_lines: int = BLOCK_LINES) -> None:
        """Recursively index the response and revisit records of existing ``*.warc.gz`` files.

        The files may come from any crawler that uses per-record compression. Each is read by one
        task and never modified. A corrupt file fails the job with an error naming it, and no index
        is written. If there are no files, the index is empty.
        """
        self._require_new()
        warc_dir = self._files_folder()

        def scan_files(rows: Iterator[dict]) -> Iterator[dict]:
            for row in rows:
                yield from _read_captures(
                    warc_dir, row["path"].removeprefix(f"{warc_dir}/")
                )

        reader = self.spark.read.options(
            pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        captures = map_rows(
            reader.load(warc_dir, "binaryFile").select("path"),
            scan_files,
            CAPTURE_SCHEMA,
        )
        self.index.write(materialize(captures, "captures"), block_lines)

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the record for each capture by its byte range.

        The columns are ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to`` (a
        record id), ``digest`` (hex SHA-1, or null if the record has none) and ``payload`` (the raw
        HTTP body, or null for a revisit).
        """
        warc_dir = self._files_folder()

        def fetch_records(rows: Iterator[dict]) -> Iterator[dict]:
            for filename, file_rows in groupby(rows, itemgetter("filename")):
                with open_input(f"{warc_dir}/{filename}") as file:
                    for row in file_rows:
                        record = _parse_record(
                            read_block(file, row["offset"], row["length"])
                        )
                        yield {"url": row["url"], **record}

        locations = captures.select("url", "filename", "offset", "length")
        span_index = floor(col("offset") / _READ_SPAN_BYTES)
        # Set the partition count to prevent AQE coalescing: these small rows expand to full records.
        partitioned = locations.repartition(
            shuffle_partition_count(self.spark), "filename", span_index
        )
        return map_rows(
            partitioned.sortWithinPartitions("filename", "offset"),
            fetch_records,
            _RECORD_SCHEMA,
        )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``inherited_cols`` from each response to its revisits and add ``original_page_id``.

    These columns are null if the response is not in ``records``. The input is read several times.
    """
    responses = records.filter(col("record_type") == "response")
    originals = deduplicate_by_key(responses, ["record_id"]).select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("original_page_id"),
        *inherited_cols,
    )
    revisits = records.filter(col("record_type") == "revisit").drop(*inherited_cols)
    resolved = salted_lookup(revisits, originals, ["refers_to"], "record_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)
