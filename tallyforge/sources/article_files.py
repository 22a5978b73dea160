"""Read and write directories of XML article exports, with files of any size.

All files go through the same parser, so results do not depend on file size. Small files are parsed
whole. Large files are first split into small documents that are distributed across executors; only
articles or comments that span a chunk boundary are reassembled. Files that declare entities are
split like large files, so that the entity expansion limit always applies per chunk.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    make_valid_utf8,
    sort_array,
    split,
    struct,
)

from tallyforge.operators.joins import lookup
from tallyforge.operators.ordered import OrderedGroups
from tallyforge.sources import xml_cuts
from tallyforge.sources.article_xml import extract_articles, parse_exports
from tallyforge.sources.scratch import materialize
from tallyforge.sources.xml_entities import has_declarations

WHOLE_FILE_BYTES = 32 * 1024 * 1024
CHUNK_CHARACTERS = 1024 * 1024

_CHUNK_KEY_COLUMNS = ["file_path", "block", "number"]
_CHUNK_KEY_SCHEMA = "file_path string, block bigint, number bigint"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _build_chunks(segments: DataFrame, chunk_size: int) -> DataFrame:
    """Concatenate the segments of each file block, in order, into numbered chunks."""

    def concat_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_path, block), rows in groupby(
            _rows(batches), itemgetter("file_path", "block")
        ):
            chunks = xml_cuts.build_chunks(
                map(itemgetter("piece"), rows), block == 0, chunk_size
            )
            for chunk_index, chunk in enumerate(chunks):
                chunk_key = {
                    "file_path": file_path,
                    "block": block,
                    "number": chunk_index,
                }
                yield pa.RecordBatch.from_pylist([chunk_key | chunk])

    return segments.mapInArrow(
        concat_segments,
        f"{_CHUNK_KEY_SCHEMA}, text string, effects string, prolog string",
    )


def _resolve_chunk_starts(notes: pa.Table) -> pa.Table:
    notes = notes.sort_by([(name, "ascending") for name in _CHUNK_KEY_COLUMNS])
    states = xml_cuts.resolve_start_states(notes["effects"].to_pylist()) or []
    chunk_starts = notes.select(_CHUNK_KEY_COLUMNS)[: len(states)].append_column(
        "start", pa.array(states, pa.string())
    )
    return chunk_starts.append_column(
        "prolog", pa.repeat(notes["prolog"][0], len(states))
    )


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        chunk_key = {column: row[column] for column in _CHUNK_KEY_COLUMNS}
        fragments = xml_cuts.split_chunk(row["text"], row["start"], row["prolog"])
        for part, (text, opens, closes) in enumerate(fragments):
            fragment = {
                "part": part,
                "xml_text": text,
                "opens": opens,
                "whole": opens and closes,
            }
            yield pa.RecordBatch.from_pylist([chunk_key | fragment])


def _split_large_files(segments: DataFrame, chunk_characters: int) -> DataFrame:
    """Split files into small XML documents, returned as ``file_path`` and ``xml_text`` rows.

    A file is well-formed if all of its documents are.
    """
    chunks = materialize(_build_chunks(segments, chunk_characters), "export-chunks")
    by_file = chunks.drop("text").groupBy("file_path")
    start_states = by_file.applyInArrow(
        _resolve_chunk_starts, f"{_CHUNK_KEY_SCHEMA}, start string, prolog string"
    )
    chunks_with_state = chunks.select(*_CHUNK_KEY_COLUMNS, "text").join(
        materialize(start_states, "chunk-starts"), _CHUNK_KEY_COLUMNS
    )
    schema = f"{_CHUNK_KEY_SCHEMA}, part bigint, xml_text string, opens boolean, whole boolean"
    fragments = materialize(
        chunks_with_state.mapInArrow(_split_into_fragments, schema), "export-fragments"
    )

    sort_columns = ["block", "number", "part"]
    sorted_fragments = sort_array(collect_list(struct(*sort_columns, "xml_text")))
    reassembled = (
        OrderedGroups.of(fragments.filter(~col("whole")), ["file_path"], sort_columns)
        .with_running_sum("document", col("opens").cast("int"))
        .rows.groupBy("file_path", "document")
        .agg(array_join(sorted_fragments["xml_text"], "").alias("xml_text"))
    )
    return (
        fragments.filter("whole")
        .select("file_path", "xml_text")
        .union(reassembled.drop("document"))
    )


def read_export_files(
    spark: SparkSession,
    path: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Read the XML files under ``path`` as documents in an ``xml_text`` column.

    A file larger than ``whole_file_bytes`` is never loaded into memory whole. It yields several
    documents, or none if it is malformed. A file that declares entities and exceeds one chunk is
    split the same way. Splitting and validating these files runs eagerly.
    """
    file_size = col("_metadata.file_size")
    text = make_valid_utf8("value")
    metadata_columns = ["_metadata.file_path", "_metadata.file_block_start"]
    is_small = file_size <= whole_file_bytes
    exceeds_chunk = file_size > chunk_characters
    needs_split = exceeds_chunk & has_declarations(col("value"))
    whole_files = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    small_files = whole_files.filter(~needs_split)
    entity_files = whole_files.filter(needs_split)
    segments = (
        spark.read.text(path, lineSep=xml_cuts.PAGE_START, recursiveFileLookup=True)
        .filter(~is_small)
        .select(text, *metadata_columns)
        .union(
            entity_files.select(
                explode(split(text, xml_cuts.PAGE_START)), *metadata_columns
            )
        )
        .toDF("piece", "file_path", "block")
    )
    if segments.isEmpty():
        return small_files.toDF("xml_text")
    documents = _split_large_files(segments, chunk_characters)
    malformed_files = (
        parse_exports(documents)
        .filter(~col("well_formed"))
        .select("file_path")
        .distinct()
    )
    valid_documents = lookup(
        documents,
        materialize(malformed_files, "faulty-exports"),
        ["file_path"],
        "left_anti",
    )
    return valid_documents.select("xml_text").union(small_files)


def read_article_files(
    spark: SparkSession,
    path: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Read one row per article from well-formed XML files. See ``read_export_files``."""
    return extract_articles(
        read_export_files(spark, path, whole_file_bytes, chunk_characters)
    )


def write_export_files(exports: DataFrame, output_dir: str) -> None:
    """Write each export row as a separate file in a new directory."""
    exports.select("xml_text").write.option("maxRecordsPerFile", 1).text(output_dir)
