"""I/O for multi-member gzip files, which tasks write sequentially and read by byte range.

Spark's writers cannot report offsets, so tasks access these files through PyArrow filesystems
(local, HDFS, S3, GCS, Azure). Each task attempt writes to a unique file name. Only files referenced
by a table that Spark has committed are read, so orphan files from failed attempts are harmless.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_UNPACK_BATCH_ROWS = 64
_BATCH_ROWS = 4096
_BATCH_BYTES = 4 << 20
_DECOMPRESS_CHUNK_BYTES = 1 << 14
_READ_AHEAD_BYTES = 8 << 20


class Block(NamedTuple):
    """A gzip member's byte range, plus the leading bytes and size of its decompressed content."""

    offset: int
    length: int
    head: bytes
    size: int


def _resolve_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI returned by ``filesystem.qualify_path`` to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def open_input(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_location(uri)
    return filesystem.open_input_file(path)


def open_output(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, path = _resolve_location(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def read_block(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Decompress the gzip member in the given byte range and verify its checksum."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def scan_blocks(uri: str, head_bytes: int) -> Iterator[Block]:
    """Yield a ``Block`` per gzip member in one pass. Memory use does not depend on member size."""
    filesystem, path = _resolve_location(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=_READ_AHEAD_BYTES
    ) as file:
        position, pending = 0, b""
        while pending := pending or file.read(_DECOMPRESS_CHUNK_BYTES):
            decompressor, offset, head, size = (
                zlib.decompressobj(_GZIP_WBITS),
                position,
                b"",
                0,
            )
            while not decompressor.eof:
                if not (compressed := pending or file.read(_DECOMPRESS_CHUNK_BYTES)):
                    raise ValueError(
                        f"the file ends inside the gzip member at byte {offset}"
                    )
                content, pending = (
                    decompressor.decompress(compressed),
                    decompressor.unused_data,
                )
                head += content[: head_bytes - len(head)]
                size += len(content)
                position += len(compressed) - len(pending)
            yield Block(offset, position - offset, head, size)


class BlockWriter(AbstractContextManager):
    """Writes gzip members to a new file in ``folder``. Its ``name`` is unique per task attempt."""

    def __init__(self, folder: str, suffix: str, level: int = 4):
        self.name = f"{uuid4().hex}{suffix}"
        self.size = 0
        self._level = level
        self._file = open_output(f"{folder}/{self.name}")

    def append(self, content: bytes) -> tuple[int, int]:
        """Write one gzip member and return its offset and compressed length."""
        length = self._file.write(zlib.compress(content, self._level, _GZIP_WBITS))
        self.size += length
        return self.size - length, length

    def __exit__(self, *error) -> None:
        self._file.close()


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through a generator, which can keep a file open across rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _UNPACK_BATCH_ROWS):
                yield from batch.slice(start, _UNPACK_BATCH_ROWS).to_pylist()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_bytes = [], 0
        for row in transform(iter_rows(batches)):
            buffered_rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row.values() if isinstance(value, bytes)
            )
            if buffered_bytes >= _BATCH_BYTES or len(buffered_rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)
