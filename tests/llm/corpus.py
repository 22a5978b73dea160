"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tallyforge.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One TWO",
    "one two three",
    "one  two\nthree ",
    "Ünï cödé İstanbul ΟΔΟΣ Straße \u212a e\u0301 \U0001f600 漢字かな",
    "no\u00a0break\x1cfield\x85next\u2028line\x00nul",
    "it's they're we'll 'RE ''ve 12345 3.14 ?!",
    "a<|endoftext|>b !<|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "x" * 3000,
]

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Disable auto-broadcast and AQE so every join shuffles and Spark does not split hot keys itself.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}

_SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "ve", "on", "da", "shi", "pe", "ur", "na"]
_WORDS = [first + second for first in _SYLLABLES for second in ["", *_SYLLABLES]]


def prose(seed, words=80):
    """Generate Markov chain text in which each word has a few likely successors."""
    rng = random.Random(seed)
    word_index = rng.randrange(len(_WORDS))
    tokens = []
    for _ in range(words):
        offset = rng.randrange(3) if rng.random() < 0.6 else rng.randrange(len(_WORDS))
        word_index = (7 * word_index + offset) % len(_WORDS)
        tokens.append(_WORDS[word_index])
    return " ".join(tokens)


def tokenize_on_whitespace(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ]


def documents(spark, rows):
    """Build a (doc_id, text) DataFrame in up to 3 partitions; doc_id defaults to the row index."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def write_corpus(data_dir, **tables):
    """Write each table's tuples as Parquet; omitted columns are null and omitted tables empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row, strict=False)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), table_path(data_dir, name)
        )
    return str(data_dir)


def read_rows(data_dir, name):
    """Read a table from a data directory as a list of dictionaries."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()
