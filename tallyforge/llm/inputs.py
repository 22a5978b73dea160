"""Table and tokenizer loaders for the named queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyforge.llm.bpe import ByteTokenizer
from tallyforge.llm.token_counts import WordTokenizer
from tallyforge.operators.partitioning import repartition_small_scan
from tallyforge.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs so that all cores are used."""
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_byte_tokenizer(tokenizer_dir: str | None = None) -> ByteTokenizer:
    """Load the multilingual byte-level BPE tokenizer, from ``$TOKENIZER_DIR`` by default."""
    return ByteTokenizer.load(
        _tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> WordTokenizer:
    """Load the BPE tokenizer with end-of-word markers, from ``$TOKENIZER_DIR`` by default."""
    return WordTokenizer.load(_tokenizer_path("word_bpe_49k.json", tokenizer_dir))
