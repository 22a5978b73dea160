"""Corpus CLI commands. Each reads Parquet paths, and its parameters define its CLI arguments."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyforge.cli import add_commands, run_command
from tallyforge.llm import (
    bpe,
    language_model,
    pii,
    quality,
    search,
    simhash,
    token_counts,
    toxicity,
)
from tallyforge.llm.decontamination import WINDOW_WORDS, find_contamination
from tallyforge.llm.pii_examples import generate_synthetic_examples
from tallyforge.llm.warc import WebArchive


def deduplicate(
    spark: SparkSession, documents: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Remove near-duplicate documents, keeping one per cluster."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(documents), max_distance=max_distance
    )


def mask(
    spark: SparkSession, documents: str, annotated: str | None = None
) -> DataFrame:
    """Mask PII with a tagger trained on --annotated texts, or on synthetic examples by default."""
    docs_df = spark.read.parquet(documents)
    train_df = (
        spark.read.parquet(annotated)
        if annotated
        else generate_synthetic_examples(docs_df)
    )
    return pii.mask_pii(docs_df, pii.Tagger.fit(train_df))


def resample(
    spark: SparkSession,
    documents: str,
    target: str,
    count: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Select documents that resemble a target corpus using importance resampling."""
    docs_df = spark.read.parquet(documents)
    model = quality.ImportanceModel.fit(spark.read.parquet(target), docs_df)
    return (
        quality.Resampling(docs_df, model, seed=seed)
        .top(count)
        .filter("selected")
        .drop("selected")
    )


def perplexity(
    spark: SparkSession,
    documents: str,
    training: str,
    order: int = language_model.ORDER,
) -> DataFrame:
    """Score documents with an n-gram model fitted on a training corpus."""
    docs_df, train_df = (
        spark.read.parquet(path).select(
            "doc_id", "text", lit(is_training).alias("learn")
        )
        for path, is_training in ((documents, False), (training, True))
    )
    corpus = language_model.score_corpus(
        docs_df.union(train_df), col("learn"), order=order
    )
    return corpus.scores.filter(~col("training")).drop("training")


def rate_toxicity(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Add each document's toxicity probability, using a model trained on the labeled documents."""
    docs_df = spark.read.parquet(documents)
    train_df = toxicity.build_training_examples(docs_df, spark.read.parquet(labels))
    return toxicity.ToxicityModel.fit(train_df).score(docs_df)


def nearest(
    spark: SparkSession, queries: str, candidates: str, count: int = 10
) -> DataFrame:
    """Find the candidate embeddings that have the highest inner product with each query."""
    vector = search.quantize_vector("embedding")
    input_dfs = (
        spark.read.parquet(path).withColumn("vector", vector)
        for path in (queries, candidates)
    )
    return search.top_inner_products(*input_dfs, k=count)


def archive(spark: SparkSession, pages: str, folder: str) -> DataFrame:
    """Write web pages as indexed WARC files in a new folder, and list their captures."""
    pages_df = spark.read.parquet(pages)
    web_archive = WebArchive(spark, folder)
    web_archive.write(pages_df)
    return web_archive.index.captures_of(pages_df)


def index_crawl(spark: SparkSession, files: str, folder: str) -> DataFrame:
    """Index existing WARC files in a new folder, and list the key range of each shard."""
    crawl = WebArchive(spark, folder, files)
    crawl.index_files()
    return crawl.index.shards()


def fetch(
    spark: SparkSession, folder: str, domain: str, files: str | None = None
) -> DataFrame:
    """Read the records of a domain and its subdomains from an archive, or from indexed --files."""
    crawl = WebArchive(spark, folder, files)
    return crawl.read(
        crawl.index.captures_under(spark.createDataFrame([(domain,)], ["domain"]))
    )


def encode(spark: SparkSession, documents: str, ranks_file: str) -> DataFrame:
    """Add byte-level BPE token IDs to each document, using a tiktoken ranks file."""
    return bpe.encode(spark.read.parquet(documents), bpe.ByteTokenizer.load(ranks_file))


def find_leaks(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Detect contamination by flagging the words in each document that match a benchmark passage."""
    docs_df = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    return find_contamination(docs_df, benchmark_df, window_words=window_words)


def truncate(
    spark: SparkSession, documents: str, tokenizer_file: str, budget: int = 2048
) -> DataFrame:
    """Truncate each text to the longest prefix within a token budget, and add its token count."""
    tokenizer = token_counts.WordTokenizer.load(tokenizer_file)
    counts_df = token_counts.count_tokens(spark.read.parquet(documents), tokenizer)
    count = token_counts.tokens_in_prefix(token_counts.longest_prefix_within(budget))
    truncated_df = counts_df.withColumns(
        {"text": token_counts.truncate_to_budget(budget), "n_tokens": count}
    )
    return truncated_df.drop("prefix_tokens")


COMMANDS = (
    deduplicate,
    mask,
    resample,
    perplexity,
    rate_toxicity,
    nearest,
    archive,
    index_crawl,
    fetch,
    encode,
    find_leaks,
    truncate,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the CLI arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="tallyforge.llm")
    add_commands(parser.add_subparsers(required=True, metavar="COMMAND"), COMMANDS)
    run_command(**vars(parser.parse_args(argv)))
