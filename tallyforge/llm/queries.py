"""Queries that run each corpus operator on a data directory and return compact per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tallyforge.llm import bpe, pii, quality, search, simhash, toxicity
from tallyforge.llm.decontamination import find_contamination
from tallyforge.llm.inputs import (
    load_byte_tokenizer,
    read_corpus_table,
    documents,
    load_word_tokenizer,
)
from tallyforge.llm.language_model import score_corpus
from tallyforge.llm.pii_examples import generate_synthetic_examples
from tallyforge.llm.pii_patterns import PII_KINDS
from tallyforge.llm.token_counts import count_tokens
from tallyforge.llm.warc import WebArchive, resolve_revisits
from tallyforge.sources.scratch import materialize, allocate_scratch_dir

CONTEXT_TOKENS = 2048


def _is_held_out(num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern-matched ones."""
    docs = documents(spark, data_dir)
    detections = pii.detect_pii(docs, pii.Tagger.fit(generate_synthetic_examples(docs)))
    pattern_spans = F.filter("pii_spans", lambda span: span.by_pattern)

    def count_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted)

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and selection flags, using high-quality documents as the target."""
    docs = documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    resampled = quality.resample_by_labels(docs, labels)
    return resampled.select("doc_id", "log_weight", "gumbel_key", "selected")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on six of seven folds."""
    scores = score_corpus(documents(spark, data_dir), ~_is_held_out(7)).scores
    return scores.select(
        "doc_id",
        (~col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on three of four folds."""
    docs = documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = _is_held_out(4)
    model = toxicity.ToxicityModel.fit(
        toxicity.build_training_examples(docs, labels.filter(~held_out))
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize_vector("embedding").alias("vector")
    )
    return search.top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, read them back through the URL index and return record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = WebArchive(spark, allocate_scratch_dir(spark, "web-archive"))
    archive.write(pages)
    records = archive.read(archive.index.captures_of(pages))
    payload_stats = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    metadata = records.withColumns(payload_stats).drop("payload", "url", "digest")
    return resolve_revisits(
        materialize(metadata, "records"), list(payload_stats)
    ).select(
        "page_id",
        *payload_stats,
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of both outputs."""
    tokenizer = load_byte_tokenizer()
    return bpe.encode(documents(spark, data_dir), tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2(bpe.pack_token_ids(), 256).alias("ids_sha256"),
        sha2(bpe.decode_tokens(tokenizer), 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs = documents(spark, data_dir)
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(docs.select("doc_id", "text"), items).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    return count_tokens(documents(spark, data_dir), load_word_tokenizer()).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
