"""Data selection with importance resampling (DSIR; Xie et al., 2023).

Two generative models, each a bag of hashed unigrams and bigrams, describe the target text and the
raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and keeping the top k samples k documents without replacement, with
probability proportional to weight. The text column is never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, shiftrightunsigned, xxhash64

from tallyforge.llm.arrays import combine_hashes, row_sums
from tallyforge.llm.summaries import bounded_sample, count_buckets, kth_largest
from tallyforge.llm.texts import (
    clean_text,
    hashed_vocabulary,
    map_texts,
    split_words,
    build_byte_classes,
)
from tallyforge.sources.scratch import materialize

NUM_BUCKETS = 1 << 18
EXAMPLE_TOKENS = 128
MAX_LABELS = 100_000
FALSE_REJECTION_COST = 4.0

# A token is a run of letters and digits, or a run of punctuation.
_TOKEN_CLASSES = build_byte_classes(rb"[0-9a-z_\x80-\xFF]", rb"[^\x20\x09-\x0D]")


def _hash_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and text offsets."""
    words, offsets = split_words(texts, _TOKEN_CLASSES)
    hashes, indices = hashed_vocabulary(words)
    tokens = hashes[indices]
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[offsets[offsets < len(tokens)]] = 0
    ngrams = np.stack([tokens, combine_hashes(prev_tokens, tokens)])
    return ((ngrams >> 32) * buckets >> 32).view(np.int64), offsets


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of the target distribution to the raw distribution."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        text: str = "text",
        buckets: int = NUM_BUCKETS,
        smoothing: float = 100.0,
    ) -> "ImportanceModel":
        """Fit the model from feature counts over all rows of both DataFrames.

        Both models get the same additive smoothing, equivalent to ``smoothing`` raw occurrences
        per bucket, so rare buckets have a ratio near 1. If either DataFrame has no tokens, every
        ratio is 1.
        """

        def count_features(df: DataFrame) -> np.ndarray:
            texts = df.select(clean_text(text).alias("text"))
            return count_buckets(
                texts,
                lambda batch: _hash_ngram_features(batch["text"], buckets)[0].ravel(),
                buckets,
            )

        target_counts = count_features(target)
        raw_counts = count_features(raw)
        if not target_counts.any():
            return cls(np.zeros(buckets))
        scaled_counts = target_counts * (raw_counts.sum() / target_counts.sum())
        return cls(np.log((scaled_counts + smoothing) / (raw_counts + smoothing)))

    def log_weight(
        self, text: str = "text", example_tokens: int = EXAMPLE_TOKENS
    ) -> Column:
        """Return the log importance weight of the full text, or 0 if it is null or has no tokens.

        The method assumes fixed-length examples, so the sum over a longer text is normalized to
        ``example_tokens``. Otherwise length alone would push long texts to both extremes.
        """

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            features, offsets = _hash_ngram_features(texts, len(self.log_ratios))
            sums = row_sums(self.log_ratios[features].sum(axis=0), offsets)
            return pa.array(sums / np.maximum(np.diff(offsets) / example_tokens, 1))

        return map_texts(text, compute_log_weights, "double")


class Resampling:
    """A Gumbel top-k sampler over weighted documents, reusable for any sample size.

    ``keys`` is a materialized table of each row's ``key``, ``log_weight`` and ``gumbel_key``. The
    noise is derived from a hash of the key and text, so it is deterministic across task retries.
    """

    def __init__(
        self,
        docs: DataFrame,
        model: ImportanceModel,
        key: str = "doc_id",
        text: str = "text",
        seed: int = 0,
    ):
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), key, text), 12) + 0.5
        ) / 2.0**52
        weighted_docs = docs.withColumn("log_weight", model.log_weight(text))
        self._rows = weighted_docs.withColumn(
            "gumbel_key", col("log_weight") - log(-log(uniform))
        )
        keys = self._rows.select(col(key).alias("key"), "log_weight", "gumbel_key")
        self.keys = materialize(keys, "gumbel-keys")

    def top(self, k: int) -> DataFrame:
        """Return all rows with ``log_weight``, ``gumbel_key`` and a top-k ``selected`` flag.

        Long texts are scored in full, and null or empty texts have a log weight of 0. Rows with the
        same key and text tie and are selected together, which is the only way to exceed k. Null
        keys are treated like any other key. Existing columns with these names are replaced, and
        empty input gives empty output.
        """
        if k <= 0 or k >= self.keys.count():
            return self._rows.withColumn("selected", lit(k > 0))
        # Recomputing the weights is cheaper than shuffling the texts to join them to their keys.
        # The threshold is the midpoint between two Gumbel keys, so floating-point differences on
        # recomputation cannot move a row across it.
        gumbel_key = col("gumbel_key")
        min_selected = kth_largest(self.keys, "gumbel_key", k)
        max_rejected = (
            self.keys.filter(gumbel_key < min_selected)
            .agg(F.max(gumbel_key))
            .first()[0]
        )
        threshold = (
            -math.inf if max_rejected is None else (min_selected + max_rejected) / 2
        )
        return self._rows.withColumn("selected", gumbel_key > threshold)


def _find_rejection_threshold(labelled: pa.Table, false_rejection_cost: float) -> float:
    """Return the inclusive log weight cutoff that maximizes gain, at 1 per correct rejection."""
    weights, inverse = np.unique(labelled["log_weight"].to_numpy(), return_inverse=True)
    gains = np.bincount(
        inverse, np.where(labelled["good"].to_numpy(), -false_rejection_cost, 1)
    )
    return float(np.append(-np.inf, weights)[np.append(0, gains).cumsum().argmax()])


def resample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_labels: int = MAX_LABELS,
    false_rejection_cost: float = FALSE_REJECTION_COST,
) -> DataFrame:
    """Resample a corpus using its documents labelled 1 as the target; see ``Resampling.top``.

    At most ``max_labels`` labels are used, which bounds the broadcast size. The target model is fit
    on the positive documents and the raw model on all documents. The labels also determine the
    weight threshold that best separates the classes, and k is the number of documents above it.

    Null labels are ignored. If either class is missing, every document is selected.
    """
    label_sample = labels.select(
        col(key).alias("key"), (col(label).cast("int") == 1).alias("good")
    )
    label_sample = broadcast(
        materialize(bounded_sample(label_sample.dropna(), max_labels), "quality-labels")
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    model = ImportanceModel.fit(
        texts.join(label_sample.filter("good"), "key", "left_semi"), texts
    )
    resampling = Resampling(docs, model, key, text)
    labelled = bounded_sample(
        resampling.keys.join(label_sample, "key"), max_labels
    ).toArrow()
    above_threshold = col("log_weight") > _find_rejection_threshold(
        labelled, false_rejection_cost
    )
    k = resampling.keys.filter(
        above_threshold | lit(not model.log_ratios.any())
    ).count()
    return resampling.top(k)
