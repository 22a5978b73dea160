"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each feature is a hashed n-gram count multiplied by its log-count ratio between toxic and non-toxic
texts (Wang and Manning, 2012). This scaling regularizes discriminative n-grams lightly and the rest
heavily. Counts are capped at a few occurrences, so repeated insults score higher than a single one
while text length alone has little effect.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if

from tallyforge.llm.arrays import list_array, row_sums
from tallyforge.llm.summaries import bounded_sample, count_buckets
from tallyforge.llm.texts import clean_text, code_points, map_texts
from tallyforge.sources.scratch import materialize

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000
MAX_FEATURES = 16_384

_NGRAM_LENGTHS = range(3, 6)
_SATURATION = 4
_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 17
_STRETCH = 1 << 18
_ROWS_PER_FITTING_TASK = 10_000


def _hash_char_ngrams(characters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the hash buckets of its n-grams, indexed by start position."""
    hashes = characters * _HASH_MULTIPLIER
    for length in range(2, _NGRAM_LENGTHS.stop):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + characters[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            yield length, hashes >> (32 - _BUCKET_BITS)


def _extract_ngram_buckets(
    texts: pa.Array, bucket_mask: np.ndarray, repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets selected by ``bucket_mask`` and each text's offsets into them.

    A bucket appears at most ``repeats`` times per text. The cap is applied after every chunk of
    characters to bound memory use on long texts.
    """
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    characters, text_offsets = code_points(padded)
    pairs = np.zeros(0, np.int64)
    for offset in range(0, len(characters), _STRETCH):
        pair_arrays = [pairs]
        for length, buckets in _hash_char_ngrams(
            characters[offset : offset + _STRETCH + _NGRAM_LENGTHS.stop]
        ):
            starts = np.flatnonzero(bucket_mask.take(buckets[:_STRETCH]))
            text_indices = np.searchsorted(text_offsets, offset + starts, "right") - 1
            is_within_text = offset + starts + length <= text_offsets[text_indices + 1]
            pair_arrays.append(
                (text_indices << _BUCKET_BITS | buckets[starts])[is_within_text]
            )
        pairs = np.sort(np.concatenate(pair_arrays))
        pairs = np.append(
            pairs[:repeats], pairs[repeats:][pairs[repeats:] != pairs[:-repeats]]
        )
    return pairs % _BUCKETS, np.searchsorted(
        pairs, np.arange(len(texts) + 1) << _BUCKET_BITS
    )


def log_count_ratios(examples: DataFrame, smoothing: float = 10.0) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in texts labelled 1 versus 0.

    Each bucket gets ``smoothing`` pseudocounts, split between the classes in proportion to their
    total counts, so a rare n-gram has a log ratio near 0 regardless of class imbalance.
    """

    def extract_labelled_buckets(batch: pa.RecordBatch) -> np.ndarray:
        buckets, offsets = _extract_ngram_buckets(
            batch["text"], np.ones(_BUCKETS, bool), 1
        )
        return buckets + np.repeat(
            batch["label"].to_numpy() * _BUCKETS, np.diff(offsets)
        )

    counts = count_buckets(examples, extract_labelled_buckets, 2 * _BUCKETS).reshape(
        2, _BUCKETS
    )
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(_BUCKETS)
    non_toxic_freqs, toxic_freqs = counts / totals + smoothing / totals.sum()
    return np.log(toxic_freqs / non_toxic_freqs)


def _scaled_features(examples: DataFrame, scales: np.ndarray) -> DataFrame:
    """Return each example's ``label`` and scaled ``features``, omitting zero-scale buckets."""
    bucket_mask = scales != 0

    def extract_bucket_tokens(texts: pa.Array) -> pa.Array:
        buckets, offsets = _extract_ngram_buckets(texts, bucket_mask, _SATURATION)
        return list_array(pa.array(buckets).cast(pa.string()), offsets)

    tokens = map_texts(
        "text", extract_bucket_tokens, "array<string>", _SLICE_BYTES
    ).alias("buckets")
    tokenized = materialize(examples.select("label", tokens), "toxicity-features")
    vocabulary = np.flatnonzero(bucket_mask).astype(str).tolist()
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "buckets", "flags")
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(scales[bucket_mask]),
        inputCol="flags",
        outputCol="features",
    )
    return scaler.transform(vectorizer.transform(tokenized)).select("label", "features")


def build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Build (text, label) examples by broadcast-joining at most ``max_rows`` distinct label rows.

    Labels other than 0 or 1, and labels with a null or unmatched key, are dropped.
    """
    label_df = labels.select(
        col(key).alias("key"), col(label).cast("int").alias("label")
    )
    sample = bounded_sample(
        label_df.filter("key IS NOT NULL AND label IN (0, 1)"), max_rows
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    return texts.join(broadcast(sample), "key").select("text", "label")


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one log-odds weight per n-gram bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, examples: DataFrame, max_features: int = MAX_FEATURES, penalty: float = 2.0
    ) -> "ToxicityModel":
        """Fit the model on rows of ``text`` and ``label`` (0 or 1). The input is read three times.

        The features are the ``max_features`` buckets with the largest absolute log-count ratios.
        ``penalty`` is the elastic-net strength relative to the summed loss. If either class has no
        text, the model predicts the smoothed positive rate: (positives + 0.5) / (rows + 2).
        """
        examples = examples.select(clean_text("text").alias("text"), "label")
        row_count, toxic_count = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        scales = log_count_ratios(examples)
        scales[np.argsort(-np.abs(scales), kind="stable")[max_features:]] = 0
        if not scales.any():
            return cls(
                scales, math.log((toxic_count + 0.5) / (row_count - toxic_count + 1.5))
            )
        regression = LogisticRegression(
            regParam=penalty / row_count,
            elasticNetParam=0.5,
            standardization=False,
            maxIter=40,
        )
        num_partitions = math.ceil(row_count / _ROWS_PER_FITTING_TASK)
        model = regression.fit(
            _scaled_features(examples, scales).coalesce(num_partitions)
        )
        scales[scales != 0] *= model.coefficients.toArray()
        return cls(scales, model.intercept)

    def probability(self, text: str = "text") -> Column:
        """Return a column with the probability that each text as a whole is toxic."""
        active_buckets = np.flatnonzero(self.weights)
        bucket_mask = self.weights != 0
        weights = self.weights[active_buckets]
        intercept = self.intercept

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            buckets, offsets = _extract_ngram_buckets(texts, bucket_mask, _SATURATION)
            log_odds = intercept + row_sums(
                weights[np.searchsorted(active_buckets, buckets)], offsets
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return map_texts(text, predict_probabilities, "double", _SLICE_BYTES)

    def score(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold, otherwise 0).

        The score depends only on the full, untruncated text, so duplicates get the same score. Null
        and empty texts are scored from the intercept alone. Existing columns with these names are
        overwritten, and an empty input gives an empty result.
        """
        scored = docs.withColumn("score", self.probability(text))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
