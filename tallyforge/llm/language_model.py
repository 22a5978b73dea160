"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. The weights are bucketed by the longest observed context and the log2 of its count.
They are fitted by expectation-maximization (EM) on a held-out split of the training documents,
using n-gram counts from the retained split. Scoring then uses the full training counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, size, when, xxhash64

from tallyforge.llm.arrays import row_sums
from tallyforge.llm.ngram_counts import (
    CHUNK_BYTES,
    FAN_OUT,
    Chunk,
    DataSplit,
    materialize_chunks,
    materialize_counts,
)
from tallyforge.llm.texts import clean_text

ORDER = 3
HELD_OUT_ONE_IN = 10

_FREQUENCY_CLASSES = 48
# Held-out events are grouped by their probability estimates, quantized in log2 steps of 0.5.
_QUANTIZATION_LEVELS = np.append(2 ** (-np.arange(96) / 2), 0)
_EM_MAX_ITERATIONS = 200
_EM_TOLERANCE = 1e-5


class _CorpusStats(NamedTuple):
    """Document count, token count and vocabulary size of the data used for the n-gram counts."""

    documents: int
    tokens: int
    vocabulary: int


def _estimate_probabilities(
    chunk: Chunk, counts: list[np.ndarray], stats: _CorpusStats
):
    """Return each token's bucket and its uniform and per-order maximum-likelihood probabilities.

    Every token but the last has a successor, so an n-gram's context count equals the count of the
    (n-1)-gram that ends one token earlier.
    """
    context_counts = [np.full(len(counts[0]), stats.tokens)]
    context_counts += [
        chunk.before(lower_counts, stats.documents) for lower_counts in counts[:-1]
    ]
    probs = np.full((len(counts) + 1, len(counts[0])), 1 / (stats.vocabulary + 1))
    buckets = np.zeros(len(counts[0]), np.int64)
    for order, (count, context_count) in enumerate(
        zip(counts, context_counts, strict=True), 1
    ):
        np.divide(count, np.maximum(context_count, 1), out=probs[order])
        freq_class = (
            np.minimum(np.frexp(context_count)[1], _FREQUENCY_CLASSES) - 1
            if order > 1
            else 0
        )
        buckets = np.where(
            context_count > 0, order * _FREQUENCY_CLASSES + freq_class, buckets
        )
    return buckets, probs


def fit_mixture_weights(probs: np.ndarray, event_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM.

    ``probs`` has one row per component and one column per event, and ``event_counts`` gives how
    often each event was observed. A pseudocount of one per component keeps every weight positive.
    """
    weights = np.full(len(probs), 1 / len(probs))
    for _ in range(_EM_MAX_ITERATIONS):
        expected_counts = weights * (probs @ (event_counts / (weights @ probs))) + 1
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _fit_interpolation_weights(
    held_out_df: DataFrame, order: int, retained_stats: _CorpusStats
) -> np.ndarray:
    """Fit per-bucket weights for the uniform distribution and each n-gram order.

    A bucket's histogram has at most one row per combination of quantization levels, regardless of
    corpus size.
    """
    shape = (
        (order + 1) * _FREQUENCY_CLASSES,
        *[len(_QUANTIZATION_LEVELS)] * (order + 1),
    )

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in Chunk.all_of(batches):
            counts = [chunk.counts(n, retained=True) for n in range(1, order + 1)]
            buckets, probs = _estimate_probabilities(chunk, counts, retained_stats)
            levels = np.rint(
                -2 * np.log2(np.maximum(probs, _QUANTIZATION_LEVELS[-2]))
            ).astype(np.int64)
            cells = np.ravel_multi_index((buckets, *(levels + (probs == 0))), shape)
            yield pa.record_batch(
                [*np.unique(cells, return_counts=True)], ["cell", "events"]
            )

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("cell")
        buckets, *levels = np.unravel_index(histogram["cell"].to_numpy(), shape)
        active_levels = np.array(levels[: buckets[0] // _FREQUENCY_CLASSES + 1])
        weights = fit_mixture_weights(
            _QUANTIZATION_LEVELS[active_levels], histogram["events"].to_numpy()
        )
        return pa.table({"bucket": buckets[:1], "weights": [weights]})

    fitted_weights = dict(
        held_out_df.mapInArrow(count_events, "cell bigint, events bigint")
        .groupBy("cell")
        .agg(F.sum("events").alias("events"))
        .groupBy(expr(f"cell DIV {np.prod(shape[1:])}"))
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
        .collect()
    )
    weight_table = np.zeros((shape[0], order + 1))
    for bucket, weights in enumerate(weight_table):
        max_order = bucket // _FREQUENCY_CLASSES
        candidates = [
            b for b in sorted(fitted_weights) if b // _FREQUENCY_CLASSES == max_order
        ]
        nearest_bucket = min(candidates, key=lambda b: abs(b - bucket), default=None)
        weights[: max_order + 1] = fitted_weights.get(
            nearest_bucket, 1 / (max_order + 1)
        )
    return weight_table


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and interpolation weights.

    ``weights`` is indexed by highest observed order, frequency class and component order.
    """

    scores: DataFrame
    weights: np.ndarray


def _score_chunks(
    chunks_df: DataFrame, weights: np.ndarray, stats: _CorpusStats
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, keys in zip(Chunk.all_of([batch]), batch["keys"], strict=True):
                counts = [chunk.counts(n) for n in range(1, weights.shape[1])]
                offsets = chunk.bounds
                buckets, probs = _estimate_probabilities(chunk, counts, stats)
                mixture_probs = sum(
                    map(np.multiply, (column[buckets] for column in weights.T), probs)
                )
                unigram_probs = (counts[0] + 1) / (stats.tokens + stats.vocabulary + 1)
                yield pa.record_batch(
                    {
                        "key": keys.values,
                        "training": np.full(
                            len(keys), chunk.row["part"] != DataSplit.UNCOUNTED
                        ),
                        "n_tokens": np.diff(offsets),
                        "n_known": row_sums(counts[0] > 0, offsets).astype(np.int64),
                        "train_tokens": np.full(len(keys), stats.tokens),
                        "unigram_score": row_sums(np.log10(unigram_probs), offsets),
                        "score": row_sums(np.log10(mixture_probs), offsets),
                    }
                )

    schema = (
        f"key {chunks_df.schema['keys'].dataType.elementType.simpleString()}, training boolean, "
        "n_tokens bigint, n_known bigint, train_tokens bigint, unigram_score double, score double"
    )
    return chunks_df.mapInArrow(score_batches, schema)


def score_corpus(
    docs_df: DataFrame,
    is_training: Column,
    key_col: str = "doc_id",
    text_col: str = "text",
    order: int = ORDER,
    chunk_bytes: int = CHUNK_BYTES,
    fan_out: int = FAN_OUT,
) -> ScoredCorpus:
    """Train on the documents where ``is_training`` is true, then score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Each output
    row has the key, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``unigram_score`` (log10 probability under an add-one unigram baseline),
    ``score`` (log10 probability under the model) and ``perplexity``. All out-of-vocabulary words
    share one probability.

    Texts are never truncated, and a null or empty text is just the end token. Duplicate rows are
    counted and scored separately, null keys are preserved, and a null ``is_training`` is treated as
    false. Without training documents every score is 0. Other columns are ignored, and empty input
    returns no rows. ``chunk_bytes`` and ``fan_out`` tune the shuffles and do not affect the scores.
    """
    if not 1 <= order <= 4:
        raise ValueError(f"the order must lie from 1 to 4, not {order}")
    is_held_out = pmod(xxhash64(key_col, text_col), lit(HELD_OUT_ONE_IN)) == 0
    train_split = when(is_held_out, DataSplit.DELETED.value).otherwise(
        DataSplit.RETAINED.value
    )
    split = when(is_training, train_split).otherwise(DataSplit.UNCOUNTED.value)
    input_df = docs_df.select(key_col, clean_text(text_col), split).toDF(
        "key", "text", "part"
    )
    chunks_df = materialize_chunks(input_df, chunk_bytes)

    split_sizes = np.zeros((len(DataSplit), 2), np.int64)
    for row in (
        chunks_df.groupBy("part").agg(F.sum(size("lengths")), F.sum("size")).collect()
    ):
        split_sizes[row.part] = row[1:]
    retained_sizes, train_sizes, (_, total_tokens) = split_sizes.cumsum(axis=0).tolist()
    counts = {
        n: materialize_counts(chunks_df, n, total_tokens, fan_out)
        for n in range(order, 0, -1)
    }
    vocab_size = counts[1].agg(F.sum("distinct")).first()[0] or 0

    held_out_df = chunks_df.filter(col("part") == DataSplit.DELETED.value)
    corpus_df = chunks_df
    for n, counts_df in counts.items():
        held_out_df = held_out_df.join(
            counts_df.select("chunk", f"retained_{n}").hint("merge"), "chunk"
        )
        corpus_df = corpus_df.join(
            counts_df.select("chunk", f"counts_{n}").hint("merge"), "chunk"
        )
    weights = _fit_interpolation_weights(
        held_out_df, order, _CorpusStats(*retained_sizes, vocab_size)
    )
    scores_df = _score_chunks(
        corpus_df, weights, _CorpusStats(*train_sizes, vocab_size)
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return ScoredCorpus(
        scores_df.withColumn("perplexity", perplexity).withColumnRenamed(
            "key", key_col
        ),
        weights.reshape(order + 1, _FREQUENCY_CLASSES, order + 1),
    )
