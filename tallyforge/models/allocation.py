"""Latent Dirichlet allocation (LDA) by expectation maximisation, without shuffling documents.

Each iteration broadcasts the topic matrix, computes expected topic counts per partition and sums
them by word bucket. Only the partial sums are shuffled, at most one row per task and bucket.
MLlib's optimiser instead shuffles and checkpoints a graph with an edge per document-word pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Dirichlet concentration parameters for the document-topic and topic-word distributions.
DOCUMENT_CONCENTRATION = 1.1
TOPIC_CONCENTRATION = 1.001

# Updates to a document's topic distribution per training iteration, and for final inference.
_FIT_STEPS = 8
_FINAL_STEPS = 60
# Keep batches small enough for their arrays to fit in the CPU cache.
_DOCUMENT_BATCH_SIZE = 24


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
            yield batch.slice(start, _DOCUMENT_BATCH_SIZE)


def _infer_topic_counts(
    model: np.ndarray, batch: pa.RecordBatch, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected topic counts per document and per bag-of-words entry."""
    sizes = batch["indices"].value_lengths().to_numpy()
    offsets = sizes.cumsum() - sizes
    counts = batch["values"].flatten().to_numpy()
    word_probs = model.take(batch["indices"].flatten().to_numpy(), axis=0).T.copy()
    doc_topic_counts = np.ones((len(word_probs), len(batch)))
    for _ in range(steps):
        entry_topic_counts = np.repeat(
            doc_topic_counts + (DOCUMENT_CONCENTRATION - 1), sizes, axis=1
        )
        entry_topic_counts *= word_probs
        entry_topic_counts *= counts / entry_topic_counts.sum(axis=0)
        doc_topic_counts = np.add.reduceat(entry_topic_counts, offsets, axis=1)
    return doc_topic_counts, entry_topic_counts


def _aggregate_topic_counts(corpus: DataFrame, model: np.ndarray) -> np.ndarray:
    """Sum the expected topic counts for each word bucket across all documents."""
    broadcast_model = corpus.sparkSession.sparkContext.broadcast(model)
    topic_cols = [f"topic_{topic}" for topic in range(model.shape[1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(broadcast_model.value.T.shape)
        for batch in _split_batches(batches):
            buckets = batch["indices"].flatten().to_numpy().astype(np.intp)
            for topic_totals, counts in zip(
                totals, _infer_topic_counts(broadcast_model.value, batch, _FIT_STEPS)[1]
            ):
                np.add.at(topic_totals, buckets, counts)
        active_buckets = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [active_buckets, *totals.take(active_buckets, axis=1)],
            ["bucket", *topic_cols],
        )

    schema = ", ".join(["bucket bigint", *(f"{name} double" for name in topic_cols)])
    partial_sums = corpus.select("indices", "values").mapInArrow(
        aggregate_partition, schema
    )
    try:
        buckets, *sums = (
            partial_sums.groupBy("bucket").sum(*topic_cols).toArrow().columns
        )
    finally:
        broadcast_model.destroy()
    totals = np.zeros_like(model)
    totals[buckets.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    return totals


def fit_topics(
    corpus: DataFrame, num_buckets: int, num_topics: int, iterations: int, seed: int
) -> np.ndarray:
    """Fit LDA and return the probability of each bucket (row) in each topic (column).

    Each document in ``corpus`` is a non-empty bag of words, with its buckets in ``indices`` and
    their counts in ``values``.
    """
    weights = np.random.default_rng(seed).gamma(100, size=(num_buckets, num_topics))
    for _ in range(iterations):
        weights = _aggregate_topic_counts(corpus, weights / weights.sum(axis=0)) + (
            TOPIC_CONCENTRATION - 1
        )
    return weights / weights.sum(axis=0)


def infer_topic_distributions(
    corpus: DataFrame, model: np.ndarray, key: str
) -> DataFrame:
    """Return each document's ``key`` and ``mix``, its expected topic proportions summing to 1."""
    broadcast_model = corpus.sparkSession.sparkContext.broadcast(model)

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            weights = (
                _infer_topic_counts(broadcast_model.value, batch, _FINAL_STEPS)[0]
                + DOCUMENT_CONCENTRATION
            )
            distributions = pa.array(list((weights / weights.sum(axis=0)).T.copy()))
            yield pa.record_batch({key: batch[key], "mix": distributions})

    return corpus.mapInArrow(
        infer_partition, f"{key} {dict(corpus.dtypes)[key]}, mix array<double>"
    )
