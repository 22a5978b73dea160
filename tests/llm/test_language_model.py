"""Tests comparing deleted interpolation with a Counter-based reference model."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyforge.llm import queries
from tallyforge.llm.language_model import fit_mixture_weights, score_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_on_whitespace,
    documents,
    prose,
    read_rows,
)
from tests.support import assert_same_rows, collect_records

BEGIN, END = " begin", " end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            for contexts, token in self.events(text):
                self.contexts.update(contexts)
                self.grams.update((context, token) for context in contexts)
        self.vocabulary = [token for context, token in self.grams if not context]

    def events(self, text):
        tokens = [BEGIN] * self.order + tokenize_on_whitespace(text) + [END]
        for pos in range(self.order, len(tokens)):
            yield [tuple(tokens[pos - n : pos]) for n in range(self.order)], tokens[pos]

    def probability(self, weights, contexts, token):
        seen = [context for context in contexts if self.contexts[context]]
        frequency_bucket = (
            self.contexts[seen[-1]].bit_length() - 1 if len(seen) > 1 else 0
        )
        estimates = [
            self.grams[context, token] / self.contexts[context] for context in seen
        ]
        estimates.insert(0, 1 / (len(self.vocabulary) + 1))
        return weights[len(seen), frequency_bucket, : len(estimates)] @ estimates

    def score(self, weights, text):
        return sum(
            math.log10(self.probability(weights, *event)) for event in self.events(text)
        )

    def baseline(self, text):
        counts = [self.grams[(), token] for _, token in self.events(text)]
        total = self.contexts[()]
        score = sum(
            math.log10((count + 1) / (total + len(self.vocabulary) + 1))
            for count in counts
        )
        return len(counts), sum(map(bool, counts)), total, score


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_and_probabilities_sum_to_one(spark, order):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(150)), prose(0, 20_000)]),
        (7, "one"),
        (7, "one"),
        (None, "two"),
    ]
    docs = documents(spark, rows).withColumns({"score": lit("x"), "part": lit("x")})
    scored = score_corpus(docs, col("doc_id") % 5 != 0, order=order, chunk_bytes=4000)
    rows = [(doc_id, bool(doc_id and doc_id % 5), text) for doc_id, text in rows]
    reference = ReferenceModel(
        [text for _, is_training, text in rows if is_training], order
    )
    expected = [
        (
            doc_id,
            is_training,
            *reference.baseline(text),
            reference.score(scored.weights, text),
        )
        for doc_id, is_training, text in rows
    ]
    assert_same_rows(scored.scores.drop("perplexity"), expected)
    for contexts, _ in reference.events(prose(1, 4) + " unseen ka"):
        probabilities = [
            reference.probability(scored.weights, contexts, token)
            for token in [*reference.vocabulary, "unseen"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_expectation_maximization_recovers_known_mixture():
    components = np.array([[0.25, 0.25, 0.25, 0.25], [0.9, 0.1, 0, 0], [0, 0, 1, 0]])
    event_counts = 1e6 * np.array([0.2, 0.5, 0.3]) @ components
    assert fit_mixture_weights(components, event_counts) == pytest.approx(
        [0.2, 0.5, 0.3], abs=1e-3
    )


def test_scores_are_zero_without_training_documents(spark):
    scores = score_corpus(documents(spark, ["a b", None]), lit(False), order=2).scores
    assert_same_rows(
        scores, [(0, False, 3, 0, 0, 0.0, 0.0, 1.0), (1, False, 1, 0, 0, 0.0, 0.0, 1.0)]
    )


def test_context_lowers_perplexity_of_held_out_text_but_not_reversed_text(spark):
    reversed_text = " ".join(reversed(prose(1000, 500).split()))
    docs = documents(spark, [prose(1000, 500), reversed_text, *map(prose, range(400))])
    scores = score_corpus(docs, col("doc_id") > 1).scores
    original_row, reversed_row = scores.orderBy("doc_id").take(2)
    assert original_row.score > 0.8 * original_row.unigram_score
    assert reversed_row.score < reversed_row.unigram_score


def test_sample_baseline_matches_reference_and_held_out_scores_exceed_it(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    held_out = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key in texts}
    reference = ReferenceModel(
        [text for key, text in texts.items() if not held_out[key]], 1
    )
    result = collect_records(queries.language_model_scores(spark, sample_dir))
    expected = [
        (key, held_out[key], *reference.baseline(text)) for key, text in texts.items()
    ]
    assert_same_rows([tuple(row.values())[:6] for row in result], expected)
    assert (
        sum(row["score"] - row["base_score"] for row in result if row["held_out"]) > 0
    )
