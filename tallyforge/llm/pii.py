"""PII detection and masking for email addresses, IP addresses, card numbers and phone numbers.

Regex patterns with validators detect the standard formats. A character-level BiLSTM-CRF tagger adds
what they miss, such as a number with a typo or an address written with "[at]". The tagger runs over
overlapping sliding windows, and each text's candidate spans are resolved into the highest-scoring
non-overlapping set. Spans that fail the plausibility check for their kind are dropped, which
prevents false positives on out-of-distribution text.
"""

from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyforge.llm.arrays import (
    lengths_to_offsets,
    list_array,
    row_indices,
    concat_ranges,
)
from tallyforge.llm.lstm_crf import LstmCrf
from tallyforge.llm.pii_patterns import (
    PII_KINDS,
    Span,
    is_plausible_pii,
    find_pattern_spans,
)
from tallyforge.llm.summaries import bounded_sample
from tallyforge.llm.texts import clean_text, code_points, map_texts

WINDOW = 256
TRAINING_WINDOW = 96
OVERLAP = 32
MAX_TRAINING_WINDOWS = 20_000
MIN_EVIDENCE = 2.0

_WINDOW_BATCH_SIZE = 512
_DETECTED_SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)

# Tagger vocabulary: lowercased ASCII with all digits mapped to 0, plus three special symbols.
_LATIN_LETTER, _OTHER, _PADDING = 128, 129, 130
_ASCII_SYMBOLS = (
    bytes(range(128))
    .lower()
    .translate(bytes.maketrans(b"123456789\t\r", b"000000000 \n"))
)
_SYMBOLS = np.array(
    [*_ASCII_SYMBOLS, *[_OTHER] * 0x40, *[_LATIN_LETTER] * 0x190, _OTHER], np.uint8
)


class _Windows:
    """Overlapping windows over texts, each with a text index (``owner``) and ``start`` offset."""

    def __init__(self, texts: pa.Array, width: int):
        characters, self.bounds = code_points(texts)
        self.symbols = _SYMBOLS.take(characters, mode="clip")
        self.lengths = np.diff(self.bounds)
        self.width = width
        stride = width - OVERLAP
        window_counts = -(-self.lengths // stride)
        self.owner = row_indices(lengths_to_offsets(window_counts))
        self.start = concat_ranges(0, window_counts) * stride - OVERLAP // 2

    def cut(
        self, values: np.ndarray, padding: int, window_slice: slice = slice(None)
    ) -> np.ndarray:
        """Slice per-character values into one column per window, padding outside its text."""
        text_indices = self.owner[window_slice]
        positions = self.start[window_slice] + np.arange(self.width)[:, None]
        in_bounds = (positions >= 0) & (positions < self.lengths[text_indices])
        return np.where(
            in_bounds,
            values.take(self.bounds[text_indices] + positions, mode="clip"),
            padding,
        )


def _encode_tagged_windows(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Encode each text's training windows as symbol bytes followed by BIO tag bytes."""
    windows = _Windows(texts, TRAINING_WINDOW)
    tags = np.zeros(len(windows.symbols), np.uint8)
    for text_tags, text_spans in zip(
        np.split(tags, windows.bounds[1:-1]), spans.to_pylist(), strict=True
    ):
        for span in text_spans:
            begin_tag = 2 * PII_KINDS.index(span["kind"]) + 1
            text_tags[span["start"] : span["end"]] = begin_tag + 1
            text_tags[span["start"] : span["start"] + 1] = begin_tag
    rows = np.vstack([windows.cut(windows.symbols, _PADDING), windows.cut(tags, 0)]).T
    offsets = np.searchsorted(windows.owner, np.arange(len(texts) + 1))
    return list_array(pa.array([row.tobytes() for row in rows], pa.binary()), offsets)


def resolve_overlapping_spans(candidates: list[tuple[Span, float]]) -> list[Span]:
    """Select the highest-scoring non-overlapping spans from a text's (span, score) candidates.

    Overlapping spans of the same kind refer to the same value and are merged. Weighted interval
    scheduling then maximizes the total score, after subtracting ``MIN_EVIDENCE`` from the score of
    each span.
    """
    merged: list[tuple[Span, float]] = []
    for span, score in sorted(
        candidates, key=lambda pair: (pair[0].kind, pair[0].start)
    ):
        if (
            merged
            and merged[-1][0].kind == span.kind
            and span.start < merged[-1][0].end
        ):
            prev_span, prev_score = merged.pop()
            span = prev_span._replace(end=max(prev_span.end, span.end))
            score += prev_score
        merged.append((span, score))
    merged.sort(key=lambda pair: pair[0].end)
    ends = [span.end for span, _ in merged]
    best_scores = [0.0]
    for span, score in merged:
        score_with_span = (
            best_scores[bisect_right(ends, span.start)] + score - MIN_EVIDENCE
        )
        best_scores.append(max(best_scores[-1], score_with_span))
    selected, remaining = [], len(merged)
    while remaining:
        if best_scores[remaining] == best_scores[remaining - 1]:
            remaining -= 1
        else:
            selected.append(merged[remaining - 1][0])
            remaining = bisect_right(ends, selected[-1].start)
    return selected[::-1]


@dataclass(frozen=True)
class Tagger:
    """A PII tagger that applies a trained BiLSTM-CRF to full texts."""

    network: LstmCrf

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_windows: int = MAX_TRAINING_WINDOWS, **options
    ) -> "Tagger":
        """Train on rows of ``text`` and ``spans`` (kind, start, end); see ``LstmCrf.fit``.

        Executors extract and tag the windows, and the network is trained on a sample of at most
        ``max_windows``. Spans that are null, empty or of an unknown kind are ignored.
        """
        valid_spans = F.filter(
            coalesce("spans", array()),
            lambda span: span.kind.isin(*PII_KINDS)
            & (span.start >= 0)
            & (span.start < span.end),
        )
        encode_udf = arrow_udf(
            _encode_tagged_windows, "array<binary>"
        ).asNondeterministic()
        windows = labelled.select(
            encode_udf(clean_text("text"), valid_spans).alias("all")
        )
        sample = bounded_sample(
            windows.select(explode("all").alias("window")), max_windows
        )
        rows = np.frombuffer(b"".join(row.window for row in sample.collect()), np.uint8)
        if not len(rows):
            raise ValueError("there is no labelled text to learn from")
        symbols, tags = rows.reshape(-1, 2, TRAINING_WINDOW).transpose(1, 2, 0)
        return cls(LstmCrf.fit(symbols, tags, _PADDING + 1, len(PII_KINDS), **options))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict each text's spans, ignoring candidates entirely within their window's margins."""
        windows = _Windows(texts, WINDOW)
        candidates = defaultdict(list)
        for batch_start in range(0, len(windows.owner), _WINDOW_BATCH_SIZE):
            symbols = windows.cut(
                windows.symbols,
                _PADDING,
                slice(batch_start, batch_start + _WINDOW_BATCH_SIZE),
            )
            for column, start, end, kind, score in self.network.spans(symbols):
                text_index, offset = windows.owner[batch_start + column], int(
                    windows.start[batch_start + column]
                )
                length = int(windows.lengths[text_index])
                span = Span(max(offset + start, 0), kind, min(offset + end, length))
                if (
                    end > OVERLAP // 2
                    and start < WINDOW - OVERLAP // 2
                    and span.start < span.end
                ):
                    candidates[text_index].append((span, score))
        return [
            resolve_overlapping_spans(candidates[text_index])
            for text_index in range(len(texts))
        ]


def _trim_span(text: str, span: Span) -> Span:
    value = text[span.start : span.end]
    return Span(
        span.end - len(value.lstrip()), span.kind, span.start + len(value.rstrip())
    )


def _combine_spans(text: str, tagged: list[Span]) -> list[tuple[Span, bool]]:
    """Return pattern spans (flagged True) and plausible tagger spans they do not fully cover."""
    pattern_spans = find_pattern_spans(text)
    covered = np.zeros(len(text) if tagged else 0, bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    tagger_spans = [
        (span, False)
        for span in (_trim_span(text, raw_span) for raw_span in tagged)
        if is_plausible_pii(span.kind, text[span.start : span.end])
        and not covered[span.start : span.end].all()
    ]
    return sorted([(span, True) for span in pattern_spans] + tagger_spans)


def detect_pii(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add a ``pii_spans`` column of (kind, start, end, by_pattern), sorted by start and then kind.

    Offsets are in code points. All pattern spans are included with ``by_pattern`` set, and spans
    may overlap. Texts are never truncated; null and empty texts have no spans. Duplicate rows are
    preserved, an existing ``pii_spans`` column is replaced, and empty input gives empty output.
    No shuffle is required.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_DETECTED_SPANS_TYPE))

    def detect_batch(texts: pa.Array) -> pa.Array:
        rows = [
            [
                (PII_KINDS[span.kind], span.start, span.end, by_pattern)
                for span, by_pattern in detections
            ]
            for detections in map(
                _combine_spans, texts.to_pylist(), tagger.spans(texts)
            )
        ]
        return pa.array(rows, arrow_type)

    return docs.withColumn(
        "pii_spans", map_texts(text, detect_batch, _DETECTED_SPANS_TYPE)
    )


def _mask_text(text: str, tagged: list[Span]) -> str:
    parts, cursor = [], 0
    for span, _ in _combine_spans(text, tagged):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{PII_KINDS[span.kind].upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def mask_pii(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans share one placeholder, using the kind of the first. Null texts stay null, and
    all other columns and rows are unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_text, texts.to_pylist(), tagger.spans(texts)), pa.string()
        )

    return docs.withColumn(
        text, when(col(text).isNotNull(), map_texts(text, mask_batch, "string"))
    )
