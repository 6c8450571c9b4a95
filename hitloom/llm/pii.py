"""PII redaction: regexes find candidate spans, boosted trees score them, and calibrated thresholds filter them."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    regexp_replace,
    substring,
)

from hitloom.llm.boosting import BoostedTrees, sigmoid
from hitloom.llm.frames import share, unused_column_name, with_computed_columns
from hitloom.llm.lasso import lasso_logistic
from hitloom.llm.pii_candidates import (
    CONTEXT_CHARACTERS,
    KINDS,
    TRIGGER_PATTERN,
    Candidate,
    describe,
    propose,
)
from hitloom.llm.pii_examples import generate_labelled_examples
from hitloom.llm.sampling import bounded_sample

TREES, DEPTH = 80, 5

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "base": pa.bool_(),
        "score": pa.float64(),
    }
)
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, base: boolean, score: double>>"
)


def _threshold(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest score threshold, starting from 0.5, that achieves the target ``precision``."""
    return next(
        float(cutoff)
        for cutoff in np.linspace(0.5, 1, 51)
        if labels[scores > cutoff].sum()
        >= precision * np.count_nonzero(scores > cutoff)
    )


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with Platt ``scaling`` of its margins and a score threshold per PII kind."""

    trees: BoostedTrees
    scaling: tuple[float, float]
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, set[tuple[str, int, int]]]],
        precision: float = 0.97,
    ) -> Self:
        """Train on texts with labelled (kind, start, end) spans, holding out every fourth text for calibration."""
        rows = [
            (
                describe(text, candidate),
                candidate[:3] in spans,
                candidate.kind,
                index % 4 == 3,
            )
            for index, (text, spans) in enumerate(examples)
            for candidate in propose(text)
            if not candidate.base
        ]
        if len({is_holdout for *_, is_holdout in rows}) < 2:
            raise ValueError(
                "The examples hold too few candidate spans to train and calibrate on"
            )
        features, labels, kinds, is_holdout = map(np.array, zip(*rows))
        trees = BoostedTrees.fit(
            features[~is_holdout], labels[~is_holdout], TREES, DEPTH, rate=0.3
        )
        design_matrix = np.column_stack(
            [np.ones(is_holdout.sum()), trees.margins(features[is_holdout])]
        )
        labels, kinds, smoothing = (
            labels[is_holdout],
            kinds[is_holdout],
            1 / (len(design_matrix) + 2),
        )
        scaling = lasso_logistic(
            design_matrix, labels * (1 - 2 * smoothing) + smoothing, np.zeros(2)
        )
        scores = sigmoid(design_matrix @ scaling)
        thresholds = {
            kind: _threshold(scores[kinds == kind], labels[kinds == kind], precision)
            for kind in KINDS
        }
        return cls(trees, tuple(scaling), thresholds)

    def scores(self, features: list[list[float]]) -> list[float]:
        """Return the calibrated probability that each span is PII of its kind, given its features."""
        intercept, slope = self.scaling
        return (
            sigmoid(intercept + slope * self.trees.margins(np.array(features))).tolist()
            if features
            else []
        )


def fit_span_model(
    docs: DataFrame,
    max_context_docs: int = 2000,
    examples: int = 8000,
    seed: int = 0,
    text_column: str = "text",
) -> SpanModel:
    """Train on ``examples`` synthetic values inserted into excerpts of up to ``max_context_docs`` unlabelled texts.

    If there is no text, the values are used without context. To train on labelled spans, use :meth:`SpanModel.fit`.
    """
    texts = docs.select(col(text_column).alias("text"))
    excerpt_length = 4 * CONTEXT_CHARACTERS
    excerpt = substring(
        "text",
        greatest((length("text") - excerpt_length) / 2, lit(1)).cast("int"),
        excerpt_length,
    )
    # Strip PII triggers, or real PII in an excerpt would be learned as a negative example.
    sanitized = regexp_replace(excerpt, TRIGGER_PATTERN, " ")
    sample = bounded_sample(
        texts.filter("text != ''"),
        col("text"),
        max_context_docs / max(texts.count(), 1),
        max_context_docs,
        lambda df: df.withColumn("text", sanitized),
    )
    return SpanModel.fit(
        generate_labelled_examples([text for text, in sample.collect()], examples, seed)
    )


def _resolve_overlaps(
    accepted: list[tuple[Candidate, float]],
) -> list[tuple[Candidate, float]]:
    """Keep all base spans and the top-scoring non-base span of each overlapping run. Input must be sorted by start."""
    model_spans = []
    for span, score in accepted:
        if span.base:
            continue
        if not model_spans or span.start >= model_spans[-1][0].end:
            model_spans.append((span, score))
        elif score > model_spans[-1][1]:
            model_spans[-1] = span, score
    return [entry for entry in accepted if entry[0].base] + model_spans


def _redact(text: str, spans: list[Candidate]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _redact_chunk(
    shared: Broadcast, redacted_column: str, chunk: pa.RecordBatch
) -> dict:
    model = shared.value
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(chunk["text"], TRIGGER_PATTERN)
    )
    texts = chunk["text"].take(row_indices).to_pylist()
    candidates = list(map(propose, texts))
    features = [
        describe(text, span)
        for text, spans in zip(texts, candidates)
        for span in spans
        if not span.base
    ]
    scores = iter(model.scores(features))
    pii_spans = [[]] * len(chunk)
    redacted = [None] * len(chunk)
    for row_index, text, spans in zip(row_indices.to_pylist(), texts, candidates):
        scored = [(span, 1.0 if span.base else next(scores)) for span in spans]
        selected = _resolve_overlaps(
            [
                (s, score)
                for s, score in scored
                if s.base or score > model.thresholds[s.kind]
            ]
        )
        if selected:
            selected.sort(key=lambda entry: (KINDS.index(entry[0].kind), entry[0]))
            pii_spans[row_index] = [(*span, score) for span, score in selected]
            redacted[row_index] = _redact(text, [span for span, _ in selected])
    return {
        "pii_spans": pa.array(pii_spans, pa.list_(_SPAN_ARROW_TYPE)),
        redacted_column: pa.array(redacted, pa.string()),
    }


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and list it in ``pii_spans``, sorted by kind and start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in input code points, and a ``score``. ``base`` spans
    are always redacted: email addresses, IPv4 addresses with octets up to 255, 13 to 19 digits that pass the Luhn
    check, and phone numbers of 9 to 15 digits after a plus sign. The model also detects obfuscated email addresses,
    IPv6 addresses, other card and phone formats, national ids, IBANs and secrets. Overlapping spans share one
    placeholder; score ties go to the first span.

    Each row is processed independently on its full text, in linear time, so duplicate rows get the same result and
    nulls elsewhere have no effect. Null and empty texts are unchanged and have no spans. An existing ``pii_spans``
    column is overwritten, and empty input produces empty output. No shuffle is required.
    """
    redacted_column = unused_column_name(docs, "redacted")
    redact_fn = partial(_redact_chunk, share(docs.sparkSession, model), redacted_column)
    annotated = with_computed_columns(
        docs,
        redact_fn,
        f"pii_spans {_SPANS_SCHEMA}, {redacted_column} string",
        text=text_column,
    )
    return annotated.withColumn(
        text_column, coalesce(redacted_column, text_column)
    ).drop(redacted_column)
