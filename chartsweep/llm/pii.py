"""Detect and redact PII with rules, candidate generators and boosted trees.

Email addresses, IPv4 addresses, card numbers and international phone numbers are matched by rules,
and these *base spans* are always kept. Other possible PII comes from high-recall candidate
generators and is scored by boosted trees on format and context features. A candidate is accepted if
its calibrated probability meets the threshold for its kind, it is not covered by base spans, and no
higher-probability candidate overlaps it.

Inference is a single pass with no shuffle, and each text is processed independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, xxhash64

from chartsweep.llm.boosting import (
    BoostedTrees,
    sigmoid,
    fit_platt_scaling,
    find_threshold_for_precision,
)
from chartsweep.llm.pii_candidates import (
    PREFILTER_PATTERN,
    LEARNED_KINDS,
    candidates,
    features,
)
from chartsweep.llm.pii_examples import generate_synthetic_examples
from chartsweep.llm.pii_rules import find_base_spans
from chartsweep.llm.tasks import apply_text_udf, ship_library
from chartsweep.sources.scratch import scratch_scope

MAX_CANDIDATES = 50_000

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
    }
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double>>"
_EXAMPLES_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "kind": pa.string(),
        "row": pa.list_(pa.float64()),
        "label": pa.bool_(),
    }
)
_SCORING_BATCH_SIZE = 1 << 13

Span = tuple[str, int, int, float]


@dataclass(frozen=True, eq=False)
class SpanModel:
    """A candidate classifier: boosted trees, Platt scaling coefficients and per-kind thresholds."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def spans(self, texts: pa.StringArray) -> list[list[Span]]:
        """Return each text's base spans, then its predicted spans, both sorted by kind and start."""
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        matched_indices = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        texts_by_index = dict(
            zip(matched_indices.tolist(), texts.take(matched_indices).to_pylist())
        )
        for index, span in self._accepted(texts_by_index):
            spans_by_text[index].append(span)
        for index, text in texts_by_index.items():
            base_spans = [(*span, 1.0) for span in find_base_spans(text)]
            spans_by_text[index] = base_spans + _resolve_overlaps(
                spans_by_text[index], base_spans, len(text)
            )
        return spans_by_text

    def _accepted(self, texts: dict[int, str]) -> Iterator[tuple[int, Span]]:
        candidate_spans = (
            (index, span) for index, text in texts.items() for span in candidates(text)
        )
        for batch in batched(candidate_spans, _SCORING_BATCH_SIZE):
            feature_matrix = np.array(
                [features(texts[index], *span) for index, span in batch]
            )
            probabilities = sigmoid(
                np.polyval(self.calibration, self.trees.scores(feature_matrix))
            )
            for (index, span), probability in zip(batch, probabilities.tolist()):
                if probability >= self.thresholds[span[0]]:
                    yield index, (*span, probability)


def fit_span_model(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = MAX_CANDIDATES
) -> SpanModel:
    """Train on rows of ``text`` and labelled ``spans``, each with ``kind``, ``start`` and ``end``.

    Executors generate the candidates and their features, and at most ``max_candidates`` are
    sampled by a hash of the text. A quarter of the texts is held out to calibrate the scores and
    to find the lowest threshold for each kind that achieves the given ``precision``.
    """
    ship_library(examples.sparkSession)
    texts = examples.filter("text IS NOT NULL").select(
        "text", "spans", xxhash64("text")
    )
    schema = "draw long, kind string, row array<double>, label boolean"
    featurized = texts.mapInArrow(_featurize_candidates, schema)
    sample = featurized.orderBy(*featurized.columns).limit(max_candidates).toArrow()
    text_hashes, kinds, labels = (
        sample[name].to_numpy() for name in ("draw", "kind", "label")
    )
    is_holdout = text_hashes % 4 == 0
    if is_holdout.all() or not is_holdout.any():
        raise ValueError("The examples hold too few candidates to learn from")
    feature_matrix = np.stack(sample["row"].to_numpy())
    trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
    scores, kinds, labels = (
        trees.scores(feature_matrix[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibration = fit_platt_scaling(scores, labels)
    probabilities = sigmoid(np.polyval(calibration, scores))
    thresholds = {
        kind: find_threshold_for_precision(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in LEARNED_KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def default_span_model(spark: SparkSession) -> SpanModel:
    """Train a model on synthetic examples. One trained on labelled corpus texts performs better."""
    with scratch_scope(spark):
        return fit_span_model(generate_synthetic_examples(spark))


def detect_pii(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``probability``).

    Offsets are in code points, and ``end`` is exclusive. Base spans have probability 1 and may
    overlap if their kinds differ. Null and empty texts have no spans.
    """
    spark = documents.sparkSession
    model = model or default_span_model(spark)
    spans = apply_text_udf(
        spark,
        lambda texts: pa.array(model.spans(texts), pa.list_(_SPAN_TYPE)),
        _SPANS_SCHEMA,
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All rows are kept, null texts stay null, and
    other columns are unchanged.
    """
    spark = documents.sparkSession
    model = model or default_span_model(spark)

    def redact_batch(texts: pa.StringArray) -> pa.Array:
        texts_with_spans = zip(texts, model.spans(texts))
        redacted = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())

    return documents.withColumn(
        "text", coalesce(apply_text_udf(spark, redact_batch, "string"), "text")
    )


def _featurize_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = (
            {
                "draw": text_hash,
                "kind": span[0],
                "row": features(text, *span),
                "label": span in true_spans,
            }
            for text, spans, text_hash in zip(*batch.to_pydict().values())
            for true_spans in [{(s["kind"], s["start"], s["end"]) for s in spans or ()}]
            for span in candidates(text)
        )
        for output_batch in batched(rows, _SCORING_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(output_batch), _EXAMPLES_SCHEMA)


def _resolve_overlaps(
    spans: list[Span], base_spans: list[Span], text_length: int
) -> list[Span]:
    (base_mask, selected_mask), selected = (
        np.zeros((2, text_length if spans else 0), bool),
        [],
    )
    for _, start, end, _ in base_spans:
        base_mask[start:end] = True
    for kind, start, end, probability in sorted(spans, key=lambda span: -span[3]):
        if not (base_mask[start:end].all() or selected_mask[start:end].any()):
            selected_mask[start:end] = True
            selected.append((kind, start, end, probability))
    return sorted(selected, key=lambda span: (LEARNED_KINDS.index(span[0]), span[1]))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
