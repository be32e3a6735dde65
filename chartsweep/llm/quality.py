"""A weakly supervised quality classifier that needs no labelled data (after Ratner et al., 2016).

Heuristic labelling functions vote on every document, and a label model weights their votes. Its
posteriors are the soft labels for a logistic regression on hashed word and character features,
which generalises to texts the labelling functions cover poorly. Tasks train on partitions of a
sample in parallel and their weights are averaged, so only vote counts and weights are collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, posexplode, xxhash64

from chartsweep.llm.boosting import sigmoid
from chartsweep.llm.label_model import (
    DEFAULT_LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
)
from chartsweep.llm.tasks import (
    lengths_to_offsets,
    apply_text_udf,
    apply_per_group,
    make_struct_array,
)
from chartsweep.llm.text_features import (
    FEATURE_BITS,
    FEATURES_SCHEMA,
    METRICS_SCHEMA,
    WordBatch,
)
from chartsweep.llm.variants import make_variant

SAMPLE_SIZE = 20_000
THRESHOLD = 0.5

# Limit the batch size: feature extraction uses about 50 times the memory of its input text.
_SLICE_BYTES = 1 << 20

_FEATURES_SCHEMA = (
    f"array<struct<measures struct<{METRICS_SCHEMA}>, features {FEATURES_SCHEMA}>>"
)
_TEXTS_PER_VARIANT = 4
_BIAS_INDEX = 2**FEATURE_BITS
_TRAINING_PARTITION_SIZE = 1_000
_STEPS = 120
_STEP_SIZE = 1.0
_MOMENTUM = 0.93
_RIDGE = 1e-5


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The label model and the classifier's ``weights``: one per hashed feature, then the bias."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that ``text`` is high quality, or 0 if it has no words."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.StringArray) -> pa.Array:
            features = WordBatch(texts).features()
            probabilities = sigmoid(
                _SparseMatrix(features).times(broadcast_weights.value)
            )
            return pa.array(probabilities * (features.value_lengths().to_numpy() > 0))

        return apply_text_udf(spark, score_batch, "double", _SLICE_BYTES)


def fit_quality_model(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    sample_size: int = SAMPLE_SIZE,
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on about ``sample_size`` of them.

    Sampling uses a hash of id and text, so it is independent of the table's physical layout, and
    duplicate rows are included once. A quarter of the sampled texts are augmented with a variant.
    If the training data has no words, every text with words scores 0.5.
    """
    spark = documents.sparkSession
    metrics_col = apply_text_udf(
        spark, lambda texts: WordBatch(texts).measures(), METRICS_SCHEMA, _SLICE_BYTES
    )
    metrics_df = documents.select(metrics_col.alias("measures")).select("measures.*")
    label_model = LabelModel.fit(metrics_df, labelling_functions)
    num_documents = label_model.documents
    row_hash = xxhash64("doc_id", "text")
    features_col = apply_text_udf(
        spark, _extract_features, _FEATURES_SCHEMA, _SLICE_BYTES
    )
    num_partitions = max(
        1, ceil(min(num_documents, sample_size) / _TRAINING_PARTITION_SIZE)
    )
    examples = (
        documents.filter(pmod(row_hash, lit(max(num_documents, 1))) < sample_size)
        .select(
            row_hash.alias("draw"), posexplode(features_col).alias("variant", "example")
        )
        .selectExpr("draw ^ variant AS draw", "example.features", "example.measures.*")
        .select("draw", "features", label_model.posterior().alias("target"))
        .dropDuplicates(["draw"])
        .withColumn("part", pmod(xxhash64("draw"), lit(num_partitions)))
    )
    weights_df = apply_per_group(
        examples,
        ["part"],
        _train_logistic_regression,
        "feature long, weight double, examples long",
    )
    return QualityModel(label_model, _average_weights(weights_df))


def score_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, a ``quality_score`` from 0 to 1 and a ``kept`` flag for each row.

    By default, the model is fitted on ``documents``. The ``threshold`` is inclusive. Null, empty
    and blank texts score 0.
    """
    score = (model or fit_quality_model(documents)).score(documents.sparkSession)
    scored_df = documents.select("doc_id", score.alias("quality_score"))
    return scored_df.withColumn("kept", col("quality_score") >= threshold)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all their columns."""
    model = model or fit_quality_model(documents)
    return documents.filter(model.score(documents.sparkSession) >= threshold)


class _SparseMatrix:
    """A sparse (COO) feature matrix with an implicit final column of ones for the bias."""

    def __init__(self, features: pa.ListArray):
        self._count = len(features)
        self._rows = pc.list_parent_indices(features).to_numpy()
        columns, values = (field.to_numpy() for field in features.flatten().flatten())
        self._columns = columns.astype(np.intp)
        self._values = values.astype(np.float64)

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self._columns] * self._values
        return np.bincount(self._rows, products, self._count) + weights[_BIAS_INDEX]

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            self._columns, errors[self._rows] * self._values, _BIAS_INDEX
        )
        return np.append(sums, errors.sum())


def _extract_features(texts: pa.StringArray) -> pa.ListArray:
    """Return the metrics and features of each text, followed by those of its variant, if any."""
    text_groups = [
        (
            [text]
            if crc32(text.encode()) % _TEXTS_PER_VARIANT
            else [text, make_variant(text)]
        )
        for text in texts.to_pylist()
    ]
    word_batch = WordBatch(
        pa.array([text for group in text_groups for text in group], pa.string())
    )
    examples = make_struct_array(
        measures=word_batch.measures(), features=word_batch.features()
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, text_groups))), examples
    )


def _train_logistic_regression(examples: pa.Table) -> pa.Table:
    """Fit a logistic regression to soft labels using gradient descent with Nesterov momentum."""
    examples = examples.filter(
        pc.greater(pc.list_value_length(examples["features"]), 0)
    )
    examples = examples.sort_by("draw")
    feature_matrix = _SparseMatrix(examples["features"].combine_chunks())
    targets = examples["target"].to_numpy()
    weights = np.zeros(_BIAS_INDEX + 1)
    velocity = np.zeros(_BIAS_INDEX + 1)
    for _ in range(_STEPS):
        lookahead = weights + _MOMENTUM * velocity
        errors = (sigmoid(feature_matrix.times(lookahead)) - targets) / max(
            len(targets), 1
        )
        gradient = feature_matrix.transposed_times(errors) + _RIDGE * lookahead
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights += velocity
    active_indices = np.append(np.flatnonzero(weights[:_BIAS_INDEX]), _BIAS_INDEX)
    example_counts = np.full(len(active_indices), len(targets))
    return pa.table(
        {
            "feature": active_indices,
            "weight": weights[active_indices],
            "examples": example_counts,
        }
    )


def _average_weights(weights_df: DataFrame) -> np.ndarray:
    """Average the partitions' weights by example count, using decimals for order-independent sums."""
    scaled_weight = expr("CAST(weight * examples AS decimal(28, 12))")
    sums = (
        weights_df.groupBy("feature")
        .agg(F.sum(scaled_weight).cast("double"), F.sum("examples"))
        .toArrow()
    )
    feature_indices, weight_sums, example_counts = (
        column.to_numpy() for column in sums.columns
    )
    return np.bincount(
        feature_indices, weight_sums, _BIAS_INDEX + 1
    ) / example_counts.max(initial=1)
