"""Predict a code's complication class (``cc_type``) from the words in its description.

New codes are released with class 0, so any other prediction flags the code for review. The model
is a naive Bayes classifier stored as a table of weights per word and class. Training is an
aggregation and prediction is a join, so there is no limit on vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    isnull,
    lit,
    log,
    log1p,
    regexp_extract_all,
    struct,
)

from chartsweep.codes.lookup import CODE_COLUMN
from chartsweep.functions.text import ascii_upper
from chartsweep.operators.joins import join_lookup, union_all
from chartsweep.sources.scratch import pin, pin_and_measure, checkpoint_lookup

# Smoothing pseudocount per word, split across the classes in proportion to their priors. It
# keeps the many words that occur only once or twice from dominating a prediction.
_PRIOR_PSEUDOCOUNT = 30

# Weights are fixed-point integers so that summation order cannot change the result of a near tie.
_WEIGHT_SCALE = 10**9


@dataclass(frozen=True)
class SuggestedClasses:
    """Predicted classes, with holdout accuracy for the model and the majority-class baseline."""

    rows: DataFrame
    accuracy: float | None
    commonest_class_accuracy: float | None


def get_labelled_codes(codes: DataFrame) -> DataFrame:
    """Return each code's ``long_desc`` and ``cc_type`` from its latest row with a long description."""
    latest = F.max(struct("start_date", "long_desc", "cc_type")).alias("latest")
    latest_per_code = (
        codes.filter("long_desc IS NOT NULL").groupBy(CODE_COLUMN).agg(latest)
    )
    return latest_per_code.select(CODE_COLUMN, "latest.long_desc", "latest.cc_type")


def suggest_classes(codes: DataFrame, is_holdout: Column) -> SuggestedClasses:
    """Predict a class for holdout and unlabelled codes, training on the remaining codes."""
    examples = pin(get_labelled_codes(codes))
    needs_prediction = is_holdout | isnull("cc_type")
    prediction_set = examples.filter(needs_prediction)
    training_set = examples.filter(~needs_prediction).selectExpr(
        "long_desc", "cc_type AS label"
    )
    class_counts = checkpoint_lookup(
        training_set.groupBy("label").agg(count("*").alias("examples"))
    )
    num_examples, majority_class = class_counts.agg(
        F.sum("examples"), _argmax_label("examples")
    ).first()
    priors = class_counts.select(
        "label", (col("examples") / lit(num_examples)).alias("share")
    )
    word_counts = (
        training_set.select("label", _words()).groupBy("word", "label").count()
    )
    # Equals log P(class | word) - log P(class), up to a term that is constant across classes.
    log_ratio = log1p(col("count") / (_PRIOR_PSEUDOCOUNT * col("share")))
    weights = join_lookup(word_counts, priors, "label").select(
        "word", "label", _to_fixed_point(log_ratio)
    )

    # A class with no words in common with a description can be predicted only if it is the majority class.
    fallback = prediction_set.select(
        CODE_COLUMN,
        lit(majority_class).cast("int").alias("label"),
        _to_fixed_point(lit(0)),
    )
    matched_weights = join_lookup(
        prediction_set.select(CODE_COLUMN, _words()), weights, "word", how="inner"
    )
    scores = (
        union_all([matched_weights, fallback])
        .groupBy(CODE_COLUMN, "label")
        .agg(F.sum("weight").alias("votes"))
    )
    predictions = (
        join_lookup(
            scores, priors.select("label", _to_fixed_point(log("share"))), "label"
        )
        .withColumn("score", col("votes") + col("weight"))
        .groupBy(CODE_COLUMN)
        .agg(_argmax_label("score").alias("suggested_cc_type"))
    )
    suggestions, metrics = pin_and_measure(
        prediction_set.select(CODE_COLUMN, "cc_type").join(predictions, CODE_COLUMN),
        accuracy=avg((col("cc_type") == col("suggested_cc_type")).cast("int")),
        commonest_class_accuracy=avg(
            (col("cc_type") == lit(majority_class)).cast("int")
        ),
    )
    return SuggestedClasses(suggestions, **metrics)


def _words() -> Column:
    words = regexp_extract_all(ascii_upper(col("long_desc")), lit(r"[\p{L}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")


def _to_fixed_point(weight: Column) -> Column:
    return (weight * _WEIGHT_SCALE).cast("bigint").alias("weight")


def _argmax_label(score_column: str) -> Column:
    """Return the label with the highest score, breaking ties by the lowest label."""
    return F.min(struct(-col(score_column), "label"))["label"]
