from __future__ import annotations

from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from chartsweep.llm.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    DEFAULT_LABELLING_FUNCTIONS,
    LabelModel,
)
from chartsweep.llm.quality import drop_low_quality, fit_quality_model, score_quality
from chartsweep.llm.queries import quality_scores
from chartsweep.llm.text_features import WordBatch
from chartsweep.sources.tables import scan_table
from tests.llm import plain_quality as plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sample_rows
from tests.support import to_multiset, write_file

# Synthetic junk text, and synthetic prose in Chinese, Japanese, Korean and Russian.
JUNK_TEXTS = [
    " ".join(
        "".join(Random(n).choices(ascii_lowercase, k=2 + n % 8)) for n in range(500)
    ),
    "x",
    "!" * 5000,
    "a" * 20_000,
    "啊" * 3000,
]
PROSE_TEXTS = [
    "清晨，河边的市场渐渐热闹起来。卖菜的人把新鲜的蔬菜摆在木板上，孩子们从桥上跑过。",
    "朝早く、川沿いの市場が少しずつにぎやかになります。店の人は新しい野菜を並べます。",
    "이른 아침, 강가의 시장이 조금씩 활기를 띱니다. 상인들은 신선한 채소를 늘어놓습니다.",
    "Рано утром рынок у реки постепенно оживает. Продавцы раскладывают свежие овощи.",
]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_quality_model(scan_table(spark, str(data_dir / "sf0.01"), "documents"))


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.3, 0.45])
    is_good = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    label_model = LabelModel.from_tallies(
        DEFAULT_LABELLING_FUNCTIONS[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*label_model.on_good, *label_model.on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.025
    )


def test_metrics_and_features_do_not_leak_across_texts():
    texts = ["the cat the cat", " ", "cat STOP!! | (x),"]
    first, blank, last = WordBatch(pa.array(texts)).measures().to_pylist()
    assert (first["function_words"], first["repeated_pairs"], first["echoes"]) == (
        0.5,
        0.25,
        0.5,
    )
    assert set(blank.values()) == {0}
    assert (last["plain"], last["letterless"], last["capitals"]) == (0.25, 0.25, 0.25)
    assert (last["decorated"], last["echoes"]) == (0.5, 0)
    unbatched_features = [
        WordBatch(pa.array([text])).features()[0].as_py() for text in texts
    ]
    assert WordBatch(pa.array(texts)).features().to_pylist() == unbatched_features


def test_labelling_functions_do_not_flag_non_latin_prose(spark):
    russian = " ".join(
        f"слово{first}{second}" for first in "абвгдеж" for second in "зиклмно"
    )
    chinese = " ".join(f"第{numeral}句，很短。" for numeral in "一二三四五六七八九")
    metrics = WordBatch(pa.array([russian, chinese])).measures()
    metrics_df = spark.createDataFrame(pa.Table.from_struct_array(metrics))
    votes = metrics_df.select(
        *(labelling_fn.vote() for labelling_fn in DEFAULT_LABELLING_FUNCTIONS)
    ).collect()
    assert [min(row) for row in votes] == [ABSTAIN, ABSTAIN]


def test_predictions_on_unseen_documents_match_ground_truth(spark, data_dir, model):
    sf_dir = str(data_dir / "sf0.1")
    scores_df = score_quality(scan_table(spark, sf_dir, "documents"), model)
    confusion_matrix = to_multiset(
        scores_df.join(scan_table(spark, sf_dir, "labels"), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, True] >= 0.99 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.9 * (
        confusion_matrix[0, False] + confusion_matrix[0, True]
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, data_dir, model):
    refitted_model = fit_quality_model(
        documents(spark, sample_rows(data_dir, "sf0.01")[::-1])
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_drops_no_rows_from_clean_corpus(spark, data_dir, model):
    clean_df = drop_low_quality(
        documents(spark, sample_rows(data_dir)), model, threshold=0.9
    )
    assert drop_low_quality(clean_df).count() == clean_df.count() > 150


def test_scores_edge_case_rows_and_drops_texts_without_words(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    fitted_model = fit_quality_model(df)
    scores_df = score_quality(df, fitted_model)
    filtered_df = drop_low_quality(df, fitted_model)
    assert to_multiset(scores_df, "doc_id") == to_multiset(df, "doc_id")
    assert to_multiset(scores_df.filter("quality_score = 0"), "doc_id") == Counter(
        [1, 2, 3, None]
    )
    assert filtered_df.columns == df.columns and not to_multiset(
        filtered_df
    ) - to_multiset(df)
    assert to_multiset(filtered_df, "doc_id") == to_multiset(
        scores_df.filter("kept"), "doc_id"
    )


def test_drops_obvious_junk_and_keeps_non_latin_prose(spark, model):
    scores_df = score_quality(
        documents(spark, list(enumerate([*JUNK_TEXTS, *PROSE_TEXTS]))), model
    )
    assert [row.kept for row in scores_df.orderBy("doc_id").collect()] == [
        *[False] * len(JUNK_TEXTS),
        *[True] * len(PROSE_TEXTS),
    ]


def test_label_model_and_scores_match_reference_implementation(
    spark, data_dir, tmp_path
):
    extra_texts = [
        *JUNK_TEXTS,
        *PROSE_TEXTS,
        *(text for _, text in EDGE_CASE_ROWS[:-1]),
        "0123456789" * 50_000,
    ]
    texts = [text for _, text in sample_rows(data_dir)] + extra_texts
    write_file(
        tmp_path / "documents.parquet",
        "doc_id long, text string",
        list(enumerate(texts)),
    )
    fitted_model = fit_quality_model(scan_table(spark, str(tmp_path), "documents"))
    good_prior, accuracy_on_good, accuracy_on_bad = plain.estimate_label_model(
        [plain.votes(text or "") for text in texts]
    )
    fitted_params = [
        fitted_model.labels.good_share,
        *fitted_model.labels.on_good,
        *fitted_model.labels.on_bad,
    ]
    assert fitted_params == pytest.approx(
        [good_prior, *accuracy_on_good, *accuracy_on_bad], abs=1e-6
    )
    report = quality_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [plain.score(text or "", fitted_model.weights) for text in texts]
    assert [row.quality_score for row in report] == pytest.approx(expected, abs=1e-5)
