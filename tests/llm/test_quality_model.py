import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, stored
from tradebook.llm.additive_model import AdditiveModel
from tradebook.llm.jobs import classify_quality
from tradebook.llm.quality_model import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tradebook.llm.training import sample_labelled_docs


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_extracts_features_from_short_text():
    features = extract_text_features(
        pa.array(["", "Go go go now!\nGo go go now!\n42 #", " "])
    )
    assert not features[0].any() and not features[2].any()
    actual = dict(zip(FEATURES, features[1]))
    expected = {
        "distinct_word_share": 0.5,
        "top_word_share": 0.4,
        "doubled_word_share": 0.2,
        "digit_share": 2 / 32,
    }
    expected |= {
        "repeated_line_share": 1 / 3,
        "sentence_line_share": 2 / 3,
        "mean_word_length": 2.3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    y_true = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    accuracy = {}
    for n_pairs in (0, 1):
        model = AdditiveModel.fit(features[:3000], y_true[:3000], n_pairs)
        accuracy[n_pairs] = (
            (model.score(features[3000:]) > 0.5) == y_true[3000:]
        ).mean()
    assert model.terms[-1].features == (1, 3)
    assert accuracy[0] < 0.6 and accuracy[1] > 0.93


def test_sample_is_bounded_and_excludes_duplicates_and_missing_labels(spark):
    docs = documents(
        spark, ["same", "same", "unlabelled", *(f"text {i}" for i in range(100))]
    )
    assert sample_labelled_docs(
        docs, labels(spark, [(0, 0), (1, 1), (2, None)]), "quality", 9
    ).collect() == [("same", 1)]
    assert (
        sample_labelled_docs(
            docs, labels(spark, [(doc_id, 1) for doc_id in range(3, 103)]), "quality", 9
        ).count()
        == 9
    )


@pytest.mark.parametrize(
    "known, lowest, highest", [([], 0.5, 0.5), ([(0, 1), (9000, 1)], 0.7, 1.0)]
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, known, lowest, highest):
    docs = documents(spark, [generate_text(0, 50), *make_edge_case_rows()])
    model = fit_quality_model(docs, labels(spark, known))
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert (
        len(scores) == docs.count() and lowest <= min(scores) <= max(scores) <= highest
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, small_data):
    result = {row.doc_id: row for row in classify_quality(spark, small_data).collect()}
    held_out = [
        row for row in stored(small_data, "labels") if result[row["doc_id"]].held_out
    ]
    assert len(result) == len(stored(small_data))
    for quality in (0, 1):
        is_correct = [
            result[row["doc_id"]].predicted == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) > 0.9
