"""The insults and their obfuscated variants in this module are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text, stored
from tradebook.llm.deobfuscation import CharacterModel
from tradebook.llm.jobs import classify_toxicity
from tradebook.llm.toxicity import fit_toxicity_model, deobfuscate_texts, score_toxicity

INSULTS = ("idiot", "stupid", "loser", "moron", "worthless")
OBFUSCATION_CASES = {
    "you 1d10t!": "you idiot!",
    "a s t u p i d plan": "a stupid plan",
    "LOOOOSSSSER": "loser",
    "m.o.r.o.n.": "moron.",
    "w0rthle$$ and st*pid": "worthless and stupid",
    "l-0-5-3-r, іdіоt": "loser, idiot",
    "iiddiioott": "idiot",
    "Pay $100 by 2025-01-31, ok!!!": "pay $100 by 2025-01-31, ok!!!",
}


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    remarks = [
        " ".join(rng.sample(INSULTS, 1 + doc_id % 3)) if doc_id % 4 == 0 else ""
        for doc_id in range(400)
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(doc_id, 60)} You are a {remark} plan."
            for doc_id, remark in enumerate(remarks)
        ],
    )
    return fit_toxicity_model(
        docs,
        labels(
            spark,
            [(doc_id, int(bool(remark))) for doc_id, remark in enumerate(remarks)],
        ),
    )


def test_deobfuscation_restores_insults_and_only_lowercases_plain_text(spark, model):
    texts = [*OBFUSCATION_CASES, generate_text("plain", 300), None]
    restored = [
        row.text
        for row in deobfuscate_texts(documents(spark, texts), model.language).collect()
    ]
    assert restored == [
        *OBFUSCATION_CASES.values(),
        generate_text("plain", 300).lower(),
        "",
    ]


def test_obfuscated_insults_score_as_toxic(spark, model):
    remarks = [
        "1d10t l0s3r",
        "s t u p i d, m.o.r.o.n",
        "looooser w0rthle$$",
        "",
        "2 + 2 = 4",
    ]
    scores = score_toxicity(
        documents(
            spark, [f"{generate_text(remark, 80)} {remark}" for remark in remarks]
        ),
        model,
    ).collect()
    assert [row.score >= 0.5 for row in scores] == [True, True, True, False, False]


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 6, 3, 7])
    language_model = CharacterModel(np.log(rng.random(32**4)))
    outputs = rng.choice([ord(letter) for letter in "abc "], (lengths.sum(), 3)).astype(
        np.uint32
    )
    costs = rng.random(outputs.shape)

    def log_probability(columns: range, arcs: tuple) -> float:
        state, total = 0, -costs[columns, arcs].sum()
        for symbol in np.maximum(outputs[columns, arcs].astype(int) - ord("a") + 1, 0):
            ngram = state * 32 + symbol
            total += language_model.log_probabilities[ngram] if ngram else 0
            state = ngram % 32**3 if symbol else 0
        return total

    expected = []
    for length in lengths:
        columns = range(len(expected), len(expected) + length)
        best_path = max(
            product(range(3), repeat=length),
            key=lambda arcs: log_probability(columns, arcs),
        )
        expected += outputs[columns, best_path].tolist()
    assert language_model.best_paths(outputs, costs, lengths).tolist() == expected


def test_language_model_is_normalized_and_handles_very_long_words(model):
    assert np.exp(model.language.log_probabilities).reshape(-1, 32).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)
    assert len(model.language.restore(pa.array(["a1" * 50_000]))[0].as_py()) == 100_000


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    docs = documents(spark, make_edge_case_rows())
    empty_df = documents(spark, [])
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert (
        len(scores) == len(make_edge_case_rows())
        and 0 <= min(scores) <= max(scores) < 0.5
    )
    assert score_toxicity(empty_df, model).collect() == []
    untrained_model = fit_toxicity_model(empty_df, labels(spark, []))
    assert {row.score for row in score_toxicity(docs, untrained_model).collect()} == {
        0.5
    }
    single_class_model = fit_toxicity_model(
        docs, labels(spark, [(9000, 0), (9003, 0), (9004, None)])
    )
    assert (
        max(row.score for row in score_toxicity(docs, single_class_model).collect())
        < 0.5
    )


def test_job_is_accurate_on_held_out_documents(spark, small_data):
    predictions = {
        row.doc_id: row for row in classify_toxicity(spark, small_data).collect()
    }
    held_out = [
        row
        for row in stored(small_data, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert len(predictions) == len(stored(small_data))
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["toxic"] == label
                ]
            )
            >= min_recall
        )
