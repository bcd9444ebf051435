"""Document quality classifier: an additive model that uses only document-level text statistics."""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradebook.llm.additive_model import AdditiveModel
from tradebook.llm.batches import (
    Words,
    rebatch_by_bytes,
    lengths_to_parent_indices,
    mark_run_starts,
    unpack_binary,
    sanitised_text,
)
from tradebook.llm.training import sample_labelled_docs

_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "symbol_share": "#*$%&|<>^~=\\{}[]_",
    "stop_share": ".,;:",
    "exclamation_share": "!?",
}
FEATURES = (
    "log_words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "log_words_per_line",
    "repeated_line_share",
    "sentence_line_share",
    *_CHARACTER_CLASSES,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents, collecting ``FEATURES`` but no text to the driver.

    With no labels every score is 0.5. With a single class every score is biased towards that class.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows)
    feature_table = sample.mapInArrow(
        _extract_training_features,
        ", ".join(f"{name} double" for name in (*FEATURES, "label")),
    ).toArrow()
    rows = np.column_stack([column.to_numpy() for column in feature_table.columns])
    rows = rows[np.lexsort(rows.T)]
    return AdditiveModel.fit(rows[:, :-1], rows[:, -1])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for every row of ``docs`` without a shuffle.

    Null or empty text is scored with all features set to 0. Duplicate rows and rows with null ids are preserved.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitised_text())
    return texts.mapInArrow(partial(_score_batches, model), "doc_id long, score double")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Lengths and character ratios are measured in bytes."""
    features = _extract_word_features(
        Words.split(texts), Words.split(texts, b"\r\n")
    ) | _extract_character_features(texts)
    return np.column_stack([features[name] for name in FEATURES])


def _extract_training_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        features = dict(zip(FEATURES, extract_text_features(batch["text"]).T))
        yield pa.record_batch(features | {"label": batch["label"].cast(pa.float64())})


def _score_batches(
    model: AdditiveModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": model.score(extract_text_features(batch["text"])),
            }
        )


def _extract_word_features(words: Words, lines: Words) -> dict[str, np.ndarray]:
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    sum_by_doc = partial(np.bincount, minlength=len(n_words))
    word_doc_indices = lengths_to_parent_indices(words.counts)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    term_doc_indices, term_counts = _count_term_frequencies(words)
    max_term_counts = np.zeros(len(n_words), np.int64)
    np.maximum.at(max_term_counts, term_doc_indices, term_counts)
    ends_sentence = pc.match_substring_regex(
        lines.vocabulary, r"""[.!?…。！？]["'”’»)\s]*$"""
    ).to_numpy(False)
    return {
        "log_words": np.log1p(words.counts),
        "mean_word_length": sum_by_doc(word_doc_indices, word_lengths) / n_words,
        "short_word_share": sum_by_doc(word_doc_indices, word_lengths <= 3) / n_words,
        "distinct_word_share": sum_by_doc(term_doc_indices) / n_words,
        "top_word_share": max_term_counts / n_words,
        "doubled_word_share": sum_by_doc(
            word_doc_indices, ~mark_run_starts(word_doc_indices, words.codes)
        )
        / n_words,
        "log_words_per_line": np.log1p(words.counts / n_lines),
        "repeated_line_share": (
            lines.counts - sum_by_doc(_count_term_frequencies(lines)[0])
        )
        / n_lines,
        "sentence_line_share": sum_by_doc(
            lengths_to_parent_indices(lines.counts), ends_sentence[lines.codes]
        )
        / n_lines,
    }


def _count_term_frequencies(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and term frequency of each distinct (document, word) pair."""
    keys, counts = np.unique(
        lengths_to_parent_indices(words.counts) << 32 | words.codes, return_counts=True
    )
    return keys >> 32, counts


def _extract_character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = unpack_binary(texts, np.uint8)
    raw_bytes, ratios = data.tobytes(), {}
    for name, characters in _CHARACTER_CLASSES.items():
        in_class = np.frombuffer(
            raw_bytes.translate(bytes(chr(code) in characters for code in range(256))),
            bool,
        )
        ratios[name] = np.diff(
            np.searchsorted(np.flatnonzero(in_class), offsets)
        ) / np.maximum(np.diff(offsets), 1)
    return ratios
