"""Toxicity scoring on deobfuscated text.

Only a few of the words in a toxic document are toxic, so words are scored first. A word's features
are the word itself and its stems, and its *evidence* is that of the feature most specific to toxic
documents. A logistic regression then maps a document's top word scores and overall evidence density
to a toxicity score. The regression is trained on out-of-fold evidence, so it accounts for words that
score highly by chance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod

from tradebook.llm.batches import (
    NON_ALPHANUMERIC,
    Words,
    rebatch_by_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mark_run_starts,
    unpack_binary,
    sanitised_text,
)
from tradebook.llm.deobfuscation import CharacterModel
from tradebook.llm.scratch import Scratch
from tradebook.llm.training import fit_logistic, sample_labelled_docs, sigmoid

_N_FOLDS = 5
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_N_FOLDS)
]
# Prior: one feature in 400 is toxic, and a toxic feature is 20 times rarer in clean text.
_PRIOR_LOG_ODDS = -6.0
_CLEAN_USAGE_RATE = 0.05
# Added to the word count in the density denominator to smooth it for short texts.
_PADDING_WORDS = 20
_TOP_K_WORDS = 3
_L2_PENALTY = 0.3
_SHORTEST_STEM, _LONGEST_STEM = 4, 8
_COUNT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscation ``language`` model, the ``evidence`` for each of ``features``, and regression coefficients."""

    language: CharacterModel
    features: pd.Index
    evidence: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 30_000,
    max_features: int = 200_000,
) -> ToxicityModel:
    """Fit the language model on all ``docs`` and the toxicity classifier on at most ``max_rows`` labelled ones.

    The model keeps the ``max_features`` most predictive features. Without labels every score is 0.5, and
    with a single class every score is biased towards that class.
    """
    language = CharacterModel.fit(docs)
    sample = sample_labelled_docs(docs, labels, label_col, max_rows).withColumn(
        "fold", pmod(F.hash("text"), lit(_N_FOLDS))
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.table(
            sample.mapInArrow(partial(_deobfuscate_batches, language), sample.schema)
        )
        text_length = length("text")
        base_rate = (
            sample.agg(
                (F.sum(text_length * col("label")) + 1) / (F.sum(text_length) + 2)
            ).first()[0]
            or 0.5
        )
        features, clean_counts, toxic_counts = _select_toxic_features(
            sample, base_rate, max_features
        )
        out_of_fold_evidence = [
            _compute_evidence(clean_counts[mask], toxic_counts[mask], base_rate)
            for mask in ~np.eye(_N_FOLDS, dtype=bool)
        ]
        training_table = sample.mapInArrow(
            partial(_extract_training_features, features, out_of_fold_evidence),
            "row array<double>",
        ).toArrow()
    rows = (
        pc.list_flatten(training_table["row"]).to_numpy().reshape(-1, _TOP_K_WORDS + 2)
    )
    rows = rows[np.lexsort(rows.T)]
    evidence = _compute_evidence(clean_counts, toxic_counts, base_rate)
    return ToxicityModel(
        language,
        features,
        evidence,
        *fit_logistic(rows[:, :-1], rows[:, -1], _L2_PENALTY),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for every row of ``docs`` without a shuffle.

    Null or empty texts are scored as having no evidence. Duplicate rows and null IDs are preserved.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitised_text())
    return texts.mapInArrow(partial(_score_batches, model), "doc_id long, score double")


def deobfuscate_texts(docs: DataFrame, language: CharacterModel) -> DataFrame:
    """Return ``doc_id`` and the lowercased, deobfuscated ``text`` used for scoring. Null text becomes empty."""
    texts = docs.select(col("doc_id").cast("long"), sanitised_text())
    return texts.mapInArrow(
        partial(_deobfuscate_batches, language), "doc_id long, text string"
    )


def _select_toxic_features(
    sample: DataFrame, base_rate: float, max_features: int
) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the top toxic features with their clean and toxic counts per fold. A word counts once per text."""
    n_clean = sum(map(col, _COUNT_COLUMNS[:_N_FOLDS]))
    n_toxic = sum(map(col, _COUNT_COLUMNS[_N_FOLDS:]))
    log_ratio = _log_likelihood_ratio(n_clean, n_toxic, base_rate)
    top_features = (
        sample.mapInArrow(
            _count_features,
            ", ".join(["feature long", *(f"{name} int" for name in _COUNT_COLUMNS)]),
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .where((n_toxic > 1) & (log_ratio > 0))
        .orderBy(log_ratio.desc(), "feature")
        .limit(max_features)
        .toArrow()
    )
    counts = np.stack([top_features[name].to_numpy() for name in _COUNT_COLUMNS])
    return (
        pd.Index(top_features["feature"].to_numpy()),
        counts[:_N_FOLDS],
        counts[_N_FOLDS:],
    )


def _log_likelihood_ratio(
    n_clean: Column | np.ndarray, n_toxic: Column | np.ndarray, base_rate: float
):
    """Return the log-likelihood ratio of the counts for a toxic feature versus a label-independent one."""
    return n_toxic * math.log(
        (1 - _CLEAN_USAGE_RATE * (1 - base_rate)) / base_rate
    ) + n_clean * math.log(_CLEAN_USAGE_RATE)


def _compute_evidence(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each feature's evidence, which is near 0 if the feature is probably not toxic.

    Evidence is 0 if all toxic occurrences are in one fold, since they may come from a single text.
    """
    log_odds = _PRIOR_LOG_ODDS + _log_likelihood_ratio(
        clean_counts.sum(axis=0), toxic_counts.sum(axis=0), base_rate
    )
    return np.where(
        (toxic_counts > 0).sum(axis=0) > 1, np.log1p(np.logaddexp(0, log_odds)), 0
    ).astype(np.float32)


@dataclass(frozen=True)
class _Reading:
    """A batch as distinct (``text``, ``word``) index pairs. ``bounds`` holds each word's offsets into ``features``."""

    n_texts: int
    text: np.ndarray
    word: np.ndarray
    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Reading":
        words = Words.split(texts, NON_ALPHANUMERIC)
        text_idx, word_idx = _distinct_pairs(
            lengths_to_parent_indices(words.counts), words.codes
        )
        vocab_bytes, byte_offsets = unpack_binary(words.vocabulary, np.uint8)
        prefixes = (
            vocab_bytes.take(
                byte_offsets[:-1, None] + np.arange(_LONGEST_STEM), mode="clip"
            )
            .view("<u8")
            .ravel()
        )
        n_stems = (
            np.clip(np.diff(byte_offsets), _SHORTEST_STEM - 1, _LONGEST_STEM)
            - _SHORTEST_STEM
            + 1
        )
        shift_bits = 8 * (
            _LONGEST_STEM
            - concat_ranges(np.full_like(n_stems, _SHORTEST_STEM), n_stems)
        )
        stems = np.repeat(prefixes, n_stems) << shift_bits.astype(np.uint64)
        features = np.insert(
            stems, lengths_to_offsets(n_stems)[:-1], words.hashes()
        ).view(np.int64)
        return cls(
            len(texts), text_idx, word_idx, features, lengths_to_offsets(n_stems + 1)
        )

    def summary(self, known: pd.Index, evidence: np.ndarray) -> np.ndarray:
        """Return the evidence of each text's top-k distinct words, descending, followed by its evidence density.

        Density is the square root of the total squared evidence per 100 words.
        """
        feature_evidence = np.append(evidence, 0)[known.get_indexer(self.features)]
        word_evidence = np.maximum.reduceat(feature_evidence, self.bounds[:-1])
        sort_order = np.argsort(-word_evidence)
        text_idx, word_rank = _distinct_pairs(
            self.text, np.argsort(sort_order)[self.word]
        )
        rank_in_text = (
            np.arange(len(text_idx))
            - lengths_to_offsets(np.bincount(text_idx))[text_idx]
        )
        is_top_k = rank_in_text < _TOP_K_WORDS
        top_evidence = np.zeros((self.n_texts, _TOP_K_WORDS))
        top_evidence[text_idx[is_top_k], rank_in_text[is_top_k]] = word_evidence[
            sort_order[word_rank[is_top_k]]
        ]
        sum_squares, n_words = (
            np.bincount(self.text, weights, self.n_texts)
            for weights in (word_evidence[self.word] ** 2, None)
        )
        return np.column_stack(
            [top_evidence, np.sqrt(100 * sum_squares / (n_words + _PADDING_WORDS))]
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(first << 32 | second)
    keys = keys[mark_run_starts(keys)]
    return keys >> 32, keys & 0xFFFFFFFF


def _deobfuscate_batches(
    language: CharacterModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        yield batch.set_column(
            batch.schema.get_field_index("text"),
            "text",
            language.restore(batch["text"]),
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _COUNT_BATCH_BYTES):
        parsed = _Reading.of(batch["text"])
        codes, features = pd.factorize(parsed.features)
        n_features = np.diff(parsed.bounds)[parsed.word]
        text_idx = np.repeat(parsed.text, n_features)
        feature_idx = codes[concat_ranges(parsed.bounds[parsed.word], n_features)]
        column_idx = batch["label"].to_numpy() * _N_FOLDS + batch["fold"].to_numpy()
        counts = np.bincount(
            column_idx[text_idx] * len(features) + feature_idx,
            minlength=len(_COUNT_COLUMNS) * len(features),
        )
        columns = counts.astype(np.int32).reshape(len(_COUNT_COLUMNS), len(features))
        yield pa.record_batch(
            {"feature": features, **dict(zip(_COUNT_COLUMNS, columns))}
        )


def _extract_training_features(
    known: pd.Index, without_fold: list, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        for fold, evidence in enumerate(without_fold):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            rows = np.column_stack(
                [
                    _Reading.of(fold_batch["text"]).summary(known, evidence),
                    fold_batch["label"].to_numpy(),
                ]
            )
            yield pa.record_batch({"row": pa.array(list(rows), pa.list_(pa.float64()))})


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _deobfuscate_batches(model.language, batches):
        doc_features = _Reading.of(batch["text"]).summary(
            model.features, model.evidence
        )
        log_odds = (doc_features * model.weights).sum(axis=1) + model.intercept
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": sigmoid(log_odds)})
