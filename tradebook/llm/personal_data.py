"""Detect and redact PII by scoring candidate spans with gradient-boosted trees.

The fitted trees are compiled into one SQL expression. Candidate generation, scoring, filtering and
redaction are therefore row-level column expressions, with no Python on executors and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    concat,
    element_at,
    exists,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
    xxhash64,
)

from tradebook.llm.expressions import evaluate_once, let, record, running, text_or_empty
from tradebook.llm.personal_candidates import PII_KINDS, find_candidate_spans
from tradebook.llm.training import fit_logistic, compute_newton_terms, sigmoid
from tradebook.llm.trees import Tree, fit_tree

_THRESHOLDS = np.linspace(0.05, 0.95, 19)
_TREE_DEPTH = 4
_LEARNING_RATE = 0.4


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted ``trees``, Platt scaling for their summed margin, and a threshold per PII kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability_sql(self, features: str) -> str:
        """Return a SQL expression that computes a candidate's PII probability from its feature array."""
        margin = " + ".join(tree.sql(features) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"


def fit_span_model(
    annotated_df: DataFrame,
    max_candidates: int = 100_000,
    n_trees: int = 40,
    recall_weight: float = 2.0,
) -> SpanModel:
    """Fit on texts with ground-truth ``spans`` (``kind``, ``start``, ``end``), using at most ``max_candidates``.

    Three quarters of the texts train the trees. The rest are used to calibrate probabilities and tune each
    kind's threshold for the best F-beta score, with ``recall_weight`` as beta.
    Raises ``ValueError`` if either split has no candidates.
    """
    kind, start, end = (col("found")[name] for name in ("kind", "start", "end"))
    matches_annotation = exists(
        "spans",
        lambda span: (span["kind"] == kind)
        & (span["start"] == start)
        & (span["end"] == end),
    )
    rows = (
        annotated_df.select(
            "text",
            "spans",
            explode(find_candidate_spans(text_or_empty())).alias("found"),
        )
        .select(
            xxhash64("text").alias("draw"),
            "found.kind",
            "found.features",
            matches_annotation.alias("label"),
        )
        .orderBy("draw", "features", "label")
        .take(max_candidates)
    )
    features, kinds = np.array([row.features for row in rows]), np.array(
        [row.kind for row in rows]
    )
    labels, train_mask = np.array([bool(row.label) for row in rows]), np.array(
        [row.draw % 4 > 0 for row in rows]
    )
    if train_mask.all() or not train_mask.any():
        raise ValueError("the annotated texts hold too few candidate spans to fit on")

    trees, margins = [], np.zeros(len(rows))
    for _ in range(n_trees):
        newton_terms = compute_newton_terms(labels[train_mask], margins[train_mask])
        trees.append(
            fit_tree(features[train_mask], *newton_terms, _TREE_DEPTH, _LEARNING_RATE)
        )
        margins += trees[-1].predict(features)

    margins, labels, kinds = (
        margins[~train_mask],
        labels[~train_mask],
        kinds[~train_mask],
    )
    (slope,), intercept = fit_logistic(margins[:, None], labels, ridge=1.0)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_best_threshold(
            probabilities[kinds == kind], labels[kinds == kind], recall_weight
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, float(slope), intercept, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` and the ``redacted`` text for each row of ``docs``.

    A span has ``kind``, ``start`` and exclusive ``end`` in code points, ``strict`` and ``probability``.
    Strict spans are always reported. Other spans must meet their kind's threshold and not be contained
    in an earlier span. Redaction replaces each span with a placeholder for its kind, such as ``[EMAIL]``.

    Null or empty text has no spans and is returned unchanged. Duplicate rows and null ids are preserved.
    """
    scored_spans = expr(f"""
        transform(candidates, span -> named_struct(
            'kind', span.kind, 'start', span.start, 'end', span.end, 'strict', span.strict,
            'probability', {model.probability_sql("span.features")}))""")
    thresholds = map_from_arrays(
        lit(list(model.thresholds)), lit(list(model.thresholds.values()))
    )
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["strict"] | (span["probability"] >= thresholds[span["kind"]]),
    )
    return (
        docs.select(
            "doc_id",
            "text",
            evaluate_once(find_candidate_spans(text_or_empty())).alias("candidates"),
        )
        .select(
            "doc_id",
            "text",
            evaluate_once(_drop_contained_spans(accepted_spans)).alias("spans"),
        )
        .select("doc_id", "spans", _redact(col("text"), col("spans")).alias("redacted"))
    )


def _select_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    predictions = probabilities >= _THRESHOLDS[:, None]
    scores = (predictions & labels).sum(axis=1) / np.maximum(
        recall_weight**2 * labels.sum() + predictions.sum(axis=1), 1
    )
    best_thresholds = _THRESHOLDS[scores == scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _drop_contained_spans(spans: Column) -> Column:
    """Sort spans by start, longest first, and drop non-strict spans contained in an earlier span."""
    keyed_spans = transform(
        spans,
        lambda span: record(
            start=span["start"],
            shorter=-span["end"],
            loose=~span["strict"],
            doubt=-span["probability"],
            span=span,
        ),
    )

    def drop_contained(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: span["strict"] | (span["end"] > max_ends[i])
        )

    ordered_spans = sort_array(keyed_spans)["span"]
    return let(
        ordered_spans,
        lambda ordered: let(
            _running_max_end(ordered),
            lambda max_ends: drop_contained(ordered, max_ends),
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return running(array_prepend(spans["end"], 0), greatest)


def _redact(text: Column, spans: Column) -> Column:
    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            )

        def redact_span(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["end"] > max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    redacted = let(
        split(text, ""),
        lambda characters: let(
            _running_max_end(spans),
            lambda max_ends: replace_spans(characters, max_ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
