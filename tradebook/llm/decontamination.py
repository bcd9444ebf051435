"""Detect benchmark contamination in training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from tradebook.llm.expressions import record
from tradebook.llm.phrase_index import PhraseIndex
from tradebook.llm.scratch import Scratch
from tradebook.session import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    slop: int = 0,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Run :func:`build_contamination_report` against a temporary index of ``docs``.

    To check several benchmarks against one corpus, build a :class:`PhraseIndex` once and reuse it.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = PhraseIndex.build(docs, scratch.new_path())
        return materialize(
            build_contamination_report(index, benchmark, width, slop, min_hit_percent)
        )


def build_contamination_report(
    index: PhraseIndex,
    benchmark: DataFrame,
    width: int = 13,
    slop: int = 0,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Report each indexed document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_hit`` counts how many of the document's ``n_words`` words are covered by a match. ``spans`` lists
    the matched spans and ``items`` the distinct matched ids, sorted as strings. A document is
    ``contaminated`` if it has a match and at least ``min_hit_percent`` percent of its words are covered.

    A null or empty text has no words and is never flagged, and an empty benchmark flags nothing. Duplicate
    documents and documents with null ids each get their own row. Duplicate items count once, and an item
    with a null id produces matches but is omitted from ``items``.
    """
    hits = (
        index.search(benchmark, width, slop)
        .groupBy("segment", "first")
        .agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    n_hit = col("n_hit")
    return (
        index.documents()
        .join(hits, ["segment", "first"], "left")
        .select(
            "doc_id",
            "n_words",
            *(coalesce(name, array()).alias(name) for name in ("spans", "items"))
        )
        .withColumn("n_hit", _count_covered_positions(col("spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
        )
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. ``spans`` must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return record(
            reach=max_end,
            total=acc["total"] + max_end - greatest(acc["reach"], span["start"]),
        )

    zero = lit(0).cast("long")
    return aggregate(spans, record(reach=zero, total=zero), merge_span)["total"]
