import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    filled,
    to_sorted_tuples,
    make_edge_case_rows,
    stored,
    split_words,
)
from tradebook.llm.jobs import plan_source_mix
from tradebook.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    repeat_documents,
)
from tradebook.session import settings


def compute_expected_targets(rows: list[dict]) -> dict:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def make_docs_with_sizes(source: str | None, sizes: list[int]) -> list[dict]:
    return [{"source": source, "text": "w " * size} for size in sizes]


def test_edge_case_and_skewed_rows_meet_targets_regardless_of_partitioning(spark):
    rows = (
        make_docs_with_sizes("hot", [40] * 3000)
        + make_docs_with_sizes("Z", [3, 5])
        + make_docs_with_sizes("é", list(range(400)))
        + make_docs_with_sizes("silent", [0, 0])
    )
    docs = documents(spark, rows + make_edge_case_rows())
    mix = mix_sources(docs, assign_round_robin_weights(docs, (1, 2, 3))).collect()
    targets = compute_expected_targets(filled(rows + make_edge_case_rows()))
    assert len(mix) == len(rows + make_edge_case_rows())
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert all(
        0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in mix
    )
    assert all(row.copies == 0 for row in mix if row.size == 0)
    for source in ("hot", "Z", "é", None):
        assert sum(row.taken for row in mix if row.source == source) == pytest.approx(
            targets[source], rel=0.002
        )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_mix = mix_sources(
            docs.repartition(5), assign_round_robin_weights(docs, (1, 2, 3))
        )
        assert to_sorted_tuples(
            repartitioned_mix.select("document", "copies").collect()
        ) == to_sorted_tuples((row.document, row.copies) for row in mix)


def test_sampling_rates_follow_exponential_tilt_and_meet_targets(spark):
    docs = documents(
        spark,
        make_docs_with_sizes("a", [10, 20, 40] * 30)
        + make_docs_with_sizes("b", [10, 30] * 30)
        + make_docs_with_sizes("unwanted", [30]),
    )
    mix = mix_sources(
        docs,
        spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double"),
    )
    rows = mix.collect()
    for source in "ab":
        source_rows = [row for row in rows if row.source == source]
        duals = [math.log(row.rate) / row.size for row in source_rows]
        assert duals == pytest.approx(duals[:1] * len(source_rows))
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            3330 / 2
        )
    copy_counts = Counter(row.doc_id for row in repeat_documents(mix).collect())
    assert copy_counts == Counter(
        {row.document.doc_id: row.copies for row in rows if row.source != "unwanted"}
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_round_robin_weights(docs, (1, 2))).collect() == []


def test_job_meets_source_targets_within_tolerance(spark, small_data):
    rows = stored(small_data)
    result = {row.doc_id: row for row in plan_source_mix(spark, small_data).collect()}
    sampled_sizes = Counter()
    for row in rows:
        assert result[row["doc_id"]].size == len(split_words(row["text"]))
        sampled_sizes[row["source"]] += result[row["doc_id"]].taken
    assert dict(sampled_sizes) == pytest.approx(
        compute_expected_targets(rows), rel=0.01
    )
