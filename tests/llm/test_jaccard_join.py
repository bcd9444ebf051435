import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    filled,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    stored,
    split_words,
)
from tradebook.llm.components import connected_components
from tradebook.llm.jaccard_join import jaccard_groups
from tradebook.llm.jobs import group_near_duplicates
from tradebook.llm.prefixes import PrefixScheme
from tradebook.llm.scratch import Scratch


def build_shingles(text: str | None, width: int) -> set:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left: set, right: set, threshold_pct: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def compute_brute_force_groups(
    rows: list[dict], width: int, threshold_pct: int
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each row by comparing all pairs."""

    def find_root(node: int | None) -> int | None:
        while node in parents:
            node = parents[node]
        return node

    ids = [row["doc_id"] for row in rows]
    shingle_sets = [build_shingles(row["text"], width) for row in rows]
    parents, n_links = {}, Counter()
    for left, right in combinations(
        [i for i, doc_id in enumerate(ids) if doc_id is not None], 2
    ):
        if meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], threshold_pct
        ):
            n_links.update([left, right])
            min_root, max_root = sorted([find_root(ids[left]), find_root(ids[right])])
            if min_root < max_root:
                parents[max_root] = min_root
    return [
        (doc_id, len(shingle_sets[i]), find_root(doc_id), n_links[i])
        for i, doc_id in enumerate(ids)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words[: len(words) - rng.randrange(3)])


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_always_share_a_signature(threshold):
    scheme = PrefixScheme(threshold)
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 150), 1000, 5000] * 3:
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        overlap = scheme.least_overlap(union_size)
        # Worst case for prefix filtering: the non-shared tokens sort first.
        levels = np.sort(rng.integers(rng.integers(1, 13), 14, union_size))[::-1]
        split_at = int(rng.integers(overlap, union_size + 1))
        left_idx, right_idx = np.r_[:split_at], np.r_[:overlap, split_at:union_size]
        left_sigs, right_sigs = (
            set(scheme.signatures(len(idx), tokens[idx], levels[idx]))
            for idx in (left_idx, right_idx)
        )
        assert left_sigs & right_sigs
        assert len(left_sigs) <= 12 * union_size


def test_frequent_tokens_form_signatures_only_in_combination():
    scheme = PrefixScheme(Fraction(4, 5))
    rng = np.random.default_rng(0)
    left, right = (
        np.append(rng.integers(2, 2**64, 99, np.uint64), np.uint64(1)) for _ in range(2)
    )
    for level, should_match in ((1, True), (8, False), (12, False)):
        left_sigs, right_sigs = (
            set(scheme.signatures(100, tokens, np.full(100, level)))
            for tokens in (left, right)
        )
        assert bool(left_sigs & right_sigs) is should_match


def test_groups_and_link_counts_match_brute_force_across_many_tiles(spark):
    rng = random.Random(0)
    banner = generate_text("banner", 80)
    chain = [generate_text("chain", 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    texts = [
        *chain,
        *(
            apply_random_edits(generate_text("near", 100), rng.randint(1, 4), rng)
            for _ in range(120)
        ),
        *(f"{banner} {generate_text(i % 40, rng.randint(1, 30))}" for i in range(80)),
        *(" ".join(rng.choices("aAb", k=rng.randint(1, 9))) for _ in range(60)),
        *[generate_text("same", 50)] * 30,
        *["", None],
        apply_random_edits(generate_text("long", 60_000), 500, rng),
    ]
    rng.shuffle(texts)
    duplicate_id_rows = [
        {"doc_id": 8000, "text": text}
        for text in (generate_text("same", 50), chain[0], None)
    ]
    rows = filled(
        [
            *texts,
            *duplicate_id_rows,
            {"doc_id": None, "text": chain[0]},
            *make_edge_case_rows(),
        ]
    )
    result = jaccard_groups(
        documents(spark, rows),
        class_levels=(2, 5),
        tile_shingles=16 * 2048,
        count_links=True,
    )
    actual = result.select("doc_id", "n_shingles", "component_id", "n_links").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        compute_brute_force_groups(rows, 5, 80)
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_rows(spark, count_links):
    assert jaccard_groups(documents(spark, []), count_links=count_links).collect() == []


def test_shuffled_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])] + [
        [500, leaf] for leaf in range(100, 400)
    ]
    with Scratch(spark) as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, "node long, parent long"), scratch
        ).collect()
    assert sorted(actual) == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 400), 500]),
    ]


def test_job_matches_brute_force(spark, small_data):
    result = group_near_duplicates(spark, small_data).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        row[:3] for row in compute_brute_force_groups(stored(small_data), 4, 85)
    )
