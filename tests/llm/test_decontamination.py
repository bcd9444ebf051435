import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    filled,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    stored,
)
from tradebook.llm.decontamination import find_contamination
from tradebook.llm.jobs import report_contamination
from tradebook.llm.phrase_index import PhraseIndex


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def index_windows_by_first_word(items: list[tuple], width: int) -> dict[str, list]:
    windows = {}
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            windows.setdefault(words[start], []).append(
                (item_id, words[start : start + width])
            )
    return windows


def compute_expected_hits(
    text: str | None, windows: dict[str, list], slop: int = 0
) -> tuple[int, int, list[str]]:
    words = terms(text)
    hit_positions = set()
    matched_items = set()
    for start, first_word in enumerate(words):
        for item_id, window in windows.get(first_word, []):
            lookahead = iter(
                enumerate(words[start : start + len(window) + slop], start)
            )
            for query_word in window:
                match_pos = next(
                    (pos for pos, word in lookahead if word == query_word), None
                )
                if match_pos is None:
                    break
            else:
                hit_positions.update(range(start, match_pos + 1))
                matched_items.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item) for item in matched_items if item is not None),
    )


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("width, slop", [(5, 0), (6, 2)])
def test_phrase_and_proximity_hits_match_brute_force(spark, width, slop):
    rng = random.Random(width)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "c", "é", "7"]) + rng.choice(" ,\n")
            for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(3, 12))) for item_id in range(12)]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (None, generate_text("no id", 20)),
        (22, "😀"),
        (23, generate_text("long", 30)),
    ]
    rows = filled(
        [*(random_text(rng.randint(0, 80)) for _ in range(150)), *make_edge_case_rows()]
    )
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), width, slop
    )
    windows = index_windows_by_first_word(items, width)
    assert to_sorted_tuples(
        result.select("doc_id", "n_words", "n_hit", "items").collect()
    ) == to_sorted_tuples(
        (row["doc_id"], *compute_expected_hits(row["text"], windows, slop))
        for row in rows
    )


def test_flags_five_percent_overlap_and_never_matches_across_documents(spark):
    item_words = [f"w{i}" for i in range(13)]
    doc_words = [
        item_words + ["x"] * 247,
        item_words + ["x"] * 248,
        item_words[:6],
        item_words[6:],
    ]
    docs = documents(spark, map(" ".join, doc_words)).coalesce(1)
    result = find_contamination(
        docs, benchmark(spark, [(1, " ".join(item_words))])
    ).orderBy("doc_id")
    assert result.select("n_hit", "contaminated").collect() == [
        (13, True),
        (13, False),
        (0, False),
        (0, False),
    ]


def test_persisted_index_supports_blockwise_search(spark, tmp_path):
    PhraseIndex.build(
        documents(spark, ["One two three four", "four, one two"]),
        tmp_path / "index",
        segment_bytes=8,
    )
    items = benchmark(spark, [(1, "one two three"), (2, "four")])
    matches = PhraseIndex(spark, tmp_path / "index").search(
        items, width=2, block_bytes=1
    )
    assert to_sorted_tuples(
        matches.select("doc_id", "item_id", "start", "end").collect()
    ) == to_sorted_tuples(
        [(0, "1", 0, 3), (0, "2", 3, 4), (1, "1", 1, 3), (1, "2", 0, 1)]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert (
        find_contamination(documents(spark, ["a"]), benchmark(spark, []))
        .first()
        .contaminated
        is False
    )


def test_job_matches_brute_force(spark, tiny_data):
    windows = index_windows_by_first_word(
        [tuple(item.values()) for item in stored(tiny_data, "benchmark")], 13
    )
    expected = []
    for row in stored(tiny_data):
        n_words, n_hit, items = compute_expected_hits(row["text"], windows)
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                n_words,
                n_hit,
                len(items),
                digest,
                0 < n_hit and n_words <= 20 * n_hit,
            )
        )
    assert to_sorted_tuples(
        report_contamination(spark, tiny_data).collect()
    ) == to_sorted_tuples(expected)
