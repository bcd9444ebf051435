from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    filled,
    to_sorted_tuples,
    make_edge_case_rows,
    stored,
)
from tradebook.llm.inputs import load_encoder
from tradebook.llm.jobs import total_tokens
from tradebook.llm.token_totals import (
    TokenTotals,
    count_tokens,
    build_delete_changes,
    build_insert_changes,
    build_update_changes,
)
from tradebook.sources.folder import Folder


def create_token_counts_df(spark, *rows: tuple):
    return spark.createDataFrame(
        list(rows), "source string, lang string, tokenizer string, n_tokens long"
    )


def compute_expected_totals(rows: list[dict]) -> list[tuple]:
    encoder = load_encoder()
    n_docs = Counter()
    n_tokens = Counter()
    tokenizer = Tokenizer.from_str(encoder.definition)
    for row in rows:
        group = (row["source"], row["lang"], encoder.version)
        n_docs[group] += 1
        n_tokens[group] += len(
            tokenizer.encode(row["text"] or "", add_special_tokens=False)
        )
    return to_sorted_tuples(
        (*group, n_docs[group], n_tokens[group]) for group in n_docs
    )


def test_inserts_updates_and_deletes_are_aggregated_exactly_once(spark, tmp_path):
    totals = TokenTotals(spark, tmp_path)
    counts_df = create_token_counts_df(
        spark,
        ("a", "en", "v1", 10),
        ("a", "en", "v1", 5),
        ("a", "en", "v2", 7),
        (None, None, "v1", None),
    )
    updates_df = build_update_changes(
        create_token_counts_df(spark, ("a", "en", "v1", 5)),
        create_token_counts_df(spark, ("a", "de", "v1", 6)),
    )
    assert totals.commit("load", build_insert_changes(counts_df))
    assert totals.commit(
        "fix",
        updates_df.union(
            build_delete_changes(create_token_counts_df(spark, ("a", "en", "v2", 7)))
        ),
    )
    assert totals.commit("nothing", build_insert_changes(create_token_counts_df(spark)))
    assert not TokenTotals(spark, tmp_path).commit(
        "load", build_insert_changes(counts_df)
    )
    assert totals.batches() == ["load", "fix", "nothing"]
    assert to_sorted_tuples(totals.read().collect()) == to_sorted_tuples(
        [("a", "en", "v1", 1, 10), ("a", "de", "v1", 1, 6), (None, None, "v1", 1, 0)]
    )
    assert ("a", "en", "v1", 2, 15) in totals.read(after="load").collect()


def test_failed_or_rejected_commit_leaves_state_unchanged(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise OSError("lost")

    totals = TokenTotals(spark, tmp_path)
    counts_df = create_token_counts_df(spark, ("a", "en", "v1", 10))
    with pytest.raises(ValueError, match="never inserted"):
        totals.commit("too early", build_delete_changes(counts_df))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_json", fail_write)
        totals.commit("load", build_insert_changes(counts_df))
    assert totals.batches() == [] and totals.read().collect() == []
    assert totals.commit("load", build_insert_changes(counts_df))
    assert totals.read().collect() == [("a", "en", "v1", 1, 10)]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_is_counted(spark, tmp_path, rows):
    totals = TokenTotals(spark, tmp_path)
    totals.commit(
        "load",
        build_insert_changes(count_tokens(documents(spark, rows), load_encoder())),
    )
    assert to_sorted_tuples(totals.read().collect()) == compute_expected_totals(
        filled(rows)
    )


def test_total_tokens_job_is_exact_and_idempotent(spark, tiny_data, tmp_path):
    for _ in range(2):
        assert to_sorted_tuples(
            total_tokens(spark, tiny_data, str(tmp_path)).collect()
        ) == compute_expected_totals(stored(tiny_data))
