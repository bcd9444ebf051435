import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    filled,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    stored,
)
from tradebook.llm.inputs import TOKENIZER_FILE, load_encoder
from tradebook.llm.jobs import export_token_ids
from tradebook.llm.token_files import (
    Shard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tradebook.llm.tokenizing import TextEncoder


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_token_ids(
    name: str, rows: list[dict], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return [
        [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, end_id]
        for row in rows
    ]


@pytest.mark.parametrize(
    "name, by_word, end_id",
    [(TOKENIZER_FILE, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_and_match_tokenizer(
    spark, tmp_path, name, by_word, end_id
):
    edge_case_texts = [
        "It 's  what\n'll be<|endoftext|>x 12,5",
        "a ~ b~ ~c",
        "a b\x1cc\u0085d",
    ]
    rows = filled([*edge_case_texts, generate_text(1, 500), *make_edge_case_rows()])
    encoder = TextEncoder.from_file(vocabulary(name))
    root = str(tmp_path / "token files")
    assert encoder.by_word is by_word
    write_token_files(documents(spark, rows), root, encoder, end_id)
    actual = read_token_files(spark, root).orderBy("start").collect()
    assert to_sorted_tuples(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == to_sorted_tuples(
        zip(
            (row["doc_id"] for row in rows),
            compute_expected_token_ids(name, rows, end_id),
        )
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row["doc_id"] for row in rows[:-1]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        *"aZéßÿİΣ.,!?'~7 \n\t\x00\x1c\xa0\u0301\u2003😀",
        "'s",
        "'LL",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = filled(
        "".join(rng.choices([*fragments, *" " * 8], k=rng.randrange(30)))
        for _ in range(5000)
    )
    ((_, ids, offsets),) = load_encoder().encode([pa.RecordBatch.from_pylist(rows)])
    assert [
        [*doc_tokens.tolist(), 1] for doc_tokens in np.split(ids, offsets[1:-1])
    ] == compute_expected_token_ids(TOKENIZER_FILE, rows, 1)


def test_shards_are_flat_arrays_and_corruption_is_detected(spark, tmp_path):
    rows = filled([generate_text(seed, 30) for seed in range(40)])
    root = str(tmp_path)
    write_token_files(documents(spark, rows), root, load_encoder(), 1)
    shards = read_manifest(spark, root).orderBy("shard").collect()
    expected = compute_expected_token_ids(TOKENIZER_FILE, rows, 1)
    flat_ids = np.concatenate(
        [np.memmap(tmp_path / f"{shard.name}.ids", "<u2", "r") for shard in shards]
    )
    assert len(shards) > 1 and flat_ids.tolist() == sum(expected, [])
    assert (
        Shard.open(root, shards[0].name, shards[0].id_bytes)[0].tolist() == expected[0]
    )

    (tmp_path / "shard-000000-of-a-lost-attempt.ids").write_bytes(b"\x07")
    assert read_token_files(spark, root).count() == len(rows)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), root, load_encoder(), 1)
    os.truncate(tmp_path / f"{shards[0].name}.ids", 2)
    with pytest.raises(OSError, match="do not agree"):
        Shard.open(root, shards[0].name, shards[0].id_bytes)


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), load_encoder(), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_export_job_lists_every_document(spark, tiny_data):
    rows = sorted(stored(tiny_data), key=lambda row: row["doc_id"])
    ids = compute_expected_token_ids(TOKENIZER_FILE, rows, 1)
    expected = [
        (row["doc_id"], start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for row, doc_tokens, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert to_sorted_tuples(
        export_token_ids(spark, tiny_data).collect()
    ) == to_sorted_tuples(expected)
