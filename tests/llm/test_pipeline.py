from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import SCHEMA, documents, make_edge_case_rows, generate_text
from tradebook.llm.token_files import read_token_files


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text("exam", 27)]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    texts = [
        generate_text("original", 300),
        generate_text("original", 300) + "\nA short addition.",
        generate_text("too short", 20),
        generate_text("leaky", 100) + "\n" + generate_text("exam", 27),
        generate_text("framed", 90) + "\nHome | News | Shop",
    ]
    documents(
        spark, [*texts, {"source": "rare", "text": generate_text("rare", 50)}]
    ).write.parquet(f"{data_dir}/documents.parquet")
    manifest = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    cleaned_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        [row.doc_id for row in df.orderBy("doc_id").collect()] for df in stage_dfs
    )

    assert all(df.columns == SCHEMA.names for df in stage_dfs)
    assert (cleaned_ids, deduplicated_ids, decontaminated_ids) == (
        [0, 1, 3, 4, 5],
        [0, 3, 4, 5],
        [0, 4, 5],
    )
    assert (
        Counter(mixed_ids)[5] == 3
        and sorted(row.doc_id for row in manifest) == mixed_ids
    )
    cleaned_doc = stage_dfs[0].filter("doc_id = 4").first()
    assert (cleaned_doc.text, cleaned_doc.n_chars) == (
        generate_text("framed", 90),
        len(generate_text("framed", 90)),
    )
    assert read_token_files(spark, f"{data_dir}/out/tokens").count() == len(mixed_ids)


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("quality_rules", 4),
        ("near_duplicates", 7),
        ("decontamination", 9),
        ("source_mix", 7),
        ("token_ids", 9),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        len(stage(spark, documents(spark, make_edge_case_rows()), data_dir).collect())
        == n_rows
    )
    assert stage(spark, documents(spark, []), data_dir).collect() == []
