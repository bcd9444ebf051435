"""Pipeline that cleans, deduplicates, decontaminates, mixes and tokenizes raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last
return exactly the columns of ``documents``; extra input columns are dropped. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct

from tradebook.llm.decontamination import find_contamination
from tradebook.llm.inputs import read_table
from tradebook.llm.jaccard_join import jaccard_groups
from tradebook.llm.jobs import SOURCE_WEIGHTS, export_documents
from tradebook.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    repeat_documents,
)
from tradebook.llm.quality_rules import apply_quality_rules
from tradebook.session import resolve_output_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules and remove their failing lines.

    Null and empty texts are dropped. Duplicate rows and nulls in other columns are preserved.
    """
    passed_df = apply_quality_rules(docs, keep=("doc_id", "lang", "source")).filter(
        "kept"
    )
    cleaned_cols = [
        col("clean_text").alias("text"),
        length("clean_text").cast("long").alias("n_chars"),
    ]
    return passed_df.select("document.*", *cleaned_cols).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (5-word shingles, Jaccard threshold 0.8).

    Texts without words never match other documents and are kept. Output ids are unique: rows that share
    an id are reduced to the maximum by struct ordering, and rows with a null id are dropped.
    """
    groups_df = jaccard_groups(docs, width=5, threshold=0.8)
    canonical_ids_df = groups_df.filter("doc_id = component_id").select("doc_id")
    canonical_df = docs.select(*COLUMNS).join(canonical_ids_df, "doc_id", "left_semi")
    return (
        canonical_df.groupBy("doc_id")
        .agg(F.max(struct(*COLUMNS[1:])).alias("rest"))
        .select("doc_id", "rest.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages in the ``benchmark`` table.

    Texts without words are kept. All rows that share an id, including null, are dropped if any is contaminated.
    """
    report_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    leaked_ids_df = (
        report_df.filter("contaminated")
        .select(col("doc_id").alias("leaked_id"))
        .distinct()
    )
    return docs.select(*COLUMNS).join(
        leaked_ids_df, col("doc_id").eqNullSafe(col("leaked_id")), "left_anti"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to round-robin source weights of 1, 2 and 3, treating null as its own source.

    Upsampled documents keep their id. Texts without words are dropped, and duplicate rows count separately.
    """
    return repeat_documents(
        mix_sources(
            docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), keep=COLUMNS
        )
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write token ids for every row, including duplicates and empty texts, and return their file locations."""
    return export_documents(docs, out)


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<out>/<stage>``, and the token files to ``<out>/tokens``.
    """
    output_dir = resolve_output_folder(spark, out, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"out": f"{output_dir}/tokens"} if stage is write_tokens else {}
        stage(spark, docs, sf_dir, **options).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
