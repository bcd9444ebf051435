"""Job entry points that run the corpus operators on a folder of ``documents``, ``labels`` and ``benchmark`` tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tradebook.llm import personal_candidates, secret_scan
from tradebook.llm.decontamination import find_contamination
from tradebook.llm.expressions import count_where, format_spans
from tradebook.llm.inputs import load_encoder, read_table
from tradebook.llm.jaccard_join import jaccard_groups
from tradebook.llm.mixing import assign_round_robin_weights, mix_sources
from tradebook.llm.personal_data import find_personal_data, fit_span_model
from tradebook.llm.personal_examples import generate_synthetic_annotations
from tradebook.llm.quality_model import fit_quality_model, score_quality
from tradebook.llm.quality_rules import apply_quality_rules
from tradebook.llm.token_files import read_token_files, write_token_files
from tradebook.llm.token_totals import (
    TokenTotals,
    count_tokens,
    build_delete_changes,
    estimate_tokens,
    build_insert_changes,
    build_update_changes,
)
from tradebook.llm.toxicity import fit_toxicity_model, score_toxicity
from tradebook.session import materialize, resolve_output_folder

SOURCE_WEIGHTS = (1, 2, 3)
EOS_TOKEN_ID = 1


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the strict matches."""
    model = fit_span_model(generate_synthetic_annotations(spark))
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"), model)
    counted_kinds = ("email", "ip", "card", "phone")
    return pii_df.select(
        "doc_id",
        *_build_span_report_columns(
            "spans", "strict", counted_kinds, personal_candidates.PII_KINDS
        ),
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, treating sources as owners and documents as repositories."""
    findings_df = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))

    def count_verdict(verdict: str) -> Column:
        return count_where(col("findings.verdict"), lambda x: x == verdict).alias(
            f"n_{verdict}"
        )

    report_columns = _build_span_report_columns(
        "findings", "base", ("assign", "access", "hex"), secret_scan.SECRET_KINDS
    )
    return findings_df.select(
        "doc_id", *report_columns, count_verdict("live"), count_verdict("example")
    )


def total_tokens(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Add the documents in ``data_dir`` to the token totals under ``out`` and return the totals.

    Commits three batches: insert estimates, update them with exact counts, then delete documents
    with zero tokens. Rerunning on the same folder is idempotent.
    """
    docs = read_table(spark, data_dir, "documents")
    encoder = load_encoder(tokenizer)
    totals = TokenTotals(spark, resolve_output_folder(spark, out, "token-totals"))
    batch_prefix = f"{str(data_dir).rstrip('/')} {encoder.version}"
    if f"{batch_prefix} prune" not in totals.batches():
        estimates_df = estimate_tokens(docs, encoder)
        totals.commit(f"{batch_prefix} estimate", build_insert_changes(estimates_df))
        counts_df = materialize(count_tokens(docs, encoder))
        totals.commit(
            f"{batch_prefix} count", build_update_changes(estimates_df, counts_df)
        )
        totals.commit(
            f"{batch_prefix} prune",
            build_delete_changes(counts_df.filter("n_tokens = 0")),
        )
    return totals.read()


def classify_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _apply_threshold(score_quality(docs, model), held_out, threshold)


def classify_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _apply_threshold(score_toxicity(docs, model), held_out, threshold)


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept after its failing lines are removed."""
    results_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_removed = sum(
        col("removed")[rule] for rule in results_df.schema["removed"].dataType.names
    )
    return results_df.select(
        "document.doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "lost_share",
        n_removed.alias("n_removed_lines"),
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    width: int = 4,
    threshold: float = 0.85,
    count_links: bool = False,
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates.

    With ``count_links``, also report each document's number of direct near-duplicates.
    """
    return jaccard_groups(
        read_table(spark, data_dir, "documents"),
        width,
        threshold,
        count_links=count_links,
    )


def report_contamination(
    spark: SparkSession, data_dir: str, width: int = 13, slop: int = 0
) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matched items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_df, width, slop).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def plan_source_mix(
    spark: SparkSession, data_dir: str, budget_share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute each document's copy count in a mix with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    mix_df = mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), budget_share, max_copies
    )
    return mix_df.select(
        "document.doc_id", "size", "source_size", "target", "taken", "copies"
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as binary token ids and return each one's offset, token count and checksum."""
    return export_documents(read_table(spark, data_dir, "documents"), out, tokenizer)


def export_documents(
    docs: DataFrame, out: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Export any DataFrame of documents in the same way as :func:`export_token_ids`."""
    output_dir = resolve_output_folder(docs.sparkSession, out, "tokens")
    write_token_files(docs, output_dir, load_encoder(tokenizer), EOS_TOKEN_ID)
    tokens_df = read_token_files(docs.sparkSession, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _build_span_report_columns(
    spans_col: str,
    base_flag_field: str,
    counted_kinds: Sequence[str],
    kinds: Sequence[str],
) -> list[Column]:
    base_spans = F.filter(spans_col, lambda span: span[base_flag_field])

    def count_kind(kind: str) -> Column:
        return count_where(base_spans["kind"], lambda x: x == kind).alias(f"n_{kind}")

    digest = sha2(format_spans(base_spans, kinds), 256).alias("base_sha256")
    return [
        *map(count_kind, counted_kinds),
        digest,
        format_spans(col(spans_col), kinds).alias("spans"),
    ]


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _apply_threshold(
    scores_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
