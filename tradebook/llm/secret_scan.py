"""Detect credentials and distinguish leaks from examples by how many owners publish them.

A value published by many unrelated owners was copied from documentation. A high-entropy value with a
single owner, in any number of repositories, probably belongs to that owner and is still valid. Values are
hashed in the row where they are detected, so no plaintext credential is shuffled, stored or returned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tradebook.llm.expressions import find_matches, let, record, text_or_empty
from tradebook.llm.scratch import Scratch
from tradebook.operators.skew import salted_join
from tradebook.session import materialize


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of credential.

    A match is a candidate if at least ``min_length`` characters remain after stripping the ``label`` prefix.
    Candidates from a ``base`` detector are always reported; others are reported only if classified as live.
    Text that does not contain ``marker`` is skipped.
    """

    kind: str
    pattern: str
    base: bool = False
    marker: str = ""
    label: str = ""
    min_length: int = 1


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
# Publicly documented formats of common credentials.
DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT_PATTERN + r"[A-Za-z0-9+/_.=-]++",
        base=True,
        label=_ASSIGNMENT_PATTERN,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}+", base=True, marker="AKIA"),
    Detector("hex", r"[0-9a-f]{24,}+", base=True),
    Detector(
        "service",
        r"(?<!\w)(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}+",
    ),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", marker="eyJ"),
    Detector("bearer", r"(?<=Bearer )(?!eyJ)[\w.~+/=-]{20,}+", marker="Bearer "),
    Detector(
        "url",
        r"(?<=://)[^\s:/@]{1,64}+:[^\s/@]{1,256}+(?=@)",
        marker="://",
        label="[^:]++:",
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        marker="PRIVATE KEY",
    ),
)
SECRET_KINDS = tuple(detector.kind for detector in DETECTORS)
# Matches common placeholder words, and identifiers such as ``settings.db_password``.
_PLACEHOLDER_PATTERN = r"(?i:example|changeme|placeholder|redacted|your[_-]|dummy|xxxxxx|123456)|^[a-z_.-]++$|^[A-Z_.-]++$"
_MIN_LIVE_SECRET_LENGTH = 8
_MIN_ENTROPY_BITS_PER_CHAR = 2.5


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
) -> DataFrame:
    """Return ``doc_id`` and ``findings``, sorted by start offset, for every row of ``docs``.

    A finding has ``start`` and exclusive ``end`` in code points, ``kind``, ``base``, the SHA-256
    ``digest`` of its value, that value's corpus-wide ``n_owners`` and ``n_repositories``, and a ``verdict``:

    ``example``
        published by at least ``min_example_owners`` owners, or by multiple owners across at least
        ``min_example_repositories`` repositories;
    ``live``
        any other value that looks randomly generated;
    ``placeholder``
        all remaining values.

    ``owner_col`` and ``repository_col`` name columns of ``docs``, in which null counts as a distinct value.
    Null or empty text has no findings. Duplicate rows and rows with null ids are preserved, and duplicates
    do not inflate the counts.
    """
    with Scratch(docs.sparkSession) as scratch:
        scanned = scratch.table(
            docs.select(
                monotonically_increasing_id().alias("row"),
                "doc_id",
                xxhash64(owner_col).alias("owner"),
                xxhash64(repository_col).alias("repository"),
                _find_candidates(text_or_empty()).alias("candidates"),
            )
        )
        candidates = scanned.select("row", "owner", "repository", inline("candidates"))
        n_owners = col("n_owners")
        n_repositories = col("n_repositories")
        is_example = (n_owners >= min_example_owners) | (n_owners > 1) & (
            n_repositories >= min_example_repositories
        )
        verdict = (
            when(is_example, "example")
            .when(col("looks_live"), "live")
            .otherwise("placeholder")
        )
        finding = struct(
            "start",
            "end",
            "kind",
            "base",
            "digest",
            "n_owners",
            "n_repositories",
            "verdict",
        )
        findings = (
            salted_join(
                candidates,
                _count_owners_and_repositories(candidates),
                ["digest"],
                ["row"],
            )
            .withColumn("verdict", verdict)
            .filter(col("base") | (col("verdict") == "live"))
            .groupBy("row")
            .agg(sort_array(collect_list(finding)).alias("findings"))
        )
        doc_findings = scanned.select("row", "doc_id").join(findings, "row", "left")
        return materialize(
            doc_findings.select(
                "doc_id", coalesce("findings", array()).alias("findings")
            )
        )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Compute exact distinct counts per digest, aggregating in stages so a hot key never overloads one task."""
    return (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )


def _find_candidates(text: Column) -> Column:
    def run_detector(detector: Detector) -> Column:
        def build_candidate(match: Column) -> Column:
            value = regexp_replace(match["value"], f"^{detector.label}", "")
            detector_fields = {"kind": lit(detector.kind), "base": lit(detector.base)}
            return record(
                start=match["start"], end=match["end"], **detector_fields, value=value
            )

        matches = when(
            text.contains(detector.marker), find_matches(text, detector.pattern)
        ).otherwise(array())
        return F.filter(
            transform(matches, build_candidate),
            lambda candidate: F.length(candidate["value"]) >= detector.min_length,
        )

    def classify_and_hash(candidate: Column) -> Column:
        classified = candidate.withField(
            "looks_live", _is_likely_live_secret(candidate["value"])
        )
        return classified.withField("digest", sha2(candidate["value"], 256)).dropFields(
            "value"
        )

    return transform(concat(*map(run_detector, DETECTORS)), classify_and_hash)


def _is_likely_live_secret(value: Column) -> Column:
    length = F.length(value)

    def add_entropy_term(acc: Column, character: Column) -> Column:
        return let(
            1 - F.length(replace(value, character)) / length,
            lambda prob: acc - prob * log2(prob),
        )

    entropy = aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)
    return (
        (length >= _MIN_LIVE_SECRET_LENGTH)
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (entropy >= _MIN_ENTROPY_BITS_PER_CHAR)
    )
