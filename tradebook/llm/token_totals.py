"""Token totals by source, language and tokenizer version, maintained incrementally from signed changes.

Totals are additive, so each change is a row with a ``sign``: an insert adds its count, a delete subtracts
the previous count, and an update does both. A batch processes only its own rows plus one row per total,
so the corpus is never recounted.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, octet_length

from tradebook.llm.batches import sanitised_text
from tradebook.llm.tokenizing import TextEncoder
from tradebook.sources.folder import Folder

GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and the exact ``n_tokens`` for every row of ``docs``.

    Null or empty text has zero tokens. Duplicate rows and rows with null ids are preserved.
    """
    texts = docs.select(*_key_columns(encoder), sanitised_text())
    return texts.mapInArrow(
        partial(_count, encoder),
        "doc_id long, source string, lang string, tokenizer string, n_tokens long",
    )


def estimate_tokens(
    docs: DataFrame, encoder: TextEncoder, bytes_per_token: float = 4.0
) -> DataFrame:
    """Approximate :func:`count_tokens` from byte length, for totals needed before exact counts are available."""
    return docs.select(
        *_key_columns(encoder),
        ceil(octet_length(sanitised_text()) / bytes_per_token).alias("n_tokens"),
    )


def build_insert_changes(counts: DataFrame) -> DataFrame:
    """Build change rows that add the documents in ``counts`` to the totals."""
    return counts.select(*GROUP_KEYS, "n_tokens", lit(1).alias("sign"))


def build_delete_changes(counts: DataFrame) -> DataFrame:
    """Build change rows that remove documents from the totals, given their last committed counts."""
    return counts.select(*GROUP_KEYS, "n_tokens", lit(-1).alias("sign"))


def build_update_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build change rows that replace documents' counts. A document may also move to another group."""
    return build_delete_changes(before).union(build_insert_changes(after))


class TokenTotals:
    """Versioned token totals stored under ``root``. Supports one writer at a time.

    Each commit writes a new snapshot of the totals, then a numbered commit log record that references the
    snapshot and the batch. A commit takes effect only once its record is written, so a job that fails at
    any point can be retried safely.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = str(root).rstrip("/")
        self._log = Folder(spark, f"{self._root}/commits")
        self._records: list[dict] = []

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [record["batch_id"] for record in self._commits()]

    def read(self, after: str | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty group as of batch ``after`` (default: the latest)."""
        records = (
            self._commits()
            if after is None
            else self._commits()[: self.batches().index(after) + 1]
        )
        if not records:
            return self._spark.createDataFrame([], _TOTALS_SCHEMA).limit(0)
        return self._stored(records[-1]["totals"])

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply ``changes`` idempotently. Return True if applied, or False if the batch was already committed.

        A null source, language or tokenizer is a valid group key, and a null count is treated as 0. An empty
        batch is recorded as a no-op. A batch that deletes more than a group contains is rejected entirely.
        """
        if batch_id in self.batches():
            return False
        version = len(self._records)
        snapshot_id = uuid.uuid4().hex
        sign = col("sign").cast("long")
        deltas = changes.select(
            *GROUP_KEYS, sign, sign * coalesce(col("n_tokens").cast("long"), lit(0))
        )
        totals = (
            self.read()
            .union(deltas)
            .groupBy(*GROUP_KEYS)
            .agg(*(F.sum(metric).alias(metric) for metric in ("n_docs", "n_tokens")))
        )
        totals.filter("n_docs != 0 OR n_tokens != 0").write.parquet(
            f"{self._root}/totals/{snapshot_id}"
        )

        invalid_row = (
            self._stored(snapshot_id).filter("n_docs <= 0 OR n_tokens < 0").first()
        )
        if invalid_row:
            raise ValueError(
                f"batch {batch_id} deletes what was never inserted and would leave {invalid_row.asDict()}"
            )
        self._log.write_json(
            f"{version:012d}.json", {"batch_id": batch_id, "totals": snapshot_id}
        )
        return True

    def _commits(self) -> list[dict]:
        self._records += map(
            self._log.read_json, self._log.names()[len(self._records) :]
        )
        return self._records

    def _stored(self, snapshot_id: str) -> DataFrame:
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self._root}/totals/{snapshot_id}"
        )


def _key_columns(encoder: TextEncoder) -> list:
    group_cols = (col(name).cast("string") for name in ("source", "lang"))
    return [
        col("doc_id").cast("long"),
        *group_cols,
        lit(encoder.version).alias("tokenizer"),
    ]


def _count(
    encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, _, offsets in encoder.encode(batches):
        yield batch.drop_columns(["text"]).append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )
