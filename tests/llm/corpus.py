"""Small corpora for testing the text operators. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score label size weight spans salt block row kept document copies n_tokens start kind fold found".split()
_SYLLABLES = "an be co da el fi go ha in jo ka le mi no or pa re si tu ve".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[str | None | Mapping]) -> DataFrame:
    """Build a DataFrame from texts or partial rows. The added ``CONFLICTING_COLUMN_NAMES`` must not affect results."""
    df = spark.createDataFrame(pa.Table.from_pylist(filled(rows), SCHEMA))
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def filled(rows: Iterable[str | None | Mapping]) -> list[dict]:
    """Fill in default fields for texts or partial rows. ``doc_id`` defaults to the row index."""
    partial_rows = (row if isinstance(row, Mapping) else {"text": row} for row in rows)
    return [
        {"doc_id": i, "lang": "en", "source": "web", **row}
        for i, row in enumerate(partial_rows)
    ]


def stored(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic text from synthetic words, with up to three sentences per line."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[dict]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, nulls in other columns, and a duplicate."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "\x00",
        "Ünï 😀 çödé İ ΣΑΣ é ́x",
        generate_text("long", 60_000),
    ]
    rows = [{"doc_id": first_id + i, "text": text} for i, text in enumerate(texts)]
    duplicate_row = {
        "doc_id": -first_id,
        "text": generate_text("repeated", 70),
        "lang": None,
        "source": None,
    }
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        {"doc_id": None, "text": generate_text("no id", 60)},
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
