"""Load the input tables and tokenizer vocabulary for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from tradebook.llm.tokenizing import TextEncoder

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_encoder(tokenizer_path: str | None = None) -> TextEncoder:
    """Load the tokenizer from ``tokenizer_path``, defaulting to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    return TextEncoder.from_file(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
