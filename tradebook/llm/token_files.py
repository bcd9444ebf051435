"""Store token ids in flat binary files that a training job can memory-map.

A dataset is a sequence of shards in ascending ``doc_id`` order. Each has three little-endian files:

``<name>.ids``
    Concatenated token ids, as unsigned 16-bit integers, or 32-bit if the vocabulary needs them.
``<name>.offsets``
    Unsigned 64-bit: each document's start offset in the shard, followed by the final end offset.
``<name>.docs``
    Signed 64-bit: each document's id. The minimum value is the sentinel for null.

The Parquet table ``manifest`` lists the shards, each with its ``base``: the number of tokens in all
preceding shards. It is committed last, and every task attempt writes under a unique name, so files from
failed or speculative attempts are never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from tradebook.llm.batches import slice_by_size, pack_binary, sanitised_text
from tradebook.llm.tokenizing import TextEncoder
from tradebook.sources.folder import Folder, resolve_filesystem

NULL_ID = -(2**63)
_SHARD_SCHEMA = "shard long, name string, id_bytes long, n_docs long, n_tokens long"
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Shard:
    """The three arrays of a shard. ``shard[i]`` is a zero-copy view of the ``i``-th document's token ids."""

    ids: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, root: str, name: str, id_bytes: int) -> "Shard":
        """Memory-map the files of a manifest entry, or read them into memory if the filesystem is not local."""
        filesystem, folder = resolve_filesystem(root)
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )

        def load_array(suffix: str, dtype: str) -> np.ndarray:
            with open_file(f"{folder}/{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        shard = cls(
            load_array("ids", f"<u{id_bytes}"),
            load_array("offsets", "<u8"),
            load_array("docs", "<i8"),
        )
        if len(shard.offsets) != len(shard) + 1 or shard.offsets[-1] != len(shard.ids):
            raise OSError(f"the files of shard {name} in {root} do not agree in length")
        return shard

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids[self.offsets[index] : self.offsets[index + 1]]


def write_token_files(
    docs: DataFrame,
    root: str,
    encoder: TextEncoder,
    end_id: int,
    shard_text_bytes: int = 64 << 20,
) -> None:
    """Tokenize each text, append ``end_id`` and write the dataset to ``root``, which must be new or empty.

    ``shard_text_bytes`` is an approximate limit on the text per shard. Null or empty text produces only
    ``end_id``. Duplicate rows are preserved, rows with the same id are ordered by text hash, and null ids
    sort first. Empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError(f"end_id must fit an unsigned 32-bit integer, not {end_id}")
    folder = Folder(spark, root)
    if folder.names():
        raise FileExistsError(f"{root} is not empty")
    folder.create()

    texts = docs.select(col("doc_id").cast("long"), sanitised_text())
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        n_bytes // shard_text_bytes + 1, spark.sparkContext.defaultParallelism
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    shards = (
        texts.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_write_shard, folder.uri, encoder, end_id), _SHARD_SCHEMA)
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("base", base_offset).write.parquet(f"{folder.path}/manifest")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per shard: ``shard``, ``name``, ``id_bytes``, ``n_docs``, ``n_tokens`` and ``base``."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(f"{root}/manifest")


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    manifest = read_manifest(spark, root)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_shards, Folder(spark, root).uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(
    root: str, encoder: TextEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, folder = resolve_filesystem(root)
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
    id_bytes = 2 if max(encoder.n_ids, end_id + 1) <= 2**16 else 4
    n_docs = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{folder}/{name}.ids") as id_file,
        filesystem.open_output_stream(f"{folder}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{folder}/{name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch, ids, offsets in encoder.encode(chain([first_batch], batches)):
            end_offsets = n_tokens + offsets[1:] + np.arange(1, len(batch) + 1)
            id_file.write(np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id))
            offset_file.write(end_offsets.astype("<u8"))
            doc_file.write(batch["doc_id"].fill_null(NULL_ID).to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), int(end_offsets[-1])
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard_id,
                "name": name,
                "id_bytes": id_bytes,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
        ]
    )


def _read_shards(
    root: str, manifests: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(manifest.to_pylist() for manifest in manifests):
        shard = Shard.open(root, entry["name"], entry["id_bytes"])
        offsets = shard.offsets.astype(np.int64)
        for chunk in slice_by_size(np.diff(offsets), _IDS_PER_BATCH):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            doc_ids = shard.doc_ids[chunk]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID),
                    "start": entry["base"] + chunk_offsets[:-1],
                    "n_tokens": np.diff(chunk_offsets),
                    "ids": pack_binary(
                        shard.ids[chunk_offsets[0] : chunk_offsets[-1]].astype("<u4"),
                        chunk_offsets - chunk_offsets[0],
                    ),
                }
            )
