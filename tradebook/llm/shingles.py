"""Build each document's word shingle set and its signatures, based on corpus-wide shingle frequencies.

Frequencies are computed without broadcasting a table of all shingles. Documents are hash-partitioned into
*blocks* and shingles into *buckets*, both of bounded size. A block sends its partial counts to each bucket
as one packed row and receives the corpus-wide frequencies in the same order. Even a shingle that appears
in every document costs only one entry per block.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, when, xxhash64

from tradebook.llm.batches import (
    Words,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    mark_run_starts,
    unpack_binary,
    sanitised_text,
)
from tradebook.llm.prefixes import PrefixScheme, update_hash

_BLOCK_BYTES = 8 << 20
_BYTES_PER_ROW = 32
_MAX_COUNT = 2**16 - 1


def build_shingle_signatures(
    docs: DataFrame, shingle_size: int, scheme: PrefixScheme
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``shared`` and ``signatures`` for every row of ``docs``.

    ``shared`` packs the 64-bit hashes of the shingles that also appear in other rows. Both ``shared`` and
    ``signatures`` are null for a document with too many unshared shingles to be similar to any other.
    """
    n_bytes = (
        docs.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )
    n_blocks = max(
        n_bytes // _BLOCK_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    partition_hash = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
        xxhash64("doc_id")
    )

    def group_by_block():
        block = pmod(partition_hash, lit(n_blocks)).alias("block")
        return docs.select(
            col("doc_id").cast("long").alias("doc_id"), sanitised_text(), block
        ).groupBy("block")

    levels = (
        group_by_block()
        .applyInArrow(
            lambda texts: _count(texts, shingle_size, n_blocks),
            "bucket long, asker long, keys binary, n binary",
        )
        .groupBy("bucket")
        .applyInArrow(_add_frequency_levels, "bucket long, asker long, levels binary")
    )
    return (
        group_by_block()
        .cogroup(levels.groupBy("asker"))
        .applyInArrow(
            lambda texts, bucket_levels: _sign(
                texts, bucket_levels, shingle_size, scheme
            ),
            "doc_id long, n_shingles long, shared binary, signatures array<long>",
        )
    )


def _build_shingle_sets(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, sorted within the text, and the per-text offsets."""
    words = Words.split(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than ``shingle_size`` words yields a single padded shingle.
    padded_offsets = lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()[
        words.codes
    ]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(shingle_size):
        hashes = update_hash(hashes, padded[offset : offset + len(hashes)])

    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    hashes = hashes[concat_ranges(padded_offsets[:-1], counts)]
    doc_indices = lengths_to_parent_indices(counts)
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:stop].sort()
    distinct_mask = mark_run_starts(doc_indices, hashes)
    return hashes[distinct_mask], lengths_to_offsets(
        np.bincount(doc_indices[distinct_mask], minlength=len(texts))
    )


def _count(block: pa.Table, shingle_size: int, n_buckets: int) -> pa.Table:
    """Count each shingle in a block. The hash's high 32 bits select the bucket and its low 32 bits are the key.

    Shingles that collide on both bucket and key are counted together. A collision can only overestimate
    a frequency, and does so consistently for all documents, so no similar pair is missed.
    """
    shingles, counts = np.unique(
        _build_shingle_sets(block["text"], shingle_size)[0], return_counts=True
    )
    buckets = (
        (shingles >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).astype(np.int64)
    offsets = np.append(np.flatnonzero(mark_run_starts(buckets)), len(buckets))
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]],
            "asker": pa.repeat(block["block"][0], len(offsets) - 1),
            "keys": pack_binary(shingles.astype(np.uint32), offsets),
            "n": pack_binary(np.minimum(counts, _MAX_COUNT).astype(np.uint16), offsets),
        }
    )


def _add_frequency_levels(bucket: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(bucket["keys"], np.uint32)
    shingle_indices = np.unique(keys, return_inverse=True)[1]
    levels = np.ceil(
        np.log2(np.bincount(shingle_indices, unpack_binary(bucket["n"], np.uint16)[0]))
    ).astype(np.uint8)
    return bucket.select(["bucket", "asker"]).append_column(
        "levels", pack_binary(levels[shingle_indices], offsets)
    )


def _sign(
    block: pa.Table, bucket_levels: pa.Table, shingle_size: int, scheme: PrefixScheme
) -> pa.Table:
    hashes, offsets = _build_shingle_sets(block["text"], shingle_size)
    levels = unpack_binary(bucket_levels.sort_by("bucket")["levels"], np.uint8)[0][
        np.unique(hashes, return_inverse=True)[1]
    ]
    sizes, is_shared = np.diff(offsets), levels > 0
    hashes = hashes[is_shared]
    levels = levels[is_shared]
    offsets = lengths_to_offsets(is_shared)[offsets]

    shared = [None] * len(block)
    signatures = [None] * len(block)
    for row in np.flatnonzero(
        (sizes > 0) & (np.diff(offsets) >= scheme.least_overlap(sizes))
    ):
        doc_slice = slice(offsets[row], offsets[row + 1])
        shared[row] = hashes[doc_slice].tobytes()
        signatures[row] = scheme.signatures(
            int(sizes[row]), hashes[doc_slice], levels[doc_slice]
        ).view(np.int64)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "shared": pa.array(shared, pa.binary()),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
        }
    )
