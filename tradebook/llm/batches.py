"""Array helpers for the Arrow batches that a task works through."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

WHITESPACE = b" \t\n\v\f\r"
# Every ASCII character but letters and digits. Characters beyond ASCII always belong to a word.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

BATCH_BYTES = 4 << 20


def sanitised_text() -> Column:
    """The column ``text`` as a task takes it: never null, and always valid UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``n_bytes`` of ``text``. A text is never cut."""
    for batch in batches:
        for part in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), n_bytes):
            yield batch[part]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of ``sizes``, each of which sums to less than ``limit`` without its last element."""
    lot = (np.cumsum(sizes) - sizes) // limit
    cuts = [*np.flatnonzero(mark_run_starts(lot)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it in any of ``columns``."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every pair, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For lists of the given lengths laid end to end, the number of the list that each element is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of the given lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two ``bounds``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )
    return packed.cast(pa.binary())


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """The contents of binary or string values, none of them null, as one array with its bounds."""
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if len(packed) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        packed.buffers()[1], np.int64, len(packed) + 1, packed.offset * 8
    )
    values = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


@dataclass(frozen=True)
class Words:
    """The words of several texts: text ``i`` reads ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ) -> "Words":
        """Take as words the longest runs of characters that are not among the ASCII ``separators``."""
        data, text_bounds = unpack_binary(texts, np.uint8)
        raw = data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(code not in separators for code in range(256))), bool
        )
        continues = np.zeros(len(raw) + 1, bool)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        lengths = np.flatnonzero(in_word & ~continues[1:]) + 1 - starts
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(raw.translate(None, separators)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> list[str]:
        """The vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of the vocabulary, the same in every task."""
        spelt = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, spelt), np.uint64, len(spelt))
