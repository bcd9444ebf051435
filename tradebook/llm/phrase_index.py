"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. A *segment* covers a few megabytes of text and has one row per
term, holding its posting list. Even the most frequent term therefore has a short list in each segment.
Phrases are matched per segment, and each task receives only the posting lists of the query terms.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tradebook.llm.batches import (
    NON_ALPHANUMERIC,
    Words,
    rebatch_by_bytes,
    slice_by_size,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack_binary,
    concat_ranges,
    unpack_binary,
    sanitised_text,
)
from tradebook.session import materialize

_INDEX_SCHEMA = "segment string, term string, positions binary, first long, doc_id long, n_words long"
_MATCH_SCHEMA = (
    "segment string, first long, doc_id long, item_id string, start long, end long"
)
# Document metadata rows are stored under the empty term, which cannot collide with a real word.
_DOCUMENT_SENTINEL_TERM = ""
_ANCHORS_PER_BATCH = 1 << 20
_BYTES_PER_ITEM = 64
_SENTINEL_POSITION = 2**32 - 2


class PhraseIndex:
    """An inverted index stored as Parquet. Documents are keyed by ``segment`` and ``first`` position."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._entries = spark.read.schema(_INDEX_SCHEMA).parquet(str(path))

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> "PhraseIndex":
        """Index every word of every row of ``docs`` into the new folder ``path``, without a shuffle."""
        texts_df = docs.select(col("doc_id").cast("long"), sanitised_text())
        texts_df.mapInArrow(
            partial(_index_segments, segment_bytes), _INDEX_SCHEMA
        ).write.parquet(str(path))
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``first``, ``doc_id`` and ``n_words`` for every indexed row, even those with no words."""
        return self._entries.filter(col("term") == _DOCUMENT_SENTINEL_TERM).select(
            "segment", "first", "doc_id", "n_words"
        )

    def search(
        self, items_df: DataFrame, width: int, slop: int = 0, block_bytes: int = 4 << 20
    ) -> DataFrame:
        """Find spans that match ``width`` consecutive words of an item in ``items_df`` (``item_id``, ``text``).

        Shorter items must match in full, and items without words match nothing. With ``slop``, the words
        must still appear in order, with up to that many intervening words. Each output row has a document,
        an ``item_id`` as a string, and the word offsets ``start`` and exclusive ``end`` of a span formed by
        merging overlapping matches.

        Items are sent to tasks in blocks of ``block_bytes``, with one index scan per block.
        """
        if width < 1 or slop < 0:
            raise ValueError("width must be at least 1 and slop must not be negative")
        matches_df = self._spark.createDataFrame([], _MATCH_SCHEMA).limit(0)
        for item_ids, texts in _iter_item_blocks(items_df, block_bytes):
            matches_df = matches_df.union(
                materialize(
                    self._search_block(item_ids, _split_words(texts), width, slop)
                )
            )
        return matches_df

    def _search_block(
        self, item_ids: pa.Array, query_words: Words, width: int, slop: int
    ) -> DataFrame:
        terms = pa.table(
            {
                "term": [_DOCUMENT_SENTINEL_TERM, *query_words.spellings()],
                "code": np.arange(-1, len(query_words.vocabulary)),
            }
        )
        return (
            self._entries.join(broadcast(self._spark.createDataFrame(terms)), "term")
            .drop("term")
            .groupBy("segment")
            .applyInArrow(
                lambda entries: _search_segment(
                    entries, item_ids, query_words, width, slop
                ),
                _MATCH_SCHEMA,
            )
        )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), NON_ALPHANUMERIC)


def _iter_item_blocks(
    items_df: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    item_ids, texts, n_bytes = [], [], 0
    for item_id, text in items_df.select(
        col("item_id").cast("string"), sanitised_text()
    ).toLocalIterator():
        item_ids.append(item_id)
        texts.append(text)
        n_bytes += len(f"{item_id}{text}".encode()) + _BYTES_PER_ITEM
        if n_bytes >= block_bytes:
            yield pa.array(item_ids, pa.string()), pa.array(texts)
            item_ids, texts, n_bytes = [], [], 0
    if texts:
        yield pa.array(item_ids, pa.string()), pa.array(texts)


def _index_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, segment_bytes):
        words = _split_words(batch["text"])
        # Leave a one-position gap after each document so that even empty documents have unique start positions.
        positions = np.arange(len(words.codes)) + lengths_to_parent_indices(
            words.counts
        )
        positions_by_term = np.sort(
            words.codes.astype(np.int64) << 32 | positions
        ).astype("<u4")
        postings = {
            "term": words.vocabulary.cast(pa.string()),
            "positions": pack_binary(
                positions_by_term, lengths_to_offsets(np.bincount(words.codes))
            ),
        }
        documents = {
            "term": pa.repeat(_DOCUMENT_SENTINEL_TERM, len(batch)),
            "first": words.bounds[:-1] + np.arange(len(batch)),
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
        }
        entries = pa.concat_tables(
            [pa.table(postings), pa.table(documents)], promote_options="default"
        )
        yield from entries.add_column(
            0, "segment", pa.repeat(uuid.uuid4().hex, len(entries))
        ).to_batches()


@dataclass(frozen=True)
class _Postings:
    """A segment's posting lists for the query terms, packed into one sorted array of ``term << 32 | position``."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, posting_lists: pa.Table, n_terms: int) -> "_Postings":
        positions, bounds = unpack_binary(posting_lists["positions"], "<u4")
        lengths = np.zeros(n_terms, np.int64)
        lengths[posting_lists["code"].to_numpy()] = np.diff(bounds)
        return cls(
            np.append(
                lengths_to_parent_indices(lengths) << 32 | positions, n_terms << 32
            ),
            lengths_to_offsets(lengths),
        )

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        return self.bounds[terms + 1] - self.bounds[terms]

    def positions(self, terms: np.ndarray) -> np.ndarray:
        return (
            self.keys[concat_ranges(self.bounds[terms], self.lengths(terms))]
            & 0xFFFFFFFF
        )

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        base = terms << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + min_positions)] - base,
            _SENTINEL_POSITION,
        )


def _search_segment(
    entries: pa.Table, item_ids: pa.Array, query_words: Words, width: int, slop: int
) -> pa.Table:
    documents = entries.filter(pc.field("code") < 0).sort_by("first")
    postings = _Postings.of(
        entries.filter(pc.field("code") >= 0).sort_by("code"),
        len(query_words.vocabulary),
    )
    doc_starts = documents["first"].to_numpy()
    n_words = documents["n_words"].to_numpy()

    n_ngrams = np.where(
        query_words.counts > 0, np.maximum(query_words.counts - width + 1, 1), 0
    )
    item_indices = lengths_to_parent_indices(n_ngrams)
    # Pad n-grams shorter than width by repeating the last word at the same offset.
    offsets = np.minimum(np.arange(width), query_words.counts[item_indices, None] - 1)
    terms = query_words.codes[
        concat_ranges(query_words.bounds[:-1], n_ngrams)[:, None] + offsets
    ].astype(np.int64)

    match_batches = [np.empty((3, 0), np.int64)]
    for batch in slice_by_size(
        postings.lengths(terms).min(axis=1) * (slop + 1), _ANCHORS_PER_BATCH
    ):
        ngram_ids, starts = _intersect_postings(
            postings, terms[batch], offsets[batch], slop
        )
        ngram_ids, starts, ends = _verify_word_order(
            postings, terms[batch], offsets[batch], slop, ngram_ids, starts
        )
        doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
        within_doc = ends <= doc_starts[doc_indices] + n_words[doc_indices]
        match_batches.append(
            _merge_overlaps(
                item_indices[batch][ngram_ids[within_doc]],
                starts[within_doc],
                ends[within_doc],
            )
        )
    matched_items, starts, ends = _merge_overlaps(
        *np.concatenate(match_batches, axis=1)
    )
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    doc_columns = {
        name: documents[name].take(doc_indices)
        for name in ("segment", "first", "doc_id")
    }
    span_columns = {
        "item_id": item_ids.take(matched_items),
        "start": starts - doc_starts[doc_indices],
        "end": ends - doc_starts[doc_indices],
    }
    return pa.table(doc_columns | span_columns)


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, offsets: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate n-gram ids and starts by intersecting offset-aligned posting lists, rarest term first."""
    frequency_order = np.argsort(postings.lengths(terms), axis=1)
    terms = np.take_along_axis(terms, frequency_order, 1)
    offsets = np.take_along_axis(offsets, frequency_order, 1)
    ngram_ids = lengths_to_parent_indices(postings.lengths(terms[:, 0]))
    max_starts = postings.positions(terms[:, 0]) - offsets[ngram_ids, 0]
    ngram_ids = np.repeat(ngram_ids, slop + 1)
    starts = np.maximum(max_starts[:, None] - np.arange(slop + 1), 0).ravel()
    for rank in range(1, terms.shape[1]):
        expected_positions = starts + offsets[ngram_ids, rank]
        within_slop = (
            postings.next_position(terms[ngram_ids, rank], expected_positions)
            <= expected_positions + slop
        )
        ngram_ids = ngram_ids[within_slop]
        starts = starts[within_slop]
    return ngram_ids, starts


def _verify_word_order(
    postings: _Postings,
    terms: np.ndarray,
    offsets: np.ndarray,
    slop: int,
    ngram_ids: np.ndarray,
    starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the candidates whose words appear in order, and find the earliest end position of each match."""
    last_position = starts
    last_offset = offsets[ngram_ids, -1]
    for i in range(1, terms.shape[1]):
        last_position = np.where(
            i <= last_offset,
            postings.next_position(terms[ngram_ids, i], last_position + 1),
            last_position,
        )
    is_match = (postings.next_position(terms[ngram_ids, 0], starts) == starts) & (
        last_position <= starts + last_offset + slop
    )
    return ngram_ids[is_match], starts[is_match], last_position[is_match] + 1


def _merge_overlaps(
    item_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge each item's overlapping or adjacent spans and return their item indices, starts and ends."""
    order = np.lexsort((starts, item_indices))
    start_keys = (item_indices << 32 | starts)[order]
    max_end_keys = np.maximum.accumulate((item_indices << 32 | ends)[order])
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = start_keys[1:] > max_end_keys[:-1]
    return np.stack(
        [
            start_keys[is_new_span] >> 32,
            start_keys[is_new_span] & 0xFFFFFFFF,
            max_end_keys[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
        ]
    )
