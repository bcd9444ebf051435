"""Compare shingle sets within a *tile*, a group of documents whose total size is bounded.

The input, ``seats``, has one row per tile member: a document with its ``n_shingles`` and ``shared``
shingles. Members marked ``is_probe`` are compared with the whole tile, the others only with probes.
A tile emits at most one row per member, regardless of the number of similar pairs.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradebook.llm.batches import lengths_to_parent_indices, mark_run_starts
from tradebook.llm.prefixes import PrefixScheme

_TILE_KEYS = ("pivot", "row", "column")
_MATRIX_COLUMNS = 4096
_ROWS_PER_BATCH = 1 << 16

TileMembers = list[dict]


def map_tiles(
    seats: DataFrame,
    tile_fn: Callable[[TileMembers], Sequence[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``tile_fn`` to each tile's members, sorted by ``doc_id``. It returns one integer array per output column."""
    schema = pa.schema(dict.fromkeys(output_cols, pa.int64()))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = [[] for _ in output_cols]
        for _, tile in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter(*_TILE_KEYS),
        ):
            for column, values in zip(columns, tile_fn(list(tile))):
                column += values.tolist()
            if len(columns[0]) >= _ROWS_PER_BATCH:
                yield pa.record_batch(columns, schema=schema)
                columns = [[] for _ in output_cols]
        yield pa.record_batch(columns, schema=schema)

    partitioned = seats.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "doc_id"
    )
    return partitioned.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in output_cols)
    )


def spanning_links(
    scheme: PrefixScheme, seats: TileMembers
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root document to its root, the smallest id in its component within the tile."""
    doc_ids = _extract_column(seats, "doc_id")
    probes = np.flatnonzero(_extract_column(seats, "is_probe"))
    roots = doc_ids[
        _label_components(_build_match_matrix(scheme, seats, probes), probes)
    ]
    return doc_ids[roots < doc_ids], roots[roots < doc_ids]


def link_counts(
    scheme: PrefixScheme, seats: TileMembers
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and link counts of the tile's linked documents, weighting each neighbour by ``n_copies``.

    A tile on the diagonal of its grid compares probes with each other; any other tile compares probes with
    non-probes. A member's ``pivots`` list its neighbourhoods up to the current one, so a pair is counted
    only in the first neighbourhood it shares.
    """
    is_probe = _extract_column(seats, "is_probe")
    n_copies = _extract_column(seats, "n_copies")
    probes = np.flatnonzero(is_probe)
    pair_mask = (
        probes[:, None] < probes if seats[0]["row"] == seats[0]["column"] else ~is_probe
    )
    is_first_shared_pivot = (
        _compute_intersection_sizes(
            [np.array(member["pivots"]) for member in seats], probes
        )
        == 1
    )
    adjacency = (
        _build_match_matrix(scheme, seats, probes) & pair_mask & is_first_shared_pivot
    )
    n_links = n_copies[probes] @ adjacency
    n_links[probes] += adjacency @ n_copies
    return _extract_column(seats, "doc_id")[n_links > 0], n_links[n_links > 0]


def _extract_column(seats: TileMembers, name: str) -> np.ndarray:
    return np.array([member[name] for member in seats])


def _build_match_matrix(
    scheme: PrefixScheme, seats: TileMembers, probes: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the (probe, member) pairs that meet the similarity threshold."""
    sizes = _extract_column(seats, "n_shingles")
    intersection_sizes = _compute_intersection_sizes(
        [np.frombuffer(member["shared"], np.uint64) for member in seats], probes
    )
    return scheme.are_similar(
        intersection_sizes, sizes[probes, None] + sizes - intersection_sizes
    )


def _compute_intersection_sizes(
    sets: list[np.ndarray], probes: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each probe with each set by multiplying binary incidence matrices."""
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    rows = lengths_to_parent_indices([len(token_set) for token_set in sets])[order]
    columns = np.cumsum(mark_run_starts(tokens[order])) - 1
    intersection_sizes = np.zeros((len(probes), len(sets)), np.int64)
    for start in range(0, columns[-1] + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((len(sets), columns[chunk][-1] + 1 - start), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence[probes] @ incidence.T).astype(np.int64)
    return intersection_sizes


def _label_components(adjacency: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Label each tile member with the smallest index in its connected component, given each probe's links."""
    rows, right = np.nonzero(adjacency)
    left = probes[rows]
    roots = np.arange(adjacency.shape[1])
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
