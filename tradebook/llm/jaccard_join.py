"""An exact Jaccard self-join on word shingles that returns connected components instead of pairs.

Similar documents share a prefix signature (see ``prefixes``). A signature's minimum document id is its
*pivot*, and the documents of all signatures with the same pivot form a *neighbourhood*, so every link
(similar pair) falls within one. Neighbourhoods are verified in *tiles* of bounded size, and each tile
emits at most one link per document rather than every pair. The join runs in two passes:

1. Each document is compared only within its first neighbourhood. If that is large, the document is
   hashed into two of its tiles. This connects a near-duplicate cluster of any size at linear cost.
2. If a neighbourhood still contains several components, each *unmatched* document (one outside the
   largest component) is compared with the whole neighbourhood. No other pair could merge components.

An optional third pass counts each document's links, and does compare all pairs in a neighbourhood.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tradebook.llm.components import connected_components
from tradebook.llm.expressions import record
from tradebook.llm.prefixes import PrefixScheme
from tradebook.llm.scratch import Scratch
from tradebook.llm.shingles import build_shingle_signatures
from tradebook.llm.tiles import link_counts, map_tiles, spanning_links
from tradebook.operators.skew import LookupTable, salted_join
from tradebook.session import materialize

# Each document counts as at least this many shingles when sizing tiles, which also bounds documents per tile.
_MIN_WEIGHT = 2048


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    class_levels: tuple[int, ...] = (5, 10),
    tile_shingles: int = 1 << 20,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component) for every row.

    Each document is represented by its set of ``width``-word shingles, after splitting on ASCII whitespace
    and lowercasing A to Z; a shorter text is one shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``, with shingles compared by 64-bit hash. ``class_levels`` (see
    :class:`PrefixScheme`) and ``tile_shingles`` affect performance only.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row, including its
    duplicates. Exact duplicates are compared through one representative, but compute cost is quadratic
    in the number of near-duplicates. Tile size stays bounded, and pairs are never materialised as rows.

    A null text, or one without words, has no links. Rows that share an id form one node with the union
    of their links. A row with a null id has no links and a null component.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    scheme = PrefixScheme(Fraction(threshold).limit_denominator(10**6), class_levels)
    with Scratch(docs.sparkSession) as scratch:
        shingle_sets = scratch.table(build_shingle_signatures(docs, width, scheme))
        candidates = shingle_sets.filter(
            col("shared").isNotNull() & col("doc_id").isNotNull()
        )
        duplicate_map = scratch.table(_map_exact_duplicates(candidates))
        canonical_ids = LookupTable(
            duplicate_map.filter("doc_id = original").select("doc_id"), ["doc_id"]
        )
        members = scratch.table(
            _build_neighbourhoods(canonical_ids.attach(candidates, "left_semi"))
        )

        initial_links = _verify_candidates(
            _assign_initial_tiles(members, tile_shingles), candidates, scheme
        )
        groups = connected_components(initial_links, scratch)
        labelled_members = scratch.table(_with_component(members, groups))
        second_pass_links = _verify_candidates(
            _assign_unmatched_tiles(labelled_members, tile_shingles), candidates, scheme
        )
        duplicate_links = duplicate_map.filter("doc_id != original").toDF(
            "node", "parent"
        )
        groups = connected_components(
            groups.union(second_pass_links).union(duplicate_links), scratch
        )
        if count_links:
            return materialize(
                _with_component(
                    _with_link_counts(shingle_sets, scheme, tile_shingles, scratch),
                    groups,
                )
            )
        return materialize(
            _with_component(shingle_sets.select("doc_id", "n_shingles"), groups)
        )


def _map_exact_duplicates(candidates: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to ``original``, the minimum id with the same shingle set. Only originals are compared."""
    has_unique_shingles = length("shared") < 8 * col("n_shingles")
    dedup_key = when(has_unique_shingles, col("doc_id").cast("string")).otherwise(
        sha2("shared", 256)
    )
    keyed = candidates.select("doc_id", dedup_key.alias("identity"))
    canonical_ids = keyed.groupBy("identity").agg(F.min("doc_id").alias("original"))
    return salted_join(keyed, canonical_ids, ["identity"], ["doc_id"]).select(
        "doc_id", "original"
    )


def _build_neighbourhoods(shingle_sets: DataFrame) -> DataFrame:
    """Return ``pivot``, ``doc_id`` and ``weight`` for each neighbourhood member, including the pivot itself."""
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    postings = shingle_sets.select(
        "doc_id", weight, explode("signatures").alias("signature")
    )
    pivots = (
        postings.groupBy("signature")
        .agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
        .filter("pivot < last")
        .drop("last")
    )
    return (
        salted_join(postings, pivots, ["signature"], ["doc_id"])
        .select("pivot", "doc_id", "weight")
        .distinct()
    )


def _with_component(df: DataFrame, groups: DataFrame) -> DataFrame:
    labelled = df.join(groups.toDF("doc_id", "component_id"), "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def _hash_bucket(n_buckets_col: str, salt: int) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), col(n_buckets_col))


def _tile_assignment(row: Column, column: Column, is_probe: Column | bool) -> Column:
    """Build a tile assignment struct. Probes are compared with the whole tile, other documents only with probes."""
    return record(row=row.cast("long"), column=column, is_probe=lit(is_probe))


def _assign_initial_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    initial_members = members.withColumn(
        "first", F.min("pivot").over(Window.partitionBy("doc_id"))
    )
    initial_members = initial_members.filter("pivot = first OR pivot = doc_id")
    grid_sizes = (
        initial_members.groupBy("pivot")
        .agg(
            ceil(F.sum("weight") / tile_shingles).alias("n_columns"),
            count("*").alias("n_members"),
        )
        .filter("n_members > 1")
    )
    salted_assignments = array(
        *(
            _tile_assignment(lit(salt), _hash_bucket("n_columns", salt), True)
            for salt in (0, 1)
        )
    )
    assignments = F.slice(
        salted_assignments, 1, when(col("n_columns") > 1, 2).otherwise(1)
    )
    return salted_join(initial_members, grid_sizes, ["pivot"], ["doc_id"]).select(
        "doc_id", "pivot", assignments.alias("seats")
    )


def _assign_unmatched_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Tile each multi-component neighbourhood, hashing unmatched documents to rows and all members to columns."""
    grid_sizes = (
        members.groupBy("pivot", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
            ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("n_rows"),
            ceil(F.sum("weight") / tile_shingles).alias("n_columns"),
        )
        .filter("n_rows > 0")
    )
    probe_row = when(col("component_id") != col("largest"), _hash_bucket("n_rows", 0))
    other_rows = F.filter(
        sequence(lit(0), col("n_rows") - 1), lambda row: ~row.eqNullSafe(probe_row)
    )
    member_tiles = transform(
        other_rows,
        lambda row: _tile_assignment(row, _hash_bucket("n_columns", 1), False),
    )
    probe_tiles = transform(
        sequence(lit(0), col("n_columns") - 1),
        lambda column: _tile_assignment(probe_row, column, True),
    )
    assignments = when(probe_row.isNull(), member_tiles).otherwise(
        concat(member_tiles, probe_tiles)
    )
    return salted_join(members, grid_sizes, ["pivot"], ["doc_id"]).select(
        "doc_id", "pivot", assignments.alias("seats")
    )


def _verify_candidates(
    assignments: DataFrame, shingle_sets: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Return links (``node``, ``parent``) that form a spanning forest of the similar documents in each tile."""
    return map_tiles(
        _join_shingle_sets(assignments, shingle_sets),
        partial(spanning_links, scheme),
        ("node", "parent"),
    )


def _join_shingle_sets(assignments: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Join each document to its shingles and explode ``seats`` into one row per tile assignment."""
    joined = LookupTable(assignments, ["doc_id"]).attach(
        shingle_sets.select("doc_id", "n_shingles", "shared"), "inner"
    )
    return joined.select("*", inline("seats")).drop("seats")


def _with_link_counts(
    shingle_sets: DataFrame, scheme: PrefixScheme, tile_shingles: int, scratch: Scratch
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``n_links``. Surrogate keys let rows sharing an id count separately."""
    keyed = scratch.table(
        shingle_sets.withColumns(
            {"given_id": col("doc_id"), "doc_id": monotonically_increasing_id()}
        )
    )
    candidates = keyed.filter(col("shared").isNotNull() & col("given_id").isNotNull())
    duplicate_map = scratch.table(_map_exact_duplicates(candidates))
    duplicate_counts = LookupTable(
        duplicate_map.groupBy("original").count().toDF("doc_id", "n_copies"), ["doc_id"]
    )
    members = scratch.table(
        _build_neighbourhoods(duplicate_counts.attach(candidates, "left_semi"))
    )
    tiled_docs = _join_shingle_sets(
        duplicate_counts.attach(
            _assign_all_pairs_tiles(members, tile_shingles), "inner"
        ),
        candidates,
    )
    counts = (
        map_tiles(tiled_docs, partial(link_counts, scheme), ("original", "n_links"))
        .union(duplicate_counts.table.select("doc_id", col("n_copies") - 1))
        .groupBy("original")
        .agg(F.sum("n_links").alias("n_links"))
    )
    with_counts = keyed.join(
        salted_join(duplicate_map, counts, ["original"], ["doc_id"]), "doc_id", "left"
    )
    return with_counts.select(
        col("given_id").alias("doc_id"),
        "n_shingles",
        zeroifnull("n_links").alias("n_links"),
    )


def _assign_all_pairs_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Tile each neighbourhood as an upper-triangular grid, so each pair of members is compared in exactly one tile."""
    grid_sizes = members.groupBy("pivot").agg(
        ceil(F.sum("weight") / tile_shingles).alias("n_rows")
    )
    bucket = _hash_bucket("n_rows", 0)
    assignments = transform(
        sequence(lit(0), col("n_rows") - 1),
        lambda other: _tile_assignment(
            least(bucket, other), greatest(bucket, other), bucket <= other
        ),
    )
    pivots = collect_list("pivot").over(Window.partitionBy("doc_id").orderBy("pivot"))
    joined = salted_join(members, grid_sizes, ["pivot"], ["doc_id"])
    return joined.select(
        "doc_id", "pivot", pivots.alias("pivots"), assignments.alias("seats")
    )
