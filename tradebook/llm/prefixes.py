"""Prefix filtering with k-wise token signatures: any two similar sets share at least one signature.

All sets sort their tokens in the same global order, rarest first. The threshold limits how many tokens a
similar set can be missing, so the standard prefix filter indexes one token more than that limit. Frequent
tokens are not selective, though. Here each frequency class has an *arity* ``k`` and is hash-partitioned
into groups, and a signature is ``k`` tokens from one group. A set that shares no signature from a group
with ``n`` prefix tokens is missing at least ``n - k + 1`` of them, and the prefix is extended until these
guaranteed mismatches exceed the limit.
This follows Wang et al., "Local Similarity Search for Unstructured Text", SIGMOD 2016.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tradebook.llm.batches import concat_ranges


def update_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix the next value of each sequence into its running hash."""
    mixed = (hashes ^ values) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix-filter signature scheme for a Jaccard ``threshold``.

    A token's *level* is the base-2 logarithm of the number of sets that contain it, rounded up. Tokens up
    to the first of ``class_levels`` are indexed individually, those up to the second in pairs, and so on.
    """

    threshold: Fraction
    class_levels: tuple[int, ...] = (5, 10)

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap with any similar set, which is also a lower bound on that set's size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def are_similar(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def signatures(
        self, size: int, shared_tokens: np.ndarray, levels: np.ndarray
    ) -> np.ndarray:
        """Compute the signatures of a set of ``size`` tokens from its shared tokens and their levels.

        Tokens unique to the set are guaranteed mismatches at the start of the prefix and need no signature.
        The number of groups grows each time the size doubles, keeping the signature count proportional to
        the size. Two sets match under the smaller set's grouping, so signatures are generated for every
        grouping that may apply.
        """
        order = np.lexsort((shared_tokens, levels))
        tokens = shared_tokens[order]
        arities = np.searchsorted(self.class_levels, levels[order]) + 1
        min_overlap = self.least_overlap(size)
        scales = (
            1 << power
            for power in range(min_overlap.bit_length() - 1, size.bit_length())
        )
        return np.concatenate(
            [
                self._sign(tokens, arities, len(tokens) - min_overlap + 1, scale)
                for scale in scales
            ]
        )

    def _sign(
        self,
        tokens: np.ndarray,
        arities: np.ndarray,
        required_mismatches: int,
        scale: int,
    ) -> np.ndarray:
        n_groups = scale * (1 - self.threshold) // (2 * self.threshold) + 1
        # Each group extends the prefix by up to (arity - 1) tokens, so cap the arity for small sets.
        extensions = n_groups * np.cumsum(np.arange(len(self.class_levels) + 1))
        arities = np.minimum(
            arities, np.count_nonzero(extensions < self.least_overlap(scale))
        )
        groups = arities * n_groups + (tokens % np.uint64(n_groups)).astype(np.int64)

        group_order = np.argsort(groups, kind="stable")
        rank_in_group = np.arange(len(tokens)) - np.searchsorted(
            groups[group_order], groups[group_order]
        )
        mismatch_positions = np.sort(
            group_order[rank_in_group >= arities[group_order] - 1]
        )
        prefix = group_order[group_order <= mismatch_positions[required_mismatches - 1]]
        return _hash_combinations(
            tokens[prefix], groups[prefix], arities[prefix], scale
        )


def _hash_combinations(
    tokens: np.ndarray, groups: np.ndarray, arities: np.ndarray, seed: int
) -> np.ndarray:
    """Hash every k-combination of tokens within each group of arity k. ``groups`` must be sorted ascending."""
    group_ends = np.searchsorted(groups, groups, "right")
    last_indices = np.arange(len(tokens))
    hashes = update_hash(np.uint64(seed), tokens)
    signatures = []
    for n_chosen in range(1, arities.max() + 1):
        is_complete = arities[last_indices] == n_chosen
        signatures.append(hashes[is_complete])
        n_choices = np.where(
            is_complete, 0, group_ends[last_indices] - last_indices - 1
        )
        last_indices = concat_ranges(last_indices + 1, n_choices)
        hashes = update_hash(np.repeat(hashes, n_choices), tokens[last_indices])
    return np.concatenate(signatures)
