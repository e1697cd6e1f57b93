"""A forest of random-projection trees with spill (Dasgupta and Freund, 2008; Liu et al., 2004).

Each node splits its unit vectors with its own random hyperplane through the origin, and vectors close to the plane
go to both children. Planes are derived from the seed and node id, so trees are never stored, and the probability
that a pair collides in a leaf depends only on its angle, not on the other vectors. Projections are sums of
integers, so every machine routes a vector to the same leaves.

Several trees share their top levels (a *trunk*) and have separate subtrees (*crowns*) below them. A node at the last
level of a trunk is a *branch*. Vectors are shuffled once per trunk, and the task that receives a branch builds all of
its subtrees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np

ROUTING_BATCH_SIZE = 2048

# For routing, unit vectors are quantized to multiples of 1 / QUANTIZATION_SCALE, which fit in 16 bits.
QUANTIZATION_SCALE = 2.0**14

# The cost of shuffling a vector, relative to the cost of comparing it within one leaf.
_SHUFFLE_COST = 4

_MAX_SUBTREES = 32
_DIRECTION_BITS = 11
_TREE_SHIFT = 48
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ForestSettings:
    """Forest settings, including the mean rows per leaf and the target recall for pairs exactly at the threshold.

    ``spill`` is the overlap on each side of a plane, in standard deviations of a projection. ``branch_bytes`` is the
    size of a branch in double precision. Larger branches need fewer shuffles, and a task holds up to two of them.
    """

    leaf_size: int = 2048
    recall: float = 0.999
    spill: float = 0.1
    seed: int = 42
    branch_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if self.leaf_size < 1 or not 0 < self.recall < 1 or not 0 <= self.spill <= 0.5:
            raise ValueError(
                "leaf_size must be positive, recall between 0 and 1, and spill from 0 to 0.5."
            )

    def branch_size(self, dimensions: int) -> int:
        """Return the rows per branch, at least ``leaf_size``. Each row holds a vector and eight auxiliary values."""
        return max(self.leaf_size, self.branch_bytes // (8 * (dimensions + 8)))


@lru_cache(maxsize=2)
def _random_directions(seed: int, dimensions: int) -> np.ndarray:
    return np.rint(
        QUANTIZATION_SCALE
        * np.random.default_rng([seed, dimensions]).standard_normal(
            (2**_DIRECTION_BITS, dimensions)
        )
    )


def _joint_probability_below(cosine: float, limit: float) -> float:
    """Return the probability that two unit vectors with this cosine similarity both project below ``limit``."""
    normal = NormalDist()
    conditional_std = max(math.sqrt(1 - cosine**2), 1e-9)
    step = 0.005
    midpoints = (limit - step * (k + 0.5) for k in range(1200))
    return step * sum(
        normal.pdf(value) * normal.cdf((limit - cosine * value) / conditional_std)
        for value in midpoints
    )


@dataclass(frozen=True)
class ProjectionForest:
    trunks: int
    crowns: int
    trunk_depth: int
    depth: int
    spill: float
    seed: int

    @property
    def trees(self) -> int:
        return self.trunks * self.crowns

    @classmethod
    def sized_for(
        cls,
        num_rows: int,
        threshold: float,
        settings: ForestSettings,
        cosines: Sequence[float] = (),
        dimensions: int = 1,
    ) -> ProjectionForest:
        """Return the lowest-cost forest that meets the target recall, given sample ``cosines`` of non-matching pairs.

        Deeper trees have smaller leaves but separate more pairs, so more trees are needed. Anisotropic vectors, which
        most embedding models produce, separate slowly and so get deeper trees than uniformly distributed ones.
        A trunk ends at the first level whose nodes fit within the branch size.
        """
        depths = np.arange(1, _TREE_SHIFT)
        subtree_counts = np.arange(1, _MAX_SUBTREES + 1)[:, None]
        child_fraction = NormalDist().cdf(settings.spill)
        cosine_bins, pair_counts = np.unique(
            np.round(cosines if len(cosines) else [0.0], 2), return_counts=True
        )
        same_child_probs = np.array(
            [
                _joint_probability_below(cosine, settings.spill) / child_fraction
                for cosine in cosine_bins.tolist()
            ]
        )
        node_rows = num_rows * np.average(
            same_child_probs ** depths[:, None], axis=1, weights=pair_counts
        )
        trunk_depths = np.minimum(
            depths, 1 + np.count_nonzero(node_rows > settings.branch_size(dimensions))
        )

        split_recall = 1 - 2 * _joint_probability_below(-threshold, -settings.spill)
        trunk_recall = split_recall**trunk_depths * (
            1 - (1 - split_recall ** (depths - trunk_depths)) ** subtree_counts
        )
        trunk_counts = np.ceil(
            math.log(1 - settings.recall)
            / np.log1p(-np.minimum(trunk_recall, settings.recall))
        )
        shuffle_cost = (
            (2 * child_fraction) ** trunk_depths * _SHUFFLE_COST * settings.leaf_size
        )
        comparison_cost = (
            (2 * child_fraction) ** depths
            * subtree_counts
            * np.maximum(node_rows, settings.leaf_size)
        )
        best_index = np.argmin(trunk_counts * (shuffle_cost + comparison_cost))
        shape = (
            int(candidates.flat[best_index])
            for candidates in np.broadcast_arrays(
                trunk_counts, subtree_counts, trunk_depths, depths
            )
        )
        return cls(*shape, settings.spill, settings.seed)

    def _descend(
        self, unit_vectors: np.ndarray, tree: int, node: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors from ``node`` down to ``depth``. Node 1 is the root; node n has children 2n and 2n + 1."""
        directions = _random_directions(self.seed, unit_vectors.shape[1])
        assignments = [np.empty((2, 0), np.int64)]
        for start in range(0, len(unit_vectors), ROUTING_BATCH_SIZE):
            quantized = np.rint(
                QUANTIZATION_SCALE * unit_vectors[start : start + ROUTING_BATCH_SIZE]
            )
            rows = np.arange(len(quantized))
            nodes = np.full(len(quantized), node, np.int64)
            for level in range(node.bit_length() - 1, depth):
                owner_tree = (
                    tree - tree % self.crowns if level < self.trunk_depth else tree
                )
                node_hashes = (nodes | owner_tree << _TREE_SHIFT).view(
                    np.uint64
                ) * _GOLDEN_RATIO
                plane_indices = ((node_hashes ^ node_hashes >> 32) * _GOLDEN_RATIO) >> (
                    64 - _DIRECTION_BITS
                )
                projections = (
                    np.einsum("ij,ij->i", quantized[rows], directions[plane_indices])
                    / QUANTIZATION_SCALE**2
                )
                left = projections <= self.spill
                right = projections > -self.spill
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
            assignments.append(np.stack([start + rows, nodes | tree << _TREE_SHIFT]))
        return tuple(np.hstack(assignments))

    def route(
        self, unit_vectors: np.ndarray, tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return vector indices and leaf ids, with one entry for each leaf of ``tree`` that a vector reaches."""
        return self._descend(unit_vectors, tree, 1, self.depth)

    def branches(
        self, unit_vectors: np.ndarray, trunk: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return vector indices and branch ids, with one entry for each branch of ``trunk`` that a vector reaches."""
        return self._descend(unit_vectors, trunk * self.crowns, 1, self.trunk_depth)

    def leaves_of(
        self, branch: int, unit_vectors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf in the subtrees of ``branch``, with the sorted indices of the vectors routed to it."""
        first_tree, node = divmod(branch, 1 << _TREE_SHIFT)
        for tree in range(first_tree, first_tree + self.crowns):
            rows, leaves = self._descend(unit_vectors, tree, node, self.depth)
            order = np.lexsort((rows, leaves))
            unique_leaves, starts = np.unique(leaves[order], return_index=True)
            yield from zip(unique_leaves.tolist(), np.split(rows[order], starts[1:]))

    def meet_first_in(
        self, leaf: int, unit_vectors: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Deduplicate ``pairs``, a 2 x N array of vector indices, by dropping those that share an earlier leaf.

        Most pairs are eliminated within the first few trees.
        """
        for tree in range((leaf >> _TREE_SHIFT) + 1):
            if not pairs.size:
                break
            vector_indices, inverse_indices = np.unique(pairs, return_inverse=True)
            rows, leaves = self.route(unit_vectors[vector_indices], tree)
            earlier_leaves, columns = np.unique(
                leaves[leaves < leaf], return_inverse=True
            )
            membership = np.zeros((len(vector_indices), len(earlier_leaves)), bool)
            membership[rows[leaves < leaf], columns] = True
            left, right = np.packbits(membership, axis=1)[
                inverse_indices.reshape(2, -1)
            ]
            pairs = pairs[:, ~(left & right).any(axis=1)]
        return pairs
