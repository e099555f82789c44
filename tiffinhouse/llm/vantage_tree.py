"""A per-shard vantage-point tree with batched k-nearest-neighbour search.

The tree is stored implicitly in the row order. A node is a range of rows: the first row is the vantage point, the first
half of the remaining rows lies within its radius, and the second half lies at or beyond it. A range of at most
``leaf_size`` rows is a leaf.
"""

from typing import NamedTuple

import numpy as np

# Relative tolerance on pruning bounds, so that floating-point rounding never prunes a true neighbour.
_PRUNING_TOLERANCE = 1e-9
_PAIRS_PER_STEP = 4096
_SENTINEL_ID = np.iinfo(np.int64).max


class VantageTree(NamedTuple):
    """Ids, vectors and radii in the order returned by ``build_tree_layout``."""

    ids: np.ndarray
    points: np.ndarray
    radii: np.ndarray
    leaf_size: int


def build_tree_layout(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's row order and the radius at each position. Splits are balanced even if distances tie."""
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    rng = np.random.default_rng(0)
    stack = [slice(0, len(points))]
    while stack:
        node = stack.pop()
        if node.stop - node.start > leaf_size:
            rows = np.roll(order[node], rng.integers(node.stop - node.start))
            distances = _euclidean_distances(points[rows[1:]], points[rows[0]])
            distance_order = np.argsort(distances, kind="stable")
            order[node] = np.append(rows[0], rows[1:][distance_order])
            inside, outside = _child_slices(node)
            radii[node.start] = distances[distance_order[inside.stop - inside.start]]
            stack += [inside, outside]
    return order, radii


class TopKNeighbors:
    """Each query's ``k`` nearest neighbours so far, sorted by distance and then id. Empty slots are NaN and sort last."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries = query_ids, queries
        self.query_squares = np.square(queries).sum(axis=1)
        self.distances = np.full((len(queries), k), np.nan)
        self.ids = np.full((len(queries), k), _SENTINEL_ID)

    def reach(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's k-th nearest distance, or NaN (which disables pruning) until it has k neighbours."""
        return self.distances[query_idx, -1]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Merge candidate points into the top k of the given queries, excluding each query's own id.

        A single matrix product prunes most pairs; exact distances are computed for the rest.
        """
        kth_distances = self.reach(query_idx)[:, None]
        squared_norm_sums = self.query_squares[query_idx, None] + np.square(points).sum(
            axis=1
        )
        lower_bounds = (
            squared_norm_sums * (1 - _PRUNING_TOLERANCE)
            - 2 * self.queries[query_idx] @ points.T
        )
        # If all k neighbours are exact duplicates of the query, only a smaller id can replace one.
        loses_tiebreak = (kth_distances == 0) & (ids > self.ids[query_idx, -1:])
        is_candidate = (
            ~(lower_bounds > kth_distances**2)
            & ~loses_tiebreak
            & (self.query_ids[query_idx, None] != ids)
        )
        query_idx = query_idx[is_candidate.any(axis=1)]
        is_candidate = is_candidate[is_candidate.any(axis=1)]

        exact_distances = np.full(is_candidate.shape, np.nan)
        pairs = np.argwhere(is_candidate)
        for start in range(0, len(pairs), _PAIRS_PER_STEP):
            rows, cols = pairs[start : start + _PAIRS_PER_STEP].T
            exact_distances[rows, cols] = _euclidean_distances(
                self.queries[query_idx[rows]], points[cols]
            )
        merged_distances = np.hstack([self.distances[query_idx], exact_distances])
        merged_ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids, exact_distances.shape)]
        )
        top_k_idx = np.lexsort((merged_ids, merged_distances))[:, : self.ids.shape[1]]
        self.distances[query_idx] = np.take_along_axis(
            merged_distances, top_k_idx, axis=1
        )
        self.ids[query_idx] = np.take_along_axis(merged_ids, top_k_idx, axis=1)

    def pairs(self) -> list[np.ndarray]:
        """Return the query ids, neighbour ids and distances of all filled slots."""
        is_filled = ~np.isnan(self.distances)
        return [
            np.repeat(self.query_ids, is_filled.sum(axis=1)),
            self.ids[is_filled],
            self.distances[is_filled],
        ]


def search_tree(tree: VantageTree, top_k: TopKNeighbors, relaxation: float) -> None:
    """Search a tree and update ``top_k`` in place. Neighbours found in earlier trees are used to prune this one."""

    def visit(
        node: slice,
        query_idx: np.ndarray,
        on_greedy_path: np.ndarray,
        greedy_only: bool,
    ) -> None:
        """Search a subtree. ``on_greedy_path`` marks the queries that have taken the nearer child at every level."""
        if not len(query_idx):
            return
        is_leaf = node.stop - node.start <= tree.leaf_size
        rows = node if is_leaf else slice(node.start, node.start + 1)
        top_k.offer(
            query_idx if greedy_only else query_idx[~on_greedy_path],
            tree.ids[rows],
            tree.points[rows],
        )
        if is_leaf:
            return
        radius = tree.radii[node.start]
        distances = _euclidean_distances(
            top_k.queries[query_idx], tree.points[node.start]
        )
        lower_bounds = np.abs(distances - radius) - _PRUNING_TOLERANCE * (
            distances + radius
        )
        for child, is_nearer in zip(
            _child_slices(node), (distances <= radius, distances > radius)
        ):
            should_visit = (
                is_nearer
                if greedy_only
                else is_nearer | ~(lower_bounds * relaxation > top_k.reach(query_idx))
            )
            visit(
                child,
                query_idx[should_visit],
                (on_greedy_path & is_nearer)[should_visit],
                greedy_only,
            )

    # Descend greedily to each query's own leaf first, to get a tight pruning bound before searching other branches.
    all_query_idx = np.arange(len(top_k.queries))
    for greedy_only in (True, False):
        visit(
            slice(0, len(tree.ids)),
            all_query_idx,
            np.ones(len(all_query_idx), dtype=bool),
            greedy_only,
        )


def _child_slices(node: slice) -> tuple[slice, slice]:
    middle = (node.start + 1 + node.stop) // 2
    return slice(node.start + 1, middle), slice(middle, node.stop)


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=1))
