"""Task-local top-k inner product search using LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

Vectors are bucketed by norm and scanned in descending norm order. If a query's current k-th best
score is t, a vector can only reach it with a cosine similarity of at least the local threshold
`t / (|query| * the bucket's max norm)`. If that exceeds 1, the bucket is skipped. A high threshold
bounds each coordinate of the unit vector to an interval, which is looked up in sorted lists.
Otherwise vectors are pruned by norm only. Candidates are verified by their exact inner product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import concat_ranges

# A bucket ends where norms drop below this fraction of its max norm, subject to the size limits.
BUCKET_NORM_RATIO = 0.9
MIN_BUCKET, MAX_BUCKET = 32, 1024
FOCUS_COORDINATES = 4
# Below this local threshold, the intervals are too wide for coordinate pruning to pay off.
MIN_COORDINATE_THRESHOLD = 0.5
# Cost of a sorted-list candidate relative to one scored in a matrix multiplication.
LOOKUP_COST = 4
# Relative tolerance on bounds, so that floating-point error never prunes a true match.
TOLERANCE = 1e-6
_QUERIES_AT_ONCE = 1024
_MAX_BATCH_VALUES = 2**20

IndexPairs = tuple[np.ndarray, np.ndarray]


class Matches(NamedTuple):
    """Scored (query, vector id) pairs, stored as parallel arrays."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Vectors:
    """A matrix of integer or floating-point `values` and the `ids` of its rows."""

    ids: np.ndarray
    values: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows])

    @cached_property
    def floats(self) -> np.ndarray:
        """The values cast to float64."""
        return self.values.astype(np.float64, copy=False)

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norms. Zero norms are clipped to a tiny value, which only loosens their bounds."""
        return np.linalg.norm(self.floats, axis=1).clip(min=1e-100)

    @cached_property
    def directions(self) -> np.ndarray:
        """The vectors normalized to unit length."""
        return self.floats / self.norms[:, None]

    @cached_property
    def sorted_lists(self) -> IndexPairs:
        """Unit vector values, sorted per coordinate c and offset by 4c, and their row indices."""
        rows = np.argsort(self.directions.T, axis=1)
        offsets = 4.0 * np.arange(len(rows))[:, None]
        return (
            np.take_along_axis(self.directions.T, rows, 1) + offsets
        ).ravel(), rows.ravel()


def search_top_k(
    queries: Vectors,
    min_scores: np.ndarray,
    vectors: Vectors,
    k: int,
    skip_own_id: bool,
) -> Matches:
    """Return each query's top `k` vectors, pruning any that cannot reach its `min_scores` entry."""
    buckets = list(bucket_by_norm(vectors))
    results = []
    for start in range(0, len(min_scores), _QUERIES_AT_ONCE):
        batch = queries[start : start + _QUERIES_AT_ONCE]
        cutoffs = min_scores[start : start + _QUERIES_AT_ONCE].copy()
        top_k = Matches(np.empty(0, np.int64), vectors.ids[:0], vectors.values[:0, 0])
        for bucket in buckets:
            rows, columns = candidates(batch, cutoffs, bucket, k + skip_own_id)
            if skip_own_id:
                not_self = batch.ids[rows] != bucket.ids[columns]
                rows, columns = rows[not_self], columns[not_self]
            if len(rows):
                matches = Matches(
                    rows,
                    bucket.ids[columns],
                    _pairwise_inner_products(batch, rows, bucket, columns),
                )
                top_k, is_kth = _keep_top_k(_concat_matches([top_k, matches]), k)
                np.maximum.at(
                    cutoffs,
                    top_k.queries[is_kth],
                    top_k.scores[is_kth].astype(np.float64),
                )
        results.append(top_k._replace(queries=batch.ids[top_k.queries]))
    return _concat_matches(results)


def bucket_by_norm(vectors: Vectors) -> Iterator[Vectors]:
    """Yield buckets of vectors with similar norms, sorted by descending norm throughout."""
    order = np.argsort(-vectors.norms)
    negated_norms, start = -vectors.norms[order], 0
    while start < len(order):
        ratio_end = np.searchsorted(
            negated_norms, BUCKET_NORM_RATIO * negated_norms[start], side="right"
        )
        end = int(np.clip(ratio_end, start + MIN_BUCKET, start + MAX_BUCKET))
        yield vectors[order[start:end]]
        start = end


def candidates(
    queries: Vectors, min_scores: np.ndarray, bucket: Vectors, limit: int
) -> IndexPairs:
    """Return the (query, bucket) row index pairs that may reach the query's minimum score."""
    thresholds = min_scores / (queries.norms * bucket.norms[0]) - TOLERANCE
    scan_counts = np.searchsorted(
        -bucket.norms, -thresholds * bucket.norms[0], side="right"
    )
    pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]

    lookup_rows = np.flatnonzero(
        (thresholds >= MIN_COORDINATE_THRESHOLD) & (scan_counts > 0)
    )
    if len(lookup_rows):
        budgets = scan_counts[lookup_rows] / LOOKUP_COST
        within_budget, (rows, columns) = _prune_by_coordinates(
            queries.directions[lookup_rows], thresholds[lookup_rows], bucket, budgets
        )
        pairs.append((lookup_rows[rows], columns))
        scan_counts[lookup_rows[within_budget]] = 0

    scan_rows = np.flatnonzero(scan_counts)
    if len(scan_rows):
        products = queries.floats[scan_rows] @ bucket.floats[: scan_counts.max()].T
        margins = TOLERANCE * queries.norms[scan_rows] * bucket.norms[0]
        rows, columns = _select_top_candidates(
            products, min_scores[scan_rows], margins, limit
        )
        pairs.append((scan_rows[rows], columns))
    rows, columns = map(np.concatenate, zip(*pairs))
    return rows, columns


def _prune_by_coordinates(
    directions: np.ndarray, thresholds: np.ndarray, bucket: Vectors, budgets: np.ndarray
) -> tuple[np.ndarray, IndexPairs]:
    """Return a mask of the queries whose sorted-list lookup is under budget, and their candidates.

    The angles of two unit vectors to any axis differ by at most the angle between the vectors.
    """
    focus_coords = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
    axis_angles = np.arccos(np.take_along_axis(directions, focus_coords, 1).clip(-1, 1))
    max_angles = np.arccos(thresholds.clip(max=1))[:, None]
    lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - TOLERANCE
    upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + TOLERANCE

    values, bucket_rows = bucket.sorted_lists
    starts, ends = (
        np.searchsorted(values, bound[:, 0] + 4 * focus_coords[:, 0])
        for bound in (lower, upper)
    )
    within_budget = ends - starts < budgets
    counts = (ends - starts) * within_budget
    rows = np.repeat(np.arange(len(counts)), counts)
    columns = bucket_rows[concat_ranges(starts, counts)]
    focus_values = bucket.directions[columns[:, None], focus_coords[rows]]
    in_bounds = ((lower[rows] <= focus_values) & (focus_values <= upper[rows])).all(
        axis=1
    )
    return within_budget, (rows[in_bounds], columns[in_bounds])


def _select_top_candidates(
    products: np.ndarray, min_scores: np.ndarray, margins: np.ndarray, limit: int
) -> IndexPairs:
    """Return indices of entries that reach the row's minimum and may be in its top `limit`."""
    is_candidate = products >= (min_scores - margins)[:, None]
    dense_rows = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 2 * limit)
    if len(dense_rows):
        cutoffs = np.partition(products[dense_rows], -limit, axis=1)[:, -limit]
        is_candidate[dense_rows] &= (
            products[dense_rows] >= (cutoffs - margins[dense_rows])[:, None]
        )
    return np.nonzero(is_candidate)


def _pairwise_inner_products(
    queries: Vectors, rows: np.ndarray, bucket: Vectors, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each index pair in the vectors' original dtype."""
    num_batches = 1 + len(rows) * queries.values.shape[1] // _MAX_BATCH_VALUES
    batches = zip(
        np.array_split(rows, num_batches), np.array_split(columns, num_batches)
    )
    return np.concatenate(
        [(queries.values[a] * bucket.values[b]).sum(axis=1) for a, b in batches]
    )


def _keep_top_k(matches: Matches, k: int) -> tuple[Matches, np.ndarray]:
    """Return each query's top `k` matches and a mask of those ranked k-th."""
    order = np.lexsort((matches.ids, -matches.scores, matches.queries))
    queries = matches.queries[order]
    ranks = np.arange(len(order)) - np.searchsorted(queries, queries)
    top_indices = order[ranks < k]
    return (
        Matches(*[column[top_indices] for column in matches]),
        ranks[ranks < k] == k - 1,
    )


def _concat_matches(parts: list[Matches]) -> Matches:
    return Matches(*map(np.concatenate, zip(*parts)))
