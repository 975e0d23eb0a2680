"""Exact Hamming search over 64-bit fingerprints using the general pigeonhole principle.

Following Qin et al. (2018), the bits are split into m groups, each with a threshold of at least -1.
If the thresholds sum to `distance - m + 1`, two fingerprints within `distance` are within the
threshold on at least one group. Each fingerprint uses the thresholds that minimize its estimated
candidates, skipping groups where its value is frequent and probing a larger radius in others.

If every allocation is expensive, as in a large cluster of near-duplicates, comparing candidates
would take quadratic time. These fingerprints are flagged as `crowded` and linked to each other by a
meet-in-the-middle search at a fixed cost each. Estimates affect only performance, not correctness.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    col,
    collect_list,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from starloom.llm.corpus import nested_literal
from starloom.llm.workers import ship_package
from starloom.scratch import materialize

FINGERPRINT_BITS = 64
# Cost of one probe and of one midpoint, in units of candidate comparisons.
PROBE_COST = 8
MIDPOINT_COST = 16
# Cost estimates use exact sizes for the largest buckets and a mean size for the rest.
MAX_TRACKED_BUCKETS = 2**16
MIN_TRACKED_BUCKET_SIZE = 8

_PLAN_SCHEMA = (
    "fingerprint long, thresholds array<int>, indexed array<boolean>, crowded boolean"
)


def find_hamming_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return (`source`, `target`) edges between the distinct values of `fingerprint`.

    Every edge has a Hamming distance of at most `distance`, and any two values within that distance
    are connected directly or transitively. `fingerprints` is scanned several times.
    """
    planner = Planner.fit(fingerprints, distance)
    planner_bc = fingerprints.sparkSession.sparkContext.broadcast(planner)
    plans = materialize(
        fingerprints.mapInArrow(
            lambda batches: map(planner_bc.value.plan, batches), _PLAN_SCHEMA
        )
    )
    crowded = plans.filter("crowded").select("fingerprint")
    return _probe_neighbours(plans, planner).unionByName(
        _link_via_midpoints(crowded, distance)
    )


def group_bits(correlation: np.ndarray, num_groups: int) -> list[list[int]]:
    """Greedily cluster the most correlated bits into groups of near-equal width."""
    affinity = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in _group_widths(num_groups):
        group = [
            unassigned.pop(
                int(affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's minimum-cost valid thresholds and their cost, using dynamic programming.

    `costs[row, group, units]` is the cost of threshold `units - 1`, for 0 to `distance + 1` units.
    Exactly `distance + 1` units are allocated across the bit groups.
    """
    num_rows, num_groups, num_options = costs.shape
    min_costs = costs[:, 0]
    choices = [np.tile(np.arange(num_options), (num_rows, 1))]
    for group in range(1, num_groups):
        totals = np.full((num_rows, num_options, num_options), np.inf)
        for units in range(num_options):
            totals[:, units:, units] = (
                min_costs[:, : num_options - units] + costs[:, group, units, None]
            )
        min_costs = totals.min(axis=2)
        choices.append(totals.argmin(axis=2))

    thresholds = np.empty((num_rows, num_groups), np.int32)
    remaining = np.full(num_rows, num_options - 1)
    for group in reversed(range(num_groups)):
        units = choices[group][np.arange(num_rows), remaining]
        thresholds[:, group], remaining = units - 1, remaining - units
    return thresholds, min_costs[:, -1]


@dataclass(frozen=True)
class BitGroup:
    """A group of bit positions and its bucket size statistics.

    `values` (sorted) and `sizes` describe the largest buckets; `other_size` estimates the rest.
    """

    bits: Sequence[int]
    values: np.ndarray
    sizes: np.ndarray
    other_size: float

    def candidates(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the size of each fingerprint's bucket."""
        if not len(self.values):
            return np.full(len(fingerprints), self.other_size)
        values = fingerprints & _bitmask(self.bits)
        indices = np.searchsorted(self.values, values).clip(max=len(self.values) - 1)
        return np.where(
            self.values[indices] == values, self.sizes[indices], self.other_size
        )


@dataclass(frozen=True)
class Planner:
    """Chooses a search plan for each fingerprint. Its size is bounded by `MAX_TRACKED_BUCKETS`."""

    parts: Sequence[BitGroup]
    distance: int

    @classmethod
    def fit(cls, fingerprints: DataFrame, distance: int) -> "Planner":
        """Compute the bit groups and bucket size statistics from all fingerprints."""
        ship_package(fingerprints.sparkSession)
        count, correlation = _bit_correlation(fingerprints)
        groups = group_bits(correlation, _choose_group_count(count, distance))
        buckets = fingerprints.select(
            posexplode(_bit_group_values(groups)).alias("part", "value")
        )
        bucket_counts = materialize(
            buckets.groupBy("part", "value").count().filter("count > 1")
        )
        size = col("count").cast("double")
        pair_counts = dict(
            bucket_counts.groupBy("part").agg(F.sum(size * (size - 1))).collect()
        )
        largest = (
            bucket_counts.filter(size >= MIN_TRACKED_BUCKET_SIZE)
            .orderBy(size.desc())
            .take(MAX_TRACKED_BUCKETS)
        )
        tracked = np.array(sorted(largest), np.int64).reshape(-1, 3)

        bit_groups = []
        for group_index, bits in enumerate(groups):
            _, values, sizes = tracked[tracked[:, 0] == group_index].T
            untracked_pairs = max(
                pair_counts.get(group_index, 0) - (sizes * (sizes - 1.0)).sum(), 0
            )
            bit_groups.append(
                BitGroup(bits, values, sizes, untracked_pairs / max(count, 1))
            )
        return cls(bit_groups, distance)

    @property
    def max_cost(self) -> int:
        """The per-fingerprint cost of the meet-in-the-middle search, which caps probing cost."""
        return MIDPOINT_COST * _hamming_ball_size(
            FINGERPRINT_BITS, math.ceil(self.distance / 2)
        )

    def widest(self, group: BitGroup) -> int:
        """Return the highest threshold whose probe cost alone is within `max_cost`."""
        costs = [
            PROBE_COST * _hamming_ball_size(len(group.bits), radius)
            for radius in range(self.distance + 1)
        ]
        return sum(cost <= self.max_cost for cost in costs) - 1

    def plan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each fingerprint's per-group `thresholds` and `indexed` flags, and `crowded`.

        Buckets larger than `max_cost` are too expensive to probe, so they are not indexed.
        """
        fingerprints = batch["fingerprint"].to_numpy()
        thresholds, cost = allocate_thresholds(
            np.stack([self._costs(g, fingerprints) for g in self.parts], axis=1)
        )
        indexed = np.stack(
            [g.candidates(fingerprints) <= self.max_cost for g in self.parts], axis=1
        )
        return pa.record_batch(
            {
                "fingerprint": fingerprints,
                "thresholds": _matrix_to_list_array(thresholds),
                "indexed": _matrix_to_list_array(indexed),
                "crowded": cost > self.max_cost,
            }
        )

    def _costs(self, group: BitGroup, fingerprints: np.ndarray) -> np.ndarray:
        costs = np.zeros((len(fingerprints), self.distance + 2))
        max_threshold = self.widest(group)
        for mask in _flip_masks(group.bits, max_threshold):
            units = (mask % 2**FINGERPRINT_BITS).bit_count() + 1
            costs[:, units] += PROBE_COST + group.candidates(fingerprints ^ mask)
        costs[:, max_threshold + 2 :] = np.inf
        return costs.cumsum(axis=1)


def _probe_neighbours(plans: DataFrame, planner: Planner) -> DataFrame:
    """Join each non-crowded fingerprint to its neighbours that are smaller or `crowded`."""
    groups = [group.bits for group in planner.parts]
    exploded = plans.select(
        "*", posexplode(_bit_group_values(groups)).alias("part", "value")
    )
    index = exploded.filter(get("indexed", "part")).select(
        "part", "value", col("fingerprint").alias("target"), "crowded"
    )
    masks = [
        [
            _flip_masks(group.bits, threshold)
            for threshold in range(planner.widest(group) + 1)
        ]
        for group in planner.parts
    ]
    group_masks = get(nested_literal(masks, "array<array<array<bigint>>>"), "part")
    probes = (
        exploded.filter(~col("crowded"))
        .withColumn("flip", explode(get(group_masks, get("thresholds", "part"))))
        .select(
            "part",
            _xor("value", "flip").alias("value"),
            col("fingerprint").alias("source"),
        )
    )
    within_distance = bit_count(_xor("source", "target")) <= planner.distance
    return (
        probes.join(index, ["part", "value"])
        .filter(within_distance & (col("crowded") | (col("target") < col("source"))))
        .select("source", "target")
    )


def _link_via_midpoints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints that share a midpoint, a bit pattern halfway between them.

    Group size is bounded by the number of midpoints per fingerprint. Any member within
    `distance // 2` of the midpoint is within `distance` of all others, so a star graph suffices.
    """
    masks = nested_literal(
        _flip_masks(range(FINGERPRINT_BITS), math.ceil(distance / 2)), "array<bigint>"
    )
    hub = F.min(when(bit_count("flip") <= distance // 2, col("fingerprint")))
    return (
        fingerprints.withColumn("flip", explode(masks))
        .groupBy(_xor("fingerprint", "flip"))
        .agg(hub.alias("target"), collect_list("fingerprint").alias("visitors"))
        .filter(F.size("visitors") > 1)
        .select(
            explode(array_remove("visitors", col("target"))).alias("source"), "target"
        )
    )


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of fingerprints and the correlation matrix of their bits."""
    partial_counts = fingerprints.mapInArrow(_count_bit_pairs, "cell long, count long")
    cooccurrence = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        cooccurrence.flat[cell] = count
    count = int(cooccurrence[FINGERPRINT_BITS, FINGERPRINT_BITS])
    frequencies = cooccurrence[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(count, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(min=1e-12))
    return count, covariance / np.outer(stddev, stddev)


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences of set bits. An extra, always-set bit provides the row count."""
    cooccurrence = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1), np.int64)
    for batch in batches:
        bits = np.ones((batch.num_rows, FINGERPRINT_BITS + 1))
        bits[:, :FINGERPRINT_BITS] = (
            batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
        ) & 1
        cooccurrence += (bits.T @ bits).astype(np.int64)
    cells = np.flatnonzero(cooccurrence)
    yield pa.record_batch({"cell": cells, "count": cooccurrence.ravel()[cells]})


def _choose_group_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of bit groups with the lowest estimated cost.

    Many narrow groups need few probes; wider ones keep buckets small as the corpus grows.
    """

    def estimate_cost(num_groups: int) -> float:
        costs = [
            [
                _hamming_ball_size(width, radius)
                * (PROBE_COST + num_fingerprints / 2**width)
                for radius in thresholds
            ]
            for width in _group_widths(num_groups)
        ]
        return allocate_thresholds(np.array([costs]))[1][0]

    thresholds = range(-1, distance + 1)
    return min(range(1, distance + 2), key=estimate_cost)


def _group_widths(num_groups: int) -> list[int]:
    return [(FINGERPRINT_BITS + i) // num_groups for i in range(num_groups)]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _flip_masks(bits: Sequence[int], radius: int) -> list[int]:
    return [
        _bitmask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]


def _bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(2**bit) if bit == FINGERPRINT_BITS - 1 else 2**bit for bit in bits)


def _bit_group_values(groups: Sequence[Sequence[int]]) -> Column:
    masks = [lit(_bitmask(bits)).cast("long") for bits in groups]
    return array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])


def _xor(left: str, right: str) -> Column:
    return col(left).bitwiseXOR(col(right))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
