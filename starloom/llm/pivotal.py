"""Pivotal dependent rounding (Deville and Tillé, 1998), implemented as a tree reduction.

Each step pairs two items with fractional inclusion probabilities and transfers mass between them
until one reaches 0 or 1. The direction is randomized so that both probabilities are preserved in
expectation, while the sum of weight times probability is preserved exactly. Each tree node thus
resolves all but at most one of its items, and passes only that residual to its parent.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, lit, pmod, when, xxhash64

from starloom.llm.workers import ship_package
from starloom.operators.keyed import union_by_name
from starloom.scratch import materialize_measured

# Approximate number of items per tree node, regardless of group size.
FAN_IN = 2048
_HASH_RANGE = 2**53


def apply_dependent_rounding(
    items: DataFrame, seed: int = 0, unbiased: bool = True, fan_in: int = FAN_IN
) -> DataFrame:
    """Round `chance` to a boolean `chosen`, preserving each group's sum of `weight` * `chance`.

    `items` needs a unique `key`, `group`, `group_items` (the group size, which may be an estimate),
    `weight` and `chance` (the inclusion probability); other columns are passed through. One
    residual item per group remains at the root. If `unbiased`, it is sampled by its probability, so
    all inclusion probabilities are exact and the error in the total is less than that item's
    weight. Otherwise it is rounded to nearest, which halves that bound, and the root uses `steer`
    (see `pivotal_sample`) to leave a low-weight residual rather than an outlier.
    Zero-weight items are sampled independently. The result depends only on the items and `seed`.
    """
    ship_package(items.sparkSession)
    key_hash = pmod(xxhash64(lit(seed), "key"), lit(_HASH_RANGE))
    is_fractional = (col("chance") > 0) & (col("chance") < 1) & (col("weight") > 0)
    needs_next_level = is_fractional & (col("nodes") > 1)

    pending = items.withColumns(
        {"lot": key_hash, "node": key_hash, "nodes": col("group_items")}
    )
    level_dfs: list[DataFrame] = []
    while True:
        num_nodes = ceil(col("nodes") / fan_in)
        pending = pending.withColumns(
            {"nodes": num_nodes, "node": pmod("node", num_nodes)}
        )
        sampler = _make_group_sampler(len(level_dfs), steer_root=not unbiased)
        sampled, metrics = materialize_measured(
            pending.groupBy("group", "node").applyInArrow(sampler, pending.schema),
            residuals=count_if(needs_next_level),
        )
        level_dfs.append(sampled.filter(~needs_next_level))
        if not metrics["residuals"]:
            break
        pending = sampled.filter(needs_next_level)

    uniform_draw = pmod(xxhash64("lot"), lit(_HASH_RANGE)) / _HASH_RANGE
    threshold = (
        uniform_draw if unbiased else when(is_fractional, 0.5).otherwise(uniform_draw)
    )
    rounded = union_by_name(level_dfs).withColumn("chosen", col("chance") > threshold)
    return rounded.drop("chance", "lot", "node", "nodes")


def pivotal_sample(
    weights: Sequence[float],
    probs: Sequence[float],
    draws: Sequence[float],
    steer: bool = False,
) -> list[float]:
    """Return the probabilities after sequential pivotal sampling, given one uniform draw per item.

    With `steer`, a draw is overridden if it leaves a residual that the remaining items cannot bring
    to 0 or 1 and the opposite outcome has a smaller error. This only happens when an item outweighs
    all later ones combined; preserving the total then takes priority over their probabilities.
    """
    probs, residual = list(probs), None
    fractional_items = [
        i for i, prob in enumerate(probs) if weights[i] > 0 and 0 < prob < 1
    ]
    remaining_weight = sum(weights[item] for item in fractional_items)
    remaining_mass = sum(weights[item] * probs[item] for item in fractional_items)

    def min_error(mass: float, winner: int, loser: int) -> float:
        """Return a lower bound on the total's error if `winner` absorbs all it can of `mass`."""
        leftover, leftover_mass = (
            (winner, mass)
            if mass < weights[winner]
            else (loser, mass - weights[winner])
        )
        return max(
            0.0,
            min(
                leftover_mass + remaining_mass - remaining_weight,
                weights[leftover] - leftover_mass - remaining_mass,
            ),
        )

    for current in fractional_items:
        remaining_weight -= weights[current]
        remaining_mass -= weights[current] * probs[current]
        if residual is None:
            residual = current
            continue
        residual_mass = weights[residual] * probs[residual]
        mass = residual_mass + weights[current] * probs[current]
        min_mass = max(0.0, mass - weights[current])
        max_mass = min(weights[residual], mass)
        residual_wins = (
            draws[current] * (max_mass - min_mass) < residual_mass - min_mass
        )
        winner, loser = (residual, current) if residual_wins else (current, residual)
        if steer and min_error(mass, loser, winner) < min_error(mass, winner, loser):
            winner, loser = loser, winner
        probs[winner] = min(1.0, mass / weights[winner])
        probs[loser] = max(0.0, (mass - weights[winner]) / weights[loser])
        residual = next((item for item in (winner, loser) if 0 < probs[item] < 1), None)
    return probs


def _make_group_sampler(level: int, steer_root: bool) -> Callable[[pa.Table], pa.Table]:
    def sample_node(node: pa.Table) -> pa.Table:
        """Sample a node's items by descending weight, so the residual tends to have low weight."""
        node = node.sort_by([("weight", "descending"), ("lot", "ascending")])
        draws = np.random.default_rng([level, node["lot"][0].as_py()]).random(
            node.num_rows
        )
        weights, probs = (node[name].to_pylist() for name in ("weight", "chance"))
        is_root = node["nodes"][0].as_py() <= 1
        probs = pivotal_sample(
            weights, probs, draws.tolist(), steer=steer_root and is_root
        )
        return node.set_column(
            node.column_names.index("chance"), "chance", pa.array(probs)
        )

    return sample_node
