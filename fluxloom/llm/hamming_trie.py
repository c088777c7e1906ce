"""Self-join of 64-bit fingerprints by Hamming distance, using a binary trie.

The trie is traversed in node pairs, and a pair is pruned as soon as the distance between its prefixes exceeds the
limit. Spark traverses the top levels as a DataFrame of node pairs and keeps expanding any pair with too many
fingerprints for one task, so dense clusters are partitioned at a greater depth. Tasks then traverse the remaining
bits locally.

The differing bits of a near pair cannot be concentrated in both halves at once. A second trie therefore stores the
fingerprints with their halves swapped, and each trie allows only its share of the maximum distance in the upper half
(Mihov and Schulz, "Fast Approximate Search in Large Dictionaries", 2004). At a distance of 2, a fingerprint then
belongs to d + 2 node pairs at depth d, instead of about d * d / 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    edges_to_record_batch,
)
from fluxloom.llm.frames import broadcast_or_salted_join
from fluxloom.session import checkpoint, repartition_across_cores

BITS = 64
MAX_FINGERPRINTS_PER_TASK = 2_000_000

_HALF_BITS = BITS // 2
_BITS_PER_STEP = 4
_PAIRS_AT_ONCE = 2**15


class Trie(NamedTuple):
    """A path-compressed binary trie, stored as arrays indexed by node. Node 0 is the root."""

    value: np.ndarray
    """A representative fingerprint from the node's subtree."""
    open_bits: np.ndarray
    """A mask of the bits after the node's prefix; 0 for a leaf."""
    child: np.ndarray
    """The index of the 0-bit child. The 1-bit child is at the next index."""


def build_trie(fingerprints: np.ndarray) -> Trie:
    """Build a trie from sorted, distinct, unsigned fingerprints. Each node covers a contiguous range of them."""
    first = np.array([0])
    last = np.array([len(fingerprints) - 1])
    levels, n_nodes = [], 0
    while len(first):
        suffix_mask = fingerprints[first] ^ fingerprints[last]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        is_branch = suffix_mask > 0
        n_nodes += len(first)
        levels.append(
            (
                fingerprints[first],
                suffix_mask,
                n_nodes + 2 * (np.cumsum(is_branch, dtype=np.int32) - 1),
            )
        )
        first, last = first[is_branch], last[is_branch]
        split = np.searchsorted(
            fingerprints, fingerprints[last] & ~(suffix_mask[is_branch] >> 1)
        )
        first = np.column_stack([first, split]).ravel()
        last = np.column_stack([split - 1, last]).ravel()
    return Trie(*map(np.concatenate, zip(*levels)))


def max_half_distance(max_distance: int, is_swapped: bool) -> int:
    """Return the distance limit for a trie's upper half. A pair exceeding it in both tries exceeds `max_distance`."""
    return (max_distance - is_swapped) // 2


def find_near_leaf_pairs(
    trie: Trie,
    branch_nodes: np.ndarray,
    max_distance: int,
    max_upper_distance: int = _HALF_BITS,
) -> Iterator[np.ndarray]:
    """Yield 2 x n arrays of near fingerprint pairs that diverge at one of `branch_nodes`. Depth-first to bound memory."""
    stack = [(trie.child[branch_nodes], trie.child[branch_nodes] + 1)]
    while stack:
        left, right = stack.pop()
        if len(left) > _PAIRS_AT_ONCE:
            stack += zip(np.array_split(left, 2), np.array_split(right, 2))
            continue
        left_mask = trie.open_bits[left]
        right_mask = trie.open_bits[right]
        suffix_mask = left_mask | right_mask
        diff_bits = (trie.value[left] ^ trie.value[right]) & ~suffix_mask
        is_near = (np.bitwise_count(diff_bits) <= max_distance) & (
            np.bitwise_count(diff_bits >> _HALF_BITS) <= max_upper_distance
        )
        if (is_match := is_near & (suffix_mask == 0)).any():
            yield np.stack([trie.value[left[is_match]], trie.value[right[is_match]]])
        if (should_expand := is_near & ~is_match).any():
            left_is_shallower = left_mask >= right_mask
            children = trie.child[
                np.where(left_is_shallower, left, right)[should_expand]
            ]
            deeper_nodes = np.where(left_is_shallower, right, left)[should_expand]
            stack.append(
                (
                    np.concatenate([children, children + 1]),
                    np.concatenate([deeper_nodes, deeper_nodes]),
                )
            )


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("fingerprint", BITS - depth)


def _max_prefix_distance(max_distance: int, depth: int) -> Column:
    if depth > _HALF_BITS:
        return F.lit(max_distance)
    return F.when(F.col("is_swapped"), max_half_distance(max_distance, True)).otherwise(
        max_half_distance(max_distance, False)
    )


def _expand_node_pairs(pairs: DataFrame, max_distance: Column) -> DataFrame:
    """Expand each node pair by one step, keeping the descendant pairs within `max_distance`."""
    digits = F.explode(F.sequence(F.lit(0), F.lit(2**_BITS_PER_STEP - 1)))
    return (
        pairs.withColumn("left_digit", digits)
        .withColumn("right_digit", digits)
        .filter("left != right OR left_digit <= right_digit")
        .selectExpr(
            "is_swapped",
            f"shiftleft(left, {_BITS_PER_STEP}) | left_digit AS left",
            f"shiftleft(right, {_BITS_PER_STEP}) | right_digit AS right",
            "errors + bit_count(left_digit ^ right_digit) AS errors",
        )
        .filter(F.col("errors") <= max_distance)
    )


def _plan_task_pairs(
    fingerprints_df: DataFrame, max_distance: int, max_per_task: int
) -> dict[int, DataFrame]:
    """Return, by depth, the shallowest node pairs in either trie that are within the distance limit and fit in a task."""
    roots_df = fingerprints_df.sparkSession.range(2, numPartitions=1)
    pairs = roots_df.selectExpr(
        "id = 1 AS is_swapped", "0L AS left", "0L AS right", "0 AS errors"
    )
    fits_in_task = F.col("n_left") + F.col("n_right") <= max_per_task
    pairs_by_depth = {}
    for depth in range(_BITS_PER_STEP, BITS + 1, _BITS_PER_STEP):
        node_counts_df = fingerprints_df.groupBy("is_swapped", _prefix(depth)).count()
        pairs = _expand_node_pairs(pairs, _max_prefix_distance(max_distance, depth))
        for side in ("left", "right"):
            pairs = pairs.join(
                node_counts_df.toDF("is_swapped", side, f"n_{side}"),
                ["is_swapped", side],
            )
        pairs = checkpoint(pairs)
        pairs_by_depth[depth] = pairs.filter(fits_in_task).select(
            "is_swapped", F.lit(depth).alias("depth"), "left", "right"
        )
        pairs = pairs.filter(~fits_in_task)
        if pairs.isEmpty():
            break
    return pairs_by_depth


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_per_task: int = MAX_FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Build edges between distinct `fingerprint` values with the same connectivity as all pairs within `max_distance`.

    Each task processes at most `max_per_task` fingerprints and returns fewer edges than that, regardless of density.
    """
    if max_per_task < 2:
        raise ValueError("a task must hold at least two fingerprints")

    def build_group_edges(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        is_swapped, _, left, right = (value.as_py() for value in key)
        trie = build_trie(np.sort(group["fingerprint"].to_numpy().view(np.uint64)))
        # If the two nodes differ, they are the children of this trie's root, and this task only compares across them.
        branch_nodes = (
            np.flatnonzero(trie.open_bits) if left == right else np.array([0])
        )
        edges = [np.empty((2, 0), np.int64)]
        n_new_edges = 0
        for matches in find_near_leaf_pairs(
            trie,
            branch_nodes,
            max_distance,
            max_half_distance(max_distance, is_swapped),
        ):
            edges.append(
                (
                    matches << _HALF_BITS | matches >> _HALF_BITS
                    if is_swapped
                    else matches
                ).view(np.int64)
            )
            n_new_edges += matches.shape[1]
            if n_new_edges > len(group):
                edges = [contract_to_stars(np.hstack(edges))]
                n_new_edges = 0
        return pa.table(edges_to_record_batch(contract_to_stars(np.hstack(edges))))

    def node_key(depth: Column, prefix: Column) -> Column:
        return F.struct("is_swapped", depth.alias("depth"), prefix.alias("prefix"))

    swapped_expr = f"shiftleft(fingerprint, {_HALF_BITS}) | shiftrightunsigned(fingerprint, {_HALF_BITS})"
    leaves_df = fingerprints_df.selectExpr(
        f"stack(2, false, fingerprint, true, {swapped_expr}) AS (is_swapped, fingerprint)"
    )
    pairs_by_depth = _plan_task_pairs(leaves_df, max_distance, max_per_task)
    node_keys = F.array_distinct(
        F.array(*(node_key(F.col("depth"), F.col(side)) for side in ("left", "right")))
    )
    pair_nodes_df = reduce(DataFrame.union, pairs_by_depth.values()).withColumn(
        "node", F.explode(node_keys)
    )
    ancestors = F.explode(
        F.array(*(node_key(F.lit(depth), _prefix(depth)) for depth in pairs_by_depth))
    )
    members_df = broadcast_or_salted_join(
        leaves_df.select("fingerprint", ancestors.alias("node")),
        pair_nodes_df,
        "node",
        "fingerprint",
        "inner",
    )
    pair_key = ("is_swapped", "depth", "left", "right")
    return (
        repartition_across_cores(members_df.drop("node"), *pair_key)
        .groupBy(*pair_key)
        .applyInArrow(build_group_edges, EDGE_SCHEMA)
    )
