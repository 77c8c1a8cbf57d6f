"""Iterative graph algorithms.

Each iteration is checkpointed, so at most one is recomputed after an executor failure.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero, sum_where
from reeltally.operators.frames import join_null_safe, union_all
from reeltally.sources.scratch import Workspace, cached, materialize

_STEPS_PER_CHECKPOINT = 8
_LEAST_TASK_MOVES = 50_000
_MOST_TASK_MOVES = 8_000_000
# Nodes above this out-degree are hubs. Their edges are salted into parts of about this size.
_HUB_EDGES = 100_000


def connected_components(
    edges: DataFrame,
    choose_targets: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Return ``node``, ``component`` (its lowest node) and ``size`` for nodes in edges ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash. Each round shrinks the graph by a constant factor, even for
    long chains.

    ``choose_targets`` may pick targets beyond the direct neighbours. Given the edges and a seed, it
    must return each ``node`` once, with a ``target`` in the same component.
    """
    choose_targets = choose_targets or _lowest_neighbours
    with Workspace() as workspace:
        edges, mappings = workspace.store(edges.select("a", "b")), []
        while not (mappings and edges.isEmpty()):
            mappings.append(workspace.store(choose_targets(edges, len(mappings))))
            edges = workspace.replace(edges, _contract(edges, mappings[-1]))

        # Compose the mappings from the smallest graph up, so only the last join is input-sized.
        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = join_null_safe(
                mapping, labels.toDF("target", "onward"), ["target"]
            )
            final_target = F.coalesce("onward", "target").alias("target")
            labels = workspace.replace(labels, joined.select("node", final_target))

        components = labels.groupBy("target").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return materialize(
            join_null_safe(labels, components, ["target"]).drop("target")
        )


def _lowest_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("target"))


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = join_null_safe(
        join_null_safe(edges, mapping.toDF("a", "to_a"), ["a"]),
        mapping.toDF("b", "to_b"),
        ["b"],
    )
    endpoints = F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias(
        "b"
    )
    return relabelled.where("to_a != to_b").select(*endpoints).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its ``in_weight`` and weighted PageRank ``score``; scores sum to 1.

    ``edges`` has a ``source``, a ``target`` and a positive ``weight``. The score of dangling nodes
    (those without outgoing edges) is redistributed uniformly. Power iteration continues until the
    L1 error, estimated from the convergence rate, is below ``tolerance``.

    The edges are shuffled once and cached on the executors; each iteration shuffles only scores.
    """
    if not 0 <= damping < 1 or tolerance < 1e-14:
        raise ValueError(
            "damping must lie in [0, 1) and tolerance must be at least 1e-14"
        )
    with Workspace() as workspace, ExitStack() as stack:
        degrees = workspace.store(_degrees(nodes, edges))
        hubs = F.broadcast(degrees.where("parts > 1").select("node", "parts"))
        transitions = stack.enter_context(
            cached(
                _partition_for_merge_join(
                    workspace.store(_build_transitions(edges, degrees, damping))
                )
            )
        )
        # Spark uses a cache's partitioning and sort order only once it has been materialized.
        transitions.count()

        # Initialise scores from the incoming weights and normalise them only at the end.
        scores = degrees.withColumn("score", F.col("in_weight") + 1.0)
        mass_aggs = [F.sum("score"), sum_where(F.col("out_weight") == 0, "score")]
        num_nodes, total_mass, dangling_mass = scores.agg(
            F.count("*"), *mass_aggs
        ).first()
        prev_delta = None
        while num_nodes:
            teleport = (
                (1 - damping) * total_mass + damping * dangling_mass
            ) / num_nodes
            prev_scores = scores.select(*degrees.columns, F.col("score").alias("was"))
            scores = workspace.replace(
                scores,
                _run_power_iterations(scores, transitions, hubs, teleport).join(
                    prev_scores, "node"
                ),
            )
            delta, total_mass, dangling_mass = scores.agg(
                F.expr("sum(abs(score - was))"), *mass_aggs
            ).first()
            convergence_rate = min(
                damping**_STEPS_PER_CHECKPOINT, delta / prev_delta if prev_delta else 1
            )
            if (
                delta * convergence_rate / (1 - convergence_rate)
                <= tolerance * total_mass
            ):
                break
            prev_delta = delta
        normalised_score = F.try_divide("score", F.lit(total_mass)).alias("score")
        return materialize(scores.select("node", "in_weight", normalised_score))


def _degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    node_dfs = [
        nodes.select("node"),
        edges.selectExpr("target node", "weight in_weight"),
        edges.selectExpr("source node", "weight out_weight"),
    ]
    weights = [
        coalesce_zero(F.sum(name)).alias(name) for name in ("in_weight", "out_weight")
    ]
    num_parts = F.ceil(F.count("out_weight") / _HUB_EDGES).cast("int").alias("parts")
    return union_all(node_dfs).groupBy("node").agg(*weights, num_parts)


def _build_transitions(
    edges: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Return each edge's damped transition probability as ``share``.

    Zero-weight self-loops keep nodes without incoming edges in the scores.
    """
    probability = F.col("weight") / F.col("out_weight") * damping
    out_edges = join_null_safe(
        edges.withColumnRenamed("source", "node"), degrees, ["node"]
    )
    salt = F.pmod(F.xxhash64("target"), "parts").cast("int").alias("part")
    self_loops = degrees.select("node", F.lit(0), "node", F.lit(0.0))
    return out_edges.select("node", salt, "target", probability.alias("share")).union(
        self_loops
    )


def _partition_for_merge_join(transitions: DataFrame) -> DataFrame:
    """Partition and sort ``transitions`` for a sort-merge join.

    Uses few partitions because each one shuffles a partial sum per target in every iteration.
    """
    num_rows = transitions.count()
    num_cores = transitions.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_rows / _MOST_TASK_MOVES),
        min(num_rows // _LEAST_TASK_MOVES, num_cores),
        2,
    )
    return transitions.repartition(num_partitions, "node", "part").sortWithinPartitions(
        "node", "part"
    )


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, hubs: DataFrame, teleport: float
) -> DataFrame:
    """Run several iterations in one plan to avoid a checkpoint and convergence check after each."""
    new_score = (F.sum(F.col("score") * F.col("share")) + teleport).alias("score")
    salt = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias(
        "part"
    )
    for _ in range(_STEPS_PER_CHECKPOINT):
        source_scores = scores.select("node", "score").join(hubs, "node", "left")
        source_scores = source_scores.select("node", salt, "score").hint("merge")
        contributions = transitions.join(source_scores, ["node", "part"])
        scores = contributions.groupBy(F.col("target").alias("node")).agg(new_score)
    return scores
