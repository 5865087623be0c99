"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is checkpointed to the shared folder, so losing an executor recomputes at most that
iteration. Only the convergence metrics, one row per iteration, are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from skyetl.files import work_folder
from skyetl.functions import alias_columns
from skyetl.operators import ConvergenceError
from skyetl.operators.joins import lookup_join
from skyetl.runtime import materialize, materialize_with_metrics, get_shared_folder

_MAX_PASSES = 200
_RANK_STEPS_PER_PASS = 4


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    """Normalise edge weights by source node and add a zero-probability self-loop to every node.

    The self-loops keep nodes with no incoming edges in the result of each step.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(edges, out_weights, ["source"]).select(
        "source", "target", (col("weight") / col("total")).alias("share")
    )
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    return transitions.unionByName(
        nodes.select("source", *alias_columns(target="source", share=lit(0.0)))
    )


def _rank_step(
    ranks: DataFrame, transitions: DataFrame, base_score: float, damping: float
) -> DataFrame:
    is_self_loop = col("source") == col("target")
    return (
        transitions.join(ranks.withColumnRenamed("node", "source"), "source")
        .groupBy(col("target").alias("node"))
        .agg(
            *alias_columns(
                score=base_score + damping * F.sum(col("score") * col("share")),
                before=F.max(when(is_self_loop, col("score"))),
                dangling=F.max(when(is_self_loop, col("dangling"))),
            )
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank over ``edges`` (source, target, weight), returning ``node`` and ``score``.

    Dangling nodes (no outgoing edges) distribute their score uniformly across all nodes. Scores sum
    to 1. Iteration stops when the L1 change in scores over one step is less than ``tolerance``.
    """
    spark = edges.sparkSession
    dangling_score = F.sum(when(col("dangling"), col("score")).otherwise(0.0))
    with work_folder(spark, get_shared_folder(spark)) as folder:
        transitions = materialize(
            _transition_probabilities(edges), f"{folder}/transitions"
        )
        initial_ranks = transitions.groupBy(col("source").alias("node")).agg(
            *alias_columns(score=lit(1.0), dangling=F.sum("share") == 0)
        )
        ranks, metrics = materialize_with_metrics(
            initial_ranks,
            f"{folder}/start",
            total=F.sum("score"),
            dangling=dangling_score,
        )
        num_nodes = metrics["total"]
        if not num_nodes:
            return materialize(ranks.select("node", "score"))

        for iteration in range(_MAX_PASSES):
            # The uniform base score only scales the fixed point, so it is enough to
            # update it once per iteration and normalise at the end.
            base_score = (
                (1 - damping) * metrics["total"] + damping * metrics["dangling"]
            ) / num_nodes
            for _ in range(_RANK_STEPS_PER_PASS):
                ranks = _rank_step(ranks, transitions, base_score, damping)
            ranks, metrics = materialize_with_metrics(
                ranks,
                f"{folder}/pass-{iteration}",
                total=F.sum("score"),
                dangling=dangling_score,
                moved=F.sum(F.abs(col("score") - col("before"))),
            )
            if metrics["moved"] < tolerance * metrics["total"]:
                return materialize(
                    ranks.select(
                        "node", (col("score") / metrics["total"]).alias("score")
                    )
                )
    raise ConvergenceError(f"PageRank still moved after {_MAX_PASSES} passes")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high",
        *alias_columns(low=coalesce("lowest", "low"), moved=col("lowest").isNotNull()),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    needs_update = col("low") != col("lowest")
    return lookup_join(edges, min_neighbours, ["high"]).select(
        *alias_columns(
            high=when(needs_update, col("low")).otherwise(col("high")),
            low="lowest",
            moved=col("moved") | needs_update,
        )
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node in ``input_edges`` (source, target) to the minimum node in its connected component.

    Returns ``node`` and ``component``, omitting the minimum node of each component. Alternating
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond") converge in few iterations even on long chains and never build a node's adjacency list.
    """
    spark = input_edges.sparkSession
    edges = input_edges.filter(col("source") != col("target")).select(
        *alias_columns(high=greatest("source", "target"), low=least("source", "target"))
    )
    with work_folder(spark, get_shared_folder(spark)) as folder:
        edges = materialize(edges.distinct(), f"{folder}/start")
        for iteration in range(_MAX_PASSES):
            grouped_edges = _small_star(_large_star(edges)).groupBy("high", "low")
            edges, metrics = materialize_with_metrics(
                grouped_edges.agg(bool_or("moved").alias("moved")),
                f"{folder}/pass-{iteration}",
                moved=count_if("moved"),
            )
            if not metrics["moved"]:
                return materialize(
                    edges.select(*alias_columns(node="high", component="low"))
                )
    raise ConvergenceError(f"Components still merged after {_MAX_PASSES} passes")
