"""Iterative graph computations over co-occurrence tables, as rounds of DataFrame joins.

Both algorithms keep their state as DataFrames, never on the driver: each round
is a few joins and aggregations, and the driver only reads one scalar per round
to decide whether to stop.  The state is checkpointed to the
session's checkpoint folder after every round, which cuts the lineage (so
plans stay small and a lost executor recomputes at most one round) without
keeping anything on a machine-local disk.

* :func:`connected_components` alternates the large-star and small-star
  operations of Kiveris et al., "Connected Components in MapReduce and Beyond"
  (SoCC 2014).  Each round shrinks the graph towards one star per component
  centred on its smallest node; the number of rounds grows with the logarithm
  of the component size, not with its diameter.
* :func:`damped_chain_ranks` is the power iteration of a damped Markov chain
  (the PageRank recurrence), with the mass of nodes without successors spread
  evenly over all nodes.  Every few rounds the vectors of the last rounds are
  combined so that their remaining changes cancel (reduced rank extrapolation),
  which takes far fewer rounds than the plain iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import cut_lineage, shuffled


def undirected_edges(pairs: DataFrame, a: str = "item", b: str = "neighbor") -> DataFrame:
    """``(hi, lo)``: each undirected edge once, ``hi > lo`` in UTF-8 byte order; self-loops dropped."""
    e = pairs.where(F.col(a) != F.col(b)).select(
        F.greatest(F.col(a), F.col(b)).alias("hi"), F.least(F.col(a), F.col(b)).alias("lo")
    )
    return e.distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbor larger than a node to the smallest node of that node's neighborhood."""
    sym = e.select(F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
        e.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    )
    smallest = sym.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = sym.where(F.col("b") > F.col("a")).join(shuffled(smallest), "a")
    return larger.select(F.col("b").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbors to the smallest of those neighbors."""
    smallest = e.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = e.join(shuffled(smallest), "hi")
    moved = linked.where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    own = smallest.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(own).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component, component_size)`` for every node of an undirected ``(hi, lo)`` edge table.

    ``component`` is the smallest node of the component in UTF-8 byte order.
    The loop stops when a round leaves the edge set unchanged; it fails rather
    than return a partial answer if that takes more than ``max_rounds``.
    """
    e = cut_lineage(edges)
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(e)))
        # Both edge tables are sets, so they are equal when a full outer join
        # on the whole edge leaves no row unmatched.
        left = nxt.withColumn("_new", F.lit(True))
        right = e.withColumn("_old", F.lit(True))
        unmatched = left.join(right, ["hi", "lo"], "full_outer").where(
            F.col("_new").isNull() | F.col("_old").isNull()
        )
        done = unmatched.isEmpty()
        e = nxt
        if done:
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    members = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = e.select(F.col("lo").alias("node")).distinct().select("node", F.col("node").alias("component"))
    labelled = members.unionByName(roots)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(shuffled(sizes), "component").select("node", "component", "component_size")


def damped_chain_ranks(
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 1000,
    depth: int = 5,
) -> DataFrame:
    """``(node, rank)``: the stationary distribution of a damped chain over ``(item, neighbor, freq)``.

    Nodes are every item or neighbor.  ``rank`` is the fixed point of
    ``rank(y) = (1 - d) / N + d * (sum_x rank(x) * P(x, y) + D / N)``, where
    ``D`` is the rank held by nodes without successors.

    Because the mass of nodes without successors is spread exactly like the
    teleport mass, the fixed point is proportional to the solution of
    ``y = (1 - d) / N + d * P^T y`` (the same recurrence with that mass left
    out).  So the iteration needs no per-round total over the nodes without
    successors; ``y`` is normalized once at the end.  After each round the L1
    change is read; the loop stops when it is below ``tolerance`` times the
    vector's mass, and fails rather than stop early after ``max_rounds``.

    After every ``depth`` rounds the iteration goes on from a weighted sum of
    their vectors.  The driver reads only the products of their changes, a
    matrix of ``depth`` rows, to find the weights.
    """
    p = cut_lineage(transitions.select("item", "neighbor", F.col("freq").cast("double").alias("p")))
    nodes = cut_lineage(
        p.select(F.col("item").alias("node")).unionByName(p.select(F.col("neighbor").alias("node"))).distinct()
    )
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n_nodes
    # ``ys`` holds the vectors since the last extrapolation, oldest first.
    state = nodes.select("node", F.array(F.lit(1.0 / n_nodes)).alias("ys"))
    held = 0
    for _ in range(max_rounds):
        flows = state.select(F.col("node").alias("item"), F.element_at("ys", -1).alias("y")).join(p, "item")
        inflow = flows.groupBy(F.col("neighbor").alias("node")).agg(F.sum(F.col("y") * F.col("p")).alias("c"))
        y = F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))
        state = cut_lineage(state.join(inflow, "node", "left").select("node", F.concat("ys", F.array(y)).alias("ys")))
        held += 1
        changes = [F.col("ys")[i + 1] - F.col("ys")[i] for i in range(held)]
        products = [F.sum(a * b) for a in changes for b in changes] if held == depth else []
        change, mass, *products = state.agg(F.sum(F.abs(changes[-1])), F.sum(F.element_at("ys", -1)), *products).first()
        if change < tolerance * mass:
            return state.select("node", (F.element_at("ys", -1) / F.lit(mass)).alias("rank"))
        if held == depth:
            weights = _cancelling_weights(np.array(products).reshape(depth, depth))
            combined = sum(F.lit(w) * F.col("ys")[i + 1] for i, w in enumerate(weights))
            state, held = state.select("node", F.array(combined).alias("ys")), 0
    raise RuntimeError(f"chain ranks did not settle in {max_rounds} rounds")


def _cancelling_weights(products: np.ndarray) -> list[float]:
    """Weights with sum 1 for which the weighted sum of changes is smallest, from the changes' inner products."""
    n = len(products)
    # The small diagonal keeps nearly parallel changes from making the system singular.
    weights = np.linalg.solve(products / np.trace(products) + 1e-14 * np.eye(n), np.ones(n))
    return (weights / weights.sum()).tolist()
