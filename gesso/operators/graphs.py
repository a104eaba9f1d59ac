"""Iterative graph algorithms over edge tables with the columns `from_id` and `to_id`.

Each iteration is a few joins and an aggregation. Results are checkpointed to scratch space every few
iterations, which keeps plans short and executor loss cheap. No step collects a node's neighbours: a hub
with most of the edges is partially aggregated, like any other hot key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, get, lit

from gesso.operators.joins import HotKeys, salted_join, splittable, union_all
from gesso.operators.ranking import keep_first
from gesso.sources.scratch import Scratch, materialize

_HOPS_PER_WRITE = 5


def with_components(
    nodes: DataFrame, node_id: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add each node's connected `component`, identified by its lowest id, and per-component `aggregates`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Every node merges into a nearby
    one with a lower hash. The graph shrinks by a constant factor each round, whatever its shape, so even
    a long chain takes O(log n) iterations.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        edges, num_edges = scratch.store_counted(_to_undirected(edges))
        contractions = []
        while num_edges:
            contractions.append(
                scratch.store(_find_contraction_parents(edges, seed=len(contractions)))
            )
            for endpoint in ("from_id", "to_id"):
                parents = contractions[-1].withColumnRenamed("id", endpoint)
                edges = (
                    edges.join(parents, endpoint)
                    .drop(endpoint)
                    .withColumnRenamed("parent", endpoint)
                )
            edges, num_edges = scratch.store_counted(_to_undirected(edges))

        # Unwind the contractions in reverse order, propagating each component's root to its members.
        roots = edges.limit(0).toDF("id", "root")
        for contraction in reversed(contractions):
            parent_roots = roots.withColumnRenamed("id", "parent")
            roots = contraction.join(parent_roots, "parent", "left").selectExpr(
                "id", "coalesce(root, parent) AS root"
            )
        rooted = nodes.join(roots.withColumnRenamed("id", node_id), node_id, "left")
        members = materialize(rooted.withColumn("root", coalesce("root", node_id)))
    components = members.groupBy("root").agg(
        F.min(node_id).alias("component"), *aggregates
    )
    return salted_join(members, components, ["root"], "inner", row_id=node_id).drop(
        "root"
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(from_id, to_id) AS from_id", "greatest(from_id, to_id) AS to_id"
    )
    return ordered.filter("from_id < to_id").distinct()


def _find_contraction_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Find the `parent` of each node `id` by twice moving to the node with the lowest hash within one hop."""
    adjacency = edges.selectExpr(
        "stack(2, from_id, to_id, to_id, from_id) AS (id, other)"
    )
    own = f"xxhash64({seed}, id)"
    other = f"xxhash64({seed}, other)"
    pointers = adjacency.groupBy("id").agg(
        expr(f"if({own} < min({other}), id, min_by(other, {other})) AS lowest")
    )
    return pointers.join(splittable(pointers.toDF("lowest", "parent")), "lowest").drop(
        "lowest"
    )


def nearest_roots(edges: DataFrame) -> DataFrame:
    """Return each node `id` reachable from a root, with its nearest `root` and the distance in `hops`.

    A root has only outgoing edges, and ties go to the lowest root id. This is a multi-source breadth-first
    search that has no depth limit and terminates on cyclic graphs. Each node is written once, after which
    its incoming edges are dropped, so the work shrinks as the search goes deeper.
    """
    with Scratch(edges.sparkSession, "search") as scratch:
        roots = edges.select("from_id").subtract(edges.select("to_id"))
        frontier, pending = scratch.store_counted(
            roots.selectExpr("from_id AS id", "0 AS hops", "from_id AS value")
        )
        visited, depth = [frontier], 0
        while pending:
            if depth:
                edges = scratch.store(
                    edges.join(
                        visited[-1].selectExpr("id AS to_id"), "to_id", "left_anti"
                    )
                )
            expanded = _propagate_values(
                frontier,
                edges,
                F.min("value"),
                range(depth + 1, depth + _HOPS_PER_WRITE + 1),
            )
            depth += _HOPS_PER_WRITE
            is_deepest = col("hops") == depth
            reached, stats = scratch.measure(
                keep_first(expanded, ["id"], ["hops"]), pending=count_if(is_deepest)
            )
            visited.append(reached)
            frontier, pending = reached.filter(is_deepest), stats["pending"]
        return materialize(union_all(visited).withColumnRenamed("value", "root"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each node `id`. Dangling nodes distribute their score to all nodes.

    In each iteration, every node receives the same base score plus contributions along its edges. A final
    score is therefore the sum over k of the base k iterations earlier, times the flow reaching the node in k
    hops when every node sends 1. Those flows don't depend on the bases, so no iteration has to wait
    for a global sum. The bases are derived afterwards from the flow totals, because scores sum to 1.
    """
    with Scratch(edges.sparkSession, "page-rank") as scratch:
        out_degrees = edges.groupBy("from_id").count()
        joined = salted_join(edges, out_degrees, ["from_id"], "inner", row_id="to_id")
        weighted_edges = scratch.store(
            joined.selectExpr("from_id", "to_id", f"{damping}D / count AS weight")
        )
        flow, flows = out_degrees.selectExpr("from_id AS id", "1D AS value"), []
        for first_hop in range(1, iterations + 1, _HOPS_PER_WRITE):
            hops = range(first_hop, min(first_hop + _HOPS_PER_WRITE, iterations + 1))
            flows.append(
                scratch.store(
                    _propagate_values(
                        flow, weighted_edges, expr("sum(weight * value)"), hops
                    )
                )
            )
            flow = flows[-1].filter(col("hops") == hops[-1])

        contributions = union_all(
            [nodes.selectExpr("id", "1D AS value", "0 AS hops"), *flows]
        )
        totals = dict(contributions.groupBy("hops").sum("value").collect())
        # Bases are ordered newest first, so each one's index is the number of hops it has propagated.
        bases = []
        for _ in range(iterations + 1):
            propagated_mass = sum(
                base * totals.get(hop, 0) for hop, base in enumerate(bases, start=1)
            )
            bases.insert(0, (1 - propagated_mass) / totals.get(0, 1))
        score = F.sum(get(lit(bases), "hops") * col("value"))
        return materialize(contributions.groupBy("id").agg(score.alias("score")))


def _propagate_values(
    initial_values: DataFrame, edges: DataFrame, agg_expr: Column, hops: range
) -> DataFrame:
    """Return the `value` of each node `id` after each of the `hops`, aggregating incoming values with `agg_expr`.

    All hops form a single plan, in which Spark shuffles the edges once and each hop's values once.
    """
    # Make the joins' inferred null filters explicit, so a hop's plan is identical everywhere it is reused.
    edges = edges.filter("from_id IS NOT NULL AND to_id IS NOT NULL")
    hot_keys = HotKeys(edges, ["from_id"], "to_id")
    values, hop_results = initial_values, []
    for hop in hops:
        messages = hot_keys.join(
            edges, values.selectExpr("id AS from_id", "value"), "inner"
        )
        values = messages.groupBy(col("to_id").alias("id")).agg(agg_expr.alias("value"))
        hop_results.append(values.withColumn("hops", lit(hop)))
    return union_all(hop_results)
