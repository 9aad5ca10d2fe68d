"""Directed graph algorithms over a materialized edge list of distinct ``source, target`` pairs.

Every iteration is checkpointed and every edge join uses ``lookup_join``, so jobs are not stalled
by executor loss or by skew, such as one node having a third of all edges.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
)

from docketlens.operators.chains import find_roots
from docketlens.operators.frames import union_all
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.sources.workspace import materialize, materialize_with_metrics, release

# Most searches converge in fewer steps than this and avoid the cost of building shortcut edges.
_SHORTCUT_INTERVAL = 12


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add each ``node``'s PageRank ``score`` after a fixed number of iterations, starting from 1.

    Dangling nodes distribute their score across all nodes, so the mean score is 1.

    Each iteration gives every node the same base score and propagates earlier contributions by one
    hop. The score is therefore a weighted sum of k-hop contributions: what a node receives over
    paths of length k when every node starts at 1. Hop k includes only nodes at the end of such a
    path. Citations mostly point back in time, so this set shrinks quickly, and propagation stops
    once it is empty.
    """
    out_degree = F.count("*").over(Window.partitionBy("source"))
    weighted_edges = materialize(edges.withColumn("share", lit(damping) / out_degree))
    contribs_by_hop, totals = [], []
    messages = weighted_edges.withColumn("amount", lit(1.0))
    while len(contribs_by_hop) < iterations:
        contribs, metrics = materialize_with_metrics(
            messages.groupBy(col("target").alias("node")).agg(
                F.sum(col("share") * col("amount")).alias("amount")
            ),
            total=F.sum("amount"),
        )
        if metrics["total"] is None:
            break
        contribs_by_hop.append(contribs)
        totals.append(metrics["total"])
        messages = lookup_join(
            weighted_edges, contribs.toDF("source", "amount"), "source"
        )
    if not contribs_by_hop:
        return nodes.withColumn("score", lit(1.0))

    # Choose each iteration's base score to keep the mean at 1. The latest is stored first.
    n_nodes, base_scores = nodes.count(), [1.0]
    for _ in range(iterations):
        base_scores.insert(
            0,
            1 - sum(base * total for base, total in zip(base_scores, totals)) / n_nodes,
        )
    weighted_contribs = [
        contribs.withColumn("amount", col("amount") * base)
        for contribs, base in zip(contribs_by_hop, base_scores[1:])
    ]
    node_totals = materialize(
        union_all(*weighted_contribs)
        .groupBy("node")
        .agg(F.sum("amount").alias("amount"))
    )
    release(weighted_edges, contribs, *contribs_by_hop)
    score = base_scores[0] + coalesce("amount", lit(0.0))
    return (
        shuffle_join(nodes, node_totals, "node", "left")
        .withColumn("score", score)
        .drop("amount")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with the lowest id in its weakly connected component.

    Each node points to the minimum of itself and its neighbours. The resulting trees are contracted
    into their roots, and this repeats on the contracted graph until no edges remain. Every two
    iterations at least halve the node count, regardless of the graph's diameter.
    """
    mappings, stale_edges = [], []
    while True:
        pointers = materialize(
            edges.withColumn("node", explode(array("source", "target")))
            .groupBy("node")
            .agg(F.min(least("source", "target")).alias("next"))
        )
        roots = find_roots(pointers)
        mappings.append(roots.toDF("node", "component"))
        edge_roots = lookup_join(edges, roots.toDF("source", "one"), "source")
        edge_roots = lookup_join(edge_roots, roots.toDF("target", "other"), "target")
        contracted = edge_roots.filter(col("one") != col("other")).select(
            least("one", "other").alias("source"),
            greatest("one", "other").alias("target"),
        )
        edges, metrics = materialize_with_metrics(
            contracted.distinct(), n_edges=F.count("*")
        )
        release(pointers, *stale_edges)
        stale_edges = [edges]
        if not metrics["n_edges"]:
            break

    release(*stale_edges)
    components = mappings.pop()
    while mappings:
        mapping = mappings.pop()
        next_mapping = components.toDF("component", "merged_into")
        components = materialize(
            lookup_join(mapping, next_mapping, "component", "left").select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
        release(mapping, next_mapping)
    return components


def find_nearest_goal(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return ``node, goal, hops`` with the nearest ``goal`` for each node that can reach one.

    Ties are broken by the lowest goal. The search runs breadth-first backwards from the goals, and
    each step writes only the nodes whose route improved. Long searches add shortcut edges between
    unvisited nodes, so a long chain takes a logarithmic number of steps. Distances remain exact
    because each shortcut represents a real path and the search runs until no route improves.
    """
    unit_edges = edges.withColumn("length", lit(1).cast("long"))
    shortcuts = []
    route = struct("hops", "goal")
    seeds = goals.select(
        col("goal").alias("node"), lit(0).cast("long").alias("hops"), "goal"
    )
    frontiers = [materialize(seeds)]

    def select_best_routes(routes):
        return (
            routes.groupBy("node")
            .agg(F.min(route).alias("best"))
            .select("node", "best.*")
        )

    for step in count(1):
        visited = union_all(*frontiers)
        if step % _SHORTCUT_INTERVAL == 0:
            release(*shortcuts)
            visited_ids = visited.select(col("node").alias("source"))
            shortcuts = _build_shortcut_edges(
                lookup_join(unit_edges, visited_ids, "source", "left_anti")
            )
        frontier = frontiers[-1].withColumnRenamed("node", "target")
        extended_routes = lookup_join(
            union_all(unit_edges, *shortcuts), frontier, "target"
        ).select(
            col("source").alias("node"),
            (col("hops") + col("length")).alias("hops"),
            "goal",
        )
        candidates = materialize(select_best_routes(extended_routes))
        known = select_best_routes(
            lookup_join(visited, candidates.select("node"), "node", "left_semi")
        )
        joined = shuffle_join(
            candidates, known.select("node", route.alias("known")), "node", "left"
        )
        improved, metrics = materialize_with_metrics(
            joined.filter(isnull("known") | (route < col("known"))).drop("known"),
            n_nodes=F.count("*"),
        )
        release(candidates)
        if not metrics["n_nodes"]:
            release(improved, *shortcuts)
            return select_best_routes(visited).select("node", "goal", "hops")
        frontiers.append(improved)


def _build_shortcut_edges(unit_edges: DataFrame) -> list[DataFrame]:
    """Build shortcuts of 2, 4, 8, ... hops by pointer jumping along each node's lowest target.

    Stops when no paths remain or their count stops decreasing, in which case all lead into cycles.
    """
    paths = unit_edges.groupBy("source", "length").agg(F.min("target").alias("target"))
    levels, n_paths = [], None
    while True:
        extensions = paths.select("source", "target", "length").toDF(
            "target", "end", "further"
        )
        doubled = lookup_join(paths, extensions, "target").select(
            "source",
            col("end").alias("target"),
            (col("length") + col("further")).alias("length"),
        )
        paths, metrics = materialize_with_metrics(doubled, n_paths=F.count("*"))
        if metrics["n_paths"] in (0, n_paths):
            return levels
        levels.append(paths)
        n_paths = metrics["n_paths"]
