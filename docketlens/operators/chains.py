"""Traverse graphs in which each node has at most one successor, such as pagination links.

The operators use pointer jumping: a table mapping each node to the node ``stride`` steps ahead is
self-joined to multiply the stride, so a chain of a million pages takes at most twenty iterations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from docketlens.operators.frames import union_all
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.operators.sizing import is_small, materialize_and_check_size
from docketlens.sources.workspace import materialize, materialize_with_metrics, release

_BROADCAST_HOPS_PER_ITERATION = 7


def _hop_joins(table: DataFrame) -> list[Callable[..., DataFrame]]:
    """Return one join function per hop of an iteration, based on the size of ``table``.

    Several broadcast joins can run in a single stage; shuffle joins cannot.
    """

    def broadcast_join(left, right, on, how):
        return left.join(broadcast(right), on, how)

    return (
        [broadcast_join] * _BROADCAST_HOPS_PER_ITERATION
        if is_small(table)
        else [lookup_join]
    )


def _add_hop_columns(
    df: DataFrame, start_column: str, jumps: DataFrame, joins: list
) -> tuple[DataFrame, list]:
    """Add one column per hop from ``start_column``; also return the column names in path order."""
    path = [start_column]
    for hop, join in enumerate(joins):
        df = join(df, jumps.toDF(path[-1], f"hop_{hop}"), path[-1], "left")
        path.append(f"hop_{hop}")
    return df, path


def walk_chains(
    starts: DataFrame, edges: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Return ``walk, step, node`` for every visit of each ``walk``, with its start at step 1.

    ``edges`` maps each ``node`` to its ``next``; a walk ends at a node with no successor. If
    ``max_steps`` is set, cycles are followed up to that limit. Otherwise a walk stops before
    revisiting a node.
    """
    walks = starts.select("walk", lit(1).cast("long").alias("step"), "node")
    jumps = edges.select("node", "next").dropna()
    stride, completed, to_release = 1, [], []
    while True:
        joins = _hop_joins(jumps)
        walk_hops, path = _add_hop_columns(walks, "node", jumps, joins)
        visits = (
            walk_hops.select(
                "walk", "step", posexplode(array(*path)).alias("hop", "node")
            )
            .filter(isnotnull("node"))
            .withColumn("step", col("step") + col("hop").cast("long") * stride)
            .drop("hop")
        )
        if max_steps is None:
            visits = visits.groupBy("walk", "node").agg(F.min("step").alias("step"))
        else:
            visits = visits.filter(col("step") <= max_steps)
        stride *= len(joins) + 1

        reached_stride = col("step") == stride
        visits, metrics = materialize_with_metrics(
            visits, n_going=count_if(reached_stride)
        )
        if not metrics["n_going"] or (max_steps is not None and stride >= max_steps):
            return union_all(*completed, visits).select("walk", "step", "node")
        active_ids, _ = materialize_and_check_size(
            visits.filter(reached_stride).select("walk")
        )
        completed.append(lookup_join(visits, active_ids, "walk", "left_anti"))
        walks = lookup_join(visits, active_ids, "walk", "left_semi")
        extended, path = _add_hop_columns(jumps, "next", jumps, joins)
        jumps = materialize(
            extended.select("node", col(path[-1]).alias("next")).dropna()
        )
        release(*to_release)
        to_release = [jumps]


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for a forest of ``node, next`` edges; roots point to themselves."""
    jumps = edges.select("node", "next")
    to_release = []
    while True:
        extended, path = _add_hop_columns(jumps, "next", jumps, _hop_joins(jumps))
        has_changed = (col(path[-1]) != col(path[-2])).alias("moving")
        jumps, metrics = materialize_with_metrics(
            extended.select("node", col(path[-1]).alias("next"), has_changed),
            n_moving=count_if("moving"),
        )
        jumps = jumps.drop("moving")
        release(*to_release)
        if not metrics["n_moving"]:
            return jumps.toDF("node", "root")
        to_release = [jumps]


def summarize_chains(edges: DataFrame) -> DataFrame:
    """Aggregate the walk from every node without enumerating its visits.

    ``edges`` has ``node``, ``weight`` and ``next``, which is null or references an existing node.
    Returns ``node``, the ``n_nodes`` and total ``weight`` of the distinct nodes visited, and the
    ``last`` node, which is null if the walk enters a cycle.
    """
    spans, n_cyclic = _extend_spans(_init_spans(edges.withColumn("n_nodes", lit(1))))
    summary_columns = ["node", "n_nodes", "weight"]
    acyclic = spans.filter(isnull("next")).select(*summary_columns, "last")
    if not n_cyclic:
        return acyclic

    # Open spans have traversed a full cycle, so their targets are exactly the nodes on cycles. The
    # minimum node in the span of such a node serves as the cycle id.
    cyclic = spans.filter(isnotnull("next"))
    targets = cyclic.select(col("next").alias("node")).distinct()
    cycle_ids = shuffle_join(cyclic.select("node", "lowest"), targets, "node")
    cycle_nodes = materialize(shuffle_join(cycle_ids, edges, "node"))
    cycle_totals = cycle_nodes.groupBy("lowest").agg(
        count("*").alias("loop_nodes"), F.sum("weight").alias("loop_weight")
    )
    totals_by_node = lookup_join(
        cycle_nodes.select("node", "lowest"), cycle_totals, "lowest"
    )

    # Collapse cycles: each node on a cycle becomes a terminal node with that cycle's totals.
    cyclic_edges = shuffle_join(edges, cyclic, "node", "left_semi")
    collapsed = shuffle_join(cyclic_edges, totals_by_node, "node", "left").select(
        "node",
        when(isnull("loop_nodes"), col("next")).alias("next"),
        coalesce("loop_nodes", lit(1)).alias("n_nodes"),
        coalesce("loop_weight", "weight").alias("weight"),
    )
    cyclic_summary, _ = _extend_spans(materialize(_init_spans(collapsed)))
    return acyclic.unionByName(
        cyclic_summary.select(summary_columns), allowMissingColumns=True
    )


def _init_spans(edges: DataFrame) -> DataFrame:
    return edges.select(
        "node",
        "next",
        col("n_nodes").cast("long"),
        col("weight").cast("long"),
        col("node").alias("last"),
        col("node").alias("lowest"),
    )


def _extend_spans(spans: DataFrame) -> tuple[DataFrame, int]:
    """Extend each span until it terminates or covers its cycle; also count the cyclic spans.

    If an iteration closes no spans, all open spans lead into cycles. The length of any cycle plus
    the path leading into it is bounded by the number of open spans.
    """
    is_open = isnotnull("next")
    merged_columns = [
        col("node"),
        col("then_next").alias("next"),
        _add_next_span_value("n_nodes"),
        _add_next_span_value("weight"),
        coalesce("then_last", "last").alias("last"),
        least("lowest", "then_lowest").alias("lowest"),
    ]
    stride, n_open, to_release = 1, None, []
    while True:
        joins = _hop_joins(spans)
        next_spans = spans.toDF(
            "next", *(f"then_{column}" for column in spans.columns[1:])
        )
        extended = spans.filter(is_open)
        for join in joins:
            extended = join(extended, next_spans, "next", "left").select(merged_columns)
        stride *= len(joins) + 1
        spans, metrics = materialize_with_metrics(
            extended.unionByName(spans.filter(~is_open)), n_open=count_if(is_open)
        )
        release(*to_release)
        to_release = [spans]
        prev_n_open, n_open = n_open, metrics["n_open"]
        if n_open == 0 or (n_open == prev_n_open and stride >= n_open):
            return spans, n_open


def _add_next_span_value(column: str) -> Column:
    return (col(column) + coalesce(f"then_{column}", lit(0))).alias(column)
