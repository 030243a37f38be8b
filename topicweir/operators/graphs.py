"""Iterative graph algorithms. Each iteration is materialized and never increases the edge count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    named_struct,
    struct,
    when,
)

from topicweir.functions.measures import max_measure
from topicweir.operators.joins import LookupTable, lookup_join
from topicweir.operators.ordered import with_running_aggregates
from topicweir.storage import ScratchSpace, checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its minimum connected node, ``component``.

    Nodes that have only self-loops are omitted. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which converge in a roughly logarithmic number of iterations even on long chains.
    """
    src, dst = pairs.columns
    edges = pairs.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    with ScratchSpace(pairs.sparkSession) as scratch:
        return _contract_to_stars(edges, scratch)


def _contract_to_stars(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    while True:
        edges = scratch.table(edges.filter(col("high") != col("low")).distinct())
        neighbours = edges.toDF("node", "other").union(edges.select("low", "high"))
        nodes = LookupTable(
            neighbours.groupBy("node").agg(
                least("node", F.min("other")).alias("component"),
                count("*").alias("degree"),
            ),
            ["node"],
        )
        is_internal = (col("component") < col("node")) & (col("degree") > 1)
        if nodes.table.filter(is_internal).isEmpty():
            return nodes.table.select("node", "component")

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = nodes.join(edges.withColumnRenamed("low", "node"))
        large_star = large_star.select("high", col("component").alias("low"))
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("least"))
        edges = lookup_join(large_star, min_neighbours, ["high"]).select(
            explode(array("high", "low")).alias("high"), col("least").alias("low")
        )


def find_nearest_roots(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node``, ``n_hops`` and the nearest ``root`` for every node reachable from a root.

    ``roots`` has one string column and the directed ``edges`` have two: source and destination.
    Ties are broken by the smallest root.

    Each intermediate row is a path to a node, either from a root or ``via`` another node. Each
    iteration extends every edge with the known paths to its source node. Source nodes with a single
    incoming edge are bypassed (pointer jumping), so a chain takes O(log n) iterations.
    """
    null_node = lit(None).cast("string")
    src, dst = edges.columns
    root_paths = roots.select(
        _path_struct(roots.columns[0], null_node, lit(0), roots.columns[0])
    )
    edge_paths = edges.dropna().select(_path_struct(dst, col(src), lit(1), null_node))
    paths = root_paths.union(edge_paths).select("way.*", lit(True).alias("is_new"))
    with ScratchSpace(roots.sparkSession) as scratch:
        return checkpoint(_find_shortest_paths(paths, scratch))


def _find_shortest_paths(paths: DataFrame, scratch: ScratchSpace) -> DataFrame:
    null_node = lit(None).cast("string")
    is_edge = isnotnull("via")
    while True:
        paths = scratch.table(
            paths.filter(~col("node").eqNullSafe(col("via")))
            .groupBy("node", "via")
            .agg(F.min(struct("n_hops", "root", "is_new")).alias("best"))
            .select("node", "via", "best.*")
        )
        improved, has_edges = paths.agg(
            bool_or(~is_edge & col("is_new")), bool_or(is_edge)
        ).first()
        if not (improved and has_edges):
            return paths.filter(~is_edge).select("node", "n_hops", "root")

        src_nodes = paths.groupBy(col("node").alias("via")).agg(
            F.min(when(~is_edge, struct("n_hops", "root"))).alias("reached"),
            F.min(when(is_edge, struct("n_hops", "via"))).alias("link_in"),
            count("via").alias("n_links_in"),
        )
        hops = col("n_hops")
        extended = _path_struct(
            "node", null_node, hops + col("reached.n_hops"), "reached.root"
        )
        bypassed = _path_struct(
            "node", col("link_in.via"), hops + col("link_in.n_hops"), null_node
        )
        unchanged = _path_struct("node", col("via"), hops, null_node)
        candidates = array(
            when(isnotnull("reached"), extended),
            when(col("n_links_in") == 1, bypassed).when(
                col("n_links_in") > 1, unchanged
            ),
        )
        new_paths = lookup_join(paths.filter(is_edge), src_nodes, ["via"]).select(
            inline(array_compact(candidates)), lit(True).alias("is_new")
        )
        paths = (
            paths.filter(~is_edge)
            .withColumn("is_new", lit(False))
            .unionByName(new_paths)
        )


def propagate_intervals(intervals: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's own time intervals and those of every node with a path to it.

    ``intervals`` and the result have a ``node`` and a half-open interval ``[start, stop)``.
    ``edges`` has two columns: source and destination. An interval contained in another of the same
    node is dropped. As in :func:`find_nearest_roots`, each iteration bypasses source nodes that
    have a single incoming edge.
    """
    edges = edges.toDF("via", "node")
    with ScratchSpace(intervals.sparkSession) as scratch:
        intervals = scratch.table(
            _drop_contained_intervals(intervals.withColumn("is_new", lit(True)))
        )
        while not intervals.filter("is_new").isEmpty():
            edges = scratch.table(edges.filter("via != node").distinct())
            propagated = edges.join(
                intervals.withColumnRenamed("node", "via"), "via"
            ).drop("via")
            existing = intervals.withColumn("is_new", lit(False))
            combined = existing.unionByName(propagated.withColumn("is_new", lit(True)))
            intervals = scratch.table(_drop_contained_intervals(combined))

            sole_predecessor = when(count("*") == 1, F.min("via")).alias("only_origin")
            src_nodes = (
                edges.groupBy("node")
                .agg(sole_predecessor)
                .withColumnRenamed("node", "via")
            )
            bypassed = coalesce("only_origin", "via").alias("via")
            edges = edges.join(src_nodes, "via").select(bypassed, "node")
        return checkpoint(intervals.drop("is_new"))


def _drop_contained_intervals(intervals: DataFrame) -> DataFrame:
    """Drop intervals contained in another of the same node. On a tie, prefer existing to new."""
    longest = F.max(struct("stop", (~col("is_new")).alias("is_old"))).alias("longest")
    by_start = (
        intervals.groupBy("node", "start")
        .agg(longest)
        .select("node", "start", "longest.*")
    )
    with_max_stop = with_running_aggregates(
        by_start, ["node"], ["start"], inclusive=False, reach=max_measure("stop")
    )
    outermost = with_max_stop.filter("reach IS NULL OR reach < stop")
    return outermost.select("node", "start", "stop", (~col("is_old")).alias("is_new"))


def _path_struct(node: str, via: Column, n_hops: Column, root: Column | str) -> Column:
    return named_struct(
        *(lit("node"), node),
        *(lit("via"), via),
        *(lit("n_hops"), n_hops.cast("bigint")),
        *(lit("root"), root),
    ).alias("way")
