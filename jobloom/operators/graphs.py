"""Iterative algorithms on undirected graphs stored as (a, b) edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from jobloom.operators.rows import skew_join, with_new_ids
from jobloom.session import run_concurrently
from jobloom.sources.scratch import materialize, release

# PageRank iterations between checkpoints; at most this many are recomputed after executor loss.
CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node of its `component`, omitting that root node itself.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014). Long chains shrink
    geometrically, the number of edges never grows, and neighbours are only aggregated, never
    collected into lists, so node degree is not limited.
    """
    high, low = col("high"), col("low")
    links = edges.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    links = materialize(links.filter(high != low).distinct(), "components")
    while not _is_star_forest(previous_links := links):
        # Large star: connect each node's larger neighbours to its smallest neighbour.
        min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
        links = skew_join(links, min_neighbours, "low", "left")
        links = links.select(high, coalesce("lowest", low).alias("low"))
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
        new_high = when(low == col("lowest"), high).otherwise(low)
        links = (
            skew_join(links, min_neighbours, "high")
            .select(new_high, "lowest")
            .toDF("high", "low")
        )
        links = materialize(links.distinct(), "components")
        release(previous_links)
    return links.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("points").alias("points")
    )
    return degrees.filter("points = 1 AND links > 1").isEmpty()


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node`'s degree (`neighbours`) and PageRank (`centrality`) using edge `weight`."""
    both_directions = expr("stack(2, a, b, b, a) AS (node, neighbour)")
    named_arcs = materialize(edges, "edges").select(both_directions, "weight")
    nodes = named_arcs.groupBy("node").agg(
        F.sum("weight").alias("strength"), count("*").alias("neighbours")
    )
    # Iterate on numeric ids, which join and shuffle several times faster than node names.
    nodes = materialize(with_new_ids(nodes, ["node"], above=0), "nodes")
    targets = nodes.selectExpr("node AS neighbour", "id AS target")
    arcs = named_arcs.join(nodes, "node").join(targets, "neighbour")
    arcs, node_count = run_concurrently(
        edges.sparkSession,
        lambda: materialize(
            arcs.selectExpr("id", "target", "weight / strength AS share"), "arcs"
        ),
        nodes.count,
    )

    initial_rank = 1 / max(node_count, 1)
    ranks = nodes.select("id", lit(initial_rank).alias("centrality"))
    updated_rank = (1 - damping) * initial_rank + damping * F.sum(
        col("centrality") * col("share")
    )
    last_checkpoint = None
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks, "ranks")
            if last_checkpoint is not None:
                release(last_checkpoint)
            last_checkpoint = ranks
        contributions = skew_join(arcs, ranks, "id")
        ranks = (
            contributions.groupBy("target").agg(updated_rank).toDF("id", "centrality")
        )
    return nodes.join(ranks, "id").select("node", "neighbours", "centrality")
