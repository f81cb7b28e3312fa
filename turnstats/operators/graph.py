"""Iterative graph algorithms over player graphs, as DataFrame joins.

Each round is a join of the edge list with the current node values and a
grouped aggregate; node values are checkpointed to the shared folder every
round, so lineage stays short and a lost executor costs one round, not the
whole computation. Only one scalar per round (a convergence measure)
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.session import cut_lineage


def game_star_edges(pairs: DataFrame) -> DataFrame:
    """Links each player of a game to the game's smallest player id.

    A star per game connects the same players as all pairs would, with one
    edge per player instead of one per pair.
    """
    known = pairs.filter(F.col("player_id").isNotNull())
    hubs = known.groupBy("game_id").agg(F.min("player_id").alias("hub"))
    return (
        known.join(hubs, "game_id")
        .filter(F.col("player_id") != F.col("hub"))
        .select(F.col("player_id").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """`id`, `component` (smallest id reachable) for every node of the undirected `src`, `dst` edges.

    Alternates two rewrites until the edges no longer change: link every larger
    neighbour of a node to the node's smallest neighbour, then link every
    smaller neighbour, and the node itself, to it. Each keeps the components
    and shortens paths, so a component ends as a star around its smallest id
    after a logarithmic number of rounds. The smallest neighbours are
    materialised first, which lets adaptive execution split the join on a node
    that has a large share of all edges.
    """
    links = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
    links = cut_lineage(links.filter(F.col("hi") != F.col("lo")).distinct())
    seen = None
    while True:
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("near")).unionByName(
            links.select(F.col("lo").alias("node"), F.col("hi").alias("near"))
        )
        roots = cut_lineage(both.groupBy("node").agg(F.min("near").alias("root")))
        wide = (
            both.filter(F.col("near") > F.col("node"))
            .join(roots, "node")
            .select(F.col("near").alias("hi"), F.least("root", "node").alias("lo"))
            .distinct()
        )
        wide = cut_lineage(wide)
        roots = cut_lineage(wide.groupBy("hi").agg(F.min("lo").alias("root")))
        narrow = wide.join(roots, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        links = cut_lineage(
            narrow.filter(F.col("hi") != F.col("lo"))
            .unionByName(roots.select("hi", F.col("root").alias("lo")))
            .distinct()
        )
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen = state
    centres = links.select(F.col("lo").alias("id")).distinct()
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(
        centres.select("id", F.col("id").alias("component"))
    )


def player_components(pairs: DataFrame) -> DataFrame:
    """Every non-NULL player with its component (smallest id) and component size."""
    nodes = pairs.filter(F.col("player_id").isNotNull()).select(F.col("player_id").alias("id")).distinct()
    linked = connected_components(game_star_edges(pairs))
    comps = nodes.join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("id").alias("player_id"), "component", "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of a weighted directed graph given as `src`, `dst`, `weight`.

    Dangling nodes spread their rank evenly over all nodes; ranks sum to 1.
    Iterates until the L1 change of a round falls below `tol`; every round
    shrinks that change by the damping factor at least, so the loop ends.
    """
    spark = edges.sparkSession
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = cut_lineage(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    nodes = cut_lineage(nodes.join(out_w.select(F.col("src").alias("id"), F.lit(False).alias("dangling")), "id", "left")
                 .select("id", F.coalesce("dangling", F.lit(True)).alias("dangling")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "player_id STRING, rank DOUBLE")
    ranks = cut_lineage(nodes.select("id", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0))).first()[0] or 0.0
    while True:
        flow = (
            norm.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(flow, "id", "left").select(
            "id",
            "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new = cut_lineage(new)
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        ranks = new.drop("_old")
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select(F.col("id").alias("player_id"), "rank")


def win_graph_pagerank(decided: DataFrame) -> DataFrame:
    """PageRank over loser -> winner edges of decided won games."""
    wins = decided.filter((F.col("result") == "win") & F.col("loser").isNotNull() & F.col("winner").isNotNull())
    edges = wins.groupBy(F.col("loser").alias("src"), F.col("winner").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    return pagerank(edges)
