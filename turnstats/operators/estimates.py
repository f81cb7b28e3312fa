"""Approximate statistics with stated error bounds.

Distinct counts use HyperLogLog++ (`approx_count_distinct`), quantiles the
Greenwald-Khanna summary behind `percentile_approx`; both merge partial
sketches across partitions, so they run in one pass with bounded memory.
The opening shares are one grouped count over every game, so they have no
sampling error at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.operators.reports import ranked

# Relative standard deviation of the distinct-count sketch: 1%, so the
# estimate stays well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_players(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Estimated distinct players per nationality (groups exact, counts sketched).

    Each player meets their profiles once, however many games they played.
    """
    players = pairs.filter(F.col("player_id").isNotNull()).select("player_id").distinct()
    joined = players.join(details.select("player_id", "nationality"), "player_id")
    return joined.groupBy("nationality").agg(
        F.approx_count_distinct("player_id", DISTINCT_RSD).cast("double").alias("players")
    )


def approx_length_quantiles(decided: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of decided game length."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = decided.filter(F.col("total_moves").isNotNull()).agg(
        F.percentile_approx("total_moves", qs, QUANTILE_ACCURACY).alias("v")
    )
    return agg.select(F.arrays_zip(qs.alias("q"), F.col("v").alias("total_moves")).alias("z")).select(
        F.explode("z").alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.total_moves").cast("int").alias("total_moves")).filter(
        F.col("total_moves").isNotNull()
    )


def opening_share_estimate(summary: DataFrame) -> DataFrame:
    """Each opening column's share of first-player wins, in percent, from `summary`."""
    wins = summary.filter((F.col("result") == "win") & (F.col("concluding_player") == F.col("initial_player")))
    counts = wins.groupBy("initial_column").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("t"))
    return counts.crossJoin(F.broadcast(total)).select(
        "initial_column", (F.col("n") * 100.0 / F.col("t")).cast("double").alias("percent_estimate")
    )


def top_players_by_moves(accepted: DataFrame, k: int = 10) -> DataFrame:
    """The `k` players with the most accepted moves.

    Counts are exact: a partially aggregated `groupBy` holds one counter per
    player, which is the same memory a heavy-hitter sketch with 0.1% error
    needs at this cardinality, and it has no error at all. The top k come
    from a distributed top-k (`orderBy().limit()`).
    """
    counts = (
        accepted.filter(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(F.count(F.lit(1)).cast("double").alias("moves"))
    )
    return ranked(counts, [F.desc("moves"), F.asc("player_id")], k).select("rank", "player_id", "moves")
