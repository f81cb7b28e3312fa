"""Close-knit parts of the player network: circles of dominance and cores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstats.session import written_table


def dominance(decided: DataFrame) -> DataFrame:
    """`winner`, `loser`: who won more of the games between two players than they lost."""
    wins = decided.filter((F.col("result") == "win") & F.col("winner").isNotNull() & F.col("loser").isNotNull())
    first = F.least("winner", "loser")
    lead = F.sum(F.when(F.col("winner") == first, 1).otherwise(-1))
    pairs = wins.groupBy(first.alias("a"), F.greatest("winner", "loser").alias("b")).agg(lead.alias("lead"))
    ahead = F.col("lead") > 0
    return pairs.filter("lead <> 0 AND a <> b").select(
        F.when(ahead, F.col("a")).otherwise(F.col("b")).alias("winner"),
        F.when(ahead, F.col("b")).otherwise(F.col("a")).alias("loser"),
    )


def winning_cycles(decided: DataFrame) -> DataFrame:
    """`player_id`, `cycles`: in how many circles each player is where A beats B, B beats C and C beats A.

    Every link belongs to its player with fewer links. A circle is found once, at the
    player who owns two of its links, and nobody owns more than the square root of
    twice all links, so a house account with many opponents causes no flood of pairs.
    """
    beats = written_table(dominance(decided), "dominance")
    degrees = beats.select(F.explode(F.array("winner", "loser")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    degrees = written_table(degrees, "links-of-players")
    ranked = beats.join(degrees.toDF("winner", "_w"), "winner").join(degrees.toDF("loser", "_l"), "loser")
    owned_by_winner = F.struct("_w", "winner") < F.struct(F.col("_l").alias("_w"), F.col("loser").alias("winner"))
    ranked = written_table(ranked.select("winner", "loser", owned_by_winner.alias("_own")), "owned-links")
    beaten = ranked.filter("_own").select(F.col("winner").alias("a"), F.col("loser").alias("b"))
    beaten_by = ranked.filter("NOT _own").select(F.col("loser").alias("a"), F.col("winner").alias("c"))
    circles = beaten.join(beaten_by, "a").join(beats.toDF("b", "c"), ["b", "c"])
    return circles.select(F.explode(F.array("a", "b", "c")).alias("player_id")).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("cycles")
    )


def player_links(pairs: DataFrame) -> DataFrame:
    """`player_id`, `other`: everyone each player shared a game with, both ways.

    An accepted game has two players in each load, so the pairs of one game stay few.
    """
    known = pairs.filter(F.col("player_id").isNotNull())
    met = known.join(known.select("game_id", F.col("player_id").alias("other")), "game_id")
    return met.filter("player_id <> other").select("player_id", "other").distinct()


def _lowered_cores(links: DataFrame, linked: DataFrame) -> DataFrame:
    """`linked` after one round: each core goes down to the largest k that k neighbours have at least.

    The joins sort both sides. Sending every player's core to all tasks, round after
    round, would pass it through the driver.
    """
    high_first = Window.partitionBy("player_id").orderBy(F.desc("value"))  # one row for each different value
    values = linked.select(F.col("player_id").alias("other"), F.col("core").alias("value")).hint("merge")
    near = links.join(values, "other").groupBy("player_id", "value").agg(F.count(F.lit(1)).alias("n"))
    reach = near.withColumn("k", F.least("value", F.sum("n").over(high_first)))
    fewer = reach.groupBy("player_id").agg(F.max("k").alias("_k")).hint("merge")
    return linked.join(fewer, "player_id").select(
        "player_id", "links", F.least("core", "_k").alias("core"), (F.col("_k") < F.col("core")).alias("moved")
    )


def player_cores(pairs: DataFrame) -> DataFrame:
    """`player_id`, `core` and `links` of every known player.

    `core` is the largest k for which a group of players contains the player and links each
    member to k others in it. Everyone starts with their number of links, and goes
    down to the largest k such that k neighbours have at least k, until nothing changes.
    """
    links = written_table(player_links(pairs), "player-links")
    everyone = pairs.filter(F.col("player_id").isNotNull()).select("player_id").distinct()
    counts = links.groupBy("player_id").agg(F.count(F.lit(1)).alias("links"))
    linked = counts.withColumn("core", F.col("links"))
    linked = written_table(linked, "cores")
    while True:
        moved = written_table(_lowered_cores(links, linked), "cores")
        linked = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    return everyone.join(linked, "player_id", "left").select(
        "player_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("core", "links")]
    )
