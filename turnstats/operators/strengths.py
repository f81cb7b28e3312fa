"""Player strengths from all games at once, whatever their order.

A player of strength p is expected to score p / (p + r) against one of strength r.
The strengths sought are those at which every player's expected scores add up to the
real ones. Each round moves every player to where their own scores would balance if
nobody else moved (a Newton step, from one join over the pairs that met). To get there
in tens of rounds instead of hundreds, the next strengths are the mix of the last few
rounds whose remaining errors cancel best (Anderson acceleration); for that, only a
small matrix of sums reaches the driver.

Players are numbered once, and all tables of the rounds lie by that number. So a round
moves each pair once to its second player and sums back to the players, and writes only
its own two numbers for each player.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.operators.outcomes import two_player_decided
from turnstats.session import tables_by_key, written_table

REMEMBERED = 8  # rounds that are mixed


def scored_pairs(pairs: DataFrame, decided: DataFrame) -> DataFrame:
    """Per pair of players: `games` against each other, `a_score` and `b_score`.

    A win scores 1 for the winner, a draw 0.5 for both. Games with exactly two known
    players count; a won game without a known winner does not.
    """
    games = two_player_decided(pairs, decided).filter((F.col("result") != "win") | F.col("winner").isNotNull())

    def score(player: str) -> F.Column:
        return F.when(F.col("result") == "draw", 0.5).when(F.col("winner") == F.col(player), 1.0).otherwise(0.0)

    return games.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(score("player_a")).alias("a_score"),
        F.sum(score("player_b")).alias("b_score"),
    )


def _per_player(met: DataFrame, key: str, sides: tuple[str, str], **columns: tuple[str, str]) -> DataFrame:
    """Sums over all pairs of each player, who is called `key`. `columns`: for each sum, its column on either side."""
    parts = [
        F.struct(F.col(player).alias(key), *[F.col(c[i]).alias(name) for name, c in columns.items()])
        for i, player in enumerate(sides)
    ]
    rows = met.select(F.explode(F.array(*parts)).alias("s")).select("s.*")
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("opponents"), *[F.sum(name).alias(name) for name in columns])


def _numbered_pairs(met: DataFrame, players: DataFrame) -> DataFrame:
    """`player`, `other` and `games` of each pair, by number; `player` is the one with more opponents.

    The sums of busy players are then small before they are moved.
    """
    a, b = (players.select(F.col("player_id").alias(f"player_{x}"), F.struct("opponents", "player").alias(x)) for x in "ab")
    both = met.join(a, "player_a").join(b, "player_b")
    return both.select(F.greatest("a", "b")["player"].alias("player"), F.least("a", "b")["player"].alias("other"), "games")


def player_strengths(pairs: DataFrame, decided: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """`player_id`, `strength` and `games` of every player in decided games between two players.

    Each player has two further games against a notional opponent of strength 1, one won
    and one lost, which keeps every strength finite; `games` leaves them out. The
    work stops when no strength changes by more than `tolerance`, relatively.
    """
    met = written_table(scored_pairs(pairs, decided), "player-pairs")
    totals = _per_player(met, "player_id", ("player_a", "player_b"), games=("games", "games"), score=("a_score", "b_score"))
    players = written_table(totals.withColumn("player", F.monotonically_increasing_id()), "players")
    with tables_by_key(met.sparkSession, "player") as keep:
        logs = _balanced_logs(
            keep(_numbered_pairs(met, players).repartition("player")), keep(players.select("player", "score").repartition("player")),
            tolerance, keep,
        )
        found = players.join(logs, "player").select("player_id", F.exp("log").alias("strength"), "games")
        return written_table(found, "strengths")


def _balanced_logs(met: DataFrame, scores: DataFrame, tolerance: float, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`player` and `log` of the strength at which the scores balance. `keep` writes a table by player."""
    now, rounds, best = keep(scores.select("player", F.lit(0.0).alias("log"))), [], float("inf")
    while True:
        p = now.select("player", F.exp("log").alias("p"))
        sent = met.join(p, "player").select(F.col("other").alias("player"), F.col("player").alias("other"), "games", F.col("p").alias("_p"))
        both = F.col("p") + F.col("_p")
        rate = F.col("games") / both
        shares = sent.join(p, "player").select("player", "other", rate.alias("rate"), (rate * F.col("p") * F.col("_p") / both).alias("bend"))
        sums = _per_player(shares, "player", ("player", "other"), rate=("rate", "rate"), bend=("bend", "bend"))
        p = F.exp("log")
        surplus = F.col("score") + 1 - p * F.col("rate") - 2 * p / (p + 1)
        step = surplus / (F.col("bend") + 2 * p / (p + 1) ** 2)
        step = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step))
        moved = keep(scores.join(now, "player").join(sums, "player").select("player", (F.col("log") + step).alias("next"), step.alias("off")))
        rounds = [moved, *rounds][:REMEMBERED]
        history = _side_by_side(rounds)
        sums = history.agg(
            F.max(F.abs("off_0")), *[F.sum(F.col(f"off_{i}") * F.col(f"off_{j}")) for i in range(len(rounds)) for j in range(i + 1)]
        ).first()
        furthest = sums[0] or 0.0
        if furthest < tolerance:
            return moved.select("player", F.col("next").alias("log"))
        if furthest >= 100 * best:
            rounds = rounds[:1]
        weights = _mix(list(sums[1:])) if len(rounds) > 1 else [1.0]
        best = min(best, furthest)
        mixed = sum(F.lit(w) * F.col(f"next_{i}") for i, w in enumerate(weights))
        now = keep(_side_by_side(rounds).select("player", mixed.alias("log")))


def _side_by_side(rounds: list[DataFrame]) -> DataFrame:
    """One row per player with `next_0`, `off_0` of the latest round, `next_1`, `off_1` of the one before, and so on."""
    named = [r.select("player", F.col("next").alias(f"next_{i}"), F.col("off").alias(f"off_{i}")) for i, r in enumerate(rounds)]
    return reduce(lambda left, right: left.join(right, "player"), named)


def _mix(products: list[float]) -> list[float]:
    """Weights, adding up to 1, with which the remaining errors of the rounds cancel best.

    `products`: the lower triangle of their scalar products, row by row.
    """
    size = int(np.sqrt(2 * len(products)))
    gram = np.zeros((size, size))
    gram[np.tril_indices(size)] = products
    gram += np.tril(gram, -1).T
    scale = 1 / np.sqrt(np.diag(gram))
    gram = gram * scale[:, None] * scale + 1e-12 * np.eye(size)
    weights = scale * np.linalg.solve(gram, scale)
    return (weights / weights.sum()).tolist()
