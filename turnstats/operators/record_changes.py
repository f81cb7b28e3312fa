"""What each new load changes in the players' records.

Everything about a game that a record depends on is a few *facts*: who played, how it
opened and how it ended. Each is kept with the load that brought it first. A load that
repeats known facts changes nothing; a new fact can decide a game, or take back the
outcome of one that now has two different openings or endings.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD = ("games", "wins", "losses", "draws")
OPENING, ENDING, PLAYER = 1, 2, 3
FACT = ("game_id", "kind", "player_id", "move_number", "column_no", "result")


def game_facts(accepted: DataFrame) -> DataFrame:
    """The different facts of each game, with the first load (`create_timestamp`) of each."""
    ended = F.col("result").isNotNull() & (F.col("result") != "")

    def fact(kind: int, *told: str) -> Column:
        values = [F.when(F.lit(c in told), F.col(c)).alias(c) for c in FACT[3:]]
        return F.struct(F.lit(kind).alias("kind"), "player_id", *values)

    facts = F.array_compact(F.array(
        fact(PLAYER),
        F.when(F.col("move_number") == 1, fact(OPENING, "column_no")),
        F.when(ended, fact(ENDING, "move_number", "column_no", "result")),
    ))
    rows = accepted.select("game_id", "create_timestamp", F.explode(facts).alias("f")).select("game_id", "f.*", "create_timestamp")
    return rows.groupBy(*FACT).agg(F.min("create_timestamp").alias("create_timestamp"))


def new_facts(facts: DataFrame, known: DataFrame | None) -> DataFrame:
    """The facts that are not among the known ones; nulls are equal."""
    if known is None:
        return facts
    same = reduce(Column.__and__, (facts[c].eqNullSafe(known[c]) for c in FACT))
    return facts.join(known, same, "left_anti")


def record_changes(fresh: DataFrame, known: DataFrame | None) -> DataFrame:
    """What new facts change: `create_timestamp`, `player_id` and the differences in `games`, `wins`, `losses`, `draws`.

    `fresh` may hold the facts of several loads, all later than those of `known`. Only
    games with a new fact are looked at, each as one short list of facts.
    """
    facts = fresh.select(*FACT, "create_timestamp")
    if known is not None:
        touched = fresh.select("game_id").distinct()
        facts = facts.unionByName(known.select(*FACT, "create_timestamp").join(touched, "game_id", "left_semi"))
    one = F.struct(*FACT[1:], "create_timestamp")
    games = facts.groupBy("game_id").agg(F.collect_list(one).alias("facts"))
    loads = fresh.select("game_id", "create_timestamp").distinct()
    moments = loads.join(games, "game_id")

    def outcomes(until: Callable[[Column], Column], sign: int) -> Column:
        """Each player's part in the record, as far as the facts until then tell."""
        then = F.filter("facts", until)
        of = lambda kind: F.filter(then, lambda f: f["kind"] == kind)
        end = F.get(of(ENDING), F.lit(0))
        decided = (F.size(of(OPENING)) == 1) & (F.size(of(ENDING)) == 1)
        won = decided & (end["result"] == "win")

        def part(f: Column) -> Column:
            winner = F.coalesce(f["player_id"] == end["player_id"], F.lit(False))
            hits = (F.lit(True), won & winner, won & ~winner, decided & (end["result"] == "draw"))
            counts = [(F.coalesce(h, F.lit(False)).cast("long") * sign).alias(c) for h, c in zip(hits, RECORD, strict=True)]
            return F.struct(f["player_id"].alias("player_id"), *counts)

        return F.transform(F.filter(of(PLAYER), lambda f: f["player_id"].isNotNull()), part)

    now = F.col("create_timestamp")
    parts = F.concat(outcomes(lambda f: f["create_timestamp"] <= now, 1), outcomes(lambda f: f["create_timestamp"] < now, -1))
    changes = moments.select("create_timestamp", F.explode(parts).alias("p")).select("create_timestamp", "p.*")
    changes = changes.groupBy("create_timestamp", "player_id").agg(*[F.sum(c).alias(c) for c in RECORD])
    return changes.filter(" OR ".join(f"{c} <> 0" for c in RECORD))


def apply_changes(records: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The players' records after the changes."""
    rows = changes.select("player_id", *RECORD)
    rows = rows if records is None else records.select("player_id", *RECORD).unionByName(rows)
    return rows.groupBy("player_id").agg(*[F.sum(c).alias(c) for c in RECORD]).filter("games > 0")
