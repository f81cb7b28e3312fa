"""Column patterns that winners play often, found by growing them one column at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.operators.board import GRID_SIZE
from turnstats.session import written_table


def side_sequences(board: DataFrame, decided: DataFrame) -> DataFrame:
    """`columns` (one digit a move) with the number of winners and losers who played exactly these."""
    won = decided.filter((F.col("result") == "win") & F.col("winner").isNotNull()).select("game_id", "winner", "loser")
    move = F.struct("move_number", F.col("column_no").cast("string").alias("c"))
    sides = board.join(won, "game_id").filter("player_id = winner OR player_id = loser")
    games = sides.groupBy("game_id", "player_id", (F.col("player_id") == F.col("winner")).alias("_won")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(move)), lambda m: m["c"]), "").alias("columns")
    )
    return games.groupBy("columns").agg(F.count_if("_won").alias("wins"), F.count_if(~F.col("_won")).alias("losses"))


def frequent_move_patterns(board: DataFrame, decided: DataFrame, percent: int = 1) -> DataFrame:
    """Patterns that at least `percent` of the winners' sequences contain: `pattern`, `wins`, `losses`.

    A sequence contains a pattern if its columns occur there in that order, with or
    without other moves between. Equal sequences are counted together first. Only
    frequent patterns grow; each sequence remembers where its first match ends.
    """
    sequences = written_table(side_sequences(board, decided), "move-sequences")
    winners = sequences.agg(F.sum("wins")).first()[0] or 0
    matches = sequences.select("*", F.lit("").alias("pattern"), F.lit(0).alias("at"))
    found = []
    while True:
        grown = matches.withColumn("column", F.explode(F.array(*[F.lit(str(c)) for c in range(1, GRID_SIZE + 1)])))
        grown = grown.withColumn("at", F.expr("locate(column, columns, at + 1)")).filter("at > 0")
        grown = written_table(grown.withColumn("pattern", F.concat("pattern", "column")).drop("column"), "pattern-matches")
        counts = grown.groupBy("pattern").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
        frequent = written_table(counts.filter((F.col("wins") > 0) & (F.col("wins") * 100 >= winners * percent)), "patterns")
        found.append(frequent)
        if frequent.isEmpty():
            break
        matches = grown.join(frequent.select("pattern"), "pattern", "left_semi")
    return reduce(DataFrame.unionByName, found).select(
        F.split("pattern", "").cast("array<int>").alias("pattern"), "wins", "losses"
    )
