"""Best play from board positions: who wins, with which columns, and who threw it away.

A position is one number: a bit for each cell that side 1 holds, and 16 bits further
one for each cell of side 2. Cells count column by column from the bottom. There are
31 ways to fill a column, so at most 31 ** 4 positions, however many games are played.

From the positions that games reached, all later ones are found move by move. Their
values are then worked out backwards, one join for each number of tokens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstats.operators.board import GRID_SIZE
from turnstats.session import written_table

CELLS = GRID_SIZE**2
FULL = (1 << CELLS) - 1


def line_masks() -> list[int]:
    """The cells of every row, column and diagonal."""
    cell = lambda column, row: 1 << (GRID_SIZE * column + row)
    size = range(GRID_SIZE)
    lines = [[(c, r) for r in size] for c in size] + [[(c, r) for c in size] for r in size]
    lines += [[(i, i) for i in size], [(i, GRID_SIZE - 1 - i) for i in size]]
    return [sum(cell(*at) for at in line) for line in lines]


def has_line(position: Column) -> Column:
    """Whether either side holds a line."""
    masks = line_masks()
    return reduce(
        Column.__or__, (position.bitwiseAND(F.lit(m)) == m for mask in masks for m in (mask, mask << CELLS))
    )


def _tokens(position: Column) -> Column:
    return F.bit_count(position)


def position_text(position: Column) -> Column:
    """The cells column by column from the bottom: `1`, `2` or `.`."""
    cells = [
        F.when(position.bitwiseAND(F.lit(1 << i)) != 0, "1").when(position.bitwiseAND(F.lit(1 << i + CELLS)) != 0, "2").otherwise(".")
        for i in range(CELLS)
    ]
    return F.concat(*cells)


def replayed_moves(board: DataFrame) -> DataFrame:
    """Every move with its `side` and the positions `before` and `after` it, up to the game's first line.

    Side 1 is the player of move 1, side 2 anyone else; a null player equals only null.
    """
    game = Window.partitionBy("game_id").orderBy("move_number")  # 16 moves at most
    side = F.when(F.col("player_id").eqNullSafe(F.first("player_id").over(game)), 1).otherwise(2)
    cell = F.expr(f"shiftleft(1L, {GRID_SIZE} * (column_no - 1) + row_no - 1)")
    placed = board.withColumn("side", side).withColumn(
        "token", F.when(F.col("side") == 1, cell).otherwise(F.shiftleft(cell, CELLS))
    )
    moves = placed.withColumn("after", F.sum("token").over(game)).withColumn("before", F.col("after") - F.col("token"))
    return moves.filter(~has_line(F.col("before"))).select("player_id", "move_number", "column_no", "side", "before", "after")


def _replies(position: Column) -> Column:
    """The positions that the next move can lead to, each with its column."""
    filled = position.bitwiseOR(F.shiftright(position, CELLS)).bitwiseAND(F.lit(FULL))
    turn = F.when(_tokens(position) % 2 == 0, 0).otherwise(CELLS)
    found = []
    for column in range(GRID_SIZE):
        own = F.shiftright(filled, GRID_SIZE * column).bitwiseAND(F.lit((1 << GRID_SIZE) - 1))
        token = F.call_function("shiftleft", own + 1, turn + GRID_SIZE * column)
        after = F.struct(F.lit(column + 1).alias("column"), position.bitwiseOR(token).alias("after"))
        found.append(F.when(own < (1 << GRID_SIZE) - 1, after))
    return F.array_compact(F.array(*found))


def solve_positions(reached: DataFrame) -> DataFrame:
    """`position`, `value` and `best_columns` of the given positions and all that can follow them.

    `value`: 1 if side 1 wins under best play by both, -1 if side 2 does, 0 for a
    draw. `best_columns` keep it. Side 1 moves when the number of tokens is even.
    """
    at = F.col("position")
    reached = written_table(reached.select("position").distinct(), "reached-positions")
    levels, earlier = [], None
    for tokens in range(CELLS + 1):
        here = reached.filter(_tokens(at) == tokens)
        if earlier is not None:
            here = here.union(earlier.select(F.explode("replies.after"))).distinct()
        over = has_line(at) | (_tokens(at) == CELLS)
        here = here.select("position", F.when(~over, _replies(at)).alias("replies"))
        earlier = written_table(here, "positions")
        levels.append(earlier)
    solved = None
    side_1 = reduce(Column.__or__, (at.bitwiseAND(F.lit(m)) == m for m in line_masks()))
    ended = F.when(side_1, 1).when(has_line(at), -1).otherwise(0)
    done = []
    for level in reversed(levels):
        values = level.filter("replies IS NULL").select("position", ended.alias("value"), F.array().cast("array<int>").alias("best_columns"))
        if solved is not None:
            ways = level.select("position", F.explode("replies").alias("r")).join(
                solved.select(F.col("position").alias("_after"), "value"), F.col("r.after") == F.col("_after")
            )
            best = F.when(_tokens(at) % 2 == 0, F.max("value")).otherwise(F.min("value"))
            moves = ways.groupBy("position").agg(
                best.alias("value"), F.array_sort(F.collect_list(F.struct(F.col("r.column"), "value"))).alias("_all")
            )
            same = F.transform(F.filter("_all", lambda m: m["value"] == F.col("value")), lambda m: m["column"])
            values = values.unionByName(moves.select("position", "value", same.alias("best_columns")))
        solved = written_table(values, "position-values")
        done.append(solved)
    return reduce(DataFrame.unionByName, done)


def position_values(board: DataFrame) -> DataFrame:
    """Best play from every position that a game reached up to its first line, the empty grid included."""
    reached = written_table(
        replayed_moves(board).select(F.explode(F.array("before", "after")).alias("position")).distinct(), "reached-positions"
    )
    return reached.join(solve_positions(reached), "position").select(
        position_text(F.col("position")).alias("position"), "value", "best_columns"
    )


def player_blunders(board: DataFrame) -> DataFrame:
    """Per player: moves made in turn, from won and drawn positions, and how many of these threw them away."""
    turn = F.when(F.col("move_number") % 2 == 1, 1).otherwise(2)
    moves = written_table(
        replayed_moves(board).filter(F.col("player_id").isNotNull() & (F.col("side") == turn))
        .groupBy("player_id", F.col("before").alias("position"), "column_no", "side").agg(F.count(F.lit(1)).alias("n")),
        "moves-in-turn",
    )
    own = F.when(F.col("side") == 1, F.col("value")).otherwise(-F.col("value"))
    thrown = ~F.array_contains("best_columns", F.col("column_no"))
    total = lambda hit: F.sum(F.when(hit, F.col("n")).otherwise(0))
    return moves.join(solve_positions(moves), "position").groupBy("player_id").agg(
        F.sum("n").alias("moves"),
        total(own == 1).alias("won_positions"),
        total((own == 1) & thrown).alias("wins_thrown"),
        total(own == 0).alias("drawn_positions"),
        total((own == 0) & thrown).alias("draws_thrown"),
    )
