"""Winning moves open to the players of a game, found for a batch of games at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

SIZE = 4
CELLS = SIZE * SIZE  # cell = column * SIZE + row, both from 0

# What is true of a move, as bits.
COUNTED, CHANCE, TAKEN, THREAT, BLOCKED = 1, 2, 4, 8, 16

LINES = (
    [[c * SIZE + r for r in range(SIZE)] for c in range(SIZE)]
    + [[c * SIZE + r for c in range(SIZE)] for r in range(SIZE)]
    + [[i * SIZE + i for i in range(SIZE)], [i * SIZE + SIZE - 1 - i for i in range(SIZE)]]
)


def mark_moves(columns: np.ndarray, players: np.ndarray) -> np.ndarray:
    """Marks for every move of every game.

    Both inputs have a row per game and a column per move: the grid column from 1 (0 after
    the game's last move) and the player's number from 1 (0 for an unknown player, who
    never holds a line).
    """
    games = np.arange(len(columns))
    grid = np.zeros((len(columns), CELLS), dtype=np.int32)
    height = np.zeros((len(columns), SIZE), dtype=np.int32)
    over = np.zeros(len(columns), dtype=bool)
    marks = np.zeros(columns.shape, dtype=np.int32)
    for n in range(columns.shape[1]):
        playing, player = columns[:, n] > 0, players[:, n]
        column = np.maximum(columns[:, n] - 1, 0)
        own, other = (np.zeros((len(columns), SIZE), dtype=bool) for _ in range(2))
        for line in LINES:
            for cell in line:
                a, b, c = (grid[:, x] for x in line if x != cell)
                drop, row = divmod(cell, SIZE)
                wins = (a > 0) & (a == b) & (b == c) & (height[:, drop] == row)
                own[:, drop] |= wins & (a == player)
                other[:, drop] |= wins & (a != player)
        chance, taken = own.any(axis=1), own[games, column]
        threat = other.any(axis=1) & ~chance
        mark = COUNTED + CHANCE * chance + TAKEN * taken + THREAT * threat + BLOCKED * (threat & other[games, column])
        marks[:, n] = np.where(playing & ~over, mark, 0)
        over |= playing & taken
        at = games[playing]
        grid[at, column[at] * SIZE + height[at, column[at]]] = player[at]
        height[at, column[at]] += 1
    return marks


@pandas_udf(ArrayType(IntegerType()))
def judge_moves(columns: pd.Series, players: pd.Series) -> pd.Series:
    """`mark_moves` on array columns."""
    lengths = columns.str.len().to_numpy(dtype=np.int64)
    filled = np.arange(CELLS) < lengths[:, None]
    padded = [np.zeros(filled.shape, dtype=np.int32) for _ in range(2)]
    for target, arrays in zip(padded, (columns, players)):
        if len(arrays):
            target[filled] = np.concatenate(arrays.to_list())
    return pd.Series([row[:n] for row, n in zip(mark_moves(*padded), lengths)])
