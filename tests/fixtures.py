"""A made-up scenario: five valid games between players 11 to 16, six games that
break one rule each, and one page of player envelopes. All personal values are
invented for the tests.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from turnstats.sources.tables import GAME_MOVES_SCHEMA, PLAYER_PAGES_SCHEMA

LOAD_TS = datetime(2026, 1, 1, 3, 0, 0)

# game: players in turn, columns in move order, result of the last move
VALID = {
    "500": ("11 12", "2 3 2 1 2", "win"),
    "501": ("11 13", "2 4 1 4", "win"),
    "502": ("13 14", "1 2 3 4 1 2", "draw"),
    "503": ("12 15", "4 1 4 1 4 3 4", "win"),
    "504": ("16 11", "2 2 3", "win"),
}
BROKEN = {
    "600": [("11", "1", "1", ""), ("12", "x2", "1", "win")],  # move number
    "601": [("11", "1", "5", ""), ("12", "2", "1", "win")],  # column too high
    "602": [("11", "1", "b", ""), ("12", "2", "1", "win")],  # column not a number
    "603": [("11", "1", "1", ""), ("12", "2", "1", "lost")],  # result
    "604": [("17", "1", "1", ""), ("17", "2", "1", ""), ("17", "3", "1", "win")],  # one player
    "605": [("11", "1", "1", ""), ("12", "2", "1", ""), ("13", "3", "1", "win")],  # three players
}
PROFILES = {11: "PT", 12: "PT", 13: "JP", 14: "BR", 15: "KE", 16: "JP"}


def scenario_moves() -> list[list]:
    rows = []
    for game, (players, columns, result) in VALID.items():
        turns, drops = players.split(), columns.split()
        for i, column in enumerate(drops):
            rows.append([game, turns[i % 2], str(i + 1), column, result if i == len(drops) - 1 else "", LOAD_TS])
    return rows + [[game, *row, LOAD_TS] for game, moves in BROKEN.items() for row in moves]


def scenario_page() -> str:
    envelope = '{{"id": {id}, "{key}": {{"nat": "{nat}", "email": "p{id}@mail.test", "gender": "female"}}}}'
    good = [envelope.format(id=i, key="data", nat=nat) for i, nat in PROFILES.items()]
    return "[" + ",".join([*good, envelope.format(id=20, key="payload", nat="PE")]) + "]"


def moves_df(spark: SparkSession, rows=None):
    return spark.createDataFrame(rows if rows is not None else scenario_moves(), GAME_MOVES_SCHEMA)


def pages_df(spark: SparkSession, pages=None):
    pages = pages if pages is not None else [(0, scenario_page(), LOAD_TS)]
    return spark.createDataFrame(pages, PLAYER_PAGES_SCHEMA)
