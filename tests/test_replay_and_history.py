"""Positions, missed wins and profile history against plain-Python versions."""

import random
from datetime import datetime

from tests.conftest import rows
from tests.fixtures import pages_df
from turnstats.operators import board, players, profiles

LINES = (
    [[(c, r) for r in range(1, 5)] for c in range(1, 5)]
    + [[(c, r) for c in range(1, 5)] for r in range(1, 5)]
    + [[(i, i) for i in range(1, 5)], [(i, 5 - i) for i in range(1, 5)]]
)


def _random_games(seed, count):
    """Games of legal drops between two players, some joined by a third or an unknown one."""
    rng = random.Random(seed)
    games = {}
    for g in range(count):
        table = rng.choice([["a", "b"], ["b", "c"], ["a", None], ["a", "b", "c"]])
        drops = [c for c in range(1, 5) for _ in range(4)]
        rng.shuffle(drops)
        games[f"g{g}"] = [(table[i % len(table)], c) for i, c in enumerate(drops[: rng.randint(1, 16)])]
    return games


def _board(spark, games):
    cells = []
    for game, moves in games.items():
        height = dict.fromkeys(range(1, 5), 0)
        for n, (player, column) in enumerate(moves, 1):
            height[column] += 1
            cells.append((game, n, player, column, height[column]))
    return spark.createDataFrame(
        cells, "game_id STRING, move_number INT, player_id STRING, column_no INT, row_no INT"
    )


def _winning_columns(grid, player):
    """Columns in which a token of `player` would complete a line now."""
    found = set()
    for column in range(1, 5):
        row = 1 + sum(c == column for c, _ in grid)
        after = {**grid, (column, row): player}
        if row <= 4 and any((column, row) in line and all(after.get(x) == player for x in line) for line in LINES):
            found.add(column)
    return found


def test_missed_wins_match_a_plain_replay(spark):
    games = _random_games(3, 300)
    expected = {}
    for moves in games.values():
        grid, everyone = {}, {p for p, _ in moves if p}
        for player, column in moves:
            own = _winning_columns(grid, player) if player else set()
            others = set().union(*[_winning_columns(grid, p) for p in everyone - {player}])
            if player:
                tally = expected.setdefault(player, [0] * 5)
                threat = bool(others) and not own
                for i, hit in enumerate([True, bool(own), column in own, threat, threat and column in others]):
                    tally[i] += hit
            if column in own:
                break
            grid[column, 1 + sum(c == column for c, _ in grid)] = player
    assert rows(board.missed_wins(_board(spark, games))) == sorted((p, *t) for p, t in expected.items())
    assert all(t[2] and t[4] for t in expected.values())


def test_position_outcomes_match_a_plain_replay(spark):
    games = _random_games(4, 80)
    results, expected = [], {}
    for i, (game, moves) in enumerate(games.items()):
        if i % 5 == 0:
            continue  # not decided
        result = "draw" if i % 3 == 0 else "win"
        results.append((game, result, moves[-1][0]))
        columns = {c: "" for c in range(1, 5)}
        for player, column in moves:
            columns[column] += "1" if player == moves[0][0] else "2"
            position = "".join(text.ljust(4, ".") for text in columns.values())
            tally = expected.setdefault(position, [0] * 4)
            first = moves[-1][0] == moves[0][0]
            for k, hit in enumerate([True, result == "win" and first, result == "win" and not first, result == "draw"]):
                tally[k] += hit
    decided = spark.createDataFrame(results, "game_id STRING, result STRING, concluding_player STRING")
    got = rows(board.position_outcomes(_board(spark, games), decided))
    assert got == sorted((p, 16 - p.count("."), *t) for p, t in expected.items())


def test_profile_history_merges_load_by_load(spark):
    days = [datetime(2026, 1, d) for d in (1, 8, 15, 22)]
    pages = [
        (0, '[{"id": 1, "data": {"nat": "PT", "email": "x"}}, {"id": 2, "data": null}, {"data": {}}]', days[0]),
        (1, '[{"id": 1, "data": {"email": "x",  "nat": "PT"}}, {"id": 2, "data": {"nat": "JP"}}]', days[1]),
        (2, '[{"id": 1, "data": {"nat": "pt"}}, {"id": 1, "data": {"nat": "BR"}}]', days[2]),
        (3, '[{"id": 1, "data": {"nat": "PT", "email": "x"}}, {"id": 2, "data": {"nat": "JP"}}]', days[3]),
    ]
    together = profiles.merge_profile_history(None, players.accepted_records(pages_df(spark, pages)))
    history = None
    for page in pages:
        history = profiles.merge_profile_history(history, players.accepted_records(pages_df(spark, [page])))
    expected = [
        ("1", 1, days[0], days[2], "PT"), ("1", 2, days[2], days[3], "BR"), ("1", 3, days[3], None, "PT"),
        ("2", 1, days[0], days[1], None), ("2", 2, days[1], None, "JP"),
    ]
    columns = ["player_id", "version", "valid_from", "valid_to", "nationality"]
    assert rows(together.select(*columns)) == sorted(expected, key=repr)
    assert rows(history) == rows(together)


def test_latest_profiles_and_moves_merge_load_by_load(spark):
    days = [datetime(2026, 1, d) for d in (1, 8)]
    pages = [(i, '[{"id": 1, "data": {"nat": "%s"}}, {"id": %d, "data": {}}]' % (n, i + 2), d)
             for i, (n, d) in enumerate(zip(["PT", "JP"], days))]
    latest = [profiles.latest_profiles(players.accepted_records(pages_df(spark, [p]))) for p in pages]
    whole = profiles.latest_profiles(players.accepted_records(pages_df(spark, pages)))
    assert rows(profiles.merge_profiles(*latest)) == rows(whole)

    schema = "game_id STRING, player_id STRING, move_number INT, column_no INT, result STRING, create_timestamp TIMESTAMP"
    first = spark.createDataFrame([("g", "a", 1, 1, "", days[0]), ("g", None, 2, 1, "", days[0])], schema)
    second = spark.createDataFrame([("g", "a", 1, 1, "", days[1]), ("h", "a", 1, 1, "", days[1])], schema)
    merged = board.merge_dedup(board.dedup_moves(first), second)
    assert rows(merged) == rows(board.dedup_moves(first.union(second)))
