"""Board replay and graph algorithms against plain-Python brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.fixtures import moves_df
from turnstats.operators import board, graph
from turnstats.plans.inputs import Games


def _moves(spark, games):
    data = [(g, p, m, c, r) for g, moves in games.items() for (p, m, c, r) in moves]
    return spark.createDataFrame(data, "game_id STRING, player_id STRING, move_number INT, column_no INT, result STRING")


def test_final_board_and_lines(spark):
    # a fills column 1 from the bottom; b plays column 2; a wins on move 7.
    win = [("a", 1, 1, ""), ("b", 2, 2, ""), ("a", 3, 1, ""), ("b", 4, 2, ""), ("a", 5, 1, ""), ("b", 6, 3, ""),
           ("a", 7, 1, "win")]
    gap = [("a", 1, 1, ""), ("b", 3, 1, "")]
    full = [("a", m, 1, "") for m in range(1, 6)]
    dedup = _moves(spark, {"w": win, "gap": gap, "full": full}).withColumn("create_timestamp", F.current_timestamp())
    cells = {(r.move_number, r.row_no) for r in board.final_board(dedup).collect()}
    assert cells == {(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 1), (7, 4)}
    lines = board.completed_lines(board.final_board(dedup)).collect()
    assert [(r.line, r.player_id, r.completed_at) for r in lines] == [("c1", "a", 7)]


def test_boards_and_anomalies_move_the_log_once(spark, tmp_path):
    moves_df(spark).write.parquet(str(tmp_path / "game_moves.parquet"))
    games = Games(spark, str(tmp_path))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for bytes_ in (threshold, "-1"):  # few and many rejected games
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bytes_)
            for report in (board.final_board(games.dedup), board.game_anomalies(games.by_game)):
                plan = report._jdf.queryExecution().executedPlan().toString()
                assert plan.count("Exchange hashpartitioning(") == 2, plan  # the log, and the rejected games
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_anomalies_of_repeated_and_unnumbered_moves(spark):
    fine = [("a", 1, 1, ""), ("b", 2, 2, "win")]
    games = {
        "fine": fine,
        "again": [*fine, fine[0]],
        "blank": [*fine, ("a", None, 3, None), ("a", None, 3, None)],
        "late": [("a", 2, 1, ""), ("b", 3, 0, "")],
        "tied": [("a", 1, 1, ""), ("b", 1, 1, "")],
        "full": [("ab"[m % 2], m + 1, 0, "") for m in range(5)],
        "ends": [("a", 1, 1, "win"), ("b", 2, 2, "draw")],
    }
    accepted = _moves(spark, games).withColumn("create_timestamp", F.lit("2026-01-01").cast("timestamp"))
    found = {r.game_id: {name for name, value in r.asDict().items() if value is True} for r in board.game_anomalies(accepted).collect()}
    assert found == {
        "again": {"repeated_rows"}, "blank": {"repeated_rows"}, "late": {"missing_opening", "move_gaps"},
        "tied": {"move_gaps"}, "full": {"overfull_column"}, "ends": {"multiple_conclusions"},
    }


def _components_brute(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    players = [f"p{i:03d}" for i in range(60)]
    games = [(f"g{i}", rng.choice(players), rng.choice(players)) for i in range(45)]
    pairs = spark.createDataFrame(
        [(g, a) for g, a, _ in games] + [(g, b) for g, _, b in games] + [("lone", "p999"), ("lone", None)],
        "game_id STRING, player_id STRING",
    ).distinct()
    got = {r.player_id: r.component for r in graph.player_components(pairs).collect()}
    nodes = {p for _, a, b in games for p in (a, b)} | {"p999"}
    assert got == _components_brute([(a, b) for _, a, b in games], nodes)


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 1.0), ("c", "e", 3.0)]
    got = {r.player_id: r.rank for r in graph.pagerank(spark.createDataFrame(edges, "src STRING, dst STRING, weight DOUBLE")).collect()}
    names = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + dangling / n)
    for name in names:
        assert abs(got[name] - r[idx[name]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9
