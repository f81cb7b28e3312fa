"""Validation and parsing edge cases on small invented rows."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.conftest import rows
from tests.fixtures import LOAD_TS, moves_df, pages_df
from turnstats.operators import players, quality, reports
from turnstats.sources.moves_csv import parse_extracts

T2 = datetime(2026, 1, 2, 3, 0, 0)


def _two_player_game(game, column="1", move="1", result="win", ts=LOAD_TS):
    return [[game, "a", move, column, result, ts], [game, "b", "2", "2", "", ts]]


def _passed(spark, rows_):
    v = quality.game_verdicts(moves_df(spark, rows_))
    return {r.game_id: r.passed for r in v.collect()}


def test_bad_numbers_reject_the_game(spark):
    bad = ["", "99999999999", "-1", "+1", "1.0", " 1", "3\n", "٣", "NaN"]
    data = []
    for i, value in enumerate(bad):
        data += _two_player_game(f"c{i}", column=value)
        data += _two_player_game(f"m{i}", move=value)
    verdicts = _passed(spark, data)
    assert not any(verdicts.values()), verdicts


def test_edge_values_that_pass(spark):
    data = _two_player_game("z", column="0") + _two_player_game("p", column="004") + _two_player_game("n", move="0")
    data += [["nul", "a", None, None, None, LOAD_TS], ["nul", "b", "2", "2", "", LOAD_TS]]
    assert _passed(spark, data) == {"z": True, "p": True, "n": True, "nul": True}


def test_results_are_exact(spark):
    data = []
    for i, res in enumerate(['"win"', "WIN", "win ", "void"]):
        data += _two_player_game(f"r{i}", result=res)
    assert not any(_passed(spark, data).values())


def test_null_game_rows_rejected_alone(spark):
    data = _two_player_game("ok") + [[None, "a", "1", "1", "", LOAD_TS], [None, None, None, None, None, LOAD_TS]]
    marked = quality.mark_moves(moves_df(spark, data))
    assert marked.filter(F.col("passed")).count() == 2
    assert marked.filter(~F.col("passed")).count() == 2


def test_loads_judged_separately(spark):
    # The tail of game g arrives in a second load, played by one player only.
    data = _two_player_game("g") + [["g", "a", "3", "1", "", T2]]
    v = {(r.create_timestamp, r.game_id): r.passed for r in quality.game_verdicts(moves_df(spark, data)).collect()}
    assert v == {(LOAD_TS, "g"): True, (T2, "g"): False}
    snapshot = quality.game_verdicts(moves_df(spark, data), quality.SNAPSHOT_KEYS).first()
    assert snapshot.passed


def test_accepted_and_rejected_partition_the_input(spark):
    data = _two_player_game("g") + _two_player_game("h", column="9") + [[None, "x", "1", "1", "", LOAD_TS]]
    marked = quality.mark_moves(moves_df(spark, data))
    assert quality.typed_moves(marked).count() + quality.rejected_moves(marked).count() == len(data)
    assert rows(quality.rejected_moves(marked).filter(F.col("game_id") == "h").select("column_no")) == [("2",), ("9",)]


def test_failed_rules_listed(spark):
    data = [["g", "a", "x", "9", "void", LOAD_TS]]
    v = quality.game_verdicts(moves_df(spark, data)).first()
    assert v.failed_rules == ["column_above_max", "move_number_not_integer", "players_not_two", "result_not_allowed"]


def test_repeated_rows_multiply_summary(spark):
    data = _two_player_game("g") + [["g", "a", "1", "1", "win", LOAD_TS]]
    acc = quality.accepted_moves(moves_df(spark, data))
    summary = reports.game_summary(acc)
    assert summary.count() == 4  # two openings x two conclusions


def test_player_elements(spark):
    # Invented profile page with every kind of odd element.
    page = ('[{"id": 7, "data": {"nat": "GB", "nat": "IE", "email": ""}}, {"id": "7", "data": null}, '
            '"data", ["data"], null, 7, {"Data": {}}, {"data": 3}, {"dataBLAH": {}}]')
    v = players.player_verdicts(pages_df(spark, [(0, page, LOAD_TS)]))
    got = [(r.position, r.player_id, r.passed, r.reason, r.has_profile) for r in v.orderBy("position").collect()]
    assert got == [
        (0, "7", True, "ok", True),
        (1, "7", True, "ok", False),
        (2, None, False, "not_an_object", False),
        (3, None, False, "not_an_object", False),
        (4, None, False, "not_an_object", False),
        (5, None, False, "not_an_object", False),
        (6, None, False, "no_data_key", False),
        (7, None, True, "ok", False),
        (8, None, False, "no_data_key", False),
    ]
    details = reports.player_details(players.accepted_records(pages_df(spark, [(0, page, LOAD_TS)])))
    first = details.filter(F.col("player_id") == "7").orderBy(F.col("details").asc_nulls_last()).collect()
    assert first[0].nationality == "IE" and first[0].email_address == ""
    assert first[1].details is None


def test_page_that_is_not_an_array_fails(spark):
    import pytest

    for body in ['{"id": 1}', "null", "[1,"]:
        with pytest.raises(Exception):
            players.player_verdicts(pages_df(spark, [(0, body, LOAD_TS)])).collect()


def test_csv_extracts(spark):
    header = "game_id,player_id,move_number,column,result"
    good = header + '\n1,a,1,2,\n\n1,b,2,\\N,"win"\n'
    bad = header + "\n1,a,1,2,\n1,a,1\n"
    extracts = spark.createDataFrame([(1, good), (2, bad)], "extract_id BIGINT, body STRING")
    parsed, failures = parse_extracts(extracts)
    assert rows(parsed) == [
        (1, 2, "1", "a", "1", "2", ""),
        (1, 4, "1", "b", "2", None, '"win"'),
    ]
    assert [(r.extract_id, r.first_bad_line) for r in failures.collect()] == [(2, 3)]
