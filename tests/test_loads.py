"""Warehouse loads: routing, replacement, failure safety, reset and restart."""

import os
import tempfile
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tests.fixtures import LOAD_TS, moves_df, pages_df
from turnstats.operators import quality
from turnstats.plans import loads
from turnstats.plans.warehouse import TABLES, Warehouse
from turnstats.sources.tables import PROFILE_DOCUMENTS_SCHEMA

T2 = datetime(2026, 1, 2, 3, 0, 0)


def new_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-"), prefix=f"t{uuid.uuid4().hex[:8]}_")


@pytest.fixture()
def wh(spark):
    return new_warehouse(spark)


def test_append_routes_every_row(spark, wh):
    moves = moves_df(spark)
    m = loads.load_games(wh, moves)
    assert (m.staged_rows, m.accepted_rows, m.rejected_rows) == (39, 25, 14)
    assert loads.published_moves(wh).count() == 25
    assert loads.quarantined_moves(wh).count() == 14
    assert wh.table("reporting.winning_initial_column").count() == 2


def test_replace_twice_keeps_one_copy(spark, wh):
    moves = moves_df(spark)
    loads.load_games(wh, moves, mode="replace")
    loads.load_games(wh, moves, mode="replace")
    assert loads.published_moves(wh).count() == 25
    assert loads.quarantined_moves(wh).count() == 28


def test_replace_shows_only_latest_load(spark, wh):
    data = [["g", "a", "1", "1", "", LOAD_TS], ["g", "b", "2", "1", "win", LOAD_TS],
            ["h", "a", "1", "2", "", T2], ["h", "b", "2", "2", "draw", T2]]
    loads.load_games(wh, moves_df(spark, data), mode="replace")
    assert rows(loads.published_moves(wh).select("game_id").distinct()) == [("h",)]


def test_failed_replace_leaves_snapshot(spark, wh):
    loads.load_games(wh, moves_df(spark), mode="replace")
    # A page that is not JSON makes the players load fail; a move load that
    # fails mid-way is simulated by a poison row that raises during the write.
    poison = moves_df(spark).withColumn("game_id", F.when(F.col("game_id") == "500", F.raise_error(F.lit("boom")))
                                        .otherwise(F.col("game_id")))
    with pytest.raises(Exception):
        loads.load_games(wh, poison, mode="replace")
    assert loads.published_moves(wh).count() == 25


def test_players_load(spark, wh):
    m = loads.load_players(wh, pages_df(spark))
    assert (m.staged_rows, m.accepted_rows, m.rejected_rows) == (7, 6, 1)
    bad = loads.quarantined_players(wh).first()
    assert bad.player_id == "20" and "payload" in bad.details


def test_reset_empties_tables_and_views(spark, wh):
    loads.load_all(wh, moves_df(spark), pages_df(spark))
    assert wh.table("reporting.single_game_player").count() == 3
    counts = {r.table_name: r.row_count for r in wh.reset().collect()}
    assert counts == {t: 0 for t in TABLES}
    for view in ("player_game", "game_summary", "single_game_player"):
        assert wh.table(f"reporting.{view}").count() == 0


def test_incremental_restart_matches_append(spark, wh):
    data = [["g", "a", "1", "1", "", LOAD_TS], ["g", "b", "2", "1", "", LOAD_TS],
            ["g", "a", "3", "1", "win", T2], ["h", "a", "1", "9", "", T2], ["h", "b", "2", "2", "", T2]]
    moves = moves_df(spark, data)
    assert loads.incremental_load_games(wh, moves, stop_after=1) == 1
    assert loads.incremental_load_games(wh, moves) == 1
    assert loads.incremental_load_games(wh, moves) == 0
    prepared, error = loads.incremental_outputs(wh)
    expected = quality.accepted_moves(moves)
    assert rows(prepared) == rows(expected)
    assert rows(error) == rows(quality.rejected_moves(quality.mark_moves(moves)))


def test_nothing_deleted_on_reset(spark, wh):
    loads.load_games(wh, moves_df(spark))
    old = wh.location("prepared.game_data").split(":", 1)[-1]
    wh.reset()
    assert os.path.isdir(old)


def test_staging_is_cleared_unless_kept(spark, wh):
    loads.load_games(wh, moves_df(spark))
    loads.load_players(wh, pages_df(spark))
    assert [wh.table(t).count() for t in TABLES if t.startswith("stage")] == [0, 0, 0]
    loads.load_games(wh, moves_df(spark), retain_staging=True)
    loads.load_players(wh, pages_df(spark), retain_staging=True)
    assert [wh.table(t).count() for t in TABLES if t.startswith("stage")] == [39, 1, 7]


def test_load_id_run_again_adds_nothing(spark, wh):
    for _ in range(2):
        loads.load_games(wh, moves_df(spark), load_id="monday")
        loads.load_players(wh, pages_df(spark), load_id="monday")
    assert (loads.published_moves(wh).count(), loads.quarantined_moves(wh).count()) == (25, 14)
    assert (loads.published_players(wh).count(), loads.quarantined_players(wh).count()) == (6, 1)


def test_tables_of_another_warehouse_stay_in_place(spark, wh):
    loads.load_games(wh, moves_df(spark))
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-"), prefix=wh.prefix).create()
    assert loads.published_moves(wh).count() == 25


def test_late_conclusions_are_recovered_once(spark, wh):
    data = [["g", "a", "1", "1", "", LOAD_TS], ["g", "b", "2", "1", "", LOAD_TS], ["g", "a", "3", "1", "win", T2],
            ["h", "a", "1", "9", "", LOAD_TS], ["h", "b", "2", "1", "win", T2],  # a bad column stays rejected
            ["k", "a", "1", "1", "", LOAD_TS], ["k", "b", "2", "1", "win", T2],  # neither load passed alone
            [None, "a", "1", "1", "", T2]]
    loads.load_games(wh, moves_df(spark, data))
    assert loads.published_moves(wh).count() == 2
    recovered = rows(loads.recover_quarantined_games(wh).select("game_id", "move_number"))
    assert recovered == [("g", 3), ("k", 1), ("k", 2)]
    assert (loads.published_moves(wh).count(), loads.quarantined_moves(wh).count()) == (5, 3)
    assert loads.recover_quarantined_games(wh).count() == 0


def test_profile_files_load_whole_or_not_at_all(spark, wh):
    good = '[{"id": 7, "data": {"nat": "PT"}},\r\n {"id": "07", "data": null}, 5]\n'
    # Made-up damaged files: cut off, trailing text, two arrays, extra bracket, object, null, empty.
    bad = [good[:-5], good + "x", "[1],[2]", "[1] [2]", "[1]]", '{"data": []}', "null", "", "[1,]"]
    files = [(i, f"f{i}", body, LOAD_TS) for i, body in enumerate([good, "[]", *bad])]
    published, failed = loads.load_players_from_files(wh, spark.createDataFrame(files, PROFILE_DOCUMENTS_SCHEMA))
    got = rows(published.select("document_id", "position", "player_id", "details"))
    assert got == [(0, 0, "7", '{"nat":"PT"}'), (0, 1, "07", None)]
    assert rows(failed.select("document_id")) == sorted([(i,) for i in range(2, 11)], key=repr)
    assert [r.details for r in loads.quarantined_players(wh).collect()] == ["5"]


def test_created_objects_take_the_columns_of_their_feed(spark, wh):
    feed = moves_df(spark).withColumn("origin", F.lit(1))
    objects = rows(wh.create({"stage.game_data": feed}))
    assert len(objects) == 13 and ("reporting", "game_summary", "view") in objects
    assert {"origin", "load_id"} <= set(wh.table("stage.game_data").columns)
    assert rows(wh.create()) == objects
