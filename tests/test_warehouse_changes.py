"""Repair of quarantined moves, erasure of players, and writes that stop halfway."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tests.fixtures import LOAD_TS, moves_df, pages_df
from turnstats.plans import loads
from turnstats.plans.warehouse import Warehouse

# Made-up games with badly written values; only "f" and "h" cannot be mended.
BADLY_WRITTEN = [
    ["e", "a", " 1\r\n", "+1", "", LOAD_TS], ["e", "b", '" 2.00"', "4", ' "WIN" ', LOAD_TS], ["e", "b", '" 2.00"', "4", ' "WIN" ', LOAD_TS],
    ["f", "a", "1", "1", "", LOAD_TS], ["f", "b", "-2", "3.0", "Draw", LOAD_TS],
    ["h", "a", "1.5", None, "", LOAD_TS], ["h", "b", '""2""', "1", None, LOAD_TS],
    [None, "a", "+1", "1", "", LOAD_TS],
]


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-test-"), prefix=f"t{uuid.uuid4().hex[:8]}_")


def test_badly_written_values_are_mended(spark, wh):
    loads.load_games(wh, moves_df(spark, BADLY_WRITTEN))
    got = rows(loads.repair_quarantined_moves(wh).drop("create_timestamp"))
    win = ("e", "b", 2, 4, "win", True)
    assert got == [("e", "a", 1, 1, "", True), win, win]
    assert loads.published_moves(wh).count() == 3
    left = sorted((tuple(r) for r in BADLY_WRITTEN if r[0] != "e"), key=repr)
    assert rows(loads.quarantined_moves(wh)) == left
    assert loads.repair_quarantined_moves(wh).count() == 0
    assert rows(loads.quarantined_moves(wh)) == left


@pytest.mark.parametrize("step", ["append", "_switch", "_finish"])
def test_a_move_between_tables_that_stops_is_completed(spark, wh, monkeypatch, step):
    loads.load_games(wh, moves_df(spark, BADLY_WRITTEN))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(wh, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.repair_quarantined_moves(wh)
    loads.load_games(wh, moves_df(spark))  # any later load completes the move first
    assert (loads.published_moves(wh).count(), loads.quarantined_moves(wh).count()) == (3 + 25, 5 + 14)


def test_half_a_write_is_replaced_when_the_load_runs_again(spark, wh):
    loads.load_games(wh, moves_df(spark))
    half = loads.published_moves(wh).limit(7).withColumn("load_id", F.lit("monday"))
    wh.append("prepared.game_data", half)
    for _ in range(2):
        loads.load_games(wh, moves_df(spark), load_id="monday")
        assert (loads.published_moves(wh).count(), loads.quarantined_moves(wh).count()) == (50, 28)


def test_erased_players_leave_no_copy(spark, wh):
    # Made-up players; the other elements must stay the same values, in order.
    page = '[{"id": 3, "data": {"nat": "PT"}}, "3", null, {"id":"33", "b":[1.50, 2]}, {"data":null,"id":"3"}, {"id" : 4, "b":12345678901234567890.125}]'
    pages = [(0, page, LOAD_TS), (1, '[ {"id": "3"}]', LOAD_TS), (2, '[ {"id": 5, "data": 1.0} ]', LOAD_TS), (3, page, LOAD_TS)]
    loads.load_players(wh, pages_df(spark, pages), retain_staging=True)
    asked = spark.createDataFrame([("3",), ("3",), (None,), ("9",)], "player_id STRING")
    names = ("stage.player_blobs", "stage.player_info", "prepared.player_info", "error.player_info")
    assert [tuple(r) for r in loads.erase_players(wh, asked).collect()] == list(zip(names, (5, 5, 4, 1), (9, 9, 1, 8)))
    left = '["3",null,{"b":[1.5,2],"id":"33"},{"b":12345678901234567890.125,"id":4}]'
    assert rows(wh.table(names[0]).select("page_no", "player_blob")) == [(0, left), (1, "[]"), (2, pages[2][1]), (3, left)]
    for table in names:
        layer, name = table.split(".")
        assert len(os.listdir(f"{wh.root}/{layer}/{name}")) == 1
    assert [r.erased for r in loads.erase_players(wh, asked).collect()] == [0] * 4


def test_snapshots_of_other_runs_are_reported_not_deleted(spark, wh):
    loads.load_players(wh, pages_df(spark))
    old = wh.location("prepared.player_info").split(":", 1)[-1]
    later = Warehouse(spark, wh.root, wh.prefix)
    loads.erase_players(later, spark.createDataFrame([("11",)], "player_id STRING"))
    assert os.path.isdir(old)
    assert any(f.endswith(old) for f in later.forget_snapshots(["prepared.player_info"]))
    assert loads.published_players(later).count() == 5
