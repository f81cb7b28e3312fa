"""The published reports on a small scenario with known answers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tests.fixtures import moves_df, pages_df
from turnstats.operators import outcomes, players, quality, reports


@pytest.fixture(scope="module")
def built(spark):
    moves = moves_df(spark)
    marked = quality.mark_moves(moves)
    accepted = quality.typed_moves(marked)
    pairs = reports.player_game(accepted)
    summary = reports.game_summary(accepted, pairs)
    records = players.accepted_records(pages_df(spark))
    details = reports.player_details(records)
    return dict(moves=moves, marked=marked, accepted=accepted, pairs=pairs, summary=summary, details=details)


def test_game_verdicts(built):
    verdicts = quality.game_verdicts(built["moves"])
    rejected = sorted(int(r.game_id) for r in verdicts.filter(~F.col("passed")).collect())
    accepted = sorted(int(r.game_id) for r in verdicts.filter(F.col("passed")).collect())
    assert rejected == [600, 601, 602, 603, 604, 605]
    assert accepted == [500, 501, 502, 503, 504]


def test_row_split(built):
    assert built["marked"].filter(~F.col("passed")).count() == 14
    assert built["accepted"].count() == 25
    assert built["pairs"].count() == 10


def test_player_verdicts(spark):
    v = players.player_verdicts(pages_df(spark))
    assert [r.player_id for r in v.filter(~F.col("passed")).collect()] == ["20"]
    assert sorted(int(r.player_id) for r in v.filter(F.col("passed")).collect()) == list(range(11, 17))


def test_summary_shape(built):
    s = built["summary"]
    assert s.count() == 5
    first = s.filter((F.col("result") == "win") & (F.col("winner") == F.col("initial_player"))).count()
    assert first == 3
    assert s.filter(F.col("result") == "draw").count() == 1


def test_winning_initial_column(built):
    got = [tuple(r) for r in reports.winning_initial_column(built["summary"]).collect()]
    assert got == [
        (2, 2, 3, Decimal("66.67")),
        (4, 1, 3, Decimal("33.33")),
    ]


def test_nationality_participation(built):
    got = [tuple(r) for r in reports.nationality_participation(built["pairs"], built["details"]).collect()]
    assert got == [("BR", 1), ("JP", 3), ("KE", 1), ("PT", 4)]


def test_single_game_player(built):
    got = reports.single_game_player(built["pairs"], built["summary"], built["details"])
    assert rows(got.select("player_id", "game_id", "nationality", "player_outcome")) == [
        ("14", "502", "BR", "drew"),
        ("15", "503", "KE", "lost"),
        ("16", "504", "JP", "won"),
    ]
    assert all(r.email_address == f"p{r.player_id}@mail.test" for r in got.collect())


def test_player_records_add_up(built):
    decided = outcomes.decided_games(built["summary"])
    recs = outcomes.player_records(built["pairs"], outcomes.player_outcomes(built["pairs"], decided))
    record = recs.filter(F.col("player_id") == "11").first()
    assert (record.games, record.wins, record.losses, record.draws) == (3, 1, 2, 0)
