"""Reports on a made-up log of two loads, with answers worked out by hand.

The first load is the scenario with six broken games; the second one, a week later,
has no rejects, a new player, a changed profile and a game with odd moves.
"""

from datetime import date, datetime

import pytest

from tests.conftest import rows
from tests.fixtures import LOAD_TS, moves_df, pages_df, scenario_moves, scenario_page
from turnstats.plans import reports

LATER = datetime(2026, 1, 8, 3)
SECOND_LOAD = [
    ["700", "11", "1", "2", "", LATER], ["700", "17", "2", "3", "", LATER], ["700", "11", "3", "2", "win", LATER],
    # No move 2, and the last row twice.
    ["701", "12", "1", "1", "", LATER], ["701", "11", "3", "1", "", LATER],
    ["701", "12", "3", "4", "draw", LATER], ["701", "12", "3", "4", "draw", LATER],
]
SECOND_PAGE = '[{"id": 11, "data": {"nat": "ES", "email": "p11@mail.test"}}, {"id": 21, "data": {"nat": "ES"}}]'

ANSWERS = {
    "reject_counts": [
        ("games", LOAD_TS, 39, 14, True), ("games", LATER, 7, 0, False),
        ("players", LOAD_TS, 7, 1, True), ("players", LATER, 2, 0, False),
    ],
    "rule_violation_summary": [
        (LOAD_TS, "column_above_max", 1, 1), (LOAD_TS, "column_not_integer", 1, 1),
        (LOAD_TS, "move_number_not_integer", 1, 1), (LOAD_TS, "players_not_two", 6, 2), (LOAD_TS, "result_not_allowed", 1, 1),
    ],
    "duplicate_move_rows": [("701", "12", "3", "4", "draw", LATER, 2)],
    "game_anomalies": [("701", True, False, False, True, False, False)],
    # Only in game 503 does the winner fill a column; game 701 cannot be replayed.
    "declared_win_check": [
        ("500", "win", "11", 5, None, False, False), ("501", "win", "13", 4, None, False, False),
        ("502", "draw", "14", 6, None, False, False), ("503", "win", "12", 7, 7, True, True),
        ("504", "win", "16", 3, None, False, False), ("700", "win", "11", 3, None, False, False),
    ],
    "games_per_player_histogram": [(1, 4), (2, 1), (3, 1), (5, 1)],
    "game_length_distribution": [(3, 3, 2, 0, 1), (4, 1, 0, 1, 0), (5, 1, 1, 0, 0), (6, 1, 0, 0, 1), (7, 1, 1, 0, 0)],
    "nationality_outcomes": [
        ("BR", 1, 1, 0, 0, 1), ("ES", 1, 5, 2, 2, 1), ("JP", 2, 3, 2, 0, 1), ("KE", 1, 1, 0, 1, 0), ("PT", 1, 3, 1, 1, 1),
    ],
    "players_without_profile": [("17", 1)],
    "duplicate_profiles": [("11", 2, 1, 2, LOAD_TS, LATER)],
    "new_players_by_load": [(LOAD_TS, 6, 6), (LATER, 1, 7)],
    "player_retention": [(date(2026, 1, 1), 0, 6, 6), (date(2026, 1, 1), 1, 2, 6), (date(2026, 1, 8), 0, 1, 1)],
    "rolling_games_7d": [(date(2026, 1, 1), 5, 5), (date(2026, 1, 8), 2, 2)],
}


@pytest.fixture(scope="module")
def two_loads(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("two-loads"))
    moves_df(spark, scenario_moves() + SECOND_LOAD).write.parquet(f"{folder}/game_moves.parquet")
    pages_df(spark, [(0, scenario_page(), LOAD_TS), (1, SECOND_PAGE, LATER)]).write.parquet(f"{folder}/player_pages.parquet")
    return folder


@pytest.mark.parametrize("report", ANSWERS)
def test_report(spark, two_loads, report):
    assert rows(getattr(reports, report)(spark, two_loads)) == sorted(ANSWERS[report], key=repr)
