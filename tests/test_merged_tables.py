"""Merging loads step by step gives the tables that all loads at once would give."""

from datetime import timedelta

from tests.conftest import rows
from tests.fixtures import LOAD_TS, moves_df
from turnstats.operators import board, players, profiles, quality
from turnstats.plans import merged_tables
from turnstats.sources.tables import read_player_pages


def test_moves_that_come_again_are_kept_once(spark):
    # A made-up game delivered three times; the null column must match itself.
    game = [["g", "a", "1", None, ""], ["g", "b", "2", "1", None], ["g", "b", "2", "1", None]]
    staged = moves_df(spark, [[*r, LOAD_TS + timedelta(days=d)] for d in (2, 0, 1) for r in game]
                      + [["g", p, "3", "4", "", LOAD_TS + timedelta(days=2)] for p in "ab"])
    accepted = quality.accepted_moves(staged)
    want = rows(board.dedup_moves(accepted))
    assert len(want) == 4
    for at_once in (1, 2, 9):
        assert rows(merged_tables.distinct_moves(accepted, staged, at_once)) == want
    assert merged_tables.distinct_moves(accepted.limit(0), staged.limit(0)).count() == 0


def test_profiles_merged_feed_by_feed(spark, sf0001):
    pages = read_player_pages(spark, sf0001)
    records = players.accepted_records(pages)
    current = profiles.latest_profiles(records)
    assert rows(merged_tables.current_profiles(records, pages, 7).select(*current.columns)) == rows(current)
    assert rows(merged_tables.profile_history(records, pages, 7)) == rows(profiles.merge_profile_history(None, records))


def test_new_moves_meet_the_known_ones_where_they_lie(spark):
    accepted = quality.accepted_moves(moves_df(spark))
    by_game = spark.createDataFrame(accepted.collect(), accepted.schema).repartition("game_id")
    known = spark.createDataFrame(accepted.limit(1).collect(), accepted.schema)
    fresh = board.unseen_moves(known, by_game)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2, plan  # one for each table
    assert rows(fresh) == rows(board.dedup_moves(accepted).join(known, list(board.MOVE_KEY), "left_anti").select(*fresh.columns))
