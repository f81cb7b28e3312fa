"""Estimate, graph and model jobs over the staged tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstats.operators import (
    activity, best_play, board, estimates, graph, model, networks, patterns, profiles, returns,
    strengths,
)
from turnstats.plans.inputs import Games, Players
from turnstats.session import apply_job_conf, written_table


def approx_distinct_players_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct players per nationality."""
    apply_job_conf(spark)
    return estimates.approx_distinct_players(Games(spark, data_dir, one_pass=True).pairs, Players(spark, data_dir).details)


def approx_game_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of decided game length."""
    apply_job_conf(spark)
    return estimates.approx_length_quantiles(Games(spark, data_dir).decided)


def approx_opening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening-column share of first-player wins."""
    apply_job_conf(spark)
    return estimates.opening_share_estimate(Games(spark, data_dir).summary)


def approx_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten players with the most accepted moves."""
    apply_job_conf(spark)
    return estimates.top_players_by_moves(Games(spark, data_dir, one_pass=True).accepted, k=10)


def player_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of players linked by shared games."""
    apply_job_conf(spark)
    return graph.player_components(Games(spark, data_dir, one_pass=True).pairs)


def win_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over who beat whom."""
    apply_job_conf(spark)
    return graph.win_graph_pagerank(Games(spark, data_dir).decided)


def outcome_from_opening_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a first-player win from the first four columns played."""
    apply_job_conf(spark)
    g = Games(spark, data_dir)
    return model.fit_and_score(written_table(model.opening_features(g.dedup, g.decided), "opening-features"))


def profile_as_of_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player of every game with the profile of that day."""
    apply_job_conf(spark)
    history = profiles.merge_profile_history(None, Players(spark, data_dir).records)
    return profiles.profile_as_of_game(Games(spark, data_dir, one_pass=True).accepted, history)


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of every player from all decided games at once."""
    apply_job_conf(spark)
    g = Games(spark, data_dir)
    return strengths.player_strengths(g.pairs, g.decided)


def position_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best play from every position that games reached."""
    apply_job_conf(spark)
    return best_play.position_values(board.final_board(Games(spark, data_dir).dedup))


def player_blunders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each player threw away a won or drawn position."""
    apply_job_conf(spark)
    return best_play.player_blunders(board.final_board(Games(spark, data_dir).dedup))


def active_players_any_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players of every span of loads, from one stored summary a load."""
    apply_job_conf(spark)
    g = Games(spark, data_dir, one_pass=True)
    summaries = activity.load_sketches(g.accepted, g.staged.select("create_timestamp"))
    return activity.active_players_any_window(written_table(summaries, "load-sketches"))


def player_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long players stay active after their first game."""
    apply_job_conf(spark)
    g = Games(spark, data_dir, one_pass=True)
    last_load = g.staged.agg(F.to_date(F.max("create_timestamp"))).first()[0]
    return activity.player_survival(g.accepted, F.lit(last_load))


def player_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each player to play again in the four weeks before the last load."""
    apply_job_conf(spark)
    g = Games(spark, data_dir, one_pass=True)
    last_load = g.staged.agg(F.to_date(F.max("create_timestamp"))).first()[0]
    return returns.player_returns(written_table(returns.active_days(g.accepted), "active-days"), last_load)


def winning_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players caught in circles of dominance."""
    apply_job_conf(spark)
    return networks.winning_cycles(Games(spark, data_dir).decided)


def player_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each player sits in the network of who plays whom."""
    apply_job_conf(spark)
    return networks.player_cores(written_table(Games(spark, data_dir, one_pass=True).pairs, "player-games"))


def frequent_move_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column patterns that winners play often."""
    apply_job_conf(spark)
    g = Games(spark, data_dir)
    return patterns.frequent_move_patterns(board.final_board(g.dedup), g.decided)
