"""Report jobs over the staged tables in `data_dir`.

Each function takes `(spark, data_dir)` and returns the report as a
DataFrame; see the operator modules for how each one is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstats.operators import activity, board, outcomes, players, profiles, quality, reports
from turnstats.plans import merged_tables
from turnstats.plans.inputs import Games, Players
from turnstats.session import apply_job_conf, written_table


def _games(spark: SparkSession, data_dir: str, one_pass: bool = False) -> Games:
    apply_job_conf(spark)
    return Games(spark, data_dir, one_pass=one_pass)


def _players(spark: SparkSession, data_dir: str) -> Players:
    apply_job_conf(spark)
    return Players(spark, data_dir)


# Validation views --------------------------------------------------------------


def game_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per load and game: passed, and the rules broken."""
    g = _games(spark, data_dir)
    return quality.game_verdicts(g.staged).select("create_timestamp", "game_id", "rows", "passed", "failed_rules")


def rule_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rule fires per load, in rows and games."""
    return quality.rule_violations(_games(spark, data_dir).staged)


def player_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per staged profile element."""
    return players.player_verdicts(_players(spark, data_dir).pages)


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected row counts per feed and load, with the warning flag."""
    g, p = _games(spark, data_dir), _players(spark, data_dir)
    return activity.reject_counts(activity.reject_counts_games(g.marked), activity.reject_counts_players(p.elements))


def load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: rows staged, accepted, rejected, games and active players."""
    return activity.load_activity(_games(spark, data_dir).marked)


def duplicate_move_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows delivered more than once within a load."""
    return board.duplicate_move_rows(_games(spark, data_dir).staged)


def late_move_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose rows arrived over several loads."""
    return board.late_move_games(_games(spark, data_dir).staged)


# Move views --------------------------------------------------------------------


def dedup_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted moves, each once with its earliest load."""
    g = _games(spark, data_dir)
    return merged_tables.distinct_moves(g.by_game, g.staged)


def game_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted games that look wrong."""
    return board.game_anomalies(_games(spark, data_dir).by_game)


def unfinished_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted games with no summary."""
    return board.unfinished_games(_games(spark, data_dir).by_game)


def column_usage_by_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves per (move number, column)."""
    return board.column_usage_by_move(_games(spark, data_dir, one_pass=True).dedup)


def final_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed cell of every token of each playable game."""
    return board.final_board(_games(spark, data_dir).dedup)


def position_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every board position of decided games and how those games ended."""
    g = _games(spark, data_dir)
    return board.position_outcomes(board.final_board(g.dedup), g.decided)


def missed_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning moves taken and threats blocked, per player."""
    return board.missed_wins(board.final_board(_games(spark, data_dir).dedup))


def declared_win_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared results checked against the replayed board."""
    g = _games(spark, data_dir)
    return board.declared_win_check(board.final_board(g.dedup), g.decided)


def game_move_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and players in move order per well-numbered game."""
    return board.game_move_sequences(_games(spark, data_dir).dedup)


def opening_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most common three-move openings."""
    g = _games(spark, data_dir)
    return board.opening_sequences(g.dedup, g.decided, k=20)


def reply_to_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-player replies to each opening column and how they turn out."""
    g = _games(spark, data_dir)
    return board.reply_to_opening(g.dedup, g.decided)


# Reporting views ---------------------------------------------------------------


def player_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who played in which game."""
    return _games(spark, data_dir, one_pass=True).pairs


def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, conclusion, winner and loser of each game."""
    return _games(spark, data_dir).summary


def player_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationality and email of each accepted profile, document kept."""
    return _players(spark, data_dir).details


def winning_initial_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per opening column of first-player wins."""
    return reports.winning_initial_column(_games(spark, data_dir).summary)


def nationality_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct games per nationality."""
    return reports.nationality_participation(_games(spark, data_dir, one_pass=True).pairs, _players(spark, data_dir).details)


def single_game_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-game players with an email, labelled by outcome."""
    g = _games(spark, data_dir)
    return reports.single_game_player(g.pairs, g.summary, _players(spark, data_dir).details)


# Outcome views -----------------------------------------------------------------


def player_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's outcome in each decided game."""
    return _games(spark, data_dir).outcomes


def player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, wins, losses and draws per player."""
    return _games(spark, data_dir).records


def player_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 100 players by wins."""
    return outcomes.player_leaderboard(_games(spark, data_dir).records, k=100)


def games_per_player_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per number of games played."""
    return outcomes.games_per_player_histogram(_games(spark, data_dir).records)


def first_player_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split of decided games into first-player wins, second-player wins and draws."""
    return outcomes.first_player_advantage(_games(spark, data_dir).decided)


def opening_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-player win rate within each opening column."""
    return outcomes.opening_win_rate(_games(spark, data_dir).decided)


def game_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided games by length and outcome."""
    return outcomes.game_length_distribution(_games(spark, data_dir).decided)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results between every pair of players who met."""
    g = _games(spark, data_dir)
    return outcomes.head_to_head(g.pairs, g.decided)


def nationality_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and draws per current nationality."""
    return outcomes.nationality_outcomes(_games(spark, data_dir).outcomes, _players(spark, data_dir).latest)


def nationality_pair_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings and draws per pair of nationalities."""
    g = _games(spark, data_dir)
    return outcomes.nationality_pair_games(g.pairs, g.decided, _players(spark, data_dir).latest)


def marketing_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mailing list with records and segment."""
    return outcomes.marketing_contacts(_players(spark, data_dir).latest, _games(spark, data_dir).records)


def players_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players in accepted games without an accepted profile."""
    return outcomes.players_without_profile(_games(spark, data_dir, one_pass=True).pairs, _players(spark, data_dir).records)


# Profile views -----------------------------------------------------------------


def latest_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile per player."""
    p = _players(spark, data_dir)
    return profiles.latest_profiles_from_details(merged_tables.current_profiles(p.records, p.pages))


def profile_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted profiles flattened into typed columns."""
    return profiles.profile_flat(_players(spark, data_dir).records)


def redacted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted profiles without login secrets or national ids, as a table of their own."""
    return written_table(profiles.redacted_profiles(_players(spark, data_dir).records), "redacted-profiles")


def player_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each player's profile with the time it was valid."""
    p = _players(spark, data_dir)
    return merged_tables.profile_history(p.records, p.pages)


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate of each profile field."""
    return profiles.profile_completeness(_players(spark, data_dir).records)


def duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with several accepted profile records."""
    return profiles.duplicate_profiles(_players(spark, data_dir).records)


def registration_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and games by registration year."""
    pairs = _games(spark, data_dir, one_pass=True).pairs
    return profiles.registration_cohort_activity(_players(spark, data_dir).latest, pairs)


# Activity views ----------------------------------------------------------------


def new_players_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First appearances per load and the running total."""
    return activity.new_players_by_load(_games(spark, data_dir, one_pass=True).accepted)


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention by cohort of first appearance."""
    return activity.player_retention(_games(spark, data_dir).accepted)


def rolling_games_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games finished per load date with a trailing seven-day total."""
    g = _games(spark, data_dir, one_pass=True)
    return activity.rolling_games_7d(g.accepted, g.staged)


def quarantine_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected staged move row, text unchanged."""
    return _games(spark, data_dir).rejected


def quarantine_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected profile element, whole."""
    return players.rejected_players(_players(spark, data_dir).pages)


def accepted_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted moves of all loads, typed (what the games load publishes)."""
    return _games(spark, data_dir, one_pass=True).accepted


def accepted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted profile records of all pages (what the players load publishes)."""
    return players.accepted_players(_players(spark, data_dir).pages)
