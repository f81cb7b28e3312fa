"""Game outcomes and player records, built on the game summary.

A *decided* game has exactly one distinct summary row; games whose openings
or conclusions repeat with different values are left out of every outcome
statistic here. All aggregations are plain `groupBy`s with map-side partial
aggregation, so house accounts with many games do not pin one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.operators.reports import game_players, ranked

SUMMARY_COLUMNS = (
    "game_id",
    "total_moves",
    "initial_player",
    "concluding_player",
    "initial_column",
    "concluding_column",
    "result",
    "winner",
    "loser",
)


def decided_games(summary: DataFrame) -> DataFrame:
    """Games with exactly one distinct summary row (NULL equal to NULL), with that row."""
    distinct_rows = summary.select(*SUMMARY_COLUMNS).distinct()
    values = [F.any_value(c).alias(c) for c in SUMMARY_COLUMNS if c != "game_id"]
    return (
        distinct_rows.groupBy("game_id")
        .agg(F.count(F.lit(1)).alias("_versions"), *values)
        .filter(F.col("_versions") == 1)
        .drop("_versions")
    )


def _first_second_draw(df: DataFrame) -> list:
    first = (F.col("result") == "win") & (F.col("winner") == F.col("initial_player"))
    second = (F.col("result") == "win") & ~F.col("winner").eqNullSafe(F.col("initial_player"))
    return [
        F.count_if(F.coalesce(first, F.lit(False))).alias("first_player_wins"),
        F.count_if(F.coalesce(second, F.lit(False))).alias("second_player_wins"),
        F.count_if(F.col("result") == "draw").alias("draws"),
    ]


def first_player_advantage(decided: DataFrame) -> DataFrame:
    """One row: decided games split into first-player wins, second-player wins and draws."""
    agg = decided.agg(F.count(F.lit(1)).alias("games"), *_first_second_draw(decided))
    decisive = F.col("first_player_wins") + F.col("second_player_wins")
    return agg.withColumn(
        "first_player_win_share",
        F.when(decisive > 0, F.col("first_player_wins") / decisive).cast("double"),
    )


def opening_win_rate(decided: DataFrame) -> DataFrame:
    """Per opening column: games and how the first player fared within the column."""
    return (
        decided.groupBy("initial_column")
        .agg(F.count(F.lit(1)).alias("games"), *_first_second_draw(decided))
        .withColumn("first_player_win_rate", (F.col("first_player_wins") / F.col("games")).cast("double"))
    )


def game_length_distribution(decided: DataFrame) -> DataFrame:
    """Decided games per length, split by outcome."""
    return decided.groupBy("total_moves").agg(F.count(F.lit(1)).alias("games"), *_first_second_draw(decided))


def player_outcomes(pairs: DataFrame, decided: DataFrame) -> DataFrame:
    """Each non-NULL player's outcome in each decided game: won, lost or drew."""
    joined = pairs.filter(F.col("player_id").isNotNull()).join(
        decided.select("game_id", "result", "winner"), "game_id"
    )
    is_winner = F.col("player_id") == F.col("winner")
    outcome = (
        F.when(is_winner, F.lit("won"))
        .when((F.col("result") == "win") & ~F.coalesce(is_winner, F.lit(False)), F.lit("lost"))
        .when(F.col("result") == "draw", F.lit("drew"))
    )
    return joined.select("player_id", "game_id", outcome.alias("outcome"))


def player_records(pairs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Games, wins, losses and draws of every non-NULL player.

    Participations and outcomes are stacked and summed in one aggregation
    instead of joined, so each player's rows meet once, partially combined.
    """
    games = pairs.filter(F.col("player_id").isNotNull()).select(
        "player_id",
        F.lit(1).alias("g"),
        F.lit(0).alias("w"),
        F.lit(0).alias("l"),
        F.lit(0).alias("d"),
    )
    results = outcomes.select(
        "player_id",
        F.lit(0).alias("g"),
        (F.col("outcome") == "won").cast("int").alias("w"),
        (F.col("outcome") == "lost").cast("int").alias("l"),
        (F.col("outcome") == "drew").cast("int").alias("d"),
    )
    return (
        games.unionByName(results)
        .groupBy("player_id")
        .agg(
            F.sum("g").cast("bigint").alias("games"),
            F.sum("w").cast("bigint").alias("wins"),
            F.sum("l").cast("bigint").alias("losses"),
            F.sum("d").cast("bigint").alias("draws"),
        )
        .filter(F.col("games") > 0)
    )


def player_leaderboard(records: DataFrame, k: int = 100) -> DataFrame:
    """The top `k` players by wins, then games, then id."""
    order = [F.desc("wins"), F.desc("games"), F.asc("player_id")]
    return ranked(records, order, k).select("rank", "player_id", "wins", "games")


def games_per_player_histogram(records: DataFrame) -> DataFrame:
    """How many players have exactly n games, for every n that occurs."""
    return records.groupBy("games").agg(F.count(F.lit(1)).alias("players"))


def two_player_decided(pairs: DataFrame, decided: DataFrame) -> DataFrame:
    """Decided games with exactly two distinct non-NULL players, as `player_a` < `player_b`."""
    roster = game_players(pairs).filter(F.col("players") == 2)
    return decided.join(roster, "game_id").withColumnsRenamed(
        {"min_player": "player_a", "max_player": "player_b"}
    )


def head_to_head(pairs: DataFrame, decided: DataFrame) -> DataFrame:
    """Results between every pair of players who met in decided games."""
    games = two_player_decided(pairs, decided)
    return games.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner") == F.col("player_a")).alias("a_wins"),
        F.count_if(F.col("winner") == F.col("player_b")).alias("b_wins"),
        F.count_if(F.col("result") == "draw").alias("draws"),
    )


def nationality_outcomes(outcomes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Wins, losses and draws per nationality of each player's current profile."""
    joined = outcomes.join(profiles.select("player_id", "nationality"), "player_id")
    return joined.groupBy("nationality").agg(
        F.count_distinct("player_id").alias("players"),
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("outcome") == "won").alias("wins"),
        F.count_if(F.col("outcome") == "lost").alias("losses"),
        F.count_if(F.col("outcome") == "drew").alias("draws"),
    )


def nationality_pair_games(pairs: DataFrame, decided: DataFrame, profiles: DataFrame) -> DataFrame:
    """How often each pair of nationalities meets in decided games, and draws."""
    nat = profiles.select("player_id", "nationality")
    games = (
        two_player_decided(pairs, decided)
        .join(nat.withColumnsRenamed({"player_id": "player_a", "nationality": "nat_1"}), "player_a")
        .join(nat.withColumnsRenamed({"player_id": "player_b", "nationality": "nat_2"}), "player_b")
    )
    n1, n2 = F.col("nat_1"), F.col("nat_2")
    first_is_a = n2.isNull() | (n1.isNotNull() & (n1 <= n2))
    return (
        games.select(
            F.when(first_is_a, n1).otherwise(n2).alias("nationality_a"),
            F.when(first_is_a, n2).otherwise(n1).alias("nationality_b"),
            "result",
        )
        .groupBy("nationality_a", "nationality_b")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("result") == "draw").alias("draws"))
    )


def marketing_contacts(profiles: DataFrame, records: DataFrame) -> DataFrame:
    """Players with a usable email on their latest profile, with their record."""
    usable = profiles.filter(F.col("email_address").isNotNull() & (F.col("email_address") != ""))
    return usable.select("player_id", "email_address", "nationality").join(records, "player_id").select(
        "player_id",
        "email_address",
        "nationality",
        "games",
        "wins",
        "losses",
        "draws",
        F.when(F.col("games") == 1, F.lit("one_game")).otherwise(F.lit("repeat")).alias("segment"),
    )


def players_without_profile(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Players in accepted games with no accepted profile record."""
    with_profile = records.filter(F.col("player_id").isNotNull()).select("player_id")
    return (
        pairs.filter(F.col("player_id").isNotNull())
        .join(with_profile, "player_id", "left_anti")
        .groupBy("player_id")
        .agg(F.count_distinct("game_id").alias("games"))
    )
