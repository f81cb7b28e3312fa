"""The reporting views: participation, game summaries, player details and the
three published analyses (winning opening column, games per nationality and
one-game players).

Inputs are the accepted typed moves and the accepted profile records. Every
function is DataFrame in, DataFrame out, so the same code serves the batch
reports, the warehouse views and the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstats.functions.json import get_text, json_text


def player_game(accepted: DataFrame) -> DataFrame:
    """Distinct (game_id, player_id) pairs, unfinished games and NULL players included."""
    return accepted.select("game_id", "player_id").distinct()


def _openings(accepted: DataFrame) -> DataFrame:
    return accepted.filter(F.col("move_number") == 1).select(
        "game_id", F.col("player_id").alias("initial_player"), F.col("column_no").alias("initial_column")
    )


def _conclusions(accepted: DataFrame) -> DataFrame:
    return accepted.filter(F.col("result").isNotNull() & (F.col("result") != "")).select(
        "game_id",
        F.col("move_number").alias("total_moves"),
        F.col("player_id").alias("concluding_player"),
        F.col("column_no").alias("concluding_column"),
        "result",
    )


def game_players(pairs: DataFrame) -> DataFrame:
    """Per game: number of distinct non-NULL players, and the smallest and largest id."""
    return (
        pairs.filter(F.col("player_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.min("player_id").alias("min_player"),
            F.max("player_id").alias("max_player"),
        )
    )


def game_summary(accepted: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """One row per (opening, conclusion) pair of each game.

    An opening is a row with move 1; a conclusion a row with a non-empty
    result. The loser of a won game is the game's one other non-NULL player;
    a won game with several other players fails the job, as a scalar
    subquery would. The opponent is found from per-game min/max/count, so no
    game's player list is ever collected.
    """
    pairs = player_game(accepted) if pairs is None else pairs
    roster = game_players(pairs)
    joined = _openings(accepted).join(_conclusions(accepted), "game_id").join(roster, "game_id", "left")
    conc = F.col("concluding_player")
    others = F.coalesce(F.col("players"), F.lit(0)) - F.when(conc.isNotNull(), 1).otherwise(0)
    opponent = (
        F.when(conc.isNull(), F.lit(None).cast("string"))
        .when(others <= 0, F.lit(None).cast("string"))
        .when(others == 1, F.when(conc == F.col("min_player"), F.col("max_player")).otherwise(F.col("min_player")))
        .otherwise(F.raise_error(F.concat(F.lit("several opponents in game "), F.col("game_id"))).cast("string"))
    )
    is_win = F.col("result") == "win"
    return joined.select(
        "game_id",
        "total_moves",
        "initial_player",
        "concluding_player",
        "initial_column",
        "concluding_column",
        "result",
        F.when(is_win, conc).alias("winner"),
        F.when(is_win, opponent).alias("loser"),
    )


def player_details(records: DataFrame) -> DataFrame:
    """Nationality and email lifted out of each accepted profile, document kept."""
    return records.select(
        "player_id",
        get_text(F.col("profile"), "nat").alias("nationality"),
        get_text(F.col("profile"), "email").alias("email_address"),
        json_text(F.col("profile")).alias("details"),
    )


def percent_hundredths(part: str, whole: str):
    """`part * 100 / whole` rounded half away from zero to two places, exactly.

    Done in integer hundredths, so no intermediate rounding can move a value
    across a half-way point.
    """
    hundredths = F.expr(f"({part} * 20000 + {whole}) div (2 * {whole})")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def winning_initial_column(summary: DataFrame) -> DataFrame:
    """Count and share, per opening column, of first-player wins.

    The denominator is all first-player wins (not all games in the column).
    The per-column counts are tiny, so the total is their sum joined back as
    a single broadcast row.
    """
    wins = summary.filter((F.col("result") == "win") & (F.col("concluding_player") == F.col("initial_player")))
    counts = wins.groupBy("initial_column").agg(F.count(F.lit(1)).alias("initial_column_game_count"))
    total = counts.agg(F.sum("initial_column_game_count").alias("total_game_count"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(
            "initial_column",
            "initial_column_game_count",
            F.col("total_game_count").cast("bigint").alias("total_game_count"),
            percent_hundredths("initial_column_game_count", "total_game_count").alias("percent_of_total"),
        )
        .orderBy(F.desc("initial_column_game_count"), F.asc_nulls_last("initial_column"))
    )


def nationality_participation(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct games per nationality; compatriots in one game count it once."""
    joined = pairs.filter(F.col("player_id").isNotNull()).join(
        details.select("player_id", "nationality"), "player_id"
    )
    return (
        joined.groupBy("nationality")
        .agg(F.count_distinct("game_id").alias("game_count"))
        .orderBy(F.asc_nulls_last("nationality"))
    )


def single_game_player(pairs: DataFrame, summary: DataFrame, details: DataFrame) -> DataFrame:
    """Players with exactly one game (unfinished ones count) and an email,
    labelled by that game's outcome. No row when the game has no summary."""
    known = pairs.filter(F.col("player_id").isNotNull())
    once = known.groupBy("player_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 1).select("player_id")
    their_game = known.join(once, "player_id", "left_semi")
    with_email = details.filter(F.col("email_address").isNotNull()).select(
        "player_id", "email_address", "nationality"
    )
    rows = their_game.join(summary, "game_id").join(with_email, "player_id")
    outcome = (
        F.when(F.col("player_id") == F.col("winner"), F.lit("won"))
        .when(F.col("player_id") == F.col("loser"), F.lit("lost"))
        .otherwise(F.lit("drew"))
    )
    return rows.select("player_id", "game_id", "email_address", "nationality", outcome.alias("player_outcome"))


def ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first `k` rows under `order` with `rank` from 1.

    `orderBy(...).limit(k)` plans as a distributed top-k; only k rows ever
    reach the final single-partition window.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
