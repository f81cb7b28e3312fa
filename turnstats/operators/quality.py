"""Validation of staged moves, game by game.

A game is judged as a group: one bad row rejects every row of the game in
that load. The rules are plain column expressions; the group verdict is one
aggregation keyed by (load, game), joined back to the rows.

At scale the aggregation is skew-safe: Spark aggregates partially on the map
side, so a game or a house account with a large share of the rows sends only
a few partial rows through the shuffle. Rows with a NULL `game_id` are split
off before the shuffle and rejected on their own (they form no game).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstats.functions.text import is_int_text, text_to_int

# Rule names, as reported in verdicts and summaries (kept in ascending order,
# which is the order verdicts list them in).
COLUMN_ABOVE_MAX = "column_above_max"
COLUMN_NOT_INTEGER = "column_not_integer"
MOVE_NUMBER_NOT_INTEGER = "move_number_not_integer"
PLAYERS_NOT_TWO = "players_not_two"
RESULT_NOT_ALLOWED = "result_not_allowed"
NULL_GAME_ID = "null_game_id"

ROW_RULES = (COLUMN_ABOVE_MAX, COLUMN_NOT_INTEGER, MOVE_NUMBER_NOT_INTEGER, RESULT_NOT_ALLOWED)
GROUP_RULES = (PLAYERS_NOT_TWO,)
ALL_RULES = tuple(sorted(ROW_RULES + GROUP_RULES))

# The grid has four columns; results are empty until the concluding move.
MAX_COLUMN = 4
ALLOWED_RESULTS = ("", "win", "draw")
PLAYERS_PER_GAME = 2

LOAD_KEYS = ("create_timestamp", "game_id")
SNAPSHOT_KEYS = ("game_id",)


def row_rule_flags(
    moves: DataFrame, max_column: int = MAX_COLUMN, allowed_results: Sequence[str] = ALLOWED_RESULTS
) -> dict[str, Column]:
    """One boolean per row rule, never NULL: a NULL field breaks no rule."""
    mn, col, res = F.col("move_number"), F.col("column_no"), F.col("result")
    col_ok = is_int_text(col)
    return {
        MOVE_NUMBER_NOT_INTEGER: F.coalesce(mn.isNotNull() & ~is_int_text(mn), F.lit(False)),
        COLUMN_NOT_INTEGER: F.coalesce(col.isNotNull() & ~col_ok, F.lit(False)),
        COLUMN_ABOVE_MAX: F.coalesce(col_ok & (text_to_int(col) > max_column), F.lit(False)),
        RESULT_NOT_ALLOWED: F.coalesce(res.isNotNull() & ~res.isin(*allowed_results), F.lit(False)),
    }


def flag_rows(moves: DataFrame, **rule_args) -> DataFrame:
    """Add one `_rule` boolean column per row rule."""
    return moves.withColumns({f"_{name}": expr for name, expr in row_rule_flags(moves, **rule_args).items()})


def game_verdicts(moves: DataFrame, keys: Sequence[str] = LOAD_KEYS, **rule_args) -> DataFrame:
    """One verdict per group of rows with a non-NULL `game_id`.

    Columns: the keys, `rows`, `passed`, `failed_rules` (ascending, no
    repeats) and `player_count` (distinct non-NULL players).
    """
    flagged = flag_rows(moves.filter(F.col("game_id").isNotNull()), **rule_args)
    per_rule = [F.max(f"_{name}").alias(name) for name in ROW_RULES]
    grouped = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("player_id").alias("player_count"),
        *per_rule,
    )
    broken = {name: F.col(name) for name in ROW_RULES}
    broken[PLAYERS_NOT_TWO] = F.col("player_count") != PLAYERS_PER_GAME
    failed = F.array_compact(F.array(*[F.when(broken[name], F.lit(name)) for name in ALL_RULES]))
    return grouped.select(
        *keys,
        "rows",
        (F.size(failed) == 0).alias("passed"),
        failed.alias("failed_rules"),
        "player_count",
    )


def mark_moves(moves: DataFrame, keys: Sequence[str] = LOAD_KEYS, **rule_args) -> DataFrame:
    """Every staged row with a `passed` flag from its group's verdict.

    Rows with a NULL `game_id` get `passed = false`. The output has exactly
    the input rows, repeats kept.
    """
    keyed = moves.filter(F.col("game_id").isNotNull())
    verdicts = game_verdicts(moves, keys, **rule_args).select(*keys, "passed")
    judged = keyed.join(verdicts, list(keys), "inner").select(*moves.columns, "passed")
    orphans = moves.filter(F.col("game_id").isNull()).withColumn("passed", F.lit(False))
    return judged.unionByName(orphans)


def typed_moves(marked: DataFrame) -> DataFrame:
    """Accepted rows with `move_number` and `column_no` as integers."""
    extra = [c for c in marked.columns if c not in ("game_id", "player_id", "move_number", "column_no", "result",
                                                       "create_timestamp", "passed")]
    return marked.filter(F.col("passed")).select(
        *extra,
        "game_id",
        "player_id",
        text_to_int(F.col("move_number")).alias("move_number"),
        text_to_int(F.col("column_no")).alias("column_no"),
        "result",
        "create_timestamp",
    )


def rejected_games(moves: DataFrame, keys: Sequence[str] = LOAD_KEYS, **rule_args) -> DataFrame:
    """The keys of the groups of rows that fail."""
    return game_verdicts(moves, keys, **rule_args).filter(~F.col("passed")).select(*keys)


def without_rejected(moves: DataFrame, rejected: DataFrame) -> DataFrame:
    """Typed rows of the games whose keys are not in `rejected`; rows without a game id are left out.

    Rows meet their game's rejected loads by game alone, so steps per game that follow
    find each game's rows together and need not move them again.
    """
    kept = typed_moves(moves.filter(F.col("game_id").isNotNull()).withColumn("passed", F.lit(True)))
    return leave_out_rejected(kept, rejected)


def leave_out_rejected(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """`rows`, which have the columns of `rejected`, without those of the rejected games."""
    loads = [k for k in rejected.columns if k != "game_id"]
    if not loads:
        return rows.join(rejected, "game_id", "left_anti")
    games = rejected.groupBy(F.col("game_id").alias("_game")).agg(F.collect_set(F.struct(*loads)).alias("_loads"))
    hit = (rows["game_id"] == F.col("_game")) & F.array_contains("_loads", F.struct(*[rows[k] for k in loads]))
    return rows.join(games, hit, "left_anti")


def rejected_moves(marked: DataFrame) -> DataFrame:
    """Rejected rows exactly as staged."""
    return marked.filter(~F.col("passed")).drop("passed")


def rejudge_rejected(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rejected rows, marked `passed` if their game passes over all loads.

    Accepted rows already met the rules for single rows, so they only add their
    players to the group. Rows without a game id stay rejected.
    """
    rows = flag_rows(rejected.filter(F.col("game_id").isNotNull()))
    broken = F.lit(False)
    for name in ROW_RULES:
        broken = broken | F.col(f"_{name}")
    players = accepted.select("game_id", "player_id", F.lit(False).alias("_broken"), F.lit(False).alias("_rejected"))
    games = (
        rows.select("game_id", "player_id", broken.alias("_broken"), F.lit(True).alias("_rejected"))
        .unionByName(players)
        .groupBy("game_id")
        .agg(
            F.max("_broken").alias("_broken"),
            F.max("_rejected").alias("_rejected"),
            F.count_distinct("player_id").alias("_players"),
        )
        .filter(F.col("_rejected") & ~F.col("_broken") & (F.col("_players") == PLAYERS_PER_GAME))
        .select(F.col("game_id").alias("_game"))
    )
    return rejected.join(games, rejected["game_id"] == F.col("_game"), "left").select(
        *rejected.columns, F.col("_game").isNotNull().alias("passed")
    )


def accepted_moves(moves: DataFrame, keys: Sequence[str] = LOAD_KEYS) -> DataFrame:
    """The typed accepted rows of a staged move log, validated per `keys`."""
    return typed_moves(mark_moves(moves, keys))


def rule_violations(moves: DataFrame, keys: Sequence[str] = LOAD_KEYS) -> DataFrame:
    """Per load and rule: rows breaking it and games failing it.

    Row rules count the offending rows; `players_not_two` counts every row
    of a failing group; `null_game_id` counts rows without a game.
    """
    load_key = [k for k in keys if k != "game_id"]
    flagged = flag_rows(moves.filter(F.col("game_id").isNotNull()))
    row_rule_hits = flagged.select(
        *load_key,
        "game_id",
        F.explode(F.array(*[F.when(F.col(f"_{name}"), F.lit(name)) for name in ROW_RULES])).alias("rule"),
    ).filter(F.col("rule").isNotNull())
    by_row_rule = row_rule_hits.groupBy(*load_key, "rule").agg(
        F.count(F.lit(1)).alias("bad_rows"), F.count_distinct("game_id").alias("bad_games")
    )
    verdicts = game_verdicts(moves, keys)
    by_players = (
        verdicts.filter(F.col("player_count") != PLAYERS_PER_GAME)
        .groupBy(*load_key)
        .agg(F.sum("rows").alias("bad_rows"), F.count(F.lit(1)).alias("bad_games"))
        .withColumn("rule", F.lit(PLAYERS_NOT_TWO))
    )
    by_null = (
        moves.filter(F.col("game_id").isNull())
        .groupBy(*load_key)
        .agg(F.count(F.lit(1)).alias("bad_rows"))
        .withColumns({"bad_games": F.lit(0).cast("bigint"), "rule": F.lit(NULL_GAME_ID)})
    )
    cols = [*load_key, "rule", "bad_rows", "bad_games"]
    return by_row_rule.select(*cols).unionByName(by_players.select(*cols)).unionByName(by_null.select(*cols))
