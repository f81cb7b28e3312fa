"""Move-level views: de-duplicated moves, board replay, move sequences,
openings, and checks for games that passed validation but look wrong.

Per-game work is done with `groupBy` aggregates and windows keyed by `game_id`
alone, so moves that are dealt out by game once need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstats.operators.chances import BLOCKED, CHANCE, COUNTED, TAKEN, THREAT, judge_moves
from turnstats.operators.reports import ranked

MOVE_KEY = ("game_id", "player_id", "move_number", "column_no", "result")
GRID_SIZE = 4


def dedup_moves(accepted: DataFrame) -> DataFrame:
    """Each distinct accepted move once, with the earliest load it came in.

    NULLs group together. Because `min` is associative, merging a new load
    into an existing de-duplicated table (`merge_dedup`) gives the same rows.
    """
    return accepted.groupBy(*MOVE_KEY).agg(F.min("create_timestamp").alias("create_timestamp"))


def merge_dedup(current: DataFrame, load: DataFrame) -> DataFrame:
    """Fold one load's accepted rows into a de-duplicated move table."""
    return dedup_moves(current.unionByName(load.select(*MOVE_KEY, "create_timestamp")))


def unseen_moves(known: DataFrame, load: DataFrame) -> DataFrame:
    """The load's distinct moves that are not in `known`, each with its earliest load; nulls equal nulls.

    If the load is dealt out by game, only the known moves are moved.
    """
    columns = (*MOVE_KEY, "create_timestamp")
    known = known.select(*columns).repartition("game_id").withColumn("_known", F.lit(True))
    both = load.select(*columns, F.lit(False).alias("_known")).unionByName(known)
    moves = both.groupBy(*MOVE_KEY).agg(F.min("create_timestamp").alias("create_timestamp"), F.max("_known").alias("_known"))
    return moves.filter(~F.col("_known")).drop("_known")


def _numbering(moves: DataFrame) -> DataFrame:
    """Per game: rows, numbered rows, distinct and extreme move numbers."""
    return moves.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("move_number").alias("n_numbered"),
        F.count_distinct("move_number").alias("n_distinct"),
        F.min("move_number").alias("min_move"),
        F.max("move_number").alias("max_move"),
    )


def _well_numbered(stats: DataFrame) -> DataFrame:
    """Games whose move numbers are exactly 1..n, each on one row."""
    return stats.filter(
        (F.col("n_numbered") == F.col("n_rows"))
        & (F.col("n_distinct") == F.col("n_rows"))
        & (F.col("min_move") == 1)
        & (F.col("max_move") == F.col("n_rows"))
    )


def final_board(dedup: DataFrame) -> DataFrame:
    """The cell each token of every playable game lands in (row 1 is the bottom).

    A game is playable if its move numbers are exactly 1..n, each on one row, and no
    column overflows. One pass in move order tells both: every row's place in its game
    must be its move number, and its row at most the height of the grid.
    """
    game = Window.partitionBy("game_id")
    in_order = game.orderBy("move_number")
    column = F.col("column_no")
    heights = [F.count_if(column == c).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) for c in range(1, GRID_SIZE + 1)]
    row = F.get(F.array(*heights), column - 1)  # null outside the grid
    placed = dedup.select(
        "game_id", "move_number", "player_id", "column_no", row.cast("int").alias("row_no"),
        F.row_number().over(in_order).alias("_place"),
    )
    fits = F.coalesce((F.col("_place") == F.col("move_number")) & (F.col("row_no") <= GRID_SIZE), F.lit(False))
    playable = placed.withColumn("_playable", F.min(fits).over(game)).filter("_playable")
    return playable.select("game_id", "move_number", "player_id", "column_no", "row_no")


def _games_in_order(board: DataFrame) -> DataFrame:
    """One row per replayed game: its moves (16 at most) in order, as `seq`."""
    move = F.struct("move_number", "column_no", "player_id")
    return board.groupBy("game_id").agg(F.array_sort(F.collect_list(move)).alias("seq"))


def position_outcomes(board: DataFrame, decided: DataFrame) -> DataFrame:
    """Every position reached in decided games, and how those games ended.

    A position lists the cells column by column from the bottom: `1` for the player of
    move 1, `2` for anyone else, `.` for a free cell.
    """
    first = F.col("seq")[0]["player_id"]
    tokens = F.transform(
        "seq",
        lambda m: F.struct(
            m["column_no"].alias("column_no"),
            F.when(m["player_id"].eqNullSafe(first), F.lit("1")).otherwise(F.lit("2")).alias("token"),
        ),
    )

    def column_text(upto: Column, column: int) -> Column:
        dropped = F.filter(F.slice("tokens", F.lit(1), upto), lambda t: t["column_no"] == column)
        return F.rpad(F.array_join(F.transform(dropped, lambda t: t["token"]), ""), GRID_SIZE, ".")

    def position(upto: Column) -> Column:
        return F.struct(
            F.concat(*[column_text(upto, c) for c in range(1, GRID_SIZE + 1)]).alias("position"), upto.alias("moves")
        )

    games = _games_in_order(board).select("game_id", first.alias("first_player"), tokens.alias("tokens"))
    reached = games.join(decided.select("game_id", "result", "concluding_player"), "game_id").select(
        "result",
        F.col("concluding_player").eqNullSafe(F.col("first_player")).alias("_first"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size("tokens")), position)).alias("_p"),
    )
    win = F.col("result") == "win"
    return reached.groupBy("_p.position", "_p.moves").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(win & F.col("_first")).alias("first_player_wins"),
        F.count_if(win & ~F.col("_first")).alias("second_player_wins"),
        F.count_if(F.col("result") == "draw").alias("draws"),
    )


def missed_wins(board: DataFrame) -> DataFrame:
    """How often each player took a winning move open to them, or blocked another's.

    Every game is one row of at most 16 moves; `chances.judge_moves` replays a batch of
    games at once. Moves after a player already holds a line are left out.
    """
    seq = F.col("seq")
    ids = F.transform(seq, lambda m: m["player_id"])
    games = _games_in_order(board).select(
        seq, F.transform(seq, lambda m: m["column_no"]).alias("columns"), ids.alias("ids")
    )
    known = F.array_distinct(F.array_compact("ids"))
    codes = F.transform("ids", lambda p: F.coalesce(F.array_position(known, p), F.lit(0)).cast("int"))
    judged = games.select("ids", judge_moves("columns", codes).alias("marks"))
    moves = judged.select(F.explode(F.arrays_zip("ids", "marks")).alias("m")).select(
        F.col("m.ids").alias("player_id"), F.col("m.marks").alias("mark")
    )

    def has(bit: int) -> Column:
        return F.col("mark").bitwiseAND(F.lit(bit)) != 0

    return (
        moves.filter(F.col("player_id").isNotNull() & has(COUNTED))
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("moves"),
            F.count_if(has(CHANCE)).alias("win_chances"),
            F.count_if(has(TAKEN)).alias("wins_taken"),
            F.count_if(has(THREAT)).alias("threats"),
            F.count_if(has(BLOCKED)).alias("threats_blocked"),
        )
    )


def _lines_of_cell() -> F.Column:
    """Ids of the lines through a cell: its row, its column and the diagonals."""
    r, c = F.col("row_no"), F.col("column_no")
    return F.array_compact(
        F.array(
            F.concat(F.lit("r"), r.cast("string")),
            F.concat(F.lit("c"), c.cast("string")),
            F.when(r == c, F.lit("d")),
            F.when(r + c == GRID_SIZE + 1, F.lit("a")),
        )
    )


def line_stats(board: DataFrame) -> DataFrame:
    """Per game and line: cells filled, and whether one player fills all four."""
    cells = board.select("game_id", "player_id", "move_number", F.explode(_lines_of_cell()).alias("line"))
    stats = cells.groupBy("game_id", "line").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("player_id").alias("owned"),
        F.min("player_id").alias("player_id"),
        F.max("player_id").alias("_other"),
        F.max("move_number").alias("completed_at"),
    )
    complete = (F.col("cells") == GRID_SIZE) & (F.col("owned") == GRID_SIZE) & (F.col("player_id") == F.col("_other"))
    return stats.withColumn("complete", complete)


def completed_lines(board: DataFrame) -> DataFrame:
    """Every line a single player fills, with the move that completes it."""
    return line_stats(board).filter("complete").select("game_id", "line", "player_id", "completed_at")


def declared_win_check(board: DataFrame, decided: DataFrame) -> DataFrame:
    """Does each decided game's declared result agree with its replayed board?

    The board is read once: every token lies on exactly one row line, so the
    row lines' cell counts give the number of moves, and the same per-line
    aggregate gives the first completed line and who holds lines.
    """
    lines = line_stats(board)
    per_game = lines.groupBy("game_id").agg(
        F.sum(F.when(F.col("line").startswith("r"), F.col("cells"))).alias("board_moves"),
        F.min(F.when(F.col("complete"), F.col("completed_at"))).alias("first_line_move"),
        F.collect_set(F.when(F.col("complete"), F.col("player_id"))).alias("_holders"),
    )
    games = decided.select("game_id", "result", "concluding_player", "total_moves").join(per_game, "game_id")
    line_at_end = F.coalesce(F.array_contains("_holders", F.col("concluding_player")), F.lit(False))
    consistent = F.coalesce(
        F.when(
            F.col("result") == "win",
            (F.col("first_line_move") == F.col("total_moves")) & line_at_end,
        ).when(
            F.col("result") == "draw",
            (F.col("board_moves") == GRID_SIZE**2) & F.col("first_line_move").isNull(),
        ),
        F.lit(False),
    )
    return games.select(
        "game_id",
        "result",
        "concluding_player",
        "total_moves",
        F.col("first_line_move").cast("int").alias("first_line_move"),
        line_at_end.alias("line_at_end"),
        consistent.alias("consistent"),
    )


def game_move_sequences(dedup: DataFrame) -> DataFrame:
    """One row per well-numbered game with its columns and players in move order."""
    stats = _well_numbered(_numbering(dedup))
    rows = dedup.join(stats.select("game_id"), "game_id", "left_semi")
    concl = F.col("result").isNotNull() & (F.col("result") != "")
    seq = F.array_sort(F.collect_list(F.struct("move_number", "column_no", "player_id")))
    grouped = rows.groupBy("game_id").agg(
        seq.alias("_seq"),
        F.count_if(concl).alias("_n_results"),
        F.max(F.when(concl, F.col("result"))).alias("_result"),
    )
    return grouped.select(
        "game_id",
        F.size("_seq").cast("int").alias("moves"),
        F.transform("_seq", lambda s: s["column_no"]).alias("column_seq"),
        F.transform("_seq", lambda s: s["player_id"]).alias("player_seq"),
        F.when(F.col("_n_results") == 1, F.col("_result")).alias("result"),
    )


def _opening_moves(dedup: DataFrame, depth: int) -> DataFrame:
    """Games with exactly one move numbered 1..depth each, all with a column:
    `game_id`, `col_1`..`col_depth`, `first_player`."""
    aggs = []
    for m in range(1, depth + 1):
        at = F.col("move_number") == m
        aggs += [
            F.count_if(at).alias(f"_n{m}"),
            F.count_if(at & F.col("column_no").isNotNull()).alias(f"_c{m}"),
            F.max(F.when(at, F.col("column_no"))).alias(f"col_{m}"),
        ]
    aggs.append(F.max(F.when(F.col("move_number") == 1, F.col("player_id"))).alias("first_player"))
    early = dedup.filter(F.col("move_number").between(1, depth))
    grouped = early.groupBy("game_id").agg(*aggs)
    keep = F.lit(True)
    for m in range(1, depth + 1):
        keep = keep & (F.col(f"_n{m}") == 1) & (F.col(f"_c{m}") == 1)
    return grouped.filter(keep).select("game_id", *[f"col_{m}" for m in range(1, depth + 1)], "first_player")


def opening_sequences(dedup: DataFrame, decided: DataFrame, k: int = 20) -> DataFrame:
    """The `k` most common three-move openings and how often the first player won."""
    games = _opening_moves(dedup, 3).join(decided.select("game_id", "winner"), "game_id", "left")
    counts = games.groupBy("col_1", "col_2", "col_3").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner") == F.col("first_player")).alias("first_player_wins"),
    )
    order = [F.desc("games"), F.asc("col_1"), F.asc("col_2"), F.asc("col_3")]
    return ranked(counts, order, k).select("rank", "col_1", "col_2", "col_3", "games", "first_player_wins")


def reply_to_opening(dedup: DataFrame, decided: DataFrame) -> DataFrame:
    """How the second player answers each opening column, and how it turns out."""
    games = _opening_moves(dedup, 2).join(decided.select("game_id", "winner", "result"), "game_id", "left")
    win = F.col("result") == "win"
    return games.groupBy(F.col("col_1").alias("opening_column"), F.col("col_2").alias("reply_column")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner") == F.col("first_player")).alias("first_player_wins"),
        F.count_if(win & ~F.col("winner").eqNullSafe(F.col("first_player"))).alias("second_player_wins"),
        F.count_if(F.col("result") == "draw").alias("draws"),
    )


def column_usage_by_move(dedup: DataFrame) -> DataFrame:
    """Moves per (move number, column) pair over every de-duplicated accepted move."""
    return dedup.groupBy("move_number", "column_no").agg(F.count(F.lit(1)).alias("moves"))


def game_anomalies(accepted: DataFrame) -> DataFrame:
    """Accepted games with repeats, gaps, extra conclusions, overfull columns
    or rows from several loads.

    Each game is read once in move order, where repeats of a move follow each other.
    """
    order = Window.partitionBy("game_id").orderBy(F.asc_nulls_last("move_number"), "player_id", "column_no", "result")
    move = F.struct(*MOVE_KEY)
    new = F.col("_new")  # the first row of its move
    rows = accepted.withColumn("_new", ~F.lag(move).over(order).eqNullSafe(move))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_place", F.count_if(new).over(so_far))
    concl = F.col("result").isNotNull() & (F.col("result") != "")
    in_column = [F.count_if(new & (F.col("column_no") == c)) for c in range(GRID_SIZE + 1)]  # column 0 is accepted too
    flags = {
        "repeated_rows": F.max(~new),
        "missing_opening": ~F.max(F.coalesce(F.col("move_number") == 1, F.lit(False))),
        "multiple_conclusions": F.count_if(new & concl) > 1,
        "move_gaps": F.coalesce(F.max(new & (F.col("move_number") != F.col("_place"))), F.lit(False)),
        "overfull_column": F.greatest(*in_column) > GRID_SIZE,
        "spans_loads": F.min("create_timestamp") != F.max("create_timestamp"),
    }
    games = rows.groupBy("game_id").agg(*[flag.alias(name) for name, flag in flags.items()])
    return games.filter(" OR ".join(flags))


def unfinished_games(accepted: DataFrame) -> DataFrame:
    """Accepted games with no summary row: abandoned, running, or missing their opening or conclusion.

    A game has a summary if it has both an opening and a conclusion. Only the games without
    are counted. With moves that are dealt out by game, no task has to hold all the games
    of a file part.
    """
    game = Window.partitionBy("game_id")
    opened = F.count_if(F.col("move_number") == 1).over(game) > 0
    concluded = F.count_if(F.col("result").isNotNull() & (F.col("result") != "")).over(game) > 0
    return accepted.withColumn("_summed_up", opened & concluded).filter(~F.col("_summed_up")).groupBy("game_id").agg(
        F.count_distinct("move_number").alias("moves"),
        F.max("move_number").alias("last_move"),
        F.count_distinct("player_id").alias("players"),
        F.max("create_timestamp").alias("last_load"),
    )


def late_move_games(staged: DataFrame) -> DataFrame:
    """Games whose staged rows came in more than one load."""
    concl = F.col("result").isNotNull() & (F.col("result") != "")
    per_load = (
        staged.filter(F.col("game_id").isNotNull())
        .groupBy("game_id", "create_timestamp")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(concl).alias("has_result"))
    )
    games = per_load.groupBy("game_id").agg(
        F.min("create_timestamp").alias("first_load"),
        F.max("create_timestamp").alias("last_load"),
        F.count(F.lit(1)).alias("loads"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.max(F.when(F.col("has_result"), F.col("create_timestamp"))).alias("_last_result_load"),
    )
    return games.filter(F.col("loads") > 1).select(
        "game_id",
        "first_load",
        "last_load",
        "loads",
        "rows",
        F.coalesce(F.col("_last_result_load") > F.col("first_load"), F.lit(False)).alias("concluded_late"),
    )


def duplicate_move_rows(staged: DataFrame) -> DataFrame:
    """Staged rows delivered more than once within a load, with their copies.

    Most rows occur once, so counting before the shuffle would only hold every row of a
    file part in memory. Equal rows are brought together first.
    """
    return (
        staged.repartition(*staged.columns)
        .groupBy(*staged.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
