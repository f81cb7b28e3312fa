"""Load pipelines: stage, validate, publish and quarantine.

Every load follows the same order:

1. Stage the input with its quality flag (one validation pass, written once,
   so the two routed writes read the same materialised rows).
2. Append the rejected rows to the error table.
3. Publish the accepted rows: append to, or replace, the prepared table.
   Publishing comes last, so a failure before it leaves the published data
   as it was.
4. Count rejected rows per load and log a warning for each load with any.
5. Clear the feed's staged rows, unless `retain_staging` keeps them. A load that
   fails leaves them for inspection.

A load run again under the same `load_id` adds nothing to what it published.

Errors are raised, never swallowed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstats.functions.json import is_json_array, json_text
from turnstats.functions.text import text_to_int
from turnstats.operators import players as player_ops
from turnstats.operators import erasure, quality, repair
from turnstats.plans.warehouse import Warehouse, new_load_id
from turnstats.session import apply_job_conf, cut_lineage, path_exists
from turnstats.sources.tables import GAME_MOVES_SCHEMA
from turnstats.sources.moves_csv import parse_extracts

log = logging.getLogger("turnstats.loads")

MOVE_COLUMNS = ["game_id", "player_id", "move_number", "column_no", "result", "create_timestamp"]
PLAYER_COLUMNS = ["player_id", "details", "create_timestamp"]
FLAG = "passed_data_quality_check"


@dataclass(frozen=True)
class LoadMetrics:
    feed: str
    load_id: str
    staged_rows: int
    accepted_rows: int
    rejected_rows: int


def _warn_rejects(feed: str, per_load: DataFrame) -> list[tuple]:
    """Log a warning per load with rejected rows; returns the per-load counts.

    `per_load` has one row per load (a few hundred a year), so it is
    collected to the driver for logging.
    """
    rows = [tuple(r) for r in per_load.collect()]
    for ts, staged, rejected in rows:
        if rejected:
            log.warning("%s load %s: %d of %d staged rows rejected", feed, ts, rejected, staged)
    return rows


def _totals(feed: str, load_id: str, staged: DataFrame) -> LoadMetrics:
    counts = staged.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col(FLAG)).alias("bad")).first()
    return LoadMetrics(feed, load_id, counts["n"], counts["n"] - counts["bad"], counts["bad"])


# Games ---------------------------------------------------------------------------


def stage_games(wh: Warehouse, moves: DataFrame, load_id: str, keys: Sequence[str]) -> DataFrame:
    """Validate and stage the moves; returns the staged rows of this load."""
    marked = quality.mark_moves(moves.select(*MOVE_COLUMNS), keys).withColumnRenamed("passed", FLAG)
    wh.stage("stage.game_data", marked.withColumn("load_id", F.lit(load_id)), load_id)
    return wh.table("stage.game_data").filter(F.col("load_id") == load_id)


def route_games(wh: Warehouse, staged: DataFrame, mode: str, once: str | None = None) -> None:
    """Quarantine rejected rows, then publish accepted rows (append or replace).

    In replace mode the published snapshot is the accepted rows of the
    newest load in the batch: a batch of several loads acts as consecutive
    replace loads, of which only the last stays visible.
    """
    bad = staged.filter(~F.col(FLAG)).select(*MOVE_COLUMNS, "load_id")
    wh.append("error.game_data", bad, once)
    good = staged.filter(F.col(FLAG)).select(
        "game_id",
        "player_id",
        text_to_int(F.col("move_number")).alias("move_number"),
        text_to_int(F.col("column_no")).alias("column_no"),
        "result",
        "create_timestamp",
        "load_id",
    )
    if mode == "replace":
        newest = staged.agg(F.max("create_timestamp")).first()[0]
        wh.replace("prepared.game_data", good.filter(F.col("create_timestamp") == F.lit(newest)))
    elif mode == "append":
        wh.append("prepared.game_data", good, once)
    else:
        raise ValueError(f"unknown load mode {mode!r}")


def load_games(
    wh: Warehouse,
    moves: DataFrame,
    mode: str = "append",
    keys: Sequence[str] = quality.LOAD_KEYS,
    load_id: str | None = None,
    retain_staging: bool = False,
) -> LoadMetrics:
    """Stage, validate, quarantine and publish one batch of staged moves.

    `keys` groups rows for validation: per load and game by default, or
    per game alone for a full-snapshot refresh.
    """
    apply_job_conf(wh.spark)
    wh.create()
    once = load_id
    load_id = load_id or new_load_id("games")
    staged = stage_games(wh, moves, load_id, keys)
    route_games(wh, staged, mode, once)
    per_load = staged.groupBy("create_timestamp").agg(
        F.count(F.lit(1)).alias("staged"), F.count_if(~F.col(FLAG)).alias("rejected")
    )
    _warn_rejects("games", per_load.orderBy("create_timestamp"))
    totals = _totals("games", load_id, staged)
    if not retain_staging:
        wh.empty("stage.game_data")
    return totals


def published_moves(wh: Warehouse) -> DataFrame:
    return wh.table("prepared.game_data").select(*MOVE_COLUMNS)


def quarantined_moves(wh: Warehouse) -> DataFrame:
    return wh.table("error.game_data").select(*MOVE_COLUMNS)


# Incremental, committed load by load ----------------------------------------------

LOAD_FILES = 4
_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("load_ts", T.TimestampType()),
        T.StructField("attempt_id", T.StringType()),
    ]
)


class LoadCommits:
    """Commit log of an incremental games load, in the warehouse root.

    Each load is written under a fresh attempt id and becomes visible only
    when its commit row is written. Rows of an attempt that stopped before
    committing are ignored by readers, and the load is redone on restart.
    """

    def __init__(self, wh: Warehouse, name: str = "games_incremental"):
        self.wh = wh
        self.base = f"{wh.root}/incremental/{name}"
        self.path = f"{self.base}/commits"
        self.rows = f"{self.base}/rows"

    def committed(self) -> DataFrame:
        if not path_exists(self.wh.spark, self.path):
            return self.wh.spark.createDataFrame([], _COMMIT_SCHEMA)
        return self.wh.spark.read.schema(_COMMIT_SCHEMA).parquet(self.path)

    def last_committed(self):
        return self.committed().agg(F.max("load_ts")).first()[0]

    def commit(self, load_ts, attempt_id: str) -> None:
        row = self.wh.spark.createDataFrame([(load_ts, attempt_id)], _COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)

    def visible(self, table: DataFrame) -> DataFrame:
        """Rows of committed attempts only."""
        ids = self.committed().select(F.col("attempt_id").alias("load_id"))
        return table.join(ids, "load_id", "left_semi")


def incremental_load_games(wh: Warehouse, moves: DataFrame, stop_after: int | None = None) -> int:
    """Load the staged log one load at a time, oldest first, committing each.

    The pending part of the log is first laid out by load (one folder per
    load), so each step reads only its own load. A step validates its load
    and writes the load's prepared and error rows in one write under a fresh
    attempt id; appending the commit row then makes them visible together.
    Loads at or before the last committed one are skipped, so a stopped run
    resumes with the next load and a re-run with no new load does nothing.
    `stop_after` ends the run after that many loads (to exercise restarts).
    Returns the number of loads committed by this run.
    """
    apply_job_conf(wh.spark)
    spark = wh.spark
    commits = LoadCommits(wh)
    last = commits.last_committed()
    pending = moves.select(*MOVE_COLUMNS)
    if last is not None:
        pending = pending.filter(F.col("create_timestamp") > F.lit(last))
    layout = f"{commits.base}/pending-{new_load_id('layout')}"
    key = F.date_format("create_timestamp", "yyyyMMddHHmmssSSSSSS")
    spread = F.pmod(F.xxhash64("game_id", "move_number"), F.lit(LOAD_FILES))  # a load is never a single task's work
    pending.withColumn("load_key", key).repartition("load_key", spread).write.partitionBy("load_key").parquet(layout)
    layout_schema = pending.schema.add("load_key", T.StringType())
    by_load = spark.read.schema(layout_schema).parquet(layout)
    # One row per load: the list of pending load times is small.
    todo = [tuple(r) for r in by_load.select("load_key", "create_timestamp").distinct().orderBy("create_timestamp").collect()]
    done = 0
    for load_key, ts in todo:
        if stop_after is not None and done >= stop_after:
            break
        attempt = new_load_id("games")
        one = by_load.filter(F.col("load_key") == load_key).select(*MOVE_COLUMNS)
        marked = quality.mark_moves(one)
        marked.withColumn("load_id", F.lit(attempt)).write.parquet(f"{commits.rows}/attempt={attempt}")
        commits.commit(ts, attempt)
        done += 1
    return done


def incremental_outputs(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """(prepared, error) rows of committed loads."""
    commits = LoadCommits(wh)
    if path_exists(wh.spark, commits.rows):
        rows = wh.spark.read.parquet(commits.rows).drop("attempt")
    else:
        nothing = wh.spark.createDataFrame([], GAME_MOVES_SCHEMA)
        rows = quality.mark_moves(nothing).withColumn("load_id", F.lit(""))
    visible = commits.visible(rows)
    return quality.typed_moves(visible).drop("load_id"), quality.rejected_moves(visible).drop("load_id")


# Games from raw CSV extracts ------------------------------------------------------


def load_games_from_files(wh: Warehouse, extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse extracts, validate each file as one load, quarantine and publish.

    Each file is its own load: its rows carry the load id `<batch>/<extract_id>`
    and its fetch time as `create_timestamp`, and are validated per (file,
    game). A malformed file publishes nothing and is reported. Returns (the
    published rows of this batch with their `extract_id`, the failed files).
    """
    apply_job_conf(wh.spark)
    wh.create()
    rows, failures = parse_extracts(extracts.select("extract_id", "body", "fetched_ts"))
    batch = new_load_id("files")
    moves = rows.select(
        "extract_id",
        *[c for c in MOVE_COLUMNS if c != "create_timestamp"],
        F.col("fetched_ts").alias("create_timestamp"),
    )
    marked = quality.mark_moves(moves, ("extract_id", "game_id")).withColumnRenamed("passed", FLAG)
    marked = marked.withColumn("load_id", F.concat(F.lit(batch + "/"), F.col("extract_id").cast("string")))
    wh.append("stage.game_data", marked)
    staged = wh.table("stage.game_data").filter(F.col("load_id").startswith(batch + "/"))
    route_games(wh, staged, "append")
    report_failures(failures, f"{wh.root}/failed_files/{batch}")
    wh.empty("stage.game_data")
    published = wh.table("prepared.game_data").filter(F.col("load_id").startswith(batch + "/"))
    extract_id = F.element_at(F.split("load_id", "/"), -1).cast("bigint")
    return published.select(extract_id.alias("extract_id"), *MOVE_COLUMNS), failures


def report_failures(failures: DataFrame, path: str) -> DataFrame:
    """Write the failed files of a batch as a table and log how many there are."""
    failures.write.parquet(path)
    report = failures.sparkSession.read.schema(failures.schema).parquet(path)
    count = report.count()
    if count:
        log.warning("%d files failed and loaded nothing; see %s", count, path)
    return report


# Moves judged again ----------------------------------------------------------------


def recover_quarantined_games(wh: Warehouse) -> DataFrame:
    """Publish quarantined rows whose game passes once all its loads are judged together.

    A conclusion that arrives alone fails its own load, since one player is no game.
    Here the published and quarantined rows of each such game form one group. The
    recovered rows get a new load id and leave the error table.
    Returns the recovered rows.
    """
    apply_job_conf(wh.spark)
    wh.create()
    marked = cut_lineage(quality.rejudge_rejected(published_moves(wh), wh.table("error.game_data")))
    batch = new_load_id("recovered")
    good = quality.typed_moves(marked.drop("load_id")).withColumn("load_id", F.lit(batch))
    wh.move_rows("error.game_data", "prepared.game_data", good, quality.rejected_moves(marked), batch)
    return wh.table("prepared.game_data").filter(F.col("load_id") == batch).select(*MOVE_COLUMNS)


def repair_quarantined_moves(wh: Warehouse) -> DataFrame:
    """Publish quarantined games that pass once their badly written values are mended.

    Mended rows are judged per load and game, as when they came. Games that still fail,
    and rows without a game id, stay in quarantine exactly as staged. Returns the
    published rows, with `repaired` telling which of them had a value mended.
    """
    apply_job_conf(wh.spark)
    wh.create()
    marked = cut_lineage(quality.mark_moves(repair.mend_moves(wh.table("error.game_data"))))
    batch = new_load_id("repaired")
    good = quality.typed_moves(marked.drop("load_id", "staged")).withColumn("load_id", F.lit(batch))
    wh.move_rows("error.game_data", "prepared.game_data", good, repair.as_staged(quality.rejected_moves(marked)), batch)
    return good.select(*MOVE_COLUMNS, "repaired")


# Players -----------------------------------------------------------------------


def stage_players(wh: Warehouse, pages: DataFrame, load_id: str) -> DataFrame:
    """Stage pages, explode and flag their elements; returns the staged elements."""
    wh.stage("stage.player_blobs", pages.select("page_no", "player_blob", "create_timestamp").withColumn(
        "load_id", F.lit(load_id)), load_id)
    blobs = wh.table("stage.player_blobs").filter(F.col("load_id") == load_id)
    elements = player_ops.element_verdicts(player_ops.explode_pages(blobs))
    staged = elements.select(
        "page_no",
        F.col("position").cast("int").alias("position"),
        "player_id",
        F.to_json("element").alias("details"),
        "create_timestamp",
        F.col("passed").alias(FLAG),
        F.lit(load_id).alias("load_id"),
    )
    wh.stage("stage.player_info", staged, load_id)
    return wh.table("stage.player_info").filter(F.col("load_id") == load_id)


def published_profiles(staged: DataFrame) -> DataFrame:
    """Accepted staged elements as published: the profile unwrapped, with its place in the feed."""
    profile = F.try_variant_get(F.parse_json("details"), "$.data", "variant")
    return staged.filter(F.col(FLAG)).select(
        "player_id", json_text(profile).alias("details"), "create_timestamp", "page_no", "position", "load_id"
    )


def clear_staged_players(wh: Warehouse) -> None:
    wh.empty("stage.player_info")
    wh.empty("stage.player_blobs")


def route_players(wh: Warehouse, staged: DataFrame, mode: str, once: str | None = None) -> None:
    """Quarantine rejected elements whole; publish accepted profiles unwrapped."""
    wh.append("error.player_info", staged.filter(~F.col(FLAG)).select(*PLAYER_COLUMNS, "load_id"), once)
    good = published_profiles(staged)
    if mode == "replace":
        newest = staged.agg(F.max("create_timestamp")).first()[0]
        wh.replace("prepared.player_info", good.filter(F.col("create_timestamp") == F.lit(newest)))
    elif mode == "append":
        wh.append("prepared.player_info", good, once)
    else:
        raise ValueError(f"unknown load mode {mode!r}")


def load_players(
    wh: Warehouse,
    pages: DataFrame,
    mode: str = "append",
    load_id: str | None = None,
    retain_staging: bool = False,
) -> LoadMetrics:
    """Stage, explode, validate, quarantine and publish profile pages."""
    apply_job_conf(wh.spark)
    wh.create()
    once = load_id
    load_id = load_id or new_load_id("players")
    staged = stage_players(wh, pages, load_id)
    route_players(wh, staged, mode, once)
    per_load = staged.groupBy("create_timestamp").agg(
        F.count(F.lit(1)).alias("staged"), F.count_if(~F.col(FLAG)).alias("rejected")
    )
    _warn_rejects("players", per_load.orderBy("create_timestamp"))
    totals = _totals("players", load_id, staged)
    if not retain_staging:
        clear_staged_players(wh)
    return totals


def load_players_from_files(wh: Warehouse, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load JSON profile files (`document_id`, `body`, `fetched_ts`), each as one load.

    A body that is not exactly one JSON array fails its whole file, which then
    publishes and quarantines nothing. Returns (the published records of this batch
    with `document_id` and `position`, the failed files).
    """
    apply_job_conf(wh.spark)
    wh.create()
    batch = new_load_id("documents")
    whole = F.coalesce(is_json_array(F.col("body")), F.lit(False))
    report = report_failures(
        documents.filter(~whole).select("document_id", "fetched_ts"), f"{wh.root}/failed_files/{batch}"
    )
    pages = documents.filter(whole).select(
        F.col("document_id").alias("page_no"), F.col("body").alias("player_blob"),
        F.col("fetched_ts").alias("create_timestamp"),
    )
    load_players(wh, pages, load_id=batch)
    published = wh.table("prepared.player_info").filter(F.col("load_id") == batch)
    return published.select(F.col("page_no").alias("document_id"), "position", *PLAYER_COLUMNS), report


def published_players(wh: Warehouse) -> DataFrame:
    return wh.table("prepared.player_info").select(*PLAYER_COLUMNS)


def quarantined_players(wh: Warehouse) -> DataFrame:
    return wh.table("error.player_info").select(*PLAYER_COLUMNS)


PROFILE_TABLES = ("stage.player_blobs", "stage.player_info", "prepared.player_info", "error.player_info")


def erase_players(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase every record of the players in `requests` (`player_id`) from the warehouse.

    Staged pages lose these players' elements; the other tables lose their rows. The
    snapshots from before are deleted too, unless another run made them: these are
    logged, since only an operator may remove them. Returns the records erased and
    left per table; pages count by their elements.
    """
    apply_job_conf(wh.spark)
    wh.create()
    players = cut_lineage(requests.select(F.col("player_id").cast("string")).filter("player_id IS NOT NULL").distinct())
    counts = []
    for table in PROFILE_TABLES:
        count = erasure.count_elements if table == "stage.player_blobs" else DataFrame.count
        erase = erasure.erase_from_pages if table == "stage.player_blobs" else erasure.erase_rows
        before = count(wh.table(table))
        wh.replace(table, erase(wh.table(table), players))
        left = count(wh.table(table))
        counts.append((table, before - left, left))
    wh.forget_snapshots(PROFILE_TABLES)
    return wh.spark.createDataFrame(counts, "table_name STRING, erased BIGINT, kept BIGINT")


# Full refresh --------------------------------------------------------------------


def load_all(wh: Warehouse, moves: DataFrame, pages: DataFrame, retain_staging: bool = False) -> DataFrame:
    """Reload both feeds as complete snapshots, games first, each committed on its own.

    Games are validated per game across all loads. The players load starts
    only after the games snapshot is published; if it fails, the new games
    stay published. Returns one metrics row per feed.
    """
    games = _load_snapshot_games(wh, moves, retain_staging)
    players = _load_snapshot_players(wh, pages, retain_staging)
    wh.publish_views()
    rows = [(m.feed, m.staged_rows, m.accepted_rows, m.rejected_rows) for m in (games, players)]
    return wh.spark.createDataFrame(rows, "feed STRING, staged_rows BIGINT, accepted_rows BIGINT, rejected_rows BIGINT")


def _load_snapshot_games(wh: Warehouse, moves: DataFrame, retain_staging: bool = False) -> LoadMetrics:
    """Full refresh of games: validate by game across loads, replace with every accepted row."""
    apply_job_conf(wh.spark)
    wh.create()
    load_id = new_load_id("games")
    staged = stage_games(wh, moves, load_id, quality.SNAPSHOT_KEYS)
    wh.append("error.game_data", staged.filter(~F.col(FLAG)).select(*MOVE_COLUMNS, "load_id"))
    good = staged.filter(F.col(FLAG)).select(
        "game_id",
        "player_id",
        text_to_int(F.col("move_number")).alias("move_number"),
        text_to_int(F.col("column_no")).alias("column_no"),
        "result",
        "create_timestamp",
        "load_id",
    )
    wh.replace("prepared.game_data", good)
    _warn_rejects("games", staged.agg(F.lit("snapshot"), F.count(F.lit(1)), F.count_if(~F.col(FLAG))))
    totals = _totals("games", load_id, staged)
    if not retain_staging:
        wh.empty("stage.game_data")
    return totals


def _load_snapshot_players(wh: Warehouse, pages: DataFrame, retain_staging: bool = False) -> LoadMetrics:
    """Full refresh of players: every accepted element of every page replaces the table."""
    load_id = new_load_id("players")
    staged = stage_players(wh, pages, load_id)
    wh.append("error.player_info", staged.filter(~F.col(FLAG)).select(*PLAYER_COLUMNS, "load_id"))
    wh.replace("prepared.player_info", published_profiles(staged))
    _warn_rejects("players", staged.agg(F.lit("snapshot"), F.count(F.lit(1)), F.count_if(~F.col(FLAG))))
    totals = _totals("players", load_id, staged)
    if not retain_staging:
        clear_staged_players(wh)
    return totals


def full_refresh_games(wh: Warehouse, moves: DataFrame) -> LoadMetrics:
    """Treat the whole staged log as one snapshot and replace the prepared moves."""
    return _load_snapshot_games(wh, moves)


def open_session_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse handle with its objects created."""
    apply_job_conf(spark)
    wh = Warehouse(spark, root)
    wh.create()
    return wh
