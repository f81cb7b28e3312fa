"""Load jobs over the staged tables in `data_dir`, each run in a new warehouse.

Each function takes `(spark, data_dir)`, runs the load end to end into a
fresh warehouse folder under the session's shared folder
(`spark.checkpoint.dir`), and returns what the load published, read back
from the warehouse tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstats.plans import loads
from turnstats.plans.warehouse import Warehouse
from turnstats.session import apply_job_conf, scratch_path, table_path
from turnstats.sources.moves_csv import parse_extracts
from turnstats.sources.tables import read_game_moves, read_move_extracts, read_player_pages, read_profile_documents


def _warehouse(spark: SparkSession) -> Warehouse:
    apply_job_conf(spark)
    root = scratch_path(spark, "warehouse")
    return Warehouse(spark, root, prefix=root.rsplit("/", 1)[-1].replace("-", "_") + "_")


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every load of the staged move log; the published moves."""
    wh = _warehouse(spark)
    loads.load_games(wh, read_game_moves(spark, data_dir), mode="append")
    return loads.published_moves(wh)


def load_games_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace-mode games load: only the newest load's accepted rows stay published."""
    wh = _warehouse(spark)
    loads.load_games(wh, read_game_moves(spark, data_dir), mode="replace")
    return loads.published_moves(wh)


def full_refresh_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole move log validated game by game as one snapshot; the published moves."""
    wh = _warehouse(spark)
    loads.full_refresh_games(wh, read_game_moves(spark, data_dir))
    return loads.published_moves(wh)


def incremental_load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load by load with commits; the committed prepared moves."""
    wh = _warehouse(spark)
    loads.incremental_load_games(wh, read_game_moves(spark, data_dir))
    prepared, _ = loads.incremental_outputs(wh)
    return prepared


def load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every page of the profile feed; the published profiles."""
    wh = _warehouse(spark)
    loads.load_players(wh, read_player_pages(spark, data_dir), mode="append")
    return loads.published_players(wh)


def load_players_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace-mode players load: only the newest feed load's accepted records stay."""
    wh = _warehouse(spark)
    loads.load_players(wh, read_player_pages(spark, data_dir), mode="replace")
    return loads.published_players(wh)


def load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of both feeds; one metrics row per feed."""
    wh = _warehouse(spark)
    return loads.load_all(wh, read_game_moves(spark, data_dir), read_player_pages(spark, data_dir))


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers, tables and views for the feeds in `data_dir`; one row per object."""
    wh = _warehouse(spark)
    feeds = {
        "stage.game_data": spark.read.parquet(table_path(data_dir, "game_moves")),
        "stage.player_blobs": spark.read.parquet(table_path(data_dir, "player_pages")),
    }
    return wh.create(feeds)


def retain_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stage tables hold after both loads, cleared (the default) and kept."""
    counts = []
    for retain in (False, True):
        wh = _warehouse(spark)
        loads.load_games(wh, read_game_moves(spark, data_dir), retain_staging=retain)
        loads.load_players(wh, read_player_pages(spark, data_dir), retain_staging=retain)
        for table in ("stage.game_data", "stage.player_blobs", "stage.player_info"):
            staged = wh.table(table)
            passed = F.count_if(loads.FLAG) if loads.FLAG in staged.columns else F.lit(None).cast("bigint")
            counts.append(staged.agg(F.count(F.lit(1)).alias("row_count"), passed.alias("passed_rows")).select(
                F.lit(retain).alias("retain_staging"), F.lit(table).alias("table_name"), "row_count", "passed_rows"))
    return reduce(DataFrame.unionAll, counts)


def recover_quarantined_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every move, then judge quarantined games over all their loads; the recovered rows."""
    wh = _warehouse(spark)
    loads.load_games(wh, read_game_moves(spark, data_dir))
    return loads.recover_quarantined_games(wh)


def repair_quarantined_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every move, then mend badly written values in quarantine; the rows this publishes."""
    wh = _warehouse(spark)
    loads.load_games(wh, read_game_moves(spark, data_dir))
    return loads.repair_quarantined_moves(wh)


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything, then empty every table; one row per table with its count."""
    wh = _warehouse(spark)
    loads.load_all(wh, read_game_moves(spark, data_dir), read_player_pages(spark, data_dir))
    return wh.reset()


def read_moves_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed text rows of every well-formed CSV extract; the failed files are reported."""
    apply_job_conf(spark)
    rows, failures = parse_extracts(read_move_extracts(spark, data_dir).select("extract_id", "body"))
    loads.report_failures(failures, scratch_path(spark, "failed-extracts"))
    return rows


def load_games_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV extracts, one load per file; the published rows with their file."""
    wh = _warehouse(spark)
    published, _ = loads.load_games_from_files(wh, read_move_extracts(spark, data_dir))
    return published.select(
        "extract_id", "game_id", "player_id", "move_number", "column_no", "result", "create_timestamp"
    )


def load_players_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON profile files, one load per file; the published profiles with their place."""
    published, _ = loads.load_players_from_files(_warehouse(spark), read_profile_documents(spark, data_dir))
    return published
