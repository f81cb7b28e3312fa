"""Staged input tables, read with fixed schemas.

Every table is Parquet. Reading with an explicit schema keeps ids as text
(`7` and `07` stay different players) and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turnstats.session import table_path

MOVE_TEXT_COLUMNS = ["game_id", "player_id", "move_number", "column_no", "result"]

GAME_MOVES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in MOVE_TEXT_COLUMNS]
    + [T.StructField("create_timestamp", T.TimestampType())]
)

PLAYER_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_no", T.LongType()),
        T.StructField("player_blob", T.StringType()),
        T.StructField("create_timestamp", T.TimestampType()),
    ]
)

MOVE_EXTRACTS_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_ts", T.TimestampType()),
    ]
)


PROFILE_DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("document_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_ts", T.TimestampType()),
    ]
)


def read_game_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged move log: five text fields and the load time of each row."""
    return spark.read.schema(GAME_MOVES_SCHEMA).parquet(table_path(data_dir, "game_moves"))


def read_player_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged profile pages: one JSON array body per fetched page."""
    return spark.read.schema(PLAYER_PAGES_SCHEMA).parquet(table_path(data_dir, "player_pages"))


def read_move_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV move extracts, one row per downloaded file."""
    return spark.read.schema(MOVE_EXTRACTS_SCHEMA).parquet(table_path(data_dir, "move_extracts"))


def read_profile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON profile files, one row per downloaded file."""
    return spark.read.schema(PROFILE_DOCUMENTS_SCHEMA).parquet(table_path(data_dir, "profile_documents"))
