"""The warehouse: four layers of Parquet tables and the reporting views.

Layers are catalog databases: `stage` (raw rows with their quality flag),
`prepared` (accepted, typed), `error` (rejected, unchanged) and `reporting`
(views). Each table lives in a folder of its own under the warehouse root.

Replacing a table never rewrites files in place. A replacement is written to
a new folder and the table is switched to it with `ALTER TABLE ... SET
LOCATION`, one catalog change; if the write fails, the table still points
at the previous, complete folder. Appends add files to the current folder.
Emptying a table is a switch to a new empty folder. Earlier snapshots stay
readable until an operator removes them; only `forget_snapshots`, for rows that
must leave the warehouse for good, deletes any.

Rows move from one table to another with `move_rows`. Both tables' new rows are
written first and one log entry decides the move; a move that stopped after it is
completed by the next `create`, so no row is lost or kept twice.

The current folder of every table is recorded in a small location log
(`<root>/_locations`), so a new session finds the published data again.

Databases belong to the whole catalog. Warehouses that share a catalog each take
a `prefix` for their databases; a table that another warehouse holds is never
pointed elsewhere.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstats.plans import reporting_views
from turnstats.session import path_exists, qualified_path

log = logging.getLogger("turnstats.warehouse")

LAYERS = ("stage", "prepared", "error", "reporting")

_S = "STRING"
TABLES: dict[str, str] = {
    "stage.game_data": (
        f"game_id {_S}, player_id {_S}, move_number {_S}, column_no {_S}, result {_S}, "
        "create_timestamp TIMESTAMP, passed_data_quality_check BOOLEAN, load_id STRING"
    ),
    "stage.player_blobs": "page_no BIGINT, player_blob STRING, create_timestamp TIMESTAMP, load_id STRING",
    "stage.player_info": (
        "page_no BIGINT, position INT, player_id STRING, details STRING, create_timestamp TIMESTAMP, "
        "passed_data_quality_check BOOLEAN, load_id STRING"
    ),
    "prepared.game_data": (
        f"game_id {_S}, player_id {_S}, move_number INT, column_no INT, result {_S}, "
        "create_timestamp TIMESTAMP, load_id STRING"
    ),
    "prepared.player_info": (
        "player_id STRING, details STRING, create_timestamp TIMESTAMP, page_no BIGINT, position INT, load_id STRING"
    ),
    "error.game_data": (
        f"game_id {_S}, player_id {_S}, move_number {_S}, column_no {_S}, result {_S}, "
        "create_timestamp TIMESTAMP, load_id STRING"
    ),
    "error.player_info": "player_id STRING, details STRING, create_timestamp TIMESTAMP, load_id STRING",
}

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("switched_at", T.TimestampType()),
    ]
)

_FINISHED_SCHEMA = "table_name STRING, load_id STRING"
_MOVES_SCHEMA = "load_id STRING, source STRING, target STRING, kept STRING, gained STRING"


def _columns(table: str, feed: DataFrame | None) -> str:
    """Column definitions of a table; those that its feed also has take the feed's types."""
    if feed is None:
        return TABLES[table]
    given = {f.name: f.dataType.simpleString() for f in feed.schema}
    own = dict(c.strip().split(" ") for c in TABLES[table].split(","))
    return ", ".join(f"{name} {kind}" for name, kind in {**given, **{c: k for c, k in own.items() if c not in given}}.items())


def new_load_id(prefix: str = "load") -> str:
    """A unique id for one load run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Catalog objects and table folders under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._own_folders: set[str] = set()  # made by this object, so it may remove them

    def name(self, table: str) -> str:
        """Catalog name of a table or view given as `<layer>.<name>`."""
        return f"{self.prefix}{table}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    # Locations ------------------------------------------------------------------

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_locations"

    def _current_locations(self) -> dict[str, str]:
        """Latest recorded folder per table (a few rows: one per switch)."""
        if not path_exists(self.spark, self._log_path):
            return {}
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
        latest = log.groupBy("table_name").agg(F.max_by("location", "switched_at").alias("location"))
        return {r["table_name"]: r["location"] for r in latest.collect()}

    def _record(self, locations: dict[str, str]) -> None:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [(table, location, now) for table, location in locations.items()]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)

    def _fresh_location(self, table: str) -> str:
        folder = f"{self._folder(table)}/v-{uuid.uuid4().hex[:12]}"
        self._own_folders.add(qualified_path(self.spark, folder))
        return folder

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").filter("col_name = 'Location'").collect()
        return rows[0]["data_type"]

    # Objects --------------------------------------------------------------------

    def create(self, inputs: dict[str, DataFrame] | None = None) -> DataFrame:
        """Create what is missing: layers, the seven tables and the views.

        `inputs` maps stage tables to the DataFrames that feed them; a new stage
        table takes its columns from there. Existing tables keep their data, and a
        table known from the location log is re-attached to its recorded folder.
        A move of rows between tables that stopped halfway is completed.
        """
        known = self._current_locations()
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name(layer)} LOCATION '{self.root}/{layer}'")
        missing = {}
        for table in TABLES:
            if self.spark.catalog.tableExists(self.name(table)):
                self._check_owned(table)
            elif table in known:
                columns = ", ".join(
                    f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(known[table]).schema
                )
                missing[table] = (columns, known[table])
            else:
                columns = _columns(table, (inputs or {}).get(table))
                missing[table] = (columns, self._fresh_location(table))
                self._ensure_folder(missing[table][1], columns)
        fresh = {table: location for table, (_, location) in missing.items() if table not in known}
        if fresh:
            self._record(fresh)
        for table, (columns, location) in missing.items():
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING parquet LOCATION '{location}'")
        self._complete_moves()
        self.publish_views()
        return self.objects()

    def _check_owned(self, table: str) -> None:
        """Fail if the catalog's table of this name lies outside this warehouse."""
        location = qualified_path(self.spark, self.location(table))
        if not location.startswith(qualified_path(self.spark, self.root) + "/"):
            raise ValueError(f"{self.name(table)} belongs to the warehouse at {location}; choose another prefix")

    def _ensure_folder(self, location: str, columns) -> None:
        """Write an empty Parquet file so the folder exists with the schema."""
        self.spark.createDataFrame([], columns).coalesce(1).write.mode("errorifexists").parquet(location)

    def publish_views(self) -> None:
        """(Re)create the reporting views over the published tables."""
        for name, sql in reporting_views.VIEWS.items():
            own = re.sub(r"\b(prepared|reporting)\.", lambda m: self.name(m[0]), sql)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name('reporting')}.{name} AS {own}")

    def objects(self) -> DataFrame:
        """The tables and views that the catalog holds for this warehouse."""
        rows = [
            (layer, t.name, "view" if t.tableType == "VIEW" else "table")
            for layer in LAYERS
            for t in self.spark.catalog.listTables(self.name(layer))
            if not t.isTemporary
        ]
        return self.spark.createDataFrame(rows, "layer STRING, name STRING, kind STRING")

    # Writes ---------------------------------------------------------------------

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        target = self.table(table).schema
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])

    def append(self, table: str, df: DataFrame, once: str | None = None) -> None:
        """Add rows to the table's current folder.

        With `once`, a load id, nothing is added if that load's write to the table has
        finished before, so a load can be run again under its id. What a write that
        stopped halfway has left is replaced.
        """
        if once is not None:
            if (table, once) in self._finished():
                return
            self._drop_load(table, once)
        self._conform(table, df).write.mode("append").parquet(self.location(table))
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        if once is not None:
            self._finish(table, once)

    def stage(self, table: str, df: DataFrame, load_id: str) -> None:
        """Add a load's rows to a stage table, in place of any that an earlier try has left.

        Stage tables are emptied between loads, so an earlier write does not count as done.
        """
        self._drop_load(table, load_id)
        self.append(table, df)

    def _drop_load(self, table: str, load_id: str) -> None:
        rows, own = self.table(table), F.col("load_id").eqNullSafe(load_id)
        if not rows.filter(own).isEmpty():
            self.replace(table, rows.filter(~own))

    def _finished(self) -> set[tuple[str, str]]:
        """Named writes that are complete (one per table and load)."""
        path = f"{self.root}/_finished"
        if not path_exists(self.spark, path):
            return set()
        return {tuple(r) for r in self.spark.read.schema(_FINISHED_SCHEMA).parquet(path).collect()}

    def _finish(self, table: str, load_id: str) -> None:
        self._note("_finished", _FINISHED_SCHEMA, (table, load_id))

    def _note(self, name: str, schema: str, row: tuple) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def move_rows(self, source: str, target: str, gained: DataFrame, kept: DataFrame, load_id: str) -> None:
        """Add `gained` to `target` under a new load id and leave only `kept` in `source`."""
        paths = []
        for table, df in ((source, kept), (target, gained)):
            paths.append(self._fresh_location(table))
            self._conform(table, df).write.mode("errorifexists").parquet(paths[-1])
        self._note("_moves", _MOVES_SCHEMA, (load_id, source, target, *paths))
        self._complete_moves()

    def _complete_moves(self) -> None:
        """Carry out the decided moves of rows that are not finished."""
        path = f"{self.root}/_moves"
        if not path_exists(self.spark, path):
            return
        done = self._finished()
        for move in self.spark.read.schema(_MOVES_SCHEMA).parquet(path).collect():  # one row a move
            if (move.source, move.load_id) not in done:
                self.append(move.target, self.spark.read.parquet(move.gained), once=move.load_id)
                self._switch(move.source, move.kept)
                self._finish(move.source, move.load_id)

    def replace(self, table: str, df: DataFrame) -> None:
        """Write `df` to a new folder, then switch the table to it in one step."""
        location = self._fresh_location(table)
        self._conform(table, df).write.mode("errorifexists").parquet(location)
        self._switch(table, location)

    def empty(self, table: str) -> None:
        """Switch the table to a new empty folder, keeping its definition."""
        location = self._fresh_location(table)
        self._ensure_folder(location, self.table(table).schema)
        self._switch(table, location)

    def _switch(self, table: str, location: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        self._record({table: location})

    def forget_snapshots(self, tables: Sequence[str]) -> list[str]:
        """Delete the earlier snapshots of these tables, as far as this object made them.

        Folders that another run made are not touched. They are returned, and logged
        for an operator to remove.
        """
        others = []
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder(table))
            store = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            current = qualified_path(self.spark, self.location(table))
            for status in store.listStatus(path):
                folder = status.getPath().toString()
                if folder == current:
                    continue
                if folder in self._own_folders:
                    store.delete(status.getPath(), True)
                else:
                    others.append(folder)
        if others:
            log.warning("earlier snapshots that other runs made still hold the rows: %s", ", ".join(others))
        return others

    def reset(self) -> DataFrame:
        """Empty all seven tables; the views stay and read empty."""
        self.create()
        for table in TABLES:
            self.empty(table)
        self.publish_views()
        counts = [(t, self.table(t).count()) for t in TABLES]
        return self.spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")
