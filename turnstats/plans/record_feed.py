"""Player records that are kept current from new loads alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstats.operators import quality, record_changes
from turnstats.session import apply_job_conf, scratch_path, written_table
from turnstats.sources.tables import read_game_moves

LOADS_AT_ONCE = 30


class RecordFeed:
    """The stored records, the facts they rest on, and the log of what each load changed.

    `take` gets the staged rows of one or more new loads, later than all before. Rows of
    earlier loads are not read again.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.records: DataFrame | None = None
        self._facts: list[str] = []
        self._changes: list[str] = []

    def _stored(self, df: DataFrame, name: str) -> str:
        path = scratch_path(self.spark, name)
        df.write.parquet(path)
        return path

    def take(self, staged: DataFrame) -> DataFrame:
        """Bring the records up to date, and return what the loads changed."""
        known = self.spark.read.parquet(*self._facts) if self._facts else None
        facts = record_changes.game_facts(quality.accepted_moves(staged))
        fresh = self._stored(record_changes.new_facts(facts, known), "game-facts")
        changes = self._stored(record_changes.record_changes(self.spark.read.parquet(fresh), known), "record-changes")
        self.records = written_table(record_changes.apply_changes(self.records, self.spark.read.parquet(changes)), "player-records")
        self._facts.append(fresh)
        self._changes.append(changes)
        return self.spark.read.parquet(changes)

    def changes(self) -> DataFrame:
        """What every load so far has changed."""
        return self.spark.read.parquet(*self._changes)


def records_by_delta(spark: SparkSession, data_dir: str, loads_at_once: int = LOADS_AT_ONCE) -> DataFrame:
    """What each load changed in the players' records, its loads taken in time order."""
    apply_job_conf(spark)
    staged, feed = read_game_moves(spark, data_dir), RecordFeed(spark)
    times = [r[0] for r in staged.select("create_timestamp").distinct().orderBy("create_timestamp").collect()]  # one a load
    if not times:
        feed.take(staged)
    for start in range(0, len(times), loads_at_once):
        some = times[start : start + loads_at_once]
        feed.take(staged.filter(F.col("create_timestamp").between(some[0], some[-1])))
    return feed.changes()
