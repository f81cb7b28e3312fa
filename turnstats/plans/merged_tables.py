"""Tables that each new load is merged into: profiles, their history, and distinct moves.

Loads are taken in time order, a few at a time, and every step reads only its own loads
and the table so far. The result does not depend on how many loads a step takes.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.operators import board, profiles
from turnstats.session import scratch_path, written_table

FEEDS_AT_ONCE = 13  # a quarter of weekly profile feeds
LOADS_AT_ONCE = 60  # two months of daily move loads


def in_load_order(rows: DataFrame, loads: DataFrame, at_once: int) -> Iterator[DataFrame]:
    """The rows of `at_once` loads after the other; one part without rows if there are no loads."""
    times = [r[0] for r in loads.select("create_timestamp").distinct().orderBy("create_timestamp").collect()]  # one a load
    if not times:
        yield rows
    for start in range(0, len(times), at_once):
        some = times[start : start + at_once]
        yield rows.filter(F.col("create_timestamp").between(some[0], some[-1]))


def current_profiles(records: DataFrame, pages: DataFrame, at_once: int = FEEDS_AT_ONCE) -> DataFrame:
    """The keyed table of current profiles, after merging the records of every feed load."""
    table = None
    for load in in_load_order(records, pages, at_once):
        latest = profiles.latest_profiles(load)
        table = written_table(latest if table is None else profiles.merge_profiles(table, latest), "current-profiles")
    return table


def profile_history(records: DataFrame, pages: DataFrame, at_once: int = FEEDS_AT_ONCE) -> DataFrame:
    """The history of profile versions, after merging the records of every feed load."""
    table = None
    for load in in_load_order(records, pages, at_once):
        table = written_table(profiles.merge_profile_history(table, load), "profile-history")
    return table


def distinct_moves(accepted: DataFrame, staged: DataFrame, at_once: int = LOADS_AT_ONCE) -> DataFrame:
    """Each accepted move once with its earliest load. A load only adds rows: moves that
    the table already has came earlier, so what is written is never written again."""
    spark, parts = accepted.sparkSession, []
    for load in in_load_order(accepted, staged, at_once):
        moves = board.unseen_moves(spark.read.parquet(*parts), load) if parts else board.dedup_moves(load)
        path = scratch_path(spark, "distinct-moves")
        moves.write.parquet(path)
        parts.append(path)
    return spark.read.parquet(*parts)
