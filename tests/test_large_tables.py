"""Plans that keep memory, shuffles and the driver's share bounded on large tables."""

import pyarrow as pa
from pyspark.sql import functions as F

from tests.fixtures import LOAD_TS, moves_df
from turnstats.operators import board, estimates, networks
from turnstats.plans import analytics
from turnstats.session import tables_by_key


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rounds_of_cores_send_no_table_to_all_tasks(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "a")], "player_id STRING, other STRING")
    linked = spark.createDataFrame([("a", 1, 1), ("b", 1, 1)], "player_id STRING, links BIGINT, core BIGINT")
    lowered = networks._lowered_cores(links, linked)
    assert "Broadcast" not in _plan(lowered)
    assert {tuple(r) for r in lowered.collect()} == {("a", 1, 1, False), ("b", 1, 1, False)}


def test_equal_rows_meet_before_they_are_counted(spark):
    plan = _plan(board.duplicate_move_rows(moves_df(spark)))
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange"), plan


def test_training_reads_stored_openings(spark, sf0001):
    assert "Exchange" not in _plan(analytics.outcome_from_opening_model(spark, sf0001))


def test_only_unfinished_games_are_counted(spark):
    made_up = [
        ("1", "a", 1, 2, ""), ("1", "b", 2, 2, "win"),  # finished
        ("2", "a", 1, 2, ""), ("2", "b", 2, 3, None), ("2", "b", 2, 3, None),  # no conclusion
        ("3", None, None, 1, ""), ("3", "b", 4, 1, "draw"),  # no opening
    ]
    moves = spark.createDataFrame(
        [(*row, LOAD_TS) for row in made_up],
        "game_id STRING, player_id STRING, move_number INT, column_no INT, result STRING, create_timestamp TIMESTAMP",
    )
    found = board.unfinished_games(moves.repartition("game_id"))
    whole_log = _plan(found).split("Window", 1)[1]
    assert whole_log.count("Exchange") == 1 and "Aggregate" not in whole_log, whole_log
    assert {tuple(r)[:4] for r in found.collect()} == {("2", 2, 2, 2), ("3", 1, 4, 1)}


def test_players_meet_their_profiles_once(spark):
    pairs = spark.createDataFrame([("1", "a"), ("2", "a"), ("2", None)], "game_id STRING, player_id STRING")
    details = spark.createDataFrame([("a", "PT"), ("b", "JP")], "player_id STRING, nationality STRING")
    found = estimates.approx_distinct_players(pairs, details)
    plan = _plan(found)
    assert "HashAggregate(keys=[player_id" in plan[plan.index("Join") :], plan
    assert [tuple(r) for r in found.collect()] == [("PT", 1.0)]


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    texts = spark.range(0, 200, 1, 1).selectExpr("repeat(cast(id % 10 AS STRING), 100000) AS text")
    assert max(r.n for r in texts.mapInArrow(sizes, "n long").collect()) < 8 << 20


def test_tables_kept_by_key_join_without_moving_rows(spark):
    rows = spark.range(100).select(F.col("id").alias("player"), (F.col("id") * 2).alias("n"))
    with tables_by_key(spark, "player") as keep:
        joined = keep(rows).hint("merge").join(keep(rows.withColumnRenamed("n", "m")), "player")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.filter("n = m").count() == 100
