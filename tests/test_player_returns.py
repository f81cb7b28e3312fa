"""The model of players' return, on made-up habits and without any past to learn from."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from turnstats.operators import returns

LAST = date(2026, 6, 30)


def played(spark, habits):
    """Days of play from `{player: days before the last load}`."""
    rows = [(player, LAST - timedelta(days=ago)) for player, days in habits.items() for ago in days]
    return spark.createDataFrame(rows, "player_id STRING, day DATE")


def test_regulars_are_likelier_to_return(spark):
    habits = {f"weekly{i}": range(i % 7, 120, 7) for i in range(30)}
    habits |= {f"gone{i}": range(90 + i % 20, 120, 3) for i in range(30)}
    habits["new"] = [5]
    got = returns.player_returns(played(spark, habits), LAST)
    by_kind = {r.kind: r for r in got.groupBy(F.regexp_replace("player_id", "[0-9]", "").alias("kind")).agg(
        F.min("probability").alias("low"), F.max("probability").alias("high"),
        F.min("returned").alias("all"), F.max("returned").alias("any"), F.count("*").alias("n")).collect()}
    assert set(by_kind) == {"weekly", "gone"} and by_kind["weekly"].n == by_kind["gone"].n == 30
    assert by_kind["weekly"]["all"] and not by_kind["gone"]["any"]
    assert by_kind["weekly"].low > 0.9 and by_kind["gone"].high < 0.1


def test_later_days_do_not_change_a_probability(spark):
    habits = {"a": [30, 60, 80], "b": [29, 58], "c": [70, 90], "d": [40, 61]}
    before = {r.player_id: r.probability for r in returns.player_returns(played(spark, habits), LAST).collect()}
    after = returns.player_returns(played(spark, habits | {"a": [2, *habits["a"]], "e": [1]}), LAST).collect()
    assert {r.player_id for r in after} == set(before)
    assert all(abs(r.probability - before[r.player_id]) < 1e-9 for r in after)
    assert [r.player_id for r in after if r.returned] == ["a"]


def test_nothing_to_learn_from(spark):
    got = returns.player_returns(played(spark, {"a": [30, 3], "b": [28]}), LAST).collect()
    assert sorted(map(tuple, got)) == [("a", 0.5, True), ("b", 0.5, False)]
    assert returns.player_returns(played(spark, {"a": [1]}).limit(0), None).count() == 0
