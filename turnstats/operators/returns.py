"""Which players will play again: a model of players' habits.

Players are described by when they played up to a day, and labelled by whether they
played in the weeks after it. The model learns from the latest earlier day whose
following weeks are over, since habits change over the months, and then scores all
players as of the day asked for. So nothing after that day is ever used to predict it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 28
FEATURES = ("recency", "weeks_away", "regularity", "experience", "recent")


def active_days(accepted: DataFrame) -> DataFrame:
    """One row per player and day of play."""
    return accepted.filter(F.col("player_id").isNotNull()).select("player_id", F.to_date("create_timestamp").alias("day")).distinct()


def habits(days: DataFrame, as_of: date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Players active by `as_of`: how they played until then, and `returned`, whether they
    played in the `horizon` days after it."""
    past = F.col("day") <= F.lit(as_of)
    ago = F.datediff(F.lit(as_of), F.col("day"))
    found = days.filter(F.col("day") <= F.lit(as_of + timedelta(days=horizon))).groupBy("player_id").agg(
        F.min(F.when(past, ago)).alias("away"),
        F.max(F.when(past, ago)).alias("known"),
        F.count_if(past).alias("days"),
        F.count_if(past & (ago < horizon)).alias("latest"),
        F.max(~past).alias("returned"),
    )
    return found.filter("days > 0").select(
        "player_id",
        F.log1p("away").alias("recency"),
        (F.col("away") / 7).alias("weeks_away"),
        F.log1p(F.col("days") / (F.col("known") + horizon)).alias("regularity"),
        F.log1p("days").alias("experience"),
        F.log1p("latest").alias("recent"),
        "returned",
    )


def player_returns(days: DataFrame, last_day: date | None, horizon: int = HORIZON_DAYS) -> DataFrame:
    """`player_id`, `probability` and `returned` of the players active `horizon` days before `last_day`.

    With no earlier day to learn from, every probability is 0.5; with no `last_day`,
    which means no data, there are no rows.
    """
    as_of = (last_day or date(1970, 1, 1)) - timedelta(days=horizon)
    asked = habits(days, as_of, horizon)
    lessons = habits(days, as_of - timedelta(days=horizon), horizon).withColumn("label", F.col("returned").cast("double"))
    if lessons.isEmpty():
        return asked.select("player_id", F.lit(0.5).alias("probability"), "returned")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]
    scored = Pipeline(stages=stages).fit(lessons).transform(asked)
    return scored.select("player_id", vector_to_array("probability")[1].alias("probability"), "returned")
