"""A model of the first player's chances from the opening moves.

Features are the columns of the first `depth` moves, one-hot encoded; the
label is whether the first player won a decided game. Training and scoring
run as Spark ML jobs; the held-out split is a hash of `game_id`, so it is
stable across runs and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstats.operators.board import _opening_moves

OPENING_DEPTH = 4
HOLDOUT_BUCKETS = 5  # one game in five is held out


def opening_features(dedup: DataFrame, decided: DataFrame, depth: int = OPENING_DEPTH) -> DataFrame:
    """Decided games with their opening columns and the label `first_player_won`."""
    openings = _opening_moves(dedup, depth)
    games = openings.join(decided.select("game_id", "result", "winner"), "game_id")
    cols = [f"col_{m}" for m in range(1, depth + 1)]
    valid = F.lit(True)
    for c in cols:
        valid = valid & F.col(c).between(0, 4)
    held_out = F.pmod(F.xxhash64("game_id"), F.lit(HOLDOUT_BUCKETS)) == 0
    return games.filter(valid).select(
        "game_id",
        *cols,
        (F.col("winner") == F.col("first_player")).cast("double").alias("first_player_won"),
        held_out.alias("held_out"),
    ).na.fill({"first_player_won": 0.0})


def fit_and_score(features: DataFrame, depth: int = OPENING_DEPTH) -> DataFrame:
    """Train on the training split and score the held-out games.

    Returns `game_id`, `first_player_won`, `predicted`, `probability`
    (of a first-player win) for every held-out game.
    """
    cols = [f"col_{m}" for m in range(1, depth + 1)]
    encoder = OneHotEncoder(inputCols=cols, outputCols=[f"{c}_vec" for c in cols], dropLast=False,
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in cols], outputCol="features")
    learner = LogisticRegression(featuresCol="features", labelCol="first_player_won", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[encoder, assembler, learner]).fit(features.filter(~F.col("held_out")))
    scored = model.transform(features.filter(F.col("held_out")))
    return scored.select(
        "game_id",
        "first_player_won",
        F.col("prediction").alias("predicted"),
        vector_to_array("probability")[1].alias("probability"),
    )
