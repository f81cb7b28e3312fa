"""Estimates stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from turnstats.plans import analytics, reports
from turnstats.plans.inputs import Games, Players


def test_distinct_players_within_five_percent(spark, sf001):
    est = {r.nationality: r.players for r in analytics.approx_distinct_players_by_nationality(spark, sf001).collect()}
    g, p = Games(spark, sf001), Players(spark, sf001)
    exact = (
        g.pairs.filter(F.col("player_id").isNotNull()).join(p.details.select("player_id", "nationality"), "player_id")
        .groupBy("nationality").agg(F.count_distinct("player_id").alias("n")).collect()
    )
    assert set(est) == {r.nationality for r in exact}
    for r in exact:
        assert abs(est[r.nationality] - r.n) <= 0.05 * r.n


def test_length_quantiles_rank_error(spark, sf001):
    lengths = sorted(r.total_moves for r in Games(spark, sf001).decided.collect() if r.total_moves is not None)
    n = len(lengths)
    for r in analytics.approx_game_length_quantiles(spark, sf001).collect():
        below = sum(1 for x in lengths if x < r.total_moves) / n
        at_most = sum(1 for x in lengths if x <= r.total_moves) / n
        assert below <= r.q + 0.01 and at_most >= r.q - 0.01


def test_opening_share_within_one_point(spark, sf001):
    exact = {r.initial_column: float(r.percent_of_total) for r in reports.winning_initial_column(spark, sf001).collect()}
    est = {r.initial_column: r.percent_estimate for r in analytics.approx_opening_share(spark, sf001).collect()}
    for col, pct in exact.items():
        if pct >= 1:
            assert abs(est[col] - pct) <= 1.0


def test_top_players_exact_counts(spark, sf001):
    top = analytics.approx_top_players(spark, sf001).collect()
    acc = Games(spark, sf001).accepted.filter(F.col("player_id").isNotNull())
    counts = {r.player_id: r.n for r in acc.groupBy("player_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    kth = sorted(counts.values(), reverse=True)[9]
    assert [r.rank for r in top] == list(range(1, 11))
    for r in top:
        assert r.moves == counts[r.player_id]
    assert {p for p, c in counts.items() if c > kth} <= {r.player_id for r in top}


def test_model_beats_nothing_worse_than_majority(spark, sf001):
    scored = analytics.outcome_from_opening_model(spark, sf001)
    stats = scored.agg(
        F.avg((F.col("predicted") == F.col("first_player_won")).cast("double")).alias("acc"),
        F.avg("first_player_won").alias("rate"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert stats.n > 100
    assert stats.acc >= max(stats.rate, 1 - stats.rate) - 0.02
