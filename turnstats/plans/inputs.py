"""The derived inputs that most jobs share, built from the staged tables.

Each property is a DataFrame plan: nothing runs until a job triggers an action,
and Catalyst prunes whatever a job does not use. The one exception is the
validation of the moves, which most reports need several times: the keys of the
rejected games are written to the shared folder once per job, and each later read
of the log takes only its own columns and leaves those games out.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstats.operators import board, outcomes, players, profiles, quality, reports
from turnstats.session import written_table
from turnstats.sources.tables import read_game_moves, read_player_pages


class Games:
    """Move-log views: validated rows, participation, summaries and outcomes.

    With `one_pass` the rejected games are not written first, for jobs that read
    the accepted moves only once.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, keys=quality.LOAD_KEYS, staged: DataFrame | None = None,
        one_pass: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.keys = tuple(keys)
        self._staged = staged
        self.one_pass = one_pass

    @cached_property
    def staged(self) -> DataFrame:
        """The staged move log, or the rows given instead of it."""
        return self._staged if self._staged is not None else read_game_moves(self.spark, self.data_dir)

    @cached_property
    def marked(self) -> DataFrame:
        return quality.mark_moves(self.staged, self.keys)

    @cached_property
    def accepted(self) -> DataFrame:
        if self.one_pass:
            return quality.typed_moves(self.marked)
        return quality.without_rejected(self.staged, self.rejected_games)

    @cached_property
    def rejected_games(self) -> DataFrame:
        """The keys of the rejected games, written once."""
        return written_table(quality.rejected_games(self.staged, self.keys), "rejected-games")

    @cached_property
    def by_game(self) -> DataFrame:
        """The accepted moves, dealt out by game, for steps that take each game as a whole."""
        staged = quality.typed_moves(self.staged.filter(F.col("game_id").isNotNull()).withColumn("passed", F.lit(True)))
        return quality.leave_out_rejected(staged.repartition("game_id"), self.rejected_games)

    @cached_property
    def rejected(self) -> DataFrame:
        return quality.rejected_moves(self.marked)

    @cached_property
    def pairs(self) -> DataFrame:
        return reports.player_game(self.accepted)

    @cached_property
    def summary(self) -> DataFrame:
        return reports.game_summary(self.accepted, self.pairs)

    @cached_property
    def decided(self) -> DataFrame:
        return outcomes.decided_games(self.summary)

    @cached_property
    def dedup(self) -> DataFrame:
        return board.dedup_moves(self.accepted if self.one_pass else self.by_game)

    @cached_property
    def outcomes(self) -> DataFrame:
        return outcomes.player_outcomes(self.pairs, self.decided)

    @cached_property
    def records(self) -> DataFrame:
        return outcomes.player_records(self.pairs, self.outcomes)


class Players:
    """Profile views: exploded elements, accepted records, details and current profiles."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def pages(self) -> DataFrame:
        return read_player_pages(self.spark, self.data_dir)

    @cached_property
    def elements(self) -> DataFrame:
        return players.element_verdicts(players.explode_pages(self.pages))

    @cached_property
    def records(self) -> DataFrame:
        return players.accepted_records(self.pages)

    @cached_property
    def details(self) -> DataFrame:
        return reports.player_details(self.records)

    @cached_property
    def latest(self) -> DataFrame:
        return profiles.latest_profiles(self.records)
