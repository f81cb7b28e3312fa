"""turnstats: Spark jobs for two-player grid game logs.

Loads move logs and player profile pages, validates them game by game,
quarantines what fails, publishes the rest, and reports on outcomes,
openings, players and nationalities. Everything is DataFrame code: callers
pass a SparkSession and input locations, and get DataFrames back.
"""

__all__ = ["session"]
