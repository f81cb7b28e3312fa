"""Move reports compared with independent reference SQL run on DuckDB."""

import math

import duckdb
import pandas as pd
import pytest

from turnstats.plans import reports
from turnstats.plans.reference_sql import MOVE_REPORTS_SQL

JOBS = {"load_games": reports.accepted_moves}


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) is None else \
            pd.Timestamp(v).tz_convert(None).isoformat()
    return v if isinstance(v, (int, bool, str)) else str(v)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("game_moves", "player_pages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(MOVE_REPORTS_SQL))
def test_matches_reference_sql(spark, sf001, duck, name):
    job = JOBS.get(name) or getattr(reports, name)
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, sf001).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in duck.sql(MOVE_REPORTS_SQL[name]).fetchall()), key=repr)
    assert got == want


@pytest.mark.parametrize(
    "report", ["declared_win_check", "player_records", "single_game_player", "winning_initial_column"]
)
def test_reports_validate_the_log_once(spark, sf0001, report):
    """Later reads of the log leave rejected games out by key instead of judging every game again."""
    job = getattr(reports, report)(spark, sf0001)
    assert "player_count" not in job._jdf.queryExecution().analyzed().toString()
    assert [path for path in job.inputFiles() if "rejected-games" in path]
