"""Streams give the batch results however loads are split into files and triggers."""

import os
import tempfile
from datetime import datetime

import pandas as pd
import pytest

from tests.conftest import rows
from tests.fixtures import LOAD_TS
from turnstats.operators import outcomes, quality
from turnstats.session import scratch_path
from turnstats.sources import feed


def test_feed_needs_every_page_before_the_empty_one(spark):
    folder = tempfile.mkdtemp(prefix="feed-test-")
    for page, body in ((0, '[{"id": 1}]'), (1, '[{"id": 2}]'), (3, "[]")):
        with open(f"{folder}/page-{page}.json", "w") as file:
            file.write(body)
    url = f"file://{folder}/page-{{page}}.json"
    with pytest.raises(ValueError, match="page 2"):
        feed.fetch_player_pages(spark, url, scratch_path(spark, "feed-test"), wave=4, per_task=1)
    with open(f"{folder}/page-2.json", "w") as file:
        file.write("[]")
    got = feed.fetch_player_pages(spark, url, scratch_path(spark, "feed-test"), wave=4, per_task=1).collect()
    assert [r.page_no for r in sorted(got)] == [0, 1]
    assert len({r.create_timestamp for r in got}) == 1 and isinstance(got[0].create_timestamp, datetime)


def test_long_feed_takes_few_waves(spark):
    folder = tempfile.mkdtemp(prefix="feed-test-")
    for page in range(21):
        with open(f"{folder}/page-{page}.json", "w") as file:
            file.write("[]" if page == 20 else f'[{{"id": {page}}}]')
    staging = scratch_path(spark, "feed-test")
    got = feed.fetch_player_pages(spark, f"file://{folder}/page-{{page}}.json", staging, wave=1, per_task=2)
    assert sorted(r.page_no for r in got.collect()) == list(range(20))
    assert len(os.listdir(staging.removeprefix("file:"))) == 5


class _Game:
    """The state of one game that has not been seen before."""

    exists = hasTimedOut = False

    def update(self, value):
        self.value = value

    def setTimeoutTimestamp(self, time):
        self.timeout = time

    def getCurrentWatermarkMs(self):
        return 0


def _tracked(monkeypatch, track):
    """What `track` gives for a made-up game, and how many data frames it builds for it."""
    moves = pd.DataFrame({
        "player_id": ["a", "b", "a"], "move_number": [1, 2, 3], "column_no": [1, 1, 2], "result": ["", "", "win"],
        "create_timestamp": [pd.Timestamp(LOAD_TS)] * 3,
    })
    built, build, concat = [], pd.DataFrame.__init__, pd.concat
    monkeypatch.setattr(pd.DataFrame, "__init__", lambda self, *a, **k: (built.append(1), build(self, *a, **k))[1])
    monkeypatch.setattr(pd, "concat", lambda *a, **k: (built.append(1), concat(*a, **k))[1])
    (out,) = track(("g",), iter([moves]), _Game())
    count = len(built)
    monkeypatch.undo()
    return sorted(out.itertuples(index=False, name=None)), count
