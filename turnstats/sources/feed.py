"""The paginated player feed as a partitioned Spark source.

The feed serves `?page=0`, `?page=1`, ... until a page whose body is an empty
JSON array. Pages are fetched on executors by a Python Data Source whose
partitions are page ranges; the fetch job runs in waves of ranges, each twice as
long as the one before, stages each wave, and stops at the first wave that reaches
the empty page. So a long feed takes few waves, and none reads an earlier one. Pages
after the first empty one are discarded. Only one number per wave (the first
empty page seen) returns to the driver.

Any URL scheme `urllib` opens works, `file://` included, so a feed mirrored
to shared storage can be replayed without a server.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

TASKS_PER_WAVE = 512  # longer waves give each task more pages
FEED_SCHEMA = "page_no BIGINT, body STRING, fetched_ts TIMESTAMP, empty BOOLEAN"


def fetch_page(url: str, timeout: float, retries: int) -> str | None:
    """One page body, with bounded retries and a timeout per attempt.

    None when the page does not exist (HTTP 404 or a missing file). Only an
    empty page ends the feed, so a page missing before it is an error.
    """
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            if err.code == 404:
                return None
            if attempt == retries:
                raise
            time.sleep(min(2**attempt, 30))
        except urllib.error.URLError as err:
            if isinstance(err.reason, FileNotFoundError):
                return None
            if attempt == retries:
                raise
            time.sleep(min(2**attempt, 30))
        except OSError:
            if attempt == retries:
                raise
            time.sleep(min(2**attempt, 30))
    raise RuntimeError("unreachable")


def is_empty_page(body: str) -> bool:
    """True when the body parses as an empty JSON array (`[]`, `[ ]`, ...)."""
    try:
        return json.loads(body) == []
    except ValueError:
        return False


class PageRange(InputPartition):
    def __init__(self, start: int, stop: int):
        self.start = start
        self.stop = stop


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.first = int(options.get("first_page", 0))
        self.count = int(options.get("pages", 64))
        self.per_task = int(options.get("pages_per_task", 8))
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 3))

    def partitions(self):
        stop = self.first + self.count
        return [PageRange(s, min(s + self.per_task, stop)) for s in range(self.first, stop, self.per_task)]

    def read(self, partition: PageRange):
        for page in range(partition.start, partition.stop):
            body = fetch_page(self.url.format(page=page), self.timeout, self.retries)
            empty = body is not None and is_empty_page(body)
            yield (page, body, datetime.now(timezone.utc).replace(tzinfo=None), empty)
            if empty or body is None:
                break


class PagedFeed(DataSource):
    """`spark.read.format("paged_json_feed").option("url", ".../page-{page}.json")`."""

    @classmethod
    def name(cls) -> str:
        return "paged_json_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(self.options)


def read_page_range(spark: SparkSession, url: str, first: int, count: int, per_task: int = 8, **opts) -> DataFrame:
    spark.dataSource.register(PagedFeed)
    reader = (
        spark.read.format(PagedFeed.name())
        .option("url", url)
        .option("first_page", first)
        .option("pages", count)
        .option("pages_per_task", per_task)
    )
    for key, value in opts.items():
        reader = reader.option(key, value)
    return reader.load()


def fetch_player_pages(spark: SparkSession, url: str, staging: str, wave: int = 64, per_task: int = 8) -> DataFrame:
    """Fetch pages 0.. up to the first empty page, staging each wave under `staging`. The first has `wave` pages.

    Returns `page_no`, `player_blob`, `create_timestamp` for every page before
    the first empty one. All pages carry the time at which the fetch began, so
    they count as one load. Raises if a page before the empty one is missing.
    """
    began = datetime.now(timezone.utc).replace(tzinfo=None)
    first_empty, start = None, 0
    while first_empty is None:
        folder = f"{staging}/first_page={start}"
        read_page_range(spark, url, start, wave, max(per_task, wave // TASKS_PER_WAVE)).write.parquet(folder)
        fetched = spark.read.parquet(folder)
        first_empty, missing = fetched.agg(
            F.min(F.when(F.col("empty"), F.col("page_no"))), F.min(F.when(F.col("body").isNull(), F.col("page_no")))
        ).first()
        if missing is not None and (first_empty is None or missing < first_empty):
            raise ValueError(f"page {missing} of the feed is missing")
        start, wave = start + wave, wave * 2
    return spark.read.parquet(staging).filter(F.col("page_no") < first_empty).select(
        "page_no", F.col("body").alias("player_blob"), F.lit(began).alias("create_timestamp")
    )
