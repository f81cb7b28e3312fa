"""Spark session settings and shared storage locations.

Jobs run on whatever session the caller provides. `build_session` is a
convenience for command-line use and tests; on a cluster the session comes
from `spark-submit` and its settings win.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting (one house account makes a large share of all moves),
# last-key-wins for JSON objects that repeat a key, and batches for Python that
# hold few megabytes, since every worker keeps the memory of its largest one.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, driver_memory: str = "16g"
) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    In local mode the driver JVM runs every task, so its heap is the memory
    of the whole "cluster".
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("turnstats")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on, and make this package
    importable by Python workers."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application.

    Pandas functions, stateful stream functions and the feed data source run
    in Python workers, which import them from this package.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="turnstats-package-")
    archive = shutil.make_archive(
        os.path.join(archive_dir, "turnstats"), "zip", root_dir=os.path.dirname(package_dir), base_dir="turnstats"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir`, which every executor must reach. Only a
    local session without that setting gets a fresh folder of its own; on a
    cluster a missing setting is an error, since a machine-local folder would
    lose data.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if configured:
        if current is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="turnstats-"))
        current = context.getCheckpointDir()
    return current.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder, so later steps reread it
    instead of computing it again and a lost executor costs one step."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_table(df: DataFrame, name: str) -> DataFrame:
    """`df`, written to a new folder under the shared folder and read again.

    Unlike `cut_lineage`, later reads take only the columns and rows they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def passing_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like `written_table`, for a table that is only read inside; its new folder is deleted afterwards."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def tables_by_key(spark: SparkSession, key: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a table bucketed by `key`: joins of such tables on it move no rows.

    The tables can only be read inside. Their files stay, like those of `written_table`.
    """
    names, buckets = [], int(spark.conf.get("spark.sql.shuffle.partitions"))

    def keep(df: DataFrame) -> DataFrame:
        names.append(f"by_{key}_{uuid.uuid4().hex}")
        path = scratch_path(spark, f"by-{key}")
        df.write.bucketBy(buckets, key).option("path", path).saveAsTable(names[-1], format="parquet")
        return spark.table(names[-1])

    try:
        yield keep
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def shuffles_cleared(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside delete their shuffle files when they end.

    Otherwise the files of every step stay until the driver happens to collect garbage.
    For steps that run once each; a table that is computed again shuffles again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists in the store that it names; a store that cannot be read is an error."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def qualified_path(spark: SparkSession, path: str) -> str:
    """`path` with the scheme and host of the store that it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table stored as `<name>.parquet` in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
