"""Session settings the study relies on, and the shared folder for intermediate tables."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings the plans are designed around: adaptive execution coalesces small shuffles, turns
# joins whose measured side is small into broadcasts, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eventlens", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only when neither
    is set in a local session, as in tests, a fresh folder under the machine's temp directory is
    made and registered. On a cluster an unset folder is an error: executors on other machines
    could not read what a local folder holds.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    local = tempfile.mkdtemp(prefix="eventlens-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s (not valid on a cluster)", local)
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


_passing: ContextVar[str | None] = ContextVar("folder of passing tables", default=None)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path in the shared folder, for one run's output."""
    return f"{_passing.get() or shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[str]:
    """Remove the intermediate tables that the block stores, when it ends or fails.

    They lie in one new folder, whose path is given. DataFrames made in the block may read these
    tables, so write what is to last to a place of its own before the block ends. Blocks may be
    nested; each removes its own tables only.
    """
    folder = fresh_folder(spark, "passing")
    outer = _passing.set(folder)
    try:
        yield folder
    finally:
        _passing.reset(outer)
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used where one intermediate result has several consumers: they read the stored rows instead
    of each recomputing the plan, the lineage is cut, and a lost executor costs a re-read, not a
    recomputation. (An RDD checkpoint would compute the plan twice, once to count and once to
    write; a table write computes it once and stores it columnar.)
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def stored_side(df: DataFrame, name: str = "small-side") -> DataFrame:
    """``df`` as a stored table, so that Spark knows its true size when it chooses a join.

    Meant for sides that are usually small (class statistics, file lists): below
    ``spark.sql.autoBroadcastJoinThreshold`` they are broadcast, beyond it the join shuffles.
    """
    return checkpointed(df, name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application.

    Python code that runs inside tasks (the workbook decoder) imports ``eventlens`` on the
    executors. Where the package is not installed there, it is zipped from the driver's copy and
    distributed with ``addPyFile``, as ``--py-files`` would; where it is installed, the shipped
    copy is the same code.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="eventlens-code-"), "eventlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark uses for it (HDFS, object store, local)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
