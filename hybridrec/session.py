"""Session settings and the shared work folder used by the jobs.

Jobs that materialize intermediate tables, save models or keep streaming
checkpoints put them under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; only a local session
without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  Adaptive execution re-plans joins from
# runtime sizes (broadcasting small sides, splitting skewed partitions) and
# RocksDB keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

_local_work_roots: dict[str, str] = {}
# Work folders made since the innermost scope began, or since the process did.
_created_work_dirs: ContextVar[list[str]] = ContextVar("created_work_dirs", default=[])


def build_session(app_name: str = "hybridrec", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the session is local (tests, a laptop), a private temporary folder is
    created once per application.  A cluster session without the setting is
    an error: a machine-local folder would not survive the loss of an
    executor.  The folder also becomes the context's checkpoint directory,
    which ALS uses to cut its lineage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = _local_work_roots.get(sc.applicationId)
        if root is None:
            root = tempfile.mkdtemp(prefix="hybridrec-")
            _local_work_roots[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the work root for one job run.

    The path is remembered so that :func:`release_work_dirs` can remove it
    once the results that read from it are no longer needed.
    """
    path = f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    _created_work_dirs.get().append(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def release_work_dirs(spark: SparkSession) -> int:
    """Delete the work folders made in the current scope; returns how many were removed.

    Only folders handed out by :func:`new_work_dir` in this process are
    touched, never a path that came from an argument or a setting.  Call it
    when the DataFrames returned by the jobs have been consumed: they may
    still read from these folders.
    """
    removed, created = 0, _created_work_dirs.get()
    while created:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(created.pop())
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path) and fs.delete(path, True):
            removed += 1
    return removed


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the work folders that a step made once the step is over.

    The step has to store its result before the block ends, in a folder from
    outside of it. Scopes can be nested.
    """
    token = _created_work_dirs.set([])
    try:
        yield
    finally:
        release_work_dirs(spark)
        _created_work_dirs.reset(token)


def store_result(spark: SparkSession, purpose: str, step: Callable[[], DataFrame]) -> DataFrame:
    """Store what a step returns as a new table, and remove the work folders that the step made."""
    path = new_work_dir(spark, purpose)
    with work_scope(spark):
        step().write.parquet(path)
    return spark.read.parquet(path)


def materialize(df, purpose: str = "stage"):
    """Write ``df`` as a Parquet table under the shared work folder and read it back.

    Used before a DataFrame is read many times (for example by every fit of
    a cross-validation, or every round of a search), so its plan runs once,
    its lineage is cut, and a lost executor costs a re-read of the table,
    not a recomputation from the source tables.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
