"""Session helpers: the shared folder for written tables and checkpoints, and joins with key sets of unknown size."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Written intermediate tables and checkpoints go there, since every
    executor can reach it. Raises if the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for this session")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write into the shared folder and return it."""
    path = shared_dir(spark)
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(path)
    return path


#: Key sets up to this size are sent to every task, about 50 MB, rather than moving a whole table to them.
MOST_SENT_KEYS = 2_000_000


def sent_if_small(df: DataFrame, most: int = MOST_SENT_KEYS) -> DataFrame:
    """``df``, written so that its size is known, and marked to be sent to every task if it has at most ``most`` rows."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most else df


def rows_with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key``, a whole number, occurs in ``keys``. Unless ``keys`` is very large, they stay where they are."""
    return df.join(sent_if_small(keys.select(key)), key, "left_semi")


#: What one task takes of a table whose rows it has to hold in memory in some form.
ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame) -> int:
    """Number of tasks to deal ``df`` to, so that the memory of one does not grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // ROWS_PER_TASK)


def new_run_id() -> str:
    """A unique id that sorts by start time, for snapshot and attempt folders."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:10]}"


def new_run_root(spark: SparkSession, prefix: str = "cardrisk") -> str:
    """A fresh folder under the shared folder for the tables of one run."""
    return f"{shared_dir(spark)}/{prefix}-{new_run_id()}"
