"""Session settings and shared storage locations.

Jobs never pick a machine-local folder on their own: intermediate tables,
saved models and reports live under the shared folder that the cluster names
in ``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a
test) does :func:`ensure_checkpoint_dir` fill it in, with a folder the caller
chooses.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps carry no zone, and AQE re-plans
# joins and partition counts from runtime sizes (skewed booking ids included).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Several joins on the booking id run in one stage; a hot id is split there
    # even where that costs another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "dockflow",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


#: Rows of a few numbers take little room in files and shuffles but much more in joins and aggregates.
NARROW_ROWS_PER_TASK = 500_000
NARROW_ROW_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}


@contextmanager
def narrow_row_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """What is run inside gets tasks that suit tables of up to ``rows`` rows with a few numbers each.

    By their bytes alone, a task would get more of such rows the larger the tables are.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / NARROW_ROWS_PER_TASK))
    conf = NARROW_ROW_CONF | {"spark.sql.shuffle.partitions": str(parts)}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: on a cluster the folder must be shared
    by all executors, so guessing a local one would lose work when an executor
    goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (or call ensure_checkpoint_dir in a test)")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` becomes it where none is set."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root.

    Each run writes into its own folder, so a rerun never has to delete what
    an earlier run wrote.
    """
    return f"{checkpoint_root(spark)}/dockflow/{job}/run-{uuid.uuid4().hex}"
