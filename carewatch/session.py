"""Session helpers: where jobs write, and size-checked broadcasts.

Jobs never pick a machine-local folder on their own.  Output goes below the
folder named by the ``carewatch.warehouse.dir`` setting, or else below the
cluster's shared ``spark.checkpoint.dir``.  Only when neither is set (a local
test session) does :func:`ensure_checkpoint_dir` create a scratch folder.

Every job run writes into a fresh folder of its own, so a job never removes
or overwrites files that another run made.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "carewatch.warehouse.dir"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are tuned for (adaptive execution, UTC, no UI)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is used when set.  Only a
    local-mode session (tests, a laptop) without it gets a scratch folder;
    on a cluster an unset folder is an error, since executors cannot share a
    machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carewatch-ckpt-"))
    else:
        raise ValueError(f"set spark.checkpoint.dir or {WAREHOUSE_CONF} to a folder shared by the cluster")
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Base folder for tables the jobs publish."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/carewatch"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_dir(spark)}/{job}/run={stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    """Whether a path names the local file system."""
    return "://" not in path or path.startswith("file:")


def sized_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap whatever
    the table's size; above the bound the plain DataFrame is returned and the
    planner (with adaptive execution) chooses the join strategy at runtime.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and return a DataFrame reading it.

    Used where one input feeds several passes (for example the ranking
    steps), so its upstream joins run once; the written copy also cuts the
    lineage, so a lost executor recomputes from it rather than from the raw
    tables.  Each call writes a fresh folder that nothing else uses.
    """
    return _copied(df, _new_copy(df.sparkSession))


def _new_copy(spark: SparkSession) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/materialized/{uuid.uuid4().hex}"


def _copied(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` whose copies are removed at the end of the ``with`` block.

    For large copies that only later steps of the same job read.  What the
    block hands on must be written by :func:`materialize`, since a DataFrame
    that still reads a removed copy fails.
    """
    made: list[str] = []

    def copy(df: DataFrame) -> DataFrame:
        made.append(_new_copy(spark))
        return _copied(df, made[-1])

    try:
        yield copy
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
