"""Session-level helpers: the shared working folder and time parameters."""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# The evaluation instant the replayable reports use when none is given.
DEFAULT_AS_OF = "2026-12-01 00:00:00"
# Up to this many rows stay in the pieces that they are read in.
SPREAD_ROWS = 100_000


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Tables written between stages, streaming checkpoints and the model
    registry all live below ``spark.checkpoint.dir`` so that any executor can
    read them after a failure.  The setting is read from the session; it is
    never invented here.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running modelcycle jobs")
    return os.path.join(base, "modelcycle", *parts)


def full_path(data_dir: str) -> str:
    """``data_dir`` as it reads from any working folder: a URI as it is, a local path in full."""
    return data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)


def data_work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """The folder below :func:`work_dir` for what jobs keep about the tables in ``data_dir``."""
    tag = hashlib.sha1(full_path(data_dir).encode()).hexdigest()[:12]
    return work_dir(spark, "registry", tag, *parts)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`work_dir`."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return work_dir(spark, "runs", job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir(spark, "rdd-checkpoints"))


def to_utc(value) -> _dt.datetime:
    """Parse an instant given as text or datetime; naive values are UTC."""
    if isinstance(value, _dt.datetime):
        ts = value
    elif isinstance(value, _dt.date):
        ts = _dt.datetime(value.year, value.month, value.day)
    else:
        ts = _dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return ts.astimezone(_dt.timezone.utc)


def spread(df):
    """Many rows dealt out evenly, for work that takes far longer than reading them.

    A compact file holds millions of rows in one piece, and a task reads at
    least a piece; without this, few tasks would do all the work.
    """
    if df.count() <= SPREAD_ROWS:
        return df
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism)


def materialize(df):
    """Write ``df`` once as a reliable checkpoint in the shared folder and read it back.

    Used when a de-duplicated projection feeds several branches of a plan:
    every branch reads the compact copy instead of re-scanning and
    re-shuffling the log, and the lineage is cut, so a lost executor costs a
    re-read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
