"""Where jobs write: a folder under the cluster's shared checkpoint directory.

Writes must land on storage every executor can reach and that survives the loss
of any executor, so the root is the folder the session names in
``spark.checkpoint.dir``. Only a local-mode session without that setting (a
test or a laptop) gets a fresh temporary folder instead.
"""

from __future__ import annotations

import tempfile
import threading
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        # Named in the configuration but not yet applied to this context.
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ABFS, ...) that every executor can reach"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="starhouse-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


_last_micros = 0
_clock = threading.Lock()


def new_run_id() -> str:
    """A run id that sorts by creation time and never repeats.

    Microsecond stamps, strictly increasing within the process even when two
    ids are taken in the same microsecond or the clock steps back, so the
    newest version of a table is always the one that sorts last.
    """
    global _last_micros
    with _clock:
        _last_micros = max(_last_micros + 1, time.time_ns() // 1000)
        stamp = _last_micros
    seconds, micros = divmod(stamp, 1_000_000)
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}.{micros:06d}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared root."""
    return f"{shared_root(spark)}/starhouse/{purpose}/{new_run_id()}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small intermediate results that a plan reads several times (a profile
    joined with itself, a label table in an iteration): without it, each use
    would recompute the scans behind it. The copy is reliable, so a lost
    executor does not force recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
