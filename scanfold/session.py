"""Where jobs keep state that must survive a lost executor, and how they give up disk they no longer need."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A cluster names a folder every executor can reach. Only a local session without one gets a
    fresh folder, registered so later calls reuse it; a cluster session without one is an error,
    since a folder on one machine is not shared.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="scanfold-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped_after_use(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of an action are removed when it ends, not at some later garbage collection.

    It suits jobs of several steps whose results are checkpointed. A DataFrame that runs twice shuffles anew, so
    those that a job returns are made outside the block.
    """
    if spark.conf.get(DROP_SHUFFLES, "false") == "true":
        yield
        return
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, "false")
