"""Where jobs keep their outputs, checkpoints and stream state.

Every folder a job writes to by default lives under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session without it gets a fresh folder of its own,
because a machine-local folder is useless to executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs; ``spark.checkpoint.dir``."""
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder that "
                "every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="blockboard-")
        spark.sparkContext.setCheckpointDir(folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{work_dir(spark)}/blockboard/{job}-{uuid.uuid4().hex[:12]}"
