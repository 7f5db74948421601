"""Session helpers: where jobs write their tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since executors need a folder they
    all see. In local mode an unset value is filled with a fresh temporary folder
    (this is what tests do) and recorded on the session.
    """
    value = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if value:
        return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    value = tempfile.mkdtemp(prefix="pricebook-")
    spark.sparkContext.setCheckpointDir(value)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder.

    Every run gets its own folder, so a run never writes over another run's output
    and no earlier output has to be removed.
    """
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
