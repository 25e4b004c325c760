"""Where streaming jobs keep checkpoints and output tables.

Jobs write under the shared checkpoint folder the session names in ``spark.checkpoint.dir``
(a local session may use the warehouse folder instead), each run in a fresh sub-folder, so a job never reuses
another run's checkpoint by accident and never writes to machine-local scratch space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
