"""Where jobs keep intermediate and published tables: the cluster's checkpoint folder.

A job that writes (staging tables, snapshots, stream state) takes a fresh folder under
the shared folder named by ``spark.checkpoint.dir``, so every executor can reach it
and a lost executor never loses written work. The setting is read from the session;
the library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of one job, unique so that concurrent runs never collide."""
    return f"{checkpoint_root(spark)}/deedflow/{name}/{uuid.uuid4().hex}"
