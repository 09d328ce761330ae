"""Intermediate tables in the shared folder, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.session import checkpoint_root

# A frame of a few narrow columns stays below some tens of megabytes up to here.
BROADCAST_ROWS = 500_000


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the session's shared folder (``spark.checkpoint.dir``)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and return a reader of what was written.

    A lost executor then re-reads the files instead of computing them again.
    """
    path = shared_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow ``frame`` for broadcast if it has at most ``max_rows`` rows.

    A larger frame is returned as it is, and Spark joins it by shuffle.
    """
    return F.broadcast(frame) if frame.count() <= max_rows else frame
