"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Only tables of at most so many plain rows or array values are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 2_000_000


@cache
def local_folder() -> str:
    """One new temporary folder for all sessions of this process."""
    return tempfile.mkdtemp(prefix="formline-")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder; on a
    cluster the setting is required, since executors must see the files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        folder = local_folder()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later stages start from the files, so a lost executor costs no earlier
    stage, and the planner knows the table's size.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, values: Column | None = None) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows stay under the bound.

    ``values`` gives how many values a row holds where rows have arrays; the sum is then what counts.
    """
    held = df.limit(BROADCAST_ROWS + 1).count() if values is None else df.agg(F.sum(values)).first()[0] or 0
    return F.broadcast(df) if held <= BROADCAST_ROWS else df
