"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 16 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Set the session options every job assumes.

    Instants are computed and printed in UTC; adaptive execution re-plans
    joins (small sides become broadcasts only when their runtime size is under
    the threshold) and splits skewed shuffle partitions.  Python gets rows in
    batches bounded by bytes too, as 10,000 whole pages or texts can fill a
    worker's memory.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return d or None


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the shared checkpoint folder if there is one."""
    return f"{(checkpoint_dir(spark) or tempfile.mkdtemp(prefix='formline-')).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame that later stages reuse many times.

    With a shared checkpoint folder the frame is checkpointed there, so a lost
    executor does not replay the whole plan; without one it is kept in memory
    and on local disk.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly to as many tasks as the session has shuffle partitions, for costly work on each row."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trials and tests."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("formline")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)
