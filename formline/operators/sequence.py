"""Row sequence numbers within groups that stay spread out when one group is huge.

``row_number()`` over a window puts each group in one task.  Here the rows are
range-partitioned and sorted by (group keys, order) instead: the range
partitioner cuts a very large group across several tasks.  Each task's
position inside its group slice is then shifted by the number of rows the same
group holds in earlier tasks.  Those counts form a table with one row per task
and group, so its size follows the number of tasks, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.session import cut_lineage


def sequence_number(df: DataFrame, keys, order, name: str = "seq") -> DataFrame:
    """``df`` with ``name``: 1, 2, ... per ``keys`` group in ``order``.

    ``keys`` plus ``order`` must order the rows totally (no ties), so the
    numbering is the same on every run and on every recomputation.
    """
    keys, order = list(keys), list(order)
    s = df.orderBy(*[F.col(k) for k in keys], *[F.col(c) if isinstance(c, str) else c for c in order])
    # Task ids and positions are stored once, so the slice counts and the rows
    # they are joined back to come from one computation: two separately
    # planned range exchanges could be cut or coalesced differently.
    s = cut_lineage(s.withColumns({"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}))
    slices = s.groupBy("_task", *keys).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    slices = slices.select(F.col("_task").alias("_t"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                           "_first", "_before")
    cond = F.col("_task") == F.col("_t")
    for i, k in enumerate(keys):
        cond = cond & s[k].eqNullSafe(F.col(f"_k{i}"))
    joined = s.join(slices, cond, "inner").drop("_t", *[f"_k{i}" for i in range(len(keys))])
    number = F.col("_before") + (F.col("_id") - F.col("_first")) + 1
    return joined.withColumn(name, number.cast("long")).drop("_task", "_id", "_first", "_before")
