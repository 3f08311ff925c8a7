"""Top-k with a rank column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` from 1.

    The sort and limit plan as a top-k (TakeOrderedAndProject), so only k rows
    per task reach the final merge; the rank is numbered over those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
