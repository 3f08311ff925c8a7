"""Reading the stored tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from formline.session import prepare


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``) lazily.

    Parquet keeps column pruning and filter pushdown: only the columns a job
    selects are read.
    """
    prepare(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def require_columns(df: DataFrame, names, what: str) -> None:
    """Fail early when an input lacks a column the job needs."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required column(s) {', '.join(missing)}")


def require_inputs(spark: SparkSession, *paths: str) -> None:
    """Stop before any output is written when an input is absent; paths may be in any store Spark reads."""
    absent = []
    for path in paths:
        try:
            spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            absent.append(path)
    if absent:
        raise FileNotFoundError(f"input(s) not found: {', '.join(absent)}")
