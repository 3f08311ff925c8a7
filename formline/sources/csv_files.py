"""Reading CSV files whose headers differ as one table.

Columns are matched by name, whatever their order, and every row keeps its file and
its exact line. Large files are read in splits by many tasks: lines are numbered
within their split, and the lines of earlier splits are added.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.operators.sequence import sequence_number
from formline.session import cut_lineage

# Doubled quotes stand for a quote; white space around a cell belongs to it.
BYTE_ORDER_MARK = "\ufeff"
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def name_below(path: Column, root: str) -> Column:
    """The part of a file's path after the root folder."""
    folder = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(plain, F.instr(plain, folder) + len(folder), F.length(plain))


def numbered_lines(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """Every line of the files below ``root``: file_name, line_no from 1 and the line's text."""
    try:
        text = spark.read.text([f"{root.rstrip('/')}/{n}" for n in names])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no file matches {', '.join(names)} below {root}") from error
    # Splits and places are stored with the lines, so a second scan cut otherwise cannot shift the numbers.
    lines = cut_lineage(text.select(name_below(F.col("_metadata.file_path"), root).alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
                                    F.monotonically_increasing_id().alias("at"), "value"))
    splits = lines.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return lines.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("before") + F.col("at") - F.col("first") + 1).cast("int").alias("line_no"), "value")


def typed_cell(cell: Column, kind: str) -> Column:
    """A cell's value; an empty cell, NaN and text that is no number of the wanted type are NULL."""
    if kind == "string":
        return F.nullif(cell, F.lit(""))
    number = F.nanvl(F.trim(cell).try_cast("double"), F.lit(None).cast("double"))
    return number if kind == "double" else F.when(number == F.floor(number), number).try_cast(kind)


def read_csv_files(spark: SparkSession, root: str, columns: dict[str, str], files: Sequence[str] | None = None,
                   pattern: str | None = None, required: Sequence[str] = ()) -> DataFrame:
    """The data lines of all files: file_no, file_name, line_no and the given columns.

    ``files`` are names below ``root``, numbered in the given order; without them
    ``pattern`` (with ``*`` and ``?``) selects files, numbered by name. ``columns``
    gives names and types. A column that a file lacks is NULL in its rows, as is an
    empty cell; other columns are ignored, and of columns with the same name the
    first counts. Blank lines are counted but give no row. Cells hold no line ends.
    Fails if neither files nor a pattern are given, if nothing matches, and if no
    file has one of the ``required`` columns.
    """
    if not files and not pattern:
        raise ValueError("give a list of files or a pattern")
    lines = numbered_lines(spark, root, sorted(set(files)) if files else [pattern])
    found = lines.where("line_no = 1").select("file_name", F.ltrim("value", F.lit(BYTE_ORDER_MARK)).alias("header"))
    if files:
        order = spark.createDataFrame(list(enumerate(files, 1)), "file_no int, file_name string")
    else:
        order = sequence_number(found.select("file_name"), [], ["file_name"], "file_no").select(F.col("file_no").cast("int"), "file_name")
    # A comma inside quotes only makes the row type wider than needed.
    width = (found.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 0)
    cells = ", ".join(f"c{i} string" for i in range(max(width, 1)))
    cut = lambda text: F.array(*[F.from_csv(text, cells, CSV_OPTIONS)[f"c{i}"] for i in range(max(width, 1))])
    headers = cut_lineage(found.select("file_name", cut(F.col("header")).alias("names")))
    for name in required:
        if headers.where(F.array_contains("names", name)).isEmpty():
            raise ValueError(f"no file has a column {name}")
    places = headers.join(order, "file_name").select(
        "file_no", "file_name", *[F.array_position("names", F.lit(c)).cast("int").alias(f"place_{c}") for c in columns])
    rows = lines.where("line_no > 1 and value <> ''").select("file_name", "line_no", cut(F.col("value")).alias("cells"))
    return rows.join(places, "file_name").select("file_no", "file_name", "line_no", *[
        typed_cell(F.get("cells", F.col(f"place_{c}") - 1), kind).alias(c) for c, kind in columns.items()])
