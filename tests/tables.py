"""Writing small invented tables the way the stored tables are laid out."""

import tempfile

from formline import session
from formline.operators import sequence
from formline.plans import pages


def write_tables(spark, tables: dict) -> str:
    d = tempfile.mkdtemp(prefix="formline-tables-")
    for name, df in tables.items():
        df.write.parquet(f"{d}/{name}.parquet")
    return d


def count_scans(monkeypatch, job) -> int:
    """How often the frame that ``job`` returns and the tables stored for it read parquet files."""
    frames, store = [], session.cut_lineage
    for module in (pages, sequence):
        monkeypatch.setattr(module, "cut_lineage", lambda df: frames.append(df) or store(df))
    return sum(df._jdf.queryExecution().optimizedPlan().toString().count("] parquet") for df in [job(), *frames])


MATCH_ROW_SCHEMA = ("file_name string, line_no int, Season string, Week int, Date string, Time string, "
                    "Home string, Away string, Venue string, Score string, HomeGoals double, AwayGoals double, "
                    "HomexG double, AwayxG double, MatchReport string")


def match_rows(spark, rows):
    return spark.createDataFrame(rows, MATCH_ROW_SCHEMA)
