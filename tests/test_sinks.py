"""Sinks: season replacement, dashboard guard, ingest records."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from formline.plans import matches, pages


def test_write_matches_replaces_only_present_seasons(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="matches-"), "matches")
    m = matches.build_matches_table(spark, sf01)
    matches.write_matches(m, out)
    one = m.where("Season = '2025-2026'").withColumn("Venue", F.lit("Replaced"))
    matches.write_matches(one, out)
    back = spark.read.parquet(out)
    assert back.count() == m.count()
    venues = {r.Season: r.v for r in back.groupBy("Season").agg(F.max("Venue").alias("v")).collect()}
    assert venues["2025-2026"] == "Replaced" and venues["2021-2022"] != "Replaced"


def test_ingest_run_records_reports_and_urls(spark, sf01):
    base = tempfile.mkdtemp(prefix="ingest-")
    reports, done = f"{base}/reports", f"{base}/done"
    rows = pages.record_match_reports(spark, sf01, reports, done, f"{base}/matches")
    n = rows.count()
    assert n == spark.read.parquet(reports).count() == spark.read.parquet(done).count()
    seasons = {r.Season for r in spark.read.parquet(f"{base}/matches").select("Season").distinct().collect()}
    assert seasons


def test_raw_squad_sheets_keep_two_header_rows(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="raw-squad-"), "sheets")
    pages.write_raw_squad_sheets(spark, sf01, out)
    raw = spark.read.parquet(out)
    first = {r.c04 for r in raw.where("line_no = 1").collect()}
    second = {r.c00 for r in raw.where("line_no = 2").collect()}
    assert first == {"Playing Time"} and second == {"Squad"}
    data = raw.where("line_no > 2 AND c00 <> 'Squad'").count()
    assert data == pages.ingest_squad_pages(spark, sf01).count()
