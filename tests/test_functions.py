"""Hand-worked values of the column expressions."""

import datetime as dt

from pyspark.sql import functions as F

from formline.functions import dates, text
from formline.functions import probabilities as pr


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_canonical_labels(spark):
    df = one_col(spark, ["Shots on Target", "passing accuracy:", "2nd half", "AERIALS  won"])
    got = [r[0] for r in df.select(text.canonical_label(F.col("x"))).collect()]
    assert got == ["ShotsOnTarget", "PassingAccuracy", "2NdHalf", "AerialsWon"]


def test_split_scores(spark):
    df = one_col(spark, ["2–1", "2 - 1", "2—1", "(4) 1–1 (3)", None, " 10-0 "])
    h, a = text.split_score(F.col("x"))
    got = [tuple(r) for r in df.select(h, a).collect()]
    assert got == [(2, 1), (2, 1), (None, None), (None, None), (None, None), (10, 0)]


def test_page_numbers(spark):
    df = one_col(spark, ["45.2%", "1,234", "1234", "–3", "12", "abc", "1,23"])
    got = [r[0] for r in df.select(text.page_number(F.col("x"))).collect()]
    assert got == [45.2, 1234.0, None, -3.0, 12.0, None, None]


def test_plain_numbers_never_nan(spark):
    df = one_col(spark, ["NaN", "nan", "1e3", "-2.5", "+4", ".5", "2,340", "inf"])
    got = [r[0] for r in df.select(text.plain_number(F.col("x"))).collect()]
    assert got == [None, None, 1000.0, -2.5, 4.0, 0.5, None, None]


def test_made_attempted(spark):
    df = one_col(spark, ["4 of 10 - 40%", "4/10", "55%", "- 3 of 6"])
    m = text.made_attempted(F.col("x"))
    got = [tuple(r) for r in df.select(m["made"], m["att"], m["pct"]).collect()]
    assert got == [(4.0, 10.0, 40.0), (4.0, 10.0, None), (55.0, None, 55.0), (3.0, 6.0, None)]


def test_normalize_text(spark):
    # made-up padded names with a no-break space and dashes
    df = one_col(spark, [" Balaby FC ", "2–1", "a—b", None])
    got = [r[0] for r in df.select(text.normalize_text(F.col("x"))).collect()]
    assert got == ["Balaby FC", "2-1", "a-b", ""]


def test_time_parts(spark):
    df = one_col(spark, ["9:05", "15:00 (16:00)", "24:00", None, "12:60", "00:00"])
    h, m = dates.time_parts(F.col("x"))
    got = [tuple(r) for r in df.select(h, m).collect()]
    assert got == [(9, 545), (-1, -1), (-1, -1), (-1, -1), (-1, -1), (0, 0)]


def test_kickoff_utc(spark):
    rows = [(dt.date(2025, 10, 18), "12:30"), (dt.date(2025, 8, 16), None), (dt.date(2025, 3, 30), "01:30"),
            (dt.date(2025, 1, 4), "15:00 (16:00)"), (dt.date(2025, 1, 4), "25:00")]
    df = spark.createDataFrame(rows, "d date, t string")
    got = [r[0] for r in df.select(dates.iso_utc(dates.kickoff_utc(F.col("d"), F.col("t")))).collect()]
    assert got == ["2025-10-18T11:30:00Z", "2025-08-15T23:00:00Z", "2025-03-30T01:00:00Z", "2025-01-04T15:00:00Z", None]


def test_parse_instant(spark):
    df = one_col(spark, ["2025-08-16 00:00:00+00:00", "2025-08-16", "2025-13-40", "TBC", "", None,
                         "2025-10-18T11:30:00Z", "2025-08-16 01:00+02:00"])
    got = [r[0] for r in df.select(dates.iso_utc(dates.parse_instant(F.col("x")))).collect()]
    assert got == ["2025-08-16T00:00:00Z", "2025-08-16T00:00:00Z", None, None, None, None,
                   "2025-10-18T11:30:00Z", "2025-08-15T23:00:00Z"]


def test_season_label(spark):
    df = spark.createDataFrame([(dt.date(2025, 8, 1),), (dt.date(2026, 7, 31),)], "d date")
    got = [r[0] for r in df.select(dates.season_label(dates.season_end_year(F.col("d")))).collect()]
    assert got == ["2025-2026", "2025-2026"]


def probs(spark, rows):
    return spark.createDataFrame(rows, "p0 double, p1 double, p2 double")


def test_threshold_decision(spark):
    df = probs(spark, [(0.40, 0.35, 0.25), (0.4, 0.2, 0.4)])
    p = (F.col("p0"), F.col("p1"), F.col("p2"))
    assert [r[0] for r in df.select(pr.threshold_decision(*p, (0.5, 0.33, 0.5))).collect()] == [1, 0]
    assert [r[0] for r in df.select(pr.threshold_decision(*p, (0.5, 0.5, 0.5), 2)).collect()][0] == 2
    assert [r[0] for r in df.select(pr.threshold_decision(*p, (0.5, 0.5, 0.5))).collect()][0] == 0
    assert [r[0] for r in df.select(pr.argmax_class(*p)).collect()] == [0, 0]


def test_pick_prefers_home_then_draw(spark):
    df = probs(spark, [(0.4, 0.2, 0.4), (1 / 3, 1 / 3, 1 / 3), (0.5, 0.3, 0.2)])
    name, prob = pr.pick(F.col("p2"), F.col("p1"), F.col("p0"))
    assert [r[0] for r in df.select(name).collect()] == ["Home", "Home", "Away"]


def test_confidence_and_bands(spark):
    df = probs(spark, [(0.5996, 0.2, 0.2004)])
    p = (F.col("p0"), F.col("p1"), F.col("p2"))
    pct = pr.confidence_pct(*p)
    r = df.select(pct, pr.confidence_category(pct), pr.risk_level(pct), pr.prediction_difficulty(pct)).first()
    assert tuple(r) == (60.0, "High (60-70%)", "Low Risk", "Moderate")


def test_rounding_is_half_even_on_scaled_value(spark):
    df = one_col(spark, [1.015, 1.225, 2.5], "double")
    got = [r[0] for r in df.select(pr.round_even(F.col("x"), 2)).collect()]
    assert got == [1.01, 1.23, 2.5]


def test_implied_odds(spark):
    df = one_col(spark, [0.5, 0.25, 0.8, 0.0, 1.0], "double")
    got = [tuple(r) for r in df.select(pr.decimal_odds(F.col("x")), pr.american_odds(F.col("x"))).collect()]
    assert got[:3] == [(2.0, -100), (4.0, 300), (1.25, -400)]
    assert got[3][1] > 0 and got[4][1] < 0
