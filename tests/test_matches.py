"""Matches table rules on small invented rows, odd ones included."""

import pytest

from formline.plans import features, matches
from tests.tables import match_rows, write_tables

F1 = "matches/x/matches_2025-2026.csv"
F2 = "matches/x/matches_2025-2026_rerun.csv"


def row(file, line, date, home, away, venue="G", time="15:00", hg=1.0, ag=0.0, season="2025-2026"):
    return (file, line, season, 1, date, time, home, away, venue, None, hg, ag, None, None, None)


@pytest.fixture(scope="module")
def odd_dir(spark):
    # made-up rows: padded names, a rerun copy, an in-file repeat, bad dates and missing names
    rows = [
        row(F1, 2, "2025-08-16 00:00:00+00:00", " Alpha ", "Beta", venue="b", hg=1.0),
        row(F2, 2, "2025-08-16", "Alpha", "Beta ", venue="b", hg=3.0),
        row(F1, 3, "2025-08-17", "Gamma", "Delta", venue="a", hg=float("nan")),
        row(F1, 9, "2025-08-17", "Gamma", "Delta", venue="a", hg=2.0),
        row(F1, 4, "TBC", "Beta", "Alpha"),
        row(F1, 5, "2025-13-40", "Beta", "Gamma"),
        row(F1, 6, "", "Beta", "Delta"),
        row(F1, 7, "2025-08-20", None, "Alpha"),
        row(F1, 8, "2025-08-20", "  ", "Alpha"),
        row(F1, 10, "2025-08-23", "Delta", "Alpha", venue=None, time=None, hg=None, ag=None),
        row(F1, 11, "2025-08-23", "beta", "Gamma", venue="B", time="15:00 (16:00)", hg=None, ag=None),
    ]
    return write_tables(spark, {"match_rows": match_rows(spark, rows)})


def test_last_copy_wins_and_bad_rows_drop(spark, odd_dir):
    got = {(r.Home, r.Away): r for r in matches.build_matches_table(spark, odd_dir).collect()}
    assert set(got) == {("Alpha", "Beta"), ("Gamma", "Delta"), ("Delta", "Alpha"), ("beta", "Gamma")}
    assert got[("Alpha", "Beta")].HomeGoals == 3
    assert got[("Gamma", "Delta")].HomeGoals == 2


def test_missing_season_column_fails(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/match_rows.parquet").drop("Season")
    with pytest.raises(ValueError):
        matches.clean_match_rows(rows)


def test_category_codes_sorted_by_code_point(spark, odd_dir):
    got = {(r.Home, r.Away): (r.OppCode, r.HomeCode, r.VenueCode)
           for r in matches.category_codes(spark, odd_dir).collect()}
    # venues b, a, NULL, B give 2, 1, -1, 0
    assert got[("Alpha", "Beta")][2] == 2 and got[("Gamma", "Delta")][2] == 1
    assert got[("Delta", "Alpha")][2] == -1 and got[("beta", "Gamma")][2] == 0
    # homes Alpha, Delta, Gamma, beta: 'beta' sorts after the capitals
    assert got[("beta", "Gamma")][1] == 3 and got[("Alpha", "Beta")][1] == 0


def test_next_fixtures_ties_by_home_then_away(spark, odd_dir):
    got = features.next_fixtures(spark, odd_dir).orderBy("rank").collect()
    assert [(r.rank, r.Home) for r in got] == [(1, "Delta"), (2, "beta")]
    assert str(got[0].KickoffUtc) == "2025-08-22 23:00:00" and str(got[1].KickoffUtc) == "2025-08-23 14:00:00"


def test_season_splits_may_overlap(spark, sf01):
    s = features.season_split(spark, sf01, val="2024-2025", test="2024-2025").where("position = 1")
    per = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert per["val"] == per["test"] > 0
