"""Rolling form: worked example, brute force, no look-ahead and partition independence."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from formline.columns import MEASURES, measure_source
from formline.plans import features, matches
from tests.tables import match_rows, write_tables


def test_home_form_worked_example(spark):
    goals = [2, 0, None, 4, None, None, None, None]
    rows = [("matches/x/matches_2025-2026.csv", i + 2, "2025-2026", i + 1, f"2025-09-{i + 1:02d}", "15:00",
             "Alpha", f"Opp{i}", "Ground", None, None if g is None else float(g), 0.0, None, None, None)
            for i, g in enumerate(goals)]
    d = write_tables(spark, {"match_rows": match_rows(spark, rows)})
    got = features.home_form(spark, d).orderBy("Date").select("G_L3").collect()
    assert [r[0] for r in got] == [None, 2.0, 1.0, 1.0, 2.0, 4.0, 4.0, None]


def _brute_force(m: pd.DataFrame, side: str, n: int, overall: bool) -> pd.DataFrame:
    """Shift-then-rolling mean per team, the plain pandas statement of form."""
    parts = []
    for s in ("Home", "Away"):
        o = "Away" if s == "Home" else "Home"
        t = pd.DataFrame({"Date": m["Date"], "Home": m["Home"], "Away": m["Away"], "team": m[s], "opp": m[o], "side": s})
        for x in MEASURES:
            t[x] = m[measure_source(x, s)].astype(float)
        parts.append(t)
    t = pd.concat(parts)
    if not overall:
        t = t[t["side"] == side]
    t = t.sort_values(["team", "Date", "opp", "side"])
    roll = t.groupby("team")[list(MEASURES)].transform(lambda c: c.shift(1).rolling(n, min_periods=1).mean())
    out = pd.concat([t[["Date", "Home", "Away", "side"]], roll], axis=1)
    return out


@pytest.mark.parametrize("where", ["sf01", "odd", "sf0001"])
def test_form_equals_brute_force(spark, request, where):
    d = request.getfixturevalue(where)
    m = matches.matches(spark, d).toPandas()
    wide = features.form_table(matches.matches(spark, d)).toPandas().set_index(["Date", "Home", "Away"])
    home = _brute_force(m, "Home", 3, False).set_index(["Date", "Home", "Away"])
    over = _brute_force(m, None, 5, True)
    over_home = over[over["side"] == "Home"].set_index(["Date", "Home", "Away"])
    over_away = over[over["side"] == "Away"].set_index(["Date", "Home", "Away"])
    away = _brute_force(m, "Away", 3, False).set_index(["Date", "Home", "Away"])
    for x in MEASURES:
        pd.testing.assert_series_equal(wide[f"{x}_L3"].sort_index(), home[x].sort_index(), check_names=False)
        pd.testing.assert_series_equal(wide[f"Away_{x}_L3"].sort_index(), away[x].sort_index(), check_names=False)
        pd.testing.assert_series_equal(wide[f"HomeOverall_{x}_L5"].sort_index(), over_home[x].sort_index(), check_names=False)
        pd.testing.assert_series_equal(wide[f"AwayOverall_{x}_L5"].sort_index(), over_away[x].sort_index(), check_names=False)


def test_form_never_sees_current_or_later_matches(spark, sf01):
    m = matches.matches(spark, sf01)
    target = m.orderBy("Date", "Home").select("Date", "Home", "Away").offset(300).limit(1).first()
    hit = (F.col("Date") == target["Date"]) & (F.col("Home") == target["Home"]) & (F.col("Away") == target["Away"])
    changed = m.withColumns({"HomexG": F.when(hit, F.lit(99.0)).otherwise(F.col("HomexG")),
                             "HomeGoals": F.when(hit, F.lit(9)).otherwise(F.col("HomeGoals"))})
    before = features.form_table(m).where(F.col("Date") <= target["Date"])
    after = features.form_table(changed).where(F.col("Date") <= target["Date"])
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_form_does_not_depend_on_partitioning(spark, sf01):
    m = matches.matches(spark, sf01)
    a = features.form_table(m)
    b = features.form_table(m.repartition(3, "Venue"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_strength_is_the_same_for_other_partitions_and_block_lengths(spark, sf01, monkeypatch):
    def strengths():
        return {tuple(r) for r in features.team_strength(spark, sf01).collect()}

    before, first = spark.conf.get("spark.sql.shuffle.partitions"), strengths()
    monkeypatch.setattr(features, "BLOCK_ROWS", 7)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert strengths() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
