"""The long predictor table round-trips to the wide one; splits and upcoming rows follow their rules."""

from pyspark.sql import functions as F

from formline.columns import PREDICTORS
from formline.plans import features, matches


def test_long_form_round_trips(spark, sf01):
    wide = features.features(spark, sf01, drop_unknown=False)
    long = features.match_features(spark, sf01, drop_unknown=False)
    pos = {r.feature: r.position for r in long.select("feature", "position").distinct().collect()}
    assert pos == {n: i + 1 for i, n in enumerate(PREDICTORS)}
    back = long.groupBy("Season", "Date", "Home", "Away", "target").pivot("feature", PREDICTORS).agg(F.first("value"))
    cols = ["Season", "Date", "Home", "Away", "target"] + PREDICTORS
    want = wide.select("Season", "Date", "Home", "Away", "target", *[F.col(c).cast("double") for c in PREDICTORS])
    assert back.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(back.select(*cols)).count() == 0


def test_drop_unknown_keeps_played_fixtures(spark, sf01):
    played = matches.outcome_label(spark, sf01).where("target IS NOT NULL").count()
    assert features.match_features(spark, sf01).count() == 66 * played


def test_upcoming_rows(spark, sf01):
    up = features.upcoming_fixtures(spark, sf01).select("Date", "Home", "Away").distinct()
    m = matches.build_matches_table(spark, sf01).where(
        "Season = '2025-2026' AND (HomeGoals IS NULL OR AwayGoals IS NULL)").select("Date", "Home", "Away")
    assert up.exceptAll(m).count() == 0 and m.exceptAll(up).count() == 0
