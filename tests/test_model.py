"""The forest pipeline: the fixed parts exactly, the learned parts by their laws."""

import pytest
from pyspark.sql import functions as F

from formline.columns import PREDICTORS
from formline.plans import features, model

SMALL = model.ForestSettings(num_trees=12, max_depth=6)


def test_validation_scores(spark, sf01):
    scored = model.train_forest(spark, sf01, SMALL).collect()
    val = features.season_split(spark, sf01).where("split = 'val' AND position = 1").count()
    assert len(scored) == val
    for r in scored:
        p = (r.p_home_loss, r.p_draw, r.p_home_win)
        assert all(0.0 <= x <= 1.0 for x in p) and abs(sum(p) - 1.0) < 1e-9
        assert r.pred_class == max(range(3), key=lambda c: (p[c], -c))


def test_a_forest_does_not_depend_on_how_its_rows_are_dealt(spark, sf01, monkeypatch):
    monkeypatch.setattr(model, "GROUP_TREES", 50)
    played = features.features(spark, sf01).where("Season < '2023'").persist()
    settings = model.ForestSettings(num_trees=60, max_depth=4)
    one, many = (model.fit_forest(played.repartition(n), settings) for n in (1, 40))
    assert sum(g.getNumTrees for g in many.groups) == 60 and one.importances() == many.importances()
    assert sum(v for _, v in one.importances()) == pytest.approx(1)
    p = ["p_home_loss", "p_draw", "p_home_win"]
    for a, b in zip(*(f.score(played).orderBy("Date", "Home", "Away").select(p).collect() for f in (one, many))):
        assert a == pytest.approx(b, abs=1e-12) and sum(a) == pytest.approx(1, abs=1e-9)


def test_feature_rows_are_dealt_evenly_to_the_tasks_that_score_them(spark, sf01):
    sizes = model._features(spark, sf01).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and sizes.max() <= 2 * sizes.min()


def test_holdout_report(spark, sf01):
    rep = {r.label: r for r in model.evaluate_holdout(spark, sf01, SMALL).collect()}
    test_rows = features.season_split(spark, sf01).where("split = 'test' AND position = 1").count()
    assert rep["accuracy"].support == test_rows == rep["macro avg"].support
    for r in rep.values():
        assert 0.0 <= r.precision <= 1.0 and 0.0 <= r.recall <= 1.0 and 0.0 <= r.f1 <= 1.0


def test_predictions_cover_the_next_fixtures(spark, sf01):
    preds = model.train_and_predict(spark, sf01, SMALL)
    nxt = features.next_fixtures(spark, sf01).select("Home", "Away", F.col("KickoffUtc").alias("Date"))
    assert preds.select("Home", "Away", "Date").exceptAll(nxt).count() == 0
    assert preds.count() == nxt.count() == 10
    labels = {0: "Away Win", 1: "Draw", 2: "Home Win"}
    for r in preds.collect():
        assert labels[r.pred_class] == r.pred_label
        assert abs(r.p_home_loss + r.p_draw + r.p_home_win - 1.0) < 1e-9


def test_top_features(spark, sf01):
    rows = model.top_features(spark, sf01, SMALL).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    assert len({r.feature for r in rows}) == 10 and all(r.feature in PREDICTORS for r in rows)
    imp = [r.importance for r in rows]
    assert imp == sorted(imp, reverse=True) and all(0.0 <= x <= 1.0 for x in imp)


@pytest.mark.parametrize("where", ["odd"])
def test_class_weights(spark, request, where):
    d = request.getfixturevalue(where)
    w = {r.target: (r["count"], r.weight) for r in features.class_weights(spark, d).collect()}
    n, k = sum(c for c, _ in w.values()), len(w)
    for c, weight in w.values():
        assert abs(weight - n / (k * c)) < 1e-12


def test_forest_beats_the_majority_class_on_held_out_rows(spark, sf01):
    scored = model.train_forest(spark, sf01).toPandas()
    majority = scored.target.value_counts(normalize=True).max()
    assert (scored.pred_class == scored.target).mean() > majority


def test_thresholds_are_learned_on_validation_rows_and_kept(spark, sf01, tmp_path):
    result = model.run(spark, sf01, SMALL, default=2, learn_thresholds=True)
    t = result.thresholds.first()
    rows = result.predictions.collect()
    assert len(rows) == 10 and all(0.25 <= x <= 0.83 for x in (t.t0, t.t1, t.t2)) and 0 <= t.score <= 1
    for r in rows:
        p = (r.p_home_loss, r.p_draw, r.p_home_win)
        reached = [c for c in range(3) if p[c] >= (r.t0, r.t1, r.t2)[c]]
        assert (r.t0, r.t1, r.t2) == (t.t0, t.t1, t.t2)
        assert r.pred_class == max(reached, key=lambda c: (p[c], -c), default=2)
    macro = {r.label: r.precision for r in result.validation.collect()}["macro avg"]
    assert macro == pytest.approx(t.score)
    model.write_run(result, str(tmp_path))
    assert spark.read.csv(f"{tmp_path}/thresholds", header=True).count() == 1


def test_overlapping_seasons_give_a_warning():
    with pytest.warns(UserWarning, match="2023-2024"):
        model.SeasonSplit(val="2023-2024").warn_overlap()


def test_backtest_trains_on_earlier_seasons_only(spark, sf01):
    rows = sorted(model.backtest_seasons(spark, sf01, SMALL).collect(), key=lambda r: r.Season)
    played = features.features(spark, sf01).select("Season", "target").toPandas()
    seasons = sorted(played.Season.unique())
    assert [r.Season for r in rows] == seasons[1:]
    for r in rows:
        earlier, own = played[played.Season < r.Season].target, played[played.Season == r.Season].target
        guess = earlier.value_counts().sort_index().idxmax()
        assert (r.trained, r.scored, r.naive_accuracy) == (len(earlier), len(own), pytest.approx((own == guess).mean()))
        assert r.accuracy * r.scored == pytest.approx(round(r.accuracy * r.scored)) and 0 <= r.macro_precision <= 1


def test_projected_points(spark, sf01):
    rows = model.projected_table(spark, sf01, settings=SMALL).collect()
    left = sum(r.remaining for r in rows) / 2
    assert left > 0 and 2 * left - 1e-6 <= sum(r.expected_points - r.points for r in rows) <= 3 * left + 1e-6
    for r in rows:
        assert r.points <= r.expected_points <= r.points + 3 * r.remaining
