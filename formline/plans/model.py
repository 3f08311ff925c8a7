"""Outcome model: a class-weighted random forest over the 66 predictors.

Training rows come from the season split; missing predictors are filled
with training means; each class is weighted n / (k x count).  The forest is
refitted from scratch on train plus validation, then on all played rows, and
the final model scores the earliest upcoming fixtures.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.columns import MATCH_KEY, PREDICTORS
from formline.functions import probabilities as pr
from formline.operators import forest, metrics
from formline.operators.thresholds import tune
from formline.plans import features as ft
from formline.plans.matches import league_table
from formline.functions import dates
from formline.operators.ranking import top_k
from formline.session import cut_lineage, spread

# Trees that a task counts rows for at least; each task unpacks its block of rows once for all of them.
GROUP_TREES = 25


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 600
    max_depth: int = 10
    min_rows_per_leaf: int = 3
    max_bins: int = 32
    seed: int = 42


@dataclass
class TreeGroup:
    """Some trees of a forest."""
    trees: list[forest.Tree]

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)


@dataclass
class MatchForest:
    """A fitted forest, as groups of trees, with the fill values, bin edges and class weights learned from its training rows."""
    fill: np.ndarray
    edges: list[np.ndarray]
    weights: np.ndarray
    depth: int
    groups: list[TreeGroup]

    def score(self, rows: DataFrame, thresholds=None, default=None) -> DataFrame:
        """Rows with p_home_loss, p_draw, p_home_win and pred_class added.

        Every tree has one vote, which it divides among the classes.  A class
        absent from training has probability 0.  Without thresholds the class
        is the most probable, ties to the lowest.
        """
        trees = [t for g in self.groups for t in g.trees]
        out = rows.withColumn("_votes", forest.votes(rows, PREDICTORS, self.fill, self.edges, self.weights, trees, self.depth))
        out = out.withColumns({n: F.col("_votes")[i] for i, n in enumerate(("p_home_loss", "p_draw", "p_home_win"))}).drop("_votes")
        p = (F.col("p_home_loss"), F.col("p_draw"), F.col("p_home_win"))
        if thresholds is None and default is None:
            decision = pr.argmax_class(*p)
        else:
            decision = pr.threshold_decision(*p, tuple(thresholds or (None, None, None)), default)
        return out.withColumn("pred_class", decision)

    def importances(self) -> list[tuple[str, float]]:
        """Mean impurity importance of each predictor over all trees."""
        total = np.zeros(len(PREDICTORS))
        for tree in (t for g in self.groups for t in g.trees):
            total += np.bincount(tree.feature, tree.gain, len(PREDICTORS)) / (tree.gain.sum() or 1.0)
        return [(name, float(v)) for name, v in zip(PREDICTORS, total / (total.sum() or 1.0))]


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings()) -> MatchForest:
    """Fit the weighted forest on training fixtures (wide rows with ``target``)."""
    classes = {r["target"]: r for r in ft.class_weight_table(train).collect()}
    if not classes:
        raise ValueError("no played fixture to fit a forest on")
    weights = np.array([classes[c]["weight"] if c in classes else 0.0 for c in range(3)])
    blocks = math.ceil(sum(r["count"] for r in classes.values()) / forest.BLOCK_ROWS)
    fill, edges, trees = forest.fit(train, PREDICTORS, weights, blocks, settings.num_trees, settings.max_depth,
                                    settings.min_rows_per_leaf, settings.max_bins, settings.seed, MATCH_KEY, GROUP_TREES)
    return MatchForest(fill, edges, weights, settings.max_depth,
                       [TreeGroup(trees[i:i + GROUP_TREES]) for i in range(0, len(trees), GROUP_TREES)])


@dataclass(frozen=True)
class SeasonSplit:
    """Seasons to train on, to validate on and to test on."""
    train: tuple[str, ...] = ft.TRAIN_SEASONS
    val: str = ft.VAL_SEASON
    test: str = ft.TEST_SEASON

    def warn_overlap(self) -> None:
        """Fixtures in two parts make scores look better than they are."""
        named = [*dict.fromkeys(self.train), self.val, self.test]
        twice = sorted({s for s in named if named.count(s) > 1})
        if twice:
            warnings.warn(f"season(s) in more than one of the training, validation and test parts: {', '.join(twice)}", stacklevel=3)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, dealt out evenly: every tree votes on every row that is scored, which few tasks would do slowly."""
    return cut_lineage(spread(ft.features(spark, data_dir, drop_unknown=False)))


def _splits(spark: SparkSession, data_dir: str, seasons: SeasonSplit = SeasonSplit()):
    wide = _features(spark, data_dir)
    s = ft.split_features(wide, seasons.train, seasons.val, seasons.test)
    return wide, s.where("split = 'train'").drop("split"), s.where("split = 'val'").drop("split"), \
        s.where("split = 'test'").drop("split")


_SCORED = [*MATCH_KEY, "target", "pred_class", "p_home_loss", "p_draw", "p_home_win"]


def train_forest(spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Fit on the training seasons and score each validation fixture."""
    _, train, val, _ = _splits(spark, data_dir)
    return fit_forest(train, settings).score(val).select(*_SCORED)


def validation_report(scored_val: DataFrame) -> DataFrame:
    """Accuracy and class report of scored validation rows."""
    return metrics.report_with_accuracy(scored_val)


def evaluate_holdout(spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings(),
                     thresholds=None, default=None) -> DataFrame:
    """Refit on train plus validation and report on the played test rows."""
    _, train, val, test = _splits(spark, data_dir)
    model = fit_forest(train.unionByName(val), settings)
    return metrics.report_with_accuracy(model.score(test, thresholds, default))


def progressive_refit(spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Refit from scratch on train plus validation, then on all played rows (no retuning).

    One row per refit: the fixtures it was fitted on and its accuracy and macro
    precision on the played test rows (in-sample for the last refit).
    """
    _, train, val, test = _splits(spark, data_dir)
    out = []
    for stage, rows in (("train+val", train.unionByName(val)), ("all played", train.unionByName(val).unionByName(test))):
        scored = fit_forest(rows, settings).score(test).persist()
        acc = metrics.accuracy(scored).first()
        mp = metrics.macro_precision(scored).first()
        out.append((stage, rows.count(), acc["accuracy"] if acc else None, mp["macro_precision"] if mp else None))
        scored.unpersist()
    return spark.createDataFrame(out, "stage string, fixtures bigint, accuracy double, macro_precision double")


@dataclass
class RunResult:
    predictions: DataFrame
    prediction_features: DataFrame
    validation: DataFrame
    test: DataFrame
    model: MatchForest
    # One row of t0, t1, t2 and their validation macro precision, if thresholds were learned.
    thresholds: DataFrame | None = None


def run(spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings(), k: int = 10,
        thresholds=None, default=None, seasons: SeasonSplit = SeasonSplit(), learn_thresholds: bool = False) -> RunResult:
    """Features on all history, fit, validate, refit twice and predict the k earliest upcoming fixtures.

    With ``learn_thresholds`` the thresholds that score best on the validation
    season decide the test and upcoming fixtures too; the refits keep them.
    """
    seasons.warn_overlap()
    wide, train, val, test = _splits(spark, data_dir, seasons)
    scored_val = cut_lineage(fit_forest(train, settings).score(val))
    p = {"p0": F.col("p_home_loss"), "p1": F.col("p_draw"), "p2": F.col("p_home_win")}
    learned = None
    if learn_thresholds:
        learned = tune(scored_val.withColumns(p), default=default)
        best = learned.first()
        if best is None:
            raise ValueError(f"season {seasons.val} has no played fixture to learn thresholds from")
        thresholds = best["t0"], best["t1"], best["t2"]
    if thresholds is not None or default is not None:
        scored_val = scored_val.withColumn("pred_class", pr.threshold_decision(*p.values(), tuple(thresholds or (None, None, None)), default))
    second = fit_forest(train.unionByName(val), settings)
    test_report = metrics.report_with_accuracy(second.score(test, thresholds, default))
    final = fit_forest(train.unionByName(val).unionByName(test), settings)
    nxt = ft.earliest(ft.upcoming(wide, seasons.test), k).drop("rank")
    scored = final.score(nxt, thresholds, default)
    preds = scored.select(
        "Season", "Home", "Away", F.col("KickoffUtc").alias("Date"), "pred_class",
        pr.class_label(F.col("pred_class")).alias("pred_label"), "p_home_loss", "p_draw", "p_home_win",
        *[F.lit(t).alias(f"t{i}") for i, t in enumerate(thresholds if learn_thresholds else ())])
    feats = ft.long_predictors(nxt, extra=())
    return RunResult(preds, feats, metrics.report_with_accuracy(scored_val), test_report, final, learned)


def train_and_predict(spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings(),
                      k: int = 10) -> DataFrame:
    """Predictions for the ten earliest upcoming fixtures after the full fit-validate-refit run."""
    return run(spark, data_dir, settings, k).predictions


def train_tune_predict(spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings(), k: int = 10,
                       seasons: SeasonSplit = SeasonSplit(), fallback: int = 2) -> DataFrame:
    """Predictions decided with thresholds learned on the validation season; ``fallback`` is the class of rows that reach none."""
    return run(spark, data_dir, settings, k, default=fallback, seasons=seasons, learn_thresholds=True).predictions


def write_run(result: RunResult, out_dir: str) -> None:
    """Write predictions, predicted fixtures' feature rows, both reports and learned thresholds as CSV."""
    result.predictions.withColumn("Date", dates.iso_utc(F.col("Date"))).coalesce(1).write.mode("overwrite") \
        .csv(f"{out_dir}/predictions", header=True)
    ft.write_prediction_features(result.prediction_features, f"{out_dir}/prediction_features")
    result.validation.coalesce(1).write.mode("overwrite").csv(f"{out_dir}/validation_report", header=True)
    result.test.coalesce(1).write.mode("overwrite").csv(f"{out_dir}/test_report", header=True)
    if result.thresholds is not None:
        result.thresholds.coalesce(1).write.mode("overwrite").csv(f"{out_dir}/thresholds", header=True)


def top_features(spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings(), k: int = 10) -> DataFrame:
    """The k predictors with the largest impurity importance in the model fitted on all played rows.

    Refits are from scratch, so the final model depends only on the rows of
    its own fit; this fits it directly.
    """
    _, train, val, test = _splits(spark, data_dir)
    final = fit_forest(train.unionByName(val).unionByName(test), settings)
    imp = spark.createDataFrame(final.importances(), "feature string, importance double")
    return top_k(imp, [F.col("importance").desc(), F.col("feature")], k).select("rank", "feature", "importance")


def backtest_seasons(spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Every season but the first scored by a forest fitted on all earlier ones, beside a naive guess.

    The naive guess is the most frequent result so far.  Features are built once;
    there is one fit for each season, and only the numbers of fixtures by season
    and result are read back.
    """
    played = cut_lineage(_features(spark, data_dir).where(F.col("target").isNotNull()))
    counts = {(r["Season"], r["target"]): r["count"] for r in played.groupBy("Season", "target").count().collect()}
    seasons = sorted({season for season, _ in counts})
    scored, rows = None, []
    for season in seasons[1:]:
        earlier = {c: sum(n for (s, t), n in counts.items() if s < season and t == c) for c in range(3)}
        guess = max(earlier, key=lambda c: (earlier[c], -c))
        of_season = {t: n for (s, t), n in counts.items() if s == season}
        rows.append((season, sum(earlier.values()), sum(of_season.values()), of_season.get(guess, 0) / sum(of_season.values())))
        part = fit_forest(played.where(F.col("Season") < season), settings).score(played.where(F.col("Season") == season)).select("Season", "target", "pred_class")
        scored = part if scored is None else scored.unionByName(part)
    known = spark.createDataFrame(rows, "Season string, trained bigint, scored bigint, naive_accuracy double")
    if scored is None:
        return known.select("Season", "trained", "scored", F.lit(0.0).alias("accuracy"), F.lit(0.0).alias("macro_precision"), "naive_accuracy")
    scored = cut_lineage(scored)
    return (known.join(metrics.accuracy(scored, groups=("Season",)).drop("n"), "Season").join(metrics.macro_precision(scored, groups=("Season",)), "Season")
            .select("Season", "trained", "scored", "accuracy", "macro_precision", "naive_accuracy"))


def projected_table(spark: SparkSession, data_dir: str, season: str = ft.TEST_SEASON, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Expected final points of every team: points so far and those that the last refitted model expects from all remaining fixtures."""
    wide, train, val, test = _splits(spark, data_dir)
    final = fit_forest(train.unionByName(val).unionByName(test), settings)
    side = lambda team, win: F.struct(F.col(team).alias("Team"), (3 * F.col(win) + F.col("p_draw")).alias("expected"))
    ahead = (final.score(ft.upcoming(wide, season)).select(F.inline(F.array(side("Home", "p_home_win"), side("Away", "p_home_loss"))))
             .groupBy("Team").agg(F.count("*").alias("remaining"), F.sum("expected").alias("expected")))
    return (league_table(spark, data_dir).where(F.col("Season") == season).join(ahead, "Team", "left")
            .select("Season", "Team", "played", "points", F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining"),
                    (F.col("points") + F.coalesce("expected", F.lit(0.0))).alias("expected_points")))
