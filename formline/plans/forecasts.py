"""Jobs over saved forecast runs: scoring against results, thresholds, board and odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.functions import dates
from formline.functions import probabilities as pr
from formline.functions.text import strip_space
from formline.operators import metrics, thresholds
from formline.operators.ranking import top_k
from formline.plans import matches as mt
from formline.sources.tables import read_table

PROBS = ("p_home_loss", "p_draw", "p_home_win")
DEFAULT_AS_OF = "2026-01-10T06:00:00Z"


def forecast_rows(spark: SparkSession, data_dir: str, complete: bool = True) -> DataFrame:
    """Saved forecasts, exact repeats once; with ``complete`` only rows with all three probabilities."""
    f = read_table(spark, data_dir, "forecasts").dropDuplicates()
    return only_complete(f) if complete else f


def only_complete(f: DataFrame) -> DataFrame:
    return f.where(F.col("p_home_loss").isNotNull() & F.col("p_draw").isNotNull() & F.col("p_home_win").isNotNull())


def latest_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete rows of the newest run, none if that run has none; older runs never stand in."""
    return only_complete(latest_run(forecast_rows(spark, data_dir, complete=False)))


def latest_run(f: DataFrame) -> DataFrame:
    """Rows of the latest run_at (an equi-join with the one-row maximum)."""
    last = f.agg(F.max("run_at").alias("run_at"))
    return f.join(F.broadcast(last), "run_at")


def _p():
    return F.col("p_home_loss"), F.col("p_draw"), F.col("p_home_win")


def outcomes(f: DataFrame, m: DataFrame, also=()) -> DataFrame:
    """Forecasts paired with the played fixture of the same season and teams; ``also`` names further columns of ``m``."""
    played = mt.with_target(m).where(F.col("target").isNotNull()).select(
        F.col("Season").alias("_s"), F.col("Home").alias("_h"), F.col("Away").alias("_a"), "target", *also)
    j = f.join(played, (f["Season"] == played["_s"]) & (strip_space(f["Home"]) == played["_h"])
               & (strip_space(f["Away"]) == played["_a"]), "inner")
    return j.select("run_at", "Season", "Home", "Away", "pred_class", *PROBS, "target", *also)


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved forecast paired with the fixture's actual result once it is known."""
    return outcomes(forecast_rows(spark, data_dir), mt.matches(spark, data_dir))


def threshold_decision(spark: SparkSession, data_dir: str, t0=None, t1=None, t2=None, default=None) -> DataFrame:
    """Each forecast's class re-decided under per-class thresholds and an optional default."""
    f = forecast_rows(spark, data_dir)
    return f.select("run_at", "Home", "Away", pr.threshold_decision(*_p(), (t0, t1, t2), default).alias("decided"))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often outcomes forecast with a probability of each tenth came true, for every class."""
    classes = F.array(*[F.struct(F.lit(c).alias("class"), F.col(p).alias("p")) for c, p in enumerate(PROBS)])
    each = forecast_outcomes(spark, data_dir).select("target", F.inline(classes))
    # Counted edges keep 0.3 and the like in the bin that they begin.
    edges = F.array(*[F.lit(b / 10) for b in range(1, 10)])
    return (each.groupBy("class", F.size(F.filter(edges, lambda e: e <= F.col("p"))).alias("bin"))
            .agg(F.count("*").alias("forecasts"), F.avg("p").alias("mean_probability"),
                 F.avg((F.col("target") == F.col("class")).cast("double")).alias("observed_share")))


def _with_p(df: DataFrame) -> DataFrame:
    return df.withColumns({"p0": F.col("p_home_loss"), "p1": F.col("p_draw"), "p2": F.col("p_home_win")})


def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro precision of every coarse threshold triple over forecasts with known results."""
    rows = _with_p(forecast_outcomes(spark, data_dir))
    return thresholds.grid_scores(rows).select("t0", "t1", "t2", "score")


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class thresholds maximising macro precision, coarse then fine."""
    return thresholds.tune(_with_p(forecast_outcomes(spark, data_dir)))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of forecasts whose class matched the result."""
    return metrics.accuracy(forecast_outcomes(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per result class, with macro and weighted means."""
    return metrics.class_report(forecast_outcomes(spark, data_dir))


def macro_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision over the result classes occurring in truth or prediction."""
    o = forecast_outcomes(spark, data_dir)
    return metrics.macro_precision(o)


def forecast_accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accuracy and macro precision of each saved run once results came in."""
    o = forecast_outcomes(spark, data_dir)
    acc = metrics.accuracy(o, groups=("run_at",))
    mp = metrics.macro_precision(o, groups=("run_at",))
    return acc.join(mp, "run_at").select("run_at", "n", "accuracy", "macro_precision")


# -------------------------------------------------------------- derived

def with_confidence(f: DataFrame) -> DataFrame:
    p = _p()
    return f.withColumns({
        "Confidence": pr.confidence(*p),
        "ConfidencePct": pr.confidence_pct(*p),
        "PredictionCertainty": pr.round_even(pr.spread(*p), 3),
        "spread": pr.spread(*p),
    })


def confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence, confidence percent and certainty spread of each forecast."""
    return with_confidence(forecast_rows(spark, data_dir)).select(
        "run_at", "Home", "Away", "Confidence", "ConfidencePct", "PredictionCertainty")


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, risk and difficulty bands of each forecast's rounded confidence."""
    c = with_confidence(forecast_rows(spark, data_dir))
    pct = F.col("ConfidencePct")
    return c.select("run_at", "Home", "Away", "ConfidencePct",
                    pr.confidence_category(pct).alias("ConfidenceCategory"),
                    pr.risk_level(pct).alias("RiskLevel"),
                    pr.prediction_difficulty(pct).alias("PredictionDifficulty"))


def match_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stakes label from the unrounded spread of each forecast's probabilities."""
    c = with_confidence(forecast_rows(spark, data_dir))
    return c.select("run_at", "Home", "Away", "spread", pr.match_importance(F.col("spread")).alias("MatchImportance"))


def model_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home favourite, away favourite or tight, from the win probabilities."""
    f = forecast_rows(spark, data_dir)
    return f.select("run_at", "Home", "Away",
                    pr.model_expectation(F.col("p_home_win"), F.col("p_home_loss")).alias("ModelExpectation"))


def with_pick(f: DataFrame) -> DataFrame:
    name, prob = pr.pick(F.col("p_home_win"), F.col("p_draw"), F.col("p_home_loss"))
    return f.withColumns({
        "Pick": name, "PickProb": prob,
        "PickPct": pr.round_half_up(F.lit(100.0) * prob, 1),
        "PickWhole": F.floor(F.lit(100.0) * prob + F.lit(0.5)).cast("int"),
    })


def pick_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displayed outcome: the most probable of home, draw and away, ties in that order."""
    return with_pick(forecast_rows(spark, data_dir)).select("run_at", "Home", "Away", "Pick", "PickProb", "PickPct", "PickWhole")


def with_odds(f: DataFrame) -> DataFrame:
    sides = {"Home": "p_home_win", "Draw": "p_draw", "Away": "p_home_loss"}
    cols = {f"Dec{k}": pr.decimal_odds(F.col(v)) for k, v in sides.items()}
    cols.update({f"Us{k}": pr.american_odds(F.col(v)) for k, v in sides.items()})
    return f.withColumns(cols)


ODDS = ("DecHome", "DecDraw", "DecAway", "UsHome", "UsDraw", "UsAway")


def implied_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal and American odds of each forecast's three probabilities."""
    return with_odds(forecast_rows(spark, data_dir)).select("run_at", "Home", "Away", *ODDS)


def future(f: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Complete forecasts whose kickoff reads as an instant not before ``as_of``."""
    kick = dates.parse_instant(F.col("Date"))
    cut = dates.parse_instant(F.lit(as_of))
    ok = (kick.isNotNull() & (strip_space(F.col("Home")) != "") & (strip_space(F.col("Away")) != "")
          & F.col("p_home_loss").isNotNull() & F.col("p_draw").isNotNull() & F.col("p_home_win").isNotNull()
          & (kick >= cut))
    return f.withColumn("Kickoff", kick).where(ok)


def future_predictions(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The latest run's complete forecasts whose kickoff is not yet past."""
    f = future(latest_run(forecast_rows(spark, data_dir, complete=False)), as_of)
    return f.select("Home", "Away", "Kickoff", "pred_class", *PROBS)


def at_least(f: DataFrame, pct: float) -> DataFrame:
    t = min(max(float(pct), 0.0), 100.0) / 100.0
    return f.where(pr.confidence(*_p()) >= F.lit(t))


def min_confidence(spark: SparkSession, data_dir: str, pct: float = 0.0) -> DataFrame:
    """The latest run's forecasts whose top probability reaches a percentage floor."""
    f = at_least(latest_complete(spark, data_dir), pct)
    return f.select("Home", "Away", "Date", *PROBS)


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    return top_k(df, order, k)


def prediction_board(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, pct: float = 0.0,
                     mode: str = "kickoff", k: int = 10) -> DataFrame:
    """Upcoming picks above a confidence floor, by kickoff or by confidence, ten at most."""
    f = with_pick(at_least(future(latest_complete(spark, data_dir), as_of), pct))
    if mode == "confidence":
        order = [F.col("PickProb").desc(), F.col("Kickoff"), F.col("Home"), F.col("Away")]
    elif mode == "kickoff":
        order = [F.col("Kickoff"), F.col("Home"), F.col("Away")]
    else:
        raise ValueError(f"unknown board mode {mode!r}")
    return _ranked(f, order, k).select("rank", "Home", "Away", "Kickoff", "Pick", "PickProb", "PickPct",
                                       "p_home_win", "p_draw", "p_home_loss")


def odds_board(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Implied odds of the next future fixtures of the latest run, ignoring the confidence floor."""
    f = with_odds(future(latest_complete(spark, data_dir), as_of))
    return _ranked(f, [F.col("Kickoff"), F.col("Home"), F.col("Away")], k).select("rank", "Home", "Away", "Kickoff", *ODDS)


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions per label in the latest run, most frequent first."""
    f = latest_run(forecast_rows(spark, data_dir, complete=False))
    c = f.groupBy("pred_label").agg(F.count("*").alias("count"))
    return c.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("pred_label"))).cast("int")) \
            .select("rank", "pred_label", "count")


# ------------------------------------- the same results as DuckDB SQL (tests compare)
# Each constant states in plain SQL what the job of the same name returns,
# over the stored tables registered as views under their own names.

FORECASTS_CTE_SQL = """fc AS (
  SELECT DISTINCT * FROM forecasts
  WHERE p_home_loss IS NOT NULL AND p_draw IS NOT NULL AND p_home_win IS NOT NULL
), latest AS (
  SELECT * FROM fc WHERE run_at = (SELECT max(run_at) FROM fc)
)"""

FORECAST_OUTCOMES_SQL = f"""WITH {mt.MATCHES_CTE_SQL}, {FORECASTS_CTE_SQL},
played AS (SELECT Season, Home, Away, CAST(sign(HomeGoals - AwayGoals) + 1 AS INTEGER) AS target
           FROM matches WHERE HomeGoals IS NOT NULL AND AwayGoals IS NOT NULL)
SELECT f.run_at, f.Season, f.Home, f.Away, f.pred_class, f.p_home_loss, f.p_draw, f.p_home_win, p.target
FROM fc f JOIN played p ON f.Season = p.Season
  AND regexp_replace(f.Home, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') = p.Home
  AND regexp_replace(f.Away, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') = p.Away"""

_OUTCOMES_CTE = ("WITH " + mt.MATCHES_CTE_SQL + ", " + FORECASTS_CTE_SQL + """,
played AS (SELECT Season, Home, Away, CAST(sign(HomeGoals - AwayGoals) + 1 AS INTEGER) AS target
           FROM matches WHERE HomeGoals IS NOT NULL AND AwayGoals IS NOT NULL),
outcomes AS (
  SELECT f.run_at, f.Season, f.Home, f.Away, f.pred_class, f.p_home_loss, f.p_draw, f.p_home_win, p.target
  FROM fc f JOIN played p ON f.Season = p.Season
    AND regexp_replace(f.Home, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') = p.Home
    AND regexp_replace(f.Away, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') = p.Away
)""")

_PER_CLASS = """
cls AS (
  SELECT {g} cls, sum(support) AS support, sum(predicted) AS predicted, sum(tp) AS tp FROM (
    SELECT {g} target AS cls, 1 AS support, 0 AS predicted, CAST(target = pred_class AS INTEGER) AS tp FROM outcomes
    UNION ALL
    SELECT {g} pred_class AS cls, 0, 1, 0 FROM outcomes
  ) GROUP BY {g} cls
), prf AS (
  SELECT *, coalesce(tp / nullif(predicted, 0), 0.0) AS precision, coalesce(tp / nullif(support, 0), 0.0) AS recall
  FROM cls
)"""

ACCURACY_SQL = _OUTCOMES_CTE + """
SELECT count(*) AS n, avg(CAST(pred_class = target AS DOUBLE)) AS accuracy FROM outcomes"""

MACRO_PRECISION_SQL = _OUTCOMES_CTE + "," + _PER_CLASS.format(g="") + """
SELECT avg(precision) AS macro_precision FROM prf"""

CLASS_REPORT_SQL = _OUTCOMES_CTE + "," + _PER_CLASS.format(g="") + """,
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM prf)
SELECT CAST(cls AS VARCHAR) AS label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f HAVING count(*) > 0"""

FORECAST_ACCURACY_BY_RUN_SQL = _OUTCOMES_CTE + "," + _PER_CLASS.format(g="run_at,") + """
SELECT a.run_at, a.n, a.accuracy, m.macro_precision FROM
  (SELECT run_at, count(*) AS n, avg(CAST(pred_class = target AS DOUBLE)) AS accuracy FROM outcomes GROUP BY run_at) a
  JOIN (SELECT run_at, avg(precision) AS macro_precision FROM prf GROUP BY run_at) m ON a.run_at = m.run_at"""

_ARGMAX = ("CASE WHEN p_home_loss >= p_draw AND p_home_loss >= p_home_win THEN 0 "
           "WHEN p_draw >= p_home_win THEN 1 ELSE 2 END")

THRESHOLD_DECISION_SQL = f"""WITH {FORECASTS_CTE_SQL}
SELECT run_at, Home, Away, {_ARGMAX} AS decided FROM fc"""

# Among classes whose probability reaches its threshold, the most probable (ties
# to the lowest class); when none does, the most probable class overall.
_THRESHOLD_PICK = """CASE
  WHEN p_home_loss >= t0 AND (p_draw < t1 OR p_home_loss >= p_draw) AND (p_home_win < t2 OR p_home_loss >= p_home_win) THEN 0
  WHEN p_draw >= t1 AND (p_home_win < t2 OR p_draw >= p_home_win) THEN 1
  WHEN p_home_win >= t2 THEN 2
  ELSE {argmax} END""".format(argmax=_ARGMAX)


def _sql_scored(cand: str, name: str) -> str:
    """CTE ``name``: macro precision of every triple of CTE ``cand``, by brute force over ``outcomes``."""
    return f"""{name}_dec AS (SELECT t0, t1, t2, target, {_THRESHOLD_PICK} AS pred FROM outcomes, {cand}),
{name}_cls AS (
  SELECT t0, t1, t2, cls, sum(predicted) AS predicted, sum(tp) AS tp FROM (
    SELECT t0, t1, t2, target AS cls, 0 AS predicted, CAST(target = pred AS INTEGER) AS tp FROM {name}_dec
    UNION ALL
    SELECT t0, t1, t2, pred AS cls, 1, 0 FROM {name}_dec
  ) GROUP BY t0, t1, t2, cls),
{name} AS (SELECT t0, t1, t2, avg(coalesce(tp / nullif(predicted, 0), 0.0)) AS score FROM {name}_cls GROUP BY t0, t1, t2)"""


_COARSE_CTE = f"""g AS (SELECT CAST(0.33 AS DOUBLE) + CAST(0.0525 AS DOUBLE) * i AS t FROM range(9) r(i)),
cand AS (SELECT a.t AS t0, b.t AS t1, c.t AS t2 FROM g a, g b, g c),
{_sql_scored("cand", "coarse")}"""

# Every coarse triple scored by brute force.
THRESHOLD_GRID_SQL = _OUTCOMES_CTE + f""", {_COARSE_CTE}
SELECT t0, t1, t2, score FROM coarse"""


def _sql_fine(t: str) -> str:
    """Nine values around the coarse winner's ``t``, rounded to 3 places halves to even, clipped to [0, 1]."""
    x = f"(cb.{t} - CAST(0.08 AS DOUBLE) + CAST(0.02 AS DOUBLE) * i) * CAST(1000.0 AS DOUBLE)"
    return f"SELECT least(greatest(round_even({x}, 0) / CAST(1000.0 AS DOUBLE), 0.0), 1.0) AS t FROM cbest cb, range(9) r(i)"


_BEST = "ORDER BY round(score, 12) DESC NULLS LAST, t0, t1, t2 LIMIT 1"

# Coarse search, then a fine grid around the coarse winner; the fine winner
# replaces the coarse one only when its score is strictly higher.
TUNE_THRESHOLDS_SQL = _OUTCOMES_CTE + f""", {_COARSE_CTE},
cbest AS (SELECT * FROM coarse {_BEST}),
fcand AS (SELECT f0.t AS t0, f1.t AS t1, f2.t AS t2 FROM ({_sql_fine("t0")}) f0, ({_sql_fine("t1")}) f1, ({_sql_fine("t2")}) f2),
{_sql_scored("fcand", "fine")},
fbest AS (SELECT * FROM fine {_BEST}),
better AS (SELECT coalesce((SELECT round(score, 12) FROM fbest) > (SELECT round(score, 12) FROM cbest), false) AS b)
SELECT t0, t1, t2, score FROM fbest WHERE (SELECT b FROM better)
UNION ALL
SELECT t0, t1, t2, score FROM cbest WHERE NOT (SELECT b FROM better)
"""

CONFIDENCE_SQL = f"""WITH {FORECASTS_CTE_SQL}
SELECT run_at, Home, Away, greatest(p_home_loss, p_draw, p_home_win) AS Confidence,
       round_even(100.0 * greatest(p_home_loss, p_draw, p_home_win) * 10, 0) / 10 AS ConfidencePct,
       round_even((greatest(p_home_loss, p_draw, p_home_win) - least(p_home_loss, p_draw, p_home_win)) * 1000, 0) / 1000
         AS PredictionCertainty
FROM fc"""

CONFIDENCE_BANDS_SQL = f"""WITH {FORECASTS_CTE_SQL},
c AS (SELECT run_at, Home, Away, round_even(100.0 * greatest(p_home_loss, p_draw, p_home_win) * 10, 0) / 10 AS pct FROM fc)
SELECT run_at, Home, Away, pct AS ConfidencePct,
  CASE WHEN pct >= 70 THEN 'Very High (≥70%)' WHEN pct >= 60 THEN 'High (60-70%)'
       WHEN pct >= 50 THEN 'Medium-High (50-60%)' WHEN pct >= 40 THEN 'Medium (40-50%)' ELSE 'Low (<40%)' END
    AS ConfidenceCategory,
  CASE WHEN pct >= 60 THEN 'Low Risk' WHEN pct >= 40 THEN 'Medium Risk' ELSE 'High Risk' END AS RiskLevel,
  CASE WHEN pct >= 65 THEN 'Easy' WHEN pct >= 45 THEN 'Moderate' ELSE 'Difficult' END AS PredictionDifficulty
FROM c"""

MATCH_IMPORTANCE_SQL = f"""WITH {FORECASTS_CTE_SQL},
s AS (SELECT run_at, Home, Away, greatest(p_home_loss, p_draw, p_home_win) - least(p_home_loss, p_draw, p_home_win) AS spread FROM fc)
SELECT run_at, Home, Away, spread,
  CASE WHEN spread >= 0.4 THEN 'High Stakes' WHEN spread >= 0.2 THEN 'Medium Stakes' ELSE 'Low Stakes' END AS MatchImportance
FROM s"""

MODEL_EXPECTATION_SQL = f"""WITH {FORECASTS_CTE_SQL}
SELECT run_at, Home, Away,
  CASE WHEN p_home_win > 0.45 THEN 'Home Favorite' WHEN p_home_loss > 0.45 THEN 'Away Favorite' ELSE 'Tight Match' END
    AS ModelExpectation
FROM fc"""

_PICK = """CASE WHEN p_home_win >= p_draw AND p_home_win >= p_home_loss THEN 'Home'
                WHEN p_draw >= p_home_loss THEN 'Draw' ELSE 'Away' END"""
_PICK_P = """CASE WHEN p_home_win >= p_draw AND p_home_win >= p_home_loss THEN p_home_win
                  WHEN p_draw >= p_home_loss THEN p_draw ELSE p_home_loss END"""

PICK_OUTCOME_SQL = f"""WITH {FORECASTS_CTE_SQL}
SELECT run_at, Home, Away, {_PICK} AS Pick, {_PICK_P} AS PickProb,
       floor(100.0 * ({_PICK_P}) * 10 + 0.5) / 10 AS PickPct,
       CAST(floor(100.0 * ({_PICK_P}) + 0.5) AS INTEGER) AS PickWhole
FROM fc"""


def _sql_dec(p: str, side: str) -> str:
    q = f"least(greatest({p}, 1e-6), 1 - 1e-6)"
    return f"floor((1.0 / {q}) * 100 + 0.5) / 100 AS Dec{side}"


def _sql_us(p: str, side: str) -> str:
    q = f"least(greatest({p}, 1e-6), 1 - 1e-6)"
    return (f"CAST(floor(CASE WHEN {q} >= 0.5 THEN -100.0 * {q} / (1 - {q}) ELSE 100.0 * (1 - {q}) / {q} END + 0.5)"
            f" AS BIGINT) AS Us{side}")


def _sql_odds_columns() -> str:
    sides = (("p_home_win", "Home"), ("p_draw", "Draw"), ("p_home_loss", "Away"))
    return ", ".join([_sql_dec(p, s) for p, s in sides] + [_sql_us(p, s) for p, s in sides])


IMPLIED_ODDS_SQL = f"""WITH {FORECASTS_CTE_SQL}
SELECT run_at, Home, Away, {_sql_odds_columns()}
FROM fc"""

_FUTURE_CTE = """fut AS (
  SELECT *, CAST(try_strptime(Date, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS Kickoff FROM latest
  WHERE try_strptime(Date, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
    AND trim(Home) <> '' AND trim(Away) <> ''
    AND CAST(try_strptime(Date, '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) >= TIMESTAMP '2026-01-10 06:00:00'
)"""

FUTURE_PREDICTIONS_SQL = f"""WITH {FORECASTS_CTE_SQL}, {_FUTURE_CTE}
SELECT Home, Away, Kickoff, pred_class, p_home_loss, p_draw, p_home_win FROM fut"""

MIN_CONFIDENCE_SQL = f"""WITH {FORECASTS_CTE_SQL}
SELECT Home, Away, Date, p_home_loss, p_draw, p_home_win FROM latest
WHERE greatest(p_home_loss, p_draw, p_home_win) >= 0.0"""

PREDICTION_BOARD_SQL = f"""WITH {FORECASTS_CTE_SQL}, {_FUTURE_CTE}
SELECT CAST(row_number() OVER (ORDER BY Kickoff, Home, Away) AS INTEGER) AS rank, Home, Away, Kickoff,
       {_PICK} AS Pick, {_PICK_P} AS PickProb, floor(100.0 * ({_PICK_P}) * 10 + 0.5) / 10 AS PickPct,
       p_home_win, p_draw, p_home_loss
FROM fut ORDER BY Kickoff, Home, Away LIMIT 10"""

ODDS_BOARD_SQL = f"""WITH {FORECASTS_CTE_SQL}, {_FUTURE_CTE}
SELECT CAST(row_number() OVER (ORDER BY Kickoff, Home, Away) AS INTEGER) AS rank, Home, Away, Kickoff,
       {_sql_odds_columns()}
FROM fut ORDER BY Kickoff, Home, Away LIMIT 10"""

PREDICTION_COUNTS_SQL = """WITH f AS (SELECT DISTINCT * FROM forecasts),
l AS (SELECT * FROM f WHERE run_at = (SELECT max(run_at) FROM f))
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pred_label) AS INTEGER) AS rank, pred_label, count(*) AS count
FROM l GROUP BY pred_label"""


FORECAST_CALIBRATION_SQL = f"""SELECT class, bin, count(*) AS forecasts, avg(p) AS mean_probability, avg(CAST(target = class AS DOUBLE)) AS observed_share
FROM (SELECT target, class, p, CAST((SELECT count(*) FROM range(1, 10) t(b) WHERE b / 10 <= p) AS INTEGER) AS bin FROM (
  SELECT target, 0 AS class, p_home_loss AS p FROM ({FORECAST_OUTCOMES_SQL})
  UNION ALL SELECT target, 1, p_draw FROM ({FORECAST_OUTCOMES_SQL})
  UNION ALL SELECT target, 2, p_home_win FROM ({FORECAST_OUTCOMES_SQL})))
GROUP BY class, bin"""
