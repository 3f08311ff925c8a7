"""Rolling team form and the 66 pre-match predictors.

Form is the mean of a measure over a team's previous fixtures, framed by row
count and never including the fixture itself.  Each team's rows are numbered
by a skew-safe sequence number and cut into blocks, so no task holds a whole
team however many fixtures it has; the result is regrouped by fixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.columns import (
    AWAY_FORM, CALENDAR_PREDICTORS, HOME_FORM, MATCH_KEY, MEASURES, OVERALL_FORM, SIDES,
    PREDICTORS, measure_source,
)
from formline.operators.ranking import top_k
from formline.operators.sequence import sequence_number
from formline.plans import matches as mt
from formline.session import cut_lineage

TRAIN_SEASONS = ("2021-2022", "2022-2023", "2023-2024")
VAL_SEASON = "2024-2025"
TEST_SEASON = "2025-2026"
# Rows of a team that one window holds; only more than the longest form frame matters for the result.
BLOCK_ROWS = 4096


def _side_struct(side: str) -> F.Column:
    other = "Away" if side == "Home" else "Home"
    fields = [F.lit(side).alias("side"), F.col(side).alias("team"), F.col(other).alias("opponent")]
    fields += [F.col(measure_source(m, side)).cast("double").alias(m) for m in MEASURES]
    return F.struct(*fields)


def team_rows(m: DataFrame) -> DataFrame:
    """Two rows per fixture, one per side, with that side's fifteen measures."""
    return m.select(*MATCH_KEY, F.inline(F.array(_side_struct("Home"), _side_struct("Away"))))


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fixture unfolded into one row per side with its for and against measures."""
    return team_rows(mt.matches(spark, data_dir))


def framed_means(numbered: DataFrame, keys, n: int, prefix: str) -> DataFrame:
    """Mean of each measure over the ``n`` rows before each row of its ``keys`` group.

    ``numbered`` counts the rows of a group in ``_seq`` without gaps.  Groups
    are cut into blocks of fixed length, and the last ``n`` rows of a block are
    copied into the next one as context, so a window never holds more than a
    block however large the group is.  A window adds its rows in order, so the
    means do not depend on partitioning.  Missing values are skipped, and the
    first row of a group gets NULL.
    """
    block = F.floor(F.col("_seq") / BLOCK_ROWS)
    last = F.pmod(F.col("_seq"), F.lit(BLOCK_ROWS)) >= BLOCK_ROWS - n
    placed = numbered.select("*", block.alias("_own"),
                             F.explode(F.when(last, F.array(block, block + 1)).otherwise(F.array(block))).alias("_block"))
    before = Window.partitionBy(*keys, "_block").orderBy("_seq").rowsBetween(-n, -1)
    means = placed.select("*", *[F.avg(x).over(before).alias(f"{prefix}{x}") for x in MEASURES])
    carried = [*MATCH_KEY, "side"]
    return means.where("_block = _own").select(
        *carried, *[k for k in keys if k not in carried], *[f"{prefix}{x}" for x in MEASURES])


def rolling_means(t: DataFrame, keys, order, n: int, prefix: str) -> DataFrame:
    """Mean of each measure over the ``n`` rows before each row of its ``keys`` group, in ``order``."""
    return framed_means(sequence_number(t, keys, order, "_seq"), keys, n, prefix)


def form_table(m: DataFrame, venue_rows: int = 3, overall_rows: int = 5) -> DataFrame:
    """Per fixture: home venue form, both teams' overall form and away venue form (60 columns).

    Overall form groups a team's rows at any venue, venue form groups them by
    side; both groupings are numbered in the same pass, told apart by a tag
    column.
    """
    t = team_rows(m)
    both = t.select("*", F.inline(F.array(
        F.struct(F.lit("overall").alias("_g"), F.lit(None).cast("string").alias("_v")),
        F.struct(F.lit("venue").alias("_g"), F.col("side").alias("_v")))))
    keys = ["_g", "team", "_v"]
    numbered = sequence_number(both, keys, ["Date", "opponent", "side"], "_seq")
    rolled = framed_means(numbered.where("_g = 'overall'"), keys, overall_rows, "r_").union(
        framed_means(numbered.where("_g = 'venue'"), keys, venue_rows, "r_"))
    home, away = F.col("side") == "Home", F.col("side") == "Away"
    over, venue = F.col("_g") == "overall", F.col("_g") == "venue"
    aggs = [F.max(F.when(home & venue, F.col(f"r_{x}"))).alias(n) for x, n in zip(MEASURES, HOME_FORM)]
    aggs += [F.max(F.when(home & over, F.col(f"r_{x}"))).alias(f"HomeOverall_{x}_L5") for x in MEASURES]
    aggs += [F.max(F.when(away & over, F.col(f"r_{x}"))).alias(f"AwayOverall_{x}_L5") for x in MEASURES]
    aggs += [F.max(F.when(away & venue, F.col(f"r_{x}"))).alias(n) for x, n in zip(MEASURES, AWAY_FORM)]
    return rolled.groupBy(*MATCH_KEY).agg(*aggs)


def form_before(m: DataFrame, fixtures: DataFrame, venue_rows: int = 3, overall_rows: int = 5) -> DataFrame:
    """The columns of ``form_table`` for a few fixtures only.

    Each side of a fixture meets the earlier rows of its own team, of which only
    the last ones that count are kept before anything is shuffled.
    """
    order = ["Date", "opponent", "side"]
    asked = team_rows(fixtures).select(*MATCH_KEY, "side", "team", F.struct(*order).alias("_at"))
    past = team_rows(m).select(F.col("team").alias("_team"), F.struct(*order).alias("_past"), *MEASURES)
    both = asked.join(past, (F.col("team") == F.col("_team")) & (F.col("_past") < F.col("_at")))
    grouped = both.select("*", F.explode(F.when(F.col("_past.side") == F.col("side"), F.array(F.lit("overall"), F.lit("venue")))
                                         .otherwise(F.array(F.lit("overall")))).alias("_g"))
    latest = Window.partitionBy(*MATCH_KEY, "side", "_g").orderBy(F.col("_past").desc())
    last = grouped.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= max(venue_rows, overall_rows))

    def means(side: str, group: str, rows: int, names) -> list[F.Column]:
        counts = (F.col("side") == side) & (F.col("_g") == group) & (F.col("_rn") <= rows)
        return [F.avg(F.when(counts, F.col(x))).alias(n) for x, n in zip(MEASURES, names)]

    return last.groupBy(*MATCH_KEY).agg(
        *means("Home", "venue", venue_rows, HOME_FORM), *means("Home", "overall", overall_rows, OVERALL_FORM),
        *means("Away", "overall", overall_rows, OVERALL_FORM[len(MEASURES):]), *means("Away", "venue", venue_rows, AWAY_FORM))


def home_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home team's means over its previous three home fixtures."""
    t = team_rows(mt.matches(spark, data_dir)).where("side = 'Home'")
    r = rolling_means(t, ["team"], ["Date", "opponent"], 3, "h_")
    return r.select(*MATCH_KEY, *[F.col(f"h_{x}").alias(n) for x, n in zip(MEASURES, HOME_FORM)])


def away_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Away team's means over its previous three away fixtures."""
    t = team_rows(mt.matches(spark, data_dir)).where("side = 'Away'")
    r = rolling_means(t, ["team"], ["Date", "opponent"], 3, "a_")
    return r.select(*MATCH_KEY, *[F.col(f"a_{x}").alias(n) for x, n in zip(MEASURES, AWAY_FORM)])


def overall_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' means over their previous five fixtures at any venue."""
    t = team_rows(mt.matches(spark, data_dir))
    over = rolling_means(t, ["team"], ["Date", "opponent", "side"], 5, "o_")
    aggs = [F.max(F.when(F.col("side") == s, F.col(f"o_{x}"))).alias(f"{s}Overall_{x}_L5")
            for s in ("Home", "Away") for x in MEASURES]
    return over.groupBy(*MATCH_KEY).agg(*aggs).select(*MATCH_KEY, *OVERALL_FORM)


def feature_table(m: DataFrame, fixtures: DataFrame | None = None) -> DataFrame:
    """Wide table: Season, key, the 66 predictors in model order, target and goals.

    Form is computed over all rows, so upcoming fixtures see every past result.
    With ``fixtures``, a few rows of ``m``, only theirs are built.
    """
    base = mt.with_target(mt.with_time_features(mt.with_category_codes(m, fixtures)))
    base = base.select("Season", *MATCH_KEY, "Time", "HomeGoals", "AwayGoals", "target", *CALENDAR_PREDICTORS)
    form = form_table(m) if fixtures is None else form_before(m, fixtures)
    return base.join(form, MATCH_KEY, "left").select(
        "Season", *MATCH_KEY, "Time", "HomeGoals", "AwayGoals", "target", *PREDICTORS)


def long_predictors(wide: DataFrame, keep=("Season", *MATCH_KEY), extra=("target",)) -> DataFrame:
    """One row per fixture and predictor: feature, position (1..66) and value."""
    entries = [F.struct(F.lit(n).alias("feature"), F.lit(i + 1).alias("position"), F.col(n).cast("double").alias("value"))
               for i, n in enumerate(PREDICTORS)]
    cols = list(keep) + [c for c in extra if c in wide.columns]
    return wide.select(*cols, F.inline(F.array(*entries))).select(*keep, "feature", "position", "value",
                                                                   *[c for c in extra if c in wide.columns])


def features(spark: SparkSession, data_dir: str, drop_unknown: bool = True) -> DataFrame:
    """The wide feature table over the matches table.

    The deduplicated matches feed the codes, the calendar columns and the form
    windows, so they are stored once instead of being rebuilt from the stored
    rows for each.
    """
    f = feature_table(cut_lineage(mt.matches(spark, data_dir)))
    return f.where(F.col("target").isNotNull()) if drop_unknown else f


def match_features(spark: SparkSession, data_dir: str, drop_unknown: bool = True) -> DataFrame:
    """The 66 pre-match predictors and the result label, one row per fixture and predictor."""
    return long_predictors(features(spark, data_dir, drop_unknown))


def split_column(train=TRAIN_SEASONS, val=VAL_SEASON, test=TEST_SEASON) -> F.Column:
    """Array of the splits whose seasons contain the row's Season (splits may overlap)."""
    s = F.col("Season")
    return F.filter(F.array(
        F.when(s.isin(*train), F.lit("train")),
        F.when(s == val, F.lit("val")),
        F.when(s == test, F.lit("test")),
    ), lambda x: x.isNotNull())


def split_features(wide: DataFrame, train=TRAIN_SEASONS, val=VAL_SEASON, test=TEST_SEASON) -> DataFrame:
    """Played fixtures with features, one row per split they belong to."""
    played = wide.where(F.col("target").isNotNull())
    return played.select(F.explode(split_column(train, val, test)).alias("split"), *played.columns)


def season_split(spark: SparkSession, data_dir: str, train=TRAIN_SEASONS, val=VAL_SEASON,
                 test=TEST_SEASON) -> DataFrame:
    """Played fixtures with features split into train, validation and test by season."""
    s = split_features(features(spark, data_dir, drop_unknown=True), train, val, test)
    return long_predictors(s, keep=("split", "Season", *MATCH_KEY))


def upcoming(wide: DataFrame, test=TEST_SEASON) -> DataFrame:
    """Test-season fixtures lacking a goal; no date test, so a postponed one counts."""
    return wide.where((F.col("Season") == test) & (F.col("HomeGoals").isNull() | F.col("AwayGoals").isNull()))


def upcoming_fixtures(spark: SparkSession, data_dir: str, test=TEST_SEASON) -> DataFrame:
    """Upcoming test-season fixtures with predictors computed from all history."""
    u = upcoming(features(spark, data_dir, drop_unknown=False), test)
    return long_predictors(u, extra=())


def earliest(fixtures: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` earliest fixtures by UTC kickoff, ties by Home then Away, ranked from 1.

    A top-k sort (TakeOrderedAndProject); only the k rows are ranked.
    """
    order = [F.col("KickoffUtc").asc_nulls_last(), F.col("Home"), F.col("Away")]
    return top_k(mt.with_kickoff(fixtures), order, k)


def next_fixtures(spark: SparkSession, data_dir: str, k: int = 10, test=TEST_SEASON) -> DataFrame:
    """The k earliest upcoming fixtures by UTC kickoff."""
    u = upcoming(mt.matches(spark, data_dir), test)
    return earliest(u, k).select("rank", "Season", *MATCH_KEY, "KickoffUtc")


def prediction_features(spark: SparkSession, data_dir: str, k: int = 10, test=TEST_SEASON) -> DataFrame:
    """Predictor rows of the fixtures being predicted, in model column order."""
    m = cut_lineage(mt.matches(spark, data_dir))
    nxt = cut_lineage(earliest(upcoming(m, test), k).select(*m.columns))
    return long_predictors(feature_table(m, nxt), extra=()).orderBy(*MATCH_KEY, "position")


def write_prediction_features(df: DataFrame, path: str) -> None:
    """Store predictor rows ordered by Date, Home, Away, position as one CSV."""
    df.orderBy(*MATCH_KEY, "position").coalesce(1).write.mode("overwrite").csv(path, header=True)


def class_weight_table(train: DataFrame) -> DataFrame:
    """Weight n / (k x count) per result class present among the training fixtures."""
    counts = train.groupBy("target").count()
    w = Window.partitionBy()
    return counts.select(
        "target", "count",
        (F.sum("count").over(w) / (F.count("*").over(w) * F.col("count"))).alias("weight"),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-frequency weight of each result class in the training split."""
    s = split_features(features(spark, data_dir, drop_unknown=True))
    return class_weight_table(s.where("split = 'train'"))


# ------------------------------------------------------ dashboard strength

def mean_present(cols) -> F.Column:
    """Mean of the columns that are not NULL; NULL if none is."""
    vals = F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(vals) > 0, total / F.size(vals))


def rounded(x: F.Column) -> F.Column:
    """Rounded to two places, halves to the even neighbour."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


ATTACK = ("xG", "G", "xGA", "GA")
DEFENSE = ("xGA", "GA")


def with_strength(wide: DataFrame) -> DataFrame:
    """Attack and defence strength of both sides from their form columns, and advantages."""
    out = wide.withColumns({
        "HomeAttackStrength": rounded(mean_present([f"HomeOverall_{m}_L5" for m in ATTACK])),
        "HomeDefenseStrength": rounded(mean_present([f"HomeOverall_{m}_L5" for m in DEFENSE])),
        "AwayAttackStrength": rounded(mean_present([f"AwayOverall_{m}_L5" for m in ATTACK] + [f"Away_{m}_L3" for m in ATTACK])),
        "AwayDefenseStrength": rounded(mean_present([f"AwayOverall_{m}_L5" for m in DEFENSE] + [f"Away_{m}_L3" for m in DEFENSE])),
    })
    out = out.withColumns({
        "HomeAdvantage": rounded(F.col("HomeAttackStrength") - F.col("AwayDefenseStrength")),
        "AwayAdvantage": rounded(F.col("AwayAttackStrength") - F.col("HomeDefenseStrength")),
    })
    return out.withColumn("NetAdvantage", rounded(F.col("HomeAdvantage") - F.col("AwayAdvantage")))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and defence strength of both sides of every fixture."""
    s = with_strength(features(spark, data_dir, drop_unknown=False))
    return s.select(*MATCH_KEY, "HomeAttackStrength", "HomeDefenseStrength", "AwayAttackStrength", "AwayDefenseStrength")


def net_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's rounded attack against the other's rounded defence."""
    s = with_strength(features(spark, data_dir, drop_unknown=False))
    return s.select(*MATCH_KEY, "HomeAdvantage", "AwayAdvantage", "NetAdvantage")



# ------------------------------------- the same results as DuckDB SQL (tests compare)
# Each constant states in plain SQL what the job of the same name returns,
# over the stored tables registered as views under their own names.

def _sql_side(side: str) -> str:
    other = "Away" if side == "Home" else "Home"
    cols = ", ".join(f"CAST({measure_source(x, side)} AS DOUBLE) AS {x}" for x in MEASURES)
    return f"SELECT Date, Home, Away, '{side}' AS side, {side} AS team, {other} AS opponent, {cols} FROM matches"


TEAM_MATCH_ROWS_SQL = f"WITH {mt.MATCHES_CTE_SQL} {_sql_side('Home')} UNION ALL {_sql_side('Away')}"

CLASS_WEIGHTS_SQL = f"""WITH {mt.MATCHES_CTE_SQL},
t AS (SELECT CAST(sign(HomeGoals - AwayGoals) + 1 AS INTEGER) AS target FROM matches
      WHERE HomeGoals IS NOT NULL AND AwayGoals IS NOT NULL AND Season IN ({", ".join(f"'{s}'" for s in TRAIN_SEASONS)})),
c AS (SELECT target, count(*) AS count FROM t GROUP BY target)
SELECT target, count, (SELECT sum(count) FROM c) / ((SELECT count(*) FROM c) * count) AS weight FROM c"""


def _sql_frame_means(side: str | None, rows: int, names, order: str) -> str:
    """Row-framed window means of the measures over team rows (one side, or both when ``side`` is None)."""
    where = f"WHERE side = '{side}'" if side else ""
    means = ", ".join(f"avg({x}) OVER w AS {n}" for x, n in zip(MEASURES, names))
    return (f"SELECT Date, Home, Away, side, {means} FROM team_rows {where} "
            f"WINDOW w AS (PARTITION BY team ORDER BY {order} ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING)")


_TEAM_ROWS_CTE = f"{mt.MATCHES_CTE_SQL}, team_rows AS ({_sql_side('Home')} UNION ALL {_sql_side('Away')})"

HOME_FORM_SQL = (f"WITH {_TEAM_ROWS_CTE} SELECT Date, Home, Away, {', '.join(HOME_FORM)} "
                 f"FROM ({_sql_frame_means('Home', 3, HOME_FORM, 'Date, opponent')})")

AWAY_FORM_SQL = (f"WITH {_TEAM_ROWS_CTE} SELECT Date, Home, Away, {', '.join(AWAY_FORM)} "
                 f"FROM ({_sql_frame_means('Away', 3, AWAY_FORM, 'Date, opponent')})")

_OVERALL_NAMES = [f"o_{x}" for x in MEASURES]
OVERALL_FORM_SQL = (
    f"WITH {_TEAM_ROWS_CTE}, o AS ({_sql_frame_means(None, 5, _OVERALL_NAMES, 'Date, opponent, side')}) "
    "SELECT Date, Home, Away, "
    + ", ".join(f"max(CASE WHEN side = '{s}' THEN o_{x} END) AS {s}Overall_{x}_L5" for s in SIDES for x in MEASURES)
    + " FROM o GROUP BY Date, Home, Away"
)

_KEYS_SQL = "Date, Home, Away"

# All fixtures with their 66 predictors in model order, target and Season.
WIDE_CTE_SQL = f"""{mt.MATCHES_CTE_SQL},
wide AS (
  SELECT m.Season, {_KEYS_SQL}, {', '.join(PREDICTORS)}, ol.target, m.HomeGoals, m.AwayGoals
  FROM matches m
  LEFT JOIN ({mt.TIME_FEATURES_SQL}) tf USING ({_KEYS_SQL})
  LEFT JOIN ({mt.CATEGORY_CODES_SQL}) cc USING ({_KEYS_SQL})
  LEFT JOIN ({mt.OUTCOME_LABEL_SQL}) ol USING ({_KEYS_SQL})
  LEFT JOIN ({HOME_FORM_SQL}) hf USING ({_KEYS_SQL})
  LEFT JOIN ({OVERALL_FORM_SQL}) ofm USING ({_KEYS_SQL})
  LEFT JOIN ({AWAY_FORM_SQL}) af USING ({_KEYS_SQL}))"""

PREDICTOR_LIST_SQL = "[" + ", ".join(
    f"{{'feature': '{n}', 'position': {i + 1}, 'value': CAST({n} AS DOUBLE)}}" for i, n in enumerate(PREDICTORS)) + "]"

# Played fixtures of ``wide`` in long form, one row per predictor.
_PLAYED_LONG_SQL = f"""SELECT Season, {_KEYS_SQL}, p.feature, p.position, p.value, target
FROM (SELECT *, UNNEST({PREDICTOR_LIST_SQL}) AS p FROM wide WHERE target IS NOT NULL)"""

MATCH_FEATURES_SQL = f"WITH {WIDE_CTE_SQL} {_PLAYED_LONG_SQL}"

_SPLIT_SEASONS_SQL = ", ".join(
    [f"('train', '{x}')" for x in TRAIN_SEASONS] + [f"('val', '{VAL_SEASON}')", f"('test', '{TEST_SEASON}')"])

SEASON_SPLIT_SQL = f"""WITH {WIDE_CTE_SQL},
long AS ({_PLAYED_LONG_SQL})
SELECT s.split, l.Season, l.Date, l.Home, l.Away, l.feature, l.position, l.value, l.target
FROM long l JOIN (VALUES {_SPLIT_SEASONS_SQL}) AS s(split, season) ON l.Season = s.season"""

UPCOMING_FIXTURES_SQL = f"""WITH {WIDE_CTE_SQL}
SELECT Season, {_KEYS_SQL}, p.feature, p.position, p.value
FROM (SELECT *, UNNEST({PREDICTOR_LIST_SQL}) AS p FROM wide
      WHERE Season = '{TEST_SEASON}' AND (HomeGoals IS NULL OR AwayGoals IS NULL))"""


def _sql_mean_present(cols) -> str:
    present = f"list_filter([{', '.join(cols)}], lambda x: x IS NOT NULL)"
    return f"CASE WHEN len({present}) > 0 THEN list_sum({present}) / len({present}) END"


def _sql_r2(x: str) -> str:
    return f"round_even(({x}) * 100.0, 0) / 100.0"


# Over ``wide``: strengths, then advantages, one row per fixture in ``net``.
STRENGTH_CTE_SQL = f"""strength AS (
  SELECT {_KEYS_SQL},
    {_sql_r2(_sql_mean_present([f"HomeOverall_{m}_L5" for m in ATTACK]))} AS HomeAttackStrength,
    {_sql_r2(_sql_mean_present([f"HomeOverall_{m}_L5" for m in DEFENSE]))} AS HomeDefenseStrength,
    {_sql_r2(_sql_mean_present([f"AwayOverall_{m}_L5" for m in ATTACK] + [f"Away_{m}_L3" for m in ATTACK]))} AS AwayAttackStrength,
    {_sql_r2(_sql_mean_present([f"AwayOverall_{m}_L5" for m in DEFENSE] + [f"Away_{m}_L3" for m in DEFENSE]))} AS AwayDefenseStrength
  FROM wide),
adv AS (SELECT *, {_sql_r2("HomeAttackStrength - AwayDefenseStrength")} AS HomeAdvantage,
                  {_sql_r2("AwayAttackStrength - HomeDefenseStrength")} AS AwayAdvantage FROM strength),
net AS (SELECT *, {_sql_r2("HomeAdvantage - AwayAdvantage")} AS NetAdvantage FROM adv)"""

TEAM_STRENGTH_SQL = (f"WITH {WIDE_CTE_SQL}, {STRENGTH_CTE_SQL} SELECT {_KEYS_SQL}, HomeAttackStrength, "
                     "HomeDefenseStrength, AwayAttackStrength, AwayDefenseStrength FROM net")

NET_ADVANTAGE_SQL = (f"WITH {WIDE_CTE_SQL}, {STRENGTH_CTE_SQL} "
                     f"SELECT {_KEYS_SQL}, HomeAdvantage, AwayAdvantage, NetAdvantage FROM net")

# The k earliest upcoming test-season fixtures by UTC kickoff, ranked from 1.
_NEXT_CTE = f"""{mt.KICKOFF_CTE_SQL},
nxt AS (SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY KickoffUtc ASC NULLS LAST, Home ASC NULLS FIRST, Away ASC NULLS FIRST)
              AS INTEGER) AS rank, Season, {_KEYS_SQL}, KickoffUtc
  FROM kickoff WHERE Season = '{TEST_SEASON}' AND (HomeGoals IS NULL OR AwayGoals IS NULL)) WHERE rank <= 10)"""

NEXT_FIXTURES_SQL = f"WITH {mt.MATCHES_CTE_SQL}, {_NEXT_CTE} SELECT rank, Season, {_KEYS_SQL}, KickoffUtc FROM nxt"

PREDICTION_FEATURES_SQL = f"""WITH {WIDE_CTE_SQL}, {_NEXT_CTE}
SELECT Season, {_KEYS_SQL}, p.feature, p.position, p.value
FROM (SELECT w.*, UNNEST({PREDICTOR_LIST_SQL}) AS p
      FROM wide w JOIN nxt n ON w.Date = n.Date AND w.Home = n.Home AND w.Away = n.Away)"""
