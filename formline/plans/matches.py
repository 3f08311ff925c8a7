"""The matches table and the per-row cleaning and calendar jobs over it.

``matches`` is the deduplicated fixture table every other job starts from:
one row per (Date, Home, Away), the last stored copy winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.columns import MATCH_COLUMNS, MATCH_KEY, STAT_COLUMNS
from formline.functions import dates, text
from formline.operators.sequence import sequence_number
from formline.sources.csv_files import read_csv_files
from formline.sources.tables import read_table, require_columns

# Columns of the stored match files with their types.
FILE_COLUMNS = {"Season": "string", "Week": "int", "Date": "string", "Time": "string", "Home": "string", "Away": "string", "Venue": "string",
                "Score": "string", "HomeGoals": "double", "AwayGoals": "double", "HomexG": "double", "AwayxG": "double", "MatchReport": "string",
                **dict.fromkeys(STAT_COLUMNS, "double")}

REQUIRED = ("Season", "Date", "Time", "Home", "Away", "HomeGoals", "AwayGoals")


def load_match_files(spark: SparkSession, root: str, files=None, pattern: str | None = None) -> DataFrame:
    """All data lines of stored match files as one table, with file and line numbers; see ``read_csv_files``."""
    return read_csv_files(spark, root, FILE_COLUMNS, files, pattern, required=["Season"])


def clean_match_rows(rows: DataFrame) -> DataFrame:
    """Typed, trimmed rows of the stored match files that have a usable key.

    Optional columns absent from the input become typed NULLs; NaN becomes
    NULL; rows with an unreadable date or an empty team name are dropped.
    Keeps ``Score``, ``file_name`` and ``line_no`` for the jobs that need them.
    """
    require_columns(rows, REQUIRED, "match rows")
    have = set(rows.columns)

    def col(name: str, typ: str):
        return F.col(name).cast(typ) if name in have else F.lit(None).cast(typ)

    out = [
        col("Season", "string").alias("Season"),
        col("Week", "int").alias("Week"),
        dates.match_day(F.col("Date")).alias("Date"),
        col("Time", "string").alias("Time"),
        text.strip_space(F.col("Home")).alias("Home"),
        text.strip_space(F.col("Away")).alias("Away"),
        col("Venue", "string").alias("Venue"),
        text.nan_to_null(col("HomeGoals", "double")).try_cast("int").alias("HomeGoals"),
        text.nan_to_null(col("AwayGoals", "double")).try_cast("int").alias("AwayGoals"),
    ]
    out += [text.nan_to_null(col(c, "double")).alias(c) for c in ("HomexG", "AwayxG")]
    out.append(col("MatchReport", "string").alias("MatchReport"))
    out += [text.nan_to_null(col(c, "double")).alias(c) for c in STAT_COLUMNS]
    out += [col("Score", "string").alias("Score"), col("file_name", "string").alias("file_name"),
            col("line_no", "int").alias("line_no")]
    df = rows.select(*out)
    return df.where(F.col("Date").isNotNull() & (F.col("Home") != "") & (F.col("Away") != ""))


def keep_last(rows: DataFrame, key=MATCH_KEY) -> DataFrame:
    """The last stored copy per key: the file that sorts last, then the last line.

    A row-number filter, which Catalyst turns into a per-task group limit before
    the shuffle, so a key repeated many times ships one row per task.
    """
    w = Window.partitionBy(*key).orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated matches table, with Score and provenance columns."""
    return keep_last(clean_match_rows(read_table(spark, data_dir, "match_rows")))


def build_matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every stored match file, drop undated rows, trim names, keep the last copy."""
    return matches(spark, data_dir).select(*MATCH_COLUMNS)


def write_matches(df: DataFrame, path: str) -> None:
    """Store the matches table partitioned by Season, replacing only the seasons present.

    Rows are range-partitioned on (Season, Date, Home, Away): each task writes
    a date slice of one or a few seasons, so a season holding most of the rows
    is still written by many tasks, and its files follow Date order.
    """
    (df.repartitionByRange("Season", "Date", "Home", "Away").sortWithinPartitions("Season", "Date", "Home", "Away")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Season").parquet(path))


def rebuild_seasons(table: DataFrame, reports: DataFrame, seasons: DataFrame, out_path: str) -> None:
    """Rewrite the matches of the given seasons with extracted statistics, other seasons untouched.

    An extracted value fills a fixture's statistic; a fixture without a new
    report keeps its stored values.
    """
    r = reports.select(*[F.col(c).alias(f"_{c}") for c in MATCH_KEY], *[F.col(c).alias(f"_r_{c}") for c in STAT_COLUMNS])
    m = table.join(seasons, "Season", "left_semi")
    cond = [m[c] == r[f"_{c}"] for c in MATCH_KEY]
    j = m.join(r, cond, "left")
    cols = [F.coalesce(F.col(f"_r_{c}"), F.col(c)).alias(c) if c in STAT_COLUMNS else F.col(c) for c in MATCH_COLUMNS]
    out = j.select(*cols)
    (out.repartitionByRange("Season", "Date", "Home", "Away").sortWithinPartitions("Season", "Date", "Home", "Away")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Season").parquet(out_path))


# ---------------------------------------------------------------- row jobs

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashes, no-break spaces and edge white space normalised in the text columns."""
    rows = read_table(spark, data_dir, "match_rows")
    return rows.select("file_name", "line_no",
                       *[text.normalize_text(F.col(c)).alias(c) for c in ("Home", "Away", "Venue", "Score")])


def split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away goals read from each stored score text."""
    rows = read_table(spark, data_dir, "match_rows")
    home, away = text.split_score(F.col("Score"))
    return rows.select("file_name", "line_no", "Score", home.alias("ScoreHome"), away.alias("ScoreAway"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC instant of each stored match day text, NULL when it does not parse."""
    rows = read_table(spark, data_dir, "match_rows")
    return rows.select("file_name", "line_no", "Date", dates.parse_instant(F.col("Date")).alias("instant"))


def with_time_features(m: DataFrame) -> DataFrame:
    hour, minutes = dates.time_parts(F.col("Time"))
    return m.withColumns({"Hour": hour, "MinutesSinceMidnight": minutes, "DayCode": dates.day_code(F.col("Date"))})


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kickoff hour, minutes since midnight (-1 when the time is not strict H:MM) and weekday."""
    m = with_time_features(matches(spark, data_dir))
    return m.select(*MATCH_KEY, "Time", "Hour", "MinutesSinceMidnight", "DayCode")


def with_kickoff(m: DataFrame) -> DataFrame:
    return m.withColumn("KickoffUtc", dates.kickoff_utc(F.col("Date"), F.col("Time")))


def kickoff_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC kickoff of each fixture from its day and local time, and its ISO text."""
    m = with_kickoff(matches(spark, data_dir))
    return m.select(*MATCH_KEY, "Time", "KickoffUtc", dates.iso_utc(F.col("KickoffUtc")).alias("KickoffIso"))


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season label derived from the date, and whether the stored label agrees."""
    m = matches(spark, data_dir)
    derived = dates.season_label(dates.season_end_year(F.col("Date")))
    return m.select(*MATCH_KEY, "Season", derived.alias("DerivedSeason"),
                    (F.col("Season") == derived).alias("agrees"))


def recent_seasons(spark: SparkSession, data_dir: str, as_of: str = "2026-01-10", n: int = 5) -> DataFrame:
    """Fixtures of the ``n`` latest seasons as of a day."""
    day = F.to_date(F.lit(as_of))
    latest = dates.season_end_year(day)
    end = dates.season_label_end(F.col("Season"))
    return build_matches_table(spark, data_dir).where(end.between(latest - (n - 1), latest))


def with_target(m: DataFrame) -> DataFrame:
    """Result class of the home side: 2 win, 1 draw, 0 loss; NULL without a score."""
    t = (F.signum(F.col("HomeGoals") - F.col("AwayGoals")) + 1).cast("int")
    return m.withColumn("target", t)


def outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fixture labelled with the home side's result class."""
    return with_target(matches(spark, data_dir)).select(*MATCH_KEY, "HomeGoals", "AwayGoals", "target")


def with_calendar_bands(m: DataFrame) -> DataFrame:
    hour, _ = dates.time_parts(F.col("Time"))
    name = dates.weekday_name(F.col("Date"))
    return m.withColumns({
        "DayOfWeek": name,
        "WeekendMatch": dates.day_code(F.col("Date")) >= 5,
        "TimeCategory": F.when(hour >= 19, "Evening").when(hour >= 14, "Afternoon").otherwise("Morning"),
    })


def calendar_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday name, weekend flag and kickoff time band of each fixture."""
    return with_calendar_bands(matches(spark, data_dir)).select(*MATCH_KEY, "DayOfWeek", "WeekendMatch", "TimeCategory")


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's season record over its played fixtures; a team without one has zeros."""
    def side(team: str, own: str, other: str):
        return F.struct(F.col(team).alias("Team"), F.col(own).alias("own"), F.col(other).alias("other"))

    rows = matches(spark, data_dir).select("Season", F.inline(F.array(
        side("Home", "HomeGoals", "AwayGoals"), side("Away", "AwayGoals", "HomeGoals"))))
    played = F.col("own").isNotNull() & F.col("other").isNotNull()
    table = rows.groupBy("Season", "Team").agg(
        F.count_if(played).alias("played"), F.count_if(F.col("own") > F.col("other")).alias("won"),
        F.count_if(F.col("own") == F.col("other")).alias("drawn"), F.count_if(F.col("own") < F.col("other")).alias("lost"),
        *[F.coalesce(F.sum(F.when(played, F.col(c))), F.lit(0)).alias(name) for c, name in (("own", "goals_for"), ("other", "goals_against"))])
    return table.withColumn("points", 3 * F.col("won") + F.col("drawn"))


# ---------------------------------------------------------- category codes

CODED_COLUMNS = (("Away", "OppCode"), ("Home", "HomeCode"), ("Venue", "VenueCode"))


def code_dictionaries(m: DataFrame, columns=tuple(c for c, _ in CODED_COLUMNS)) -> DataFrame:
    """Zero-based rank of each distinct non-NULL value per column, sorted by code point.

    All dictionaries are numbered in one pass keyed by column name, with the
    skew-safe sequence number, so no single task ranks all values.
    """
    values = m.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])))
    values = values.where(F.col("value").isNotNull()).distinct()
    numbered = sequence_number(values, ["column"], ["value"], "_seq")
    return numbered.select("column", "value", (F.col("_seq") - 1).cast("int").alias("code"))


def code_dictionary(m: DataFrame, column: str) -> DataFrame:
    """Zero-based rank of each distinct non-NULL value of one column."""
    return code_dictionaries(m, (column,)).drop("column")


def with_category_codes(m: DataFrame, fixtures: DataFrame | None = None) -> DataFrame:
    """OppCode, HomeCode, VenueCode of ``fixtures`` (default: all rows) from dictionaries of all rows; NULL is -1.

    Plain joins: adaptive execution broadcasts a dictionary only when its
    runtime size is under the broadcast threshold, else sort-merges.
    """
    dicts = code_dictionaries(m)
    out = m if fixtures is None else fixtures
    for column, name in CODED_COLUMNS:
        d = dicts.where(F.col("column") == column).select(F.col("value").alias(f"_{name}_v"), F.col("code").alias(f"_{name}"))
        out = out.join(d, out[column] == d[f"_{name}_v"], "left").drop(f"_{name}_v")
        out = out.withColumn(name, F.coalesce(F.col(f"_{name}"), F.lit(-1))).drop(f"_{name}")
    return out


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes for away team, home team and venue from sorted dictionaries."""
    return with_category_codes(matches(spark, data_dir)).select(*MATCH_KEY, "OppCode", "HomeCode", "VenueCode")


# ------------------------------------------------------------ ingest state

def completed(m: DataFrame) -> DataFrame:
    """Fixtures whose report can be fetched: a match link and a non-blank score."""
    link = F.col("MatchReport")
    return m.where(link.contains("/matches/") & ~link.contains("/stathead/matchup/")
                   & F.col("Score").isNotNull() & (text.strip_space(F.col("Score")) != ""))


def completed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures with a match report link and a non-blank score."""
    return completed(matches(spark, data_dir)).select("Season", *MATCH_KEY, "Score", "MatchReport")


def pending(m: DataFrame, done: DataFrame) -> DataFrame:
    """Completed fixtures whose report url is not yet processed, one per url.

    An anti join against the processed urls, then the first fixture per url by
    (Date, Home, Away).
    """
    c = completed(m).join(done.select(F.col("url").alias("MatchReport")), "MatchReport", "left_anti")
    w = Window.partitionBy("MatchReport").orderBy(*MATCH_KEY)
    return c.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def pending_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report urls of completed fixtures that the processed record does not yet hold."""
    p = pending(matches(spark, data_dir), read_table(spark, data_dir, "done_reports"))
    return p.select("MatchReport", "Season", *MATCH_KEY)


# ------------------------------------- the same results as DuckDB SQL (tests compare)
# Each constant states in plain SQL what the job of the same name returns,
# over the stored tables registered as views under their own names.

def _sql_double(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


_SQL_DAY = ("CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?"
            "(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN CAST(try_strptime(substr(Date, 1, 10), '%Y-%m-%d') AS DATE) END")
_SQL_STRIP = "regexp_replace({c}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"

# Stored rows read as typed match rows; undated and unnamed rows dropped.
CLEAN_ROWS_SQL = f"""SELECT * FROM (
  SELECT Season, Week, {_SQL_DAY} AS Date, Time,
         {_SQL_STRIP.format(c='Home')} AS Home, {_SQL_STRIP.format(c='Away')} AS Away, Venue,
         CAST(CASE WHEN isnan(HomeGoals) THEN NULL ELSE HomeGoals END AS INTEGER) AS HomeGoals,
         CAST(CASE WHEN isnan(AwayGoals) THEN NULL ELSE AwayGoals END AS INTEGER) AS AwayGoals,
         {', '.join(_sql_double(c) for c in ['HomexG', 'AwayxG'])}, MatchReport,
         {', '.join(_sql_double(c) for c in STAT_COLUMNS)},
         Score, file_name, line_no
  FROM match_rows
) WHERE Date IS NOT NULL AND Home <> '' AND Away <> ''"""

# The last stored copy of each fixture: the file that sorts last, then the last line.
MATCHES_CTE_SQL = f"""matches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Date, Home, Away ORDER BY file_name DESC, line_no DESC) AS rn
    FROM ({CLEAN_ROWS_SQL})
  ) WHERE rn = 1
)"""

BUILD_MATCHES_TABLE_SQL = f"WITH {MATCHES_CTE_SQL} SELECT {', '.join(MATCH_COLUMNS)} FROM matches"

_SQL_NORM = ("regexp_replace(replace(replace(replace(coalesce({c}, ''), '–', '-'), '—', '-'), chr(160), ' '), "
             "'^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') AS {c}")
NORMALIZE_TEXT_SQL = ("SELECT file_name, line_no, "
                      + ", ".join(_SQL_NORM.format(c=c) for c in ("Home", "Away", "Venue", "Score"))
                      + " FROM match_rows")

PARSE_DATES_SQL = f"""SELECT file_name, line_no, Date, timezone('UTC', {dates.instant_sql("Date")}) AS instant
FROM match_rows"""

_SQL_CLOCK = "'^\\s*([0-9]{1,2}):([0-9]{2})'"

# Local kickoff on Date read as London wall time.  A wall time inside the spring
# change moves forward to the change; in the autumn repeat the earlier instant
# (summer time) is taken.
KICKOFF_CTE_SQL = f"""kick_parts AS (
  SELECT *,
    CASE WHEN regexp_matches(Time, {_SQL_CLOCK}) THEN TRY_CAST(regexp_extract(Time, {_SQL_CLOCK}, 1) AS INTEGER) ELSE 0 END AS h,
    CASE WHEN regexp_matches(Time, {_SQL_CLOCK}) THEN TRY_CAST(regexp_extract(Time, {_SQL_CLOCK}, 2) AS INTEGER) ELSE 0 END AS mi
  FROM matches),
kick_local AS (SELECT *, CASE WHEN h <= 23 AND mi <= 59 THEN CAST(Date AS TIMESTAMP) + to_hours(h) + to_minutes(mi) END AS local
               FROM kick_parts),
kick_utc AS (SELECT *, timezone('UTC', timezone('{dates.LOCAL_ZONE}', local)) AS u0 FROM kick_local),
kickoff AS (
  SELECT * EXCLUDE (h, mi, local, u0), CASE
    WHEN timezone('{dates.LOCAL_ZONE}', timezone('UTC', u0 - INTERVAL 1 HOUR)) = local THEN u0 - INTERVAL 1 HOUR
    WHEN timezone('{dates.LOCAL_ZONE}', timezone('UTC', u0)) <> local THEN date_trunc('hour', u0)
    ELSE u0 END AS KickoffUtc
  FROM kick_utc)"""

KICKOFF_UTC_SQL = f"""WITH {MATCHES_CTE_SQL}, {KICKOFF_CTE_SQL}
SELECT Date, Home, Away, Time, KickoffUtc, strftime(KickoffUtc, '%Y-%m-%dT%H:%M:%SZ') AS KickoffIso FROM kickoff"""

SPLIT_SCORES_SQL = """
SELECT file_name, line_no, Score,
  CASE WHEN regexp_full_match(Score, '\\s*[0-9]+\\s*[-–]\\s*[0-9]+\\s*')
       THEN TRY_CAST(regexp_extract(Score, '([0-9]+)\\s*[-–]\\s*([0-9]+)', 1) AS INTEGER) END AS ScoreHome,
  CASE WHEN regexp_full_match(Score, '\\s*[0-9]+\\s*[-–]\\s*[0-9]+\\s*')
       THEN TRY_CAST(regexp_extract(Score, '([0-9]+)\\s*[-–]\\s*([0-9]+)', 2) AS INTEGER) END AS ScoreAway
FROM match_rows"""

_SQL_HOUR = ("CASE WHEN regexp_full_match(Time, '[0-9]{1,2}:[0-9]{2}') "
             "AND TRY_CAST(split_part(Time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(Time, ':', 2) AS INTEGER) <= 59 "
             "THEN TRY_CAST(split_part(Time, ':', 1) AS INTEGER) ELSE -1 END")
_SQL_MINUTES = ("CASE WHEN regexp_full_match(Time, '[0-9]{1,2}:[0-9]{2}') "
                "AND TRY_CAST(split_part(Time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(Time, ':', 2) AS INTEGER) <= 59 "
                "THEN 60 * TRY_CAST(split_part(Time, ':', 1) AS INTEGER) + TRY_CAST(split_part(Time, ':', 2) AS INTEGER) ELSE -1 END")

TIME_FEATURES_SQL = f"""WITH {MATCHES_CTE_SQL}
SELECT Date, Home, Away, Time, {_SQL_HOUR} AS Hour, {_SQL_MINUTES} AS MinutesSinceMidnight,
       CAST(isodow(Date) - 1 AS INTEGER) AS DayCode
FROM matches"""

SEASON_LABELS_SQL = f"""WITH {MATCHES_CTE_SQL}
SELECT Date, Home, Away, Season,
       format('{{}}-{{}}', year(Date) + CAST(month(Date) >= 8 AS INTEGER) - 1, year(Date) + CAST(month(Date) >= 8 AS INTEGER)) AS DerivedSeason,
       Season = format('{{}}-{{}}', year(Date) + CAST(month(Date) >= 8 AS INTEGER) - 1, year(Date) + CAST(month(Date) >= 8 AS INTEGER)) AS agrees
FROM matches"""

RECENT_SEASONS_SQL = f"""WITH {MATCHES_CTE_SQL}
SELECT {', '.join(MATCH_COLUMNS)} FROM matches
WHERE TRY_CAST(regexp_extract(Season, '^\\s*[0-9]{{4}}-([0-9]{{4}})\\s*$', 1) AS INTEGER) BETWEEN 2022 AND 2026"""

OUTCOME_LABEL_SQL = f"""WITH {MATCHES_CTE_SQL}
SELECT Date, Home, Away, HomeGoals, AwayGoals, CAST(sign(HomeGoals - AwayGoals) + 1 AS INTEGER) AS target
FROM matches"""

CATEGORY_CODES_SQL = f"""WITH {MATCHES_CTE_SQL},
opp AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT Away AS v FROM matches WHERE Away IS NOT NULL)),
hom AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT Home AS v FROM matches WHERE Home IS NOT NULL)),
ven AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT Venue AS v FROM matches WHERE Venue IS NOT NULL))
SELECT m.Date, m.Home, m.Away, coalesce(opp.code, -1) AS OppCode, coalesce(hom.code, -1) AS HomeCode,
       coalesce(ven.code, -1) AS VenueCode
FROM matches m LEFT JOIN opp ON m.Away = opp.v LEFT JOIN hom ON m.Home = hom.v LEFT JOIN ven ON m.Venue = ven.v"""

CALENDAR_BANDS_SQL = f"""WITH {MATCHES_CTE_SQL}
SELECT Date, Home, Away, dayname(Date) AS DayOfWeek, isodow(Date) >= 6 AS WeekendMatch,
       CASE WHEN {_SQL_HOUR} >= 19 THEN 'Evening' WHEN {_SQL_HOUR} >= 14 THEN 'Afternoon' ELSE 'Morning' END AS TimeCategory
FROM matches"""

COMPLETED_SQL_CONDITION = ("MatchReport LIKE '%/matches/%' AND MatchReport NOT LIKE '%/stathead/matchup/%' "
                  "AND Score IS NOT NULL AND regexp_replace(Score, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g') <> ''")

COMPLETED_MATCHES_SQL = f"""WITH {MATCHES_CTE_SQL}
SELECT Season, Date, Home, Away, Score, MatchReport FROM matches WHERE {COMPLETED_SQL_CONDITION}"""

PENDING_REPORTS_SQL = f"""WITH {MATCHES_CTE_SQL},
c AS (SELECT * FROM matches WHERE {COMPLETED_SQL_CONDITION} AND MatchReport NOT IN (SELECT url FROM done_reports))
SELECT MatchReport, Season, Date, Home, Away FROM (
  SELECT *, row_number() OVER (PARTITION BY MatchReport ORDER BY Date, Home, Away) AS rn FROM c
) WHERE rn = 1"""


LEAGUE_TABLE_SQL = f"""WITH {MATCHES_CTE_SQL},
sides AS (SELECT Season, Home AS Team, HomeGoals AS own, AwayGoals AS other FROM matches
          UNION ALL SELECT Season, Away, AwayGoals, HomeGoals FROM matches),
record AS (SELECT Season, Team, count(own + other) AS played, count(*) FILTER (WHERE own > other) AS won,
                  count(*) FILTER (WHERE own = other) AS drawn, count(*) FILTER (WHERE own < other) AS lost,
                  coalesce(sum(own) FILTER (WHERE other IS NOT NULL), 0) AS goals_for,
                  coalesce(sum(other) FILTER (WHERE own IS NOT NULL), 0) AS goals_against
           FROM sides GROUP BY Season, Team)
SELECT *, 3 * won + drawn AS points FROM record"""
