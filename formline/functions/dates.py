"""Dates, kickoff times and season labels as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/London"

# ISO day, optionally a space or 'T', a time HH:MM[:SS] and a 'Z' or +HH:MM offset.
INSTANT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"


def parse_instant(c: Column) -> Column:
    """Text -> UTC instant, NULL when it is not an ISO day/time or is impossible."""
    day = F.regexp_extract(c, INSTANT_PATTERN, 1)
    hm = F.regexp_extract(c, INSTANT_PATTERN, 2)
    sec = F.regexp_extract(c, INSTANT_PATTERN, 3)
    off = F.regexp_extract(c, INSTANT_PATTERN, 4)
    text = F.concat(
        day, F.lit(" "),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when((off == "") | (off == "Z"), F.lit("+00:00")).otherwise(off),
    )
    return F.when(c.rlike(INSTANT_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def match_day(c: Column) -> Column:
    """Match day of a stored Date text: the day it names, whatever its offset; NULL when it does not parse."""
    return F.when(parse_instant(c).isNotNull(), F.try_to_date(F.regexp_extract(c, INSTANT_PATTERN, 1), "yyyy-MM-dd"))


_CLOCK = r"^([0-9]{1,2}):([0-9]{2})$"


def time_parts(time: Column) -> tuple[Column, Column]:
    """Strict 'H:MM' kickoff -> (Hour, MinutesSinceMidnight); -1 for anything else."""
    h = F.regexp_extract(time, _CLOCK, 1).try_cast("int")
    m = F.regexp_extract(time, _CLOCK, 2).try_cast("int")
    ok = time.rlike(_CLOCK) & (h <= 23) & (m <= 59)
    hour = F.when(ok, h).otherwise(F.lit(-1))
    minutes = F.when(ok, h * 60 + m).otherwise(F.lit(-1))
    return hour, minutes


def day_code(day: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(day)


_LEADING_CLOCK = r"^\s*([0-9]{1,2}):([0-9]{2})"


def kickoff_utc(day: Column, time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local kickoff (leading H:MM of Time, else 00:00) on ``day`` as a UTC instant.

    A wall time inside the spring clock change moves forward to the change.
    """
    has = F.coalesce(time.rlike(_LEADING_CLOCK), F.lit(False))
    h = F.when(has, F.regexp_extract(time, _LEADING_CLOCK, 1).try_cast("int")).otherwise(F.lit(0))
    m = F.when(has, F.regexp_extract(time, _LEADING_CLOCK, 2).try_cast("int")).otherwise(F.lit(0))
    local = F.when(
        (h <= 23) & (m <= 59),
        F.try_to_timestamp(F.format_string("%s %02d:%02d", F.date_format(day, "yyyy-MM-dd"), h, m),
                           F.lit("yyyy-MM-dd HH:mm")),
    )
    utc = F.to_utc_timestamp(local, zone)
    in_gap = F.from_utc_timestamp(utc, zone) != local
    return F.when(in_gap, F.date_trunc("hour", utc)).otherwise(utc)


def iso_utc(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' text of a UTC instant."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def instant_sql(c: str) -> str:
    """DuckDB form of ``dates.parse_instant``: an ISO day, optionally a time with or
    without seconds and a Z or +hh:mm offset (UTC when absent); impossible values NULL."""
    pattern = INSTANT_PATTERN

    def part(i: int) -> str:
        return f"regexp_extract({c}, '{pattern}', {i})"

    text = (f"concat({part(1)}, ' ', CASE WHEN {part(2)} = '' THEN '00:00' ELSE {part(2)} END, "
            f"CASE WHEN {part(3)} = '' THEN ':00' ELSE {part(3)} END, "
            f"CASE WHEN {part(4)} IN ('', 'Z') THEN '+00:00' ELSE {part(4)} END)")
    return f"CASE WHEN regexp_full_match({c}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def local_day(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Day of a UTC instant on the local wall clock."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def season_end_year(day: Column) -> Column:
    """A season ends in the year after the day when the month is August or later."""
    return F.year(day) + (F.month(day) >= 8).cast("int")


def season_label(end_year: Column) -> Column:
    return F.format_string("%d-%d", end_year - 1, end_year)


def season_label_end(season: Column) -> Column:
    """End year of a 'YYYY-YYYY' label, NULL when unreadable."""
    return F.regexp_extract(season, r"^\s*[0-9]{4}-([0-9]{4})\s*$", 1).try_cast("int")


def url_season(url: Column) -> Column:
    """Season label in a page url path, e.g. '/2024-2025/'."""
    s = F.regexp_extract(url, r"/([0-9]{4}-[0-9]{4})/", 1)
    return F.when(s != "", s)


def weekday_name(day: Column) -> Column:
    return F.date_format(day, "EEEE")
