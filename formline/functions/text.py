"""Text cleaning and number reading as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode-aware (no-break space included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Page-text number: optional minus (or en dash), 1-3 digits with comma groups
# of three, optional decimals, optional trailing percent sign.
PAGE_NUMBER = "[-–]?[0-9]{1,3}(?:,[0-9]{3})*(?:\\.[0-9]+)?%?"
# Plain decimal number: optional sign, digits, optional decimals or exponent.
PLAIN_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Score text: digits, hyphen or en dash, digits, spaces allowed around.
SCORE = "^\\s*([0-9]+)\\s*[-–]\\s*([0-9]+)\\s*$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_text(c: Column) -> Column:
    """NULL to empty, en/em dash to '-', no-break space to space, then strip."""
    t = F.translate(F.coalesce(c, F.lit("")), "–— ", "-- ")
    return strip_space(t)


def canonical_label(c: Column) -> Column:
    """'Shots on Target' -> 'ShotsOnTarget': ASCII letter and digit runs, each title-cased."""
    runs = F.regexp_extract_all(c, F.lit("[A-Za-z]+|[0-9]+"), 0)
    titled = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substr(r, F.lit(2)))))
    return F.array_join(titled, "")


def split_score(c: Column) -> tuple[Column, Column]:
    """Home and away goals of a score text, both NULL unless it matches."""
    ok = c.rlike(SCORE)
    home = F.when(ok, F.regexp_extract(c, SCORE, 1).try_cast("int"))
    away = F.when(ok, F.regexp_extract(c, SCORE, 2).try_cast("int"))
    return home, away


def _page_number_text(t: Column) -> Column:
    return F.regexp_replace(F.translate(t, "–", "-"), "[,%]", "").try_cast("double")


def page_number(c: Column) -> Column:
    """Number under the page-text rule: '1,234' and '45.2%' read, '1234' does not."""
    t = strip_space(c)
    return F.when(t.rlike(f"^{PAGE_NUMBER}$"), _page_number_text(t))


def first_page_number(c: Column) -> Column:
    """The first number in a text under the page-text rule, else NULL."""
    found = F.regexp_extract(c, f"(?<![0-9,.]){PAGE_NUMBER}(?![0-9])", 0)
    return F.when(found != "", _page_number_text(found))


def plain_number(c: Column) -> Column:
    """Number under plain coercion: a decimal with optional sign and exponent."""
    t = strip_space(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN is a value in Spark; the jobs treat it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


_PAIR = r"(?i)([0-9][0-9,]*)\s*(?:of|/)\s*([0-9][0-9,]*)"
_PCT = r"([0-9][0-9,]*(?:\.[0-9]+)?)\s*%"


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, ",", "").try_cast("double")


def made_attempted(c: Column) -> Column:
    """Struct (made, att, pct) of a bar text: '4 of 10 - 40%' -> (4, 10, 40)."""
    has_pair = c.rlike(_PAIR)
    made = F.when(has_pair, _digits(F.regexp_extract(c, _PAIR, 1))).otherwise(first_page_number(c))
    att = F.when(has_pair, _digits(F.regexp_extract(c, _PAIR, 2)))
    pct = F.when(c.rlike(_PCT), _digits(F.regexp_extract(c, _PCT, 1)))
    return F.struct(made.alias("made"), att.alias("att"), pct.alias("pct"))
