"""Scoring expressions over the three class probabilities.

Classes are 0 away win (home loss), 1 draw, 2 home win.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formline.columns import CLASS_LABELS


def round_even(x: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves to even, as x * 10^n -> rint -> / 10^n."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_half_up(x: Column, places: int) -> Column:
    scale = float(10 ** places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def class_label(c: Column) -> Column:
    """Class number -> label text."""
    m = F.create_map(*[v for k, lab in CLASS_LABELS.items() for v in (F.lit(k), F.lit(lab))])
    return m[c]


def _pick(q0: Column, q1: Column, q2: Column) -> Column:
    """Most probable class among non-NULL scores, ties to the lowest class."""
    lo = F.lit(-1.0)
    return (
        F.when(q0.isNotNull() & (q0 >= F.coalesce(q1, lo)) & (q0 >= F.coalesce(q2, lo)), F.lit(0))
        .when(q1.isNotNull() & (q1 >= F.coalesce(q2, lo)), F.lit(1))
        .when(q2.isNotNull(), F.lit(2))
    )


def argmax_class(p0: Column, p1: Column, p2: Column) -> Column:
    return _pick(p0, p1, p2)


def threshold_decision(p0: Column, p1: Column, p2: Column, t=(None, None, None), default=None) -> Column:
    """Most probable class among those reaching their threshold (unset is 0).

    When none qualifies: ``default`` if given, else the most probable class.
    Ties go to the lowest class.
    """
    ps = (p0, p1, p2)
    qs = [p if th is None else F.when(p >= F.lit(float(th)), p) for p, th in zip(ps, t)]
    fallback = F.lit(int(default)) if default is not None else argmax_class(*ps)
    return F.coalesce(_pick(*qs), fallback)


def confidence(p0: Column, p1: Column, p2: Column) -> Column:
    return F.greatest(p0, p1, p2)


def confidence_pct(p0: Column, p1: Column, p2: Column) -> Column:
    return round_even(F.lit(100.0) * confidence(p0, p1, p2), 1)


def spread(p0: Column, p1: Column, p2: Column) -> Column:
    return F.greatest(p0, p1, p2) - F.least(p0, p1, p2)


def confidence_category(pct: Column) -> Column:
    return (
        F.when(pct >= 70, "Very High (≥70%)")
        .when(pct >= 60, "High (60-70%)")
        .when(pct >= 50, "Medium-High (50-60%)")
        .when(pct >= 40, "Medium (40-50%)")
        .otherwise("Low (<40%)")
    )


def risk_level(pct: Column) -> Column:
    return F.when(pct >= 60, "Low Risk").when(pct >= 40, "Medium Risk").otherwise("High Risk")


def prediction_difficulty(pct: Column) -> Column:
    return F.when(pct >= 65, "Easy").when(pct >= 45, "Moderate").otherwise("Difficult")


def match_importance(spread_value: Column) -> Column:
    return F.when(spread_value >= 0.4, "High Stakes").when(spread_value >= 0.2, "Medium Stakes").otherwise("Low Stakes")


def model_expectation(p_home_win: Column, p_home_loss: Column) -> Column:
    return (
        F.when(p_home_win > 0.45, "Home Favorite")
        .when(p_home_loss > 0.45, "Away Favorite")
        .otherwise("Tight Match")
    )


def pick(p_home_win: Column, p_draw: Column, p_home_loss: Column) -> tuple[Column, Column]:
    """Displayed pick: home, then draw, then away on ties; returns (Pick, PickProb)."""
    home = (p_home_win >= p_draw) & (p_home_win >= p_home_loss)
    draw = p_draw >= p_home_loss
    name = F.when(home, "Home").when(draw, "Draw").otherwise("Away")
    prob = F.when(home, p_home_win).when(draw, p_draw).otherwise(p_home_loss)
    return name, prob


def decimal_odds(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return round_half_up(F.lit(1.0) / q, 2)


def american_odds(p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    x = F.when(q >= 0.5, F.lit(-100.0) * q / (F.lit(1.0) - q)).otherwise(F.lit(100.0) * (F.lit(1.0) - q) / q)
    return F.floor(x + F.lit(0.5)).cast("bigint")
