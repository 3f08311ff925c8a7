"""Per-class threshold search that does not grow with the number of rows.

A row's decision under thresholds (t0, t1, t2) depends only on the order of
its three probabilities and, per class, on how many grid values its
probability reaches.  Rows are first counted by those keys and the label (a
partial aggregation, at most 10^3 x 6 x 3 groups), then each group is scored
for every candidate of the grid.  Candidates are generated per group with
``sequence``; no row-level product is formed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.metrics import per_class

COARSE = [0.33 + 0.0525 * i for i in range(9)]


def fine_grid(center: float) -> list[float]:
    """Nine values around a coarse winner: center - 0.08 + 0.02 j, rounded to 3, clipped to [0, 1].

    Rounding is x * 1000 -> nearest, halves to even -> / 1000.
    """
    return [min(max(float(np.rint((center - 0.08 + 0.02 * j) * 1000.0) / 1000.0), 0.0), 1.0) for j in range(9)]


def _reach(p: F.Column, grid) -> F.Column:
    return F.size(F.filter(F.array(*[F.lit(float(g)) for g in grid]), lambda g: g <= p))


def decision_groups(rows: DataFrame, grids, truth: str = "target") -> DataFrame:
    """Counts of rows by (reach per class, preference order, truth)."""
    p = [F.col("p0"), F.col("p1"), F.col("p2")]
    order = F.transform(
        F.array_sort(F.array(*[F.struct((-pc).alias("neg"), F.lit(c).alias("c")) for c, pc in enumerate(p)])),
        lambda s: s["c"])
    keyed = rows.select(
        _reach(p[0], grids[0]).alias("k0"), _reach(p[1], grids[1]).alias("k1"), _reach(p[2], grids[2]).alias("k2"),
        order.alias("order"), F.col(truth).alias("truth"))
    return keyed.groupBy("k0", "k1", "k2", "order", "truth").agg(F.count("*").alias("n"))


def candidate_scores(groups: DataFrame, grids, default: int | None = None) -> DataFrame:
    """Macro precision of every candidate (cid 0..728, ordered by t0, t1, t2).

    A row that reaches no threshold is decided as ``default``, or without one as its most probable class.
    """
    g = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(728))).alias("cid"))
    i0 = (F.col("cid") / 81).cast("int")
    i1 = ((F.col("cid") / 9).cast("int") % 9)
    i2 = F.col("cid") % 9
    ok = F.array(i0 < F.col("k0"), i1 < F.col("k1"), i2 < F.col("k2"))
    g = g.withColumn("ok", ok)
    chosen = F.coalesce(
        F.try_element_at(F.filter(F.col("order"), lambda c: F.element_at(F.col("ok"), c + 1)), F.lit(1)),
        F.element_at(F.col("order"), 1) if default is None else F.lit(default))
    decided = g.groupBy("cid", F.col("truth"), chosen.alias("pred")).agg(F.sum("n").alias("n"))
    scores = per_class(decided, groups=("cid",)).groupBy("cid").agg(F.avg("precision").alias("score"))
    t = [F.element_at(F.array(*[F.lit(float(v)) for v in grid]), idx + 1) for grid, idx in zip(grids, (i0, i1, i2))]
    return scores.select("cid", t[0].alias("t0"), t[1].alias("t1"), t[2].alias("t2"), "score")


def grid_scores(rows: DataFrame, grids=(COARSE, COARSE, COARSE), truth: str = "target", default: int | None = None) -> DataFrame:
    """Score of every threshold triple of ``grids`` over rows with p0, p1, p2 and ``truth``."""
    return candidate_scores(decision_groups(rows, grids, truth), grids, default)


def best(scores: DataFrame) -> DataFrame:
    """Highest score (rounded to 12 places), the first candidate in grid order on ties."""
    return scores.orderBy(F.round(F.col("score"), 12).desc_nulls_last(), F.col("cid")).limit(1)


def tune(rows: DataFrame, truth: str = "target", default: int | None = None) -> DataFrame:
    """Coarse then fine search; a fine candidate replaces the coarse best only when strictly better.

    The coarse winner (three numbers) is read back to lay out the fine grid.
    """
    coarse = best(grid_scores(rows, (COARSE, COARSE, COARSE), truth, default)).first()
    spark = rows.sparkSession
    if coarse is None:
        return spark.createDataFrame([], "t0 double, t1 double, t2 double, score double")
    grids = [fine_grid(coarse["t0"]), fine_grid(coarse["t1"]), fine_grid(coarse["t2"])]
    fine = best(grid_scores(rows, grids, truth, default)).first()
    win = coarse
    if fine is not None and fine["score"] is not None and (
            coarse["score"] is None or round(fine["score"], 12) > round(coarse["score"], 12)):
        win = fine
    return spark.createDataFrame([(win["t0"], win["t1"], win["t2"], win["score"])],
                                 "t0 double, t1 double, t2 double, score double")
