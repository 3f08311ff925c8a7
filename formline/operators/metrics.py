"""Classification metrics as two-level aggregations.

Predictions are first counted per (group, truth, prediction); every metric is
computed from those counts, so the work after the first partial aggregation
does not grow with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.session import cut_lineage


def confusion_counts(df: DataFrame, truth: str, pred: str, groups=()) -> DataFrame:
    return df.groupBy(*groups, F.col(truth).alias("truth"), F.col(pred).alias("pred")).agg(F.count("*").alias("n"))


def per_class(counts: DataFrame, groups=()) -> DataFrame:
    """Per (group, class present in truth or prediction): support, predicted, true positives."""
    rows = counts.select(*groups, F.inline(F.array(
        F.struct(F.col("truth").alias("cls"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("tp")),
        F.struct(F.col("pred").alias("cls"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("predicted"),
                 F.lit(0).cast("bigint").alias("tp")),
    )))
    agg = rows.groupBy(*groups, "cls").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    out = agg.withColumns({"precision": precision.cast("double"), "recall": recall.cast("double")})
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1.cast("double"))


def macro_precision(df: DataFrame, truth: str = "target", pred: str = "pred_class", groups=()) -> DataFrame:
    """Mean precision over classes present in truth or prediction (0/0 counts 0)."""
    pc = per_class(confusion_counts(df, truth, pred, groups), groups)
    return pc.groupBy(*groups).agg(F.avg("precision").alias("macro_precision"))


def accuracy(df: DataFrame, truth: str = "target", pred: str = "pred_class", groups=()) -> DataFrame:
    """Row count and share of rows whose prediction equals the truth (NULL on no rows)."""
    return df.groupBy(*groups).agg(
        F.count("*").alias("n"),
        F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("accuracy"),
    )


def class_report(df: DataFrame, truth: str = "target", pred: str = "pred_class") -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted means."""
    return _report(confusion_counts(df, truth, pred))


def _report(counts: DataFrame) -> DataFrame:
    pc = cut_lineage(per_class(counts))
    classes = pc.select(F.col("cls").cast("string").alias("label"), "precision", "recall", "f1", "support")
    total = F.sum("support")
    macro = pc.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                   F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support"))
    weighted = pc.agg(
        F.lit("weighted avg").alias("label"),
        *[F.try_divide(F.sum(F.col(m) * F.col("support")), total).alias(m) for m in ("precision", "recall", "f1")],
        total.alias("support"))
    return classes.unionByName(macro.where(F.col("support").isNotNull())).unionByName(
        weighted.where(F.col("support").isNotNull()))


def report_with_accuracy(df: DataFrame, truth: str = "target", pred: str = "pred_class") -> DataFrame:
    """The class report plus an 'accuracy' row holding accuracy in precision, recall and f1.

    Both come from the same stored counts, so predictions are made once.
    """
    counts = cut_lineage(confusion_counts(df, truth, pred))
    hit = F.col("truth") == F.col("pred")
    share = F.try_divide(F.sum(F.when(hit, F.col("n")).when(~hit, F.lit(0))), F.sum(F.when(hit.isNotNull(), F.col("n"))))
    acc = counts.agg(F.sum("n").alias("support"), share.alias("accuracy")).where(F.col("support") > 0)
    acc_row = acc.select(F.lit("accuracy").alias("label"), *[F.col("accuracy").alias(m) for m in ("precision", "recall", "f1")], "support")
    return _report(counts).unionByName(acc_row)
