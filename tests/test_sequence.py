"""Skew-safe sequence numbers against row_number, with one group holding most rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from formline.operators.sequence import sequence_number


def _rows(spark):
    # Two thirds of the rows share one key; a few have a NULL key.
    ids = spark.range(0, 30000)
    key = (F.when(F.col("id") % 3 != 0, F.lit("hot"))
           .when(F.col("id") % 97 == 0, F.lit(None).cast("string"))
           .otherwise(F.concat(F.lit("k"), (F.col("id") % 13).cast("string"))))
    return ids.select(key.alias("k"), (F.col("id") % 7).alias("a"), (-F.col("id")).alias("b"))


def _with_settings(spark, settings, fn):
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return fn()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_sequence_number_equals_row_number_when_a_key_spans_tasks(spark):
    def run():
        df = _rows(spark)
        spread = df.orderBy("k", "a", "b").where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct()
        assert spread.count() > 1
        got = sequence_number(df, ["k"], ["a", "b"], "n")
        want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("a", "b")).cast("long"))
        assert got.count() == want.count() == 30000
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    _with_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                           "spark.sql.shuffle.partitions": "16"}, run)


def test_sequence_number_without_keys_numbers_all_rows(spark):
    df = _rows(spark).select("a", "b")
    got = sequence_number(df, [], ["a", "b"], "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy("a", "b")).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sequence_number_accepts_descending_order(spark):
    df = _rows(spark)
    got = sequence_number(df, ["k"], [F.col("a").desc(), "b"], "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(F.col("a").desc(), "b")).cast("long"))
    assert got.exceptAll(want).count() == 0
