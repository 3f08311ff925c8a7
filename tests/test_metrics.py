"""The report of scored rows."""

import pytest

from formline.operators import metrics


def test_a_report_scores_its_rows_once(spark):
    scored = spark.sparkContext.accumulator(0)

    def score(batches):
        for b in batches:
            scored.add(len(b))
            yield b.assign(pred_class=b["target"] % 2)

    rows = spark.range(30).selectExpr("cast(id % 3 as int) target").coalesce(2).mapInPandas(score, "target int, pred_class long")
    report = {r.label: r for r in metrics.report_with_accuracy(rows).collect()}
    assert scored.value == 30
    assert report["accuracy"].support == 30 and report["accuracy"].precision == pytest.approx(2 / 3)
    assert report["0"].precision == pytest.approx(0.5) and report["2"].recall == 0
    assert metrics.report_with_accuracy(rows.where("target > 5")).count() == 0
