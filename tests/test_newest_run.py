"""Boards show the newest forecast run, or nothing when it has no complete row."""

import datetime as dt

from formline.plans import forecasts


def test_incomplete_newest_run_gives_empty_boards(spark, tmp_path):
    # Made-up forecasts: the older run is complete, the newer one lacks a probability.
    old, new = dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 8)
    row = ("2025-2026", "A", "B", "2026-01-10T15:00:00Z", 2, "Home Win")
    schema = ("run_at timestamp, Season string, Home string, Away string, Date string, pred_class int, pred_label string, "
              "p_home_loss double, p_draw double, p_home_win double")
    rows = [(old, *row, 0.2, 0.2, 0.6), (new, *row, None, 0.2, 0.6)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/forecasts.parquet")
    for board in (forecasts.min_confidence, forecasts.prediction_board, forecasts.odds_board):
        assert board(spark, str(tmp_path)).count() == 0
