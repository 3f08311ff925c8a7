"""Report statistics of invented pages: repeated labels, several grids, both sides' bars and changes between fetches."""

import datetime as dt

import pytest

from formline.plans import pages
from tests.tables import count_scans, match_rows, write_tables
from tests.test_pages import REPORT

URL = "https://stats.example/en/matches/aa/Alpha-Beta"
T0 = dt.datetime(2025, 9, 1, 12, 0)
GRIDS = """<html><div class="scorebox"><strong>Alpha</strong><strong>Beta</strong></div><div id="team_stats_extra"><div>3</div>
<div class="grid"><div>Alpha</div><div>at home</div><div>Beta</div><div>Fouls</div><div>Corners</div><div>5</div></div><div>Offsides</div>
<div class="big grid"><div>Alpha</div><div></div><div class="th">x</div><div>Beta FC</div><div>Beta</div><div>7</div><div>Fouls</div><div>9</div><div>Fouls</div><div>1</div>
<div>1005</div><div>Touches</div></div></div></html>"""


def fetches(spark, *bodies):
    rows = [(k, URL, T0 + dt.timedelta(hours=k), 200, body) for k, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")


def test_each_grid_is_read_by_itself_and_first_known_values_win(spark):
    d = write_tables(spark, {"page_fetches": fetches(spark, GRIDS)})
    r = pages.extract_grid_stats(spark, d).first()
    assert (r.HomeCornersMade, r.AwayCornersMade, r.HomeFoulsMade, r.AwayFoulsMade) == (None, 5, 7, 5)
    assert (r.HomeOffsidesMade, r.AwayOffsidesMade, r.HomeTouchesMade, r.AwayTouchesMade) == (None, None, 1, None)


@pytest.fixture(scope="module")
def stored(spark):
    rows = match_rows(spark, [("f.csv", 2, "2025-2026", 1, "2025-08-16", "15:00", "Alpha", "Beta", "G", "1-0", 1.0, 0.0, 1.0, 0.5, URL),
                              ("f.csv", 3, "2025-2026", 1, "2025-08-17", "15:00", "Gamma", "Delta", "G", "1-0", 1.0, 0.0, 1.0, 0.5, None)])
    return rows.selectExpr("*", "25D AwaySavesMade", "25D AwaySavesPct", "30D HomeOffsidesMade", "44D AwayPossessionPct", "1D HomeTouchesMade")


def test_repair_reads_each_side_from_its_own_cell(spark, stored):
    later = REPORT.replace("55%", "60%").replace("<strong>50%</strong> &mdash; 3 of 6", "60% &mdash; 3 of 5")
    # The last page is made up without statistics, so the one before it counts.
    d = write_tables(spark, {"match_rows": stored, "page_fetches": fetches(spark, REPORT, later, "<html>No team_stats yet</html>")})
    rows = {r.Home: r for r in pages.repair_match_stats(spark, d).collect()}
    a, g = rows["Alpha"], rows["Gamma"]
    assert (a.HomeSavesMade, a.HomeSavesAtt, a.AwaySavesMade, a.AwaySavesPct) == (1, 4, 3, 60)
    assert (a.HomePossessionMade, a.HomePossessionPct, a.AwayPossessionMade, a.AwayPossessionPct) == (60, 60, 45, 45)
    assert (a.HomeTouchesMade, a.AwayTouchesMade, a.HomeOffsidesMade) == (1005, 480, 30)
    assert (g.AwaySavesMade, g.AwaySavesPct, g.HomeOffsidesMade, g.AwayPossessionPct, g.HomeTouchesMade) == (None, None, 30, 44, 1)


def test_ingest_reads_the_pages_twice(spark, stored, monkeypatch):
    # Once to find the good pages and once to cut the latest ones; the matches and the processed urls are read once.
    done = spark.createDataFrame([], "url string")
    d = write_tables(spark, {"match_rows": stored, "done_reports": done, "page_fetches": fetches(spark, REPORT, REPORT)})
    assert count_scans(monkeypatch, lambda: pages.ingest_match_reports(spark, d)) == 4


def test_changes_read_each_table_twice(spark, monkeypatch):
    # Once to find the good pages and once to cut those of urls fetched again.
    d = write_tables(spark, {"page_fetches": fetches(spark, REPORT), "report_refetches": fetches(spark, REPORT, REPORT).where("page_id > 1")})
    assert count_scans(monkeypatch, lambda: pages.report_refetch_changes(spark, d)) == 4


def test_changes_between_fetches(spark):
    other = REPORT.replace("<div>7</div>", "<div>8</div>")
    bodies = [REPORT, other, "<html><title>Just a moment...</title></html>", REPORT, REPORT + "<footer>new</footer>", "<html>No statistics</html>"]
    d = write_tables(spark, {"page_fetches": fetches(spark, *bodies[:3]), "report_refetches": fetches(spark, *bodies).where("page_id > 3")})
    rows = pages.report_refetch_changes(spark, d).collect()
    fouls = sorted((r.previous_page_id, r.page_id, r.old_value, r.new_value) for r in rows if r.statistic == "HomeFoulsMade")
    assert fouls == [(1, 2, 7, 8), (2, 4, 8, 7), (5, 6, 7, None)]
    assert {r.page_id for r in rows if r.statistic != "HomeFoulsMade"} == {6} and all(r.new_value is None for r in rows if r.page_id == 6)
