"""Page extraction: invented pages rendered from known rows are read back."""

import datetime as dt

import pytest

from formline.plans import pages
from tests.tables import count_scans, write_tables

HOST = "https://stats.example"
T0 = dt.datetime(2025, 9, 1, 12, 0)


def schedule_html(rows, comment=False):
    head = ("<thead><tr><th>Wk</th><th>Day</th><th>Date</th><th>Time</th><th>Home</th><th>xG</th><th>Score</th>"
            "<th>xG</th><th>Away</th><th>Venue</th><th>Match Report</th><th>Notes</th></tr></thead>")
    body = []
    for i, (wk, date, home, hxg, score, axg, away, link) in enumerate(rows):
        if i == 2:
            body.append('<tr class="thead"><th>Wk</th><th>Day</th><th>Date</th><th>Home</th></tr>')
        body.append(
            f'<tr><th data-stat="gameweek">{wk}</th><td data-stat="dayofweek">Sat</td><td data-stat="date">{date}</td>'
            f'<td data-stat="start_time">15:00</td><td data-stat="home_team">{home}</td><td data-stat="home_xg">{hxg}</td>'
            f'<td data-stat="score">{score}</td><td data-stat="away_xg">{axg}</td><td data-stat="away_team">{away}</td>'
            f'<td data-stat="venue">Ground &amp; Park</td><td data-stat="match_report"><a href="{link}">Match Report</a></td>'
            f'<td data-stat="notes"></td></tr>')
    table = f'<table class="stats_table sortable" id="sched">{head}<tbody>{"".join(body)}</tbody></table>'
    if comment:
        table = f"<div id='all_sched'></div><!--\n{table}\n-->"
    return f"<html><head><title>2025-2026 Scores and Fixtures</title></head><body>{table}</body></html>"


# Invented fixtures; the third row is unplayed and links to a head-to-head page, the fourth has no home team.
FIXTURES = [
    (1, "2025-08-16", "Alpha", "1.2", "2&ndash;1", "0.7", "Beta", "/en/matches/aa/Alpha-Beta"),
    (1, "2025-08-16", "Gamma", "0.4", "0&ndash;0", "0.9", "Delta", "//stats.example/en/matches/bb/Gamma-Delta"),
    (2, "2025-08-23", "Beta", "", "", "", "Gamma", "/en/stathead/matchup/teams/x/y"),
    (2, "2025-08-23", "", "", "", "", "Alpha", ""),
]

REPORT = """<html><head><title>Alpha vs. Beta Match Report</title></head><body>
<div class="scorebox"><div><strong><a href="/s/a">Alpha</a></strong></div><div><strong><a href="/s/b">Beta</a></strong></div></div>
<div id="team_stats"><table><tr><th colspan="2">Team Stats</th></tr>
<tr><th colspan="2">Possession</th></tr><tr><td><div><strong>55%</strong></div></td><td><div><strong>45%</strong></div></td></tr>
<tr><th colspan="2">Saves</th></tr><tr><td><div>1 of 4 &mdash; <strong>25%</strong></div></td><td><div><strong>50%</strong> &mdash; 3 of 6</div></td></tr>
</table></div>
<!--
<div id="team_stats_extra"><div><div class="th">Alpha</div><div class="th"></div><div class="th">Beta</div>
<div>7</div><div>Fouls</div><div>9</div><div>1005</div><div>Touches</div><div>480</div><div>1,020</div><div>Long Balls</div><div>88</div></div></div>
-->
</body></html>"""

SQUAD = """<html><body><h2>Squad Standard Stats</h2><table class="stats_table" id="stats_squads_standard_for">
<thead><tr class="over_header"><th></th><th colspan="4">Playing Time</th></tr><tr>{head}</tr></thead><tbody>
<tr><th data-stat="team">Alpha</th>{cells}</tr><tr class="thead">{head}</tr></tbody></table></body></html>"""


def fetch_rows():
    cells = "".join(f"<td>{v}</td>" for v in ["28", "27.5", "55.0", "26", "286", "2,340", "26.0"] + ["1"] * 24)
    head = "".join(f"<th>h{i}</th>" for i in range(32))
    return [
        (1, f"{HOST}/en/comps/9/2025-2026/schedule/2025-2026-Scores-and-Fixtures", T0, 200, schedule_html(FIXTURES)),
        (2, f"{HOST}/en/comps/9/2024-2025/schedule/2024-2025-Scores-and-Fixtures", T0, 200,
         schedule_html(FIXTURES[:2], comment=True)),
        (3, f"{HOST}/en/matches/aa/Alpha-Beta", T0, None, REPORT),
        # made-up challenge and block pages
        (4, f"{HOST}/en/matches/bb/Gamma-Delta", T0, 200, "<html><title>Just a moment...</title></html>"),
        (5, f"{HOST}/en/matches/bb/Gamma-Delta", T0, 429, "<html>Too Many Requests</html>"),
        (6, f"{HOST}/en/matches/bb/Gamma-Delta", T0, 200, None),
        (7, f"{HOST}/en/comps/9/2025-2026/stats/2025-2026-Stats", T0, 200, SQUAD.format(head=head, cells=cells)),
    ]


@pytest.fixture(scope="module")
def page_dir(spark):
    df = spark.createDataFrame(fetch_rows(), "page_id long, url string, fetched_at timestamp, status int, html string")
    return write_tables(spark, {"page_fetches": df})


def test_reject_reasons(spark, page_dir):
    got = {r.page_id: r.reject_reason for r in pages.reject_bad_pages(spark, page_dir).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "challenge", 5: "status", 6: "empty", 7: None}


def test_locate_prefers_visible_and_finds_comments(spark, page_dir):
    got = {(r.page_id, r.kind): r.in_comment for r in pages.locate_fragments(spark, page_dir).collect()}
    assert got == {(1, "schedule"): False, (2, "schedule"): True, (3, "grid"): True, (7, "squad"): False}


def test_schedule_rows(spark, page_dir):
    rows = {(r.Season, r.Home): r for r in pages.ingest_schedules(spark, page_dir).collect()}
    assert set(rows) == {("2025-2026", "Alpha"), ("2025-2026", "Gamma"), ("2025-2026", "Beta"),
                         ("2024-2025", "Alpha"), ("2024-2025", "Gamma")}
    a = rows[("2025-2026", "Alpha")]
    assert (a.HomeGoals, a.AwayGoals, a.HomexG, a.AwayxG, a.Week, a.Date) == (2, 1, 1.2, 0.7, 1, dt.date(2025, 8, 16))
    assert a.MatchReport == f"{HOST}/en/matches/aa/Alpha-Beta"
    assert a.Venue == "Ground & Park"
    assert rows[("2025-2026", "Gamma")].MatchReport == "https://stats.example/en/matches/bb/Gamma-Delta"
    b = rows[("2025-2026", "Beta")]
    assert (b.HomeGoals, b.Score, b.HomexG) == (None, None, None)


def test_report_links_keep_rows_with_names(spark, page_dir):
    got = pages.extract_report_links(spark, page_dir).where("page_id = 1").orderBy("row_no").collect()
    assert [(r.row_no, r.Home) for r in got] == [(1, "Alpha"), (2, "Gamma"), (4, "Beta")]


def test_bar_stats_keep_away_reading(spark, page_dir):
    r = pages.extract_bar_stats(spark, page_dir).where("page_id = 3").first()
    assert (r.HomePossessionMade, r.HomePossessionPct, r.AwayPossessionMade, r.AwayPossessionPct) == (55, 55, 45, 45)
    assert (r.HomeSavesMade, r.HomeSavesAtt, r.AwaySavesMade, r.AwaySavesPct) == (1, 4, 25, 25)


def test_grid_stats_nearest_numbers(spark, page_dir):
    r = pages.extract_grid_stats(spark, page_dir).where("page_id = 3").first()
    assert (r.HomeFoulsMade, r.AwayFoulsMade) == (7, 9)
    assert (r.HomeTouchesMade, r.AwayTouchesMade) == (9, 480)
    assert (r.HomeLongBallsMade, r.AwayLongBallsMade) == (1020, 88)


def test_assembled_row_per_good_report(spark, page_dir):
    got = pages.assemble_report_stats(spark, page_dir).collect()
    assert [r.page_id for r in got] == [3]
    assert got[0].HomeSavesMade == 1 and got[0].AwayTouchesMade == 480


def test_squad_page(spark, page_dir):
    r = pages.ingest_squad_pages(spark, page_dir).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.Season, r.Team, r.Players_Used, r.Avg_Age, r.Matches_Played, r.Goals) == ("2025-2026", "Alpha", 28, 27.5, 26, 1)


def refetch_rows():
    later = REPORT.replace("<strong>55%</strong>", "<strong>60%</strong>").replace("<strong>45%</strong>", "<strong>40%</strong>")
    report = f"{HOST}/en/matches/aa/Alpha-Beta"
    return [
        (1, f"{HOST}/en/comps/9/2025-2026/schedule/2025-2026-Scores-and-Fixtures", T0, 200, schedule_html(FIXTURES[:2])),
        (2, report, T0, 200, REPORT),
        (3, report, T0 + dt.timedelta(hours=1), 200, later),
        # made-up challenge page, fetched last: it must not replace the good fetch before it
        (4, report, T0 + dt.timedelta(hours=2), 200, "<html><title>Just a moment...</title></html>"),
    ]


@pytest.fixture(scope="module")
def refetch_dir(spark):
    df = spark.createDataFrame(refetch_rows(), "page_id long, url string, fetched_at timestamp, status int, html string")
    return write_tables(spark, {"page_fetches": df})


def test_refresh_takes_latest_good_fetch(spark, refetch_dir):
    rows = {r.Home: r for r in pages.refresh_matches(spark, refetch_dir).collect()}
    assert set(rows) == {"Alpha", "Gamma"}
    a = rows["Alpha"]
    assert (a.HomePossessionPct, a.AwayPossessionPct, a.HomeFoulsMade) == (60, 40, 7)
    assert a.MatchReport == f"{HOST}/en/matches/aa/Alpha-Beta"
    g = rows["Gamma"]
    assert g.HomePossessionPct is None and g.MatchReport == "https://stats.example/en/matches/bb/Gamma-Delta"


def test_refresh_reads_the_pages_three_times(spark, refetch_dir, monkeypatch):
    # Once to find the good pages, once for the schedules and once for the reports they link to.
    assert count_scans(monkeypatch, lambda: pages.refresh_matches(spark, refetch_dir)) == 3


def test_refresh_keeps_repeated_pages_and_schedules_without_reports(spark, refetch_dir):
    stored = spark.read.parquet(f"{refetch_dir}/page_fetches.parquet")
    twice = write_tables(spark, {"page_fetches": stored.unionByName(stored.where("page_id in (1, 3)"))})
    rows = sorted((r.Home, r.HomePossessionPct) for r in pages.refresh_matches(spark, twice).collect() if r.Home == "Alpha")
    assert rows == [("Alpha", 60)] * 2  # a schedule page stored twice gives its fixtures twice
    alone = write_tables(spark, {"page_fetches": stored.where("page_id = 1")})
    assert {(r.Home, r.HomePossessionPct) for r in pages.refresh_matches(spark, alone).collect()} == {("Alpha", None), ("Gamma", None)}


def test_schedules_written_whole_and_by_season(spark, page_dir, tmp_path):
    out = str(tmp_path / "schedules")
    pages.write_schedules(pages.ingest_schedules(spark, page_dir), out)
    whole = spark.read.parquet(f"{out}/all")
    by_season = spark.read.parquet(f"{out}/by_season")
    assert whole.count() == 5
    assert sorted(r.Season for r in by_season.groupBy("Season").count().collect()) == ["2024-2025", "2025-2026"]
    assert by_season.select(*whole.columns).exceptAll(whole).count() == 0 and by_season.count() == whole.count()
