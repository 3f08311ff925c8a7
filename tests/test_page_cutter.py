"""The page cutter: what it holds at once, and odd markup. All pages are made up for the tests."""

import pandas as pd

from formline.functions import html as H
from formline.session import BATCH_BYTES, prepare

REPORT = '<div class="scorebox"><strong>A</strong><strong>B</strong></div><div id="team_stats"><table><tr><th>Saves</th></tr></table></div>'


def test_rows_of_a_few_pages_are_held_at_once():
    batch = pd.DataFrame({"page_id": range(1000), "html": [REPORT] * 1000})
    for cut in (H.report_part_rows, H.fragment_rows, H.schedule_cell_rows):
        frames = list(cut(iter([batch])))
        assert len(frames) >= 5 and all(f.page_id.nunique() <= 200 for f in frames)
    assert pd.concat(H.report_part_rows(iter([batch]))).page_id.nunique() == 1000


def test_only_the_wanted_parts_of_a_report_are_cut():
    page = REPORT + '<div id="team_stats_extra"><div>7</div><div>Fouls</div><div>9</div></div>'
    whole = H.report_parts(page)
    assert {p[0] for p in whole} == {"bar", "cell", "grid"}
    for wanted in (("grid",), ("bar",), ("bar", "grid"), ("cell", "grid")):
        # The first bar row tells that the page has statistics, also where only their cells are wanted.
        marks = {"bar"} if "cell" in wanted else set()
        assert [p[:4] for p in H.report_parts(page, wanted)] == [p[:4] for p in whole if p[0] in wanted or p[0] in marks and p[2] == -1]
    assert H.report_parts(page, ("grid",)) == [p for p in whole if p[0] == "grid"]


def test_divs_are_found_as_by_the_full_scan():
    for page in (REPORT, '<DIV a="<div>" b=\'>\'><p title="</div>">x</p><div/></div></div><divx><div id=y>',
                 '<!-- <div> --><! x><? y><div><a "><div id="z">1 < 2</div><!-- open <div>', "a<b<div class=c\n>t</div\n>"):
        whole = H.Page(page)
        assert H.divs_and_comments(page) == ([d[:3] for d in whole.elements("div")], whole.comments())


def test_long_pages_reach_python_in_small_batches(spark):
    prepare(spark)

    def sizes(batches):
        for b in batches:
            yield pd.DataFrame({"characters": [int(b["html"].str.len().sum())]})

    pages = spark.range(0, 60, 1, 1).selectExpr("repeat('x', 1000000) html")
    read = [r.characters for r in pages.mapInPandas(sizes, "characters long").collect()]
    assert sum(read) == 60_000_000 and max(read) <= 2 * BATCH_BYTES
