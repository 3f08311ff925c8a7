"""Extraction jobs over stored web pages.

Pages are filtered (kind, status, challenge text, latest good fetch per url)
before any Python runs; one ``mapInPandas`` pass cuts each remaining page into
positioned cells or tokens, and everything after that (label matching,
nearest numbers, precedence, pivots, joins) is relational.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.columns import BAR_COLUMNS, BAR_LABELS, GRID_COLUMNS, MATCH_COLUMNS, MATCH_KEY, STAT_COLUMNS
from formline.functions import dates
from formline.functions import html as H
from formline.functions import text
from formline.operators.sequence import sequence_number
from formline.plans import matches as mt
from formline.plans import squads as sq
from formline.session import cut_lineage, spread
from formline.sources.tables import read_table

# Lower-cased page text that marks a challenge or block page.
CHALLENGE_MARKERS = ("just a moment", "attention required", "cf-challenge", "cf-error")

SCHEDULE = "/schedule/"
REPORT = "/en/matches/"
SQUAD = "/stats/"

SCHEDULE_COLUMNS = ["url", "Season", "Week", "Day", "Date", "Time", "Home", "HomexG", "Score", "AwayxG", "Away",
                    "Venue", "MatchReport", "Notes", "HomeGoals", "AwayGoals"]


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches")


def reject_reason() -> F.Column:
    low = F.lower(F.col("html"))
    challenge = None
    for w in CHALLENGE_MARKERS:
        c = low.contains(w)
        challenge = c if challenge is None else challenge | c
    return (F.when(F.col("status").isNotNull() & (F.col("status") != 200), F.lit("status"))
            .when(F.col("html").isNull(), F.lit("empty"))
            .when(challenge, F.lit("challenge")))


def reject_bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored fetch classified as accepted or rejected with a reason."""
    p = pages(spark, data_dir).select("page_id", "url", "status", reject_reason().alias("reject_reason"))
    return p.select("page_id", "url", "status", F.col("reject_reason").isNull().alias("accepted"), "reject_reason")


def good(p: DataFrame, url_part: str | None = None) -> DataFrame:
    """Fetches that are not error, empty or challenge pages (optionally of one url kind)."""
    if url_part is not None:
        p = p.where(F.col("url").contains(url_part))
    return p.where(reject_reason().isNull())


def latest_per_url(p: DataFrame) -> DataFrame:
    """The latest fetch per url by (fetched_at, page_id).

    Ranked with a row-number filter that Catalyst limits per task before the
    shuffle, so an endpoint fetched very often ships one row per task.
    """
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return p.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_pages(p: DataFrame) -> DataFrame:
    """The pages themselves of the latest fetch per url; only ids and times are shuffled to rank them."""
    latest = latest_per_url(p.select("page_id", "url", "fetched_at")).select(F.col("page_id").alias("_latest"))
    return p.join(latest, F.col("page_id") == F.col("_latest"), "left_semi")


def fetch_list(p: DataFrame) -> DataFrame:
    """Id, url and time of each page of ``p``, stored: telling good pages from bad ones reads every page body."""
    return cut_lineage(p.select("page_id", "url", "fetched_at"))


def listed_pages(p: DataFrame, fetches: DataFrame) -> DataFrame:
    """The pages of ``p`` that are in the list ``fetches``."""
    return p.join(fetches.select("page_id", "url"), ["page_id", "url"], "left_semi")


def _map(p: DataFrame, body, schema: str) -> DataFrame:
    """Pages cut by ``body``.  Pages in fewer files than there are tasks are dealt out first; else the scan spreads them."""
    rows = p.select("page_id", "html")
    tasks = int(p.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows if len(rows.inputFiles()) >= tasks else spread(rows)).mapInPandas(body, schema)


# -------------------------------------------------------------- fragments

def locate_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule table, squad table and statistics grid of each stored page."""
    p = pages(spark, data_dir).where(F.col("html").isNotNull())
    return _map(p, H.fragment_rows, H.FRAGMENT_SCHEMA)


# ------------------------------------------------------------------ links

def absolute_url(href: F.Column, page_url: F.Column) -> F.Column:
    """Resolve a link against its page: scheme kept, '//' gets https, '/' gets the page's origin."""
    origin = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", 1)
    base_dir = F.regexp_extract(page_url, r"^(.*/)", 1)
    return (F.when(href.isNull() | (href == ""), F.lit(None).cast("string"))
            .when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(F.lit("https:"), href))
            .when(href.startswith("/"), F.concat(origin, href))
            .otherwise(F.concat(base_dir, href)))


def _body_cells(cells: DataFrame) -> DataFrame:
    rc = F.coalesce(F.col("row_class"), F.lit(""))
    return cells.where(~F.col("in_head") & ~rc.rlike(r"(^|\s)(thead|over_header)(\s|$)"))


def link_rows(p: DataFrame) -> DataFrame:
    """(page_id, row_no, Date, Home, Away, url) of the schedule table's body rows."""
    cells = _map(p, H.schedule_cell_rows, H.CELL_SCHEMA)
    body = _body_cells(cells)

    def stat(name):
        return F.max(F.when(F.col("data_stat") == name, F.col("text")))

    rows = body.groupBy("page_id", "body_no").agg(
        stat("date").alias("date_text"), stat("home_team").alias("Home"), stat("away_team").alias("Away"),
        F.max(F.when(F.col("data_stat") == "match_report", F.coalesce(F.col("href"), F.lit("")))).alias("href"))
    rows = rows.where(F.col("date_text").isNotNull() & F.col("Home").isNotNull() & F.col("Away").isNotNull())
    urls = p.select("page_id", F.col("url").alias("page_url"))
    return rows.join(urls, "page_id").select(
        "page_id", F.col("body_no").alias("row_no"), dates.match_day(F.col("date_text")).alias("Date"),
        "Home", "Away", absolute_url(F.col("href"), F.col("page_url")).alias("url"))


def extract_report_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each schedule page's fixtures with their absolute match report links."""
    p = pages(spark, data_dir).where(F.col("url").contains(SCHEDULE) & F.col("html").isNotNull())
    return link_rows(p)


# -------------------------------------------------------------- schedules

_SCHEDULE_FIELDS = ["Week", "Day", "Date", "Time", "Home", "HomexG", "Score", "AwayxG", "Away", "Venue", "Notes"]


def schedule_table(p: DataFrame, fetches: DataFrame | None = None) -> DataFrame:
    """Fixture rows of the schedule table of each page (pages: page_id, url, html).

    With ``fetches``, the stored list of the same pages, the urls are taken from there.
    """
    cells = cut_lineage(_map(p, H.schedule_cell_rows, H.CELL_SCHEMA))
    head = cells.where(F.col("in_head") & ~F.coalesce(F.col("row_class"), F.lit("")).contains("over_header"))
    head = head.groupBy("page_id", "cell_no").agg(F.max_by("text", "row_no").alias("header"))
    xg = Window.partitionBy("page_id").orderBy("cell_no")
    n_xg = F.sum((F.col("header") == "xG").cast("int")).over(Window.partitionBy("page_id"))
    k_xg = F.sum((F.col("header") == "xG").cast("int")).over(xg.rowsBetween(Window.unboundedPreceding, 0))
    name = (F.when(F.col("header") == "Wk", F.lit("Week"))
            .when((F.col("header") == "xG") & (n_xg == 2) & (k_xg == 1), F.lit("HomexG"))
            .when((F.col("header") == "xG") & (n_xg == 2) & (k_xg == 2), F.lit("AwayxG"))
            .otherwise(F.col("header")))
    head = head.select("page_id", "cell_no", name.alias("name"))
    body = _body_cells(cells).join(head, ["page_id", "cell_no"], "left")
    aggs = [F.max(F.when(F.col("name") == n, F.col("text"))).alias(n) for n in _SCHEDULE_FIELDS]
    aggs.append(F.max(F.when(F.col("data_stat") == "match_report", F.coalesce(F.col("href"), F.lit("")))).alias("href"))
    rows = body.groupBy("page_id", "body_no").agg(*aggs)
    rows = rows.where(F.col("Home").isNotNull() & F.col("Away").isNotNull())
    rows = rows.join((p if fetches is None else fetches).select("page_id", "url"), "page_id")
    hg, ag = text.split_score(F.col("Score"))
    return rows.select(
        "page_id", "body_no", "url", dates.url_season(F.col("url")).alias("Season"),
        F.col("Week").try_cast("int").alias("Week"), "Day", dates.match_day(F.col("Date")).alias("Date"), "Time",
        "Home", F.col("HomexG").try_cast("double").alias("HomexG"), "Score",
        F.col("AwayxG").try_cast("double").alias("AwayxG"), "Away", "Venue",
        absolute_url(F.col("href"), F.col("url")).alias("MatchReport"), "Notes",
        hg.alias("HomeGoals"), ag.alias("AwayGoals"))


def schedule_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_pages(good(pages(spark, data_dir), SCHEDULE))


def ingest_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored schedule pages as fixture rows with scores, expected goals and report links."""
    return schedule_table(schedule_pages(spark, data_dir)).select(*SCHEDULE_COLUMNS)


def schedule_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good schedule pages without a schedule table, with the reason."""
    p = schedule_pages(spark, data_dir)
    found = locate_from(p).where("kind = 'schedule'").select("page_id")
    return p.join(found, "page_id", "left_anti").select("page_id", "url", F.lit("no schedule table").alias("reason"))


def locate_from(p: DataFrame) -> DataFrame:
    return _map(p, H.fragment_rows, H.FRAGMENT_SCHEMA)


def write_schedules(df: DataFrame, path: str) -> None:
    """One table per season under ``path``/by_season and the combined table under ``path``/all.

    The combined table is written first and the per-season copy is made from
    it, so the pages behind ``df`` are parsed once.
    """
    df.write.mode("overwrite").parquet(f"{path}/all")
    stored = df.sparkSession.read.parquet(f"{path}/all")
    (stored.repartitionByRange("Season", "Date", "Home", "Away").write.mode("overwrite").partitionBy("Season")
       .parquet(f"{path}/by_season"))


def attach_report_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule rows with the report link rows of the same page; repeated link rows repeat the fixture."""
    p = schedule_pages(spark, data_dir)
    sched = schedule_table(p).select("page_id", "url", "Season", *MATCH_KEY)
    links = link_rows(p).select("page_id", *[F.col(c).alias(f"_{c}") for c in MATCH_KEY], F.col("url").alias("MatchReport"))
    cond = [sched["page_id"] == links["page_id"]] + [sched[c] == links[f"_{c}"] for c in MATCH_KEY]
    return sched.join(links, cond, "left").select(sched["url"], "Season", *[sched[c] for c in MATCH_KEY], "MatchReport")


# -------------------------------------------------------- report statistics

_LABELS = [(lab, lab.lower(), lab.split()[0].lower(), "".join(w.capitalize() for w in lab.split())) for lab in BAR_LABELS]


def report_parts(p: DataFrame, *wanted: str) -> DataFrame:
    """Tokens of the wanted parts ('bar', 'cell', 'grid') of report pages from one pass over each page (kept for reuse)."""
    parts = _map(p, lambda batches: H.report_part_rows(batches, wanted), H.PART_SCHEMA)
    return cut_lineage(parts.withColumn("token", F.when(F.col("pos") >= 0, text.normalize_text(F.col("token")))))


def bar_tokens(parts: DataFrame) -> DataFrame:
    return parts.where(F.col("part") == "bar").select("page_id", "pos", "token")


def bar_texts(tokens: DataFrame) -> DataFrame:
    """(page_id, label, home text, away text) per headline label found on a page.

    The label is the first token equal to it (any case), else the first one
    containing its first word; the next two tokens are the home and away texts.
    """
    w = Window.partitionBy("page_id").orderBy("pos")
    t = tokens.where(F.col("pos") >= 0).select(
        "page_id", "pos", "token", F.lead("token", 1).over(w).alias("t1"), F.lead("token", 2).over(w).alias("t2"))
    labels = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("exact"), F.lit(c).alias("word"),
                                F.lit(d).alias("stat")) for a, b, c, d in _LABELS])
    cand = t.select("page_id", "pos", "t1", "t2", F.lower("token").alias("low"), F.inline(labels))
    cand = cand.where((F.col("low") == F.col("exact")) | F.col("low").contains(F.col("word")))
    pick = cand.groupBy("page_id", "label", "stat").agg(
        F.min_by(F.struct("t1", "t2"), F.struct((F.col("low") != F.col("exact")).alias("fallback"), "pos")).alias("v"))
    return pick.where(F.col("v.t1").isNotNull() & F.col("v.t2").isNotNull()).select(
        "page_id", "label", "stat", F.col("v.t1").alias("home_text"), F.col("v.t2").alias("away_text"))


def bar_long(texts: DataFrame) -> DataFrame:
    """(page_id, stat column, value) of the headline statistics."""
    h = text.made_attempted(F.col("home_text"))
    a = text.made_attempted(F.col("away_text"))
    poss = F.col("stat") == "Possession"
    entries = F.array(
        F.struct(F.concat(F.lit("Home"), F.col("stat"), F.lit("Made")).alias("name"), h["made"].alias("value")),
        F.struct(F.concat(F.lit("Home"), F.col("stat"), F.when(poss, F.lit("Pct")).otherwise(F.lit("Att"))).alias("name"),
                 F.when(poss, h["pct"]).otherwise(h["att"]).alias("value")),
        F.struct(F.concat(F.lit("Away"), F.col("stat"), F.lit("Made")).alias("name"), a["made"].alias("value")),
        F.struct(F.concat(F.lit("Away"), F.col("stat"), F.lit("Pct")).alias("name"), a["pct"].alias("value")),
    )
    return texts.select("page_id", F.inline(entries)).where(F.col("value").isNotNull())


def _wide(long: DataFrame, names) -> DataFrame:
    return long.groupBy("page_id").agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names])


def report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return good(pages(spark, data_dir), REPORT)


def extract_bar_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline bar statistics of each good report page, as sixteen columns."""
    p = report_pages(spark, data_dir)
    tok = bar_tokens(report_parts(p, "bar"))
    present = tok.where(F.col("pos") < 0).select("page_id")
    wide = _wide(bar_long(bar_texts(tok)), BAR_COLUMNS)
    return present.join(p.select("page_id", "url"), "page_id").join(wide, "page_id", "left").select(
        "page_id", "url", *BAR_COLUMNS)


def split_made_attempted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each home or away bar text split into made, attempted and percentage."""
    texts = bar_texts(bar_tokens(report_parts(report_pages(spark, data_dir), "bar")))
    sides = texts.select("page_id", "label", F.inline(F.array(
        F.struct(F.lit("Home").alias("side"), F.col("home_text").alias("text")),
        F.struct(F.lit("Away").alias("side"), F.col("away_text").alias("text")))))
    m = text.made_attempted(F.col("text"))
    return sides.select("page_id", "label", "side", "text", m["made"].alias("made"), m["att"].alias("att"),
                        m["pct"].alias("pct"))


def grid_tokens(parts: DataFrame) -> DataFrame:
    """Leaf-div tokens of each grid, header tokens dropped when they name the teams."""
    t = parts.where(F.col("part") == "grid").select("page_id", "section", "pos", "token", "home_name", "away_name")
    grid = Window.partitionBy("page_id", "section")
    t0 = F.max(F.when(F.col("pos") == 0, F.lower("token"))).over(grid)
    t2 = F.max(F.when(F.col("pos") == 2, F.lower("token"))).over(grid)
    drop = F.coalesce(t0.contains(F.lower("home_name")), F.lit(False)) | F.coalesce(t2.contains(F.lower("away_name")), F.lit(False))
    return t.withColumn("_drop", drop).where((F.col("pos") < 0) | ~(F.col("_drop") & (F.col("pos") < 3))).drop("_drop")


def grid_labels(tokens: DataFrame, number=text.page_number) -> DataFrame:
    """(page_id, section, pos, raw label, canonical, home value, away value) for each label token."""
    t = tokens.where(F.col("pos") >= 0)
    t = t.withColumn("num", number(F.col("token")))
    grid = Window.partitionBy("page_id", "section").orderBy("pos")
    t = t.select("page_id", "section", "pos", "token", "num",
                 F.last("num", ignorenulls=True).over(grid.rowsBetween(Window.unboundedPreceding, -1)).alias("home"),
                 F.first("num", ignorenulls=True).over(grid.rowsBetween(1, Window.unboundedFollowing)).alias("away"))
    labels = t.where(F.col("token").rlike("[A-Za-z]")).withColumn("canonical", text.canonical_label(F.col("token")))
    return labels.where(F.col("canonical") != "")


def grid_long(labels: DataFrame) -> DataFrame:
    """(page_id, stat column, value): of equal labels each side takes the first value that is not NULL."""
    first = [F.min(F.when(F.col(side).isNotNull(), F.struct("section", "pos", F.col(side).alias("value"))))["value"].alias(side) for side in ("home", "away")]
    return labels.groupBy("page_id", "canonical").agg(*first).select("page_id", F.inline(F.array(
        F.struct(F.concat(F.lit("Home"), F.col("canonical"), F.lit("Made")).alias("name"), F.col("home").alias("value")),
        F.struct(F.concat(F.lit("Away"), F.col("canonical"), F.lit("Made")).alias("name"), F.col("away").alias("value")),
    ))).where(F.col("value").isNotNull())


def extract_grid_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve paired grid statistics of each good report page."""
    p = report_pages(spark, data_dir)
    tok = grid_tokens(report_parts(p, "grid"))
    present = tok.where(F.col("pos") < 0).select("page_id")
    wide = _wide(grid_long(grid_labels(tok)), GRID_COLUMNS)
    return present.join(p.select("page_id", "url"), "page_id").join(wide, "page_id", "left").select(
        "page_id", "url", *GRID_COLUMNS)


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct grid label tokens of good report pages and their compact column names."""
    labels = grid_labels(grid_tokens(report_parts(report_pages(spark, data_dir), "grid")))
    return labels.select(F.col("token").alias("raw")).distinct().select(
        "raw", text.canonical_label(F.col("raw")).alias("canonical"))


def report_stats(p: DataFrame, keep=("page_id", "url"), fetches: DataFrame | None = None) -> DataFrame:
    """One 40-statistic row per report page of ``p``; a bar value beats a grid value of the same name.

    ``keep`` names the page columns carried onto each row.  With ``fetches``, the stored
    list of the same pages, they are taken from there.
    """
    parts = report_parts(p, "bar", "grid")
    bars = bar_long(bar_texts(bar_tokens(parts))).withColumn("prio", F.lit(0))
    grid = grid_long(grid_labels(grid_tokens(parts))).withColumn("prio", F.lit(1))
    long = bars.unionByName(grid).where(F.col("name").isin(*STAT_COLUMNS))
    best = long.groupBy("page_id", "name").agg(F.min_by("value", "prio").alias("value"))
    return (p if fetches is None else fetches).select(*keep).join(_wide(best, STAT_COLUMNS), "page_id", "left")


def assemble_report_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar and grid statistics of each good report page as one 40-statistic row."""
    return report_stats(report_pages(spark, data_dir)).select("page_id", "url", *STAT_COLUMNS)


# ----------------------------------------------------------- match reports

def pending_links(m: DataFrame, done: DataFrame) -> DataFrame:
    """Fixture and report url of the completed fixtures that are not yet processed."""
    return mt.pending(m, done).select(*MATCH_KEY, "MatchReport")


def linked_stats(pend: DataFrame, p: DataFrame, keep=()) -> DataFrame:
    """Statistics of the report urls of ``pend`` that have a good fetch (the latest one), after the page columns ``keep``."""
    rp = good(p, REPORT).join(pend.select(F.col("MatchReport").alias("url")), "url", "left_semi")
    latest = fetch_list(latest_pages(fetch_list(rp)))
    stats = report_stats(listed_pages(rp, latest), keep=("url", "page_id", "fetched_at"), fetches=latest)
    return pend.join(stats, pend["MatchReport"] == stats["url"]).select(
        *keep, *MATCH_KEY, F.col("MatchReport").alias("MatchReportUrl"), *STAT_COLUMNS)


def pending_stats(m: DataFrame, done: DataFrame, p: DataFrame, keep=()) -> DataFrame:
    """Statistics of pending report urls that have a good fetch, with the pending urls stored, as several joins read them."""
    return linked_stats(cut_lineage(pending_links(m, done)), p, keep)


def ingest_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of report pages of completed fixtures not yet processed."""
    return pending_stats(mt.matches(spark, data_dir), read_table(spark, data_dir, "done_reports"),
                         pages(spark, data_dir))


def refresh(schedule_rows: DataFrame, p: DataFrame, fetches: DataFrame) -> DataFrame:
    """Schedule rows left-joined to report statistics keyed by the schedule row linking to each report.

    ``fetches`` is the stored list of the good report pages in ``p``.

    A fixture takes the latest good fetch among the reports it links to.  The
    latest good fetch per url is chosen before any page is cut, so a report
    fetched many times is parsed once; when a fixture links to several urls
    the latest of those per-url picks is the latest overall.
    """
    sched = cut_lineage(schedule_rows.select(*SCHEDULE_COLUMNS))
    links = sched.where(F.col("MatchReport").isNotNull()).select(
        *[F.col(c).alias(f"_{c}") for c in MATCH_KEY], F.col("MatchReport").alias("_link")).distinct()
    latest = fetch_list(latest_pages(fetches.join(links.select(F.col("_link").alias("url")), "url", "left_semi")))
    stats = report_stats(listed_pages(good(p, REPORT), latest), keep=("page_id", "url", "fetched_at"), fetches=latest)
    keyed = stats.join(links, stats["url"] == links["_link"])
    w = Window.partitionBy(*[f"_{c}" for c in MATCH_KEY]).orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    keyed = keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    keyed = keyed.select(*[F.col(f"_{c}") for c in MATCH_KEY], F.col("url").alias("_report_url"), *STAT_COLUMNS)
    cond = [sched[c] == keyed[f"_{c}"] for c in MATCH_KEY]
    j = sched.join(keyed, cond, "left")
    return j.select(*[c for c in SCHEDULE_COLUMNS if c != "MatchReport"],
                    F.coalesce(F.col("MatchReport"), F.col("_report_url")).alias("MatchReport"), *STAT_COLUMNS
                    ).select(*SCHEDULE_COLUMNS, *STAT_COLUMNS)


def refresh_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matches table rebuilt from schedule pages and the statistics of their report pages."""
    p = pages(spark, data_dir)
    is_schedule, is_report = F.col("url").contains(SCHEDULE), F.col("url").contains(REPORT)
    fetches = fetch_list(good(p.where(is_schedule | is_report)))
    latest = fetch_list(latest_pages(fetches.where(is_schedule)))
    return refresh(schedule_table(listed_pages(good(p, SCHEDULE), latest), latest), p, fetches.where(is_report))


def cell_long(parts: DataFrame) -> DataFrame:
    """(page_id, stat column, value) of the headline statistics, read from the two cells below each label."""
    cells = parts.where(F.col("part") == "cell").select("page_id", "section", "pos", "token")
    label = {exact: stat for _, exact, _, stat in _LABELS}
    names = F.create_map(*[F.lit(x) for pair in label.items() for x in pair])
    labels = cells.select("page_id", (F.col("section") + 1).alias("section"), F.try_element_at(names, F.lower("token")).alias("stat")).where("stat is not null")
    sides = cells.where("pos <= 2").join(labels, ["page_id", "section"])
    m = text.made_attempted(F.col("token"))
    poss, side = F.col("stat") == "Possession", F.when(F.col("pos") == 1, "Home").otherwise("Away")
    values = F.array(*[F.struct(F.concat(side, "stat", F.lit(name)).alias("name"), value.alias("value")) for name, value in (
        ("Made", F.when(poss, m["pct"]).when(m["att"].isNotNull(), m["made"])), ("Att", m["att"]), ("Pct", m["pct"]))])
    long = sides.select("page_id", "section", F.inline(values)).where(F.col("value").isNotNull())
    return long.groupBy("page_id", "name").agg(F.min_by("value", "section").alias("value"))


# Statistics that hold a percentage of the other side where they were read from the next texts after a label.
MISREAD = [c for c in BAR_COLUMNS if c.startswith("Away") and not c.startswith("AwayPossession")]


def repaired_stats(m: DataFrame, p: DataFrame) -> DataFrame:
    """The matches with both sides' statistics from the latest good report page that has any.

    A value that the page lacks stays as stored, except those that were misread.
    """
    linked = good(p, REPORT).where(F.col("html").contains("team_stats")).join(m.select(F.col("MatchReport").alias("url")), "url", "left_semi")
    parts = report_parts(linked, "cell", "grid")
    usable = linked.select("page_id", "url", "fetched_at").join(parts.where("pos = -1").select("page_id").distinct(), "page_id", "left_semi")
    latest = latest_per_url(usable).select("page_id", F.col("url").alias("_url"))
    whole = lambda c: F.coalesce(text.page_number(c), F.when(c.rlike("^[0-9]+$"), c.try_cast("double")))
    long = cell_long(parts).withColumn("prio", F.lit(0)).unionByName(grid_long(grid_labels(grid_tokens(parts), whole)).withColumn("prio", F.lit(1)))
    best = long.where(F.col("name").isin(*STAT_COLUMNS)).groupBy("page_id", "name").agg(F.min_by("value", "prio").alias("value"))
    read = latest.join(_wide(best, STAT_COLUMNS), "page_id").select("_url", *[F.col(c).alias(f"_{c}") for c in STAT_COLUMNS])
    stored = lambda c: F.lit(None).cast("double") if c in MISREAD else F.col(c)
    return m.join(read, m["MatchReport"] == read["_url"], "left").select(
        *[F.coalesce(f"_{c}", stored(c)).alias(c) if c in STAT_COLUMNS else F.col(c) for c in MATCH_COLUMNS])


def repair_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matches table with misread statistics replaced by both sides' true figures from the stored report pages."""
    return repaired_stats(mt.build_matches_table(spark, data_dir), pages(spark, data_dir))


def changed_stats(p: DataFrame) -> DataFrame:
    """Statistics that differ between a good report fetch and the good one of the same url just before it.

    Only urls fetched more than once are parsed.  Fetches are numbered per url and
    each is joined to the next, so a url fetched very often stays spread out.
    """
    fetched = good(p, REPORT)
    fetches = fetch_list(fetched)
    again = fetches.groupBy("url").count().where("count > 1").select("url")
    stats = report_stats(fetched.join(again, "url", "left_semi"), keep=("page_id", "url", "fetched_at"),
                         fetches=fetches.join(again, "url", "left_semi"))
    numbered = sequence_number(stats.select("page_id", "url", "fetched_at", F.array(*STAT_COLUMNS).alias("now")), ["url"], ["fetched_at", "page_id"], "_seq")
    before = numbered.select(F.col("url").alias("_url"), (F.col("_seq") + 1).alias("_next"), F.col("page_id").alias("previous_page_id"), F.col("now").alias("old"))
    pairs = numbered.join(before, (F.col("url") == F.col("_url")) & (F.col("_seq") == F.col("_next")))
    values = F.arrays_zip(F.array(*map(F.lit, STAT_COLUMNS)).alias("statistic"), F.col("old").alias("old_value"), F.col("now").alias("new_value"))
    return (pairs.select("url", "previous_page_id", "page_id", "fetched_at", F.inline(values))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def report_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics that changed between good fetches of the same match report."""
    return changed_stats(pages(spark, data_dir).unionByName(read_table(spark, data_dir, "report_refetches")))


# ------------------------------------------------------------------ squads

def squad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_pages(good(pages(spark, data_dir), SQUAD))


def _thousands(c: F.Column) -> F.Column:
    return text.plain_number(F.regexp_replace(c, r"(?<=[0-9]),(?=[0-9]{3})", ""))


def squad_rows(p: DataFrame) -> DataFrame:
    """Body rows of the squad table as positional cells c00..c31."""
    cells = _body_cells(_map(p, H.squad_cell_rows, H.CELL_SCHEMA))
    rows = cells.groupBy("page_id", "body_no").agg(
        *[F.max(F.when(F.col("cell_no") == i + 1, F.col("text"))).alias(c) for i, c in enumerate(sq.CELLS)])
    return rows.where(F.col("c00").isNotNull()).join(p.select("page_id", "url"), "page_id")


def ingest_squad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Squad Standard Stats table of stored season statistics pages as the typed squad table."""
    rows = squad_rows(squad_pages(spark, data_dir))
    return sq.typed_squad(rows, dates.url_season(F.col("url")), number=_thousands)


def squad_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good squad pages without the table."""
    p = squad_pages(spark, data_dir)
    found = locate_from(p).where("kind = 'squad'").select("page_id")
    return p.join(found, "page_id", "left_anti").select("page_id", "url", F.lit("no squad table").alias("reason"))


# --------------------------------------------------------------- coverage

def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: fixtures, links, completed and future fixtures, processed urls, fetch outcomes, duplicates."""
    rows = mt.clean_match_rows(read_table(spark, data_dir, "match_rows"))
    m = cut_lineage(mt.keep_last(rows))
    done = read_table(spark, data_dir, "done_reports")
    p = pages(spark, data_dir)
    base = m.groupBy("Season").agg(
        F.count("*").alias("fixtures"),
        F.count_if(F.col("MatchReport").isNotNull()).alias("linked"),
        F.count_if(F.col("HomeGoals").isNull() | F.col("AwayGoals").isNull()).alias("future"))
    comp = mt.completed(m)
    completed = comp.groupBy("Season").agg(F.count("*").alias("completed"))
    done_urls = comp.select("Season", F.col("MatchReport").alias("url")).join(
        done.select("url").distinct(), "url").groupBy("Season").agg(F.countDistinct("url").alias("done_urls"))
    pend = mt.pending(m, done).select("Season", F.col("MatchReport").alias("url"))
    ok_urls = good(p, None).select("url").distinct()
    pend_counts = pend.join(ok_urls.withColumn("_ok", F.lit(1)), "url", "left").groupBy("Season").agg(
        F.count("*").alias("pending"), F.count("_ok").alias("fetched_ok"))
    dup = rows.groupBy("Season").agg(F.count("*").alias("_rows"))
    out = base
    for t in (completed, done_urls, pend_counts, dup):
        out = out.join(t, "Season", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select("Season", z("fixtures").alias("fixtures"), z("linked").alias("linked"),
                      z("completed").alias("completed"), z("future").alias("future"),
                      z("done_urls").alias("done_urls"), z("pending").alias("pending"),
                      z("fetched_ok").alias("fetched_ok"), (z("pending") - z("fetched_ok")).alias("fetch_failed"),
                      (z("_rows") - z("fixtures")).alias("duplicates_removed"))


# ------------------------------------- the same results as DuckDB SQL (tests compare)
# Each constant states in plain SQL what the job of the same name returns,
# over the stored tables registered as views under their own names.

REJECT_BAD_PAGES_SQL = """
SELECT page_id, url, status, reason IS NULL AS accepted, reason AS reject_reason FROM (
  SELECT page_id, url, status,
    CASE WHEN status IS NOT NULL AND status <> 200 THEN 'status'
         WHEN html IS NULL THEN 'empty'
         WHEN """ + " OR ".join(f"contains(lower(html), '{w}')" for w in CHALLENGE_MARKERS) + """ THEN 'challenge'
    END AS reason
  FROM page_fetches
)"""


INGEST_COVERAGE_SQL = f"""WITH {mt.MATCHES_CTE_SQL},
cleaned AS ({mt.CLEAN_ROWS_SQL}),
comp AS (SELECT * FROM matches WHERE {mt.COMPLETED_SQL_CONDITION}),
pend AS (SELECT MatchReport AS url, Season FROM (
  SELECT *, row_number() OVER (PARTITION BY MatchReport ORDER BY Date, Home, Away) AS rn
  FROM comp WHERE MatchReport NOT IN (SELECT url FROM done_reports)) WHERE rn = 1),
ok AS (SELECT DISTINCT url FROM ({REJECT_BAD_PAGES_SQL}) WHERE accepted),
seasons AS (
  SELECT Season, count(*) AS fixtures, count(MatchReport) AS linked,
         count(*) FILTER (WHERE HomeGoals IS NULL OR AwayGoals IS NULL) AS future
  FROM matches GROUP BY Season),
counted AS (
  SELECT s.*,
    (SELECT count(*) FROM comp c WHERE c.Season = s.Season) AS completed,
    (SELECT count(DISTINCT c.MatchReport) FROM comp c
      WHERE c.Season = s.Season AND c.MatchReport IN (SELECT url FROM done_reports)) AS done_urls,
    (SELECT count(*) FROM pend p WHERE p.Season = s.Season) AS pending,
    (SELECT count(*) FROM pend p WHERE p.Season = s.Season AND p.url IN (SELECT url FROM ok)) AS fetched_ok,
    (SELECT count(*) FROM cleaned r WHERE r.Season = s.Season) AS cleaned_rows
  FROM seasons s)
SELECT Season, fixtures, linked, completed, future, done_urls, pending, fetched_ok, pending - fetched_ok AS fetch_failed,
       cleaned_rows - fixtures AS duplicates_removed
FROM counted"""

# ------------------------------------------------------------------ sinks

def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per report url, the last recorded; a run that was repeated after a crash has recorded some twice."""
    w = Window.partitionBy("MatchReportUrl").orderBy(F.col("recorded_at").desc())
    return reports.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "recorded_at")


def record_match_reports(spark: SparkSession, data_dir: str, reports_path: str, done_path: str,
                         matches_path: str | None = None) -> DataFrame:
    """One ingest run: append extracted reports, record their urls, rebuild the affected seasons.

    Urls whose pages all failed are not recorded, so the next run retries them.
    ``latest_reports`` reads the stored reports.  Returns the rows appended.
    """
    m = mt.matches(spark, data_dir)
    stats = cut_lineage(ingest_match_reports(spark, data_dir))
    stats.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(reports_path)
    stats.select(F.col("MatchReportUrl").alias("url"), F.date_format("Date", "yyyy-MM-dd 00:00:00+00:00").alias("Date"),
                 "Home", "Away", F.current_timestamp().alias("processed_at")) \
        .write.mode("append").parquet(done_path)
    if matches_path is not None:
        seasons = stats.join(m.select(*MATCH_KEY, "Season"), MATCH_KEY).select("Season").distinct()
        mt.rebuild_seasons(m, latest_reports(spark.read.parquet(reports_path)), seasons, matches_path)
    return stats


def write_raw_squad_sheets(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store each season's Squad Standard Stats table as its two-header-row sheet lines (c00..c31)."""
    p = squad_pages(spark, data_dir)
    cells = cut_lineage(_map(p, H.squad_cell_rows, H.CELL_SCHEMA))
    season = dates.url_season(F.col("url"))
    head = cells.where(F.col("in_head")).withColumn(
        "_cells", F.sequence(F.lit(0), F.col("colspan") - 1)).select("*", F.explode("_cells").alias("_k"))
    w = F.sum("colspan").over(
        Window.partitionBy("page_id", "row_no").orderBy("cell_no").rowsBetween(Window.unboundedPreceding, -1))
    head = head.withColumn("pos", F.coalesce(w, F.lit(0)) + F.col("_k"))
    body = _body_cells(cells).withColumn("pos", F.col("cell_no") - 1)
    lines = head.select("page_id", F.col("row_no").alias("line_no"), "pos", "text").unionByName(
        body.select("page_id", (F.col("body_no") + 2).alias("line_no"), "pos", "text"))
    wide = lines.groupBy("page_id", "line_no").agg(
        *[F.max(F.when(F.col("pos") == i, F.col("text"))).alias(c) for i, c in enumerate(sq.CELLS)])
    out = wide.join(p.select("page_id", season.alias("Season")), "page_id").drop("page_id")
    (out.repartitionByRange("Season", "line_no").sortWithinPartitions("line_no")
        .write.mode("overwrite").partitionBy("Season").parquet(path))
