"""Quality rules: plain limits, then multivariate outliers within each language and source.

Every document gets a few word and line counts. Their transformed vectors are
compared with robust estimates of the usual vector of the same language and
source, found by minimum covariance determinant: from several starts, keep the
closest share of the documents, take their mean and covariance, and repeat; the
tightest result counts. Documents at a large Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.storage import small, stored
from formline.llm.words import covered, hashed, one_of, run_hashes, split_words

WHITE_SPACE = one_of(" \t\n\v\f\r")
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

# The smallest spread that counts for each feature, so that a constant one does not make every difference large.
SPREADS = {"word_length": 0.1, "symbol_share": 0.6, "repeated_lines": 0.05, "echoed_words": 0.02}
FEATURES = tuple(SPREADS)
PAIRS = [(x, y) for x in FEATURES for y in FEATURES if x <= y]
GROUP = ("lang", "source")
CLOSEST = 0.75
ROUNDS = 3
# The covariance of the closest three quarters of normal vectors is too small by this factor in four dimensions.
CORRECTION = 1.49
# Squared distance that one in 100,000 normal vectors exceeds in four dimensions.
LIMIT = 28.5


def text_counts(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text; a null text counts as empty.

    ``n_repeat_words`` are the words inside runs of eight words that occur at
    least twice in the text, ``n_echoes`` the words equal to the word before. ``docs`` has doc_id, text, lang and source; further
    columns are dropped.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    runs = F.array_sort(F.zip_with("runs", F.sequence(F.lit(1), F.size("runs")),
                                   lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    again = F.filter("sorted", lambda x, i: (F.get("sorted", i - 1)["hash"] == x["hash"])
                     | F.coalesce(F.get("sorted", i + 1)["hash"] == x["hash"], F.lit(False)))
    repeated = F.transform(again, lambda x: F.struct(x["at"].alias("start"), (x["at"] + WINDOW).alias("end")))
    return (docs.select("doc_id", *GROUP, split_words(text, WHITE_SPACE).alias("words"),
                        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"), lines.alias("lines"))
            .withColumns({"n_words": F.size("words").cast("bigint"),
                          "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
                          "n_lines": F.size("lines").cast("bigint"),
                          "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
                          "hashes": hashed(F.col("words"))})
            .withColumn("n_echoes", F.size(F.filter("hashes", lambda h, i: h == F.get("hashes", i - 1))).cast("bigint"))
            .withColumn("runs", run_hashes(F.col("hashes"), WINDOW))
            .withColumn("sorted", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), runs))
            .withColumn("n_repeat_words", F.when(F.col("sorted").isNull(), 0).otherwise(covered(repeated)).cast("bigint"))
            .drop("words", "lines", "hashes", "runs", "sorted"))


def vectors(counts: DataFrame) -> DataFrame:
    """The counts with transformed features; added constants steady those of short texts."""
    return counts.withColumns({
        "word_length": F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)),
        "symbol_share": F.log(1 + 1000 * F.col("n_symbols") / (F.col("word_chars") + 100)),
        "repeated_lines": F.col("n_dup_lines") / (F.col("n_lines") + 10),
        "echoed_words": F.col("n_echoes") / (F.col("n_words") + 50),
        **{f"{g}_key": F.coalesce(g, F.lit("")) for g in GROUP}})


def inverted(estimates: DataFrame) -> DataFrame:
    """The estimates with the inverse of the covariance matrix, by cofactors, in place of the matrix, and its determinant as ``size``."""
    def determinant(rows: tuple[str, ...], columns: tuple[str, ...]) -> Column:
        if not rows:
            return F.lit(1.0)
        return sum((-1) ** k * F.col(f"v_{min(rows[0], c)}_{max(rows[0], c)}") * determinant(rows[1:], columns[:k] + columns[k + 1:])
                   for k, c in enumerate(columns))

    def cofactor(x: str, y: str) -> Column:
        sign = (-1) ** (FEATURES.index(x) + FEATURES.index(y))
        return sign * determinant(tuple(f for f in FEATURES if f != x), tuple(f for f in FEATURES if f != y))

    whole = estimates.withColumn("size", determinant(FEATURES, FEATURES))
    return whole.select(*[c for c in whole.columns if not c.startswith("v_")],
                        *[(cofactor(x, y) / F.col("size")).alias(f"i_{x}_{y}") for x, y in PAIRS])


def distance() -> Column:
    """Squared Mahalanobis distance of a row's features from its group's means."""
    off = {f: F.col(f) - F.col(f"mean_{f}") for f in FEATURES}
    return sum(off[x] * off[y] * F.col(f"i_{min(x, y)}_{max(x, y)}") for x in FEATURES for y in FEATURES)


def closest(rows: DataFrame, estimates: DataFrame, share: float) -> DataFrame:
    """For each estimate the share of its group's rows that lies closest to it."""
    keys = [f"{g}_key" for g in GROUP]
    far = rows.select(*keys, *FEATURES).join(estimates, keys).select(*keys, "start", *FEATURES, distance().alias("distance"))
    most = far.groupBy(*keys, "start").agg(F.percentile_approx("distance", share).alias("most"))
    return far.join(small(stored(most, "closest")), [*keys, "start"]).where("distance <= most")


def spread(rows: DataFrame) -> DataFrame:
    """Means and steadied covariances of the rows of every group and start."""
    return rows.groupBy(*[f"{g}_key" for g in GROUP], "start").agg(*[F.avg(f).alias(f"mean_{f}") for f in FEATURES], *[
        (F.covar_pop(x, y) * CORRECTION + (SPREADS[x] ** 2 if x == y else 0.0)).alias(f"v_{x}_{y}") for x, y in PAIRS])


def usual_vectors(rows: DataFrame) -> DataFrame:
    """Robust means and inverse covariances of every language and source.

    The search starts from the medians and quartiles, from the half of the rows
    closest to them, and from all rows; of the three results the one with the
    least determinant counts. A small group is held by the smallest spreads; one
    of a single document has that document as its mean. Estimates are broadcast
    while they are few, so the documents of a large group stay spread over the
    tasks that read them.
    """
    keys = [f"{g}_key" for g in GROUP]
    quartiles = rows.groupBy(keys).agg(*[F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f) for f in FEATURES])
    medians = quartiles.select(*keys, F.lit("medians").alias("start"), *[F.get(f, F.lit(1)).alias(f"mean_{f}") for f in FEATURES], *[
        (F.greatest(F.lit(SPREADS[x] ** 2), ((F.get(x, F.lit(2)) - F.get(x, F.lit(0))) / 1.349) ** 2) if x == y else F.lit(0.0))
        .alias(f"v_{x}_{y}") for x, y in PAIRS])
    first = small(stored(inverted(medians), "vectors"))
    half = spread(closest(rows, first, 0.5).withColumn("start", F.lit("half")))
    whole = spread(rows.withColumn("start", F.lit("all")))
    now = small(stored(first.union(inverted(half.union(whole))), "vectors"))
    for _ in range(ROUNDS):
        now = small(stored(inverted(spread(closest(rows, now, CLOSEST))), "vectors"))
    found = F.struct(*[c for c in now.columns if c not in keys])
    best = now.groupBy(keys).agg(F.min_by(found, F.struct("size", "start")).alias("best"))
    return small(stored(best.select(*keys, "best.*"), "vectors"))


def judge(docs: DataFrame) -> DataFrame:
    """Counts and the verdict for every document.

    ``docs`` has a unique doc_id, text, lang and source; further columns are
    dropped. ``base_failed`` marks texts of fewer than 20 words and texts of
    which over 30 percent are repeated runs. The others are kept unless their
    squared distance from the usual vector of their language and source exceeds
    the limit. Null languages and sources form groups of their own.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = vectors(stored(text_counts(docs).withColumn("base_failed", failed), "counts"))
    usual = usual_vectors(rows.where("not base_failed"))
    return (rows.join(usual, [f"{g}_key" for g in GROUP], "left").withColumn("distance", distance())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("distance") <= LIMIT)).alias("kept"), "distance"))
