"""Benchmark decontamination by winnowing.

A run of words that a document shares with a benchmark item leaves the same
fingerprint in both: of every few neighbouring k-gram hashes the smallest is
kept, so no shared run of the wanted length goes without one. Documents that
share a fingerprint are candidates. Their hits are then extended to whole
windows of words, so chance matches of a fingerprint disappear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.storage import small, stored
from formline.llm.words import covered, hashed, lower_ascii, one_of, run_hashes, split_words

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
GAPS = one_of("".join(c for c in map(chr, range(128)) if not c.isalnum()))
WINDOW = 10


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits; a null text has none."""
    return hashed(split_words(lower_ascii(F.coalesce(text, F.lit(""))), GAPS))


def fingerprints(hashes: Column, length: int) -> Column:
    """Winnowed fingerprints: every run of ``length`` words holds at least one of them.

    K-grams of about half that length are hashed, and the smallest hash of each
    stretch of neighbouring k-grams that fits into a run is kept.
    """
    k = (length + 1) // 2
    stretch = length - k + 1
    grams = run_hashes(hashes, k)
    if stretch == 1:
        return F.array_distinct(grams)
    return F.transform(F.array(grams), lambda g: F.when(F.size(g) >= stretch, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(g) - stretch),
        lambda i: F.least(*[F.get(g, i + F.lit(n)) for n in range(stretch)])))))[0]


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each window's hash and length with the ids of the items that hold it.

    An item of fewer words than a window is one window; an item without words
    has none. Ids are compared as text, a null id as the empty text.
    """
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                         word_hashes(F.col("text")).alias("hashes")).where(F.size("hashes") > 0)
    runs = F.when(F.size("hashes") >= window, run_hashes(F.col("hashes"), window)).otherwise(
        F.array(F.element_at(F.coalesce(*[F.when(F.size("hashes") == n, run_hashes(F.col("hashes"), n))
                                          for n in range(1, window)]), 1)))
    return (words.select("item", F.least(F.size("hashes"), F.lit(window)).alias("length"), F.explode_outer(runs).alias("hash"))
            .groupBy("length", "hash").agg(F.collect_set("item").alias("items")))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Document words that lie in a window of benchmark words.

    ``docs`` has doc_id and text, ``items`` item_id and text; further columns
    are ignored and rows that share a doc_id count as one document. Returns
    doc_id, n_hit and the sorted ``items`` for documents with a hit. Empty
    tables, null texts and texts without words have no hits.
    """
    windows = stored(benchmark_windows(items, window), "windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    if not lengths:
        return docs.select("doc_id", F.lit(0).cast("bigint").alias("n_hit"),
                           F.array().cast("array<string>").alias("items")).where(F.lit(False))
    item_words = items.select(word_hashes(F.col("text")).alias("hashes"))
    doc_words = docs.select("doc_id", word_hashes(F.col("text")).alias("hashes"))

    def marks(words: DataFrame, *keep: str) -> DataFrame:
        by_length = F.array(*[F.struct(F.lit(n).alias("length"), fingerprints(F.col("hashes"), n).alias("prints"))
                              for n in lengths])
        return (words.select(*keep, F.explode_outer(by_length).alias("x"))
                .select(*keep, "x.length", F.explode_outer("x.prints").alias("print")))

    known = small(stored(marks(item_words).distinct(), "fingerprints"))
    candidates = stored(marks(doc_words, "doc_id").join(known, ["length", "print"], "left_semi")
                        .select("doc_id").distinct(), "candidates")
    runs = F.array(*[F.struct(F.lit(n).alias("length"), run_hashes(F.col("hashes"), n).alias("runs")) for n in lengths])
    found = (docs.join(candidates, docs["doc_id"].eqNullSafe(candidates["doc_id"]), "left_semi")
             .select("doc_id", word_hashes(F.col("text")).alias("hashes"))
             .select("doc_id", F.explode_outer(runs).alias("x"))
             .select("doc_id", "x.length", F.posexplode_outer("x.runs").alias("start", "hash"))
             .join(small(windows, F.size("items")), ["length", "hash"]))
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    return found.groupBy("doc_id").agg(
        covered(F.collect_set(span)).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document with its words, hit words and items found; see ``find_leaks``.

    A document without hits has n_hit 0 and no items.
    """
    leaks = find_leaks(docs, items, window).withColumnRenamed("doc_id", "leaking_id")
    counted = docs.select("doc_id", F.size(split_words(F.col("text"), GAPS)).cast("bigint").alias("n_words"))
    return (counted.join(leaks, counted["doc_id"].eqNullSafe(leaks["leaking_id"]), "left").drop("leaking_id")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("bigint")),
                          "items": F.coalesce("items", F.array().cast("array<string>"))}))
