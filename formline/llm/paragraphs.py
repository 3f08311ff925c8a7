"""Near-duplicate paragraphs and repeated passages across documents.

Every long paragraph is a set of five-word runs. MinHash values, taken in bands, put
similar paragraphs into a common bucket; with 16 bands of 5 values a pair of
similarity 0.8 is missed about twice in a thousand. Pairs that collide are
checked exactly, and linked paragraphs form a group.

Documents may also share a passage amid different text or wrapped over other lines.
Words alone decide at which places a short run of words is taken as a mark, so equal
passages have equal marks wherever they stand. Around marks found in several documents
all long runs are compared, which finds every common run of ``PASSAGE`` words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.linking import link_buckets
from formline.llm.shingles import few_rows, mixed, run_set, set_key, shingle_set, word_hashes
from formline.llm.storage import small, stored

WORDS = 5
PERCENT = 80
BANDS = 16
BAND_VALUES = 5
_SHIFT = np.uint64(11)
# Word runs that are hashed at a time.
BLOCK = 1 << 18
# Rows that are made at a time.
BLOCK_ROWS = 1 << 12
# Words of the shortest paragraph or passage that counts as repeated; shorter ones are common phrases and notices.
PASSAGE = 50
# A key of more rows than this is joined without moving its rows.
HOT_ROWS = 1000
_BASE = 0x9E3779B97F4A7C15
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bucket numbers for each of the sets, none of them empty: one for each band of MinHash values."""
    every, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    seeds = mixed(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    out = np.empty((len(sets), BANDS), np.uint64)
    for band, own in enumerate(seeds.reshape(BANDS, BAND_VALUES)):
        bucket = np.full(len(sets), band, np.uint64)
        for seed in own:
            bucket = mixed(bucket ^ np.minimum.reduceat((every * seed) >> _SHIFT, starts))
        out[:, band] = bucket
    return out.view(np.int64)


def long_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` hashed words, at a cost that does not depend on ``n``."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(np.full(len(hashes), _BASE, np.uint64)), dtype=np.uint64)])
    back = np.cumprod(np.full(len(hashes) - n + 1, pow(_BASE, -1, 1 << 64), np.uint64))
    return mixed((sums[n:] - sums[:-n]) * back)


def marks(hashes: np.ndarray, passage: int) -> np.ndarray:
    """The distinct marks of a text: of each stretch of ``passage`` words the least run of half that length."""
    if len(hashes) < passage:
        return np.empty(0, np.int64)
    runs = long_runs(hashes, passage // 2)
    return np.unique(np.lib.stride_tricks.sliding_window_view(runs, passage - passage // 2 + 1).min(axis=1)).view(np.int64)


def join_runs(runs: DataFrame, first: DataFrame) -> DataFrame:
    """Each run with its first place; ``first`` has run, n and first. Runs of very many rows stay in their tasks."""
    hot = small(stored(first.where(F.col("n") > HOT_ROWS).drop("n"), "hot-runs"))
    return runs.join(hot, "run").union(runs.join(hot, "run", "left_anti").join(first.where(F.col("n") <= HOT_ROWS).drop("n"), "run"))


def passages(texts: DataFrame, marked: DataFrame, passage: int) -> DataFrame:
    """The parts of texts that are word for word in another document too.

    ``marked`` has doc_id and marks. A part is a stretch of runs that all occur first in the
    same document; parts of a text that have different first documents may overlap.
    """
    each = marked.select("doc_id", F.explode_outer("marks").alias("mark")).where("mark is not null")
    common = stored(each.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark"), "marks")
    places = stored(each.join(small(common), "mark", "left_semi").groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("mark").alias("marks")), "places")
    ahead = passage - passage // 2 + 1

    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_rows(batches):
            parts = [pd.DataFrame({"doc_id": [], "at": [], "run": [], "start": [], "end": []}, dtype=np.int64)]
            for doc, text, known in zip(batch["doc_id"], batch["text"], batch["marks"]):
                hashes = word_hashes(text)
                seen = np.cumsum([0, *np.isin(long_runs(hashes, passage // 2).view(np.int64), known)])
                at = np.flatnonzero(seen[ahead:] > seen[:-ahead])
                words = np.array([m.span() for m in _WORD.finditer(text)])
                parts.append(pd.DataFrame({"doc_id": doc, "at": at, "run": long_runs(hashes, passage)[at].view(np.int64),
                                           "start": words[at, 0], "end": words[at + passage - 1, 1]}))
            yield pd.concat(parts)

    runs = stored(texts.join(small(places, F.size("marks")), F.col("doc_id") == F.col("id")).select("doc_id", "text", "marks")
                  .mapInPandas(unfold, "doc_id bigint, at bigint, run bigint, start bigint, end bigint"), "runs")
    first = stored(runs.groupBy("run").agg(F.min(F.struct("doc_id", "at", "start")).alias("first"), F.max("doc_id").alias("last_id"), F.count("*").alias("n"))
                   .where("first.doc_id < last_id").select("run", "n", "first"), "first-runs")
    stretch = Window.partitionBy("doc_id", "first.doc_id").orderBy("at")
    return (join_runs(runs, first).withColumn("stretch", F.col("at") - F.row_number().over(stretch))
            .groupBy("doc_id", F.col("first.doc_id").alias("first_id"), "stretch")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("at") - F.min("at") + passage).alias("n_words"),
                 F.min_by("first.start", "at").alias("first_start"))
            .select("doc_id", F.lit("passage").alias("kind"), "start", "end", "n_words", "first_id", "first_start"))


def similar_paragraphs(texts: DataFrame, lines: DataFrame, words: int, percent: int) -> DataFrame:
    """Paragraphs that are alike to one in another document, with the first of their group.

    ``lines`` has doc_id, paragraph, start, end, n_words, key and buckets.
    """
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_rows(batches):
            yield pd.DataFrame({"key": batch["key"], "shingles": [shingle_set(t, words).tobytes() for t in batch["line"]]})

    first = stored(lines.groupBy("key").agg(F.min(F.struct("doc_id", "paragraph", "start")).alias("at"), F.max("doc_id").alias("last_id")), "first")

    def load(wanted: DataFrame) -> DataFrame:
        """The word runs of each key's first paragraph, cut from its document."""
        at = F.struct("key", F.col("at.paragraph").alias("paragraph"))
        places = stored(first.join(wanted, "key").groupBy(F.col("at.doc_id").alias("id")).agg(F.collect_list(at).alias("places")), "places")
        return (texts.join(small(places, F.size("places")), F.col("doc_id") == F.col("id"))
                .select(F.split("text", "\n").alias("lines"), F.explode_outer("places").alias("x"))
                .select("x.key", F.get("lines", F.col("x.paragraph")).alias("line")).mapInPandas(hashes, "key bigint, shingles binary"))

    groups = link_buckets(lines.select(F.explode_outer("buckets").alias("bucket"), "key"), load, percent)
    named = stored(first.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key")), "named")
    heads = stored(named.groupBy("component").agg(F.min("at").alias("head"), F.max("last_id").alias("last_id")).where("head.doc_id < last_id"), "heads")
    members = stored(named.join(small(heads.drop("last_id")), "component").select("key", "head"), "members")
    return lines.join(small(members), "key").select("doc_id", F.lit("paragraph").alias("kind"), "start", "end", "n_words",
                                                    F.col("head.doc_id").alias("first_id"), F.col("head.start").alias("first_start"))


def repeated_text(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, passage: int = PASSAGE) -> DataFrame:
    """Every part of a document that is repeated in another one, and whether it stays.

    ``docs`` has a unique doc_id and text; further columns are ignored. Returns
    doc_id, kind, start and end (in code points), n_words, first_id and first_start
    (where the first copy is) and kept, true if this is the first copy. The kinds are

    - document: all words equal those of another document; of such a document only
      the first copy is searched for the other kinds,
    - paragraph: a line whose word runs are alike to those of another line,
    - passage: a part that is word for word in another document, over line ends too.

    Parts of fewer than ``passage`` words never count, nor do repetitions within one
    document. Words are compared with A to Z lower-cased. Null and empty texts and
    empty tables give no rows.
    """
    schema = "doc_id bigint, paragraph int, start bigint, end bigint, n_words bigint, key bigint, marks array<bigint>, buckets array<bigint>"

    def table(rows: list[tuple], sets: list[np.ndarray]) -> pd.DataFrame:
        made = pd.DataFrame(rows, columns=["doc_id", "paragraph", "start", "end", "n_words", "key", "marks"])
        buckets = iter(band_hashes(sets) if sets else ())
        return made.assign(buckets=[next(buckets) if p >= 0 else None for p in made["paragraph"]])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each text that is long enough, as paragraph -1, and for each long line."""
        rows, sets, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                lines = (text or "").split("\n")
                hashes, start = [word_hashes(line) for line in lines], 0
                whole = np.concatenate(hashes)
                if len(whole) < passage:
                    continue
                rows.append((doc, -1, 0, len(text), len(whole), set_key(whole), marks(whole, passage)))
                for number, (line, own) in enumerate(zip(lines, hashes)):
                    if len(own) >= passage:
                        sets.append(run_set(own, words))
                        rows.append((doc, number, start, start + len(line), len(own), set_key(sets[-1]), None))
                        size += len(sets[-1])
                    start += len(line) + 1
                if size >= BLOCK or len(rows) >= BLOCK_ROWS:
                    yield table(rows, sets)
                    rows, sets, size = [], [], 0
        if rows:
            yield table(rows, sets)

    texts = docs.select("doc_id", "text")
    found = stored(texts.mapInPandas(describe, schema), "described")
    whole = found.where("paragraph = -1")
    firsts = stored(whole.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "equal")
    equal = stored(whole.join(small(firsts), "key").select("doc_id", F.lit("document").alias("kind"), "start", "end", "n_words", "first_id",
                                                           F.lit(0).cast("bigint").alias("first_start")), "copies")
    distinct = stored(found.join(small(equal.where("doc_id <> first_id").select("doc_id")), "doc_id", "left_anti"), "distinct")
    near = similar_paragraphs(texts, distinct.where("paragraph >= 0"), words, percent)
    shared = passages(texts, distinct.where("paragraph = -1"), passage)
    return equal.union(near).union(shared).withColumn("kept", (F.col("doc_id") == F.col("first_id")) & (F.col("start") == F.col("first_start")))
