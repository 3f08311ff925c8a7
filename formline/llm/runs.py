"""Runs of repeated words, as generation loops and broken scrapes leave them.

A run is a stretch of words that repeats its first few words over and over. Its
words agree with those one period later, so the text from one repetition and that
from the next have a long common prefix. Suffixes are sorted, and neighbours are
united in order of decreasing common prefix, as edges are in Kruskal's algorithm.
Each class keeps its positions in order. Two positions that become neighbours in a
class, no further apart than their common prefix is long, start a run; their
distance is its smallest period, since any shorter one would have put a position
between them earlier.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.shingles import mixed

MIN_LENGTH = 6
MIN_EXPONENT = 4
# Words whose suffixes are sorted together; a longer text is sorted alone.
BLOCK = 1 << 18

SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the words that each has in common with the one before (0 for the first).

    ``words`` are numbers. Ranks of stretches of 1, 2, 4, ... words are made from
    those of half the length until all differ, then compared from long to short.
    """
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max(initial=0) + 1 < n:
        step = 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[:max(n - step, 0)] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
    order = np.argsort(ranks[-1])
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) + (1 << level) <= n)
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        for x in (a, b, common):
            x[same] += 1 << level
    return order, np.concatenate([np.zeros(min(n, 1), np.int64), common])


def seeds(order: np.ndarray, common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Position, distance and common words of neighbours in a class, for pairs with ``least`` words in common."""
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    home: dict[int, list[int]] = {}
    for a, b, length in zip(order[edges - 1].tolist(), order[edges].tolist(), common[edges].tolist()):
        larger, smaller = home.setdefault(a, [a]), home.setdefault(b, [b])
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        moved = set(smaller)
        for x in smaller:
            larger.insert(bisect_left(larger, x), x)
            home[x] = larger
        for x in smaller:
            at = bisect_left(larger, x)
            if at and larger[at - 1] not in moved and x - larger[at - 1] <= length:
                yield larger[at - 1], x - larger[at - 1], length
            if at + 1 < len(larger) and larger[at + 1] not in moved and larger[at + 1] - x <= length:
                yield x, larger[at + 1] - x, length


def find_runs(words: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs that are long enough and hold enough repetitions, in order.

    The pair at the start of a run has the most words in common; all pairs of a
    run end at the same word.
    """
    if len(words) < min_length:
        return []
    least = min(max((min_exponent - 1) * p, min_length - p) for p in range(1, min_length + 1))
    first: dict[tuple[int, int], int] = {}
    for start, period, length in seeds(*sorted_suffixes(words), least):
        end = start + period + length
        first[end, period] = min(start, first.get((end, period), start))
    found = [(start, end - start, period) for (end, period), start in first.items()]
    return sorted((s, n, p) for s, n, p in found if n >= max(min_length, min_exponent * p))


def repeats_inside(words: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Owners with a stretch of ``n`` words twice; others can have no run."""
    if len(words) < n:
        return owner[:0]
    starts = np.flatnonzero(owner[:len(words) - n + 1] == owner[n - 1:])
    stretch = owner[starts].astype(np.uint64)
    for k in range(n):
        stretch = mixed(stretch ^ words[starts + k])
    order = np.argsort(stretch)
    twice = stretch[order[1:]] == stretch[order[:-1]]
    return np.unique(owner[starts[order[1:][twice]]])


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without the repetitions of each run, joined by spaces."""
    if not runs:
        return b" ".join(words).decode()
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(w for w, k in zip(words, kept.tolist()) if k).decode()


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """The runs of every whole text, and the text with each run cut to its first period.

    ``docs`` has doc_id and text; further columns are ignored. Words are separated
    by ASCII white space and compared exactly. Returns doc_id, n_words, runs
    (structs of start, length and period in words, by start and then period) and
    collapsed, the words left over, joined by single spaces. A null or empty text
    has no words and no runs; every input row gives one row.
    """
    least = min(max((min_exponent - 1) * p, min_length - p) for p in range(1, min_length + 1))

    def describe(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        numbers = pd.factorize(np.array([w for words in texts for w in words], object))[0] if any(texts) else np.empty(0)
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        edges = np.cumsum([0, *map(len, texts)])
        runs = [[]] * len(texts)
        for i in repeats_inside(numbers.astype(np.uint64), owner, least).tolist():
            runs[i] = find_runs(numbers[edges[i]:edges[i + 1]], min_length, min_exponent)
        named = [[dict(zip(("start", "length", "period"), r)) for r in x] for x in runs]
        return pd.DataFrame({"doc_id": ids, "n_words": [len(words) for words in texts], "runs": named,
                             "collapsed": [collapse(*x) for x in zip(texts, runs)]})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc)
                texts.append((text or "").encode().split())
                size += len(texts[-1])
                if size >= BLOCK:
                    yield describe(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield describe(ids, texts)

    return docs.select("doc_id", "text").mapInPandas(find, SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Every document's runs as counts and digests, with the run of most repetitions.

    See ``periodic_runs``. The run counts whose length is most times its period,
    compared exactly, then the first, then the one of the shortest period; without
    runs its columns are null.
    """
    found = periodic_runs(docs)
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    most = F.get(F.array_sort("runs", lambda a, b: F.when(more(a, b) > 0, -1).when(more(a, b) < 0, 1)
                              .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int"))
                              .otherwise(F.signum(a["period"] - b["period"]).cast("int"))), F.lit(0))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return (found.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
