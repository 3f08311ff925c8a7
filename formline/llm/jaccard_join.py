"""Set-similarity join of documents by enumerated partition signatures.

Sets whose sizes can still reach the wanted similarity fall into a common size
band. Within a band two similar sets differ in at most k elements. The hash
domain is cut into groups of partitions, few enough differences fall into one
of the groups, and leaving out each small choice of partitions in turn gives
signatures of which similar sets share at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.linking import link_buckets
from formline.llm.shingles import few_rows, mixed, set_key, shingle_set
from formline.llm.storage import small, stored

# Up to so many differences one group of partitions is enumerated; beyond, groups of three.
FEW = 5


def size_band(n: int, percent: int) -> tuple[int, list[int]]:
    """The band of a set size, and the largest sizes of this band and the next."""
    band, low = 0, 1
    while True:
        high = low * 100 // percent
        if n <= high:
            return band, [high, (high + 1) * 100 // percent]
        band, low = band + 1, high + 1


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of which any two different sets that are alike enough share one.

    Signatures of no element would be common to many unlike sets. There are some
    groups more than needed, so alike sets agree in several; a set with no more
    groups than that in which a signature is empty leaves its empty ones out.
    """
    out = []
    band, largest = size_band(len(shingles), percent)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])
    for tag, high in enumerate(largest, band):
        differ = 2 * high * (100 - percent) // (100 + percent)
        if differ == 0:
            continue
        spare = 0 if differ <= FEW else 2 + differ // 12
        groups = 1 if differ <= FEW else differ // 2 + 1 + spare
        parts = differ + 3 if differ <= FEW else 3
        edges = (np.arange(1, groups * parts, dtype=np.float64) * (2.0 ** 64 / (groups * parts))).astype(np.uint64)
        at = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        part = (sums[at[1:]] - sums[at[:-1]]).reshape(groups, parts)
        size = np.diff(at).reshape(groups, parts)
        dropped = [list(d) for d in combinations(range(parts), differ if differ <= FEW else 1)]
        kept = np.stack([part.sum(axis=1, dtype=np.uint64) - part[:, d].sum(axis=1, dtype=np.uint64) for d in dropped], 1)
        empty = np.stack([size.sum(axis=1) == size[:, d].sum(axis=1) for d in dropped], 1)
        place = np.arange(kept.size, dtype=np.uint64) + np.uint64(tag << 40)
        own = mixed(mixed(kept.ravel()) + mixed(place + np.uint64(1)))
        out.append(own[~empty.ravel()] if empty.any(axis=1).sum() <= spare else own)
    return np.concatenate(out).view(np.int64) if out else np.empty(0, np.int64)


def join_similar(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Groups of documents linked by similar word-run sets.

    ``docs`` has a unique doc_id and text; further columns are ignored. Returns
    doc_id, n_shingles and component_id, the smallest doc_id of the group. A
    document without words is alone, as is one without partners; documents with
    equal sets are linked. An empty table gives no rows.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_rows(batches):
            sets = [shingle_set(t, words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(x) for x in sets],
                                "key": [set_key(x) for x in sets]})

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_rows(batches):
            sets = [shingle_set(t, words) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["doc_id"], "signatures": [signatures(x, percent) if len(x) else x.view(np.int64) for x in sets]})

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in few_rows(batches):
            yield pd.DataFrame({"key": batch["doc_id"], "shingles": [shingle_set(t, words).tobytes() for t in batch["text"]]})

    texts = docs.select("doc_id", "text")
    described = stored(texts.mapInPandas(describe, "doc_id bigint, n_shingles bigint, key bigint"), "described")
    repeated = described.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    # Of equal sets only the first is signed and compared; its doc_id stands for all of them.
    copies = stored(described.where("n_shingles > 0").join(repeated, "key").where("doc_id <> first_id")
                    .select(F.col("doc_id").alias("copy_id"), "first_id").distinct(), "copies")

    def load(keys: DataFrame) -> DataFrame:
        return texts.join(small(stored(keys, "wanted")), F.col("doc_id") == F.col("key"), "left_semi").mapInPandas(hashes, "key bigint, shingles binary")

    # Signatures outweigh the texts; made in a pass of their own they are shuffled but never stored.
    signed = (texts.join(small(copies.select("copy_id")), F.col("doc_id") == F.col("copy_id"), "left_anti")
              .mapInPandas(sign, "key bigint, signatures array<bigint>"))
    groups = link_buckets(signed.select(F.explode_outer("signatures").alias("bucket"), "key").where("bucket is not null"),
                          load, percent)
    firsts = described.join(copies, F.col("doc_id") == F.col("copy_id"), "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
    return (firsts.join(groups, F.col("first_id") == groups["key"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))
