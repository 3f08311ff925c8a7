"""Byte-level BPE over whole texts, long ones in overlapping chunks.

A long text is cut into chunks that overlap. Each chunk is pre-tokenised on its
own; where two neighbours put a pre-token boundary at the same place in their
overlap, they agree from there on, and the text is cut there. The pieces are
then encoded in parallel and their ids joined. Decoding joins the ids' bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.storage import stored

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK = 1 << 20
OVERLAP = 1 << 12


def read_ranks(path: str) -> bytes:
    """The rank file's content, read where the job starts; tasks get it with their code."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file, built once in each Python worker."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def boundaries(chunk: str, start: int, end: int) -> list[int]:
    """Pre-token ends in a part of a chunk that follow a visible character.

    After white space the pattern looks ahead, so a text cut there could be
    read differently; after a visible character it cannot.
    """
    return [m.end() for m in regex.finditer(PATTERN, chunk) if start < m.end() < end and not chunk[m.end() - 1].isspace()]


def cut_long_texts(docs: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Texts as pieces that can be encoded apart: doc_id, piece, n_pieces and text.

    A text of up to ``chunk`` characters is one piece. Neighbouring chunks whose
    boundaries never meet in their overlap stay one piece. Longer texts are told
    apart by a hash of id and text, so those without an id are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.length(text).alias("length"))
    short = rows.where(F.col("length") <= chunk).select("doc_id", F.lit(0).alias("piece"), F.lit(1).alias("n_pieces"), "text")
    long = rows.where(F.col("length") > chunk).withColumn("key", F.xxhash64("doc_id", "text"))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [boundaries(t, 0, len(t)) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "start": batch["start"],
                                "head": [[b + s for b in x if b < overlap] for x, s in zip(found, batch["start"])],
                                "tail": [[b + s for b in x if b >= chunk] for x, s in zip(found, batch["start"])]})

    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(chunk))
    chunks = (long.select("key", "text", F.explode_outer(starts).alias("start"))
              .select("key", "start", F.substring("text", F.col("start") + 1, F.lit(chunk + overlap)).alias("text")))
    marks = (chunks.repartition("key", "start").dropDuplicates(["key", "start"]).mapInPandas(mark, "key bigint, start int, head array<int>, tail array<int>"))
    following = F.lead("head").over(Window.partitionBy("key").orderBy("start"))
    cuts = (marks.withColumn("cut", F.array_min(F.array_intersect("tail", following)))
            .groupBy("key").agg(F.array_sort(F.collect_set("cut")).alias("cuts")))
    edges = F.concat(F.array(F.lit(0)), "cuts", F.array("length"))
    pieces = F.transform(F.sequence(F.lit(1), F.size("cuts") + 1), lambda i: F.struct(
        (i - 1).alias("piece"), F.substring("text", F.get(edges, i - 1) + 1, F.get(edges, i) - F.get(edges, i - 1)).alias("text")))
    cut = (long.join(cuts, "key").select("doc_id", (F.size("cuts") + 1).alias("n_pieces"), F.explode_outer(pieces).alias("x"))
           .select("doc_id", "x.piece", "n_pieces", "x.text"))
    return short.union(cut)


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every piece: doc_id, piece, n_pieces and ids."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(
                ids=[np.array(encoding(ranks).encode_ordinary(t), np.int32) for t in batch["text"]])

    return cut_long_texts(docs).mapInPandas(encode, "doc_id bigint, piece int, n_pieces int, ids array<int>")


def decode_texts(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """The texts' bytes from pieces of ids, joined in order: doc_id and data."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "piece": batch["piece"],
                                "data": [encoding(ranks).decode_bytes(x.tolist()) for x in batch["ids"]]})

    parts = tokens.mapInPandas(decode, "doc_id bigint, piece int, data binary")
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("piece", "data"))), F.lit(b""),
                         lambda seen, x: F.concat(seen, x["data"]))
    return parts.groupBy("doc_id").agg(joined.alias("data"))


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token counts and digests of ids and decoded bytes for every document.

    ``docs`` has a unique doc_id and text; further columns are ignored. A null
    text counts as empty and has no tokens. Texts of one piece are finished in
    the task that encodes them; only pieces of longer texts are shuffled.
    """
    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoding(ranks)
        digits = [str(i) for i in range(own.n_vocab)]
        for batch in batches:
            rows = []
            for doc, piece, n, text in batch[["doc_id", "piece", "n_pieces", "text"]].itertuples(index=False, name=None):
                ids = own.encode_ordinary(text)
                listed, data = ",".join([digits[i] for i in ids]), own.decode_bytes(ids)
                if n == 1:
                    rows.append((doc, piece, n, len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                                 hashlib.sha256(data).hexdigest(), None, None))
                else:
                    rows.append((doc, piece, n, len(ids), None, None, listed, data))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "n_pieces", "n_tokens", "ids_sha256", "decoded_sha256",
                                              "listed", "data"])

    done = stored(cut_long_texts(docs).mapInPandas(
        finish, "doc_id bigint, piece int, n_pieces int, n_tokens bigint, ids_sha256 string, decoded_sha256 string, "
                "listed string, data binary"), "tokens")
    columns = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    parts = F.array_sort(F.collect_list(F.struct("piece", "listed", "data")))
    listed = F.array_join(F.filter(F.transform("parts", lambda x: x["listed"]), lambda x: x != ""), ",")
    data = F.aggregate("parts", F.lit(b""), lambda seen, x: F.concat(seen, x["data"]))
    whole = (done.where("n_pieces > 1").groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), parts.alias("parts"))
             .select("doc_id", "n_tokens", F.sha2(listed, 256).alias("ids_sha256"), F.sha2(data, 256).alias("decoded_sha256")))
    return done.where("n_pieces = 1").select(columns).union(whole)
