"""Chat conversations as prefix trees of token segments.

Conversations that share initial turns share the tokens of those turns. The
tree is written once, depth first; every segment says at which position its
tokens stand in their conversation and which stretches of the stream they may
attend to, so a model reads each branch as if it stood alone.

A turn reads ``<|turn|>role``, a new line, the text, ``<|end|>`` and a new line.
In roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so no text
can pass for a control string.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.bpe import encoding
from formline.llm.storage import stored
from formline.operators.sequence import sequence_number

TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.S)
BLOCK = 1024


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


def turn_parts(role: str | None, text: str | None) -> tuple[str, str, str]:
    """The control strings before a turn's text, the text, and those after it."""
    return f"<|turn|>{escaped(role or '').replace(chr(10), chr(92) + 'n')}\n", escaped(text or ""), "<|end|>\n"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, their prefix keys and its rank in depth-first order."""
    def extend(path: Column, t: Column) -> Column:
        before = F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(""))
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        return F.concat(path, F.array(F.md5(F.concat_ws("\n", before, F.length(role).cast("string"), role, text).cast("binary"))))

    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    paths = whole.withColumn("path", F.aggregate("turns", F.array().cast("array<string>"), extend))
    return stored(sequence_number(paths, [], ["path", "conv_id"], "rank"), "paths")


def running_start(sizes: DataFrame) -> DataFrame:
    """Where each rank's tokens start in the stream: blocks of ranks first, then ranks within their block."""
    sizes = sizes.withColumn("block", F.floor(F.col("rank") / BLOCK))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.groupBy("block").agg(F.sum("size").alias("size"))
    blocks = blocks.select("block", F.coalesce(F.sum("size").over(before().orderBy("block")), F.lit(0)).alias("block_start"))
    inside = F.coalesce(F.sum("size").over(before("block").orderBy("rank")), F.lit(0))
    return (sizes.withColumn("inside", inside).join(blocks, "block")
            .select("rank", (F.col("block_start") + F.col("inside")).alias("rank_start")))


def build_segments(paths: DataFrame, ranks: bytes) -> DataFrame:
    """One segment for each different prefix of turns.

    Returns key, start (in the stream of all tokens), ids, loss_from and loss_to
    (the assistant's text within ids), position (of the first token in its
    conversation) and attends (the ancestors' stretches of the stream, neighbours
    merged; within the segment attention is causal).
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoding(ranks)
        for batch in batches:
            rows = []
            for key, rank, depth, role, text in batch.itertuples(index=False, name=None):
                head, body, tail = (own.encode_ordinary(p) for p in turn_parts(role, text))
                learnt = len(body) if role == "assistant" else 0
                rows.append((key, rank, depth, np.array(head + body + tail, np.int32), len(head), len(head) + learnt))
            yield pd.DataFrame(rows, columns=["key", "rank", "depth", "ids", "loss_from", "loss_to"])

    on_path = paths.select("rank", F.posexplode_outer(F.arrays_zip("path", "turns")).alias("depth", "x"))
    first = on_path.groupBy(F.col("x.path").alias("key")).agg(
        F.min(F.struct("rank", "depth", F.col("x.turns.role").alias("role"), F.col("x.turns.text").alias("text"))).alias("n"))
    tokens = stored(first.select("key", "n.*").mapInPandas(
        encode, "key string, rank bigint, depth int, ids array<int>, loss_from int, loss_to int"), "turn-tokens")
    starts = running_start(tokens.groupBy("rank").agg(F.sum(F.size("ids")).alias("size")))
    earlier = Window.partitionBy("rank").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(tokens.withColumn("in_rank", F.coalesce(F.sum(F.size("ids")).over(earlier), F.lit(0))).join(starts, "rank")
                    .withColumn("start", F.col("rank_start") + F.col("in_rank")).drop("rank_start", "in_rank"), "placed")

    spans = placed.select("key", F.col("rank").alias("owner"), "start", (F.col("start") + F.size("ids")).alias("end"))
    owners = placed.select("rank").distinct()
    lines = (paths.join(owners, "rank", "left_semi").select("rank", F.posexplode_outer("path").alias("depth", "key"))
             .join(spans, "key").groupBy("rank").agg(F.array_sort(F.collect_list(F.struct("depth", "start", "end", "owner", "key"))).alias("line")))

    def merge(seen: Column, s: Column) -> Column:
        span = F.struct(s["start"].alias("start"), s["end"].alias("end"))
        last = F.try_element_at(seen, F.lit(-1))
        joined = F.concat(F.slice(seen, 1, F.size(seen) - 1), F.array(F.struct(last["start"].alias("start"), s["end"].alias("end"))))
        return F.when(last["end"] == s["start"], joined).otherwise(F.concat(seen, F.array(span)))

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    above = F.transform(F.filter("line", lambda x: x["owner"] == F.col("rank")), lambda x: F.struct(
        x["key"].alias("key"),
        F.aggregate(F.slice("line", 1, x["depth"]), F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("position"),
        F.aggregate(F.slice("line", 1, x["depth"]), none, merge).alias("attends")))
    return placed.join(lines.select(F.explode_outer(above).alias("x")).select("x.*"), "key").select(
        "key", "start", "ids", "loss_from", "loss_to", "position", "attends")


def read_conversations(paths: DataFrame, segments: DataFrame, ranks: bytes) -> DataFrame:
    """Conversations read back from the token stream, as counts and digests.

    Returns conv_id, n_turns, turns_sha256 (role, new line, text, new line for
    each turn), loss_chars and loss_sha256 (all text that is learnt) and
    formatted_chars (of the conversation with its control strings).
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoding(ranks)
        for batch in batches:
            rows = []
            for conv, parts in zip(batch["conv_id"], batch["parts"]):
                text = b"".join(own.decode_bytes(p["ids"].tolist()) for p in parts).decode()
                learnt = "".join(unescaped(own.decode_bytes(p["ids"][p["loss_from"]:p["loss_to"]].tolist()).decode()) for p in parts)
                turns = [(unescaped(a), unescaped(b)) for a, b in TURN.findall(text)]
                said = "".join(f"{a}\n{b}\n" for a, b in turns)
                rows.append((conv, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    parts = (paths.select("conv_id", F.posexplode_outer("path").alias("depth", "key")).join(segments, "key")
             .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "ids", "loss_from", "loss_to"))).alias("parts")))
    return parts.mapInPandas(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                                   "formatted_chars bigint")


def format_and_read(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Write conversations as a prefix tree and read every one of them back.

    ``turns`` has conv_id, turn, role and text; further columns are ignored.
    Null roles and texts count as empty, repeated rows as further turns, and
    turns with equal numbers are ordered by role and text.
    """
    paths = conversation_paths(turns.select("conv_id", "turn", "role", "text"))
    return read_conversations(paths, stored(build_segments(paths, ranks), "segments"), ranks)
