"""Repair of conversations whose turns are missing, repeated, empty, cut off or out of turn.

A well-formed conversation may start with a system turn, and then user and assistant
take turns, the assistant last. Each turn can be kept, given the other role or
deleted, and empty turns can be inserted, each at a cost. The cheapest repair is the
lightest derivation of the whole conversation: an edit and the repaired part before
it together give a longer repaired part, whose weight is never below theirs. So
Knuth's agenda, which takes the lightest open item first, is done with an item the
first time it takes it, and with the conversation when the goal comes up.

Long conversations are cut into blocks. Each block gets the lightest derivations
between all places in the role pattern, and these are the edits of the conversation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.storage import stored
from formline.operators.sequence import sequence_number

# Places in the role pattern: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
# Where a turn of each role leads from each place; other roles lead nowhere.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LEGAL = ("su", "ua", "au")
# Edits: Keep, Rerole, Delete, Insert. A turn that is cut off costs more unless it is deleted.
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
CUT_OFF = 1
BLOCK = 256

# The units (turns or blocks) before and after an edit, the places in the role pattern before and after it, its cost,
# its letters, and the initials of the roles that it leaves ("-" for a deleted turn).
Edit = tuple[int, int, int, int, int, str, str]
# Cost, units covered, letters and roles.
Weight = tuple[int, int, str, str]


def turn_edits(turns: list[str]) -> Iterator[Edit]:
    """All edits of a block; each turn is given by its role's initial and its fault."""
    for at in range(len(turns) + 1):
        for role in "ua":
            for p, q in NEXT[role].items():
                yield at, at, p, q, COST["I"], "I", role
    for at, (initial, fault) in enumerate(turns):
        for p in range(4):
            yield at, at + 1, p, p, COST["D"], "D", "-"
        if fault in "bd":
            continue
        extra = CUT_OFF if fault == "t" else 0
        for p, q in NEXT.get(initial, {}).items():
            yield at, at + 1, p, q, COST["K"] + extra, "K", initial
        for role in "ua":
            for p, q in NEXT[role].items():
                yield at, at + 1, p, q, COST["R"] + extra, "R", role


def derivations(edits: Iterable[Edit], start: int) -> Iterator[tuple[int, int, Weight]]:
    """Repaired parts from ``start``, the lightest first: units done, place in the role pattern and weight.

    Edits and repaired parts are items of one agenda; a part (units done, place)
    and an edit that follows it give a longer part. Weights are compared by cost,
    by units covered and then by letters. A longer part never weighs less than the
    two items it is made of, so an item is final when it is taken.
    """
    agenda = [((cost, j - i, letters, roles), (i, j, p, q)) for i, j, p, q, cost, letters, roles in edits]
    agenda.append(((0, 0, "", ""), (0, start)))
    heapify(agenda)
    final: dict[tuple, Weight] = {}
    following = defaultdict(list)
    while agenda:
        weight, item = heappop(agenda)
        if item in final:
            continue
        final[item] = weight
        if len(item) == 2:
            yield *item, weight
            longer = [(item, edit) for edit in following[item]]
        else:
            part = item[0], item[2]
            following[part].append(item)
            longer = [(part, item)] if part in final else []
        for part, edit in longer:
            heappush(agenda, (tuple(a + b for a, b in zip(final[part], final[edit])), (edit[1], edit[3])))


def block_edits(turns: list[str], block: int) -> list[tuple[int, int, int, str, str]]:
    """The lightest repairs of a block from each place to each place: both places, cost, letters and roles.

    A block that is not full is the last one, so only repairs that end well count,
    and from each place the first of them is the lightest.
    """
    edits, last = list(turn_edits(turns)), len(turns) < BLOCK
    out = []
    for start in range(4) if block else (START,):
        whole = ((start, q, w[0], *w[2:]) for done, q, w in derivations(edits, start) if done == len(turns) and (q in ENDS or not last))
        out += islice(whole, 1) if last else whole
    return out


def repaired_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each block its edits, its adjacent roles that are out of turn, and the initials at its ends."""
    for batch in batches:
        rows = []
        for conv, block, turns in zip(batch["conv_id"], batch["block"], batch["turns"]):
            initials = [t[0] for t in turns]
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            names = ("p", "q", "cost", "letters", "roles")
            rows.append((conv, block, illegal, initials[0], initials[-1], [dict(zip(names, e)) for e in block_edits(turns, block)]))
        yield pd.DataFrame(rows, columns=["conv_id", "block", "illegal", "first", "last", "edits"])


def repaired_wholes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each conversation the lightest derivation over its blocks."""
    for batch in batches:
        rows = []
        for conv, blocks in zip(batch["conv_id"], batch["blocks"]):
            edits = [(i, i + 1, e["p"], e["q"], e["cost"], e["letters"], e["roles"]) for i, b in enumerate(blocks) for e in b["edits"]]
            cost, _, letters, roles = next(w for done, q, w in derivations(edits, START) if done == len(blocks) and q in ENDS)
            between = sum(a["last"] + b["first"] not in LEGAL for a, b in zip(blocks, blocks[1:]))
            rows.append((conv, between + sum(b["illegal"] for b in blocks), cost, letters, roles))
        yield pd.DataFrame(rows, columns=["conv_id", "illegal", "cost", "audit", "roles"])


def single_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each letter of the repairs, with the turn it stands for; inserted turns have none."""
    for batch in batches:
        lengths = batch["audit"].str.len().to_numpy(np.int64)
        letters = np.array(list("".join(batch["audit"])), object)
        owner = np.repeat(np.arange(len(batch)), lengths)
        from_turn = letters != "I"
        place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        before = np.concatenate([[0], np.cumsum(from_turn)])
        at = before[:-1] - before[np.arange(len(letters)) - place]
        yield pd.DataFrame({"conv_id": batch["conv_id"].to_numpy(object)[owner], "place": place, "edit": letters,
                            "initial": np.array(list("".join(batch["roles"])), object), "at": pd.array(np.where(from_turn, at, -1), "Int64")})


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with ``at``, their place in the conversation from 0."""
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return sequence_number(rows, ["conv_id"], ["turn", "role", "text"], "at").withColumn("at", F.col("at") - 1)


def marked_turns(ordered: DataFrame) -> DataFrame:
    """Each turn's role initial and first fault: blank, said before (duplicate) or cut off (truncated), else "-"."""
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("first_at")).select(F.col("conv_id").alias("first_id"), "first_at")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("first_at").isNull(), "d")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-"))
    initial = F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1))
    return (ordered.join(first, F.col("conv_id").eqNullSafe(F.col("first_id")) & (F.col("at") == F.col("first_at")), "left")
            .select("conv_id", "turn", "at", initial.alias("initial"), fault.alias("fault")))


def find_repairs(marked: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation: conv_id, illegal, cost, audit (its edits' letters) and roles."""
    blocks = (marked.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("at", F.concat("initial", "fault").alias("code")))).alias("turns"))
              .select("conv_id", "block", F.col("turns.code").alias("turns"))
              .mapInPandas(repaired_blocks, "conv_id string, block bigint, illegal bigint, first string, last string, "
                                            "edits array<struct<p:int,q:int,cost:bigint,letters:string,roles:string>>"))
    return (blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "illegal", "first", "last", "edits"))).alias("blocks"))
            .mapInPandas(repaired_wholes, "conv_id string, illegal bigint, cost bigint, audit string, roles string"))


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, place (from 0, deleted turns counted), edit, role and text."""
    edits = repairs.mapInPandas(single_edits, "conv_id string, place bigint, edit string, initial string, at bigint").where("edit <> 'D'")
    said = ordered.select(F.col("conv_id").alias("said_id"), F.col("at").alias("said_at"), "role", "text")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("initial") == "u", "user").otherwise("assistant")
    return (edits.join(said, F.col("conv_id").eqNullSafe(F.col("said_id")) & (F.col("at") == F.col("said_at")), "left")
            .select("conv_id", "place", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Well-formed conversations: conv_id, place, edit, role and text of every turn that is kept, changed or inserted.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Turns
    are taken in order of their numbers, nulls first, ties by role and text. Null
    roles and texts count as empty; a turn with an empty text is always deleted
    and an inserted one has an empty text. Equal rows are repetitions. A
    conversation that is cheapest to delete whole has no rows, nor has an empty table.
    """
    ordered = ordered_turns(turns)
    repaired = repaired_turns(ordered, stored(find_repairs(marked_turns(ordered)), "repairs"))
    return repaired.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every conv_id of ``conversations``.

    See ``repair_conversations``. ``gaps`` counts the turn numbers missing between
    the first and the last. A conversation without turns has no faults and an empty repair.
    """
    ordered = ordered_turns(turns)
    marked = stored(marked_turns(ordered), "marked")
    repairs = stored(find_repairs(marked), "repairs")
    faults = {"blank": "b", "duplicate": "d", "truncated": "t"}
    counts = marked.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"),
        *[F.sum((F.col("fault") == code).cast("bigint")).alias(name) for name, code in faults.items()])
    said = F.array_sort(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("said"))))
    digests = repaired_turns(ordered, repairs).groupBy("conv_id").agg(F.sha2(F.array_join(said["said"], "\n"), 256).alias("repaired_sha256"))
    every = conversations.select("conv_id").distinct()
    key = every["conv_id"].cast("string")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (every.join(counts, key.eqNullSafe(counts["conv_id"]), "left").join(repairs, key.eqNullSafe(repairs["conv_id"]), "left")
            .join(digests, key.eqNullSafe(digests["conv_id"]), "left")
            .select(every["conv_id"], zero("gaps"), *map(zero, faults), zero("illegal"), zero("cost"), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
