"""Mixing sources to target weights.

Words are counted for each source. The wanted share of a source divided by what
it has is its repetition rate. A document is taken as often as the whole part of
the rate says, and once more with a probability equal to the rest, drawn from a
hash of the document. No document leaves the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.storage import small, stored
from formline.operators.sequence import sequence_number

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
# Draws that are tried for each source; the one whose words come nearest the target counts.
SEEDS = 32


def rising_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """The sources with weights 1, 2, ... ``cycle``, 1, ... in the order of their names, a null name last."""
    numbered = sequence_number(sources.withColumn("unnamed", F.col("source").isNull()), [], ["unnamed", "source"], "rank")
    return numbered.withColumn("weight", (F.pmod(F.col("rank") - 1, F.lit(cycle)) + 1).cast("double")).drop("unnamed", "rank")


def share_out(sources: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Each source's target: its share of all words by weight, at most ``most`` times what it has.

    ``sources`` has source, source_size and weight, one row for each source. What
    a full source cannot take goes to the others by their weights. Each round
    reads a few sums back and marks the sources that are full at this level.
    """
    limit = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    full, n_full = F.lit(False), 0
    while True:
        open_weight, used = sources.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, limit))).first()
        # The level only rises from round to round, so what is full stays so.
        level = (total - (used or 0)) / open_weight if open_weight else 0.0
        full = F.col("weight") * level > limit
        before, n_full = n_full, sources.where(full).count()
        if n_full == before:
            return sources.withColumn("target", F.when(full, limit.cast("double")).otherwise(F.col("weight") * level))


def draw(seed: Column, *about: str) -> Column:
    """A number from 0 to below 1 that depends on the seed and the given columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*about, seed), 11) / F.lit(float(1 << 53))


def mix_plan(docs: DataFrame, weigh=rising_weights, most: int = MOST_COPIES, seeds: int = SEEDS) -> DataFrame:
    """How often the mix takes each document: doc_id, text_hash, size, source_size, target and copies.

    ``docs`` has doc_id, text and source; further columns are ignored. Size
    counts words, so a null or empty text has size 0 and takes no part in the
    sums. ``weigh`` gives the sources their weights. Rows equal in doc_id and text
    are drawn alike, and the same documents are drawn alike in every run. A null
    source is a source of its own; an empty table gives no rows.
    """
    sized = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    targets = stored(share_out(stored(weigh(sources), "weights"), most).select(
        F.col("source").alias("name"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")), "targets")
    rated = sized.join(small(targets), F.col("source").eqNullSafe(F.col("name")))
    rest = F.col("rate") - F.floor("rate")
    more = lambda seed: F.when(draw(seed, "doc_id", "text_hash") < rest, 1).otherwise(0)
    taken = rated.groupBy("name", "source_size", "target", "rate").agg(*[F.sum(F.col("size") * more(F.lit(k))).alias(f"drawn_{k}") for k in range(seeds)])
    missing = F.col("target") - F.col("source_size") * F.floor("rate")
    nearest = F.array_min(F.array(*[F.struct(F.abs(missing - F.col(f"drawn_{k}")).alias("off"), F.lit(k).alias("seed")) for k in range(seeds)]))["seed"]
    chosen = stored(taken.select("name", "source_size", "target", "rate", nearest.alias("seed")), "draws")
    return (sized.join(small(chosen), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "text_hash", "size", "source_size", "target", (F.floor("rate") + more(F.col("seed"))).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``plan`` takes it, with ``copy`` from 1.

    Rows that are repeated in ``docs`` are taken as often each.
    """
    wanted = plan.where("copies > 0").select(F.col("doc_id").alias("taken_id"), F.col("text_hash").alias("taken_hash"), F.col("copies").alias("times_taken")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("taken_id")) & (F.xxhash64("text") == F.col("taken_hash"))
    return docs.join(wanted, same).select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("times_taken"))).alias("copy"))
