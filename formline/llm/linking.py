"""Links within buckets of likely alike sets, and the groups they form."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.shingles import alike
from formline.llm.storage import stored

STAR_ROUNDS = 2
# Set sizes are compared in classes, each so many times as large as the one before.
CLASS_RATIO = 1.02


def components(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key reaches.

    ``links`` has columns a and b. Each round points every key to the smallest
    key among its neighbours and itself, and links its other neighbours to that
    one, so long chains halve and no key gathers its group. Returns key and
    component; keys without links are absent.
    """
    both = lambda d: d.select("a", "b").union(d.select("b", "a"))
    links = stored(both(links.where("a <> b")).distinct(), "links")
    while True:
        least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hooked = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))).where("a <> b")
        new = stored(both(hooked).distinct(), "links")
        # Done when every key that is not the least of its group has one neighbour, the least.
        tops = new.where("b < a").groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("least"))
        above = new.where("a < b").select(F.col("a").alias("least")).distinct()
        if tops.where("n > 1").isEmpty() and tops.join(above, tops["a"] == above["least"], "left_semi").isEmpty():
            least = new.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component"))
            return least.select(F.col("a").alias("key"), "component")
        links = new


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are alike; ``sets`` has key and the set's hashes as bytes."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                    for x, y in zip(batch["left"], batch["right"])]
            yield batch.loc[keep, ["a", "b"]]

    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInPandas(check, "a bigint, b bigint")


def rarest(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rarest hashes of each set, of which any two alike sets share one.

    Hashes are ordered by how many of the sets hold them. Alike sets differ in few
    hashes, so they cannot differ in all of a first few. ``keys`` has key and
    component. Returns hash, key, component, size of the set and place of the hash
    (from 0); hashes of one set alone are counted but not returned.
    """
    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, shingles in zip(batch["key"], batch["shingles"]):
                yield pd.DataFrame({"key": key, "hash": np.frombuffer(shingles, np.int64)})

    hashes = sets.join(keys, "key", "left_semi").mapInPandas(unfold, "key bigint, hash bigint")
    common = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (hashes.join(common, "hash", "left").groupBy("key")
              .agg(F.count("*").alias("size"), F.count_if(F.col("n").isNull()).alias("alone"),
                   F.array_sort(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("n", "hash")))).alias("common")))
    first = F.floor(F.col("size") * (100 - percent) / 100) + 1 - F.col("alone")
    return (ranked.where(first > 0).select("key", "size", "alone", F.posexplode(F.slice("common", F.lit(1), first.cast("int"))))
            .select("key", "size", (F.col("pos") + F.col("alone")).alias("place"), "col.hash").join(keys, "key"))


def rare_pairs(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may be alike, by their rarest hashes.

    A larger set meets only the sets of equal or smaller size that could still
    share enough hashes after the places where the common hash was found.
    """
    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(CLASS_RATIO))

    rare = stored(rarest(keys, sets, percent), "rarest")
    left = F.col("size") - F.col("place")
    smaller = rare.where(left * (100 + percent) >= 2 * percent * F.col("size")).select(
        "hash", size_class(F.col("size")).alias("class"), F.col("key").alias("b"), F.col("component").alias("other"),
        F.col("size").alias("other_size"), left.alias("other_left"))
    least = F.ceil(F.col("size") * percent / 100)
    most = F.least("size", F.floor(left * (100 + percent) / percent) - F.col("size"))
    larger = rare.where(least <= most).select(
        "hash", F.explode(F.sequence(size_class(least), size_class(most))).alias("class"), "key", "component", "size", left.alias("left"))
    enough = F.least("left", "other_left") * (100 + percent) >= percent * (F.col("size") + F.col("other_size"))
    ordered = (F.col("size") > F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("key") > F.col("b")))
    return larger.join(smaller, ["hash", "class"]).where(ordered & enough & (F.col("component") != F.col("other"))).select(
        F.col("key").alias("a"), "b").distinct()


def link_buckets(buckets: DataFrame, load_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Groups of keys that are linked by alike sets sharing a bucket.

    ``buckets`` has bucket and key; ``load_sets`` gets a table of keys and
    returns their sets. Each round compares a bucket's members with the one that
    shares most buckets with others, usually the original of a group of copies, so
    a large group costs as many checks as it has members. Members that the rounds
    leave in different groups are compared where they share a rare hash, which
    loses no link. Returns key and component for linked keys.
    """
    by_bucket = Window.partitionBy("bucket")

    def apart(members: DataFrame, component: str = "component") -> DataFrame:
        """Buckets with members of different components."""
        return (members.withColumns({"low": F.min(component).over(by_bucket), "high": F.max(component).over(by_bucket)})
                .where("low < high").select("bucket", "key", F.col(component).alias("component")).distinct())

    # Every key is its own component at first; named only after the shuffle, it is not sent twice.
    members = stored(apart(buckets.select("bucket", "key"), "key"), "buckets")
    sets = stored(load_sets(members.select("key").distinct()), "sets")
    links = groups = None
    for step in range(STAR_ROUNDS + 1):
        if step < STAR_ROUNDS:
            sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
            shared = members.join(sizes, "bucket").groupBy("key").agg(F.sum("n").alias("shared"))
            pivot = F.max_by(F.struct("key", "component"), F.struct("shared", "key")).over(by_bucket)
            members = stored(members.join(shared, "key").withColumn("pivot", pivot).where("key <> pivot.key")
                             .select("bucket", "key", "component", "pivot"), "pivots")
            pairs = members.where("component <> pivot.component").select(
                F.least("key", "pivot.key").alias("a"), F.greatest("key", "pivot.key").alias("b")).distinct()
        else:
            pairs = rare_pairs(members.select("key", "component").distinct(), sets, percent)
        found = stored(verified(pairs, sets, percent), "found")
        links = found if links is None else links.union(found)
        groups = stored(components(links), "groups")
        if step < STAR_ROUNDS:
            named = members.select("bucket", "key").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
            members = stored(apart(named), "buckets")
            if members.isEmpty():
                break
    return groups
