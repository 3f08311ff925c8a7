"""Column expressions over the words of a text.

Arrays built here are unfolded with ``explode_outer``: for a plain ``explode``
Spark adds a filter that computes the whole array again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_of(characters: str) -> str:
    """A pattern for a run of the given characters; listed one by one they are matched by table lookup."""
    return "[" + "".join(f"\\x{ord(c):02X}" for c in characters) + "]+"


def split_words(text: Column, gaps: str) -> Column:
    """The pieces between matches of ``gaps``, without empty ones; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gaps), "")


def hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def run_hashes(hashes: Column, n: int, pack: Callable[[Column, Column], Column] = lambda h, i: h) -> Column:
    """A hash for each run of ``n`` neighbouring elements; ``pack`` may change it, given the run's start."""
    def run(i: Column) -> Column:
        return pack(F.xxhash64(*[F.get(hashes, i + F.lit(k)) for k in range(n)]), i)

    return F.when(F.size(hashes) >= n, F.transform(F.sequence(F.lit(0), F.size(hashes) - n), run)).otherwise(
        F.array().cast("array<bigint>"))


def covered(spans: Column) -> Column:
    """How many positions the spans (structs of ``start`` and ``end``, end exclusive) cover together."""
    def add(seen: Column, s: Column) -> Column:
        new = F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], seen["end"]))
        return F.struct((seen["total"] + new).alias("total"), F.greatest(seen["end"], s["end"]).alias("end"))

    zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), zero, add, lambda seen: seen["total"].cast("bigint"))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks(items: Column) -> Column:
    """An array cut into about as many parts as each part has items; an empty one gives one empty part."""
    def cut(all_items: Column) -> Column:
        step = F.greatest(F.ceil(F.sqrt(F.size(all_items))), F.lit(1)).cast("int")
        last = F.floor(F.greatest(F.size(all_items) - 1, F.lit(0)) / step).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_items, i * step + 1, step))

    return bound(items, cut)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it, starting from 0.

    An array that grows in a fold is copied at each step. So parts are folded apart,
    each from what the parts before it come to, and long arrays stay cheap.
    """
    def along(items: Column, start: Column, value: Callable[[Column], Column]) -> Column:
        none = F.struct(start.alias("now"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(items, none, lambda s, x: bound(combine(s["now"], value(x)), lambda now: F.struct(
            now.alias("now"), F.concat(s["seen"], F.array(now)).alias("seen"))), lambda s: s["seen"])

    def parts_joined(parts: Column) -> Column:
        ends = along(parts, F.lit(0), lambda part: F.aggregate(part, F.lit(0), combine))
        return F.flatten(F.transform(parts, lambda part, i: along(part, F.coalesce(F.get(ends, i - 1), F.lit(0)), lambda x: x)))

    return bound(blocks(numbers), parts_joined)
