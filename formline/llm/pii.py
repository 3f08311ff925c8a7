"""Personal data: fixed formats first, then identifiers found by their context.

Contextual extraction starts from seeds, identifiers of a known form. The words
and signs before a seed are a lexical pattern, the kind of characters it is made
of another. Patterns and identifiers form a graph: a pattern is trusted as far
as the identifiers in it are, and an identifier as far as its best pattern.
After a few rounds trusted patterns bring in identifiers that no seed matches.

Numbers of digits alone have no telling form, so only their label counts: one that
mostly stands before phone numbers, cards or secrets makes the number one of those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.storage import small, stored
from formline.llm.words import blocks, bound, running

# A match starts at the end of the last one or where no character of the same run stands before it.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "secret")

# Runs of letters, digits and a few joining signs that hold a digit and a letter.
IDENTIFIER = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{8,}+"
# Access-key ids of a known prefix, and digests or tokens of 32 and more hexadecimal digits.
SEED = r"^(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,})$"
# Groups of digits with spaces, dots, brackets and hyphens between them, and the fewest and most digits for each kind.
# Longer card numbers are found by their check digit or are none.
NUMBER = r"(?<![A-Za-z0-9_+/.-])\(?[0-9](?:[\x20().-]{0,3}[0-9]){6,24}+(?![A-Za-z0-9_/])"
NUMBERS = {"phone": (7, 15), "card": (7, 12), "secret": (7, 19)}
DATE = r"^(?:[0-9]{4}([.-])[0-9]{2}\1[0-9]{2}|[0-9]{2}([.-])[0-9]{2}\2[0-9]{4})$"
# A label with its sign, as in ``name = "``, or else the word before.
LABEL = r"([^\s=:\"']{1,40}\s?[=:]\s?[\"']?|[^\s]{1,40}\s)$"
ROUNDS = 3
TRUST = 0.7


def spans_of(text: Column, pattern: str, kind: str) -> Column:
    """Matches of a pattern, leftmost first, with code-point offsets, value and the text before.

    The pieces between matches and the matches themselves add up to the offsets.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.arrays_zip(F.slice(F.split(text, pattern), 1, F.size(found)).alias("gap"), found.alias("value"))

    def placed(matches: Column) -> Column:
        ends = running(F.transform(matches, lambda x: F.length(x["gap"]) + F.length(x["value"])), lambda a, b: a + b)
        return F.zip_with(matches, ends, lambda x, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value"),
            F.right(x["gap"], F.lit(48)).alias("before")))

    return bound(both, placed)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right is doubled."""
    def add(total: Column, k: Column) -> Column:
        d = F.substring(F.reverse(digits(value)), k, F.lit(1)).cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(k % 2 == 0, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits(value))), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> Column:
    """Addresses, numbers and cards of valid form, by kind and then start; failing matches are dropped."""
    small = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    length = lambda x: F.length(digits(x["value"]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")
    numbered = F.concat(
        F.when(text.contains("."), F.filter(spans_of(text, IP, "ip"), lambda x: F.regexp_count(
            F.concat(x["value"], F.lit(".")), F.lit(rf"(?<![0-9])(?:{small}|0++)\.")) == 4)).otherwise(none),
        F.filter(spans_of(text, CARD, "card"), lambda x: F.when(length(x).between(13, 19), luhn(x["value"])).otherwise(False)),
        F.when(text.contains("+"), F.filter(spans_of(text, PHONE, "phone"), lambda x: length(x).between(9, 15))).otherwise(none))
    return F.concat(F.when(text.contains("@"), spans_of(text, EMAIL, "email")).otherwise(none),
                    F.when(text.rlike("[0-9]"), numbered).otherwise(none))


def trusted_patterns(uses: DataFrame) -> DataFrame:
    """Patterns whose identifiers are trusted; ``uses`` has value, seed and patterns.

    A pattern's trust is the mean over its different identifiers, with one
    untrusted identifier added so that rare patterns need more evidence.
    """
    edges = stored(uses.select("value", "seed", F.explode_outer("patterns").alias("pattern")).distinct(), "edges")
    trust = edges.select("value", F.col("seed").cast("double").alias("trust")).distinct()
    for _ in range(ROUNDS):
        # Patterns are far fewer than their uses; broadcast, a frequent one costs no task more than others.
        scored = small(stored(edges.join(trust, "value").groupBy("pattern")
                              .agg((F.sum("trust") / (F.count("*") + 1)).alias("pattern_trust")), "patterns"))
        best = edges.join(scored, "pattern").groupBy("value", "seed").agg(F.max("pattern_trust").alias("best"))
        trust = best.select("value", F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("trust"))
    return scored.where(F.col("pattern_trust") >= TRUST).select("pattern")


def apart_from(found: Column, known: Column) -> Column:
    """The spans of ``found`` that overlap none of ``known``.

    In order of their starts, a span is free if no known one before it ends later
    than it starts, and none after it starts before it ends.
    """
    far = F.lit(1 << 30)
    listed = lambda spans, is_open: F.transform(spans, lambda x, i: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.lit(is_open).alias("open"), i.alias("at")))

    def free(spans: Column) -> Column:
        most = lambda a, b: F.greatest(a, b)
        ends = running(F.transform(spans, lambda x: F.when(x["open"], F.lit(0)).otherwise(x["end"])), most)
        starts = running(F.transform(F.reverse(spans), lambda x: F.when(x["open"], F.lit(0)).otherwise(far - x["start"])), most)
        both = F.arrays_zip(spans.alias("x"), ends.alias("ends"), F.reverse(starts).alias("starts"))
        return F.transform(F.filter(both, lambda b: b["x"]["open"] & (b["ends"] <= b["x"]["start"]) & (far - b["starts"] >= b["x"]["end"])), lambda b: b["x"]["at"])

    places = bound(F.array_sort(F.concat(listed(known, False), listed(found, True))), free)
    return F.when(F.size(known) == 0, found).otherwise(F.transform(places, lambda i: F.get(found, i)))


def numbers_by_kind(found: DataFrame, label: Column) -> DataFrame:
    """Each number once for every kind it may be, with known identifiers of all these kinds as seeds.

    ``found`` has row, base, other and numbers. Values and patterns name the
    kind, so each kind is scored by itself.
    """
    free = apart_from(F.filter("numbers", lambda x: ~x["value"].rlike(DATE)), F.concat("base", F.coalesce("other", F.slice("base", 1, 0))))
    known = F.concat(F.filter("base", lambda x: x["kind"].isin(*NUMBERS)), F.filter("other", lambda x: x["value"].rlike(SEED)))
    n = F.length(digits(F.col("x.value")))
    kinds = F.when(F.col("x.kind") == "number", F.array_compact(F.array(*[F.when(n.between(*size), F.lit(k)) for k, size in NUMBERS.items()]))).otherwise(
        F.array(*map(F.lit, NUMBERS)))
    return (found.where("numbers is not null").select("row", F.explode_outer(F.concat(free, known)).alias("x")).where("x is not null")
            .select("row", "x", F.explode_outer(kinds).alias("kind")).where("kind is not null")
            .select("row", "kind", "x.start", "x.end", F.concat_ws(" ", "kind", "x.value").alias("value"), (F.col("x.kind") == F.col("kind")).alias("seed"),
                    (F.col("x.kind") == "number").alias("open"), F.array(F.concat(F.lit("number "), "kind", F.lit(" before "), label)).alias("patterns")))


def row_key() -> Column:
    """What tells a row of documents from others with the same doc_id; only equal rows share it."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text"))


def by_kind(spans: Column) -> Column:
    """Spans in order of their kind as listed, then start and end."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda x: F.struct(F.array_position(order, x["kind"]).alias("at"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))


def find_spans(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: doc_id, row, base and spans (arrays of kind, start, end).

    ``docs`` has doc_id and text; further columns are ignored. A null or
    empty text has no spans. ``spans`` are the base spans and the identifiers
    found by context, by kind and start; offsets count code points. ``row`` is
    the doc_id with a hash of the text, so rows that share a doc_id are told apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    other = F.when(text.rlike("[0-9]"), spans_of(text, IDENTIFIER, "secret"))
    numbers = F.when(text.rlike("[0-9]"), spans_of(text, NUMBER, "number"))
    found = stored(docs.select(row_key().alias("row"), base_spans(text).alias("base"), other.alias("other"), numbers.alias("numbers")), "spans")
    apart = apart_from(F.col("other"), F.col("base"))
    label = F.lower(F.regexp_replace(F.regexp_extract("x.before", LABEL, 1), "[0-9]", "0"))
    form = (F.when(F.col("x.value").rlike("^[0-9a-f]+$"), "hexadecimal").when(F.col("x.value").rlike("^[0-9A-Z]+$"), "capitals")
            .otherwise("mixed"))
    patterns = F.array(F.concat(F.lit("before "), label), F.concat(F.lit("form "), form))
    uses = stored(found.select("row", F.explode_outer(apart).alias("x")).where("x is not null")
                  .select("row", "x.kind", "x.start", "x.end", "x.value", F.col("x.value").rlike(SEED).alias("seed"), F.lit(True).alias("open"),
                          patterns.alias("patterns")).union(numbers_by_kind(found, label)), "uses")
    trusted = trusted_patterns(uses)
    accepted = (uses.where("open").select("row", "kind", "start", "end", "seed", F.explode_outer("patterns").alias("pattern"))
                .join(small(stored(trusted.withColumn("trusted", F.lit(True)), "trusted")), "pattern", "left")
                .where(F.col("trusted") | F.col("seed"))
                .groupBy(F.col("row").alias("found_in")).agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("more")))
    plain = F.transform("base", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return (found.select("row", plain.alias("base")).join(accepted, F.col("row") == F.col("found_in"), "left")
            .select("row.doc_id", "row", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
                by_kind(F.concat("base", F.coalesce("more", none)))).alias("spans")))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names both."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))

    def masked(found: Column) -> Column:
        ends = running(F.transform(found, lambda x: x["end"]), lambda a, b: F.greatest(a, b))
        return bound(ends, lambda end: bound(F.transform(found, lambda x, i: F.struct(
            F.coalesce(F.get(end, i - 1), F.lit(0)).alias("from"), x["start"].alias("to"), F.upper(x["kind"]).alias("kind"))),
            lambda pieces: F.concat(F.array_join(F.flatten(F.transform(blocks(pieces), cut)), ""),
                                    F.substring(text, F.element_at(end, -1) + 1, F.length(text)))))

    def cut(pieces: Column) -> Column:
        """The text before each span and its mark; the part that holds them all is looked up once."""
        first = F.element_at(pieces, 1)["from"]
        return bound(F.substring(text, first + 1, F.element_at(pieces, -1)["to"] - first), lambda part: F.transform(
            pieces, lambda x: F.when(x["to"] >= x["from"], F.concat(F.substring(part, x["from"] - first + 1, x["to"] - x["from"]),
                                                                    F.lit("["), x["kind"], F.lit("]"))).otherwise("")))

    return bound(ordered, masked)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with all personal data masked; null texts stay null and other columns as they are."""
    spans = find_spans(docs).where(F.size("spans") > 0).select(F.col("row").alias("found_in"), F.col("spans").alias("found_spans")).dropDuplicates(["found_in"])
    joined = docs.join(spans, row_key() == F.col("found_in"), "left")
    text = F.when(F.col("found_spans").isNotNull(), redacted(docs["text"], F.col("found_spans"))).otherwise(docs["text"])
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
