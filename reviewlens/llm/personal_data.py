"""Personal identifiers in texts: fixed patterns, and more of them by the words around.

Identifiers found by the fixed patterns are seeds.  The words next to them become lexical
patterns, which are scored on a graph of patterns and the values they stand beside.  Patterns that
nearly always stand beside identifiers then reveal values of a like shape that no fixed pattern
knows.  Everything is built from column functions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import kept_table, read_documents, scratch_tables, stored

#: The fixed patterns by kind, in the order in which kinds are listed.  Quantifiers do not give
#: back, and a match starts at the beginning of a run, so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A quick test that a text can hold a kind at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Shapes of runs that may be an unknown identifier of a kind; the first that fits counts.
SHAPES = {
    "email": r"^[^@\s]*\p{L}[^@\s]*(?:@|[\[({]at[\])}])[^@\s]*\p{L}[^@\s]*$",
    "ip": r"^[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}$",
    "card": r"^(?:[0-9][^0-9\p{L}\s]?\x20?){12,19}$",
    "phone": r"^\(?(?:[0-9][^0-9\p{L}\s]{0,2}(?:\x20\(?)?){7,11}$",
}
CANDIDATE = r"(?<!\S)[^\s0-9@\[({]*+[0-9@\[({]\S*+"
#: Digit groups joined by single spaces, with brackets, hyphens, slashes or dots.  A first run of seven
#: digits is a number of its own, and a later single digit belongs to what follows.
SPACED = (r"(?<!\S)(?!\(?(?:[0-9][^0-9\p{L}\s]{0,2}){7})\(?[0-9]++(?:[)/.-]{1,2}\(?[0-9]++)*+[)/-]?"
          r"(?:\x20\(?[0-9]{2,}+(?:[)/.-]{1,2}[0-9]++)*+(?![^\s]*[0-9\p{L}@])(?:[)/-](?=\x20))?)++")
#: The rank of spans that may be identifiers; those of the fixed patterns count from 0.
UNKNOWN = 9
SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,value:string,left:string,right:string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, merge: Callable[[Column, Column], Column], first: int, block: int = 128) -> Column:
    """For each of an array's numbers, what ``merge`` makes of ``first`` and all numbers up to it.

    Adding to an array copies it, so results are gathered in blocks: those of a block first, then
    those of the blocks' last ones.
    """
    def scan(own: Column) -> Column:
        return F.aggregate(own, F.array(F.lit(first).cast("long")),
                           lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x))))

    def connect(blocks: Column) -> Column:
        before = F.slice(scan(F.transform(blocks, lambda own: F.element_at(own, -1))), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda own, x: F.transform(F.slice(own, 2, block), lambda y: merge(x, y))))

    return let(values, lambda every: let(
        F.transform(F.sequence(F.lit(0), ((F.size(every) - 1) / block).cast("int")),
                    lambda i: scan(F.slice(every, i * block + 1, F.lit(block)))), connect))


def occurrences(text: Column, pattern: str, hint: str, kind: Column, rank: int) -> Column:
    """All matches of a pattern with their places and the words beside them.

    The pieces between matches give the places: a match starts after all earlier pieces and matches.
    """
    pieces = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = F.zip_with(F.slice(pieces, F.lit(1), F.size(matches)),
                      F.arrays_zip(matches.alias("m"), F.slice(pieces, F.lit(2), F.size(matches)).alias("p")),
                      lambda piece, x: F.struct(piece.alias("before"), x["m"].alias("value"), x["p"].alias("after")))

    def span(x: Column, end: Column) -> Column:
        return F.struct((end - F.length(x["value"])).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), kind.alias("kind"),
                        x["value"].alias("value"),
                        F.lower(F.regexp_extract(F.right(x["before"], F.lit(40)), r"([\p{L}:]+)\s*$", 1)).alias("left"),
                        F.lower(F.regexp_extract(F.left(x["after"], F.lit(40)), r"^\s*([\p{L}:]+)", 1)).alias("right"))

    def placed(found: Column) -> Column:
        widths = F.transform(found, lambda x: (F.length(x["before"]) + F.length(x["value"])).cast("long"))
        return F.zip_with(found, running(widths, lambda a, b: a + b, 0), span)

    return (F.when(F.contains(text, F.lit(hint)) if hint == "@" else text.rlike(hint), let(rows, placed))
            .otherwise(F.array()).cast(f"array<{SPAN}>"))


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, whose ranks are lower, in order of place."""
    never = -(1 << 62)

    def compare(every: Column) -> Column:
        def of_others(place: Callable[[Column], Column]) -> Column:
            return F.transform(every, lambda x: F.when(x["rank"] < UNKNOWN, place(x)).otherwise(F.lit(never)))
        # The furthest end of those that start earlier, and the nearest start (negated) of the later ones.
        ends = running(of_others(lambda x: x["end"]), F.greatest, never)
        starts = F.reverse(running(F.reverse(of_others(lambda x: -x["start"])), F.greatest, never))
        around = F.zip_with(every, F.arrays_zip(ends.alias("end"), starts.alias("start")), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        free = F.filter(around, lambda z: (z["x"]["rank"] == UNKNOWN) & (z["y"]["end"] <= z["x"]["start"]) & (-z["y"]["start"] >= z["x"]["end"]))
        return F.transform(free, lambda z: z["x"])

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(let(F.array_sort(F.concat(spans, others)), compare))


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit of a card number checks the others."""
    def weigh(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    each = F.filter(F.split(F.reverse(digits), ""), lambda x: x != "")
    return F.aggregate(F.transform(each, weigh), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # A part of more than three digits counts if all before the last three are zeros.
        return F.forall(F.split(value, r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Rows ``row, doc_id, base, others``: identifiers by the fixed patterns, and runs that may be more.

    ``row`` tells repeated ids apart.  Matches that fail a check are dropped.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))

    def valid(kind: str):
        return lambda x: is_valid(kind, x["value"])
    base = [F.filter(occurrences(F.col("text"), p, HINTS[k], F.lit(k), n), valid(k)) for n, (k, p) in enumerate(PATTERNS.items())]

    def unknown(pattern: str, hint: str) -> Column:
        found = F.transform(occurrences(F.col("text"), pattern, hint, F.lit(""), UNKNOWN),
                            lambda x: x.withField("kind", _shape_of(x["value"])))
        return F.filter(found, lambda x: x["kind"].isNotNull())
    found = own.select("row", "doc_id", F.array_sort(F.concat(*base)).alias("base"),
                       unknown(CANDIDATE, r"[0-9@\[({]").alias("runs"),
                       unknown(SPACED, r"[0-9][)/-]?\x20\(?[0-9]{2}").alias("spaced"))
    found = found.select("row", "doc_id", "base", apart_from(F.col("runs"), F.col("base")).alias("runs"),
                         apart_from(F.col("spaced"), F.col("base")).alias("spaced"))

    def alone(kind: str) -> Column:
        def of_kind(spans: str, rank: int) -> Column:
            return F.transform(F.filter(spans, lambda x: x["kind"] == kind), lambda x: x.withField("rank", F.lit(rank)))
        return apart_from(of_kind("runs", UNKNOWN), of_kind("spaced", 0))
    # A run that is part of a spaced number of its kind is no candidate of its own.
    others = F.concat(F.filter("runs", lambda x: ~x["kind"].isin("card", "phone")), alone("card"), alone("phone"), "spaced")
    return found.select("row", "doc_id", "base", F.when(F.size("spaced") == 0, F.col("runs")).otherwise(others).alias("others"))


def _shape_of(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(SHAPES.items()):
        kind = F.when(value.rlike(pattern), F.lit(name)).otherwise(kind)
    return kind


def bootstrap(found: DataFrame, rounds: int = 3, least_seeds: int = 10, least_score: float = 0.8) -> DataFrame:
    """The unknown runs that reliable patterns reveal: ``row, start, end, kind``.

    A pattern is a word on one side of a value.  Its score is the mean score of all values it stands
    beside, and the score of an unknown value is that of its best pattern.  Seeds keep a score of 1.
    Only patterns beside ``least_seeds`` different seeds count.
    """
    seeds = found.select("row", F.explode("base").alias("x")).select("row", "x.*").withColumn("seed", F.lit(1.0))
    others = (found.select("row", F.explode("others").alias("x")).select("row", "x.*")
              .withColumn("seed", F.lit(0.0)))
    beside = stored(seeds.unionByName(others).select(
        "row", "start", "end", "kind", "value", "seed",
        F.explode(F.array(F.concat(F.lit("<"), "left"), F.concat(F.lit(">"), "right"))).alias("pattern"))
        .filter("length(pattern) > 1"), "contexts")
    edges = beside.groupBy("kind", "pattern", "value").agg(F.max("seed").alias("seed"))
    scores = edges.select("kind", "value", F.col("seed").alias("score")).groupBy("kind", "value").agg(F.max("score").alias("score"))
    for _ in range(rounds):
        patterns = (edges.join(scores, ["kind", "value"]).groupBy("kind", "pattern")
                    .agg(F.avg("score").alias("trust"), F.sum("seed").alias("seeds")).filter(F.col("seeds") >= least_seeds))
        patterns = stored(patterns, "patterns")
        scores = (edges.join(patterns, ["kind", "pattern"], "left").groupBy("kind", "value")
                  .agg(F.greatest(F.max("seed"), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score")))
    return (beside.filter("seed = 0").join(patterns.filter(F.col("trust") >= least_score), ["kind", "pattern"], "left_semi")
            .select("row", "start", "end", "kind").distinct())


def extract_identifiers(docs: DataFrame) -> DataFrame:
    """Rows ``doc_id, base, spans``: arrays of ``start, rank, end, kind`` in order of place.

    ``base`` has what the fixed patterns find and ``spans`` these and the revealed ones.  Places count
    characters, the end excluded.  Null and empty texts give empty arrays.  Each row gives one row,
    repeated ones and those without an id too.
    """
    with scratch_tables(docs.sparkSession):
        return kept_table(_merge_spans(stored(find_identifiers(docs), "identifiers")), "personal-data")


def _merge_spans(found: DataFrame) -> DataFrame:
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int") - 1
    short = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
    more = (bootstrap(found).groupBy("row")
            .agg(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind")).cast(short).alias("more")))
    base = F.transform("base", lambda x: F.struct(x["start"].alias("start"), x["rank"].alias("rank"), x["end"].alias("end"),
                                                  x["kind"].alias("kind"))).cast(short)
    return (found.select("row", "doc_id", base.alias("base")).join(more, "row", "left")
            .select("doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(short)))).alias("spans")))


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal identifiers in every document."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return extract_identifiers(read_documents(spark, folder)).select(
        "doc_id", *map(number, PATTERNS),
        F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
