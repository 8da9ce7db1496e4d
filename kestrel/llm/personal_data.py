"""Personal data in text: mail addresses, network addresses, card and phone numbers.

Strict patterns find the clear cases.  These seed a bootstrap: the word before a
known identifier is a lexical pattern of its kind, patterns are scored by the share
of known identifiers among everything identifier-like that they introduce, those
scores are passed on to the unknown identifiers, and so on for a few rounds.
Identifiers that only looser shapes match are added where a pattern of high
confidence introduces them.

Positions count code points from 0, the end excluded.  Defined results: a null text
is an empty one; rows that agree in id and text get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import materialise

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the looks behind keep long runs of one character class linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)*+",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"[0-9](?:[ -]?+[0-9]){13,}+",
    "phone": r"(?<![0-9])[0-9(][ ().0-9-]{5,}[0-9]",
}
MARKS = {"email": "[@(\\[]", "ip": "[.:]", "card": "[0-9]", "phone": "[0-9]"}
ROUNDS = 3
CONFIDENCE = 0.8
SUPPORT = 5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda digit: digit.cast("int"))
    doubled = F.transform(
        numbers, lambda digit, at: F.when(at % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
    )
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _passes(kind: str, text: Column) -> Column:
    """Whether a strict match counts."""
    count = F.length(_digits(text))
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(\d{0,2}|1\d\d|2[0-4]\d|25[0-5])$"))
    if kind == "card":
        return count.between(14, 19) & _luhn(_digits(text))
    if kind == "phone":
        return count.between(10, 15)
    return F.lit(True)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """The array cut into arrays of about the root of its length; none if it is empty."""
    length = F.ceil(F.sqrt(F.size(items))).cast("int")
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), length)).otherwise(F.expr("cast(array() as array<int>)"))
    return F.transform(starts, lambda first: F.slice(items, first, length))


def _apart(spans: Column, base: Column) -> Column:
    """The spans that overlap none of ``base``, which is in order of start."""
    blocks = F.transform(
        _blocks(base),
        lambda block: F.struct(
            block[0]["start"].alias("start"), F.array_max(F.transform(block, lambda b: b["end"])).alias("end"), block.alias("spans")
        ),
    )

    def overlap(one: Column, other: Column) -> Column:
        return (one["start"] < other["end"]) & (other["start"] < one["end"])

    return _let(
        blocks,
        lambda held: F.filter(
            spans,
            lambda s: ~F.exists(held, lambda block: overlap(block, s) & F.exists(block["spans"], lambda b: overlap(b, s))),
        ),
    )


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Every match with its position and the word before it."""
    number = KINDS.index(kind)
    empty = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string,before:string>>)")

    def placed(block: Column, at: Column) -> Column:
        """The matches of one block, which starts at position ``at``, and where it ends."""
        return F.aggregate(
            block,
            F.struct(at.alias("at"), empty.alias("found")),
            lambda done, pair: F.struct(
                (done["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("at"),
                F.concat(
                    done["found"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(pair["gap"])).alias("start"),
                            F.lit(number).alias("kind"),
                            (done["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("end"),
                            pair["value"].alias("value"),
                            F.lower(F.regexp_extract(F.right(pair["gap"], F.lit(40)), r"(\S+)\s*$", 1)).alias("before"),
                        )
                    ),
                ).alias("found"),
            ),
        )

    def joined(pairs: Column) -> Column:
        # Appending copies the array, so it is done within blocks of about the root of their number.
        return F.aggregate(
            _blocks(pairs),
            F.struct(F.lit(0).alias("at"), empty.alias("found")),
            lambda done, block: _let(
                placed(block, done["at"]),
                lambda part: F.struct(part["at"].alias("at"), F.concat(done["found"], part["found"]).alias("found")),
            ),
        )["found"]

    def found(matches: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value"))
        return F.when(F.size(matches) > 0, _let(F.slice(pairs, F.lit(1), F.size(matches)), joined)).otherwise(empty)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(MARKS[kind]), _let(matches, found)).otherwise(empty)


def _strict_spans(text: Column, kind: str) -> Column:
    return F.filter(_spans(text, kind, STRICT[kind]), lambda span: _passes(kind, span["value"]))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns (kind, before) of high confidence, from mentions (kind, before, value, known).

    Known values score 1 throughout.  In each round a pattern scores the mean of its
    distinct values, less for few of them, and an unknown value the best of its patterns.
    """
    edges = materialise(
        mentions.where("before != ''").groupBy("kind", "before", "value").agg(F.max("known").alias("known")),
        "identifier-contexts",
    )
    scored = edges.withColumn("score", F.col("known").cast("double"))
    for left in reversed(range(ROUNDS)):
        patterns = scored.groupBy("kind", "before").agg(
            (F.sum("score") / (F.count("*") + 0.5)).alias("confidence"), F.sum("known").alias("support")
        )
        patterns = materialise(patterns.where(F.col("support") >= 1), "context-scores")
        if left:
            values = edges.join(patterns, ["kind", "before"], "left").groupBy("kind", "value").agg(
                F.greatest(F.max("known").cast("double"), F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score")
            )
            scored = edges.join(materialise(values, "identifier-scores"), ["kind", "value"])
    return patterns.where((F.col("confidence") >= CONFIDENCE) & (F.col("support") >= SUPPORT)).select("kind", "before")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: how many strict matches of each kind, and the spans.

    ``base_spans`` lists the strict matches, ``spans`` also those that trusted patterns
    add, each as ``kind:start:end`` in order of start.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    strict = [_strict_spans(text, kind) for kind in KINDS]
    loose = [_spans(text, kind, LOOSE[kind]) for kind in KINDS]
    found = (
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.xxhash64(text).alias("version"),
            F.array_sort(F.concat(*strict)).alias("base"),
            F.concat(*loose).alias("loose"),
        )
        .withColumn("loose", _apart(F.col("loose"), F.col("base")))
    )
    found = materialise(found, "personal-data")
    mentions = found.select(F.inline("base"), F.lit(1).alias("known")).unionByName(
        found.select(F.inline("loose"), F.lit(0).alias("known"))
    )
    added = (
        found.select("doc_id", "version", F.explode("loose").alias("span"))
        .withColumns({"kind": F.col("span.kind"), "before": F.col("span.before")})
        .join(trusted_patterns(mentions), ["kind", "before"])
        .groupBy(F.col("doc_id").alias("owner"), F.col("version").alias("owner_version"))
        .agg(F.collect_set("span").alias("added"))
    )
    everything = F.array_sort(F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added")))
    counts = [_count(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS]
    same = F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("version") == F.col("owner_version"))
    return found.join(added, same, "left").select(
        "doc_id", *counts, _listed(F.col("base")).alias("base_spans"), _listed(everything).alias("spans")
    )
