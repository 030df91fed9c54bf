"""Find and mask personal data: fixed patterns, then identifiers that their context gives away.

Valid matches of the fixed patterns are seeds.  The words beside them become lexical patterns,
scored by how many of the known cases beside them are of one kind; numbers of which nothing is known
count neither way.  Numbers that no fixed pattern accepts take over the score of the best pattern
they stand in, which in turn strengthens further patterns.  Addresses such as ``name (at) host`` are
found in the same way, beside words that stand by emails.  All steps are Spark expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.texts import boxed, unboxed
from fieldops.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Leftmost matches.  Possessive quantifiers and the look-behinds keep the search linear in long
# runs of matching characters; they find what the plain patterns find.
_NAME = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_NAME}])|\G)[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# A number in any format: digits with at most two separators between them.
NUMBER = r"\+?[0-9](?:[ ().-]{0,2}+[0-9])++"
MIN_DIGITS = 7
# A number that is no identifier: a date, or a part of a longer code.
_DATE = r"^(?:(?:19|20)[0-9]{2}([.-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([.-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})$"
OTHER = -1

# An email in any spelling: the parts may be joined by "(at)" and "(dot)", and the host may have no dot.
ADDRESS = (rf"(?i)(?<![{_NAME}])[{_NAME}]++(?:@| ?[(\[]at[)\]] ?)[a-z0-9-]++"
           r"(?:(?:\.| ?[(\[]dot[)\]] ?)[a-z0-9-]++)*+")
_EMAIL = rf"^[{_NAME}]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+$"

# A lexical pattern counts from this many different seeds on, and if the share of its known cases
# that are of one kind, less two standard errors, reaches this.
MIN_SEEDS = 10
MIN_CONFIDENCE = 0.65
PASSES = 3
CONTEXT_CHARS = 48


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return (F.length(_digits(value)).between(13, 19)
                & F.call_function("luhn_check", _digits(value)))
    if kind == "phone":
        return value.startswith("+") & F.length(_digits(value)).between(9, 15)
    return F.lit(True)


# Spark copies what an aggregate carries from element to element.  Long arrays are therefore walked in
# parts of this many, so that the time for a text grows with its matches, not with their square.
PART = 256
BLOCK = 4096  # characters


def _with(value: Column, use) -> Column:
    """``use(value)``, computing ``value`` once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(items: Column, measure, combine) -> Column:
    """For each element the ``measure`` of all earlier ones, combined from zero on."""
    zero = F.lit(0).cast("long")

    def fold(part, start=zero):
        return F.aggregate(part, start, combine)

    def walk(part, start):
        return F.aggregate(
            part, F.struct(start.alias("at"), F.array().cast("array<bigint>").alias("out")),
            lambda acc, m: F.struct(combine(acc["at"], m).alias("at"), F.array_append(acc["out"], acc["at"]).alias("out")),
            lambda acc: acc["out"])

    def in_parts(sizes):
        starts = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(PART))
        return _with(F.transform(starts, lambda i: F.slice(sizes, i, PART)), lambda parts: _with(
            F.transform(parts, lambda part: fold(part)), lambda whole: F.flatten(F.transform(
                parts, lambda part, i: walk(part, fold(F.slice(whole, F.lit(1), i)))))))
    return _with(F.transform(items, lambda s: measure(s).cast("long")), in_parts)


def _placed(text: Column, pattern: str, values: Column, wanted, details=None) -> Column:
    """Those matches (``values``) that are ``wanted``, as structs of start, end and ``details``.

    ``details`` gets the match and the text before and after it, up to the matches beside it.
    """
    gaps = F.split(text, pattern, -1)
    n = F.size(values)
    steps = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, n).alias("before"),
                         F.slice(gaps, 2, n).alias("after"))

    def placed(steps):
        at = _before(steps, lambda s: F.length(s["before"]) + F.length(s["value"]), lambda a, b: a + b)
        some = F.filter(F.zip_with(steps, at, lambda s, a: F.struct(s.alias("s"), a.alias("at"))),
                        lambda x: wanted(x["s"]["value"]))

        def span(x):
            start, s = x["at"] + F.length(x["s"]["before"]), x["s"]
            return F.struct(start.alias("start"), (start + F.length(s["value"])).alias("end"),
                            *(details(s["value"], s["before"], s["after"]) if details else ()))
        return F.transform(some, span)

    kind = "struct<start: bigint, end: bigint" + (
        ", digits: string, known: int, left: string, right: string>" if details else ">")
    return F.when(n > 0, _with(steps, placed)).otherwise(F.array().cast(f"array<{kind}>"))


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"]))


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _spans(rows: DataFrame) -> DataFrame:
    """Adds ``base`` (kind number, start, end) and ``numbers`` (with kind and words beside).

    ``numbers`` holds addresses too; their ``digits`` are the address after an "@".
    """
    text = F.coalesce("text", F.lit(""))
    values = {k: F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in PATTERNS.items()}
    none = F.array().cast("array<string>")
    values["email"] = F.when(text.contains("@"), values["email"]).otherwise(none)
    values["phone"] = F.when(text.contains("+"), values["phone"]).otherwise(none)
    rows = rows.withColumns({f"_{k}": v for k, v in values.items()} | {
        "_number": F.regexp_extract_all(text, F.lit(NUMBER), F.lit(0)),
        "_address": F.when(text.rlike(r"(?i)@|[(\[]at[)\]]"), F.regexp_extract_all(text, F.lit(ADDRESS), F.lit(0)))
        .otherwise(none)})
    base = [_placed(text, PATTERNS[k], F.col(f"_{k}"), lambda v, k=k: _valid(k, v))
            for k in KINDS]
    base = [_of_kind(spans, i) for i, spans in enumerate(base)]

    def beside(key, known, before, after):
        left = F.regexp_extract(F.right(before, F.lit(CONTEXT_CHARS)), r"(\S+)\s*$", 1)
        right = F.regexp_extract(F.left(after, F.lit(CONTEXT_CHARS)), r"^\s*(\S+)", 1)
        return key.alias("digits"), known.alias("known"), F.lower(left).alias("left"), F.lower(right).alias("right")

    def number(value, before, after):
        other = value.rlike(_DATE) | after.rlike("^[A-Za-z_]")
        known = F.coalesce(*[F.when(_valid(k, value), F.lit(i)) for i, k in enumerate(KINDS) if i],
                           F.when(other, F.lit(OTHER)))
        return beside(_digits(value), known, before, after)

    def address(value, before, after):
        return beside(F.concat(F.lit("@"), F.lower(value)), F.when(value.rlike(_EMAIL), F.lit(0)), before, after)

    numbers = _placed(text, NUMBER, F.col("_number"), lambda v: F.length(_digits(v)) >= MIN_DIGITS, number)
    addresses = _placed(text, ADDRESS, F.col("_address"), lambda v: F.lit(True), address)
    return rows.withColumns({"base": F.concat(*base), "numbers": F.concat(numbers, addresses)}).drop(
        *[f"_{k}" for k in KINDS], "_number", "_address")


def _lower_bound(part: Column, whole: Column) -> Column:
    """The share of ``part``, drawn to one half by two more cases, less two standard errors."""
    share = (part + 1) / (whole + 2)
    return share - 2 * F.sqrt(share * (1 - share) / whole)


def identifiers_by_context(numbers: DataFrame) -> DataFrame:
    """(digits, kind) of the numbers that their contexts give away as personal data.

    ``numbers`` has columns digits, known (kind number, OTHER or null), left and right.  Each different
    number counts once per lexical pattern, however many copies of a document repeat it.  Addresses
    have patterns of their own, so that they say nothing about numbers beside the same words.
    """
    form = F.when(F.col("digits").startswith("@"), "@").otherwise("")
    links = materialize(numbers.select("digits", "known", F.explode(F.array(
        F.when(F.col("left") != "", F.concat(form, F.lit("< "), "left")),
        F.when(F.col("right") != "", F.concat(form, F.lit("> "), "right")))).alias("pattern"))
        .filter("pattern is not null").groupBy("pattern", "digits").agg(F.max("known").alias("known")),
        "contexts")
    kinds = range(len(KINDS))
    unknown = F.coalesce("known", F.lit(OTHER)) == OTHER
    found = None
    for _ in range(PASSES):
        scored = links if found is None else links.join(
            found.withColumnRenamed("kind", "guess"), "digits", "left")
        guess = F.lit(None) if found is None else F.col("guess")
        weight = F.lit(0.0) if found is None else F.coalesce("confidence", F.lit(0.0))
        sums = [F.sum(F.when(F.col("known") == k, 1.0).when(F.col("known").isNull() & (guess == k), weight)
                      .otherwise(0.0)).alias(f"k{k}") for k in kinds]
        patterns = scored.groupBy("pattern").agg(
            F.sum(F.when(F.col("known").isNull(), weight).otherwise(1.0)).alias("n"),
            F.count_if(~unknown).alias("seeds"), *sums).filter(
            F.col("seeds") >= MIN_SEEDS).select("pattern", F.greatest(*[
                F.struct(_lower_bound(F.col(f"k{k}"), F.col("n")).alias("confidence"), F.lit(k).alias("kind"))
                for k in kinds]).alias("best")).filter(F.col("best.confidence") >= MIN_CONFIDENCE)
        found = materialize(links.filter(unknown).join(patterns, "pattern").groupBy("digits").agg(
            F.max("best").alias("best")).select("digits", "best.kind", "best.confidence"), "identifiers")
    return found.select("digits", "kind")


def _apart(spans: DataFrame, others: DataFrame) -> DataFrame:
    """``spans`` that overlap none of ``others`` in the same row, from one pass over both in order."""
    both = spans.withColumn("base", F.lit(False)).unionByName(
        others.join(spans.select("row_number").distinct(), "row_number", "left_semi").withColumn("base", F.lit(True)))
    order = Window.partitionBy("row_number").orderBy("start", F.desc("base"))
    reach = F.max(F.when(F.col("base"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    next_start = F.min(F.when(F.col("base"), F.col("start"))).over(
        Window.partitionBy("row_number").orderBy(F.desc("start"), "base").rowsBetween(Window.unboundedPreceding, 0))
    return both.select("*", reach.alias("reach"), next_start.alias("next")).filter(
        ~F.col("base") & (F.coalesce("reach", "start") <= F.col("start"))
        & (F.coalesce("next", "end") >= F.col("end"))).select(*spans.columns)


def _found(rows: DataFrame, drop: str = "") -> DataFrame:
    """``rows`` with ``base`` and ``spans``: all spans, sorted by kind and start."""
    rows = materialize(_spans(rows).drop(drop).withColumn(
        "row_number", F.monotonically_increasing_id()), "spans")
    numbers = rows.select("row_number", F.explode("numbers").alias("n")).select("row_number", "n.*")
    more = numbers.filter(F.coalesce("known", F.lit(OTHER)) == OTHER).join(
        identifiers_by_context(numbers), "digits").select("row_number", "kind", "start", "end")
    more = _apart(more, rows.select("row_number", F.explode("base").alias("b")).select("row_number", "b.*")).groupBy(
        "row_number").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    return rows.join(more, "row_number", "left").withColumn("spans", F.array_sort(
        F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, matches of each fixed pattern, and all spans.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the fixed patterns' valid matches,
    ``base_spans`` lists them and ``spans`` adds those found by context, as kind:start:end in code
    points with the end exclusive.  Null and empty texts have none; repeated rows are all
    returned; an empty table gives no rows.
    """
    found = _found(docs.select("doc_id", "text"), drop="text")
    return found.select(
        "doc_id", *[_count(F.col("base"), i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        _written(F.col("base")).alias("base_spans"), _written(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span found replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are masked as one.  Null texts stay null.
    """
    rows = _found(boxed(docs))
    marks = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    text = F.col("text")
    # Finding the n-th character means counting from the start, so texts are cut into blocks first.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def between(blocks, start, end):
        first = F.floor(start / BLOCK).cast("int")
        some = F.slice(blocks, first + 1, (F.floor((end - 1) / BLOCK) - first + 1).cast("int"))
        return F.when(end > start, F.substring(F.array_join(some, ""), (start % BLOCK + 1).cast("int"),
                                               (end - start).cast("int"))).otherwise("")

    # A last span without a kind stands at the end, so that the text before it is added too.
    end = F.length(text).cast("long")
    ordered = F.array_append(F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))),
                             F.struct(end.alias("start"), end.alias("end"), F.lit(None).cast("int").alias("kind")))

    def pieces(spans, blocks):
        reached = _before(spans, lambda s: s["end"], lambda a, b: F.greatest(a, b))
        return F.zip_with(spans, reached, lambda s, at: F.when(s["start"] >= at, F.concat(
            between(blocks, at, s["start"]), F.coalesce(F.get(marks, s["kind"]), F.lit("")))).otherwise(""))
    masked = F.array_join(_with(blocks, lambda b: _with(ordered, lambda s: pieces(s, b))), "")
    return unboxed(rows.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(text)), docs)
