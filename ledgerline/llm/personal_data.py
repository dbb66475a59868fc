"""Finding personal data, and the terms that give it away.

Addresses, phone and card numbers are found by pattern. Which other terms
disclose them is estimated from the whole corpus: words beside a value are
counted together with that value, and with its kind. A term discloses what it
stands beside if, once the term is read, little information is missing to know
that the value (or one of its kind) is in the text. A name that stands beside
one person's address in several texts is such a term, and so is a label that
only ever introduces addresses. Terms are marked in documents that hold
personal data.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import fresh_path

KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"[A-Za-z0-9._%+-]"
# A match can only begin where its first run of characters begins, or where the
# match before it ended; looking elsewhere would take time but find nothing.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be tried.
_SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_SPACE = r"\x20\x09-\x0D"
# Characters on each side of a value whose words stand beside it.
NEARBY = 100
# Spans gathered at once; appending to one long array takes quadratic time.
GATHERED = 256
_SPAN = "struct<start:int,end:int,value:string>"
_MATCH = "struct<start:int,end:int,value:string,near:string>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: Column) -> Column:
    """All matches of a pattern as (start, end, value, near), counted in
    characters; ``near`` has the whole words around a match. The texts between
    matches tell how far apart they are."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    found, between = F.regexp_extract_all(padded, pattern, F.lit(0)), F.split(padded, pattern, -1)
    none = F.array().cast(f"array<{_MATCH}>")

    def whole_words(part: Column) -> Column:
        return F.regexp_replace(part, rf"^[^{_SPACE}]+|[^{_SPACE}]+$", "")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["before"])
        end = start + F.char_length(part["value"])
        before, after = F.right(part["before"], F.lit(NEARBY)), F.left(part["after"], F.lit(NEARBY))
        near = F.concat(whole_words(before), F.lit(" "), whole_words(after))
        match = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), near.alias("near"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    def gather(state: Column, parts: Column) -> Column:
        some = F.aggregate(parts, F.struct(state["at"].alias("at"), none.alias("found")), step)
        return _let(some, lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], F.array(s["found"])).alias("found")))

    def in_groups(parts: Column) -> Column:
        last = F.greatest(F.shiftright(F.size(parts) - 1, GATHERED.bit_length() - 1), F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(parts, i * GATHERED + 1, GATHERED))

    parts = _let(
        F.struct(found.alias("found"), between.alias("between")),
        lambda t: F.arrays_zip(
            F.slice(t["between"], 1, F.size(t["found"])).alias("before"),
            t["found"].alias("value"),
            F.slice(t["between"], 2, F.size(t["found"])).alias("after"),
        ),
    )
    start = F.struct(F.lit(-1).alias("at"), F.array().cast(f"array<array<{_MATCH}>>").alias("found"))
    return F.aggregate(_let(parts, in_groups), start, gather, lambda state: F.flatten(state["found"]))


def _spans(matches: Column | str) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))


def find_patterns(text: Column) -> dict[str, Column]:
    """Confirmed matches of each kind in a text, as arrays."""

    def matches(kind: str) -> Column:
        found = F.filter(_matches(text, F.lit(PATTERNS[kind])), lambda m: _confirmed(kind, m["value"]))
        return F.when(text.rlike(_SIGNS[kind]), found).otherwise(F.array().cast(f"array<{_MATCH}>"))

    return {kind: matches(kind) for kind in KINDS}


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(F.translate(text, UPPER, LOWER), rf"[{_SPACE}]+", -1))


def _origin(text: Column) -> Column:
    """A number that copies of a text, and most near copies, share: the smallest
    hash of its longer sentences."""
    sentences = F.filter(F.split(text, r"[.!?]\s+|\n"), lambda s: F.char_length(s) >= 20)
    return F.coalesce(F.array_min(F.transform(sentences, lambda s: F.xxhash64(s))), F.xxhash64(text))


def _stored(frame: DataFrame, kind: str) -> DataFrame:
    """The frame written to the shared folder and read again, so that it is
    computed once and Spark knows its size when it plans joins."""
    path = fresh_path(frame.sparkSession, kind)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def revealing_terms(found: DataFrame, doubt: float, min_texts: int, min_values: int) -> DataFrame:
    """Terms (``term``) that disclose a personal value or a kind of them.

    ``found`` has ``text``, its ``origin`` and ``entities``: per value the hash
    of its kind, its own hash, and the text near it. Texts of one origin count
    once, so copies prove nothing.
    """
    beside = (
        found.select("origin", F.explode("entities").alias("e"))
        .select("origin", "e.kind", "e.value", F.explode(_words(F.col("e.near"))).alias("term"))
        .where(F.col("term").rlike(r"[a-z\x{80}-\x{10FFFF}]") & ~F.col("term").contains("@"))
    )
    together = beside.select("origin", "term", F.posexplode(F.array("kind", "value")).alias("level", "entity")).distinct()
    enough = F.when(F.col("level") == 0, min_values).otherwise(min_texts)
    joint = together.groupBy("term", "level", "entity").agg(F.count(F.lit(1)).alias("joint")).where(F.col("joint") >= enough)
    # A term stands in at least the texts where it is beside any value. That
    # already rules out common words, before all texts are searched for them.
    held = together.select("origin", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("held"))
    rates = (
        found.select("origin", F.explode("entities").alias("e"))
        .select("origin", F.explode(F.array("e.kind", "e.value")).alias("entity"))
        .distinct()
        .groupBy("entity")
        .agg(F.count(F.lit(1)).alias("holding"))
    )
    missing = F.log2(F.col("held") / F.col("joint"))
    likely = _stored(joint.join(held, "term").where(missing <= doubt).join(rates, "entity"), "likely-terms")
    alone = (
        found.select("origin", F.explode(_words(F.col("text"))).alias("term"))
        .join(likely.select("term").distinct(), "term", "left_semi")
        .distinct()
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    texts = found.select("origin").distinct().count()
    given = F.col("joint") / F.col("n")
    reveals = (-F.log2(given) <= doubt) & (F.log2(given * texts / F.col("holding")) >= 1)
    return _stored(likely.join(alone, "term").where(reveals).select("term").distinct(), "terms")


def find_personal_data(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    doubt: float = 1.0,
    min_texts: int = 3,
    min_values: int = 20,
) -> DataFrame:
    """Personal data in every text, and terms that disclose it.

    Returns the id, the text, and per kind in ``KINDS`` and for ``term`` an
    array of spans (start, end after the last character, value). A term is
    marked if it leaves at most ``doubt`` bits missing to know that a text holds
    a certain value, and itself gives one bit or more. It must stand beside the
    value in ``min_texts`` different texts; to disclose only a kind of data, it
    must stand beside such data in ``min_values``. Terms are marked as whole
    words, whatever their case, and only in documents that hold personal data.

    A NULL text is empty. Rows without an id, or that repeat one, are searched
    on their own but share marked terms. An empty table gives an empty result.
    """
    rows = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    )

    def entities(kind: str) -> Column:
        return F.transform(
            kind,
            lambda m: F.struct(
                F.xxhash64(F.lit(kind)).alias("kind"), F.xxhash64(F.lit(kind), F.lower(m["value"])).alias("value"), m["near"].alias("near")
            ),
        )

    matched = rows.select("id", "text", *[c.alias(k) for k, c in find_patterns(F.col("text")).items()])
    found = _stored(
        matched.select(
            "id", "text", *[_spans(k).alias(k) for k in KINDS],
            F.concat(*[entities(k) for k in KINDS]).alias("entities"), _origin(F.col("text")).alias("origin"),
        ),
        "personal-data",
    )
    holds = F.size("entities") > 0
    marked = (
        found.where(holds)
        .select("id", F.explode(_words(F.col("text"))).alias("term"))
        .join(revealing_terms(found, doubt, min_texts, min_values), "term")
        .groupBy(F.col("id").alias("term_id"))
        .agg(F.collect_set("term").alias("terms"))
    )
    quoted = F.array_join(F.transform("terms", lambda t: F.concat(F.lit("\\Q"), F.replace(t, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))), "|")
    pattern = F.concat(F.lit(rf"(?i)(?<![^{_SPACE}])(?:"), quoted, F.lit(rf")(?![^{_SPACE}])"))
    none = F.array().cast(f"array<{_SPAN}>")
    with_data = found.where(holds).join(marked, F.col("id").eqNullSafe(F.col("term_id")), "left")
    terms = F.when(F.col("terms").isNotNull(), _spans(_matches(F.col("text"), pattern))).otherwise(none)
    columns = ["id", "text", *KINDS]
    return (
        with_data.select(*columns, terms.alias("term"))
        .union(found.where(~holds).select(*columns, none.alias("term")))
        .withColumnsRenamed({"id": id_column, "text": text_column})
    )


def sanitise(text: Column, kinds: tuple[str, ...] = (*KINDS, "term")) -> Column:
    """The text with every span generalised to the name of its kind, such as
    ``[email]``, and terms removed. Of spans that overlap the first stays."""

    def named(kind: str) -> Column:
        name = F.lit("" if kind == "term" else f"[{kind}]")
        return F.transform(
            kind, lambda s: F.named_struct(F.lit("start"), s["start"], F.lit("end"), s["end"], F.lit("as"), name)
        )

    every = F.array_sort(F.concat(*[named(k) for k in kinds]))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(
            span["start"] >= state["at"],
            F.struct(span["end"].alias("at"), F.concat(state["out"], kept, span["as"]).alias("out")),
        ).otherwise(state)

    return F.aggregate(every, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
