"""Finding and masking personal data with built-in functions only.

Regular expressions propose spans, checksums and digit counts confirm them, and words shortly before a
weak candidate raise its score. Spark gives a match's text but not its place, so places are running sums over
the lengths of the pieces between the matches and of the matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum: from the right, every second digit counts double."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def mod97_valid(code: Column) -> Column:
    """Whether an account number passes the mod-97 check: its first four characters moved to the end, letters as 10 to 35."""
    compact = F.upper(F.regexp_replace(code, " ", ""))
    values = F.transform(F.split(F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4)), ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda rest, v: F.when(v > 9, rest * 100 + v).otherwise(rest * 10 + v) % 97) == 1


def _card(match: Column) -> Column:
    return F.length(_digits(match)).between(13, 19) & luhn_valid(_digits(match))


def _ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.coalesce(F.right(part, F.lit(3)).cast("int"), F.lit(0)) <= 255))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``valid`` confirms a match. With ``context``, a match scores ``score``, and 0.4 more
    where one of these words stands in the 40 characters before it; from 0.6 it counts."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str | None = None
    score: float = 1.0


# A run of characters is tried from its start (or where the last match ended) and never given back, which
# finds the same matches as trying every position, in linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
BASE_KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)
MORE_KINDS = (
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", mod97_valid),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), r"(?i)\b(ssn|social security|tax id|national id|identity)\b", 0.3),
)
_CONTEXT_CHARS = 40
_COUNTS = 0.6
_BLOCK = 64


def _running_sums(values: Column) -> Column:
    """Sums of an array up to and including each element; blocks first, so that long arrays aren't copied for every element."""
    def plain(array: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<long>").alias("sums"))
        step = lambda done, x: F.struct((done["sum"] + x).alias("sum"), F.concat(done["sums"], F.array(done["sum"] + x)).alias("sums"))
        return F.aggregate(array, start, step, lambda done: done["sums"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")), lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))
    totals = plain(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + x)))
    return F.flatten(F.zip_with(F.transform(blocks, plain), totals, lambda sums, total: F.transform(sums, lambda s: s + total - F.element_at(sums, -1))))


def _accepted(kind: Kind, match: Column, before: Column) -> Column:
    if kind.context is None:
        return kind.valid(match)
    return kind.valid(match) & (kind.score + F.when(F.right(before, F.lit(_CONTEXT_CHARS)).rlike(kind.context), 0.4).otherwise(0.0) >= _COUNTS)


def _pairs(kind: Kind, text: Column) -> Column:
    """Each match with the piece of text before it."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.arrays_zip(F.slice(F.split(text, kind.pattern, -1), 1, F.size(matches)).alias("before"), matches.alias("match"))


def spans(kind: Kind, text: Column) -> Column:
    """Array of (start, end) of this kind's confirmed matches, in code points, end exclusive."""
    pairs = _pairs(kind, text)
    ends = _running_sums(F.transform(pairs, lambda p: (F.length(p["before"]) + F.length(p["match"])).cast("long")))
    found = F.zip_with(pairs, ends, lambda p, end: F.struct((end - F.length(p["match"])).alias("start"), end.alias("end"), _accepted(kind, p["match"], p["before"]).alias("valid")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,valid:boolean>>")
    return F.when(text.rlike(kind.pattern), F.filter(found, lambda s: s["valid"])).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """Add one array column of (start, end) per kind, named after it.

    NULL and empty texts have none. Columns of ``docs`` that bear a kind's name are replaced; repeated rows stay.
    """
    return docs.withColumns({k.name: spans(k, F.coalesce(docs["text"], F.lit(""))) for k in kinds})


def _named(kind: str) -> Column:
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the base kinds, a digest of their spans, and all spans.

    A span reads ``kind:start:end``; spans stand by kind, then start, joined by commas.
    """
    def listed(kinds: tuple[Kind, ...]) -> Column:
        return F.array_join(F.flatten(F.array(*(_named(k.name) for k in kinds))), ",")

    found = find_personal_data(docs.select("doc_id", "text"))
    return found.select(
        "doc_id", *(F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS),
        F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"), listed(BASE_KINDS + MORE_KINDS).alias("spans"),
    )


def mask_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """``docs`` with every confirmed match in ``text`` replaced by its kind, like ``<EMAIL>``.

    Kinds are masked one after another, so of overlapping matches the earlier kind's is masked whole, and the
    later kinds search what is left. All other columns and rows stay; a NULL text stays NULL.
    """
    for kind in kinds:
        docs = docs.withColumn("text", _masked(kind, docs["text"]))
    return docs


def _masked(kind: Kind, text: Column) -> Column:
    tag = F.lit(f"<{kind.name.upper()}>")
    parts = F.transform(_pairs(kind, text), lambda p: F.concat(p["before"], F.when(_accepted(kind, p["match"], p["before"]), tag).otherwise(p["match"])))
    rest = F.element_at(F.split(text, kind.pattern, -1), -1)
    return F.when(text.rlike(kind.pattern), F.concat(F.array_join(parts, ""), rest)).otherwise(text)
