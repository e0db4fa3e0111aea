"""Personal data: patterns propose spans, checksums confirm them, nearby words raise their score.

Each pattern is matched once over the whole text, from the left and without overlaps. A span's
place comes from the lengths of the text between the matches, so no row is expanded. Patterns
use possessive repeats and start only where a match can begin, which keeps them linear on very
long words and numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """14 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.reverse(_digits(found))

    def add(total: Column, i: Column) -> Column:
        once = F.substring(digits, i, F.lit(1)).cast("int")
        twice = once * 2
        return total + F.when(i % 2 == 1, once).when(twice > 9, twice - 9).otherwise(twice)

    n = F.length(digits)
    return n.between(14, 19) & (F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0)


def _mod97(found: Column) -> Column:
    """An account number whose check digits hold: read as a number, it leaves 1 modulo 97."""
    compact = F.regexp_replace(found, " ", "")
    moved = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.length(compact).between(15, 34) & (F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1)


def _small_parts(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike(r"^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


class Kind(NamedTuple):
    name: str
    pattern: str
    valid: Callable[[Column], Column] | None
    #: How sure a confirmed span is by itself, from 0 to 1.
    score: float
    #: Words near a span that add CONTEXT_BONUS.
    context: str
    #: Whether a span is reported whatever its score.
    always: bool = True


#: Forms of keys that services give out, and values that a text itself calls a secret.
SECRETS = (
    r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    r"\bgh[opsur]_[A-Za-z0-9]{36,}+",
    r"\bxox[abprs]-[A-Za-z0-9-]{10,}+",
    r"\bAIza[A-Za-z0-9_-]{35}",
    r"\beyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+",
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    r"(?i:password|passwd|api[_-]?key|secret|token)[\"']?\x20{0,3}[:=]\x20{0,3}[\"']?[^\x20\x09-\x0D\"']{8,}+",
)

KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.9, "mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.6, r"\bip\b|address|server|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.7, "card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: F.length(_digits(x)).between(10, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _mod97, 0.8, "iban|account|bank|konto", False),
    Kind("national_id", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", None, 0.3, r"\bssn\b|social security|tax id", False),
    Kind("secret", "|".join(SECRETS), lambda x: x.rlike("[0-9]|PRIVATE KEY"), 0.7, "key|login|credential", False),
)
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.5
BASE_KINDS = tuple(k.name for k in KINDS if k.always)
SPAN = "struct<start:int,rank:int,kind:string,end:int,score:double>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _last(numbers: Column) -> Column:
    return F.coalesce(F.try_element_at(numbers, F.lit(-1)), F.lit(0))


def _running_sums(numbers: Column) -> Column:
    """The sum of the numbers up to each one.

    Every step copies the array that it adds to, so the sums are made in blocks of about the
    square root of all numbers, and each block is then raised by the sum of those before it.
    """

    def sums(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(_last(done) + x)))

    def blocks(every: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(every) + 1)).cast("int")
        return F.transform(F.sequence(F.lit(0), width), lambda k: sums(F.slice(every, k * width + 1, width)))

    def joined(parts: Column) -> Column:
        ends = sums(F.transform(parts, _last))
        return F.flatten(F.zip_with(parts, ends, lambda part, end: F.transform(part, lambda x: x + end - _last(part))))

    return _once(_once(numbers, blocks), joined)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """The confirmed spans of one kind in ``text``, with places in code points."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    around = F.split(text, kind.pattern, -1)
    near = F.transform(
        F.zip_with(F.slice(around, F.lit(1), F.size(found)), F.slice(around, F.lit(2), F.size(found)), lambda x, y: F.struct(x.alias("before"), y.alias("after"))),
        lambda x: F.struct(F.length(x["before"]).alias("gap"), F.concat_ws(" ", F.right(x["before"], F.lit(CONTEXT_CHARS)), F.left(x["after"], F.lit(CONTEXT_CHARS))).alias("near")),
    )
    # Each match's place is the length of all that stands before it.
    ends = _running_sums(F.zip_with(near, found, lambda x, match: x["gap"] + F.length(match)))
    placed = F.zip_with(
        F.zip_with(near, found, lambda x, match: F.struct(x["near"].alias("near"), match.alias("match"))),
        ends,
        lambda x, end: F.struct((end - F.length(x["match"])).alias("start"), end.alias("end"), x["match"].alias("match"), x["near"].alias("near")),
    )
    if kind.valid:
        placed = F.filter(placed, lambda s: kind.valid(s["match"]))

    def scored(s: Column) -> Column:
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(s["near"].rlike(f"(?i){kind.context}"), CONTEXT_BONUS).otherwise(0.0))
        return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), s["end"].alias("end"), score.alias("score"))

    spans = F.transform(placed, scored)
    if not kind.always:
        spans = F.filter(spans, lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``spans``, an array in text order.

    A span has start and end (code points, end exclusive), kind and score. E-mail addresses,
    IP addresses, card numbers (Luhn) and international phone numbers are always reported;
    bank accounts (modulo 97), national ids and secrets (keys, and passwords or tokens with a digit
    that are named as such) only with a score of MIN_SCORE or more, to which context words nearby
    add. Spans of different kinds may overlap.

    A null or empty text has no spans, and an empty table gives an empty result. Only the two named columns are read; rows with equal ids
    or texts are searched each for itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select("id", text.alias("text"))
    rows = rows.select("id", *(_spans(F.col("text"), k, kind).alias(kind.name) for k, kind in enumerate(KINDS)))
    return rows.select(F.col("id").alias(id_col), F.array_sort(F.concat(*(kind.name for kind in KINDS))).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
