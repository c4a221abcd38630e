"""Personal data in text: patterns propose spans, checksums confirm them, context decides.

Everything is built from SQL functions, so texts never leave the JVM. ``split`` gives the text
between the matches of a pattern and ``regexp_extract_all`` the matches themselves; together
they give each match its position and the words before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a match in which context words count.
CONTEXT = 40
#: So many matches of one kind, each of two characters or more, fill the context.
PIECES = CONTEXT // 2
#: Least score of a span: that of its kind, and more if a context word is near.
LEAST_SCORE = 0.5
CONTEXT_SCORE = 0.4
#: Matches are placed in blocks of this many, so that the cost stays in proportion to them.
BLOCK = 500


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_address(match: Column) -> Column:
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))


def _leaves_one(match: Column) -> Column:
    """The account number's checksum: first four characters last, letters as 10 to 35, modulo 97."""
    text = F.regexp_replace(match, " ", "")
    turned = F.split(F.concat(F.substring(text, 5, 40), F.left(text, F.lit(4))), "")
    return F.aggregate(turned, F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97) == 1


#: Countries by the length of their account numbers, those outside the official registry included.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in groups of four with or without spaces, each as long as its country has it."""
    def rest(size: int) -> str:
        groups, last = divmod(size - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{last}}}" if last else "")

    numbers = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}{rest(size)}" for size, names in IBAN_COUNTRIES.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{numbers})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: a pattern, a check of its matches, and what speaks for a match."""

    name: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str


#: Possessive repetition (``++``) keeps the matcher from recursing once per character.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda match: F.lit(True), 0.9, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address, 0.6, "ip|address|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: F.length(_digits(match)).between(9, 15), 0.6,
         "tel|phone|call|mobile|fax"),
    Kind("iban", _iban_pattern(), _leaves_one, 0.6, "iban|account|bank"),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda match: F.lit(True), 0.2, "ssn|social security"),
)
NO_SPANS = "array<struct<kind:string,start:bigint,end:bigint,text:string,score:double>>"


def _running_sum(steps: Column) -> Column:
    """For each number of the array, the sum of those before it."""
    def block_starts(at: Column, block: Column) -> Column:
        sums = F.aggregate(block, F.array(at), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x)))
        return F.slice(sums, 1, F.size(block))

    def next_block(done: Column, k: Column) -> Column:
        block = F.slice(steps, k * BLOCK + 1, BLOCK)
        return F.struct((done["at"] + F.aggregate(block, F.lit(0).cast("long"), lambda s, x: s + x)).alias("at"),
                        F.concat(done["starts"], F.array(block_starts(done["at"], block))).alias("starts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<array<bigint>>").alias("starts"))
    blocks = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))
    return F.flatten(F.aggregate(blocks, start, next_block)["starts"])


def _propose(docs: DataFrame, text: str, kind: Kind, known: Column | None = None) -> DataFrame:
    """Add ``_gaps``, the text between the kind's matches, and ``_found``, the judged matches.

    Matches in the array ``known`` count as if a context word were near.
    """
    def piece(gap: Column, match: Column) -> Column:
        return F.struct(match.alias("text"), F.length(gap).cast("long").alias("gap"),
                        F.length(match).cast("long").alias("size"), F.right(gap, F.lit(CONTEXT)).alias("before"),
                        F.right(match, F.lit(CONTEXT)).alias("last"))

    def judge(x: Column, k: Column) -> Column:
        earlier = F.slice("_pieces", F.greatest(k - PIECES, F.lit(0)) + 1, F.least(k, F.lit(PIECES)))
        earlier = F.array_join(F.transform(earlier, lambda e: F.concat(e["before"], e["last"])), "")
        nearby = F.lower(F.right(F.concat(earlier, x["before"]), F.lit(CONTEXT))).rlike(kind.context)
        if known is not None:
            nearby = nearby | F.array_contains(known, x["text"])
        score = F.when(nearby, F.lit(min(kind.score + CONTEXT_SCORE, 1.0))).otherwise(F.lit(kind.score))
        return F.struct(x["text"].alias("text"), x["gap"].alias("gap"), x["size"].alias("size"),
                        F.when(kind.check(x["text"]), score).otherwise(F.lit(0.0)).alias("score"))

    docs = docs.withColumn("_matches", F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
    docs = docs.withColumn("_gaps", F.when(F.size("_matches") > 0, F.split(text, kind.pattern, -1)))
    before = F.slice("_gaps", 1, F.size("_matches"))
    docs = docs.withColumn("_pieces", F.when(F.size("_matches") > 0, F.zip_with(before, "_matches", piece)))
    return docs.withColumn("_found", F.transform("_pieces", judge))


def _valid(found: Column) -> Column:
    return found["score"] >= LEAST_SCORE


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``spans``: the personal data in each text, by kind and then by position.

    A span has ``kind``, ``start`` and ``end`` (in characters, the end excluded), ``text`` and
    ``score``. Matches of one kind never overlap; those of different kinds may. Null and empty
    texts have no spans. A column named ``spans`` is replaced; all others pass through.
    """
    others = [name for name in docs.columns if name != "spans"]
    docs = docs.withColumn("_text", F.coalesce(F.col(text_column), F.lit("")))
    for kind in KINDS:
        docs = _propose(docs, "_text", kind)
        starts = _running_sum(F.transform("_found", lambda x: x["gap"] + x["size"]))
        placed = F.zip_with("_found", starts, lambda x, start: F.struct(
            F.lit(kind.name).alias("kind"), (start + x["gap"]).alias("start"),
            (start + x["gap"] + x["size"]).alias("end"), x["text"].alias("text"), x["score"].alias("score")))
        docs = docs.withColumn(f"_{kind.name}", F.when(F.col("_found").isNotNull(), F.filter(placed, _valid)).otherwise(
            F.array().cast(NO_SPANS)))
    return docs.select(*others, F.concat(*(f"_{kind.name}" for kind in KINDS)).alias("spans"))


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace personal data in the text by its kind in angle brackets, such as ``<EMAIL>``.

    Kinds are replaced one after the other, so where two overlap the earlier kind counts. A number
    that needs context is replaced wherever it stands once the original text has context for it.
    Null text stays null, and all other columns stay as they are.
    """
    columns = docs.columns
    unsure = [kind for kind in KINDS if kind.score < LEAST_SCORE]
    for kind in unsure:
        docs = _propose(docs, text_column, kind)
        numbers = F.array_distinct(F.transform(F.filter("_found", _valid), lambda x: x["text"]))
        docs = docs.withColumn(f"_known_{kind.name}", F.coalesce(numbers, F.array().cast("array<string>")))
    for kind in KINDS:
        docs = _propose(docs, text_column, kind, F.col(f"_known_{kind.name}") if kind in unsure else None)
        parts = F.zip_with(F.slice("_gaps", 1, F.size("_found")), "_found", lambda gap, x: F.concat(
            gap, F.when(_valid(x), F.lit(f"<{kind.name.upper()}>")).otherwise(x["text"])))
        whole = F.concat(F.array_join(parts, ""), F.element_at("_gaps", -1))
        docs = docs.withColumn(text_column, F.when(F.col("_found").isNotNull(), whole).otherwise(F.col(text_column)))
    return docs.select(*columns)
