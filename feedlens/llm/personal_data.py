"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

Everything is a Spark SQL expression. ``regexp_extract_all`` gives the matches of a pattern
and ``split`` the text between them, so adding up lengths gives positions without a second
search. Patterns repeat possessively and start only where a run starts, so a long run of
letters or digits is read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import text_or_empty
from feedlens.sources.tables import read_table

CONTEXT_CHARS = 40
MIN_SCORE = 0.5

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def digit_count(low: int, high: int):
    return lambda match: F.length(digits(match)).between(low, high)


def mod_97(match: Column) -> Column:
    """Whether an account number has remainder 1: its first four characters go to the end,
    letters count from 10, and the number is divided digit by digit."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    step = lambda rest, char: F.when(
        char.between("0", "9"), (rest * 10 + char.cast("int")) % 97).otherwise((rest * 100 + F.ascii(char) - 55) % 97)
    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


# Characters in an account number (IBAN) by the country it starts with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}


def iban_pattern() -> str:
    """Account numbers with or without a space after every four characters. Where the length of
    a country's numbers is known, capitals that follow are no part of them."""
    def rest(length: int) -> str:
        fours, more = divmod(length - 4, 4)
        return f"[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}" + (f" ?[A-Z0-9]{{{more}}}" if more else "")

    known = [f"(?:{names.replace(' ', '|')}){rest(length)}" for length, names in IBAN_LENGTHS.items()]
    others = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}"
    return rf"\b(?:{'|'.join(known)}|{others}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``cheap`` is a pattern that any text with a match has;
    ``score`` is that of a confirmed match, raised by 0.3 if a context word stands before it."""

    name: str
    pattern: str
    cheap: str
    confirm: object
    score: float
    context: str


BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda match: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda match: match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "(?:[0-9][ -]?){12}[0-9]",
         lambda match: digit_count(13, 19)(match) & F.call_function("luhn_check", digits(match)), 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
         digit_count(9, 15), 0.7, "phone|call|tel|mobile|fax"),
)
# Kinds beyond the base ones: account numbers by their checksum, and numbers in the layout of
# a social security number, which count only next to a word that says so.
MORE_KINDS = (
    Kind("iban", iban_pattern(), "[A-Z]{2}[0-9]{2}[ A-Z0-9]",
         mod_97, 0.9, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]",
         lambda match: F.lit(True), 0.3, "ssn|social security"),
)

SPAN = "struct<kind:string,start:int,end:int,score:double>"


def found_spans(text: str, kind: Kind) -> tuple[Column, Column]:
    """A struct of a kind's matches and the gaps around them, and the spans made of it.

    Both are null-free. The second reads the first as the column ``kind.name``.
    """
    pattern = F.lit(kind.pattern)
    parts = F.when(F.col(text).rlike(kind.cheap), F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"), F.split(text, kind.pattern, -1).alias("gaps")))
    matches, gaps = F.col(kind.name).matches, F.col(kind.name).gaps

    def add(state: Column, at: Column) -> Column:
        match, gap = F.get(matches, at), F.get(gaps, at)
        start = state.position + F.length(gap)
        near = F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, 0.3 if kind.score < 0.7 else 1 - kind.score).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"),
                        (start + F.length(match)).alias("end"), F.round(score, 2).alias("score"))
        kept = kind.confirm(match) & (score >= MIN_SCORE)
        return F.struct((start + F.length(match)).alias("position"),
                        F.when(kept, F.array_append(state.spans, span)).otherwise(state.spans).alias("spans"))

    start = F.struct(F.lit(0).alias("position"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    spans = F.when(F.size(matches) > 0, F.aggregate(
        F.sequence(F.lit(0), F.size(matches) - 1), start, add, lambda state: state.spans))
    return parts, F.coalesce(spans, F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS,
                       into: str = "personal_data") -> DataFrame:
    """``docs`` with the column ``into``: an array of (kind, start, end, score) spans.

    Spans are ordered by kind as listed in ``kinds``, then by start; positions are code points
    and ``end`` is exclusive. Spans of one kind do not overlap; those of different kinds may.
    A null text has none. Every row keeps its other columns, whatever their names.
    """
    whole = docs.select(F.struct("*").alias("row"), text_or_empty(text).alias("text"))
    parts = {kind.name: found_spans("text", kind) for kind in kinds}
    whole = whole.withColumns({name: found for name, (found, _) in parts.items()})
    spans = F.concat(*[spans for _, spans in parts.values()])
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != into]
    return whole.select(*kept, spans.alias(into))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the
    first stands for all."""
    def add(state: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, state.position + 1, span.start - state.position),
                         F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.when(span.start < state.position, F.struct(
            F.greatest(state.position, span.end).alias("position"), state.done.alias("done"))).otherwise(
            F.struct(span.end.alias("position"), F.array_append(state.done, piece).alias("done")))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"),
                                                                 s.kind.alias("kind"))))
    start = F.struct(F.lit(0).alias("position"), F.array().cast("array<string>").alias("done"))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, lambda state: F.concat(
        F.array_join(state.done, ""), F.substring(text, state.position + 1, F.length(text))))).otherwise(text)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds and a list of all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    of = lambda name: F.size(F.filter(spans, lambda s: s.kind == name)).cast("long").alias(f"n_{name}")
    names = [kind.name for kind in BASE_KINDS]
    base = F.filter(spans, lambda s: s.kind.isin(names))
    return found.select("doc_id", *map(of, names), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))
