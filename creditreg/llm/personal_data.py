"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score.

Built-in functions only.  Patterns use possessive repetition and look-behind so that they
find the same leftmost matches as plain ones, without stack overflows or quadratic
searches on very long runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

# Countries by the length of their account numbers (IBAN).
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN_REST = "|".join(
    rf"(?<=(?:{countries})[0-9]{{2}})(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in _IBAN_COUNTRIES.items())


BLOCK = 200  # matches placed at a time


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how it is found, and which words near it make it likelier."""

    name: str
    pattern: str
    hint: str  # what every match contains; texts without it are not searched
    score: float
    context: str
    rest: str = ""  # what must follow the pattern and belongs to the span; searched again if the check fails


# In the order in which spans that start together are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9,
         "mail|e-mail|email|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6,
         "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9]{2}|[0-9][\x20-][0-9]", 0.7,
         "card|visa|mastercard|credit|payment|carte|karte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7,
         "phone|tel|call|mobile|fax|telefon"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}", "[A-Z]{2}[0-9]{2}", 0.8,
         "iban|account|bank|konto|compte|cuenta", rf"(?:{_IBAN_REST})(?![A-Za-z0-9])"),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(iban: Column) -> Column:
    """ISO 7064 remainder of an account number, its first four characters moved to the end."""
    compact = F.replace(iban, F.lit(" "))
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), (rest * 10 + c.cast("int")) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97).cast("int"))


def _valid(kind: str, value: Column) -> Column:
    """The check that a match of ``kind`` must pass."""
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _spans(text: Column, kind: Kind, near: int) -> Column:
    """Valid matches of one kind with their code point positions.

    The texts between matches come from splitting by the same pattern, so each match starts
    after the lengths of all gaps and matches before it.
    """
    pattern = f"{kind.pattern}(?=({kind.rest}))" if kind.rest else kind.pattern
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(
        value.alias("value"), F.char_length(gap).alias("gap"), F.char_length(value).alias("size"),
        F.when(F.right(gap, F.lit(near)).rlike(rf"(?i)(?<![a-z])(?:{kind.context})"), 1 - (1 - kind.score) / 2)
        .otherwise(kind.score).alias("score")))
    if kind.rest:
        pairs = F.zip_with(pairs, F.regexp_extract_all(text, F.lit(f"({pattern})"), 2), lambda m, rest: m.withField(
            "value", F.concat(m.value, rest)))
    nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string,score:double>>")
    rank = [k.name for k in KINDS].index(kind.name)

    def step(done: Column, m: Column) -> Column:
        start = done.at + m.gap
        end = start + F.char_length(m.value)
        stands = _valid(kind.name, m.value)
        if kind.rest:
            stands &= done.end <= start
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"),
                        m.value.alias("value"), m.score.alias("score"))
        return F.when(stands, F.struct((start + m["size"]).alias("at"), end.alias("end"),
                                       F.concat(done.spans, F.array(span)).alias("spans"))).otherwise(
            F.struct((start + m["size"]).alias("at"), done.end.alias("end"), done.spans.alias("spans")))

    # Adding to an array copies it.  Matches are placed in blocks that go on where the last one ended, so that the time
    # for a text grows with its matches and not with their square.
    # The matches come in as a lambda's argument, so that they are found once and not for every block.
    blocks = F.flatten(F.transform(F.array(pairs), lambda all_of_them: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_of_them) / BLOCK).cast("int")),
        lambda b: F.slice(all_of_them, b * BLOCK + 1, F.lit(BLOCK)))))
    state = lambda at, end: F.struct(at.alias("at"), end.alias("end"), nothing.alias("spans"))
    placed = F.aggregate(
        blocks, F.array(state(F.lit(0), F.lit(0))),
        lambda done, block: F.concat(done, F.array(F.aggregate(
            block, state(F.element_at(done, -1).at, F.element_at(done, -1).end), step))),
        lambda done: F.flatten(F.transform(done, lambda d: d.spans)))
    return F.when(text.rlike(kind.hint), placed).otherwise(nothing)


def find_personal_data(docs: DataFrame, near: int = 40) -> DataFrame:
    """Add ``personal_data`` to ``docs``: an array of spans ordered by start, then by kind as in ``KINDS``.

    A span has ``start``, ``rank`` (its kind's place in ``KINDS``), ``kind``, ``end`` (exclusive), ``value``
    and ``score``; positions are code points.  Matches of a kind never overlap, and a match that fails its
    check is dropped without a second try inside it, except that account numbers are also found there.  The score is the kind's own, half-way closer to 1 if
    one of its context words starts in the ``near`` characters before the span (after any earlier match
    of the kind).  A null or empty text has
    none.  An input column named ``personal_data`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("personal_data", F.array_sort(F.concat(*(_spans(text, k, near) for k in KINDS))))


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    """The spans of the named kinds, in the same order."""
    return F.filter(spans, lambda s: s.kind.isin(kinds))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
