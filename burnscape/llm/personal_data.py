"""Finds personal data: patterns propose, checksums confirm, nearby words adjust the score.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnscape.llm.spans import add_spans, apart, labelled, written

# A match may only begin where the expression's first class could not have begun earlier:
# after another character, or where the previous match ended (\G). This keeps long runs linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Countries by the length of their account numbers, which tells a number from the words after it.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in ACCOUNT_LENGTHS.items())
IBAN = rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNTS})\b"
LOCAL_PHONE = r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}(?:[\x20./-]?[0-9]{2,5})?(?![0-9])"

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")

#: Score of a confirmed match of each kind without helpful words before it.
CONFIRMED = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}

#: Words that make a kind likelier when they stand just before a match.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|contact|write to|mailto)\b",
    "ip": r"(?i)\b(ip|address|host|server|login)\b",
    "card": r"(?i)\b(card|credit|debit|visa|mastercard|payment)\b",
    "phone": r"(?i)\b(phone|tel|mobile|cell|fax|call|whatsapp)\b",
    "iban": r"(?i)\b(iban|account|bank|transfer)\b",
    "local_phone": r"(?i)\b(phone|tel|telephone|telefon|mobile|cell|fax|call|whatsapp)\b",
}
CONTEXT_GAIN = 0.3
THRESHOLD = 0.5


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    value = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2))
    return F.aggregate(value, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def mod_97(iban: Column) -> Column:
    """Whether an account number without spaces passes the mod-97 check."""
    turned = F.concat(F.substring(iban, 5, 34), F.substring(iban, 1, 4))
    code = lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + code(c)) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")
    if kind == "card":
        return F.length(digits).between(14, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return mod_97(F.regexp_replace(value, " ", ""))
    if kind == "local_phone":
        return F.length(digits).between(7, 12)
    return F.lit(True)


def _scored(kind: str, threshold: float) -> Column:
    """The spans of a kind that pass its check, with their score, if that reaches the threshold."""

    def score(span: Column) -> Column:
        helped = F.when(span["before"].rlike(CONTEXT[kind]), F.lit(CONTEXT_GAIN)).otherwise(F.lit(0.0))
        return F.least(F.lit(CONFIRMED[kind]) + helped, F.lit(1.0))

    passed = F.filter(kind, lambda span: _confirmed(kind, span["value"]))
    scored = F.transform(passed, lambda span: span.withField("score", score(span)))
    return F.filter(scored, lambda span: span["score"] >= threshold)


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with an array of scored spans for each of ``KINDS``.

    Null texts count as empty.  A span that its check rejects is dropped and not tried
    again.  Kinds that a format alone proves reach the threshold without context;
    ``local_phone`` needs a context word.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("content"))
    patterns = {"email": (EMAIL, "@"), "ip": (IP, "."), "card": (CARD, None), "phone": (PHONE, "+"), "iban": (IBAN, None), "local_phone": (LOCAL_PHONE, None)}
    for kind, (pattern, needle) in patterns.items():
        rows = add_spans(rows, kind, "content", pattern, needle).withColumn(kind, _scored(kind, threshold))
    # A local number inside another span is part of that span.
    return rows.withColumn("local_phone", apart(F.col("local_phone"), F.concat(*KINDS[:5]))).drop("content")


def personal_data_report(found: DataFrame) -> DataFrame:
    """One row per document: counts of each kind, a digest of the first four, and all spans."""
    groups = [labelled(F.col(kind), kind, rank) for rank, kind in enumerate(KINDS)]
    return found.select(
        "doc_id",
        *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(*groups[:4]), 256).alias("base_sha256"),
        written(*groups).alias("spans"),
    )
