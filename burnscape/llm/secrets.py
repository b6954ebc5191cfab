"""Finds credentials in text by fixed formats and by how random their characters look.

Fixed formats (``assign``, ``access``, ``hex``) are regular expressions.  Beside them,
long identifiers are scored by two first-order Markov models of characters, one fitted
to random strings and one to ordinary identifiers; a string whose log-likelihood ratio
favours the random model is a ``random`` span.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnscape.llm.spans import BLOCK, add_spans, apart, labelled, let, running, written

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{20,}"

KINDS = ("assign", "access", "hex", "random")

#: Characters that an identifier may hold; anything else never enters a model.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Mean log-likelihood ratio per character pair above which a string counts as random.
RANDOM_THRESHOLD = 0.7


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratio (random against ordinary) of each pair of characters.

    ``ratios`` is indexed by 128 times the first character's code plus the second's.
    """

    ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Mean log-likelihood ratio over the character pairs of ``value``."""
        table = F.from_json(F.lit(json.dumps(self.ratios)), "array<double>")
        codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
        pairs = F.zip_with(codes, F.slice(codes, 2, F.length(value)), lambda a, b: a * 128 + b)
        known = F.filter(pairs, lambda p: p.isNotNull() & (p < 128 * 128))
        total = F.aggregate(known, F.lit(0.0), lambda sum_, p: sum_ + F.get(table, p))
        return total / F.greatest(F.size(known), F.lit(1))


def fit_character_models(samples: DataFrame, value: str = "value", is_random: str = "is_random") -> CharacterModels:
    """Fit both Markov models to labelled strings.

    ``samples`` has one string per row and whether it is random.  Only the pair counts
    reach the driver, at most two for each pair of the alphabet.  Counts start from one,
    so a table without rows gives a model that prefers neither side.
    """
    chars = F.split(F.col(value), "")
    pairs = F.zip_with(chars, F.slice(chars, 2, F.length(F.col(value))), lambda a, b: F.concat(a, b))
    counts = (
        samples.where(F.col(value).isNotNull() & F.col(is_random).isNotNull())
        .select(F.col(is_random).alias("label"), F.explode(pairs).alias("pair"))
        .where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$"))
        .groupBy("label", "pair")
        .count()
        .collect()
    )
    seen = {(bool(r["label"]), r["pair"]): r["count"] for r in counts}
    ratios = [0.0] * (128 * 128)
    for a in ALPHABET:
        totals = {k: sum(seen.get((k, a + b), 0) + 1 for b in ALPHABET) for k in (True, False)}
        for b in ALPHABET:
            p, q = ((seen.get((k, a + b), 0) + 1) / totals[k] for k in (True, False))
            ratios[ord(a) * 128 + ord(b)] = round(math.log(p / q), 5)
    return CharacterModels(tuple(ratios))


def _with_formats(docs: DataFrame, text: str) -> DataFrame:
    """Columns ``assign``, ``access`` and ``hex``: the spans of each fixed format in ``text``."""
    docs = add_spans(docs, "assign", text, ASSIGN)
    docs = docs.withColumn("assign", F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6))
    docs = add_spans(docs, "access", text, ACCESS, needle="AKIA")
    return add_spans(docs, "hex", text, HEX)


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Strings to train on, labelled by the fixed formats.

    Values that a fixed format proves to be credentials are random if they are long and
    hold a digit; long identifiers without a digit are ordinary.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    formats = _with_formats(texts, "text")
    values = F.concat(
        F.transform("assign", lambda s: F.regexp_extract(s["value"], ASSIGN, 2)),
        F.transform("access", lambda s: s["value"]),
        F.transform("hex", lambda s: s["value"]),
    )
    values = F.filter(values, lambda v: (F.length(v) >= 12) & v.rlike("[0-9]"))
    random = F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(True).alias("is_random")))
    plain = F.transform(
        F.regexp_extract_all("text", F.lit(r"[A-Za-z_-]{12,}"), F.lit(0)),
        lambda v: F.struct(v.alias("value"), F.lit(False).alias("is_random")),
    )
    return formats.select(F.inline(F.concat(random, plain)))


def find_secrets(docs: DataFrame, models: CharacterModels, threshold: float = RANDOM_THRESHOLD) -> DataFrame:
    """The documents with their credentials.

    Returns every row and column of ``docs`` in a struct ``document`` and, beside it,
    ``content`` (the text, empty if null) and one array of spans for each of ``KINDS``.
    Random strings inside a span of a fixed format are not repeated.
    """
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("content"))
    rows = _with_formats(rows, "content")
    rows = add_spans(rows, "random", "content", IDENTIFIER)
    fixed = F.concat("assign", "access", "hex")
    free = F.filter("random", lambda s: models.score(s["value"]) > threshold)
    rows = rows.withColumn("random", F.when(F.size("random") > 0, free).otherwise(F.col("random")))
    return rows.withColumn("random", apart(F.col("random"), fixed))


def secret_report(found: DataFrame) -> DataFrame:
    """One row per document: counts of each fixed format, their digest and all spans."""
    groups = [labelled(F.col(kind), kind, rank) for rank, kind in enumerate(KINDS)]
    return found.select(
        F.col("document.doc_id").alias("doc_id"),
        *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(*groups[:3]), 256).alias("base_sha256"),
        written(*groups).alias("spans"),
    )


def redact(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every credential replaced by ``mask`` and ``n_chars`` counted anew.

    Overlapping spans are masked once.  Documents without a credential keep their text.
    """
    spans = F.array_sort(F.concat(*(F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))) for k in KINDS)))
    content = F.col("content")
    cut = lambda text, start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def in_blocks(gaps: Column) -> Column:
        """The text of all gaps, each with the mask after it; texts are cut twice, since a cut reads all before it."""

        def block(i: Column) -> Column:
            part = F.slice(gaps, i * BLOCK + 1, BLOCK)
            start = F.get(part, F.lit(0))["start"]
            text = cut(content, start, F.get(part, F.size(part) - 1)["end"])
            own = F.struct(part.alias("gaps"), start.alias("start"), text.alias("text"))
            return let(own, lambda o: F.array_join(F.transform(o["gaps"], lambda g: F.concat(cut(o["text"], g["start"] - o["start"], g["end"] - o["start"]), F.lit(mask))), ""))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.size(gaps) - 1) / BLOCK).cast("int")), block), "")

    def clean(ordered: Column) -> Column:
        reached = F.concat(F.array(F.lit(0).cast("bigint")), running(F.transform(ordered, lambda s: s["end"]), F.greatest))
        gaps = lambda ends: F.filter(
            F.zip_with(F.slice(ends, F.lit(1), F.size(ordered)), ordered, lambda end, s: F.struct(end.alias("start"), s["start"].alias("end"))),
            lambda g: g["start"] <= g["end"],
        )
        return let(reached, lambda ends: F.concat(let(gaps(ends), in_blocks), cut(content, F.get(ends, F.size(ends) - 1), F.length(content))))

    masked = F.when(F.size(spans) > 0, let(spans, clean)).otherwise(F.col("document.text"))
    rows = found.select("document", masked.alias("masked"))
    columns = found.schema["document"].dataType.names
    new = {"text": F.col("masked"), "n_chars": F.coalesce(F.length("masked"), F.lit(0)).cast("bigint")}
    return rows.select(*(new.get(c, F.col("document").getField(c)).alias(c) for c in columns))
