"""Finds licence notices in texts by ordered signature rules.

A text is reduced to lower-case words joined by single spaces, so that line breaks, comment
signs and punctuation do not matter.  Words of the text choose the rules that are tried; each
is a regular expression.  Of detections that lie within each other, the one whose rule has
priority stays.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnscape.llm.license_rules import NAME, TAG, TEXT, VERSION, Rule, license_rules
from burnscape.llm.spans import find_spans, let, running

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What stands between words, once letters are in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Plain phrases that always count as a notice, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: How sure a detection by each kind of rule is.
CERTAINTY = {TAG: 1.0, TEXT: 0.95, VERSION: 0.8, NAME: 0.6}
_RULE = "struct<label:string,kind:int,keyword:string,pattern:string>"


def _words(spaced: Column) -> Column:
    """The words in a piece of a text in which a space stands before each."""
    return F.length(spaced) - F.length(F.translate(spaced, " ", ""))


def _phrase(pattern: str) -> str:
    return f" (?:{pattern})(?= )"


def _keyword_pattern(rules: list[Rule]) -> str:
    """Any keyword as a whole word, grouped by first letter so that other words fail at once."""
    letters = defaultdict(set)
    for r in rules:
        letters[r.keyword[0]].add(r.keyword[1:])
    return " (" + "|".join(f"{first}(?:{'|'.join(sorted(rests))})" for first, rests in sorted(letters.items())) + ")(?= )"


def _detections(words: Column, rules: list[Rule]) -> Column:
    """All matches of the rules whose keyword stands in ``words``, ordered so that wider ones come first."""
    table = F.from_json(F.lit(json.dumps([r._asdict() | {"pattern": _phrase(r.pattern)} for r in rules])), f"array<{_RULE}>")
    keywords = F.regexp_extract_all(words, F.lit(_keyword_pattern(rules)), F.lit(1))
    numbered = F.transform(table, lambda r, i: F.struct(r.alias("rule"), i.alias("number")))

    def matches(r: Column) -> Column:
        return F.transform(
            find_spans(words, r["rule"]["pattern"], _words),
            lambda s: F.struct(
                s["start"].alias("start"),
                (-s["end"]).alias("before_end"),
                r["rule"]["kind"].alias("kind"),
                r["number"].alias("rule"),
                r["rule"]["label"].alias("label"),
            ),
        )

    tried = lambda present: F.filter(numbered, lambda r: F.array_contains(present, r["rule"]["keyword"]))
    return F.array_sort(F.flatten(F.transform(let(F.array_distinct(keywords), tried), matches)))


def _uncovered(found: Column) -> Column:
    """The detections that lie within no other of the same or an earlier kind."""
    kinds = sorted(CERTAINTY)
    reach = F.transform(found, lambda d: F.struct(*(F.when(d["kind"] <= k, -d["before_end"]).otherwise(F.lit(0).cast("bigint")).alias(f"k{k}") for k in kinds)))
    widest = lambda a, b: F.struct(*(F.greatest(a[f"k{k}"], b[f"k{k}"]).alias(f"k{k}") for k in kinds))
    covered = running(reach, widest, f"struct<{','.join(f'k{k}:bigint' for k in kinds)}>")

    def kept(ends: Column) -> Column:
        def clear(d: Column, i: Column) -> Column:
            before = F.get(ends, i - 1)
            reached = F.coalesce(*(F.when(d["kind"] == k, before[f"k{k}"]) for k in kinds), F.lit(0))
            return reached < -d["before_end"]

        return F.filter(found, clear)

    return let(covered, kept)


def find_licenses(docs: DataFrame) -> DataFrame:
    """The licence notices of every row of ``docs``.

    Returns ``doc_id``; ``n_words``; ``phrases``, the places of ``PHRASES`` with their labels;
    and ``notices``, the detections by rules with their label and certainty.  Places are given
    in words, from 0, with an exclusive end.  Null texts count as empty.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), UPPER, UPPER.lower())
    rows = docs.select("doc_id", F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), BETWEEN, " ").alias("words"))
    words = F.col("words")
    names = F.create_map(*(F.lit(v) for p, label in PHRASES.items() for v in (f" {p}", label)))
    phrases = F.transform(
        find_spans(words, _phrase("|".join(PHRASES)), _words),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.element_at(names, s["value"]).alias("label")),
    )
    certainty = F.create_map(*(F.lit(v) for pair in CERTAINTY.items() for v in pair))
    notices = F.transform(
        let(_detections(words, license_rules()), _uncovered),
        lambda d: F.struct(
            d["start"].alias("start"), (-d["before_end"]).alias("end"), d["label"].alias("label"), F.element_at(certainty, d["kind"]).alias("certainty")
        ),
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint,label:string>>")
    return rows.select(
        "doc_id",
        (_words(words) - 1).cast("bigint").alias("n_words"),
        F.when(words.contains(" license "), phrases).otherwise(none).alias("phrases"),
        notices.alias("notices"),
    )


def license_report(found: DataFrame) -> DataFrame:
    """One row per document: its words, the places of plain phrases, all labels and how sure they are."""
    labels = lambda *columns: F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(*(F.transform(c, lambda s: s["label"]) for c in columns)))))
    starts = F.transform("phrases", lambda s: s["start"])
    certainties = F.transform("notices", lambda s: s["certainty"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "notices").alias("labels"),
        F.greatest(F.coalesce(F.array_max(certainties), F.lit(0.0)), F.when(F.size("phrases") > 0, CERTAINTY[NAME]).otherwise(0.0)).alias("score"),
    )
