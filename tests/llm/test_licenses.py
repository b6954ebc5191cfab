"""Licence notices against a plain search, and every rule against a text of its own."""

import re

import pytest

from burnscape.llm import licenses
from burnscape.llm.license_rules import NAME, VERSION, license_rules

TEXTS = [
    "Released under the MIT License. Licensed under the Apache License, Version 2.0, and GNU General Public License, version 3.",
    "SPDX-License-Identifier: GPL-2.0-or-later\nCC BY-NC 4.0; see https://creativecommons.org/licenses/by-sa/3.0/",
    None,
    "",
    "mit mit license license é MIT\nLICENSE",
    " * under the terms of the GNU Lesser\n * General Public License as published by the Free Software Foundation;\n * either version 2.1 of the License, or (at your option) any later version",
    "mit license " * 3000 + "end",
    "a permit, licensed to nobody; mitt license",
]


@pytest.fixture(scope="module")
def report(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    found = licenses.find_licenses(rows.union(rows.where("doc_id = 0")))
    return licenses.license_report(found).collect()


def test_phrases_equal_a_plain_search(report):
    assert len(report) == len(TEXTS) + 1
    for r in report:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[r["doc_id"]] or "").lower())
        places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + p.count(" ") + 1] == p.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_narrower_detections_give_way(report):
    labels = {r["doc_id"]: r["labels"] for r in report}
    assert labels[0] == "apache,apache-2.0,gpl,gpl-3.0,mit"
    assert labels[1] == "cc-by-nc-4.0,cc-by-sa-3.0,gpl-2.0-or-later"
    assert labels[5] == "gpl,lgpl-2.1-or-later"
    assert labels[2] == labels[3] == labels[7] == ""
    score = {r["doc_id"]: r["score"] for r in report}
    assert score[1] == 1.0 and score[2] == score[7] == 0.0 and score[4] == licenses.CERTAINTY[NAME]


def test_every_rule_matches_its_plain_reading():
    rules = license_rules()
    assert len(rules) > 300 and len(set(rules)) == len(rules)
    for rule in rules:
        plain = re.sub(r"\.\{\d+,\d+\}\??", "some words", rule.pattern)
        while re.search(r"\([^()]*\)\??", plain):  # the first choice of each group
            plain = re.sub(r"\((?:\?:)?([^()|]*)[^()]*\)\??", r"\1", plain)
        plain = re.sub(r"\[(.)[^]]*\]", r"\1", plain).replace("?", "")
        assert re.search(f" (?:{rule.pattern}) ", f" {plain} "), rule
        assert rule.kind < VERSION or re.search(rf"\b{re.escape(rule.keyword)}\b", plain), rule


def test_an_empty_table(spark):
    assert licenses.license_report(licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
