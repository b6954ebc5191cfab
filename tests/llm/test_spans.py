"""Positions of matches, combined values and overlaps against plain Python, on made-up texts."""

import itertools
import random
import re
import time

from pyspark.sql import functions as F

from burnscape.llm import personal_data, secrets, spans


def test_running_values(spark):
    draw = random.Random(2)
    for size in (0, 1, 5, 127, 128, 129, 300, 5000):
        values = [draw.randint(0, 50) for _ in range(size)]
        row = spark.createDataFrame([(values,)], "v array<bigint>").select(
            spans.running(F.col("v"), lambda a, b: a + b).alias("sums"), spans.running(F.col("v"), F.greatest).alias("tops")
        ).first()
        assert row["sums"] == list(itertools.accumulate(values)) and row["tops"] == list(itertools.accumulate(values, max))


def test_positions_and_overlaps(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab1é🙂 ", k=n)) for n in (0, 1, 7, 40, 900, 3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    rows = spans.add_spans(spans.add_spans(rows, "letters", "text", "[ab]+1?"), "digits", "text", "[b1]+")
    for r in rows.select("text", "letters", "digits", spans.apart(F.col("digits"), F.col("letters")).alias("free")).collect():
        for name, pattern in (("letters", "[ab]+1?"), ("digits", "[b1]+")):
            assert [(s["start"], s["end"], s["value"]) for s in r[name]] == [(*m.span(), m[0]) for m in re.finditer(pattern, r["text"])]
        free = [d for d in r["digits"] if not any(d["start"] < s["end"] and s["start"] < d["end"] for s in r["letters"])]
        assert r["free"] == free


def test_texts_with_very_many_matches_take_seconds(spark):
    numbers = " ".join(map(str, range(10, 200_010)))
    # The keys are made up.
    keys = " ".join(f"{draw:040x}" for draw in (random.Random(i).getrandbits(160) for i in range(20_000)))
    rows = spark.createDataFrame([(1, numbers), (2, keys + " token=abcdefgh end")], "doc_id long, text string")
    started = time.time()
    report = personal_data.personal_data_report(personal_data.find_personal_data(rows)).collect()
    found = secrets.find_secrets(rows, secrets.CharacterModels((0.0,) * 128 * 128))
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(found).collect()}
    assert len(report) == 2 and clean[1] == numbers
    assert clean[2] == "[secret] " * 20_001 + "end"
    assert time.time() - started < 120
