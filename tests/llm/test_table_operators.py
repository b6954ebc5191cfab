"""Near-duplicates, quality, toxicity, archives and the pipeline on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from burnscape.llm import near_duplicates, quality, toxicity, warc
from burnscape.operators import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, document int"


def table(spark, texts, source="s"):
    rows = [(i, t, None, source, len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(n))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (5, 5)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, max_bits):
    monkeypatch.setattr(near_duplicates, "DENSE", 4)  # so that both ways are taken
    draw = random.Random(max_bits)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    edges = near_duplicates.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    found = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    root = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            for b in signed:
                if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    assert {v: found.get(v, v) for v in signed} == root


def test_one_document_of_each_group_stays(spark):
    text = words(1, 300)
    docs = table(spark, [text, text.upper(), words(2, 300), None, "", " \n"])
    docs = docs.union(docs.where("doc_id = 0")).union(spark.createDataFrame([(None, words(3, 90), None, None, 0, 0)], DOCS))
    groups = near_duplicates.near_duplicate_groups(docs)
    assert {r["doc_id"]: r["component_id"] for r in groups.collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 3, None: None}
    kept = near_duplicates.keep_one_per_group(docs, groups)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [0, 2, 3] and kept.count() == 4


def test_quality(spark):
    banner = words(999, 70)
    shared = [f"{banner}\n{words(i, 60)}" for i in range(30)]
    hollow = [f"{banner}\n{words(i + 100, 8)}" for i in range(30)]
    copies = ["\n".join(words(500 + j, 30) for j in range(4))] * 200
    texts = [*shared, *hollow, *copies, "a b c " * 60, "short", None]
    docs = table(spark, texts)
    verdicts = quality.judge(docs)
    rows = {r["doc_id"]: r for r in verdicts.collect()}
    assert not any(rows[i]["kept"] for i in range(30, 60)) and not any(rows[i]["base_failed"] for i in range(30, 60))
    assert all(rows[i]["kept"] and not rows[i]["boilerplate_words"] for i in range(60, 260))
    assert rows[260]["n_repeat_words"] == 180 and rows[260]["base_failed"]
    assert rows[261]["base_failed"] and rows[262]["n_words"] == 0
    kept = {r["doc_id"]: r["text"] for r in quality.keep_good(docs, verdicts).collect()}
    assert all(kept[i] == texts[i] for i in range(60, 260))
    assert quality.measure(b"x\n\nx\n y#\n\n")["n_dup_lines"] == 1
    assert quality.judge(docs.limit(0)).count() == 0


def test_boilerplate_is_found_beside_many_copies(spark):
    banner = words(999, 70)
    pages = [f"{banner}\n{words(i, 60)}" for i in range(40)]
    rows = quality.judge(table(spark, [*pages, *pages[:1] * 200])).collect()
    assert len(rows) == 240 and all(r["boilerplate_words"] == 70 for r in rows)


def test_pages_with_several_shared_lines_are_no_copies(spark):
    header, footer, notice = (words(900 + i, 40) for i in range(3))
    common = words(950, 2000).split()
    texts = []
    for i in range(4000):
        own = random.Random(i).choices(common, k=(30, 100)[i % 2])
        texts.append("\n".join([header, notice, " ".join(own), footer]))
    rows = quality.judge(table(spark, texts)).collect()
    assert all(r["boilerplate_words"] == 120 and not r["kept"] for r in rows)


def test_field_marginals_equal_all_labelings():
    field = toxicity.Field(-1.0, 1.5, 0.7, -0.4)
    evidence, first = np.array([0.0, 2.0, 1.0, 0.0, 3.0]), np.array([True, False, False, True, False])
    weight = np.zeros((32, 6))
    for code in range(32):
        labels = [code >> i & 1 for i in range(5)]
        total = sum(y * (field.bias + field.gain * e) for y, e in zip(labels, evidence))
        for i in (1, 2, 4):
            total += field.stay if labels[i - 1] & labels[i] else field.enter if labels[i - 1] != labels[i] else 0
        weight[code] = [np.exp(total) * y for y in (*labels, 1)]
    assert np.allclose(field.marginals(evidence, first), weight.sum(0)[:5] / weight.sum(0)[5])


def test_toxicity_on_documents_not_learned_from(spark):
    # The insults are made up.
    insults = ["grobnik", "flarpy", "snozzle"]
    draw = random.Random(5)
    texts = []
    for i in range(400):
        text = words(i, 60).split()
        if i % 4 == 0:
            for _ in range(3):
                text.insert(draw.randrange(60), draw.choice(insults))
        texts.append(" ".join(text))
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(toxicity.sample_labelled(docs, labels))
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((rows[i]["score"] >= 0.7) == (i % 4 == 0) for i in range(200, 402) if i < 400)
    span = rows[200]["spans"][0]
    assert texts[200][span["start"] : span["end"]] in insults
    assert rows[400]["score"] == rows[401]["score"] < 0.5
    none = toxicity.fit_toxicity(toxicity.sample_labelled(docs, labels.limit(0)))
    assert toxicity.score_toxicity(docs, none).where("score < 0.5").count() == 402


def test_archives_round_trip(spark, tmp_path):
    shared, tricky = "é" * 600, "x WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    pages = [(1, "http://a/\n", shared), (2, None, shared), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", tricky), (6, "u", tricky)]
    captures = warc.with_shared_payloads(spark.createDataFrame(pages, "page_id long, url string, html string"))
    warc.write_archives(captures, str(tmp_path / "archives"))
    rows = warc.assemble_captures(warc.read_archives(spark, str(tmp_path / "archives"))).collect()
    assert len(rows) == 7 and all(r["request"] and r["metadata"] for r in rows)
    answers = [r["response"] for r in rows]
    stored = sorted(bytes(a["payload"]).decode() for a in answers if a["record_type"] == "response")
    assert stored == sorted([shared, "small", "small", "", tricky, tricky])
    (revisit,) = [r for r in rows if r["response"]["record_type"] == "revisit"]
    assert "refers-to-page: 2" in bytes(revisit["metadata"]["payload"]).decode()
    assert revisit["response"]["headers"]["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(shared.encode()).hexdigest()


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    clean = [words(i, 120) for i in range(20)]
    # The key is made up.
    docs = table(spark, [*clean, clean[0], "short", None, words(99, 80) + " api_key=abcdef123456"])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(data_root / "sf0.001"))
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(kept) == [*range(20), 23]
    assert all(kept[i]["text"] == clean[i] for i in range(20))
    assert kept[23]["text"].endswith(" [secret]") and kept[23]["n_chars"] == len(kept[23]["text"])
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").where("doc_id = 23").count() > 0
