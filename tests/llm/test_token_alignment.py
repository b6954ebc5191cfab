"""Aligned tokens against whole-text tokenising and a plain search, on made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from burnscape.llm import token_alignment


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.load_aligner(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def texts():
    draw = random.Random(7)
    parts = [*"aAbé ßé \n\t'’s3,.Ω　漢字<>|🙂▁", "  ", "\r", "\r\n", "the", "ing", "<|endoftext|>", "<s>", "don't", " and", "\x00", "<0x41>", "\xa0"]
    some = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(1500)]
    return [*some, *some[:50], None, "", " ", "x" * 5000, "the cat and the dog " * 2000]


def aligned_by_hand(aligner, text):
    """Groups and links of one text that both tokenizers read as a whole."""
    a = aligner._first.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = aligner._second.encode(text or "")
    spelled = [[table[i] for i in ids] for table, ids in ((aligner._bytes_a, a), (aligner._bytes_b, b))]
    if not text or not b"".join(spelled[0]) == b"".join(spelled[1]) == f" {text}".encode():
        return 0, 0, "", []
    ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in spelled]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
        links.append((a[x - 1], b[y - 1]))
        i, j = x, y
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_a_plain_search(spark, aligner):
    rows = [(i, t, "x") for i, t in enumerate(texts()) if not t or len(t) < 9000]
    table = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    wanted = {i: aligned_by_hand(aligner, t) for i, t, _ in rows}
    counts = Counter(link for *_, links in wanted.values() for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = token_alignment.align_documents(table, aligner, token_alignment.count_links(table, aligner))
    for r in found.collect():
        n_a, n_b, groups, links = wanted[r["doc_id"]]
        best = sum(counts[link] == highest[link[1]] for link in links)
        assert tuple(r)[1:] == (n_a, n_b, len(links), len(links), best, sum(counts[link] for link in links), groups)


def test_forgotten_chunks_change_nothing(aligner, monkeypatch):
    some = texts()
    before = [aligner.groups(rows) for rows in aligner.read(["" if t is None else t for t in some])]
    monkeypatch.setattr(token_alignment, "REMEMBERED_CHUNKS", 10)
    assert [aligner.groups(aligner.read([t or ""])[0]) for t in some] == before


def test_perfect_hash_has_no_gaps_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 50_000, dtype=np.uint64))
    table = token_alignment.PerfectHash(keys[::2])
    assert sorted(table.numbers(keys[::2]).tolist()) == list(range(len(keys[::2])))
    assert (table.numbers(keys[1::2]) == -1).all()
    assert len(token_alignment.PerfectHash(keys[:0]).numbers(keys)) == len(keys)


def test_an_empty_table(spark, aligner):
    empty = spark.createDataFrame([], "doc_id long, text string")
    counts = token_alignment.count_links(empty, aligner)
    assert counts.sum() == 0 and token_alignment.align_documents(empty, aligner, counts).count() == 0


def test_links_are_counted_in_the_documents_themselves(spark, aligner):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts())], "doc_id long, text string")
    counts = token_alignment.count_links(table, aligner)
    alone, given = (token_alignment.align_documents(table, aligner, *c).orderBy("doc_id").collect() for c in ([], [counts]))
    assert counts.sum() > 0 and alone == given
    assert token_alignment.align_documents(table.limit(0), aligner).count() == 0
