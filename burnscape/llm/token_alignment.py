"""Aligns the tokens that two tokenizers make of the same texts, and counts which tokens meet.

Two tokens are linked where they end at the same byte.  One of them then holds the end of the
other, so the two vocabularies alone say which pairs can ever be linked: some hundred thousand.
A minimal perfect hash numbers these pairs without gaps.  Documents are aligned once and
stored with the numbers of their links.  These are counted in one dense vector per task,
indexed by that number, and the vectors are added up as a tree.  Then the counts of each
document's links are looked up.

Neither tokenizer joins text across the start of white space, so texts are read in chunks of
white space and what follows it, and a worker aligns each different chunk once.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnscape.session import materialize

#: White space as Unicode defines it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and what follows it. Some pieces end in a carriage return, so none begins there.
_CHUNK = re.compile(rf"[{_SPACE}]*+[^{_SPACE}]++(?:\r[{_SPACE}]*+[^{_SPACE}]*+)*+|[{_SPACE}]++")
_IS_SPACE = re.compile(f"[{_SPACE}]").match
#: Chunks that a worker remembers.
REMEMBERED_CHUNKS = 600_000
#: Documents that are read at once, and chunks that are tokenised as one text.
_READ_AT_ONCE, _JOINED = 500, 200
#: Vectors that are added up in one step of the tree.
_FAN_IN = 8


class PerfectHash:
    """Numbers different 64-bit keys from 0 to ``len(keys) - 1``.

    Every level gives each key left a place in a table.  Keys alone at their place stay
    there; the others go to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.empty(len(keys), np.uint64)
        self.levels: list[np.ndarray] = []
        left, number = keys.astype(np.uint64), 0
        while len(left):
            size = 2 * len(left)
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            table = np.full(size, -1, np.int32)
            table[place[alone]] = np.arange(number, number + alone.sum())
            self.keys[table[place[alone]]] = left[alone]
            self.levels.append(table)
            left, number = left[~alone], number + int(alone.sum())

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for keys that are not among those numbered."""
        found = np.full(len(keys), -1, np.int64)
        for level, table in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            if not len(open_):
                break
            found[open_] = table[self._place(keys[open_], level, len(table))]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


def _byte_characters() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes each byte: itself if it is visible."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAligner:
    """Both tokenizers, the bytes of their tokens, and the chunks met so far.

    ``byte_level`` is the content of a byte-level tokenizer's file, ``pieces`` that of a piece
    model with byte fallback which writes a space before the text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.byte_level, self.pieces = byte_level, pieces
        self._load()
        self.pairs = PerfectHash(self._possible_pairs())

    def __getstate__(self) -> dict:
        return {"byte_level": self.byte_level, "pieces": self.pieces, "pairs": self.pairs}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._load()

    def _load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_str(self.byte_level)
        self._first.encode_special_tokens = True
        self._second = SentencePieceProcessor(model_proto=self.pieces)
        codes = _byte_characters()
        self._bytes_a = [b""] * self._first.get_vocab_size()
        for token, i in json.loads(self.byte_level)["model"]["vocab"].items():
            self._bytes_a[i] = bytes(codes.get(c, 0) for c in token)
        self._bytes_b = [b""] * self._second.get_piece_size()
        for i in range(len(self._bytes_b)):
            piece = self._second.id_to_piece(i)
            if self._second.is_byte(i):
                self._bytes_b[i] = bytes([int(piece[3:-1], 16)])
            elif not self._second.is_control(i) and not self._second.is_unknown(i):
                self._bytes_b[i] = piece.replace("▁", " ").encode()
        self._lengths = [np.array(list(map(len, tokens))) for tokens in (self._bytes_a, self._bytes_b)]
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._changed: set[int] = set()  # chunks that a tokenizer doesn't give back
        self._groups: list[str] = []
        self._sizes = np.empty((0, 3), np.int32)  # tokens of both kinds and links of each chunk
        self._links = np.empty(0, np.int32)  # pair numbers of all chunks, one after another
        self._begins = np.empty(0, np.int64)  # where a chunk's links begin

    def _possible_pairs(self) -> np.ndarray:
        """Each pair of tokens of which one ends with the other."""
        ids_a, ids_b = {}, {}
        for ids, tokens in ((ids_a, self._bytes_a), (ids_b, self._bytes_b)):
            for i, token in enumerate(tokens):
                ids.setdefault(token, []).append(i)
        pairs = {(a, b) for a, token in enumerate(self._bytes_a) for at in range(len(token)) for b in ids_b.get(token[at:], ())}
        pairs |= {(a, b) for b, token in enumerate(self._bytes_b) for at in range(len(token)) for a in ids_a.get(token[at:], ())}
        return np.array([a << 32 | b for a, b in sorted(pairs)], np.uint64)

    def _add(self, chunks: list[str]) -> None:
        """Tokenise and align chunks that are not known yet.

        Many are tokenised as one text.  If that does not come back byte for byte, it is
        halved until the chunks stand alone that change.
        """
        last = [c for c in chunks if _IS_SPACE(c[-1])]  # only texts end so, and another chunk would join it
        others = [c for c in chunks if not _IS_SPACE(c[-1])] if last else chunks
        parts = [[c] for c in last] + [others[at : at + _JOINED] for at in range(0, len(others), _JOINED)]
        sizes, links = [self._sizes], [self._links]
        while parts:
            texts = ["".join(p) for p in parts]
            firsts = [e.ids for e in self._first.encode_batch_fast(texts, add_special_tokens=False)]
            # A letter before the text keeps the tokenizer from adding a space of its own.
            seconds = [ids[1:] for ids in self._second.encode(["x" + t for t in texts], num_threads=1)]
            halves = []
            for part, text, a, b in zip(parts, texts, firsts, seconds):
                if b"".join(map(self._bytes_a.__getitem__, a)) == b"".join(map(self._bytes_b.__getitem__, b)) == text.encode():
                    found = self._align(part, a, b)
                elif len(part) > 1:
                    halves += [part[: len(part) // 2], part[len(part) // 2 :]]
                    continue
                else:
                    self._changed.add(len(self._groups))
                    self._groups.append("")
                    found = np.zeros((1, 3), np.int32), self._links[:0]
                self._rows.update(zip(part, range(len(self._rows), len(self._groups))))
                sizes.append(found[0])
                links.append(found[1])
            parts = halves
        self._sizes, self._links = np.concatenate(sizes), np.concatenate(links)
        self._begins = np.cumsum(self._sizes[:, 2], dtype=np.int64) - self._sizes[:, 2]

    def _align(self, chunks: list[str], a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and links of chunks that the tokens ``a`` and ``b`` spell one after another."""
        ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (ids_a, ids_b)))
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        numbers = self.pairs.numbers((ids_a[last_a] << 32 | ids_b[last_b]).astype(np.uint64))
        if (numbers < 0).any():
            raise ValueError("tokens that end together must end alike")
        written_a, written_b = list(map(str, a)), list(map(str, b))
        to_a, to_b = (last_a + 1).tolist(), (last_b + 1).tolist()
        groups = [f"{','.join(written_a[i:j])}|{','.join(written_b[k:m])}" for i, j, k, m in zip([0, *to_a], to_a, [0, *to_b], to_b)]
        ends = np.cumsum([len(c.encode()) for c in chunks])
        passed = np.column_stack([np.searchsorted(e, ends) + 1 for e in (ends_a, ends_b, common)])
        to = passed[:, 2].tolist()
        self._groups.extend(";".join(groups[i:j]) for i, j in zip([0, *to], to))
        return np.diff(passed, axis=0, prepend=0).astype(np.int32), numbers.astype(np.int32)

    def read(self, texts: list[str]) -> list[np.ndarray]:
        """The rows of the chunks of each text; none for empty texts and those that a tokenizer changes."""
        if len(self._rows) > REMEMBERED_CHUNKS:
            self._forget()
        split = [_CHUNK.findall(f" {t}") if t else [] for t in texts]
        if new := list(dict.fromkeys(c for c in chain.from_iterable(split) if c not in self._rows)):
            self._add(new)
        row = self._rows.__getitem__
        found = [np.fromiter(map(row, chunks), np.int64, len(chunks)) for chunks in split]
        return [rows if self._changed.isdisjoint(rows.tolist()) else rows[:0] for rows in found]

    def sizes(self, rows: np.ndarray) -> np.ndarray:
        """Tokens of the first and the second tokenizer and links, for each row."""
        return self._sizes[rows].astype(np.int64)

    def links(self, rows: np.ndarray) -> np.ndarray:
        """The pair numbers of all links of the given rows, one after another."""
        each = self._sizes[rows, 2]
        before = np.cumsum(each) - each
        return self._links[np.repeat(self._begins[rows] - before, each) + np.arange(each.sum())]

    def groups(self, rows: np.ndarray) -> str:
        return ";".join(map(self._groups.__getitem__, rows.tolist()))


def load_aligner(byte_level_file: str, piece_file: str) -> TokenAligner:
    """An aligner of the tokenizers in two files, which only the driver reads."""
    return TokenAligner(Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes())


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, _READ_AT_ONCE) for b in batches for at in range(0, b.num_rows, _READ_AT_ONCE))


def link_tokens(docs: DataFrame, aligner: TokenAligner) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``links`` (pair numbers of 4 bytes) and compressed ``groups`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(aligner)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value
        for part in _in_parts(batches):
            documents = aligner.read(part["text"].to_pylist())
            rows = np.concatenate(documents)
            sizes = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(aligner.sizes(rows), axis=0)])
            passed = sizes[np.cumsum([0, *map(len, documents)])]
            n_a, n_b, _ = np.diff(passed, axis=0).T
            flat, ends = aligner.links(rows).astype(np.int32), passed[:, 2].tolist()
            links = [flat[i:j].tobytes() for i, j in zip(ends, ends[1:])]
            groups = [zlib.compress(aligner.groups(d).encode(), 1) for d in documents]
            columns = [part["doc_id"], pa.array(n_a), pa.array(n_b), pa.array(links, pa.binary()), pa.array(groups, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "links", "groups"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a bigint, n_b bigint, links binary, groups binary"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(linked, schema)


def _numbers(links: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(links.to_pylist()), np.int32)


def _counted(linked: DataFrame, possible: int) -> np.ndarray:
    """How often each of the ``possible`` pairs stands in ``links``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(possible, np.int64)
        for batch in batches:
            totals += np.bincount(_numbers(batch["links"]), minlength=possible)
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()], pa.binary())], ["counts"])

    vectors = linked.select("links").mapInArrow(counted, "counts binary").rdd
    add = lambda total, vector: total + vector
    levels = max(2, math.ceil(math.log(max(vectors.getNumPartitions(), 2), _FAN_IN)))
    return vectors.map(lambda r: np.frombuffer(r["counts"], np.int64)).treeAggregate(np.zeros(possible, np.int64), add, add, levels)


def count_links(docs: DataFrame, aligner: TokenAligner) -> np.ndarray:
    """How often each possible pair is linked in ``docs``, by its number."""
    return _counted(link_tokens(docs, aligner), len(aligner.pairs.keys))


def align_documents(docs: DataFrame, aligner: TokenAligner, counts: np.ndarray | None = None) -> DataFrame:
    """The aligned tokens of every row of ``docs``, and how common their links are.

    Returns ``doc_id``; ``n_a`` and ``n_b`` (tokens of the first and the second tokenizer);
    ``n_groups`` (smallest runs of tokens of both that cover the same bytes); ``n_links``;
    ``n_best`` (links than which the second token has none more frequent); ``count_sum``
    (``counts`` over all links); and ``groups``, written as ``a1,a2|b1;a3|b2,b3``.

    ``counts`` are those that ``count_links`` found in other documents; without them links are
    counted in ``docs``.  Both tokenizers read a space and the text.  Null and empty texts, and
    those that a tokenizer does not give back byte for byte, have no tokens.
    """
    linked = link_tokens(docs, aligner)
    if counts is None:
        linked = materialize(linked, "linked-tokens")
        counts = _counted(linked, len(aligner.pairs.keys))
    second = (aligner.pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    shared = docs.sparkSession.sparkContext.broadcast(np.column_stack([counts == highest[second], counts]))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _in_parts(batches):
            n_links = np.array([len(links) // 4 for links in part["links"].to_pylist()], np.int64)
            ends = np.cumsum(n_links)
            found = np.cumsum(shared.value[_numbers(part["links"])], axis=0)
            best, count_sum = np.diff(np.concatenate([np.zeros((1, 2), np.int64), found])[ends], axis=0, prepend=0).T
            groups = [zlib.decompress(g).decode() for g in part["groups"].to_pylist()]
            columns = [part["doc_id"], part["n_a"], part["n_b"], *map(pa.array, (n_links, n_links, best, count_sum)), pa.array(groups, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {', '.join(f'{c} bigint' for c in names[1:-1])}, groups string"
    return linked.mapInArrow(rated, schema)
