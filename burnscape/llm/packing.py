"""Cuts tokenised documents into pieces whose lengths are powers of two.

A document of 2,500 tokens becomes pieces of 2048, 256, 128, 64 and 4 tokens.  Each piece
is a training sequence of its own, so no sequence crosses documents and none needs
padding; a batch takes sequences of one length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END_OF_DOCUMENT = 1
LONGEST = 2048
#: Words whose ids a worker remembers; the ids of further words are worked out each time.
REMEMBERED_WORDS = 1_000_000
PUNCTUATION = b".,;:!?%&*$#"


class WordTokenizer(dict):
    """Token ids of words, each worked out once if a worker meets it often.

    Maps a word in UTF-8 to its ids as unsigned 32-bit numbers.  Right for tokenizers that
    never join text across white space, nor letters or digits with the punctuation after
    them, and that keep a run of letters whole.  ``definition`` is the content of a
    tokenizer file.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(definition)
        self._merge = self._tokenizer.model.tokenize
        self._as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(PUNCTUATION)
        if len(core) < len(word) and core[-1:].isalnum():
            ids = self[core] + self[word[len(core) :]]
        else:
            ids = array("I", self._work_out(word.decode(errors="replace"))).tobytes()
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def _work_out(self, word: str) -> list[int]:
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            # No rule changes or splits the word, so the merges apply to it directly.
            return [t.id for t in self._merge(word if word.isascii() else self._as_bytes(word)[0][0])]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a text; letters A-Z count as lower case, as the tokenizer treats them."""
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each worker process, which keeps its words from task to task."""
    return WordTokenizer(definition)


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """The lengths into which ``tokens`` are cut: whole longest pieces, then falling powers of two."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def cut_documents(docs: DataFrame, tokenizer_file: str, longest: int = LONGEST) -> DataFrame:
    """One row per piece of every row of ``docs``.

    Returns ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids).  Every document ends
    with the token ``END_OF_DOCUMENT``, so null and empty texts give one piece of one
    token.  ``longest`` must be a power of two.  The tokenizer file is read once, by the
    driver, and must belong to a lower-case tokenizer that drops white space.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "doc_tokens", "tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows: list[list] = [[] for _ in names]
                for row, text in enumerate(part["text"]):
                    ids = tokenizer.encode(text.as_py()) + end
                    start, total = 0, len(ids) // 4
                    for length in piece_lengths(total, longest):
                        for column, value in zip(rows, (row, start, length, total, ids[4 * start : 4 * (start + length)])):
                            column.append(value)
                        start += length
                owners = part["doc_id"].take(pa.array(rows[0], pa.int64()))
                numbers = [pa.array(column, pa.int64()) for column in rows[1:4]]
                yield pa.RecordBatch.from_arrays([owners, *numbers, pa.array(rows[4], pa.binary())], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(cut, f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, tokens binary")


def as_sequences(pieces: DataFrame) -> DataFrame:
    """Each piece as a sequence: adds ``sequence_id``, unique in the table, and ``offset``, which is 0."""
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to one folder per length, from which batches of equal lengths are read."""
    sequences.write.mode("errorifexists").partitionBy("length").parquet(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """All sequences that ``write_buckets`` wrote; a filter on ``length`` reads one bucket alone."""
    return spark.read.parquet(path).withColumn("length", F.col("length").cast("bigint"))
