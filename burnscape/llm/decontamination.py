"""Finds documents that hold test items of a benchmark.

An item counts as held if at least a given share of its five-word shingles occur in the
document.  Items are short and documents may be very long, so sketches of whole documents
would miss them.  Instead each item is searched by its MinHash sketch: the smallest hashes
among its shingles.  Items are partitioned by size, and a partition's sketch is just long
enough that a document which holds the wanted share of the item must hold one of the
sketched shingles.  Documents that do are then compared with the item shingle by shingle.
An item of three or four words is one shingle of its own length.

Everything runs as Spark expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnscape.session import materialize

SHINGLE_WORDS = 5
#: Shorter items stand in ordinary text by chance.
LEAST_WORDS = 3
THRESHOLD = 0.8


def _words(text: Column) -> Column:
    """Lower-case words without punctuation or symbols."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _places(words: str, length: int) -> Column:
    """The start of each run of ``length`` words in an array column."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _hashes(words: str, length: int = SHINGLE_WORDS) -> Column:
    """A hash of each shingle."""
    return F.transform(_places(words, length), lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(length))))


def _shingles(words: str, length: int = SHINGLE_WORDS) -> Column:
    """Each different shingle as text."""
    return F.array_distinct(F.transform(_places(words, length), lambda at: F.concat_ws(" ", F.slice(words, at + 1, length))))


def _at_most(largest: int | None) -> Callable[[Column], Column]:
    return lambda value: value <= F.lit(largest)


def _of_own_length(make: Callable[[str, int], Column]) -> Column:
    """Shingles of an item's ``words``, which are shorter for items that are."""
    chosen = F.when(F.size("words") >= SHINGLE_WORDS, make("words", SHINGLE_WORDS))
    for length in range(LEAST_WORDS, SHINGLE_WORDS):
        chosen = chosen.when(F.size("words") == length, make("words", length))
    return chosen


def sketch_items(items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``item_id``, the item's ``shingles``, the ``length`` of each in words, and its ``sketch``.

    Of ``n`` shingles, the sketch keeps the smallest ``n - ceil(threshold * n) + 1``
    hashes: a text may lack one fewer than that and still hold the wanted share.
    Items of fewer than ``LEAST_WORDS`` words are left out.
    """
    hashed = items.select("item_id", _words(F.col("text")).alias("words")).select(
        "item_id",
        F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("length"),
        _of_own_length(_shingles).alias("shingles"),
        F.array_sort(F.array_distinct(_of_own_length(_hashes))).alias("hashes"),
    )
    size = F.size("hashes")
    kept = size - F.ceil(F.round(threshold * size, 9)).cast("int") + 1
    return hashed.where(size > 0).select("item_id", "length", "shingles", F.slice("hashes", 1, F.least(kept, size)).alias("sketch"))


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document that holds an item: ``doc_id``, ``text_hash``, ``item_ids`` and ``containment``.

    ``containment`` is the largest share of an item's shingles that the document holds.
    Null texts hold nothing.  Repeated rows give one row; texts that share an id are
    judged apart.
    """
    index = materialize(sketch_items(items, threshold), "items")
    keys = index.select("item_id", "length", F.explode("sketch").alias("hash"))
    # At most one row for each length of a shingle.
    largest = {r["length"]: r["largest"] for r in keys.groupBy("length").agg(F.max("hash").alias("largest")).collect()} or {SHINGLE_WORDS: None}
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")

    worded = texts.select("doc_id", "text_hash", _words(F.col("text")).alias("words"))
    small = F.concat(*(F.filter(_hashes("words", length), _at_most(most)) for length, most in sorted(largest.items())))
    met = worded.select("doc_id", "text_hash", F.explode(small).alias("hash")).join(keys, "hash")
    candidates = materialize(met.select("doc_id", "text_hash", "item_id").distinct(), "candidates")

    found = candidates.join(index.select("item_id", "shingles"), "item_id").select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "item_id", "shingles"
    )
    suspects = candidates.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()
    same = lambda a, b: a["doc_id"].eqNullSafe(b["found_id"]) & (a["text_hash"] == b["found_hash"])
    held = texts.join(suspects, same(texts, suspects), "left_semi").dropDuplicates(["doc_id", "text_hash"])
    held = held.select("doc_id", "text_hash", _words(F.col("text")).alias("words"))
    held = held.select("doc_id", "text_hash", F.concat(*(_shingles("words", length) for length in sorted(largest))).alias("held"))
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    compared = held.join(found, same(held, found)).select("doc_id", "text_hash", "item_id", share.alias("share"))
    return (
        compared.where(F.col("share") >= threshold)
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("containment"))
    )


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    found = leaks.select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash"))
    same = rows["doc_id"].eqNullSafe(found["leak_id"]) & (rows["text_hash"] == found["leak_hash"])
    return rows.join(found, same, "left_anti").select("document.*")
