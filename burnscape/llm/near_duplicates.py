"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every document gets a 64-bit fingerprint of its word shingles.  Two documents are linked
if their fingerprints differ in at most ``max_bits`` bits, and documents that links
connect form one group.

Distinct fingerprints are compared, so exact copies cost one row.  Each fingerprint
carries its Hamming distances to a fixed set of reference fingerprints, its pivot
distances.  By the triangle inequality, two fingerprints within ``max_bits`` of each
other differ by no more than that in every pivot distance; other pairs are discarded
before the exact comparison.

Only pairs that agree in some half of their 16-bit blocks are looked at, which every
pair within two bits does.  Where more than ``DENSE`` fingerprints agree in a half, no
pairs are formed: each of them lists itself and its 64 one-bit neighbours instead, and
two fingerprints within two bits meet in a common neighbour.  Work so grows with the
number of fingerprints, however dense a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnscape.operators.components import connected_components
from burnscape.session import materialize

SEED = 42
PIVOTS = 12
#: Fingerprints that share a half of their blocks, above which no pairs are formed.
DENSE = 64
_BLOCK = 65_536


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned number; zero if it has no word.

    A bit is set if it is set in more than half of the shingles' hashes, repeats
    included.  A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, _BLOCK):
        part = words[at : min(at + _BLOCK, count) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed long) of every row of ``docs``.

    Null texts count as empty.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(values.view(np.int64))], ["doc_id", "text_hash", "fingerprint"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {id_type}, text_hash bigint, fingerprint bigint")


def _pivot_distances(value: Column) -> Column:
    """Hamming distances to the reference fingerprints, which are hashes of 0, 1, 2 and so on."""
    references = (xxhash.xxh64_intdigest(i.to_bytes(8, "little"), SEED) for i in range(PIVOTS))
    signed = (r - (1 << 64) if r >> 63 else r for r in references)
    return F.array(*(F.bit_count(value.bitwiseXOR(F.lit(r))).cast("tinyint") for r in signed))


def _halves(value: Column) -> Column:
    """The six ways to keep two of the four 16-bit blocks, as (which, kept bits)."""
    keys = []
    for which, blocks in enumerate(combinations(range(4), 2)):
        mask = sum(0xFFFF << (16 * b) for b in blocks)
        mask -= (1 << 64) if mask >> 63 else 0
        keys.append(F.struct(F.lit(which).alias("which"), value.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` between fingerprints that connect all pairs within ``max_bits`` bits.

    ``distinct`` has one row per ``fingerprint``.  ``max_bits`` is two at most.  In dense
    groups a chain of edges may stand for a pair; what is connected is the same.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    table = distinct.select("fingerprint", _pivot_distances(F.col("fingerprint")).alias("pivots"))
    keyed = table.select("fingerprint", "pivots", F.explode(_halves(F.col("fingerprint"))).alias("half"))
    sizes = keyed.groupBy("half").count().where("count > 1")
    shared = materialize(keyed.join(sizes, "half"), "halves")

    near = shared.where(F.col("count") <= DENSE)
    a = near.select("half", F.col("fingerprint").alias("a"), F.col("pivots").alias("pivots_a"))
    b = near.select("half", F.col("fingerprint").alias("b"), F.col("pivots").alias("pivots_b"))
    apart = F.array_max(F.zip_with("pivots_a", "pivots_b", lambda x, y: F.abs(x - y)))
    pairs = a.join(b, "half").where(F.col("a") < F.col("b")).where(apart <= max_bits).select("a", "b")
    verified = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)

    return verified.union(_dense_links(shared.where(F.col("count") > DENSE).select("fingerprint").distinct(), max_bits))


def _dense_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Edges among crowded fingerprints by way of the values one bit away from them."""
    if max_bits == 0:
        return crowd.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    flips = [1 << i for i in range(63)] + [-(1 << 63)]
    own = F.col("fingerprint")
    if max_bits == 2:
        meeting = F.array(own, *(own.bitwiseXOR(F.lit(f)) for f in flips))
        met = crowd.select("fingerprint", F.explode(meeting).alias("at"))
        first = met.groupBy("at").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last")).where("a < last")
        return met.join(first, "at").where("fingerprint > a").select("a", F.col("fingerprint").alias("b"))
    moved = crowd.select(F.col("fingerprint").alias("a"), F.explode(F.array(*(own.bitwiseXOR(F.lit(f)) for f in flips))).alias("b"))
    return moved.join(crowd.select(F.col("fingerprint").alias("b")), "b").select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` in the group.  Texts without a word share fingerprint zero and are linked
    like any others.  Repeated rows stay; null ids never become a ``component_id`` unless
    the whole group has none.
    """
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(distinct, max_bits)).select(F.col("node").alias("fingerprint"), "root")
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    members = materialize(members, "members")
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(groups, "root").select("fingerprint", "component_id", F.col("root").alias("group"))
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "group")


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each near-duplicate group keeps one document.

    The document with the smallest id stays; among texts of one id, that with the
    smallest hash.  Rows that repeat both count as one document.
    """
    chosen = groups.groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("chosen"))
    chosen = chosen.select(F.col("chosen.doc_id").alias("kept_id"), F.col("chosen.text_hash").alias("kept_hash"))
    rows = docs.select(
        F.struct("*").alias("document"), F.col("doc_id").alias("kept_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("kept_hash")
    )
    same = rows["kept_id"].eqNullSafe(chosen["kept_id"]) & (rows["kept_hash"] == chosen["kept_hash"])
    kept = rows.join(chosen, same, "left_semi").dropDuplicates(["kept_id", "kept_hash"])
    return kept.select("document.*")
