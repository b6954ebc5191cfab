"""Quality rules for documents, with lines that a site repeats taken out first.

A line that many documents of one host share is boilerplate: a banner, a licence, a menu.
Such lines are found by counting, and a document of which too little remains without them
is rejected, as is one that fails the simple rules on length and repetition.

Copies of a document share all their lines without any of them being boilerplate.  So
documents that are near-duplicates of each other as a whole count as one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnscape.llm.near_duplicates import fingerprint, links
from burnscape.operators.components import connected_components
from burnscape.session import materialize

MIN_WORDS = 50
#: Percentage of words in repeated three-word windows above which a document fails.
MAX_REPEATED_PERCENT = 50
#: Different documents of a host that may share a line before it is boilerplate.
MAX_DOCUMENTS = 20
#: Share of a document's words that must remain without boilerplate.
MIN_REMAINING = 0.5

SYMBOLS = b"#*$%&|<>"
_DIGITS = bytes.maketrans(b"123456789", b"000000000")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found more than once, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    starts = np.flatnonzero(np.fromiter((counts[w] > 1 for w in windows), dtype=bool, count=len(windows)))
    return int(np.unique(np.concatenate([starts, starts + 1, starts + 2])).size)


def measure(text: bytes) -> dict:
    """The counts of ``MEASURES``, the text's fingerprint, and each line's hash, word count and number."""
    words = text.split()
    lines = [line for line in enumerate(text.split(b"\n")) if line[1].strip()]
    spoken = [(at, line.lower().translate(_DIGITS).split()) for at, line in lines]
    mark = fingerprint(text)
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode(errors="replace")),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len({line for _, line in lines}),
        "n_repeat_words": repeated_words(words),
        "fingerprint": mark - (1 << 64) if mark >> 63 else mark,
        "lines": [{"line": xxhash.xxh64_intdigest(b" ".join(w)) >> 1, "words": len(w), "at": at} for at, w in spoken],
    }


def _measured(docs: DataFrame, host: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(F.col(host)).alias("host"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    lines = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64()), ("at", pa.int64())]))
    names = [*MEASURES, "fingerprint", "lines"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [measure(text.as_py()) for text in part["text"]]
                columns = [pa.array([f[n] for f in found], lines if n == "lines" else pa.int64()) for n in names]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("doc_id", "host", "text_hash")), *columns], ["doc_id", "host", "text_hash", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{n} bigint" for n in names[:-1])
    schema = f"doc_id {id_type}, host bigint, text_hash bigint, {counts}, lines array<struct<line:bigint,words:bigint,at:bigint>>"
    return rows.mapInArrow(measured, schema)


def _shared_lines(rows: DataFrame, lines: DataFrame, max_documents: int) -> DataFrame:
    """``key`` of the lines that more than ``max_documents`` different documents of a host hold."""
    groups = connected_components(links(rows.select("fingerprint").distinct())).withColumnRenamed("node", "fingerprint")
    held = lines.select("key", "fingerprint").distinct().join(groups, "fingerprint", "left")
    different = held.select("key", F.coalesce("root", "fingerprint").alias("group")).distinct()
    return different.groupBy("key").count().where(F.col("count") > max_documents).select("key")


def judge(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_remaining: float = MIN_REMAINING,
) -> DataFrame:
    """The measures and the verdict of every row of ``docs``.

    Returns ``doc_id``, ``text_hash``, ``MEASURES``, ``base_failed``, ``kept``,
    ``boilerplate_words`` and ``boilerplate_lines`` (their numbers in the text, from 0).
    Null texts count as empty and fail; rows without a host count as one host.  Repeated
    rows stay.
    """
    rows = materialize(_measured(docs, host).withColumn("row", F.monotonically_increasing_id()), "measures")
    lines = rows.select("row", "host", "fingerprint", F.inline("lines")).withColumn("key", F.xxhash64("host", "line"))
    shared = _shared_lines(rows, lines, max_documents)
    removed = lines.join(shared, "key").groupBy("row").agg(F.sum("words").alias("boilerplate_words"), F.collect_list("at").alias("boilerplate_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rest = F.col("n_words") - F.col("boilerplate_words")
    return (
        rows.join(removed, "row", "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
        .withColumn("boilerplate_lines", F.coalesce("boilerplate_lines", F.array().cast("array<bigint>")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (rest >= min_remaining * F.col("n_words")))
        .select("doc_id", "text_hash", *MEASURES, "base_failed", "kept", "boilerplate_words", "boilerplate_lines")
    )


def keep_good(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, without their boilerplate lines and with ``n_chars`` counted anew."""
    good = verdicts.where("kept").select(
        F.col("doc_id").alias("judged_id"), F.col("text_hash").alias("judged_hash"), "boilerplate_lines"
    )
    good = good.dropDuplicates(["judged_id", "judged_hash"])
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    same = (rows["hash"] == good["judged_hash"]) & rows["document.doc_id"].eqNullSafe(good["judged_id"])
    kept = rows.join(good, same)
    lines = F.filter(F.split("document.text", "\n", -1), lambda _, at: ~F.array_contains("boilerplate_lines", at.cast("bigint")))
    text = F.when(F.size("boilerplate_lines") > 0, F.array_join(lines, "\n")).otherwise(F.col("document.text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return kept.select("document", text.alias("text")).select(
        *(new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns)
    )
