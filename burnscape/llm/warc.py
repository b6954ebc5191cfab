"""Writes captured pages to WARC archives and reads archives back as one row per capture.

A capture is up to three records: the request, the response (or a revisit that points to
an equal payload stored before) and metadata.  Records name the one they belong to in
``WARC-Concurrent-To``; reading joins them by it.

Archives are written and read by Spark's text source, so they may lie in any store that
Spark reaches and no file is ever held in memory as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnscape.session import materialize

VERSION = "WARC/1.1\r\n"
END_OF_RECORD = "\r\n\r\n"
#: Payloads of fewer bytes are stored each time.
MIN_SHARED_BYTES = 1000
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "record_id string, record_type string, concurrent_to string, target_uri string, headers map<string,string>, http_header string, payload binary"


def _record(fields: dict[str, Column | str], block: Column) -> Column:
    """A record without the blank lines that end it; fields without a value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.lit(VERSION), F.concat_ws("\r\n", *lines, length), F.lit(END_OF_RECORD), block)


def _identifier(*parts: Column | str) -> Column:
    digest = F.md5(F.concat_ws("|", *(p.cast("string") if isinstance(p, Column) else F.lit(p) for p in parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def with_shared_payloads(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``payload_digest`` and ``refers_to`` of every page.

    Of pages with equal payloads of at least ``min_bytes``, all refer to the one with the
    largest id, which itself refers to none.  Null payloads count as empty.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "%0A").alias("url"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("payload_digest"))
    large = rows.where(F.octet_length("payload") >= min_bytes)
    shared = large.groupBy("payload_digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("pages")).where("pages > 1")
    # Written first, so that Spark knows the size and need not move the pages if few are shared.
    shared = materialize(shared, "shared-payloads")
    refers = F.when(F.col("page_id").eqNullSafe(F.col("stored")), None).otherwise(F.col("stored"))
    return rows.join(shared.drop("pages"), "payload_digest", "left").select("page_id", "url", "payload", "payload_digest", refers.alias("refers_to"))


def write_archives(captures: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write the rows of ``with_shared_payloads`` as compressed WARC files in a new folder ``path``."""
    page, digest, payload = F.col("page_id"), F.col("payload_digest"), F.col("payload")
    own = _identifier("response", page, digest)
    about = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    named = {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest), "Content-Type": "application/http; msgtype=response"}
    response = _record({"WARC-Type": "response", "WARC-Record-ID": own, **about, **named}, F.concat(http, payload))
    revisit = _record(
        {"WARC-Type": "revisit", "WARC-Record-ID": own, **about, **named, "WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": _identifier("response", F.col("refers_to"), digest)},
        http,
    )
    asked = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": _identifier("request", page, digest), "WARC-Concurrent-To": own, **about, "Content-Type": "application/http; msgtype=request"}, asked
    )
    notes = {"page-id": page, "payload-bytes": F.octet_length(payload), "refers-to-page": F.col("refers_to")}
    noted = F.concat_ws("", *(F.concat(F.lit(f"{k}: "), v.cast("string"), F.lit("\r\n")) for k, v in notes.items()))
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": _identifier("metadata", page, digest), "WARC-Concurrent-To": own, **about, "Content-Type": "application/warc-fields"}, noted
    )
    whole = F.concat_ws(END_OF_RECORD, request, F.when(F.col("refers_to").isNull(), response).otherwise(revisit), metadata)
    captures.select(whole.alias("value")).write.mode("errorifexists").option("lineSep", END_OF_RECORD).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the compressed WARC files under ``path``.

    ``payload`` is what follows the HTTP header, or the whole block of a record without one.

    The files are cut where a record may begin.  A payload that holds such a place itself
    is put together again by the record's length; compressed files are read in one piece,
    so its parts follow each other.  A record cut off by the end of its file is left out.
    """
    parts = spark.read.option("lineSep", VERSION).text(path).select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"))
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "record_type", "concurrent_to", "target_uri")]
        + [("headers", pa.map_(pa.string(), pa.string())), ("http_header", pa.string()), ("payload", pa.binary())]
    )

    def record(head: bytes, block: bytes) -> dict:
        fields = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n"))}
        known = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "concurrent_to": "WARC-Concurrent-To", "target_uri": "WARC-Target-URI"}
        header, _, payload = block.partition(b"\r\n\r\n") if fields.get("Content-Type", "").startswith("application/http") else (b"", b"", block)
        content = {"headers": list(fields.items()), "http_header": header.decode(errors="replace"), "payload": payload}
        return {n: fields.get(k) for n, k in known.items()} | content

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, wanted, held, size, source = b"", 0, [], 0, None
        for batch in batches:
            found: list[dict] = []
            for value, file in zip(batch["value"], batch["file"]):
                value, file = value.as_py(), file.as_py()
                if file != source or not held:
                    head, _, block = value.partition(b"\r\n\r\n")
                    length = [line[15:] for line in head.split(b"\r\n") if line[:15].lower() == b"content-length:"]
                    source, held, size = file, [], 0
                    if not length:
                        continue
                    wanted = int(length[0])
                else:
                    block = VERSION.encode() + value
                held.append(block)
                size += len(block)
                if size >= wanted:
                    found.append(record(head, b"".join(held)[:wanted]))
                    held = []
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    return parts.mapInArrow(records, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture, with its ``request``, ``response`` and ``metadata`` records nested.

    ``response`` holds revisits too.  Parts that an archive lacks are null.  A capture that
    was archived several times over comes back as often.
    """
    columns = [c for c in records.columns if c != "concurrent_to"]
    part = lambda *kinds: F.first(F.when(F.col("record_type").isin(*kinds), F.struct(*columns)), ignorenulls=True)
    answers = F.count(F.when(F.col("record_type").isin("response", "revisit"), 1))
    joined = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata"), answers.alias("times")
    )
    return joined.withColumn("time", F.explode(F.sequence(F.lit(1), F.greatest("times", F.lit(1))))).drop("time", "times")
