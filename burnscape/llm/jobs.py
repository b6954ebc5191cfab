"""The operators of this package applied to the stored tables ``documents`` and ``pages``.

Every job takes the session and the folder of the tables, works on all rows and whole
texts, and returns its full result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnscape.llm import (
    decontamination,
    language_model,
    licenses,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secrets,
    token_alignment,
    toxicity,
    warc,
)
from burnscape.session import checkpoint_dir, materialize, new_path
from burnscape.sources.tables import table_path

#: Share of the toxicity model's probability from which a document is called toxic.
TOXIC_FROM = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """A document's fold, which follows from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    """The lower-case word-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, for use as training text."""
    pages = _table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.learn_weights(pages))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, so that they can be removed or revoked."""
    docs = _table(spark, data_dir, "documents")
    models = secrets.fit_character_models(secrets.labelled_samples(docs))
    return secrets.secret_report(secrets.find_secrets(docs, models))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, and which words make it so.

    A third of the documents is held out from learning, so accuracy can be measured on it.
    """
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _fold(3) == 1
    model = toxicity.fit_toxicity(toxicity.sample_labelled(docs, labels.where(~held_out)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in the training sequences, which are stored by length."""
    path = new_path(spark, "sequences")
    packing.write_buckets(packing.as_sequences(packing.cut_documents(_table(spark, data_dir, "documents"), tokenizer_file())), path)
    stored = packing.read_buckets(spark, path).withColumn("ids_crc32", F.crc32("tokens"))
    return stored.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of three-word shingles."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, numbers and accounts of persons in every document."""
    return personal_data.personal_data_report(personal_data.find_personal_data(_table(spark, data_dir, "documents")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it is good enough to train on."""
    return quality.judge(_table(spark, data_dir, "documents")).drop("text_hash", "boilerplate_lines")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, which would spoil an evaluation."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, items).drop("text_hash")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model of the corpus.

    A seventh of the documents is held out from learning.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(7) == 2
    learned = docs.where(~held_out)
    counts = materialize(language_model.count_words(learned), "counts")
    model = language_model.fit_language_model(learned, counts)
    return language_model.score_documents(docs, model, counts).withColumn("held_out", held_out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive holds it, after writing all pages to WARC files.

    Payloads are digested from the archive's own bytes; a revisit has the digest and size
    that its records state.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/burnscape-archives-{uuid.uuid4().hex}"
    warc.write_archives(warc.with_shared_payloads(_table(spark, data_dir, "pages")), path)
    records = warc.read_archives(spark, path)
    notes = F.when(F.col("record_type") == "metadata", F.col("payload").cast("string"))
    stored = F.when(F.col("record_type") == "response", F.col("payload"))
    stated = F.regexp_replace(F.element_at("headers", "WARC-Payload-Digest"), "^sha1:", "")
    noted = {"page-id": "page_id", "payload-bytes": "stated_bytes", "refers-to-page": "refers_to"}
    slim = records.select(
        "record_id",
        "record_type",
        "concurrent_to",
        F.octet_length(stored).cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha1(stored), stated).alias("payload_digest"),
        *(F.regexp_extract(notes, rf"(?m)^{name}: ([0-9-]+)", 1).try_cast("bigint").alias(column) for name, column in noted.items()),
    )
    captures = warc.assemble_captures(slim)
    return captures.select(
        "metadata.page_id",
        F.coalesce("response.payload_bytes", "metadata.stated_bytes").alias("payload_bytes"),
        "response.payload_digest",
        "response.record_type",
        "metadata.refers_to",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document.

    Shows which tokens stand for each other, for moving a model from one vocabulary to the other.
    """
    docs = _table(spark, data_dir, "documents")
    folder = os.environ["TOKENIZER_DIR"]
    aligner = token_alignment.load_aligner(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = token_alignment.align_documents(docs, aligner)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select(*aligned.columns[:-1], digest.alias("groups_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document, so that texts can be chosen by what their licence allows."""
    return licenses.license_report(licenses.find_licenses(_table(spark, data_dir, "documents")))
