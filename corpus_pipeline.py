"""Turns raw documents into packed training sequences, one stage after another.

Every stage takes the session, the documents its predecessor kept and the folder of the
tables.  ``run`` writes each stage's result to the checkpoint folder and reads it again,
so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from burnscape.llm import decontamination, near_duplicates, packing, quality, secrets
from burnscape.llm.jobs import tokenizer_file
from burnscape.session import materialize, new_path
from burnscape.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return quality.keep_good(docs, quality.judge(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.keep_one_per_group(docs, near_duplicates.near_duplicate_groups(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.without_leaks(docs, decontamination.find_leaks(docs, items))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    models = secrets.fit_character_models(secrets.labelled_samples(docs))
    return secrets.redact(secrets.find_secrets(docs, models))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences of token ids, stored in one folder per length."""
    path = new_path(spark, "sequences")
    packing.write_buckets(packing.as_sequences(packing.cut_documents(docs, tokenizer_file())), path)
    return packing.read_buckets(spark, path)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
