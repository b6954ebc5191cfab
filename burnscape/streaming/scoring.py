"""Score pixel files with a fitted risk forest as they land in a folder.

Each micro-batch holds the rows of the files that arrived since the last one.
It is prepared with the same rules as the batch job (per-fire 1% / 99% trim,
classes, completeness), so a file should hold whole fires: the trim is a
statistic of the fire, and a fire split across batches is trimmed per batch.
The scored rows are appended to ``sink_dir`` as Parquet with their batch's number; the
query's progress lives in ``checkpoint_location`` (a shared folder on a cluster).  A
restart may write the last batch again, so read the rows with ``read_scored``, which
returns each pixel of a batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burnscape.operators.binned_forests import BinnedForest
from burnscape.operators.forests import Ensemble
from burnscape.plans.observations import prepared_pixels
from burnscape.plans.risk import outcome_flags, score
from burnscape.sources import tables

SCORED_COLUMNS = [
    "pixel_id", "fire", "severity_binary", "treated", "pred_prob", "pred_class",
    "mismatch", "correct", "model_helpful", "model_worse", "case", "case_type",
]


def read_scored(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The scored pixels under ``sink_dir``, without rows that a restart wrote twice."""
    return spark.read.parquet(sink_dir).dropDuplicates(["batch_id", "pixel_id"])


def score_arriving_pixels(
    spark: SparkSession,
    source_dir: str,
    lookup: DataFrame,
    model: BinnedForest | Ensemble,
    sink_dir: str,
    checkpoint_location: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the scoring query; with ``available_now`` it processes what is there and stops."""
    reader = spark.readStream.schema(tables.FIRE_PIXELS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arriving = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored = outcome_flags(score(model, prepared_pixels(batch, lookup)))
        scored.select(*SCORED_COLUMNS, F.lit(batch_id).alias("batch_id")).write.mode("append").parquet(sink_dir)

    writer = arriving.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
