"""Take in cells of new fires as their files arrive: each cell once, unusable ones set aside.

A cell that arrives again, however much later, is a copy and is left out; the query's state
holds the ids seen so far.  Cells go to ``sink_dir`` with all their columns, in one folder per
``status``: ``accepted``, or ``quarantined`` with the ``reason``.  Spark's file sink logs each
finished batch, so a restart adds no cell twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from burnscape.functions.cleaning import NODATA
from burnscape.session import new_path
from burnscape.sources import tables

#: Every column that a cell needs, in the order in which a reason names them.
NEEDED = [
    "severity", "ppt", "tmax", "vpdmax", "fuel_model", "vegetation_type", "canopy_cover",
    "slope_deg", "aspect_deg", "elevation_m", "treated", "fire", "x", "y",
]


def unusable(field: T.StructField) -> Column:
    """Whether a value is null, the sentinel, NaN or infinite."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return value.isNull()
    number = value.cast("double")
    return value.isNull() | F.isnan(number) | number.isin(NODATA, float("inf"), float("-inf"))


def checked_cells(cells: DataFrame) -> DataFrame:
    """``cells`` with their ``status`` and the unusable columns as the ``reason``, null if there are none."""
    named = F.concat_ws(",", *[F.when(unusable(cells.schema[c]), F.lit(c)) for c in NEEDED])
    reason = F.nullif(named, F.lit(""))
    return cells.withColumns({"reason": reason, "status": F.when(reason.isNull(), "accepted").otherwise("quarantined")})


def take_in_cells(
    spark: SparkSession, source: str, sink_dir: str, checkpoint_location: str, available_now: bool = False
) -> StreamingQuery:
    """Start the intake of cell files under ``source``; with ``available_now`` it takes what is there and stops."""
    arriving = spark.readStream.schema(tables.FIRE_CELLS).parquet(source)
    once = checked_cells(arriving.dropDuplicates(["cell_id"]))
    writer = once.writeStream.format("parquet").partitionBy("status").option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)


def ingest_new_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the cell table once, accepted or set aside with the reason."""
    folder = new_path(spark, "intake")
    # A pattern, since a stream takes a plain path for a folder and a table may be one file.
    source = f"{data_dir}/{{fire_cells.parquet}}"
    take_in_cells(spark, source, f"{folder}/cells", f"{folder}/progress", available_now=True).awaitTermination()
    return spark.read.parquet(f"{folder}/cells").select("cell_id", "fire", "severity", "status", "reason")
