"""Sentinel and non-finite values to null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODATA = -9999.0


def nullify_sentinels(df: DataFrame, sentinel: float = NODATA, columns: list[str] | None = None) -> DataFrame:
    """In double columns turn the sentinel, NaN and +-Inf into null; in integer columns the sentinel.

    Column order and every other value are kept.  The schema decides what is
    touched, so one projection covers any table.
    """
    wanted = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if wanted is not None and f.name not in wanted:
            out.append(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            bad = (c == F.lit(sentinel)) | F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
            out.append(F.when(bad, F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            out.append(F.when(c == F.lit(int(sentinel)), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)
