"""Groups too small, constant or empty for a test, and rows with NaN."""

import math

from burnscape.operators import prepare


def test_nan_is_not_missing(spark):
    rows = [(float(i), "a", math.nan if i == 5 else None if i == 6 else 1.0, 101, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "severity double, fire string, ppt double, fuel_model int, vegetation_type int")
    lookup = spark.createDataFrame([(1, "Tree", "x", 1)], "value int, evt_lf string, evt_name string, seq long")
    kept = {r["severity"] for r in prepare.prepare(df, lookup).collect()}
    assert 5.0 in kept and 6.0 not in kept
