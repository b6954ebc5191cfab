"""Jobs write the tables they promise, and stored results follow the input files."""

import pytest
from pyspark.sql import functions as F

from burnscape.operators import summaries
from burnscape.plans import datasets, observations, regimes
from burnscape.sources import tables


def test_replaced_table_gives_new_results(spark, data_root, tmp_path):
    source, copy = str(data_root / "sf0.001"), str(tmp_path)
    for name in ("fire_cells", "fire_pixels", "vegetation_lookup"):
        spark.read.parquet(tables.table_path(source, name)).write.parquet(tables.table_path(copy, name))
    before = regimes.regime_rows(spark, copy)
    assert regimes.regime_rows(spark, copy) is before
    largest = before.groupBy("fire").count().orderBy(F.desc("count")).first().fire
    cells = spark.read.parquet(tables.table_path(source, "fire_cells")).where(F.col("fire") != largest)
    cells.write.mode("overwrite").parquet(tables.table_path(copy, "fire_cells"))
    after = regimes.regime_rows(spark, copy)
    assert before.where(F.col("fire") == largest).count() > 0
    assert after.where(F.col("fire") == largest).count() == 0


@pytest.mark.parametrize("name", ["grid_dataset", "pixel_dataset"])
def test_built_tables_survive_their_csv_files(spark, data_root, name):
    source = str(data_root / "sf0.001")
    stored = getattr(datasets, f"stored_{name}")(spark, source)
    built = getattr(datasets, f"build_{name}")(spark, source)
    assert stored.schema.simpleString() == built.schema.simpleString()
    assert stored.count() == built.count() > 0
    assert stored.exceptAll(built).count() == 0
    header = spark.read.text(stored.inputFiles()[0]).first().value
    assert header.split(",") == built.columns


def test_report_adds_up_to_the_prepared_rows(spark, data_root):
    source = str(data_root / "sf0.001")
    report = {r.fire: r for r in observations.prepare_observations_report(spark, source).collect()}
    kept = {r.fire: r["count"] for r in observations.stored_observations(spark, source).groupBy("fire").count().collect()}
    assert all(r.rows_in == r.rows_trimmed + r.rows_dropped + r.rows_out for r in report.values())
    assert {f: r.rows_out for f, r in report.items() if r.rows_out} == kept


def test_summary_of_columns(spark):
    values = [("cells", 1.0, "a"), ("cells", 1.0, "a"), ("cells", 3.5, "b"), ("cells", -9999.0, None), ("cells", None, "b"), ("cells", float("nan"), "b"), ("cells", float("-inf"), "b")]
    table = spark.createDataFrame(values, "source string, v double, fire string")
    rows = {(r.source, r.variable): tuple(r)[2:] for r in summaries.column_summary(table, "source", ["cells", "pixels"], ["v"], ["fire"]).collect()}
    assert rows == {
        ("cells", "v"): (7, 1, 3, 2, 1.0, 3.5, 1),
        ("cells", "fire"): (7, 1, 0, 2, None, None, 2),
        ("pixels", "v"): (0, 0, 0, 0, None, None, None),
        ("pixels", "fire"): (0, 0, 0, 0, None, None, None),
    }
