"""Regime summaries on small tables built here."""

import pytest

from burnscape.plans import regimes


def test_confusion_includes_zero_cells(spark):
    rows = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 2.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    out = {(r.actual, r.predicted): r for r in regimes.confusion(df).collect()}
    assert len(out) == 9
    assert out[(2, 0)].n == 0
    assert out[(0, 0)].recall == pytest.approx(0.5)
    assert out[(1, 1)].recall == pytest.approx(1.0)
    assert out[(0, 0)].accuracy == pytest.approx(4 / 5)


def test_treatments_ordered_and_deduplicated(spark):
    rows = [(1, "burn", "Forest", 2), (1, "thin", "Forest", 1), (1, "thin", "Forest", 1), (2, "graze", "Grass", 1)]
    rec = spark.createDataFrame(rows, "cluster int, treatment string, family string, position int")
    out = {r.cluster: r for r in regimes.treatments_by_regime(rec).collect()}
    assert out[1].treatments == ["thin", "burn"]
    assert out[2].family == "Grass"


def _regimes(spark):
    rows = [
        # cluster, fuel, life form, then the five profiled numbers
        (1, "Grass", "Tree", 20.0), (1, "Grass", "Tree", 22.0), (1, "Shrub", "Herb", 30.0), (1, "Grass", "Tree", 24.0),
        (2, "Shrub", "Tree", 40.0), (2, "Grass", "Tree", 50.0), (3, "Shrub", "Tree", 67.0),
    ]
    numbers = [c for c in regimes.PROFILE_MEDIANS if c != "vpdmax"]
    schema = "cluster int, fuel_model_group string, vegetation_type_group string, vpdmax double, " + ", ".join(f"{c} double" for c in numbers)
    return spark.createDataFrame([(*r, *[100.0] * len(numbers)) for r in rows], schema)


def test_profile_has_medians_and_shares_with_zeros(spark):
    out = {(r.cluster, r.family, r.category): (r.n, r.value) for r in regimes.profile(_regimes(spark)).collect()}
    assert len(out) == 3 * (len(regimes.PROFILE_MEDIANS) + 4)
    assert out[1, "median", "vpdmax"] == (4, 23.0)
    assert out[1, "fuel", "Grass"] == (4, 0.75)
    assert out[2, "vegetation", "Herb"] == (2, 0.0)


def test_report_scales_each_variable(spark):
    rec = spark.createDataFrame([(1, "thin", "Forest", 1)], "cluster int, treatment string, family string, position int")
    out = regimes.report(regimes.profile(_regimes(spark)), rec).toPandas()
    vpd = out[out.variable == "vpdmax"].set_index("cluster")
    assert vpd.scaled.to_dict() == pytest.approx({1: 0.0, 2: 0.5, 3: 1.0})
    assert out[out.variable == "elevation m"].scaled.isna().all()
    assert set(out[out.cluster == 1].family) == {"Forest"}
    places = out.drop_duplicates("variable").set_index("variable").position
    assert sorted(places) == list(range(1, 10)) and places["fuel: Shrub"] < places["fuel: Grass"]


def test_composition_ranks_categories_within_family(spark):
    out = regimes.composition_long(regimes.profile(_regimes(spark))).toPandas()
    assert len(out) == 3 * 4
    ranks = out.drop_duplicates(["family", "category"]).set_index("category").category_rank.to_dict()
    assert ranks == {"Shrub": 1, "Grass": 2, "Tree": 1, "Herb": 2}
