"""Jobs over whole rasters: burnt openings, forest that cannot reseed itself, fire weather, risk and treatment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnscape.functions import polygons as poly
from burnscape.functions.classes import SEVERE_THRESHOLD, SEVERITY_CLASSES, fuel_model_group
from burnscape.functions.projection import from_albers
from burnscape.operators import polygon_joins, raster
from burnscape.operators.neighbors import euclidean, grid_knn
from burnscape.operators.patches import high_patches
from burnscape.operators.prepare import add_life_form
from burnscape.plans.datasets import CELL_SIZE, CLIMATE_LAYERS, fire_months, ignition_date
from burnscape.plans.risk import RISK_FEATURES, fitted_risk_model, score
from burnscape.session import materialize
from burnscape.sources import tables


def high_severity_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected patches of high burn severity with their area, per severity raster."""
    moderate_up_to = SEVERITY_CLASSES[-1][1]
    return high_patches(tables.raster_catalog(spark, data_dir), tables.raster_tiles(spark, data_dir), moderate_up_to)


def latest_climate(catalog: DataFrame) -> tuple[str, dict[str, str]] | None:
    """The last month that has every climate layer, and its raster of each layer."""
    months = (
        catalog.where(F.col("layer").isin(CLIMATE_LAYERS) & F.col("yyyymm").isNotNull())
        .groupBy("yyyymm")
        .pivot("layer", CLIMATE_LAYERS)
        .agg(F.min("raster_id"))
        .dropna()
    )
    last = months.orderBy(F.desc("yyyymm")).first()
    return last and (last.yyyymm, {layer: last[layer] for layer in CLIMATE_LAYERS})


def landscape_conditions(catalog: DataFrame, tiles: DataFrame, elevation_raster: str = "lf_elevation_m") -> DataFrame:
    """How many pixels of each grid cell share the same elevation and latest climate.

    Pixels without all three climate values are left out.  Elevations are whole metres and
    climate pixels are large, so this is far smaller than the pixels themselves.
    """
    elevation = catalog.where(F.col("raster_id") == elevation_raster)
    pixels = raster.raster_to_points(elevation, tiles, "elevation_m", "elevation_m")
    month, rasters = latest_climate(catalog) or (None, dict.fromkeys(CLIMATE_LAYERS, ""))
    lon, lat = from_albers(F.col("x"), F.col("y"))
    corner = elevation.select("raster_id", *raster.extent_cols()).select("raster_id", "xmin", "ymin")
    placed = pixels.join(F.broadcast(corner), "raster_id").select(
        F.floor((F.col("x") - F.col("xmin")) / CELL_SIZE).cast("int").alias("ix"),
        F.floor((F.col("y") - F.col("ymin")) / CELL_SIZE).cast("int").alias("iy"),
        "elevation_m",
        lon.alias("lon"),
        lat.alias("lat"),
    )
    for layer in CLIMATE_LAYERS:
        placed = raster.sample_raster(placed, "lon", "lat", rasters[layer], layer, catalog, tiles)
    counted = placed.dropna(subset=CLIMATE_LAYERS).groupBy("ix", "iy", *RISK_FEATURES).agg(F.count("*").alias("pixels"))
    return counted.withColumn("yyyymm", F.lit(month).cast("string"))


def landscape_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean severe-fire risk and share of high-risk pixels per 3 km cell of the landscape."""
    conditions = materialize(
        landscape_conditions(tables.raster_catalog(spark, data_dir), tables.raster_tiles(spark, data_dir)), "conditions"
    )
    scored = score(fitted_risk_model(spark, data_dir)[0], conditions)
    pixels = F.sum("pixels")
    return scored.groupBy("ix", "iy", "yyyymm").agg(
        pixels.alias("pixels"),
        (F.sum(F.col("pixels") * F.col("pred_prob")) / pixels).alias("mean_risk"),
        (F.sum(F.col("pixels") * F.col("pred_class")) / pixels).alias("high_risk_share"),
    )


def outcomes_by_fuel(catalog: DataFrame, tiles: DataFrame, polygons: DataFrame, bucket_size: float = 1000.0) -> DataFrame:
    """Burn severity per fuel group and treatment finished before the fire, beside untreated ground.

    One left join finds each pixel's treatments and keeps the pixels that have none, so
    only treated pixels are moved again, to count overlapping polygons of a type once.
    """
    midnight = F.try_to_timestamp(F.concat(ignition_date(), F.lit("+0000")), F.lit("yyyyMMddZ"))
    burnt = catalog.where("layer = 'severity'").select("raster_id", midnight.alias("ignited")).dropna()
    pixels = raster.raster_to_points(catalog, tiles).join(burnt, "raster_id")
    pixels = raster.sample_raster(pixels, "x", "y", "lf_fuel_model", "fuel_model", catalog, tiles).select(
        "raster_id", "row", "col", "x", "y", "severity", "ignited",
        fuel_model_group(F.col("fuel_model").cast("int")).alias("fuel_model_group"),
        F.floor(F.col("x") / bucket_size).alias("bx"),
        F.floor(F.col("y") / bucket_size).alias("by"),
    )
    kind = F.lower(F.trim(F.regexp_replace("treatment_type", r"\s+", " ")))
    done = polygons.where("completed_at is not null").select("feature_id", "completed_at", F.nullif(kind, F.lit("")).alias("treatment_type"))
    areas = polygon_joins.polygon_buckets(polygon_joins.prepared_polygons(polygons), bucket_size).join(done, "feature_id")
    areas = areas.withColumnsRenamed({"bx": "p_bx", "by": "p_by"})
    treats = (
        (F.col("bx") == F.col("p_bx"))
        & (F.col("by") == F.col("p_by"))
        & (F.col("completed_at") < F.col("ignited"))
        & F.col("x").between(F.col("p_xmin"), F.col("p_xmax"))
        & F.col("y").between(F.col("p_ymin"), F.col("p_ymax"))
        & poly.contains_point(F.col("p_edges"), F.col("x"), F.col("y"))
    )
    met = pixels.join(areas, treats, "left").select(
        "raster_id", "row", "col", "severity", "fuel_model_group", "treatment_type",
        F.col("feature_id").isNotNull().cast("int").alias("treated"),
    )
    once = met.where("treated = 1").dropDuplicates(["raster_id", "row", "col", "treatment_type"])
    return (
        met.where("treated = 0")
        .union(once)
        .groupBy("fuel_model_group", "treated", "treatment_type")
        .agg(
            F.count("*").alias("pixels"),
            F.avg("severity").alias("mean_severity"),
            F.avg((F.col("severity") > SEVERE_THRESHOLD).cast("int")).alias("severe_share"),
        )
    )


def treatment_outcomes_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burn severity of ground treated before the fire, by fuel group and kind of treatment."""
    return outcomes_by_fuel(
        tables.raster_catalog(spark, data_dir),
        tables.raster_tiles(spark, data_dir),
        tables.treatment_polygons(spark, data_dir),
    )


def reseeding(catalog: DataFrame, tiles: DataFrame, lookup: DataFrame, reach: float = 120.0) -> DataFrame:
    """Per fire, severely burnt forest and the part farther than ``reach`` metres from surviving forest."""
    pixels = raster.raster_to_points(catalog, tiles)
    vegetation = catalog.where("raster_id = 'lf_vegetation_type'").withColumn("name", F.lit("vegetation_type"))
    covered = add_life_form(raster.sample_layers(pixels, "x", "y", vegetation, ["vegetation_type"], tiles, cast="int"), lookup)
    size = raster.valid_catalog(catalog).select("raster_id", "pixel_w", "pixel_h", (F.col("pixel_w") * F.col("pixel_h") / 10000).alias("_ha")).distinct()
    burnt = F.col("severity") > SEVERITY_CLASSES[-1][1]
    forest = covered.where(F.lower(F.trim("vegetation_type_group")) == "tree").join(size, "raster_id").select(
        "raster_id", "fire", "_ha", burnt.alias("_burnt"), (~burnt).alias("_seeds"),
        (F.col("row").cast("long") * (1 << 31) + F.col("col")).alias("pixel"),
        # Counted from the corner, so that distances along rows and columns are exact.
        (F.col("col") * F.col("pixel_w")).alias("east"), (F.col("row") * F.col("pixel_h")).alias("south"),
    )
    forest = materialize(forest, "forest")
    place = ["east", "south"]
    nearest = grid_knn(forest, ["raster_id"], "pixel", place, 1, euclidean(place), query_col="_burnt", candidate_col="_seeds")
    lost = forest.where("_burnt").join(nearest.select("raster_id", "pixel", "distance"), ["raster_id", "pixel"], "left")
    beyond = F.col("distance").isNull() | (F.col("distance") > reach)
    return lost.groupBy("raster_id", "fire").agg(
        (F.count("*") * F.first("_ha")).alias("burnt_ha"),
        (F.count_if(beyond) * F.first("_ha")).alias("beyond_ha"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def forest_beyond_seed_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severely burnt forest too far from surviving trees to reseed itself, to plan replanting."""
    return reseeding(
        tables.raster_catalog(spark, data_dir), tables.raster_tiles(spark, data_dir), tables.vegetation_lookup(spark, data_dir)
    )


def climate_anomalies(catalog: DataFrame, tiles: DataFrame) -> DataFrame:
    """Climate of each fire's ignition month against the same calendar month of the other years."""
    fires = fire_months(catalog).select("raster_id", "fire", F.col("ignition_month").alias("month")).dropDuplicates(["raster_id"])
    layers = catalog.where(F.col("layer").isin(CLIMATE_LAYERS)).withColumns({"name": F.col("layer"), "stored_month": F.col("yyyymm")})
    stored = layers.select("stored_month").distinct()
    asked = fires.join(stored, F.substring("month", 5, 2) == F.substring("stored_month", 5, 2)).select("raster_id", "stored_month")
    lon, lat = from_albers(F.col("cx"), F.col("cy"))
    # Cells are few beside pixels, so each meets its month of every year.
    cells = raster.make_grid(catalog, CELL_SIZE).select("raster_id", lon.alias("lon"), lat.alias("lat")).join(asked, "raster_id")
    sampled = raster.sample_layers(cells, "lon", "lat", layers, CLIMATE_LAYERS, tiles, by=["stored_month"])
    means = sampled.groupBy("raster_id", "stored_month").agg(*[F.avg(c).alias(c) for c in CLIMATE_LAYERS])
    values = means.unpivot(["raster_id", "stored_month"], CLIMATE_LAYERS, "variable", "_v").dropna(subset=["_v"])
    rows = fires.withColumn("variable", F.explode(F.array(*[F.lit(c) for c in CLIMATE_LAYERS])))
    own = F.col("stored_month") == F.col("month")
    other = F.when(~own, F.col("_v"))
    years = rows.join(values, ["raster_id", "variable"], "left").groupBy("raster_id", "fire", "variable", "month").agg(
        F.max(F.when(own, F.col("_v"))).alias("value"),
        F.count(other).alias("years"),
        F.avg(other).alias("normal"),
        F.when(F.min(other) < F.max(other), F.stddev_samp(other)).alias("_spread"),
        F.collect_list(other).alias("_others"),
    )
    anomaly = F.col("value") - F.col("normal")
    greater = F.size(F.filter("_others", lambda v: v > F.col("value")))
    return years.select(
        "raster_id", "fire", "variable", "month", "value", "years", "normal", anomaly.alias("anomaly"),
        (anomaly / F.col("_spread")).alias("z_score"), F.when(F.col("value").isNotNull(), greater + 1).alias("rank"),
    )


def fire_climate_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusually hot, dry or wet each fire's ignition month was."""
    return climate_anomalies(tables.raster_catalog(spark, data_dir), tables.raster_tiles(spark, data_dir))
