"""Jobs over the observation tables: cleaning, preparation and summaries.

Every job is a function of (spark, data_dir) that reads the study tables from
``data_dir`` and returns a lazy DataFrame.  ``prepare_observations`` (3 km cells
of past fires) and ``prepare_new_fires`` (thinned pixels of held-out fires) are
the shared analysis inputs; most other jobs start from one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnscape.functions.classes import fuel_model_group as fuel_group_expr
from burnscape.functions.cleaning import nullify_sentinels as nullify
from burnscape.operators import evaluate, prepare, sampling, summaries
from burnscape.session import materialize
from burnscape.sources import tables

CELL_COLUMNS = [f.name for f in tables.FIRE_CELLS.fields]
PIXEL_COLUMNS = [f.name for f in tables.FIRE_PIXELS.fields]
PREPARED_EXTRA = ["fuel_model_group", "vegetation_type_group", "severity_class", "severity_binary"]


def prepared_cells(cells: DataFrame, lookup: DataFrame) -> DataFrame:
    out = prepare.prepare(cells, lookup)
    return out.select(*CELL_COLUMNS, *PREPARED_EXTRA)


def prepared_pixels(pixels: DataFrame, lookup: DataFrame) -> DataFrame:
    out = prepare.prepare(pixels, lookup)
    return out.select(*PIXEL_COLUMNS, *PREPARED_EXTRA)


def prepare_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell table trimmed per fire, classified and complete: the analysis input."""
    return prepared_cells(tables.fire_cells(spark, data_dir), tables.vegetation_lookup(spark, data_dir))


def prepare_observations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, trimmed and dropped per fire for the cell table."""
    return prepare.prepare_report(tables.fire_cells(spark, data_dir), tables.vegetation_lookup(spark, data_dir))


def prepare_new_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel table of the held-out fires with the same trim, classes and completeness rule."""
    return prepared_pixels(tables.fire_pixels(spark, data_dir), tables.vegetation_lookup(spark, data_dir))


def prepare_new_fires_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.prepare_report(tables.fire_pixels(spark, data_dir), tables.vegetation_lookup(spark, data_dir))


def stored_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared cell table, computed once and stored for jobs that read it several times."""
    return materialize(prepare_observations(spark, data_dir), "prepared-cells")


def stored_new_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared pixel table, computed once and stored."""
    return materialize(prepare_new_fires(spark, data_dir), "prepared-pixels")


def nullify_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell table with -9999, NaN and infinities turned into nulls."""
    return nullify(tables.fire_cells(spark, data_dir))


def fuel_model_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named fuel type of every cell row."""
    cells = tables.fire_cells(spark, data_dir)
    return cells.select("cell_id", "fuel_model", fuel_group_expr("fuel_model").alias("fuel_model_group"))


def lookup_vegetation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life form of every cell row's vegetation code (latest lookup row wins)."""
    cells = tables.fire_cells(spark, data_dir).select("cell_id", "vegetation_type")
    return prepare.add_life_form(cells, tables.vegetation_lookup(spark, data_dir))


def observations_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and pixels stacked by column name and tagged with their source."""
    cells = tables.fire_cells(spark, data_dir).withColumnRenamed("cell_id", "id").withColumn("source", F.lit("cells"))
    pixels = tables.fire_pixels(spark, data_dir).withColumnRenamed("pixel_id", "id").withColumn("source", F.lit("pixels"))
    cols = ["source", "id"] + [c for c in CELL_COLUMNS if c != "cell_id"]
    return cells.unionByName(pixels, allowMissingColumns=True).select(*cols)


def severity_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per fire and severity class of the prepared cells."""
    prepared = prepare_observations(spark, data_dir)
    return summaries.composition(prepared, "fire", "severity_class").select("fire", "severity_class", "n", "share")


def fire_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean longitude and latitude of every fire's cells."""
    return summaries.group_centroids(tables.fire_cells(spark, data_dir))


def fire_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median severity of every fire over the untrimmed cells."""
    return summaries.group_medians(tables.fire_cells(spark, data_dir))


def severity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fire severity densities in bins 25 wide."""
    return summaries.histogram_density(tables.fire_cells(spark, data_dir))


def canopy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per canopy-cover value within each fire."""
    return summaries.category_counts(tables.fire_cells(spark, data_dir), "fire", "canopy_cover")


def fire_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity quartiles, whiskers and outliers per fire on the prepared cells."""
    return summaries.boxplot_stats(stored_observations(spark, data_dir))


def fuel_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each fuel group within each fire on the prepared cells."""
    prepared = prepare_observations(spark, data_dir)
    return summaries.composition(prepared, "fire", "fuel_model_group").select("fire", "fuel_model_group", "n", "share")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 444) -> DataFrame:
    """Exactly 80% of prepared cells for training, the rest for testing."""
    split = sampling.train_test_split(stored_observations(spark, data_dir), "cell_id", 0.8, seed)
    return split.select("cell_id", "split")


def assign_folds(spark: SparkSession, data_dir: str, seed: int = 444) -> DataFrame:
    """Five folds stratified by severity class."""
    folds = sampling.assign_folds(stored_observations(spark, data_dir), "cell_id", "severity_class", 5, seed)
    return folds.select("cell_id", "severity_class", "fold")


def balanced_sample(spark: SparkSession, data_dir: str, seed: int = 444) -> DataFrame:
    """Equal draws with replacement from every severity class."""
    return sampling.balanced_sample(stored_observations(spark, data_dir), "cell_id", "severity_class", seed)


def treatment_efficiency_vpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe share hit by actual treatment versus the same budget on the driest pixels."""
    pixels = stored_new_fires(spark, data_dir)
    return evaluate.treatment_efficiency(pixels, "vpdmax", "pixel_id", method="ranked")


def roc_curve_vpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitivity and specificity of VPD as a severe-fire score at every threshold."""
    return evaluate.roc_curve(prepare_new_fires(spark, data_dir), "vpdmax")


def roc_auc_vpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of VPD as a severe-fire score per held-out fire and pooled."""
    return evaluate.roc_auc(stored_new_fires(spark, data_dir), "vpdmax")


def observations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, different values, gaps and smallest class of every column of the cell and pixel tables."""
    numbers = [
        "severity", "ppt", "tmax", "vpdmax", "fuel_model", "vegetation_type", "canopy_cover",
        "slope_deg", "aspect_deg", "elevation_m", "treated", "x", "y",
    ]
    return summaries.column_summary(observations_union(spark, data_dir), "source", ["cells", "pixels"], numbers, ["fire"])
