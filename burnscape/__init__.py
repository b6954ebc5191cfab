"""burnscape: burn-severity and fuel-treatment analytics on Spark DataFrames.

The library joins raster layers (stored as tiles) and treatment polygons onto
grid cells and points, cleans and classifies the observations, runs rank-based
and spatial statistics, groups locations into environmental regimes, trains
random-forest risk models and measures how well a fixed treatment budget is
placed.

Subpackages:

* ``sources``   -- table readers with explicit schemas, CSV and Parquet sinks.
* ``functions`` -- Column expressions: classes, sentinels, normal distribution,
  map projection, polygon predicates.
* ``operators`` -- DataFrame -> DataFrame building blocks (ranks, quantiles,
  tests, raster sampling, polygon joins, neighbours, models, regimes).
* ``plans``     -- the end-to-end jobs, each a function of (spark, data_dir).
* ``streaming`` -- incremental scoring of newly arriving pixel files.
"""

__version__ = "0.1.0"
