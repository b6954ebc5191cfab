"""Environmental regimes: find them per fire, describe them, test them, predict them.

``discover_regimes`` runs, per fire and in one plan for all fires: cleaning
(sentinels and non-finite numbers to null, incomplete rows dropped, fires under
ten cells dropped), Gower ten-nearest-neighbour search over maximum
temperature, canopy cover, elevation, fuel group and life form, a 2-D
neighbour embedding of that graph, and density clusters of the embedding with
minimum size max(5, 5% of the fire).  Labels are attached to cells by key.
Cluster 0 is noise.  Cluster numbers are local to each fire; the summaries
below pool them by number and take ``by=`` to keep fires
apart.

The regime table is computed once per session and data folder and stored
under the checkpoint folder; every job here reads it.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burnscape.operators import density, embedding, evaluate, forests, sampling, stats, summaries
from burnscape.operators.ranks import exact_quantiles
from burnscape.operators.evaluate import within_budget
from burnscape.plans.observations import stored_new_fires
from burnscape.plans.risk import risk_model_new_fires
from burnscape.plans.spatial import GOWER_CATEGORICAL, GOWER_NUMERIC, regime_features, stored_gower_graph
from burnscape.session import materialize
from burnscape.sources import tables

SEED = 444

# Predictors of the regime classifier: seven numbers and two labels.
CLASSIFIER_NUMERIC = ["elevation_m", "canopy_cover", "slope_deg", "vpdmax", "tmax", "ppt", "aspect_deg"]
CLASSIFIER_CATEGORICAL = ["fuel_model_group", "vegetation_type_group"]
CLASSIFIER_TREES = 500
CLASSIFIER_FEATURES_PER_SPLIT = "3"
BALANCED_DRAWS = 20
# Feature-subset sizes compared by cross-validation, and the forest size used while comparing.
TUNING_SUBSETS = ["2", "5", "9"]
TUNING_TREES = 100
# Folds whose forests are fitted at the same time.
SIDE_BY_SIDE = 8

PROFILE_MEDIANS = ["elevation_m", "vpdmax", "canopy_cover", "slope_deg", "severity"]
PROFILE_SHARES = {"fuel": "fuel_model_group", "vegetation": "vegetation_type_group"}

_STORED: dict[tuple[str, str, str], DataFrame] = {}
_CLASSIFIERS: dict[tuple[str, str], tuple[forests.Ensemble, DataFrame]] = {}


def _once(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    key = (spark.sparkContext.applicationId, tables.data_version(spark, data_dir), name)
    if key not in _STORED:
        _STORED[key] = materialize(build(), name)
    return _STORED[key]


def regime_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prepared cells that enter regime discovery (stored once)."""
    return _once(spark, data_dir, "regime-rows", lambda: regime_features(spark, data_dir))


def _scaled(rows: DataFrame) -> DataFrame:
    rng = rows.groupBy("fire").agg(*[F.min(v).alias(f"_lo_{v}") for v in GOWER_NUMERIC], *[F.max(v).alias(f"_hi_{v}") for v in GOWER_NUMERIC])
    cols = []
    for v in GOWER_NUMERIC:
        lo, hi = F.col(f"_lo_{v}"), F.col(f"_hi_{v}")
        cols.append(F.when(hi > lo, (F.col(v) - lo) / (hi - lo)).otherwise(F.lit(0.0)).cast("double").alias(v))
    return rows.join(rng, on="fire").select("fire", "cell_id", *cols, *GOWER_CATEGORICAL)


def gower_graph(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per fire, the min(k, n-1) Gower-nearest cells of every cell (stored once, shared with ``gower_knn``)."""
    return stored_gower_graph(spark, data_dir, k)


def neighbor_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """(fire, cell_id, emb_x, emb_y): 2-D neighbour embedding of each fire's Gower graph."""

    def build():
        graph = gower_graph(spark, data_dir)
        init = embedding.spread_init(_scaled(regime_rows(spark, data_dir)), "fire", "cell_id", ["tmax", "elevation_m"])
        return embedding.layout(graph, init, "fire", "cell_id", "neighbor_id", seed=SEED)

    return _once(spark, data_dir, "regime-embedding", build)


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(fire, cell_id, cluster): density clusters of each fire's embedding, 0 for noise."""

    def build():
        emb = neighbor_embedding(spark, data_dir)
        return density.density_clusters(emb, "fire", "cell_id", "emb_x", "emb_y", min_fraction=0.05, min_points=5)

    return _once(spark, data_dir, "regime-clusters", build)


def discover_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned cell with its fire-local regime label and embedding coordinates."""

    def build():
        rows = regime_rows(spark, data_dir)
        labels = density_clusters(spark, data_dir)
        emb = neighbor_embedding(spark, data_dir)
        return rows.join(labels, on=["fire", "cell_id"], how="inner").join(emb, on=["fire", "cell_id"], how="inner")

    return _once(spark, data_dir, "regimes", build)


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def group_medians(rows: DataFrame, by: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """(by..., variable, value): exact median of each variable per group."""
    stacked = F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables]))
    long = rows.select(*by, stacked.alias("m")).select(*by, "m.*")
    return exact_quantiles(long, "value", [0.5], names=["value"], by=[*by, "variable"]).select(*by, "variable", "value")


def profile(regimes: DataFrame, by: str | Sequence[str] = "cluster") -> DataFrame:
    """Per group, its size n and one row per (family, category) with a value.

    Family 'median' holds the medians of five variables.  The families 'fuel' and
    'vegetation' hold the share of each category that occurs anywhere in the rows, zero
    where the group has none.
    """
    keys = _keys(by)
    sizes = regimes.groupBy(*keys).agg(F.count("*").alias("n"))
    parts = group_medians(regimes, keys, PROFILE_MEDIANS).select(*keys, F.lit("median").alias("family"), F.col("variable").alias("category"), "value")
    kinds = F.explode(F.array(*[F.struct(F.lit(f).alias("family"), F.col(c).alias("category")) for f, c in PROFILE_SHARES.items()]))
    counts = regimes.select(*keys, kinds.alias("k")).select(*keys, "k.*").groupBy(*keys, "family", "category").agg(F.count("*").alias("_rows"))
    # One row per group and category name, both of which are few.
    every = sizes.crossJoin(counts.select("family", "category").distinct())
    share = F.coalesce(F.col("_rows"), F.lit(0)) / F.col("n")
    shares = every.join(counts, [*keys, "family", "category"], "left").select(*keys, "family", "category", share.alias("value"))
    return sizes.join(parts.unionByName(shares), keys).select(*keys, "n", "family", "category", "value")


def regime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regime number (pooled over fires): count, medians, fuel and life-form shares, in long form."""
    return profile(discover_regimes(spark, data_dir), "cluster")


def regime_summary_by_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share and median climate, canopy and elevation of each fire's own regimes."""
    cells = discover_regimes(spark, data_dir)
    sizes = cells.groupBy("fire", "cluster").agg(F.count("*").alias("n"))
    medians = group_medians(cells, ["fire", "cluster"], GOWER_NUMERIC).groupBy("fire", "cluster").pivot("variable", GOWER_NUMERIC).agg(F.first("value"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("fire"))
    return sizes.withColumn("share", share).join(medians, ["fire", "cluster"]).select("fire", "cluster", "n", "share", *GOWER_NUMERIC)


def regime_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity quartiles, whiskers and outliers per fire and regime."""
    return summaries.boxplot_stats(discover_regimes(spark, data_dir), "severity", ["fire", "cluster"])


def regime_fuel_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of fuel group and regime number, empty cells included."""
    return stats.chi_square_independence(discover_regimes(spark, data_dir), "fuel_model_group", "cluster")


def anova_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way analysis of variance of severity across regime numbers."""
    return stats.anova_oneway(discover_regimes(spark, data_dir), "severity", "cluster")


def treatments_by_regime(recommendations: DataFrame) -> DataFrame:
    """One row per regime: treatments in recommendation order and the environment family."""
    rec = recommendations.dropDuplicates(["cluster", "position"])
    return rec.groupBy("cluster").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "treatment"))), lambda s: s["treatment"]).alias("treatments"),
        F.min_by("family", "position").alias("family"),
    )


def recommend_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled cell with its regime's recommended treatments and environment family.

    Regimes without recommendations (noise, or numbers the table does not
    list) keep their cells with null treatments.
    """
    regimes = discover_regimes(spark, data_dir).select("fire", "cell_id", "cluster")
    rec = treatments_by_regime(tables.regime_treatments(spark, data_dir))
    return regimes.join(rec, on="cluster", how="left").select("fire", "cell_id", "cluster", "treatments", "family")


def report(prof: DataFrame, recommendations: DataFrame) -> DataFrame:
    """The profile for readers: labelled, rounded to 2, scaled 0..1 per variable, with treatments.

    ``position`` orders the variables: medians first, then each family's categories by
    their mean share, largest first.
    """
    median = F.col("family") == "median"
    long = prof.withColumn("value", F.round("value", 2)).withColumn(
        "variable", F.when(median, F.translate("category", "_", " ")).otherwise(F.concat_ws(": ", "family", "category"))
    )
    per_variable = long.groupBy("variable", "family").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"), F.avg("value").alias("_mean"))
    # One row per variable, a few dozen at most.
    order = Window.orderBy((F.col("family") != "median"), "family", F.when(F.col("family") != "median", -F.col("_mean")), "variable")
    per_variable = per_variable.withColumn("position", F.row_number().over(order)).drop("family")
    scaled = F.try_divide(F.col("value") - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    out = long.drop("family").join(per_variable, "variable").withColumn("scaled", scaled)
    out = out.join(treatments_by_regime(recommendations), on="cluster", how="left")
    return out.select("cluster", "position", "variable", "value", "scaled", "treatments", "family")


def regime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime profile as a rounded, relabelled, per-variable scaled table with treatments."""
    prof = regime_profile(spark, data_dir)
    return report(prof, tables.regime_treatments(spark, data_dir)).orderBy("position", "cluster")


def classifier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled cells with every predictor present, split exactly 80/20 (stored once)."""

    def build():
        rows = discover_regimes(spark, data_dir).dropna(how="any", subset=CLASSIFIER_NUMERIC + CLASSIFIER_CATEGORICAL)
        rows = rows.select("fire", "cell_id", F.col("cluster").cast("double").alias("label"), *CLASSIFIER_NUMERIC, *CLASSIFIER_CATEGORICAL)
        return sampling.train_test_split(rows, "cell_id", 0.8, SEED)

    return _once(spark, data_dir, "regime-classifier-rows", build)


def confusion(scored: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """(actual, predicted, n) over every pair of seen classes, zeros included, with recall and accuracy."""
    s = scored.select(F.col(label_col).cast("int").alias("actual"), F.col(pred_col).cast("int").alias("predicted"))
    counts = s.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    classes = s.select(F.col("actual").alias("c")).union(s.select(F.col("predicted").alias("c"))).distinct()
    grid = classes.select(F.col("c").alias("actual")).crossJoin(classes.select(F.col("c").alias("predicted")))
    full = grid.join(counts, on=["actual", "predicted"], how="left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    per_actual = full.groupBy("actual").agg(
        F.sum("n").alias("_tot"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("_hit")
    )
    acc = full.agg((F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy"))
    out = full.join(per_actual, on="actual").crossJoin(acc)
    return out.select(
        "actual", "predicted", "n", F.try_divide(F.col("_hit").cast("double"), F.col("_tot").cast("double")).alias("recall"), "accuracy"
    )


def _fit_and_test(rows: DataFrame, features_per_split: str, trees: int, **fit_args):
    train = rows.where(F.col("split") == "train")
    model = forests.fit(
        train,
        "label",
        CLASSIFIER_NUMERIC,
        CLASSIFIER_CATEGORICAL,
        num_trees=trees,
        features_per_split=features_per_split,
        seed=SEED,
        **fit_args,
    )
    test = model.predictions(rows.where(F.col("split") == "test"))
    return model, test


def fitted_regime_classifier(spark: SparkSession, data_dir: str) -> tuple[forests.Ensemble, DataFrame]:
    """The regime forest (500 trees, 3 features per split) of 80% of cells, and the rest with its predictions."""
    key = (spark.sparkContext.applicationId, tables.data_version(spark, data_dir))
    if key not in _CLASSIFIERS:
        _CLASSIFIERS[key] = _fit_and_test(classifier_rows(spark, data_dir), CLASSIFIER_FEATURES_PER_SPLIT, CLASSIFIER_TREES)
    return _CLASSIFIERS[key]


def fit_regime_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and recall of the regime forest on the held-out 20% of cells."""
    return confusion(fitted_regime_classifier(spark, data_dir)[1])


def regime_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean decrease in impurity of the regime forest's nine predictors, summing to one, ranked."""
    model, _ = fitted_regime_classifier(spark, data_dir)
    return evaluate.rank_desc(spark.createDataFrame(model.importances(), "feature string, importance double"), "importance", "feature")


def treatment_plan_new_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to treat held-out fires within the actual budget, and the treatments for each place's predicted regime.

    One row per chosen pixel and recommendation; a pixel whose regime has none keeps one row.
    """
    scored = within_budget(risk_model_new_fires(spark, data_dir), "pred_prob", "pixel_id").where("selected")
    pixels = stored_new_fires(spark, data_dir).select("pixel_id", *CLASSIFIER_NUMERIC, *CLASSIFIER_CATEGORICAL)
    chosen = materialize(scored.select("fire", "pixel_id", "pred_prob").join(pixels, "pixel_id"), "plan-pixels")
    placed = fitted_regime_classifier(spark, data_dir)[0].predictions(chosen).withColumn("cluster", F.col("prediction").cast("int"))
    advice = tables.regime_treatments(spark, data_dir).select("cluster", "position", "treatment", "family").distinct()
    return placed.join(advice, "cluster", "left").select("fire", "pixel_id", "pred_prob", "cluster", "position", "treatment", "family")


def fit_balanced_regime_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regime forest trained on draws that hold equally many cells of every regime.

    The trees come in ``BALANCED_DRAWS`` groups, each with a draw of its own.
    """
    rows = classifier_rows(spark, data_dir)
    _, test = _fit_and_test(rows, CLASSIFIER_FEATURES_PER_SPLIT, CLASSIFIER_TREES, parts=BALANCED_DRAWS, balance_key="cell_id")
    return confusion(test)


def tune_regime_classifier(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated choice among three feature-subset sizes, then a refit.

    Folds are stratified by regime.  Each candidate is scored by mean fold
    accuracy with ``TUNING_TREES``-tree forests; the best is refitted with
    ``CLASSIFIER_TREES`` trees on the whole training split and tested on the
    held-out 20%.  One row per candidate.
    """
    rows = classifier_rows(spark, data_dir)
    train = materialize(sampling.assign_folds(rows.where(F.col("split") == "train"), "cell_id", "label", folds, SEED), "regime-folds")
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")

    def accuracy(trial: tuple[str, int]) -> float:
        subset, fold = trial
        model = forests.fit(
            train.where(F.col("fold") != fold),
            "label",
            CLASSIFIER_NUMERIC,
            CLASSIFIER_CATEGORICAL,
            num_trees=TUNING_TREES,
            features_per_split=subset,
            parts=1,
            seed=SEED,
        )
        return evaluator.evaluate(model.predictions(train.where(F.col("fold") == fold)))

    trials = [(subset, fold) for subset in TUNING_SUBSETS for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=SIDE_BY_SIDE) as pool:
        scores = list(pool.map(accuracy, trials))
    results = [(subset, sum(scores[i * folds : (i + 1) * folds]) / folds) for i, subset in enumerate(TUNING_SUBSETS)]
    best = max(results, key=lambda r: (r[1], -int(r[0])))[0]
    _, test = _fit_and_test(rows, best, CLASSIFIER_TREES)
    test_accuracy = evaluator.evaluate(test)
    out = [(int(s), float(a), s == best, float(test_accuracy) if s == best else None) for s, a in results]
    return spark.createDataFrame(out, "features_per_split int, cv_accuracy double, chosen boolean, test_accuracy double")


def composition_long(prof: DataFrame) -> DataFrame:
    """The profile's shares, with the categories of a family ranked by their mean share over all regimes (ties by name)."""
    long = prof.where("family != 'median'").select("cluster", "family", "category", F.col("value").alias("share"))
    means = long.groupBy("family", "category").agg(F.avg("share").alias("_mean"))
    order = Window.partitionBy("family").orderBy(F.col("_mean").desc(), F.col("category"))
    ranked = means.withColumn("category_rank", F.row_number().over(order).cast("int")).drop("_mean")
    return long.join(ranked, on=["family", "category"]).select("cluster", "family", "category", "share", "category_rank")


def regime_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel and life-form shares per regime, long, with categories ranked within fuel and vegetation."""
    return composition_long(regime_profile(spark, data_dir))
