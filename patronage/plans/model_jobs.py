"""K-means clustering and lifetime-value model jobs of both profiles.

``standard``: sixteen zero-filled behaviour features, standardised, k from 2
to 8 by silhouette; four regressors on twenty-three features against the
trailing-year target.  ``compact``: recency, frequency, monetary and the
retail demographics, mean-filled, k from 2 to 10 by the hybrid rule on
unscaled features; six regressors against the noisy formula target.

Stages hand over through written tables, as the pipeline's steps do: a value
model reads the clusters table of its inputs when that stage already ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators.clustering import (assemble, choose_k, cluster_centres,
                                            k_sweep, label_points)
from patronage.operators.features import impute_mean, impute_zero, standardize
from patronage.operators.models import (COMPACT_CANDIDATES, LABEL, STANDARD_CANDIDATES,
                                        Candidate, compare)
from patronage.operators.targets import formula_target
from patronage.plans.compact_reports import rfm_compact_job, retail_scores, segment_statistics_of
from patronage.plans.standard_reports import rfm_standard_job
from patronage.plans.value_reports import (baseline_inputs, cluster_profile, features_of,
                                           split_rows)
from patronage.session import (checkpointed, dataset_tag, input_fingerprint, output_dir,
                               stage_exists)
from patronage.sources.files import write_json
from patronage.sources.layout import write_layout
from patronage.sources.tables import read_table

STANDARD_CLUSTER_FEATURES = [
    "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score",
    "rfm_weighted_score", "avg_order_value", "customer_lifetime_days",
    "avg_days_between_purchases", "product_categories", "payment_methods", "avg_amount",
    "amount_std", "avg_quantity"]
STANDARD_LTV_FEATURES = STANDARD_CLUSTER_FEATURES + [
    "purchase_velocity", "total_spent_per_day", "frequency_per_month", "monetary_per_purchase",
    "total_spent", "total_quantity", "cluster"]
COMPACT_CLUSTER_FEATURES = ["recency", "frequency", "monetary", "age", "annual_income_k",
                            "spending_score_1_100"]
COMPACT_LTV_FEATURES = COMPACT_CLUSTER_FEATURES + ["rfm_score", "cluster"]

STANDARD_KS = range(2, 9)
COMPACT_KS = range(2, 11)


# Columns of a clusters table, in order.
CLUSTER_COLUMNS = ["customer_id", "cluster", "recency", "frequency", "monetary", "rfm_score"]


def _write_clusters(clusters: DataFrame, path: str) -> None:
    """One folder per cluster (reports and campaigns read one cluster),
    customers clustered inside for lookups."""
    write_layout(clusters, path, partition_by=["cluster"], cluster_by=["customer_id"])


def read_clusters(spark: SparkSession, path: str) -> DataFrame:
    """The clusters table in its column order (the folder column comes last
    on read) with the cluster id as an integer."""
    t = spark.read.parquet(path)
    return t.select(*[F.col(c).cast("int").alias(c) if c == "cluster" else F.col(c)
                      for c in CLUSTER_COLUMNS])


def _stage_dir(spark: SparkSession, root: str, profile: str) -> str:
    """Folder of a profile's results for these inputs and clustering settings."""
    tables, *settings = {
        "standard": (["purchase_log", "shoppers"], STANDARD_CLUSTER_FEATURES, list(STANDARD_KS)),
        "compact": (["retail_receipts", "retail_members"], COMPACT_CLUSTER_FEATURES, list(COMPACT_KS)),
    }[profile]
    key = input_fingerprint(spark, root, tables, str(settings))
    return output_dir(spark, dataset_tag(root), f"{profile}-{key}")


def _sweep_frame(spark: SparkSession, sweep: list[dict], chosen: int) -> DataFrame:
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("inertia", T.DoubleType()),
                           T.StructField("silhouette", T.DoubleType()),
                           T.StructField("chosen", T.BooleanType())])
    return spark.createDataFrame(
        [(int(r["k"]), float(r["inertia"]), float(r["silhouette"]), int(r["k"]) == chosen)
         for r in sorted(sweep, key=lambda r: r["k"])], schema)


# ------------------------------------------------------------------ standard clustering

def _standard_inputs(spark: SparkSession, root: str):
    """Scores, those of known customers, value targets and stored features, which
    clustering and the value models share."""
    rows, scores, known, _, target = baseline_inputs(spark, root)
    return scores, known, target, checkpointed(features_of(rows, scores))


def _standard_cluster_inputs(spark: SparkSession, root: str, inputs=None):
    scores, _, _, feats = inputs or _standard_inputs(spark, root)
    x = scores.join(feats.drop("total_spent"), "customer_id")
    x = checkpointed(impute_zero(x, STANDARD_CLUSTER_FEATURES))
    z = standardize(x, STANDARD_CLUSTER_FEATURES, prefix="z_")
    zcols = [f"z_{c}" for c in STANDARD_CLUSTER_FEATURES]
    points = assemble(z, zcols, ["customer_id", "recency", "frequency", "monetary", "rfm_score"])
    return x, scores, feats, points


def standard_sweep(spark: SparkSession, root: str, restarts: int = 10, inputs=None):
    x, scores, feats, points = _standard_cluster_inputs(spark, root, inputs)
    sweep, fits = k_sweep(points, STANDARD_KS, restarts)
    k = choose_k(sweep, "silhouette")
    return x, scores, feats, points, sweep, fits, k


def kmeans_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Inertia and silhouette of the best of 10 K-means fits for k = 2..8 on
    the standardised standard features; ``chosen`` marks the silhouette k."""
    _, _, _, points, sweep, _, k = standard_sweep(spark, root)
    points.unpersist()
    return _sweep_frame(spark, sweep, k)


def cluster_standard_job(spark: SparkSession, root: str, inputs=None) -> DataFrame:
    """Cluster scored customers, write clusters, centres, named profiles and
    the sweep, and return the clusters table."""
    out = _stage_dir(spark, root, "standard")
    x, scores, feats, points, sweep, fits, k = standard_sweep(spark, root, inputs=inputs)
    labels = label_points(points, fits[k], "customer_id", "monetary")
    clusters = checkpointed(labels.join(
        scores.select("customer_id", "recency", "frequency", "monetary", "rfm_score"), "customer_id")
        .select("customer_id", "cluster", "recency", "frequency", "monetary", "rfm_score"))
    points.unpersist()
    _write_clusters(clusters, f"{out}/customer_clusters")
    centres = cluster_centres(clusters.select("customer_id", "cluster").join(x, "customer_id"),
                              STANDARD_CLUSTER_FEATURES)
    centres.write.mode("overwrite").parquet(f"{out}/cluster_centers")
    cluster_profile(clusters, scores, feats).write.mode("overwrite").parquet(f"{out}/cluster_profile")
    _sweep_frame(spark, sweep, k).write.mode("overwrite").parquet(f"{out}/k_sweep")
    return read_clusters(spark, f"{out}/customer_clusters")


def standard_clusters(spark: SparkSession, root: str, inputs=None) -> DataFrame:
    """The clusters table of these inputs, running the clustering stage
    when it has not run yet."""
    path = f"{_stage_dir(spark, root, 'standard')}/customer_clusters"
    if stage_exists(spark, path):
        return read_clusters(spark, path)
    return cluster_standard_job(spark, root, inputs)


# ------------------------------------------------------------------ compact clustering

def compact_frame(spark: SparkSession, root: str) -> DataFrame:
    """Scored retail customers with their demographics, gaps filled by means."""
    scores = retail_scores(spark, root)
    members = read_table(spark, root, "retail_members").select(
        F.col("CustomerID").alias("customer_id"), F.col("Age").alias("age"),
        F.col("Annual_Income_k").alias("annual_income_k"),
        F.col("Spending_Score_1_100").alias("spending_score_1_100")).dropDuplicates(["customer_id"])
    x = scores.join(members, "customer_id", "left")
    return checkpointed(impute_mean(x, COMPACT_CLUSTER_FEATURES))


def cluster_compactly(spark: SparkSession, x: DataFrame, features: list[str], out: str) -> DataFrame:
    """Cluster scored customers: sweep k = 2..10 on unscaled features, pick k
    by the hybrid rule, fit the final model on standardised features; writes
    clusters, centres, statistics and the sweep to ``out``."""
    keep = ["customer_id", "recency", "frequency", "monetary", "rfm_score"]
    raw_points = assemble(x, features, keep)
    sweep, _ = k_sweep(raw_points, COMPACT_KS)
    raw_points.unpersist()
    k = choose_k(sweep, "hybrid")
    z = standardize(x, features, prefix="z_")
    points = assemble(z, [f"z_{c}" for c in features], keep)
    _, fits = k_sweep(points, [k])
    labels = label_points(points, fits[k], "customer_id", "monetary")
    clusters = checkpointed(labels.join(x.select(*keep), "customer_id")
                            .select("customer_id", "cluster", F.col("recency").cast("int"),
                                    F.col("frequency").cast("long"), "monetary", "rfm_score"))
    points.unpersist()
    _write_clusters(clusters, f"{out}/customer_clusters")
    cluster_centres(clusters.select("customer_id", "cluster").join(x, "customer_id"),
                    features).write.mode("overwrite").parquet(f"{out}/cluster_centers")
    segment_statistics_of(clusters, by="cluster").write.mode("overwrite").parquet(f"{out}/cluster_statistics")
    _sweep_frame(spark, sweep, k).write.mode("overwrite").parquet(f"{out}/k_sweep")
    return read_clusters(spark, f"{out}/customer_clusters")


def cluster_compact_job(spark: SparkSession, root: str) -> DataFrame:
    """Cluster retail customers on purchases and demographics."""
    return cluster_compactly(spark, compact_frame(spark, root), COMPACT_CLUSTER_FEATURES,
                             _stage_dir(spark, root, "compact"))


def compact_clusters(spark: SparkSession, root: str) -> DataFrame:
    path = f"{_stage_dir(spark, root, 'compact')}/customer_clusters"
    if stage_exists(spark, path):
        return read_clusters(spark, path)
    return cluster_compact_job(spark, root)


# ------------------------------------------------------------------ value models

def standard_model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the standard value models: scored customers present in the
    customer table, their trailing-year target, the twenty-three features
    (missing or infinite -> 0), the split flags and the feature vector."""
    inputs = _standard_inputs(spark, root)
    _, known, target, feats = inputs
    clusters = standard_clusters(spark, root, inputs).select("customer_id", "cluster")
    x = (known.join(feats, "customer_id")
         .join(clusters, "customer_id", "left")
         .join(target.select("customer_id", F.col("ltv_target").alias(LABEL)), "customer_id"))
    x = checkpointed(impute_zero(x, STANDARD_LTV_FEATURES))
    x = x.join(split_rows(x.select("customer_id")), "customer_id")
    keep = ["customer_id", "segment", LABEL, "is_test", "fold", *STANDARD_LTV_FEATURES]
    return assemble(x, STANDARD_LTV_FEATURES, keep)


def compact_model_rows(x: DataFrame, clusters: DataFrame, features: list[str]) -> DataFrame:
    """Rows of the compact value models: scored customers, the formula target,
    mean-filled features, split flags, vector."""
    x = formula_target(x.join(clusters.select("customer_id", "cluster"), "customer_id", "left"))
    x = checkpointed(impute_mean(x, features))
    x = x.join(split_rows(x.select("customer_id")), "customer_id")
    keep = ["customer_id", "segment", "rfm_score", LABEL, "is_test", "fold", *features]
    return assemble(x, features, list(dict.fromkeys(keep)))


def _fit_one(spark, root, candidate: Candidate) -> DataFrame:
    rows = standard_model_rows(spark, root)
    model = candidate.fit(rows.filter(~F.col("is_test")), STANDARD_LTV_FEATURES)
    out = checkpointed(model.predict(rows).select("customer_id", LABEL,
                                                  F.col("prediction").alias("predicted_ltv")))
    rows.unpersist()
    return out


def forest_ltv_model(spark: SparkSession, root: str) -> DataFrame:
    """100-tree random forest on the standard features, every row scored."""
    return _fit_one(spark, root, STANDARD_CANDIDATES[2])


def boosted_ltv_model(spark: SparkSession, root: str) -> DataFrame:
    """100 rounds of depth-3 boosting at rate 0.1, every row scored."""
    return _fit_one(spark, root, STANDARD_CANDIDATES[3])


def _comparison_frame(spark, table) -> DataFrame:
    schema = ("model string, r2 double, rmse double, mae double, cv_r2_mean double, "
              "cv_r2_std double, is_best boolean")
    return spark.createDataFrame([(t["model"], t["r2"], t["rmse"], t["mae"], t["cv_r2_mean"],
                                   t["cv_r2_std"], t["is_best"]) for t in table], schema).coalesce(1)


def _importance_frame(spark, model) -> DataFrame:
    imp = model.importances()
    order = sorted(imp, key=lambda c: (-abs(imp[c]), c))
    return spark.createDataFrame([(c, float(imp[c]), i + 1) for i, c in enumerate(order)],
                                 "feature string, importance double, rank int")


def compare_ltv_models(spark: SparkSession, root: str) -> DataFrame:
    """Test-set and five-fold figures of the four standard models, written to
    the comparison table and read back."""
    rows = standard_model_rows(spark, root)
    table, _ = compare(rows, STANDARD_CANDIDATES, STANDARD_LTV_FEATURES)
    rows.unpersist()
    path = f"{_stage_dir(spark, root, 'standard')}/model_comparison"
    _comparison_frame(spark, table).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importances of the best standard model, ranked by magnitude."""
    rows = standard_model_rows(spark, root)
    table, models = compare(rows, STANDARD_CANDIDATES, STANDARD_LTV_FEATURES)
    best = next(t["model"] for t in table if t["is_best"])
    rows.unpersist()
    return _importance_frame(spark, models[best])


def _error_columns(df: DataFrame) -> DataFrame:
    a, p = F.col(LABEL), F.col("predicted_ltv")
    return (df.withColumn("prediction_error", a - p)
            .withColumn("prediction_error_pct",
                        F.when((a == 0) & (p == 0), F.lit(0.0)).when(a == 0, F.lit(None).cast("double"))
                        .otherwise((a - p) * 100 / a)))


def ltv_standard_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit and compare the four standard models, score every row with the
    best, and write predictions, comparison, importances and summary."""
    out = _stage_dir(spark, root, "standard")
    rows = standard_model_rows(spark, root)
    table, models = compare(rows, STANDARD_CANDIDATES, STANDARD_LTV_FEATURES)
    best_name = next(t["model"] for t in table if t["is_best"])
    best = models[best_name]
    predicted = best.predict(rows).select("customer_id", LABEL, F.col("prediction").alias("predicted_ltv"),
                                          "segment", F.col("cluster").cast("int").alias("cluster"))
    result = checkpointed(_error_columns(predicted).select(
        "customer_id", LABEL, "predicted_ltv", "prediction_error", "prediction_error_pct", "segment",
        "cluster"))
    rows.unpersist()
    result.write.mode("overwrite").parquet(f"{out}/ltv_predictions")
    _comparison_frame(spark, table).write.mode("overwrite").parquet(f"{out}/model_comparison")
    _importance_frame(spark, best).write.mode("overwrite").parquet(f"{out}/feature_importance")
    summary = standard_summary(result, best_name, next(t for t in table if t["is_best"]))
    summary.write.mode("overwrite").parquet(f"{out}/ltv_summary")
    return spark.read.parquet(f"{out}/ltv_predictions")


def _summary(result: DataFrame, model: str, figs: dict) -> DataFrame:
    return result.agg(
        F.lit(model).alias("model"), F.lit(figs["r2"]).cast("double").alias("r2"),
        F.lit(figs["rmse"]).cast("double").alias("rmse"), F.lit(figs["mae"]).cast("double").alias("mae"),
        F.count(F.lit(1)).alias("customers"), F.avg("predicted_ltv").alias("avg_predicted_ltv"),
        F.sum("predicted_ltv").alias("total_predicted_ltv"), F.avg(LABEL).alias("avg_actual_ltv"),
        F.sum(LABEL).alias("total_actual_ltv"))


def standard_summary(result: DataFrame, model: str, figs: dict) -> DataFrame:
    """The run summary with mean errors and mean accuracy; percentages and
    accuracies leave out customers without actual value."""
    error = F.abs("prediction_error")
    means = result.agg(
        F.avg(error).alias("mean_abs_error"),
        F.avg(F.abs("prediction_error_pct")).alias("mean_abs_error_pct"),
        F.avg(F.when(F.col(LABEL) != 0, 1 - error / F.col(LABEL))).alias("avg_accuracy")).first()
    return _summary(result, model, figs).select(
        "*", *[F.lit(value).cast("double").alias(name) for name, value in means.asDict().items()])


def value_compactly(spark: SparkSession, x: DataFrame, clusters: DataFrame, features: list[str], out: str) -> DataFrame:
    """Fit and compare the six compact models against the formula target,
    score every row with the best, and write predictions, the comparison,
    importances and a JSON run summary to ``out``."""
    rows = compact_model_rows(x, clusters, features)
    table, models = compare(rows, COMPACT_CANDIDATES, features)
    best_name = next(t["model"] for t in table if t["is_best"])
    predicted = models[best_name].predict(rows)
    a, p = F.col(LABEL), F.col("prediction")
    result = checkpointed(predicted.select(
        "customer_id", LABEL, p.alias("predicted_ltv"), (p - a).alias("ltv_difference"),
        F.when(a == 0, F.lit(None).cast("double")).otherwise(1 - F.abs(p - a) / a).alias("ltv_accuracy"),
        "segment", F.col("rfm_score").cast("int").alias("rfm_score")))
    rows.unpersist()
    result.write.mode("overwrite").parquet(f"{out}/ltv_predictions")
    _comparison_frame(spark, table).write.mode("overwrite").parquet(f"{out}/model_comparison")
    _importance_frame(spark, models[best_name]).write.mode("overwrite").parquet(f"{out}/feature_importance")
    summary = _summary(result, best_name, next(t for t in table if t["is_best"])).withColumn(
        "avg_accuracy", result.select(F.avg("ltv_accuracy")).scalar())
    # One row, one file; NULL figures stay in the record.
    write_json(summary.coalesce(1), f"{out}/ltv_summary_json")
    return spark.read.parquet(f"{out}/ltv_predictions")


def ltv_compact_job(spark: SparkSession, root: str) -> DataFrame:
    """Value models of retail customers."""
    return value_compactly(spark, compact_frame(spark, root), compact_clusters(spark, root),
                           COMPACT_LTV_FEATURES, _stage_dir(spark, root, "compact"))


def run_customer_value_profile(spark: SparkSession, root: str, profile: str = "standard") -> DataFrame:
    """Run scoring, clustering and value prediction for one dataset under a
    named profile; returns one row per written result table with its rows."""
    if profile == "standard":
        stages = [("rfm_scores", rfm_standard_job), ("customer_clusters", cluster_standard_job),
                  ("ltv_predictions", ltv_standard_job)]
    elif profile == "compact":
        stages = [("rfm_scores", rfm_compact_job), ("customer_clusters", cluster_compact_job),
                  ("ltv_predictions", ltv_compact_job)]
    else:
        raise ValueError(f"unknown profile {profile!r}; expected 'standard' or 'compact'")
    counts = [(profile, name, job(spark, root).count()) for name, job in stages]
    return spark.createDataFrame(counts, "profile string, table_name string, row_count long")
