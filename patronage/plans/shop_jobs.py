"""Clusters, value models and run summaries of the three shops.

The retail shop knows its members' demographics; the invoice shop and the
marketplace know purchases only, so their customers are clustered and valued by
recency, frequency and spend.  Each shop's tables lie in a folder named after its
inputs, so shops do not touch each other, and a later stage reads what an
earlier one wrote for the same inputs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans import model_jobs
from patronage.plans.compact_reports import rfm_compact_invoice, rfm_compact_marketplace
from patronage.session import checkpointed, dataset_tag, input_fingerprint, output_dir, stage_exists


def _text_keys(scores: Callable) -> Callable:
    def run(spark, root):
        return checkpointed(scores(spark, root).withColumn("customer_id", F.col("customer_id").cast("string")))
    return run


@dataclass(frozen=True)
class Shop:
    """How a shop's customers are scored, and by which features they are
    clustered; value models take the total score and the cluster as well."""
    scores: Callable[[SparkSession, str], DataFrame]
    tables: tuple[str, ...]
    features: tuple[str, ...] = ("recency", "frequency", "monetary")


SHOPS = {
    "retail_customer": Shop(model_jobs.compact_frame, ("retail_receipts", "retail_members"),
                            tuple(model_jobs.COMPACT_CLUSTER_FEATURES)),
    "online_retail": Shop(_text_keys(rfm_compact_invoice), ("invoice_lines",)),
    "ecommerce_customer": Shop(_text_keys(rfm_compact_marketplace), ("market_orders", "market_order_lines")),
}
SUMMARY = ("total_customers long, revenue double, high_value_customers long, clusters int, best_model string, "
           "best_r2 double, avg_ltv double, total_predicted_ltv double, avg_ltv_accuracy double")
WITHOUT_DEMOGRAPHICS = ("online_retail", "ecommerce_customer")


def shop(name: str) -> Shop:
    if name not in SHOPS:
        raise ValueError(f"unknown dataset {name!r}; expected one of {', '.join(SHOPS)}")
    return SHOPS[name]


def shop_dir(spark: SparkSession, root: str, name: str) -> str:
    """Folder of a shop's tables for these inputs."""
    own = shop(name)
    key = input_fingerprint(spark, root, list(own.tables), str(own.features))
    return output_dir(spark, dataset_tag(root), f"{name}-{key}")


def shop_scores(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scored customers with their features, written once for all stages."""
    path = f"{shop_dir(spark, root, name)}/rfm_scores"
    if not stage_exists(spark, path):
        shop(name).scores(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def shop_clusters(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A shop's clusters, centres, statistics and sweep; returns the clusters."""
    out = shop_dir(spark, root, name)
    if stage_exists(spark, f"{out}/k_sweep"):  # written last
        return model_jobs.read_clusters(spark, f"{out}/customer_clusters")
    return model_jobs.cluster_compactly(spark, shop_scores(spark, root, name), list(shop(name).features), out)


def shop_values(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A shop's predicted values, model comparison, importances and summary;
    returns the predictions."""
    out = shop_dir(spark, root, name)
    if stage_exists(spark, f"{out}/ltv_summary_json"):  # written last
        return spark.read.parquet(f"{out}/ltv_predictions")
    return model_jobs.value_compactly(spark, shop_scores(spark, root, name), shop_clusters(spark, root, name),
                                      [*shop(name).features, "rfm_score", "cluster"], out)


def _of_each(stage: Callable, spark: SparkSession, root: str, names) -> DataFrame:
    first, *others = (stage(spark, root, name).select(F.lit(name).alias("dataset"), "*") for name in names)
    for other in others:
        first = first.unionByName(other)
    return first


def cluster_invoice_marketplace_job(spark: SparkSession, root: str) -> DataFrame:
    """Cluster invoice customers and marketplace buyers by recency, frequency
    and spend, each shop with its own number of clusters."""
    return _of_each(shop_clusters, spark, root, WITHOUT_DEMOGRAPHICS)


def ltv_invoice_marketplace_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict the lifetime value of invoice customers and marketplace buyers
    with the best of six models for each shop."""
    return _of_each(shop_values, spark, root, WITHOUT_DEMOGRAPHICS)


def shop_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One row on a shop's customers, clusters and predicted value."""
    values = shop_values(spark, root, name).agg(
        F.avg("predicted_ltv"), F.sum("predicted_ltv"), F.avg("ltv_accuracy")).first()
    best = spark.read.parquet(f"{shop_dir(spark, root, name)}/model_comparison").filter("is_best").first()
    scores = shop_scores(spark, root, name).agg(
        F.count("*"), F.sum(F.col("monetary").cast("double")), F.count_if(F.col("segment") == "High-Value")).first()
    clusters = shop_clusters(spark, root, name).agg(F.count_distinct("cluster")).first()
    return spark.createDataFrame([(*scores, *clusters, best["model"], best["r2"], *values)], SUMMARY)


def value_profile_all_shops_job(spark: SparkSession, root: str, names=tuple(SHOPS)) -> DataFrame:
    """Score, cluster and value the customers of every named shop; one summary
    row for each, also written beside its tables."""
    for name in names:
        shop(name)  # an unknown name fails before any work
    for name in names:
        shop_summary(spark, root, name).coalesce(1).write.mode("overwrite").parquet(
            f"{shop_dir(spark, root, name)}/run_summary")
    return _of_each(lambda s, r, name: s.read.parquet(f"{shop_dir(s, r, name)}/run_summary"), spark, root, names)
