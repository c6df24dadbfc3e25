"""Features, lifetime-value targets, deterministic stand-in clusters and
predictions, and the cluster and value reports built on them.

The stand-ins make the reports checkable exactly: clusters are the nearest of
three fixed score centres, and the prediction is a straight-line fit of the
trailing-year target on spend.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.bands import age_band, income_band
from patronage.functions.hashing import seeded_uniform
from patronage.functions.rounding import percent_half_even, percent_half_up
from patronage.operators.features import (FEATURE_COLUMNS, behaviour_features, impute_zero,
                                          standardize, tenure_velocity)
from patronage.operators.linear import fit_least_squares, predict_linear
from patronage.operators.ranking import POS_START, positions
from patronage.operators.rfm import latest_date
from patronage.operators.shares import grand_total
from patronage.operators.targets import trailing_year_target
from patronage.plans.compact_reports import segment_statistics_of
from patronage.plans.scoring import score_standard, standard_scores
from patronage.session import checkpointed
from patronage.sources.purchases import customers, purchases

# Fixed score centres of the stand-in clustering, cluster ids 0, 1, 2.
FIXED_CENTRES = [(1, 1, 1), (3, 3, 3), (5, 5, 5)]

# Cluster names: first rule that holds on the cluster's rounded means.
CLUSTER_NAME_RULES = [
    ("High-Value Champions", lambda c: (c("avg_rfm_score") >= 12) & (c("avg_monetary") >= 2000)),
    ("Loyal Customers", lambda c: (c("avg_frequency") >= 10) & (c("avg_monetary") >= 1500)),
    ("Recent Active", lambda c: (c("avg_recency") <= 30) & (c("avg_frequency") >= 5)),
    ("At-Risk High-Value", lambda c: (c("avg_recency") >= 90) & (c("avg_monetary") >= 1000)),
    ("Occasional Buyers", lambda c: (c("avg_frequency") <= 3) & (c("avg_monetary") <= 500)),
]

RFM_FEATURES = ["recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                "rfm_score", "rfm_weighted_score", "avg_order_value"]


# ---------------------------------------------------------------- features

def features_of(purchase_rows: DataFrame, scores: DataFrame) -> DataFrame:
    """customer_features columns for the scored customers."""
    behaviour = behaviour_features(purchase_rows)
    tenure = tenure_velocity(scores.select("customer_id", "frequency", "monetary",
                                           "first_purchase_date", "last_purchase_date"))
    return tenure.join(behaviour, "customer_id").select(
        *[F.col(c).cast("int") if c == "customer_lifetime_days" else F.col(c) for c in FEATURE_COLUMNS])


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour, tenure and velocity features of every scored customer."""
    rows = checkpointed(purchases(spark, root).drop("loaded_at"))
    return features_of(rows, score_standard(rows))


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary as population z-scores."""
    s = standard_scores(spark, root).select("customer_id", "recency", "frequency", "monetary")
    z = standardize(s, ["recency", "frequency", "monetary"], prefix="z_")
    return z.select("customer_id", "z_recency", "z_frequency", "z_monetary")


# ---------------------------------------------------------------- clusters

def nearest_fixed_centre(scores: DataFrame) -> DataFrame:
    """Cluster id of the nearest fixed centre by squared distance on the
    three scores, lowest id on ties."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    dists = [((r - a) * (r - a) + (f - b) * (f - b) + (m - c) * (m - c)) for a, b, c in FIXED_CENTRES]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return scores.withColumn("cluster", best.cast("int"))


def fixed_clusters_of(scores: DataFrame) -> DataFrame:
    return nearest_fixed_centre(scores).select("customer_id", "cluster", "recency", "frequency",
                                               "monetary", "rfm_score")


def fixed_centre_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each scored customer's nearest fixed score centre."""
    return fixed_clusters_of(standard_scores(spark, root))


def cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster: customers, share, mean metrics and revenue."""
    cl = fixed_centre_clusters(spark, root)
    g = cl.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("avg_monetary"),
        F.sum("monetary").cast("decimal(18,2)").alias("total_revenue"))
    return g.select("cluster", "customer_count",
                    percent_half_up("customer_count", grand_total("customer_count")).alias("percentage"),
                    "avg_recency", "avg_frequency", "avg_monetary", "total_revenue")


def cluster_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster statistics as saved with the clusters (half-even, 2 dp)."""
    return segment_statistics_of(fixed_centre_clusters(spark, root), by="cluster")


def cluster_centers(spark: SparkSession, root: str) -> DataFrame:
    """Cluster centres in original units: members' mean metrics."""
    cl = fixed_centre_clusters(spark, root)
    return cl.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"), F.avg("recency").alias("center_recency"),
        F.avg("frequency").alias("center_frequency"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("center_monetary"))


def cluster_profile(clusters: DataFrame, scores: DataFrame, features: DataFrame) -> DataFrame:
    """Size, share and rounded means per cluster, with a name from the rules."""
    x = (clusters.select("customer_id", "cluster")
         .join(scores.select("customer_id", "recency", "frequency", "monetary", "rfm_score",
                             "avg_order_value"), "customer_id")
         .join(features.select("customer_id", "customer_lifetime_days"), "customer_id"))

    def r2(c):
        return F.bround(F.avg(F.col(c).cast("double")), 2)

    g = x.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), r2("recency").alias("avg_recency"),
        r2("frequency").alias("avg_frequency"), r2("monetary").alias("avg_monetary"),
        r2("rfm_score").alias("avg_rfm_score"), r2("avg_order_value").alias("avg_order_value"),
        r2("customer_lifetime_days").alias("avg_lifetime_days"))
    name = None
    for label, rule in CLUSTER_NAME_RULES:
        cond = rule(F.col)
        name = F.when(cond, label) if name is None else name.when(cond, label)
    name = name.otherwise(F.concat(F.lit("Cluster "), F.col("cluster").cast("string")))
    return g.select("cluster", "size",
                    percent_half_even("size", grand_total("size"), 1).alias("percentage"),
                    "avg_recency", "avg_frequency", "avg_monetary", "avg_rfm_score",
                    "avg_order_value", "avg_lifetime_days", name.alias("name"))


def cluster_profile_names(spark: SparkSession, root: str) -> DataFrame:
    """Profile and descriptive name of each fixed-centre cluster."""
    scores = standard_scores(spark, root)
    feats = features_of(purchases(spark, root), scores)
    return cluster_profile(fixed_clusters_of(scores), scores, feats)


def cluster_segment_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Clusters against segments: customers and mean metrics per pair."""
    scores = standard_scores(spark, root)
    x = nearest_fixed_centre(scores)
    return x.groupBy("cluster", "segment").agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("avg_monetary"))


def silhouette_of_scores(points: DataFrame, label: str) -> DataFrame:
    """Exact mean Euclidean silhouette on the three 1-5 scores, every pair of
    rows counted.

    Rows are first counted per (scores, label) in Spark.  At most 125 score
    cells exist per label, whatever the number of customers, so the pair sums
    over cells are taken on the driver.
    """
    columns = ["r_score", "f_score", "m_score"]
    rows = points.groupBy(*columns, label).agg(F.count(F.lit(1)).alias("_w")).collect()
    spark = points.sparkSession
    if not rows:
        return spark.createDataFrame([(None, 0, "euclidean")],
                                     "silhouette double, clusters int, distance string")
    pts = np.array([[float(r[c]) for c in columns] for r in rows])
    labels = np.array([r[label] for r in rows])
    w = np.array([float(r["_w"]) for r in rows])
    sq = (pts * pts).sum(1)
    d = np.sqrt(np.maximum(sq[:, None] + sq[None, :] - 2.0 * (pts @ pts.T), 0.0))
    ids = sorted(set(labels.tolist()))
    sums = np.stack([(d[:, labels == k] * w[labels == k]).sum(1) for k in ids], axis=1)
    sizes = np.array([w[labels == k].sum() for k in ids])
    own = np.array([ids.index(x) for x in labels])
    total, count = 0.0, 0.0
    for i in range(len(rows)):
        k = own[i]
        if sizes[k] <= 1:
            s = 0.0
        else:
            a = sums[i, k] / (sizes[k] - 1)
            others = [sums[i, j] / sizes[j] for j in range(len(ids)) if j != k]
            b = min(others) if others else 0.0
            s = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
        total += s * w[i]
        count += w[i]
    return spark.createDataFrame([(float(total / count), len(ids), "euclidean")],
                                 "silhouette double, clusters int, distance string")


def silhouette_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean Euclidean silhouette of the fixed-centre clustering on scores."""
    scores = nearest_fixed_centre(standard_scores(spark, root))
    return silhouette_of_scores(scores, "cluster")


# ---------------------------------------------------------------- value

def ltv_target_trailing(spark: SparkSession, root: str) -> DataFrame:
    """One-year value target per customer of the customer table."""
    rows = purchases(spark, root)
    return trailing_year_target(rows, customers(spark, root), latest_date(rows))


def linear_baseline_of(scores: DataFrame, target: DataFrame) -> DataFrame:
    """Straight-line fit of the target on spend, with errors and accuracy."""
    rows = checkpointed(scores.select("customer_id", "monetary", "segment", "r_score", "f_score",
                                      "m_score")
                        .join(target.select("customer_id", F.col("ltv_target").alias("actual_ltv")),
                              "customer_id"))
    fit = rows.agg(F.regr_intercept("actual_ltv", F.col("monetary").cast("double")).alias("a"),
                   F.regr_slope("actual_ltv", F.col("monetary").cast("double")).alias("b")).first()
    a, b = fit["a"] or 0.0, fit["b"] or 0.0
    predicted = F.round(F.lit(a) + F.lit(b) * F.col("monetary").cast("double"), 2)
    actual = F.col("actual_ltv")
    x = nearest_fixed_centre(rows).withColumn("predicted_ltv", predicted)
    err = actual - F.col("predicted_ltv")
    diff = F.col("predicted_ltv") - actual
    return x.select(
        "customer_id", "actual_ltv", "predicted_ltv", err.alias("prediction_error"),
        F.when((actual == 0) & (F.col("predicted_ltv") == 0), F.lit(0.0))
        .when(actual == 0, F.lit(None).cast("double"))
        .otherwise(err * 100 / actual).alias("prediction_error_pct"),
        diff.alias("ltv_difference"),
        F.when(actual == 0, F.lit(None).cast("double"))
        .otherwise(1 - F.abs(diff) / actual).alias("ltv_accuracy"),
        "segment", "cluster")


def baseline_inputs(spark: SparkSession, root: str):
    # Written once, so that scores, target and features share one deduplication.
    rows = checkpointed(purchases(spark, root).drop("loaded_at"))
    scores = score_standard(rows)
    people = customers(spark, root)
    target = trailing_year_target(rows, people, latest_date(rows))
    known = scores.join(people.select("customer_id"), "customer_id", "left_semi")
    return rows, scores, known, people, target


def ltv_linear_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic stand-in prediction for the value reports."""
    _, _, known, _, target = baseline_inputs(spark, root)
    return linear_baseline_of(known, target)


def ltv_by_segment(spark: SparkSession, root: str) -> DataFrame:
    base = ltv_linear_baseline(spark, root).filter(F.col("segment").isNotNull())
    return base.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg("predicted_ltv").alias("avg_predicted_ltv"),
        F.sum("predicted_ltv").alias("total_predicted_ltv"),
        F.min("predicted_ltv").alias("min_predicted_ltv"),
        F.max("predicted_ltv").alias("max_predicted_ltv"), F.avg("ltv_accuracy").alias("avg_accuracy"))


def ltv_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    base = ltv_linear_baseline(spark, root)
    return base.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg("predicted_ltv").alias("avg_predicted_ltv"),
        F.sum("predicted_ltv").alias("total_predicted_ltv"), F.avg("ltv_accuracy").alias("avg_accuracy"))


def _baseline_with(spark, root):
    _, _, known, people, target = baseline_inputs(spark, root)
    base = linear_baseline_of(known, target)
    return base, known, people


def ltv_by_age(spark: SparkSession, root: str) -> DataFrame:
    base, known, people = _baseline_with(spark, root)
    x = (base.join(people.select("customer_id", "age"), "customer_id")
         .join(known.select("customer_id", "monetary", "frequency"), "customer_id")
         .filter(F.col("age").isNotNull()))
    return x.groupBy(age_band("age").alias("age_group")).agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg("predicted_ltv").alias("avg_predicted_ltv"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("avg_monetary"),
        F.avg("frequency").alias("avg_frequency"))


def ltv_by_income_segment(spark: SparkSession, root: str) -> DataFrame:
    base, _, people = _baseline_with(spark, root)
    x = (base.join(people.select("customer_id", "annual_income_k"), "customer_id")
         .filter(F.col("annual_income_k").isNotNull()))
    return x.groupBy(income_band("annual_income_k").alias("income_group"), "segment").agg(
        F.count(F.lit(1)).alias("customer_count"), F.avg("predicted_ltv").alias("avg_predicted_ltv"))


def value_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    base, known, people = _baseline_with(spark, root)
    x = (base.join(people.select("customer_id", "customer_type"), "customer_id")
         .join(known.select("customer_id", "monetary"), "customer_id"))
    return x.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customer_count"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("avg_monetary"),
        F.avg("predicted_ltv").alias("avg_predicted_ltv"))


def growth_potential(spark: SparkSession, root: str) -> DataFrame:
    base, known, _ = _baseline_with(spark, root)
    x = base.drop("segment").join(known.select("customer_id", "segment", "monetary"), "customer_id")
    g = x.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("monetary").cast("double").alias("total_revenue"),
        F.avg("predicted_ltv").alias("avg_predicted_ltv"),
        F.sum("predicted_ltv").alias("total_predicted_ltv"))
    pct = F.when(F.col("total_revenue") != 0, F.round(
        (F.col("total_predicted_ltv") - F.col("total_revenue")) * 100 / F.col("total_revenue"), 2))
    return g.select("segment", "customer_count", "total_revenue", "avg_predicted_ltv",
                    "total_predicted_ltv", pct.alias("growth_potential_pct"))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline counts and predicted-value totals: one aggregate
    per input (purchases, scores, baseline predictions), each a scalar
    subquery run once; no cross join."""
    rows, scores, known, _, target = baseline_inputs(spark, root)
    base = linear_baseline_of(known, target)
    scored = scores.select(F.count(F.lit(1))).scalar()
    tx = rows.agg(F.struct(F.count(F.lit(1)).alias("n"),
                           F.sum("total_amount").cast("double").alias("revenue")).alias("t")).scalar()
    pred = base.agg(F.struct(F.count(F.lit(1)).alias("n"), F.avg("predicted_ltv").alias("avg"),
                             F.sum("predicted_ltv").alias("sum"),
                             F.max("predicted_ltv").alias("max")).alias("p")).scalar()
    return spark.range(1).select(
        scored.alias("scored_customers"),
        pred["n"].alias("predicted_customers"),
        tx["n"].alias("transactions"),
        (tx["n"].cast("double") / scored).alias("transactions_per_customer"),
        tx["revenue"].alias("total_revenue"),
        pred["avg"].alias("avg_predicted_ltv"),
        pred["sum"].alias("total_predicted_ltv"),
        pred["max"].alias("max_predicted_ltv"))


def top_ltv_customers(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    base, _, people = _baseline_with(spark, root)
    order = [F.col("predicted_ltv").desc(), F.col("customer_id").asc()]
    top = base.orderBy(*order).limit(n)
    return (top.join(people.select("customer_id", "gender", "age", "annual_income_k"), "customer_id", "left")
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "customer_id", "predicted_ltv", "gender", "age", "annual_income_k", "segment",
                    "cluster", "ltv_accuracy"))


def ltv_vs_rfm(spark: SparkSession, root: str) -> DataFrame:
    base, known, _ = _baseline_with(spark, root)
    cl = fixed_clusters_of(known)
    return (base.filter(F.col("predicted_ltv") > 0).select("customer_id", "predicted_ltv")
            .join(cl.select("customer_id", "rfm_score", "monetary", "cluster"), "customer_id"))


def _regression_figures(df: DataFrame, actual: str = "actual_ltv", predicted: str = "predicted_ltv"):
    err = F.col(actual) - F.col(predicted)
    mean_actual = df.select(F.avg(actual)).scalar()
    return dict(
        n=F.count(F.lit(1)),
        mse=F.avg(err * err),
        rmse=F.sqrt(F.avg(err * err)),
        mae=F.avg(F.abs(err)),
        r2=F.lit(1.0) - F.try_divide(F.sum(err * err),
                                     F.sum((F.col(actual) - mean_actual) * (F.col(actual) - mean_actual))))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    base = ltv_linear_baseline(spark, root)
    figs = _regression_figures(base)
    r2 = F.when(F.sum((F.col("actual_ltv") - base.select(F.avg("actual_ltv")).scalar()) ** 2) != 0, figs["r2"])
    return base.agg(figs["n"].alias("n"), figs["mse"].alias("mse"), figs["rmse"].alias("rmse"),
                    figs["mae"].alias("mae"), r2.alias("r2"))


def ltv_summary(spark: SparkSession, root: str) -> DataFrame:
    base = ltv_linear_baseline(spark, root)
    figs = _regression_figures(base)
    return base.agg(
        F.lit("linear_baseline").alias("model"), figs["r2"].alias("r2"), figs["rmse"].alias("rmse"),
        figs["mae"].alias("mae"), F.count(F.lit(1)).alias("customers"),
        F.avg("predicted_ltv").alias("avg_predicted_ltv"), F.sum("predicted_ltv").alias("total_predicted_ltv"),
        F.avg("actual_ltv").alias("avg_actual_ltv"), F.sum("actual_ltv").alias("total_actual_ltv"),
        F.avg(F.abs("prediction_error")).alias("mean_abs_error"),
        F.avg(F.abs("prediction_error_pct")).alias("mean_abs_error_pct"),
        F.avg("ltv_accuracy").alias("avg_accuracy"))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per predicted customer for the value reports."""
    base, known, people = _baseline_with(spark, root)
    return (base.select("customer_id", "cluster", "actual_ltv", "predicted_ltv", "ltv_accuracy")
            .join(people.select("customer_id", "age", "gender", "city", "customer_type",
                                "annual_income_k"), "customer_id")
            .join(known.select("customer_id", "recency", "frequency", "monetary", "rfm_score",
                               "segment"), "customer_id")
            .select("customer_id", "age", "gender", "city", "customer_type", "annual_income_k",
                    "recency", "frequency", "monetary", "rfm_score", "segment", "cluster",
                    "actual_ltv", "predicted_ltv", "ltv_accuracy"))


# ---------------------------------------------------------------- splits and fits

def split_rows(rows: DataFrame, test: float = 0.2, seed: int = 42, folds: int = 5) -> DataFrame:
    """is_test for exactly ceil(test x n) rows and a fold 0..folds-1 for the
    others, from one repeatable random order of customer_id (the
    distributed rank, no single-partition window)."""
    keyed = rows.select("customer_id").withColumn("_draw", seeded_uniform("customer_id", seed, "split"))
    numbered, n = positions(keyed, [F.col("_draw").asc(), F.col("customer_id").asc()])
    n_test = math.ceil(test * n - 1e-9)
    pos = F.col(POS_START)
    return numbered.select(
        "customer_id", (pos < n_test).alias("is_test"),
        F.when(pos >= n_test, F.pmod(pos - n_test, F.lit(folds))).cast("int").alias("fold"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split with five folds of the training rows."""
    return split_rows(ltv_linear_baseline(spark, root).select("customer_id"))


def ridge_ltv_fit(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Ridge fit of the target on standardised recency, frequency, spend."""
    _, _, known, _, target = baseline_inputs(spark, root)
    rows = checkpointed(known.select("customer_id", "recency", "frequency", "monetary")
                        .join(target.select("customer_id", F.col("ltv_target").alias("actual_ltv")),
                              "customer_id"))
    cols = ["recency", "frequency", "monetary"]
    z = standardize(rows, cols, prefix="z_")
    zc = [f"z_{c}" for c in cols]
    coef = fit_least_squares(z, zc, "actual_ltv", ridge=alpha)
    return z.select("customer_id", "actual_ltv", predict_linear(zc, coef).alias("fitted_ltv"))


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the value models: scored customers in the customer table,
    their target and the 22 score and behaviour features (NULL -> 0)."""
    rows, _, known, _, target = baseline_inputs(spark, root)
    feats = features_of(rows, known)
    x = (known.select("customer_id", *RFM_FEATURES)
         .join(feats, "customer_id")
         .join(target.select("customer_id", F.col("ltv_target").alias("actual_ltv")), "customer_id"))
    cols = RFM_FEATURES + FEATURE_COLUMNS[1:]
    return checkpointed(impute_zero(x, cols)), cols


def linear_ltv_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of the target on all 22 features (the unique
    orthogonal projection, whatever the collinearity)."""
    x, cols = model_rows(spark, root)
    coef = fit_least_squares(x, cols, "actual_ltv")
    return x.select("customer_id", "actual_ltv", predict_linear(cols, coef).alias("fitted_ltv"))
