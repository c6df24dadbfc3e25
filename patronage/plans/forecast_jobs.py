"""Forecasts of what customers do next, judged on time that the model never saw.

Features count back from a cutoff date.  A model learns from one cutoff and is
applied at a later one, or to customers held out from it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import elapsed_days
from patronage.operators.models import LABEL, Candidate, regression_figures
from patronage.plans.value_reports import split_rows
from patronage.session import checkpointed, dataset_tag, output_dir
from patronage.sources.purchases import purchases

SPEND_DAYS = 180
CHURN_DAYS = 90
MONEY = "decimal(18,2)"
SPEND_MODEL = Candidate("boosted_spend", "boosted", {"trees": 40, "depth": 4, "rate": 0.1, "least": 5})
SPEND_FEATURES = ["recency", "tenure", "orders", "spend", "mean_order", "recent_orders", "recent_spend", "last_month_spend"]


def _before(date: Column, days: int) -> Column:
    return date - F.make_dt_interval(F.lit(days))


def _spend(rows: Column) -> Column:
    return F.coalesce(F.sum(F.when(rows, F.col("total_amount"))), F.lit(0)).cast(MONEY)


def activity_before(cutoff: Column, name: str) -> Column:
    """One struct ``name`` with a customer's features from purchases before
    ``cutoff``; an aggregate, so several cutoffs share one pass."""
    day = F.col("transaction_date")
    past = day < cutoff
    recent, month = past & (day >= _before(cutoff, SPEND_DAYS)), past & (day >= _before(cutoff, 30))
    orders, spend = F.count_if(past), _spend(past).cast("double")
    return F.struct(
        elapsed_days(F.max(F.when(past, day)), cutoff).alias("recency"),
        elapsed_days(F.min(F.when(past, day)), cutoff).alias("tenure"),
        orders.alias("orders"), spend.alias("spend"), F.try_divide(spend, orders).alias("mean_order"),
        F.count_if(recent).alias("recent_orders"), _spend(recent).cast("double").alias("recent_spend"),
        _spend(month).cast("double").alias("last_month_spend")).alias(name)


def backtest_spend(rows: DataFrame, as_of) -> DataFrame:
    """Forecast of each customer's spend in the 180 days up to ``as_of``.

    ``rows`` are current purchases.  The model learns from customers' purchases
    before the window ahead of the forecast and their spend in that window, so
    nothing bought in the forecast window reaches it.  Returns customer_id,
    actual_spend, naive_spend (that of the window before) and predicted_spend.
    Without anyone to learn from, the naive figure is the forecast.
    """
    end = F.lit(as_of)
    cutoff, earlier = _before(end, SPEND_DAYS), _before(end, 2 * SPEND_DAYS)
    day = F.col("transaction_date")
    people = checkpointed(
        rows.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            activity_before(cutoff, "now"), activity_before(earlier, "then"),
            _spend(day >= cutoff).alias("actual_spend"),
            _spend((day >= earlier) & (day < cutoff)).alias("naive_spend"))
        .filter("now.orders > 0"))
    keep = ["customer_id", "actual_spend", "naive_spend"]
    known = people.filter("then.orders > 0").select(F.col("naive_spend").cast("double").alias(LABEL), "then.*")
    if known.isEmpty():
        return people.select(*keep, F.col("naive_spend").cast("double").alias("predicted_spend"))
    model = SPEND_MODEL.fit(known, SPEND_FEATURES)
    return model.predict(people.select(*keep, "now.*")).select(*keep, F.col("prediction").alias("predicted_spend"))


def ltv_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Write spend forecasts for the last 180 days, and how well they and the
    naive forecast did."""
    out = output_dir(spark, dataset_tag(root), "ltv_backtest")
    rows = purchases(spark, root)
    backtest_spend(rows, rows.select(F.max("transaction_date")).first()[0]).write.mode("overwrite").parquet(f"{out}/forecasts")
    found = spark.read.parquet(f"{out}/forecasts")
    spends = found.select(*[F.col(c).cast("double").alias(c) for c in found.columns if c != "customer_id"])
    figures = [(name, *(regression_figures(spends, "actual_spend", column)[f] for f in ("r2", "rmse", "mae")))
               for name, column in (("model", "predicted_spend"), ("naive", "naive_spend"))]
    spark.createDataFrame(figures, "forecast string, r2 double, rmse double, mae double").coalesce(1).write.mode(
        "overwrite").parquet(f"{out}/metrics")
    return found


def churn_scores(rows: DataFrame, as_of) -> DataFrame:
    """Probability that a customer buys nothing in the 90 days up to ``as_of``.

    Learned by logistic regression from four fifths of the customers, on the
    logarithms of their recency, frequency and spend before these days.  If those
    customers share one outcome, it is everyone's.
    """
    end = F.lit(as_of)
    cutoff, day = _before(end, CHURN_DAYS), F.col("transaction_date")
    past = day < cutoff
    people = (rows.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        elapsed_days(F.max(F.when(past, day)), cutoff).cast("int").alias("recency"),
        F.count_if(past).alias("frequency"), _spend(past).alias("monetary"),
        (F.count_if(~past) == 0).alias("churned")).filter("frequency > 0"))
    people = checkpointed(people)
    people = people.join(split_rows(people.select("customer_id")).select("customer_id", "is_test"), "customer_id")
    logs = {f"log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in ("recency", "frequency", "monetary")}
    points = checkpointed(VectorAssembler(inputCols=list(logs), outputCol="features").transform(people.withColumns(logs))
                          .withColumn("label", F.col("churned").cast("double")))
    train = points.filter("NOT is_test")
    low, high = train.agg(F.min("label"), F.max("label")).first()
    if low == high:
        scored = points.withColumn("churn_probability", F.lit(low).cast("double"))
    else:
        model = LogisticRegression(regParam=1e-4).fit(train)
        scored = model.transform(points).withColumn("churn_probability", vector_to_array("probability")[1])
    return scored.select("customer_id", "recency", "frequency", "monetary", "churned", "is_test", "churn_probability")


def churn_quality(scores: DataFrame) -> DataFrame:
    """One row on the test customers: how many churned, the mean probability of
    both outcomes, the squared error of the probability and the log loss."""
    p, y = F.col("churn_probability"), F.col("churned").cast("double")
    held = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    return scores.filter("is_test").agg(
        F.count("*").alias("customers"), F.count_if("churned").alias("churned"),
        F.avg(F.when(F.col("churned"), p)).alias("mean_if_churned"), F.avg(F.when(~F.col("churned"), p)).alias("mean_if_stayed"),
        F.avg((p - y) ** 2).alias("brier_score"),
        F.avg(-(y * F.log(held) + (1 - y) * F.log(1 - held))).alias("log_loss"))


def churn_prediction_job(spark: SparkSession, root: str) -> DataFrame:
    """Write churn probabilities and their quality on held-out customers."""
    out = output_dir(spark, dataset_tag(root), "churn")
    rows = purchases(spark, root)
    churn_scores(rows, rows.select(F.max("transaction_date")).first()[0]).write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    churn_quality(scores).coalesce(1).write.mode("overwrite").parquet(f"{out}/quality")
    return scores
