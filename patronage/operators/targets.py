"""Lifetime-value targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.hashing import seeded_uniform


def trailing_year_target(purchase_rows: DataFrame, customers: DataFrame, as_of: Column,
                         horizon_days: int = 365, lookback_days: int = 365) -> DataFrame:
    """max(0, spend / 12 * horizon / 30 * m) from each customer's purchases
    dated at or after as_of - lookback, with m = 1.2 for >= 10 such rows,
    1.0 for >= 5, else 0.8.  Every customer of ``customers`` appears;
    customers without recent rows get 0."""
    start = as_of - F.make_dt_interval(F.lit(lookback_days))
    window = (purchase_rows.filter(F.col("customer_id").isNotNull()
                                   & (F.col("transaction_date") >= start))
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("window_rows"),
                   F.sum(F.col("total_amount").cast("double")).alias("_spend")))
    c = F.coalesce(F.col("window_rows"), F.lit(0))
    mult = F.when(c >= 10, 1.2).when(c >= 5, 1.0).otherwise(0.8)
    value = F.coalesce(F.col("_spend"), F.lit(0.0)) / 12.0 * horizon_days / 30.0 * mult
    return (customers.select("customer_id").join(window, "customer_id", "left")
            .select("customer_id", c.cast("long").alias("window_rows"),
                    F.when(c == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), value))
                    .alias("ltv_target")))


def formula_target(rfm: DataFrame, seed: int = 42, growth: float = 1.2, months: int = 12,
                   noise: float = 0.2) -> DataFrame:
    """growth x months x monetary times a repeatable factor in
    [1 - noise, 1 + noise) fixed per customer and seed."""
    u = seeded_uniform("customer_id", seed, "ltv-noise")
    factor = F.lit(1.0 - noise) + u * (2 * noise)
    return rfm.withColumn("actual_ltv", F.col("monetary").cast("double") * (growth * months) * factor)
