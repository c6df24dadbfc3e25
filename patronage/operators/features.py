"""Per-customer behaviour, tenure and velocity features, imputation and
standardisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import elapsed_days

FEATURE_COLUMNS = ["customer_id", "product_categories", "payment_methods", "avg_amount",
                   "amount_std", "total_spent", "avg_quantity", "total_quantity",
                   "customer_lifetime_days", "avg_days_between_purchases", "purchase_velocity",
                   "total_spent_per_day", "frequency_per_month", "monetary_per_purchase"]


def behaviour_features(purchase_rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Distinct categories and payment methods, amount mean / sample std /
    sum and quantity mean / sum per customer (NULL customers left out)."""
    amount = F.col("total_amount").cast("double")
    return (purchase_rows.filter(F.col(key).isNotNull()).groupBy(key)
            # Sets leave one row per purchase; two distinct counts would triple the rows.
            .agg(F.size(F.collect_set("product_category")).cast("long").alias("product_categories"),
                 F.size(F.collect_set("payment_method")).cast("long").alias("payment_methods"),
                 F.avg(amount).alias("avg_amount"),
                 F.stddev_samp(amount).alias("amount_std"),
                 F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_spent"),
                 F.avg("quantity").cast("double").alias("avg_quantity"),
                 F.sum("quantity").cast("long").alias("total_quantity")))


def tenure_velocity(rfm: DataFrame) -> DataFrame:
    """Lifetime and per-day / per-month rates from first and last purchase,
    frequency and monetary.  Rates over a zero lifetime are NULL."""
    life = elapsed_days("first_purchase_date", "last_purchase_date")
    freq, money = F.col("frequency").cast("double"), F.col("monetary").cast("double")
    life_d = F.col("customer_lifetime_days").cast("double")
    return (rfm.withColumn("customer_lifetime_days", life)
            .withColumn("avg_days_between_purchases", life_d / freq)
            .withColumn("purchase_velocity", F.try_divide(freq, life_d / 30.0))
            .withColumn("total_spent_per_day", F.try_divide(money, life_d))
            .withColumn("frequency_per_month", freq / 12.0)
            .withColumn("monetary_per_purchase", money / freq))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become NULL."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def impute_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing, NaN and infinite values become 0."""
    return df.withColumns({c: F.coalesce(finite_or_null(F.col(c)), F.lit(0.0)) for c in columns})


def impute_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing, NaN and infinite values become the mean of the finite ones
    (one aggregation; the means reach the driver)."""
    cleaned = df.withColumns({c: finite_or_null(F.col(c)) for c in columns})
    means = cleaned.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return cleaned.withColumns({c: F.coalesce(F.col(c), F.lit(means[c] if means[c] is not None else 0.0))
                                for c in columns})


def standardize(df: DataFrame, columns: list[str], fit_on: DataFrame | None = None,
                prefix: str = "") -> DataFrame:
    """(x - mean) / population std, 0 for a constant column.  Statistics are
    fitted on ``fit_on`` (default ``df``) in one aggregation."""
    src = fit_on if fit_on is not None else df
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    st = src.agg(*aggs).first()
    out = {}
    for c in columns:
        m, s = st[f"m_{c}"], st[f"s_{c}"]
        if not s:
            out[prefix + c] = F.lit(0.0)
        else:
            out[prefix + c] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
    return df.withColumns(out)
