"""Adapters from the three delivered shop shapes to canonical transactions.

Each adapter renames and retypes columns at the edge so the scoring code
sees one shape: ``customer_id``, ``transaction_date``, ``total_amount`` and
the optional descriptive columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.dates import parse_date_text
from patronage.sources.purchases import customers as canonical_customers
from patronage.sources.purchases import purchases as canonical_purchases
from patronage.sources.tables import read_table

RETAIL_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "product_category",
                  "price", "quantity", "payment_method", "total_amount"]


def adapt_retail(receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(transactions, quarantine): receipts with a readable date become
    canonical rows; the others are kept whole in the quarantine frame."""
    parsed = receipts.withColumn("_ts", parse_date_text("TransactionDate"))
    good = parsed.filter(F.col("_ts").isNotNull()).select(
        F.col("TransactionID").alias("transaction_id"),
        F.col("CustomerID").alias("customer_id"),
        F.col("_ts").alias("transaction_date"),
        F.col("ProductCategory").alias("product_category"),
        F.col("Amount").alias("price"),
        F.col("Quantity").alias("quantity"),
        F.col("PaymentMethod").alias("payment_method"),
        F.col("TotalAmount").alias("total_amount"))
    bad = parsed.filter(F.col("_ts").isNull()).drop("_ts")
    return good, bad


def adapt_invoices(lines: DataFrame) -> DataFrame:
    """Invoice lines without cancellations (Invoice starting with a capital
    C); repeated lines stay."""
    return lines.filter(~F.col("Invoice").startswith("C")).select(
        F.col("Invoice").alias("invoice"), F.col("StockCode").alias("stock_code"),
        F.col("CustomerID").alias("customer_id"), F.col("InvoiceDate").alias("transaction_date"),
        F.col("Quantity").alias("quantity"), F.col("Price").alias("price"),
        F.col("TotalAmount").alias("total_amount"), F.col("Country").alias("country"))


def adapt_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order line matched to its order (inner join on order_id),
    total = price + freight.  Cancelled orders stay in."""
    o = orders.select("order_id", "customer_id", F.col("order_purchase_date").alias("transaction_date"),
                      "order_status")
    return lines.join(o, "order_id").select(
        "order_id", "order_item_id", "customer_id", "transaction_date", "order_status",
        "product_id", "seller_id", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_amount"))


@dataclass(frozen=True)
class Bundle:
    """Canonical inputs of one dataset: transactions and customers."""
    kind: str
    transactions: DataFrame
    customers: DataFrame


BUNDLE_KINDS = ("standard", "retail", "invoice", "marketplace")


def load_bundle(spark: SparkSession, root: str, kind: str) -> Bundle:
    """Load the tables of a named input shape through its adapter."""
    if kind == "standard":
        return Bundle(kind, canonical_purchases(spark, root), canonical_customers(spark, root))
    if kind == "retail":
        tx, _ = adapt_retail(read_table(spark, root, "retail_receipts"))
        members = read_table(spark, root, "retail_members").select(
            F.col("CustomerID").alias("customer_id"), F.col("Gender").alias("gender"),
            F.col("Age").alias("age"), F.col("Annual_Income_k").alias("annual_income_k"),
            F.col("Spending_Score_1_100").alias("spending_score_1_100"))
        return Bundle(kind, tx, members)
    if kind == "invoice":
        tx = adapt_invoices(read_table(spark, root, "invoice_lines"))
        accounts = read_table(spark, root, "invoice_accounts").select(
            F.col("CustomerID").alias("customer_id"), F.col("Country").alias("country"))
        return Bundle(kind, tx, accounts)
    if kind == "marketplace":
        tx = adapt_order_lines(read_table(spark, root, "market_orders"),
                               read_table(spark, root, "market_order_lines"))
        buyers = read_table(spark, root, "market_buyers")
        return Bundle(kind, tx, buyers)
    raise ValueError(f"unknown bundle kind {kind!r}; expected one of {BUNDLE_KINDS}")
