"""Declared schemas of the input tables and a typed reader.

Inputs are read with these schemas rather than inferred ones, so a file whose
types drift fails at read time instead of producing wrong reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS, _DATE, _MONEY = T.TimestampNTZType(), T.DateType(), T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    # customer dimension of the canonical shape
    "shoppers": _schema(
        ("customer_id", _L), ("age", _I), ("gender", _S), ("city", _S),
        ("customer_type", _S), ("registration_date", _DATE),
        ("annual_income_k", _D), ("spending_score_1_100", _I)),
    # purchase fact of the canonical shape, in arrival order
    "purchase_log": _schema(
        ("transaction_id", _L), ("customer_id", _L), ("transaction_date", _TS),
        ("product_category", _S), ("price", _MONEY), ("quantity", _I),
        ("payment_method", _S), ("status", _S), ("total_amount", _MONEY),
        ("loaded_at", _TS)),
    # marketing playbook: one action per segment name
    "segment_actions": _schema(("segment", _S), ("action", _S)),
    # retail-shop shape
    "retail_members": _schema(
        ("CustomerID", _L), ("Gender", _S), ("Age", _I),
        ("Annual_Income_k", _D), ("Spending_Score_1_100", _I)),
    "retail_receipts": _schema(
        ("TransactionID", _L), ("CustomerID", _L), ("TransactionDate", _S),
        ("ProductCategory", _S), ("Amount", _D), ("Quantity", _I),
        ("PaymentMethod", _S), ("TotalAmount", _D)),
    # marketplace shape
    "market_buyers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S), ("customer_city", _S),
        ("customer_state", _S)),
    "market_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_date", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS)),
    "market_order_lines": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S),
        ("seller_id", _S), ("shipping_limit_date", _TS), ("price", _D),
        ("freight_value", _D)),
    # invoice-shop shape
    "invoice_accounts": _schema(("CustomerID", _S), ("Country", _S)),
    "invoice_lines": _schema(
        ("Invoice", _S), ("StockCode", _S), ("Description", _S),
        ("Quantity", _I), ("InvoiceDate", _TS), ("Price", _D),
        ("CustomerID", _S), ("Country", _S), ("TotalAmount", _D)),
}

# The ten input tables, in the order reports list them.
INPUT_TABLES = list(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown input table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
