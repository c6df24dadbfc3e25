"""Product recommendations for invoice-shop customers from shared purchases.

Two products are similar if the same customers bought both.  Customers with very
many products are paired piece by piece, so no task forms all pairs of one
customer, and pairs are counted before they are shuffled.  Scores are summed where
customers and a block of candidates meet; only the best of each block leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.session import checkpointed, dataset_tag, output_dir
from patronage.sources.adapters import adapt_invoices
from patronage.sources.tables import read_table

PIECE = 500  # products of a customer that are paired with all others at once
CANDIDATES = 512     # products that are scored together
PURCHASES = 4_000_000  # purchases they are scored for at once
UNIT = 10 ** 15      # of a similarity, so that sums are exact; scores have 6 places


def products_bought(lines: DataFrame) -> DataFrame:
    """``(customer_id, stock_code)``, once each, from adapted invoice lines.
    Returns, missing customers and charges (codes without a digit) are left out."""
    return (lines.filter(F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & F.col("stock_code").rlike("[0-9]"))
            .select(F.col("customer_id").cast("string").alias("customer_id"), "stock_code").distinct())


def similar_products(bought: DataFrame, piece: int = PIECE) -> DataFrame:
    """``(stock_code, other, similarity)`` in both directions: customers who
    bought both, divided by the root of the product of each one's buyers."""
    sizes = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / piece).cast("int").alias("pieces"))
    sized = bought.join(sizes, "customer_id")
    left = sized.withColumn("piece", F.pmod(F.xxhash64("stock_code"), "pieces").cast("int")).drop("pieces")
    right = sized.select("customer_id", F.col("stock_code").alias("other"),
                         F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    both = (left.join(right, ["customer_id", "piece"]).filter("stock_code < other")
            .groupBy("stock_code", "other").agg(F.count("*").alias("both")))
    buyers = bought.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    similarity = F.col("both") / F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers"))
    once = (both.join(buyers, "stock_code")
            .join(buyers.select(F.col("stock_code").alias("other"), F.col("buyers").alias("other_buyers")), "other")
            .select("stock_code", "other", similarity.alias("similarity")))
    # Both directions from one row, so that pairs are counted once.
    ends = F.array(F.struct("stock_code", "other"), F.struct(F.col("other").alias("stock_code"), F.col("stock_code").alias("other")))
    return once.select(F.explode(ends).alias("ends"), "similarity").select("ends.*", "similarity")


def _best_of_block(top: int):
    """The ``top`` candidates of a block for each customer."""
    def run(bought: pa.Table, similar: pa.Table) -> pa.Table:
        column = lambda table, name: table[name].combine_chunks()
        known, others = (pc.unique(column(similar, c)) for c in ("stock_code", "other"))
        others = others.take(pc.sort_indices(others))
        place = lambda codes, among: pc.fill_null(pc.index_in(codes, among), -1).to_numpy(zero_copy_only=False)
        weights = np.zeros((len(known) + 1, len(others)), np.int64)  # the last row is for products similar to none here
        weights[place(column(similar, "stock_code"), known), place(column(similar, "other"), others)] = np.rint(
            column(similar, "similarity").to_numpy() * UNIT)
        bought = bought.sort_by("customer_id") if len(others) else bought.slice(0, 0)
        codes, customers = column(bought, "stock_code"), column(bought, "customer_id").dictionary_encode()
        product, own = place(codes, known), place(codes, others)
        customer = customers.indices.to_numpy()
        first = np.flatnonzero(np.diff(customer, prepend=-1))
        found, at = [], 0
        while at < len(first):
            end = max(at + 1, np.searchsorted(first, first[at] + 4096))
            rows = slice(first[at], first[end] if end < len(first) else len(product))
            sums = np.add.reduceat(weights[product[rows]], first[at:end] - first[at])
            held = own[rows] >= 0
            sums[customer[rows][held] - at, own[rows][held]] = 0
            score = (sums + UNIT // 2_000_000) // (UNIT // 1_000_000)
            order = np.argsort(-score, axis=1, kind="stable")[:, :top]  # equal ones stay in the order of their codes
            score = np.take_along_axis(score, order, 1)
            row, n = np.nonzero(score)
            found.append((row + at, order[row, n], score[row, n]))
            at = end
        row, other, score = map(np.concatenate, zip(*found)) if found else [np.zeros(0, int)] * 3
        return pa.table({"customer_id": customers.dictionary.take(pa.array(row)).cast(pa.string()),
                         "stock_code": others.take(pa.array(other)).cast(pa.string()), "score": score / 1e6})
    return run


def recommendations(bought: DataFrame, top: int = 10, candidates: int = CANDIDATES, purchases: int = PURCHASES) -> DataFrame:
    """The ``top`` products that each customer has not bought and that are most
    similar to those bought.  Sums are of whole numbers, so the order of rows does
    not matter; equal scores go by product code."""
    bought = checkpointed(bought)
    n, products = bought.agg(F.count("*"), F.count_distinct("stock_code")).first()
    blocks, parts = -(-products // candidates) or 1, -(-n // purchases) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    bucket = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    customers = bought.select("*", bucket("customer_id", parts).alias("part"), every(blocks).alias("block"))
    similar = similar_products(bought).select("*", every(parts).alias("part"), bucket("other", blocks).alias("block"))
    scores = customers.groupBy("part", "block").cogroup(similar.groupBy("part", "block")).applyInArrow(
        _best_of_block(top), "customer_id string, stock_code string, score double")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    return (scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "stock_code", "score"))


def recommend_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Write ten recommendations for each invoice-shop customer."""
    path = output_dir(spark, dataset_tag(root), "recommendations")
    lines = adapt_invoices(read_table(spark, root, "invoice_lines"))
    recommendations(products_bought(lines)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
