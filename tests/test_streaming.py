"""Streaming ingest and incremental refresh survive restarts and replays."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.sources.purchases import current_versions
from patronage.sources.tables import read_table
from patronage.streaming.purchases import (LOG_COLUMNS, SINK_SCHEMA, PurchaseMerger,
                                           daily_revenue_stream, purchase_stream_ingest,
                                           run_purchase_stream)
from patronage.streaming.refresh import MetricsRefresher
from patronage.streaming.store import PartitionedStore


LOG_TYPES = ("transaction_id long, customer_id long, transaction_date timestamp_ntz, "
             "product_category string, price decimal(18,2), quantity int, payment_method string, "
             "status string, total_amount decimal(18,2), loaded_at timestamp_ntz")


def _purchase(transaction, customer, day, loaded):
    """A made-up purchase of 5.00 on a day of March 2024."""
    return (transaction, customer, dt.datetime(2024, 3, day, 9), "Books", Decimal("5.00"), 1, "Card",
            "done", Decimal("5.00"), dt.datetime(2024, 3, loaded, 10))


def _recomputed(log):
    """Customer metrics of a whole log, straight from their definition."""
    return (current_versions(log).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count("*").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(18,2)").alias("monetary"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date")))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _split_by_month(spark, log, folder):
    """Write the log as one file per arrival month (oldest first)."""
    months = sorted(r[0] for r in log.select(F.date_format("loaded_at", "yyyy-MM")).distinct().collect())
    for i, m in enumerate(months):
        part = log.filter(F.date_format("loaded_at", "yyyy-MM") == m)
        part.coalesce(1).write.parquet(os.path.join(folder, f"chunk-{i:03d}"))
    return months


def test_stream_restart_gives_current_versions(spark, sf0001):
    log = read_table(spark, sf0001, "purchase_log")
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    staged = os.path.join(work, "staged")
    _split_by_month(spark, log, staged)
    chunks = sorted(os.listdir(staged))
    files = []
    for c in chunks:
        for f in os.listdir(os.path.join(staged, c)):
            if f.endswith(".parquet"):
                files.append((c, os.path.join(staged, c, f)))
    half = len(files) // 2
    sink, ckpt, daily = (os.path.join(work, n) for n in ("sink", "ckpt", "daily"))
    # First run sees half of the files, then stops.
    for c, f in files[:half]:
        os.link(f, os.path.join(src, f"{c}.parquet"))
    run_purchase_stream(spark, src, sink, ckpt, daily, "chunk-*.parquet", max_files_per_trigger=3)
    # Restart from the checkpoint after the rest arrive.
    for c, f in files[half:]:
        os.link(f, os.path.join(src, f"{c}.parquet"))
    run_purchase_stream(spark, src, sink, ckpt, daily, "chunk-*.parquet", max_files_per_trigger=3)
    got = PartitionedStore(spark, sink, SINK_SCHEMA, "purchase_day").read().select(*LOG_COLUMNS)
    assert got.count() == log.select("transaction_id").distinct().count()
    assert _rows(got, LOG_COLUMNS) == _rows(current_versions(log), LOG_COLUMNS)


def test_replayed_batch_changes_nothing(spark, sf0001):
    log = read_table(spark, sf0001, "purchase_log")
    work = tempfile.mkdtemp(prefix="replay-test-")
    merger = PurchaseMerger(spark, os.path.join(work, "sink"))
    merger(log, 0)
    first = _rows(merger.sink.read(), LOG_COLUMNS)
    merger(log, 0)
    assert _rows(merger.sink.read(), LOG_COLUMNS) == first


def test_refresh_equals_full_recompute_after_stop_and_restart(spark, sf0001):
    log = read_table(spark, sf0001, "purchase_log")
    base = tempfile.mkdtemp(prefix="refresh-test-")
    dates = sorted(r[0] for r in log.select(F.to_date("loaded_at")).distinct().collect())
    stop = dates[len(dates) // 2]
    first = MetricsRefresher(spark, base)
    first.run(log, until=stop)
    loaded = log.filter(F.to_date("loaded_at") <= F.lit(stop))
    expected_mid = _recomputed(loaded)
    cols = ["customer_id", "frequency", "monetary", "first_purchase_date", "last_purchase_date"]
    assert _rows(first.table(), cols) == _rows(expected_mid, cols)
    # A new refresher (a restart) resumes after the recorded date.
    second = MetricsRefresher(spark, base)
    assert second.last_merged() == stop
    second.run(log)
    expected = _recomputed(log)
    assert _rows(second.table(), cols) == _rows(expected, cols)
    assert second.last_merged() == max(dates)
    assert isinstance(stop, dt.date)


def test_correction_moving_a_purchase_to_another_day(spark):
    # Made-up log rows: transaction 7 is first recorded on 3 March and later
    # corrected to 5 March; transaction 8 keeps 3 March non-empty.
    d = dt.datetime
    first = [(7, 1, d(2024, 3, 3, 9), "Books", Decimal("5.00"), 1, "Card", "pending", Decimal("5.00"), d(2024, 3, 3, 10)),
             (8, 2, d(2024, 3, 3, 11), "Toys", Decimal("2.00"), 2, "Cash", "done", Decimal("4.00"), d(2024, 3, 3, 12)),
             (3, 3, d(2024, 3, 4, 8), "Food", Decimal("1.50"), 2, "Card", "done", Decimal("3.00"), d(2024, 3, 4, 9))]
    second = [(7, 1, d(2024, 3, 5, 9), "Books", Decimal("5.00"), 1, "Card", "done", Decimal("5.00"), d(2024, 3, 6, 10)),
              # a stale copy of transaction 3 arriving late changes nothing
              (3, 3, d(2024, 3, 9, 8), "Food", Decimal("1.50"), 2, "Card", "stale", Decimal("3.00"), d(2024, 3, 4, 8))]
    work = tempfile.mkdtemp(prefix="move-test-")
    merger = PurchaseMerger(spark, os.path.join(work, "sink"), os.path.join(work, "daily"))
    merger(spark.createDataFrame(first, LOG_TYPES), 0)
    merger(spark.createDataFrame(second, LOG_TYPES), 1)
    merger(spark.createDataFrame(second, LOG_TYPES), 1)  # replayed batch
    got = {r.transaction_id: (r.purchase_day, r.status) for r in merger.sink.read().collect()}
    assert got == {7: (dt.date(2024, 3, 5), "done"), 8: (dt.date(2024, 3, 3), "done"),
                   3: (dt.date(2024, 3, 4), "done")}
    daily = {r.purchase_day: r.purchases for r in merger.daily.read().collect()}
    assert daily == {dt.date(2024, 3, 3): 1, dt.date(2024, 3, 4): 1, dt.date(2024, 3, 5): 1}


STOPS = ["table before", "table after", "figures before", "figures after"]


def _stopping(store, after):
    """Makes the next write of ``store`` fail, before or after it is done."""
    write = store.replace_partitions

    def stopped(*args):
        if after:
            write(*args)
        raise InterruptedError
    store.replace_partitions = stopped


@pytest.mark.parametrize("stop", STOPS)
def test_stop_between_writes_then_replay(spark, stop):
    # The correction moves the only purchase of 3 March to 5 March and to
    # another customer.
    first = spark.createDataFrame([_purchase(7, 1, 3, 3), _purchase(8, 2, 4, 4)], LOG_TYPES)
    second = spark.createDataFrame([_purchase(7, 2, 5, 6)], LOG_TYPES)
    work = tempfile.mkdtemp(prefix="stop-test-")
    paths = os.path.join(work, "sink"), os.path.join(work, "daily")
    PurchaseMerger(spark, *paths)(first, 0)
    merger = PurchaseMerger(spark, *paths)
    _stopping(merger.sink if stop.startswith("table") else merger.daily, stop.endswith("after"))
    with pytest.raises(InterruptedError):
        merger(second, 1)
    merger = PurchaseMerger(spark, *paths)
    merger(second, 1)
    assert _rows(merger.sink.read(), ["transaction_id", "customer_id"]) == [(7, 2), (8, 2)]
    assert _rows(merger.daily.read(), ["purchase_day", "purchases"]) == [
        (dt.date(2024, 3, 4), 1), (dt.date(2024, 3, 5), 1)]


@pytest.mark.parametrize("stop", STOPS[1::2])
def test_refresh_stopped_between_writes(spark, stop):
    log = spark.createDataFrame([_purchase(7, 1, 3, 3), _purchase(8, 2, 4, 4), _purchase(7, 2, 5, 6)], LOG_TYPES)
    base = tempfile.mkdtemp(prefix="refresh-stop-test-")
    MetricsRefresher(spark, base).run(log, until=dt.date(2024, 3, 4))
    refresher = MetricsRefresher(spark, base)
    _stopping(refresher.merge.sink if stop.startswith("table") else refresher.merge.daily, stop.endswith("after"))
    with pytest.raises(InterruptedError):
        refresher.run(log)
    refresher = MetricsRefresher(spark, base)
    refresher.run(log)
    assert _rows(refresher.table(), ["customer_id", "frequency"]) == [(2, 2)]


@pytest.mark.parametrize("parts", [1, 3])
def test_log_in_a_folder_of_part_files(spark, parts):
    rows = [_purchase(i, i % 3, 1 + i % 5, 9) for i in range(30)]
    root = tempfile.mkdtemp(prefix="folder-test-")
    spark.createDataFrame(rows, LOG_TYPES).repartition(parts).write.parquet(f"{root}/purchase_log.parquet")
    assert purchase_stream_ingest(spark, root).count() == 30
    assert daily_revenue_stream(spark, root).agg(F.sum("purchases")).first()[0] == 30
