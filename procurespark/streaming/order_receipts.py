"""Orders matched to goods receipts while both arrive, and orders whose goods are severely overdue.

Orders and receipts are read as one stream with one clock: the latest load time of either table.
Each micro-batch joins its rows, the orders that still wait and the receipts that an order to come may still
claim, and stores what it finds in a new folder: the settled orders, and what the next micro-batch has to know.
An order waits until a receipt counts for it or its deadline passes, and a receipt is forgotten when it has
become too old for any new order, so what is carried on follows the open orders and not the age of the
stream. A commit record names one folder for each micro-batch, so a stopped stream resumes without losing or repeating rows.

Both tables have to arrive in the order of their load times: files of one micro-batch may overlap, but no later
batch may hold rows as old as an earlier one. ``lateness`` allows for rows that are late by up to that time and
holds overdue reports back as long. Rows without a load time have no place in the stream and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurespark.functions.joins import PRIVATE_KEY_PREFIX, attach_scalars, spread_key
from procurespark.operators.cleaning import clean_columns
from procurespark.schemas import GOODS_RECEIPTS, PURCHASE_ORDERS
from procurespark.streaming.ingest import _committed, _read_batches, _run, _source, commit_batch, new_batch_folder

SEVERE_DAYS = 15
CLAIM_DAYS = 120

MATCH_SCHEMA = "POID string, VendorID string, ExpectedDelivery date, LoadedAt timestamp_ntz, MatchStatus string, FirstReceiptAt timestamp_ntz"
RECEIPT_SCHEMA = "POID string, ReceiptAt timestamp_ntz"
CLOCK_SCHEMA = "Clock timestamp_ntz"


def match_orders(orders: DataFrame, receipts: DataFrame, clock: DataFrame) -> DataFrame:
    """One row per order, with ``MatchStatus`` null while it still waits. ``clock`` has one row.

    An order is 'Received' when a receipt of its order id is loaded before the 15th day after its expected delivery, and
    at most 120 days before the order; it is 'Overdue' when the clock reaches that day without one.
    """
    # Orders without an id match nothing; keys of their own spread them over the tasks.
    key = spread_key(F.col("POID"), F.concat_ws("|", "VendorID", "LoadedAt"))
    asked = orders.select(key.alias("OrderKey"), "VendorID", "ExpectedDelivery", "LoadedAt")
    deadline = f"CAST(date_add(ExpectedDelivery, {SEVERE_DAYS}) AS timestamp_ntz)"
    claimed = F.expr(f"OrderKey = POID AND ReceiptAt < {deadline} AND ReceiptAt >= LoadedAt - INTERVAL {CLAIM_DAYS} DAY")
    first = asked.join(receipts, claimed, "left").groupBy("OrderKey", "VendorID", "ExpectedDelivery", "LoadedAt").agg(
        F.min("ReceiptAt").alias("FirstReceiptAt"))
    return attach_scalars(first, clock).select(
        F.when(~F.startswith("OrderKey", F.lit(PRIVATE_KEY_PREFIX)), F.col("OrderKey")).alias("POID"), "VendorID", "ExpectedDelivery", "LoadedAt",
        F.when(F.col("FirstReceiptAt").isNotNull(), "Received").when(F.expr(f"{deadline} <= Clock"), "Overdue").alias("MatchStatus"), "FirstReceiptAt")


def _match_writer(sink: str, lateness: str):
    """Settle the orders of a micro-batch and those that waited, as far as the rows and the clock allow."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, new_batch_folder(sink, batch_id)
        committed = _committed(spark, sink)
        last = max((i for i in committed if i < batch_id), default=None)

        def carried(part: str, schema: str) -> DataFrame:
            return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{committed[last]}/{part}")

        def stored(rows: DataFrame, part: str, schema: str) -> DataFrame:
            rows.write.mode("errorifexists").parquet(f"{folder}/{part}")
            return spark.read.schema(schema).parquet(f"{folder}/{part}")

        before = carried("clock", CLOCK_SCHEMA).agg(F.max("Clock").alias("Before"))
        times = batch.select((F.col("LoadedAt") - F.expr(f"INTERVAL '{lateness}'")).alias("Clock"))
        clock = stored(times.unionByName(carried("clock", CLOCK_SCHEMA)).agg(F.max("Clock").alias("Clock")), "clock", CLOCK_SCHEMA)

        # Rows as old as the clock of the last batch have been seen or come too late.
        new = attach_scalars(batch, before).where("Before IS NULL OR LoadedAt > Before")
        orders = carried("orders", MATCH_SCHEMA).where("MatchStatus IS NULL").select("POID", "VendorID", "ExpectedDelivery", "LoadedAt").unionByName(
            new.where("IsOrder AND POStatus = 'Approved' AND ExpectedDelivery IS NOT NULL").select("POID", "VendorID", "ExpectedDelivery", "LoadedAt"))
        receipts = carried("receipts", RECEIPT_SCHEMA).unionByName(
            new.where("NOT IsOrder AND POID IS NOT NULL").select("POID", F.col("LoadedAt").alias("ReceiptAt")))
        stored(match_orders(orders, receipts, clock), "orders", MATCH_SCHEMA)
        stored(attach_scalars(receipts, clock).where(f"ReceiptAt + INTERVAL {CLAIM_DAYS} DAY >= Clock").drop("Clock"), "receipts", RECEIPT_SCHEMA)
        commit_batch(spark, sink, batch_id, folder)
    return write


def start_order_receipt_match(
    spark: SparkSession, orders_source: str, receipts_source: str, sink: str, checkpoint: str,
    files_per_batch: int | None = 1, available_now: bool = True, lateness: str = "0 seconds",
):
    """Read both folders of landed files and add the settled orders of each micro-batch to ``sink``."""
    orders, receipts = (_source(spark, path, spec.raw, files_per_batch).select(*clean_columns(spec)).where("LoadedAt IS NOT NULL")
                        for path, spec in ((orders_source, PURCHASE_ORDERS), (receipts_source, GOODS_RECEIPTS)))
    rows = orders.select("POID", "VendorID", "ExpectedDelivery", "POStatus", "LoadedAt", F.lit(True).alias("IsOrder")).unionByName(
        receipts.select("POID", "LoadedAt", F.lit(False).alias("IsOrder")), allowMissingColumns=True)
    return _run(rows.writeStream.foreachBatch(_match_writer(sink.rstrip("/"), lateness)), checkpoint, available_now)


def matched_orders(spark: SparkSession, sink: str) -> DataFrame:
    """The orders settled so far."""
    return _read_batches(spark, sink, "orders", MATCH_SCHEMA).where("MatchStatus IS NOT NULL")
