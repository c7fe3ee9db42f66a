"""Orders matched to receipts as both arrive: made-up rows on the edges of each limit, batch sizes and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from procurespark.schemas import GOODS_RECEIPTS, PURCHASE_ORDERS
from procurespark.session import run_folder
from procurespark.streaming.order_receipts import matched_orders, start_order_receipt_match

# Made-up orders (id, expected delivery, load time, status) and receipts (order id, load time), one list for each landed file.
ORDERS = [
    [("A", "2024-01-10", "2024-01-01 08:00:00.000001", "Approved"), ("A", "2024-01-10", "2024-01-01 08:00:00.000001", "Approved"),
     ("B", "2024-01-10", "2024-01-01 09:00:00", "Approved"), ("C", "2024-01-10", "2024-01-01 09:00:00", "Draft"), (None, "2024-01-02", "2024-01-01 09:00:00", "Approved")],
    [("D", "2024-05-30", "2024-05-01 00:00:00", "Approved"), ("E", "2024-05-30", "2024-05-01 00:00:00", "Approved"), ("F", "2024-01-01", "2024-05-01 00:00:00", "Approved"),
     ("G", "2024-06-20", "2024-05-02 00:00:00", "Approved")],
    [("W", "2024-06-20", "2024-06-10 00:00:00", "Approved"), ("H", None, "2024-06-14 00:00:00", "Approved")],
]
RECEIPTS = [
    [("D", "2024-01-02 00:00:00"), ("E", "2024-01-01 23:59:59.999999"), ("A", "2024-01-24 23:59:59.999999"), ("B", "2024-01-25 00:00:00")],
    [("A", "2024-02-01 00:00:00")],
    [("E", "2024-06-14 00:00:00"), ("G", "2024-06-14 00:00:00"), ("X", "2024-06-14 00:00:00")],
]
EXPECTED = {
    ("A", "Received", "2024-01-24 23:59:59.999999"), ("B", "Overdue", None), (None, "Overdue", None), ("D", "Received", "2024-01-02 00:00:00"),
    ("E", "Overdue", None), ("F", "Overdue", None), ("G", "Received", "2024-06-14 00:00:00"),
}


def land(spark, spec, rows, columns, folder):
    given = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    fields = [F.col(f.name).cast(f.dataType) if f.name in columns else F.lit(None).cast(f.dataType) for f in spec.raw.fields]
    given.select(*(c.alias(f.name) for c, f in zip(fields, spec.raw.fields))).coalesce(1).write.mode("append").parquet(folder)


def test_orders_match_receipts_for_any_batch_size_and_after_restarts(spark):
    for files_per_batch, restart in ((1, True), (3, False)):
        root = run_folder(spark, "order-receipts")
        start = lambda: start_order_receipt_match(spark, f"{root}/orders", f"{root}/receipts", f"{root}/out", f"{root}/state", files_per_batch)
        for orders, receipts in zip(ORDERS, RECEIPTS):
            land(spark, PURCHASE_ORDERS, orders, ["POID", "ExpectedDelivery", "LoadedAt", "POStatus"], f"{root}/orders")
            land(spark, GOODS_RECEIPTS, receipts, ["POID", "LoadedAt"], f"{root}/receipts")
            if restart:
                start()
        start()
        found = [(r.POID, r.MatchStatus, r.FirstReceiptAt) for r in matched_orders(spark, f"{root}/out").select(
            "POID", "MatchStatus", F.date_format("FirstReceiptAt", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("FirstReceiptAt")).collect()]
        assert len(found) == len(EXPECTED)
        assert set(found) == {(o, s, t and t.ljust(26, "0") if t and "." in t else t and t + ".000000") for o, s, t in EXPECTED}


def test_every_loaded_row_moves_the_clock_and_settled_orders_are_not_carried_on(spark):
    root = run_folder(spark, "order-receipts")
    # Made-up orders and receipts.
    land(spark, PURCHASE_ORDERS, [("B", "2024-01-10", "2024-01-01 09:00:00", "Approved"), ("R", "2024-01-10", "2024-01-01 09:00:00", "Approved"),
                                  ("C", "2024-01-10", "2024-06-01 09:00:00", "Draft")],
         ["POID", "ExpectedDelivery", "LoadedAt", "POStatus"], f"{root}/orders")
    land(spark, GOODS_RECEIPTS, [("R", "2024-01-05 00:00:00")], ["POID", "LoadedAt"], f"{root}/receipts")
    start_order_receipt_match(spark, f"{root}/orders", f"{root}/receipts", f"{root}/out", f"{root}/state", None)
    assert {(r.POID, r.MatchStatus) for r in matched_orders(spark, f"{root}/out").collect()} == {("B", "Overdue"), ("R", "Received")}
    assert spark.read.option("recursiveFileLookup", "true").schema("ReceiptAt timestamp_ntz").parquet(f"{root}/out/data/*/receipts").isEmpty()
