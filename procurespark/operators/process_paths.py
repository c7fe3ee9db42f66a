"""The paths that orders take from order to payment, found from the dates of their documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.operators.changes import distinct_changes


def order_steps(orders: DataFrame, changes: DataFrame, receipts: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per dated step of an order id: POID, Day, Place (its rank within a day), Step and Document."""
    feed = distinct_changes(changes)
    bills = invoices.where("InvoiceID IS NOT NULL").select("InvoiceID", "POID").distinct()
    sources = [
        ("Order", orders, "PODate", "POID"),
        ("Change", feed.where("Op <> 'D'"), "ChangedAt", "ChangeSeq"),
        ("Delete", feed.where("Op = 'D'"), "ChangedAt", "ChangeSeq"),
        ("Receipt", receipts, "ReceivedDate", "GRID"),
        ("Invoice", invoices, "InvoiceDate", "InvoiceID"),
        ("Payment", payments.join(bills, "InvoiceID"), "PaymentDate", "PaymentID"),
    ]
    steps = (rows.select("POID", F.to_date(day).alias("Day"), F.lit(place).alias("Place"), F.lit(step).alias("Step"), F.col(document).cast("string").alias("Document"))
             for place, (step, rows, day, document) in enumerate(sources))
    return reduce(DataFrame.unionByName, steps).where("POID IS NOT NULL AND Day IS NOT NULL").distinct()


def order_process_paths(orders: DataFrame, changes: DataFrame, receipts: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """How many orders take each path, and the mean number of days from the first step to the last."""
    per_order = order_steps(orders, changes, receipts, invoices, payments).groupBy("POID").agg(
        F.array_sort(F.collect_list(F.struct("Day", "Place", "Step"))).alias("Steps"),
        F.datediff(F.max("Day"), F.min("Day")).alias("Days"), F.bool_or(F.col("Step") == "Order").alias("Ordered"))
    return per_order.where("Ordered").groupBy(F.array_join("Steps.Step", " > ").alias("Path")).agg(
        F.count(F.lit(1)).alias("Orders"), F.avg("Days").alias("AvgDays"))


ORDER_PROCESS_PATHS_SQL = """
, c AS (SELECT DISTINCT * REPLACE (trim(POID) AS POID) FROM po_changes),
s AS (SELECT POID, PODate AS d, 0 AS k, 'Order' AS s, POID AS doc FROM clean_purchase_orders
      UNION SELECT POID, ChangedAt::DATE, CASE WHEN Op = 'D' THEN 2 ELSE 1 END, CASE WHEN Op = 'D' THEN 'Delete' ELSE 'Change' END, ChangeSeq::VARCHAR FROM c
      UNION SELECT POID, ReceivedDate, 3, 'Receipt', GRID FROM clean_goods_receipts
      UNION SELECT POID, InvoiceDate, 4, 'Invoice', InvoiceID FROM clean_invoices
      UNION SELECT i.POID, PaymentDate, 5, 'Payment', PaymentID FROM clean_payments JOIN clean_invoices i USING (InvoiceID)),
p AS (SELECT string_agg(s, ' > ' ORDER BY d, k) AS Path, max(d) - min(d) AS days FROM s
      WHERE POID IS NOT NULL AND d IS NOT NULL GROUP BY POID HAVING bool_or(k = 0))
SELECT Path, count(*)::BIGINT AS Orders, avg(days)::DOUBLE AS AvgDays FROM p GROUP BY Path
"""
