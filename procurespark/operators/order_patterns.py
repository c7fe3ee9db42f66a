"""Patterns in a vendor's orders over time: orders split below an approval limit, and creeping prices.

Both look at the orders of a vendor around or before each order. A vendor may hold a large share of all orders, so its orders
are summed per day first. Windows then run over days, and their results go back to the orders by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurespark.functions.expressions import money
from procurespark.functions.sqltext import money_avg_sql


def latest_orders(orders: DataFrame, *ties: str) -> DataFrame:
    """One row per order id: the last loaded, and of several the largest in ``ties``. Columns: POID and ``ties``."""
    return orders.groupBy("POID").agg(F.max(F.struct("LoadedAt", *ties)).alias("o")).select("POID", *(f"o.{c}" for c in ties))


def split_orders(orders: DataFrame, limit: int = 50_000, days: int = 7) -> DataFrame:
    """Orders below ``limit`` that reach it together with others of the vendor within ``days`` successive days."""
    small = latest_orders(orders, "TotalAmount", "PODate", "VendorID").where(
        f"VendorID IS NOT NULL AND PODate IS NOT NULL AND TotalAmount > 0 AND TotalAmount < {limit}")
    per_day = small.groupBy("VendorID", "PODate").agg(F.sum(money("TotalAmount")).alias("Amount"), F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("VendorID").orderBy(F.unix_date("PODate"))
    ahead, behind = by_day.rangeBetween(0, days - 1), by_day.rangeBetween(1 - days, 0)
    spans = per_day.select("VendorID", "PODate", F.sum("Amount").over(ahead).alias("Amount"), F.sum("n").over(ahead).alias("n"))
    # The largest span that holds a day; of equal ones the earliest.
    span = F.when(F.col("Amount") >= limit, F.struct("Amount", (-F.unix_date("PODate")).alias("start"), "n"))
    best = spans.select("VendorID", "PODate", F.max(span).over(behind).alias("s")).where("s IS NOT NULL")
    return small.join(best, ["VendorID", "PODate"]).select(
        "POID", "VendorID", "PODate", "TotalAmount", F.date_from_unix_date(-F.col("s.start")).alias("SpanStart"),
        F.col("s.n").alias("SpanOrders"), F.col("s.Amount").cast("double").alias("SpanAmount"))


def price_variance_by_material(orders: DataFrame) -> DataFrame:
    """Each order's unit price against the prices that its vendor took for the same material on earlier days."""
    latest = latest_orders(orders.withColumn("Material", F.lower("Material")), "UnitPrice", "PODate", "VendorID", "Material").where(
        "VendorID IS NOT NULL AND PODate IS NOT NULL AND UnitPrice > 0 AND Material NOT IN ('', 'unknown')")
    series = ["VendorID", "Material"]
    per_day = latest.groupBy(*series, "PODate").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("UnitPrice")).alias("total"), F.min("UnitPrice").alias("lowest"))
    earlier = Window.partitionBy(*series).orderBy("PODate").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select(*series, "PODate", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("EarlierOrders"),
                            F.sum("total").over(earlier).alias("total"), F.min("lowest").over(earlier).alias("LowestEarlierPrice"))
    mean = F.try_divide(F.col("total").cast("double"), F.col("EarlierOrders").cast("double"))
    return latest.join(before, [*series, "PODate"]).select(
        "POID", *series, "PODate", "UnitPrice", "EarlierOrders", mean.alias("AvgEarlierPrice"), "LowestEarlierPrice",
        (F.col("UnitPrice") / mean * 100).alias("PriceIndex"))


SPLIT_ORDERS_SQL = """, small AS (
  SELECT POID, VendorID, PODate, TotalAmount FROM (
    SELECT * FROM clean_purchase_orders QUALIFY row_number() OVER (
      PARTITION BY POID ORDER BY LoadedAt DESC, TotalAmount DESC, PODate DESC NULLS LAST, VendorID DESC NULLS LAST) = 1)
  WHERE VendorID IS NOT NULL AND PODate IS NOT NULL AND TotalAmount > 0 AND TotalAmount < 50000),
spans AS (
  SELECT s.VendorID, s.PODate AS SpanStart, count(*) AS SpanOrders, sum(o.TotalAmount::DECIMAL(18,2)) AS SpanAmount
  FROM (SELECT DISTINCT VendorID, PODate FROM small) s JOIN small o ON o.VendorID = s.VendorID AND o.PODate BETWEEN s.PODate AND s.PODate + 6
  GROUP BY s.VendorID, s.PODate HAVING sum(o.TotalAmount::DECIMAL(18,2)) >= 50000)
SELECT o.POID, o.VendorID, o.PODate, o.TotalAmount, s.SpanStart, s.SpanOrders, s.SpanAmount::DOUBLE AS SpanAmount
FROM small o JOIN spans s ON s.VendorID = o.VendorID AND o.PODate BETWEEN s.SpanStart AND s.SpanStart + 6
QUALIFY row_number() OVER (PARTITION BY o.POID ORDER BY s.SpanAmount DESC, s.SpanStart) = 1
"""

PRICE_VARIANCE_BY_MATERIAL_SQL = f""", latest AS (
  SELECT POID, VendorID, Material, PODate, UnitPrice FROM (
    SELECT * REPLACE (lower(Material) AS Material) FROM clean_purchase_orders QUALIFY row_number() OVER (
      PARTITION BY POID ORDER BY LoadedAt DESC, UnitPrice DESC, PODate DESC NULLS LAST, VendorID DESC NULLS LAST, lower(Material) DESC) = 1)
  WHERE VendorID IS NOT NULL AND PODate IS NOT NULL AND UnitPrice > 0 AND Material NOT IN ('', 'unknown'))
SELECT o.POID, o.VendorID, o.Material, o.PODate, o.UnitPrice, count(e.POID) AS EarlierOrders,
       {money_avg_sql('e.UnitPrice')} AS AvgEarlierPrice,
       min(e.UnitPrice) AS LowestEarlierPrice, o.UnitPrice / {money_avg_sql('e.UnitPrice')} * 100 AS PriceIndex
FROM latest o LEFT JOIN latest e ON e.VendorID = o.VendorID AND e.Material = o.Material AND e.PODate < o.PODate
GROUP BY o.POID, o.VendorID, o.Material, o.PODate, o.UnitPrice
"""
