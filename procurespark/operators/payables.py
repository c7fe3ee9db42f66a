"""Accounts payable: invoice matching, open payables by age, and supplier concentration.

Amounts are added and compared in whole cents, so sums do not depend on how rows
are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurespark.operators.billing import line_amount

TAX_RATE = 0.18
AGE_BANDS = [("Days1To30", 1, 30), ("Days31To60", 31, 60), ("Days61To90", 61, 90), ("Over90", 91, None)]


def cents(amount: Column) -> Column:
    return F.coalesce(amount.cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def latest_by(rows: DataFrame, key: str, tie: str, columns: list[str]) -> DataFrame:
    """One row per non-null key: the last loaded, on ties the one with the larger ``tie``. Combines map-side."""
    best = F.max(F.struct("LoadedAt", tie, *[c for c in columns if c not in ("LoadedAt", tie, key)])).alias("_r")
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(best).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in columns if c != key])


def payables_aging(invoices: DataFrame, payments: DataFrame, closing_day: str = "2024-12-31") -> DataFrame:
    """Per vendor, what is owed on the closing day, split by days past the due date."""
    day = F.lit(closing_day).cast("date")
    by_then = lambda c: F.col(c).isNull() | (F.col(c) <= day)
    owed = latest_by(invoices, "InvoiceID", "InvoiceAmount", ["VendorID", "InvoiceDate", "InvoiceAmount", "TaxAmount", "DueDate", "InvoiceStatus"])
    paid = payments.where(F.col("PaymentID").isNotNull()).dropDuplicates(["PaymentID"]).where(by_then("PaymentDate")).groupBy("InvoiceID").agg(
        F.sum(cents(F.col("AmountPaid")) + cents(F.col("DiscountTaken"))).alias("_paid"))
    amount = cents(F.col("InvoiceAmount")) + cents(F.col("TaxAmount")) - F.coalesce("_paid", F.lit(0))
    rows = owed.where(by_then("InvoiceDate")).join(paid, "InvoiceID", "left").withColumn("_open", amount).where("_open > 0")
    days = F.datediff(day, "DueDate")
    total = lambda which, name: F.coalesce(F.sum(F.when(which, F.col("_open"))).cast("double"), F.lit(0.0)).alias(name)
    bands = [total((days >= low) & (F.lit(True) if high is None else days <= high), name) for name, low, high in AGE_BANDS]
    return rows.where(F.col("VendorID").isNotNull()).groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("OpenInvoices"), total(days <= 0, "NotDue"), *bands, total(F.col("DueDate").isNull(), "NoDueDate"),
        total(F.lit(True), "TotalOpen"), total(F.col("InvoiceStatus") == "Disputed", "DisputedOpen"))


PAYABLES_AGING_SQL = """
, i AS (SELECT * FROM clean_invoices WHERE InvoiceID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY InvoiceID ORDER BY LoadedAt DESC, InvoiceAmount DESC) = 1),
p AS (SELECT InvoiceID, sum(AmountPaid::DECIMAL(18,2) + DiscountTaken::DECIMAL(18,2)) AS paid
      FROM (SELECT DISTINCT ON (PaymentID) * FROM clean_payments WHERE PaymentID IS NOT NULL)
      WHERE PaymentDate IS NULL OR PaymentDate <= DATE '2024-12-31' GROUP BY 1),
o AS (SELECT VendorID, InvoiceStatus, DueDate, date_diff('day', DueDate, DATE '2024-12-31') AS d,
             InvoiceAmount::DECIMAL(18,2) + TaxAmount::DECIMAL(18,2) - coalesce(paid, 0) AS a
      FROM i LEFT JOIN p USING (InvoiceID) WHERE InvoiceDate IS NULL OR InvoiceDate <= DATE '2024-12-31')
SELECT VendorID, count(*)::BIGINT AS OpenInvoices, coalesce(sum(a) FILTER (d <= 0), 0)::DOUBLE AS NotDue,
       coalesce(sum(a) FILTER (d BETWEEN 1 AND 30), 0)::DOUBLE AS Days1To30,
       coalesce(sum(a) FILTER (d BETWEEN 31 AND 60), 0)::DOUBLE AS Days31To60,
       coalesce(sum(a) FILTER (d BETWEEN 61 AND 90), 0)::DOUBLE AS Days61To90,
       coalesce(sum(a) FILTER (d > 90), 0)::DOUBLE AS Over90,
       coalesce(sum(a) FILTER (DueDate IS NULL), 0)::DOUBLE AS NoDueDate, sum(a)::DOUBLE AS TotalOpen,
       coalesce(sum(a) FILTER (InvoiceStatus = 'Disputed'), 0)::DOUBLE AS DisputedOpen
FROM o WHERE a > 0 AND VendorID IS NOT NULL GROUP BY VendorID
"""


def three_way_match(invoices: DataFrame, receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Every invoice row against its receipt and order, with the first check that it fails."""
    receipt = receipts.where(F.col("GRID").isNotNull()).dropDuplicates(["GRID"]).select(
        "GRID", F.col("POID").alias("_receipt_order"), "ReceivedQuantity", F.lit(True).alias("_received"))
    price = latest_by(orders, "POID", "UnitPrice", ["UnitPrice"]).withColumn("_ordered", F.lit(True))
    rows = invoices.distinct()
    # The first two invoice ids that bill a receipt: a row bills it again if the first id other than its own came earlier.
    bill = F.struct("LoadedAt", "InvoiceID")
    earliest = rows.where(F.col("GRID").isNotNull()).groupBy("GRID", "InvoiceID").agg(F.min("LoadedAt").alias("LoadedAt"))
    ranked = earliest.withColumn("_nth", F.row_number().over(Window.partitionBy("GRID").orderBy("LoadedAt", "InvoiceID"))).where("_nth <= 2")
    first = ranked.groupBy("GRID").agg(*(F.max(F.when(F.col("_nth") == n, bill)).alias(name) for n, name in ((1, "_first"), (2, "_second"))))
    other = F.when(F.col("_first.InvoiceID") != F.col("InvoiceID"), F.col("_first")).otherwise(F.col("_second"))
    x = rows.join(receipt, "GRID", "left").join(first, "GRID", "left").join(price, "POID", "left")
    expected = F.when(F.col("_received") & F.col("_ordered"), line_amount(F.col("ReceivedQuantity"), F.col("UnitPrice")))
    x = x.withColumn("ExpectedAmount", expected).withColumn(
        "AmountGap", (F.col("InvoiceAmount").cast("decimal(18,2)") - F.col("ExpectedAmount").cast("decimal(18,2)")).cast("double"))
    tax_gap = F.abs(F.col("TaxAmount").cast("decimal(18,4)") - F.col("InvoiceAmount").cast("decimal(18,2)") * F.lit(str(TAX_RATE)).cast("decimal(4,2)"))
    result = (
        F.when(F.col("_received").isNull(), "No receipt").when(F.col("_ordered").isNull(), "No order")
        .when(~F.col("_receipt_order").eqNullSafe(F.col("POID")), "Other order")
        .when(other < bill, "Billed twice")
        .when(F.col("AmountGap") != 0, "Amount differs").when(tax_gap > F.lit("0.01").cast("decimal(4,2)"), "Tax differs").otherwise("Matched")
    )
    return x.select("InvoiceID", "POID", "GRID", "VendorID", "InvoiceAmount", "ExpectedAmount", "AmountGap", result.alias("MatchResult"))


THREE_WAY_MATCH_SQL = """
, i AS (SELECT DISTINCT * FROM clean_invoices), r AS (SELECT DISTINCT ON (GRID) * FROM clean_goods_receipts WHERE GRID IS NOT NULL),
o AS (SELECT * FROM clean_purchase_orders WHERE POID IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY POID ORDER BY LoadedAt DESC, UnitPrice DESC) = 1),
x AS (SELECT i.*, r.GRID AS g, r.POID AS rp, o.POID AS op,
             round_even(r.ReceivedQuantity::DECIMAL(20,0) * o.UnitPrice::DECIMAL(24,6), 2)::DOUBLE AS e,
             EXISTS (SELECT 1 FROM i j WHERE j.GRID = i.GRID AND j.InvoiceID <> i.InvoiceID
                     AND (j.LoadedAt < i.LoadedAt OR (j.LoadedAt = i.LoadedAt AND j.InvoiceID < i.InvoiceID))) AS again
      FROM i LEFT JOIN r ON i.GRID = r.GRID LEFT JOIN o ON i.POID = o.POID)
SELECT InvoiceID, POID, GRID, VendorID, InvoiceAmount, e AS ExpectedAmount,
       (InvoiceAmount::DECIMAL(18,2) - e::DECIMAL(18,2))::DOUBLE AS AmountGap,
       CASE WHEN g IS NULL THEN 'No receipt' WHEN op IS NULL THEN 'No order' WHEN rp IS DISTINCT FROM POID THEN 'Other order'
            WHEN again THEN 'Billed twice' WHEN InvoiceAmount::DECIMAL(18,2) <> e::DECIMAL(18,2) THEN 'Amount differs'
            WHEN abs(TaxAmount::DECIMAL(18,4) - InvoiceAmount::DECIMAL(18,2) * 0.18) > 0.01 THEN 'Tax differs'
            ELSE 'Matched' END AS MatchResult
FROM x
"""


def supplier_spend_concentration(m: DataFrame) -> DataFrame:
    """Herfindahl index of spend per order month and category, with the largest vendor."""
    keys = ["POYear", "POMonth", "Category"]
    # One row per vendor, month and category before anything else; the vendors of one month then combine.
    spend = m.where(F.col("Category").isNotNull()).groupBy(*keys, "VendorID").agg(F.sum(cents(F.col("TotalAmount"))).alias("_s"))
    total = spend.groupBy(*keys).agg(
        F.count("VendorID").alias("Vendors"), F.sum("_s").cast("double").alias("TotalSpend"),
        F.sum(F.col("_s").cast("double") * F.col("_s").cast("double")).alias("_squares"),
        F.min(F.struct((-F.col("_s")).alias("s"), F.isnull("VendorID").alias("n"), "VendorID")).alias("_top"))
    known = lambda c: F.when(F.col("TotalSpend") != 0, c)
    return total.select(
        F.col("POYear").alias("Year"), F.col("POMonth").alias("Month"), "Category", "Vendors", "TotalSpend",
        known(F.try_divide(F.col("_squares"), F.col("TotalSpend") * F.col("TotalSpend")) * 10000.0).alias("HerfindahlIndex"),
        known(F.col("_top.VendorID")).alias("TopVendorID"),
        known(F.try_divide(-F.col("_top.s").cast("double"), F.col("TotalSpend")) * 100.0).alias("TopVendorShare_Pct"))


SUPPLIER_SPEND_CONCENTRATION_SQL = """
, v AS (SELECT POYear, POMonth, Category, VendorID, sum(TotalAmount::DECIMAL(18,2)) AS s FROM master WHERE Category IS NOT NULL GROUP BY ALL),
t AS (SELECT *, (sum(s) OVER w)::DOUBLE AS t, row_number() OVER (w ORDER BY s DESC, VendorID IS NULL, VendorID) AS k FROM v
      WINDOW w AS (PARTITION BY POYear, POMonth, Category))
SELECT POYear AS Year, POMonth AS Month, Category, count(VendorID)::BIGINT AS Vendors, any_value(t) AS TotalSpend,
       sum((s::DOUBLE / nullif(t, 0) * 100) ** 2) AS HerfindahlIndex, max(VendorID) FILTER (k = 1 AND t <> 0) AS TopVendorID,
       max(s::DOUBLE / nullif(t, 0) * 100) FILTER (k = 1) AS TopVendorShare_Pct
FROM t GROUP BY POYear, POMonth, Category
"""
