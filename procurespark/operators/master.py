"""The master table: every cleaned order joined to its vendor, receipts, invoices and payments.

Join plan. By definition the master is a chain of left outer joins: orders to
vendors on VendorID, to receipts on POID, to invoices on POID, and to
payments on the invoice's InvoiceID. We evaluate the same result in an order
that suits a cluster:

1. Payments are joined to invoices first (both keyed by InvoiceID), so the
   wide order side is never shuffled by a key that is null for every unpaid
   order.
2. Orders, receipts and invoice-payments are then joined on POID. Both joins
   share the POID hash partitioning, so the order side is shuffled once.
3. Vendors are joined last, on VendorID. Null vendor ids get private keys so
   they spread out; the hot vendor is handled by adaptive skew splitting or a
   size-checked broadcast (see ``procurespark.functions.joins``).

Left outer joins whose conditions reference only the order side commute, and
(orders ⟕ invoices) ⟕ payments equals orders ⟕ (invoices ⟕ payments) because
the payment condition references only invoice columns. So the rows, with
their multiplicities, are those of the defining chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.functions.expressions import r2, sum_money0
from procurespark.functions.joins import left_join_spread
from procurespark.functions.sqltext import money_sum0_sql, r2_sql
from procurespark.operators.cleaning import CLEAN_TABLES_SQL
from procurespark.schemas import (
    INVOICE_COLUMNS,
    MASTER_COLUMNS,
    PAYMENT_COLUMNS,
    RECEIPT_COLUMNS,
    VENDOR_COLUMNS,
)

# Spend bands by order value: upper bounds (exclusive) and labels.
SPEND_BANDS = [
    (5000, "Small (<5K)"),
    (50000, "Medium (5K–50K)"),
    (200000, "Large (50K–200K)"),
]
SPEND_BAND_TOP = "Strategic (>200K)"

# The column on which each table meets the next one. Vendors are left out: a dominant vendor is only split
# where its rows come straight from a shuffle.
JOIN_KEYS = {"purchase_orders": "POID", "goods_receipts": "POID", "invoices": "InvoiceID", "payments": "InvoiceID"}


def spend_band(amount):
    out = F.lit(SPEND_BAND_TOP)
    for bound, label in reversed(SPEND_BANDS):
        out = F.when(amount < bound, F.lit(label)).otherwise(out)
    return F.when(amount.isNull(), F.lit(None).cast("string")).otherwise(out)


def derived_columns() -> dict:
    """The ten derived master columns as expressions over the joined row."""
    delivery = F.datediff("ReceivedDate", "ExpectedDelivery")
    payment = F.datediff("PaymentDate", "DueDate")
    return {
        "DeliveryDelayDays": delivery,
        "PaymentDelayDays": payment,
        "ProcurementCycleTime": F.datediff("PaymentDate", "PODate"),
        "QuantityFulfillmentRate": r2(
            F.try_divide(F.col("ReceivedQuantity").cast("double"), F.col("Quantity").cast("double")) * 100.0
        ),
        "IsLateDelivery": F.when(delivery > 0, 1).otherwise(0),
        "IsLatePayment": F.when(payment > 0, 1).otherwise(0),
        "POYear": F.year("PODate"),
        "POMonth": F.month("PODate"),
        "POMonthName": F.date_format("PODate", "MMM"),
        "SpendBand": spend_band(F.col("TotalAmount")),
    }


def joined_orders(
    vendors: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
) -> dict[str, DataFrame]:
    """The join steps, before any row is dropped: orders, with_receipts, with_invoice_payments, with_vendors."""
    gr = receipts.select("POID", *RECEIPT_COLUMNS).where(F.col("POID").isNotNull())
    pay = payments.select("InvoiceID", *PAYMENT_COLUMNS)
    inv_pay = (
        invoices.select("POID", *INVOICE_COLUMNS)
        .where(F.col("POID").isNotNull())
        .join(pay, "InvoiceID", "left")
    )
    with_receipts = orders.join(gr, "POID", "left")
    with_inv_pay = with_receipts.join(inv_pay, "POID", "left")
    ven = vendors.select("VendorID", *VENDOR_COLUMNS)
    with_vendors = left_join_spread(with_inv_pay, ven, "VendorID", spread_by="POID")
    return {"orders": orders, "with_receipts": with_receipts, "with_inv_pay": with_inv_pay,
            "with_vendors": with_vendors}


def build_master(
    vendors: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """The 50-column master table from the five cleaned tables.

    Orders with no order date are dropped before the joins (the filter only
    reads order columns, so dropping it early gives the same rows and less
    shuffle). Contact e-mail and bank account never enter the table.
    """
    dated = orders.where(F.col("PODate").isNotNull())
    joined = joined_orders(vendors, dated, receipts, invoices, payments)["with_vendors"]
    return joined.withColumns(derived_columns()).select(*MASTER_COLUMNS)


def join_audit(
    vendors: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Row counts after each join of the master, in the defining join order.

    Counts are computed from per-key multiplicities, not by materialising the
    joins: per order id, the number of receipts r, invoices i and the number
    of invoice-payment rows p (each invoice counts its payments, at least 1);
    per vendor id, the number of vendor rows v. Then for an order row:
    with_vendors adds v, with_receipts v*r, with_invoices v*r*i and
    with_payments v*r*p (an absent factor counts as 1). Everything is an
    aggregate with map-side combining, so a hot key costs nothing extra.
    """
    def one(x):
        return F.greatest(F.coalesce(x, F.lit(0)), F.lit(1)).cast("bigint")

    v = vendors.where(F.col("VendorID").isNotNull()).groupBy("VendorID").agg(F.count(F.lit(1)).alias("v"))
    r = receipts.where(F.col("POID").isNotNull()).groupBy("POID").agg(F.count(F.lit(1)).alias("r"))
    pay_n = payments.groupBy("InvoiceID").agg(F.count(F.lit(1)).alias("np"))
    inv = (
        invoices.where(F.col("POID").isNotNull())
        .join(pay_n, "InvoiceID", "left")
        .groupBy("POID")
        .agg(F.count(F.lit(1)).alias("i"), F.sum(one(F.col("np"))).alias("p"))
    )
    o = orders.select("POID", "VendorID", "PODate")
    per_order = (
        left_join_spread(o, v, "VendorID", spread_by="POID")
        .join(r, "POID", "left")
        .join(inv, "POID", "left")
        .select(
            one(F.col("v")).alias("v"), one(F.col("r")).alias("r"), one(F.col("i")).alias("i"),
            one(F.col("p")).alias("p"), F.col("PODate").isNotNull().alias("dated"),
        )
    )
    totals = per_order.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("v").alias("with_vendors"),
        F.sum(F.col("v") * F.col("r")).alias("with_receipts"),
        F.sum(F.col("v") * F.col("r") * F.col("i")).alias("with_invoices"),
        F.sum(F.col("v") * F.col("r") * F.col("p")).alias("with_payments"),
        F.sum(F.when(F.col("dated"), F.col("v") * F.col("r") * F.col("p")).otherwise(0)).alias("master"),
    )
    stages = ["orders", "with_vendors", "with_receipts", "with_invoices", "with_payments", "master"]
    row = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("StageOrder"), F.lit(s).alias("Stage"),
                 F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("Rows"))
        for i, s in enumerate(stages)
    ])).alias("s")
    return totals.select(row).select(
        F.col("s.StageOrder").cast("int").alias("StageOrder"), "s.Stage", "s.Rows"
    )


def master_headline(m: DataFrame) -> DataFrame:
    """Total spend, mean delivery delay, and late-delivery and late-payment rates over all rows."""
    return m.agg(
        sum_money0("TotalAmount").alias("TotalSpend"),
        F.avg("DeliveryDelayDays").cast("double").alias("AvgDeliveryDelay"),
        (F.avg("IsLateDelivery") * 100.0).alias("LateDeliveryRate_Pct"),
        (F.avg("IsLatePayment") * 100.0).alias("LatePaymentRate_Pct"),
    )


# Reference SQL of the master table, as common table expressions over the
# cleaned tables; ``with_master`` prefixes a query over ``master`` with them.
MASTER_JOIN_SQL = f"""
SELECT o.POID, o.VendorID, o.Material, o.Department, o.Quantity, o.UnitPrice, o.TotalAmount, o.Currency,
       o.PODate, o.ExpectedDelivery, o.POStatus, o.PlantCode, o.PurchasingGroup,
       v.VendorName, v.Country, v.Category, v.PaymentTerms, v.Rating, v.IsActive, v.CreditLimit,
       v.OnboardingDate,
       g.GRID, g.ReceivedDate, g.ReceivedQuantity, g.OrderedQuantity, g.InspectionResult, g.GRStatus,
       i.InvoiceID, i.InvoiceDate, i.InvoiceAmount, i.TaxAmount, i.TotalPayable, i.InvoiceStatus, i.DueDate,
       p.PaymentID, p.PaymentDate, p.AmountPaid, p.DiscountTaken, p.PaymentMethod, p.PaymentStatus
FROM clean_purchase_orders o
LEFT JOIN clean_vendor_master v ON o.VendorID = v.VendorID
LEFT JOIN clean_goods_receipts g ON o.POID = g.POID
LEFT JOIN clean_invoices i ON o.POID = i.POID
LEFT JOIN clean_payments p ON i.InvoiceID = p.InvoiceID
"""

MASTER_SQL = f"""
SELECT *,
       date_diff('day', ExpectedDelivery, ReceivedDate)::INTEGER AS DeliveryDelayDays,
       date_diff('day', DueDate, PaymentDate)::INTEGER AS PaymentDelayDays,
       date_diff('day', PODate, PaymentDate)::INTEGER AS ProcurementCycleTime,
       {r2_sql('ReceivedQuantity::DOUBLE / nullif(Quantity, 0)::DOUBLE * 100')} AS QuantityFulfillmentRate,
       CASE WHEN date_diff('day', ExpectedDelivery, ReceivedDate) > 0 THEN 1 ELSE 0 END AS IsLateDelivery,
       CASE WHEN date_diff('day', DueDate, PaymentDate) > 0 THEN 1 ELSE 0 END AS IsLatePayment,
       year(PODate)::INTEGER AS POYear, month(PODate)::INTEGER AS POMonth,
       strftime(PODate, '%b') AS POMonthName,
       CASE WHEN TotalAmount IS NULL THEN NULL
            WHEN TotalAmount < 5000 THEN 'Small (<5K)'
            WHEN TotalAmount < 50000 THEN 'Medium (5K–50K)'
            WHEN TotalAmount < 200000 THEN 'Large (50K–200K)'
            ELSE 'Strategic (>200K)' END AS SpendBand
FROM joined WHERE PODate IS NOT NULL
"""


def with_master(body: str) -> str:
    """A statement over the raw-table views: cleaned tables and master as CTEs, then ``body``.

    ``body`` is either a SELECT over ``master`` or further CTEs starting
    with a comma.
    """
    ctes = [f"clean_{name} AS ({sql})" for name, sql in CLEAN_TABLES_SQL.items()]
    ctes += [f"joined AS ({MASTER_JOIN_SQL})", f"master AS ({MASTER_SQL})"]
    head = "WITH " + ",\n".join(ctes)
    body = body.strip()
    return head + ("\n" if body.startswith(",") else "\n") + body


BUILD_MASTER_SQL = f"SELECT {', '.join(MASTER_COLUMNS)} FROM master"

JOIN_AUDIT_SQL = """
SELECT 1::INTEGER AS StageOrder, 'orders' AS Stage, (SELECT count(*) FROM clean_purchase_orders)::BIGINT AS Rows
UNION ALL SELECT 2, 'with_vendors', (SELECT count(*) FROM clean_purchase_orders o
    LEFT JOIN clean_vendor_master v ON o.VendorID = v.VendorID)
UNION ALL SELECT 3, 'with_receipts', (SELECT count(*) FROM clean_purchase_orders o
    LEFT JOIN clean_vendor_master v ON o.VendorID = v.VendorID
    LEFT JOIN clean_goods_receipts g ON o.POID = g.POID)
UNION ALL SELECT 4, 'with_invoices', (SELECT count(*) FROM clean_purchase_orders o
    LEFT JOIN clean_vendor_master v ON o.VendorID = v.VendorID
    LEFT JOIN clean_goods_receipts g ON o.POID = g.POID
    LEFT JOIN clean_invoices i ON o.POID = i.POID)
UNION ALL SELECT 5, 'with_payments', (SELECT count(*) FROM joined)
UNION ALL SELECT 6, 'master', (SELECT count(*) FROM master)
"""

MASTER_HEADLINE_SQL = f"""
SELECT {money_sum0_sql('TotalAmount')} AS TotalSpend, avg(DeliveryDelayDays)::DOUBLE AS AvgDeliveryDelay,
       avg(IsLateDelivery) * 100 AS LateDeliveryRate_Pct, avg(IsLatePayment) * 100 AS LatePaymentRate_Pct
FROM master
"""
