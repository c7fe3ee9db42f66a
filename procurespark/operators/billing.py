"""Money rules of the purchasing documents: order pricing, receipt billing and invoice settlement.

Amounts are computed in decimal arithmetic and rounded half to even to cents,
so results are exact and independent of floating-point noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.operators.payment import EARLY_PAY_RATE, EARLY_PAY_TERMS

TAX_RATE = 0.18
# Days after the due date within which the early-payment discount still applies.
DISCOUNT_WINDOW_DAYS = 10


def _dec(c: Column) -> Column:
    """A dollar amount or a rate as a decimal with six places (exact for cents)."""
    return c.cast("decimal(24,6)")


def cents(amount: Column) -> Column:
    """Round a decimal amount half to even to cents, returned as a double."""
    return F.bround(amount, 2).cast("double")


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, rounded half to even to cents."""
    return cents(quantity.cast("decimal(20,0)") * _dec(unit_price))


def price_orders(orders: DataFrame) -> DataFrame:
    """Total amount of each cleaned order from quantity and unit price, next to the stored one."""
    return orders.select(
        "POID", "Quantity", "UnitPrice",
        line_amount(F.col("Quantity"), F.col("UnitPrice")).alias("TotalAmount"),
        F.col("TotalAmount").alias("StoredTotalAmount"),
    )


def bill_receipts(receipts: DataFrame, orders: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """Bill each receipt at its order's unit price: amount, tax rounded to cents, and total payable.

    One row per receipt and matching order row; a receipt without an order
    keeps null amounts.
    """
    prices = orders.where(F.col("POID").isNotNull()).select("POID", "UnitPrice")
    x = receipts.select("GRID", "POID", "VendorID", "ReceivedQuantity").join(prices, "POID", "left")
    amount = F.col("ReceivedQuantity").cast("decimal(20,0)") * _dec(F.col("UnitPrice"))
    tax = F.bround(amount * F.lit(tax_rate).cast("decimal(6,4)"), 2)
    return x.select(
        "GRID", "POID", "VendorID", "ReceivedQuantity", "UnitPrice",
        cents(amount).alias("InvoiceAmount"),
        tax.cast("double").alias("TaxAmount"),
        cents(amount + tax).alias("TotalPayable"),
    )


def settle_invoices(
    invoices: DataFrame,
    payment_dates: DataFrame,
    terms: str = EARLY_PAY_TERMS,
    rate: float = EARLY_PAY_RATE,
    window_days: int = DISCOUNT_WINDOW_DAYS,
) -> DataFrame:
    """Settle approved invoices at the given payment dates.

    The discount applies when the invoice's own terms grant it and payment is
    at most ``window_days`` after the due date. ``payment_dates`` supplies
    (InvoiceID, PaymentDate) rows; each one settles its invoice once.
    """
    approved = invoices.where(F.col("InvoiceStatus") == "Approved").select(
        "InvoiceID", "DueDate", "TotalPayable", "PaymentTerms"
    )
    dates = payment_dates.where(F.col("PaymentDate").isNotNull() & F.col("InvoiceID").isNotNull()).select(
        "InvoiceID", "PaymentDate"
    )
    x = approved.join(dates, "InvoiceID", "inner")
    eligible = F.coalesce(
        (F.col("PaymentTerms") == terms) & (F.datediff("PaymentDate", "DueDate") <= window_days), F.lit(False)
    )
    payable = _dec(F.col("TotalPayable"))
    discount = F.when(eligible, F.bround(payable * F.lit(rate).cast("decimal(6,4)"), 2)).otherwise(
        F.lit(0).cast("decimal(24,6)")
    )
    return x.select(
        "InvoiceID", "PaymentDate", "DueDate", "TotalPayable",
        discount.cast("double").alias("DiscountTaken"),
        (payable - discount).cast("double").alias("AmountPaid"),
    )


# Reference SQL over the cleaned tables.
PRICE_ORDERS_SQL = """
SELECT POID, Quantity, UnitPrice,
       round_even(Quantity::DECIMAL(20,0) * UnitPrice::DECIMAL(24,6), 2)::DOUBLE AS TotalAmount,
       TotalAmount AS StoredTotalAmount
FROM clean_purchase_orders
"""

BILL_RECEIPTS_SQL = """
SELECT GRID, POID, VendorID, ReceivedQuantity, UnitPrice, round_even(amt, 2)::DOUBLE AS InvoiceAmount,
       tax::DOUBLE AS TaxAmount, round_even(amt + tax, 2)::DOUBLE AS TotalPayable
FROM (SELECT g.GRID, g.POID, g.VendorID, g.ReceivedQuantity, o.UnitPrice,
             g.ReceivedQuantity::DECIMAL(20,0) * o.UnitPrice::DECIMAL(24,6) AS amt,
             round_even(g.ReceivedQuantity::DECIMAL(20,0) * o.UnitPrice::DECIMAL(24,6) * 0.18::DECIMAL(6,4), 2) AS tax
      FROM clean_goods_receipts g LEFT JOIN clean_purchase_orders o ON g.POID = o.POID)
"""

SETTLE_INVOICES_SQL = """
SELECT InvoiceID, PaymentDate, DueDate, TotalPayable, disc::DOUBLE AS DiscountTaken,
       (TotalPayable::DECIMAL(24,6) - disc)::DOUBLE AS AmountPaid
FROM (SELECT i.InvoiceID, p.PaymentDate, i.DueDate, i.TotalPayable,
             CASE WHEN i.PaymentTerms = '2/10NET30' AND date_diff('day', i.DueDate, p.PaymentDate) <= 10
                  THEN round_even(i.TotalPayable::DECIMAL(24,6) * 0.02::DECIMAL(6,4), 2)
                  ELSE 0::DECIMAL(24,6) END AS disc
      FROM clean_invoices i JOIN clean_payments p ON i.InvoiceID = p.InvoiceID
      WHERE i.InvoiceStatus = 'Approved' AND p.PaymentDate IS NOT NULL)
"""
