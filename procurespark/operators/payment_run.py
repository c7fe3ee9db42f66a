"""Payments that name no known invoice, and the payment run that decides which open invoices to pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurespark.operators.payables import THREE_WAY_MATCH_SQL, cents, three_way_match

DISCOUNT_TERMS = "2/10NET30"
DISCOUNT_RATE = "0.02"
DISCOUNT_DAYS = 10


def _fitting_invoices(invoices: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments with an unknown invoice number, and the unpaid invoices of the same vendor and amount.

    Payments of one vendor and amount are counted before they meet invoices, so there is one row per invoice and amount and
    never one per pair. ``_claims`` is the number of such payments that an invoice fits in all.
    """
    unlinked = payments.where("PaymentID IS NOT NULL").dropDuplicates(["PaymentID"]).join(
        invoices.select("InvoiceID").distinct(), "InvoiceID", "left_anti").withColumn(
        "_total", cents(F.col("AmountPaid")) + cents(F.col("DiscountTaken")))
    wanted = unlinked.groupBy("VendorID", "_total").agg(F.count(F.lit(1)).alias("_payments"))
    unpaid = invoices.where("InvoiceID IS NOT NULL").select(
        "InvoiceID", "VendorID", (cents(F.col("InvoiceAmount")) + cents(F.col("TaxAmount"))).alias("_total")).distinct().join(
        payments.select("InvoiceID").distinct(), "InvoiceID", "left_anti")
    fits = unpaid.join(wanted, ["VendorID", "_total"]).withColumn("_claims", F.sum("_payments").over(Window.partitionBy("InvoiceID")))
    return unlinked, fits


def match_unlinked_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Each payment with an unknown invoice number, and the one unpaid invoice that it must have settled.

    An invoice is named only if it alone fits the payment and fits no other, so no invoice is matched twice.
    """
    unlinked, fits = _fitting_invoices(invoices, payments)
    found = fits.groupBy("VendorID", "_total").agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("_claims", "InvoiceID")).alias("_one"))
    sole = F.when((F.col("_n") == 1) & (F.col("_one._claims") == 1), F.col("_one.InvoiceID"))
    return unlinked.join(found, ["VendorID", "_total"], "left").select(
        "PaymentID", "VendorID", "InvoiceID", "PaymentDate", "AmountPaid", F.coalesce("_n", F.lit(0)).cast("long").alias("Candidates"),
        sole.alias("MatchedInvoiceID"))


MATCH_UNLINKED_PAYMENTS_SQL = """
, p AS (SELECT DISTINCT ON (PaymentID) *, AmountPaid::DECIMAL(18,2) + DiscountTaken::DECIMAL(18,2) AS t FROM clean_payments
        WHERE PaymentID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_invoices i WHERE i.InvoiceID = clean_payments.InvoiceID)),
c AS (SELECT DISTINCT p.PaymentID, i.InvoiceID FROM p JOIN clean_invoices i
      ON i.VendorID = p.VendorID AND i.InvoiceAmount::DECIMAL(18,2) + i.TaxAmount::DECIMAL(18,2) = p.t
      WHERE NOT EXISTS (SELECT 1 FROM clean_payments q WHERE q.InvoiceID = i.InvoiceID)),
n AS (SELECT *, count(*) OVER (PARTITION BY PaymentID) AS per_payment, count(*) OVER (PARTITION BY InvoiceID) AS per_invoice FROM c)
SELECT PaymentID, VendorID, p.InvoiceID, PaymentDate, AmountPaid, (SELECT count(*) FROM c WHERE c.PaymentID = p.PaymentID) AS Candidates,
       (SELECT n.InvoiceID FROM n WHERE n.PaymentID = p.PaymentID AND per_payment = 1 AND per_invoice = 1) AS MatchedInvoiceID
FROM p
"""


def payment_run(orders: DataFrame, receipts: DataFrame, invoices: DataFrame, payments: DataFrame, run_day: str) -> DataFrame:
    """Every unpaid invoice row known on ``run_day`` with the decision to pay it or the first reason to hold it.

    An invoice that an unlinked payment may have settled is held, and so is one whose rows contradict each other.
    """
    day = F.lit(run_day).cast("date")
    by_then = lambda rows, column: rows.where(F.col(column).isNull() | (F.col(column) <= day))
    invoices, payments = by_then(invoices, "InvoiceDate"), by_then(payments, "PaymentDate")
    flagged = lambda rows, name: rows.select("InvoiceID").distinct().withColumn(name, F.lit(True))
    unmatched = flagged(three_way_match(invoices, receipts, orders).where("MatchResult <> 'Matched'"), "_unmatched")
    claimed = flagged(_fitting_invoices(invoices, payments)[1], "_claimed")

    rows = invoices.drop("LoadedAt").distinct().join(payments.select("InvoiceID").distinct(), "InvoiceID", "left_anti")
    rows = rows.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("InvoiceID")))
    rows = rows.join(unmatched, "InvoiceID", "left").join(claimed, "InvoiceID", "left")
    decision = (
        F.when(F.col("_rows") > 1, "Conflicting rows").when(~F.col("InvoiceStatus").eqNullSafe("Approved"), "Not approved")
        .when(F.col("_unmatched"), "Not matched").when(F.col("_claimed"), "Perhaps paid")
        .when(F.col("DueDate").isNull() | (F.col("DueDate") > day), "Not due").otherwise("Pay"))
    total = cents(F.col("InvoiceAmount")) + cents(F.col("TaxAmount"))
    in_time = (F.col("PaymentTerms") == DISCOUNT_TERMS) & (F.datediff(day, "DueDate") <= DISCOUNT_DAYS)
    discount = F.when(in_time, F.bround(total * F.lit(DISCOUNT_RATE).cast("decimal(3,2)"), 2)).otherwise(F.lit(0))
    when_paid = lambda amount: F.when(F.col("Decision") == "Pay", amount).otherwise(F.lit(0)).cast("double")
    return rows.withColumn("Decision", decision).select(
        "InvoiceID", "VendorID", "DueDate", "Decision", when_paid(discount).alias("DiscountTaken"), when_paid(total - discount).alias("AmountToPay"))


def vendor_payments(run: DataFrame) -> DataFrame:
    """One payment per vendor: the number of its invoices and their total."""
    return run.where("Decision = 'Pay'").groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("Invoices"), F.sum(cents(F.col("DiscountTaken"))).cast("double").alias("DiscountTaken"),
        F.sum(cents(F.col("AmountToPay"))).cast("double").alias("AmountToPay"))


_MATCHES_SQL = THREE_WAY_MATCH_SQL.strip().removeprefix(",").replace("clean_invoices", "known_invoices")
PAYMENT_RUN_SQL = f"""
, known_invoices AS (SELECT * FROM clean_invoices WHERE InvoiceDate IS NULL OR InvoiceDate <= DATE '2024-12-31'),
known_payments AS (SELECT * FROM clean_payments WHERE PaymentDate IS NULL OR PaymentDate <= DATE '2024-12-31'),
matches AS (WITH {_MATCHES_SQL}),
unlinked AS (SELECT * FROM known_payments p WHERE NOT EXISTS (SELECT 1 FROM known_invoices i WHERE i.InvoiceID = p.InvoiceID)),
open_rows AS (SELECT DISTINCT * EXCLUDE (LoadedAt), InvoiceAmount::DECIMAL(18,2) + TaxAmount::DECIMAL(18,2) AS t FROM known_invoices i
              WHERE NOT EXISTS (SELECT 1 FROM known_payments p WHERE p.InvoiceID = i.InvoiceID)),
decided AS (
  SELECT *, CASE WHEN (SELECT count(*) FROM open_rows b WHERE b.InvoiceID = a.InvoiceID) > 1 THEN 'Conflicting rows'
                 WHEN InvoiceStatus <> 'Approved' THEN 'Not approved'
                 WHEN EXISTS (SELECT 1 FROM matches m WHERE m.InvoiceID = a.InvoiceID AND MatchResult <> 'Matched') THEN 'Not matched'
                 WHEN EXISTS (SELECT 1 FROM unlinked u WHERE u.VendorID = a.VendorID
                              AND u.AmountPaid::DECIMAL(18,2) + u.DiscountTaken::DECIMAL(18,2) = a.t) THEN 'Perhaps paid'
                 WHEN DueDate IS NULL OR DueDate > DATE '2024-12-31' THEN 'Not due' ELSE 'Pay' END AS Decision FROM open_rows a),
cut AS (SELECT *, CASE WHEN Decision = 'Pay' AND PaymentTerms = '2/10NET30' AND DueDate >= DATE '2024-12-21'
                       THEN round_even(t * 0.02, 2)::DECIMAL(18,2) ELSE 0 END AS d FROM decided)
SELECT InvoiceID, VendorID, DueDate, Decision, d::DOUBLE AS DiscountTaken, CASE WHEN Decision = 'Pay' THEN (t - d)::DOUBLE ELSE 0.0 END AS AmountToPay
FROM cut
"""
