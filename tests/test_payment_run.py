"""The payment run: hand-made unlinked payments, and a second run on the same day."""

from __future__ import annotations

from oracle import tables_dir
from procurespark.operators.payment_run import match_unlinked_payments
from procurespark.plans import jobs


def test_an_invoice_is_matched_to_one_payment_only(spark):
    # Made-up rows: P1 has one fitting invoice, P2 and P3 compete for one, P4 has two, P5 has none, and I9 is paid already.
    invoices = spark.createDataFrame(
        [("I1", "V1", 100.0, 18.0), ("I2", "V2", 50.0, 9.0), ("I3", "V3", 10.0, 1.8), ("I4", "V3", 11.0, 0.8), ("I9", "V1", 200.0, 36.0)],
        "InvoiceID string, VendorID string, InvoiceAmount double, TaxAmount double")
    payments = spark.createDataFrame(
        [("P1", "?1", "V1", 116.0, 2.0), ("P2", "?2", "V2", 59.0, 0.0), ("P3", "?3", "V2", 59.0, 0.0), ("P4", "?4", "V3", 11.8, 0.0),
         ("P5", "?5", "V1", 236.0, 0.0), ("P9", "I9", "V1", 236.0, 0.0)],
        "PaymentID string, InvoiceID string, VendorID string, AmountPaid double, DiscountTaken double").selectExpr("*", "DATE'2024-01-01' AS PaymentDate")
    found = {r.PaymentID: (r.Candidates, r.MatchedInvoiceID) for r in match_unlinked_payments(invoices, payments).collect()}
    assert found == {"P1": (1, "I1"), "P2": (1, None), "P3": (1, None), "P4": (2, None), "P5": (0, None)}


def test_a_second_run_on_the_same_day_returns_the_first(spark):
    first, second = (jobs.payment_run(spark, tables_dir("sf0.001")) for _ in range(2))
    assert first.inputFiles() == second.inputFiles()
