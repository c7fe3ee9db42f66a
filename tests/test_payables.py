"""Matching, disputes and row identity on hand-made rows."""

from __future__ import annotations

import datetime as dt

from procurespark.operators import disputes, payables
from procurespark.operators.cleaning import clean_table
from procurespark.schemas import GOODS_RECEIPTS, INVOICES, PURCHASE_ORDERS
from procurespark.streaming.ingest import row_key

T = [dt.datetime(2024, 1, day) for day in range(1, 5)]


def invoice(number, at, status="Approved", note=None):
    """A made-up invoice of receipt G1."""
    return (number, "P1", "G1", "V1", "2024-01-05", 100.0, 18.0, 118.0, "USD", status, "2024-02-05", "NET30", note, at)


def test_a_receipt_billed_by_two_invoices_in_turn(spark):
    made = lambda rows, spec: clean_table(spark.createDataFrame(rows, spec.raw), spec)
    order = ("P1", "V1", "steel", "IT", 10, 10.0, 100.0, "USD", "2024-01-01", "2024-01-09", "Approved", "P1000", "G10", T[0])
    receipt = ("G1", "P1", "V1", "2024-01-04", "2024-01-09", 10, 10, "Posted", "S100", "Passed", T[0])
    rows = [invoice("A", T[0]), invoice("B", T[1]), invoice("A", T[2]), invoice("B", T[3])]
    # The first row of A is the only one that no other invoice precedes.
    found = payables.three_way_match(made(rows, INVOICES), made([receipt], GOODS_RECEIPTS), made([order], PURCHASE_ORDERS)).collect()
    assert sorted((r.InvoiceID, r.MatchResult) for r in found) == [
        ("A", "Billed twice"), ("A", "Matched"), ("B", "Billed twice"), ("B", "Billed twice")]


def test_the_first_complaint_decides(spark):
    # Made-up notes.
    rows = [invoice("1", T[0], "Disputed", "pallets came in the wrong colour; tax amount calculated on wrong base"),
            invoice("2", T[0], "Disputed", "tax amount calculated on wrong base; fracht"), invoice("3", T[0], "Disputed")]
    table = clean_table(spark.createDataFrame(rows, INVOICES.raw), INVOICES)
    found = disputes.dispute_root_cause_summary(disputes.classify_disputes(table, first_complaint=True)).collect()
    assert sorted((r.RootCause, r.DisputedInvoices, r.DisputedAmount) for r in found) == [("None", 1, 118.0), ("Other", 1, 118.0), ("Tax", 1, 118.0)]


def test_rows_a_microsecond_apart_are_two_rows(spark):
    rows = spark.createDataFrame([("P", T[0].replace(microsecond=n)) for n in (1, 2, 2)], "POID string, LoadedAt timestamp_ntz")
    assert rows.select(row_key()).distinct().count() == 2
