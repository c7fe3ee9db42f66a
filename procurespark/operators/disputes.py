"""Root causes of disputed invoices from their free-text dispute notes.

Notes are short phrases, sometimes several per note and in several
languages, sometimes followed by a long call history. Each root cause has a
case-insensitive pattern of whole words; the primary cause is the one
mentioned first, and every cause mentioned is listed. The call history is no
complaint and is left out. All matching runs as native regular expressions
inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.operators.payables import cents, latest_by

# Root causes and the phrases (English, German, French, Chinese) that name them.
ROOT_CAUSES = [
    ("Quantity mismatch", r"quantity billed exceeds quantity received|partial delivery billed in full"
                          r"|lieferung unvollst[aä]ndig|数量不一致|\bquantit[eé]\b"),
    ("Price mismatch", r"unit price differs from order|price escalation not approved|\bpreis\b|\bprix\b"),
    ("Quality rejection", r"goods rejected at inspection|r[eé]clamation qualit[eé]|\bqualit[aä]t\b"),
    ("Missing documents", r"missing delivery note|invoice received before goods|\blieferschein\b"),
    ("Duplicate invoice", r"duplicate of earlier invoice|doppelte rechnung|facture en double"),
    ("Tax error", r"tax amount calculated on wrong base|\bsteuer\b|\btva\b"),
    ("Freight not agreed", r"freight charged but not agreed|\bfracht\b|\bfret\b"),
    ("Wrong cost center", r"wrong cost center|\bkostenstelle\b|centre de co[uû]t"),
]
NO_NOTE = "No note"
UNCLASSIFIED = "Unclassified"
# What follows is a record of calls, not a complaint.
HISTORY = r"(?is)\|?\s*history:.*"

# The summary's causes by root cause; causes not named here are Other.
SUMMARY_CAUSES = {"Quantity mismatch": "Quantity", "Price mismatch": "Price", "Freight not agreed": "Price", "Tax error": "Tax",
                  "Duplicate invoice": "Duplicate", "Quality rejection": "Quality", NO_NOTE: "None"}


def complaints(note: Column) -> Column:
    return F.lower(F.regexp_replace(note, HISTORY, ""))


def _causes(note: Column) -> Column:
    """(position, cause) of every cause that the text names."""
    positions = [F.struct(F.nullif(F.regexp_instr(note, F.lit(f"(?U){pattern}")), F.lit(0)).alias("pos"), F.lit(cause).alias("cause"))
                 for cause, pattern in ROOT_CAUSES]
    return F.filter(F.array(*positions), lambda s: s["pos"].isNotNull())


def classify_disputes(invoices: DataFrame, status: str = "Disputed", first_complaint: bool = False) -> DataFrame:
    """One row per disputed invoice id: primary root cause and all causes named in its note.

    With ``first_complaint`` only the text up to the first semicolon counts.
    Of rows sharing an id the last loaded counts. Rows without an id are left out.
    """
    columns = ["VendorID", "POID", "InvoiceAmount", "TaxAmount", "InvoiceStatus", "DisputeNote"]
    rows = latest_by(invoices, "InvoiceID", "InvoiceAmount", columns).where(F.col("InvoiceStatus") == status)
    text = complaints(F.col("DisputeNote"))
    found = rows.withColumn("_found", _causes(F.substring_index(text, ";", 1) if first_complaint else text))
    return found.select(
        "InvoiceID", "VendorID", "POID",
        F.when(F.coalesce(F.trim("DisputeNote"), F.lit("")) == "", F.lit(NO_NOTE))
        .when(F.size("_found") == 0, F.lit(UNCLASSIFIED)).otherwise(F.array_min("_found")["cause"]).alias("RootCause"),
        F.when(F.col("DisputeNote").isNull(), F.array().cast("array<string>"))
        .otherwise(F.transform(F.array_sort("_found"), lambda s: s["cause"])).alias("AllCauses"),
        (cents(F.col("InvoiceAmount")) + cents(F.col("TaxAmount"))).alias("Amount"),
    )


def dispute_root_cause_summary(classified: DataFrame) -> DataFrame:
    """Disputed invoices and their amount per vendor and root cause."""
    cause = F.lit("Other")
    for name, short in SUMMARY_CAUSES.items():
        cause = F.when(F.col("RootCause") == name, F.lit(short)).otherwise(cause)
    return classified.groupBy("VendorID", cause.alias("RootCause")).agg(
        F.count(F.lit(1)).alias("DisputedInvoices"), F.sum("Amount").cast("double").alias("DisputedAmount"))
