"""Procurement cycle-time KPIs (order to payment).

Exact medians use Spark's ``median``: its buffer holds a count per distinct
value, and cycle times are whole days with few distinct values, so the
partial aggregates stay small however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cycle_time_summary(m: DataFrame) -> DataFrame:
    """Mean, exact median, shortest and longest cycle over completed rows."""
    c = F.col("ProcurementCycleTime")
    return m.where(c.isNotNull()).agg(
        F.count(F.lit(1)).alias("CompletedRows"),
        F.avg(c).cast("double").alias("AvgCycleTime"),
        F.median(c).cast("double").alias("MedianCycleTime"),
        F.min(c).alias("MinCycleTime"),
        F.max(c).alias("MaxCycleTime"),
    )


def cycle_stage_breakdown(m: DataFrame) -> DataFrame:
    """Mean days from order to receipt, receipt to invoice, and due date to payment."""
    return m.agg(
        F.avg(F.datediff("ReceivedDate", "PODate")).cast("double").alias("AvgOrderToReceiptDays"),
        F.avg(F.datediff("InvoiceDate", "ReceivedDate")).cast("double").alias("AvgReceiptToInvoiceDays"),
        F.avg(F.datediff("PaymentDate", "DueDate")).cast("double").alias("AvgDueToPaymentDays"),
    )


def cycle_time_by_category(m: DataFrame) -> DataFrame:
    """Cycle statistics per vendor category over completed rows."""
    c = F.col("ProcurementCycleTime")
    return (
        m.where(c.isNotNull() & F.col("Category").isNotNull())
        .groupBy("Category")
        .agg(
            F.avg(c).cast("double").alias("AvgDays"),
            F.median(c).cast("double").alias("MedianDays"),
            F.min(c).alias("MinDays"),
            F.max(c).alias("MaxDays"),
            F.count(F.lit(1)).alias("Count"),
        )
    )


def approx_cycle_time_quantiles(m: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile cycle per category.

    ``percentile_approx`` keeps a bounded quantile sketch per group (relative
    rank error 1/accuracy), so memory does not grow with the group size.
    """
    c = F.col("ProcurementCycleTime")
    q = F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy)
    return (
        m.where(c.isNotNull() & F.col("Category").isNotNull())
        .groupBy("Category")
        .agg(F.count(F.lit(1)).alias("Count"), q.alias("_q"))
        .select(
            "Category", "Count",
            F.col("_q")[0].cast("int").alias("P50"),
            F.col("_q")[1].cast("int").alias("P90"),
            F.col("_q")[2].cast("int").alias("P99"),
        )
    )


# Reference SQL over the master table.
CYCLE_TIME_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS CompletedRows, avg(ProcurementCycleTime)::DOUBLE AS AvgCycleTime,
       median(ProcurementCycleTime)::DOUBLE AS MedianCycleTime, min(ProcurementCycleTime)::INTEGER AS MinCycleTime,
       max(ProcurementCycleTime)::INTEGER AS MaxCycleTime
FROM master WHERE ProcurementCycleTime IS NOT NULL
"""

CYCLE_STAGE_BREAKDOWN_SQL = """
SELECT avg(date_diff('day', PODate, ReceivedDate))::DOUBLE AS AvgOrderToReceiptDays,
       avg(date_diff('day', ReceivedDate, InvoiceDate))::DOUBLE AS AvgReceiptToInvoiceDays,
       avg(date_diff('day', DueDate, PaymentDate))::DOUBLE AS AvgDueToPaymentDays
FROM master
"""

CYCLE_TIME_BY_CATEGORY_SQL = """
SELECT Category, avg(ProcurementCycleTime)::DOUBLE AS AvgDays, median(ProcurementCycleTime)::DOUBLE AS MedianDays,
       min(ProcurementCycleTime)::INTEGER AS MinDays, max(ProcurementCycleTime)::INTEGER AS MaxDays,
       count(*)::BIGINT AS Count
FROM master WHERE ProcurementCycleTime IS NOT NULL AND Category IS NOT NULL GROUP BY Category
"""
