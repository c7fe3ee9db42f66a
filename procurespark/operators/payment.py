"""Payment KPIs: timeliness, days payable outstanding and early-payment discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.functions.expressions import count_where, r2, sum_money0
from procurespark.functions.sqltext import money_sum0_sql, pct_sql, r2_sql

# Vendor terms that grant 2% off for early payment, and the discount rate.
EARLY_PAY_TERMS = "2/10NET30"
EARLY_PAY_RATE = 0.02


def payment_summary(m: DataFrame) -> DataFrame:
    """Counts, on-time rate, mean delay and days payable outstanding over paid rows."""
    d = F.col("PaymentDelayDays")
    s = m.where(d.isNotNull()).agg(
        F.count(F.lit(1)).alias("TotalPayments"),
        count_where(d > 0).alias("LatePayments"),
        F.avg(d).cast("double").alias("AvgPaymentDelay_Days"),
        F.avg("ProcurementCycleTime").cast("double").alias("DPO_Days"),
    )
    on_time = F.col("TotalPayments") - F.col("LatePayments")
    return s.select(
        "TotalPayments",
        "LatePayments",
        on_time.alias("OnTimePayments"),
        (F.try_divide(on_time.cast("double"), F.col("TotalPayments").cast("double")) * 100.0)
        .alias("OnTimePaymentRate_Pct"),
        "AvgPaymentDelay_Days",
        "DPO_Days",
    )


def missed_discount_amount(terms: str = EARLY_PAY_TERMS):
    """Payable of a paid row whose vendor grants the discount but none was taken, else null."""
    hit = (F.col("PaymentTerms") == F.lit(terms)) & (F.col("DiscountTaken") == 0)
    return F.when(F.coalesce(hit, F.lit(False)), F.col("TotalPayable"))


def discount_leakage(m: DataFrame, terms: str = EARLY_PAY_TERMS, rate: float = EARLY_PAY_RATE) -> DataFrame:
    """Discounts captured versus missed on vendors with early-payment terms."""
    return m.agg(
        sum_money0("DiscountTaken").alias("DiscountsCaptured"),
        (sum_money0(missed_discount_amount(terms)) * rate).alias("DiscountsMissed"),
    )


def payment_by_vendor(m: DataFrame) -> DataFrame:
    """Invoices paid, mean delay, late payments, amount paid and on-time rate per vendor name."""
    d = F.col("PaymentDelayDays")
    s = (
        m.where(d.isNotNull() & F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(
            F.count("InvoiceID").alias("TotalInvoices"),
            F.avg(d).cast("double").alias("AvgPaymentDelay"),
            F.coalesce(F.sum("IsLatePayment"), F.lit(0)).cast("bigint").alias("LatePayments"),
            sum_money0("AmountPaid").alias("TotalAmountPaid"),
        )
    )
    rate = r2((1.0 - F.try_divide(F.col("LatePayments").cast("double"),
                                  F.col("TotalInvoices").cast("double"))) * 100.0)
    return s.withColumn("OnTimePaymentRate", rate)


def payment_delay_trend(m: DataFrame) -> DataFrame:
    """Mean payment delay per payment month."""
    d = F.col("PaymentDelayDays")
    return (
        m.where(F.col("PaymentDate").isNotNull() & d.isNotNull())
        .groupBy(F.trunc("PaymentDate", "month").alias("PaymentMonth"))
        .agg(F.count(F.lit(1)).alias("Payments"), F.avg(d).cast("double").alias("AvgPaymentDelay"),
             count_where(d > 0).alias("LatePayments"))
    )


# Reference SQL over the master table.
PAYMENT_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS TotalPayments, count_if(coalesce(PaymentDelayDays > 0, false))::BIGINT AS LatePayments,
       (count(*) - count_if(coalesce(PaymentDelayDays > 0, false)))::BIGINT AS OnTimePayments,
       {pct_sql('count(*) - count_if(coalesce(PaymentDelayDays > 0, false))', 'count(*)')} AS OnTimePaymentRate_Pct,
       avg(PaymentDelayDays)::DOUBLE AS AvgPaymentDelay_Days, avg(ProcurementCycleTime)::DOUBLE AS DPO_Days
FROM master WHERE PaymentDelayDays IS NOT NULL
"""

DISCOUNT_LEAKAGE_SQL = f"""
SELECT {money_sum0_sql('DiscountTaken')} AS DiscountsCaptured,
       coalesce(sum(CASE WHEN PaymentTerms = '2/10NET30' AND DiscountTaken = 0
                         THEN TotalPayable::DECIMAL(18,2) END)::DOUBLE, 0.0) * 0.02 AS DiscountsMissed
FROM master
"""

PAYMENT_BY_VENDOR_SQL = f"""
SELECT VendorName, count(InvoiceID)::BIGINT AS TotalInvoices, avg(PaymentDelayDays)::DOUBLE AS AvgPaymentDelay,
       coalesce(sum(IsLatePayment), 0)::BIGINT AS LatePayments, {money_sum0_sql('AmountPaid')} AS TotalAmountPaid,
       {r2_sql('(1 - sum(IsLatePayment)::DOUBLE / nullif(count(InvoiceID), 0)::DOUBLE) * 100')} AS OnTimePaymentRate
FROM master WHERE PaymentDelayDays IS NOT NULL AND VendorName IS NOT NULL GROUP BY VendorName
"""

PAYMENT_DELAY_TREND_SQL = """
SELECT date_trunc('month', PaymentDate)::DATE AS PaymentMonth, count(*)::BIGINT AS Payments,
       avg(PaymentDelayDays)::DOUBLE AS AvgPaymentDelay, count_if(coalesce(PaymentDelayDays > 0, false))::BIGINT AS LatePayments
FROM master WHERE PaymentDate IS NOT NULL AND PaymentDelayDays IS NOT NULL GROUP BY 1
"""
