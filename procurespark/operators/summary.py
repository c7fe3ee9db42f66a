"""Headline KPI row, its name-value form, dashboard measures and formatted KPI cards.

The thirteen headline KPIs come from one conditional aggregate over the
master plus one aggregate over the vendor scorecard, instead of one pass per
figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.functions.expressions import count_where, mean_money, one_decimal_text, r2, sum_money0
from procurespark.functions.joins import attach_scalars
from procurespark.functions.sqltext import money_avg_sql, money_sum0_sql, pct_sql, r2_sql
from procurespark.operators.payment import EARLY_PAY_RATE, EARLY_PAY_TERMS, missed_discount_amount

KPI_NAMES = [
    "TotalSpendUSD", "TotalInvoicedUSD", "TotalPaidUSD", "DiscountsCapturedUSD", "AvgPOValueUSD",
    "TotalVendors", "AvgVendorScore", "OnTimeDeliveryRate_Pct", "AvgDeliveryDelay_Days",
    "OnTimePaymentRate_Pct", "AvgPaymentDelay_Days", "AvgCycleTime_Days", "DPO_Days",
]


def kpi_summary(m: DataFrame, scorecard: DataFrame) -> DataFrame:
    """The thirteen headline KPIs in one row, each rounded to two places (vendor count as is)."""
    d = F.col("DeliveryDelayDays")
    p = F.col("PaymentDelayDays")
    c = F.col("ProcurementCycleTime")
    facts = m.agg(
        sum_money0("TotalAmount").alias("_spend"),
        sum_money0("TotalPayable").alias("_invoiced"),
        sum_money0("AmountPaid").alias("_paid"),
        sum_money0("DiscountTaken").alias("_disc"),
        mean_money("TotalAmount").alias("_avg_po"),
        F.count(d).alias("_n_del"),
        count_where(d > 0).alias("_late_del"),
        F.avg(d).alias("_avg_del"),
        F.count(p).alias("_n_pay"),
        count_where(p > 0).alias("_late_pay"),
        F.avg(p).alias("_avg_pay"),
        F.avg(F.when(p.isNotNull(), c)).alias("_dpo"),
        F.avg(c).alias("_avg_cycle"),
    )
    vendors = scorecard.agg(F.count(F.lit(1)).alias("TotalVendors"), F.avg("VendorScore").alias("_score"))

    def pct_on_time(n: str, late: str) -> Column:
        return F.try_divide((F.col(n) - F.col(late)).cast("double"), F.col(n).cast("double")) * 100.0

    return attach_scalars(facts, vendors).select(
        r2(F.col("_spend")).alias("TotalSpendUSD"),
        r2(F.col("_invoiced")).alias("TotalInvoicedUSD"),
        r2(F.col("_paid")).alias("TotalPaidUSD"),
        r2(F.col("_disc")).alias("DiscountsCapturedUSD"),
        r2(F.col("_avg_po")).alias("AvgPOValueUSD"),
        F.col("TotalVendors").cast("bigint").alias("TotalVendors"),
        r2(F.col("_score")).alias("AvgVendorScore"),
        r2(pct_on_time("_n_del", "_late_del")).alias("OnTimeDeliveryRate_Pct"),
        r2(F.col("_avg_del")).alias("AvgDeliveryDelay_Days"),
        r2(pct_on_time("_n_pay", "_late_pay")).alias("OnTimePaymentRate_Pct"),
        r2(F.col("_avg_pay")).alias("AvgPaymentDelay_Days"),
        r2(F.col("_avg_cycle")).alias("AvgCycleTime_Days"),
        r2(F.col("_dpo")).alias("DPO_Days"),
    )


def kpi_summary_card(summary: DataFrame) -> DataFrame:
    """The headline KPIs as thirteen (KPI_Name, KPI_Value) rows."""
    as_double = summary.select(*[F.col(k).cast("double").alias(k) for k in KPI_NAMES])
    return as_double.unpivot([], KPI_NAMES, "KPI_Name", "KPI_Value")


def dashboard_measures(m: DataFrame, by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Spend, on-time delivery %, late payment %, mean cycle and missed discounts, optionally per group.

    Both percentages divide by the number of order rows (non-null POID); a
    null never satisfies a condition.
    """
    n = F.count("POID").cast("double")
    missed = F.sum(missed_discount_amount(EARLY_PAY_TERMS).cast("decimal(18,2)") * F.lit(EARLY_PAY_RATE).cast("decimal(3,2)"))
    return m.groupBy(*by).agg(
        sum_money0("TotalAmount").alias("TotalSpend"),
        (F.try_divide(count_where(F.col("DeliveryDelayDays") <= 0).cast("double"), F.nullif(n, F.lit(0.0)))
         * 100.0).alias("OnTimeDeliveryPct"),
        (F.try_divide(count_where(F.col("IsLatePayment") == 1).cast("double"), F.nullif(n, F.lit(0.0)))
         * 100.0).alias("LatePaymentPct"),
        F.avg("ProcurementCycleTime").cast("double").alias("AvgCycleDays"),
        F.coalesce(missed.cast("double"), F.lit(0.0)).alias("DiscountsMissed"),
    )


def dashboard_measures_by_category_month(m: DataFrame) -> DataFrame:
    """The five dashboard measures per vendor category and order month."""
    return dashboard_measures(m.where(F.col("Category").isNotNull()), ["Category", "POYear", "POMonth"])


def _fmt(x: Column, text: Column) -> Column:
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(text)


def report_kpi_cards(summary: DataFrame) -> DataFrame:
    """Eight titled, formatted KPI cards from the headline row."""
    def millions(name: str) -> Column:
        x = F.col(name)
        return _fmt(x, F.concat(F.lit("$"), one_decimal_text(x / 1e6), F.lit("M")))

    def suffixed(name: str, suffix: str) -> Column:
        x = F.col(name)
        return _fmt(x, F.concat(one_decimal_text(x), F.lit(suffix)))

    cycle = F.col("AvgCycleTime_Days")
    cards = [
        ("Total Spend", millions("TotalSpendUSD")),
        ("Total Paid", millions("TotalPaidUSD")),
        ("Avg Vendor Score", suffixed("AvgVendorScore", "/100")),
        ("Total Vendors", F.col("TotalVendors").cast("string")),
        ("On-Time Delivery", suffixed("OnTimeDeliveryRate_Pct", "%")),
        ("Avg Delivery Delay", suffixed("AvgDeliveryDelay_Days", "d")),
        ("On-Time Payment", suffixed("OnTimePaymentRate_Pct", "%")),
        ("Avg Cycle Time", _fmt(cycle, F.concat(F.format_string("%.0f", F.rint(cycle)), F.lit(" days")))),
    ]
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("CardOrder"), F.lit(t).alias("Title"), v.alias("Value"))
        for i, (t, v) in enumerate(cards)
    ])).alias("c")
    return summary.select(rows).select(F.col("c.CardOrder").cast("int").alias("CardOrder"), "c.Title", "c.Value")


__all__ = [
    "KPI_NAMES", "kpi_summary", "kpi_summary_card", "dashboard_measures",
    "dashboard_measures_by_category_month", "report_kpi_cards", "attach_scalars",
]


# Reference SQL over the master table.
def _kpi_row_sql() -> str:
    from procurespark.operators.vendors import SCORECARD_SQL

    return f"""
SELECT {r2_sql(money_sum0_sql('TotalAmount'))} AS TotalSpendUSD,
       {r2_sql(money_sum0_sql('TotalPayable'))} AS TotalInvoicedUSD,
       {r2_sql(money_sum0_sql('AmountPaid'))} AS TotalPaidUSD,
       {r2_sql(money_sum0_sql('DiscountTaken'))} AS DiscountsCapturedUSD,
       {r2_sql(money_avg_sql('TotalAmount'))} AS AvgPOValueUSD,
       (SELECT count(*) FROM ({SCORECARD_SQL}))::BIGINT AS TotalVendors,
       (SELECT {r2_sql('avg(VendorScore)')} FROM ({SCORECARD_SQL})) AS AvgVendorScore,
       {r2_sql(pct_sql('count(DeliveryDelayDays) - count_if(coalesce(DeliveryDelayDays > 0, false))', 'count(DeliveryDelayDays)'))}
         AS OnTimeDeliveryRate_Pct,
       {r2_sql('avg(DeliveryDelayDays)')} AS AvgDeliveryDelay_Days,
       {r2_sql(pct_sql('count(PaymentDelayDays) - count_if(coalesce(PaymentDelayDays > 0, false))', 'count(PaymentDelayDays)'))}
         AS OnTimePaymentRate_Pct,
       {r2_sql('avg(PaymentDelayDays)')} AS AvgPaymentDelay_Days,
       {r2_sql('avg(ProcurementCycleTime)')} AS AvgCycleTime_Days,
       {r2_sql('avg(CASE WHEN PaymentDelayDays IS NOT NULL THEN ProcurementCycleTime END)')} AS DPO_Days
FROM master"""


KPI_SUMMARY_SQL = _kpi_row_sql()

KPI_SUMMARY_CARD_SQL = "SELECT KPI_Name, KPI_Value FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{k}' AS KPI_Name, {k}::DOUBLE AS KPI_Value FROM ({KPI_SUMMARY_SQL})" for k in KPI_NAMES
) + ")"


def _one_decimal_sql(x: str) -> str:
    return f"printf('%.1f', round_even(({x})::DOUBLE * 10, 0) / 10)"


REPORT_KPI_CARDS_SQL = f"""
, k AS ({KPI_SUMMARY_SQL})
SELECT CardOrder::INTEGER AS CardOrder, Title, Value FROM (
SELECT 1 AS CardOrder, 'Total Spend' AS Title, '$' || {_one_decimal_sql('TotalSpendUSD / 1e6')} || 'M' AS Value FROM k
UNION ALL SELECT 2, 'Total Paid', '$' || {_one_decimal_sql('TotalPaidUSD / 1e6')} || 'M' FROM k
UNION ALL SELECT 3, 'Avg Vendor Score', {_one_decimal_sql('AvgVendorScore')} || '/100' FROM k
UNION ALL SELECT 4, 'Total Vendors', TotalVendors::VARCHAR FROM k
UNION ALL SELECT 5, 'On-Time Delivery', {_one_decimal_sql('OnTimeDeliveryRate_Pct')} || '%' FROM k
UNION ALL SELECT 6, 'Avg Delivery Delay', {_one_decimal_sql('AvgDeliveryDelay_Days')} || 'd' FROM k
UNION ALL SELECT 7, 'On-Time Payment', {_one_decimal_sql('OnTimePaymentRate_Pct')} || '%' FROM k
UNION ALL SELECT 8, 'Avg Cycle Time', printf('%.0f', round_even(AvgCycleTime_Days, 0)) || ' days' FROM k)
"""


def _dashboard_sql(by: str, where: str = "") -> str:
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""
SELECT {sel}{money_sum0_sql('TotalAmount')} AS TotalSpend,
       {pct_sql('count_if(coalesce(DeliveryDelayDays <= 0, false))', 'count(POID)')} AS OnTimeDeliveryPct,
       {pct_sql('count_if(coalesce(IsLatePayment = 1, false))', 'count(POID)')} AS LatePaymentPct,
       avg(ProcurementCycleTime)::DOUBLE AS AvgCycleDays,
       coalesce(sum(CASE WHEN PaymentTerms = '2/10NET30' AND DiscountTaken = 0
                         THEN TotalPayable::DECIMAL(18,2) * 0.02::DECIMAL(3,2) END)::DOUBLE, 0.0) AS DiscountsMissed
FROM master {where} {group}"""


DASHBOARD_MEASURES_SQL = _dashboard_sql("")
DASHBOARD_MEASURES_BY_CATEGORY_MONTH_SQL = _dashboard_sql("Category, POYear, POMonth", "WHERE Category IS NOT NULL")
