"""Monthly spend, spend trend with growth and anomaly flags, and its one-row summary.

The trend windows are unpartitioned, but they run over the monthly aggregate
(one row per month), never over order rows: the heavy work is the grouped
aggregate before them, which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurespark.functions.expressions import mean_money, r2, sum_money0
from procurespark.functions.sqltext import money_avg_sql, money_sum0_sql, r2_sql

ANOMALY_LABEL = "⚠️ Anomaly"
NORMAL_LABEL = "Normal"
TREND_UP = "📈 INCREASING"
TREND_DOWN = "📉 DECREASING"

MONTH_KEYS = ["POYear", "POMonth"]


def monthly_spend(m: DataFrame) -> DataFrame:
    """Per order month: spend, order rows, mean order value and exact distinct vendors."""
    return m.groupBy(*MONTH_KEYS).agg(
        sum_money0("TotalAmount").alias("TotalSpend"),
        F.count("POID").alias("OrderCount"),
        mean_money("TotalAmount").alias("AvgPOValue"),
        F.count_distinct("VendorID").alias("UniqueVendors"),
    )


def approx_unique_vendors_by_month(m: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Order rows and an HLL estimate of distinct vendors per order month.

    The HLL sketch (``hll_sketch_agg``) keeps exact coupon lists while a
    month has few vendors and switches to a fixed-size register array
    (2^lg_config_k entries, relative error about 0.8% at the default) as the
    month grows, so the per-month state is bounded whatever the order volume.
    Sketches merge map-side before the shuffle.
    """
    return m.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("OrderCount"),
        F.hll_sketch_agg("VendorID", lg_config_k).alias("_sk"),
    ).select(
        *MONTH_KEYS, "OrderCount",
        F.round(F.hll_sketch_estimate("_sk")).cast("bigint").alias("ApproxUniqueVendors"),
    )


def category_spend_trend(m: DataFrame) -> DataFrame:
    """Spend per order month and vendor category."""
    return (
        m.where(F.col("Category").isNotNull())
        .groupBy(F.col("POYear").alias("Year"), F.col("POMonth").alias("Month"), "Category")
        .agg(sum_money0("TotalAmount").alias("TotalSpend"))
    )


def fill_calendar_months(monthly: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last, missing months with zero spend."""
    bounds = monthly.agg(
        F.min(F.make_date("POYear", "POMonth", F.lit(1))).alias("_lo"),
        F.max(F.make_date("POYear", "POMonth", F.lit(1))).alias("_hi"),
    )
    months = bounds.select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_ym")
    ).select(F.year("_ym").alias("POYear"), F.month("_ym").alias("POMonth"))
    return months.join(monthly, MONTH_KEYS, "left").select(
        *MONTH_KEYS,
        F.coalesce("TotalSpend", F.lit(0.0)).alias("TotalSpend"),
        F.coalesce("OrderCount", F.lit(0)).cast("bigint").alias("OrderCount"),
        "AvgPOValue",
        F.coalesce("UniqueVendors", F.lit(0)).cast("bigint").alias("UniqueVendors"),
    )


def spend_trend(m: DataFrame, fill_months: bool = False, sigmas: float = 2.0) -> DataFrame:
    """Monthly trend: growth month over month and year over year, rolling mean, anomaly flag.

    Offsets count rows of the monthly table; with ``fill_months=True`` months
    without orders are rows with zero spend, so offsets count calendar months.
    """
    monthly = monthly_spend(m)
    if fill_months:
        monthly = fill_calendar_months(monthly)
    w = Window.orderBy(*MONTH_KEYS)
    s = F.col("TotalSpend")
    prev = F.lag(s, 1).over(w)
    last_year = F.lag(s, 12).over(w)
    all_months = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    mean, deviation = F.avg(s).over(all_months), F.stddev_samp(s).over(all_months)
    out = monthly.select(
        *MONTH_KEYS, "TotalSpend", "OrderCount", "AvgPOValue", "UniqueVendors",
        F.make_date("POYear", "POMonth", F.lit(1)).alias("YearMonth"),
        r2((F.try_divide(s, prev) - 1.0) * 100.0).alias("MoMGrowth_Pct"),
        r2(F.avg(s).over(w.rowsBetween(-2, 0))).alias("Rolling3MonthAvg"),
        last_year.alias("SpendLastYear"),
        r2(F.try_divide(s - last_year, last_year) * 100.0).alias("YoYGrowth_Pct"),
        F.coalesce(
            (s > mean + sigmas * deviation) | (s < mean - sigmas * deviation),
            F.lit(False),
        ).alias("IsAnomaly"),
    )
    return out.withColumn(
        "AnomalyLabel", F.when(F.col("IsAnomaly"), F.lit(ANOMALY_LABEL)).otherwise(F.lit(NORMAL_LABEL))
    )


def trend_summary(trend: DataFrame, last_n: int = 3) -> DataFrame:
    """Direction, peak month, anomaly count, mean monthly spend and last month-over-month growth."""
    recent = F.row_number().over(Window.orderBy(F.col("YearMonth").desc()))
    t = trend.withColumn("_recent", recent)
    return t.agg(
        F.avg(F.when(F.col("_recent") <= last_n, F.col("MoMGrowth_Pct"))).alias("_recent_mom"),
        F.min_by("YearMonth", F.struct(-F.col("TotalSpend"), F.col("YearMonth"))).alias("PeakMonth"),
        F.count_if(F.col("IsAnomaly")).alias("AnomalyCount"),
        F.avg("TotalSpend").alias("AvgMonthlySpend"),
        F.max_by("MoMGrowth_Pct", "YearMonth").alias("LastMoMGrowth_Pct"),
    ).select(
        F.when(F.col("_recent_mom") > 0, F.lit(TREND_UP)).otherwise(F.lit(TREND_DOWN)).alias("TrendDirection"),
        "PeakMonth", "AnomalyCount", "AvgMonthlySpend", "LastMoMGrowth_Pct",
    )


# Reference SQL over the master table.
MONTHLY_SPEND_SQL = f"""
SELECT POYear, POMonth, {money_sum0_sql('TotalAmount')} AS TotalSpend, count(POID)::BIGINT AS OrderCount,
       {money_avg_sql('TotalAmount')} AS AvgPOValue, count(DISTINCT VendorID)::BIGINT AS UniqueVendors
FROM master GROUP BY POYear, POMonth
"""

CATEGORY_SPEND_TREND_SQL = f"""
SELECT POYear AS Year, POMonth AS Month, Category, {money_sum0_sql('TotalAmount')} AS TotalSpend
FROM master WHERE Category IS NOT NULL GROUP BY POYear, POMonth, Category
"""


def _trend_sql(monthly: str) -> str:
    w = "OVER (ORDER BY POYear, POMonth)"
    s = "TotalSpend"
    return f"""
SELECT POYear, POMonth, TotalSpend, OrderCount, AvgPOValue, UniqueVendors, YearMonth, MoMGrowth_Pct,
       Rolling3MonthAvg, SpendLastYear, YoYGrowth_Pct, IsAnomaly,
       CASE WHEN IsAnomaly THEN '⚠️ Anomaly' ELSE 'Normal' END AS AnomalyLabel
FROM (
SELECT *, make_date(POYear, POMonth, 1) AS YearMonth,
       {r2_sql(f'({s} / nullif(lag({s}, 1) {w}, 0) - 1) * 100')} AS MoMGrowth_Pct,
       {r2_sql(f'avg({s}) OVER (ORDER BY POYear, POMonth ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)')}
         AS Rolling3MonthAvg,
       lag({s}, 12) {w} AS SpendLastYear,
       {r2_sql(f'({s} - lag({s}, 12) {w}) / nullif(lag({s}, 12) {w}, 0) * 100')} AS YoYGrowth_Pct,
       coalesce({s} > avg({s}) OVER () + 2 * stddev_samp({s}) OVER ()
             OR {s} < avg({s}) OVER () - 2 * stddev_samp({s}) OVER (), false) AS IsAnomaly
FROM ({monthly}))"""


SPEND_TREND_SQL = _trend_sql(MONTHLY_SPEND_SQL)

SPEND_TREND_FILLED_MONTHS_SQL = _trend_sql(f"""
SELECT year(ym)::INTEGER AS POYear, month(ym)::INTEGER AS POMonth, coalesce(TotalSpend, 0.0) AS TotalSpend,
       coalesce(OrderCount, 0)::BIGINT AS OrderCount, AvgPOValue, coalesce(UniqueVendors, 0)::BIGINT AS UniqueVendors
FROM (SELECT unnest(generate_series(min(make_date(POYear, POMonth, 1)), max(make_date(POYear, POMonth, 1)),
                                    INTERVAL 1 MONTH))::DATE AS ym FROM ({MONTHLY_SPEND_SQL})) cal
LEFT JOIN ({MONTHLY_SPEND_SQL}) ms ON year(cal.ym) = ms.POYear AND month(cal.ym) = ms.POMonth""")

TREND_SUMMARY_SQL = f"""
SELECT CASE WHEN avg(CASE WHEN rk <= 3 THEN MoMGrowth_Pct END) > 0 THEN '📈 INCREASING' ELSE '📉 DECREASING' END
         AS TrendDirection,
       arg_min(YearMonth, (-TotalSpend, YearMonth)) AS PeakMonth,
       count_if(coalesce(IsAnomaly, false))::BIGINT AS AnomalyCount, avg(TotalSpend) AS AvgMonthlySpend,
       arg_max(MoMGrowth_Pct, YearMonth, 1)[1] AS LastMoMGrowth_Pct
FROM (SELECT *, row_number() OVER (ORDER BY YearMonth DESC) AS rk FROM ({SPEND_TREND_SQL}))
"""
