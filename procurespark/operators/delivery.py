"""Delivery KPIs: on-time performance, delay categories and delay per vendor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.functions.expressions import count_where
from procurespark.functions.sqltext import pct_sql

# Delivery-delay categories, tested in this order.
DELAY_UNKNOWN = "Unknown"
DELAY_EARLY = "Early"
DELAY_ON_TIME = "On Time"
DELAY_SLIGHT = "Slight Delay (1-7d)"
DELAY_MODERATE = "Moderate Delay (8-14d)"
DELAY_SEVERE = "Severe Delay (>14d)"


def delay_category(days: Column) -> Column:
    """Label of a delivery delay in days; null means not delivered."""
    return (
        F.when(days.isNull(), F.lit(DELAY_UNKNOWN))
        .when(days < 0, F.lit(DELAY_EARLY))
        .when(days == 0, F.lit(DELAY_ON_TIME))
        .when(days <= 7, F.lit(DELAY_SLIGHT))
        .when(days <= 14, F.lit(DELAY_MODERATE))
        .otherwise(F.lit(DELAY_SEVERE))
    )


def delivery_summary(m: DataFrame) -> DataFrame:
    """Counts, on-time and late rates, mean and largest delay over delivered rows."""
    d = F.col("DeliveryDelayDays")
    s = m.where(d.isNotNull()).agg(
        F.count(F.lit(1)).alias("TotalDeliveries"),
        count_where(d > 0).alias("LateDeliveries"),
        F.avg(d).cast("double").alias("AvgDelay_Days"),
        F.max(d).alias("MaxDelay_Days"),
    )
    total = F.col("TotalDeliveries").cast("double")
    return s.select(
        "TotalDeliveries",
        "LateDeliveries",
        (F.col("TotalDeliveries") - F.col("LateDeliveries")).alias("OnTimeDeliveries"),
        (F.try_divide((F.col("TotalDeliveries") - F.col("LateDeliveries")).cast("double"), total) * 100.0)
        .alias("OnTimeRate_Pct"),
        (F.try_divide(F.col("LateDeliveries").cast("double"), total) * 100.0).alias("LateRate_Pct"),
        "AvgDelay_Days",
        F.col("MaxDelay_Days").cast("int").alias("MaxDelay_Days"),
    )


def delay_distribution(m: DataFrame) -> DataFrame:
    """Master rows per delivery-delay category, undelivered rows as Unknown."""
    return (
        m.groupBy(delay_category(F.col("DeliveryDelayDays")).alias("DelayCategory"))
        .agg(F.count(F.lit(1)).alias("Count"))
    )


def delay_by_vendor(m: DataFrame) -> DataFrame:
    """Mean and largest delay and delivered rows per vendor name."""
    d = F.col("DeliveryDelayDays")
    return (
        m.where(d.isNotNull() & F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(F.avg(d).cast("double").alias("AvgDelay"), F.max(d).alias("MaxDelay"),
             F.count(F.lit(1)).alias("TotalOrders"))
    )


def otd_vs_target(m: DataFrame, target: float = 85.0) -> DataFrame:
    """On-time delivery rate against a target, with the gap."""
    rate = F.col("OnTimeRate_Pct")
    return delivery_summary(m).select(
        rate.alias("OnTimeRate_Pct"),
        F.lit(float(target)).alias("Target"),
        (rate - F.lit(float(target))).alias("Gap_Pct"),
        (rate >= F.lit(float(target))).alias("MeetsTarget"),
    )


# Reference SQL over the master table.
DELAY_CATEGORY_SQL = """CASE WHEN DeliveryDelayDays IS NULL THEN 'Unknown'
     WHEN DeliveryDelayDays < 0 THEN 'Early' WHEN DeliveryDelayDays = 0 THEN 'On Time'
     WHEN DeliveryDelayDays <= 7 THEN 'Slight Delay (1-7d)'
     WHEN DeliveryDelayDays <= 14 THEN 'Moderate Delay (8-14d)' ELSE 'Severe Delay (>14d)' END"""

DELIVERY_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS TotalDeliveries, count_if(coalesce(DeliveryDelayDays > 0, false))::BIGINT AS LateDeliveries,
       (count(*) - count_if(coalesce(DeliveryDelayDays > 0, false)))::BIGINT AS OnTimeDeliveries,
       {pct_sql('count(*) - count_if(coalesce(DeliveryDelayDays > 0, false))', 'count(*)')} AS OnTimeRate_Pct,
       {pct_sql('count_if(coalesce(DeliveryDelayDays > 0, false))', 'count(*)')} AS LateRate_Pct,
       avg(DeliveryDelayDays)::DOUBLE AS AvgDelay_Days, max(DeliveryDelayDays)::INTEGER AS MaxDelay_Days
FROM master WHERE DeliveryDelayDays IS NOT NULL
"""

DELAY_DISTRIBUTION_SQL = f"""
SELECT {DELAY_CATEGORY_SQL} AS DelayCategory, count(*)::BIGINT AS Count FROM master GROUP BY 1
"""

DELAY_BY_VENDOR_SQL = """
SELECT VendorName, avg(DeliveryDelayDays)::DOUBLE AS AvgDelay, max(DeliveryDelayDays)::INTEGER AS MaxDelay,
       count(*)::BIGINT AS TotalOrders
FROM master WHERE DeliveryDelayDays IS NOT NULL AND VendorName IS NOT NULL GROUP BY VendorName
"""

OTD_VS_TARGET_SQL = f"""
SELECT r AS OnTimeRate_Pct, 85.0::DOUBLE AS Target, r - 85.0::DOUBLE AS Gap_Pct, r >= 85.0 AS MeetsTarget
FROM (SELECT {pct_sql('count(*) - count_if(coalesce(DeliveryDelayDays > 0, false))', 'count(*)')} AS r
      FROM master WHERE DeliveryDelayDays IS NOT NULL)
"""
