"""Spend KPIs over the master table.

All money sums are exact decimal sums of cents, so the result does not depend
on how rows are split across tasks. Every aggregate is a ``groupBy().agg()``
that Spark combines map-side before the shuffle, so a hot vendor or category
never moves more than one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.functions.expressions import mean_money, money, r2, sum_money, sum_money0
from procurespark.functions.joins import attach_scalars
from procurespark.functions.ranking import top_k
from procurespark.functions.sqltext import money_avg_sql, money_sum0_sql, money_sum_sql, r2_sql


def spend_totals(m: DataFrame) -> DataFrame:
    """Spend, invoiced, paid and captured-discount totals with mean and largest order value."""
    return m.agg(
        sum_money0("TotalAmount").alias("TotalSpendUSD"),
        mean_money("TotalAmount").alias("AvgPOValueUSD"),
        F.max("TotalAmount").alias("MaxPOValueUSD"),
        sum_money0("TotalPayable").alias("TotalInvoicedUSD"),
        sum_money0("AmountPaid").alias("TotalPaidUSD"),
        sum_money0("DiscountTaken").alias("DiscountsCapturedUSD"),
    )


def spend_groups(m: DataFrame) -> DataFrame:
    """Spend per category, department and month: few rows that the spend tables by any of these can start from instead of the master."""
    return m.groupBy("Category", "Department", "POYear", "POMonth").agg(F.sum(money("TotalAmount")).alias("TotalAmount"))


def spend_by_category(m: DataFrame) -> DataFrame:
    """Spend per vendor category and its share of all spend (unknown vendors included in the total)."""
    per_cat = m.groupBy("Category").agg(F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("_s"))
    total = per_cat.agg(F.sum("_s").cast("double").alias("_t"))
    return (
        attach_scalars(per_cat.where(F.col("Category").isNotNull()), total)
        .select(
            "Category",
            F.col("_s").cast("double").alias("TotalSpend"),
            r2(F.try_divide(F.col("_s").cast("double"), F.col("_t")) * 100.0).alias("SpendPct"),
        )
    )


def spend_by_department(m: DataFrame) -> DataFrame:
    """Spend per requesting department."""
    return m.groupBy("Department").agg(sum_money0("TotalAmount").alias("TotalSpend"))


def spend_by_month(m: DataFrame) -> DataFrame:
    """Spend per calendar month of the order date."""
    return (
        m.groupBy(F.col("POYear").alias("Year"), F.col("POMonth").alias("Month"))
        .agg(sum_money0("TotalAmount").alias("TotalSpend"))
    )


def spend_cube(m: DataFrame) -> DataFrame:
    """Spend by category, country and month with every subtotal and the grand total.

    The flags ``All...`` mark the columns that a row sums over, and tell subtotals from groups whose value is
    null. The master is reduced to one row per group and vendor before it is
    spread over the eight groupings.
    """
    sides = {"Category": "AllCategories", "Country": "AllCountries", "Month": "AllMonths"}
    per_vendor = m.groupBy("Category", "Country", F.trunc("PODate", "MM").alias("Month"), "VendorID").agg(
        F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return per_vendor.cube(*sides).agg(
        *((F.grouping(c) == 1).alias(flag) for c, flag in sides.items()), F.coalesce(F.sum("_s").cast("double"), F.lit(0.0)).alias("TotalSpend"),
        F.sum("_n").alias("OrderRows"), F.count_distinct("VendorID").alias("Vendors"))


def spend_band_summary(m: DataFrame) -> DataFrame:
    """Order rows and spend per spend band."""
    return (
        m.where(F.col("SpendBand").isNotNull())
        .groupBy("SpendBand")
        .agg(F.count(F.lit(1)).alias("Orders"), sum_money0("TotalAmount").alias("TotalSpend"))
    )


def top_categories(m: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories with the highest spend."""
    cats = spend_by_category(m).select("Category", "TotalSpend")
    ranked = top_k(cats, k, [F.col("TotalSpend").desc_nulls_last(), F.col("Category").asc()])
    return ranked.select("Rank", "Category", "TotalSpend")


def top_vendors_by_spend(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the highest spend."""
    per_vendor = (
        m.where(F.col("VendorID").isNotNull())
        .groupBy("VendorID")
        .agg(sum_money0("TotalAmount").alias("TotalSpend"), F.min("VendorName").alias("VendorName"))
    )
    ranked = top_k(per_vendor, k, [F.col("TotalSpend").desc_nulls_last(), F.col("VendorID").asc()])
    return ranked.select("Rank", "VendorID", "VendorName", "TotalSpend")


__all__ = [
    "spend_totals", "spend_by_category", "spend_by_department", "spend_by_month",
    "spend_band_summary", "top_categories", "top_vendors_by_spend", "sum_money",
]


# Reference SQL over the master table (see ``procurespark.operators.master.with_master``).
SPEND_TOTALS_SQL = f"""
SELECT {money_sum0_sql('TotalAmount')} AS TotalSpendUSD, {money_avg_sql('TotalAmount')} AS AvgPOValueUSD,
       max(TotalAmount) AS MaxPOValueUSD, {money_sum0_sql('TotalPayable')} AS TotalInvoicedUSD,
       {money_sum0_sql('AmountPaid')} AS TotalPaidUSD, {money_sum0_sql('DiscountTaken')} AS DiscountsCapturedUSD
FROM master
"""

SPEND_BY_CATEGORY_SQL = f"""
SELECT Category, {money_sum_sql('TotalAmount')} AS TotalSpend,
       {r2_sql(money_sum_sql('TotalAmount') + " / (SELECT " + money_sum_sql('TotalAmount') + " FROM master) * 100")}
         AS SpendPct
FROM master WHERE Category IS NOT NULL GROUP BY Category
"""

SPEND_BY_DEPARTMENT_SQL = f"""
SELECT Department, {money_sum0_sql('TotalAmount')} AS TotalSpend FROM master GROUP BY Department
"""

SPEND_BY_MONTH_SQL = f"""
SELECT POYear AS Year, POMonth AS Month, {money_sum0_sql('TotalAmount')} AS TotalSpend
FROM master GROUP BY POYear, POMonth
"""

SPEND_BAND_SUMMARY_SQL = f"""
SELECT SpendBand, count(*)::BIGINT AS Orders, {money_sum0_sql('TotalAmount')} AS TotalSpend
FROM master WHERE SpendBand IS NOT NULL GROUP BY SpendBand
"""

TOP_CATEGORIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY TotalSpend DESC NULLS LAST, Category))::INTEGER AS Rank, Category, TotalSpend
FROM (SELECT Category, {money_sum_sql('TotalAmount')} AS TotalSpend FROM master
      WHERE Category IS NOT NULL GROUP BY Category)
QUALIFY Rank <= 3
"""

TOP_VENDORS_BY_SPEND_SQL = f"""
SELECT (row_number() OVER (ORDER BY TotalSpend DESC NULLS LAST, VendorID))::INTEGER AS Rank,
       VendorID, VendorName, TotalSpend
FROM (SELECT VendorID, min(VendorName) AS VendorName, {money_sum0_sql('TotalAmount')} AS TotalSpend
      FROM master WHERE VendorID IS NOT NULL GROUP BY VendorID)
QUALIFY Rank <= 10
"""

SPEND_CUBE_SQL = f"""
SELECT Category, Country, date_trunc('month', PODate)::DATE AS Month, grouping(Category) = 1 AS AllCategories,
       grouping(Country) = 1 AS AllCountries, grouping(date_trunc('month', PODate)::DATE) = 1 AS AllMonths,
       {money_sum0_sql('TotalAmount')} AS TotalSpend, count(*) AS OrderRows, count(DISTINCT VendorID) AS Vendors
FROM master GROUP BY CUBE (Category, Country, date_trunc('month', PODate)::DATE)
"""
