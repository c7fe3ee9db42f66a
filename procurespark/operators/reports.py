"""Chart-ready datasets for the executive dashboard.

These are the tables behind the dashboard's charts: values scaled to
millions, short labels and bands. Rendering is left to the reporting tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurespark.functions.expressions import WHITE_SPACE_CLASS, first_word, one_decimal_text
from procurespark.functions.joins import attach_scalars
from procurespark.functions.ranking import top_k
from procurespark.operators.vendors import RISK_KEYS, SCORECARD_KEYS

# Score bands of the vendor ranking chart, best first; lower scores are the last label.
RANKING_BANDS = [(70, "good"), (55, "average")]
RANKING_BAND_LOWEST = "poor"


def report_category_spend(by_category: DataFrame) -> DataFrame:
    """Category spend in millions with $27.5M-style labels, numbered by ascending spend."""
    millions = F.col("TotalSpend") / 1e6
    order = Window.orderBy(F.col("TotalSpend").asc_nulls_first(), F.col("Category").asc())
    return by_category.select(
        F.row_number().over(order).cast("int").alias("SortOrder"),
        "Category",
        millions.alias("SpendMillions"),
        F.concat(F.lit("$"), one_decimal_text(millions), F.lit("M")).alias("Label"),
    )


def report_monthly_trend(trend: DataFrame) -> DataFrame:
    """Month label with spend and rolling mean in millions."""
    return trend.select(
        F.date_format("YearMonth", "yyyy-MM").alias("MonthLabel"),
        (F.col("TotalSpend") / 1e6).alias("SpendMillions"),
        (F.col("Rolling3MonthAvg") / 1e6).alias("RollingMillions"),
    )


def report_vendor_ranking(scorecard: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` vendors by score with short names and a good/average/poor band."""
    order = [F.col("VendorScore").desc_nulls_last()] + [F.col(c).asc() for c in SCORECARD_KEYS]
    best = top_k(scorecard, k, order)
    score = F.col("VendorScore")
    band = F.lit(RANKING_BAND_LOWEST)
    for bound, label in reversed(RANKING_BANDS):
        band = F.when(score >= bound, F.lit(label)).otherwise(band)
    band = F.when(score.isNull(), F.lit(RANKING_BAND_LOWEST)).otherwise(band)
    return best.select("Rank", "VendorID", first_word("VendorName").alias("ShortName"), "VendorScore",
                       band.alias("Band"))


def report_delay_shares(distribution: DataFrame) -> DataFrame:
    """Each delivery-delay category's share of all master rows."""
    total = distribution.agg(F.sum("Count").alias("_total"))
    return attach_scalars(distribution, total).select(
        "DelayCategory", "Count",
        (F.try_divide(F.col("Count").cast("double"), F.col("_total").cast("double")) * 100.0).alias("SharePct"),
    )


def report_risk_map(risk: DataFrame, k: int = 5) -> DataFrame:
    """Late-delivery rate, risk score, bubble size by spend, and labels for the ``k`` riskiest vendors."""
    largest = risk.agg(F.max("TotalSpend").alias("_max"))
    # The k riskiest vendors, ranked as in the risk top list; at most k rows, so
    # broadcasting the label table is always safe.
    ranked = top_k(risk, k, [F.col("TotalRiskScore").desc_nulls_last()] + [F.col(c).asc() for c in RISK_KEYS])
    labelled = F.broadcast(ranked.select(*RISK_KEYS, F.lit(True).alias("_top")))
    x = attach_scalars(risk, largest).join(labelled, RISK_KEYS, "left")
    return x.select(
        *RISK_KEYS,
        (F.col("LateDeliveryRate") * 100.0).alias("LateRatePct"),
        "TotalRiskScore",
        (F.try_divide(F.col("TotalSpend"), F.nullif(F.col("_max"), F.lit(0.0))) * 300.0 + 30.0).alias("BubbleSize"),
        F.when(F.col("_top"), first_word("VendorName")).alias("Label"),
    )


# Reference SQL over the master table.
def _report_sqls() -> dict[str, str]:
    from procurespark.operators.delivery import DELAY_DISTRIBUTION_SQL
    from procurespark.operators.spend import SPEND_BY_CATEGORY_SQL
    from procurespark.operators.trends import SPEND_TREND_SQL
    from procurespark.operators.vendors import RISK_SQL, SCORECARD_SQL

    first_word = f"nullif(regexp_extract(VendorName, '[^{WHITE_SPACE_CLASS}]+', 0), '')"
    one_dec = "printf('%.1f', round_even(TotalSpend / 1e6 * 10, 0) / 10)"
    return {
        "REPORT_CATEGORY_SPEND_SQL": f"""
SELECT (row_number() OVER (ORDER BY TotalSpend NULLS FIRST, Category))::INTEGER AS SortOrder, Category,
       TotalSpend / 1e6 AS SpendMillions, '$' || {one_dec} || 'M' AS Label
FROM ({SPEND_BY_CATEGORY_SQL})""",
        "REPORT_MONTHLY_TREND_SQL": f"""
SELECT strftime(YearMonth, '%Y-%m') AS MonthLabel, TotalSpend / 1e6 AS SpendMillions,
       Rolling3MonthAvg / 1e6 AS RollingMillions FROM ({SPEND_TREND_SQL})""",
        "REPORT_VENDOR_RANKING_SQL": f"""
SELECT (row_number() OVER (ORDER BY VendorScore DESC NULLS LAST, VendorID, VendorName, Category, Rating))::INTEGER
         AS Rank, VendorID, {first_word} AS ShortName, VendorScore,
       CASE WHEN VendorScore >= 70 THEN 'good' WHEN VendorScore >= 55 THEN 'average' ELSE 'poor' END AS Band
FROM ({SCORECARD_SQL}) QUALIFY Rank <= 15""",
        "REPORT_DELAY_SHARES_SQL": f"""
SELECT DelayCategory, Count, Count::DOUBLE / (sum(Count) OVER ())::DOUBLE * 100 AS SharePct
FROM ({DELAY_DISTRIBUTION_SQL})""",
        "REPORT_RISK_MAP_SQL": f"""
SELECT VendorID, VendorName, Category, Country, LateDeliveryRate * 100 AS LateRatePct, TotalRiskScore,
       TotalSpend / nullif(max(TotalSpend) OVER (), 0) * 300 + 30 AS BubbleSize,
       CASE WHEN rk <= 5 THEN {first_word} END AS Label
FROM (SELECT *, row_number() OVER (ORDER BY TotalRiskScore DESC NULLS LAST, VendorID, VendorName, Category,
                                   Country) AS rk FROM ({RISK_SQL}))""",
    }


_SQL = _report_sqls()
REPORT_CATEGORY_SPEND_SQL = _SQL["REPORT_CATEGORY_SPEND_SQL"]
REPORT_MONTHLY_TREND_SQL = _SQL["REPORT_MONTHLY_TREND_SQL"]
REPORT_VENDOR_RANKING_SQL = _SQL["REPORT_VENDOR_RANKING_SQL"]
REPORT_DELAY_SHARES_SQL = _SQL["REPORT_DELAY_SHARES_SQL"]
REPORT_RISK_MAP_SQL = _SQL["REPORT_RISK_MAP_SQL"]
