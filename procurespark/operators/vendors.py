"""Vendor performance scorecard and composite vendor risk.

Scores keep a fixed order of operations and every intermediate
two-place rounding, because tiers are assigned from the rounded values.
Weights and thresholds are parameters with the published defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.functions.expressions import count_where, mean_hundredths, r2, safe_div, sum_money0
from procurespark.functions.joins import attach_scalars
from procurespark.functions.ranking import top_k
from procurespark.functions.sqltext import money_avg_sql, money_sum0_sql, r2_sql

SCORECARD_KEYS = ["VendorID", "VendorName", "Category", "Rating"]
RISK_KEYS = ["VendorID", "VendorName", "Category", "Country"]

# Scorecard weights: on-time delivery, fulfilment, inspection pass rate, rating.
SCORE_WEIGHTS = (0.40, 0.30, 0.20, 0.10)

# Performance tiers by minimum score, best first; anything lower is the last label.
PERFORMANCE_TIERS = [(85, "A - Excellent"), (70, "B - Good"), (55, "C - Average")]
PERFORMANCE_TIER_LOWEST = "D - Poor"

# Risk weights: delivery, fulfilment, dispute, quality, spend concentration.
RISK_WEIGHTS = (0.30, 0.20, 0.20, 0.20, 0.10)

# Risk tiers by minimum score, highest first; anything lower is the last label.
RISK_TIERS = [(12, "🔴 HIGH RISK"), (7, "🟡 MEDIUM RISK")]
RISK_TIER_LOWEST = "🟢 LOW RISK"
RISK_TIER_LABELS = [label for _, label in RISK_TIERS] + [RISK_TIER_LOWEST]


def tier(score: Column, tiers: list[tuple[float, str]], lowest: str) -> Column:
    """First label whose minimum the score reaches; a null score gets the lowest label."""
    out = F.lit(lowest)
    for bound, label in reversed(tiers):
        out = F.when(score >= bound, F.lit(label)).otherwise(out)
    return F.when(score.isNull(), F.lit(lowest)).otherwise(out)


def performance_tier(score: Column) -> Column:
    return tier(score, PERFORMANCE_TIERS, PERFORMANCE_TIER_LOWEST)


def risk_tier(score: Column) -> Column:
    return tier(score, RISK_TIERS, RISK_TIER_LOWEST)


def _non_null_keys(m: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return m.where(cond)


def vendor_scorecard(
    m: DataFrame,
    denominator: str = "orders",
    weights: tuple[float, float, float, float] = SCORE_WEIGHTS,
) -> DataFrame:
    """Weighted vendor score and tier per (VendorID, VendorName, Category, Rating).

    ``denominator="orders"`` counts every order row as a delivery, as the
    standard scorecard does (an undelivered order counts as on time and as
    not passing inspection). ``denominator="deliveries"`` counts only rows
    with a delivery.
    """
    d = F.col("DeliveryDelayDays")
    passed = F.col("InspectionResult") == "Passed"
    if denominator == "orders":
        late = F.coalesce(F.sum("IsLateDelivery"), F.lit(0)).cast("bigint")
        deliveries = F.count("IsLateDelivery")
        passed_n = count_where(passed)
    elif denominator == "deliveries":
        late = count_where(d > 0)
        deliveries = F.count(d)
        passed_n = count_where(d.isNotNull() & passed)
    else:
        raise ValueError(f"denominator must be 'orders' or 'deliveries', not {denominator!r}")

    agg = _non_null_keys(m, SCORECARD_KEYS).groupBy(*SCORECARD_KEYS).agg(
        F.count("POID").alias("TotalOrders"),
        sum_money0("TotalAmount").alias("TotalSpend"),
        F.avg(d).cast("double").alias("AvgDeliveryDelay"),
        late.alias("LateDeliveries"),
        deliveries.alias("TotalDeliveries"),
        mean_hundredths("QuantityFulfillmentRate").alias("AvgFulfillmentRate"),
        passed_n.alias("PassedInspections"),
    )
    w_otd, w_ful, w_insp, w_rating = weights
    otd = F.coalesce(r2((1.0 - safe_div(F.col("LateDeliveries"), F.col("TotalDeliveries"))) * 100.0), F.lit(0.0))
    insp = F.coalesce(r2(safe_div(F.col("PassedInspections"), F.col("TotalDeliveries")) * 100.0), F.lit(0.0))
    scored = agg.withColumn("OnTimeDeliveryRate", otd).withColumn("InspectionPassRate", insp)
    score = r2(
        F.col("OnTimeDeliveryRate") * w_otd
        + F.col("AvgFulfillmentRate") * w_ful
        + F.col("InspectionPassRate") * w_insp
        + F.col("Rating") / 5.0 * 100.0 * w_rating
    )
    return scored.withColumn("VendorScore", score).withColumn(
        "PerformanceTier", performance_tier(F.col("VendorScore"))
    ).select(
        *SCORECARD_KEYS, "TotalOrders", "TotalSpend", "AvgDeliveryDelay", "LateDeliveries",
        "TotalDeliveries", "AvgFulfillmentRate", "PassedInspections", "OnTimeDeliveryRate",
        "InspectionPassRate", "VendorScore", "PerformanceTier",
    )


def vendor_tier_summary(scorecard: DataFrame) -> DataFrame:
    """Vendors and mean score per performance tier that occurs."""
    return scorecard.groupBy("PerformanceTier").agg(
        F.count(F.lit(1)).alias("VendorCount"),
        F.avg("VendorScore").cast("double").alias("AvgVendorScore"),
    )


def top_vendors_by_score(scorecard: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-scoring vendors."""
    order = [F.col("VendorScore").desc_nulls_last()] + [F.col(c).asc() for c in SCORECARD_KEYS]
    return top_k(scorecard, k, order).select("Rank", "VendorID", "VendorName", "VendorScore", "PerformanceTier")


def sliced_scorecard(m: DataFrame, categories: list[str], countries: list[str]) -> DataFrame:
    """Scorecard over the rows of the chosen categories and countries only."""
    sliced = m.where(F.col("Category").isin(list(categories)) & F.col("Country").isin(list(countries)))
    return vendor_scorecard(sliced)


def scorecard_lookup(scorecard: DataFrame) -> DataFrame:
    """Scorecard keys with score and tier, for joining back to order rows."""
    return scorecard.select(*SCORECARD_KEYS, "VendorScore", "PerformanceTier")


def orders_with_scorecard(m: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Each master row with its vendor's score and tier (null when the vendor has no scorecard row).

    The scorecard has one row per vendor key, so the join never adds rows.
    Rows with a null key part cannot match; they stay out of the join, where they would all meet in one task.
    """
    rows = m.select("POID", *SCORECARD_KEYS, "TotalAmount")
    unknown = " OR ".join(f"{c} IS NULL" for c in SCORECARD_KEYS)
    joined = rows.where(f"NOT ({unknown})").join(scorecard_lookup(scorecard), on=SCORECARD_KEYS, how="left")
    return joined.unionByName(rows.where(unknown), allowMissingColumns=True).select("POID", "VendorID", "TotalAmount", "VendorScore", "PerformanceTier")


def vendor_risk_scores(m: DataFrame, weights: tuple[float, ...] = RISK_WEIGHTS) -> DataFrame:
    """Five 0-20 risk dimensions, a weighted total and a tier per vendor."""
    agg = _non_null_keys(m, RISK_KEYS).groupBy(*RISK_KEYS).agg(
        F.count("POID").alias("TotalOrders"),
        F.sum(F.col("TotalAmount").cast("decimal(18,2)")).alias("_spend"),
        F.avg("DeliveryDelayDays").cast("double").alias("AvgDeliveryDelay"),
        F.coalesce(F.sum("IsLateDelivery"), F.lit(0)).cast("bigint").alias("LateDeliveryCount"),
        F.count("IsLateDelivery").alias("TotalDeliveries"),
        mean_hundredths("QuantityFulfillmentRate").alias("AvgFulfillmentRate"),
        count_where(F.col("InvoiceStatus") == "Disputed").alias("DisputedInvoices"),
        count_where(F.col("InspectionResult") == "Failed").alias("FailedInspections"),
        F.coalesce(F.sum("IsLatePayment"), F.lit(0)).cast("bigint").alias("LatePaymentCount"),
        F.count("IsLatePayment").alias("TotalPayments"),
        F.avg("ProcurementCycleTime").cast("double").alias("AvgCycleTime"),
    )
    total = agg.agg(F.sum("_spend").cast("double").alias("_total"))
    x = attach_scalars(agg, total).withColumn("TotalSpend", F.col("_spend").cast("double"))

    def rate(num: str, den: str) -> Column:
        return F.coalesce(safe_div(F.col(num), F.col(den)), F.lit(0.0))

    x = x.withColumns({
        "LateDeliveryRate": rate("LateDeliveryCount", "TotalDeliveries"),
        "DisputeRate": rate("DisputedInvoices", "TotalOrders"),
        "FailureRate": rate("FailedInspections", "TotalDeliveries"),
        "SpendSharePct": F.try_divide(F.col("TotalSpend"), F.col("_total")) * 100.0,
    })
    x = x.withColumns({
        "Risk_Delivery": r2(F.col("LateDeliveryRate") * 20.0),
        "Risk_Fulfillment": r2((1.0 - F.col("AvgFulfillmentRate") / 100.0) * 20.0),
        "Risk_Dispute": r2(F.col("DisputeRate") * 20.0),
        "Risk_Quality": r2(F.col("FailureRate") * 20.0),
        "Risk_Concentration": r2(F.col("SpendSharePct") / 100.0 * 20.0),
    })
    w_del, w_ful, w_dis, w_qual, w_conc = weights
    total_score = r2(
        F.col("Risk_Delivery") * w_del
        + F.col("Risk_Fulfillment") * w_ful
        + F.col("Risk_Dispute") * w_dis
        + F.col("Risk_Quality") * w_qual
        + F.col("Risk_Concentration") * w_conc
    )
    x = x.withColumn("TotalRiskScore", total_score).withColumn("RiskTier", risk_tier(F.col("TotalRiskScore")))
    return x.select(
        *RISK_KEYS, "TotalOrders", "TotalSpend", "AvgDeliveryDelay", "LateDeliveryCount",
        "TotalDeliveries", "AvgFulfillmentRate", "DisputedInvoices", "FailedInspections",
        "LatePaymentCount", "TotalPayments", "AvgCycleTime", "LateDeliveryRate", "Risk_Delivery",
        "Risk_Fulfillment", "DisputeRate", "Risk_Dispute", "FailureRate", "Risk_Quality",
        "SpendSharePct", "Risk_Concentration", "TotalRiskScore", "RiskTier",
    )


def risk_tier_summary(risk: DataFrame) -> DataFrame:
    """Vendors per risk tier; all three tiers appear, with 0 when empty."""
    spark = risk.sparkSession
    labels = spark.createDataFrame([(t, i) for i, t in enumerate(RISK_TIER_LABELS)], "RiskTier string, _o int")
    counts = risk.groupBy("RiskTier").agg(F.count(F.lit(1)).alias("VendorCount"))
    return (
        F.broadcast(labels).join(counts, "RiskTier", "left")
        .select("RiskTier", F.coalesce(F.col("VendorCount"), F.lit(0)).cast("bigint").alias("VendorCount"), "_o")
        .orderBy("_o").drop("_o")
    )


def top_risky_vendors(risk: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vendors with the highest composite risk."""
    order = [F.col("TotalRiskScore").desc_nulls_last()] + [F.col(c).asc() for c in RISK_KEYS]
    return top_k(risk, k, order).select("Rank", "VendorID", "VendorName", "TotalRiskScore", "RiskTier")


def vendor_portal_rows(m: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Order lines of each vendor with its own scorecard row, for the per-vendor extract.

    Only columns meant for the vendor are kept; contact and bank data are
    not part of the master and are never added.
    """
    rows = m.where(F.col("VendorID").isNotNull()).select(
        *SCORECARD_KEYS, "POID", "PODate", "POStatus", "TotalAmount", "DeliveryDelayDays",
        "InvoiceStatus", "PaymentDate",
    )
    joined = rows.join(scorecard_lookup(scorecard), on=SCORECARD_KEYS, how="inner")
    return joined.select(
        "VendorID", "POID", "PODate", "POStatus", "TotalAmount", "DeliveryDelayDays", "InvoiceStatus",
        "PaymentDate", "VendorScore", "PerformanceTier",
    )


# Reference SQL over the master table.
PERFORMANCE_TIER_SQL = """CASE WHEN VendorScore >= 85 THEN 'A - Excellent' WHEN VendorScore >= 70 THEN 'B - Good'
     WHEN VendorScore >= 55 THEN 'C - Average' ELSE 'D - Poor' END"""


def _scorecard_sql(late: str, deliveries: str, passed: str, where: str = "") -> str:
    return f"""
SELECT *, {PERFORMANCE_TIER_SQL} AS PerformanceTier FROM (
SELECT *, {r2_sql('OnTimeDeliveryRate * 0.40::DOUBLE + AvgFulfillmentRate * 0.30::DOUBLE'
                  ' + InspectionPassRate * 0.20::DOUBLE + Rating / 5.0 * 100.0 * 0.10::DOUBLE')} AS VendorScore
FROM (
SELECT *, coalesce({r2_sql('(1 - LateDeliveries::DOUBLE / nullif(TotalDeliveries, 0)::DOUBLE) * 100')}, 0.0)
            AS OnTimeDeliveryRate,
          coalesce({r2_sql('PassedInspections::DOUBLE / nullif(TotalDeliveries, 0)::DOUBLE * 100')}, 0.0)
            AS InspectionPassRate
FROM (
SELECT VendorID, VendorName, Category, Rating, count(POID)::BIGINT AS TotalOrders,
       {money_sum0_sql('TotalAmount')} AS TotalSpend, avg(DeliveryDelayDays)::DOUBLE AS AvgDeliveryDelay,
       ({late})::BIGINT AS LateDeliveries, ({deliveries})::BIGINT AS TotalDeliveries,
       {money_avg_sql('QuantityFulfillmentRate')} AS AvgFulfillmentRate, ({passed})::BIGINT AS PassedInspections
FROM master
WHERE VendorID IS NOT NULL AND VendorName IS NOT NULL AND Category IS NOT NULL AND Rating IS NOT NULL {where}
GROUP BY VendorID, VendorName, Category, Rating)))"""


_SCORECARD_BY_ORDERS = ("coalesce(sum(IsLateDelivery), 0)", "count(IsLateDelivery)",
                        "count_if(coalesce(InspectionResult = 'Passed', false))")
SCORECARD_SQL = _scorecard_sql(*_SCORECARD_BY_ORDERS)

VENDOR_SCORECARD_SQL = f"""
SELECT VendorID, VendorName, Category, Rating, TotalOrders, TotalSpend, AvgDeliveryDelay, LateDeliveries,
       TotalDeliveries, AvgFulfillmentRate, PassedInspections, OnTimeDeliveryRate, InspectionPassRate,
       VendorScore, PerformanceTier
FROM ({SCORECARD_SQL})
"""

VENDOR_SCORECARD_BY_DELIVERIES_SQL = VENDOR_SCORECARD_SQL.replace(SCORECARD_SQL, _scorecard_sql(
    "count_if(coalesce(DeliveryDelayDays > 0, false))", "count(DeliveryDelayDays)",
    "count_if(coalesce(DeliveryDelayDays IS NOT NULL AND InspectionResult = 'Passed', false))",
))

SLICED_SCORECARD_SQL = VENDOR_SCORECARD_SQL.replace(SCORECARD_SQL, _scorecard_sql(
    *_SCORECARD_BY_ORDERS,
    where="AND Category IN ('Packaging Materials', 'Industrial Chemicals') AND Country IN ('USA', 'Germany')",
))

VENDOR_TIER_SUMMARY_SQL = f"""
SELECT PerformanceTier, count(*)::BIGINT AS VendorCount, avg(VendorScore)::DOUBLE AS AvgVendorScore
FROM ({SCORECARD_SQL}) GROUP BY PerformanceTier
"""

TOP_VENDORS_BY_SCORE_SQL = f"""
SELECT (row_number() OVER (ORDER BY VendorScore DESC NULLS LAST, VendorID, VendorName, Category, Rating))::INTEGER
         AS Rank, VendorID, VendorName, VendorScore, PerformanceTier
FROM ({SCORECARD_SQL}) QUALIFY Rank <= 3
"""

ORDERS_WITH_SCORECARD_SQL = f"""
SELECT m.POID, m.VendorID, m.TotalAmount, s.VendorScore, s.PerformanceTier
FROM master m LEFT JOIN ({SCORECARD_SQL}) s
  ON m.VendorID = s.VendorID AND m.VendorName = s.VendorName AND m.Category = s.Category AND m.Rating = s.Rating
"""

VENDOR_PORTAL_EXTRACT_SQL = f"""
SELECT m.VendorID, m.POID, m.PODate, m.POStatus, m.TotalAmount, m.DeliveryDelayDays, m.InvoiceStatus,
       m.PaymentDate, s.VendorScore, s.PerformanceTier
FROM master m JOIN ({SCORECARD_SQL}) s
  ON m.VendorID = s.VendorID AND m.VendorName = s.VendorName AND m.Category = s.Category AND m.Rating = s.Rating
"""

RISK_SQL = f"""
SELECT *, CASE WHEN TotalRiskScore >= 12 THEN '🔴 HIGH RISK' WHEN TotalRiskScore >= 7 THEN '🟡 MEDIUM RISK'
               ELSE '🟢 LOW RISK' END AS RiskTier FROM (
SELECT *, {r2_sql('Risk_Delivery * 0.30::DOUBLE + Risk_Fulfillment * 0.20::DOUBLE + Risk_Dispute * 0.20::DOUBLE'
                  ' + Risk_Quality * 0.20::DOUBLE + Risk_Concentration * 0.10::DOUBLE')} AS TotalRiskScore FROM (
SELECT *, {r2_sql('LateDeliveryRate * 20')} AS Risk_Delivery,
          {r2_sql('(1 - AvgFulfillmentRate / 100) * 20')} AS Risk_Fulfillment,
          {r2_sql('DisputeRate * 20')} AS Risk_Dispute, {r2_sql('FailureRate * 20')} AS Risk_Quality,
          {r2_sql('SpendSharePct / 100 * 20')} AS Risk_Concentration FROM (
SELECT *, coalesce(LateDeliveryCount::DOUBLE / nullif(TotalDeliveries, 0)::DOUBLE, 0.0) AS LateDeliveryRate,
          coalesce(DisputedInvoices::DOUBLE / nullif(TotalOrders, 0)::DOUBLE, 0.0) AS DisputeRate,
          coalesce(FailedInspections::DOUBLE / nullif(TotalDeliveries, 0)::DOUBLE, 0.0) AS FailureRate,
          TotalSpend / (sum(_spend) OVER ())::DOUBLE * 100 AS SpendSharePct FROM (
SELECT VendorID, VendorName, Category, Country, count(POID)::BIGINT AS TotalOrders,
       sum(TotalAmount::DECIMAL(18,2)) AS _spend, {money_sum0_sql('TotalAmount')} AS TotalSpend,
       avg(DeliveryDelayDays)::DOUBLE AS AvgDeliveryDelay,
       coalesce(sum(IsLateDelivery), 0)::BIGINT AS LateDeliveryCount, count(IsLateDelivery)::BIGINT AS TotalDeliveries,
       {money_avg_sql('QuantityFulfillmentRate')} AS AvgFulfillmentRate,
       count_if(coalesce(InvoiceStatus = 'Disputed', false))::BIGINT AS DisputedInvoices,
       count_if(coalesce(InspectionResult = 'Failed', false))::BIGINT AS FailedInspections,
       coalesce(sum(IsLatePayment), 0)::BIGINT AS LatePaymentCount, count(IsLatePayment)::BIGINT AS TotalPayments,
       avg(ProcurementCycleTime)::DOUBLE AS AvgCycleTime
FROM master
WHERE VendorID IS NOT NULL AND VendorName IS NOT NULL AND Category IS NOT NULL AND Country IS NOT NULL
GROUP BY VendorID, VendorName, Category, Country))))"""

VENDOR_RISK_SCORES_SQL = f"""
SELECT VendorID, VendorName, Category, Country, TotalOrders, TotalSpend, AvgDeliveryDelay, LateDeliveryCount,
       TotalDeliveries, AvgFulfillmentRate, DisputedInvoices, FailedInspections, LatePaymentCount, TotalPayments,
       AvgCycleTime, LateDeliveryRate, Risk_Delivery, Risk_Fulfillment, DisputeRate, Risk_Dispute, FailureRate,
       Risk_Quality, SpendSharePct, Risk_Concentration, TotalRiskScore, RiskTier
FROM ({RISK_SQL})
"""

RISK_TIER_SUMMARY_SQL = f"""
SELECT t.RiskTier, coalesce(c.n, 0)::BIGINT AS VendorCount
FROM (VALUES ('🔴 HIGH RISK'), ('🟡 MEDIUM RISK'), ('🟢 LOW RISK')) t(RiskTier)
LEFT JOIN (SELECT RiskTier, count(*) AS n FROM ({RISK_SQL}) GROUP BY RiskTier) c ON t.RiskTier = c.RiskTier
"""

TOP_RISKY_VENDORS_SQL = f"""
SELECT (row_number() OVER (ORDER BY TotalRiskScore DESC NULLS LAST, VendorID, VendorName, Category, Country))::INTEGER
         AS Rank, VendorID, VendorName, TotalRiskScore, RiskTier
FROM ({RISK_SQL}) QUALIFY Rank <= 5
"""
