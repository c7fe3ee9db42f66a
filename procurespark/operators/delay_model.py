"""Rule-based delivery-delay risk score per order row.

The score adds four factors: the vendor's historical late rate (0-40), a
lead-time band (5-25), order quantity against the largest order (0-20) and
the category's mean delay against the worst category (0-15). Profiles and
maxima come from a ``history`` frame, by default the scored rows themselves
(in-sample); ``delay_model_backtest`` fits on earlier orders and scores later
ones.

Profiles are small per-key aggregates joined back to order rows; the two
maxima are one-row aggregates attached by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.functions.expressions import count_where, r2
from procurespark.functions.joins import attach_scalars, left_join_spread
from procurespark.functions.ranking import top_k
from procurespark.functions.sqltext import pct_sql, r2_sql

# Risk levels by minimum score, highest first; anything lower is the last label.
RISK_LEVELS = [(55, "🔴 HIGH — Likely Delayed"), (35, "🟡 MEDIUM — Monitor Closely")]
RISK_LEVEL_LOWEST = "🟢 LOW — Likely On Time"
RISK_LEVEL_LABELS = [label for _, label in RISK_LEVELS] + [RISK_LEVEL_LOWEST]
HIGH_LEVEL = RISK_LEVELS[0][1]

# Vendor late rate assumed for a vendor without history.
DEFAULT_VENDOR_LATE_RATE = 0.5

PREDICTION_COLUMNS = [
    "POID", "VendorID", "VendorName", "Category", "Material", "LeadTimeDays", "Quantity", "TotalAmount",
    "F1_VendorRisk", "F2_LeadTimeRisk", "F3_QuantityRisk", "F4_CategoryRisk", "DelayRiskScore",
    "DelayRiskLevel", "DeliveryDelayDays", "IsLateDelivery",
]


def vendor_delay_profile(m: DataFrame) -> DataFrame:
    """Per vendor: share of rows delivered late (undelivered count as not late) and mean delay."""
    return (
        m.where(F.col("VendorID").isNotNull())
        .groupBy("VendorID")
        .agg(F.avg("IsLateDelivery").alias("VendorLateRate"),
             F.avg("DeliveryDelayDays").cast("double").alias("VendorAvgDelay"))
    )


def category_delay_profile(m: DataFrame) -> DataFrame:
    """Mean delivery delay per vendor category."""
    return (
        m.where(F.col("Category").isNotNull())
        .groupBy("Category")
        .agg(F.avg("DeliveryDelayDays").cast("double").alias("CategoryAvgDelay"))
    )


def plant_delay_profile(m: DataFrame) -> DataFrame:
    """Mean delivery delay per receiving plant."""
    return (
        m.where(F.col("PlantCode").isNotNull())
        .groupBy("PlantCode")
        .agg(F.avg("DeliveryDelayDays").cast("double").alias("PlantAvgDelay"))
    )


def lead_time_risk(days: Column) -> Column:
    """Points for the lead time: none or negative 25, under a week 20, up to 3 weeks 5, up to 45 days 10, else 18."""
    return (
        F.when(days.isNull() | (days <= 0), F.lit(25.0))
        .when(days < 7, F.lit(20.0))
        .when(days <= 21, F.lit(5.0))
        .when(days <= 45, F.lit(10.0))
        .otherwise(F.lit(18.0))
    )


def delay_risk_level(score: Column) -> Column:
    out = F.lit(RISK_LEVEL_LOWEST)
    for bound, label in reversed(RISK_LEVELS):
        out = F.when(score >= bound, F.lit(label)).otherwise(out)
    return F.when(score.isNull(), F.lit(RISK_LEVEL_LOWEST)).otherwise(out)


def delay_risk_predictions(orders: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Four risk factors, a score and a level for every row of ``orders``."""
    history = orders if history is None else history
    vendor = vendor_delay_profile(history).select("VendorID", "VendorLateRate")
    category = category_delay_profile(history)
    maxima = attach_scalars(
        history.agg(F.max("Quantity").alias("_qmax")),
        category.agg(F.max("CategoryAvgDelay").alias("_cmax")),
    )
    rows = orders.select(
        "POID", "VendorID", "VendorName", "Category", "Material", "Quantity", "TotalAmount",
        "DeliveryDelayDays", "IsLateDelivery",
        F.datediff("ExpectedDelivery", "PODate").alias("LeadTimeDays"),
    )
    rows = left_join_spread(rows, vendor, "VendorID", spread_by="POID")
    # The maxima need the category profile. Once they are attached its size is known, and rows only move to it if it is large.
    rows = attach_scalars(rows, maxima)
    rows = rows.join(category, "Category", "left")
    x = rows.withColumns({
        "F1_VendorRisk": r2(F.coalesce("VendorLateRate", F.lit(DEFAULT_VENDOR_LATE_RATE)) * 40.0),
        "F2_LeadTimeRisk": lead_time_risk(F.col("LeadTimeDays")),
        "F3_QuantityRisk": r2(F.try_divide(F.col("Quantity").cast("double"),
                                           F.nullif(F.col("_qmax"), F.lit(0)).cast("double")) * 20.0),
        "F4_CategoryRisk": r2(F.try_divide(F.coalesce("CategoryAvgDelay", F.lit(0.0)),
                                           F.nullif(F.col("_cmax"), F.lit(0.0))) * 15.0),
    })
    x = x.withColumn("DelayRiskScore", r2(
        F.col("F1_VendorRisk") + F.col("F2_LeadTimeRisk") + F.col("F3_QuantityRisk") + F.col("F4_CategoryRisk")
    ))
    return x.withColumn("DelayRiskLevel", delay_risk_level(F.col("DelayRiskScore"))).select(*PREDICTION_COLUMNS)


def _evaluation(pred: DataFrame, threshold: float) -> list[Column]:
    d = F.col("DeliveryDelayDays")
    evaluated = d.isNotNull()
    predicted = F.coalesce(F.col("DelayRiskScore") >= threshold, F.lit(False))
    n = count_where(evaluated)
    return [
        n.alias("EvaluatedRows"),
        (F.try_divide(count_where(evaluated & (predicted == (d > 0))).cast("double"), n.cast("double"))
         * 100.0).alias("AccuracyPct"),
        (F.try_divide(count_where(evaluated & (d > 0)).cast("double"), n.cast("double"))
         * 100.0).alias("AlwaysLatePct"),
    ]


def delay_model_accuracy(pred: DataFrame, threshold: float = 35.0) -> DataFrame:
    """Share of delivered rows where (score >= threshold) agrees with an actual late delivery."""
    return pred.agg(*_evaluation(pred, threshold))


def delay_risk_distribution(pred: DataFrame) -> DataFrame:
    """Rows and share per risk level; all three levels appear."""
    spark = pred.sparkSession
    labels = spark.createDataFrame([(t, i) for i, t in enumerate(RISK_LEVEL_LABELS)], "DelayRiskLevel string, _o int")
    counts = pred.groupBy("DelayRiskLevel").agg(F.count(F.lit(1)).alias("_n"))
    total = pred.agg(F.count(F.lit(1)).alias("_total"))
    joined = attach_scalars(F.broadcast(labels).join(counts, "DelayRiskLevel", "left"), total)
    pos = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select(
        "DelayRiskLevel", pos.alias("POs"),
        (F.try_divide(pos.cast("double"), F.nullif(F.col("_total"), F.lit(0)).cast("double")) * 100.0).alias("Pct"),
        "_o",
    ).orderBy("_o").drop("_o")


def top_risky_orders(pred: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` high-risk orders with the highest scores, one row per order id."""
    best = (
        pred.where((F.col("DelayRiskLevel") == HIGH_LEVEL) & F.col("POID").isNotNull())
        .groupBy("POID")
        .agg(F.min(F.struct(
            (-F.col("DelayRiskScore")).alias("neg"), F.col("VendorID").isNull().alias("vnull"),
            F.col("VendorID").alias("vid"),
        )).alias("_b"))
        .select("POID", F.col("_b.vid").alias("VendorID"), (-F.col("_b.neg")).alias("DelayRiskScore"))
    )
    order = [F.col("DelayRiskScore").desc_nulls_last(), F.col("POID").asc()]
    return top_k(best, k, order).select("Rank", "POID", "VendorID", "DelayRiskScore")


def delay_model_backtest(m: DataFrame, cutoff: str = "2024-01-01", threshold: float = 35.0) -> DataFrame:
    """Fit profiles on orders before ``cutoff``, score orders from it, and evaluate."""
    history = m.where(F.col("PODate") < F.lit(cutoff).cast("date"))
    new = m.where(F.col("PODate") >= F.lit(cutoff).cast("date"))
    pred = delay_risk_predictions(new, history)
    scored = F.count(F.lit(1))
    return pred.agg(
        scored.alias("ScoredRows"),
        *_evaluation(pred, threshold),
        (F.try_divide(count_where(F.col("DelayRiskLevel") == HIGH_LEVEL).cast("double"), scored.cast("double"))
         * 100.0).alias("HighShare_Pct"),
    )


# Reference SQL over the master table.
VENDOR_DELAY_PROFILE_SQL = """
SELECT VendorID, avg(IsLateDelivery)::DOUBLE AS VendorLateRate, avg(DeliveryDelayDays)::DOUBLE AS VendorAvgDelay
FROM master WHERE VendorID IS NOT NULL GROUP BY VendorID
"""

CATEGORY_DELAY_PROFILE_SQL = """
SELECT Category, avg(DeliveryDelayDays)::DOUBLE AS CategoryAvgDelay FROM master
WHERE Category IS NOT NULL GROUP BY Category
"""

PLANT_DELAY_PROFILE_SQL = """
SELECT PlantCode, avg(DeliveryDelayDays)::DOUBLE AS PlantAvgDelay FROM master
WHERE PlantCode IS NOT NULL GROUP BY PlantCode
"""


def _predictions_sql(rows: str, history: str) -> str:
    return f"""
SELECT POID, VendorID, VendorName, Category, Material, LeadTimeDays, Quantity, TotalAmount, F1_VendorRisk,
       F2_LeadTimeRisk, F3_QuantityRisk, F4_CategoryRisk, DelayRiskScore,
       CASE WHEN DelayRiskScore >= 55 THEN '🔴 HIGH — Likely Delayed'
            WHEN DelayRiskScore >= 35 THEN '🟡 MEDIUM — Monitor Closely' ELSE '🟢 LOW — Likely On Time' END
         AS DelayRiskLevel, DeliveryDelayDays, IsLateDelivery
FROM (
SELECT *, {r2_sql('F1_VendorRisk + F2_LeadTimeRisk + F3_QuantityRisk + F4_CategoryRisk')} AS DelayRiskScore FROM (
SELECT r.*, {r2_sql('coalesce(v.VendorLateRate, 0.5) * 40')} AS F1_VendorRisk,
       (CASE WHEN LeadTimeDays IS NULL OR LeadTimeDays <= 0 THEN 25 WHEN LeadTimeDays < 7 THEN 20
             WHEN LeadTimeDays <= 21 THEN 5 WHEN LeadTimeDays <= 45 THEN 10 ELSE 18 END)::DOUBLE AS F2_LeadTimeRisk,
       {r2_sql('r.Quantity::DOUBLE / nullif((SELECT max(Quantity) FROM h), 0)::DOUBLE * 20')} AS F3_QuantityRisk,
       {r2_sql('coalesce(c.CategoryAvgDelay, 0.0) / nullif((SELECT max(CategoryAvgDelay) FROM cp), 0) * 15')}
         AS F4_CategoryRisk
FROM (SELECT *, date_diff('day', PODate, ExpectedDelivery)::INTEGER AS LeadTimeDays FROM ({rows})) r
LEFT JOIN (SELECT VendorID, avg(IsLateDelivery)::DOUBLE AS VendorLateRate FROM h
           WHERE VendorID IS NOT NULL GROUP BY VendorID) v ON r.VendorID = v.VendorID
LEFT JOIN cp c ON r.Category = c.Category))"""


def _history_ctes(history: str) -> str:
    return f""", h AS ({history}),
cp AS (SELECT Category, avg(DeliveryDelayDays)::DOUBLE AS CategoryAvgDelay FROM h
       WHERE Category IS NOT NULL GROUP BY Category)"""


PREDICTIONS_SQL = _predictions_sql("SELECT * FROM master", "SELECT * FROM master")

DELAY_RISK_PREDICTIONS_SQL = _history_ctes("SELECT * FROM master") + "\n" + PREDICTIONS_SQL

_EVALUATION_SQL = f"""
count(DeliveryDelayDays)::BIGINT AS EvaluatedRows,
{pct_sql("count_if(coalesce(DeliveryDelayDays IS NOT NULL AND coalesce(DelayRiskScore >= 35, false) = (DeliveryDelayDays > 0), false))",
         "count(DeliveryDelayDays)")} AS AccuracyPct,
{pct_sql("count_if(coalesce(DeliveryDelayDays > 0, false))", "count(DeliveryDelayDays)")} AS AlwaysLatePct"""

DELAY_MODEL_ACCURACY_SQL = _history_ctes("SELECT * FROM master") + f"""
SELECT {_EVALUATION_SQL} FROM ({PREDICTIONS_SQL})
"""

DELAY_RISK_DISTRIBUTION_SQL = _history_ctes("SELECT * FROM master") + f"""
, p AS ({PREDICTIONS_SQL})
SELECT l.DelayRiskLevel, coalesce(c.n, 0)::BIGINT AS POs,
       {pct_sql('coalesce(c.n, 0)', '(SELECT count(*) FROM p)')} AS Pct
FROM (VALUES ('🔴 HIGH — Likely Delayed'), ('🟡 MEDIUM — Monitor Closely'), ('🟢 LOW — Likely On Time'))
     l(DelayRiskLevel)
LEFT JOIN (SELECT DelayRiskLevel, count(*) AS n FROM p GROUP BY 1) c ON l.DelayRiskLevel = c.DelayRiskLevel
"""

TOP_RISKY_ORDERS_SQL = _history_ctes("SELECT * FROM master") + f"""
SELECT (row_number() OVER (ORDER BY DelayRiskScore DESC NULLS LAST, POID))::INTEGER AS Rank,
       POID, VendorID, DelayRiskScore
FROM (SELECT POID, max(DelayRiskScore) AS DelayRiskScore,
             arg_min(VendorID, (-DelayRiskScore, VendorID IS NULL, VendorID)) AS VendorID
      FROM ({PREDICTIONS_SQL}) WHERE DelayRiskLevel = '🔴 HIGH — Likely Delayed' AND POID IS NOT NULL GROUP BY POID)
QUALIFY Rank <= 20
"""

DELAY_MODEL_BACKTEST_SQL = _history_ctes("SELECT * FROM master WHERE PODate < DATE '2024-01-01'") + f"""
SELECT count(*)::BIGINT AS ScoredRows, {_EVALUATION_SQL},
       {pct_sql("count_if(coalesce(DelayRiskLevel = '🔴 HIGH — Likely Delayed', false))", "count(*)")} AS HighShare_Pct
FROM ({_predictions_sql("SELECT * FROM master WHERE PODate >= DATE '2024-01-01'", "")})
"""
