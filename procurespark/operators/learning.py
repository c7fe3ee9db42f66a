"""Learned models: a late-delivery classifier and a monthly spend forecast.

The classifier is a Spark ML pipeline trained where the data lives. Its
features are values known when an order is placed: order and vendor columns,
plus the vendor's and category's late-delivery history computed from the
training rows only (smoothed towards the overall rate), so nothing from the
scored period leaks into the features.

The forecast works on the monthly aggregate, a table with one row per month,
using window functions: the level is the mean of the last months of history
and the 80% interval comes from the spread of the same rule's one-step errors
over the history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurespark.functions.joins import attach_scalars, left_join_spread
from procurespark.plans.publish import published

CATEGORICAL = ["Category", "Department", "PlantCode", "PaymentTerms", "Country", "PurchasingGroup"]
NUMERIC = ["LeadTimeDays", "Quantity", "UnitPrice", "TotalAmount", "Rating", "POMonth", "CreditLimit",
           "VendorHistLateRate", "VendorHistOrders", "CategoryHistLateRate", "VendorHistAvgDelay"]
SMOOTHING = 20.0
TRAINING_ROWS_PER_TASK = 250_000


def order_features(m: DataFrame) -> DataFrame:
    """One row per order id with the order-time attributes (fan-out rows collapse)."""
    cols = ["VendorID", "PODate", *CATEGORICAL, "Quantity", "UnitPrice", "TotalAmount", "Rating", "POMonth",
            "CreditLimit"]
    lead = F.datediff("ExpectedDelivery", "PODate")
    return (
        m.where(F.col("POID").isNotNull())
        .groupBy("POID")
        .agg(*[F.min(c).alias(c) for c in cols], F.min(lead).alias("LeadTimeDays"))
    )


def delivery_labels(m: DataFrame) -> DataFrame:
    """Late (1) or not (0) per delivered order id; an order is late if any of its deliveries was late."""
    return (
        m.where(F.col("DeliveryDelayDays").isNotNull())
        .groupBy("POID")
        .agg(F.max("IsLateDelivery").cast("double").alias("label"),
             F.avg("DeliveryDelayDays").alias("_delay"))
    )


def history_features(train_rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Smoothed late rate per vendor and per category from training rows, and the overall rate."""
    overall = train_rows.agg(F.avg("label").alias("_prior"))
    vendor = train_rows.groupBy("VendorID").agg(
        F.sum("label").alias("_late"), F.count(F.lit(1)).alias("VendorHistOrders"),
        F.avg("_delay").alias("VendorHistAvgDelay"),
    )
    category = train_rows.groupBy("Category").agg(F.sum("label").alias("_clate"), F.count(F.lit(1)).alias("_cn"))
    return vendor, category, overall


def _with_history(rows: DataFrame, vendor: DataFrame, category: DataFrame, overall: DataFrame) -> DataFrame:
    x = left_join_spread(rows, vendor.where(F.col("VendorID").isNotNull()), "VendorID", spread_by="POID")
    x = x.join(category.where(F.col("Category").isNotNull()), "Category", "left")
    x = attach_scalars(x, overall)
    k = F.lit(SMOOTHING)
    return x.withColumns({
        "VendorHistLateRate": (F.coalesce("_late", F.lit(0.0)) + k * F.col("_prior"))
        / (F.coalesce("VendorHistOrders", F.lit(0)) + k),
        "CategoryHistLateRate": (F.coalesce("_clate", F.lit(0.0)) + k * F.col("_prior"))
        / (F.coalesce("_cn", F.lit(0)) + k),
        "VendorHistOrders": F.coalesce("VendorHistOrders", F.lit(0)).cast("double"),
        "VendorHistAvgDelay": F.coalesce("VendorHistAvgDelay", F.lit(0.0)),
    }).drop("_late", "_clate", "_cn", "_prior")


def _pipeline(seed: int, categories: int) -> Pipeline:
    """``categories``: the largest number of distinct values in a text column; trees need a bin for each and one for new ones."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_ix" for c in CATEGORICAL], outputCol="features",
                                handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=4, maxIter=30, maxBins=max(64, categories + 2),
                        stepSize=0.1, seed=seed)
    return Pipeline(stages=[indexer, assembler, gbt])


def _fill(df: DataFrame) -> DataFrame:
    return df.fillna({c: "Unknown" for c in CATEGORICAL}).fillna({c: 0.0 for c in NUMERIC if c != "LeadTimeDays"})


def spread_over_tasks(rows: DataFrame, key: str, rows_per_task: int = TRAINING_ROWS_PER_TASK) -> DataFrame:
    """Divide rows with distinct keys so that a task holds about ``rows_per_task`` at most; small tables stay as they are.

    Trees keep their training rows unpacked, many times the size of the files, and read them again for every level.
    """
    tasks = -(-rows.count() // rows_per_task)
    return rows.repartition(tasks, key) if rows.rdd.getNumPartitions() < tasks else rows


def learned_delay_classifier(
    m: DataFrame, folder: str, cutoff: str = "2024-07-01", seed: int = 7
) -> tuple[DataFrame, PipelineModel, DataFrame]:
    """Train on delivered orders placed before ``cutoff``; score every order placed from it.

    Rows are split by date before they are grouped by order, so an order id with
    rows on both sides is in both. The feature tables and the model are
    written to ``folder`` (new). Returns (predictions per POID, fitted model,
    scored feature rows with labels where known).
    """
    cut = F.lit(cutoff).cast("date")
    before, after = m.where(F.col("PODate") < cut), m.where(F.col("PODate") >= cut)
    train = published(order_features(before).join(delivery_labels(before), "POID"), f"{folder}/training-orders")
    history = history_features(train)
    train_x = published(_fill(_with_history(train, *history)), f"{folder}/training-features")
    scored_rows = published(_fill(_with_history(order_features(after).join(delivery_labels(after), "POID", "left"), *history)),
                            f"{folder}/scored-features")
    categories = max(train_x.agg(*[F.count_distinct(c) for c in CATEGORICAL]).first())
    model = _pipeline(seed, categories).fit(spread_over_tasks(train_x, "POID"))
    model.save(f"{folder}/model")
    scored = model.transform(scored_rows).withColumn(
        "LateProbability", vector_to_array("probability")[1]
    )
    out = scored.select(
        "POID", F.col("LateProbability").cast("double").alias("LateProbability"),
        (F.col("LateProbability") >= 0.5).alias("PredictedLate"),
    )
    return out, model, scored.select("POID", "label", "LateProbability", "prediction")


def classifier_metrics(scored: DataFrame, train_majority_late: bool) -> DataFrame:
    """Accuracy, majority-label accuracy and ROC area over held-out orders with a known label.

    The ROC area comes from Spark ML's distributed binary evaluator.
    """
    known = scored.where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="LateProbability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(known)
    majority = 1.0 if train_majority_late else 0.0
    return known.agg(
        F.count(F.lit(1)).alias("HeldOutOrders"),
        F.avg(((F.col("LateProbability") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("Accuracy"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("MajorityAccuracy"),
    ).withColumn("RocAuc", F.lit(float(auc)))


def monthly_spend_forecast(
    monthly: DataFrame, fit_until: str = "2024-06-01", horizon: int = 6, window_months: int = 6,
    z80: float = 1.2815515655446004,
) -> DataFrame:
    """Spend forecast for the ``horizon`` months after ``fit_until`` with an 80% interval.

    ``z80`` is the standard normal quantile at 0.90 (two-sided 80%).
    """
    ym = F.make_date("POYear", "POMonth", F.lit(1))
    series = monthly.select(ym.alias("YearMonth"), F.col("TotalSpend").cast("double").alias("s"))
    hist = series.where(F.col("YearMonth") <= F.lit(fit_until).cast("date"))
    w = Window.orderBy("YearMonth")
    back = hist.withColumns({
        "_pred": F.avg("s").over(w.rowsBetween(-window_months, -1)),
        "_n": F.count("s").over(w.rowsBetween(-window_months, -1)),
        "_recent": F.row_number().over(Window.orderBy(F.col("YearMonth").desc())),
    })
    fit = back.agg(
        F.avg(F.when(F.col("_recent") <= window_months, F.col("s"))).alias("_level"),
        F.stddev_samp(F.when(F.col("_n") >= min(3, window_months), F.col("s") - F.col("_pred"))).alias("_sd"),
    )
    months = fit.select(F.explode(F.sequence(
        F.add_months(F.lit(fit_until).cast("date"), 1), F.add_months(F.lit(fit_until).cast("date"), horizon),
        F.expr("INTERVAL 1 MONTH"),
    )).alias("YearMonth"))
    out = attach_scalars(months, fit).join(series.withColumnRenamed("s", "ActualSpend"), "YearMonth", "left")
    half = F.coalesce(F.col("_sd"), F.lit(0.0)) * z80
    return out.select(
        "YearMonth",
        F.col("_level").alias("ForecastSpend"),
        F.greatest(F.col("_level") - half, F.lit(0.0)).alias("Lower"),
        (F.col("_level") + half).alias("Upper"),
        "ActualSpend",
    )
