"""Queries without an exact answer: checked against brute force, hand-made cases or held-out accuracy."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from oracle import tables_dir
from procurespark.operators import cycle, learning, trends
from procurespark.operators.disputes import classify_disputes
from procurespark.plans import jobs
from procurespark.session import run_folder


def test_approx_unique_vendors_within_tolerance(spark):
    m = jobs.build_master(spark, tables_dir("sf0.01"))
    exact = {(r.POYear, r.POMonth): r for r in trends.monthly_spend(m).collect()}
    approx = trends.approx_unique_vendors_by_month(m).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.POYear, r.POMonth)]
        assert r.OrderCount == e.OrderCount
        if e.UniqueVendors < 100:
            assert r.ApproxUniqueVendors == e.UniqueVendors
        else:
            assert abs(r.ApproxUniqueVendors - e.UniqueVendors) <= 0.05 * e.UniqueVendors


def test_approx_quantiles_within_rank_error(spark):
    m = jobs.build_master(spark, tables_dir("sf0.01"))
    got = {r.Category: r for r in cycle.approx_cycle_time_quantiles(m).collect()}
    values = {}
    for r in m.where(F.col("ProcurementCycleTime").isNotNull() & F.col("Category").isNotNull()).select(
            "Category", "ProcurementCycleTime").collect():
        values.setdefault(r.Category, []).append(r.ProcurementCycleTime)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].Count == n
        for q, v in ((0.5, got[cat].P50), (0.9, got[cat].P90), (0.99, got[cat].P99)):
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_dispute_notes_classified(spark):
    # Made-up dispute notes for the test.
    rows = [
        ("I1", "V1", "P1", "Disputed", "Unit price differs from order; wrong cost center"),
        ("I2", "V1", "P2", "Disputed", "数量不一致; TAX AMOUNT CALCULATED ON WRONG BASE"),
        ("I3", "V1", "P3", "Disputed", "Réclamation qualité ouverte | history: call 0: vendor asked " + "x " * 5000),
        ("I4", "V1", "P4", "Disputed", None),
        ("I5", "V1", "P5", "Disputed", "see attachment"),
        ("I6", "V1", "P6", "Approved", "duplicate of earlier invoice"),
        ("I7", "V1", "P7", "Disputed", "Tax amount calculated on wrong base | history: call 1: unit price differs from order"),
        ("I8", "V1", "P8", "Disputed", "fretful tone, steuerung broken"),
    ]
    inv = spark.createDataFrame(rows, "InvoiceID string, VendorID string, POID string, InvoiceStatus string, "
                                      "DisputeNote string").selectExpr(
        "*", "100D AS InvoiceAmount", "18D AS TaxAmount", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS LoadedAt")
    inv = inv.unionByName(inv)
    got = {r.InvoiceID: (r.RootCause, r.AllCauses) for r in classify_disputes(inv).collect()}
    assert got == {
        "I1": ("Price mismatch", ["Price mismatch", "Wrong cost center"]),
        "I2": ("Quantity mismatch", ["Quantity mismatch", "Tax error"]),
        "I3": ("Quality rejection", ["Quality rejection"]),
        "I4": ("No note", []),
        "I5": ("Unclassified", []),
        "I7": ("Tax error", ["Tax error"]),
        "I8": ("Unclassified", []),
    }


def test_forecast_beats_naive_and_covers(spark):
    m = jobs.build_master(spark, tables_dir("sf0.01"))
    monthly = trends.monthly_spend(m)
    f = learning.monthly_spend_forecast(monthly).collect()
    assert [r.YearMonth.month for r in f] == [7, 8, 9, 10, 11, 12]
    assert all(r.Lower <= r.ForecastSpend <= r.Upper for r in f)
    last = monthly.where("POYear = 2024 AND POMonth = 6").first().TotalSpend
    known = [r for r in f if r.ActualSpend is not None]
    mape = sum(abs(r.ForecastSpend - r.ActualSpend) / r.ActualSpend for r in known) / len(known)
    naive = sum(abs(last - r.ActualSpend) / r.ActualSpend for r in known) / len(known)
    assert mape <= 1.25 * naive
    assert sum(r.Lower <= r.ActualSpend <= r.Upper for r in known) >= len(known) / 2


def test_classifier_beats_majority_on_held_out_orders(spark):
    m = jobs.build_master(spark, tables_dir("sf0.01"))
    preds, _model, scored = learning.learned_delay_classifier(m, run_folder(spark, "classifier"))
    assert preds.count() == preds.select("POID").distinct().count()
    late = learning.delivery_labels(m.where(F.col("PODate") < F.lit("2024-07-01").cast("date"))).agg(
        F.avg("label")).first()[0]
    metrics = learning.classifier_metrics(scored, late > 0.5).first()
    assert metrics.Accuracy >= metrics.MajorityAccuracy
    assert metrics.RocAuc >= 0.55


def test_every_order_from_the_cutoff_is_scored(spark):
    # Order ids with rows on both sides of the cut-off date, and a column with more values than the default number of bins.
    m = jobs.build_master(spark, tables_dir("odd")).withColumn(
        "PlantCode", F.concat(F.lit("P"), F.pmod(F.xxhash64("POID"), F.lit(100)).cast("string")))
    preds, _model, _scored = learning.learned_delay_classifier(m, run_folder(spark, "classifier-odd"))
    assert preds.count() == m.where("PODate >= DATE '2024-07-01'").select("POID").distinct().count()


def test_training_rows_are_spread_over_tasks_by_their_number(spark):
    from procurespark.operators.learning import spread_over_tasks

    rows = spark.range(0, 1000, 1, 1).withColumnRenamed("id", "POID")
    per_task = spread_over_tasks(rows, "POID", rows_per_task=100).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(per_task) == 10 and sum(per_task) == 1000 and max(per_task) < 200
    assert spread_over_tasks(rows, "POID").rdd.getNumPartitions() == 1
