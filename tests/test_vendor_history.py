"""Vendors through time, month-end accruals, order patterns and KPI lines on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from procurespark.operators import accruals, order_patterns, vendor_history
from procurespark.operators.cleaning import clean_table
from procurespark.plans import jobs
from procurespark.schemas import VENDOR_COLUMNS, VENDOR_LOADS
from procurespark.sources.raw import read_raw
from pyspark.sql import functions as F

from oracle import tables_dir

D = dt.date


def orders(spark, rows):
    """Made-up orders from (POID, VendorID, PODate, TotalAmount)."""
    return spark.createDataFrame([(*r, "Approved", dt.datetime(2024, 1, 1)) for r in rows],
                                 "POID string, VendorID string, PODate date, TotalAmount double, POStatus string, LoadedAt timestamp_ntz")


def loads(spark, rows):
    """Made-up vendor loads from (LoadSeq, VendorID, PaymentTerms, LoadedAt)."""
    full = [(s, v, f"Name {v}", "USA", "Cat", terms, 4.0, "Yes", None, 5, "2020-01-01", at) for s, v, terms, at in rows]
    return clean_table(spark.createDataFrame(full, VENDOR_LOADS.raw), VENDOR_LOADS)


T = [dt.datetime(2024, m, 1, 8) for m in (1, 2, 3)]
HISTORY = [(1, "A", "NET15", T[0]), (2, "A", "NET30", T[0]), (3, "B", "NET15", T[0]), (4, "A", "NET60", T[1]), (5, "A", "NET45", T[2]), (6, "B", "NET15", T[2])]


def test_an_order_gets_the_terms_of_its_day(spark):
    rows = [("1", "A", D(2023, 12, 31), 1.0), ("2", "A", D(2024, 1, 1), 1.0), ("3", "A", D(2024, 1, 31), 1.0), ("4", "A", D(2024, 2, 1), 1.0),
            ("5", "A", D(2026, 5, 1), 1.0), ("6", "B", D(2024, 2, 20), 1.0), ("7", None, D(2024, 2, 20), 1.0), ("8", "C", D(2024, 2, 20), 1.0)]
    found = {r.POID: (r.PaymentTerms, r.VendorLoadedAt) for r in vendor_history.orders_with_vendor_as_of(orders(spark, rows), loads(spark, HISTORY)).collect()}
    assert found == {"1": (None, None), "2": ("NET30", T[0]), "3": ("NET30", T[0]), "4": ("NET60", T[1]), "5": ("NET45", T[2]),
                     "6": ("NET15", T[0]), "7": (None, None), "8": (None, None)}


def test_later_loads_change_no_order(spark):
    folder = tables_dir("sf0.001")
    table, all_loads = jobs._clean(spark, folder, "purchase_orders"), jobs._vendor_loads(spark, folder)
    early = vendor_history.orders_with_vendor_as_of(table, all_loads.where("LoadedAt < '2023-07-01'")).where("PODate < '2023-07-01'")
    late = vendor_history.orders_with_vendor_as_of(table, all_loads).where("PODate < '2023-07-01'")
    assert early.count() > 0 and Counter(map(tuple, early.collect())) == Counter(map(tuple, late.collect()))


def test_a_vendor_with_most_orders_is_joined_by_many_tasks(spark):
    rows = spark.range(20_000).select(
        F.col("id").cast("string").alias("POID"), F.lit("A").alias("VendorID"), F.expr("date_add(DATE'2022-01-01', CAST(id % 1000 AS INT))").alias("PODate"),
        F.lit("Approved").alias("POStatus"), F.lit(1.0).alias("TotalAmount"))
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = vendor_history.orders_with_vendor_as_of(rows, loads(spark, HISTORY))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


def test_changes_name_what_is_different(spark):
    found = vendor_history.vendor_master_changes(loads(spark, HISTORY)).collect()
    assert sorted((r.VendorID, r.ChangedAt, r.Op, r.PaymentTerms, r.ChangedColumns) for r in found) == [
        ("A", T[1], "U", "NET60", "PaymentTerms"), ("A", T[2], "U", "NET45", "PaymentTerms"), ("B", T[1], "D", "NET15", None), ("B", T[2], "I", "NET15", None)]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_first_load_and_all_changes_give_the_last_load(spark, scale):
    per_load = vendor_history.vendors_per_load(jobs._vendor_loads(spark, tables_dir(scale)))
    first, last = per_load.agg(F.min("LoadedAt"), F.max("LoadedAt")).first()
    at = lambda time: per_load.where(F.col("LoadedAt") == F.lit(time)).select("VendorID", *VENDOR_COLUMNS)
    rebuilt = vendor_history.apply_vendor_changes(at(first), vendor_history.vendor_master_changes(jobs._vendor_loads(spark, tables_dir(scale))))
    assert at(last).count() > 0 and Counter(map(tuple, rebuilt.collect())) == Counter(map(tuple, at(last).collect()))


def test_receipts_open_and_close_on_the_last_day_of_a_month(spark):
    bought = spark.createDataFrame([("P", 2.5, dt.datetime(2024, 1, 1)), ("P", 3.0, dt.datetime(2024, 1, 2)), ("P", 2.0, dt.datetime(2024, 1, 2))],
                                   "POID string, UnitPrice double, LoadedAt timestamp_ntz")
    got = [("1", "P", D(2024, 1, 31), 10), ("2", "P", D(2024, 2, 1), 1), ("3", "none", D(2021, 5, 5), 7), ("4", "P", None, 1), ("5", "P", D(2024, 1, 2), 1)]
    receipts = spark.createDataFrame([(g, p, "V", day, n) for g, p, day, n in got],
                                     "GRID string, POID string, VendorID string, ReceivedDate date, ReceivedQuantity long")
    # Receipt 1 is billed on the last of February, 2 without a date, 3 on the last of January; 5 within its month.
    billed = spark.createDataFrame(
        [("1", D(2024, 2, 29), None), ("1", D(2024, 3, 9), None), ("2", None, dt.datetime(2024, 3, 31, 23)), ("3", D(2024, 1, 31), None), ("5", D(2024, 1, 30), None)],
        "GRID string, InvoiceDate date, LoadedAt timestamp_ntz")
    found = accruals.received_not_invoiced(bought, receipts, billed, "2023-12-01", "2024-03-01").collect()
    assert sorted(map(tuple, found)) == [
        (D(2023, 12, 31), "V", 1, 0.0, D(2021, 5, 5)), (D(2024, 1, 31), "V", 1, 30.0, D(2024, 1, 31)), (D(2024, 2, 29), "V", 1, 3.0, D(2024, 2, 1))]


def test_split_orders_match_trying_every_span(spark):
    rng = random.Random(4)
    rows = [(str(i), rng.choice("AAAB"), D(2024, 1, 1) + dt.timedelta(rng.randint(0, 80)), float(rng.choice([0, 9_000, 20_000, 49_999.99, 50_000]))) for i in range(70)]
    small = [r for r in rows if 0 < r[3] < 50_000]
    want = {}
    for _, vendor, start, _ in small:
        span = [r for r in small if r[1] == vendor and 0 <= (r[2] - start).days < 7]
        total = round(sum(r[3] for r in span), 2)
        for r in span if total >= 50_000 else []:
            want[r[0]] = max(want.get(r[0], (0, 0, 0)), (total, -start.toordinal(), len(span)))
    found = order_patterns.split_orders(orders(spark, rows)).collect()
    assert want and {r.POID: (r.SpanAmount, -r.SpanStart.toordinal(), r.SpanOrders) for r in found} == want


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_kpi_lines_are_in_reading_order(spark, scale):
    folder = tables_dir(scale)
    lines: dict[str, list] = {}
    for r in jobs.publish_kpi_tables(spark, folder).orderBy("TableName", "Position").collect():
        lines.setdefault(r.TableName, []).append(r)
    assert len(lines) == 8 and all([r.Position for r in own] == list(range(1, len(own) + 1)) for own in lines.values())
    score = jobs.vendor_scorecard(spark, folder).collect()
    best_first = sorted(score, key=lambda r: (r.VendorScore is None, -(r.VendorScore or 0), r.VendorID or ""))
    assert [(r.Label, r.Value) for r in lines["vendor_scorecard"]] == [(r.VendorID, r.VendorScore) for r in best_first]
    months = [dt.datetime.strptime(r.Label, "%b %Y") for r in lines["spend_by_month"]]
    assert months == sorted(months) and len(months) == len(set(months))
    assert len(lines["kpi_summary"]) == 13 and lines["kpi_summary"][0].Label == "TotalSpendUSD"


def test_subtotals_of_the_cube_are_the_sum_of_their_parts(spark):
    rows = [(r.AllCategories, r.AllCountries, r.AllMonths, r.Category, r.TotalSpend, r.OrderRows) for r in jobs.spend_cube(spark, tables_dir("odd")).collect()]
    level = lambda *flags: [r for r in rows if r[:3] == flags]
    (total,) = level(True, True, True)
    for flags in [(False, True, True), (True, False, True), (True, True, False), (False, False, False)]:
        assert sum(r[5] for r in level(*flags)) == total[5] and sum(r[4] for r in level(*flags)) == pytest.approx(total[4])
    assert any(r[3] is None for r in level(False, True, True))


def test_raw_loads_are_read_with_their_schema(spark):
    assert read_raw(spark, tables_dir("sf0.001"), "vendor_loads").schema == VENDOR_LOADS.raw
