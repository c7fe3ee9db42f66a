"""Restart, replay and round-trip behaviour of the jobs that keep state or write files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import tables_dir
from procurespark.operators import changes, integrity, spend, trends
from procurespark.operators.cleaning import clean_table
from procurespark.operators.master import build_master
from procurespark.plans import jobs
from procurespark.plans.publish import read_published
from procurespark.plans.refresh import raw_files_digest, refresh_all_outputs
from procurespark.schemas import PAYMENTS, PO_CHANGES_RAW, PURCHASE_ORDERS, TABLES
from procurespark.session import run_folder
from procurespark.sources.raw import read_raw
from procurespark.streaming import ingest


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def land(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in LoadedAt order, one write per file."""
    ordered = df.withColumn("_k", F.ntile(parts).over(Window.orderBy("LoadedAt")))
    for k in range(1, parts + 1):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def test_daily_spend_stream_survives_restart(spark):
    src = tables_dir("odd")
    raw = read_raw(spark, src, "purchase_orders")
    once, twice = run_folder(spark, "once"), run_folder(spark, "twice")
    land(spark, raw, f"{once}/in", 4)
    ingest.start_daily_spend(spark, f"{once}/in", f"{once}/out", f"{once}/ck", files_per_batch=2)
    first, rest = raw.where(F.col("LoadedAt") < "2024-01-01"), raw.where(~(F.col("LoadedAt") < "2024-01-01"))
    land(spark, first, f"{twice}/in", 2)
    ingest.start_daily_spend(spark, f"{twice}/in", f"{twice}/out", f"{twice}/ck", files_per_batch=1)
    # Stop and restart: the same batch run again must not double count.
    ingest.start_daily_spend(spark, f"{twice}/in", f"{twice}/out", f"{twice}/ck", files_per_batch=1)
    land(spark, rest, f"{twice}/in", 3)
    ingest.start_daily_spend(spark, f"{twice}/in", f"{twice}/out", f"{twice}/ck", files_per_batch=1)
    assert rows(ingest.daily_spend_result(spark, f"{once}/out")) == rows(ingest.daily_spend_result(spark, f"{twice}/out"))


def test_payment_ingest_writes_each_payment_once(spark):
    src = tables_dir("odd")
    raw = read_raw(spark, src, "payments")
    root = run_folder(spark, "payments")
    land(spark, raw.unionByName(raw.limit(50)), f"{root}/in", 3)
    ingest.start_payment_ingest(spark, f"{root}/in", f"{root}/t", f"{root}/ck")
    ingest.start_payment_ingest(spark, f"{root}/in", f"{root}/t", f"{root}/ck")
    table = ingest.payment_table(spark, f"{root}/t")
    assert table.count() == table.select("PaymentID").distinct().count() == raw.select(
        F.btrim("PaymentID")).distinct().count()


def test_po_changes_idempotent_and_order_free(spark):
    src = tables_dir("odd")
    orders = clean_table(read_raw(spark, src, "purchase_orders"), PURCHASE_ORDERS)
    feed = read_raw(spark, src, "po_changes")
    once = changes.apply_po_changes(orders, feed)
    again = changes.apply_po_changes(once.drop("LastChangeSeq"), feed)
    shuffled = changes.apply_po_changes(orders, feed.orderBy(F.rand(3)).repartition(5))
    assert rows(once) == rows(again) == rows(shuffled)
    unknown = changes.unknown_order_changes(orders, feed)
    assert unknown.join(orders, "POID", "left_semi").count() == 0


def test_refresh_publishes_every_dataset_and_resumes(spark):
    src = tables_dir("sf0.001")
    out = run_folder(spark, f"refresh-{uuid.uuid4().hex[:6]}")
    first = {r.Dataset: r.Rows for r in refresh_all_outputs(spark, src, out).collect()}
    again = {r.Dataset: r.Rows for r in refresh_all_outputs(spark, src, out).collect()}
    assert first == again and len(first) == 20
    assert first["build_master"] == jobs.build_master(spark, src).count()
    assert rows(read_published(spark, f"{out}/vendor_scorecard")) == rows(jobs.vendor_scorecard(spark, src))
    summary = read_published(spark, f"{out}/kpi_summary_json", fmt="json")
    assert len(summary.columns) == 13 and summary.count() == 1


def test_refresh_counts_rows_as_written_and_spend_tables_equal_those_of_the_master(spark, monkeypatch):
    out, read_again = run_folder(spark, "refresh-rows"), []
    # Made up for the test: every table is empty but for the orders, which have no vendor, no department or no price.
    folder = run_folder(spark, "refresh-raw")
    order = lambda i: tuple({"POID": f"P{i}", "PODate": "2024-01-05", "TotalAmount": [None, 0.1, 2.675][i % 3], "Department": ["Ops", None][i % 2]}.get(f.name)
                            for f in PURCHASE_ORDERS.raw.fields)
    for name, spec in TABLES.items():
        spark.createDataFrame([order(i) for i in range(9)] if name == "purchase_orders" else [], spec.raw).write.parquet(f"{folder}/{name}.parquet")
    monkeypatch.setattr(type(spark.range(1)), "count", lambda df: read_again.append(df))
    found = {r.Dataset: r.Rows for r in refresh_all_outputs(spark, folder, out).collect()}
    monkeypatch.undo()
    assert not read_again
    assert found == {name: read_published(spark, f"{out}/{name}").count() for name in found}
    assert read_published(spark, f"{out}/spend_groups").count() == 2
    m = read_published(spark, f"{out}/build_master")
    wanted = {"spend_by_category": spend.spend_by_category, "spend_by_department": spend.spend_by_department,
              "spend_by_month": spend.spend_by_month, "category_spend_trend": trends.category_spend_trend}
    for name, make in wanted.items():
        assert rows(read_published(spark, f"{out}/{name}")) == rows(make(m))


def test_a_refresh_run_is_named_by_the_files_of_the_raw_tables(spark):
    folder = run_folder(spark, "raw-files")
    for name in TABLES:
        spark.range(1).write.parquet(f"{folder}/{name}.parquet")
    before = raw_files_digest(spark, folder)
    assert raw_files_digest(spark, folder) == before
    spark.range(1).write.mode("append").parquet(f"{folder}/invoices.parquet")
    assert raw_files_digest(spark, folder) != before


def test_orphans_of_every_link_are_counted_and_set_aside(spark):
    # Made-up rows: one order of an unknown vendor, one without a vendor, and no rows in the other tables.
    full = {name: clean_table(spark.createDataFrame([], spec.raw), spec) for name, spec in TABLES.items()}
    order = lambda poid, vendor: tuple({"POID": poid, "VendorID": vendor}.get(f.name) for f in PURCHASE_ORDERS.raw.fields)
    full["purchase_orders"] = clean_table(spark.createDataFrame([order("1", "V9 "), order("2", None)], PURCHASE_ORDERS.raw), PURCHASE_ORDERS)
    checked = integrity.checked_links(full, spark.createDataFrame([], PO_CHANGES_RAW))
    assert [tuple(r) for r in integrity.orphan_report(checked).collect()] == [
        (1, "order_vendor", 2, 1, 1), (2, "receipt_order", 0, 0, 0), (3, "invoice_order", 0, 0, 0), (4, "invoice_receipt", 0, 0, 0),
        (5, "payment_invoice", 0, 0, 0), (6, "change_order", 0, 0, 0)]
    found = integrity.orphan_rows(checked).collect()
    assert [(r.Link, r.Key) for r in found] == [("order_vendor", "V9")] and '"POID":"1"' in found[0].Row


def test_streams_keep_late_rows_and_write_each_payment_once(spark):
    # Made-up payments: one loaded five days before the rest of the stream, one id that returns eight days later.
    row = lambda i, day: (f"PAY{i}", f"I{i}", "V1", "2024-03-01", "2024-03-01", 10.0, 0.0, "ACH", "x", "Completed", "CC", day)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYMENTS.raw.fields if f.name != "LoadedAt") + ", LoadedAt string"
    root = run_folder(spark, "late-payments")
    for rows_of_file in ([row(1, "2024-03-10"), row(2, "2024-03-10")], [row(3, "2024-03-05"), row(1, "2024-03-10")], [row(2, "2024-03-18")]):
        spark.createDataFrame(rows_of_file, schema).withColumn("LoadedAt", F.to_timestamp_ntz("LoadedAt")).coalesce(1).write.mode("append").parquet(f"{root}/in")
        ingest.start_payment_ingest(spark, f"{root}/in", f"{root}/t", f"{root}/ck")
    assert sorted(r.PaymentID for r in ingest.payment_table(spark, f"{root}/t").collect()) == ["PAY1", "PAY2", "PAY3"]


def test_closed_days_are_emitted_once(spark):
    raw, root = read_raw(spark, tables_dir("odd"), "purchase_orders"), run_folder(spark, "closed-days")
    land(spark, raw, f"{root}/in", 3)
    ingest.start_daily_spend(spark, f"{root}/in", f"{root}/out", f"{root}/ck")
    closed = ingest.daily_spend_closed(spark, f"{root}/out")
    totals = {r.PODay: r.Spend for r in ingest.daily_spend_result(spark, f"{root}/out").collect()}
    assert closed.count() == closed.select("PODay").distinct().count() > 0
    assert all(totals[r.PODay] == r.Spend for r in closed.collect())
