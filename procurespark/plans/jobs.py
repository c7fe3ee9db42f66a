"""Ready-to-run jobs: each takes a SparkSession and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the raw
Parquet extract, clean it, build the master table and apply one operator.
Jobs named after a dataset also publish it, in a new folder under the session's
shared folder, and return it read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurespark.functions.ranking import largest_first
from procurespark.operators import (
    accruals,
    billing,
    changes,
    cleaning,
    companies,
    cycle,
    delay_model,
    delivery,
    integrity,
    master as master_ops,
    order_patterns,
    payables,
    payment,
    payment_run as payment_runs,
    process_paths,
    reports,
    spend,
    summary,
    trends,
    vendor_history,
    vendors,
)
from procurespark.operators.disputes import classify_disputes, dispute_root_cause_summary as summarise_disputes
from procurespark.plans.groups import linked_groups
from procurespark.plans.publish import is_published, publish_json_object, publish_parquet, published, read_published
from procurespark.schemas import TABLES, VENDOR_LOADS
from procurespark.session import run_folder, shared_root
from procurespark.sources.raw import read_all_raw, read_raw

# Slicer used by the sliced scorecard job.
SLICE_CATEGORIES = ["Packaging Materials", "Industrial Chemicals"]
SLICE_COUNTRIES = ["USA", "Germany"]


def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_all_raw(spark, tables_dir)


def cleaned_tables(spark: SparkSession, tables_dir: str, join_keys: dict[str, str] | None = None) -> dict[str, DataFrame]:
    return cleaning.clean_all(read_all_raw(spark, tables_dir), join_keys=join_keys)


def master_table(spark: SparkSession, tables_dir: str, join_keys: dict[str, str] | None = None) -> DataFrame:
    c = cleaned_tables(spark, tables_dir, join_keys)
    return master_ops.build_master(
        c["vendor_master"], c["purchase_orders"], c["goods_receipts"], c["invoices"], c["payments"]
    )


def stored_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master table, published once, for jobs that use it more than once."""
    return published(master_table(spark, tables_dir, master_ops.JOIN_KEYS), run_folder(spark, "master"))


def _clean(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return cleaning.clean_table(read_raw(spark, tables_dir, name), TABLES[name])


def _publish_clean(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Publish a cleaned table with its quality counts: rows read, repeats removed and null dates."""
    folder = run_folder(spark, f"clean-{name.replace('_', '-')}")
    publish_parquet(cleaning.quality_report(read_raw(spark, tables_dir, name), TABLES[name]), f"{folder}/quality")
    return published(_clean(spark, tables_dir, name), f"{folder}/table")


# Cleaning and the master table.

def clean_vendor_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_clean(spark, tables_dir, "vendor_master")


def clean_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_clean(spark, tables_dir, "purchase_orders")


def clean_goods_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_clean(spark, tables_dir, "goods_receipts")


def clean_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_clean(spark, tables_dir, "invoices")


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish_clean(spark, tables_dir, "payments")


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.raw_quality_report(read_all_raw(spark, tables_dir))


def build_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the master table with the row counts after each join."""
    folder = run_folder(spark, "build-master")
    publish_parquet(join_audit(spark, tables_dir), f"{folder}/join_audit")
    return published(master_table(spark, tables_dir), f"{folder}/table")


def join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cleaned_tables(spark, tables_dir)
    return master_ops.join_audit(
        c["vendor_master"], c["purchase_orders"], c["goods_receipts"], c["invoices"], c["payments"]
    )


def master_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return master_ops.master_headline(master_table(spark, tables_dir))


# Spend.

def spend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_totals(master_table(spark, tables_dir))


def spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_first(spend.spend_by_category(master_table(spark, tables_dir)), "TotalSpend")


def spend_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_first(spend.spend_by_department(master_table(spark, tables_dir)), "TotalSpend")


def spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_by_month(master_table(spark, tables_dir)).orderBy("Year", "Month")


def spend_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_cube(master_table(spark, tables_dir))


def spend_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.spend_band_summary(master_table(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.top_categories(master_table(spark, tables_dir))


def top_vendors_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.top_vendors_by_spend(master_table(spark, tables_dir))


# Delivery.

def delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.delivery_summary(master_table(spark, tables_dir))


def delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_first(delivery.delay_distribution(master_table(spark, tables_dir)), "Count")


def delay_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_first(delivery.delay_by_vendor(master_table(spark, tables_dir)), "AvgDelay")


def otd_vs_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.otd_vs_target(master_table(spark, tables_dir))


# Payment.

def payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment.payment_summary(master_table(spark, tables_dir))


def discount_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment.discount_leakage(master_table(spark, tables_dir))


def payment_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment.payment_by_vendor(master_table(spark, tables_dir))


def payment_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment.payment_delay_trend(master_table(spark, tables_dir))


# Cycle time.

def cycle_time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycle.cycle_time_summary(master_table(spark, tables_dir))


def cycle_stage_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycle.cycle_stage_breakdown(master_table(spark, tables_dir))


def cycle_time_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_first(cycle.cycle_time_by_category(master_table(spark, tables_dir)), "AvgDays")


def approx_cycle_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycle.approx_cycle_time_quantiles(master_table(spark, tables_dir))


# Headline KPIs and dashboard.

def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the KPI tables and the headline row, as a table and as one JSON object."""
    from procurespark.plans.refresh import KPI_DATASETS

    folder, m = run_folder(spark, "kpi"), stored_master(spark, tables_dir)
    scorecard = published(vendors.vendor_scorecard(m), f"{folder}/vendor_scorecard")
    for name, make in KPI_DATASETS.items():
        publish_parquet(make(m, scorecard), f"{folder}/{name}")
    row = read_published(spark, f"{folder}/kpi_summary")
    publish_json_object(row, f"{folder}/kpi_summary_json")
    return row


def _kpi_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = stored_master(spark, tables_dir)
    return summary.kpi_summary(m, vendors.vendor_scorecard(m))


def kpi_summary_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.kpi_summary_card(_kpi_row(spark, tables_dir))


def report_kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.report_kpi_cards(_kpi_row(spark, tables_dir))


def dashboard_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.dashboard_measures(master_table(spark, tables_dir))


def dashboard_measures_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.dashboard_measures_by_category_month(master_table(spark, tables_dir))


# Vendors.

def vendor_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_first(published(vendors.vendor_scorecard(master_table(spark, tables_dir)), run_folder(spark, "vendor-scorecard")), "VendorScore")


def vendor_scorecard_by_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.vendor_scorecard(master_table(spark, tables_dir), denominator="deliveries")


def vendor_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.vendor_tier_summary(vendor_scorecard(spark, tables_dir))


def top_vendors_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.top_vendors_by_score(vendor_scorecard(spark, tables_dir))


def sliced_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.sliced_scorecard(master_table(spark, tables_dir), SLICE_CATEGORIES, SLICE_COUNTRIES)


def orders_with_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = stored_master(spark, tables_dir)
    return vendors.orders_with_scorecard(m, vendors.vendor_scorecard(m))


def vendor_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_first(published(vendors.vendor_risk_scores(master_table(spark, tables_dir)), run_folder(spark, "vendor-risk")), "TotalRiskScore")


def risk_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.risk_tier_summary(vendor_risk_scores(spark, tables_dir))


def top_risky_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.top_risky_vendors(vendor_risk_scores(spark, tables_dir))


# Trends.

def monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_spend(master_table(spark, tables_dir)).orderBy("POYear", "POMonth")


def approx_unique_vendors_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.approx_unique_vendors_by_month(master_table(spark, tables_dir))


def category_spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.category_spend_trend(master_table(spark, tables_dir)).orderBy("Year", "Month", "Category")


def spend_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published(trends.spend_trend(master_table(spark, tables_dir)), run_folder(spark, "spend-trend")).orderBy("POYear", "POMonth")


def spend_trend_filled_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.spend_trend(master_table(spark, tables_dir), fill_months=True)


def trend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.trend_summary(spend_trend(spark, tables_dir))


# Delay model.

def vendor_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_model.vendor_delay_profile(master_table(spark, tables_dir))


def category_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_model.category_delay_profile(master_table(spark, tables_dir))


def plant_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_model.plant_delay_profile(master_table(spark, tables_dir))


def delay_risk_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published(delay_model.delay_risk_predictions(stored_master(spark, tables_dir)), run_folder(spark, "delay-risk"))


def delay_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_model.delay_model_accuracy(delay_risk_predictions(spark, tables_dir))


def delay_risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_model.delay_risk_distribution(delay_risk_predictions(spark, tables_dir))


def top_risky_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_model.top_risky_orders(delay_risk_predictions(spark, tables_dir))


def delay_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_model.delay_model_backtest(stored_master(spark, tables_dir))


# Reports.

def report_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_category_spend(spend_by_category(spark, tables_dir))


def report_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_monthly_trend(spend_trend(spark, tables_dir))


def report_vendor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_vendor_ranking(vendor_scorecard(spark, tables_dir))


def report_delay_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_delay_shares(delay_distribution(spark, tables_dir))


def report_risk_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_risk_map(vendor_risk_scores(spark, tables_dir))


# Billing and settlement.

def price_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.price_orders(_clean(spark, tables_dir, "purchase_orders"))


def bill_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.bill_receipts(_clean(spark, tables_dir, "goods_receipts"), _clean(spark, tables_dir, "purchase_orders"))


def settle_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.settle_invoices(_clean(spark, tables_dir, "invoices"), _clean(spark, tables_dir, "payments"))


# Change feed and data integrity.

def apply_po_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the orders after the change feed, and changes of unknown orders apart for review."""
    folder, feed = run_folder(spark, "po-changes"), read_raw(spark, tables_dir, "po_changes")
    orders = published(_clean(spark, tables_dir, "purchase_orders"), f"{folder}/orders")
    publish_parquet(changes.unknown_order_changes(orders, feed), f"{folder}/quarantine")
    return published(changes.apply_po_changes(orders, feed), f"{folder}/updated")


def orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count broken links, and publish the orphan rows with their link for review."""
    folder = run_folder(spark, "orphans")
    checked = published(integrity.checked_links(cleaned_tables(spark, tables_dir), read_raw(spark, tables_dir, "po_changes")), f"{folder}/checked")
    publish_parquet(integrity.orphan_rows(checked), f"{folder}/quarantine")
    return integrity.orphan_report(checked)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.late_arrival_report(cleaned_tables(spark, tables_dir))


# Jobs that write: each run gets its own folder under the session's shared folder.

def export_master_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    from procurespark.plans.exports import export_master_csv as export

    return export(spark, master_table(spark, tables_dir), run_folder(spark, "master-csv"))


def vendor_portal_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    from procurespark.plans.exports import export_vendor_portal

    m = stored_master(spark, tables_dir)
    return export_vendor_portal(spark, m, vendors.vendor_scorecard(m), run_folder(spark, "vendor-portal"))


def publish_kpi_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the KPI tables in reading order, as CSV and with the headline row as JSON; returns all their lines."""
    from procurespark.plans.exports import publish_kpi_tables as publish

    folder, m = run_folder(spark, "kpi-tables"), stored_master(spark, tables_dir)
    scorecard = published(vendors.vendor_scorecard(m), f"{folder}/scorecard")
    return publish({
        "spend_by_category": spend.spend_by_category(m),
        "spend_by_department": spend.spend_by_department(m),
        "vendor_scorecard": scorecard,
        "delay_by_vendor": delivery.delay_by_vendor(m),
        "cycle_time_by_category": cycle.cycle_time_by_category(m),
        "vendor_risk_scores": vendors.vendor_risk_scores(m),
        "spend_by_month": spend.spend_by_month(m),
        "kpi_summary": summary.kpi_summary(m, scorecard),
    }, f"{folder}/tables")


def master_from_csv_extracts(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """Publish the master table built from one folder of CSV files per raw table, and all damaged records apart for review."""
    from functools import reduce

    from procurespark.sources.extracts import read_extract

    folder = run_folder(spark, "csv-master")
    found = {name: read_extract(spark, f"{extracts_dir}/{name}", spec, f"{folder}/raw/{name}") for name, spec in TABLES.items()}
    publish_parquet(reduce(DataFrame.unionByName, (damaged for _, damaged in found.values())), f"{folder}/damaged_records")
    c = cleaning.clean_all({name: rows for name, (rows, _) in found.items()}, join_keys=master_ops.JOIN_KEYS)
    return published(master_ops.build_master(
        c["vendor_master"], c["purchase_orders"], c["goods_receipts"], c["invoices"], c["payments"]), f"{folder}/master")


def refresh_all_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every dataset. A run is named by the files of the raw tables: after a stop it goes on, and new files start a new run."""
    from procurespark.plans.refresh import raw_files_digest, refresh_all_outputs as refresh

    return refresh(spark, tables_dir, f"{shared_root(spark)}/refresh-{raw_files_digest(spark, tables_dir)}")


# Learned models and text classification.

def learned_delay_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the late-delivery classifier, save it with its held-out metrics, and return the predictions."""
    from procurespark.operators.learning import classifier_metrics, delivery_labels, learned_delay_classifier as fit

    m = stored_master(spark, tables_dir)
    folder = run_folder(spark, "delay-classifier")
    preds, _model, scored = fit(m, folder)
    train_late = (
        delivery_labels(m.where(F.col("PODate") < F.lit("2024-07-01").cast("date")))
        .agg(F.avg("label").alias("r")).first()["r"]
    )
    classifier_metrics(scored, (train_late or 0.0) > 0.5).coalesce(1).write.mode("errorifexists").json(
        f"{folder}/metrics")
    return preds


def monthly_spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from procurespark.operators.learning import monthly_spend_forecast as forecast

    return forecast(trends.monthly_spend(master_table(spark, tables_dir)))


def dispute_root_cause_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_disputes(_clean(spark, tables_dir, "invoices")).drop("Amount")


def dispute_root_cause_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarise_disputes(classify_disputes(_clean(spark, tables_dir, "invoices"), first_complaint=True))


# Payables and supplier spend.

def payables_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payables.payables_aging(_clean(spark, tables_dir, "invoices"), _clean(spark, tables_dir, "payments"))


def three_way_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every invoice against its receipt and order; invoices that do not match are also published apart for review."""
    folder = run_folder(spark, "three-way-match")
    checked = published(payables.three_way_match(*(_clean(spark, tables_dir, t) for t in ("invoices", "goods_receipts", "purchase_orders"))),
                        f"{folder}/invoices")
    publish_parquet(checked.where("MatchResult <> 'Matched'"), f"{folder}/review")
    return checked


def match_unlinked_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the invoice that each payment with an unknown invoice number settles; payments without one are also published apart."""
    folder = run_folder(spark, "unlinked-payments")
    found = published(payment_runs.match_unlinked_payments(*(_clean(spark, tables_dir, t) for t in ("invoices", "payments"))), f"{folder}/payments")
    publish_parquet(found.where("MatchedInvoiceID IS NULL"), f"{folder}/review")
    return found


def payment_run(spark: SparkSession, tables_dir: str, run_day: str = "2024-12-31") -> DataFrame:
    """Decide which open invoices to pay, and publish the payments per vendor, their invoices and the held invoices.

    A run is named by its day and the raw files. Started again, it returns what is published already and
    pays nothing twice. New raw files start a new run, which goes by the payments in them.
    """
    from procurespark.plans.refresh import raw_files_digest

    folder = f"{shared_root(spark)}/payment-run-{run_day}-{raw_files_digest(spark, tables_dir)}"
    if not is_published(spark, f"{folder}/decisions"):
        tables = (_clean(spark, tables_dir, t) for t in ("purchase_orders", "goods_receipts", "invoices", "payments"))
        publish_parquet(payment_runs.payment_run(*tables, run_day), f"{folder}/decisions")
    decisions = read_published(spark, f"{folder}/decisions")
    for name, rows in (("vendor_payments", payment_runs.vendor_payments(decisions)), ("paid_invoices", decisions.where("Decision = 'Pay'")),
                       ("held_invoices", decisions.where("Decision <> 'Pay'"))):
        if not is_published(spark, f"{folder}/{name}"):
            publish_parquet(rows, f"{folder}/{name}")
    return decisions


def supplier_spend_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payables.supplier_spend_concentration(master_table(spark, tables_dir))


def received_not_invoiced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of goods received but not yet invoiced, per vendor and month end of 2022 to 2024."""
    return accruals.received_not_invoiced(
        *(_clean(spark, tables_dir, t) for t in ("purchase_orders", "goods_receipts", "invoices")), "2022-01-01", "2024-12-01")


# Orders of a vendor over time, and the vendor master through time.

def split_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_patterns.split_orders(_clean(spark, tables_dir, "purchase_orders"))


def order_process_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = {t: _clean(spark, tables_dir, t) for t in ("purchase_orders", "goods_receipts", "invoices", "payments")}
    return largest_first(process_paths.order_process_paths(
        c["purchase_orders"], read_raw(spark, tables_dir, "po_changes"), c["goods_receipts"], c["invoices"], c["payments"]), "Orders")


def price_variance_by_material(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_patterns.price_variance_by_material(_clean(spark, tables_dir, "purchase_orders"))


def _vendor_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_table(read_raw(spark, tables_dir, "vendor_loads"), VENDOR_LOADS)


def orders_with_vendor_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor_history.orders_with_vendor_as_of(_clean(spark, tables_dir, "purchase_orders"), _vendor_loads(spark, tables_dir))


def vendor_master_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the change feed of the vendor master, and the orders whose master rows each change touches."""
    folder, orders = run_folder(spark, "vendor-changes"), _clean(spark, tables_dir, "purchase_orders").select("VendorID", "POID")
    feed = published(vendor_history.with_orders_touched(vendor_history.vendor_master_changes(_vendor_loads(spark, tables_dir)), orders), f"{folder}/feed")
    publish_parquet(vendor_history.touched_orders(feed, orders), f"{folder}/touched_orders")
    return feed


def duplicate_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor ids that belong to one company, judged over every extract of the vendor master, with the orders of each."""
    loads = cleaning.clean_table(read_raw(spark, tables_dir, "vendor_loads"), VENDOR_LOADS, unknown="")
    return companies.duplicate_vendors(linked_groups(companies.alike_vendors(loads)), _clean(spark, tables_dir, "purchase_orders"))
