"""Hand-built edge cases for cleaning, thresholds, rounding, joins and the trend and delay rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from procurespark.functions.expressions import parse_ymd, r2, strip_ws
from procurespark.operators import delay_model, delivery, master, spend, trends, vendors
from procurespark.operators.cleaning import clean_table
from procurespark.operators.master import build_master
from procurespark.schemas import GOODS_RECEIPTS, INVOICES, PAYMENTS, PURCHASE_ORDERS, VENDOR_MASTER


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_and_parse_dates(spark):
    assert one_col(spark, [" \t a b ", "　x ", "", None], strip_ws) == ["a b", "x", "", None]
    got = one_col(spark, ["2024-9-3", "2024-09-30", "2023-02-30", "31/12/2023", "TBD", "", None, "20231-01-01"],
                  lambda c: parse_ymd(strip_ws(c)))
    assert got == [dt.date(2024, 9, 3), dt.date(2024, 9, 30), None, None, None, None, None, None]


def test_round_half_even_on_scaled_value(spark):
    got = one_col(spark, [0.125, 0.135, 2.675, -0.125, 1.005], r2, "double")
    # Scaling first: 2.675 * 100 is exactly 267.5 in doubles, which rounds to even 268.
    assert got == [0.12, 0.14, 2.68, -0.12, 1.0]


def test_clean_removes_exact_repeats_only(spark):
    # Made-up vendor rows for the test.
    rows = [
        ("V1", "Acme", "US", "Metals", "NET30", 4.0, "Yes", "a@x", 10, "2020-01-01"),
        ("V1", "Acme", "US", "Metals", "NET30", 4.0, "Yes", "a@x", 10, "2020-01-01"),
        ("V1", "Acme ", "US", "Metals", "NET30", 4.0, "Yes", "a@x", 10, "2020-01-01"),
        (None, None, "\tUS ", "Metals", None, None, "", None, None, "2020-02-30"),
    ]
    out = clean_table(spark.createDataFrame(rows, VENDOR_MASTER.raw), VENDOR_MASTER).collect()
    assert len(out) == 3
    odd = [r for r in out if r.VendorID is None][0]
    assert (odd.VendorName, odd.Country, odd.PaymentTerms, odd.Rating, odd.IsActive, odd.CreditLimit,
            odd.OnboardingDate) == ("Unknown", "US", "Unknown", 0.0, "", 0, None)
    assert sorted(r.VendorName for r in out if r.VendorID == "V1") == ["Acme", "Acme"]


def _tables(spark, orders, receipts=(), invoices=(), payments=(), vendors_rows=()):
    def t(rows, spec):
        return clean_table(spark.createDataFrame(list(rows), spec.raw), spec)
    return (t(vendors_rows, VENDOR_MASTER), t(orders, PURCHASE_ORDERS), t(receipts, GOODS_RECEIPTS),
            t(invoices, INVOICES), t(payments, PAYMENTS))


def _po(poid, vendor, qty=10, amount=1000.0, date="2024-01-10", exp="2024-01-20"):
    return (poid, vendor, "Bolt", "Ops", qty, amount / max(qty, 1), amount, "USD", date, exp, "Approved", "P1", "G1",
            dt.datetime(2024, 1, 10))


def _gr(grid, poid, received="2024-01-25", qty=10, result="Passed"):
    return (grid, poid, "V1", received, "2024-01-20", qty, 10, "Posted", "S1", result, dt.datetime(2024, 1, 25))


def _inv(inv, poid, grid):
    return (inv, poid, grid, "V1", "2024-01-26", 100.0, 18.0, 118.0, "USD", "Approved", "2024-02-25", "NET30",
            None, dt.datetime(2024, 1, 26))


def _ven(vid, cat="Metals"):
    return (vid, "Acme Corp", "US", cat, "NET30", 4.0, "Yes", "a@x", 10, "2020-01-01")


def test_master_fan_out_unknown_vendor_and_missing_receipt(spark):
    tables = _tables(
        spark,
        orders=[_po("P1", "V1"), _po("P2", "VX", amount=500.0), _po("P3", None, amount=250.0),
                _po("P4", "V1", date="bad")],
        receipts=[_gr("G1", "P1"), _gr("G2", "P1", received="2024-01-19")],
        invoices=[_inv("I1", "P1", "G1"), _inv("I2", "P1", "G2")],
        vendors_rows=[_ven("V1")],
    )
    m = build_master(*tables)
    assert m.columns == master.MASTER_COLUMNS
    rows = m.collect()
    assert sum(r.POID == "P1" for r in rows) == 4
    p2 = [r for r in rows if r.POID == "P2"][0]
    assert (p2.Category, p2.DeliveryDelayDays, p2.IsLateDelivery) == (None, None, 0)
    assert not any(r.POID == "P4" for r in rows)
    cats = {r.Category: r for r in spend.spend_by_category(m).collect()}
    assert set(cats) == {"Metals"}
    assert cats["Metals"].TotalSpend == 4000.0
    assert cats["Metals"].SpendPct == 84.21
    total = spend.spend_totals(m).first().TotalSpendUSD
    assert total == 4750.0
    audit = {r.Stage: r.Rows for r in master.join_audit(*tables).collect()}
    assert audit == {"orders": 4, "with_vendors": 4, "with_receipts": 5, "with_invoices": 7,
                     "with_payments": 7, "master": 6}


def test_thresholds(spark):
    amounts = one_col(spark, [4999.99, 5000.0, 50000.0, 200000.0], master.spend_band, "double")
    assert amounts == ["Small (<5K)", "Medium (5K–50K)", "Large (50K–200K)", "Strategic (>200K)"]
    cats = one_col(spark, [None, -1, 0, 7, 8, 14, 15], delivery.delay_category, "int")
    assert cats == ["Unknown", "Early", "On Time", "Slight Delay (1-7d)", "Moderate Delay (8-14d)",
                    "Moderate Delay (8-14d)", "Severe Delay (>14d)"]
    lead = one_col(spark, [None, 0, 6, 7, 21, 22, 45, 46], delay_model.lead_time_risk, "int")
    assert lead == [25, 25, 20, 5, 5, 10, 10, 18]
    tiers = one_col(spark, [85.0, 84.99, 70.0, 55.0, 54.99, None], vendors.performance_tier, "double")
    assert tiers == ["A - Excellent", "B - Good", "B - Good", "C - Average", "D - Poor", "D - Poor"]
    risk = one_col(spark, [12.0, 7.0, 6.99, None], vendors.risk_tier, "double")
    assert risk == ["🔴 HIGH RISK", "🟡 MEDIUM RISK", "🟢 LOW RISK", "🟢 LOW RISK"]
    level = one_col(spark, [55.0, 35.0, 34.99, None], delay_model.delay_risk_level, "double")
    assert level == ["🔴 HIGH — Likely Delayed", "🟡 MEDIUM — Monitor Closely", "🟢 LOW — Likely On Time",
                     "🟢 LOW — Likely On Time"]


def test_single_month_trend_and_peak_tie(spark):
    tables = _tables(spark, orders=[_po("P1", "V1")], vendors_rows=[_ven("V1")])
    t = trends.spend_trend(build_master(*tables))
    row = t.first()
    assert (row.MoMGrowth_Pct, row.IsAnomaly, row.AnomalyLabel) == (None, False, "Normal")
    assert trends.trend_summary(t).first().TrendDirection == "📉 DECREASING"
    tied = _tables(spark, orders=[_po("P1", "V1", date="2024-03-05"), _po("P2", "V1", date="2024-01-05")],
                   vendors_rows=[_ven("V1")])
    assert trends.trend_summary(trends.spend_trend(build_master(*tied))).first().PeakMonth == dt.date(2024, 1, 1)


def test_filled_months_count_calendar_months(spark):
    tables = _tables(spark, orders=[_po("P1", "V1", date="2024-01-05"), _po("P2", "V1", date="2024-03-05")],
                     vendors_rows=[_ven("V1")])
    rows = trends.spend_trend(build_master(*tables), fill_months=True).orderBy("YearMonth").collect()
    assert [(r.POMonth, r.TotalSpend, r.OrderCount, r.AvgPOValue) for r in rows] == [
        (1, 1000.0, 1, 1000.0), (2, 0.0, 0, None), (3, 1000.0, 1, 1000.0)]
    assert rows[1].MoMGrowth_Pct == -100.0 and rows[2].MoMGrowth_Pct is None


def test_new_vendor_and_category_without_history(spark):
    hist = _tables(spark, orders=[_po("P1", "V1")], receipts=[_gr("G1", "P1")], vendors_rows=[_ven("V1")])
    new = _tables(spark, orders=[_po("P9", "V9", date="2024-05-01", exp="2024-05-31")],
                  vendors_rows=[_ven("V9", cat="Software")])
    pred = delay_model.delay_risk_predictions(build_master(*new), build_master(*hist)).first()
    assert (pred.F1_VendorRisk, pred.F4_CategoryRisk, pred.F2_LeadTimeRisk) == (20.0, 0.0, 10.0)


def test_zero_quantity_gives_null_rate(spark):
    tables = _tables(spark, orders=[_po("P1", "V1", qty=0, amount=0.0)], receipts=[_gr("G1", "P1", qty=5)],
                     vendors_rows=[_ven("V1")])
    assert build_master(*tables).first().QuantityFulfillmentRate is None
