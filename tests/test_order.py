"""Small result tables come back sorted."""

import os

import pytest

from procurespark.functions.ranking import largest_first
from procurespark.plans import jobs

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_ties_follow_the_text_columns_and_nulls_come_last(spark):
    rows = spark.createDataFrame([("b", 1.0), ("c", None), ("a", 1.0), ("d", 2.0)], "name string, value double")
    assert [r.name for r in largest_first(rows, "value").collect()] == ["d", "a", "b", "c"]


@pytest.mark.parametrize("job, metric", [
    (jobs.spend_by_category, "TotalSpend"), (jobs.spend_by_department, "TotalSpend"), (jobs.delay_distribution, "Count"),
    (jobs.delay_by_vendor, "AvgDelay"), (jobs.cycle_time_by_category, "AvgDays"), (jobs.vendor_scorecard, "VendorScore"),
    (jobs.vendor_risk_scores, "TotalRiskScore")])
def test_largest_first(spark, job, metric):
    values = [r[metric] for r in job(spark, TABLES).collect()]
    known = [v for v in values if v is not None]
    assert known and values == sorted(known, reverse=True) + [None] * (len(values) - len(known))


@pytest.mark.parametrize("job, period", [
    (jobs.spend_by_month, ["Year", "Month"]), (jobs.monthly_spend, ["POYear", "POMonth"]), (jobs.spend_trend, ["POYear", "POMonth"]),
    (jobs.category_spend_trend, ["Year", "Month", "Category"])])
def test_calendar_order(spark, job, period):
    # Spark sorts nulls first.
    keys = [tuple((r[c] is not None, r[c]) for c in period) for r in job(spark, TABLES).collect()]
    assert keys and keys == sorted(keys)
