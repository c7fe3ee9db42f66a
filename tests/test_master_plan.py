"""How the stored master is put together: tables that are cleaned for a join shuffle once, and hold the same rows."""

from __future__ import annotations

from collections import Counter

import pytest
from procurespark.operators import delay_model, trends
from procurespark.operators.cleaning import clean_all, clean_table
from procurespark.operators.master import JOIN_KEYS, build_master
from procurespark.plans import jobs
from procurespark.plans.publish import publish_csv
from procurespark.schemas import MASTER, PURCHASE_ORDERS, TABLES
from procurespark.session import run_folder

# Made-up orders: repeated and padded rows, missing ids, an id on several orders, and a negative zero.
ORDERS = [
    ("P1", "V1", 1.5), ("P1", "V1", 1.5), (" P1", "V1", 1.5), ("P1", "V2", 1.5), ("P2", None, None), ("P2", None, None), (None, "V1", 2.0),
    (None, "V1", 2.0), (None, None, None), ("", "V1", 0.0), ("P3", "V3", 0.0), ("P3", "V3", -0.0), ("P4", "V3", -0.0), ("P5", "V3", float("nan")),
]


def order(poid, vendor, price):
    return tuple({"POID": poid, "VendorID": vendor, "UnitPrice": price, "PODate": "2024-01-05"}.get(f.name) for f in PURCHASE_ORDERS.raw.fields)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def fixed_plans(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_rows_cleaned_for_a_join_are_the_same(spark):
    raw = spark.createDataFrame([order(*o) for o in ORDERS], PURCHASE_ORDERS.raw).repartition(3)
    found = clean_table(raw, PURCHASE_ORDERS, join_key="POID")
    assert found.columns == PURCHASE_ORDERS.columns
    assert Counter(map(str, found.collect())) == Counter(map(str, clean_table(raw, PURCHASE_ORDERS).collect()))


def test_master_tables_shuffle_once_for_cleaning_and_joining(spark, fixed_plans):
    raw = {name: spark.createDataFrame([], spec.raw).repartition(2) for name, spec in TABLES.items()}
    # Each table once, vendors and invoices with payments once more for their next join, and the joined orders once for the vendors.
    assert plan_text(build_master(*clean_all(raw, join_keys=JOIN_KEYS).values())).count("Exchange hashpartitioning") == 5 + 3


def test_master_from_extracts_shuffles_once_for_cleaning_and_joining(spark, fixed_plans, monkeypatch):
    folder = run_folder(spark, "plan-extracts")
    for name, spec in TABLES.items():
        # Made-up rows without any value.
        publish_csv(spark.createDataFrame([(None,) * len(spec.columns)], spec.raw), f"{folder}/{name}")
    monkeypatch.setattr(jobs, "published", lambda df, path: df)
    assert plan_text(jobs.master_from_csv_extracts(spark, folder)).count("Exchange hashpartitioning") == 5 + 3


def test_category_profile_is_known_before_rows_move_to_it(spark, fixed_plans):
    plan = plan_text(delay_model.delay_risk_predictions(spark.createDataFrame([], MASTER)))
    assert plan.index("SortMergeJoin [Category") < plan.index("BroadcastNestedLoopJoin")


def test_spend_trend_reads_its_rows_once(spark, fixed_plans):
    assert plan_text(trends.spend_trend(spark.range(5).selectExpr(*(f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in MASTER)))).count("Range (") == 1
