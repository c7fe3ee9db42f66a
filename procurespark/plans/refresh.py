"""The whole job, from raw tables to every published dataset, restartable after a stop.

Stages run in order: cleaning, the master table, the KPI stage and the
analytics stage. Each dataset is written whole or not at all (see
``procurespark.plans.publish``). Later stages read the published Parquet of
earlier ones, which cuts the lineage: the KPI stage never re-runs the joins,
and a lost executor only costs the tasks of the current stage. On a restart
with the same output folder, datasets already published are kept and the
rest are written again as new attempts, so no dataset ever holds rows twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from procurespark.operators import cleaning, delay_model, delivery, payment, cycle, spend, summary, trends, vendors
from procurespark.operators.master import build_master
from procurespark.plans.publish import is_published, publish_json_object, publish_parquet, read_published
from procurespark.schemas import TABLES
from procurespark.sources.raw import read_raw, table_path

CLEAN_DATASETS = [f"clean_{name}" for name in TABLES]

KPI_DATASETS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "spend_by_category": lambda m, s: spend.spend_by_category(m),
    "spend_by_department": lambda m, s: spend.spend_by_department(m),
    "spend_by_month": lambda m, s: spend.spend_by_month(m),
    "delay_distribution": lambda m, s: delivery.delay_distribution(m),
    "delay_by_vendor": lambda m, s: delivery.delay_by_vendor(m),
    "payment_by_vendor": lambda m, s: payment.payment_by_vendor(m),
    "cycle_time_by_category": lambda m, s: cycle.cycle_time_by_category(m),
    "kpi_summary": lambda m, s: summary.kpi_summary(m, s),
}

ANALYTICS_DATASETS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "vendor_risk_scores": vendors.vendor_risk_scores,
    "spend_trend": trends.spend_trend,
    "category_spend_trend": trends.category_spend_trend,
    "delay_risk_predictions": delay_model.delay_risk_predictions,
}

# Computed from the spend groups, which are stored once, instead of from the master.
FROM_SPEND_GROUPS = {"spend_by_category", "spend_by_department", "spend_by_month", "category_spend_trend"}

PUBLISHED = (
    CLEAN_DATASETS + ["build_master", "spend_by_category", "spend_by_department", "spend_by_month",
                      "vendor_scorecard", "delay_distribution", "delay_by_vendor", "payment_by_vendor",
                      "cycle_time_by_category", "kpi_summary", "kpi_summary_card", "vendor_risk_scores",
                      "spend_trend", "category_spend_trend", "delay_risk_predictions"]
)


class Refresh:
    """One refresh run writing under ``out_dir``."""

    def __init__(self, spark: SparkSession, raw_dir: str, out_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir
        self.out = out_dir.rstrip("/")
        self.log: list[tuple[str, str, float, bool]] = []
        self.rows: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def read(self, name: str) -> DataFrame:
        return read_published(self.spark, self.path(name))

    def ensure(self, stage: str, name: str, make: Callable[[], DataFrame]) -> None:
        """Publish ``name`` unless an earlier attempt already published it. Rows are counted while they are written."""
        if is_published(self.spark, self.path(name)):
            self.log.append((stage, name, 0.0, False))
            return
        t0, written = time.monotonic(), Observation()
        publish_parquet(make().observe(written, F.count(F.lit(1)).alias("rows")), self.path(name))
        self.rows[name] = written.get["rows"]
        self.log.append((stage, name, time.monotonic() - t0, True))

    def run(self) -> DataFrame:
        for name in TABLES:
            self.ensure("clean", f"clean_{name}",
                        lambda n=name: cleaning.clean_table(read_raw(self.spark, self.raw_dir, n), TABLES[n]))
        c = {name: self.read(f"clean_{name}") for name in TABLES}
        self.ensure("master", "build_master", lambda: build_master(
            c["vendor_master"], c["purchase_orders"], c["goods_receipts"], c["invoices"], c["payments"]))
        m = self.read("build_master")

        self.ensure("kpi", "vendor_scorecard", lambda: vendors.vendor_scorecard(m))
        s = self.read("vendor_scorecard")
        self.ensure("kpi", "spend_groups", lambda: spend.spend_groups(m))
        groups = self.read("spend_groups")
        source = lambda name: groups if name in FROM_SPEND_GROUPS else m
        for name, make in KPI_DATASETS.items():
            self.ensure("kpi", name, lambda mk=make, n=name: mk(source(n), s))
        self.ensure("kpi", "kpi_summary_card", lambda: summary.kpi_summary_card(self.read("kpi_summary")))
        if not is_published(self.spark, self.path("kpi_summary_json")):
            publish_json_object(self.read("kpi_summary"), self.path("kpi_summary_json"))

        for name, make in ANALYTICS_DATASETS.items():
            self.ensure("analytics", name, lambda mk=make, n=name: mk(source(n)))

        # Only what an earlier run published is read to count it.
        self.rows |= {name: self.read(name).count() for name in PUBLISHED if name not in self.rows}
        log = self.spark.createDataFrame(
            [(stage, name, float(sec), wrote, self.rows.get(name)) for stage, name, sec, wrote in self.log],
            "Stage string, Dataset string, Seconds double, Written boolean, Rows bigint",
        )
        log.coalesce(1).write.mode("append").json(self.path("_run_log"))
        return self.spark.createDataFrame([(name, self.rows[name]) for name in PUBLISHED], "Dataset string, Rows bigint")


def raw_files_digest(spark: SparkSession, raw_dir: str) -> str:
    """A short name for the present state of the raw tables, from the path, size and time of every file; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(raw_dir, name) for name in TABLES])
    state = F.concat_ws(" ", F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")))
    return files.select("path", "length", "modificationTime").agg(F.sha2(state, 256)).first()[0][:16]


def refresh_all_outputs(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Run (or resume) the whole job; returns one row per published dataset with its row count."""
    return Refresh(spark, raw_dir, out_dir).run()
