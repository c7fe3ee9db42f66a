"""Structured Streaming jobs over extract files as they land.

All three jobs share one pattern that makes them exactly-once and
independent of how the stream is cut into micro-batches:

* The source is a folder of Parquet files read with ``readStream``; the
  checkpoint records which files each micro-batch consumed, so a restarted
  query re-runs an unfinished batch on exactly the same files.
* ``foreachBatch`` keeps every accepted row in a store divided into parts (the
  load day, or a hash of the business key). A new row is compared only with
  stored rows of its own part, however long ago they came, so no row is
  lost for arriving late and none is taken twice.
* Each batch writes to a new folder and then appends a commit record (batch
  id, folder). Readers take one committed folder per batch id, and a batch that
  runs again ignores its own earlier attempts, so nothing is ever deleted.
  Aggregating jobs write per-batch partial sums whose final values are a plain
  ``groupBy`` over all batches; partial sums of integers and cents are exact, so
  the result does not depend on batch boundaries.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurespark.operators.cleaning import clean_columns
from procurespark.plans.publish import read_if_exists
from procurespark.schemas import GOODS_RECEIPTS, PAYMENTS, PURCHASE_ORDERS

KEY_PARTS = 64
COMMITS_SCHEMA = "batch_id long, folder string"


def _source(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool = True, timeout_s: float | None = None):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination(timeout_s)
    return handle


def _committed(spark: SparkSession, sink: str) -> dict[int, str]:
    """One committed folder per batch id (the commit list is one small row per micro-batch)."""
    records = read_if_exists(lambda: spark.read.schema(COMMITS_SCHEMA).json(f"{sink.rstrip('/')}/_commits"))
    chosen: dict[int, str] = {}
    for c in records.collect() if records is not None else []:
        if c.batch_id not in chosen or c.folder < chosen[c.batch_id]:
            chosen[c.batch_id] = c.folder
    return chosen


def new_batch_folder(sink: str, batch_id: int) -> str:
    """A folder for one attempt to write a micro-batch."""
    return f"{sink.rstrip('/')}/data/b{batch_id:09d}-{uuid.uuid4().hex}"


def commit_batch(spark: SparkSession, sink: str, batch_id: int, folder: str) -> None:
    spark.createDataFrame([(batch_id, folder)], COMMITS_SCHEMA).coalesce(1).write.mode("append").json(f"{sink.rstrip('/')}/_commits")


def _read_batches(spark: SparkSession, sink: str, part: str, schema: str) -> DataFrame:
    """Union of one result of every committed batch."""
    folders = [f"{folder}/{part}" for folder in sorted(_committed(spark, sink).values())]
    if not folders:
        return spark.createDataFrame([], schema)
    # Part folders are only an index for the batch writer, so their names are not read as columns.
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)


def row_key() -> Column:
    """A digest of the whole row, times to the microsecond."""
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    return F.sha2(F.to_json(F.struct("*"), {"timestampFormat": exact, "timestampNTZFormat": exact}), 256)


def load_day() -> Column:
    """Identical rows share their load time, so replays of a row are in the same part."""
    return F.coalesce(F.to_date("LoadedAt").cast("string"), F.lit("none"))


def _batch_writer(sink: str, key: Column, part: Column, results: dict[str, Callable[[DataFrame, str], DataFrame]]):
    """Store the batch's new rows, then write each result computed from them; ``results`` get (new rows, the batch's folder)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = sorted(f for i, f in _committed(spark, sink).items() if i != batch_id)
        folder = new_batch_folder(sink, batch_id)
        keyed = batch.withColumns({"_key": key, "_part": part}).dropDuplicates(["_key"])
        schema = keyed.schema
        if earlier:
            # Parts are load days or key hashes; the file scan reads the batch's own parts only.
            parts = [r[0] for r in batch.select(part.alias("_part")).distinct().collect()]
            stored = [spark.read.schema(schema).parquet(f"{f}/rows").where(F.col("_part").isin(parts)).select("_part", "_key") for f in earlier]
            seen = stored[0]
            for s in stored[1:]:
                seen = seen.unionAll(s)
            keyed = keyed.join(seen, ["_part", "_key"], "left_anti")
        # Tasks that each hold whole parts write few files, however many tasks there are.
        keyed.select(*schema.names).hint("rebalance", "_part").write.mode("errorifexists").partitionBy("_part").parquet(f"{folder}/rows")
        new = spark.read.schema(schema).parquet(f"{folder}/rows")
        for name, make in results.items():
            make(new.drop("_key", "_part"), folder).write.mode("errorifexists").parquet(f"{folder}/{name}")
        commit_batch(spark, sink, batch_id, folder)
    return write


# Daily order spend with a fixed lateness limit.

DAILY_PARTIAL_SCHEMA = "PODay date, Orders bigint, Spend decimal(38,2), LateRows bigint, MaxLoadedAt timestamp_ntz"
CLOSED_SCHEMA = "PODay date, Orders bigint, Spend double"


def _limit(day: str, lateness_days: int) -> Column:
    return F.timestamp_add("DAY", F.lit(lateness_days), F.col(day).cast("timestamp_ntz"))


def daily_spend_partials(rows: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Per order day of one batch: on-time rows and spend, and late rows (loaded after day + limit)."""
    late = F.col("LoadedAt") > _limit("PODate", lateness_days)
    return (
        rows.where(F.col("PODate").isNotNull())
        .groupBy(F.col("PODate").alias("PODay"))
        .agg(
            F.count_if(~late).alias("Orders"),
            F.sum(F.when(~late, F.col("TotalAmount").cast("decimal(18,2)"))).cast("decimal(38,2)").alias("Spend"),
            F.count_if(late).alias("LateRows"),
            F.max("LoadedAt").alias("MaxLoadedAt"),
        )
    )


def _day_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("PODay").agg(
        F.sum("Orders").cast("bigint").alias("Orders"),
        F.coalesce(F.sum("Spend").cast("double"), F.lit(0.0)).alias("Spend"),
        F.sum("LateRows").cast("bigint").alias("LateRows"),
    )


def start_daily_spend(
    spark: SparkSession, source: str, sink: str, checkpoint: str, lateness_days: int = 30,
    files_per_batch: int | None = 1, available_now: bool = True,
):
    """Stream order rows into per-batch partial day totals, and emit each day once when its limit has passed."""
    cleaned = _source(spark, source, PURCHASE_ORDERS.raw, files_per_batch).select(*clean_columns(PURCHASE_ORDERS))

    def closed(rows: DataFrame, folder: str) -> DataFrame:
        session = rows.sparkSession
        parts = _read_batches(session, sink, "days", DAILY_PARTIAL_SCHEMA).unionByName(
            session.read.schema(DAILY_PARTIAL_SCHEMA).parquet(f"{folder}/days"))
        clock = parts.agg(F.max("MaxLoadedAt").alias("_clock"))
        final = _day_totals(parts).crossJoin(F.broadcast(clock)).where(_limit("PODay", lateness_days) < F.col("_clock"))
        return final.join(daily_spend_closed(session, sink).select("PODay"), "PODay", "left_anti").select("PODay", "Orders", "Spend")

    writer = _batch_writer(sink, row_key(), load_day(), {
        "days": lambda rows, _: daily_spend_partials(rows, lateness_days), "closed": closed})
    return _run(cleaned.writeStream.foreachBatch(writer), checkpoint, available_now)


def daily_spend_result(spark: SparkSession, sink: str) -> DataFrame:
    """Per-day totals over every batch written so far."""
    return _day_totals(_read_batches(spark, sink, "days", DAILY_PARTIAL_SCHEMA))


def daily_spend_closed(spark: SparkSession, sink: str) -> DataFrame:
    """The emitted days: each once, when the stream's load clock passed its lateness limit."""
    return _read_batches(spark, sink, "closed", CLOSED_SCHEMA)


# Weekly delivery performance per vendor.

DELIVERY_PARTIAL_SCHEMA = (
    "VendorID string, WeekStart date, Receipts bigint, LateReceipts bigint, DelaySum bigint, DelayCount bigint"
)


def expected_delivery_by_order(orders: DataFrame) -> DataFrame:
    """Earliest non-null expected delivery per order id (orders may repeat)."""
    return (
        orders.where(F.col("POID").isNotNull())
        .groupBy("POID")
        .agg(F.min("ExpectedDelivery").alias("ExpectedDelivery"))
    )


def delivery_partials(receipts: DataFrame) -> DataFrame:
    """Per vendor and week of one batch of matched receipts: counts and delay sums."""
    delay = F.datediff("ReceivedDate", "ExpectedDelivery")
    return (
        receipts.groupBy("VendorID", F.trunc("ReceivedDate", "week").alias("WeekStart"))
        .agg(
            F.count(F.lit(1)).alias("Receipts"),
            F.count_if(F.coalesce(F.col("ReceivedDate") > F.col("ExpectedDelivery"), F.lit(False))).alias("LateReceipts"),
            F.sum(delay).cast("bigint").alias("DelaySum"),
            F.count(delay).alias("DelayCount"),
        )
    )


def start_vendor_delivery_monitor(
    spark: SparkSession, source: str, orders: DataFrame, sink: str, checkpoint: str,
    files_per_batch: int | None = 1, available_now: bool = True,
):
    """Stream receipts, match them to their orders and write per-batch weekly partials.

    The expected dates are written once, at the start, and every batch joins that table.
    """
    path = f"{sink.rstrip('/')}/expected-{uuid.uuid4().hex}"
    expected_delivery_by_order(orders).write.parquet(path)
    cleaned = _source(spark, source, GOODS_RECEIPTS.raw, files_per_batch).select(*clean_columns(GOODS_RECEIPTS))

    def weeks(rows: DataFrame, _: str) -> DataFrame:
        expected = rows.sparkSession.read.schema("POID string, ExpectedDelivery date").parquet(path)
        return delivery_partials(rows.where(F.col("ReceivedDate").isNotNull()).join(expected, "POID"))

    return _run(cleaned.writeStream.foreachBatch(_batch_writer(sink, row_key(), load_day(), {"weeks": weeks})), checkpoint, available_now)


def vendor_delivery_result(spark: SparkSession, sink: str) -> DataFrame:
    parts = _read_batches(spark, sink, "weeks", DELIVERY_PARTIAL_SCHEMA)
    return parts.groupBy("VendorID", "WeekStart").agg(
        F.sum("Receipts").cast("bigint").alias("Receipts"),
        F.sum("LateReceipts").cast("bigint").alias("LateReceipts"),
        F.try_divide(F.sum("DelaySum").cast("double"), F.sum("DelayCount").cast("double")).alias("AvgDelayDays"),
    )


# Exactly-once ingest of payments.

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.raw.fields]
PAYMENT_TABLE_SCHEMA = (
    "PaymentID string, InvoiceID string, VendorID string, PaymentDate date, DueDate date, AmountPaid double, "
    "DiscountTaken double, PaymentMethod string, BankAccount string, PaymentStatus string, CostCenter string, "
    "LoadedAt timestamp_ntz"
)


def start_payment_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    files_per_batch: int | None = 1, available_now: bool = True,
):
    """Stream payments into a cleaned table, one row per payment id, exactly once."""
    cleaned = _source(spark, source, PAYMENTS.raw, files_per_batch).select(*clean_columns(PAYMENTS))
    part = F.pmod(F.xxhash64("PaymentID"), F.lit(KEY_PARTS)).cast("string")
    writer = _batch_writer(table, F.col("PaymentID"), part, {})
    return _run(cleaned.where(F.col("PaymentID").isNotNull()).writeStream.foreachBatch(writer), checkpoint, available_now)


def payment_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested payments table."""
    return _read_batches(spark, table, "rows", PAYMENT_TABLE_SCHEMA).select(*PAYMENT_COLUMNS)
