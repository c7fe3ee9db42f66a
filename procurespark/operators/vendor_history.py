"""The vendor master through time, from its successive whole extracts.

An extract (a load) holds every vendor known to the source system at that time; the rows of one load share
``LoadedAt``. From the loads follow each order's vendor as it stood on the order date, and a feed of what
changed from one load to the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurespark.functions.joins import join_as_of
from procurespark.functions.sqltext import date_sql, strip_sql
from procurespark.schemas import VENDOR_COLUMNS

AS_OF_COLUMNS = ["VendorName", "Country", "Category", "PaymentTerms", "Rating", "IsActive"]


def vendors_per_load(loads: DataFrame) -> DataFrame:
    """One row per vendor and load. Where a load holds two rows of a vendor, the later one corrects the other."""
    values = F.struct(*VENDOR_COLUMNS)
    return loads.where(F.col("VendorID").isNotNull()).groupBy("VendorID", "LoadedAt").agg(
        F.max_by(values, "LoadSeq").alias("v")).select("VendorID", "LoadedAt", "v.*")


def orders_with_vendor_as_of(orders: DataFrame, loads: DataFrame) -> DataFrame:
    """Every dated order with its vendor's values from the last load on or before the order date that held the vendor.

    A later load never changes an order's row, so discount checks and training see no hindsight.
    """
    loaded = vendors_per_load(loads)
    # Of several loads on one day the last one counts.
    per_day = loaded.groupBy("VendorID", F.to_date("LoadedAt").alias("Since")).agg(
        F.max_by(F.struct(*AS_OF_COLUMNS, F.col("LoadedAt").alias("VendorLoadedAt")), "LoadedAt").alias("v")).select("VendorID", "Since", "v.*")
    dated = orders.where(F.col("PODate").isNotNull()).select("POID", "VendorID", "PODate", "POStatus", "TotalAmount")
    return join_as_of(dated, per_day, "VendorID", "PODate", "Since", spread_by="POID").select(*dated.columns, *AS_OF_COLUMNS, "VendorLoadedAt")


def vendor_master_changes(loads: DataFrame) -> DataFrame:
    """What each load changed against the one before it: new (I), gone (D) and different (U) vendors.

    Applying all changes to the first load gives the last one. Both sides of the comparison
    meet on vendor and load, so no vendor's history is gathered.
    """
    rows = vendors_per_load(loads)
    # One row per load, however many vendors it holds.
    by_time = Window.orderBy("LoadedAt")
    times = rows.select("LoadedAt").distinct().select(
        "LoadedAt", F.lag("LoadedAt").over(by_time).alias("Before"), F.lead("LoadedAt").over(by_time).alias("After"))
    timed = rows.join(times, "LoadedAt")
    new = timed.where("Before IS NOT NULL").select("VendorID", F.col("LoadedAt").alias("ChangedAt"), F.struct(*VENDOR_COLUMNS).alias("new"))
    old = timed.where("After IS NOT NULL").select("VendorID", F.col("After").alias("ChangedAt"), F.struct(*VENDOR_COLUMNS).alias("old"))
    differs = lambda c: ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    changed: Column = reduce(Column.__or__, map(differs, VENDOR_COLUMNS))
    op = F.when(F.col("old").isNull(), "I").when(F.col("new").isNull(), "D").when(changed, "U")
    names = F.concat_ws(",", *(F.when(differs(c), c) for c in VENDOR_COLUMNS))
    return new.join(old, ["VendorID", "ChangedAt"], "full").withColumn("Op", op).where("Op IS NOT NULL").select(
        "VendorID", "ChangedAt", "Op", *(F.when(F.col("Op") == "D", F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in VENDOR_COLUMNS),
        F.when(F.col("Op") == "U", names).alias("ChangedColumns"))


def apply_vendor_changes(vendors: DataFrame, changes: DataFrame) -> DataFrame:
    """The vendors (VendorID and its values) after all changes of the feed, the last one of each vendor counting."""
    last = changes.groupBy("VendorID").agg(F.max_by(F.struct("Op", *VENDOR_COLUMNS), "ChangedAt").alias("c")).select("VendorID", "c.*")
    untouched = vendors.join(last, "VendorID", "left_anti").select("VendorID", *VENDOR_COLUMNS)
    return untouched.unionByName(last.where("Op <> 'D'").select("VendorID", *VENDOR_COLUMNS))


def touched_orders(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """The orders whose master rows a change concerns: VendorID, ChangedAt and POID."""
    ids = orders.select("VendorID", "POID").where("VendorID IS NOT NULL AND POID IS NOT NULL").distinct()
    return changes.select("VendorID", "ChangedAt").join(ids, "VendorID")


def with_orders_touched(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the number of distinct orders of each changed vendor."""
    counts = orders.where("VendorID IS NOT NULL").groupBy("VendorID").agg(F.count_distinct("POID").alias("OrdersTouched"))
    return changes.join(counts, "VendorID", "left").withColumn("OrdersTouched", F.coalesce("OrdersTouched", F.lit(0).cast("bigint")))


# Cleaned loads and one row per vendor and load, for the reference SQL below.
_TEXT = "".join(f", coalesce({strip_sql(c)}, 'Unknown') AS {c}" for c in ["VendorName", "Country", "Category", "PaymentTerms", "IsActive"])
VENDORS_PER_LOAD_SQL = f""", per_load AS (
  SELECT * FROM (
    SELECT DISTINCT LoadSeq, {strip_sql('VendorID')} AS VendorID{_TEXT}, coalesce(Rating, 0) AS Rating,
           coalesce(CreditLimit, 0) AS CreditLimit, {date_sql(strip_sql('OnboardingDate'))} AS OnboardingDate, LoadedAt
    FROM vendor_loads)
  WHERE VendorID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY VendorID, LoadedAt ORDER BY LoadSeq DESC) = 1)
"""

ORDERS_WITH_VENDOR_AS_OF_SQL = VENDORS_PER_LOAD_SQL + f"""
SELECT o.POID, o.VendorID, o.PODate, o.POStatus, o.TotalAmount, {', '.join(f'v.{c}' for c in AS_OF_COLUMNS)}, v.LoadedAt AS VendorLoadedAt
FROM (SELECT *, PODate + INTERVAL 1 DAY AS NextDay FROM clean_purchase_orders WHERE PODate IS NOT NULL) o
LEFT JOIN per_load v ON v.VendorID = o.VendorID AND v.LoadedAt = (
  SELECT max(LoadedAt) FROM per_load p WHERE p.VendorID = o.VendorID AND p.LoadedAt < o.NextDay)
"""

_CHANGED = " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in VENDOR_COLUMNS)
VENDOR_MASTER_CHANGES_SQL = VENDORS_PER_LOAD_SQL + f""", times AS (
  SELECT LoadedAt, lag(LoadedAt) OVER (ORDER BY LoadedAt) AS Before FROM (SELECT DISTINCT LoadedAt FROM per_load)),
pairs AS (
  SELECT n.VendorID, t.LoadedAt AS ChangedAt, CASE WHEN o.VendorID IS NULL THEN 'I' WHEN {_CHANGED} THEN 'U' END AS Op,
         {', '.join(f'n.{c}' for c in VENDOR_COLUMNS)},
         concat_ws(',', {', '.join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in VENDOR_COLUMNS)}) AS names
  FROM times t JOIN per_load n ON n.LoadedAt = t.LoadedAt
  LEFT JOIN per_load o ON o.LoadedAt = t.Before AND o.VendorID = n.VendorID
  WHERE t.Before IS NOT NULL
  UNION ALL
  SELECT o.VendorID, t.LoadedAt, 'D', {', '.join(f'o.{c}' for c in VENDOR_COLUMNS)}, NULL
  FROM times t JOIN per_load o ON o.LoadedAt = t.Before
  WHERE NOT EXISTS (SELECT 1 FROM per_load n WHERE n.LoadedAt = t.LoadedAt AND n.VendorID = o.VendorID))
SELECT VendorID, ChangedAt, Op, {', '.join(VENDOR_COLUMNS)}, CASE WHEN Op = 'U' THEN names END AS ChangedColumns,
       (SELECT count(DISTINCT POID) FROM clean_purchase_orders c WHERE c.VendorID = pairs.VendorID) AS OrdersTouched
FROM pairs WHERE Op IS NOT NULL
"""
