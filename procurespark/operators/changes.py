"""Purchase-order change feed: upsert changes into the cleaned orders.

For each order the effective change is the latest by ``ChangedAt``, ties
broken by the larger ``ChangeSeq``. It is chosen with a ``max`` over a struct
ordered by those two fields, an aggregate that combines map-side and whose
result does not depend on the order in which changes arrive. Replayed rows
are removed first; changes for unknown orders are not applied and can be
quarantined with ``unknown_order_changes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurespark.functions.expressions import parse_ymd, strip_ws
from procurespark.functions.sqltext import date_sql, strip_sql
from procurespark.operators.billing import line_amount

ORDER_COLUMNS = [
    "POID", "VendorID", "Material", "Department", "Quantity", "UnitPrice", "TotalAmount", "Currency",
    "PODate", "ExpectedDelivery", "POStatus", "PlantCode", "PurchasingGroup", "LoadedAt",
]
CHANGED_FIELDS = ["Op", "POStatus", "Quantity", "UnitPrice", "ExpectedDelivery"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Change rows with replays (identical rows) removed and the order id stripped."""
    return changes.dropDuplicates().withColumn("POID", strip_ws("POID"))


def effective_changes(changes: DataFrame) -> DataFrame:
    """The winning change per order id."""
    latest = F.max(F.struct("ChangedAt", "ChangeSeq", *CHANGED_FIELDS)).alias("_c")
    return (
        distinct_changes(changes)
        .where(F.col("POID").isNotNull())
        .groupBy("POID")
        .agg(latest)
        .select("POID", *[F.col(f"_c.{c}").alias(f"_chg_{c}") for c in ["ChangeSeq", *CHANGED_FIELDS]])
    )


def apply_po_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders after the change feed: deletes removed, updates applied, others unchanged.

    Applying the same changes to the result again gives the same result.
    """
    x = orders.join(effective_changes(changes), "POID", "left")
    op = F.col("_chg_Op")
    upd = F.coalesce(op == "U", F.lit(False))
    quantity = F.when(upd, F.col("_chg_Quantity")).otherwise(F.col("Quantity"))
    price = F.when(upd, F.col("_chg_UnitPrice")).otherwise(F.col("UnitPrice"))
    out = x.where(~F.coalesce(op == "D", F.lit(False))).select(
        "POID", "VendorID", "Material", "Department",
        quantity.alias("Quantity"),
        price.alias("UnitPrice"),
        F.when(upd, line_amount(F.col("_chg_Quantity"), F.col("_chg_UnitPrice")))
        .otherwise(F.col("TotalAmount")).alias("TotalAmount"),
        "Currency", "PODate",
        F.when(upd, parse_ymd(strip_ws(F.col("_chg_ExpectedDelivery"))))
        .otherwise(F.col("ExpectedDelivery")).alias("ExpectedDelivery"),
        F.when(upd, F.col("_chg_POStatus")).otherwise(F.col("POStatus")).alias("POStatus"),
        "PlantCode", "PurchasingGroup", "LoadedAt",
        F.col("_chg_ChangeSeq").alias("LastChangeSeq"),
    )
    return out


def unknown_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct change rows whose order id matches no order, for quarantine."""
    known = orders.select("POID").where(F.col("POID").isNotNull()).distinct()
    return distinct_changes(changes).join(known, "POID", "left_anti")


# Reference SQL over the cleaned orders and the raw change feed.
APPLY_PO_CHANGES_SQL = f"""
, chg AS (SELECT * REPLACE ({strip_sql('POID')} AS POID) FROM (SELECT DISTINCT * FROM po_changes)),
eff AS (SELECT POID, arg_max(ChangeSeq, (ChangedAt, ChangeSeq)) AS cs FROM chg WHERE POID IS NOT NULL GROUP BY POID),
win AS (SELECT c.* FROM chg c JOIN eff e ON c.POID = e.POID AND c.ChangeSeq = e.cs)
SELECT o.POID, o.VendorID, o.Material, o.Department,
       CASE WHEN w.Op = 'U' THEN w.Quantity ELSE o.Quantity END AS Quantity,
       CASE WHEN w.Op = 'U' THEN w.UnitPrice ELSE o.UnitPrice END AS UnitPrice,
       CASE WHEN w.Op = 'U' THEN round_even(w.Quantity::DECIMAL(20,0) * w.UnitPrice::DECIMAL(24,6), 2)::DOUBLE
            ELSE o.TotalAmount END AS TotalAmount,
       o.Currency, o.PODate,
       CASE WHEN w.Op = 'U' THEN {date_sql(strip_sql('w.ExpectedDelivery'))} ELSE o.ExpectedDelivery END
         AS ExpectedDelivery,
       CASE WHEN w.Op = 'U' THEN w.POStatus ELSE o.POStatus END AS POStatus,
       o.PlantCode, o.PurchasingGroup, o.LoadedAt, w.ChangeSeq AS LastChangeSeq
FROM clean_purchase_orders o LEFT JOIN win w ON o.POID = w.POID
WHERE w.Op IS DISTINCT FROM 'D'
"""
