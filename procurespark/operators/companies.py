"""Companies that are registered under several vendor ids.

Two vendor ids are alike when they share a country and an onboarding day or a contact address, and
their names differ by at most one character in eight. Names are compared only if they share a piece: a name
that can be made equal to another with k edits, cut into k + 1 pieces, has a piece that no edit touches, and
the other name holds it near the same place. So no two vendors are compared only because
many were registered on one day, and no pair of similar names is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.operators.payables import cents

CHARACTERS_PER_EDIT = 8
SHARED = ["Country", "Shared"]


def comparable_name(name: Column) -> Column:
    """Letters and digits of a name, of any script, without case."""
    return F.regexp_replace(F.lower(F.upper(name)), r"[^\p{L}\p{N}]", "")


def _pieces(names: DataFrame) -> DataFrame:
    """Every name cut into pieces, once for each number of edits that a name at least as long may allow."""
    edits = F.expr(f"sequence(length(Name) div {CHARACTERS_PER_EDIT}, length(Name) div {CHARACTERS_PER_EDIT - 1})")
    cut = "substring(Name, CAST(nth * length(Name) div (edits + 1) AS INT) + 1, " \
          "CAST((nth + 1) * length(Name) div (edits + 1) - nth * length(Name) div (edits + 1) AS INT))"
    return names.withColumn("edits", F.explode(edits)).withColumn("nth", F.explode(F.expr("sequence(0L, edits)"))).select(
        *SHARED, F.col("Name").alias("OtherName"), F.col("FirstID").alias("OtherID"), "edits", F.length("Name").alias("size"), "nth", F.expr(cut).alias("piece"))


def _windows(names: DataFrame) -> DataFrame:
    """Every stretch of a name where a piece of a name that is no longer can lie, if few enough edits lead from one to the other."""
    of_size = names.withColumn("edits", F.expr(f"CAST(length(Name) div {CHARACTERS_PER_EDIT} AS BIGINT)")).withColumn(
        "size", F.explode(F.expr("sequence(CAST(length(Name) - edits AS INT), length(Name))"))).withColumn(
        "nth", F.explode(F.expr("sequence(0L, edits)"))).withColumns({
            "start": F.expr("nth * size div (edits + 1)"), "width": F.expr("(nth + 1) * size div (edits + 1) - nth * size div (edits + 1)")})
    # Before the piece lie at most nth edits and behind it at most the others.
    first = "greatest(0L, start - nth, start + length(Name) - size - (edits - nth))"
    last = "least(length(Name) - width, start + nth, start + length(Name) - size + (edits - nth))"
    return of_size.withColumn("at", F.explode(F.expr(f"CASE WHEN {first} <= {last} THEN sequence({first}, {last}) END"))).select(
        *SHARED, "Name", "FirstID", "edits", "size", "nth", F.expr("substring(Name, CAST(at AS INT) + 1, CAST(width AS INT))").alias("piece"))


def alike_vendors(loads: DataFrame) -> DataFrame:
    """Links (a, b) between alike vendor ids over all rows of ``loads``; vendors with the same name link to the first of them only.

    Null and empty values match nothing.
    """
    shared = F.array(F.concat(F.lit("day "), F.col("OnboardingDate").cast("string")),
                     F.concat(F.lit("mail "), F.when(F.col("ContactEmail") != "", F.col("ContactEmail"))))
    rows = loads.select("VendorID", "Country", comparable_name(F.col("VendorName")).alias("Name"), F.explode(shared).alias("Shared")).where(
        "VendorID IS NOT NULL AND Country <> '' AND Name <> '' AND Shared IS NOT NULL").distinct()
    names = rows.groupBy(*SHARED, "Name").agg(F.min("VendorID").alias("FirstID"))
    same_name = rows.join(names, [*SHARED, "Name"]).select(F.col("FirstID").alias("a"), F.col("VendorID").alias("b"))
    similar = _windows(names).join(_pieces(names), [*SHARED, "edits", "size", "nth", "piece"]).where(
        "FirstID <> OtherID AND levenshtein(Name, OtherName) <= edits").select(F.col("FirstID").alias("a"), F.col("OtherID").alias("b"))
    return same_name.where("a <> b").unionByName(similar).distinct()


def duplicate_vendors(groups: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per vendor id of ``groups`` (id, group), with the size of its company and its own orders and spend."""
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("CompanyVendors"))
    members = groups.join(sizes, "group").select(F.col("id").alias("VendorID"), F.col("group").alias("CompanyID"), "CompanyVendors")
    spend = orders.select("VendorID", "POID", "TotalAmount").join(members.select("VendorID"), "VendorID", "left_semi").distinct().groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("Orders"), F.sum(cents(F.col("TotalAmount"))).cast("double").alias("TotalSpend"))
    return members.join(spend, "VendorID", "left").select(
        "VendorID", "CompanyID", "CompanyVendors", F.coalesce("Orders", F.lit(0)).cast("long").alias("Orders"),
        F.coalesce("TotalSpend", F.lit(0.0)).alias("TotalSpend"))
