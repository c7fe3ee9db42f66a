"""CSV extracts: columns by header, awkward text, damaged records."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from procurespark.plans import jobs
from procurespark.plans.publish import publish_csv
from procurespark.schemas import VENDOR_MASTER
from procurespark.session import run_folder
from procurespark.sources.extracts import read_extract
from procurespark.sources.raw import read_all_raw
from pyspark.sql import functions as F

from oracle import tables_dir

# Made-up vendors; the texts are deliberately awkward for CSV.
NAMES = ['plain', 'comma, quote " and ""two""', "line\nbreak", "carriage\r\nreturn", "lone\rreturn", " padded\t", " Größe é 株", "back\\slash", "#hash", None,
         '"', "'", "\\", "a;b|c", "x" * 30_000]


def vendor(i, name):
    return (f"V{i}", name, "USA", "Cat", "NET30", 3.1 + i / 3, "Yes", None, 2**53 + i, "2020-1-05")


def test_text_and_numbers_survive(spark):
    rows = [vendor(i, n) for i, n in enumerate(NAMES)]
    folder = run_folder(spark, "extract-test")
    publish_csv(spark.createDataFrame(rows, VENDOR_MASTER.raw).repartition(3), folder)
    table, damaged = read_extract(spark, folder, VENDOR_MASTER, run_folder(spark, "extract-raw"))
    assert Counter(map(tuple, table.collect())) == Counter(rows)
    assert damaged.count() == 0


def test_columns_are_found_by_name_and_damaged_records_set_aside(spark, tmp_path):
    # Made-up files: one with another column order and a further column, with broken records; one without a column.
    columns = VENDOR_MASTER.columns
    order = [*reversed(columns), "Extra"]
    (tmp_path / "a.csv").write_text(",".join(columns) + "\nV1,One,USA,Cat,NET30,4.5,Yes,a@example.org,100,2020-01-05\n"
                                    "V2,Two,USA,Cat,NET30,many,Yes,,100,2020-01-05\nV3,too,few\n")
    values = dict(zip(columns, ["V4", '"Fo\nur"', "USA", "Cat", "NET30", "2.5", "No", "", "7", ""]), Extra="e")
    (tmp_path / "b.csv").write_text(",".join(order) + "\n" + ",".join(values[c] for c in order) + "\n" + "1," * 30 + "\n")
    (tmp_path / "c.csv").write_text("VendorID,VendorName\nV9,Nine\n")
    table, damaged = read_extract(spark, str(tmp_path), VENDOR_MASTER, run_folder(spark, "extract-raw"))
    assert sorted(map(tuple, table.collect())) == [
        ("V1", "One", "USA", "Cat", "NET30", 4.5, "Yes", "a@example.org", 100, "2020-01-05"),
        ("V4", "Fo\nur", "USA", "Cat", "NET30", 2.5, "No", None, 7, None)]
    texts = sorted((r.File[-5:], r.Record.strip()) for r in damaged.collect())
    assert texts == [("a.csv", "V2,Two,USA,Cat,NET30,many,Yes,,100,2020-01-05"), ("a.csv", "V3,too,few"), ("b.csv", "1," * 30),
                     ("c.csv", "V9,Nine"), ("c.csv", "VendorID,VendorName")]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_master_from_extracts_equals_master_from_tables(spark, scale):
    extracts, tables = run_folder(spark, "extracts"), run_folder(spark, "tables")
    for name, table in read_all_raw(spark, tables_dir(scale)).items():
        publish_csv(table, f"{extracts}/{name}")
        texts = {c: F.nullif(F.col(c), F.lit("")) for c, kind in table.dtypes if kind == "string"}
        table.withColumns(texts).write.parquet(f"{tables}/{name}.parquet")
    found, wanted = jobs.master_from_csv_extracts(spark, extracts), jobs.master_table(spark, tables)
    assert found.exceptAll(wanted).count() == 0 and wanted.exceptAll(found).count() == 0
    assert found.columns == wanted.columns


def test_timestamps_keep_microseconds(spark):
    from procurespark.schemas import GOODS_RECEIPTS

    row = ("G1", "P1", "V1", "2024-01-31", "2024-01-31", 5, 5, "Posted", "S100", "Passed", dt.datetime(2024, 1, 31, 23, 59, 59, 123457))
    folder = run_folder(spark, "extract-test")
    publish_csv(spark.createDataFrame([row], GOODS_RECEIPTS.raw), folder)
    assert [tuple(r) for r in read_extract(spark, folder, GOODS_RECEIPTS, run_folder(spark, "extract-raw"))[0].collect()] == [row]
