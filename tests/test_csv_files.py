"""CSV export files: exact round trip of the raw tables, all-or-nothing replacement, catalog."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from orderlens.sources import csv_files
from orderlens.sources.ingest import current_raw_table
from orderlens.sources.schemas import RAW_SCHEMAS
from orderlens.sources.tables import RawTables


def export_csv(raw: RawTables, folder: str) -> dict[str, str]:
    paths = {}
    for name in RAW_SCHEMAS:
        path = os.path.join(folder, name)
        (raw.raw(name).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
        paths[name] = path
    return paths


def test_csv_round_trip_and_reload(spark, odd):
    raw = RawTables.load(spark, odd)
    paths = export_csv(raw, tempfile.mkdtemp(prefix="csv-"))
    target = tempfile.mkdtemp(prefix="tables-")
    report = {r.table_name: r for r in csv_files.load_csv_tables(spark, paths, target).collect()}
    assert all(r.loaded and r.bad_rows == 0 for r in report.values())
    for name in RAW_SCHEMAS:
        loaded = current_raw_table(spark, target, name)
        assert loaded.schema == RAW_SCHEMAS[name]
        assert Counter(loaded.collect()) == Counter(raw.raw(name).collect()), name
    again = csv_files.load_csv_tables(spark, paths, target).collect()
    assert all(r.loaded for r in again)
    assert current_raw_table(spark, target, "raw_orders").count() == report["raw_orders"].rows


def test_bad_file_keeps_every_old_table(spark, odd):
    raw = RawTables.load(spark, odd)
    folder = tempfile.mkdtemp(prefix="csv-")
    paths = export_csv(raw, folder)
    target = tempfile.mkdtemp(prefix="tables-")
    csv_files.load_csv_tables(spark, paths, target)
    before = current_raw_table(spark, target, "raw_payments").count()
    # made-up broken export: an impossible date and a missing required id
    bad = os.path.join(folder, "bad_orders")
    os.makedirs(bad)
    with open(os.path.join(bad, "part.csv"), "w") as f:
        f.write("order_id,customer_id,order_date,status,canceled_at\n")
        f.write("O1,C1,2026-02-30,placed,\n")
        f.write(",C2,2026-01-02,placed,\n")
    report = {r.table_name: r for r in csv_files.load_csv_tables(spark, {**paths, "raw_orders": bad}, target).collect()}
    assert not any(r.loaded for r in report.values())
    assert (report["raw_orders"].bad_rows, report["raw_orders"].required_nulls) == (1, 1)
    assert current_raw_table(spark, target, "raw_payments").count() == before


def test_catalog_tables(spark):
    location = tempfile.mkdtemp(prefix="catalog-")
    names = csv_files.create_raw_tables(spark, location)
    assert names == list(RAW_SCHEMAS)
    for name in names:
        assert spark.table(name).schema == RAW_SCHEMAS[name]
        assert spark.table(name).count() == 0
    assert spark.catalog.getTable("raw_orders").description == csv_files.DESCRIPTIONS["raw_orders"]


def test_bad_value_in_an_optional_column_stops_the_load(spark, odd):
    folder = tempfile.mkdtemp(prefix="csv-")
    paths = export_csv(RawTables.load(spark, odd), folder)
    # made-up broken export: an impossible date and a word for an amount, both in optional columns
    bad = os.path.join(folder, "bad_payments")
    os.makedirs(bad)
    with open(os.path.join(bad, "part.csv"), "w") as f:
        f.write("payment_id,order_id,payment_date,payment_method,payment_status,amount\n")
        f.write("P1,O1,2026-02-30,pix,captured,10.00\nP2,O1,2026-02-20,pix,captured,abc\nP3,O1,2026-02-20,pix,captured,1.00\n")
    report = csv_files.load_csv_tables(spark, {**paths, "raw_payments": bad}, tempfile.mkdtemp(prefix="tables-")).collect()
    assert {r.table_name: r.bad_rows for r in report if r.bad_rows} == {"raw_payments": 2}
    assert not any(r.loaded for r in report)


def test_files_are_read_by_position(spark):
    # made-up export with other labels, and text with quotes, commas, line breaks, spaces and Unicode
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "products.csv")
    with open(path, "w", newline="") as f:
        f.write('Preis,"Name, lang",id,x\nP1,"a ""b"", c\nd",  Vinhos ,1.50\nP2,"",,\nP3,é\u3000,"",-2.00\n')
    found = csv_files.read_csv_table(spark, path, "raw_products")
    values = [(r[0], r[1], r[2], r[3] and str(r[3]), r[4]) for r in found.orderBy("product_id").collect()]
    assert values == [("P1", 'a "b", c\nd', "  Vinhos ", "1.50", None), ("P2", "", None, None, None), ("P3", "é\u3000", "", "-2.00", None)]
    profile = {r.column_name: tuple(r)[3:] for r in csv_files.profile_columns(found.drop(csv_files.CORRUPT), "raw_products").collect()}
    assert profile["list_price"] == (3, 1, 2, "-2.00", "1.50") and profile["category"] == (3, 1, 2, "", "  Vinhos ")
