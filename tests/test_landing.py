"""CSV landing: parsing, quarantine reasons, repeated deliveries, full load and restartable ingest.

The Spark parser is checked against a plain Python parser of the same rules on small hand-made
deliveries with odd lines, and on the sf0.01 landing lines.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from orderlens.sources import ingest, landing
from orderlens.sources.schemas import LANDING_ROWS, RAW_SCHEMAS, REQUIRED, ENTITY_TABLES
from orderlens.sources.tables import RawTables, read_table

T0 = dt.datetime(2026, 1, 2, 8, 0, 0)


def python_fields(line: str):
    """Split a CSV line by the rules; None when a quote is unbalanced or stray."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j] if j > i else None)
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1
        if i == n:
            fields.append(None)
            return fields


def python_reason(entity: str, line: str):
    schema = RAW_SCHEMAS[ENTITY_TABLES[entity]]
    fields = python_fields(line)
    if fields is None or len(fields) != len(schema.fields):
        return "field_count"
    values = dict(zip([f.name for f in schema.fields], fields))
    if any(values[c] is None for c in REQUIRED[ENTITY_TABLES[entity]]):
        return "missing_required"
    for f in schema.fields:
        v = values[f.name]
        if v is not None and f.dataType.typeName() == "date":
            try:
                if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                    raise ValueError
                dt.date.fromisoformat(v)
            except ValueError:
                return "bad_date"
    for f in schema.fields:
        v = values[f.name]
        if v is None:
            continue
        if f.dataType.typeName() == "long":
            if not re.fullmatch(r"-?[0-9]+", v) or not -(2**63) <= int(v) < 2**63:
                return "bad_number"
        if f.dataType.typeName() == "decimal":
            if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v) or len(v.lstrip("-").split(".")[0]) > 16:
                return "bad_number"
    return None


# Made-up deliveries for the test, with odd lines of every kind.
ODD_LINES = {
    "payments 2026-01-02 s01.csv": [
        "\ufeffpayment_id,order_id,payment_date,payment_method,payment_status,amount",
        "P1,O1,2026-01-02,pix,captured,10.50",
        'P2,O2,2026-01-02,"credit,card",captured,"7.5"',
        "P3,O3,2026-02-30,pix,captured,1.00",
        "P4,O4,02/01/2026,pix,captured,1.00",
        "P5,O5,2026-01-02,pix,captured,1.234",
        "P6,O6,2026-01-02,pix,captured",
        "P7,O7,2026-01-02,pix,captured,1.00,extra",
        ",O8,2026-01-02,pix,captured,1.00",
        'P9,O9,2026-01-02,"pix,captured,1.00',
        "P10,O10,,,,",
        'P11,O11,2026-01-02,"a ""quoted"" method",captured,-3',
    ],
    "order_items 2026-01-02 s01.csv": [
        "order_item_id,order_id,product_id,quantity,unit_price",
        "I1,O1,PR1,2,5.00",
        "I2,O1,PR2,99999999999999999999,5.00",
        "I3,O1,PR3,1.5,5.00",
        "I4,O1,PR4,-1,0",
        "I5,O1,PR5,,5.00",
    ],
}

EXPECTED = {
    ("payments 2026-01-02 s01.csv", 2): None,
    ("payments 2026-01-02 s01.csv", 3): None,
    ("payments 2026-01-02 s01.csv", 4): "bad_date",
    ("payments 2026-01-02 s01.csv", 5): "bad_date",
    ("payments 2026-01-02 s01.csv", 6): "bad_number",
    ("payments 2026-01-02 s01.csv", 7): "field_count",
    ("payments 2026-01-02 s01.csv", 8): "field_count",
    ("payments 2026-01-02 s01.csv", 9): "missing_required",
    ("payments 2026-01-02 s01.csv", 10): "field_count",
    ("payments 2026-01-02 s01.csv", 11): None,
    ("payments 2026-01-02 s01.csv", 12): None,
    ("order_items 2026-01-02 s01.csv", 2): None,
    ("order_items 2026-01-02 s01.csv", 3): "bad_number",
    ("order_items 2026-01-02 s01.csv", 4): "bad_number",
    ("order_items 2026-01-02 s01.csv", 5): None,
    ("order_items 2026-01-02 s01.csv", 6): "missing_required",
}


def landing_frame(spark, files, received=T0):
    rows = [(name, i + 1, received, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDING_ROWS)


def test_python_rules_agree_with_expected():
    for (name, number), reason in EXPECTED.items():
        entity = name.split(" ")[0]
        assert python_reason(entity, ODD_LINES[name][number - 1]) == reason, (name, number)


def test_quarantine_reasons_on_odd_lines(spark):
    bad = ingest.quarantine_bad_lines(landing_frame(spark, ODD_LINES)).collect()
    got = {(r.source_file, r.line_number): r.reason for r in bad}
    want = {k: v for k, v in EXPECTED.items() if v is not None}
    assert got == want


def test_good_records_are_typed_and_unquoted(spark):
    good = ingest.good_delivered(landing_frame(spark, ODD_LINES), "payments").orderBy("line_number").collect()
    assert [r.payment_id for r in good] == ["P1", "P2", "P10", "P11"]
    assert good[1].payment_method == "credit,card" and str(good[1].amount) == "7.50"
    assert good[2].payment_date is None and good[2].amount is None and good[2].payment_method is None
    assert good[3].payment_method == 'a "quoted" method' and str(good[3].amount) == "-3.00"


def test_quarantine_matches_python_rules_on_delivered_lines(spark, sf001):
    landing = read_table(spark, sf001, "landing_rows", LANDING_ROWS)
    rows = landing.collect()
    expected = Counter()
    for r in rows:
        if r.line_number > 1:
            reason = python_reason(r.source_file.split(" ")[0], r.line)
            if reason:
                expected[(r.source_file, r.received_at, r.line_number, reason)] += 1
    got = Counter((r.source_file, r.received_at, r.line_number, r.reason)
                  for r in ingest.quarantine_bad_lines(landing).collect())
    assert got == expected
    assert sum(got.values()) > 0


def test_repeated_delivery_is_skipped_and_late_copy_with_changes_is_not(spark):
    files = {"refunds 2026-01-03 s00.csv": ["refund_id,order_id,refund_date,amount,reason", "R1,O1,2026-01-03,5.00,x"]}
    first = landing_frame(spark, files, T0)
    again = landing_frame(spark, files, T0 + dt.timedelta(days=1))
    changed = landing_frame(
        spark, {"refunds 2026-01-03 s00.csv": files["refunds 2026-01-03 s00.csv"] + ["R2,O1,,,"]},
        T0 + dt.timedelta(days=2),
    )
    report = ingest.daily_files_report(first.unionByName(again).unionByName(changed)).orderBy("received_at").collect()
    assert [r.repeated_delivery for r in report] == [False, True, False]
    assert [(r.records, r.good_records, r.bad_records) for r in report] == [(1, 1, 0), (1, 0, 0), (2, 2, 0)]


def test_full_load_is_all_or_nothing(spark):
    target = tempfile.mkdtemp(prefix="load-")
    good_files = {
        "orders 2026-01-02 s00.csv": ["order_id,customer_id,order_date,status,canceled_at",
                                      "O1,C1,2026-01-02,placed,", "O1,C1,2026-01-02,placed,"],
        "customers 2026-01-02 s00.csv": ["customer_id,customer_name,signup_date,country", 'C1,"Ana, B",,BR'],
    }
    report = ingest.load_raw_tables(landing_frame(spark, good_files), target).collect()
    assert all(r.loaded for r in report)
    orders = ingest.current_raw_table(spark, target, "raw_orders")
    assert orders.count() == 1 and orders.schema == RAW_SCHEMAS["raw_orders"]
    assert ingest.current_raw_table(spark, target, "raw_customers").first().customer_name == "Ana, B"
    bad_files = dict(good_files)
    bad_files["orders 2026-01-03 s00.csv"] = ["order_id,customer_id,order_date,status,canceled_at",
                                              "O2,C1,2026-13-01,placed,"]
    report = ingest.load_raw_tables(landing_frame(spark, bad_files, T0 + dt.timedelta(days=1)), target).collect()
    assert not any(r.loaded for r in report)
    assert {r.entity: r.bad_records for r in report}["orders"] == 1
    assert ingest.current_raw_table(spark, target, "raw_orders").count() == 1


def test_restarted_ingest_equals_one_run(spark, sf001):
    landing = read_table(spark, sf001, "landing_rows", LANDING_ROWS)
    one = ingest.ingest_until_done(landing, tempfile.mkdtemp(prefix="one-"))
    target = tempfile.mkdtemp(prefix="many-")
    ingest.ingest(landing, target, max_deliveries=9)
    ingest.ingest(landing, target, max_deliveries=9, stop_before_commit=True)
    many = ingest.ingest_until_done(landing, target, max_deliveries=9)
    assert Counter(one.report().collect()) == Counter(many.report().collect())
    assert Counter(one.quarantine().collect()) == Counter(many.quarantine().collect())
    for entity in ("orders", "payments", "customers"):
        assert Counter(one.records(entity).collect()) == Counter(many.records(entity).collect())
    assert ingest.ingest(landing, target) == 0
    report = Counter(one.report().collect())
    assert report == Counter(ingest.daily_files_report(landing).collect())


def test_orders_upsert_last_file_date_wins(spark):
    raw = spark.createDataFrame(
        [("O1", "C1", dt.date(2025, 12, 30), "placed", None), ("O2", "C2", dt.date(2025, 12, 30), "placed", None)],
        RAW_SCHEMAS["raw_orders"],
    )
    header = "order_id,customer_id,order_date,status,canceled_at"
    newer = landing_frame(spark, {"orders 2026-01-05 s00.csv": [header, "O1,C1,2025-12-30,delivered,"]}, T0)
    late_older = landing_frame(spark, {"orders 2026-01-04 s00.csv": [header, "O1,C1,2025-12-30,canceled,2026-01-04"]},
                               T0 + dt.timedelta(days=3))
    delivered = ingest.good_delivered(newer.unionByName(late_older), "orders")
    current = {r.order_id: r.status for r in ingest.current_orders(raw, delivered).collect()}
    assert current == {"O1": "delivered", "O2": "placed"}


def test_customer_history_opens_versions_only_on_change(spark):
    raw = spark.createDataFrame([("C1", "Ana", dt.date(2024, 1, 1), "BR")], RAW_SCHEMAS["raw_customers"])
    header = "customer_id,customer_name,signup_date,country"
    files = {
        "customers 2026-01-02 s00.csv": [header, "C1,Ana,2024-01-01,BR", "C2,Bo,,AR"],
        "customers 2026-01-03 s00.csv": [header, "C1,Ana,2024-01-01,br", "C1,Ana,2024-01-01,PT"],
        "customers 2026-01-04 s00.csv": [header, "C1,Ana,2024-01-01,PT"],
    }
    history = ingest.customer_history(raw, ingest.good_delivered(landing_frame(spark, files), "customers"))
    rows = sorted(((r.customer_id, r.country, r.valid_from, r.valid_to, r.is_current) for r in history.collect()),
                  key=lambda r: (r[0], r[2] or dt.date.min))
    assert rows == [
        ("C1", "BR", None, dt.date(2026, 1, 3), False),
        ("C1", "PT", dt.date(2026, 1, 3), None, True),
        ("C2", "AR", dt.date(2026, 1, 2), None, True),
    ]


def test_long_quoted_fields_parse(spark):
    name = 'a,""b"" ' * 20_000
    frame = spark.createDataFrame([(f'"{name}"',), (f'"{name}',)], "line string")
    found = [r[0] for r in frame.select(F.col("line").rlike(landing.LINE_PATTERN)).collect()]
    assert found == [True, False]


def test_ingest_stores_tables_and_leaves_unknown_files(spark, odd):
    target = tempfile.mkdtemp(prefix="ingest-")
    raw = RawTables.load(spark, odd)
    # made-up delivery of an entity that no raw table takes
    other = spark.createDataFrame([("coupons 2026-01-02 a.csv", 1, T0, "id"), ("coupons 2026-01-02 a.csv", 2, T0, "1")], raw.landing_rows().schema)
    store = ingest.ingest_until_done(raw.landing_rows().union(other), target)
    assert store.log().filter("entity = 'coupons'").isEmpty()
    ingest.publish_ingested(store, raw)
    tables = os.path.join(target, "tables")
    orders = ingest.ingested_table(store, raw.orders, "orders")
    assert Counter(ingest.current_raw_table(spark, tables, "raw_orders").collect()) == Counter(orders.collect())
    assert ingest.current_raw_table(spark, tables, "quarantine").count() == store.quarantine().count()
    assert ingest.current_raw_table(spark, tables, "customer_history").filter("is_current").count() > 0


def test_later_deliveries_rewrite_only_the_parts_they_touch(spark, odd):
    raw = RawTables.load(spark, odd)
    moments = sorted(r[0] for r in raw.landing_rows().select("received_at").distinct().collect())
    early = raw.landing_rows().where(F.col("received_at") < moments[len(moments) // 2])
    target, tables = (x := tempfile.mkdtemp(prefix="parts-")), os.path.join(x, "tables")
    ingest.publish_ingested(ingest.ingest_until_done(early, target), raw)
    # made-up delivery of a single order
    header = "order_id,customer_id,order_date,status,canceled_at"
    one = landing_frame(spark, {"orders 2026-01-20 s00.csv": [header, "O-new,C1,2026-01-20,placed,"]}, moments[-1] + dt.timedelta(days=1))
    before = ingest.published_paths(spark, tables)
    ingest.publish_ingested(ingest.ingest_until_done(one, target), raw)
    after = ingest.published_paths(spark, tables)
    changed = {name: len(set(after[name]) - set(before[name])) for name in after}
    assert {name for name, n in changed.items() if n} == {"raw_orders", "merged_batches", "quarantine"} and changed["raw_orders"] == 1
    # The rest in one go gives the same tables as a single run over everything.
    store = ingest.ingest_until_done(raw.landing_rows().union(one), target)
    ingest.publish_ingested(store, raw)
    ingest.publish_ingested(store, raw)
    for entity, table in ingest.ENTITY_TABLES.items():
        expected = raw.products if entity == "products" else ingest.ingested_table(store, raw.raw(table), entity)
        assert Counter(ingest.current_raw_table(spark, tables, table).collect()) == Counter(expected.collect()), table
    history = ingest.customer_history(raw.customers, store.records("customers"))
    assert Counter(ingest.current_raw_table(spark, tables, "customer_history").collect()) == Counter(history.collect())
