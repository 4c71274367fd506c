"""Streaming jobs equal their batch counterparts after all rows arrived, also when the rows
arrive in several parts, out of order, with copies far apart, and the job restarts in between."""

from __future__ import annotations

import csv
import os
import re
import shutil
import tempfile
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from orderlens import jobs
from orderlens.sources.ingest import current_raw_table
from orderlens.streaming import incremental as streams

TABLES = ("raw_orders", "raw_payments", "raw_order_items", "raw_refunds")


def split_copy(src: str, dst: str, parts: int = 2):
    """Write each table of ``src`` into ``dst`` as ``parts`` files, payments before orders in the
    first part, and every part after the first repeating a few rows of the part before it."""
    pieces = {}
    for table in TABLES:
        data = pq.read_table(os.path.join(src, f"{table}.parquet"))
        n = data.num_rows
        bounds = [n * i // parts for i in range(parts + 1)]
        pieces[table] = [data.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    return pieces


def write_part(pieces, dst: str, i: int):
    for table, chunks in pieces.items():
        name = f"{table}.parquet" if i == 0 else f"{table}-{i}.parquet"
        chunk = chunks[i]
        if i > 0:
            # copies of earlier rows arriving much later
            chunk = pa.concat_tables([chunk, chunks[i - 1].slice(0, 25)])
        pq.write_table(chunk, os.path.join(dst, name))


@pytest.fixture()
def parts(sf001):
    dst = tempfile.mkdtemp(prefix="stream-src-")
    return split_copy(sf001, dst), dst


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_valid_orders_stream_in_two_runs(spark, sf001, parts):
    pieces, src = parts
    work = tempfile.mkdtemp(prefix="stream-work-")
    write_part(pieces, src, 0)
    streams.stream_valid_orders(spark, src, work)
    write_part(pieces, src, 1)
    result = streams.stream_valid_orders(spark, src, work)
    assert rows(result) == rows(jobs.valid_orders(spark, sf001))


def test_daily_revenue_stream_restates_days(spark, sf001, parts):
    pieces, src = parts
    work = tempfile.mkdtemp(prefix="stream-work-")
    write_part(pieces, src, 0)
    streams.stream_daily_revenue(spark, src, work)
    write_part(pieces, src, 1)
    result = streams.stream_daily_revenue(spark, src, work)
    batch = jobs.daily_revenue(spark, sf001).select(*streams.DAY_COLUMNS)
    assert rows(result) == rows(batch)


def test_many_batches_are_merged(spark, sf001, parts, monkeypatch):
    pieces, src = parts
    monkeypatch.setattr(streams.BatchSink.__init__, "__defaults__", (None, 2))
    work = tempfile.mkdtemp(prefix="stream-work-")
    for i in range(2):
        write_part(pieces, src, i)
        orders = streams.stream_valid_orders(spark, src, work)
    for table in TABLES:
        shutil.copy(os.path.join(src, f"{table}.parquet"), os.path.join(src, f"{table}-again.parquet"))
    assert os.listdir(os.path.join(work, "order_state-merged")) == ["upto=1"]
    assert rows(orders) == rows(streams.stream_valid_orders(spark, src, work)) == rows(jobs.valid_orders(spark, sf001))


def uncategorized(folder):
    """The first record without a category of each new product, read with Python's csv module."""
    known = set(pq.read_table(os.path.join(folder, "raw_products.parquet"))["product_id"].to_pylist())
    first = {}
    for line in sorted(pq.read_table(os.path.join(folder, "product_landing_rows.parquet")).to_pylist(),
                       key=lambda x: (x["received_at"], x["source_file"], x["line_number"])):
        fields = next(csv.reader([line["line"]]))
        good = len(fields) == 4 and fields[0] and re.fullmatch(r"(-?[0-9]+([.][0-9]+)?)?", fields[3])
        if line["line_number"] > 1 and good and not fields[2].strip() and fields[0] not in known:
            price = Decimal(fields[3]) if fields[3] else None
            first.setdefault(fields[0], (fields[0], fields[1] or None, price, line["source_file"], line["received_at"].replace(tzinfo=None)))
    return Counter(first.values())


def test_uncategorized_products_alert_once(spark, sf001):
    src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-work-")
    shutil.copy(os.path.join(sf001, "raw_products.parquet"), src)
    lines = pq.read_table(os.path.join(sf001, "product_landing_rows.parquet")).sort_by("received_at")
    moments = sorted(set(lines["received_at"].to_pylist()))
    middle = pc.less(lines["received_at"], pa.scalar(moments[len(moments) // 2], lines.schema.field("received_at").type))
    pq.write_table(lines.filter(middle), os.path.join(src, "product_landing_rows.parquet"))
    before = rows(streams.stream_uncategorized_product_alerts(spark, src, work))
    pq.write_table(lines.filter(pc.invert(middle)), os.path.join(src, "product_landing_rows-1.parquet"))
    after = rows(streams.stream_uncategorized_product_alerts(spark, src, work))
    assert 0 < len(before) < len(after) and before <= after
    assert after == rows(jobs.stream_uncategorized_product_alerts(spark, sf001)) == uncategorized(sf001)


def test_duplicate_alerts_once_per_pair(spark, sf001, parts):
    pieces, src = parts
    work = tempfile.mkdtemp(prefix="stream-work-")
    write_part(pieces, src, 0)
    streams.stream_duplicate_capture_alerts(spark, src, work)
    write_part(pieces, src, 1)
    result = streams.stream_duplicate_capture_alerts(spark, src, work)
    want = jobs.dq_duplicate_payments(spark, sf001).drop("issue")
    assert rows(result) == rows(want)
    alerts = streams.DuplicateAlertSink(work).alert_log(spark)
    keys = Counter((r.order_id, r.amount) for r in alerts.collect())
    assert set(keys) == {(r.order_id, r.amount) for r in want.collect()}
    assert max(keys.values()) == 1


def test_landing_stream_equals_batch_ingest(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-work-")
    result = jobs.stream_landing_ingest(spark, sf001, work)
    target = os.path.join(work, "batch")
    assert rows(result) == rows(jobs.ingest_daily_files(spark, sf001, target))
    for table in ("raw_orders", "raw_customers", "raw_payments", "customer_history", "quarantine"):
        stored = [current_raw_table(spark, os.path.join(x, "tables"), table) for x in (os.path.join(work, "ingest"), target)]
        assert rows(stored[0]) == rows(stored[1])
    again = jobs.stream_landing_ingest(spark, sf001, work)
    assert rows(again) == rows(result)


def test_streams_read_tables_stored_as_folders(spark, sf001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    for table in (*TABLES, "raw_customers", "raw_products", "landing_rows"):
        spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(src, f"{table}.parquet"))
    assert rows(jobs.stream_valid_orders(spark, src)) == rows(jobs.valid_orders(spark, sf001))
    assert rows(jobs.stream_landing_ingest(spark, src)) == rows(jobs.ingest_daily_files(spark, sf001))
