"""Delivered catalogue files: merging, manual category fixes, and the reports refreshed from them."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from orderlens import jobs
from orderlens.session import scratch_path
from orderlens.sources import ingest
from orderlens.sources.schemas import CATEGORY_OVERRIDE_REMOVALS, CATEGORY_OVERRIDES, LANDING_ROWS, RAW_SCHEMAS

HEADER = "product_id,product_name,category,list_price"


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, 8)


def test_last_good_record_and_fixes_in_force_win(spark):
    # Made-up deliveries; the one of the 2nd arrives last, and one is sent twice.
    files = [
        ("products 2026-01-03 all.csv", at(3), ['p1,Beer,Beers,5.00', 'p2,Gin,"",70.00', 'p1,Beer,Beers,"6,50"', ",None,Beers,1.00"]),
        ("products 2026-01-03 all.csv", at(4), ['p1,Beer,Beers,5.00', 'p2,Gin,"",70.00', 'p1,Beer,Beers,"6,50"', ",None,Beers,1.00"]),
        ("products 2026-01-02 all.csv", at(5), ["p1,Old beer,Beers,4.00", "p3,Rum,,"]),
    ]
    lines = [(f, k, t, line) for f, t, rows in files for k, line in enumerate([HEADER, *rows], 1)]
    landing = spark.createDataFrame(lines, LANDING_ROWS)
    products = spark.createDataFrame([("p1", "Beer", None, None), ("p4", "Wine", "Wines", Decimal("9.00"))], RAW_SCHEMAS["raw_products"])
    fixes = spark.createDataFrame([("p1", "Craft", at(1)), ("p1", "Lager", at(3)), ("p4", "Reds", at(2))], CATEGORY_OVERRIDES)
    removals = spark.createDataFrame([("p1", at(3)), ("p4", at(1)), ("p9", at(1))], CATEGORY_OVERRIDE_REMOVALS)
    rows = ingest.current_catalogue(products, ingest.good_delivered(landing, "products"), fixes, removals).collect()
    assert sorted(map(tuple, rows)) == [
        ("p1", "Beer", "Beers", Decimal("5.00"), "Beers", "catalogue"),
        ("p2", "Gin", "", Decimal("70.00"), "Sem Categoria", "catalogue"),
        ("p3", "Rum", None, None, "Sem Categoria", "catalogue"),
        ("p4", "Wine", "Wines", Decimal("9.00"), "Reds", "override"),
    ]
    bad = ingest.quarantine_bad_lines(landing, ("products",)).collect()
    assert sorted((r.line_number, r.reason) for r in bad) == [(4, "bad_number"), (5, "missing_required")]


def test_refreshed_reports_cover_deliveries_and_repeat(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.001")
    target = scratch_path(spark, "refresh-test")
    first = jobs.refresh_reports_from_deliveries(spark, folder, target).collect()
    months = [r.order_month for r in first]
    assert months == sorted(months) and months[-1] == "2026-01"
    assert jobs.refresh_reports_from_deliveries(spark, folder, target).collect() == first
