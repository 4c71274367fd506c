"""Shared expressions against plain Python: exact rounding, calendar labels, blank categories."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from orderlens.functions.expressions import (
    best_label,
    calendar_week_label,
    clean_category,
    day_name,
    exact_ratio,
    iso_week_label,
    iso_week_start,
    is_blank,
    month_name,
    sorted_distinct_list,
)


def half_away(x: Fraction, digits: int) -> Decimal:
    scaled = abs(x) * 10**digits
    q = int(scaled)
    if scaled - q >= Fraction(1, 2):
        q += 1
    q = -q if x < 0 else q
    return Decimal(q).scaleb(-digits)


def test_exact_ratio_matches_fractions(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**7, 10**7), rng.randint(-20_001, 20_001)) for _ in range(400)]
    pairs += [(5, 2), (-5, 2), (10000, 20001), (15, 10), (-15, 10), (0, 3), (7, 0), (1, 200), (-1, 200)]
    df = spark.createDataFrame(
        [(Decimal(a).scaleb(-2), b) for a, b in pairs], "a decimal(18,2), b bigint")
    got = df.select(
        exact_ratio("a", "b", 2).alias("r2"),
        exact_ratio("a", "b", 1, factor=100).alias("p1"),
        exact_ratio("a", F.col("b").cast("decimal(18,2)") / 100, 2, den_scale=2).alias("m2"),
    ).collect()
    for (a, b), row in zip(pairs, got):
        if b == 0:
            assert row.r2 is None and row.p1 is None
            continue
        value = Fraction(a, 100) / b
        assert row.r2 == half_away(value, 2), (a, b)
        assert row.p1 == half_away(value * 100, 1), (a, b)
        assert row.m2 == half_away(Fraction(a, 100) / Fraction(b, 100), 2), (a, b)


def test_calendar_labels(spark):
    days = ["1999-01-01", "1997-12-29", "2025-12-30", "2024-12-30", "2026-01-04", "2021-01-03"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    rows = df.select(
        calendar_week_label("d").alias("cw"), iso_week_label("d").alias("iw"),
        iso_week_start("d").alias("ws"), day_name("d").alias("dn"), month_name("d").alias("mn"),
    ).collect()
    for d, r in zip(days, rows):
        day = dt.date.fromisoformat(d)
        iso_year, week, weekday = day.isocalendar()
        assert r.cw == f"{day.year}-W{week:02d}"
        assert r.iw == f"{iso_year}-W{week:02d}"
        assert r.ws == day - dt.timedelta(days=weekday - 1)
        assert r.dn == day.strftime("%A") and r.mn == day.strftime("%B")
    assert rows[0].cw == "1999-W53" and rows[1].cw == "1997-W01"
    assert rows[2].cw == "2025-W01" and rows[2].iw == "2026-W01"


def test_blank_categories(spark):
    values = [None, "", " ", "\t", "\u00a0", "\u3000 ", " Vinhos ", "cervejas", "x"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [(r.b, r.k) for r in df.select(is_blank("c").alias("b"), clean_category("c").alias("k")).collect()]
    assert got == [(True, "Sem Categoria")] * 6 + [(False, " Vinhos "), (False, "cervejas"), (False, "x")]


def test_best_label_and_sorted_list(spark):
    df = spark.createDataFrame(
        [("k", "b", 5), ("k", "a", 5), ("k", None, 5), ("k", "c", 1), ("j", None, 3), ("j", "z", 2)],
        "k string, label string, m int")
    best = {r.k: (r.b.label, -r.b.neg_measure)
            for r in df.groupBy("k").agg(best_label("label", "m").alias("b")).collect()}
    assert best == {"k": ("a", 5), "j": (None, 3)}
    lists = {r.k: r.l for r in df.groupBy("k").agg(sorted_distinct_list("label").alias("l")).collect()}
    assert lists == {"k": "a,b,c", "j": "z"}
    empty = spark.createDataFrame([("k", None)], "k string, label string")
    assert empty.groupBy("k").agg(sorted_distinct_list("label").alias("l")).first().l is None
