"""Column expressions shared by the reports.

All are built from Spark's own functions, so they compile into whole-stage code with the rest of
the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.sources.schemas import TOTAL

# Label given to products whose category is missing or blank; published results use it.
FALLBACK_CATEGORY = "Sem Categoria"
# Payment status that counts as money received, and order status that counts as canceled;
# both compare exactly, so other spellings are neither.
CAPTURED = "captured"
CANCELED = "canceled"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or whitespace-only text (any Unicode whitespace, tabs included)."""
    return F.coalesce(col(c), F.lit("")).rlike(r"(?U)^\s*$")


def clean_category(c: Column | str, fallback: str = FALLBACK_CATEGORY) -> Column:
    """The fallback label for a blank category; any other value unchanged, untrimmed."""
    return F.when(is_blank(c), F.lit(fallback)).otherwise(col(c))


def money(c: Column | str) -> Column:
    """A money total as decimal(38,2)."""
    return col(c).cast(TOTAL)


def zero_money() -> Column:
    return F.lit(0).cast(TOTAL)


def month_key(d: Column | str) -> Column:
    """A date's month as 'yyyy-MM'."""
    return F.date_format(col(d), "yyyy-MM")


def calendar_week_label(d: Column | str) -> Column:
    """Calendar year, '-W' and the two-digit ISO week number (2025-12-30 gives '2025-W01')."""
    return F.concat(
        F.year(col(d)).cast("string"), F.lit("-W"), F.lpad(F.weekofyear(col(d)).cast("string"), 2, "0")
    )


def iso_week_start(d: Column | str) -> Column:
    """Monday of the ISO week holding the date."""
    return F.date_sub(col(d), (F.dayofweek(col(d)) + 5) % 7)


def iso_week_label(d: Column | str) -> Column:
    """ISO week-year, '-W' and the two-digit week number (2025-12-30 gives '2026-W01')."""
    thursday = F.date_add(iso_week_start(d), 3)
    return F.concat(
        F.year(thursday).cast("string"), F.lit("-W"), F.lpad(F.weekofyear(col(d)).cast("string"), 2, "0")
    )


def day_name(d: Column | str) -> Column:
    """Full English day name."""
    return F.date_format(col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(col(d), "MMMM")


def exact_ratio(
    num: Column | str,
    den: Column | str,
    digits: int,
    *,
    num_scale: int = 2,
    den_scale: int = 0,
    factor: int = 1,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``digits`` places, exactly.

    Spark divides decimals to a limited scale and would round twice; here both operands become
    integers (``num`` has ``num_scale`` decimals, ``den`` has ``den_scale``) and the rounding is
    one integer division: ``(2N + D) div 2D``. NULL when ``den`` is 0 or either side is NULL.
    """
    a = (col(num) * F.lit(10**num_scale)).cast("decimal(38,0)")
    b = (col(den) * F.lit(10**den_scale)).cast("decimal(38,0)")
    n = F.abs(a) * F.lit(factor * 10 ** (den_scale + digits)).cast("decimal(38,0)")
    d = F.abs(b) * F.lit(10**num_scale).cast("decimal(38,0)")
    t = (n * 2 + d).cast("decimal(38,0)")
    two_d = (d * 2).cast("decimal(38,0)")
    q = ((t - t % two_d) / two_d).cast("decimal(38,0)")
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    scaled = (signed / F.lit(10**digits)).cast(f"decimal(38,{digits})")
    return F.when(b == 0, F.lit(None).cast(f"decimal(38,{digits})")).otherwise(scaled)


def sorted_distinct_list(c: Column | str) -> Column:
    """Aggregate: distinct non-NULL values sorted by code point, joined by ',' with no space;
    NULL when there are none. The set holds distinct labels only, so it stays small."""
    values = F.array_sort(F.collect_set(col(c)))
    return F.when(F.size(values) > 0, F.array_join(values, ","))


def best_label(label: Column | str, measure: Column | str) -> Column:
    """Aggregate: the label with the largest measure, ties by label ascending with NULL last.

    Returns a struct with fields ``label`` and ``neg_measure``. It is an ordinary aggregate, so Spark
    combines it partially per task: a hot group never has to meet in one window partition.
    """
    return F.min(
        F.struct(
            (-col(measure)).alias("neg_measure"),
            col(label).isNull().alias("label_null"),
            col(label).alias("label"),
        )
    )
