"""Parse delivered CSV lines by their table's schema and classify bad records.

A delivery is one file (``source_file``) received at one time (``received_at``); its lines are
numbered from 1 and line 1 is the header. The entity is the file name up to its first space and
the file date follows it. Parsing runs entirely in JVM expressions (regular expressions, strict
date parsing, checked casts), so it stays inside whole-stage code and scales with the lines.

CSV rules: fields split on commas outside double quotes, ``""`` inside quotes is one quote, an
empty unquoted field is NULL, nothing is trimmed. A record is bad with the first reason that
applies: ``field_count``, ``missing_required``, ``bad_date``, ``bad_number``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.schemas import ENTITY_TABLES, RAW_SCHEMAS, REQUIRED

# One CSV field: a quoted field (with "" escapes) or an unquoted run without commas or quotes.
# Possessive quantifiers take a field of any length without recursion.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*'
# A whole well-formed line; anything else has an unbalanced or stray quote.
LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*$"
# Each field of a well-formed line, found between line start or comma and comma or line end.
FIELD_PATTERN = rf"(?<=^|,)({_FIELD})(?=,|$)"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_TEXT = r"^-?[0-9]+$"
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"

# Reasons a record is bad, in the order they are tested.
REASONS = ("field_count", "missing_required", "bad_date", "bad_number")

# Entities whose deliveries are loaded; products come only from the catalogue export.
DELIVERED_ENTITIES = ("customers", "orders", "order_items", "payments", "refunds")


def with_delivery_columns(landing: DataFrame) -> DataFrame:
    """Add entity and file date parsed from the file name."""
    return landing.withColumns({
        "entity": F.substring_index("source_file", " ", 1),
        "file_date": F.to_date(F.regexp_extract("source_file", r"^\S+ ([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                               "yyyy-MM-dd"),
    })


def field_text(token: Column) -> Column:
    """Field value of a raw token: NULL for an empty unquoted field; a quoted field loses its outer
    quotes and each ``""`` becomes ``"``."""
    stripped = F.regexp_replace(F.regexp_replace(token, r'^"|"$', ""), '""', '"')
    return F.when(token.startswith('"'), stripped).when(token == "", F.lit(None).cast("string")).otherwise(token)


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def _typed(field: T.StructField, text: Column) -> tuple[Column, Column | None, Column | None]:
    """(typed value, bad-date test, bad-number test) for one field's text."""
    if isinstance(field.dataType, T.DateType):
        value = F.try_to_date(text, "yyyy-MM-dd")
        bad = text.isNotNull() & (~text.rlike(DATE_TEXT) | value.isNull())
        return value, bad, None
    if isinstance(field.dataType, T.LongType):
        value = text.try_cast(T.LongType())
        bad = text.isNotNull() & (~text.rlike(INTEGER_TEXT) | value.isNull())
        return value, None, bad
    if isinstance(field.dataType, T.DecimalType):
        value = text.try_cast(field.dataType)
        bad = text.isNotNull() & (~text.rlike(MONEY_TEXT) | value.isNull())
        return value, None, bad
    return text, None, None


def parse_entity(records: DataFrame, entity: str) -> DataFrame:
    """Parse the non-header lines of one entity.

    Keeps the delivery columns and adds ``bad_reason`` (NULL for a good record) and one typed column
    per raw column (NULL for bad records).
    """
    table = ENTITY_TABLES[entity]
    schema = RAW_SCHEMAS[table]
    tokens = F.when(F.col("line").rlike(LINE_PATTERN), F.regexp_extract_all(F.col("line"), F.lit(FIELD_PATTERN), 1))
    lines = records.where(F.col("entity") == entity).withColumn("_tokens", tokens)
    lines = lines.withColumns(
        {f"_t_{f.name}": field_text(F.get(F.col("_tokens"), i)) for i, f in enumerate(schema.fields)}
    )
    typed, bad_dates, bad_numbers = {}, [], []
    for field in schema.fields:
        value, bad_date, bad_number = _typed(field, F.col(f"_t_{field.name}"))
        typed[field.name] = value
        bad_dates += [bad_date] if bad_date is not None else []
        bad_numbers += [bad_number] if bad_number is not None else []
    field_count_bad = F.col("_tokens").isNull() | (F.size("_tokens") != len(schema.fields))
    missing = _any([F.col(f"_t_{c}").isNull() for c in REQUIRED[table]])
    reason = (
        F.when(field_count_bad, F.lit("field_count"))
        .when(missing, F.lit("missing_required"))
        .when(_any(bad_dates), F.lit("bad_date"))
        .when(_any(bad_numbers), F.lit("bad_number"))
    )
    lines = lines.withColumn("bad_reason", reason)
    good = F.col("bad_reason").isNull()
    return lines.select(
        *records.columns,
        "bad_reason",
        *[F.when(good, typed[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields],
    )


def records_of(landing: DataFrame) -> DataFrame:
    """Non-header lines of every delivery, with entity and file date."""
    return with_delivery_columns(landing).where(F.col("line_number") > 1)


def bad_records(parsed: dict[str, DataFrame]) -> DataFrame:
    """Bad records of all entities: delivery, line, entity, reason and the raw line."""
    cols = ["source_file", "received_at", "line_number", "entity", F.col("bad_reason").alias("reason"), "line"]
    return reduce(
        DataFrame.unionByName,
        [df.where(F.col("bad_reason").isNotNull()).select(*cols) for df in parsed.values()],
    )


def good_records(parsed: DataFrame, entity: str) -> DataFrame:
    """Good records of one entity in the raw table's columns, with their delivery coordinates."""
    schema = RAW_SCHEMAS[ENTITY_TABLES[entity]]
    return parsed.where(F.col("bad_reason").isNull()).select(
        "source_file", "received_at", "line_number", "file_date", *[f.name for f in schema.fields]
    )
