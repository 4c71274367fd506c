"""Raw tables from CSV export files, and their catalog entries.

Each export is read by position against the declared schema: the header row is skipped, whatever
it says, an empty field is NULL, a quoted empty field is empty text, dates ``yyyy-MM-dd``. Text may hold
line breaks, so each file is read by one task: export large tables as many files. Rows Spark cannot parse are kept in a corrupt-record column instead of
failing the read half way, so every file can be checked (parse errors and required NULLs) before
anything is replaced. Tables are then written as a new version and published together.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.ingest import current_raw_table, publish_version
from orderlens.sources.schemas import RAW_SCHEMAS, REQUIRED
from orderlens.sources.tables import RawTables

CORRUPT = "_corrupt_record"
# Stands for a quoted empty field while a file is parsed; a character for private use.
_EMPTY = "\ue000"

# Short descriptions stored with each table in the catalog.
DESCRIPTIONS = {
    "raw_customers": "Customers as exported, one row per exported customer record",
    "raw_products": "Product catalogue as exported",
    "raw_orders": "Orders as exported, one row per order record",
    "raw_order_items": "Order lines as exported",
    "raw_payments": "Payment attempts as exported",
    "raw_refunds": "Refunds as exported",
}


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One raw table's CSV files with the declared schema plus the corrupt-record column."""
    schema = T.StructType(RAW_SCHEMAS[table].fields + [T.StructField(CORRUPT, T.StringType())])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY)
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("enforceSchema", True)
        .csv(path)
    )
    texts = [f.name for f in RAW_SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def check_csv_table(df: DataFrame, table: str) -> DataFrame:
    """One row: rows, unparseable rows and rows with a NULL in a required column.

    Spark parses only the columns that a query uses, and a value it never parsed cannot be found
    bad. The checksum uses all of them.
    """
    columns = [f.name for f in RAW_SCHEMAS[table].fields]
    required_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[table]])
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(CORRUPT).isNotNull()).alias("bad_rows"),
        F.count_if(F.col(CORRUPT).isNull() & required_null).alias("required_nulls"),
        F.bit_xor(F.xxhash64(*columns)).alias("checksum"),
    )


def load_csv_tables(spark: SparkSession, paths: dict[str, str], target: str) -> DataFrame:
    """Replace the raw tables from CSV files, all together or none.

    All files are read and checked first; only when no file has an unparseable row or a required
    NULL are the tables written to a new version folder each, and the version is then appended to
    ``<target>/_versions`` (the publication). Returns the per-table check with ``loaded``.
    """
    frames = {table: read_csv_table(spark, path, table) for table, path in paths.items()}
    checks = reduce(DataFrame.unionByName, [check_csv_table(df, t) for t, df in frames.items()])
    # one row per table: small by construction
    rows = checks.collect()
    loaded = all(r.bad_rows == 0 and r.required_nulls == 0 for r in rows)
    report = spark.createDataFrame(rows, checks.schema).drop("checksum")
    if loaded:
        version = uuid.uuid4().hex
        published = []
        for table, df in frames.items():
            out = os.path.join(target, table, f"version={version}")
            df.drop(CORRUPT).write.mode("errorifexists").parquet(out)
            published.append((version, table, out))
        publish_version(spark, target, published)
    return report.withColumn("loaded", F.lit(loaded))


def profile_columns(frame: DataFrame, table: str) -> DataFrame:
    """What each column of a table holds: rows, NULLs, distinct values, least and greatest value as text.

    Each column is counted by itself, so a task holds the different values of one column and not of all.
    """

    def profile(position: int, column: str) -> DataFrame:
        values = frame.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")))
        return values.agg(
            F.lit(table).alias("table_name"), F.lit(position).cast("long").alias("position"), F.lit(column).alias("column_name"),
            F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("row_count"),
            F.coalesce(nulls, F.lit(0).cast("long")).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("min_value"), F.max("value").cast("string").alias("max_value"))

    return reduce(DataFrame.unionByName, [profile(k, c) for k, c in enumerate(frame.columns, 1)])


def published_tables(spark: SparkSession, target: str) -> RawTables:
    """The raw tables of the latest version published under ``target``, ready for every report."""
    return RawTables.from_frames({table: current_raw_table(spark, target, table) for table in RAW_SCHEMAS})


def create_raw_tables(spark: SparkSession, location: str, database: str | None = None, buckets: int | None = None) -> list[str]:
    """Register the six raw tables in the catalog as Parquet tables under ``location``, with their
    declared schemas and descriptions; returns the table names. A table that already exists is
    left as it is (nothing is dropped). With ``buckets``, the tables of orders are declared to lie in so
    many buckets by order."""
    names = []
    for table, schema in RAW_SCHEMAS.items():
        name = f"{database}.{table}" if database else table
        names.append(name)
        if spark.catalog.tableExists(name):
            continue
        if buckets and "order_id" in schema.names:
            path = os.path.join(location, table).replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet CLUSTERED BY (order_id) SORTED BY (order_id) "
                      f"INTO {buckets} BUCKETS LOCATION '{path}' COMMENT '{DESCRIPTIONS[table]}'")
            continue
        spark.catalog.createTable(
            name, path=os.path.join(location, table), source="parquet", schema=schema,
            description=DESCRIPTIONS[table],
        )
    return names
