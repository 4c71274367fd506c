"""Loading delivered CSV files into the raw tables.

Two ways in:

- ``load_raw_tables``: full refresh from the latest delivery of every file, all or nothing.
- ``ingest``: incremental and restartable. Each run takes the deliveries not yet recorded,
  quarantines bad lines, skips repeated deliveries and stores good records. A run writes its
  records and quarantine under a new batch id and then appends the batch's deliveries to the
  delivery log; the log append is the commit. Readers only see batches present in the log, so a
  run that stops half way leaves no visible effect and its deliveries are simply taken again.

Orders and customers are merged on read from the raw table plus the committed records (the last
record wins for orders; customers keep a history with validity ranges), so replaying the same
deliveries changes nothing.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.staging import apply_category_overrides
from orderlens.sources.landing import (
    DELIVERED_ENTITIES,
    bad_records,
    good_records,
    parse_entity,
    records_of,
    with_delivery_columns,
)
from orderlens.session import ensure_checkpoint_dir
from orderlens.sources.schemas import ENTITY_TABLES, RAW_SCHEMAS
from orderlens.sources.tables import RawTables, shuffle_partitions

DELIVERY = ["source_file", "received_at"]
# Parts of each stored table that deliveries change.
PARTS = 16
REPORT_COLUMNS = ["source_file", "received_at", "entity", "records", "good_records", "bad_records",
                  "repeated_delivery"]


# Deliveries ----------------------------------------------------------------------------------

def delivery_fingerprints(landing: DataFrame) -> DataFrame:
    """One row per delivery: entity, file date, record count and an order-free content fingerprint.

    The fingerprint is two independent 64-bit hash sums over (line number, line) plus the line
    count, so identical deliveries match without ever gathering a delivery's lines in one place.
    """
    h1 = F.xxhash64("line_number", "line").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("fingerprint"), "line", "line_number").cast("decimal(38,0)")
    return with_delivery_columns(landing).groupBy(*DELIVERY).agg(
        F.first("entity").alias("entity"),
        F.first("file_date").alias("file_date"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line_number") > 1).alias("records"),
        F.sum(h1).alias("fp1"),
        F.sum(h2).alias("fp2"),
    )


def mark_repeated(deliveries: DataFrame) -> DataFrame:
    """Flag deliveries whose identical content was received earlier for the same file."""
    content = ["source_file", "n_lines", "fp1", "fp2"]
    first = deliveries.groupBy(*content).agg(F.min("received_at").alias("_first"))
    return deliveries.join(first, content, "inner").withColumn(
        "repeated_delivery", F.col("received_at") > F.col("_first")
    ).drop("_first")


def parse_deliveries(
    landing: DataFrame, deliveries: DataFrame, entities: tuple[str, ...] = DELIVERED_ENTITIES
) -> dict[str, DataFrame]:
    """Parsed records of the non-repeated deliveries listed in ``deliveries``, per entity."""
    fresh = deliveries.where(~F.col("repeated_delivery")).select(*DELIVERY)
    records = records_of(landing).join(fresh, DELIVERY, "left_semi")
    return {entity: parse_entity(records, entity) for entity in entities}


def delivery_report(deliveries: DataFrame, parsed: dict[str, DataFrame]) -> DataFrame:
    """One row per delivery: records, good and bad records (0 when repeated), repeated flag."""
    counts = reduce(
        DataFrame.unionByName,
        [df.groupBy(*DELIVERY).agg(F.count_if(F.col("bad_reason").isNull()).alias("good_records"),
                                   F.count_if(F.col("bad_reason").isNotNull()).alias("bad_records"))
         for df in parsed.values()],
    )
    report = deliveries.join(counts, DELIVERY, "left")
    return report.select(
        *DELIVERY,
        "entity",
        F.col("records").cast("bigint").alias("records"),
        F.coalesce("good_records", F.lit(0)).cast("bigint").alias("good_records"),
        F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
        "repeated_delivery",
    )


def quarantine_bad_lines(landing: DataFrame, entities: tuple[str, ...] = DELIVERED_ENTITIES) -> DataFrame:
    """Bad records of every non-repeated delivery, with the first reason that applies."""
    deliveries = mark_repeated(delivery_fingerprints(landing))
    return bad_records(parse_deliveries(landing, deliveries, entities))


def daily_files_report(landing: DataFrame) -> DataFrame:
    """The delivery report of ingesting every delivery at once."""
    deliveries = mark_repeated(delivery_fingerprints(landing))
    return delivery_report(deliveries, parse_deliveries(landing, deliveries))


def good_delivered(landing: DataFrame, entity: str) -> DataFrame:
    """Good records of one entity from every non-repeated delivery."""
    deliveries = mark_repeated(delivery_fingerprints(landing))
    parsed = parse_entity(
        records_of(landing).join(deliveries.where(~F.col("repeated_delivery")).select(*DELIVERY), DELIVERY,
                                 "left_semi"),
        entity,
    )
    return good_records(parsed, entity)


# Merges --------------------------------------------------------------------------------------

def current_orders(raw_orders: DataFrame, delivered: DataFrame) -> DataFrame:
    """Current state of every order."""
    return latest_records(raw_orders, delivered, "raw_orders")


def current_catalogue(raw_products: DataFrame, delivered: DataFrame, overrides: DataFrame, removals: DataFrame) -> DataFrame:
    """Current state of every product, with the category that reports use and where it comes from.

    A manual fix counts unless a removal of its product has the same or a later time.
    """
    merged = latest_records(raw_products, delivered, "raw_products")
    removed = removals.groupBy("product_id").agg(F.max("removed_at").alias("removed_at"))
    in_force = overrides.join(removed, "product_id", "left").where(
        F.col("removed_at").isNull() | (F.col("removed_at") < F.col("updated_at"))
    )
    labels = apply_category_overrides(merged, in_force).select(
        "product_id", F.col("category").alias("report_category"), "category_source"
    )
    return merged.join(labels, "product_id", "inner")


def latest_records(raw: DataFrame, delivered: DataFrame, table: str) -> DataFrame:
    """One row for each value of the first column of ``table``: the last candidate wins.

    Candidates are the raw rows (first, in row order) and then delivered records ordered by file
    date, received_at and line number. ``max_by`` is an ordinary aggregate, so even a key with a
    very long history combines partially per task.
    """
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    known = raw.select(
        *cols, F.lit(0).alias("_src"), F.lit(None).cast("date").alias("file_date"),
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("line_number"),
    )
    files = delivered.select(*cols, F.lit(1).alias("_src"), "file_date", "received_at", "line_number")
    candidates = known.unionByName(files)
    rank = F.struct("_src", "file_date", "received_at", "line_number", *cols[1:])
    latest = candidates.groupBy(cols[0]).agg(F.max_by(F.struct(*cols[1:]), rank).alias("_o"))
    return latest.select(cols[0], *[F.col(f"_o.{c}").alias(c) for c in cols[1:]])


def customer_history(raw_customers: DataFrame, delivered: DataFrame) -> DataFrame:
    """Customer versions with validity ranges from the raw table and delivered changes.

    The raw row is the baseline (valid_from NULL; of differing rows the last by name, signup and
    country ascending with NULLs first). Per customer and file date the last delivered record
    counts; it opens a version when any attribute differs from the open one (NULL equals NULL).
    Each window partition holds one customer's file dates, bounded by the calendar.
    """
    attrs = ["customer_name", "signup_date", "country"]
    baseline = raw_customers.groupBy("customer_id").agg(F.max(F.struct(*attrs)).alias("_c")).select(
        "customer_id", *[F.col(f"_c.{a}").alias(a) for a in attrs], F.lit(None).cast("date").alias("valid_from")
    )
    per_day = delivered.groupBy("customer_id", "file_date").agg(
        F.max_by(F.struct(*attrs), F.struct("received_at", "line_number", "source_file")).alias("_c")
    ).select("customer_id", *[F.col(f"_c.{a}").alias(a) for a in attrs], F.col("file_date").alias("valid_from"))
    candidates = baseline.unionByName(per_day)
    ordered = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    same_as_prev = reduce(
        lambda a, b: a & b, [F.col(a).eqNullSafe(F.lag(a).over(ordered)) for a in attrs]
    )
    first = F.lag("customer_id").over(ordered).isNull()
    opened = candidates.withColumn("_opens", first | ~same_as_prev).where("_opens")
    versions = opened.withColumn("valid_to", F.lead("valid_from").over(ordered))
    return versions.select(
        "customer_id", *attrs, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


# Full refresh --------------------------------------------------------------------------------

def latest_deliveries(landing: DataFrame) -> DataFrame:
    """Lines of the latest delivery of every file: the stand-in files of a full refresh."""
    latest = landing.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    return landing.join(latest, DELIVERY, "left_semi")


def full_refresh_report(landing: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Per entity: files, records and bad records of the latest deliveries; plus parsed records."""
    files = latest_deliveries(landing)
    records = records_of(files)
    parsed = {entity: parse_entity(records, entity) for entity in DELIVERED_ENTITIES}
    counts = reduce(
        DataFrame.unionByName,
        [df.groupBy("entity").agg(F.count(F.lit(1)).alias("records"),
                                  F.count_if(F.col("bad_reason").isNotNull()).alias("bad_records"))
         for df in parsed.values()],
    )
    file_counts = with_delivery_columns(files).groupBy("entity").agg(
        F.countDistinct("source_file").alias("files")
    )
    report = file_counts.join(counts, "entity", "left").select(
        "entity",
        F.col("files").cast("bigint"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
    )
    return report, parsed


def load_raw_tables(landing: DataFrame, target: str) -> DataFrame:
    """Replace the raw tables from the latest delivery of every file, all together or none.

    Every file is parsed and checked first. Only when no file holds a bad record are the tables
    written, each to a new version folder; appending the version to ``<target>/_versions`` then
    publishes all tables at once. On failure nothing is written and the previous version stays
    current. Returns the per-entity report with the ``loaded`` flag.
    """
    report, parsed = full_refresh_report(landing)
    loaded = report.where(F.col("bad_records") > 0).limit(1).count() == 0
    if loaded:
        version = uuid.uuid4().hex
        spark = landing.sparkSession
        rows = []
        for entity, df in parsed.items():
            table = ENTITY_TABLES[entity]
            schema = RAW_SCHEMAS[table]
            path = os.path.join(target, table, f"version={version}")
            df.select(*[f.name for f in schema.fields]).distinct().write.mode("errorifexists").parquet(path)
            rows.append((version, table, path))
        publish_version(spark, target, rows)
    return report.withColumn("loaded", F.lit(loaded))


def store_tables(spark: SparkSession, target: str, frames: dict[str, DataFrame]) -> None:
    """Write each frame as a new version of its table under ``target``, then make all current together."""
    version = uuid.uuid4().hex
    tables = []
    for name, frame in frames.items():
        path = os.path.join(target, name, f"version={version}")
        frame.write.mode("errorifexists").parquet(path)
        tables.append((version, name, path))
    publish_version(spark, target, tables)


def publish_version(spark: SparkSession, target: str, tables: list[tuple[str, str, str]]) -> None:
    """Make written tables, as (version, table, path), current together.

    The entry is one file, which appears whole or not at all.
    """
    manifest = spark.createDataFrame(tables, "version string, table_name string, path string")
    manifest.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
        os.path.join(target, "_versions")
    )


def published_paths(spark: SparkSession, target: str) -> dict[str, list[str]]:
    """Where the current version of each table under ``target`` lies: one folder, or one for each part."""
    versions = spark.read.parquet(os.path.join(target, "_versions"))
    tables = versions.groupBy("table_name", "version", "published_at").agg(F.collect_list("path").alias("paths"))
    current = tables.groupBy("table_name").agg(F.max_by("paths", "published_at").alias("paths"))
    return {row.table_name: sorted(row.paths) for row in current.collect()}


def current_raw_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The most recently published version of a table."""
    paths = published_paths(spark, target).get(table)
    if paths is None:
        raise FileNotFoundError(f"no published version of {table} under {target}")
    return spark.read.parquet(*paths)


# Incremental ingest ---------------------------------------------------------------------------

class IngestStore:
    """Folder layout of the incremental ingest: delivery log, quarantine and good records."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def path(self, *parts: str) -> str:
        return os.path.join(self.target, *parts)

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(name))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def published(self) -> bool:
        """Whether tables were published from this store before."""
        return self._read(os.path.join("tables", "_versions")) is not None

    def log(self) -> DataFrame | None:
        """Committed deliveries (the commit record of every finished batch)."""
        return self._read("deliveries")

    def committed(self, name: str, batches: list[str] | None = None) -> DataFrame | None:
        """Rows of a batch-written table whose batch is committed, or those of some batches only."""
        df, log = self._read(name), self.log()
        if df is None or log is None:
            return None
        if batches is not None:
            df = df.where(F.col("batch_id").isin(batches))
        return df.join(log.select("batch_id").distinct(), "batch_id", "left_semi").drop("batch_id")

    def report(self) -> DataFrame:
        log = self.log()
        if log is None:
            raise FileNotFoundError(f"nothing ingested under {self.target}")
        return log.select(*REPORT_COLUMNS)

    def quarantine(self, batches: list[str] | None = None) -> DataFrame | None:
        """Committed bad records with their reason."""
        records = self.committed("records", batches)
        if records is None:
            return None
        return records.where(F.col("bad_reason").isNotNull()).select(
            "source_file", "received_at", "line_number", "entity", F.col("bad_reason").alias("reason"), "line")

    def records(self, entity: str, batches: list[str] | None = None) -> DataFrame | None:
        """Committed good records of one entity, typed, with their delivery coordinates."""
        records = self.committed("records", batches)
        if records is None:
            return None
        return good_records(records.where(F.col("entity") == entity), entity)


def pending_deliveries(landing: DataFrame, store: IngestStore, max_deliveries: int | None) -> DataFrame:
    """Deliveries not in the log, in received_at order, with the repeated flag; at most
    ``max_deliveries`` of them when given."""
    seen = store.log()
    # Logged deliveries are left out before any line is hashed. Files of entities that no table takes
    # stay pending instead of being logged without their lines.
    todo = landing.where(F.substring_index("source_file", " ", 1).isin(*DELIVERED_ENTITIES))
    if seen is not None:
        todo = todo.join(seen.select(*DELIVERY), DELIVERY, "left_anti")
    todo = delivery_fingerprints(todo)
    if max_deliveries is not None:
        todo = todo.orderBy("received_at", "source_file").limit(max_deliveries)
    known = todo if seen is None else todo.unionByName(
        seen.select(*todo.columns)
    )
    flagged = mark_repeated(known)
    return flagged.join(todo.select(*DELIVERY), DELIVERY, "left_semi")


def ingest(landing: DataFrame, target: str, max_deliveries: int | None = None,
           stop_before_commit: bool = False) -> int:
    """Process pending deliveries into ``target``; returns how many were committed.

    ``stop_before_commit`` writes the batch's records but not its log entry, which is what a run
    killed in the middle leaves behind.
    """
    spark = landing.sparkSession
    ensure_checkpoint_dir(spark)
    store = IngestStore(spark, target)
    batch = pending_deliveries(landing, store, max_deliveries).checkpoint(eager=True)
    n = batch.count()
    if n == 0:
        return 0
    batch_id = uuid.uuid4().hex
    parsed = parse_deliveries(landing, batch)
    stamp = F.lit(batch_id).alias("batch_id")
    # one wide table for every entity's records, good and bad, written in one job
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parsed.values())
    records.select("*", stamp).write.mode("append").partitionBy("entity").parquet(store.path("records"))
    if stop_before_commit:
        return 0
    log = delivery_report(batch, parsed).join(
        batch.select(*DELIVERY, "file_date", "n_lines", "fp1", "fp2"), DELIVERY, "inner"
    )
    # One file for the batch: it is committed whole or not at all.
    log.select("*", stamp).repartition(1).write.mode("append").parquet(store.path("deliveries"))
    return n


def ingest_until_done(landing: DataFrame, target: str, max_deliveries: int | None = None) -> IngestStore:
    """Run ``ingest`` until no delivery is pending (one run when ``max_deliveries`` is None)."""
    while ingest(landing, target, max_deliveries) > 0 and max_deliveries is not None:
        pass
    return IngestStore(landing.sparkSession, target)


def publish_ingested(store: IngestStore, raw: RawTables, parts: int = PARTS) -> None:
    """Bring the stored raw tables up to date with all committed deliveries, all tables together.

    Tables: the six raw tables with the deliveries merged in, ``customer_history`` and ``quarantine``. Each
    table that deliveries change lies in ``parts`` parts by the hash of its order or customer id. The first
    call builds them from ``raw``. Later calls read and write only the parts that new deliveries have
    records for; the other parts, and bad records stored before, stay where they are. Without new
    deliveries nothing is written. The number of parts is settled by the first call.
    """
    spark, target = store.spark, store.path("tables")
    log = store.log()
    batches = set() if log is None else {row.batch_id for row in log.select("batch_id").distinct().collect()}
    held = published_paths(spark, target) if store.published() else {}
    if held:
        merged = current_raw_table(spark, target, "merged_batches").collect()
        batches -= {row.batch_id for row in merged}
        parts = merged[0].parts
        if not batches:
            return
    new = sorted(batches)
    version = uuid.uuid4().hex
    tables = {"merged_batches": spark.createDataFrame([(x, parts) for x in new or [None]], "batch_id string, parts int").coalesce(1)}
    if log is not None:
        tables["quarantine"] = store.quarantine(new)
    if not held:
        tables["raw_products"] = raw.products
    paths = {}
    for name, frame in tables.items():
        path = os.path.join(target, name, f"version={version}")
        frame.write.mode("errorifexists").parquet(path)
        paths[name] = [*(held.get(name, []) if name != "raw_products" else []), path]
    for entity in DELIVERED_ENTITIES:
        paths |= _merge_parts(store, raw.raw(ENTITY_TABLES[entity]), entity, held, new, parts, version)
    publish_version(spark, target, [(version, name, path) for name, found in paths.items() for path in found])


def _merge_parts(
    store: IngestStore, raw: DataFrame, entity: str, held: dict[str, list[str]], new: list[str], parts: int, version: str
) -> dict[str, list[str]]:
    """Write the parts of an entity's tables that the batches ``new`` touch; returns the paths of all parts."""
    spark, table = store.spark, ENTITY_TABLES[entity]
    key = "customer_id" if entity == "customers" else "order_id"
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    delivered = store.records(entity)
    if held:
        # At most as many numbers as there are parts.
        touched = {row[0] for row in store.records(entity, new).select(part).distinct().collect()}
        if not touched:
            return {}
        delivered = delivered.where(part.isin(touched))
        # The first version of a customer's history is the row from before any delivery.
        source = "customer_history" if entity == "customers" else table
        before = [path for path in held[source] if _part_of(path) in touched]
        schema = spark.read.parquet(held[source][0]).schema
        raw = spark.read.schema(schema).parquet(*before) if before else spark.createDataFrame([], schema)
        if entity == "customers":
            raw = raw.where("valid_from is null").select(*[f.name for f in RAW_SCHEMAS[table].fields])
    paths = {}

    # Each part is dealt out to several tasks, so that a task's rows stay few however large the table is.
    slices = -(-shuffle_partitions(spark) // parts)

    def dealt(frame: DataFrame) -> DataFrame:
        frame = frame.withColumns({"part": part, "slice": F.pmod(F.hash(key), F.lit(slices))})
        return frame.repartition(parts * slices, "part", "slice")

    def write(name: str, frame: DataFrame) -> None:
        paths[name] = _write_parts(frame.drop("slice"), store.path("tables", name, f"version={version}"))

    if entity == "customers":
        columns = [f.name for f in RAW_SCHEMAS[table].fields]
        if delivered is None:
            delivered = raw.limit(0).selectExpr(
                "'' source_file", "timestamp'1970-01-01' received_at", "0L line_number", "date'1970-01-01' file_date", *columns)
        write("customer_history", dealt(customer_history(raw, delivered)))
        write(table, dealt(spark.read.parquet(*paths["customer_history"]).where("is_current").select(*columns)))
    elif entity == "orders" or delivered is None:
        write(table, dealt(merged_table(raw, delivered, entity)))
    else:
        # Copies are removed where the rows are written: one shuffle does for both.
        write(table, dealt(extended_table(raw, delivered)).distinct())
    return {
        name: [*(path for path in held.get(name, []) if _part_of(path) not in {_part_of(x) for x in found}), *found]
        for name, found in paths.items()
    }


def _part_of(path: str) -> int | None:
    """Number of the part that a folder holds; None for a table without parts."""
    name, _, number = os.path.basename(path).partition("=")
    return int(number) if name == "part" else None


def _write_parts(frame: DataFrame, path: str) -> list[str]:
    """Write a table with one folder for each value of ``part``; returns the folders. An empty table is one folder."""
    frame.write.mode("errorifexists").option("compression", "zstd").partitionBy("part").parquet(path)
    schema = frame.drop("part").schema.add("part", "integer")
    found = sorted(row.part for row in frame.sparkSession.read.schema(schema).parquet(path).select("part").distinct().collect())
    if not found:
        path = os.path.join(path, "empty")
        frame.drop("part").limit(0).write.parquet(path)
        return [path]
    return [os.path.join(path, f"part={number}") for number in found]


def ingested_table(store: IngestStore, raw: DataFrame, entity: str) -> DataFrame:
    """A raw table extended by all committed delivered records."""
    return merged_table(raw, store.records(entity), entity)


def extended_table(raw: DataFrame, delivered: DataFrame) -> DataFrame:
    """A raw table with the delivered records appended, copies included."""
    return raw.unionByName(delivered.select(*raw.columns))


def merged_table(raw: DataFrame, delivered: DataFrame | None, entity: str) -> DataFrame:
    """A raw table extended by delivered records: orders upserted, customers as their current versions,
    other entities appended with exact copies once."""
    cols = [f.name for f in RAW_SCHEMAS[ENTITY_TABLES[entity]].fields]
    if delivered is None:
        return raw
    if entity == "orders":
        return current_orders(raw, delivered)
    if entity == "customers":
        return customer_history(raw, delivered).where("is_current").select(*cols)
    return extended_table(raw, delivered).distinct()
