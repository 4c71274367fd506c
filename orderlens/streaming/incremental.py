"""Structured Streaming jobs that keep results current while raw rows arrive in any order.

Common shape: the raw tables are read as unbounded streams; exact copies are dropped by a
streaming ``dropDuplicates`` (its state is spread over the state store by row, so copies that
arrive far apart still count once); an update-mode aggregation keeps one state row per key; and a
``foreachBatch`` sink writes each micro-batch's changed keys under the batch id. A replayed batch
overwrites its own folder, and the checkpoint restores state and offsets, so a restart neither
loses nor double-counts rows. The current result is the latest state of every key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlens.functions.expressions import CAPTURED, is_blank, money, month_key, zero_money
from orderlens.operators.staging import is_valid_status
from orderlens.session import STATE_STORE
from orderlens.sources import ingest as batch_ingest
from orderlens.sources.landing import good_records, parse_entity, records_of
from orderlens.sources.schemas import LANDING_ROWS, RAW_SCHEMAS
from orderlens.sources.tables import RawTables, read_table


def table_stream(spark: SparkSession, folder: str, table: str, schema=None) -> DataFrame:
    """A raw table read as a stream: ``<folder>/<table>.parquet`` and every later arrival named
    ``<folder>/<table>-<suffix>.parquet``, each a single file or a folder of part files."""
    return (spark.readStream.schema(schema or RAW_SCHEMAS[table])
            .parquet(os.path.join(folder, f"{{{table}.parquet,{table}-*.parquet}}")))


# Micro-batches after which a stream's written batches are merged into one table.
MERGE_EVERY = 25


class BatchSink:
    """foreachBatch sink writing each micro-batch under ``batch_id=<n>``; a replay overwrites.

    With ``merge``, which reduces the rows of several batches, every ``every``-th batch also stores what all
    batches so far amount to. Readers then need the last merged table and the batches after it only.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame] | None = None, every: int = MERGE_EVERY):
        self.path = path
        self.merge = merge
        self.every = every

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.batch_path(batch_id))
        if self.merge and (batch_id + 1) % self.every == 0:
            self.merged(df.sparkSession, batch_id).write.mode("overwrite").parquet(self.merged_path(batch_id))

    def batch_path(self, batch_id: int) -> str:
        return os.path.join(self.path, f"batch_id={batch_id}")

    def merged_path(self, batch_id: int) -> str:
        return os.path.join(f"{self.path}-merged", f"upto={batch_id}")

    def store(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return what was written, so that its state is computed once."""
        self.write(df, batch_id)
        return df.sparkSession.read.schema(df.schema).parquet(self.batch_path(batch_id))

    def merged(self, spark: SparkSession, last: int | None = None) -> DataFrame:
        """What all batches amount to. ``last`` is the newest batch, looked up when it is not given."""
        rows = spark.read.parquet(self.path)
        if last is None:
            last = rows.agg(F.max("batch_id")).first()[0] or 0
        # Batches come one after another: this table was complete before batch ``last`` began.
        before = last // self.every * self.every - 1
        if before >= 0:
            held = spark.read.parquet(self.merged_path(before)).withColumn("batch_id", F.lit(before))
            rows = rows.where(F.col("batch_id") > before).unionByName(held)
        return self.merge(rows)


def newest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merge batches by keeping the newest row of every key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, "batch_id")]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    return merge


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Run a streaming query over everything available now, then stop.

    Its state holds row keys and orders without bound, so it is kept in RocksDB on any session.
    """
    stream.sparkSession.conf.set(*STATE_STORE)
    query = (stream.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# Event streams ---------------------------------------------------------------------------------

EVENT_COLUMNS = {
    "order": ["customer_id", "order_date", "status", "canceled_at"],
    "payment": ["payment_id", "payment_date", "payment_method", "payment_status", "amount"],
    "item": ["order_item_id", "product_id", "quantity", "unit_price"],
    "refund": ["refund_id", "refund_date", "refund_amount", "reason"],
}
EVENT_TABLES = {"order": "raw_orders", "payment": "raw_payments", "item": "raw_order_items",
                "refund": "raw_refunds"}


def order_events(spark: SparkSession, folder: str, kinds: tuple[str, ...]) -> DataFrame:
    """The chosen raw tables as one stream of order events, exact copies counted once."""
    types = {}
    for kind in EVENT_COLUMNS:
        schema = RAW_SCHEMAS[EVENT_TABLES[kind]]
        for f in schema.fields:
            name = "refund_amount" if (kind == "refund" and f.name == "amount") else f.name
            types[name] = f.dataType
    all_columns = [c for kind in EVENT_COLUMNS for c in EVENT_COLUMNS[kind]]
    streams = []
    for kind in kinds:
        s = table_stream(spark, folder, EVENT_TABLES[kind])
        if kind == "refund":
            s = s.withColumnRenamed("amount", "refund_amount")
        streams.append(s.select(
            F.lit(kind).alias("kind"), "order_id",
            *[(F.col(c) if c in EVENT_COLUMNS[kind] else F.lit(None).cast(types[c])).alias(c) for c in all_columns],
        ))
    return reduce(DataFrame.unionByName, streams).dropDuplicates()


def order_state(events: DataFrame) -> DataFrame:
    """Per order: its live row and captures seen so far."""
    live = (F.col("kind") == "order") & is_valid_status("status")
    captured = (F.col("kind") == "payment") & (F.col("payment_status") == CAPTURED)
    return events.groupBy("order_id").agg(
        F.min(F.when(live, F.struct("customer_id", "order_date", "status"))).alias("o"),
        F.count_if(captured).alias("captures"),
        money(F.sum(F.when(captured, F.col("amount")))).alias("total_captured"),
    )


# Valid orders -------------------------------------------------------------------------------------

def valid_from_state(state: DataFrame) -> DataFrame:
    valid = state.where(F.col("o").isNotNull() & (F.col("captures") > 0))
    return valid.select(
        "order_id", "o.customer_id", "o.order_date", "o.status", month_key("o.order_date").alias("order_month"),
        "total_captured",
    )


def stream_valid_orders(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Keep valid orders current from order and payment streams; returns the current set."""
    sink = BatchSink(os.path.join(work, "order_state"), newest_by("order_id"))
    events = order_events(spark, folder, ("order", "payment"))
    run_until_caught_up(order_state(events), sink.write, os.path.join(work, "checkpoint"))
    return valid_from_state(sink.merged(spark))


# Daily revenue ------------------------------------------------------------------------------------

DAY_COLUMNS = ["order_date", "total_orders", "total_items_sold", "gross_revenue", "total_refunds",
               "net_revenue", "total_customers"]

# What an event can add to its order.
AMOUNTS = ["live", "captures", "lines", "items", "gross", "refunds"]


def order_amounts(events: DataFrame) -> DataFrame:
    """All amounts of each order so far, with the time of the micro-batch that brought them.

    ``now`` is the time of the present one; a replay keeps it.
    """
    item = F.col("kind") == "item"
    captured = (F.col("kind") == "payment") & (F.col("payment_status") == CAPTURED)
    live = (F.col("kind") == "order") & is_valid_status("status")
    amounts = events.where(live | item | captured | (F.col("kind") == "refund")).select(
        "order_id", F.current_timestamp().alias("arrived"),
        F.when(live, F.struct("customer_id", "order_date", "status")).alias("live"),
        F.when(captured, 1).alias("captures"),
        F.when(item, 1).alias("lines"),
        F.when(item, F.col("quantity")).alias("items"),
        money(F.when(item, F.col("quantity") * F.col("unit_price"))).alias("gross"),
        money("refund_amount").alias("refunds"),
    )
    return amounts.groupBy("order_id").agg(
        F.collect_list(F.struct("arrived", *AMOUNTS)).alias("amounts"), F.max("arrived").alias("now"))


def day_changes(orders: DataFrame) -> DataFrame:
    """What the orders of a micro-batch add to their days, after taking off what they added before."""
    amounts = orders.select("order_id", "now", F.inline("amounts"))
    signs = F.when(F.col("arrived") < F.col("now"), F.array(F.lit(1), F.lit(-1))).otherwise(F.array(F.lit(1)))
    totals = amounts.withColumn("sign", F.explode(signs)).groupBy("order_id", "sign").agg(
        # Of differing live rows the least one counts, whichever came first.
        F.min("live").alias("live"), *[F.sum(c).alias(c) for c in AMOUNTS[1:]])
    counted = totals.where("live is not null and captures > 0 and lines > 0")
    return added_up(counted.select(
        "live.order_date", "live.customer_id", F.col("sign").cast("long").alias("orders"),
        (F.col("sign") * F.col("items")).alias("items"),
        *[money(F.col("sign") * F.coalesce(F.col(c), zero_money())).alias(c) for c in ("gross", "refunds")],
    ))


def added_up(changes: DataFrame) -> DataFrame:
    """Changes of the same day and customer as one; those that cancel out are left out."""
    values = ["orders", "items", "gross", "refunds"]
    sums = [F.sum(c).cast(changes.schema[c].dataType).alias(c) for c in values]
    return changes.groupBy("order_date", "customer_id").agg(*sums).where("orders != 0 or items != 0 or gross != 0 or refunds != 0")


def days_from_changes(changes: DataFrame) -> DataFrame:
    """Daily measures from all changes, one row for every day that orders still count for."""
    return changes.groupBy("order_date").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("items").alias("total_items_sold"),
        money(F.sum("gross")).alias("gross_revenue"),
        money(F.sum("refunds")).alias("total_refunds"),
        money(F.sum(F.col("gross") - F.col("refunds"))).alias("net_revenue"),
        F.count_if(F.col("orders") > 0).alias("total_customers"),
    ).where("total_orders > 0").select(*DAY_COLUMNS)


def stream_daily_revenue(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Keep daily revenue current from order, line, payment and refund streams.

    The stream remembers the amounts of each order. When new ones arrive, the order's old values are
    taken off their day and the new ones added, so a micro-batch reads its own orders only. A replayed
    batch writes the same changes to the same place.
    """
    sink = BatchSink(os.path.join(work, "day_changes"), added_up)
    events = order_events(spark, folder, ("order", "payment", "item", "refund"))
    run_until_caught_up(order_amounts(events), lambda df, batch_id: sink.write(day_changes(df), batch_id),
                        os.path.join(work, "checkpoint"))
    return days_from_changes(sink.merged(spark))


# Duplicate capture alerts ---------------------------------------------------------------------

class DuplicateAlertSink:
    """Keeps occurrences per (order, amount) and raises each pair's alert once.

    A pair is alerted in the first batch where it reaches two distinct captured rows; alerts of
    earlier batches are checked before writing, so a replayed batch does not alert again.
    """

    def __init__(self, work: str):
        self.pairs = BatchSink(os.path.join(work, "pairs"), newest_by("order_id", "amount"))
        self.alerts = BatchSink(os.path.join(work, "alerts"))

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = self.pairs.store(updates, batch_id)
        flagged = updates.where(F.col("occurrences") > 1).select("order_id", "amount")
        try:
            earlier = spark.read.parquet(self.alerts.path).where(F.col("batch_id") < batch_id)
            flagged = flagged.join(earlier.select("order_id", "amount"), ["order_id", "amount"], "left_anti")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        self.alerts.write(flagged.withColumn("alerted_at", F.current_timestamp()), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        pairs = self.pairs.merged(spark)
        return pairs.where(F.col("occurrences") > 1).select("order_id", "amount", "occurrences")

    def alert_log(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.alerts.path)


def stream_duplicate_capture_alerts(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Alert as soon as an order gets the same amount captured twice; returns flagged pairs."""
    sink = DuplicateAlertSink(work)
    payments = table_stream(spark, folder, "raw_payments").dropDuplicates()
    pairs = payments.where(F.col("payment_status") == CAPTURED).groupBy("order_id", "amount").agg(
        F.count(F.lit(1)).alias("occurrences"))
    run_until_caught_up(pairs, sink, os.path.join(work, "checkpoint"))
    return sink.current(spark)


# Products without a category -----------------------------------------------------------------------

ALERT_COLUMNS = ["product_id", "product_name", "list_price", "source_file", "received_at"]


def first_record(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The first record of a key that was never seen before; nothing for a known key."""
    if state.exists:
        return
    order = ["received_at", "source_file", "line_number"]
    first = pd.concat([x.nsmallest(1, order[0], keep="all").sort_values(order).head(1) for x in frames])
    state.update((True,))
    yield first.sort_values(order).head(1)[ALERT_COLUMNS]


def stream_uncategorized_product_alerts(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Alert once for every new product that is delivered without a category; returns all alerts.

    New products are those that ``raw_products`` lacks. Deliveries come in order of arrival, so an alert
    shows the first such record. A delivery that is sent again brings no product that has no alert yet.
    """
    sink = BatchSink(os.path.join(work, "alerts"))
    products = parse_entity(records_of(table_stream(spark, folder, "product_landing_rows", LANDING_ROWS)), "products")
    known = read_table(spark, folder, "raw_products", RAW_SCHEMAS["raw_products"]).select("product_id").distinct()
    uncategorized = good_records(products, "products").where(is_blank("category")).join(known, "product_id", "left_anti")
    schema = ", ".join(f"{name} {uncategorized.schema[name].dataType.simpleString()}" for name in ALERT_COLUMNS)
    alerts = uncategorized.select(*ALERT_COLUMNS, "line_number").groupBy("product_id").applyInPandasWithState(
        first_record, schema, "alerted boolean", "update", GroupStateTimeout.NoTimeout)
    run_until_caught_up(alerts, sink.write, os.path.join(work, "checkpoint"))
    return spark.read.parquet(sink.path).select(*ALERT_COLUMNS)


# Landing ingest ------------------------------------------------------------------------------------

def stream_landing_ingest(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Ingest delivered lines as a stream: each micro-batch runs the restartable batch ingest,
    whose delivery log skips deliveries already committed by an earlier (replayed) batch. Then the
    parts of the stored raw tables that it touches are brought up to date."""
    target = os.path.join(work, "ingest")
    raw = RawTables.load(spark, folder)
    lines = table_stream(spark, folder, "landing_rows", LANDING_ROWS)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_ingest.ingest(batch, target)
            batch_ingest.publish_ingested(batch_ingest.IngestStore(spark, target), raw)
        finally:
            batch.unpersist()

    run_until_caught_up(lines, ingest_batch, os.path.join(work, "checkpoint"), mode="append")
    return batch_ingest.IngestStore(spark, target).report()

