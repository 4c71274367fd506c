"""The raw tables as one bundle of lazy DataFrames.

Exports repeat some rows exactly. Every report counts such copies once, so the bundle offers each
table both as stored (``raw``) and with exact copies removed (``distinct``). Removing copies is a
grouping on all columns: Spark aggregates partially on each map task first, so even a row copied
millions of times leaves at most one copy per task before the shuffle.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.schemas import CATEGORY_OVERRIDE_REMOVALS, CATEGORY_OVERRIDES, LANDING_ROWS, RAW_SCHEMAS

RAW_TABLES = tuple(RAW_SCHEMAS)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in declared order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema (no schema inference pass)."""
    return conform(spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet")), schema)


def by_order(frame: DataFrame, buckets: int | None = None) -> DataFrame:
    """The rows of ``frame`` with all rows of an order in one of ``buckets`` partitions, by default as many as
    a shuffle has."""
    return frame.repartition(buckets or shuffle_partitions(frame.sparkSession), "order_id")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored_by_order(frame: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Write ``frame`` at ``path`` in buckets of ``order_id`` and return what was written.

    Joins and groupings by order read such a table without a shuffle. ``frame`` must come from ``by_order``, or
    be derived per order from stored tables; else each task writes a file for every bucket. Only the catalog
    can describe buckets to Spark, so there is an entry until the table is read. The files stay.
    """
    spark = frame.sparkSession
    name = f"by_order_{uuid.uuid4().hex}"
    writer = frame.write.format("parquet").option("path", path).option("compression", "zstd")
    writer.bucketBy(buckets or shuffle_partitions(spark), "order_id").sortBy("order_id").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


@dataclass
class RawTables:
    """The six raw tables, plus the optional category fixes and landing lines."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame
    refunds: DataFrame
    spark: SparkSession | None = None
    folder: str | None = None
    _distinct: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RawTables":
        """Read the raw tables stored as ``<folder>/<table>.parquet``."""
        frames = {name: read_table(spark, folder, name, schema) for name, schema in RAW_SCHEMAS.items()}
        return cls(
            customers=frames["raw_customers"],
            products=frames["raw_products"],
            orders=frames["raw_orders"],
            order_items=frames["raw_order_items"],
            payments=frames["raw_payments"],
            refunds=frames["raw_refunds"],
            spark=spark,
            folder=folder,
        )

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> "RawTables":
        """Build a bundle from DataFrames keyed by raw table name."""
        conformed = {name: conform(frames[name], schema) for name, schema in RAW_SCHEMAS.items()}
        any_frame = next(iter(conformed.values()))
        return cls(
            customers=conformed["raw_customers"],
            products=conformed["raw_products"],
            orders=conformed["raw_orders"],
            order_items=conformed["raw_order_items"],
            payments=conformed["raw_payments"],
            refunds=conformed["raw_refunds"],
            spark=any_frame.sparkSession,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "RawTables":
        """Read the raw tables from the catalog by name."""
        return cls.from_frames({name: spark.table(f"{database}.{name}" if database else name) for name in RAW_SCHEMAS})

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "raw_customers": self.customers,
            "raw_products": self.products,
            "raw_orders": self.orders,
            "raw_order_items": self.order_items,
            "raw_payments": self.payments,
            "raw_refunds": self.refunds,
        }

    def raw(self, name: str) -> DataFrame:
        return self.by_name()[name]

    def distinct(self, name: str) -> DataFrame:
        """The table with exact repeated rows counted once; the same object on every call, so a
        plan that uses it twice shares one exchange."""
        if name not in self._distinct:
            self._distinct[name] = self.raw(name).distinct()
        return self._distinct[name]

    def stored_by_order(self, folder: str) -> "RawTables":
        """These tables with those of orders written under ``folder`` in buckets by order, exact copies once.

        Every later join or grouping by order then reads them without another shuffle.
        """
        names = [name for name, schema in RAW_SCHEMAS.items() if "order_id" in schema.names]
        with ThreadPoolExecutor(len(names)) as pool:
            stored = dict(zip(names, pool.map(
                lambda name: stored_by_order(by_order(self.raw(name)).distinct(), os.path.join(folder, name)), names), strict=True))
        tables = RawTables.from_frames(self.by_name() | stored)
        tables._distinct.update({name: tables.raw(name) for name in names})
        return tables

    def category_overrides(self) -> DataFrame:
        return read_table(self._session(), self._folder(), "category_overrides", CATEGORY_OVERRIDES)

    def category_override_removals(self) -> DataFrame:
        return read_table(self._session(), self._folder(), "category_override_removals", CATEGORY_OVERRIDE_REMOVALS)

    def product_landing_rows(self) -> DataFrame:
        return read_table(self._session(), self._folder(), "product_landing_rows", LANDING_ROWS)

    def landing_rows(self) -> DataFrame:
        return read_table(self._session(), self._folder(), "landing_rows", LANDING_ROWS)

    def _session(self) -> SparkSession:
        if self.spark is None:
            raise ValueError("bundle has no session")
        return self.spark

    def _folder(self) -> str:
        if self.folder is None:
            raise ValueError("bundle was not loaded from a folder")
        return self.folder
