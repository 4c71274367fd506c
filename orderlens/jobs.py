"""Runnable jobs: each takes a session and the folder holding the raw tables as
``<table>.parquet`` and returns the job's result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; each builds its relations from the raw
tables through the staging layer, so every result is computed over the whole tables.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import exports, layers, views
from orderlens.streaming import incremental as streams
from orderlens.session import checkpointed, ensure_checkpoint_dir, scratch_path
from orderlens.sources import ingest as _ingest
from orderlens.operators import approx, behaviour, marts, metrics, models, payments, products, quality, timeseries
from orderlens.operators.staging import Staging, apply_category_overrides as _apply_overrides, category_reports
from orderlens.sources.tables import RawTables

# Day the customer summary counts recency and tenure to, so reruns give the same figures; the
# exported order period ends the day before.
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def staging(spark: SparkSession, data_dir: str) -> Staging:
    return Staging(RawTables.load(spark, data_dir))


# Staging -------------------------------------------------------------------------------------

def dim_products(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).dim_products


def payments_captured(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).payments_captured


def valid_orders(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).valid_orders


def order_gross_revenue(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).order_gross_revenue


def order_refunds(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).order_refunds


def first_valid_order(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).first_valid_order


def canceled_orders_by_customer(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).canceled_orders_by_customer


def payment_methods_by_order(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).payment_methods_by_order


def order_ledger(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).order_ledger


def category_lines(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).category_lines


def apply_category_overrides(spark, data_dir) -> DataFrame:
    raw = RawTables.load(spark, data_dir)
    return _apply_overrides(raw.products, raw.category_overrides())


def reports_with_category_overrides(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return category_reports(stg.lines_with_category(_apply_overrides(stg.raw.products, stg.raw.category_overrides())))


# Business questions ----------------------------------------------------------------------------

def net_revenue_by_month(spark, data_dir) -> DataFrame:
    return metrics.net_revenue_by_month(staging(spark, data_dir).order_ledger)


def new_customers_by_month(spark, data_dir) -> DataFrame:
    return metrics.new_customers_by_month(staging(spark, data_dir).first_valid_order)


def gross_revenue_by_category(spark, data_dir) -> DataFrame:
    return metrics.gross_revenue_by_category(staging(spark, data_dir).category_lines)


def avg_ticket(spark, data_dir) -> DataFrame:
    return metrics.avg_ticket(staging(spark, data_dir).order_gross_revenue)


def report_totals(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return metrics.report_totals(
        metrics.net_revenue_by_month(stg.order_ledger), metrics.new_customers_by_month(stg.first_valid_order)
    )


def category_share(spark, data_dir) -> DataFrame:
    return metrics.category_share(metrics.gross_revenue_by_category(staging(spark, data_dir).category_lines))


def refund_ratio_by_month(spark, data_dir) -> DataFrame:
    return metrics.refund_ratio_by_month(metrics.net_revenue_by_month(staging(spark, data_dir).order_ledger))


def customer_conversion(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return metrics.customer_conversion(stg.raw.customers, stg.first_valid_order)


def order_value_range(spark, data_dir) -> DataFrame:
    return metrics.order_value_range(staging(spark, data_dir).order_gross_revenue)


def category_breadth(spark, data_dir) -> DataFrame:
    return metrics.category_breadth(staging(spark, data_dir).category_lines)


# Data quality ----------------------------------------------------------------------------------

def dq_duplicate_payments(spark, data_dir) -> DataFrame:
    return quality.dq_duplicate_payments(staging(spark, data_dir))


def dq_mixed_payment_status(spark, data_dir) -> DataFrame:
    return quality.dq_mixed_payment_status(staging(spark, data_dir))


def dq_products_no_category(spark, data_dir) -> DataFrame:
    return quality.dq_products_no_category(staging(spark, data_dir))


def dq_price_divergence(spark, data_dir) -> DataFrame:
    return quality.dq_price_divergence(staging(spark, data_dir))


def dq_canceled_with_capture(spark, data_dir) -> DataFrame:
    return quality.dq_canceled_with_capture(staging(spark, data_dir))


def dq_refunds_on_canceled(spark, data_dir) -> DataFrame:
    return quality.dq_refunds_on_canceled(staging(spark, data_dir))


def dq_summary(spark, data_dir) -> DataFrame:
    return quality.dq_summary(staging(spark, data_dir))


def dq_required_columns(spark, data_dir) -> DataFrame:
    return quality.dq_required_columns(RawTables.load(spark, data_dir))


def dq_orphan_references(spark, data_dir) -> DataFrame:
    return quality.dq_orphan_references(RawTables.load(spark, data_dir))


def dq_refund_exceeds_gross(spark, data_dir) -> DataFrame:
    return quality.dq_refund_exceeds_gross(staging(spark, data_dir).order_ledger)


# Marts -----------------------------------------------------------------------------------------

def daily_revenue(spark, data_dir) -> DataFrame:
    return marts.daily_revenue(staging(spark, data_dir).order_ledger)


def monthly_revenue(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return marts.monthly_revenue(stg.order_ledger, stg.category_lines)


def customer_orders_summary(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return marts.customer_orders_summary(staging(spark, data_dir), as_of)


def fact_orders(spark, data_dir) -> DataFrame:
    return marts.fact_orders(staging(spark, data_dir))


def top_category_by_month(spark, data_dir) -> DataFrame:
    return marts.top_category_by_month(staging(spark, data_dir).category_lines)


def favorite_category_by_customer(spark, data_dir) -> DataFrame:
    return marts.favorite_category_by_customer(staging(spark, data_dir).category_lines)


def favorite_payment_method_by_customer(spark, data_dir) -> DataFrame:
    return marts.favorite_payment_method_by_customer(staging(spark, data_dir))


def primary_category_by_order(spark, data_dir) -> DataFrame:
    return staging(spark, data_dir).primary_category_by_order


# Time series -----------------------------------------------------------------------------------

def weekly_revenue(spark, data_dir) -> DataFrame:
    return timeseries.weekly_revenue(staging(spark, data_dir).order_ledger)


def running_net_revenue(spark, data_dir) -> DataFrame:
    return timeseries.running_net_revenue(marts.daily_revenue(staging(spark, data_dir).order_ledger))


def rolling_7_day_revenue(spark, data_dir) -> DataFrame:
    return timeseries.rolling_7_day_revenue(marts.daily_revenue(staging(spark, data_dir).order_ledger))


def days_between_orders(spark, data_dir) -> DataFrame:
    return timeseries.days_between_orders(staging(spark, data_dir).valid_orders)


def daily_revenue_anomalies(spark, data_dir, threshold_pct: int | float = 50) -> DataFrame:
    return timeseries.daily_revenue_anomalies(marts.daily_revenue(staging(spark, data_dir).order_ledger), threshold_pct)


def late_refund_restatements(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return timeseries.late_refund_restatements(stg.raw.distinct("raw_refunds"), stg.order_ledger)


def median_ticket_by_month(spark, data_dir) -> DataFrame:
    return timeseries.median_ticket_by_month(staging(spark, data_dir).order_ledger)


# Customers -------------------------------------------------------------------------------------

def customer_lifetime_value_by_cohort(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return behaviour.customer_lifetime_value_by_cohort(stg.valid_orders, stg.first_valid_order, stg.order_ledger)


def cohort_retention(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return behaviour.cohort_retention(stg.valid_orders, stg.first_valid_order)


def repeat_purchase_rate_by_month(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return behaviour.repeat_purchase_rate_by_month(stg.valid_orders, stg.first_valid_order)


def revenue_by_country_month(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return behaviour.revenue_by_country_month(stg.order_ledger, stg.customer_country)


def country_category_revenue(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return behaviour.country_category_revenue(stg.category_lines, stg.customer_country)


def new_vs_returning_revenue_by_month(spark, data_dir) -> DataFrame:
    return behaviour.new_vs_returning_revenue_by_month(staging(spark, data_dir).order_ledger)


def rfm_quintile_scores(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return behaviour.rfm_quintile_scores(marts.customer_orders_summary(staging(spark, data_dir), as_of))


# Payments --------------------------------------------------------------------------------------

def payment_method_mix_by_month(spark, data_dir) -> DataFrame:
    return payments.payment_method_mix_by_month(staging(spark, data_dir))


def reconcile_captured_vs_gross(spark, data_dir) -> DataFrame:
    return payments.reconcile_captured_vs_gross(staging(spark, data_dir).order_ledger)


def settle_canceled_orders(spark, data_dir) -> DataFrame:
    return payments.settle_canceled_orders(staging(spark, data_dir))


def captured_without_duplicates(spark, data_dir) -> DataFrame:
    return payments.captured_without_duplicates(staging(spark, data_dir))


def cancel_rate_by_month(spark, data_dir) -> DataFrame:
    return payments.cancel_rate_by_month(staging(spark, data_dir))


# Products --------------------------------------------------------------------------------------

def discount_by_item(spark, data_dir) -> DataFrame:
    return products.discount_by_item(staging(spark, data_dir))


def refund_rate_by_category(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return products.refund_rate_by_category(stg.category_lines, stg.order_ledger)


def top_products_by_category(spark, data_dir) -> DataFrame:
    return products.top_products_by_category(staging(spark, data_dir).category_lines)


def product_daily_revenue(spark, data_dir) -> DataFrame:
    return products.product_daily_revenue(staging(spark, data_dir))


def order_value_bands(spark, data_dir) -> DataFrame:
    return products.order_value_bands(staging(spark, data_dir).order_gross_revenue)


def basket_pairs(spark, data_dir, min_orders: int = 20) -> DataFrame:
    return products.basket_pairs(staging(spark, data_dir), min_orders=min_orders)


# Loading delivered files -------------------------------------------------------------------------

# The restartable ingest demonstration splits the pending deliveries into this many runs.
RESUME_RUNS = 3


def _stored(frame: DataFrame, target: str, table: str) -> DataFrame:
    """Store a job's result as the current version of a table and return what the table holds."""
    _ingest.store_tables(frame.sparkSession, target, {table: frame})
    return _ingest.current_raw_table(frame.sparkSession, target, table)


def quarantine_bad_lines(spark, data_dir, target: str | None = None) -> DataFrame:
    bad = _ingest.quarantine_bad_lines(RawTables.load(spark, data_dir).landing_rows())
    return _stored(bad, target or scratch_path(spark, "quarantine"), "quarantine")


def load_raw_tables(spark, data_dir, target: str | None = None) -> DataFrame:
    landing = RawTables.load(spark, data_dir).landing_rows()
    return _ingest.load_raw_tables(landing, target or scratch_path(spark, "raw-tables"))


def ingest_daily_files(spark, data_dir, target: str | None = None) -> DataFrame:
    raw = RawTables.load(spark, data_dir)
    store = _ingest.ingest_until_done(raw.landing_rows(), target or scratch_path(spark, "ingest"))
    _ingest.publish_ingested(store, raw)
    return store.report()


def resume_ingest_after_stop(spark, data_dir, target: str | None = None) -> DataFrame:
    """Ingest in bounded runs after a run that stopped before committing its batch."""
    raw = RawTables.load(spark, data_dir)
    landing = raw.landing_rows()
    target = target or scratch_path(spark, "ingest")
    deliveries = landing.select("source_file", "received_at").distinct().count()
    per_run = max(1, -(-deliveries // RESUME_RUNS))
    _ingest.ingest(landing, target, max_deliveries=per_run, stop_before_commit=True)
    store = _ingest.ingest_until_done(landing, target, max_deliveries=per_run)
    _ingest.publish_ingested(store, raw)
    return store.report()


def upsert_orders_from_files(spark, data_dir, target: str | None = None) -> DataFrame:
    raw = RawTables.load(spark, data_dir)
    delivered = _ingest.good_delivered(raw.landing_rows(), "orders")
    merged = _ingest.current_orders(raw.distinct("raw_orders"), delivered)
    return _stored(merged, target or scratch_path(spark, "orders"), "raw_orders")


def merge_catalogue_changes(spark, data_dir, target: str | None = None) -> DataFrame:
    """Store the merged catalogue and the bad product lines; return the catalogue."""
    raw = RawTables.load(spark, data_dir)
    landing = raw.product_landing_rows()
    catalogue = _ingest.current_catalogue(
        raw.products, _ingest.good_delivered(landing, "products"), raw.category_overrides(), raw.category_override_removals()
    )
    target = target or scratch_path(spark, "catalogue")
    bad = _ingest.quarantine_bad_lines(landing, ("products",))
    _ingest.store_tables(spark, target, {"catalogue": catalogue, "product_quarantine": bad})
    return _ingest.current_raw_table(spark, target, "catalogue")


def tables_after_deliveries(spark, data_dir, target: str) -> RawTables:
    """The six raw tables brought up to date with every delivery, as stored under ``target``."""
    raw = RawTables.load(spark, data_dir)
    catalogue = merge_catalogue_changes(spark, data_dir, os.path.join(target, "catalogue"))
    store = _ingest.ingest_until_done(raw.landing_rows(), os.path.join(target, "deliveries"))
    _ingest.publish_ingested(store, RawTables.from_frames(raw.by_name() | {"raw_products": catalogue}))
    return RawTables.from_frames({name: _ingest.current_raw_table(spark, store.path("tables"), name) for name in raw.by_name()})


def refresh_reports_from_deliveries(spark, data_dir, target: str | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bring all six raw tables up to date with every delivery, publish all reports over the stored
    tables and return the monthly revenue."""
    target = target or scratch_path(spark, "refresh")
    current = tables_after_deliveries(spark, data_dir, target)
    published = os.path.join(target, f"published-{uuid.uuid4().hex}")
    layers.publish_reporting_layers(current, published, as_of)
    return spark.table("monthly_revenue").orderBy("order_month")


def merge_customer_changes(spark, data_dir) -> DataFrame:
    raw = RawTables.load(spark, data_dir)
    return _ingest.customer_history(raw.customers, _ingest.good_delivered(raw.landing_rows(), "customers"))


# Layers ------------------------------------------------------------------------------------------

def publish_reporting_layers(spark, data_dir, folder: str | None = None,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    raw = RawTables.load(spark, data_dir)
    return layers.publish_reporting_layers(raw, folder or scratch_path(spark, "published"), as_of)


def export_reports_in_order(spark, data_dir, folder: str | None = None) -> DataFrame:
    """Write the reports that are read in order as CSV files; returns their numbered lines."""
    folder = folder or scratch_path(spark, "exports")
    stg = layers.shared_staging(RawTables.load(spark, data_dir), folder)
    return exports.export_reports_in_order(stg, folder)


def views_for_later_sessions(spark, data_dir, target: str | None = None, database: str | None = None,
                             as_of: dt.date | None = None) -> DataFrame:
    """Define the reports as lasting views, and count their rows in sessions that did not define them:
    over the raw tables, and again once these are replaced by the tables after all deliveries.

    The views stay in ``database`` (left out, a new one) as long as the session's catalog does.
    """
    target = target or scratch_path(spark, "views")
    database = database or f"reports_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    views.replace_stored_tables(spark, RawTables.load(spark, data_dir).by_name(), target, database)
    names = views.define_views(spark, database, as_of)

    def rows() -> dict[str, int]:
        later = spark.newSession()
        with ThreadPoolExecutor(layers.CONCURRENT_WRITES) as pool:
            return dict(zip(names, pool.map(lambda name: later.table(f"{database}.{name}").count(), names), strict=True))

    before = rows()
    current = tables_after_deliveries(spark, data_dir, os.path.join(target, "refresh"))
    views.replace_stored_tables(spark, current.by_name(), target, database)
    after = rows()
    return spark.createDataFrame([(n, before[n], after[n]) for n in names], "relation string, rows_before bigint, rows_after bigint")


def materialize_marts_by_month(spark, data_dir, folder: str | None = None) -> DataFrame:
    return layers.materialize_marts_by_month(RawTables.load(spark, data_dir), folder or scratch_path(spark, "marts"))


def deduplicate_raw_tables(spark, data_dir, folder: str | None = None) -> DataFrame:
    raw = RawTables.load(spark, data_dir)
    return layers.deduplicate_raw_tables(raw, folder or scratch_path(spark, "deduplicated"))


def tables_after_ingest(raw: RawTables, store: _ingest.IngestStore) -> RawTables:
    """The raw tables extended by the committed deliveries of an ingest store.

    Exact copies stay in the appended tables, since every report counts them once itself.
    """
    extended = {
        "raw_products": raw.products,
        "raw_customers": _ingest.ingested_table(store, raw.customers, "customers"),
        "raw_orders": _ingest.ingested_table(store, raw.orders, "orders"),
    }
    for entity in ("order_items", "payments", "refunds"):
        table, delivered = raw.raw(f"raw_{entity}"), store.records(entity)
        extended[f"raw_{entity}"] = table if delivered is None else _ingest.extended_table(table, delivered)
    return RawTables.from_frames(extended)


def touched_orders(store: _ingest.IngestStore) -> DataFrame:
    """Order ids that appear in committed delivered orders, lines, payments or refunds."""
    frames = [store.records(e) for e in ("orders", "order_items", "payments", "refunds")]
    ids = [f.select("order_id") for f in frames if f is not None]
    out = ids[0]
    for f in ids[1:]:
        out = out.unionByName(f)
    return out.distinct()


def incremental_mart_refresh(spark, data_dir, folder: str | None = None) -> DataFrame:
    """Build the month-partitioned marts, ingest the deliveries, then rewrite only the months
    that the delivered records can change."""
    ensure_checkpoint_dir(spark)
    folder = folder or scratch_path(spark, "marts")
    before = RawTables.load(spark, data_dir)
    before_stg = layers.shared_staging(before, os.path.join(folder, "_before"))
    layers.write_marts(before_stg, folder)
    store = _ingest.ingest_until_done(before.landing_rows(), os.path.join(folder, "_ingest"))
    after_stg = layers.shared_staging(tables_after_ingest(before, store), os.path.join(folder, "_after"))
    return layers.refresh_marts(before_stg, after_stg, touched_orders(store), folder)


# Streams -------------------------------------------------------------------------------------------

def stream_valid_orders(spark, data_dir, work: str | None = None) -> DataFrame:
    return streams.stream_valid_orders(spark, data_dir, work or scratch_path(spark, "stream-valid-orders"))


def stream_daily_revenue(spark, data_dir, work: str | None = None) -> DataFrame:
    return streams.stream_daily_revenue(spark, data_dir, work or scratch_path(spark, "stream-daily-revenue"))


def stream_duplicate_capture_alerts(spark, data_dir, work: str | None = None) -> DataFrame:
    return streams.stream_duplicate_capture_alerts(spark, data_dir, work or scratch_path(spark, "stream-alerts"))


def stream_uncategorized_product_alerts(spark, data_dir, work: str | None = None) -> DataFrame:
    return streams.stream_uncategorized_product_alerts(spark, data_dir, work or scratch_path(spark, "stream-product-alerts"))


def stream_landing_ingest(spark, data_dir, work: str | None = None) -> DataFrame:
    return streams.stream_landing_ingest(spark, data_dir, work or scratch_path(spark, "stream-landing"))


# Approximate reports ---------------------------------------------------------------------------

def approx_distinct_buyers_by_month(spark, data_dir) -> DataFrame:
    return approx.approx_distinct_buyers_by_month(staging(spark, data_dir).valid_orders)


def approx_order_value_quantiles(spark, data_dir) -> DataFrame:
    return approx.approx_order_value_quantiles(staging(spark, data_dir).order_ledger)


def approx_top_products(spark, data_dir) -> DataFrame:
    return approx.approx_top_products(products.ledger_lines(staging(spark, data_dir)))


# Models ----------------------------------------------------------------------------------------

def cluster_customers_rfm(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return models.cluster_customers_rfm(marts.customer_orders_summary(staging(spark, data_dir), as_of))


def forecast_monthly_net_revenue(spark, data_dir) -> DataFrame:
    return models.forecast_monthly_net_revenue(metrics.net_revenue_by_month(staging(spark, data_dir).order_ledger))


def predict_customer_churn(spark, data_dir, cutoff: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    return models.predict_customer_churn(staging(spark, data_dir).valid_orders, cutoff)


def predict_order_cancellation(spark, data_dir) -> DataFrame:
    return models.predict_order_cancellation(staging(spark, data_dir))


# Further reports ------------------------------------------------------------------------------------

def payment_failure_rate_by_method(spark, data_dir) -> DataFrame:
    return payments.payment_failure_rate_by_method(staging(spark, data_dir))


def refund_aging_by_month(spark, data_dir) -> DataFrame:
    stg = staging(spark, data_dir)
    return timeseries.refund_aging_by_month(stg.raw.distinct("raw_refunds"), stg.order_ledger)


def active_buyers_by_day(spark, data_dir) -> DataFrame:
    return behaviour.active_buyers_by_day(staging(spark, data_dir).valid_orders)


def net_revenue_by_category(spark, data_dir) -> DataFrame:
    return products.net_revenue_by_category(staging(spark, data_dir))


def explain_revenue_restatements(spark, data_dir) -> DataFrame:
    """Why merging the deliveries changes each month's net revenue."""
    raw = RawTables.load(spark, data_dir)
    landing = raw.landing_rows()
    merged = {
        f"raw_{entity}": _ingest.merged_table(raw.raw(f"raw_{entity}"), _ingest.good_delivered(landing, entity), entity)
        for entity in ("order_items", "payments", "refunds")
    }
    # Orders that no delivery names keep all their rows, so that the same one counts before and after.
    delivered = _ingest.good_delivered(landing, "orders")
    kept = raw.orders.join(delivered.select("order_id"), "order_id", "left_anti").select(*raw.orders.columns)
    merged["raw_orders"] = kept.unionByName(_ingest.current_orders(raw.orders.limit(0), delivered))
    after = Staging(RawTables.from_frames(raw.by_name() | merged))
    return timeseries.explain_revenue_restatements(Staging(raw).order_ledger, after.order_ledger, raw.orders)


def price_divergence_on_order_date(spark, data_dir) -> DataFrame:
    raw = RawTables.load(spark, data_dir)
    landing = raw.landing_rows()
    orders = _ingest.current_orders(raw.orders, _ingest.good_delivered(landing, "orders"))
    # Parsed once and kept: conditions pushed into the parsing would repeat it for every column.
    delivered = checkpointed(_ingest.good_delivered(landing, "order_items"))
    lines = _ingest.merged_table(raw.order_items, delivered, "order_items")
    periods = products.list_price_periods(raw.products, _ingest.good_delivered(raw.product_landing_rows(), "products"))
    return products.price_divergence_on_order_date(orders, lines, periods)
