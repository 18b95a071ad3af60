"""Order and catalog reports over current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import records as rec
from orderflow.operators import asof, changelog, drift, lookup, pricing, reports
from orderflow.plans.current import (LATEST_CUSTOMERS_SQL, LATEST_ORDERS_SQL, LATEST_PRODUCTS_SQL,
                                     LATEST_SELLERS_SQL, ORDER_LINES_SQL, ORDER_TOTALS_SQL, latest)
from orderflow.sources.tables import Tables
from orderflow.sources.topics import RECORD_ID, distinct_records
from orderflow.storage import run_dir


def _totals(t: Tables) -> DataFrame:
    return pricing.order_totals(latest(t, "orders"), latest(t, "products"))


def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced current orders and their total per customer."""
    return reports.customer_spend(_totals(Tables(spark, base_dir)))


def seller_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, orders and revenue per seller over priced current orders."""
    t = Tables(spark, base_dir)
    # Stored, as the search for frequently listed products reads the orders too.
    path = run_dir(spark, "current-orders")
    latest(t, "orders").select("key", *pricing.ORDER_FIELDS).write.parquet(path)
    orders, products = spark.read.parquet(path), latest(t, "products")
    hot = lookup.frequent_keys(pricing.order_lines(orders), F.col("product_id").cast("string"))
    return reports.seller_revenue(pricing.order_totals(orders, products, hot), products, hot)


def product_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each product is listed in current orders."""
    t = Tables(spark, base_dir)
    return reports.product_demand(pricing.order_lines(latest(t, "orders")))


def daily_order_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced current orders and revenue per UTC day of creation."""
    return reports.daily_order_revenue(_totals(Tables(spark, base_dir)))


def order_total_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of current order totals."""
    return reports.order_total_percentiles(_totals(Tables(spark, base_dir)))


def order_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders per status."""
    return reports.order_status_counts(latest(Tables(spark, base_dir), "orders"))


def seller_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seller's current products, their count and total stock."""
    return reports.seller_catalog(latest(Tables(spark, base_dir), "products"))


def dangling_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-to-customer, order-to-product and product-to-seller references that point at nothing."""
    t = Tables(spark, base_dir)
    return reports.dangling_references(latest(t, "orders"), latest(t, "customers"), latest(t, "products"),
                                       latest(t, "sellers"))


def duplicate_entity_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer or seller keys that carry the same normalized details."""
    t = Tables(spark, base_dir)
    return reports.duplicate_entity_details({
        "customers": (latest(t, "customers"), ["customer_name", "customer_email", "customer_address"]),
        "sellers": (latest(t, "sellers"), ["seller_name", "seller_company", "seller_email", "seller_address"]),
    })


def stale_products(spark: SparkSession, base_dir: str, max_age_days: int = 30) -> DataFrame:
    """Current products unchanged for more than ``max_age_days`` before the product log's newest record."""
    t = Tables(spark, base_dir)
    return reports.stale_products(latest(t, "products"), t.log("products"), max_age_days)


def priced_order_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-sent orders whose total moved although their items did not, as product prices changed."""
    t = Tables(spark, base_dir)
    orders = _history(t, "orders", ["customer_id", "items_ordered"])
    return drift.order_drift(drift.totals_at_event_time(orders, _history(t, "products", ["product_cost"])))


def _history(t: Tables, topic: str, fields: list[str]) -> DataFrame:
    """A topic's usable records with some of their fields."""
    decoded = changelog.usable_records(t.log(topic), t.registry, topic).select(
        *RECORD_ID, "timestamp", "key", F.col("value").isNull().alias("tombstone"),
        *rec.decoded_fields(t.registry.latest(topic))).select(*RECORD_ID, "timestamp", "key", "tombstone", *fields)
    # Checked once and stored: the ordered scans read their input several times.
    path = run_dir(t.spark, f"history-{topic}")
    distinct_records(decoded).write.parquet(path)
    return t.spark.read.parquet(path)


def sales_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered item with customer, product and seller details as they stood when the order was placed."""
    t = Tables(spark, base_dir)
    return asof.sales_facts(latest(t, "orders"), _history(t, "products", ["product_name", "product_cost", "seller_id"]),
                            _history(t, "customers", ["customer_address"]), _history(t, "sellers", ["seller_company"]))


def stock_shortfalls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose stock cannot cover the current orders not yet sent out."""
    t = Tables(spark, base_dir)
    return reports.stock_shortfalls(latest(t, "orders"), latest(t, "products"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that are ordered together, and how much more often than chance."""
    return reports.products_bought_together(latest(Tables(spark, base_dir), "orders"))


def shippable_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waiting orders that current stock can serve in full, first come, first served."""
    t = Tables(spark, base_dir)
    return reports.shippable_orders(latest(t, "orders"), latest(t, "products"))


# Equivalent SQL (DuckDB) over the tables registered as views under their names.
ORDER_STATUS_COUNTS_SQL = f"""
    SELECT order_status, count(*) AS orders FROM ({LATEST_ORDERS_SQL}) GROUP BY order_status
"""

SELLER_CATALOG_SQL = f"""
    SELECT seller_id, count(*) AS products, list_sort(list(key)) AS product_keys,
           CAST(sum(product_quantity) AS BIGINT) AS stock
    FROM ({LATEST_PRODUCTS_SQL}) GROUP BY seller_id
"""

CUSTOMER_SPEND_SQL = f"""
    SELECT customer_id, count(*) AS orders, CAST(sum(total) AS DECIMAL(18, 2)) AS spend
    FROM ({ORDER_TOTALS_SQL}) GROUP BY customer_id
"""

DAILY_ORDER_REVENUE_SQL = f"""
    WITH totals AS ({ORDER_TOTALS_SQL}),
    timed AS (
        SELECT total, TRY_CAST(create_time AS BIGINT) AS ms FROM totals
        WHERE regexp_full_match(create_time, '[0-9]+'))
    SELECT CAST(DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS DATE) AS day,
           count(*) AS orders, CAST(sum(total) AS DECIMAL(18, 2)) AS revenue
    FROM timed WHERE ms BETWEEN -62135596800000 AND 253402300799999
    GROUP BY day
"""

PRODUCT_DEMAND_SQL = f"""
    SELECT product_id, count(*) AS units, count(DISTINCT key) AS orders FROM ({ORDER_LINES_SQL}) GROUP BY product_id
"""

DANGLING_REFERENCES_SQL = f"""
    WITH orders AS ({LATEST_ORDERS_SQL}), customers AS ({LATEST_CUSTOMERS_SQL}),
    products AS ({LATEST_PRODUCTS_SQL}), sellers AS ({LATEST_SELLERS_SQL}), lines AS ({ORDER_LINES_SQL})
    SELECT 'order_customer' AS relation, o.key AS source_key, o.customer_id AS ref FROM orders o
        WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.key = o.customer_id)
    UNION ALL
    SELECT DISTINCT 'order_product', l.key, CAST(l.product_id AS VARCHAR) FROM lines l
        WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.key = CAST(l.product_id AS VARCHAR))
    UNION ALL
    SELECT 'product_seller', p.key, p.seller_id FROM products p
        WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.key = p.seller_id)
"""

SELLER_REVENUE_SQL = f"""
    WITH totals AS ({ORDER_TOTALS_SQL}), lines AS ({ORDER_LINES_SQL}), products AS ({LATEST_PRODUCTS_SQL})
    SELECT p.seller_id, count(*) AS items, count(DISTINCT l.key) AS orders,
           CAST(sum(TRY_CAST(substr(p.product_cost, 2) AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS revenue
    FROM lines l
    JOIN totals t ON t.key = l.key
    JOIN products p ON p.key = CAST(l.product_id AS VARCHAR)
    GROUP BY p.seller_id
"""

STOCK_SHORTFALLS_SQL = f"""
    WITH products AS ({LATEST_PRODUCTS_SQL}), lines AS ({ORDER_LINES_SQL}),
    waiting AS (SELECT key FROM ({LATEST_ORDERS_SQL}) WHERE order_status IN ('SUBMITTED', 'PROCESSED')),
    needs AS (
        SELECT product_id, count(*) AS needed, count(DISTINCT l.key) AS orders
        FROM lines l JOIN waiting w ON w.key = l.key GROUP BY product_id)
    SELECT n.product_id, p.product_name, p.seller_id, p.product_quantity AS stock, n.needed, n.orders,
           n.needed - p.product_quantity AS missing
    FROM needs n JOIN products p ON p.key = CAST(n.product_id AS VARCHAR)
    WHERE n.needed > p.product_quantity
"""

STALE_PRODUCTS_SQL = f"""
    WITH products AS ({LATEST_PRODUCTS_SQL}),
    newest AS (SELECT max("timestamp") AS now FROM product_log),
    aged AS (
        SELECT p.*, CAST(floor((epoch_us(n.now) - epoch_us(p.updated_at)) / 1000) AS BIGINT) AS age_ms
        FROM products p, newest n)
    SELECT seller_id, key, product_name, updated_at, round(age_ms / 86400000.0, 3) AS age_days
    FROM aged WHERE age_ms > CAST(30 AS BIGINT) * 86400000
"""
