"""Current tables and order pricing over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import values
from orderflow.operators import changelog, pricing
from orderflow.plans.logs import CHECKED_LOGS_SQL
from orderflow.sources.tables import Tables


def latest(tables: Tables, topic: str) -> DataFrame:
    return changelog.latest_entities(tables.log(topic), tables.registry, topic)


def latest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current order table by message key."""
    return latest(Tables(spark, base_dir), "orders")


def latest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current product table by message key."""
    return latest(Tables(spark, base_dir), "products")


def latest_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customer table by message key."""
    return latest(Tables(spark, base_dir), "customers")


def latest_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current seller table by message key."""
    return latest(Tables(spark, base_dir), "sellers")


def latest_products_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current product table keyed by the id inside each record."""
    t = Tables(spark, base_dir)
    return changelog.latest_entities_by_id(t.log("products"), t.registry, "products")


def deleted_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the four topics whose current state is deleted."""
    t = Tables(spark, base_dir)
    out = None
    for topic in ("orders", "products", "customers", "sellers"):
        part = changelog.deleted_keys(t.log(topic), t.registry, topic)
        out = part if out is None else out.unionByName(part)
    return out


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders' item lists, one row per listed product."""
    t = Tables(spark, base_dir)
    return pricing.order_lines(latest(t, "orders"))


def normalize_product_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current product costs as decimals and back to canonical text."""
    products = latest(Tables(spark, base_dir), "products")
    cost = values.parse_money(F.col("product_cost"))
    return products.select("key", "product_cost", cost.alias("cost"),
                           values.format_money(cost).alias("cost_text"))


def normalize_order_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders' creation times as timestamps and back to epoch-millisecond text."""
    orders = latest(Tables(spark, base_dir), "orders")
    ts = values.parse_epoch_ms(F.col("create_time"))
    return orders.select("key", "create_time", ts.alias("create_ts"), values.format_epoch_ms(ts).alias("create_ms"))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total price of every current order that can be fully priced."""
    t = Tables(spark, base_dir)
    return pricing.order_totals(latest(t, "orders"), latest(t, "products"))


def unpriced_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders that cannot be priced, with the first reason and item."""
    t = Tables(spark, base_dir)
    return pricing.unpriced_orders(latest(t, "orders"), latest(t, "products"))


def price_by_fixed_product(spark: SparkSession, base_dir: str, fixed_key: str = "1000000") -> DataFrame:
    """Every current order priced with one fixed product's cost, as the service is written."""
    t = Tables(spark, base_dir)
    orders = latest(t, "orders").select("key", *pricing.ORDER_FIELDS)
    return pricing.price_by_fixed_product(orders, latest(t, "products"), fixed_key)


def price_single_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current one-item orders priced by the item list with brackets removed."""
    t = Tables(spark, base_dir)
    orders = latest(t, "orders").select("key", *pricing.ORDER_FIELDS)
    return pricing.price_single_item(orders, latest(t, "products"))


def enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current order line with its customer, product and seller."""
    t = Tables(spark, base_dir)
    return pricing.enrich_orders(latest(t, "orders"), latest(t, "customers"), latest(t, "products"),
                                 latest(t, "sellers"))


def _latest_sql(topic: str, fields: str) -> str:
    """Equivalent SQL (DuckDB) of a current table, over the checked logs."""
    return f"""
    WITH usable AS (
        SELECT * FROM ({CHECKED_LOGS_SQL}) WHERE topic = '{topic}' AND reason IS NULL),
    spread AS (SELECT key, count(DISTINCT "partition") = 1 AS single FROM usable GROUP BY key),
    ranked AS (
        SELECT u.*, row_number() OVER (
            PARTITION BY u.key
            ORDER BY CASE WHEN s.single THEN 0 ELSE epoch_us(u."timestamp") END DESC,
                     u."partition" DESC, u."offset" DESC) AS rn
        FROM usable u JOIN spread s USING (key))
    SELECT key, {fields}, "timestamp" AS updated_at
    FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""


LATEST_ORDERS_SQL = _latest_sql("orders", """
        CAST(json_extract(body, '$.id') AS INTEGER) AS id,
        coalesce(json_extract_string(body, '$.customer_id'), '00-000-0000') AS customer_id,
        coalesce(json_extract_string(body, '$.items_ordered'), '[]') AS items_ordered,
        coalesce(json_extract_string(body, '$.order_status'), 'UNKNOWN') AS order_status,
        coalesce(json_extract_string(body, '$.tracking_number'), 'N/A') AS tracking_number,
        json_extract_string(body, '$.create_time') AS create_time""")

LATEST_PRODUCTS_SQL = _latest_sql("products", """
        CAST(json_extract(body, '$.id') AS INTEGER) AS id,
        coalesce(json_extract_string(body, '$.product_name'), '') AS product_name,
        coalesce(json_extract_string(body, '$.product_cost'), '$0.00') AS product_cost,
        coalesce(CAST(json_extract(body, '$.product_quantity') AS INTEGER), 0) AS product_quantity,
        coalesce(json_extract_string(body, '$.seller_id'), '00-000-0000') AS seller_id""")

LATEST_CUSTOMERS_SQL = _latest_sql("customers", """
        json_extract_string(body, '$.id') AS id,
        coalesce(json_extract_string(body, '$.customer_name'), '') AS customer_name,
        coalesce(json_extract_string(body, '$.customer_email'), '') AS customer_email,
        coalesce(json_extract_string(body, '$.customer_address'), '') AS customer_address""")

LATEST_SELLERS_SQL = _latest_sql("sellers", """
        json_extract_string(body, '$.id') AS id,
        coalesce(json_extract_string(body, '$.seller_name'), '') AS seller_name,
        coalesce(json_extract_string(body, '$.seller_company'), '') AS seller_company,
        coalesce(json_extract_string(body, '$.seller_email'), '') AS seller_email,
        coalesce(json_extract_string(body, '$.seller_address'), '') AS seller_address""")

def _priced_sql(orders_sql: str, ids: list[str]) -> str:
    """Equivalent SQL (DuckDB): orders (or order events) priced as the sum of their listed products' costs."""
    id_cols = ", ".join(f"o.{c}" for c in (ids if "key" in ids else [*ids, "key"]))
    join = " AND ".join(f"s.{c} = o.{c}" for c in ids)
    line_ids = ", ".join(ids)
    return f"""
    WITH orders AS ({orders_sql}),
    products AS ({LATEST_PRODUCTS_SQL}),
    parsed AS (
        SELECT o.*,
               CASE WHEN regexp_full_match(items_ordered, '\\[( *[0-9]+ *(, *[0-9]+ *)*)?\\]') THEN
                   CASE WHEN regexp_replace(items_ordered, '[\\[\\] ]', '', 'g') = '' THEN []::HUGEINT[]
                        ELSE list_transform(string_split(regexp_replace(items_ordered, '[\\[\\] ]', '', 'g'), ','),
                                            lambda x: CAST(x AS HUGEINT)) END
               END AS items
        FROM orders o),
    listed AS (
        SELECT * FROM parsed
        WHERE items IS NOT NULL AND coalesce(list_max(items), 0) <= 2147483647),
    costs AS (
        SELECT key AS pkey,
               CASE WHEN regexp_full_match(product_cost, '\\$[0-9]+(\\.[0-9]{{1,2}})?')
                    THEN TRY_CAST(substr(product_cost, 2) AS DECIMAL(18, 2)) END AS cost
        FROM products),
    lines AS (SELECT {line_ids}, unnest(items) AS pid FROM listed),
    summed AS (
        SELECT {", ".join(f"l.{c}" for c in ids)}, bool_and(c.cost IS NOT NULL) AS all_priced, sum(c.cost) AS total
        FROM lines l LEFT JOIN costs c ON CAST(l.pid AS VARCHAR) = c.pkey
        GROUP BY {", ".join(f"l.{c}" for c in ids)})
    SELECT {id_cols}, o.id, o.customer_id, o.items_ordered, o.order_status, o.tracking_number, o.create_time,
           '$' || CAST(CAST(coalesce(s.total, 0) AS DECIMAL(18, 2)) AS VARCHAR) AS price,
           CAST(coalesce(s.total, 0) AS DECIMAL(18, 2)) AS total
    FROM listed o LEFT JOIN summed s ON {join}
    WHERE len(o.items) = 0 OR s.all_priced
"""


ORDER_TOTALS_SQL = _priced_sql(LATEST_ORDERS_SQL, ["key"])

NORMALIZE_PRODUCT_COSTS_SQL = f"""
    WITH products AS ({LATEST_PRODUCTS_SQL}),
    parsed AS (
        SELECT key, product_cost,
               CASE WHEN regexp_full_match(product_cost, '\\$[0-9]+(\\.[0-9]{{1,2}})?')
                    THEN TRY_CAST(substr(product_cost, 2) AS DECIMAL(18, 2)) END AS cost
        FROM products)
    SELECT key, product_cost, cost, '$' || CAST(cost AS VARCHAR) AS cost_text FROM parsed
"""

ORDER_LINES_SQL = f"""
    WITH orders AS ({LATEST_ORDERS_SQL}),
    parsed AS (
        SELECT key,
               CASE WHEN regexp_full_match(items_ordered, '\\[( *[0-9]+ *(, *[0-9]+ *)*)?\\]')
                         AND regexp_replace(items_ordered, '[\\[\\] ]', '', 'g') <> ''
                    THEN list_transform(string_split(regexp_replace(items_ordered, '[\\[\\] ]', '', 'g'), ','),
                                        lambda x: CAST(x AS HUGEINT)) END AS items
        FROM orders),
    fitting AS (SELECT * FROM parsed WHERE items IS NOT NULL AND list_max(items) <= 2147483647)
    SELECT key, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position,
           CAST(unnest(items) AS INTEGER) AS product_id
    FROM fitting
"""

PRICE_BY_FIXED_PRODUCT_SQL = f"""
    WITH orders AS ({LATEST_ORDERS_SQL}), products AS ({LATEST_PRODUCTS_SQL})
    SELECT o.key, o.id, o.customer_id, o.items_ordered, o.order_status, o.tracking_number, o.create_time,
           p.product_cost AS price
    FROM orders o JOIN products p ON p.key = '1000000'
"""

PRICE_SINGLE_ITEM_SQL = f"""
    WITH orders AS ({LATEST_ORDERS_SQL}), products AS ({LATEST_PRODUCTS_SQL})
    SELECT o.key, o.id, o.customer_id, o.items_ordered, o.order_status, o.tracking_number, o.create_time,
           p.product_cost AS price
    FROM orders o JOIN products p ON replace(replace(o.items_ordered, '[', ''), ']', '') = p.key
"""

DELETED_KEYS_SQL = f"""
    WITH usable AS (SELECT * FROM ({CHECKED_LOGS_SQL}) WHERE reason IS NULL),
    spread AS (
        SELECT topic, key, count(DISTINCT "partition") = 1 AS single, bool_or(value IS NOT NULL) AS had_value
        FROM usable GROUP BY topic, key),
    ranked AS (
        SELECT u.*, s.had_value, row_number() OVER (
            PARTITION BY u.topic, u.key
            ORDER BY CASE WHEN s.single THEN 0 ELSE epoch_us(u."timestamp") END DESC,
                     u."partition" DESC, u."offset" DESC) AS rn
        FROM usable u JOIN spread s USING (topic, key))
    SELECT topic, key, "timestamp" AS deleted_at, had_value FROM ranked WHERE rn = 1 AND value IS NULL
"""

def _unpriced_sql(orders_sql: str, ids: list[str]) -> str:
    """Equivalent SQL (DuckDB): orders (or order events) that cannot be priced, with reason and item."""
    id_list = ", ".join(ids)
    out_ids = ", ".join(f"o.{c}" for c in (ids if "key" in ids else [*ids, "key"]))
    join = " AND ".join(f"f.{c} = o.{c}" for c in ids)
    return f"""
    WITH orders AS ({orders_sql}),
    products AS ({LATEST_PRODUCTS_SQL}),
    parsed AS (
        SELECT *,
               CASE WHEN regexp_full_match(items_ordered, '\\[( *[0-9]+ *(, *[0-9]+ *)*)?\\]') THEN
                   CASE WHEN regexp_replace(items_ordered, '[\\[\\] ]', '', 'g') = '' THEN []::HUGEINT[]
                        ELSE list_transform(string_split(regexp_replace(items_ordered, '[\\[\\] ]', '', 'g'), ','),
                                            lambda x: CAST(x AS HUGEINT)) END
               END AS items
        FROM orders),
    judged_lists AS (
        SELECT *, items IS NOT NULL AND coalesce(list_max(items), 0) <= 2147483647 AS good FROM parsed),
    costs AS (
        SELECT key AS pkey,
               CASE WHEN regexp_full_match(product_cost, '\\$[0-9]+(\\.[0-9]{{1,2}})?')
                    THEN TRY_CAST(substr(product_cost, 2) AS DECIMAL(18, 2)) END AS cost
        FROM products),
    lines AS (
        SELECT {id_list}, unnest(items) AS pid, generate_subscripts(items, 1) AS pos FROM judged_lists WHERE good),
    judged AS (
        SELECT l.*, c.pkey IS NULL AS unknown, c.pkey IS NOT NULL AND c.cost IS NULL AS bad
        FROM lines l LEFT JOIN costs c ON CAST(l.pid AS VARCHAR) = c.pkey),
    firsts AS (
        SELECT {id_list}, arg_min(pid, pos) FILTER (WHERE unknown) AS first_unknown,
               arg_min(pid, pos) FILTER (WHERE bad) AS first_bad
        FROM judged GROUP BY {id_list})
    SELECT {out_ids},
           CASE WHEN NOT o.good THEN 'bad_list' WHEN f.first_unknown IS NOT NULL THEN 'unknown_item'
                ELSE 'bad_cost' END AS reason,
           CAST(CASE WHEN NOT o.good THEN NULL WHEN f.first_unknown IS NOT NULL THEN f.first_unknown
                     ELSE f.first_bad END AS INTEGER) AS item
    FROM judged_lists o LEFT JOIN firsts f ON {join}
    WHERE NOT o.good OR f.first_unknown IS NOT NULL OR f.first_bad IS NOT NULL
"""


UNPRICED_ORDERS_SQL = _unpriced_sql(f"SELECT key, items_ordered FROM ({LATEST_ORDERS_SQL})", ["key"])

ENRICH_ORDERS_SQL = f"""
    WITH lines AS ({ORDER_LINES_SQL}), orders AS ({LATEST_ORDERS_SQL}), customers AS ({LATEST_CUSTOMERS_SQL}),
    products AS ({LATEST_PRODUCTS_SQL}), sellers AS ({LATEST_SELLERS_SQL})
    SELECT l.key AS order_key, l.position, l.product_id, o.customer_id, c.customer_name, c.customer_email,
           c.customer_address, p.product_name, p.product_cost, p.seller_id, s.seller_name, s.seller_company
    FROM lines l
    JOIN orders o ON o.key = l.key
    JOIN customers c ON c.key = o.customer_id
    JOIN products p ON p.key = CAST(l.product_id AS VARCHAR)
    LEFT JOIN sellers s ON s.key = p.seller_id
"""

NORMALIZE_ORDER_TIMES_SQL = f"""
    WITH orders AS ({LATEST_ORDERS_SQL}),
    timed AS (
        SELECT key, create_time,
               CASE WHEN regexp_full_match(create_time, '[0-9]+') THEN TRY_CAST(create_time AS BIGINT) END AS ms
        FROM orders),
    ranged AS (
        SELECT key, create_time,
               CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN ms END AS ms FROM timed)
    SELECT key, create_time, make_timestamp(ms * 1000) AS create_ts, CAST(ms AS VARCHAR) AS create_ms FROM ranged
"""

LATEST_PRODUCTS_BY_ID_SQL = f"""
    WITH usable AS (
        SELECT *, CASE WHEN value IS NULL THEN key
                       ELSE CAST(CAST(json_extract(body, '$.id') AS BIGINT) AS VARCHAR) END AS id_key
        FROM ({CHECKED_LOGS_SQL}) WHERE topic = 'products' AND reason IS NULL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY id_key ORDER BY "timestamp" DESC, "partition" DESC,
                                     "offset" DESC) AS rn
        FROM usable)
    SELECT id_key AS key, CAST(json_extract(body, '$.id') AS INTEGER) AS id,
           coalesce(json_extract_string(body, '$.product_name'), '') AS product_name,
           coalesce(json_extract_string(body, '$.product_cost'), '$0.00') AS product_cost,
           coalesce(CAST(json_extract(body, '$.product_quantity') AS INTEGER), 0) AS product_quantity,
           coalesce(json_extract_string(body, '$.seller_id'), '00-000-0000') AS seller_id,
           "timestamp" AS updated_at
    FROM ranked WHERE rn = 1 AND value IS NOT NULL
"""

ORDER_EVENTS_SQL = f"""
    SELECT "partition" AS source_partition, "offset" AS source_offset, key,
           CAST(json_extract(body, '$.id') AS INTEGER) AS id,
           coalesce(json_extract_string(body, '$.customer_id'), '00-000-0000') AS customer_id,
           coalesce(json_extract_string(body, '$.items_ordered'), '[]') AS items_ordered,
           coalesce(json_extract_string(body, '$.order_status'), 'UNKNOWN') AS order_status,
           coalesce(json_extract_string(body, '$.tracking_number'), 'N/A') AS tracking_number,
           json_extract_string(body, '$.create_time') AS create_time
    FROM ({CHECKED_LOGS_SQL}) WHERE topic = 'orders' AND value IS NOT NULL AND reason IS NULL
"""

PRICED_EVENT_COLUMNS = ("source_partition, source_offset, key, id, customer_id, items_ordered, order_status, "
                        "tracking_number, create_time, price")

PRICE_ORDERS_BY_TOTAL_SQL = (f"SELECT {PRICED_EVENT_COLUMNS} FROM "
                             f"({_priced_sql(ORDER_EVENTS_SQL, ['source_partition', 'source_offset'])})")

PRICE_ORDERS_AS_WRITTEN_SQL = f"""
    WITH events AS ({ORDER_EVENTS_SQL}), products AS ({LATEST_PRODUCTS_SQL})
    SELECT e.*, p.product_cost AS price FROM events e JOIN products p ON p.key = '1000000'
"""

PRICE_SINGLE_ITEM_ORDERS_SQL = f"""
    WITH events AS ({ORDER_EVENTS_SQL}), products AS ({LATEST_PRODUCTS_SQL})
    SELECT e.*, p.product_cost AS price
    FROM events e JOIN products p ON replace(replace(e.items_ordered, '[', ''), ']', '') = p.key
"""

DECODE_ORDER_STREAM_SQL = f"""
    SELECT "partition", "offset", "timestamp", key, value IS NULL AS tombstone,
           CASE WHEN value IS NOT NULL THEN CAST(json_extract(body, '$.id') AS INTEGER) END AS id,
           CASE WHEN value IS NOT NULL THEN coalesce(json_extract_string(body, '$.customer_id'), '00-000-0000')
               END AS customer_id,
           CASE WHEN value IS NOT NULL THEN coalesce(json_extract_string(body, '$.items_ordered'), '[]')
               END AS items_ordered,
           CASE WHEN value IS NOT NULL THEN coalesce(json_extract_string(body, '$.order_status'), 'UNKNOWN')
               END AS order_status,
           CASE WHEN value IS NOT NULL THEN coalesce(json_extract_string(body, '$.tracking_number'), 'N/A')
               END AS tracking_number,
           CASE WHEN value IS NOT NULL THEN json_extract_string(body, '$.create_time') END AS create_time
    FROM ({CHECKED_LOGS_SQL}) WHERE topic = 'orders' AND reason IS NULL
"""

QUARANTINE_ORDER_STREAM_SQL = f"""
    SELECT "partition", "offset", "timestamp", key, value, reason
    FROM ({CHECKED_LOGS_SQL}) WHERE topic = 'orders' AND reason IS NOT NULL
"""

UNPRICED_ORDER_EVENTS_SQL = _unpriced_sql(ORDER_EVENTS_SQL, ["source_partition", "source_offset"])
