"""Reports over the four topic logs of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import quality
from orderflow.schemas import DATA_TOPICS
from orderflow.sources.tables import Tables
from orderflow.sources.topics import union_logs


def all_logs(tables: Tables) -> DataFrame:
    return union_logs([tables.log(t) for t in DATA_TOPICS])


def validate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record of the four logs with its reject reason (NULL when valid)."""
    t = Tables(spark, base_dir)
    return quality.validate_records(all_logs(t), t.registry)


def schema_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record with its framed schema id and whether the registry admits it."""
    t = Tables(spark, base_dir)
    return quality.schema_gate(all_logs(t), t.registry)


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per topic and reason."""
    return quality.reject_summary(validate_records(spark, base_dir))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values the producer sent more than once under the same key."""
    return quality.duplicate_deliveries(all_logs(Tables(spark, base_dir)))


def topic_partition_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records, keys, tombstones, offset and time range per topic partition."""
    return quality.topic_partition_summary(all_logs(Tables(spark, base_dir)))


def topic_key_cardinality_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records and estimated distinct keys per topic."""
    return quality.topic_key_cardinality_estimate(all_logs(Tables(spark, base_dir)))


def observed_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field names found in record bodies per topic, flagged when the schema lacks them."""
    t = Tables(spark, base_dir)
    return quality.observed_field_inventory(all_logs(t), t.registry, DATA_TOPICS)


def apply_order_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid order records with absent fields filled and the filled names listed."""
    t = Tables(spark, base_dir)
    return quality.apply_defaults(t.log("orders"), t.registry, "orders")


def apply_product_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid product records with absent fields filled and the filled names listed."""
    t = Tables(spark, base_dir)
    return quality.apply_defaults(t.log("products"), t.registry, "products")


def contract_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records that break documented formats, one row per rule broken."""
    t = Tables(spark, base_dir)
    decoded = {topic: quality.valid_decoded(t.log(topic), t.registry, topic) for topic in DATA_TOPICS}
    return quality.contract_breaches(decoded)


def order_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay between each order record's creation time and its log timestamp."""
    t = Tables(spark, base_dir)
    return quality.order_arrival_lag(quality.valid_decoded(t.log("orders"), t.registry, "orders"))


def out_of_order_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose producer time runs backwards within their partition."""
    return quality.out_of_order_records(all_logs(Tables(spark, base_dir)))


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes between consecutive records of each order."""
    t = Tables(spark, base_dir)
    return quality.status_transitions(quality.valid_decoded(t.log("orders"), t.registry, "orders"))


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's successive cost changes."""
    t = Tables(spark, base_dir)
    return quality.price_history(quality.valid_decoded(t.log("products"), t.registry, "products"))


def order_fulfillment_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from each order's first SUBMITTED record to its first SHIPPED record in the order log."""
    t = Tables(spark, base_dir)
    return quality.fulfillment_times(quality.valid_decoded(t.log("orders"), t.registry, "orders"))


# Equivalent SQL (DuckDB) over the four logs registered as views under their table names.
ALL_LOGS_SQL = """
    SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM (
        SELECT * FROM order_log UNION ALL SELECT * FROM product_log
        UNION ALL SELECT * FROM customer_log UNION ALL SELECT * FROM seller_log)
"""

TOPIC_PARTITION_SUMMARY_SQL = f"""
    WITH recs AS ({ALL_LOGS_SQL})
    SELECT topic, "partition", count(*) AS records, count(DISTINCT key) AS keys,
           count(*) FILTER (WHERE value IS NULL) AS tombstones,
           min("offset") AS min_offset, max("offset") AS max_offset,
           min("timestamp") AS first_ts, max("timestamp") AS last_ts
    FROM recs GROUP BY topic, "partition"
"""

DUPLICATE_DELIVERIES_SQL = f"""
    WITH recs AS ({ALL_LOGS_SQL})
    SELECT topic, key, sha256(value) AS value_sha256, count(*) AS copies,
           min("offset") AS first_offset, max("offset") AS last_offset
    FROM recs WHERE value IS NOT NULL
    GROUP BY topic, key, sha256(value) HAVING count(*) >= 2
"""

OUT_OF_ORDER_RECORDS_SQL = f"""
    WITH recs AS ({ALL_LOGS_SQL}),
    scanned AS (
        SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
        FROM recs)
    SELECT topic, "partition", "offset", key, "timestamp",
           (epoch_us(best) - epoch_us("timestamp")) // 1000 AS behind_ms
    FROM scanned WHERE best > "timestamp"
"""

SCHEMA_GATE_SQL = f"""
    WITH recs AS ({ALL_LOGS_SQL}),
    framed AS (
        SELECT topic, "partition", "offset", key, value,
               CASE WHEN octet_length(value) >= 5
                    THEN CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) END AS schema_id
        FROM recs),
    judged AS (
        SELECT *, CASE
            WHEN value IS NULL THEN NULL
            WHEN octet_length(value) < 5 THEN 'short_value'
            WHEN substr(hex(value), 1, 2) <> '00' THEN 'bad_magic'
            WHEN NOT EXISTS (SELECT 1 FROM schema_subjects s
                             WHERE s.subject = framed.topic || '-value' AND s.schema_id = framed.schema_id)
                THEN 'unregistered'
            END AS reason
        FROM framed)
    SELECT topic, "partition", "offset", key, schema_id, reason IS NULL AS admitted, reason FROM judged
"""

# Fields of the registered entity schemas: name, type, required (no default).
SCHEMA_FIELDS_SQL = """
    SELECT * FROM (VALUES
        ('orders', 'id', 'int', TRUE), ('orders', 'customer_id', 'string', FALSE),
        ('orders', 'items_ordered', 'string', FALSE), ('orders', 'order_status', 'string', FALSE),
        ('orders', 'tracking_number', 'string', FALSE), ('orders', 'create_time', 'string', TRUE),
        ('products', 'id', 'int', TRUE), ('products', 'product_name', 'string', FALSE),
        ('products', 'product_cost', 'string', FALSE), ('products', 'product_quantity', 'int', FALSE),
        ('products', 'seller_id', 'string', FALSE),
        ('customers', 'id', 'string', TRUE), ('customers', 'customer_name', 'string', FALSE),
        ('customers', 'customer_email', 'string', FALSE), ('customers', 'customer_address', 'string', FALSE),
        ('sellers', 'id', 'string', TRUE), ('sellers', 'seller_name', 'string', FALSE),
        ('sellers', 'seller_company', 'string', FALSE), ('sellers', 'seller_email', 'string', FALSE),
        ('sellers', 'seller_address', 'string', FALSE)
    ) AS t(topic, name, typ, required)
"""

CHECKED_LOGS_SQL = f"""
    WITH recs AS ({ALL_LOGS_SQL}),
    schema_fields AS ({SCHEMA_FIELDS_SQL}),
    names AS (SELECT topic, list(name) AS names FROM schema_fields GROUP BY topic),
    framed AS (
        SELECT r.*,
               CASE WHEN octet_length(value) >= 5
                    THEN CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) END AS sid,
               CASE WHEN octet_length(value) >= 5 THEN try(decode(unhex(substr(hex(value), 11)))) END AS body
        FROM recs r),
    objs AS (
        SELECT f.*, n.names,
               CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT'
                    ELSE FALSE END AS is_obj
        FROM framed f LEFT JOIN names n USING (topic)),
    kinds AS (
        SELECT o.topic, o."partition", o."offset", sf.typ, sf.required,
               json_type(o.body, '$.' || sf.name) AS kind,
               TRY_CAST(json_extract(o.body, '$.' || sf.name) AS HUGEINT) AS num
        FROM objs o JOIN schema_fields sf USING (topic)
        WHERE o.is_obj),
    faults AS (
        SELECT topic, "partition", "offset",
               bool_or(kind = 'NULL') AS null_field,
               bool_or(required AND kind IS NULL) AS missing_field,
               bool_or(kind IS NOT NULL AND kind <> 'NULL' AND NOT (
                   CASE WHEN typ = 'int'
                        THEN kind IN ('BIGINT', 'UBIGINT') AND num BETWEEN -2147483648 AND 2147483647
                        ELSE kind = 'VARCHAR' END)) AS wrong_type
        FROM kinds GROUP BY topic, "partition", "offset")
    SELECT o.topic, o."partition", o."offset", o."timestamp", o.key, o.value, o.body,
           CASE
               WHEN o.value IS NULL THEN NULL
               WHEN octet_length(o.value) < 5 THEN 'short_value'
               WHEN substr(hex(o.value), 1, 2) <> '00' THEN 'bad_magic'
               WHEN NOT EXISTS (SELECT 1 FROM schema_subjects s
                                WHERE s.subject = o.topic || '-value' AND s.schema_id = o.sid) THEN 'unregistered'
               WHEN NOT o.is_obj THEN 'bad_json'
               WHEN len(list_filter(json_keys(o.body), lambda k: NOT list_contains(o.names, k))) > 0
                   THEN 'unknown_field'
               WHEN f.null_field THEN 'null_field'
               WHEN f.missing_field THEN 'missing_field'
               WHEN f.wrong_type THEN 'wrong_type'
           END AS reason
    FROM objs o LEFT JOIN faults f USING (topic, "partition", "offset")
"""

VALIDATE_RECORDS_SQL = f"""
    SELECT topic, "partition", "offset", key, reason FROM ({CHECKED_LOGS_SQL})
"""

REJECT_SUMMARY_SQL = f"""
    WITH checked AS ({VALIDATE_RECORDS_SQL})
    SELECT topic, reason, count(*) AS records FROM checked WHERE reason IS NOT NULL GROUP BY topic, reason
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
    WITH dec AS (
        SELECT key, "partition", "offset", "timestamp",
               coalesce(json_extract_string(body, '$.order_status'), 'UNKNOWN') AS st
        FROM ({CHECKED_LOGS_SQL}) WHERE topic = 'orders' AND value IS NOT NULL AND reason IS NULL),
    spread AS (SELECT key, count(DISTINCT "partition") = 1 AS single FROM dec GROUP BY key),
    seq AS (
        SELECT d.*, lag(st) OVER (
            PARTITION BY d.key
            ORDER BY CASE WHEN s.single THEN 0 ELSE epoch_us(d."timestamp") END, d."partition", d."offset") AS prev
        FROM dec d JOIN spread s USING (key))
    SELECT prev AS from_status, st AS to_status, count(*) AS transitions
    FROM seq WHERE prev IS NOT NULL AND prev <> st GROUP BY prev, st
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
    WITH dec AS (
        SELECT key, "partition", "offset", "timestamp",
               coalesce(json_extract_string(body, '$.product_cost'), '$0.00') AS product_cost
        FROM ({CHECKED_LOGS_SQL}) WHERE topic = 'products' AND value IS NOT NULL AND reason IS NULL),
    spread AS (SELECT key, count(DISTINCT "partition") = 1 AS single FROM dec GROUP BY key),
    seq AS (
        SELECT d.*, lag(product_cost) OVER (
            PARTITION BY d.key
            ORDER BY CASE WHEN s.single THEN 0 ELSE epoch_us(d."timestamp") END, d."partition", d."offset") AS prev
        FROM dec d JOIN spread s USING (key))
    SELECT key, "partition", "offset", "timestamp", product_cost,
           CASE WHEN regexp_full_match(product_cost, '\\$[0-9]+(\\.[0-9]{{1,2}})?')
                THEN TRY_CAST(substr(product_cost, 2) AS DECIMAL(18, 2)) END AS cost
    FROM seq WHERE prev IS NULL OR prev <> product_cost
"""

APPLY_ORDER_DEFAULTS_SQL = f"""
    SELECT "partition", "offset", key,
           CAST(json_extract(body, '$.id') AS INTEGER) AS id,
           coalesce(json_extract_string(body, '$.customer_id'), '00-000-0000') AS customer_id,
           coalesce(json_extract_string(body, '$.items_ordered'), '[]') AS items_ordered,
           coalesce(json_extract_string(body, '$.order_status'), 'UNKNOWN') AS order_status,
           coalesce(json_extract_string(body, '$.tracking_number'), 'N/A') AS tracking_number,
           json_extract_string(body, '$.create_time') AS create_time,
           list_filter([
               CASE WHEN json_type(body, '$.customer_id') IS NULL THEN 'customer_id' END,
               CASE WHEN json_type(body, '$.items_ordered') IS NULL THEN 'items_ordered' END,
               CASE WHEN json_type(body, '$.order_status') IS NULL THEN 'order_status' END,
               CASE WHEN json_type(body, '$.tracking_number') IS NULL THEN 'tracking_number' END],
               lambda x: x IS NOT NULL) AS defaulted
    FROM ({CHECKED_LOGS_SQL}) WHERE topic = 'orders' AND value IS NOT NULL AND reason IS NULL
"""

APPLY_PRODUCT_DEFAULTS_SQL = f"""
    SELECT "partition", "offset", key,
           CAST(json_extract(body, '$.id') AS INTEGER) AS id,
           coalesce(json_extract_string(body, '$.product_name'), '') AS product_name,
           coalesce(json_extract_string(body, '$.product_cost'), '$0.00') AS product_cost,
           coalesce(CAST(json_extract(body, '$.product_quantity') AS INTEGER), 0) AS product_quantity,
           coalesce(json_extract_string(body, '$.seller_id'), '00-000-0000') AS seller_id,
           list_filter([
               CASE WHEN json_type(body, '$.product_name') IS NULL THEN 'product_name' END,
               CASE WHEN json_type(body, '$.product_cost') IS NULL THEN 'product_cost' END,
               CASE WHEN json_type(body, '$.product_quantity') IS NULL THEN 'product_quantity' END,
               CASE WHEN json_type(body, '$.seller_id') IS NULL THEN 'seller_id' END],
               lambda x: x IS NOT NULL) AS defaulted
    FROM ({CHECKED_LOGS_SQL}) WHERE topic = 'products' AND value IS NOT NULL AND reason IS NULL
"""

ORDER_ARRIVAL_LAG_SQL = f"""
    WITH valid AS (
        SELECT "partition", "offset", key, "timestamp", json_extract_string(body, '$.create_time') AS create_time
        FROM ({CHECKED_LOGS_SQL}) WHERE topic = 'orders' AND value IS NOT NULL AND reason IS NULL),
    timed AS (
        SELECT *, CASE WHEN regexp_full_match(create_time, '[0-9]+') THEN TRY_CAST(create_time AS BIGINT) END AS ms
        FROM valid),
    ranged AS (
        SELECT *, CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN ms END AS cms FROM timed)
    SELECT "partition", "offset", key, make_timestamp(cms * 1000) AS create_ts, "timestamp",
           CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) - cms AS lag_ms
    FROM ranged
"""

ORDER_FULFILLMENT_TIMES_SQL = f"""
    WITH dec AS (
        SELECT key, "timestamp", coalesce(json_extract_string(body, '$.order_status'), 'UNKNOWN') AS st
        FROM ({CHECKED_LOGS_SQL}) WHERE topic = 'orders' AND value IS NOT NULL AND reason IS NULL),
    per_key AS (
        SELECT key, min("timestamp") FILTER (WHERE st = 'SUBMITTED') AS submitted_at,
               min("timestamp") FILTER (WHERE st = 'SHIPPED') AS shipped_at, count(*) AS records
        FROM dec GROUP BY key)
    SELECT key, submitted_at, shipped_at, records,
           CASE WHEN shipped_at >= submitted_at
                THEN CAST(floor((epoch_us(shipped_at) - epoch_us(submitted_at)) / 1000) AS BIGINT) END
               AS fulfillment_ms
    FROM per_key
"""

OBSERVED_FIELD_INVENTORY_SQL = f"""
    WITH objs AS (
        SELECT topic, "partition", "offset", list_distinct(json_keys(body)) AS names
        FROM ({CHECKED_LOGS_SQL})
        WHERE value IS NOT NULL AND (reason IS NULL OR reason IN
              ('unknown_field', 'null_field', 'missing_field', 'wrong_type'))),
    fields AS ({SCHEMA_FIELDS_SQL}),
    found AS (SELECT topic, unnest(names) AS field FROM objs)
    SELECT f.topic, f.field, count(*) AS records,
           EXISTS (SELECT 1 FROM fields s WHERE s.topic = f.topic AND s.name = f.field) AS declared
    FROM found f GROUP BY f.topic, f.field
"""

CONTRACT_BREACHES_SQL = f"""
    WITH valid AS (SELECT * FROM ({CHECKED_LOGS_SQL}) WHERE value IS NOT NULL AND reason IS NULL),
    people AS (
        SELECT topic, "partition", "offset", key, json_extract_string(body, '$.id') AS id
        FROM valid WHERE topic IN ('customers', 'sellers')),
    numbered AS (
        SELECT topic, "partition", "offset", key, TRY_CAST(json_extract(body, '$.id') AS BIGINT) AS id,
               coalesce(json_extract_string(body, '$.order_status'), 'UNKNOWN') AS order_status,
               coalesce(json_extract_string(body, '$.items_ordered'), '[]') AS items_ordered,
               coalesce(json_extract_string(body, '$.product_cost'), '$0.00') AS product_cost
        FROM valid WHERE topic IN ('orders', 'products'))
    SELECT topic, "partition", "offset", key, 'id' AS field, 'id_format' AS rule FROM people
        WHERE NOT regexp_full_match(id, '[0-9]{{2}}-[0-9]{{3}}-[0-9]{{4}}')
    UNION ALL
    SELECT topic, "partition", "offset", key, 'key', 'key_id' FROM people WHERE key <> id
    UNION ALL
    SELECT topic, "partition", "offset", key, 'key', 'key_id' FROM numbered WHERE key <> CAST(id AS VARCHAR)
    UNION ALL
    SELECT topic, "partition", "offset", key, 'order_status', 'status' FROM numbered
        WHERE topic = 'orders'
          AND order_status NOT IN ('SUBMITTED', 'PROCESSED', 'IN-TRANSIT', 'SHIPPED', 'UNKNOWN')
    UNION ALL
    SELECT topic, "partition", "offset", key, 'items_ordered', 'items' FROM numbered
        WHERE topic = 'orders' AND (
            NOT regexp_full_match(items_ordered, '\\[( *[0-9]+ *(, *[0-9]+ *)*)?\\]')
            OR list_max(list_transform(
                   string_split(regexp_replace(items_ordered, '[\\[\\] ]', '', 'g'), ','),
                   lambda x: CASE WHEN x = '' THEN 0 ELSE TRY_CAST(x AS HUGEINT) END)) > 2147483647)
    UNION ALL
    SELECT topic, "partition", "offset", key, 'product_cost', 'money' FROM numbered
        WHERE topic = 'products' AND NOT regexp_full_match(product_cost, '\\$[0-9]+(\\.[0-9]{{1,2}})?')
"""
