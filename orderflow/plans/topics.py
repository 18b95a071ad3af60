"""Consuming, replaying, compacting and appending to topic logs; publishing text payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import records as rec
from orderflow.operators import changelog, consume, repair
from orderflow.plans.current import latest
from orderflow.plans.logs import CHECKED_LOGS_SQL, SCHEMA_FIELDS_SQL
from orderflow.storage import run_dir
from orderflow.schemas import DATA_TOPICS
from orderflow.sinks import logs as log_sink
from orderflow.sinks import topics as topic_sink
from orderflow.sources import text
from orderflow.sources.tables import Tables
from orderflow.sources.topics import distinct_records, replay, union_logs


def log_all_topics(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """One subscription to the four topics; every usable record logged with its topic name.

    The log lines are written as text under ``out``, by default a new run
    folder, and so is the number of records that can't be decoded
    (``undecodable``). The returned rows are read back from the record table.
    """
    t = Tables(spark, base_dir)
    undecodable = Observation()
    lines = consume.record_log_lines(union_logs([t.log(x) for x in DATA_TOPICS]), t.registry, DATA_TOPICS, undecodable)
    out = out or run_dir(spark, "record-log")
    lines.write.parquet(f"{out}/records")
    spark.createDataFrame([(undecodable.get["records"],)], "records bigint").write.parquet(f"{out}/undecodable")
    written = spark.read.parquet(f"{out}/records")
    log_sink.write_text_log(written, f"{out}/text")
    return written


def log_customer_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customers topic read from the earliest offset as typed records, one log line each.

    The lines are written as text under a new run folder.
    """
    t = Tables(spark, base_dir)
    records = consume.typed_records(t.log("customers"), t.registry, "customers")
    log_sink.write_text_log(records.select(F.to_json(F.struct("*")).alias("line")), f"{run_dir(spark, 'customer-log')}/text")
    return records


def replay_topic(spark: SparkSession, base_dir: str, topic: str = "orders",
                 from_offsets: dict[int, int] | None = None) -> DataFrame:
    """A topic's retained history with keys, from the earliest or from given per-partition offsets."""
    return replay(Tables(spark, base_dir).log(topic), from_offsets)


def compact_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four logs with only the last record of every key per partition, written to a new folder."""
    t = Tables(spark, base_dir)
    compacted = changelog.compact(union_logs([t.log(x) for x in DATA_TOPICS]))
    out = run_dir(spark, "compacted")
    compacted.write.partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "timestamp", "key", "value")


def append_to_topic(spark: SparkSession, base_dir: str, partitions: int = 6) -> DataFrame:
    """Current orders framed under the orders schema and appended, ordered by (id, key), to a new topic."""
    t = Tables(spark, base_dir)
    schema = t.registry.latest("orders")
    orders = latest(t, "orders")
    records = orders.select("id", "key", topic_sink.framed_value(
        t.registry, "orders", rec.record_json(schema, F.struct(*[F.col(n) for n in schema.field_names]))
    ).alias("value"))
    out = run_dir(spark, "orders-topic")
    topic_sink.append(records, out, "orders", ["id", "key"], partitions)
    return spark.read.parquet(out).select("partition", "offset", "key", "value")


def split_keyed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every queued line split at its first '#', checked, and given a key or a reason."""
    t = Tables(spark, base_dir)
    split = text.split_lines(t.table("payload_lines"), t.registry)
    return split.select("file_name", "line_no", "topic", "key", "body", "reason")


def publish_text_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish queued lines to their topics; rejected lines go to a quarantine with their reason.

    Accepted records are framed with the topic's registered schema id and
    appended per topic in (file_name, line_no) order, so each key's records
    keep line order. Returns the published records.
    """
    t = Tables(spark, base_dir)
    split = text.split_lines(t.table("payload_lines"), t.registry)
    out = run_dir(spark, "published-lines")
    split.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "topic", "reason", "body").write.parquet(
        f"{out}/quarantine")
    published = None
    for topic in DATA_TOPICS:
        schema = t.registry.latest(topic)
        accepted = text.accepted_records(split, t.registry, topic).select(
            "topic", "key", rec.record_json(schema, F.col("record")).alias("body"), "file_name", "line_no")
        framed = accepted.withColumn("value", topic_sink.framed_value(t.registry, topic, F.col("body")))
        topic_sink.append(framed, f"{out}/topics/{topic}", topic, ["file_name", "line_no"])
        published = accepted if published is None else published.unionByName(accepted)
    return published


def repair_rejected_records(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Rescue rejected records whose content can be restored, and publish them again under ``out``.

    Returns every rejected record with its outcome. A repaired record keeps its
    partition and time, and its offset follows all those of the log, in log
    order, so that it becomes its key's newest state. The logs are checked
    once: the result is stored without the bodies of valid records.
    """
    t = Tables(spark, base_dir)
    out = out or run_dir(spark, "repaired-records")
    checked = rec.check_records(union_logs([t.log(topic) for topic in DATA_TOPICS]), t.registry)
    rejected = F.col("reason").isNotNull()
    checked.select("topic", "partition", "offset", "timestamp", "key", "reason", F.when(rejected, F.col("value")).alias("value")).write.parquet(
        f"{out}/checked")
    log = spark.read.parquet(f"{out}/checked")
    repair.repair_bodies(distinct_records(log.filter(rejected)), t.registry).drop("value").write.parquet(f"{out}/bodies")
    repair.repair_outcomes(spark.read.parquet(f"{out}/bodies"), log.filter(~rejected)).write.parquet(f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    for topic in DATA_TOPICS:
        records = outcomes.filter((F.col("topic") == topic) & (F.col("outcome") == "repaired")).select(
            "partition", "timestamp", "key", F.col("offset").alias("source_offset"),
            topic_sink.framed_value(t.registry, topic, F.col("body")).alias("value"))
        topic_sink.append(records, f"{out}/topics/{topic}", topic, ["source_offset"], existing=log.filter(F.col("topic") == topic),
                          timestamp=F.col("timestamp"))
    return outcomes.select("topic", "partition", "offset", "key", "reason", "outcome", "body")


# Equivalent SQL (DuckDB) over the logs registered as views under their table names.
REPLAY_ORDERS_SQL = 'SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM order_log'

COMPACT_TOPICS_SQL = """
    WITH recs AS (
        SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM (
            SELECT * FROM order_log UNION ALL SELECT * FROM product_log
            UNION ALL SELECT * FROM customer_log UNION ALL SELECT * FROM seller_log)),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
        FROM recs)
    SELECT topic, "partition", "offset", "timestamp", key, value FROM ranked WHERE rn = 1
"""

LOG_CUSTOMER_RECORDS_SQL = f"""
    WITH checked AS ({CHECKED_LOGS_SQL})
    SELECT "partition", "offset", key, json_extract_string(body, '$.id') AS id,
           coalesce(json_extract_string(body, '$.customer_name'), '') AS customer_name,
           coalesce(json_extract_string(body, '$.customer_email'), '') AS customer_email,
           coalesce(json_extract_string(body, '$.customer_address'), '') AS customer_address
    FROM checked WHERE topic = 'customers' AND value IS NOT NULL AND reason IS NULL
"""

# A record body rendered with every schema field in order, absent ones at their defaults.
RECORD_JSON_SQL = """
    CASE topic
        WHEN 'orders' THEN CAST(json_object(
            'id', CAST(json_extract(body, '$.id') AS INTEGER),
            'customer_id', coalesce(json_extract_string(body, '$.customer_id'), '00-000-0000'),
            'items_ordered', coalesce(json_extract_string(body, '$.items_ordered'), '[]'),
            'order_status', coalesce(json_extract_string(body, '$.order_status'), 'UNKNOWN'),
            'tracking_number', coalesce(json_extract_string(body, '$.tracking_number'), 'N/A'),
            'create_time', json_extract_string(body, '$.create_time')) AS VARCHAR)
        WHEN 'products' THEN CAST(json_object(
            'id', CAST(json_extract(body, '$.id') AS INTEGER),
            'product_name', coalesce(json_extract_string(body, '$.product_name'), ''),
            'product_cost', coalesce(json_extract_string(body, '$.product_cost'), '$0.00'),
            'product_quantity', coalesce(CAST(json_extract(body, '$.product_quantity') AS INTEGER), 0),
            'seller_id', coalesce(json_extract_string(body, '$.seller_id'), '00-000-0000')) AS VARCHAR)
        WHEN 'customers' THEN CAST(json_object(
            'id', json_extract_string(body, '$.id'),
            'customer_name', coalesce(json_extract_string(body, '$.customer_name'), ''),
            'customer_email', coalesce(json_extract_string(body, '$.customer_email'), ''),
            'customer_address', coalesce(json_extract_string(body, '$.customer_address'), '')) AS VARCHAR)
        WHEN 'sellers' THEN CAST(json_object(
            'id', json_extract_string(body, '$.id'),
            'seller_name', coalesce(json_extract_string(body, '$.seller_name'), ''),
            'seller_company', coalesce(json_extract_string(body, '$.seller_company'), ''),
            'seller_email', coalesce(json_extract_string(body, '$.seller_email'), ''),
            'seller_address', coalesce(json_extract_string(body, '$.seller_address'), '')) AS VARCHAR)
    END
"""

LOG_ALL_TOPICS_SQL = f"""
    SELECT topic, "partition", "offset", key,
           '[[' || topic || ']] ' || CASE WHEN value IS NULL THEN 'null' ELSE {RECORD_JSON_SQL} END AS line
    FROM ({CHECKED_LOGS_SQL}) WHERE reason IS NULL
"""

SPLIT_KEYED_LINES_SQL = f"""
    WITH schema_fields AS ({SCHEMA_FIELDS_SQL}),
    names AS (SELECT topic, list(name) AS names FROM schema_fields GROUP BY topic),
    trimmed AS (
        SELECT file_name, line_no, split_part(file_name, '_', 1) AS topic,
               CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l0
        FROM payload_lines),
    cleaned AS (
        SELECT *, CASE WHEN line_no = 1 AND starts_with(l0, chr(65279)) THEN substr(l0, 2) ELSE l0 END AS l
        FROM trimmed),
    split AS (
        SELECT file_name, line_no, topic, regexp_full_match(l, '[ \t]*') AS blank, strpos(l, '#') AS h, l
        FROM cleaned),
    kv AS (
        SELECT file_name, line_no, topic, blank, h,
               CASE WHEN NOT blank AND h > 0 THEN substr(l, 1, h - 1) END AS key,
               CASE WHEN NOT blank AND h > 0 THEN substr(l, h + 1) END AS body
        FROM split),
    objs AS (
        SELECT kv.*, n.names,
               CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'OBJECT'
                    ELSE FALSE END AS is_obj
        FROM kv LEFT JOIN names n USING (topic)),
    kinds AS (
        SELECT o.file_name, o.line_no, sf.typ, sf.required,
               json_type(o.body, '$.' || sf.name) AS kind,
               TRY_CAST(json_extract(o.body, '$.' || sf.name) AS HUGEINT) AS num
        FROM objs o JOIN schema_fields sf USING (topic)
        WHERE o.is_obj),
    faults AS (
        SELECT file_name, line_no,
               bool_or(kind = 'NULL') AS null_field,
               bool_or(required AND kind IS NULL) AS missing_field,
               bool_or(kind IS NOT NULL AND kind <> 'NULL' AND NOT (
                   CASE WHEN typ = 'int'
                        THEN kind IN ('BIGINT', 'UBIGINT') AND num BETWEEN -2147483648 AND 2147483647
                        ELSE kind = 'VARCHAR' END)) AS wrong_type
        FROM kinds GROUP BY file_name, line_no)
    SELECT o.file_name, o.line_no, o.topic, o.key, o.body,
           CASE
               WHEN o.blank THEN 'blank'
               WHEN o.h = 0 THEN 'no_key'
               WHEN NOT o.is_obj THEN 'bad_json'
               WHEN len(list_filter(json_keys(o.body), lambda k: NOT list_contains(o.names, k))) > 0
                   THEN 'unknown_field'
               WHEN f.null_field THEN 'null_field'
               WHEN f.missing_field THEN 'missing_field'
               WHEN f.wrong_type THEN 'wrong_type'
           END AS reason
    FROM objs o LEFT JOIN faults f USING (file_name, line_no)
"""

PUBLISH_TEXT_PAYLOADS_SQL = f"""
    SELECT topic, key, {RECORD_JSON_SQL} AS body, file_name, line_no
    FROM ({SPLIT_KEYED_LINES_SQL}) WHERE reason IS NULL
"""
