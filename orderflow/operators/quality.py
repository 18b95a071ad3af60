"""Checks and reports over topic logs.

Every report reads whole logs and is built from scans, hash aggregations and
joins; record bodies are parsed once per record (see ``functions.records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import frames, values
from orderflow.functions import records as rec
from orderflow.operators import sequences
from orderflow.schemas import ORDER_STATUSES, Registry
from orderflow.sources.topics import ENVELOPE, distinct_records


def validate_records(log: DataFrame, registry: Registry) -> DataFrame:
    """One row per distinct record: topic, partition, offset, key, reason (NULL when valid)."""
    checked = rec.check_records(log.select(*ENVELOPE), registry)
    return distinct_records(checked.select("topic", "partition", "offset", "key", "reason"))


def schema_gate(log: DataFrame, registry: Registry) -> DataFrame:
    """Admit a record when its framed schema id is registered for its topic; the body is not read."""
    reason = rec.gate_reason(registry, F.col("topic"), F.col("value"))
    gated = log.select("topic", "partition", "offset", "key", frames.schema_id(F.col("value")).alias("schema_id"),
                       reason.isNull().alias("admitted"), reason.alias("reason"))
    return distinct_records(gated)


def reject_summary(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("records"))


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Groups of two or more distinct records with the same topic, key and value bytes."""
    digest = distinct_records(log.filter(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "key", F.sha2(F.col("value"), 256).alias("value_sha256")))
    return digest.groupBy("topic", "key", "value_sha256").agg(
        F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset")).filter(F.col("copies") >= 2)


def topic_partition_summary(log: DataFrame) -> DataFrame:
    recs = distinct_records(log.select("topic", "partition", "offset", "key", "timestamp",
                                       F.col("value").isNull().alias("_tomb")))
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("keys"),
        F.count(F.when(F.col("_tomb"), 1)).alias("tombstones"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def topic_key_cardinality_estimate(log: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact distinct records and an HLL sketch estimate of distinct keys, per topic.

    The sketch (2^lg_config_k buckets, about 0.4% standard error at 16) is
    a fixed-size, mergeable aggregate, so no key set is ever shuffled.
    """
    recs = log.select("topic", "partition", "offset", "key")
    exact = distinct_records(recs).groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    est = recs.groupBy("topic").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_config_k)).cast("double").alias("keys_estimate"))
    return exact.join(est, "topic")


def observed_field_inventory(log: DataFrame, registry: Registry, topics) -> DataFrame:
    """Per topic and top-level name found in admitted JSON-object bodies: records and declared."""
    admitted = log.select(*ENVELOPE).filter(F.col("value").isNotNull() & rec.gate_reason(
        registry, F.col("topic"), F.col("value")).isNull())
    parsed = rec.with_parsed_body(admitted).filter(F.col(rec.JSON_COL).isNotNull() & F.col(rec.KEYS_COL).isNotNull())
    per_record = distinct_records(parsed.select("topic", "partition", "offset",
                                                F.array_distinct(F.col(rec.KEYS_COL)).alias("_names")))
    names = per_record.select("topic", F.explode("_names").alias("field"))
    counts = names.groupBy("topic", "field").agg(F.count(F.lit(1)).alias("records"))
    declared = F.lit(False)
    for t in topics:
        fields = sorted({f for s in registry.for_topic(t) for f in s.field_names})
        if fields:
            declared = declared | ((F.col("topic") == F.lit(t)) & F.col("field").isin(fields))
    return counts.withColumn("declared", declared)


def valid_decoded(log: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Distinct valid non-tombstone records of one topic with typed fields (defaults filled)."""
    schema = registry.latest(topic)
    checked = rec.check_records(log.select(*ENVELOPE), registry, [topic])
    valid = checked.filter(F.col("value").isNotNull() & F.col("reason").isNull())
    decoded = valid.select("topic", "partition", "offset", "timestamp", "key", *rec.decoded_fields(schema),
                           rec.defaulted_fields(schema).alias("defaulted"))
    return distinct_records(decoded)


def apply_defaults(log: DataFrame, registry: Registry, topic: str) -> DataFrame:
    schema = registry.latest(topic)
    return valid_decoded(log, registry, topic).select("partition", "offset", "key", *schema.field_names,
                                                      "defaulted")


def _breach(rule_field: str, rule: str, cond):
    return F.when(cond, F.struct(F.lit(rule_field).alias("field"), F.lit(rule).alias("rule")))


def contract_breaches(decoded_by_topic: dict[str, DataFrame]) -> DataFrame:
    """One row per valid record and documented format it breaks."""
    out = None
    for topic, df in decoded_by_topic.items():
        checks = []
        if topic in ("customers", "sellers"):
            checks.append(_breach("id", "id_format", ~F.col("id").rlike(values.ENTITY_ID_PATTERN)))
            checks.append(_breach("key", "key_id", F.col("key") != F.col("id")))
        else:
            checks.append(_breach("key", "key_id", F.col("key") != F.col("id").cast("string")))
        if topic == "orders":
            checks.append(_breach("order_status", "status", ~F.col("order_status").isin(list(ORDER_STATUSES))))
            checks.append(_breach("items_ordered", "items", ~values.item_list_ok(F.col("items_ordered"))))
        if topic == "products":
            checks.append(_breach("product_cost", "money", ~F.col("product_cost").rlike(values.MONEY_PATTERN)))
        rows = df.select("topic", "partition", "offset", "key",
                         F.explode(F.array_compact(F.array(*checks))).alias("_b")).select(
            "topic", "partition", "offset", "key", "_b.field", "_b.rule")
        out = rows if out is None else out.unionByName(rows)
    return out


def order_arrival_lag(orders_decoded: DataFrame) -> DataFrame:
    create_ts = values.parse_epoch_ms(F.col("create_time"))
    lag = F.floor(F.unix_micros(F.col("timestamp")) / 1000).cast("bigint") - F.unix_millis(create_ts)
    return orders_decoded.select("partition", "offset", "key", create_ts.alias("create_ts"), "timestamp",
                                 F.when(create_ts.isNotNull(), lag).alias("lag_ms"))


def out_of_order_records(log: DataFrame, offset_chunk: int = sequences.DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Records whose timestamp is earlier than the latest timestamp at a lower offset of their partition."""
    recs = distinct_records(log.select("topic", "partition", "offset", "key", "timestamp"))
    recs = recs.withColumn("_us", F.unix_micros("timestamp"))
    chunk = F.floor(F.col("offset") / F.lit(offset_chunk)).cast("bigint")
    scanned = sequences.running_max_before(recs, ["topic", "partition"], "offset", "_us", "_max_before", chunk)
    late = scanned.filter(F.col("_max_before") > F.col("_us"))
    return late.select("topic", "partition", "offset", "key", "timestamp",
                       F.floor((F.col("_max_before") - F.col("_us")) / 1000).cast("bigint").alias("behind_ms"))


def status_transitions(orders_decoded: DataFrame, offset_chunk: int = sequences.DEFAULT_OFFSET_CHUNK,
                       time_chunk_us: int = sequences.DEFAULT_TIME_CHUNK_US) -> DataFrame:
    """Counts of (from_status, to_status) over consecutive records of each order key."""
    recs = orders_decoded.select("key", "partition", "offset", "timestamp", "order_status")
    ordered = sequences.log_order_columns(recs, ["key"], offset_chunk, time_chunk_us)
    with_prev = sequences.previous_value(ordered, ["key"], "order_status", "_prev")
    changed = with_prev.filter(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("order_status")))
    return changed.groupBy(F.col("_prev").alias("from_status"), F.col("order_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"))


def price_history(products_decoded: DataFrame, offset_chunk: int = sequences.DEFAULT_OFFSET_CHUNK,
                  time_chunk_us: int = sequences.DEFAULT_TIME_CHUNK_US) -> DataFrame:
    """A product key's first record and each later one whose cost text differs from the previous.

    Costs are never NULL after defaults, so a NULL previous cost marks the
    key's first record.
    """
    recs = products_decoded.select("key", "partition", "offset", "timestamp", "product_cost")
    ordered = sequences.log_order_columns(recs, ["key"], offset_chunk, time_chunk_us)
    with_prev = sequences.previous_value(ordered, ["key"], "product_cost", "_prev")
    changes = with_prev.filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("product_cost")))
    return changes.select("key", "partition", "offset", "timestamp", "product_cost",
                          values.parse_money(F.col("product_cost")).alias("cost"))


def fulfillment_times(orders_decoded: DataFrame) -> DataFrame:
    """Per order key: when it was first submitted and first shipped in the log, and the time between.

    A hash aggregation per key (partial on the map side), so a key with many
    records is combined before the shuffle.
    """
    ts = F.col("timestamp")
    per_key = orders_decoded.groupBy("key").agg(
        F.min(F.when(F.col("order_status") == F.lit("SUBMITTED"), ts)).alias("submitted_at"),
        F.min(F.when(F.col("order_status") == F.lit("SHIPPED"), ts)).alias("shipped_at"),
        F.count(F.lit(1)).alias("records"))
    elapsed = F.unix_micros(F.col("shipped_at")) - F.unix_micros(F.col("submitted_at"))
    return per_key.select("key", "submitted_at", "shipped_at", "records",
                          F.when(F.col("shipped_at") >= F.col("submitted_at"),
                                 F.floor(elapsed / 1000)).cast("bigint").alias("fulfillment_ms"))
