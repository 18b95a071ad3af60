"""Change logs to current tables.

A keyed log is read as a change log: per message key the last usable record
wins and a tombstone deletes the key. "Last" is the greatest offset when all
of a key's usable records sit in one partition (offsets only order records
within a partition); otherwise the greatest (timestamp, partition, offset).

The reduction is one ``groupBy`` with ``max_by``: Spark combines partial
results on the map side, so a key holding a large share of the log does not
send all its records to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import records as rec
from orderflow.schemas import DATA_TOPICS, Registry
from orderflow.sources.topics import ENVELOPE


def checked_log(log: DataFrame, registry: Registry, topic: str | None = None) -> DataFrame:
    """Envelope plus ``schema_id``, ``reason`` and the parsed body.

    With ``topic``, only that topic's schemas enter the check expression.
    """
    topics = [topic] if topic else DATA_TOPICS
    return rec.check_records(log.select(*ENVELOPE), registry, topics)


def usable_records(log: DataFrame, registry: Registry, topic: str | None = None) -> DataFrame:
    """Tombstones and records that pass validation."""
    checked = checked_log(log, registry, topic)
    return checked.filter(rec.usable(checked))


def last_per_key(records: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per ``keys``, the last record under the log order, as top-level columns.

    Returns ``keys`` + ``payload`` columns of the winning record plus
    ``_had_value`` (whether any record of the key carried a value). Records
    need ``partition``, ``offset``, ``timestamp`` and ``_tomb`` (true for a
    tombstone).
    """
    body = F.struct(*[F.col(c) for c in payload])
    agg = records.groupBy(*keys).agg(
        F.min("partition").alias("_pmin"),
        F.max("partition").alias("_pmax"),
        F.max_by(body, F.struct("partition", "offset")).alias("_by_offset"),
        F.max_by(body, F.struct("timestamp", "partition", "offset")).alias("_by_time"),
        F.max(~F.col("_tomb")).alias("_had_value"),
    )
    winner = F.when(F.col("_pmin") == F.col("_pmax"), F.col("_by_offset")).otherwise(F.col("_by_time"))
    return agg.select(*keys, winner.alias("_w"), "_had_value").select(*keys, "_w.*", "_had_value")


def latest_entities(log: DataFrame, registry: Registry, topic: str, key: str = "key") -> DataFrame:
    """Current table of one topic by message key: key, entity fields (defaults filled), updated_at."""
    schema = registry.latest(topic)
    usable = usable_records(log, registry, topic)
    decoded = usable.select(
        "topic", "partition", "offset", "timestamp", "key", F.col("value").isNull().alias("_tomb"),
        F.struct(*rec.decoded_fields(schema)).alias("_rec"),
    )
    last = last_per_key(decoded, ["topic", key], ["timestamp", "_tomb", "_rec"])
    return last.filter(~F.col("_tomb")).select(
        F.col(key).alias("key"), *[F.col("_rec")[n].alias(n) for n in schema.field_names],
        F.col("timestamp").alias("updated_at"),
    )


def store_latest_entities(log: DataFrame, registry: Registry, topic: str, path: str) -> DataFrame:
    """``latest_entities``, written under ``path``; checks one record a key instead of the whole log.

    A key whose records all share one partition is settled by its last record,
    if that is usable. Only the records of the other keys are read again and all
    checked. These keys are stored first, so that Spark knows how many there are
    when it chooses the join.
    """
    spark = log.sparkSession
    schema = registry.latest(topic)
    log = log.select(*ENVELOPE)
    last = log.groupBy("topic", "key").agg(
        (F.min("partition") == F.max("partition")).alias("_one_partition"),
        F.max_by(F.struct("timestamp", "value"), F.struct("partition", "offset")).alias("_last"))
    checked = rec.check_records(last.select("topic", "key", "_one_partition", "_last.*"), registry, [topic])
    settled = F.coalesce(F.col("_one_partition") & rec.usable(checked), F.lit(False))
    checked.select("topic", "key", settled.alias("_settled"), F.col("value").isNull().alias("_tomb"),
                   *rec.decoded_fields(schema), F.col("timestamp").alias("updated_at")).write.parquet(f"{path}/last")
    found = spark.read.parquet(f"{path}/last")
    found.filter(~F.col("_settled")).select("topic", "key").write.parquet(f"{path}/unsettled")
    unsettled = spark.read.parquet(f"{path}/unsettled")
    again = log.join(unsettled, log["topic"].eqNullSafe(unsettled["topic"]) & log["key"].eqNullSafe(unsettled["key"]), "left_semi")
    rest = latest_entities(again, registry, topic)
    found.filter(F.col("_settled") & ~F.col("_tomb")).select(*rest.columns).unionByName(rest).write.parquet(f"{path}/current")
    return spark.read.parquet(f"{path}/current")


def latest_entities_by_id(log: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Current table re-keyed by the body id as decimal text.

    Re-keying brings one id's records together from different partitions, so
    the last record is the greatest (timestamp, partition, offset). A
    tombstone has no body and deletes the id equal to its message key.
    """
    schema = registry.latest(topic)
    usable = usable_records(log, registry, topic)
    decoded = usable.select(
        "partition", "offset", "timestamp", F.col("value").isNull().alias("_tomb"),
        F.struct(*rec.decoded_fields(schema)).alias("_rec"),
        F.when(F.col("value").isNull(), F.col("key")).otherwise(
            rec.field_value("id", "bigint").cast("string")).alias("_id_key"),
    )
    body = F.struct("_tomb", "timestamp", "_rec")
    last = decoded.groupBy("_id_key").agg(
        F.max_by(body, F.struct("timestamp", "partition", "offset")).alias("_w"))
    return last.filter(~F.col("_w._tomb")).select(
        F.col("_id_key").alias("key"), *[F.col("_w._rec")[n].alias(n) for n in schema.field_names],
        F.col("_w.timestamp").alias("updated_at"),
    )


def deleted_keys(log: DataFrame, registry: Registry, topic: str | None = None) -> DataFrame:
    """Keys whose last usable record is a tombstone: topic, key, deleted_at, had_value."""
    usable = usable_records(log, registry, topic).select(
        "topic", "partition", "offset", "timestamp", "key", F.col("value").isNull().alias("_tomb"))
    last = last_per_key(usable, ["topic", "key"], ["timestamp", "_tomb"])
    return last.filter(F.col("_tomb")).select(
        "topic", "key", F.col("timestamp").alias("deleted_at"), F.col("_had_value").alias("had_value"))


def compact(log: DataFrame) -> DataFrame:
    """Log compaction: per (topic, partition, key) keep the record with the greatest offset.

    Tombstones and invalid records are kept like any other record, and
    offsets are unchanged. Compacting twice changes nothing.
    """
    log = log.select(*ENVELOPE)
    last = log.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "timestamp", "value"), F.col("offset")).alias("_w"))
    return last.select("topic", "partition", F.col("_w.offset").alias("offset"),
                       F.col("_w.timestamp").alias("timestamp"), "key", F.col("_w.value").alias("value"))
