"""Consuming topics: decoding records and rendering them as log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderflow.functions import records as rec
from orderflow.schemas import Registry
from orderflow.sources.topics import ENVELOPE, distinct_records


def rendered(checked: DataFrame, registry: Registry, topics) -> Column:
    """A checked record as a JSON object with defaults filled, ``null`` for a tombstone; NULL if it is no valid record."""
    bodies = None
    for t in topics:
        schema = registry.latest(t)
        body = rec.record_json(schema, F.struct(*rec.decoded_fields(schema)))
        bodies = F.when(F.col("topic") == F.lit(t), body) if bodies is None else bodies.when(F.col("topic") == F.lit(t), body)
    return F.when(rec.usable(checked), F.when(F.col("value").isNull(), F.lit("null")).otherwise(bodies))


def log_line(rendering: Column) -> Column:
    return F.concat(F.lit("[["), F.col("topic"), F.lit("]] "), rendering)


def rendered_records(logs: DataFrame, registry: Registry, topics, undecodable: Observation | None = None) -> DataFrame:
    """Distinct usable records of several topics, each rendered as JSON ('null' for a tombstone).

    Records that fail validation are dropped; ``undecodable``, when given,
    counts them as ``records`` once the query has run, each once however often
    it was read.
    """
    checked = rec.check_records(logs.select(*ENVELOPE), registry, topics)
    rendering = rendered(checked, registry, topics)
    records = distinct_records(checked.select("topic", "partition", "offset", "key", rendering.alias("rendering")))
    if undecodable is not None:
        records = records.observe(undecodable, F.count(F.when(F.col("rendering").isNull(), 1)).alias("records"))
    return records.filter(F.col("rendering").isNotNull())


def record_log_lines(logs: DataFrame, registry: Registry, topics, undecodable: Observation | None = None) -> DataFrame:
    """``[[topic]] rendering`` per usable record of a multi-topic subscription."""
    records = rendered_records(logs, registry, topics, undecodable)
    return records.select("topic", "partition", "offset", "key", log_line(F.col("rendering")).alias("line"))


def typed_records(log: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Distinct valid non-tombstone records of one topic as typed columns (defaults filled)."""
    schema = registry.latest(topic)
    checked = rec.check_records(log.select(*ENVELOPE), registry, [topic])
    valid = checked.filter(F.col("value").isNotNull() & F.col("reason").isNull())
    typed = valid.select("topic", "partition", "offset", "key", *rec.decoded_fields(schema))
    return distinct_records(typed).drop("topic")
