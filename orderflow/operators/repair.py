"""Repair of rejected records whose content leaves no doubt.

Producers send numbers as text, text as numbers, explicit nulls, fields that
the schema lacks, and frames under a wrong id. Where the body still is one JSON
object, these faults can be undone without guessing; anything else is lost. A
repaired record is worth publishing only if its key has no newer state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import frames
from orderflow.functions import records as rec
from orderflow.operators.lookup import frequent_keys, spread_lookup
from orderflow.schemas import DATA_TOPICS, Field, RecordSchema, Registry

_INTEGER = r"\A(?:0|-?[1-9][0-9]*)\z"


def _int_from_text(text: Column) -> Column:
    """Decimal text of a signed 32-bit integer as that integer, else NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def _restored(field: Field) -> Column:
    """The field's value in its schema type, NULL when it is absent, null or of no use."""
    kind = F.col(rec.kind_col(field.name))
    text = rec.field_value(field.name, "string")
    if field.type == "int":
        return F.when(kind == "BIGINT", rec.field_value(field.name, "int")).when(kind == "STRING", _int_from_text(text))
    # Integers beyond 64 bits are decimals without a fraction.
    return F.when(kind.isin("STRING", "BIGINT"), text).when(
        kind.rlike(r"^DECIMAL\(\d+,0\)$") & (F.length(F.regexp_replace(text, "-", "")) > 18), text)


def _repaired_body(schema: RecordSchema) -> Column:
    """The repaired record as JSON with every field, NULL when a field can't be restored."""
    values, broken = [], F.lit(False)
    for field in schema.fields:
        kind = F.col(rec.kind_col(field.name))
        value, absent = _restored(field), kind.isNull() | (kind == "VOID")
        broken = broken | (~absent & value.isNull())
        if field.name == "id":
            value = F.when(absent, _int_from_text(F.col("key")) if field.type == "int" else F.col("key")).otherwise(value)
        if field.has_default:
            value = F.coalesce(value, F.lit(field.default).cast(field.spark_type))
        else:
            broken = broken | value.isNull()
        values.append(value.alias(field.name))
    return F.when(~broken, rec.record_json(schema, F.struct(*values)))


def repair_bodies(rejected: DataFrame, registry: Registry, topics=DATA_TOPICS) -> DataFrame:
    """Add ``body`` to records with a ``reason``: the repaired JSON object, NULL when the record is lost.

    Fields that the topic's newest schema lacks and explicit nulls are dropped;
    integers and their decimal text become what the schema asks for; a missing
    id comes from the key. A value without a valid first byte has no frame, so
    all of it is read.
    """
    content = F.when(F.col("reason") == "bad_magic", F.col("value").cast("string")).otherwise(frames.body_text(F.col("value")))
    parsed = rec.parse_text(rejected, content, rec.schema_field_names(registry, topics))
    body = F.lit(None).cast("string")
    for topic in topics:
        body = F.when(F.col("topic") == topic, _repaired_body(registry.latest(topic))).otherwise(body)
    return parsed.select(*rejected.columns, F.when(F.col(rec.KEYS_COL).isNotNull(), body).alias("body"))


def newest_by_partition(usable: DataFrame) -> DataFrame:
    """``topic``, ``key`` and ``newest``: the key's greatest offset and time in each partition that holds it."""
    ends = usable.groupBy("topic", "key", "partition").agg(F.max("offset").alias("offset"), F.max("timestamp").alias("timestamp"))
    return ends.groupBy("topic", "key").agg(F.collect_list(F.struct("partition", "offset", "timestamp")).alias("newest"))


def repair_outcomes(repaired: DataFrame, usable: DataFrame) -> DataFrame:
    """Add ``outcome`` to the records of ``repair_bodies``: ``repaired``, ``superseded`` or ``lost``.

    A record is superseded if its key has a later one among ``usable``: a
    greater offset in its own partition or a later time in another. ``body``
    stays only where the outcome is ``repaired``. Records without a key are
    never superseded. ``repaired`` is read twice, so it should be stored.
    """
    newest = newest_by_partition(usable.filter(F.col("key").isNotNull())).select(
        F.concat("topic", F.lit("\0"), "key").alias("_of"), "newest")
    entity = F.concat("topic", F.lit("\0"), "key")
    joined = spread_lookup(repaired, newest, entity, F.col("_of"), frequent_keys(repaired, entity), F.col("offset"), how="left")
    later = F.exists("newest", lambda n: F.when(n["partition"] == F.col("partition"), n["offset"] > F.col("offset"))
                     .otherwise(n["timestamp"] > F.col("timestamp")))
    outcome = F.when(F.col("body").isNull(), "lost").when(later, "superseded").otherwise("repaired")
    return joined.withColumn("outcome", outcome).withColumn("body", F.when(F.col("outcome") == "repaired", F.col("body"))).drop(
        "_of", "newest")
