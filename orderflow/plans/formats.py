"""Converting topic records to and from Avro data files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import consume
from orderflow.sources import avro
from orderflow.sources.tables import Tables
from orderflow.storage import run_dir


def convert_records_to_avro(spark: SparkSession, base_dir: str, topic: str = "products",
                            reader_schema: str | None = None) -> DataFrame:
    """A topic's valid records written as Avro under the registered schema, then read back.

    ``reader_schema`` defaults to the registered schema; another version
    resolves against the written data (new fields take their defaults).
    """
    t = Tables(spark, base_dir)
    schema = t.registry.latest(topic)
    records = consume.typed_records(t.log(topic), t.registry, topic).select(*schema.field_names)
    path = run_dir(spark, f"{topic}-avro")
    fmt = avro.write_avro(records, path, schema.text)
    return avro.read_avro(spark, path, reader_schema or schema.text, fmt)
