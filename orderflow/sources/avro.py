"""Avro data files under registered schemas.

Records are written with the registered schema as the writer schema and read
back with a reader schema; Avro schema resolution fills fields the writer
lacked with the reader's defaults. The short format name ``avro`` needs the
spark-avro module on the classpath; the built-in file format class is used
when it is not.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, schema_json: str) -> str:
    """Write ``df`` as Avro files under ``schema_json``; returns the format name used."""
    for fmt in ("avro", AVRO_CLASS):
        try:
            df.write.format(fmt).option("avroSchema", schema_json).save(path)
            return fmt
        except AnalysisException as err:
            if "Failed to find data source" not in str(err):
                raise
    raise RuntimeError("no Avro data source available")


def read_avro(spark: SparkSession, path: str, reader_schema_json: str, fmt: str = AVRO_CLASS) -> DataFrame:
    return spark.read.format(fmt).option("avroSchema", reader_schema_json).load(path)
