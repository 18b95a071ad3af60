"""Topic logs.

A topic log has the envelope of Spark's Kafka source:
``topic string, partition int, offset bigint, timestamp timestamp,
key string, value binary``. A NULL value is a tombstone. A record may be
read twice (same topic, partition and offset); such copies are identical.

Locally the logs are Parquet tables; on a cluster with the Kafka connector the
same envelope comes from ``spark.read.format("kafka")`` (see ``read_kafka``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value"]
ENVELOPE_DDL = "topic string, partition int, offset bigint, timestamp timestamp, key string, value binary"
RECORD_ID = ["topic", "partition", "offset"]


def envelope(df: DataFrame) -> DataFrame:
    return df.select(*ENVELOPE)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a record read twice collapse.

    Copies are identical, so callers project and check first and deduplicate
    the narrow result: the shuffle then carries only the columns a report
    needs, never whole message values it does not return.
    """
    return df.dropDuplicates(RECORD_ID)


def union_logs(logs: list[DataFrame]) -> DataFrame:
    """One subscription over several topics: the union of their envelopes."""
    out = None
    for log in logs:
        log = envelope(log)
        out = log if out is None else out.unionByName(log)
    return out


def replay(log: DataFrame, from_offsets: dict[int, int] | None = None) -> DataFrame:
    """Retained history from the earliest offset, or from given per-partition offsets.

    Partitions not named start at their earliest offset. The filter is a plain
    predicate on (partition, offset), so it reaches the Parquet scan.
    """
    log = envelope(log)
    if from_offsets:
        cond: Column = F.lit(True)
        for part, start in from_offsets.items():
            cond = cond & ((F.col("partition") != F.lit(int(part))) | (F.col("offset") >= F.lit(int(start))))
        log = log.filter(cond)
    return distinct_records(log)


def read_kafka(spark: SparkSession, bootstrap: str, topics: list[str], **options) -> DataFrame:
    """Batch read of topics from the earliest offset with the Kafka connector, if installed."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"), "value")
