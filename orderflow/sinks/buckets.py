"""Parquet tables in buckets by key, into which few rows can be inserted cheaply.

A table has a folder for each bucket of its keys. An insert rewrites only the
buckets that get rows, each as a whole, so that it can be repeated after a
failure without storing a row twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none."""
    try:
        return spark.read.parquet(f"{path}/rows").drop("bucket")
    except AnalysisException:
        return None


def create_table(rows: DataFrame, path: str, key: str = "id", buckets: int = BUCKETS) -> None:
    rows.withColumn("bucket", _bucket(key, buckets)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/rows")


def insert_rows(rows: DataFrame, path: str, key: str = "id", buckets: int = BUCKETS) -> None:
    """Add ``rows``, which replace those under the same keys; ``buckets`` is that of ``create_table``."""
    spark = rows.sparkSession
    placed = rows.withColumn("bucket", _bucket(key, buckets))
    touched = [r[0] for r in placed.select("bucket").distinct().collect()]
    if not touched:
        return
    kept = spark.read.parquet(f"{path}/rows").filter(F.col("bucket").isin(touched)).join(rows.select(key), key, "left_anti")
    # Stored apart first: what is read can't be overwritten at the same time.
    staged = f"{path}/_inserts/{uuid.uuid4().hex}"
    kept.unionByName(placed).write.parquet(staged)
    (spark.read.parquet(staged).hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(f"{path}/rows"))
