"""Named Parquet tables under one folder.

A table folder holds one ``<name>.parquet`` per table: the four topic logs
(``order_log``, ``product_log``, ``customer_log``, ``seller_log``), the text
lines queued for publishing (``payload_lines``), the merchant database
snapshots (``merchant_*``) and the schema registry (``schema_subjects``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderflow.schemas import Registry, load_registry
from orderflow.sources.topics import ENVELOPE_DDL

LOG_TABLES = {
    "orders": "order_log",
    "products": "product_log",
    "customers": "customer_log",
    "sellers": "seller_log",
}

MERCHANT_TABLES = {
    "customers": "merchant_customers",
    "sellers": "merchant_sellers",
    "products": "merchant_products",
    "orders": "merchant_orders",
}


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def log(self, topic: str) -> DataFrame:
        return self.spark.read.schema(ENVELOPE_DDL).parquet(self.path(LOG_TABLES[topic]))

    def merchant(self, entity: str) -> DataFrame:
        return self.table(MERCHANT_TABLES[entity])

    @cached_property
    def registry(self) -> Registry:
        """The folder's schema registry, read once for each ``Tables``."""
        return load_registry(self.table("schema_subjects"))
