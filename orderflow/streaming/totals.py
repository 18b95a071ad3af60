"""Keeping the total of every current order up to date.

One query reads the order and the product log together. Each micro-batch
brings the keys that changed in either and updates three bucketed tables:
current orders, current products and totals. Priced anew are the orders that
changed and those that list a changed product, whenever they arrived.

An index from products to the orders that list them finds the latter. It is
bucketed by product and grows by the lists of the orders that change; an order
that no longer lists a product is only priced once more than needed. So a
product change reads its bucket of the index and the buckets of the orders
found, not all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import pricing
from orderflow.schemas import Registry
from orderflow.streaming import tables
from orderflow.streaming.batches import SNAPSHOT_EVERY, read_since_snapshot, stored_batch

_LISTINGS = "product string, key string, bucket int"


def read_totals(spark: SparkSession, base: str, registry: Registry) -> DataFrame:
    """The current totals under ``base``: all order columns, ``price`` and ``total``."""
    return tables.read_table(spark, f"{base}/totals", _totals_ddl(registry)).select(
        "key", *pricing.ORDER_FIELDS, "price", "total")


def _totals_ddl(registry: Registry) -> str:
    return f"key string, {registry.latest('orders').ddl()}, price string, total decimal(18,2)"


def note_listings(orders: DataFrame, index: str, batch_id: int, buckets: int) -> None:
    """Add the products that ``orders`` list to the index, as what micro-batch ``batch_id`` wrote."""
    listed = pricing.order_lines(orders).select(F.col("product_id").cast("string").alias("product"), "key").withColumn(
        "bucket", tables.key_bucket(buckets, "product"))
    if batch_id and batch_id % SNAPSHOT_EVERY == 0:
        earlier = read_since_snapshot(orders.sparkSession, index, _LISTINGS, batch_id)
        listed = listed.unionByName(earlier.select(*listed.columns))
    listed.distinct().hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{index}/batch_id={batch_id}")


def orders_listing(products: DataFrame, index: str, batch_id: int, buckets: int) -> DataFrame:
    """Keys of the orders that listed one of ``products`` (``product``) before micro-batch ``batch_id``.

    Read are the products' buckets of the index alone. Orders that the micro-batch itself brings are priced anyway.
    """
    touched = tables.buckets_of(products, buckets, "product")
    listings = read_since_snapshot(products.sparkSession, index, _LISTINGS, batch_id)
    return listings.filter(F.col("bucket").isin(touched)).join(products, "product", "left_semi").select("key").distinct()


def start_totals(orders: DataFrame, products: DataFrame, registry: Registry, base: str, checkpoint: str,
                 available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """Start keeping the totals under ``base`` up to date with both streams.

    Records read twice change nothing, and a retried micro-batch replaces what
    it wrote. ``buckets`` should grow with the tables and stay the same for their lifetime.
    """
    streams = {"orders": orders, "products": products}
    events = [tables.changelog_events(stream, registry, topic) for topic, stream in streams.items()]
    state = tables.changelog_state(events[0].unionByName(events[1], allowMissingColumns=True))

    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = stored_batch(changed, f"{base}/_changes", batch_id)
        ddls = {}
        for topic in streams:
            schema = registry.latest(topic)
            ddls[topic] = f"key string, {schema.ddl()}, updated_at timestamp"
            own = changed.filter(F.col("topic") == topic)
            rows = tables.visible_rows(own, schema.field_names)
            tables.replace_keys(f"{base}/{topic}", ddls[topic], own, rows, batch_id, buckets)
            if topic == "orders":
                note_listings(rows, f"{base}/_listings", batch_id, buckets)

        affected = changed.filter(F.col("topic") == "orders").select("key")
        repriced = changed.filter(F.col("topic") == "products").select(F.col("key").alias("product"))
        if batch_id and not repriced.isEmpty():
            affected = affected.union(orders_listing(repriced, f"{base}/_listings", batch_id, buckets)).distinct()
        affected = stored_batch(affected, f"{base}/_affected", batch_id)
        touched = tables.buckets_of(affected, buckets)
        orders_now = tables.read_table(spark, f"{base}/orders", ddls["orders"], only=touched)
        products_now = tables.read_table(spark, f"{base}/products", ddls["products"])
        totals = pricing.order_totals(orders_now.join(affected, "key", "left_semi"), products_now)
        tables.replace_keys(f"{base}/totals", _totals_ddl(registry), affected, totals, batch_id, buckets, touched)

    writer = state.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
