"""The state of an entity as it stood at the time of an event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import values
from orderflow.operators import sequences
from orderflow.storage import run_dir


def state_as_of(events: DataFrame, key: Column, time: Column, records: DataFrame, fields: list[str]) -> DataFrame:
    """``events`` with ``fields`` of the entity under ``key`` as of ``time``.

    ``records`` are usable records with ``tombstone``, stored or cheap to read.
    The state is the last of them, in log order, with a timestamp no later than
    ``time``. Without one, after a tombstone, and for events without key or
    time, the fields are NULL; every event stays.

    Events and records of a key meet in one ordered scan, so that not all versions
    of a key meet all its events. The scan of a hot key is cut by time.
    """
    special = sequences.special_keys(records, ["key"])
    minute = F.floor(F.unix_micros("_at.timestamp") / F.lit(sequences.DEFAULT_TIME_CHUNK_US)).cast("bigint")
    body = F.when(~F.col("tombstone"), F.struct(*fields))
    # This scan is cut by time, so that large keys matter here only if they are spread.
    known = sequences.log_order_columns(records, ["key"], special=special.filter("_spread")).select(
        F.col("key").alias("_key"), F.struct("timestamp", F.lit(0).alias("event")).alias("_at"),
        F.struct("_ord", body.alias("body")).alias("_version")).withColumn("_slot", minute)
    asked = events.select(F.struct("*").alias("_event"), F.when(time.isNotNull(), key).alias("_key"),
                          F.struct(time.alias("timestamp"), F.lit(1).alias("event")).alias("_at"))
    # Events that can't have a state are dealt to all tasks.
    asked = asked.withColumn("_slot", F.when(F.col("_key").isNull(), F.xxhash64("_event")).otherwise(minute))
    # Stored, as the search for hot keys reads the events too and the next lookup would repeat all earlier ones.
    path = run_dir(events.sparkSession, "as-of")
    asked.write.parquet(f"{path}/events")
    asked = events.sparkSession.read.parquet(f"{path}/events")
    large = sequences.large_keys(asked.dropna(subset="_key"), ["_key"]).union(special.filter("_large").select("key")).distinct()
    both = asked.unionByName(known, allowMissingColumns=True)
    found = sequences.running_max_before(both, ["_key"], "_at", "_version", "_state", F.col("_slot"), large=large).filter(
        F.col("_event").isNotNull())
    return found.select("_event.*", *[F.col(f"_state.body.{f}").alias(f) for f in fields])


def sales_facts(orders: DataFrame, products: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per listed item of the current ``orders``, with the details that held when the order was placed.

    The other arguments are record histories as ``state_as_of`` takes them.
    """
    # Orders without items give no lines below; a filter here would parse every list a second time.
    placed = orders.select(F.col("key").alias("order_key"), values.parse_epoch_ms(F.col("create_time")).alias("ordered_at"), "customer_id",
                           values.item_list(F.col("items_ordered")).alias("_items"))
    at = F.col("ordered_at")
    placed = state_as_of(placed, F.col("customer_id"), at, customers, ["customer_address"])
    lines = placed.select("order_key", F.posexplode("_items").alias("position", "product_id"), "ordered_at", "customer_id", "customer_address")
    lines = state_as_of(lines, F.col("product_id").cast("string"), at, products, ["product_name", "product_cost", "seller_id"])
    lines = state_as_of(lines, F.col("seller_id"), at, sellers, ["seller_company"])
    return lines.select("order_key", "position", "product_id", "ordered_at", "customer_id", "customer_address", "product_name",
                        values.parse_money(F.col("product_cost")).alias("cost"), "seller_id", "seller_company")
