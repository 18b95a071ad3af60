"""How the totals of re-sent orders move with product prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import values
from orderflow.operators import sequences
from orderflow.sources.topics import RECORD_ID
from orderflow.storage import run_dir

TOTAL_TYPE = "decimal(38,2)"


def totals_at_event_time(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order events with ``items`` (sorted ids) and ``total`` at the product costs of their own time.

    ``orders`` and ``products`` are usable records with ``tombstone``, stored or
    cheap to read. A product's value for an event is that of its last record, in
    log order, among those no later than the event. Events without a total are
    left out. The others have ``_ord`` and ``_chunk`` from ``log_order_columns``,
    where only large keys are cut.

    Product records and order lines of one product meet in one ordered scan
    rather than in a join of every line with every price. The scan of a hot
    product is cut by time.
    """
    special = sequences.special_keys(products, ["key"])
    ordered = sequences.log_order_columns(orders, ["key"], special=sequences.special_keys(orders, ["key"]))
    # Stored, so that each list is parsed once although the scans read their input several times. A filter before that
    # would parse it again.
    path = run_dir(orders.sparkSession, "order-events")
    ordered.filter(~F.col("tombstone")).withColumn("items", F.sort_array(values.item_list(F.col("items_ordered")))).drop(
        "tombstone", "items_ordered").write.parquet(path)
    events = orders.sparkSession.read.parquet(path).filter(F.col("items").isNotNull())
    lines = events.select(*RECORD_ID, "timestamp", F.lit(1).alias("_line"),
                          F.explode(F.col("items").cast("array<string>")).alias("_product"))
    cost = F.when(~F.col("tombstone"), values.parse_money(F.col("product_cost")))
    # This scan is cut by time, so that large keys matter here only if they are spread.
    known = sequences.log_order_columns(products, ["key"], special=special.filter("_spread"))
    prices = known.select(F.col("key").alias("_product"), "timestamp", F.lit(0).alias("_line"),
                             F.struct("_ord", cost.alias("cost")).alias("_price"))
    both = lines.unionByName(prices, allowMissingColumns=True).withColumn("_at", F.struct("timestamp", "_line"))
    minute = F.floor(F.unix_micros("timestamp") / F.lit(sequences.DEFAULT_TIME_CHUNK_US)).cast("bigint")
    large = sequences.large_keys(lines, ["_product"]).union(special.filter("_large").select("key")).distinct()
    priced = sequences.running_max_before(both, ["_product"], "_at", "_price", "_current", minute, large=large)
    sums = priced.filter(F.col("_line") == 1).groupBy(*RECORD_ID).agg(
        F.sum("_current.cost").cast(TOTAL_TYPE).alias("_sum"),
        (F.count("_current.cost") == F.count(F.lit(1))).alias("_complete"))
    total = F.when(F.size("items") == 0, F.lit(0).cast(TOTAL_TYPE)).when(F.col("_complete"), F.col("_sum"))
    return events.join(sums, RECORD_ID, "left").withColumn("total", total).drop("_sum", "_complete").filter(
        F.col("total").isNotNull())


def order_drift(priced: DataFrame) -> DataFrame:
    """Priced events whose key's preceding priced event lists the same items at another total."""
    bills = priced.select("partition", "offset", "key", "customer_id", "_ord", "_chunk", F.struct("items", "total").alias("_bill"))
    follow = sequences.previous_value(bills, ["key"], "_bill", "_before", few_cut=True)
    total, before = F.col("_bill.total"), F.col("_before.total")
    moved = (F.col("_before.items") == F.col("_bill.items")) & (before != total)
    return follow.filter(moved).select("partition", "offset", "key", "customer_id", before.alias("previous_total"), total.alias("total"),
                                       (total - before).cast(TOTAL_TYPE).alias("change"))
