"""Reports over current tables and priced orders.

All of them are hash aggregations (with map-side combine) and joins; hot
groups such as the default customer are combined partially before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import text, values
from orderflow.operators import sequences
from orderflow.operators.lookup import lookup_join, spread_lookup
from orderflow.operators.pricing import order_lines

MILLIS_PER_DAY = 86400000


def customer_spend(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").try_cast(values.MONEY_TYPE).alias("spend"))


def seller_revenue(totals: DataFrame, products: DataFrame, hot: list | None = None) -> DataFrame:
    """Per seller: listed elements of the priced orders ``totals``, distinct orders, and their summed product costs.

    ``hot`` names product keys whose lines are spread over several tasks (see ``frequent_keys``).
    """
    lines = order_lines(totals)
    prod = products.select(F.col("key").alias("_pkey"), "seller_id",
                           values.parse_money(F.col("product_cost")).alias("_cost"))
    joined = spread_lookup(lines, prod, F.col("product_id").cast("string"), F.col("_pkey"), hot or [], F.col("key"))
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("key").alias("orders"),
        F.sum("_cost").try_cast(values.MONEY_TYPE).alias("revenue"))


def product_demand(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("units"),
                                           F.count_distinct("key").alias("orders"))


def daily_order_revenue(totals: DataFrame) -> DataFrame:
    """Priced orders and revenue per UTC calendar day of creation (independent of session zone)."""
    ts = values.parse_epoch_ms(F.col("create_time"))
    day = F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(MILLIS_PER_DAY)).cast("int"))
    return totals.filter(ts.isNotNull()).groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").try_cast(values.MONEY_TYPE).alias("revenue"))


def order_total_percentiles(totals: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Exact count and approximate 50th/90th/99th percentiles of order totals."""
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = totals.agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def order_status_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def seller_catalog(products: DataFrame) -> DataFrame:
    return products.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("key")).alias("product_keys"),
        F.sum(F.col("product_quantity").cast("bigint")).alias("stock"))


def dangling_references(orders: DataFrame, customers: DataFrame, products: DataFrame,
                        sellers: DataFrame) -> DataFrame:
    """References between current entities that point at nothing."""
    cust_keys = customers.select(F.col("key").alias("_ref"))
    prod_keys = products.select(F.col("key").alias("_ref"))
    sell_keys = sellers.select(F.col("key").alias("_ref"))
    order_customer = orders.select(F.lit("order_customer").alias("relation"), F.col("key").alias("source_key"),
                                   F.col("customer_id").alias("ref")).join(
        cust_keys, F.col("ref") == F.col("_ref"), "left_anti")
    listed = order_lines(orders).select(F.col("key").alias("source_key"),
                                        F.col("product_id").cast("string").alias("ref")).distinct()
    order_product = listed.join(prod_keys, F.col("ref") == F.col("_ref"), "left_anti").select(
        F.lit("order_product").alias("relation"), "source_key", "ref")
    product_seller = products.select(F.lit("product_seller").alias("relation"), F.col("key").alias("source_key"),
                                     F.col("seller_id").alias("ref")).join(
        sell_keys, F.col("ref") == F.col("_ref"), "left_anti")
    return order_customer.unionByName(order_product).unionByName(product_seller)


def duplicate_entity_details(entities: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Keys of one entity whose normalized detail fields are all equal, grouped.

    ``entities`` maps an entity name to its current table and detail fields.
    Group sizes come from an aggregation; members are joined back to their
    group's statistics instead of collecting a group into one row.
    """
    out = None
    for entity, (df, fields) in entities.items():
        norm = df.select(F.lit(entity).alias("entity"), "key",
                         F.to_json(F.array(*[text.normalized(F.col(f)) for f in fields])).alias("_details"))
        groups = norm.groupBy("entity", "_details").agg(
            F.count(F.lit(1)).alias("group_size"), F.min("key").alias("group_key")).filter(
            F.col("group_size") >= 2)
        members = norm.join(groups, ["entity", "_details"]).select("entity", "key", "group_key", "group_size")
        out = members if out is None else out.unionByName(members)
    return out


def stale_products(products: DataFrame, log: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Current products whose last change is more than ``max_age_days`` older than the log's newest record.

    The reference time is the greatest timestamp in the product log, so the
    report depends on the data, not on when it runs. It is a one-row
    aggregate joined on a constant key (a broadcast of one row).
    """
    newest = log.agg(F.max("timestamp").alias("_now")).withColumn("_one", F.lit(1))
    aged = products.withColumn("_one", F.lit(1)).join(F.broadcast(newest), "_one")
    age_ms = F.floor((F.unix_micros(F.col("_now")) - F.unix_micros(F.col("updated_at"))) / 1000)
    days = (age_ms / F.lit(MILLIS_PER_DAY)).cast("double")
    return aged.filter(age_ms > F.lit(int(max_age_days) * MILLIS_PER_DAY).cast("bigint")).select(
        "seller_id", "key", "product_name", "updated_at", F.round(days, 3).alias("age_days"))


def stock_shortfalls(orders: DataFrame, products: DataFrame, waiting: tuple[str, ...] = ("SUBMITTED", "PROCESSED")
                     ) -> DataFrame:
    """Products whose stock is below what orders in a ``waiting`` status list.

    Items are counted per order first, so that a product in a large share of
    the orders is combined before its rows meet.
    """
    lines = order_lines(orders.filter(F.col("order_status").isin(*waiting)))
    per_order = lines.groupBy("product_id", "key").agg(F.count(F.lit(1)).alias("_listed"))
    needs = per_order.groupBy("product_id").agg(F.sum("_listed").alias("needed"), F.count(F.lit(1)).alias("orders"))
    stock = products.select(F.col("key").alias("_pkey"), "product_name", "seller_id",
                            F.col("product_quantity").alias("stock"))
    short = lookup_join(needs, stock, F.col("product_id").cast("string") == F.col("_pkey")).filter(
        F.col("needed") > F.col("stock"))
    return short.select("product_id", "product_name", "seller_id", "stock", "needed", "orders",
                        (F.col("needed") - F.col("stock")).alias("missing"))


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products listed in one order, with ``lift``: how much more often than chance.

    Orders with equal lists are counted first, so that a common list is
    expanded into its pairs once.
    """
    items = F.array_sort(F.array_distinct(values.item_list(F.col("items_ordered"))))
    lists = orders.select(items.alias("items")).filter(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    singles = lists.select(F.explode("items").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("orders"))
    firsts = lists.filter(F.size("items") > 1).select("items", "n", F.posexplode("items").alias("at", "product_a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = firsts.select("n", "product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.sum("n").alias("orders"))
    counted = pairs.join(singles.select(F.col("id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a").join(
        singles.select(F.col("id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
    total = lists.agg(F.sum("n").alias("_total")).withColumn("_one", F.lit(1))  # one row
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", (F.col("orders").cast("double") * F.col("_total") / chance).alias("lift"))


def shippable_orders(orders: DataFrame, products: DataFrame, waiting: tuple[str, ...] = ("SUBMITTED", "PROCESSED")) -> DataFrame:
    """Waiting orders with ``ready`` and ``short_items``, served from stock by creation time, then key.

    An order keeps its claim on stock even if it can't be sent. A product's
    claims are summed day by day, so that one in many orders is not summed in
    one task.
    """
    created = F.coalesce(F.unix_millis(values.parse_epoch_ms(F.col("create_time"))), F.lit(values.MAX_EPOCH_MS + 1))
    items = values.item_list(F.col("items_ordered"))
    served = orders.filter(F.col("order_status").isin(*waiting) & (F.size(items) > 0)).select("key", "customer_id", created.alias("_at"), items.alias("_items"))
    needs = served.select("key", "customer_id", "_at", F.explode("_items").alias("product_id")).groupBy(
        "key", "customer_id", "_at", "product_id").agg(F.count(F.lit(1)).alias("_pieces"))
    claims = sequences.running_sum(needs, ["product_id"], [F.col("_at"), F.col("key")], "_pieces", "_claimed",
                                   F.floor(F.col("_at") / MILLIS_PER_DAY))
    stock = products.select(F.col("key").alias("_pkey"), F.col("product_quantity").alias("_stock"))
    found = lookup_join(claims, stock, F.col("product_id").cast("string") == F.col("_pkey"), "left")
    short = F.when(F.coalesce(F.col("_claimed") > F.col("_stock"), F.lit(True)), F.col("product_id"))
    return found.groupBy("key", "customer_id").agg(F.array_sort(F.collect_list(short)).alias("short_items")).select(
        "key", "customer_id", (F.size("short_items") == 0).alias("ready"), "short_items")
