"""Order pricing.

* ``order_lines`` expands each order's item list into (key, position, product_id).
* ``order_totals`` / ``unpriced_orders`` price an order as the sum of its
  listed products' current costs; an order that cannot be fully priced gets
  a reason instead of a partial total.
* ``price_by_fixed_product`` is the service as written: every order takes the
  cost of one fixed product key.
* ``price_single_item`` joins on the item list with brackets removed, so only
  one-item lists match.
* ``enrich_orders`` attaches customer, product and seller to every line.

Product keys are message keys (text); a listed id is looked up as its
decimal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import values
from orderflow.operators.lookup import lookup_join, spread_lookup

ORDER_FIELDS = ["id", "customer_id", "items_ordered", "order_status", "tracking_number", "create_time"]


def order_lines(orders: DataFrame, key: str = "key", items: str = "items_ordered") -> DataFrame:
    """One row per element of each parsing item list: key, position (0-based), product_id."""
    parsed = orders.select(F.col(key).alias("key"), values.item_list(F.col(items)).alias("_items"))
    return parsed.select("key", F.posexplode("_items").alias("position", "product_id"))


def product_costs(products: DataFrame) -> DataFrame:
    """Product key with its cost parsed (NULL when the text is not valid money)."""
    return products.select(F.col("key").alias("_pkey"), values.parse_money(F.col("product_cost")).alias("_cost"),
                           F.lit(True).alias("_known"))


# A list position and a product id packed into one bigint, so "first offending
# item in list order" is a plain ``min`` that hash aggregation can combine.
_POS_SHIFT = 4294967296


def _packed(position, product_id):
    return position.cast("bigint") * F.lit(_POS_SHIFT) + product_id.cast("bigint")


def _unpacked_id(packed):
    return F.pmod(packed, F.lit(_POS_SHIFT)).cast("int")


def price_orders(orders: DataFrame, products: DataFrame, identity: tuple[str, ...] = ("key",), hot: list | None = None) -> DataFrame:
    """Orders with ``total`` (decimal), or ``reason``/``item`` when they cannot be priced.

    One row per order (or order event); ``identity`` names the columns that
    tell them apart. A repeated id counts each time; ``[]`` totals 0.00.
    Reasons, first applying: ``bad_list`` (the list does not parse),
    ``unknown_item`` (a listed id is no product key), ``bad_cost`` (a listed
    product's cost is not valid money), ``total_overflow`` (the sum has over 16
    digits before the point); ``item`` is the first offending id in list order,
    if there is one.

    Plan: explode the lists, look every line up against the product table,
    then sum per order. An order's own columns travel with its first line
    alone, so that the shuffles grow with the number of listed items and the
    orders are read once. ``hot`` names product keys whose lines are spread
    over several tasks (see ``frequent_keys``).
    """
    others = [c for c in orders.columns if c not in identity]
    parsed = orders.select(*identity, F.struct(*others).alias("_order"), values.item_list(F.col("items_ordered")).alias("_items"))
    lines = parsed.select(*identity, "_order", F.isnull("_items").alias("_bad_list"), F.posexplode_outer("_items").alias("_pos", "_pid"))
    first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    lines = lines.select(*identity, F.when(first, F.col("_order")).alias("_order"), "_bad_list", "_pos", "_pid")
    joined = spread_lookup(lines, product_costs(products), F.col("_pid").cast("string"), F.col("_pkey"), hot or [],
                           F.struct(*identity), "left")
    unknown = F.col("_pid").isNotNull() & F.col("_known").isNull()
    bad_cost = F.col("_known").isNotNull() & F.col("_cost").isNull()
    agg = joined.groupBy(*identity).agg(
        F.first("_order", ignorenulls=True).alias("_order"), F.max("_bad_list").alias("_bad_list"),
        F.sum("_cost").alias("_sum"),
        F.min(F.when(unknown, _packed(F.col("_pos"), F.col("_pid")))).alias("_unknown"),
        F.min(F.when(bad_cost, _packed(F.col("_pos"), F.col("_pid")))).alias("_bad_cost"),
    )
    reason = (F.when(F.col("_bad_list"), F.lit("bad_list"))
              .when(F.col("_unknown").isNotNull(), F.lit("unknown_item"))
              .when(F.col("_bad_cost").isNotNull(), F.lit("bad_cost"))
              .when(F.col("_sum").isNotNull() & F.col("_sum").try_cast(values.MONEY_TYPE).isNull(), F.lit("total_overflow")))
    item = F.when(~F.col("_bad_list"), _unpacked_id(F.coalesce("_unknown", "_bad_cost")))
    total = F.when(F.col("reason").isNull(), F.coalesce(F.col("_sum"), F.lit(0)).try_cast(values.MONEY_TYPE))
    columns = [F.col(c) if c in identity else F.col(f"_order.{c}") for c in orders.columns]
    return agg.withColumns({"reason": reason, "item": item}).select(*columns, "reason", "item", total.alias("total"))


def order_totals(orders: DataFrame, products: DataFrame, hot: list | None = None) -> DataFrame:
    """Current orders that can be fully priced, with ``price`` text and ``total``."""
    priced = price_orders(orders.select("key", *ORDER_FIELDS), products, hot=hot)
    return priced.filter(F.col("reason").isNull()).select(
        "key", *ORDER_FIELDS, values.format_money(F.col("total")).alias("price"), "total")


def unpriced_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders that cannot be priced: key, first reason, first offending item."""
    priced = price_orders(orders.select("key", "items_ordered"), products)
    return priced.filter(F.col("reason").isNotNull()).select("key", "reason", "item")


def price_by_fixed_product(orders: DataFrame, products: DataFrame, fixed_key: str = "1000000") -> DataFrame:
    """Every order priced with the unparsed cost of the product under ``fixed_key``.

    The lookup side is filtered to one key before the join, so it holds at
    most one row (the table has one row per key) and is broadcast; the join is
    an equi-join on the constant key. No rows result if the key is absent.
    """
    fixed = products.filter(F.col("key") == F.lit(fixed_key)).select(
        F.col("key").alias("_fixed_key"), F.col("product_cost").alias("price"))
    keyed = orders.withColumn("_fixed_key", F.lit(fixed_key))
    return keyed.join(F.broadcast(fixed), "_fixed_key").select(*orders.columns, "price")


def price_single_item(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose item list without brackets equals a product key, priced with its unparsed cost."""
    table = products.select(F.col("key").alias("_pkey"), F.col("product_cost").alias("price"))
    joined = lookup_join(orders, table, values.strip_brackets(F.col("items_ordered")) == F.col("_pkey"))
    return joined.select(*orders.columns, "price")


def enrich_orders(orders: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order line with its customer, product and (if known) seller."""
    lines = orders.select(F.col("key").alias("order_key"), "customer_id",
                          values.item_list(F.col("items_ordered")).alias("_items")).select(
        "order_key", "customer_id", F.posexplode("_items").alias("position", "product_id"))
    cust = customers.select(F.col("key").alias("_ckey"), "customer_name", "customer_email", "customer_address")
    prod = products.select(F.col("key").alias("_pkey"), "product_name", "product_cost", "seller_id")
    sell = sellers.select(F.col("key").alias("_skey"), "seller_name", "seller_company")
    out = lookup_join(lines, cust, F.col("customer_id") == F.col("_ckey"))
    out = lookup_join(out, prod, F.col("product_id").cast("string") == F.col("_pkey"))
    out = lookup_join(out, sell, F.col("seller_id") == F.col("_skey"), "left")
    return out.select("order_key", "position", "product_id", "customer_id", "customer_name", "customer_email",
                      "customer_address", "product_name", "product_cost", "seller_id", "seller_name",
                      "seller_company")
