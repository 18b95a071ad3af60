"""The pricing rules on a small hand-checked sample: a product published twice under one key."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from orderflow.functions import values
from orderflow.operators import changelog, pricing
from orderflow.sources.tables import Tables
from orderflow.sources.topics import ENVELOPE_DDL

# Made-up sample catalogue, in publishing order: the third record reuses key 1000000.
PRODUCTS = [
    ("310", 310, "$12.25"), ("1000000", 1000000, "$8.40"), ("1000000", 455, "$0.75"), ("78", 78, "$230.00"), ("912", 912, "$19.99"),
]
ORDERS = [(21, "[1000000]"), (22, "[310, 78]"), (23, "[455]"), (24, "[912, 455, 310]"), (25, "[78, 78, 1000000]")]


def _log(spark, topic, schema_id, records):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
    rows = [(topic, 0, i, ts + dt.timedelta(seconds=i), key,
             bytes([0]) + schema_id.to_bytes(4, "big") + json.dumps(body).encode())
            for i, (key, body) in enumerate(records)]
    return spark.createDataFrame(rows, ENVELOPE_DDL)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    reg = Tables(spark, small_dir).registry
    products = _log(spark, "products", reg.latest("products").schema_id,
                    [(k, {"id": i, "product_name": f"Item {i}", "product_cost": c}) for k, i, c in PRODUCTS])
    orders = _log(spark, "orders", reg.latest("orders").schema_id,
                  [(str(i), {"id": i, "items_ordered": items, "create_time": "1"}) for i, items in ORDERS])
    current_orders = changelog.latest_entities(orders, reg, "orders").select("key", *pricing.ORDER_FIELDS)
    return (current_orders, changelog.latest_entities(products, reg, "products"),
            changelog.latest_entities_by_id(products, reg, "products"))


def _prices(df):
    return {r["key"]: r["price"] for r in df.collect()}


def test_fixed_key_gives_every_order_the_last_value_of_that_key(tables):
    orders, by_key, _ = tables
    assert _prices(pricing.price_by_fixed_product(orders, by_key)) == {str(i): "$0.75" for i, _ in ORDERS}


def test_single_item_lookup(tables):
    orders, by_key, by_id = tables
    assert _prices(pricing.price_single_item(orders, by_key)) == {"21": "$0.75"}
    assert _prices(pricing.price_single_item(orders, by_id)) == {"21": "$8.40", "23": "$0.75"}


def test_totals_by_message_key_and_by_id(tables):
    orders, by_key, by_id = tables
    assert _prices(pricing.order_totals(orders, by_key)) == {"21": "$0.75", "22": "$242.25", "25": "$460.75"}
    assert _prices(pricing.order_totals(orders, by_id)) == {
        "21": "$8.40", "22": "$242.25", "23": "$0.75", "24": "$32.99", "25": "$468.40"}
    unpriced = {r["key"]: (r["reason"], r["item"]) for r in pricing.unpriced_orders(orders, by_key).collect()}
    assert unpriced == {"23": ("unknown_item", 455), "24": ("unknown_item", 455)}


def test_a_very_long_order_is_expanded_and_priced(spark, tables):
    _, by_key, _ = tables
    long = spark.createDataFrame([("a", "[" + ", ".join(["310"] * 100_000) + "]")], "key string, items_ordered string")
    assert pricing.order_lines(long).count() == 100_000
    assert str(pricing.price_orders(long, by_key).first()["total"]) == "1225000.00"


def test_a_total_beyond_the_money_type_is_unpriced(spark):
    dear = spark.createDataFrame([("1", "$9999999999999999.99"), ("2", "$9999999999999999.99")], "key string, product_cost string")
    order = spark.createDataFrame([("a", "[1, 2]"), ("b", "[1]")], "key string, items_ordered string")
    got = {r["key"]: (r["reason"], r["item"]) for r in pricing.price_orders(order, dear).collect()}
    assert got == {"a": ("total_overflow", None), "b": (None, None)}


def test_empty_list_and_repeats(spark, tables):
    _, by_key, _ = tables
    extra = spark.createDataFrame([("a", "[]"), ("b", "[912, 912]"), ("c", "[1, x]"), ("d", "[912,null]")],
                                  "key string, items_ordered string")
    priced = {r["key"]: (r["reason"], r["total"]) for r in pricing.price_orders(extra, by_key).collect()}
    assert priced["a"] == (None, pytest.approx(0))
    assert str(priced["b"][1]) == "39.98"
    assert priced["c"][0] == "bad_list" and priced["d"][0] == "bad_list"


def test_item_ids_fit_in_32_bits(spark):
    lists = {"[2147483647]": [2147483647], "[2147483648, 1]": None, "[0000000005, 12]": [5, 12], "[]": [], "[1,]": None}
    rows = spark.createDataFrame([(text,) for text in lists], "items string").select("items", values.item_list(F.col("items")).alias("ids"))
    assert {r["items"]: r["ids"] for r in rows.collect()} == lists
