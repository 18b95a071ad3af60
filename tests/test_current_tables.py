from decimal import Decimal

from orderflow.plans import current
from tests import model


def _by_key(df):
    return {r["key"]: r.asDict() for r in df.collect()}


def test_latest_orders_match_model(spark, table_dir):
    got = _by_key(current.latest_orders(spark, table_dir))
    want = model.latest(table_dir, "orders")
    assert set(got) == set(want)
    for key, row in want.items():
        for field in ("id", "customer_id", "items_ordered", "order_status", "tracking_number", "create_time"):
            assert got[key][field] == row[field], (key, field)


def test_latest_products_match_model(spark, table_dir):
    got = _by_key(current.latest_products(spark, table_dir))
    want = model.latest(table_dir, "products")
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key]["product_cost"] == row["product_cost"]
        assert got[key]["product_quantity"] == row["product_quantity"]
        assert got[key]["seller_id"] == row["seller_id"]


def test_latest_customers_and_sellers_match_model(spark, table_dir):
    for topic, job in (("customers", current.latest_customers), ("sellers", current.latest_sellers)):
        got = _by_key(job(spark, table_dir))
        want = model.latest(table_dir, topic)
        assert set(got) == set(want)
        for key, row in want.items():
            for field, value in row.items():
                if field != "updated_at":
                    assert got[key][field] == value, (topic, key, field)


def test_order_totals_and_unpriced_partition_orders(spark, table_dir):
    priced, unpriced = model.totals(table_dir)
    got = {r["key"]: (r["total"], r["price"]) for r in current.order_totals(spark, table_dir).collect()}
    got_unpriced = {r["key"]: (r["reason"], r["item"]) for r in current.unpriced_orders(spark, table_dir).collect()}
    assert got.keys() == priced.keys()
    for key, total in priced.items():
        assert got[key][0] == total
        assert got[key][1] == "$" + str(total)
    assert got_unpriced == unpriced
    assert not (got.keys() & got_unpriced.keys())


def test_empty_list_costs_zero(spark, table_dir):
    for r in current.order_totals(spark, table_dir).filter("items_ordered = '[]'").collect():
        assert r["total"] == Decimal("0.00") and r["price"] == "$0.00"
