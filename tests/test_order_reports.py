from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderflow.operators import reports
from orderflow.plans import orders
from tests import model


def test_customer_spend_matches_model(spark, table_dir):
    priced, _ = model.totals(table_dir)
    current = model.latest(table_dir, "orders")
    want = defaultdict(lambda: [0, Decimal("0.00")])
    for key, total in priced.items():
        want[current[key]["customer_id"]][0] += 1
        want[current[key]["customer_id"]][1] += total
    got = {r["customer_id"]: [r["orders"], r["spend"]] for r in orders.customer_spend(spark, table_dir).collect()}
    assert got == dict(want)


def test_product_demand_matches_model(spark, table_dir):
    want = defaultdict(lambda: [0, set()])
    for key, row in model.latest(table_dir, "orders").items():
        for pid in model.parse_list(row["items_ordered"]) or []:
            want[pid][0] += 1
            want[pid][1].add(key)
    got = {r["product_id"]: (r["units"], r["orders"]) for r in orders.product_demand(spark, table_dir).collect()}
    assert got == {pid: (u, len(keys)) for pid, (u, keys) in want.items()}


def test_seller_revenue_matches_model(spark, table_dir):
    priced, _ = model.totals(table_dir)
    current = model.latest(table_dir, "orders")
    products = model.latest(table_dir, "products")
    want = defaultdict(lambda: [0, set(), Decimal("0.00")])
    for key in priced:
        for pid in model.parse_list(current[key]["items_ordered"]):
            p = products[str(pid)]
            acc = want[p["seller_id"]]
            acc[0] += 1
            acc[1].add(key)
            acc[2] += model.parse_money(p["product_cost"])
    got = {r["seller_id"]: (r["items"], r["orders"], r["revenue"])
           for r in orders.seller_revenue(spark, table_dir).collect()}
    assert got == {s: (i, len(k), rev) for s, (i, k, rev) in want.items()}


def test_dangling_references_match_model(spark, table_dir):
    o = model.latest(table_dir, "orders")
    c = model.latest(table_dir, "customers")
    p = model.latest(table_dir, "products")
    s = model.latest(table_dir, "sellers")
    want = set()
    for key, row in o.items():
        if row["customer_id"] not in c:
            want.add(("order_customer", key, row["customer_id"]))
        for pid in model.parse_list(row["items_ordered"]) or []:
            if str(pid) not in p:
                want.add(("order_product", key, str(pid)))
    for key, row in p.items():
        if row["seller_id"] not in s:
            want.add(("product_seller", key, row["seller_id"]))
    got = [(r["relation"], r["source_key"], r["ref"]) for r in orders.dangling_references(spark, table_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_percentiles_within_one_percent(spark, table_dir):
    priced, _ = model.totals(table_dir)
    totals = sorted(priced.values())
    row = orders.order_total_percentiles(spark, table_dir).collect()[0]
    assert row["n"] == len(totals)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        exact = next(t for i, t in enumerate(totals) if i + 1 >= q * len(totals))
        assert abs(row[name] - float(exact)) <= 0.01 * float(exact)


def test_duplicate_details_ignore_case_blanks_and_composition(spark):
    # Made-up customer details for the test.
    rows = [
        ("00-000-0001", "Ana  Lima", "ANA@EXAMPLE.COM", " 1 Main St"),
        ("00-000-0002", "ana lima", "ana@example.com", "1 Main St "),
        ("00-000-0003", "Ana Lima", "ana@example.com", "1 Main St"),
        ("00-000-0004", "José", "j@example.com", ""),
        ("00-000-0005", "José", "J@EXAMPLE.COM", ""),
        ("00-000-0006", "Other", "o@example.com", ""),
        ("00-000-0007", "Ａna lima", "ana@example.com", "1 main st"),
    ]
    df = spark.createDataFrame(rows, "key string, customer_name string, customer_email string, "
                                     "customer_address string")
    out = reports.duplicate_entity_details(
        {"customers": (df, ["customer_name", "customer_email", "customer_address"])}).collect()
    got = {r["key"]: (r["group_key"], r["group_size"]) for r in out}
    assert got == {
        "00-000-0001": ("00-000-0001", 4), "00-000-0002": ("00-000-0001", 4),
        "00-000-0003": ("00-000-0001", 4), "00-000-0007": ("00-000-0001", 4),
        "00-000-0004": ("00-000-0004", 2), "00-000-0005": ("00-000-0004", 2),
    }


def test_stale_products_match_model(spark, table_dir):
    products = model.latest(table_dir, "products")
    newest = max(r["timestamp"] for r in model.rows(table_dir, "product_log"))
    want = {k for k, row in products.items()
            if (newest - row["updated_at"]).total_seconds() * 1000 > 30 * 86400000}
    got = {r["key"] for r in orders.stale_products(spark, table_dir).collect()}
    assert got == want


def test_drift_compares_totals_at_the_costs_of_each_event(spark, table_dir):
    def usable(topic):
        reg = model.registry(table_dir)
        fields = next(f for s, f in reg.values() if s == topic + "-value")
        checked = ((r, *model.check(r, reg)) for r in model.distinct_log(table_dir, topic))
        return model.in_log_order([(r, None if r["value"] is None else model.with_defaults(obj, fields))
                                   for r, reason, obj in checked if r["value"] is None or reason is None])

    products = usable("products")

    def total(items, at):
        costs = []
        for item in items:
            known = [obj for r, obj in products.get(str(item), []) if r["timestamp"] <= at]
            costs.append(model.parse_money(known[-1]["product_cost"]) if known and known[-1] else None)
        return None if None in costs else sum(costs, model.Decimal("0.00"))

    want = set()
    for key, events in usable("orders").items():
        before = None
        for r, obj in events:
            items = None if obj is None else model.parse_list(obj["items_ordered"])
            bill = None if items is None else total(items, r["timestamp"])
            if bill is None:
                continue
            if before and before[0] == sorted(items) and before[1] != bill:
                want.add((r["partition"], r["offset"], key, obj["customer_id"], before[1], bill, bill - before[1]))
            before = (sorted(items), bill)
    got = [tuple(r) for r in orders.priced_order_drift(spark, table_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_products_bought_together(spark, table_dir):
    baskets = [set(items) for o in model.latest(table_dir, "orders").values() if (items := model.parse_list(o["items_ordered"]))]
    single = Counter(i for b in baskets for i in b)
    pairs = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    got = {(r["product_a"], r["product_b"]): (r["orders"], r["orders_a"], r["orders_b"], pytest.approx(r["lift"]))
           for r in orders.products_bought_together(spark, table_dir).collect()}
    assert got == {(a, b): (n, single[a], single[b], n * len(baskets) / (single[a] * single[b])) for (a, b), n in pairs.items()}


def test_shippable_orders_are_served_in_turn(spark, table_dir):
    products = model.latest(table_dir, "products")
    waiting = []
    for key, o in model.latest(table_dir, "orders").items():
        items = model.parse_list(o["items_ordered"])
        if o["order_status"] in ("SUBMITTED", "PROCESSED") and items:
            text = o["create_time"]
            known = text.isascii() and text.isdigit() and int(text) <= 253402300799999
            waiting.append((not known, int(text) if known else 0, key, items, o["customer_id"]))
    claimed, want = Counter(), {}
    for _, _, key, items, customer in sorted(waiting):
        claimed.update(items)
        short = sorted({i for i in items if str(i) not in products or claimed[i] > products[str(i)]["product_quantity"]})
        want[key] = (customer, not short, short)
    got = {r["key"]: (r["customer_id"], r["ready"], r["short_items"]) for r in orders.shippable_orders(spark, table_dir).collect()}
    assert got == want
    assert len({ready for _, ready, _ in want.values()}) == 2


def test_sales_facts_have_the_details_of_their_time(spark, table_dir):
    histories = {}
    for topic in ("products", "customers", "sellers"):
        fields = {(r["partition"], r["offset"]): obj for r, obj in model.valid_records(table_dir, topic)}
        reasons = {place[1:]: reason for place, reason in model.validated(table_dir).items() if place[0] == topic}
        kept = [(r, fields.get((r["partition"], r["offset"]))) for r in model.distinct_log(table_dir, topic)
                if r["value"] is None or reasons[r["partition"], r["offset"]] is None]
        histories[topic] = model.in_log_order(kept)

    def state(topic, key, time):
        if key is None or time is None:
            return {}
        return next((obj or {} for r, obj in reversed(histories[topic].get(key, [])) if r["timestamp"].timestamp() * 1000 <= time), {})

    want = {}
    for key, o in model.latest(table_dir, "orders").items():
        text = o["create_time"]
        time = int(text) if text.isascii() and text.isdigit() and int(text) <= 253402300799999 else None
        for position, item in enumerate(model.parse_list(o["items_ordered"]) or []):
            product = state("products", str(item), time)
            want[key, position] = (item, time, o["customer_id"], state("customers", o["customer_id"], time).get("customer_address"),
                                   product.get("product_name"), model.parse_money(product["product_cost"]) if product else None,
                                   product.get("seller_id"), state("sellers", product.get("seller_id"), time).get("seller_company"))
    facts = orders.sales_facts(spark, table_dir).withColumn("ordered_at", F.unix_millis("ordered_at"))
    got = facts.collect()
    assert len(got) == len(want)
    assert {(r["order_key"], r["position"]): tuple(r)[2:] for r in got} == want


def test_lines_of_a_frequent_product_are_spread_over_tasks(spark):
    totals = spark.createDataFrame([(str(i), "[1, 1, 2]" if i % 2 else "[1]") for i in range(200)], "key string, items_ordered string")
    products = spark.createDataFrame([("1", "s", "$1.50"), ("2", "t", "$2.00")], "key string, seller_id string, product_cost string")
    for hot in ([], ["1"]):
        found = {r["seller_id"]: (r["items"], r["orders"], str(r["revenue"])) for r in reports.seller_revenue(totals, products, hot).collect()}
        assert found == {"s": (300, 200, "450.00"), "t": (100, 100, "200.00")}
