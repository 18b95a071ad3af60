"""A plain-Python model of the record rules, used to check the Spark jobs.

It reads the Parquet tables with pyarrow and applies the rules record by
record, with no Spark involved: a brute-force version to compare against.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

TOPIC_TABLE = {"orders": "order_log", "products": "product_log", "customers": "customer_log",
               "sellers": "seller_log"}


def rows(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def registry(base):
    out = {}
    for r in rows(base, "schema_subjects"):
        doc = json.loads(r["schema"])
        fields = []
        for f in doc["fields"]:
            t = f["type"]["type"] if isinstance(f["type"], dict) else f["type"]
            fields.append((f["name"], "int" if t in ("int", "long") else "string", "default" in f, f.get("default")))
        out[r["schema_id"]] = (r["subject"], fields)
    return out


def body_reason(obj, fields):
    names = [f[0] for f in fields]
    if any(k not in names for k in obj):
        return "unknown_field"
    if any(v is None for v in obj.values()):
        return "null_field"
    for name, _, has_default, _ in fields:
        if not has_default and name not in obj:
            return "missing_field"
    for name, typ, _, _ in fields:
        if name not in obj:
            continue
        v = obj[name]
        if typ == "int":
            if isinstance(v, bool) or not isinstance(v, int) or not (-(2**31) <= v < 2**31):
                return "wrong_type"
        elif not isinstance(v, str):
            return "wrong_type"
    return None


def parse_body(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def check(record, reg):
    v = record["value"]
    if v is None:
        return None, None
    if len(v) < 5:
        return "short_value", None
    if v[0] != 0:
        return "bad_magic", None
    sid = int.from_bytes(v[1:5], "big")
    subject = record["topic"] + "-value"
    if sid not in reg or reg[sid][0] != subject:
        return "unregistered", None
    try:
        text = v[5:].decode("utf-8")
    except UnicodeDecodeError:
        return "bad_json", None
    obj = parse_body(text)
    if obj is None:
        return "bad_json", None
    reason = body_reason(obj, reg[sid][1])
    return reason, (obj if reason is None else None)


def distinct_log(base, topic):
    seen = {}
    for r in rows(base, TOPIC_TABLE[topic]):
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def with_defaults(obj, fields):
    return {name: obj.get(name, default) for name, _, _, default in fields}


def latest(base, topic):
    reg = registry(base)
    fields = next(f for s, f in reg.values() if s == topic + "-value")
    by_key = defaultdict(list)
    for r in distinct_log(base, topic):
        reason, obj = check(r, reg)
        if r["value"] is not None and reason is not None:
            continue
        by_key[r["key"]].append((r, obj))
    out = {}
    for key, recs in by_key.items():
        parts = {r["partition"] for r, _ in recs}
        if len(parts) == 1:
            r, obj = max(recs, key=lambda x: x[0]["offset"])
        else:
            r, obj = max(recs, key=lambda x: (x[0]["timestamp"], x[0]["partition"], x[0]["offset"]))
        if r["value"] is None:
            continue
        row = with_defaults(obj, fields)
        row["updated_at"] = r["timestamp"]
        out[key] = row
    return out


LIST_RE = re.compile(r"\[( *[0-9]+ *(, *[0-9]+ *)*)?\]")
MONEY_RE = re.compile(r"\$[0-9]+(\.[0-9]{1,2})?")


def parse_list(text):
    if not LIST_RE.fullmatch(text):
        return None
    inner = text[1:-1].strip()
    if not inner:
        return []
    out = [int(x.strip()) for x in inner.split(",")]
    if any(x >= 2**31 for x in out):
        return None
    return out


def parse_money(text):
    if text is None or not MONEY_RE.fullmatch(text):
        return None
    try:
        d = Decimal(text[1:]).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    if d >= Decimal(10) ** 16:
        return None
    return d


def totals(base):
    orders = latest(base, "orders")
    products = latest(base, "products")
    priced, unpriced = {}, {}
    for key, o in orders.items():
        items = parse_list(o["items_ordered"])
        if items is None:
            unpriced[key] = ("bad_list", None)
            continue
        missing = [i for i in items if str(i) not in products]
        if missing:
            unpriced[key] = ("unknown_item", missing[0])
            continue
        costs = [parse_money(products[str(i)]["product_cost"]) for i in items]
        bad = [i for i, c in zip(items, costs) if c is None]
        if bad:
            unpriced[key] = ("bad_cost", bad[0])
            continue
        priced[key] = sum(costs, Decimal("0.00"))
    return priced, unpriced


def validated(base):
    reg = registry(base)
    out = {}
    for topic in TOPIC_TABLE:
        for r in distinct_log(base, topic):
            reason, _ = check(r, reg)
            out[(topic, r["partition"], r["offset"])] = reason
    return out


def valid_records(base, topic):
    """Distinct valid non-tombstone records with fields (defaults filled)."""
    reg = registry(base)
    fields = next(f for s, f in reg.values() if s == topic + "-value")
    out = []
    for r in distinct_log(base, topic):
        reason, obj = check(r, reg)
        if r["value"] is None or reason is not None:
            continue
        out.append((r, with_defaults(obj, fields)))
    return out


def usable_partitions(base, topic):
    """Per key, the partitions that hold its valid records and tombstones."""
    reg = registry(base)
    parts = defaultdict(set)
    for r in distinct_log(base, topic):
        if r["value"] is None or check(r, reg)[0] is None:
            parts[r["key"]].add(r["partition"])
    return parts


def in_log_order(recs):
    """Group (record, fields) pairs by key and sort each key's records in log order."""
    by_key = defaultdict(list)
    for r, obj in recs:
        by_key[r["key"]].append((r, obj))
    for key, items in by_key.items():
        if len({r["partition"] for r, _ in items}) == 1:
            items.sort(key=lambda x: x[0]["offset"])
        else:
            items.sort(key=lambda x: (x[0]["timestamp"], x[0]["partition"], x[0]["offset"]))
    return by_key


def status_transitions(base):
    counts = defaultdict(int)
    for items in in_log_order(valid_records(base, "orders")).values():
        for (_, a), (_, b) in zip(items, items[1:]):
            if a["order_status"] != b["order_status"]:
                counts[(a["order_status"], b["order_status"])] += 1
    return dict(counts)


def price_history(base):
    out = set()
    for key, items in in_log_order(valid_records(base, "products")).items():
        prev = None
        for r, obj in items:
            if prev is None or obj["product_cost"] != prev:
                out.add((key, r["partition"], r["offset"], obj["product_cost"]))
            prev = obj["product_cost"]
    return out


def late_records(base):
    out = {}
    for topic in TOPIC_TABLE:
        by_part = defaultdict(list)
        for r in distinct_log(base, topic):
            by_part[r["partition"]].append(r)
        for part, recs in by_part.items():
            recs.sort(key=lambda r: r["offset"])
            best = None
            for r in recs:
                if best is not None and r["timestamp"] < best:
                    delta = best - r["timestamp"]
                    out[(topic, part, r["offset"])] = (delta.days * 86400000000 + delta.seconds * 1000000
                                                       + delta.microseconds) // 1000
                best = r["timestamp"] if best is None else max(best, r["timestamp"])
    return out


def split_line(file_name, line_no, line, reg):
    topic = file_name.split("_", 1)[0]
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    if re.fullmatch(r"[ \t]*", line):
        return topic, None, None, "blank"
    if "#" not in line:
        return topic, None, None, "no_key"
    key, body = line.split("#", 1)
    obj = parse_body(body)
    if obj is None:
        return topic, key, body, "bad_json"
    fields = next(f for s, f in reg.values() if s == topic + "-value")
    return topic, key, body, body_reason(obj, fields)
