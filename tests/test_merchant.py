import datetime as dt
import json

import pytest
from orderflow.sinks import buckets


def test_loads_rewrite_only_buckets_with_new_rows(spark, small_dir, tmp_path):
    # Made-up customer rows for the test.
    path, ddl = str(tmp_path / "table"), "id string, customer_name string"
    buckets.create_table(spark.createDataFrame([(str(i), "old") for i in range(500)], ddl), path)
    before = set((tmp_path / "table" / "rows").rglob("part-*"))
    buckets.insert_rows(spark.createDataFrame([("a", "new"), ("b", "new")], ddl), path)
    buckets.insert_rows(spark.createDataFrame([("a", "new"), ("b", "new")], ddl), path)  # repeated after a failure
    left = before.intersection((tmp_path / "table" / "rows").rglob("part-*"))
    assert len(before) - 2 <= len(left) < len(before)
    rows = [tuple(r) for r in buckets.read_table(spark, path).collect()]
    assert sorted(rows) == sorted([(str(i), "old") for i in range(500)] + [("a", "new"), ("b", "new")])
