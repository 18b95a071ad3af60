import datetime as dt
import json
import random

from pyspark.errors import AnalysisException
from orderflow.sources.topics import ENVELOPE_DDL
from orderflow.streaming import  totals


def _frame(schema_id, body):
    return bytes([0]) + schema_id.to_bytes(4, "big") + json.dumps(body).encode()


class _Log:
    """Appends test-built envelope rows as new files of a topic folder."""

    def __init__(self, spark, path, topic, schema_id):
        self.spark, self.path, self.topic, self.schema_id = spark, path, topic, schema_id
        self.offset = 0
        self.clock = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)

    def append(self, records):
        rows = []
        for key, body in records:
            self.clock += dt.timedelta(seconds=1)
            value = None if body is None else _frame(self.schema_id, body)
            rows.append((self.topic, 0, self.offset, self.clock, key, value))
            self.offset += 1
        self.spark.createDataFrame(rows, ENVELOPE_DDL).coalesce(1).write.mode("append").parquet(self.path)


def test_a_micro_batch_looks_only_for_orders_that_earlier_ones_brought(spark, tmp_path):
    index = str(tmp_path / "index")
    wanted = spark.createDataFrame([("3",)], "product string")
    found = []
    for number, key in enumerate("abc"):
        totals.note_listings(spark.createDataFrame([(key, "[3, 4, 3]"), (f"{key}-", "[4]")], "key string, items_ordered string"), index, number, 4)
        found.append(sorted(r["key"] for r in totals.orders_listing(wanted, index, number, 4).collect()))
    assert found == [[], ["a"], ["a", "b"]]


def _priced(spark, out):
    try:
        return [(r["key"], r["price"]) for r in spark.read.parquet(out).collect()]
    except AnalysisException:
        return []
