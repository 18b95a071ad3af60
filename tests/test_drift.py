from pyspark.sql import functions as F

from orderflow.operators import drift

PLACE = "partition int, offset bigint, time int, key string, tombstone boolean"


def stored(df, path):
    df.withColumns({"topic": F.lit("t"), "timestamp": F.timestamp_seconds("time")}).drop("time").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def products(spark, path, changed_at):
    rows = [(0, 0, 0, "1", False, "$1.00"), (0, 1, changed_at, "1", False, "$2.00"), (0, 2, 0, "2", False, "$5.00"), (0, 3, changed_at, "2", True, None)]
    return stored(spark.createDataFrame(rows, f"{PLACE}, product_cost string"), path)


def test_an_event_is_compared_with_the_last_that_has_a_total(spark, tmp_path):
    # Made up for the test: lists that don't parse, an unknown and a deleted product, an order deleted in between.
    lists = {"a": [(1, "[1, 1]"), (2, "no list"), (12, "[1,1]")], "b": [(1, "[1, 2]"), (12, "[2, 1]")], "c": [(1, "[]"), (12, "[]")],
             "d": [(1, "[1]"), (2, "[3]"), (3, None), (12, "[1]")], "e": [(1, "[1]"), (12, "[1, 1]")], "f": [(1, "[1]")], None: [(1, "[1]"), (12, "[1]")]}
    rows = [(0, offset, time, key, items is None, "c", items)
            for offset, (key, time, items) in enumerate((key, time, items) for key, events in lists.items() for time, items in events)]
    orders = stored(spark.createDataFrame(rows, f"{PLACE}, customer_id string, items_ordered string"), f"{tmp_path}/o")
    moved = drift.order_drift(drift.totals_at_event_time(orders, products(spark, f"{tmp_path}/p", 10)))
    assert {(r["key"], str(r["previous_total"]), str(r["total"])) for r in moved.collect()} == {("a", "2.00", "4.00"), ("d", "1.00", "2.00")}
    # Only events of cut keys are read and priced again.
    assert "IsNotNull(_chunk)" in moved._jdf.queryExecution().sparkPlan().toString()


def test_an_order_with_very_many_events_is_compared_across_its_chunks(spark, tmp_path):
    first = -(-(1 << 20) // 100)  # the first event of the second chunk of offsets
    events = spark.range(40000).select(F.lit(0).alias("partition"), (F.col("id") * 100).alias("offset"), F.col("id").cast("int").alias("time"),
                                       F.lit("hot").alias("key"), F.lit(False).alias("tombstone"), F.lit("c").alias("customer_id"),
                                       F.lit("[1]").alias("items_ordered"))
    moved = drift.order_drift(drift.totals_at_event_time(stored(events, f"{tmp_path}/o"), products(spark, f"{tmp_path}/p", first)))
    assert [(r["offset"], str(r["change"])) for r in moved.collect()] == [(first * 100, "1.00")]
