from pyspark.sql import functions as F

from orderflow.operators.asof import state_as_of

RECORDS = "partition int, offset bigint, time int, key string, tombstone boolean, name string"


def history(spark, path):
    # Made up for the test: "a" is deleted and returns, "b" has records in two partitions, "c" has an earlier time at a later offset.
    rows = [(0, 0, 10, "a", False, "a1"), (0, 1, 20, "a", True, None), (0, 2, 30, "a", False, "a2"), (0, 2, 30, "a", False, "a2"),
            (1, 9, 10, "b", False, "b1"), (0, 3, 20, "b", False, "b2"),
            (0, 4, 20, "c", False, "c1"), (0, 5, 10, "c", False, "c2"),
            (0, 6, 100, "hot", False, "h1"), (0, 7, 20000, "hot", False, "h2"), (0, 8, 30000, "hot", False, None)]
    spark.createDataFrame(rows, RECORDS).withColumn("timestamp", F.timestamp_seconds("time")).drop("time").write.parquet(path)
    return spark.read.parquet(path)


def asked(spark, rows):
    return spark.createDataFrame(rows, "n int, entity string, time int").withColumn("at", F.timestamp_seconds("time"))


def test_states_hold_from_their_record_to_the_next(spark, tmp_path):
    want = {("a", 9): None, ("a", 10): "a1", ("a", 25): None, ("a", 30): "a2", ("b", 15): "b1", ("b", 20): "b2", ("c", 10): "c2", ("c", 25): "c2",
            ("missing", 50): None, (None, 50): None, ("a", None): None, (None, None): None}
    rows = [(n, key, time) for n, (key, time) in enumerate(want)] * 2
    found = state_as_of(asked(spark, rows), F.col("entity"), F.col("at"), history(spark, f"{tmp_path}/h"), ["name"]).collect()
    assert sorted(r["n"] for r in found) == sorted(n for n, _, _ in rows)
    assert {(r["entity"], r["time"]): r["name"] for r in found} == want


def test_a_hot_key_is_cut_by_time(spark, tmp_path):
    events = spark.range(40000).select(F.lit("hot").alias("entity"), F.timestamp_seconds("id").alias("at"))
    found = state_as_of(events, F.col("entity"), F.col("at"), history(spark, f"{tmp_path}/h"), ["name"])
    assert {r["name"]: r["count"] for r in found.groupBy("name").count().collect()} == {None: 100 + 10000, "h1": 19900, "h2": 10000}


def test_the_history_is_read_for_the_scan_and_for_hot_keys_only(spark, tmp_path):
    found = state_as_of(asked(spark, [(1, "a", 10)]), F.col("entity"), F.col("at"), history(spark, f"{tmp_path}/h"), ["name"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "tombstone#" in line for line in plan.splitlines()) == 2
