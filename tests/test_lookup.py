from pyspark.sql import functions as F

from orderflow.operators.lookup import frequent_keys, spread_lookup


def test_a_hot_key_is_split_without_adaptive_execution(spark):
    events = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("asked"))
    table = spark.range(30_000).select(F.col("id").cast("string").alias("key"), "id").unionByName(
        spark.createDataFrame([("hot", -1)], "key string, id bigint")).withColumnRenamed("id", "value")
    hot = frequent_keys(events, F.col("asked"))
    assert hot == ["hot"]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "50"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = spread_lookup(events, table, F.col("asked"), F.col("key"), hot, F.col("id"), "left")
        rows = joined.select("id", "asked", "value", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 30_000
    assert all(r["value"] == (None if r["asked"] is None else -1 if r["asked"] == "hot" else r["id"]) for r in rows)
    tasks = [r["task"] for r in rows]
    assert max(map(tasks.count, set(tasks))) < 5000


def test_no_frequent_keys(spark):
    events = spark.range(1000).select(F.col("id").cast("string").alias("asked"))
    assert frequent_keys(events, F.col("asked")) == [] == frequent_keys(events.limit(0), F.col("asked"))
    table = events.select(F.col("asked").alias("key"))
    assert spread_lookup(events, table, F.col("asked"), F.col("key"), [], F.col("asked")).count() == 1000
