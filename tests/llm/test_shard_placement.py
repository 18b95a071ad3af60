from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.llm.shard_placement import place_in_shards, rendezvous_shard, write_shards


def test_slots_are_gapless_and_weights_hold(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x").alias("slot"), F.lit(7).alias("n"))
    got = place_in_shards(docs, [1, 2, 0, 3], rows_per_group=100)
    assert got.columns == ["doc_id", "n", "shard", "slot"]
    slots = {}
    for r in got.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == {0, 1, 3}
    assert [len(slots[k]) / 6000 for k in (0, 1, 3)] == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.03)


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(3000)
    rows = keys.select(rendezvous_shard(F.col("id"), [1.0] * 9).alias("a"), rendezvous_shard(F.col("id"), [1.0] * 10).alias("b")).collect()
    moved = [r for r in rows if r["a"] != r["b"]]
    assert {r["b"] for r in moved} == {9}
    assert len(moved) / 3000 == pytest.approx(0.1, abs=0.03)


def test_odd_rows_and_files(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, None), (4, ""), (4, "")], "doc_id long, text string")
    placed = place_in_shards(docs, [1.0] * 3)
    assert placed.count() == 5 and placed.groupBy("shard", "slot").count().where("count > 1").isEmpty()
    assert place_in_shards(docs.limit(0), [1.0]).count() == 0
    write_shards(placed, str(tmp_path / "shards"))
    back = Counter(r["shard"] for r in spark.read.parquet(str(tmp_path / "shards")).collect())
    assert back == Counter(r["shard"] for r in placed.collect())
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), [0.0])
