import random

from pyspark.sql import functions as F

from orderflow.operators.sequences import running_max_before


def test_small_keys_are_ordered_whole_and_large_ones_in_chunks(spark):
    draw = random.Random(4)
    rows = [(key, at, draw.randrange(1000)) for key, n in (("a", 1), ("b", 3), ("c", 40), ("d", 90)) for at in range(n)]
    df = spark.createDataFrame(rows, "key string, at int, v int")
    expected = {(k, at): max((v for key, before, v in rows if key == k and before < at), default=None) for k, at, _ in rows}
    for whole in (0, 3, 50, 1000):
        found = running_max_before(df, ["key"], "at", "v", "best", F.floor(F.col("at") / 7).cast("bigint"), whole).collect()
        assert len(found) == len(rows) and {(r["key"], r["at"]): r["best"] for r in found} == expected
