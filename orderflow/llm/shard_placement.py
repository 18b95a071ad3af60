"""Placement of records in weighted shards by rendezvous hashing.

Each shard draws a number for every record key; the record goes to the shard
with the best draw. The draws of one shard don't depend on the others, so a
new shard takes records only into itself, in proportion to its weight, and a
removed shard's records spread over the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The number of the shard that wins ``key``; a shard of weight 0 wins nothing.

    NULL is a key like any other. Equal draws go to the lower shard.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and at least one must be above 0")
    shards = F.array(*[F.struct(F.lit(-i).alias("n"), F.lit(float(w)).alias("w")) for i, w in enumerate(weights) if w > 0])

    def draw(shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), key.isNull(), shard["n"]), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-shard["w"] / F.ln(uniform)).alias("draw"), shard["n"].alias("n"))

    return (-F.array_max(F.transform(shards, draw))["n"]).cast("int")


def place_in_shards(docs: DataFrame, weights: list[float], key: str = "doc_id", rows_per_group: int = 4096) -> DataFrame:
    """``docs`` with its ``shard`` and its ``slot``, gapless from 0 in each shard.

    Rows of a shard are numbered in groups of about ``rows_per_group``, drawn
    by a hash of the whole row, so that no shard passes through one task.
    Rows with equal keys share a shard. Columns named ``shard`` or ``slot``
    are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    groups = max(1, docs.count() // (rows_per_group * len(weights)))
    placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), rendezvous_shard(F.col(f"`{key}`"), weights).alias("shard"),
                         F.xxhash64(*[F.col(f"`{c}`") for c in names if c != key], F.col(f"`{key}`")).alias("_row"))
    placed = placed.withColumn("_group", F.pmod("_row", F.lit(groups)))
    sizes = placed.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_group").orderBy("_row", F.col(f"row.`{key}`"))
    return (placed.withColumn("_at", F.row_number().over(within) - 1).join(starts, ["shard", "_group"])
            .select("row.*", "shard", (F.col("_start") + F.col("_at")).alias("slot")))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own under ``path``."""
    placed.write.partitionBy("shard").parquet(path)
