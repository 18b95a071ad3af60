"""Ordered scans over a key's records without sending a whole key to one task.

A window partitioned by key alone puts every record of a key into one task;
one product can carry a large share of a log. These helpers cut each key's
ordered records into chunks of bounded size (by offset range or time range),
run the window per (key, chunk), and carry values across chunk boundaries
through a small table with one row per (key, chunk).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.storage import run_dir

# Offsets per chunk and microseconds per chunk for time-ordered keys.
DEFAULT_OFFSET_CHUNK = 1 << 20
DEFAULT_TIME_CHUNK_US = 60 * 1000 * 1000
# Records of a key that one task can order at once.
WHOLE_KEY = 1 << 16


def special_keys(df: DataFrame, keys: list[str], whole: int = WHOLE_KEY // 2) -> DataFrame:
    """Keys with records in several partitions (``_spread``) or with over ``whole`` records (``_large``).

    Stored, so that ``df`` is grouped once however often its records are put in
    order, and Spark knows how few keys there are when it chooses the join.
    """
    path = run_dir(df.sparkSession, "special-keys")
    df.dropna(subset=keys).groupBy(*keys).agg(
        (F.min("partition") < F.max("partition")).alias("_spread"),
        (F.count(F.lit(1)) > whole).alias("_large")).filter("_spread or _large").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def log_order_columns(df: DataFrame, keys: list[str], offset_chunk: int = DEFAULT_OFFSET_CHUNK,
                      time_chunk_us: int = DEFAULT_TIME_CHUNK_US, special: DataFrame | None = None) -> DataFrame:
    """Add ``_ord`` and ``_chunk`` for the log order of each key's records.

    A key whose records share one partition is ordered by offset; otherwise by
    (timestamp, partition, offset). ``_ord`` is a struct comparable within a
    key; ``_chunk`` is a bigint increasing with ``_ord``. Records without a key
    are left out. With the ``special_keys`` of ``df``, only large keys are cut
    and the records of all others have no ``_chunk``.
    """
    # Few keys have records in several partitions, so the table that adaptive execution broadcasts is small.
    spread = special if special is not None else df.groupBy(*keys).agg(
        (F.min("partition") < F.max("partition")).alias("_spread")).filter("_spread")
    joined = df.dropna(subset=keys).join(spread, keys, "left").withColumn(
        "_single", ~F.coalesce("_spread", F.lit(False))).drop("_spread")
    t = F.when(F.col("_single"), F.lit(0).cast("bigint")).otherwise(F.unix_micros(F.col("timestamp")))
    chunk = F.when(F.col("_single"), F.floor(F.col("offset") / F.lit(offset_chunk))).otherwise(
        F.floor(F.unix_micros(F.col("timestamp")) / F.lit(time_chunk_us))).cast("bigint")
    if special is not None:
        # A record without a time comes first.
        chunk = F.when(F.col("_large"), F.coalesce(chunk, F.lit(-1 << 63)))
    return joined.withColumn("_ord", F.struct(t.alias("t"), F.col("partition"), F.col("offset"))).withColumn(
        "_chunk", chunk).drop("_single", "_large")


def previous_value(df: DataFrame, keys: list[str], value: str, out: str, few_cut: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the previous record of the same key in ``_ord`` order.

    Within a chunk the window's ``lag`` answers; a chunk's first record takes
    the last value of the key's previous chunk from a small per-chunk table.
    With ``few_cut``, keys without a ``_chunk`` are ordered whole (see
    ``log_order_columns``), and only the others are read again for that table.
    """
    chunk_keys = keys + ["_chunk"]
    # Rows that a join left partitioned by key alone would satisfy the window as they are.
    df = df.repartition(*chunk_keys)
    within = Window.partitionBy(*chunk_keys).orderBy("_ord")
    cut = df.filter(F.col("_chunk").isNotNull()) if few_cut else df
    last = cut.groupBy(*chunk_keys).agg(F.max_by(F.col(value), F.col("_ord")).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk"))).select(
        *chunk_keys, "_carry")
    lagged = df.withColumn(out, F.lag(F.col(value)).over(within)).withColumn(
        "_first", F.row_number().over(within) == 1)
    joined = lagged.join(carry, chunk_keys, "left")
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_first", "_carry")


def large_keys(df: DataFrame, keys: list[str], whole: int = WHOLE_KEY // 2) -> DataFrame:
    """Keys with over ``whole`` records; at most one for every ``whole`` records."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > whole).select(*keys)


def running_max_before(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                       chunk: Column, whole: int = 0, large: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` over records of the same key at a lower ``order``.

    Keys with at most ``whole`` records are not cut into chunks. Where most keys
    are that small, this saves a row for nearly every record, but the keys are
    counted first. A caller that knows the ``large`` keys gives them instead.
    Records without a key stay in their chunks.
    """
    df = df.withColumn("_chunk", chunk)
    chunk_keys = keys + ["_chunk"]
    cut = df
    if whole:
        large = large_keys(df, keys, whole)
    if large is not None:
        marked = df.join(F.broadcast(large.withColumn("_large", F.lit(True))), keys, "left")
        cut = marked.filter("_large").drop("_large")
        keyless = reduce(Column.__or__, [F.isnull(k) for k in keys])
        df = marked.withColumn("_chunk", F.when(F.col("_large") | keyless, F.col("_chunk")).otherwise(0)).drop("_large")
    within = Window.partitionBy(*chunk_keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_in_chunk", F.max(F.col(value)).over(within))
    per_chunk = cut.groupBy(*chunk_keys).agg(F.max(F.col(value)).alias("_chunk_max"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.withColumn("_carry", F.max("_chunk_max").over(before)).select(*chunk_keys, "_carry")
    joined = df.join(carry, chunk_keys, "left")
    best = F.greatest(F.col("_in_chunk"), F.col("_carry"))
    return joined.withColumn(out, best).drop("_in_chunk", "_carry", "_chunk")


def running_sum(df: DataFrame, keys: list[str], order: list[Column], value: str, out: str, chunk: Column) -> DataFrame:
    """Add ``out``: the sum of ``value`` over a key's records up to and including this one.

    ``chunk`` must not fall along ``order``, which must tell a key's records apart.
    """
    chunk_keys = keys + ["_chunk"]
    df = df.withColumn("_chunk", chunk).repartition(*chunk_keys)
    within = Window.partitionBy(*chunk_keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    per_chunk = df.groupBy(*chunk_keys).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*chunk_keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carry"))
    return df.withColumn("_own", F.sum(value).over(within)).join(carry, chunk_keys).withColumn(
        out, F.col("_own") + F.col("_carry")).drop("_own", "_carry", "_chunk")


def dense_positions(df: DataFrame, group: list[str], order: list[str], out: str = "_position",
                    tasks: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``group`` under ``order``.

    ``order`` must be a total order within a group. Rather than one window
    task per group, rows are range-partitioned by (group, order) across many
    tasks; each task numbers its rows with ``monotonically_increasing_id``
    (consecutive within a task, in sorted order) and a small table of
    per-task counts supplies each task's starting position. The numbered rows
    are written once under the checkpoint folder, so both uses read the same
    task numbering (a recomputation could split tasks differently).
    """
    keys = group + order
    spark = df.sparkSession
    ranges = df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)
    numbered = ranges.sortWithinPartitions(*keys).withColumn(
        "_rid", F.monotonically_increasing_id())
    path = run_dir(spark, "positions")
    numbered.write.parquet(path)
    ranged = spark.read.parquet(path).withColumn("_task", F.shiftright(F.col("_rid"), 33))
    per_task = ranged.groupBy(*group, "_task").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        *group, "_task", "_first", "_start")
    joined = ranged.join(F.broadcast(starts), group + ["_task"])
    return joined.withColumn(out, F.col("_start") + F.col("_rid") - F.col("_first")).drop(
        "_rid", "_task", "_first", "_start")
