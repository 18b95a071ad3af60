"""Lookups of events against current tables.

A lookup is an equi-join of many event rows against a table with one row per
key. The join is left to Catalyst and adaptive execution: when the table
side turns out small at run time, AQE turns the join into a broadcast hash
join. The ``broadcast`` argument forces a broadcast only when the caller has
bounded the table size.

One key may hold a large share of the events. Adaptive execution splits such
a key only where both sides of the join come straight from a shuffle.
``frequent_keys`` finds these keys beforehand, and ``spread_lookup`` deals
their events to several tasks, each with a copy of the key's table row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(events: DataFrame, table: DataFrame, condition: Column, how: str = "inner",
                broadcast: bool = False) -> DataFrame:
    table = F.broadcast(table) if broadcast else table
    return events.join(table, condition, how)


def frequent_keys(events: DataFrame, key: Column, share: float = 0.02) -> list:
    """Keys that at least ``share`` of the events name, from a sketch of fixed size.

    At most ``1 / share`` keys come back, whatever the number of events. The
    sketch may name a key of somewhat smaller share; it misses none. This reads
    the events once, so they should be stored or cheap to compute.
    """
    most = math.ceil(1 / share)
    found = events.filter(key.isNotNull()).agg(
        F.call_function("approx_top_k", key, F.lit(most), F.lit(20 * most)).alias("top"), F.count(F.lit(1)).alias("events")).first()
    return [item["item"] for item in found["top"] or [] if item["count"] >= share * found["events"]]


def spread_lookup(events: DataFrame, table: DataFrame, event_key: Column, table_key: Column, hot: list, spread_by: Column,
                  how: str = "inner", pieces: int = 32) -> DataFrame:
    """``lookup_join`` on equal keys, with the events of ``hot`` keys in ``pieces`` groups.

    ``spread_by`` should differ between events. Events without a key are spread
    as well, as a left join keeps them. Only table rows of hot keys are copied,
    so the table grows by at most ``pieces * len(hot)`` rows.
    """
    group = F.pmod(F.xxhash64(spread_by), F.lit(pieces)).cast("int")
    alone = F.array(F.lit(0))
    copies = F.when(table_key.isin(hot), F.sequence(F.lit(0), F.lit(pieces - 1))).otherwise(alone) if hot else alone
    copied = table.withColumn("_key", table_key).withColumn("_piece", F.explode(copies) if hot else F.lit(0))
    dealt = F.when(event_key.isNull() | event_key.isin(hot), group) if hot else F.when(event_key.isNull(), group)
    asking = events.withColumns({"_asked": event_key, "_group": F.coalesce(dealt, F.lit(0))})
    return asking.join(copied, (F.col("_asked") == F.col("_key")) & (F.col("_group") == F.col("_piece")), how).drop(
        "_asked", "_group", "_key", "_piece")
