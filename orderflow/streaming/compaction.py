"""Keeping compacted copies of growing logs.

Each micro-batch stores the last record of every key among its own records as
a segment. As in a counter, full groups of ``FAN`` segments are merged into
one, ``FAN`` of those into a greater one, and so on: a record is rewritten a
few times only, however long the log grows, and readers meet few segments.
Which segments are current follows from the number of micro-batches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.changelog import compact
from orderflow.sources.topics import ENVELOPE, ENVELOPE_DDL
from orderflow.storage import folder_names, is_complete
from orderflow.streaming.batches import write_batch

FAN = 8


def current_segments(batches: int) -> list[int]:
    """The segments that hold the first ``batches`` micro-batches, each named by the last one in it."""
    size, ends, done = 1, [], 0
    while size * FAN <= batches:
        size *= FAN
    while done < batches:
        while done + size > batches:
            size //= FAN
        done += size
        ends.append(done - 1)
    return ends


def _read(spark: SparkSession, output: str, segments: list[int]) -> DataFrame:
    return spark.read.schema(ENVELOPE_DDL).parquet(*[f"{output}/batch_id={s}" for s in segments])


def read_compacted(spark: SparkSession, output: str) -> DataFrame:
    """The compacted logs after the last complete micro-batch."""
    batches = sorted((int(n.split("=")[1]) for n in folder_names(spark, output, "batch_id=")), reverse=True)
    last = next((b for b in batches if is_complete(spark, f"{output}/batch_id={b}")), None)
    if last is None:
        return spark.createDataFrame([], ENVELOPE_DDL)
    return compact(_read(spark, output, current_segments(last + 1)))


def start_compaction(logs: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping compacted copies of ``logs`` under ``output``.

    Records that come twice, or after a later one of their key and partition,
    change nothing, and a retried micro-batch replaces its own segment.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = batch.select(*ENVELOPE)
        merged = sorted(set(current_segments(batch_id)).difference(current_segments(batch_id + 1)))
        if merged:
            records = records.unionByName(_read(batch.sparkSession, output, merged))
        write_batch(compact(records), output, batch_id)

    writer = logs.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
