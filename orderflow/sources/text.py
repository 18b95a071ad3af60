"""Text files of ``key#json`` lines queued for publishing.

Each line is one record: the message key, ``#``, then the JSON body. The
topic is named by the file name prefix before the first ``_``
(``orders_0001.txt`` feeds ``orders``). A line loses one trailing carriage
return and, on line 1, one leading byte-order mark; it is then split at the
first ``#`` (later ``#`` stay in the body) and the body is checked against
the topic's registered schema.

Input is a DataFrame of ``file_name, line_no, line`` (see ``read_text_lines``
for reading files with Spark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions import records as rec
from orderflow.schemas import DATA_TOPICS, Registry

BOM = "\ufeff"


def read_text_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read text files as ``file_name, line_no, line`` rows.

    A large file is read in blocks by many tasks. A line's number is its place
    in its block after the lines of the blocks before it, which one pass over
    the files counts. Lines end at line feeds alone; a line that crosses the end
    of a block belongs to the block where it starts. A byte-order mark is no
    part of the first line, and an empty file has no lines.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    # One row for each block, so small against the files.
    shifts = counts.select("_file", "_start", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    name = F.url_decode(F.replace(F.substring_index("_file", "/", -1), F.lit("+"), F.lit("%2B")))
    return lines.join(F.broadcast(shifts), ["_file", "_start"]).select(
        name.alias("file_name"), (F.col("_id") + F.col("_shift")).alias("line_no"), "line")


def split_lines(lines: DataFrame, registry: Registry, topics=DATA_TOPICS) -> DataFrame:
    """Every input line with topic, key, body and reason (NULL when the line is accepted)."""
    topic = F.substring_index(F.col("file_name"), "_", 1)
    line = F.col("line")
    line = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    cleaned = lines.select("file_name", "line_no", topic.alias("topic"), line.alias("_line"))
    cleaned = cleaned.withColumn("_line", F.when(
        (F.col("line_no") == 1) & F.col("_line").startswith(BOM), F.substring(F.col("_line"), 2, 2147483647)
    ).otherwise(F.col("_line")))
    blank = F.col("_line").rlike(r"^[ \t]*\z")
    has_key = F.instr(F.col("_line"), "#") > 0
    key = F.when(~blank & has_key, F.substring_index(F.col("_line"), "#", 1))
    body = F.when(~blank & has_key, F.expr("substring(_line, instr(_line, '#') + 1)"))
    split = cleaned.select("file_name", "line_no", "topic", key.alias("key"), body.alias("body"),
                           blank.alias("_blank"), has_key.alias("_has_key"))
    parsed = rec.parse_text(split, F.col("body"), rec.schema_field_names(registry, topics))
    by_topic = None
    for t in topics:
        fault = rec.body_fault(registry.latest(t))
        by_topic = F.when(F.col("topic") == F.lit(t), fault) if by_topic is None else by_topic.when(
            F.col("topic") == F.lit(t), fault)
    reason = (F.when(F.col("_blank"), F.lit("blank"))
              .when(~F.col("_has_key"), F.lit("no_key"))
              .when(F.col(rec.JSON_COL).isNull() | F.col(rec.KEYS_COL).isNull(), F.lit("bad_json"))
              .when(~F.col("topic").isin(list(topics)), F.lit("unknown_topic"))
              .otherwise(by_topic))
    return parsed.withColumn("reason", reason)


def accepted_records(split: DataFrame, registry: Registry, topic: str) -> DataFrame:
    """Accepted lines of one topic with the typed record (defaults filled) in ``record``."""
    schema = registry.latest(topic)
    ok = split.filter((F.col("topic") == F.lit(topic)) & F.col("reason").isNull())
    return ok.select("file_name", "line_no", "topic", "key", F.struct(*rec.decoded_fields(schema)).alias("record"))
