"""Schema-framed message values.

A framed value is byte 0 (always 0x00), a 4-byte big-endian schema id and a
UTF-8 JSON body. A NULL value is a tombstone. All helpers are native Spark
expressions, so they stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_BYTES = 5


def frame_length(value: Column) -> Column:
    return F.octet_length(value)


def is_short(value: Column) -> Column:
    return frame_length(value) < FRAME_BYTES


def magic_ok(value: Column) -> Column:
    return F.hex(F.substring(value, 1, 1)) == F.lit("00")


def schema_id(value: Column) -> Column:
    """Bytes 1-4 as an unsigned big-endian integer; NULL for tombstones and short values."""
    return F.when(
        frame_length(value) >= FRAME_BYTES,
        F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"),
    )


def body_bytes(value: Column) -> Column:
    return F.substring(value, FRAME_BYTES + 1, 2147483647)


def body_text(value: Column) -> Column:
    """The body after the frame as text (not yet checked for UTF-8)."""
    return body_bytes(value).cast("string")


def frame(schema_id_value: Column, body: Column) -> Column:
    """Build a framed value from a schema id (bigint) and a JSON string body."""
    id_bytes = F.unhex(F.lpad(F.hex(schema_id_value.cast("bigint")), 8, "0"))
    return F.concat(F.unhex(F.lit("00")), id_bytes, F.encode(body, "UTF-8"))
