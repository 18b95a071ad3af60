"""Record logs: one text line per consumed record."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_log(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (the ``column`` value) under ``path``."""
    lines.select(column).write.mode("overwrite").text(path)
