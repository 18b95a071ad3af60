"""Small helpers that several text operators need."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table of a table folder, by name."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _shared_folder(spark: SparkSession) -> str:
    """The session's folder for stored results, which all executors reach.

    It is the one in ``spark.checkpoint.dir``. Only a local session may go
    without that setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="orderflow-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as a checkpoint in the shared folder and go on from there."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it again."""
    path = f"{_shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def whole_rows(docs: DataFrame, text: str) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``_hash`` of its text.

    Columns that a caller adds can't clash with those in ``row``.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_hash(text).alias("_hash"))


def text_hash(text: str) -> Column:
    """Tells texts under the same id apart; NULL and empty texts differ."""
    return F.xxhash64(F.col(text), F.col(text).isNull())


def text_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``most_bytes``, so that work on long texts stays small."""
    held: list[str | None] = []
    size = 0
    for text in texts:
        value = text.as_py()
        held.append(value)
        size += len(value or "")
        if size >= most_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held
