import json
import random

import pytest
from orderflow.sources.tables import LOG_TABLES, Tables
from orderflow.streaming import compaction


def _rows(df):
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()), key=repr)


def test_segments_hold_every_batch_once():
    for batches in range(200):
        ends = compaction.current_segments(batches)
        assert ends == sorted(set(ends)) and (not batches or ends[-1] == batches - 1)
        assert len(ends) <= 3 * (compaction.FAN - 1)
        assert set(ends[:-1]) <= set(compaction.current_segments(max(batches - 1, 0)))


@pytest.fixture
def growing(spark, small_dir, tmp_path):
    """Folders that start with a part of the four logs, and a function that adds records to them."""
    t, source = Tables(spark, small_dir), str(tmp_path / "tables")
    t.table("schema_subjects").write.parquet(f"{source}/schema_subjects.parquet")

    def add(condition):
        for topic, name in LOG_TABLES.items():
            t.log(topic).filter(condition).coalesce(1).write.mode("append").parquet(f"{source}/{name}.parquet")

    return source, add
