"""Registered record schemas.

A schema registry table holds one row per registered schema version:
``schema_id``, ``subject``, ``version`` and the record schema as JSON text.
A topic's values are registered under the subject ``<topic>-value`` (with
underscores written as hyphens, so ``priced_orders`` uses
``priced-orders-value``).

The registry is metadata with one row per schema version, so it is read to
the driver once and turned into column expressions; record data never is.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Topics that carry entity records, in the order reports list them.
DATA_TOPICS = ("orders", "products", "customers", "sellers")
PRICED_ORDERS_TOPIC = "priced_orders"

# Order statuses the order schema documents.
ORDER_STATUSES = ("SUBMITTED", "PROCESSED", "IN-TRANSIT", "SHIPPED", "UNKNOWN")


def subject_for_topic(topic: str) -> str:
    return topic.replace("_", "-") + "-value"


@dataclass(frozen=True)
class Field:
    name: str
    type: str  # "int" or "string"
    has_default: bool
    default: object = None

    @property
    def spark_type(self) -> str:
        return "int" if self.type == "int" else "string"


@dataclass(frozen=True)
class RecordSchema:
    schema_id: int
    subject: str
    version: int
    name: str
    fields: tuple[Field, ...]
    text: str

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if not f.has_default]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.spark_type}" for f in self.fields)


def _field_type(t) -> str:
    if isinstance(t, dict):
        t = t.get("type")
    if isinstance(t, list):
        t = [x for x in t if x != "null"][0]
    if t in ("int", "long"):
        return "int"
    return "string"


def parse_schema(schema_id: int, subject: str, version: int, text: str) -> RecordSchema:
    doc = json.loads(text)
    fields = tuple(
        Field(f["name"], _field_type(f["type"]), "default" in f, f.get("default"))
        for f in doc["fields"]
    )
    return RecordSchema(int(schema_id), subject, int(version), doc.get("name", subject), fields, text)


@dataclass(frozen=True)
class Registry:
    schemas: tuple[RecordSchema, ...]

    def for_topic(self, topic: str) -> list[RecordSchema]:
        subject = subject_for_topic(topic)
        return sorted((s for s in self.schemas if s.subject == subject), key=lambda s: s.version)

    def latest(self, topic: str) -> RecordSchema:
        found = self.for_topic(topic)
        if not found:
            raise KeyError(f"no schema registered for topic {topic!r}")
        return found[-1]

    def ids(self, topic: str) -> list[int]:
        return [s.schema_id for s in self.for_topic(topic)]

    def by_id(self, schema_id: int) -> RecordSchema:
        for s in self.schemas:
            if s.schema_id == schema_id:
                return s
        raise KeyError(schema_id)


def load_registry(subjects: DataFrame) -> Registry:
    """Read a registry table (schema_id, subject, version, schema)."""
    rows = subjects.select("schema_id", "subject", "version", "schema").distinct().collect()
    return Registry(tuple(parse_schema(r.schema_id, r.subject, r.version, r.schema) for r in rows))
