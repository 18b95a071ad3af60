"""Checking and decoding record bodies against registered schemas.

A record's reject reason is the first that applies:

``short_value``
    the value has fewer than 5 bytes;
``bad_magic``
    byte 0 is not 0x00;
``unregistered``
    the framed schema id is not registered for the record's topic;
``bad_json``
    the body is not UTF-8 text of one JSON object;
``unknown_field``
    a top-level name is not a field of the schema (names are case-sensitive);
``null_field``
    a field is an explicit JSON null;
``missing_field``
    a field without a default is absent;
``wrong_type``
    an ``int`` field is not a JSON integer within signed 32 bits, or a
    ``string`` field is not a JSON string.

Tombstones (NULL values) have no reason. The body is parsed once into a
VARIANT column; all checks and the typed decode read from it, so the work
stays in native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import frames
from orderflow.schemas import DATA_TOPICS, RecordSchema, Registry

JSON_COL = "_json"
KEYS_COL = "_keys"
TEXT_COL = "_text"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field_variant(name: str, json_col: str = JSON_COL) -> Column:
    """The field as a VARIANT: SQL NULL when absent, variant null for JSON null."""
    return F.variant_get(F.col(json_col), _path(name), "variant")


def field_value(name: str, spark_type: str, json_col: str = JSON_COL) -> Column:
    return F.try_variant_get(F.col(json_col), _path(name), spark_type)


def kind_col(name: str) -> str:
    return f"_kind_{name}"


def field_kinds(names) -> list[Column]:
    """Per field: its JSON kind as ``schema_of_variant`` names it (VOID for null, NULL when absent)."""
    return [F.schema_of_variant(field_variant(n)).alias(kind_col(n)) for n in names]


def body_fault(schema: RecordSchema, json_col: str = JSON_COL, keys_col: str = KEYS_COL) -> Column:
    """Reason a parsed JSON object breaks ``schema``, NULL when it conforms.

    Reads the per-field kind columns added by ``parse_text`` (see ``field_kinds``).
    """
    # Names of an object differ, so any beyond the fields that are present are unknown.
    present = sum((F.col(kind_col(n)).isNotNull().cast("int") for n in schema.field_names), F.lit(0))
    unknown = F.size(keys_col) > present
    null_field = F.lit(False)
    missing = F.lit(False)
    wrong = F.lit(False)
    for f in schema.fields:
        kind = F.col(kind_col(f.name))
        null_field = null_field | F.coalesce(kind == F.lit("VOID"), F.lit(False))
        if not f.has_default:
            missing = missing | kind.isNull()
        if f.type == "int":
            ok = (kind == F.lit("BIGINT")) & field_value(f.name, "bigint", json_col).between(INT_MIN, INT_MAX)
        else:
            ok = kind == F.lit("STRING")
        wrong = wrong | (kind.isNotNull() & ~F.coalesce(ok, F.lit(False)))
    return (
        F.when(unknown, F.lit("unknown_field"))
        .when(null_field, F.lit("null_field"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("wrong_type"))
    )


def registered(registry: Registry, topic: Column, sid: Column, topics=DATA_TOPICS) -> Column:
    cond = F.lit(False)
    for t in topics:
        ids = registry.ids(t)
        if ids:
            cond = cond | ((topic == F.lit(t)) & sid.isin(ids))
    return cond


def gate_reason(registry: Registry, topic: Column, value: Column, topics=DATA_TOPICS,
                sid: Column | None = None) -> Column:
    """Frame-level reason: short_value, bad_magic or unregistered; body never read."""
    sid = frames.schema_id(value) if sid is None else sid
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(frames.is_short(value), F.lit("short_value"))
        .when(~frames.magic_ok(value), F.lit("bad_magic"))
        .when(~registered(registry, topic, sid, topics), F.lit("unregistered"))
    )


def parse_text(df: DataFrame, text: Column, field_names=(), extra: tuple[Column, ...] = ()) -> DataFrame:
    """Add ``_json`` (VARIANT parse of ``text``), ``_keys`` (its top-level names) and field kinds.

    The parse is produced by a one-row generator, so its result is a plain
    attribute to later operators: the optimizer cannot copy the parse into
    every filter or projection that reads it, and each body is parsed once.
    Top-level names come from the parsed value (NULL unless it is an
    object), and each named field's kind is computed once per row. ``extra``
    columns are computed alongside the parse.
    """
    # The parser stops after one value. Nothing can follow an object whose first closing brace ends the text. Any other text
    # must also parse as the first item of a list that goes on with the text's own hash and ends there.
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(listed, F.lit("$[1]"), "bigint") == mark) & F.try_variant_get(
        listed, F.lit("$[2]"), "variant").isNull()
    closed = F.instr(text, "}") == F.length(text)
    parsed = F.when(F.is_valid_utf8(text) & (closed | alone), F.try_parse_json(text))
    out = df.select("*", F.inline(F.array(F.struct(parsed.alias(JSON_COL), *extra))))
    as_map = F.try_variant_get(F.col(JSON_COL), "$", "map<string,variant>")
    derived = [F.map_keys(as_map).alias(KEYS_COL), *field_kinds(field_names)]
    return out.select("*", F.inline(F.array(F.struct(*derived))))


def with_parsed_body(df: DataFrame, value: str = "value", field_names=(), extra: tuple[Column, ...] = ()
                     ) -> DataFrame:
    """Add the parsed body of a framed value (see ``parse_text``)."""
    text = F.when(F.col(value).isNotNull() & ~frames.is_short(F.col(value)), frames.body_text(F.col(value)))
    return parse_text(df, text, field_names, extra)


def schema_field_names(registry: Registry, topics) -> list[str]:
    """Every field name of the topics' registered schemas, in first-seen order."""
    names: list[str] = []
    for t in topics:
        for schema in registry.for_topic(t):
            names += [n for n in schema.field_names if n not in names]
    return names


def record_reason(registry: Registry, topic: Column, value: Column, topics=DATA_TOPICS,
                  sid: Column | None = None) -> Column:
    """Full reason over a frame with parsed body columns (see ``with_parsed_body``)."""
    sid = frames.schema_id(value) if sid is None else sid
    reason = gate_reason(registry, topic, value, topics, sid).when(
        F.col(JSON_COL).isNull() | F.col(KEYS_COL).isNull(), F.lit("bad_json")
    )
    by_schema = None
    for t in topics:
        for schema in registry.for_topic(t):
            fault = body_fault(schema)
            by_schema = (F.when(sid == F.lit(schema.schema_id), fault) if by_schema is None
                         else by_schema.when(sid == F.lit(schema.schema_id), fault))
    if by_schema is None:
        return reason
    return reason.otherwise(by_schema)


def check_records(df: DataFrame, registry: Registry, topics=DATA_TOPICS) -> DataFrame:
    """Add ``schema_id`` and ``reason`` (plus the parsed body) to an envelope frame.

    The schema id is decoded once, next to the parse, and the reason reads it.
    """
    sid = frames.schema_id(F.col("value")).alias("schema_id")
    parsed = with_parsed_body(df, field_names=schema_field_names(registry, topics), extra=(sid,))
    reason = record_reason(registry, F.col("topic"), F.col("value"), topics, F.col("schema_id"))
    return parsed.select("*", reason.alias("reason"))


def usable(checked: DataFrame) -> Column:
    """Tombstones and valid records."""
    return F.col("value").isNull() | F.col("reason").isNull()


def decoded_fields(schema: RecordSchema, *, defaults: bool = True, when_present: Column | None = None,
                   json_col: str = JSON_COL) -> list[Column]:
    """Typed schema fields read from the parsed body, absent ones at their defaults."""
    cols = []
    for f in schema.fields:
        val = field_value(f.name, f.spark_type, json_col)
        if defaults and f.has_default:
            val = F.coalesce(val, F.lit(f.default).cast(f.spark_type))
        if when_present is not None:
            val = F.when(when_present, val)
        cols.append(val.alias(f.name))
    return cols


def defaulted_fields(schema: RecordSchema, json_col: str = JSON_COL) -> Column:
    """Names of fields that were absent and took their default, in schema order."""
    flags = [F.when(field_variant(f.name, json_col).isNull(), F.lit(f.name))
             for f in schema.fields if f.has_default]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def body_text_of(value: str = "value") -> Column:
    """The JSON body of a framed value as text."""
    return frames.body_text(F.col(value))


def record_json(schema: RecordSchema, struct_col: Column) -> Column:
    """Render a decoded record as a JSON object with every field in schema order."""
    return F.to_json(F.struct(*[struct_col[f.name].alias(f.name) for f in schema.fields]))
