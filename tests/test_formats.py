import json

from orderflow.operators import consume
from orderflow.plans import formats
from orderflow.sources.tables import Tables


def test_avro_round_trip_keeps_every_record(spark, table_dir):
    t = Tables(spark, table_dir)
    schema = t.registry.latest("products")
    original = consume.typed_records(t.log("products"), t.registry, "products").select(*schema.field_names)
    back = formats.convert_records_to_avro(spark, table_dir)
    assert sorted(back.collect()) == sorted(original.collect())


def test_avro_reader_schema_fills_new_fields_with_defaults(spark, small_dir):
    t = Tables(spark, small_dir)
    doc = json.loads(t.registry.latest("products").text)
    doc["fields"].append({"name": "currency", "type": "string", "default": "USD"})
    back = formats.convert_records_to_avro(spark, small_dir, reader_schema=json.dumps(doc))
    assert {r["currency"] for r in back.select("currency").collect()} == {"USD"}
