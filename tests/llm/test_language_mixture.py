import pytest
from pyspark.sql import functions as F

from orderflow.llm.language_mixture import detect_languages, fit_language_model
from orderflow.llm.queries import document_languages

ENGLISH = "the weather was fine and the children went down to the river with their friends after school"
GERMAN = "das wetter war schön und die kinder gingen nach der schule mit ihren freunden hinunter zum fluss"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ENGLISH, "en")] * 5 + [(GERMAN, "de")] * 5 + [(None, "en"), ("no label", None)]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_single_mixed_and_odd_texts(spark, model):
    texts = [ENGLISH, GERMAN, f"{ENGLISH} {GERMAN} {ENGLISH}", "", None, "12 + 30 = 42 !", "the " * 50_000, "½ ² Ⅷ", ENGLISH, ENGLISH]
    # An extra column named like the result is replaced.
    docs = spark.createDataFrame([(i, t, "kept?") for i, t in enumerate(texts)], "doc_id int, text string, language string")
    got = {r["doc_id"]: r["language"] for r in detect_languages(docs, model).collect()}
    assert [got[i]["lang"] for i in range(10)] == ["en", "de", "en", "und", "und", "und", "en", "und", "en", "en"]
    assert got[0] == got[8] == got[9]
    assert detect_languages(docs.limit(0), model).collect() == []
    assert {x["lang"] for x in got[2]["languages"]} == {"en", "de"}
    shares = {x["lang"]: x["share"] for x in got[2]["languages"]}
    assert shares["en"] == pytest.approx(2 / 3, abs=0.08)
    assert len(got[0]["languages"]) == 1 and got[3]["score"] == 0
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_without_labels_everything_is_undetermined(spark):
    none = spark.createDataFrame([], "text string, lang string")
    docs = spark.createDataFrame([(1, ENGLISH)], "doc_id int, text string")
    got = detect_languages(docs, fit_language_model(none)).first()["language"]
    assert got["lang"] == "und" and got["languages"] == []


def test_held_out_accuracy(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, small_dir).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_copies_of_a_text_carry_no_weight(spark):
    texts = [(f"word{chr(97 + i)} other", "x") for i in range(20)]
    once = spark.createDataFrame(texts, "text string, lang string")
    often = spark.createDataFrame(texts + texts[:1] * 500, "text string, lang string")
    for most in (8, 100):
        assert (fit_language_model(once, most_documents=most).log_probability == fit_language_model(often, most_documents=most).log_probability).all()
