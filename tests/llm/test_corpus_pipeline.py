import random

import pytest

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "_hash string, _id string, row string, language string, secrets string")
ENGLISH = "the of and to in that with which from this have were there their would about other into than them".split()
GERMAN = "der die und das nicht mit sich auch eine werden nach über einem können wurde zwischen schon mehr durch gegen".split()


def prose(seed: int, words: list[str], lines: int = 12) -> str:
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choices(words, k=9)) + f" {seed}." for _ in range(lines))


def frame(spark, texts: list[tuple[int | None, str | None, str | None]]):
    clash = ["kept"] * 5
    return spark.createDataFrame([(i, t, lang, None, None if t is None else len(t), *clash) for i, t, lang in texts], COLUMNS)


@pytest.fixture(scope="module")
def texts():
    clean = [(i, prose(i, GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en") for i in range(40)]
    # The credential is made up for the test.
    secret = prose(100, ENGLISH) + "\npassword = Zx81Qwerty77Lm\n" + prose(101, ENGLISH)
    odd = [(None, prose(102, ENGLISH), None), (50, None, "en"), (51, "", None), (52, " \n1 2 3", "de"), (53, secret, "en"),
           (54, clean[4][1], "en"), (55, clean[4][1] + " x", None), (4, clean[4][1], "en"), (56, prose(103, ENGLISH, 8000), "en")]
    return clean + odd


def test_stages_keep_clean_documents_and_all_columns(spark, texts):
    docs = frame(spark, texts)
    before = {(r["doc_id"], r["text"]) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns, name
        rows = got.collect()
        assert {r[c] for r in rows for c in docs.columns[5:]} == {"kept"}, name
        assert set(range(40)) <= {r["doc_id"] for r in rows}, name
        docs = spark.createDataFrame(rows, docs.schema)
    left = {r["doc_id"]: r for r in docs.collect()}
    assert set(left) == {*range(40), None, 53, 55, 56} and docs.count() == len(left)
    assert all((i, left[i]["text"]) in before for i in left if i not in (53, 55))
    assert left[55]["text"].endswith("4. x") and "\n" not in left[55]["text"]  # the one line that was new
    assert "Zx81" not in left[53]["text"] and "[SECRET]" in left[53]["text"]
    assert {left[i]["lang"] for i in range(0, 40, 2)} == {"en"} and {left[i]["lang"] for i in range(1, 40, 2)} == {"de"}


def test_the_whole_pipeline_and_an_empty_table(spark, texts, tmp_path):
    frame(spark, texts).write.parquet(f"{tmp_path}/some/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some/").collect()
    assert {r["doc_id"] for r in packed} == {*range(40), None, 53, 55, 56}
    assert all(r["length"] & (r["length"] - 1) == 0 and len(r["ids"]) == 4 * r["length"] for r in packed)
    frame(spark, texts).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
