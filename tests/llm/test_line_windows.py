import random

from orderflow.llm.line_windows import drop_repeated_lines


def expected(docs):
    """Plain version: the first place of each window stays, later places lose their lines."""
    first, kept = {}, {}
    def windows(text):
        filled = [(i, x.strip(" ")) for i, x in enumerate((text or "").split("\n")) if x.strip(" ")]
        return [(filled[i][0], filled[i + 2][0], tuple(x for _, x in filled[i:i + 3])) for i in range(len(filled) - 2)]
    for id, text in sorted(docs, key=lambda d: d[0]):
        covered = set()
        for start, end, window in windows(text):
            if first.setdefault(window, (id, start)) != (id, start):
                covered.update(range(start, end + 1))
        kept[id] = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in covered)
    return kept


def run(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()}


def test_against_a_plain_version(spark):
    draw = random.Random(5)
    rows = [(i, "\n".join(draw.choice(["a", "b", "c", " b ", "", "d e"]) for _ in range(draw.randint(0, 14)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "\n\n\n"), (903, "x\ny"), (904, "p\nq\nr"), (905, "0\np\n\nq\nr\n1")]
    got = run(spark, rows)
    assert got == expected(rows)
    assert got[904] == "p\nq\nr" and got[905] == "0\n1" and got[903] == "x\ny"


def test_no_line_vanishes_from_the_corpus(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "b\nc\nd\ne"), (3, "a\nb\nc\nd\ne"), (4, "z\nz\nz\nz\nz")]
    left = "\n".join(run(spark, rows).values()).split("\n")
    assert {"a", "b", "c", "d", "e", "z"} <= set(left)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(None, "a\nb\nc", 1), (1, "a\nb\nc", 2), (2, "k\nl\nm", 3), (2, "k\nl\nm", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines_removed int").withColumnRenamed("lines_removed", "h")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "h", "lines_removed"]
    assert sorted((r["h"], r["text"], r["lines_removed"]) for r in got.collect()) == [
        (1, "a\nb\nc", 0), (2, "", 3), (3, "k\nl\nm", 0), (4, "k\nl\nm", 0)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_line_ends_do_not_hide_a_repeated_passage(spark):
    texts = ["one\ntwo\nthree\nfour", "new\r\none\r\n\t\r\ntwo\t\r\n\r\nthree\r\nend\r"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    first, second = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert first["text"] == texts[0] and second["text"] == "new\r\nend\r" and second["lines_removed"] == 5
