import random
import re
from collections import Counter

import numpy as np
import pytest

from orderflow.llm.spelling_variants import SuffixIndex, count_words, follow_forms, group_variants, near_words

LETTERS = "abcé"


def one_edit(word, letters=LETTERS):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def made_words(seed, count, shortest=6, longest=9):
    draw = random.Random(seed)
    return sorted({"".join(draw.choice(LETTERS) for _ in range(draw.randint(shortest, longest))) for _ in range(count)})


def test_index_finds_what_shares_the_second_half():
    words = [*made_words(1, 600), "abcabcabcabcabcabcabcabcabc" * 20]
    words.sort()
    index = SuffixIndex(words)
    queries = made_words(2, 300) + ["zzzabc", "abczzz", words[0]]
    exact = np.array([-(-len(q) // 2) for q in queries])
    found = {(queries[q], words[v]) for q, v in zip(*index.one_edit_away(queries, exact), strict=True)}
    assert found == {(q, v) for q in queries for v in one_edit(q).intersection(words) if v.endswith(q[len(q) // 2:])}
    assert len(found) > 30


@pytest.mark.parametrize("block", [20_000, 40])
def test_near_words_are_those_of_a_brute_force_search(spark, block):
    words = {w: 1 + i % 7 for i, w in enumerate(made_words(3, 700))}
    table = spark.createDataFrame(list(words.items()), "word string, n bigint")
    expected = {}
    for word in words:
        near = sorted((-words[v], v) for v in one_edit(word).intersection(words))
        if near:
            expected[word] = (len(near), near[0][1], -near[0][0])
    got = near_words(table, block).collect()
    assert {r["word"]: (r["n_near"], r["form"], r["form_n"]) for r in got} == expected
    assert len(got) == len(expected) > 200


def test_forms_and_roots(spark):
    # Misspellings made up for this test: a chain of three, a tie, and words too short or too rare.
    counts = {"letters": 150, "leters": 30, "leter": 90, "letersx": 6, "lettersy": 5, "plaine": 50, "plainf": 50, "plaing": 10, "rarely": 4,
              "été": 60, "Überall": 25, "überall": 5, "solitary": 9}
    text = " ".join(f"{w}-" * n for w, n in counts.items())
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "", "z"), (None, "12 !", "z")], "doc_id int, text string, word string")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in group_variants(docs).collect()}
    assert got == {
        "letters": (None, "letters", 150, 2, None), "leters": ("letters", "letters", 30, 2, 150), "letersx": ("leters", "letters", 6, 1, 30),
        "lettersy": ("letters", "letters", 5, 1, 150), "plaine": (None, "plaine", 50, 2, None), "plainf": (None, "plainf", 50, 2, None),
        "plaing": ("plaine", "plaine", 10, 2, 50), "Überall": (None, "Überall", 25, 1, None),
        "überall": ("Überall", "Überall", 5, 1, 25), "solitary": (None, "solitary", 9, 0, None)}
    assert group_variants(docs.limit(0)).collect() == []


def test_long_chains_end(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(21)], "word string, form string")
    assert {r["root"] for r in follow_forms(chain).collect()} == {"w21"}


def test_counts_over_tables(spark, table_dir):
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    expected = Counter()
    for row in docs.select("text").collect():
        expected.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")))
    assert {r["word"]: r["n"] for r in count_words(docs).collect()} == expected
