import re

from pyspark.sql import functions as F

from orderflow.llm.surrogates import assign_surrogates, replace_personal_data

# All persons, addresses and numbers here are made up for the test.
ROWS = [
    (1, "Write to ann.lee42@mail.example.com or +1 (017) 555-7713, then ann.lee42@mail.example.com.", "a"),
    (2, "Mrs. Ann Lee met Mr. Bob Lee and господин Иванов at 10.20.30.40.", "b"),
    (3, "Card 4736 9625 7309 9581 or 4736962573099581; 123-45-6789; DE44500105175407324931", "c"),
    (4, "Nothing personal: 12.5 %, 2024-01-02, version 1.2.3, a@b", "d"), (5, None, "e"), (6, "", "f"),
    (None, "call 201-555-0123", "g"), (7, "x" * 200_000 + " ann.lee42@mail.example.com", "h"), (7, "again 201-555-0123", "i"), (7, "again 201-555-0123", "i")]


def test_surrogates_keep_form_and_identity(spark):
    docs = spark.createDataFrame(ROWS, "doc_id int, text string, n_replaced string")
    got = replace_personal_data(docs, "k")
    assert got.columns == docs.columns
    rows = got.collect()
    assert len(rows) == len(ROWS)
    text = {r["doc_id"]: r["text"] for r in rows}
    count = {r["doc_id"]: r["n_replaced"] for r in rows}
    mail = re.fullmatch(r"Write to ([a-z]{3}\.[a-z]{3}\d\d@[a-z]{4}\.[a-z]{7}\.example) or \+1 \(\d{3}\) \d{3}-\d{4}, then (.*)\.", text[1])
    assert mail and mail[1] == mail[2] and text[4] == ROWS[3][1] and text[5] is None and text[6] == ""
    names = re.fullmatch(r"Mrs\. (\w+na) (\w+) met Mr\. (\w+ron) (\w+) and господин ([а-я]+ов) at (\d+\.){3}\d+\.", text[2], re.I)
    assert names and names[2] == names[4] and "Lee" not in text[2]
    assert re.fullmatch(r"Card \d{4} \d{4} \d{4} \d{4} or \d{16}; \d{3}-\d\d-\d{4}; DE\d{20}", text[3])
    assert (count[1], count[2], count[3], count[4], count[5]) == (3, 4, 4, 0, 0)
    assert text[None].removeprefix("call ") == text[7].removeprefix("again ") or mail[1] in text[7]
    assert not re.search("ann.lee|7713|4736|6789|0123", "".join(t or "" for t in text.values()))
    assert replace_personal_data(docs.limit(0), "k").count() == 0


def test_no_two_values_share_a_surrogate(spark):
    # Two digits leave a hundred surrogates for sixty values: many draws collide.
    values = spark.range(60).select(F.lit("number").alias("kind"), F.format_string("%02d-", "id").alias("value"), F.lit("").alias("gender"))
    values = values.union(spark.range(300, 330).select(F.lit("number"), F.format_string("%03d", "id"), F.lit("")))
    got = assign_surrogates(values.where("value < '30'"), "k").collect()
    assert len({r["surrogate"] for r in got}) == len(got) == 30
    assert not {r["surrogate"] for r in got} & {r["value"] for r in got}


def test_a_word_of_a_name_stays_one_word_everywhere(spark):
    # Made-up persons: one surname alone, after a first name, in capitals and in a double name.
    texts = ["Mr. Lee", "Mrs. Ann Lee", "Mr. LEE", "Ms. Ann Kerr-Lee", "Mrs. Lee"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    alone, full, loud, double, wife = (r["text"] for r in replace_personal_data(docs, "k").orderBy("doc_id").collect())
    surname = alone.removeprefix("Mr. ")
    first = full.split()[1]
    assert full == f"Mrs. {first} {surname}" and first.endswith("na")
    assert loud == f"Mr. {surname.upper()}" and wife == f"Mrs. {surname}"
    assert re.fullmatch(rf"Ms\. {first} [A-Z][a-z]+-{surname}", double)


def test_forms_without_a_free_value_grow(spark):
    # All hundred numbers of two digits occur, so that none is free.
    values = spark.range(100).select(F.lit("number").alias("kind"), F.format_string("%02d", "id").alias("value"), F.lit("").alias("gender"))
    got = [r["surrogate"] for r in assign_surrogates(values, "k").collect()]
    assert len(set(got)) == 100 and all(re.fullmatch(r"\d{3,}", s) for s in got)


def test_addresses_end_at_their_last_valid_ending(spark):
    # Made-up addresses, each followed by what can't belong to it.
    tails = ["-based", "--", ".2024", "."]
    docs = spark.createDataFrame([(i, f"Ask bob@site.com{t}") for i, t in enumerate(tails)], "doc_id int, text string")
    got = [r["text"] for r in replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    assert all(re.fullmatch(rf"Ask [a-z]{{3}}@[a-z]{{4}}\.example{re.escape(t)}", g) and "bob" not in g for g, t in zip(got, tails, strict=True))


def test_a_name_is_replaced_wherever_its_document_repeats_it(spark):
    # Made-up persons; the second text names nobody by a title.
    texts = ["Mr. Bob Lee came. Lee said: LEE's hat, Bob! Leeds lies lee.", "Lee said so.", "Frau Dr. Ann Kerr and Prof. Moss: Kerr left Moss."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    one, two, three = replace_personal_data(docs, "k").orderBy("doc_id").collect()
    found = re.fullmatch(r"Mr\. (\w+ron) (\w+) came\. (\w+) said: (\w+)'s hat, (\w+)! Leeds lies lee\.", one["text"])
    assert found and found[2] == found[3] == found[4].capitalize() != "Lee" and found[1] == found[5]
    assert one["n_replaced"] == 4 and (two["text"], two["n_replaced"]) == (texts[1], 0)
    titled = re.fullmatch(r"Frau Dr\. (\w+na) (\w+) and Prof\. (\w+): (\w+) left (\w+)\.", three["text"])
    assert titled and titled[2] == titled[4] != "Kerr" and titled[3] == titled[5] != "Moss"


def test_ways_to_write_one_value_share_a_surrogate(spark):
    # Made-up numbers and addresses.
    texts = ["4736 9625 7309 9581, 4736962573099581, 4736-9625-7309-9581", "Ann.Lee@site.com, ann.lee@site.com",
             "+44 20 7946 0018, +442079460018", "DE44 5001 0517 5407 3249 31, DE44500105175407324931"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    cards, mails, phones, accounts = (r["text"] for r in replace_personal_data(docs, "k").orderBy("doc_id").collect())
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}, \d{16}, \d{4}-\d{4}-\d{4}-\d{4}", cards) and "4736" not in cards
    assert len({re.sub("[ -]", "", c) for c in cards.split(", ")}) == 1
    first, second = mails.split(", ")
    assert re.fullmatch(r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}@[a-z]{4}\.example", first) and first.lower() == second != "ann.lee@site.com"
    spaced, plain = phones.split(", ")
    assert re.fullmatch(r"\+44 \d\d \d{4} \d{4}", spaced) and spaced.replace(" ", "") == plain != "+442079460018"
    spaced, plain = accounts.split(", ")
    assert re.fullmatch(r"DE\d\d( \d{4}){4} \d\d", spaced) and spaced.replace(" ", "") == plain


def test_names_with_initials_and_many_titles(spark):
    # Made-up persons.
    titles = "Frau " + "Prof. Dr. " * 6
    texts = ["Mr. J. Smith", "Mr. John Q. Smith", f"{titles}Ann Kerr", "Mr " * 50_000 + "5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    short, full, titled, none = (r["text"] for r in replace_personal_data(docs, "k").orderBy("doc_id").collect())
    surname = re.fullmatch(r"Mr\. J\. (\w+)", short)[1]
    assert surname != "Smith" and re.fullmatch(rf"Mr\. \w+ron Q\. {surname}", full)
    assert re.fullmatch(rf"{re.escape(titles)}\w+na \w+", titled) and "Kerr" not in titled and none == texts[3]
