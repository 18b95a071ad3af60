import hashlib
import re

from orderflow.llm.queries import document_secrets
from orderflow.llm.secret_parts import find_secrets, mask_secrets

# All credentials here are made up for the test.
KEY = "AKIA" + "Q7" * 8
LONG = "c0ffee00" * 4


def plain(text):
    """The three patterns that are secrets by themselves, with the lengths they need."""
    text = text or ""
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text, re.A) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(k, a, b) for a, _, b, k in sorted(spans)]


TEXTS = [
    f'é Token = "{LONG}" and {KEY}, then PASSWD:short', f"{KEY}{KEY} 😀 {LONG}{LONG}", "token=password:abcdefghijklmnop", "", None,
    "api_key == aaaaaaaaaaaaaaaaaaaaaaaa", f"secret: {LONG}\n" * 300, "nothing here", f"AKIAAKIA {KEY[:17]} {KEY[:18]}", "deadbeef" * 2]


def test_base_secrets_match_a_plain_version(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    for row in find_secrets(docs).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in row["secrets"] if s["strong"]] == plain(TEXTS[row["id"]])


def test_weak_parts_need_their_complement_nearby(spark):
    login, address, short = "user: alice77", "db://store.example.org/main", "password: hunter2"
    texts = [login, address, short, f"{login}\n{short}\n{address}", f"{login}\n\n{short}", f"{login} {'x ' * 400} {short}", f"{address} {short}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["id"]: {s["kind"] for s in r["secrets"]} for r in find_secrets(docs).collect()}
    assert got == {0: set(), 1: set(), 2: set(), 3: {"login", "assign", "endpoint"}, 4: set(), 5: set(), 6: set()}


def test_masks_and_odd_rows(spark):
    rows = [(1, f"a token = {LONG} b", "x"), (1, f"a token = {LONG} b", "x"), (None, KEY, "y"), (2, None, "z"), (3, f"é{KEY}😀{KEY}", "w")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, secrets string")
    got = mask_secrets(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, (r["text"] for r in got.collect()))) == [
        "None", "[SECRET]", "a [SECRET] b", "a [SECRET] b", "é[SECRET]😀[SECRET]"]
    assert find_secrets(docs).count() == 5 and find_secrets(docs.limit(0)).count() == 0


def test_digest_of_the_whole_table(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = document_secrets(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in plain(texts[r["doc_id"]]))
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_reach_counts_what_lies_between_parts(spark):
    login, long = "user=bob", "token=" + "a1-" * 133
    texts = [f"{long}\n{login}", f"{login}\n{long}", f"{long}{' ' * 300}{login}", f"{long}{' ' * 301}{login}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["id"]: {s["kind"] for s in r["secrets"]} for r in find_secrets(docs).collect()}
    assert got == {0: {"assign", "login"}, 1: {"assign", "login"}, 2: {"assign", "login"}, 3: {"assign"}}


def test_an_address_may_hold_its_own_login_and_password(spark):
    docs = spark.createDataFrame([(1, "at postgres://admin:hunter2@db/app now"), (2, "at postgres://db:5432/app now")], "doc_id int, text string")
    assert [r["text"] for r in mask_secrets(docs).orderBy("doc_id").collect()] == ["at [SECRET] now", "at postgres://db:5432/app now"]
