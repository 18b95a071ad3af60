import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderflow.llm.fingerprint_groups import BKForest, connected, fingerprint, group_near_duplicates, keep_first_of_groups, near_links


def plain_groups(codes, radius):
    """Smallest code reachable from each, by comparing all pairs."""
    root = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= radius and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def some_codes(count, seed):
    """Distinct 64-bit codes, half of them near others."""
    draw = random.Random(seed)
    codes = {draw.getrandbits(64) for _ in range(count // 2)}
    while len(codes) < count:
        codes.add(draw.choice(sorted(codes)) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))))
    return sorted(codes)


def test_fingerprint_by_definition():
    text = "The  quick\tbrown FOX jumps\nover the lazy dog ÄÖ"
    words = "the quick brown fox jumps over the lazy dog ÄÖ".split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 4) % (1 << 64) == expected
    assert fingerprint("a b", 4) % (1 << 64) == xxh64_intdigest(b"a b", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_trees_find_what_comparing_all_finds():
    codes = np.array(some_codes(300, 1), dtype=np.uint64)
    group = np.arange(300) % 3
    pairs = {(int(q), int(n)) for a, b in BKForest(group, codes).near(np.arange(300), 4) for q, n in zip(a, b, strict=True)}
    assert pairs == {(i, j) for i in range(300) for j in range(i % 3, 300, 3) if (int(codes[i]) ^ int(codes[j])).bit_count() <= 4}


def test_links_connect_groups_with_and_without_tiles(spark):
    codes = some_codes(240, 2)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    frame = spark.createDataFrame([(c,) for c in signed], "code long")
    expected = plain_groups(codes, 4)
    sets = lambda root: sorted(sorted(k for k in root if root[k] == v) for v in set(root.values()))
    for size in (8192, 2):
        root = {c: c for c in signed} | {r["node"]: r["root"] for r in connected(near_links(frame, 4, 6, tree_size=size)).collect()}
        assert sets({k % (1 << 64): v for k, v in root.items()}) == sets(expected)


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in connected(chain).collect()} == {0}


def test_documents_with_odd_rows(spark):
    body = " ".join(f"word{i}" for i in range(400))
    rows = [(5, body, "x"), (3, body + " more", "x"), (9, body, "x"), (9, body, "x"), (None, body, "x"), (7, None, "x"), (6, "", "x"),
            (8, "another text altogether with words", "x"), (None, "under no id at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, fingerprint string")
    got = group_near_duplicates(docs)
    assert sorted((str(r["id"]), str(r["first"]["id"])) for r in got.collect()) == sorted(
        [("5", "3"), ("3", "3"), ("9", "3"), ("9", "3"), ("None", "3"), ("7", "6"), ("6", "6"), ("8", "8"), ("None", "None")])
    kept = keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "6", "8", "None"]
    assert group_near_duplicates(docs.limit(0)).count() == 0
