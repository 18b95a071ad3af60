import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderflow.llm.length_packing import TokenEncoder, binary_pieces, pack_by_length, write_length_buckets

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", " ", "Hello, World's end", "a b c\x1cd\x85e", "é ́x 가", "<|endoftext|> in<|startoftext|>side",
       "ΑΣ ΟΔΟΣ", "日本語のテキスト 😀😀", "x" * 3000, "1234 5,6 don't WE'LL", "null\0byte", "﻿mark İstanbul ǅ ﬁ"]


def test_words_give_the_tokens_of_whole_texts():
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice(" \n\t" + "aAéß日'.,1́ 😀<|>") for _ in range(draw.randint(1, 60))) for _ in range(500)]
    whole = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encode = TokenEncoder(file.read())
    assert encode.by_word
    for text, data in zip(texts, encode(texts), strict=True):
        assert np.frombuffer(data, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_other_tokenizers_get_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        data = file.read()
    encode = TokenEncoder(data)
    assert not encode.by_word and json.loads(data)["model"]
    assert np.frombuffer(encode([" two  words"])[0], "<u4").tolist() == Tokenizer.from_str(data).encode(" two  words").ids


def test_pieces_are_powers_of_two_and_give_the_document_back(spark, tmp_path):
    assert binary_pieces(11, 4) == [4, 4, 2, 1] and binary_pieces(8, 8) == [8] and binary_pieces(1, 8) == [1]
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None])] + [(None, "again", "y"), (None, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length string")
    got = pack_by_length(docs, FILE, end_id=2, longest=64)
    pieces = got.collect()
    whole = Tokenizer.from_file(FILE)
    for i, text, _ in rows[:-2]:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 64 and p["offset"] == 0 for p in pieces)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert sum(p["doc_id"] is None for p in pieces) == 2 * len(binary_pieces(2, 64))
    assert pack_by_length(docs.limit(0), FILE, 2).count() == 0
    write_length_buckets(got, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets")).where("length = 64").count() == sum(p["length"] == 64 for p in pieces)
    with pytest.raises(ValueError):
        pack_by_length(docs, FILE, 2, longest=100)
