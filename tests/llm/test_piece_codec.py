import io
import os
import random

import numpy as np
import sentencepiece

from orderflow.llm.piece_codec import PieceEncoder, PieceModel, decode_pieces, encode_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  two  blanks  ", "one\n\ntwo\n", "tab\tand\r\n", "日本語 😀 ▁mark", "====== ----- aaaaaaaaaaa", "<s> </s> <0x41> <unk>", "x" * 5000]


def texts():
    draw = random.Random(4)
    return ODD + ["".join(draw.choice("ab  \n.=-_é日😀▁") for _ in range(draw.randint(1, 80))) for _ in range(400)]


def test_ids_are_those_of_sentencepiece():
    with open(FILE, "rb") as file:
        data = file.read()
    own = sentencepiece.SentencePieceProcessor(model_proto=data)
    encode = PieceEncoder(data)
    assert encode.by_word
    for text, (ids, _) in zip(texts(), encode(texts()), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode(text), text


def test_rebuilt_tokenizer_agrees_on_plain_text(small_dir, spark):
    with open(FILE, "rb") as file:
        data = file.read()
    own, other = sentencepiece.SentencePieceProcessor(model_proto=data), PieceModel.parse(data).tokenizer()
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").limit(40).collect():
        ids = own.encode(row["text"])
        assert other.encode(row["text"], add_special_tokens=False).ids == ids
        assert other.decode(ids) == row["text"]


def test_a_unigram_model_with_a_normaliser(small_dir, spark):
    """A tiny model made for this test, to cover the kind of model that has no file here."""
    lines = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect()]
    made = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(sentence_iterator=iter("\n".join(lines).split("\n")), model_writer=made, vocab_size=400,
                                             model_type="unigram", byte_fallback=True, minloglevel=2)
    encode = PieceEncoder(made.getvalue())
    assert not encode.by_word
    own = sentencepiece.SentencePieceProcessor(model_proto=made.getvalue())
    found = encode(["  ﬁne   text ", lines[0], None])
    assert np.frombuffer(found[0][0], "<u4").tolist() == own.encode("  ﬁne   text ")
    assert found[0][1] and found[1][1] and found[2] == (b"", True)


def test_round_trip_of_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(t.replace("▁", "") for t in texts())] + [(None, None, "y"), (1, " ", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, encoded string")
    got = encode_pieces(docs, FILE)
    assert got.columns == docs.columns
    back = decode_pieces(got.select("doc_id", "text", "encoded.*"), FILE).collect()
    assert len(back) == len(rows)
    assert all((r["text"] or "") == r["decoded"] for r in back)
    assert encode_pieces(docs.limit(0), FILE).count() == 0
