"""Training sequences of power-of-two lengths, none of which crosses documents.

A document's tokens are cut into pieces whose lengths are the powers of two
that add up to its length, with as many of the greatest length as fit. Each
piece is a sequence by itself, so that no sequence needs padding or mixes
documents. Sequences of equal length go into one bucket; a training step
draws its batch from one bucket.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from orderflow.llm.shared import text_slices

_WORDS_KEPT = 700_000


class TokenEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit token ids.

    Where the tokenizer drops white space before it splits words further, a
    text's tokens are those of its words in a row, and each different word is
    encoded once. Other tokenizers get the whole texts.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        settings = json.loads(tokenizer)
        split = settings.get("pre_tokenizer") or {}
        steps = split.get("pretokenizers") or [split]
        self.by_word = steps[0].get("behavior") == "Removed" and steps[0].get("invert", False)
        self.lowers = "Lowercase" in json.dumps(settings.get("normalizer"))
        self.added = [t["content"].encode().lower() for t in settings.get("added_tokens", [])]
        self.known: dict[str, bytes] = {}
        # Runs of letters are split off whole by this pattern, and byte-level pieces
        # mark the end of a run: lower-case words of letters need no other steps.
        suffix = settings["model"].get("end_of_word_suffix")
        self.plain = None
        if self.by_word and suffix and "|[\\p{L}]+|" in steps[0]["pattern"].get("Regex", "") and steps[-1]["type"] == "ByteLevel":
            self.plain = Tokenizer.from_str(tokenizer)
            self.plain.normalizer = normalizers.Sequence([])
            self.plain.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.tokenizer.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode_words(self, words: list[str], plain: bool) -> None:
        for at in range(0, len(words), 1000):
            part = words[at:at + 1000]
            encoded = (self.plain if plain else self.tokenizer).encode(" ".join(part), add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4")
            if plain:
                cuts = [0, *(np.flatnonzero(self.last[ids]) + 1).tolist()]
            else:
                begins = np.array([a for a, _ in encoded.offsets], dtype=np.int64)
                cuts = [0, *np.searchsorted(begins, np.cumsum([len(w) + 1 for w in part])).tolist()]
            data = ids.tobytes()
            self.known.update((w, data[4 * a:4 * b]) for w, a, b in zip(part, cuts[:-1], cuts[1:], strict=True))

    def _learn(self, words: set[str]) -> None:
        if self.plain is None:
            self._encode_words(list(words), False)
            return
        ended = [w for w in words if w[-1] in ".," and w[:-1].isalpha()]
        stems = words.difference(ended).union([w[:-1] for w in ended], ".,").difference(self.known)
        plain = [w for w in stems if w.isalpha() and w == w.lower() and is_normalized("NFC", w)]
        self._encode_words(plain, True)
        self._encode_words(list(stems.difference(plain)), False)
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in ended)

    def _words(self, text: str) -> list[str]:
        """Split at blanks and line breaks of ASCII; what else is white space, the tokenizer treats itself."""
        data = text.encode("utf-8", "surrogatepass")
        if self.lowers:
            low = data.lower()
            data = data if any(token in low for token in self.added) else low
        joined = b" ".join(data.split())
        return joined.decode("utf-8", "surrogatepass").split(" ") if joined else []

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        if not self.by_word:
            found = self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
            return [np.array(e.ids, dtype="<u4").tobytes() for e in found]
        if len(self.known) > _WORDS_KEPT:
            self.known.clear()
        split = [self._words(t or "") for t in texts]
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> TokenEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks find most words known."""
    return TokenEncoder(tokenizer)


def binary_pieces(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document, longest first: 11 tokens at most 4 long are 4, 4, 2 and 1."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_by_length(docs: DataFrame, tokenizer_file: str, end_id: int, id: str = "doc_id", text: str = "text",
                   longest: int = 4096) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``, ``offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers. Each document ends with ``end_id``, so that a NULL or empty text
    gives one piece of one token. ``sequence_id`` is unique in the result;
    ``length`` is the bucket. Columns other than id and text are ignored, and
    rows with equal ids are packed each by itself.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value)
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for data in encode(texts):
                    data += end
                    at, total = 0, len(data) // 4
                    for length in binary_pieces(total, longest):
                        rows.append(row)
                        starts.append(at)
                        lengths.append(length)
                        totals.append(total)
                        ids.append(data[4 * at:4 * (at + length)])
                        at += length
                    row += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = rows.mapInArrow(pack, f"id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary")
    return (pieces.withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("bigint")).withColumnRenamed("id", id))


def write_length_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences of each length to a folder of its own under ``path``."""
    packed.write.partitionBy("length").parquet(path)
