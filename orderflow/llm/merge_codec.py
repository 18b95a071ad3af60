"""Byte-pair encoding by a queue of merges, and decoding by vocabulary strings.

A word starts as a doubly linked list of single symbols. A priority queue
holds the merge rank of every pair of neighbours; the lowest rank is merged
first, and entries whose pair has changed since are skipped. A word of n
symbols so takes about n log n steps, however long it is.

Vocabulary, merges, normaliser and split pattern come from a tokenizer file of
the ``tokenizers`` library, and the ids are the same as that library's.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from orderflow.llm.shared import text_slices

_WORDS_KEPT = 600_000


class MergeQueue:
    """Merges the symbols of one word after another by the ranks of a model."""

    def __init__(self, ids: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = ""):
        self.ids = ids
        self.word_end = word_end
        self.ranks: dict[tuple[int | None, int | None], int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(merges):
            self.ranks[ids[left], ids[right]] = rank
            self.merged.append(ids[left + right])

    def __call__(self, word: str) -> list[int]:
        ranks, end = self.ranks, len(word)
        symbols: list[int | None] = [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.word_end], None]
        before, after = list(range(-1, end)), list(range(1, end + 2))
        queue = [(rank, at) for at, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
        heapify(queue)
        while queue:
            rank, left = heappop(queue)
            right = after[left]
            if ranks.get((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = self.merged[rank], None
            after[left] = after[right]
            before[after[left]] = left
            for at in (before[left], left):
                if at >= 0 and (rank := ranks.get((symbols[at], symbols[after[at]]))) is not None:
                    heappush(queue, (rank, at))
        return [symbol for symbol in symbols if symbol is not None]


class MergeCodec:
    """Texts to packed little-endian 32-bit token ids and back, for one tokenizer file."""

    def __init__(self, tokenizer: str):
        settings = json.loads(tokenizer)
        model, library = settings["model"], Tokenizer.from_str(tokenizer)
        added = settings.get("added_tokens", [])
        if model["type"] != "BPE" or any(
                model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError("only plain byte-pair models without unknown tokens are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or (t["normalized"] and settings["normalizer"]) for t in added):
            raise ValueError("added tokens must match their exact text")
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.added = {t["content"]: t["id"] for t in added}
        self.added_in_text = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merge = MergeQueue(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        # Where the split pattern drops white space, no token reaches over it, and each different word is encoded once.
        split = settings.get("pre_tokenizer") or {}
        first = (split.get("pretokenizers") or [split])[0]
        self.by_word = (first.get("behavior") == "Removed" and first.get("invert", False)
                        and not any(re.search(r"\s", t) for t in self.added))
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        # Letters of ASCII may be lower-cased beforehand, and a stop behind a word may be a piece of its own.
        self.lowers = self._split("ABC") == self._split("abc")
        self.plain_letters = self._split(ascii_lowercase) == [ascii_lowercase]
        self.stops_apart = self._split("a.") == ["a", "."] and self._split("a,") == ["a", ","]
        names = {**model["vocab"], **self.added}
        self.strings = [b""] * (max(names.values()) + 1)
        for name, at in names.items():
            self.strings[at] = name.encode()
        self.between = b" "
        if library.decoder is not None:
            if settings["decoder"]["type"] != "ByteLevel":
                raise ValueError("only plain and byte-level decoders are supported")
            self.between = b""
            alphabet = {chr(c): bytes([b]) for b, c in _byte_symbols().items()}
            for name, at in model["vocab"].items():
                self.strings[at] = b"".join(alphabet[c] for c in name)

    def _split(self, text: str) -> list[str]:
        """The pieces within which symbols are merged."""
        plain = self.normalizer.normalize_str(text) if self.normalizer else text
        return [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(plain)]

    def _encode(self, text: str) -> bytes:
        """The ids of a text or word through all steps."""
        found = []
        for part in self.added_in_text.split(text) if self.added_in_text else [text]:
            if part in self.added:
                found.append(_packed([self.added[part]]))
                continue
            for piece in self._split(part):
                if self.by_word:
                    found.append(_packed(self.merge(piece)))
                    continue
                if piece not in self.pieces:
                    _make_room(self.pieces)
                    self.pieces[piece] = _packed(self.merge(piece))
                found.append(self.pieces[piece])
        return b"".join(found)

    def _word(self, word: bytes) -> bytes:
        """The ids of a word without white space."""
        if word.isalpha() and self.plain_letters and (self.lowers or word.islower()):
            return _packed(self.merge(word.decode().lower()))
        if word[-1:] in (b".", b",") and self.stops_apart and word[:-1].decode().isalpha():
            for part in (word[:-1], word[-1:]):
                if part not in self.words:
                    self.words[part] = self._word(part)
            return self.words[word[:-1]] + self.words[word[-1:]]
        return self._encode(word.decode())

    def encode(self, text: str | None) -> bytes:
        if not self.by_word:
            return self._encode(text or "")
        data = (text or "").encode()
        if self.lowers:
            low = data.lower()
            data = data if any(t.lower().encode() in low for t in self.added) else low
        words = data.split()
        _make_room(self.words)
        for word in set(words).difference(self.words):
            if word not in self.words:
                self.words[word] = self._word(word)
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: Iterable[int]) -> str:
        return self.between.join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _make_room(known: dict) -> None:
    """Forget the half that came last when there are too many: frequent words come early."""
    if len(known) > _WORDS_KEPT:
        for key in list(islice(reversed(known), _WORDS_KEPT // 2)):
            del known[key]


def _byte_symbols() -> dict[int, int]:
    """The code point that stands for each byte: itself if printable, else the next free one from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _codec(tokenizer: str) -> MergeCodec:
    """One codec for all tasks of a Python worker, so that later tasks find most words known."""
    return MergeCodec(tokenizer)


def encode_merges(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "encoded") -> DataFrame:
    """``docs`` with a struct ``into`` of the token ``ids`` of a text and the text ``decoded`` from them.

    A NULL or empty text has no ids and decodes to an empty text. Each row is
    encoded by itself, so repeated rows get equal results. A column named
    ``into`` is replaced; all others stay.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for batch in batches:
            parts = []
            for texts in text_slices(batch):
                ids = [np.frombuffer(codec.encode(t), dtype="<i4") for t in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                parts.append(pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([codec.decode(i.tolist()) for i in ids], pa.string())], ["ids", "decoded"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"ids": pa.list_(pa.int32()), "decoded": pa.string()}))

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(into, F.arrow_udf(encode, "ids array<int>, decoded string").asNondeterministic()(F.col(text)))


def decode_merges(docs: DataFrame, tokenizer_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of an array of token ids in ``into``; NULL stays NULL.

    A column named ``into`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for batch in batches:
            yield pa.array([None if i is None else codec.decode(i) for i in (x.as_py() for x in batch)], pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(into, F.arrow_udf(decode, "string")(F.col(ids)))
