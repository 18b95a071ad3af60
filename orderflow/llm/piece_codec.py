"""Encoding and decoding with SentencePiece models through the tokenizers library.

The model file is read here: its pieces, scores and options become a
``tokenizers`` model with the same normaliser, the same mark for blanks and
the same fallback to bytes. Whatever a task encodes is also encoded by
SentencePiece itself; where the two differ, its result counts and the text is
marked.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from orderflow.llm.shared import text_slices

BLANK = "▁"
# Field numbers of the public model format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_UNKNOWN, _CONTROL, _BYTE = 2, 3, 6
_PIECES_KEPT = 400_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield tag >> 3, data[at:at + size]
            at += size


@dataclass(frozen=True)
class PieceModel:
    pieces: list[tuple[str, float, int]]  # text, score, type
    algorithm: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    strip_blanks: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        pieces, trainer, normalizer = [], {}, {}
        for field, value in _fields(data):
            if field == _PIECE:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
            elif field == _TRAINER:
                trainer = dict(_fields(value))
            elif field == _NORMALIZER:
                normalizer = dict(_fields(value))
        return cls(pieces, trainer.get(3, _UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""),
                   bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))

    def tokenizer(self) -> Tokenizer:
        """The same model for the tokenizers library."""
        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == _UNKNOWN)
        if self.algorithm == _UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.byte_fallback)
        else:
            ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            plain = {p: s for p, s, kind in self.pieces if kind not in (_UNKNOWN, _CONTROL, _BYTE)}
            merges = [(-score, piece, cut) for piece, score in plain.items() for cut in range(1, len(piece))
                      if piece[:cut] in plain and piece[cut:] in plain]
            model = models.BPE(ids, [(p[:c], p[c:]) for _, p, c in sorted(merges)], unk_token=self.pieces[unknown][0],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        built = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.strip_blanks:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(BLANK)] if self.dummy_prefix else []
        built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", BLANK)])
        built.decoder = decoders.Sequence([decoders.Replace(BLANK, " "), decoders.ByteFallback(), decoders.Fuse()]
                                          + ([decoders.Strip(" ", 1, 0)] if self.dummy_prefix else []))
        return built

    def splits_at_blanks(self) -> bool:
        """Whether no piece reaches over a line break or from a word into the next blank.

        Then a text's tokens are those of its words in a row.
        """
        return (not self.charsmap and not self.strip_blanks and self.dummy_prefix and self.byte_fallback
                and not any("\n" in p or re.search(f"[^{BLANK}]{BLANK}", p) for p, _, _ in self.pieces))


_WORD = re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")


class PieceEncoder:
    """Encodes lists of texts to packed ids, each with a sign whether both libraries agreed."""

    def __init__(self, data: bytes, threads: int = 1):
        model = PieceModel.parse(data)
        self.tokenizer = model.tokenizer()
        self.sentencepiece = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.threads = threads
        self.by_word = model.splits_at_blanks()
        self.known: dict[str, bytes] = {}
        self.unequal: set[str] = set()

    def _both(self, texts: list[str]) -> Iterator[tuple[list[int], bool]]:
        """SentencePiece's ids of each text, and whether the tokenizers library has the same."""
        own = self.sentencepiece.encode(texts, num_threads=self.threads)
        for ids, other in zip(own, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            yield ids, ids == other.ids

    def _learn(self, words: list[str]) -> None:
        """Encode words in lines of their own: a line break is always a token by itself."""
        lead = self.sentencepiece.encode("\n")
        groups = [words[at:at + 500] for at in range(0, len(words), 500)]
        for group, (ids, equal) in zip(groups, self._both(["\n" + "\n".join(g).replace(BLANK, " ") for g in groups]), strict=True):
            packed = np.array(ids, dtype="<u4")
            cuts = np.append(np.flatnonzero(packed == lead[-1]), len(packed)).tolist()
            data = packed.tobytes()
            self.known.update((w, data[4 * a + 4:4 * b]) for w, a, b in zip(group, cuts[:-1], cuts[1:], strict=True))
            if not equal:
                self.unequal.update(w for w in group if not next(self._both(["\n" + w.replace(BLANK, " ")]))[1])

    def __call__(self, texts: list[str | None]) -> list[tuple[bytes, bool]]:
        if not self.by_word:
            return [(np.array(ids, dtype="<u4").tobytes(), equal) for ids, equal in self._both([t or "" for t in texts])]
        split = [_WORD.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if len(self.known) > _PIECES_KEPT:
            self.known.clear()
            self.unequal.clear()
        if "\n" not in self.known:
            self.known["\n"] = np.array(self.sentencepiece.encode("\n")[-1:], dtype="<u4").tobytes()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        return [(b"".join(map(self.known.__getitem__, words)), not self.unequal or self.unequal.isdisjoint(words))
                for words in split]


class PieceDecoder:
    """The text of packed ids: a byte piece stands for its byte, and the mark for a blank."""

    def __init__(self, data: bytes):
        model = PieceModel.parse(data)
        self.skip = model.dummy_prefix
        self.pieces = [
            b"" if kind == _CONTROL else " ⁇ ".encode() if kind == _UNKNOWN else bytes([int(p[3:5], 16)]) if kind == _BYTE
            else p.replace(BLANK, " ").encode() for p, _, kind in model.pieces]

    def __call__(self, packed: bytes) -> str:
        data = b"".join(map(self.pieces.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))
        return data[self.skip and data[:1] == b" ":].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _coders(data: bytes, threads: int) -> tuple[PieceEncoder, PieceDecoder]:
    """One pair for all tasks of a Python worker, so that later tasks find most words known."""
    return PieceEncoder(data, threads), PieceDecoder(data)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", into: str = "encoded", threads: int = 1) -> DataFrame:
    """``docs`` with a struct ``into`` of ``ids``, ``n_tokens``, ``parity`` and ``round_trip``.

    ``ids`` are packed little-endian unsigned 32-bit token ids; ``parity``
    tells whether the tokenizers library gave the same ids as SentencePiece,
    ``round_trip`` whether decoding them gives the text back.
    A NULL or empty text has no tokens. A column named ``into`` is replaced.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = pa.struct([("ids", pa.binary()), ("n_tokens", pa.int64()), ("parity", pa.bool_()), ("round_trip", pa.bool_())])

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _coders(shared.value, threads)
        for batch in batches:
            found = [(ids, equal, decoder(ids) == (text or "")) for part in text_slices(batch)
                     for text, (ids, equal) in zip(part, encoder(part), strict=True)]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.binary()), pa.array([len(f[0]) // 4 for f in found], pa.int64()),
                 pa.array([f[1] for f in found], pa.bool_()), pa.array([f[2] for f in found], pa.bool_())], fields=list(kind))

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(encode, "ids binary, n_tokens bigint, parity boolean, round_trip boolean").asNondeterministic()
    return docs.withColumn(into, udf(F.col(text)))


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text of packed token ids in ``into``; NULL stays NULL.

    Bytes that are no valid UTF-8 become replacement characters, and control
    pieces give no text. A column named ``into`` is replaced.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(shared.value)
        for batch in batches:
            yield pa.array([None if ids is None else decoder(ids) for ids in (x.as_py() for x in batch)], pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(into, F.arrow_udf(decode, "string")(F.col(ids)))
