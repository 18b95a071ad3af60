"""Quality rules with the perplexity of an n-gram language model.

For each language Spark counts the character n-grams of all documents, in which
the letters of every script stay apart; case, the values of digits and the kinds
of signs are normalised first. A modified Kneser-Ney model built from the counts
is kept as sorted arrays: an n-gram's hash is its packed characters, which tells
all n-grams apart. A document
is rejected if its perplexity lies above the band of its language, as garbage
does, or below it, as text that repeats itself does. The band follows from how
far the perplexities of the language spread. Plain rules on length and
repetition come first.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.shared import cut_lineage, text_slices

ORDER = 4
_LEAST_TO_SPREAD = 20  # fewer different perplexities don't tell how far a language spreads
_DEVIATIONS = 1.4826  # a normal distribution's standard deviation in median absolute deviations
_BITS = 16  # a character's, in UTF-16: those beyond the basic plane count as two


def _symbol(code: int) -> int:
    """A letter or mark is itself in lower case; white space, digits, and signs but stops and commas count as one each."""
    char = chr(code)
    kind = unicodedata.category(char)
    if char.isspace() or kind == "Cc":
        return ord(" ")
    if kind[0] == "N":
        return ord("0")
    if kind[0] in "PS" and char not in ".,":
        return ord("#")
    lower = char.lower()
    return ord(lower) if len(lower) == 1 else code


_SYMBOLS = np.array([_symbol(code) for code in range(1 << _BITS)], dtype=np.uint64)


def _low(order: int) -> np.uint64:
    """Mask of the last ``order`` symbols of an n-gram."""
    return np.uint64((1 << _BITS * order) - 1)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams that end at each character of the texts, and how many each text has."""
    encoded = [(" " * (ORDER - 1) + t).encode("utf-16-le", "surrogatepass") for t in texts]
    sizes = np.array([len(e) // 2 for e in encoded])
    symbols = _SYMBOLS[np.frombuffer(b"".join(encoded), dtype="<u2")]
    packed = symbols.copy()
    for back in range(1, ORDER):
        packed[back:] |= symbols[:-back] << np.uint64(_BITS * back)
    lead = np.cumsum(sizes) - sizes
    inside = np.ones(len(packed), dtype=bool)
    for k in range(ORDER - 1):
        inside[lead + k] = False
    return packed[inside], sizes - ORDER + 1


@dataclass(frozen=True)
class KneserNey:
    """For each order from 1: sorted n-grams with log-probabilities, sorted contexts with log-weights of the lower order."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, packed: np.ndarray, counts: np.ndarray) -> KneserNey:
        levels = [(packed, counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):  # a lower order counts in how many ways an n-gram is preceded
            grams, preceded = np.unique(levels[0][0] & _low(order), return_counts=True)
            levels.insert(0, (grams, preceded.astype(np.float64)))
        grams, contexts = [], []
        lower = np.full(1, 1 / (1 << _BITS))
        for order, (codes, count) in enumerate(levels, 1):
            n = [max(1, int((count == k).sum())) for k in (1, 2, 3, 4)]
            share = n[0] / (n[0] + 2 * n[1])
            discounts = np.clip([0] + [k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3)], 0.1, [0.1, 0.9, 1.8, 2.7])
            taken = np.minimum(discounts[np.minimum(count, 3).astype(int)], count)
            owner, starts = np.unique(codes >> np.uint64(_BITS), return_index=True)
            total = np.add.reduceat(count, starts)
            weight = np.add.reduceat(taken, starts) / total
            sizes = np.diff(np.append(starts, len(codes)))
            if order == 1:
                below = lower[0]
            else:
                below = lower[np.searchsorted(levels[order - 2][0], codes & _low(order - 1))]
            lower = (count - taken) / np.repeat(total, sizes) + np.repeat(weight, sizes) * below
            grams.append((codes, np.log(lower).astype(np.float32)))
            contexts.append((owner, np.log(weight).astype(np.float32)))
        return cls(grams, contexts)

    def log_probability(self, packed: np.ndarray) -> np.ndarray:
        """Of the last symbol of each n-gram after those before it."""
        out = np.zeros(len(packed), dtype=np.float32)
        open_ = np.arange(len(packed))
        for order in range(ORDER, 0, -1):
            own = packed[open_] & _low(order)
            codes, values = self.grams[order - 1]
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            known = codes[at] == own
            out[open_[known]] += values[at[known]]
            open_, own = open_[~known], own[~known] >> np.uint64(_BITS)
            codes, values = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            out[open_] += np.where(codes[at] == own, values[at], np.float32(0))
        out[open_] -= np.float32(np.log(1 << _BITS))
        return out


def fit_models(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str | None, KneserNey]:
    """A model for each language, from the n-grams of all its documents; NULL counts as a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts):
            codes, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            return codes, np.bincount(back, np.concatenate([p[1] for p in parts])).astype(np.int64)

        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for name in set(names):
                parts = held.setdefault(name, [])
                for texts in text_slices(batch.column("text").filter(pa.array([n == name for n in names]))):
                    parts.append(np.unique(_grams([t or "" for t in texts])[0], return_counts=True))
                    if len(parts) > 16:
                        parts[:] = [merged(parts)]
        for name, parts in held.items():
            codes, counts = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes.astype(np.int64)),
                                              pa.array(counts)], ["lang", "gram", "n"])

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counted = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    known = counted.column("lang").combine_chunks().dictionary_encode(null_encoding="encode")
    owner = known.indices.to_numpy()
    codes, counts = counted.column("gram").to_numpy().astype(np.uint64), counted.column("n").to_numpy()
    models = {}
    for k, name in enumerate(known.dictionary.to_pylist()):
        own = np.flatnonzero(owner == k)
        own = own[np.argsort(codes[own])]
        models[name] = KneserNey.build(codes[own], counts[own])
    return models


def _repeats(data: bytes, words: list[bytes]) -> tuple[int, int]:
    """Filled lines that equal an earlier one, and words in three-word windows that occur more than once."""
    lines = [x for x in data.split(b"\n") if x.strip()]
    if len(words) < 4:
        return len(lines) - len(set(lines)), 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ codes[2:]
    order = np.argsort(mixed)
    equal = mixed[order[1:]] == mixed[order[:-1]]
    again = np.zeros(len(mixed), dtype=bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[k:len(mixed) + k] |= again
    return len(lines) - len(set(lines)), int(covered.sum())


def measure(docs: DataFrame, models: dict[str | None, KneserNey], id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts of words, signs and repetition, and the perplexity of every text; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            at, counts, surprise = 0, [], np.zeros(batch.num_rows)
            for texts in text_slices(batch.column("text")):
                texts = [t or "" for t in texts]
                for t in texts:
                    data = t.encode("utf-8", "surrogatepass")
                    words = data.split()
                    counts.append((len(words), len(t) - len(data) + sum(map(len, words)),
                                   len(data) - len(data.translate(None, b"#*$%&|<>")), *_repeats(data, words)))
                own = langs[at:at + len(texts)]
                for name in set(own):
                    rows = [i for i, n in enumerate(own) if n == name and texts[i]]
                    if rows and name in models:
                        packed, sizes = _grams([texts[i] for i in rows])
                        sums = np.add.reduceat(models[name].log_probability(packed).astype(np.float64), np.cumsum(sizes) - sizes)
                        surprise[[at + i for i in rows]] = -sums / sizes
                at += len(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lang"), *[pa.array([c[k] for c in counts], pa.int64()) for k in range(len(names))],
                 pa.array(np.exp(surprise))], ["id", "lang", *names, "perplexity"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, lang string, {', '.join(f'{n} bigint' for n in names)}, perplexity double")


def judge_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", least_words: int = 50,
                  most_repeated: float = 0.5, deviations: float = 3.5,
                  models: dict[str | None, KneserNey] | None = None) -> DataFrame:
    """The measures of every document, its language's band, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``least_words`` words or
    with over ``most_repeated`` of them in repeated windows. Those that pass
    set the band of their language: ``deviations`` robust standard deviations of
    the logarithm of the perplexity on each side of its median, where equal
    perplexities count once, so that copies don't narrow it. 3.5 is the usual
    bound for outliers. A language with too few different perplexities has no
    band. The models come from ``docs`` unless given. The id comes back as
    ``id``; other columns are ignored, and repeated rows are judged alike.
    """
    measured = cut_lineage(measure(docs, models or fit_models(docs, text, lang), id, text, lang))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    surprise = F.log("perplexity")
    passed = judged.where(~F.col("base_failed")).select(F.col("lang").alias("_lang"), surprise.alias("_own")).distinct()

    def median(value):
        return F.percentile_approx(value, 0.5, 10_000)

    # One row a language: small whatever the corpus.
    middle = passed.groupBy("_lang").agg(median("_own").alias("_middle")).withColumnRenamed("_lang", "_of")
    away = passed.join(F.broadcast(middle), F.col("_lang").eqNullSafe(F.col("_of")))
    reach = F.when(F.count(F.lit(1)) >= _LEAST_TO_SPREAD, median(F.abs(F.col("_own") - F.col("_middle"))) * _DEVIATIONS * deviations)
    bands = away.groupBy("_lang", "_middle").agg(reach.alias("_reach")).select(
        "_lang", F.exp(F.col("_middle") - F.col("_reach")).alias("lower"), F.exp(F.col("_middle") + F.col("_reach")).alias("upper"))
    within = F.coalesce(F.col("perplexity").between(F.col("lower"), F.col("upper")), F.lit(True))
    return (judged.join(F.broadcast(bands), judged["lang"].eqNullSafe(bands["_lang"]), "left").drop("_lang")
            .withColumn("kept", ~F.col("base_failed") & within))
