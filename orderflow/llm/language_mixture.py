"""Language identification of documents that may mix languages.

A document is a mixture: each of its words was written in one of the learned
languages, and a word's likelihood in a language is the product of its byte
n-gram probabilities there. Expectation-maximisation estimates the share of
each language. The set of languages is the one with the highest likelihood
after a penalty for each further language, so that a chance likeness of a few
words adds none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.shared import text_slices

GRAM_BYTES = 4
GRAM_BITS = 17
UNDETERMINED = "und"

# Bytes outside letters become blanks; bytes of multi-byte characters count as letters.
_LETTERS = np.array([b if chr(b).isalpha() and b < 128 or b >= 128 else 32 for b in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[gram, language]`` of hashed byte n-grams."""

    languages: list[str]
    log_probability: np.ndarray


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all words, where each word starts among them, and each word's text number."""
    encoded = [(" " * GRAM_BYTES + t.lower() + " ").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(e) for e in encoded])
    data = _LETTERS[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    code = data.astype(np.uint32)
    for back in range(1, GRAM_BYTES):
        code[back:] |= data[:-back].astype(np.uint32) << np.uint32(8 * back)
    letter = data != 32
    after = np.zeros_like(letter)
    after[1:] = letter[:-1]
    places = np.flatnonzero(letter | after)  # a word's letters and the blank behind it
    starts = np.flatnonzero(letter[places] & ~after[places])
    hashed = (code[places] * np.uint32(2654435769)) >> np.uint32(32 - GRAM_BITS)
    return hashed, starts, np.searchsorted(ends, places[starts], side="right")


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       most_documents: int = 20_000) -> LanguageModel:
    """Learn n-gram probabilities from at most about ``most_documents`` different texts of each language.

    Rows with a NULL text or language are left out, and copies of a text count
    once. The sample is drawn by a hash of the text, so that it is the same in
    every run.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), dtype=np.float32))
    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, most_documents / sizes[k])])
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = rows.where(draw < shares[F.col("lang")]).distinct()

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for name in set(names):
                own = totals.setdefault(name, np.zeros(1 << GRAM_BITS, dtype=np.int64))
                for texts in text_slices(batch.column("text").filter(pa.array(names == name))):
                    own += np.bincount(_grams(texts)[0], minlength=1 << GRAM_BITS)
        for name, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(own[seen])],
                ["lang", "gram", "n"])

    counted = (sample.mapInArrow(count, "lang string, gram int, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())  # at most 2^17 rows a language
    counts = np.zeros((1 << GRAM_BITS, len(languages)))
    column = np.searchsorted(languages, counted.column("lang").to_pylist())
    counts[counted.column("gram").to_numpy(), column] = counted.column("n").to_numpy()
    smooth = counts + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def _maximise(likelihood, sizes, allowed, rounds):
    """Shares and log-likelihood of each document's mixture over its allowed languages.

    Arrays have a row for each language; ``likelihood`` has the words of all
    documents in order, ``sizes`` their counts.
    """
    starts = np.cumsum(sizes) - sizes
    shares = allowed / allowed.sum(axis=0)
    for _ in range(rounds):
        weight = likelihood * np.repeat(shares, sizes, axis=1)
        weight /= weight.sum(axis=0)
        shares = np.add.reduceat(weight, starts, axis=1) / sizes.astype(np.float32)
    total = (likelihood * np.repeat(shares, sizes, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(total), starts)


def mixture(texts: list[str | None], model: LanguageModel, penalty: float = 2.0,
            rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of every learned language in all, and in the chosen set."""
    full = np.zeros((len(model.languages), len(texts)), dtype=np.float32)
    chosen = full.copy()
    hashed, word_starts, document = _grams([t or "" for t in texts])
    if not len(word_starts) or not model.languages:
        return full.T, chosen.T
    score = np.stack([np.add.reduceat(own[hashed], word_starts) for own in model.log_probability.T])
    score -= score.max(axis=0)
    likelihood = np.exp(score) + np.float32(1e-4)  # any word may be a name or an error
    at, sizes = np.unique(document, return_counts=True)
    found, _ = _maximise(likelihood, sizes, np.ones((len(model.languages), len(at)), np.float32), rounds)
    full[:, at] = found
    rank = np.argsort(np.argsort(-found, axis=0, kind="stable"), axis=0)
    best = np.full(len(at), -np.inf)
    # Sets grow by the next largest share; a document leaves when a further language doesn't pay.
    for count in range(1, len(model.languages) + 1):
        shares, fit = _maximise(likelihood, sizes, (rank < count).astype(np.float32), rounds if count > 1 else 0)
        fit -= penalty * (count - 1) * np.log(sizes + 1)
        better = fit > best
        if not better.any():
            break
        chosen[:, at[better]] = shares[:, better]
        likelihood = likelihood[:, np.repeat(better, sizes)]
        at, sizes, rank, best = at[better], sizes[better], rank[:, better], fit[better]
    return full.T, chosen.T


def language_of(model: LanguageModel, text: Column, context) -> Column:
    """A struct of ``lang``, ``score`` and ``languages`` for a text.

    ``lang`` is the language with the largest share in the chosen set; equal
    shares go to the first by name. ``score`` is its share, 0 to 1, when all
    learned languages compete. ``languages`` lists the chosen set with its
    shares, largest first. A text that is NULL or has no letter, and any text
    under a model without languages, is ``und`` with score 0 and no set.
    """
    shared = context.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                      ("languages", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))])

    def detect(texts: pa.Array) -> pa.Array:
        model, out = shared.value, []
        for part in text_slices(texts):
            full, chosen = mixture(part, model)
            top = chosen.argmax(axis=1) if model.languages else np.zeros(len(part), int)
            for value, every, own, best in zip(part, full, chosen, top, strict=True):
                if value is None or not model.languages or not own[best] or not any(map(str.isalpha, value)):
                    out.append({"lang": UNDETERMINED, "score": 0.0, "languages": []})
                    continue
                held = [i for i in np.argsort(-own, kind="stable") if own[i] > 0]
                out.append({"lang": model.languages[best], "score": min(1.0, float(every[best])),
                            "languages": [{"lang": model.languages[i], "share": float(own[i])} for i in held]})
        return pa.array(out, kind)

    udf = F.arrow_udf(detect, "lang string, score double, languages array<struct<lang string, share double>>")
    return udf.asNondeterministic()(text)


def detect_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                     into: str = "language") -> DataFrame:
    """``docs`` with the struct of ``language_of`` in column ``into``, which replaces one of that name."""
    return docs.withColumn(into, language_of(model, F.col(text), docs.sparkSession.sparkContext))
