"""Groups of spelling variants: rare words one letter away from a frequent one.

Two words that differ by one edit share at least one half: the edit lies in
the other. So each word of the vocabulary is looked up twice, once for either
half. An index of all suffixes of the words (each word between a start and an
end mark) gives the words that end with the half as an interval of suffix
ranks. The search extends this interval letter by letter across the other half
and allows one inserted, deleted or replaced letter on the way. The first half
is searched from the right as well, in an index of the reversed words.

The vocabulary is spread by halves: whatever can match a half meets it in one
block of bounded size, where the index is built and searched.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.shared import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
_WORDS_HELD = 200_000
_SEARCHED_AT_ONCE = 20_000
_START = 1  # symbol of the mark before a word; 0 is the one behind it


class SuffixIndex:
    """Finds words by ranks of suffixes; ``words`` are distinct and in code-point order."""

    def __init__(self, words: list[str]):
        marked = "".join(f"\1{w}\0" for w in words)
        self.alphabet, text = np.unique(np.frombuffer(marked.encode("utf-32-le"), "<u4"), return_inverse=True)
        self.words, size = len(words), len(text)
        last = np.flatnonzero(text == 0)
        left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(size)  # letters up to the end mark
        rank, reach, classes = text, 1, 0
        while len(self.alphabet) and classes < (classes := int(rank.max()) + 1):
            following = np.zeros(size, np.int64)
            inside = np.flatnonzero(left >= reach)
            following[inside] = rank[inside + reach] + 1
            rank = np.unique(rank * (size + 1) + following, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        self.size = size
        #: The symbol before each suffix in rank order; none before a whole word.
        self.before = np.where(text[order] == _START, 0, text[order - 1])
        rows = np.flatnonzero(self.before)
        self.steps = np.sort(self.before[rows] * size + rows)

    def symbols(self, text: str) -> np.ndarray:
        """Symbols of the letters; those that no word has match nothing."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        found = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[found] == codes, found, len(self.alphabet))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals of the suffixes that are one ``symbol`` longer."""
        return tuple(self.words + np.searchsorted(self.steps, symbol * self.size + rank) for rank in (low, high))

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which intervals can be extended by which letters, at most one pass over the alphabet for each."""
        many = high - low > len(self.alphabet)
        wide, narrow = np.flatnonzero(many), np.flatnonzero(~many)
        sizes = (high - low)[narrow]
        rows = np.arange(sizes.sum()) + np.repeat(low[narrow] - np.cumsum(sizes) + sizes, sizes)
        seen = np.unique(np.repeat(narrow, sizes) * len(self.alphabet) + self.before[rows])
        every = (wide[:, None] * len(self.alphabet) + np.arange(len(self.alphabet))).ravel()
        state, symbol = np.divmod(np.concatenate([seen, every]), len(self.alphabet))
        return state[symbol > _START], symbol[symbol > _START]

    def one_edit_away(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) one edit apart whose last ``exact`` letters are equal."""
        if not self.words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = self.symbols("".join(f"\1{q}" for q in queries))
        at = np.cumsum([len(q) + 1 for q in queries])  # just behind the next letter to match
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), self.words)
        for done in range(int(exact.max(initial=0))):
            more = np.flatnonzero(exact > done)
            at[more] -= 1
            low[more], high[more] = self.extend(text[at[more]], low[more], high[more])
        query = np.arange(len(queries))
        found: list[np.ndarray] = []
        while len(query := query[alive := low < high]):
            at, low, high = at[alive], low[alive], high[alive]
            symbol = text[at - 1]
            inner = np.flatnonzero(symbol != _START)
            state, letter = self.branches(low, high)
            longer = self.extend(letter, low[state], high[state])
            other = np.flatnonzero((symbol[state] != letter) & (symbol[state] != _START))
            found.append(self._finish(
                text, np.concatenate([query[inner], query[state], query[state[other]]]),
                np.concatenate([at[inner] - 1, at[state], at[state[other]] - 1]),
                *(np.concatenate([short[inner], long, long[other]]) for short, long in zip((low, high), longer, strict=True))))
            query, at, symbol, low, high = query[inner], at[inner] - 1, symbol[inner], low[inner], high[inner]
            low, high = self.extend(symbol, low, high)
        pairs = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]))
        return np.divmod(pairs, self.words)

    def _finish(self, text: np.ndarray, query: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Match the rest of each query exactly, up to its start; pairs as ``query * words + word``."""
        found = [np.zeros(0, np.int64)]
        while len(query):
            at = at - 1
            symbol = text[at]
            low, high = self.extend(symbol, low, high)
            done = (low < high) & (symbol == _START)
            found.append(query[done] * self.words + low[done] - self.words)
            alive = (low < high) & (symbol != _START)
            query, at, low, high = query[alive], at[alive], low[alive], high[alive]
        return np.concatenate(found)


def count_words(docs: DataFrame, text: str = "text", pattern: str = LETTERS) -> DataFrame:
    """How often each word occurs in all texts: ``word``, ``n``.

    Words are the matches of ``pattern``; only A to Z are lower-cased. NULL and
    empty texts have none, and repeated rows count each time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(pattern).findall, Counter()

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for value in batch.column(0):
                counts.update(find((value.as_py() or "").encode().lower().decode()))
                if len(counts) > _WORDS_HELD:
                    yield flushed()
        yield flushed()

    return docs.select(F.col(text)).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(word: Column) -> Column:
    """Both directions of a word with each half by which a word one edit away may look for it; ``asks`` marks its own half."""
    size = F.length(word)

    def ends(oriented: Column, half, backwards: bool) -> Column:
        return F.transform(F.array_distinct(F.array(half(size - 1), half(size), half(size + 1))), lambda letters: F.struct(
            F.lit(backwards).alias("backwards"), F.right(oriented, letters).alias("half"), (letters == half(size)).alias("asks")))

    return F.concat(ends(word, lambda n: F.ceil(n / 2).cast("int"), False), ends(F.reverse(word), lambda n: F.floor(n / 2).cast("int"), True))


def _search_block(rows: pa.Table) -> pa.Table:
    """For each asking word of a block, how many indexed words are one edit away, and the most frequent of them."""
    backwards = rows["backwards"][0].as_py()
    turned = -1 if backwards else 1
    names, counts = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
    held = np.flatnonzero(rows["indexed"].to_numpy(zero_copy_only=False))
    facing, first = np.unique(np.array([w[::turned] for w in names[held]], object), return_index=True)
    words, counts = names[held[first]], counts[held[first]]
    by_name = np.argsort(np.argsort(words))
    index = SuffixIndex(facing.tolist())
    asking = names[rows["asks"].to_numpy(zero_copy_only=False)]
    found: dict[str, list] = {"word": [], "n_near": [], "form": [], "form_n": []}
    for start in range(0, len(asking), _SEARCHED_AT_ONCE):
        part = asking[start:start + _SEARCHED_AT_ONCE]
        exact = np.array([len(w) // 2 if backwards else -(-len(w) // 2) for w in part])
        query, word = index.one_edit_away([w[::turned] for w in part], exact)
        if backwards:  # what shares the second half too is found there
            new = np.array([not words[v].endswith(part[q][len(part[q]) // 2:]) for q, v in zip(query, word, strict=True)], bool)
            query, word = query[new], word[new]
        order = np.lexsort((by_name[word], -counts[word], query))
        query, word = query[order], word[order]
        asked, first, near = np.unique(query, return_index=True, return_counts=True)
        for name, values in zip(found, (part[asked], near, words[word[first]], counts[word[first]]), strict=True):
            found[name].extend(values)
    return pa.table(found, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))


def near_words(words: DataFrame, block: int = 20_000) -> DataFrame:
    """For each word with others one edit away: ``word``, ``n_near`` and the most frequent as ``form``, ``form_n``.

    ``words`` has distinct ``word`` of two letters or more, and ``n``. Ties go
    to the first in code-point order. A half that more than ``block`` entries
    share is dealt to several blocks, each with a part of the index and a part
    of the words that look for it.
    """
    entries = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("e")).select("word", "n", "e.*")
    # At most one row for each ``block`` entries, so small against any vocabulary.
    shared = (entries.groupBy("backwards", "half").count().where(F.col("count") > block)
              .select("backwards", "half", F.ceil(F.col("count") / block).cast("int").alias("parts")))
    buckets = max(1, 4 * words.count() // block)
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    placed = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        own.alias("held"), other.alias("asked"), F.lit(True).alias("indexed"), (F.col("asks") & (other == own)).alias("asks")))
    elsewhere = F.transform(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.col("asks") & (other != own)), lambda other: F.struct(
        other.alias("held"), own.alias("asked"), F.lit(False).alias("indexed"), F.lit(True).alias("asks")))
    dealt = (entries.join(F.broadcast(shared), ["backwards", "half"], "left")
             .withColumn("alone", F.when(F.col("parts").isNotNull(), F.col("half")))
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("word", "n", "backwards", "alone", F.pmod(F.xxhash64("half"), F.lit(buckets)).alias("bucket"),
                     F.explode(F.concat(placed, elsewhere)).alias("p"))
             .select("word", "n", "backwards", "alone", "bucket", "p.*"))
    found = (dealt.groupBy("backwards", "alone", "bucket", "held", "asked")
             .applyInArrow(_search_block, "word string, n_near bigint, form string, form_n bigint"))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")))


def follow_forms(links: DataFrame) -> DataFrame:
    """The last form behind each word of ``links`` (``word``, ``form``): ``word``, ``root``.

    Each round doubles the number of links that a word has followed, so a
    chain of n links takes about log2(n) rounds. Links must not form rings.
    """
    roots = stored(links.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The vocabulary of all texts with each word's form: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    A word's form is the most frequent word one edit away (ties: the first in
    code-point order), if that occurs at least ``ratio`` times as often; else
    NULL. ``root`` is the last form on the way from form to form, or the word
    itself. Words shorter than ``least_letters`` or rarer than ``least_count``
    take no part. Only the text column is read; without texts the result is empty.
    """
    words = stored(count_words(docs, text).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
    near = near_words(words)
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n")))
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
