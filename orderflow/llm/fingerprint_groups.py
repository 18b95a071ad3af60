"""Groups of near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints that differ in few bits agree in some of their blocks of
bits. Distinct fingerprints meet by pairs of equal blocks, and each meeting
gets a BK-tree: a node's children are keyed by their bit distance to it, and
a search follows only edges whose distance is within the radius of the
query's own. Very large meetings are cut into tiles, so that no tree and no
task grows with the corpus. Trees yield links that span each group, not all
pairs of it, and the groups grow together in rounds of joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderflow.llm.shared import cut_lineage, text_hash, whole_rows

_SEED = 42
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of runs of ``words`` words."""
    split = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not split:
        return 0
    joined = b" ".join(split)
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    ends = np.cumsum(sizes + 1) - 1
    last = ends[words - 1:] if len(split) >= words else ends[-1:]
    first = (ends - sizes)[:len(last)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(last), _AT_ONCE):
        spans = zip(first[at:at + _AT_ONCE].tolist(), last[at:at + _AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], _SEED) for a, b in spans], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last)).view(np.int64)[0])


def fingerprints(text: Column, words: int) -> Column:
    """The fingerprint of each text as a signed 64-bit number; 0 without a word."""

    def of(batch: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in batch], pa.int64())

    return F.arrow_udf(of, "bigint").asNondeterministic()(text)


class BKForest:
    """A BK-tree for each group of codes, grown and searched for all groups at once."""

    def __init__(self, group: np.ndarray, codes: np.ndarray):
        self.codes = codes
        _, first, own = np.unique(group, return_index=True, return_inverse=True)
        self.root = first[own]
        at = self.root.copy()
        waiting = np.flatnonzero(np.arange(len(codes)) != at)
        slots, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(waiting):
            distance = np.bitwise_count(codes[waiting] ^ codes[at[waiting]]).astype(np.int64)
            slot, chosen, back = np.unique(at[waiting] * 65 + distance, return_index=True, return_inverse=True)
            child = waiting[chosen]  # the first at each distance becomes the child, and the others go down to it
            slots.append(slot)
            nodes.append(child)
            at[waiting] = child[back]
            waiting = np.delete(waiting, chosen)
        slots, nodes = np.concatenate(slots), np.concatenate(nodes)
        order = np.argsort(slots)
        self.slots, self.nodes = slots[order], nodes[order]

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query's and a node's number that differ in at most ``radius`` bits."""
        node = self.root[queries]
        while len(queries):
            distance = np.bitwise_count(self.codes[queries] ^ self.codes[node]).astype(np.int64)
            hit = distance <= radius
            yield queries[hit], node[hit]
            low = np.searchsorted(self.slots, node * 65 + np.maximum(distance - radius, 0))
            count = np.searchsorted(self.slots, node * 65 + np.minimum(distance + radius, 64), side="right") - low
            queries = np.repeat(queries, count)
            node = self.nodes[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(queries))]

    def spanning_labels(self, radius: int, at_once: int = 1024) -> np.ndarray:
        """For each code, the first code that links within the radius lead to."""
        labels = np.arange(len(self.codes))
        for start in range(0, len(labels), at_once):
            for a, b in self.near(np.arange(start, min(start + at_once, len(labels))), radius):
                while True:
                    a, b = labels[a], labels[b]
                    apart = a != b
                    if not apart.any():
                        break
                    a, b = a[apart], b[apart]
                    np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
                    while (further := labels[labels]).tobytes() != labels.tobytes():
                        labels = further
        return labels


def _tree_links(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        names = ["meeting", "low", "high", "code"]

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            new = np.ones(len(columns[0]), dtype=bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)
            codes = columns[3]
            labels = BKForest(np.cumsum(new), codes.view(np.uint64)).spanning_labels(radius)
            linked = np.flatnonzero(codes != codes[labels])
            return pa.RecordBatch.from_arrays([pa.array(codes[linked]), pa.array(codes[labels[linked]])], ["a", "b"])

        for batch in batches:
            held.append([batch.column(n).to_numpy() for n in names])
            size += batch.num_rows
            if size < _AT_ONCE:
                continue
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            # The last tile may go on in the next batch.
            cut = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0))
            if len(cut):
                yield links([c[:cut[-1] + 1] for c in columns])
                columns = [c[cut[-1] + 1:] for c in columns]
            held, size = [columns], len(columns[0])
        if size:
            yield links([np.concatenate(c) for c in zip(*held, strict=True)])

    return link


def near_links(codes: DataFrame, radius: int, blocks: int, tree_size: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of column ``code`` within ``radius`` bits.

    Codes meet where ``blocks - radius`` of their ``blocks`` blocks are equal,
    which must hold for any two within the radius.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = [F.shiftrightunsigned("code", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    meetings = F.array(*[F.xxhash64(F.lit(n), *[part[i] for i in chosen])
                         for n, chosen in enumerate(combinations(range(blocks), blocks - radius))])
    met = codes.select("code", F.explode(meetings).alias("meeting"))
    crowds = met.groupBy("meeting").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / tree_size).cast("int")
    own = F.pmod(F.xxhash64("code"), tiles).cast("int")
    tiled = met.join(crowds, "meeting").withColumn("own", own).select(
        "meeting", "own", "code", F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    trees = tiled.select("meeting", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "code")
    return (trees.repartition("meeting", "low", "high").sortWithinPartitions("meeting", "low", "high", "code")
            .mapInArrow(_tree_links(radius), "a bigint, b bigint").distinct())


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all nodes that links connect to a smaller one.

    In each round every node passes the smallest neighbour on to its other
    neighbours, first to the larger ones and then to the smaller ones, until
    each component is a star around its smallest node.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = links.selectExpr("inline(array(struct(a, b), struct(b as a, a as b)))")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").selectExpr("inline(array(struct(a, m as b), struct(b as a, m as b)))")
        links = cut_lineage(down.where("a <> b").distinct())


def group_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4,
                          blocks: int = 6) -> DataFrame:
    """``id``, ``_hash`` of the text, ``fingerprint`` and ``first`` of every row.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits, and links connect groups. ``first`` is a struct of the group's
    smallest ``id`` and that text's ``_hash``; a NULL id comes after all
    others. Texts without a word have fingerprint 0 and form a group. Repeated
    rows stay in the result.
    """
    printed = cut_lineage(docs.select(F.col(id).alias("id"), text_hash(text).alias("_hash"),
                                      fingerprints(F.col(text), words).alias("code")))
    place = F.struct(F.col("id").isNull().alias("late"), "id", "_hash")
    codes = cut_lineage(printed.groupBy("code").agg(F.min(place).alias("first")))
    roots = connected(near_links(codes.select("code"), radius, blocks))
    grouped = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "first", F.coalesce("root", "code").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("first"))
    by_code = grouped.drop("first").join(firsts, "root").select("code", F.struct("first.id", "first._hash").alias("first"))
    return printed.join(by_code, "code").select("id", "_hash", F.col("code").alias("fingerprint"), "first")


def keep_first_of_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id."""
    firsts = group_near_duplicates(docs, id, text, **options).select("first.*").distinct()
    keyed = whole_rows(docs, text).withColumn("_id", F.col(f"row.`{id}`"))
    match = keyed["_id"].eqNullSafe(firsts["id"]) & (keyed["_hash"] == firsts["_hash"])
    return keyed.join(firsts, match, "left_semi").dropDuplicates(["_id", "_hash"]).select("row.*")
