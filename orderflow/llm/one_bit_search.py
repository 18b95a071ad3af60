"""Nearest neighbours by inner product through one-bit codes.

A vector is turned by a random rotation and keeps one bit of each coordinate,
its sign, with two numbers: its length and how well the signs match it. From
these the inner product with a query is estimated, with a bound on the error.
Only vectors whose estimate may reach the best ones are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rotation(dims: int, bits: int, seed: int = 7) -> np.ndarray:
    """An orthonormal map from ``dims`` to at least ``bits`` coordinates."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((max(bits, dims), dims)))[0].astype(np.float32)


def index_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", bits: int = 256) -> DataFrame:
    """``id``, ``vector``, ``dims``, packed ``code``, ``length`` and ``match`` of every usable vector.

    A vector that is NULL, empty or zero, or that holds a NULL or a value that
    isn't finite, is left out.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("dims", F.size("vector"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for size in np.unique(dims).tolist():
                part = batch.filter(pa.array(dims == size))
                own = part.column("vector").flatten().to_numpy().reshape(-1, size)
                largest = np.abs(own).max(axis=1, keepdims=True)  # squares of very large or small numbers aren't finite
                scaled = own / largest
                length = np.linalg.norm(scaled, axis=1)
                turned = (scaled / length[:, None]).astype(np.float32) @ turns.setdefault(size, rotation(size, bits)).T
                length *= largest[:, 0]
                match = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
                codes = np.packbits(turned > 0, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length),
                     pa.array(match.astype(np.float64))], [*part.schema.names, "code", "length", "match"])

    kind = usable.schema["id"].dataType.simpleString()
    return usable.mapInArrow(encode, f"id {kind}, vector array<double>, dims int, code binary, length double, match double")


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, dims)


def _one_row_per_id(table: pa.Table, dims: int) -> tuple[pa.Table, np.ndarray]:
    """The rows and their vectors, without further rows of an id: the vector that comes first in order stays."""
    vectors, ids = _matrix(table.column("vector"), dims), table.column("id").to_numpy()
    if len(np.unique(ids)) == len(ids):
        return table, vectors
    order = np.lexsort((*vectors.T[::-1], ids))
    first = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
    return table.take(pa.array(first)), vectors[first]


def _products(left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, np.ndarray], at_once: int = 65536) -> np.ndarray:
    """Inner products of the rows that ``pairs`` names."""
    parts = [np.einsum("ij,ij->i", left[pairs[0][i:i + at_once]], right[pairs[1][i:i + at_once]])
             for i in range(0, len(pairs[0]), at_once)]
    return np.concatenate(parts or [np.zeros(0)])


def _search_block(count: int, bits: int, certainty: float, at_once: int = 256):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not vectors.num_rows or not queries.num_rows:
            return pa.table([pa.array([], vectors.schema.field("id").type)] * 2 + [pa.array([], pa.float64())], names=names)
        dims = vectors.column("dims")[0].as_py()
        turn = rotation(dims, bits)
        width = len(turn)
        vectors, own = _one_row_per_id(vectors, dims)
        queries, asked = _one_row_per_id(queries, dims)
        packed = np.frombuffer(b"".join(vectors.column("code").to_pylist()), dtype=np.uint8).reshape(len(own), -1)
        signs = np.unpackbits(packed, axis=1, count=width).astype(np.float32) * 2 - 1
        length, match = vectors.column("length").to_numpy(), vectors.column("match").to_numpy()
        signs *= (length / match / np.sqrt(width)).astype(np.float32)[:, None]
        doubt = certainty * np.sqrt(np.maximum(1 - match**2, 0) / match**2 / max(width - 1, 1))
        error = (length * (doubt + 1e-5)).astype(np.float32)  # estimates are rounded, too
        ids, query_ids = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
        first = min(4 * count, len(own))
        found = []
        for at in range(0, len(asked), at_once):
            part = asked[at:at + at_once]
            # Each vector's greatest likely product: its estimate and the bound on the error.
            reach = (part.astype(np.float32) @ turn.T) @ signs.T
            reach += np.linalg.norm(part, axis=1).astype(np.float32)[:, None] * error
            itself = query_ids[at:at + at_once, None] == ids
            if len(own) > count:  # the vectors that look best are compared first, and others must be able to reach them
                top = np.argpartition(reach, -first, axis=1)[:, -first:]
                compared = _products(part, own, (np.repeat(np.arange(len(part)), first), top.ravel())).reshape(top.shape)
                compared[np.take_along_axis(itself, top, axis=1)] = -np.inf
                floor = np.partition(compared, -count, axis=1)[:, -count, None]
                floor -= np.abs(floor) * 1e-6 * np.isfinite(floor)
                # Where numbers are too large to estimate, neither side is smaller, and the vectors are compared.
                query, row = np.nonzero(~(reach < floor.astype(np.float32)) & ~itself)
            else:
                query, row = np.nonzero(~itself)
            score = _products(part, own, (query, row))
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            best = rank < count
            found.append((query_ids[at + query[best]], ids[row[best]], score[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=names)

    return search


def nearest(indexed: DataFrame, queries: DataFrame, count: int = 20, bits: int = 256, certainty: float = 2.5,
            block: int = 16384) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``count`` nearest indexed vectors.

    Both frames come from ``index_vectors`` with the same ``bits`` and have
    whole numbers as ids, none of them NULL. A query's own id is no candidate,
    and neither are vectors of another size. Equal scores go to the smaller
    id. Repeated rows of an id count once. ``certainty`` is the error bound in
    standard deviations: at 2.5, a true neighbour is lost in fewer than one of
    a hundred cases. Queries and vectors meet in blocks of about ``block`` rows each; each
    block gives a query's best, and the best of all blocks are ranked.
    """
    across, down = (max(1, -(-df.count() // block)) for df in (queries, indexed))

    def spread(df: DataFrame, own: int, other: int, names: list[str]) -> DataFrame:
        return df.withColumns({names[0]: F.pmod(F.xxhash64("id"), F.lit(own)), names[1]: F.explode(F.sequence(F.lit(0), F.lit(other - 1)))})

    left = spread(indexed, down, across, ["row", "column"]).groupBy("dims", F.col("row").cast("int"), F.col("column").cast("int"))
    right = spread(queries, across, down, ["column", "row"]).groupBy("dims", F.col("row").cast("int"), F.col("column").cast("int"))
    found = left.cogroup(right).applyInArrow(_search_block(count, bits, certainty), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
