"""Exact top-k inner product search over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it. Sorted by that key the table falls
into thin annuli around the pivots, packed into blocks. For a query ``q`` and an annulus at distance
``r1..r2`` from pivot ``p`` the triangle inequality gives ``|q - x| >= gap``, the distance of
``|q - p|`` from ``r1..r2``, and so ``q.x <= (|q|^2 + |x|^2 - gap^2) / 2``. A query visits annuli in
order of that bound and stops at the first that can't beat its k-th best score so far. Pivots come
from a bounded sample, which also gives every query a first k-th score; all vectors are indexed and
the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.stored import stored

SAMPLE = 4096
PIVOTS = 32
BLOCK = 2048
ANNULUS = 256
QUERY_BLOCK = 256
# Below this length components fit in four bytes, and products of two vectors are exact as doubles.
SHORT = float(1 << 24)
NO_SCORE = np.iinfo(np.int64).min
_BLOCK = "pivot int, near double, far double, norm double, ids binary, vectors binary, distances binary"
_QUERIES = "query_block long, ids binary, vectors binary, least binary"


def usable_vectors(table: DataFrame, scale: float) -> DataFrame:
    """(vec_id, vector): components as ``floor(scale * x)``.

    Left out are vectors that are null or empty, or hold a null, infinite or NaN component, and vectors
    without id. An id that occurs more than once keeps its smallest vector.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return (table.where("vec_id is not null and size(embedding) > 0").where(~wrong)
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .select("vec_id", scaled.alias("vector")))


def choose_pivots(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of the sample by a few rounds of k-means from spread-out starts."""
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(1)
        held = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(1))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products of vectors with whole components.

    They are exact for every pair whose lengths have a product that fits in a long. Beyond that they are
    rounded as doubles are, and held at the ends of a long.
    """
    rough = queries @ vectors.T
    long_queries, long_vectors = _lengths(queries), _lengths(vectors)
    if long_queries.max(initial=0) * long_vectors.max(initial=0) < 2.0**52:
        return np.rint(rough).astype(np.int64)
    end = 2.0**63 - 1024  # the last double before the end of a long
    whole = np.clip(queries, -end, end).astype(np.int64) @ np.clip(vectors, -end, end).astype(np.int64).T
    return np.where(np.outer(long_queries, long_vectors) < end * (1 - 1e-9), whole, np.clip(rough, -end, end).astype(np.int64))


def _packed(vectors: np.ndarray) -> bytes:
    """Rows as four-byte numbers where these hold them exactly, else as eight-byte ones."""
    return vectors.astype(np.float32 if _lengths(vectors).max(initial=0) < SHORT else np.float64).tobytes()


def _unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    kind = np.float32 if len(data) == 4 * rows * width else np.float64
    return np.frombuffer(data, kind).reshape(rows, width).astype(float)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _index_blocks(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """All vectors by pivot and distance, packed in rows of at most BLOCK vectors."""
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apart = _distances(_matrix(batch.column("vector")), pivots)
                nearest = apart.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(nearest, pa.int32()), pa.array(apart[np.arange(len(batch)), nearest])],
                    names=["vec_id", "vector", "pivot", "distance"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, ids = _matrix(batch.column("vector")), batch.column("vec_id").to_numpy()
            pivot, distance = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
            edges = np.append(np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1])), len(pivot))
            rows = [(int(pivot[a]), float(distance[a]), float(distance[b - 1]), float(_lengths(x[a:b]).max()),
                     ids[a:b].tobytes(), _packed(x[a:b]), distance[a:b].tobytes())
                    for left, right in zip(edges, edges[1:]) for a in range(left, right, BLOCK)
                    for b in [min(right, a + BLOCK)]]
            kinds = [pa.int32()] + [pa.float64()] * 3 + [pa.binary()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                             names=["pivot", "near", "far", "norm", "ids", "vectors", "distances"])

    keyed = vectors.mapInArrow(key, "vec_id long, vector array<double>, pivot int, distance double")
    order = ["pivot", "distance", "vec_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, _BLOCK)


def _query_blocks(queries: DataFrame, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> DataFrame:
    """Queries in packed rows, each with the k-th best score that the sample alone gives it."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), QUERY_BLOCK):
                part = batch.slice(at, QUERY_BLOCK)
                ids, q = part.column("vec_id").to_numpy(), _matrix(part.column("vector"))
                scores = np.where(ids[:, None] == sample_ids, NO_SCORE, inner_products(q, sample))
                least = np.partition(scores, -k, 1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), NO_SCORE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[0])]), *(pa.array([x]) for x in (ids.tobytes(), _packed(q), least.tobytes()))],
                    names=["query_block", "ids", "vectors", "least"])

    return queries.mapInArrow(pack, _QUERIES)


class _Best:
    """The k best so far for the queries of one block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.least = least.copy()
        self.square = (queries**2).sum(1)
        self.apart = _distances(queries, pivots)
        self.reach = np.sqrt(self.square)[:, None] + _lengths(pivots)
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def visit(self, pivot: int, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        """Expand the annuli of one block from the most promising one outwards."""
        cuts = np.arange(0, len(ids), ANNULUS)
        near, far = distances[cuts], distances[np.minimum(cuts + ANNULUS, len(ids)) - 1]
        norm = np.maximum.reduceat((vectors**2).sum(1), cuts)
        to = self.apart[:, pivot][:, None]
        room = 1e-6 * (1 + self.reach[:, pivot][:, None] + np.sqrt(norm))  # for rounding
        gap = np.maximum(0, np.maximum(near - to, to - far) - room)
        squares = self.square[:, None] + norm
        bound = (squares - gap**2) / 2 + 1e-6 + 1e-12 * squares
        for a in np.argsort(-bound.max(0)):
            rows = np.flatnonzero(bound[:, a] >= self.least)
            if not len(rows):
                continue
            some = slice(cuts[a], cuts[a] + ANNULUS)
            scores = inner_products(self.queries[rows], vectors[some])
            scores[self.ids[rows][:, None] == ids[some]] = NO_SCORE
            better = (scores >= self.least[rows][:, None]).any(1)
            rows, scores = rows[better], scores[better]
            scores = np.concatenate([self.scores[rows], scores], 1)
            names = np.concatenate([self.found[rows], np.broadcast_to(ids[some], (len(rows), len(ids[some])))], 1)
            order = np.lexsort((names, ~scores), axis=1)[:, :self.k]
            self.scores[rows] = np.take_along_axis(scores, order, 1)
            self.found[rows] = np.take_along_axis(names, order, 1)
            self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])

    def rows(self) -> pa.RecordBatch:
        query, rank = np.nonzero(self.scores > NO_SCORE)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[query]), pa.array(self.found[query, rank]), pa.array(self.scores[query, rank])],
            names=["query_id", "vec_id", "score"])


def top_inner_products(table: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` highest scores of every query: (query_id, rank, vec_id, score).

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries. Candidates are all other
    vectors. A score is the inner product of ``floor(scale * x)``; ties go to the smaller id. Fewer
    candidates than ``k`` give fewer rows. ``usable_vectors`` says which vectors take part; vectors
    that are shorter than the longest of the sample are compared as if followed by zeros.
    """
    vectors = stored(usable_vectors(table, scale), "vectors")
    draw = F.xxhash64("vec_id")
    sample = vectors.orderBy(draw, "vec_id").limit(SAMPLE).toPandas()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    vectors = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    points = np.array([np.pad(v, (0, width - len(v))) for v in sample["vector"]]).reshape(-1, width)
    pivots = choose_pivots(points, PIVOTS) if len(points) else np.zeros((1, width))
    blocks = stored(_index_blocks(vectors, pivots), "annuli")
    queries = stored(_query_blocks(vectors.where(is_query), sample["vec_id"].to_numpy(np.int64), points, k), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, best = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["query_block"] != name:
                    if best is not None:
                        yield best.rows()
                    name = row["query_block"]
                    ids = np.frombuffer(row["query_ids"], np.int64)
                    best = _Best(ids, _unpacked(row["query_vectors"], len(ids), width),
                                 np.frombuffer(row["least"], np.int64), pivots, k)
                ids = np.frombuffer(row["ids"], np.int64)
                best.visit(row["pivot"], ids, _unpacked(row["vectors"], len(ids), width),
                           np.frombuffer(row["distances"], np.float64))
        if best is not None:
            yield best.rows()

    # The stated queries against all vectors, block by block.
    asked = queries.select("query_block", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), "least")
    found = asked.crossJoin(blocks).mapInArrow(search, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
