"""Nearest neighbours by inner product, found with an inverted multi-index.

Vectors are cut in two halves, and each half goes to the nearest of a few centroids. A pair of
centroids is a cell, so a small set of centroids tells thousands of cells apart. A query walks
through the cells by the sum of both nearnesses, best first, with a heap, until it has met enough
vectors; those are then ranked by their exact inner product. How many are enough is measured: a
sample of the queries is compared with all vectors.

Cells are packed into blocks of vectors, one for each task. A query is sent only to blocks that
hold a cell of its walk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.text import scramble
from eventide.session import checkpointed

FOUND = "query_id long, vec_id long, score double, cell int"


def matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """An Arrow array of lists as rows of doubles."""
    parts = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    return np.concatenate([np.zeros((0, dims)), *(p.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims) for p in parts)])


def fit_centroids(points: np.ndarray, most: int, rounds: int = 12) -> np.ndarray:
    """Up to ``most`` centres of ``points`` by k-means."""
    centres = np.unique(points, axis=0)
    centres = np.random.default_rng(0).permutation(centres)[:most]
    for _ in range(rounds):
        home = nearest_centroid(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        counts = np.bincount(home, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


@dataclass
class MultiIndex:
    """Centroids of both halves, and how many vectors each cell holds."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray | None = None

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        return nearest_centroid(vectors[:, :half], self.first) * len(self.second) + nearest_centroid(vectors[:, half:], self.second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Cells by the sum of the inner products of both halves with their centroids, largest first."""
        half = self.first.shape[1]
        near = [-(self.first @ query[:half]), -(self.second @ query[half:])]
        (rows, row_cost), (columns, column_cost) = ((o.tolist(), x[o].tolist()) for x in near for o in [np.argsort(x, kind="stable")])
        heap = [(row_cost[0] + column_cost[0], 0, 0)]
        while heap:
            _, i, j = heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heappush(heap, (row_cost[i] + column_cost[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heappush(heap, (row_cost[i + 1] + column_cost[0], i + 1, 0))

    def visited(self, query: np.ndarray, enough: int) -> list[int]:
        """The cells, of those with vectors, that a walk passes until it has met ``enough`` of them."""
        cells, met, sizes = [], 0, self.sizes
        for cell in self.walk(query):
            if sizes[cell]:
                cells.append(cell)
                met += sizes[cell]
                if met >= enough:
                    break
        return cells


def best_of(scores: np.ndarray, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the ``k`` best vectors for a query, ties to the smaller id.

    ``scores`` may be off by rounding, which depends on how they were computed; minus infinity
    marks vectors that are out of the question.
    """
    least = np.partition(scores, len(scores) - k)[len(scores) - k] if k < len(scores) else -np.inf
    slack = 1e-12 * max(1.0, abs(least)) if np.isfinite(least) else 0.0
    chosen = np.flatnonzero((scores >= least - slack) & (scores > -np.inf))
    exact = (vectors[chosen] * query).sum(axis=1) + 0.0
    order = np.lexsort((ids[chosen], -exact))[:k]
    return chosen[order], exact[order]


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _found(rows: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Rows of (query_id, ids, scores, cells) as a batch with one row for each id."""
    columns = [np.repeat([r[0] for r in rows], [len(r[1]) for r in rows]), *(np.concatenate([r[i] for r in rows]) for i in (1, 2, 3))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int32()), strict=True)],
                                      ["query_id", "vec_id", "score", "cell"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def enough_vectors(index: MultiIndex, vectors: DataFrame, queries: DataFrame, k: int, recall: float, most_queries: int = 100) -> int:
    """How many vectors a walk must meet to find the share ``recall`` of the true neighbours.

    Up to ``most_queries`` queries are compared with all vectors.
    """
    asked = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most_queries).toArrow()
    dims = index.first.shape[1] + index.second.shape[1]
    ids, asking = asked["vec_id"].to_pylist(), matrix(asked["embedding"], dims)
    if not ids:
        return k

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                some, here = matrix(batch["embedding"], dims), batch["vec_id"].to_numpy()
                cells, rows = index.cells(some), []
                for query_id, query, scores in zip(ids, asking, asking @ some.T, strict=True):
                    scores[here == query_id] = -np.inf
                    best, exact = best_of(scores, some, here, query, k)
                    rows.append((query_id, here[best], exact, cells[best]))
                yield _found(rows)

    met = {query_id: dict(zip(cells := list(index.walk(query)), np.cumsum(index.sizes[cells]), strict=True))
           for query_id, query in zip(ids, asking, strict=True)}
    needs = [met[r.query_id][r.cell] for r in _ranked(vectors.mapInArrow(compare, FOUND), k).collect()]
    return int(np.quantile(needs, recall, method="higher")) if needs else k


@dataclass
class Blocks:
    """Cells packed into blocks of vectors: the first block of each cell and over how many it is spread."""

    begins: np.ndarray
    parts: np.ndarray
    count: int

    @classmethod
    def of(cls, sizes: np.ndarray, most: int) -> Blocks:
        """Consecutive cells share a block of up to ``most`` vectors; a larger cell has several to itself."""
        begins, count, room = [], 0, 0
        parts = np.maximum(-(-sizes // most), 1)
        for size, spread in zip(sizes.tolist(), parts.tolist(), strict=True):
            if size > room:
                begins.append(count)
                count += spread
                room = most - size if spread == 1 else 0
            else:
                begins.append(max(count - 1, 0))
                room -= size
        return cls(np.array(begins), parts, count)


def _send_queries(index: MultiIndex, blocks: Blocks, dims: int, enough: int, at_once: int = 64):
    """A function that sends each query to the blocks on its walk, with a bit for each cell there that it passes."""
    filled = np.flatnonzero(index.sizes)
    homes, first = np.unique(blocks.begins[filled], return_index=True)
    first_cell = dict(zip(homes.tolist(), filled[first].tolist(), strict=True))
    last_cell = dict(zip(blocks.begins[filled].tolist(), filled.tolist(), strict=True))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, at_once):
                batch = whole.slice(at, at_once)
                to, which, walks = [], [], []
                for i, query in enumerate(matrix(batch["embedding"], dims)):
                    cells = np.array(index.visited(query, enough))
                    reached = blocks.begins[cells]
                    for home in np.unique(reached).tolist():
                        here = cells[reached == home]
                        bits = np.zeros(last_cell[home] - first_cell[home] + 1, bool)
                        bits[here - first_cell[home]] = True
                        spread = int(blocks.parts[here[0]])
                        to += range(home, home + spread)
                        which += [i] * spread
                        walks += [np.packbits(bits).tobytes()] * spread
                sent = batch.take(pa.array(which, pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), sent["vec_id"], sent["embedding"], pa.array(walks, pa.binary())],
                                                 ["block", "vec_id", "embedding", "walk"])

    return send


def _search_block(index: MultiIndex, dims: int, k: int, at_once: int = 256):
    """A function that ranks the vectors of one block for all queries sent to it. The vectors come first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, vectors, cells = [], None, None, None
        for batch in batches:
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            n_held = int(np.count_nonzero(~asks))
            if n_held:
                held.append((batch["vec_id"][:n_held].to_numpy(), matrix(batch["embedding"][:n_held], dims)))
            for at in range(n_held, len(asks) if held else 0, at_once):
                if ids is None:
                    ids, vectors = map(np.concatenate, zip(*held, strict=True))
                    cells = index.cells(vectors)
                    order = np.argsort(cells, kind="stable")
                    ids, vectors, cells = ids[order], vectors[order], cells[order]
                    present, begins = np.unique(cells, return_index=True)
                    ends = np.append(begins[1:], len(cells))
                some = batch.slice(at, at_once)
                queries, query_ids = matrix(some["embedding"], dims), some["vec_id"].to_numpy()
                walks = np.stack([np.unpackbits(np.frombuffer(w.as_py(), np.uint8)) for w in some["walk"]])
                scores = np.full((len(queries), len(ids)), -np.inf)
                first = present[0]
                for cell, begin, end in zip(present, begins, ends, strict=True):
                    on_way = np.flatnonzero(walks[:, cell - first])
                    scores[on_way, begin:end] = queries[on_way] @ vectors[begin:end].T
                scores[query_ids[:, None] == ids] = -np.inf
                rows = []
                for query_id, query, row in zip(query_ids, queries, scores, strict=True):
                    best, exact = best_of(row, vectors, ids, query, k)
                    rows.append((query_id, ids[best], exact, cells[best]))
                yield _found(rows)

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, centroids: int = 64,
                       fitted_rows: int = 10_000, block_rows: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own row left out.

    Both tables have vec_id and embedding; a query's own row is the one with its vec_id. Returns
    query_id, rank (from 1), vec_id and score, ties ranked by vec_id. At least the share ``recall`` of
    true neighbours is aimed at. Centroids are fitted on up to ``fitted_rows`` vectors; all vectors
    are indexed.

    Vectors that are null, zero, or hold a null or non-finite component take no part, nor do
    rows without a vec_id and vectors with another number of components than most. Of rows that repeat a
    vec_id, the smallest vector counts.
    """
    def usable_rows(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    vectors = checkpointed(usable_rows(vectors))
    common = vectors.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = common.dims if common else 1
    vectors, queries = (x.where(F.size("embedding") == dims) for x in (vectors, checkpointed(usable_rows(queries))))

    sample = matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fitted_rows).select("embedding").toArrow()["embedding"], dims)
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    most = max(1, min(centroids, len(sample) // 8))
    index = MultiIndex(*(fit_centroids(half, most) for half in (sample[:, :dims // 2], sample[:, dims // 2:])))

    @F.arrow_udf("int")
    def cell_of(embedding: pa.Array) -> pa.Array:
        return pa.array(index.cells(matrix(embedding, dims)), pa.int32())

    placed = vectors.withColumn("cell", cell_of("embedding"))
    n_cells = len(index.first) * len(index.second)
    sizes = dict(placed.groupBy("cell").count().collect())
    index.sizes = np.array([sizes.get(c, 0) for c in range(n_cells)])
    enough = max(k + 1, enough_vectors(index, vectors, queries, k, recall))

    blocks = Blocks.of(index.sizes, block_rows)

    @F.arrow_udf("int")
    def block_of(embedding: pa.Array, vec_id: pa.Array) -> pa.Array:
        cells = index.cells(matrix(embedding, dims))
        part = scramble(vec_id.to_numpy().astype(np.uint64)) % blocks.parts[cells].astype(np.uint64)
        return pa.array(blocks.begins[cells] + part.astype(np.int64), pa.int32())

    kind = vectors.schema["embedding"].dataType.simpleString()
    # A walk takes far longer than its few bytes suggest, so queries are dealt out by number.
    sent = queries.repartition(queries.count() // 500 + 1).mapInArrow(_send_queries(index, blocks, dims, enough), f"block int, vec_id long, embedding {queries.schema['embedding'].dataType.simpleString()}, walk binary")
    held = vectors.select(block_of("embedding", "vec_id").alias("block"), "vec_id", "embedding", F.lit(None).cast("binary").alias("walk"))
    together = held.union(sent.withColumn("embedding", F.col("embedding").cast(kind))).withColumn("asks", F.col("walk").isNotNull())
    found = (together.repartitionById(blocks.count, "block").sortWithinPartitions("asks")
             .mapInArrow(_search_block(index, dims, k), FOUND))
    return _ranked(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
