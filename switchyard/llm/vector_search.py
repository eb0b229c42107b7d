"""Nearest vectors by cosine, through an inverted multi-index.

A vector is cut into halves, and each half goes to the nearest of its own few
centroids. The pair of centroids names the vector's cell: 64 centroids a half
make 4,096 cells. The index is a table of all vectors sorted by cell.

A search walks the pairs of centroids in order of their summed distance to its
two halves, taken from a heap, and stops where a neighbour among the best is no
longer likely. It then reads the entries of those cells and ranks them by their
exact cosine.

Where to stop is learned: in a sample of the vectors, how many entries
does a search have to read until it comes to the cells of nearly all true
neighbours? Data with clear clusters end a search after a few cells; data
without any make it read a good part of the table, as any index must.

The sample is bounded (``SAMPLE_ROWS``); every row is indexed. Queries are taken
in blocks of bounded size, each of which meets the whole index.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.arrow_batches import best_rows, kth_scores, small_batches
from switchyard.staging import Staging

#: Vectors, about, to which the centroids and the stopping rule are fitted.
SAMPLE_ROWS = 20_000
#: Centroids of each half at most, and sampled vectors that each should stand for.
CENTROIDS, ROWS_PER_CENTROID = 64, 30
#: Share of true neighbours whose cells the stopping rule must reach in the sample.
REACHED = 0.97
#: Queries in a block, entries compared with them at a time, and queries planned at a time.
QUERY_ROWS, ENTRY_ROWS, PLAN_ROWS = 8_192, 512, 100
#: Single-precision cosines are compared with this much to spare.
SLACK = 1e-5


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0)


def matrix(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as rows in double precision, their lengths, and their directions in single precision.

    Each row is scaled by a power of two, which changes no cosine and avoids overflow.
    """
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    if len(rows):
        rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])
    lengths = np.sqrt((rows * rows).sum(axis=1))
    return rows, lengths, (rows / lengths[:, None]).astype(np.float32)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centroid."""
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(axis=1)


def find_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """k-means, begun at points spread over the sample."""
    points = np.unique(points, axis=0)
    draw = np.random.default_rng(0)
    centroids = points[draw.permutation(len(points))[:count]]
    for _ in range(rounds):
        nearest = distances(points, centroids).argmin(axis=1)
        sums = np.zeros(centroids.shape)
        np.add.at(sums, nearest, points)
        members = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centroids).astype(np.float32)
    return centroids


class MultiIndex:
    """Centroids of both halves, the sample's cells, and how many entries a search should read."""

    def __init__(self, sample: np.ndarray, k: int):
        self.k, self.half = k, sample.shape[1] // 2
        count = min(CENTROIDS, max(1, len(sample) // ROWS_PER_CENTROID))
        self.first = find_centroids(sample[:, :self.half], count)
        self.second = find_centroids(sample[:, self.half:], count)
        self.sample_cells = self.cells(sample)
        self.sizes = np.bincount(self.sample_cells, minlength=len(self.first) * len(self.second))
        self.enough = self._enough(sample)

    def cells(self, units: np.ndarray) -> np.ndarray:
        first = distances(units[:, :self.half], self.first).argmin(axis=1)
        second = distances(units[:, self.half:], self.second).argmin(axis=1)
        return (first * len(self.second) + second).astype(np.int32)

    def _enough(self, sample: np.ndarray, trials: int = 1_000) -> int:
        """How many sampled entries come before a neighbour's cell, for nearly all neighbours."""
        queries = sample[:trials]
        cosines = queries @ sample.T
        cosines[np.arange(len(queries)), np.arange(len(queries))] = -2
        near = np.argsort(-cosines, axis=1)[:, :min(self.k, len(sample) - 1)]
        if not near.size:
            return 0
        walked = (distances(queries[:, :self.half], self.first)[:, :, None]
                  + distances(queries[:, self.half:], self.second)[:, None, :]).reshape(len(queries), -1)
        order = np.argsort(walked, axis=1)
        before = np.zeros(order.shape, np.int64)
        np.put_along_axis(before, order[:, 1:], np.cumsum(self.sizes[order], axis=1)[:, :-1], axis=1)
        return int(np.quantile(np.take_along_axis(before, self.sample_cells[near], axis=1), REACHED))

    def walk(self, unit: np.ndarray) -> Iterator[int]:
        """Cells in order of their centroids' summed distance to the query, until they hold enough entries.

        Those are more than ``k`` in any case, as one may be the query itself.
        """
        to_first = distances(unit[None, :self.half], self.first)[0].tolist()
        to_second = distances(unit[None, self.half:], self.second)[0]
        order = np.argsort(to_second).tolist()
        to_second = to_second.tolist()

        def row(first: int) -> Iterator[tuple[float, int]]:
            return ((to_first[first] + to_second[second], first * len(order) + second) for second in order)

        read, sizes = 0, self.sizes.tolist()
        for _, cell in heapq.merge(*map(row, range(len(to_first)))):
            if read > max(self.enough, self.k):
                return
            yield cell
            read += sizes[cell]


def _plan_searches(queries: DataFrame, index: MultiIndex, sample_ids: np.ndarray, sample: np.ndarray,
                   dimensions: int) -> DataFrame:
    """Add to each query its ``cells``, a bit for each, and the cosine that its ``k`` best there reach at least (``floor``)."""
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, PLAN_ROWS):
            _, _, units = matrix(batch.column("vector"), dimensions)
            cells = np.zeros((len(units), len(index.sizes)), bool)
            for row, unit in zip(cells, units):
                row[list(index.walk(unit))] = True
            cosines = units @ sample.T
            own = np.array(batch.column("id").to_pylist(), object)[:, None] == sample_ids
            cosines[own | ~cells[:, index.sample_cells]] = -2
            floors = np.partition(cosines, -index.k, axis=1)[:, -index.k] if len(sample) >= index.k \
                else np.full(len(units), -2.0)
            packed = [row.tobytes() for row in np.packbits(cells, axis=1, bitorder="little")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(floors, pa.float64()), pa.array(packed, pa.binary())],
                [*batch.schema.names, "floor", "cells"])

    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in queries.schema)
    return queries.mapInArrow(plan, f"{types}, floor double, cells binary")


def _read_cells(entries: DataFrame, queries: pa.Table, k: int, dimensions: int) -> DataFrame:
    """(item, id, score): for a block of queries, the best entries in their cells."""
    vectors, lengths, units = matrix(queries.column("vector").combine_chunks(), dimensions)
    items, ids = queries.column("item").to_numpy(), np.array(queries.column("id").to_pylist(), object)
    floors = queries.column("floor").to_numpy() - SLACK
    wanted = np.array([np.frombuffer(cells, np.uint8) for cells in queries.column("cells").to_pylist()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, bars = None, floors.copy()
        for batch in small_batches(batches, ENTRY_ROWS):
            rows, sizes, directions = matrix(batch.column("vector"), dimensions)
            cells, batch_ids = batch.column("cell").to_numpy(), np.array(batch.column("id").to_pylist(), object)
            found = []
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            for start, end in zip(starts, np.append(starts[1:], len(cells))):
                cell = int(cells[start])
                asking = np.flatnonzero(wanted[:, cell >> 3] >> (cell & 7) & 1)
                query, entry = np.nonzero(units[asking] @ directions[start:end].T >= bars[asking, None])
                found.append((asking[query], entry + start))
            query, entry = map(np.concatenate, zip(*found))
            others = ids[query] != batch_ids[entry]
            query, entry = query[others], entry[others]
            if len(query):
                scores = (vectors[query] * rows[entry]).sum(axis=1) / (lengths[query] * sizes[entry])
                table = pa.table({"item": query, "id": batch.column("id").take(pa.array(entry)), "score": scores})
                best = best_rows(table if best is None else pa.concat_tables([best, table]), k)
                full, least = kth_scores(best, k)
                bars[full] = np.maximum(bars[full], least - SLACK)
        if best is not None:
            numbered = best.set_column(0, "item", pa.array(items[best.column("item").to_numpy()]))
            yield from numbered.combine_chunks().to_batches()

    id_type = entries.schema["id"].dataType.simpleString()
    return entries.mapInArrow(read, f"item long, id {id_type}, score double")


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows found nearest to each query row by cosine, nearest first.

    ``is_query`` marks the rows that are queries; a query is compared with all
    rows whose id is another. Equal scores rank by id. Vectors that are null or
    zero, that hold a null or non-finite component, or whose length isn't the
    table's most common one take no part; nor do rows without an id. Other
    columns are read only by ``is_query``. An empty table gives an empty result.
    """
    spark, staging = rows.sparkSession, Staging(rows.sparkSession, "vectors")
    id_type = rows.schema[id_column].dataType.simpleString()
    result = f"query_id {id_type}, rank int, {id_column} {id_type}, score double"
    vectors = rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable("vector"))
    sizes = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if sizes is None:
        return spark.createDataFrame([], result)
    dimensions, total = sizes
    vectors = vectors.where(F.size("vector") == dimensions)

    drawn = vectors.select("id", "vector").sample(min(1.0, SAMPLE_ROWS / total), seed=1).limit(2 * SAMPLE_ROWS).toArrow()
    drawn = drawn if drawn.num_rows else vectors.select("id", "vector").limit(1).toArrow()
    _, _, sample = matrix(drawn.column("vector").combine_chunks(), dimensions)
    sample_ids = np.array(drawn.column("id").to_pylist(), object)
    index = MultiIndex(sample, k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, units = matrix(batch.column("vector"), dimensions)
            yield pa.RecordBatch.from_arrays([pa.array(index.cells(units)), *batch.columns], ["cell", "id", "vector"])

    vector_type = vectors.schema["vector"].dataType.simpleString()
    entries = staging.write(vectors.select("id", "vector").mapInArrow(assign, f"cell int, id {id_type}, vector {vector_type}")
                            .repartitionByRange("cell", "id").sortWithinPartitions("cell", "id"))
    queries = vectors.where("asks").select(F.monotonically_increasing_id().alias("item"), "id", "vector")
    queries = staging.write(_plan_searches(queries, index, sample_ids, sample, dimensions))

    blocks = queries.count() // QUERY_ROWS + 1
    found = spark.createDataFrame([], f"item long, id {id_type}, score double")
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).toArrow()
        if block.num_rows:
            found = found.union(_read_cells(entries, block, k, dimensions))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    best = staging.write(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(queries.select("item", F.col("id").alias("query_id")), "item").select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
