"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table cuts space into cells by a few random projections of fixed width. A query
visits, besides its own cell, the cells next to it in the order in which they are likely
to hold near vectors. All vectors of the visited cells are ranked by exact distance and
the best of all tables merged. Queries that find too few are searched again in more cells,
and those still short are compared with all vectors. How finely space is cut is tried out
on a sample: clustered vectors get many small cells, while vectors without clusters, such as
random directions, have their neighbours spread over most cells and get few wide ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countymart.session import checkpointed

# Vectors drawn to size the cells, how many of them ask, and the share of their neighbours that must be found.
SAMPLE, SAMPLE_QUERIES, SAMPLE_RECALL = 4000, 150, 0.97
# Projections of a table, and cell widths in distances to a neighbour, that are tried out.
DEPTHS, WIDTHS = (2, 4, 6), (1.0, 2.0, 4.0, 8.0)

# Vectors and queries of a cell that one task compares; fuller cells are cut into blocks.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 5_000


def usable(vector: str, dimensions: int) -> F.Column:
    """Vectors of the right length with finite numbers only, not all zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (F.size(vector) == dimensions) & good & F.exists(vector, lambda x: x != 0)


class Tables:
    """Random projections: `count` tables of `depth` projections, cut every `width`."""

    def __init__(self, dimensions: int, width: float, count: int, depth: int, seed: int):
        draw = np.random.default_rng(seed)
        self.width, self.depth = width, depth
        self.directions = draw.normal(size=(count, dimensions, depth))
        self.shifts = draw.uniform(0, width, (count, depth))
        reach = 2 if depth < 4 else 1
        self.steps = np.array(list(product(range(-reach, reach + 1), repeat=depth)))

    def cells(self, table: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's cell and its place in it, from 0 to 1 along each projection."""
        at = (vectors @ self.directions[table] + self.shifts[table]) / self.width
        cell = np.floor(at)
        return cell.astype(np.int64), at - cell

    def probes(self, table: int, vectors: np.ndarray, count: int) -> np.ndarray:
        """The `count` cells to visit for each vector, likeliest first: those whose borders are nearest."""
        cell, place = self.cells(table, vectors)
        steps, place = self.steps[None], place[:, None]
        away = np.where(steps < 0, place - steps - 1, np.where(steps > 0, steps - place, 0))
        best = np.argsort((away**2).sum(axis=2), axis=1, kind="stable")[:, :count]
        return cell[:, None] + self.steps[best]


def sized_tables(sample: np.ndarray, total: int, k: int, count: int, probes: int, seed: int) -> Tables:
    """Tables that compare the fewest vectors of `sample` and still find `SAMPLE_RECALL` of its neighbours.

    A sample is thinner than all `total` vectors, so fewer neighbours of a query in it are
    as near as its `k` nearest of all.
    """
    dimensions = sample.shape[1]
    asking = sample[:SAMPLE_QUERIES]
    distance = np.sqrt(np.maximum((asking**2).sum(axis=1)[:, None] + (sample**2).sum(axis=1) - 2 * asking @ sample.T, 0))
    np.fill_diagonal(distance, np.inf)
    nearest = min(len(sample) - 1, max(1, round(k * len(sample) / total)))
    limit = np.partition(distance, nearest - 1, axis=1)[:, nearest - 1 : nearest]
    near, usual = distance <= limit, float(np.median(limit))
    best = None
    for depth, width in product(DEPTHS, WIDTHS):
        tried = Tables(dimensions, width * usual or 1.0, count, depth, seed)
        met = np.zeros(distance.shape, bool)
        for table in range(count):
            cells = tried.cells(table, sample)[0]
            visited = tried.probes(table, asking, probes)
            names, numbers = np.unique(np.concatenate([cells, visited.reshape(-1, depth)]), axis=0, return_inverse=True)
            visits = np.zeros((len(asking), len(names)), bool)
            np.put_along_axis(visits, numbers.ravel()[len(cells) :].reshape(len(asking), -1), True, axis=1)
            met |= visits[:, numbers.ravel()[: len(cells)]]
        recall, compared = met[near].mean(), met.mean()
        # Without a good choice the one that finds most is taken.
        rank = (recall < SAMPLE_RECALL, compared if recall >= SAMPLE_RECALL else -recall)
        if best is None or rank < best[0]:
            best = rank, tried
    return best[1]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 4, probes: int = 8, seed: int = 17, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The `k` nearest found for each query: (query_id, rank, `key`, score), with the Euclidean distance as score.

    Every query gets `k` rows, or all other vectors if there are fewer.
    Ranks count from 1; of equal distances the smaller key comes first. A vector is no
    candidate for the query of the same key. Vectors that are NULL, zero, of another length than
    most or with NULL or infinite numbers take no part, nor do rows with a NULL key. Repeated
    rows count once. Up to `SAMPLE` vectors, drawn by a hash of the key, size the cells.
    """
    lengths = vectors.groupBy(F.size(vector).alias("size")).count().filter("size > 0").orderBy(F.desc("count"), "size").first()
    dimensions = lengths["size"] if lengths else 1
    kind = vectors.schema[key].dataType
    take = lambda df: df.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).filter(
        F.col("key").isNotNull() & F.coalesce(usable("vector", dimensions), F.lit(False))
    )
    base, asked = take(vectors), take(queries)
    size = base.count()
    # Twice the sample's share is drawn by hash first, so that only few vectors are put in order.
    drawn = base.filter(F.pmod(F.xxhash64("key"), F.lit(2**20)) <= 2**20 * 2 * SAMPLE / max(size, 1))
    sample = drawn.orderBy(F.xxhash64("key", F.lit(seed)), "key").limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    hashed = sized_tables(_matrix(sample), size, k, tables, probes, seed) if len(sample) > 1 else Tables(dimensions, 1.0, tables, 1, seed)

    def place(count: int) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data = _matrix(batch.column(1))
                for table in range(tables):
                    cells = hashed.probes(table, data, count) if count else hashed.cells(table, data)[0][:, None]
                    at = np.repeat(np.arange(len(data)), cells.shape[1])
                    names = [f"{table}:{':'.join(map(str, c))}" for c in cells.reshape(-1, hashed.depth).tolist()]
                    yield pa.RecordBatch.from_arrays([pa.array(names), *(c.take(pa.array(at)) for c in batch.columns)], ["cell", "key", "vector"])

        return run

    def compare(some: pa.Table, asking: pa.Table) -> pa.Table:
        found = {"query_id": [], "key": [], "score": []}
        if len(some) and len(asking):
            data, keys = _matrix(some["vector"].combine_chunks()), np.asarray(some["key"])
            order = np.lexsort((data[:, 0], keys))
            data, keys = data[order], keys[order]
            # A repeated row must not take the place of another neighbour.
            new = np.append(True, (keys[1:] != keys[:-1]) | (data[1:] != data[:-1]).any(axis=1))
            data, keys = data[new], keys[new]
            squares = (data**2).sum(axis=1)
            for query, own in zip(_matrix(asking["vector"].combine_chunks()), asking["key"].to_pylist(), strict=True):
                # The short form of the distance preselects, with room for its rounding; the exact form ranks.
                rough = squares - 2 * (data @ query)
                rough[keys == own] = np.inf
                limit = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
                near = np.flatnonzero((rough <= limit + 1e-9 * (1 + squares.max() + query @ query)) & np.isfinite(rough))
                exact = np.sqrt(((data[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((keys[near], exact))[:k]
                found["query_id"] += [own] * len(best)
                found["key"] += keys[near][best].tolist()
                found["score"] += exact[best].tolist()
        return pa.table(found, schema=pa.schema([("query_id", some["key"].type), ("key", some["key"].type), ("score", pa.float64())]))

    group = ["cell", "vector_blocks", "query_blocks"]
    result = T.StructType([T.StructField("query_id", kind), T.StructField("key", kind), T.StructField("score", T.DoubleType())])
    best = Window.partitionBy("query_id").orderBy("score", "key")

    def searched(in_cells: DataFrame, visits: DataFrame) -> DataFrame:
        # Full cells are cut: every block of vectors meets every block of queries.
        blocks = lambda df, size, name: df.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
        counts = blocks(in_cells, BLOCK_VECTORS, "vector_blocks").join(blocks(visits, BLOCK_QUERIES, "query_blocks"), "cell")

        def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
            part = F.pmod(F.xxhash64("key"), F.col(own)).cast("int").alias(own)
            return df.join(counts, "cell").select("cell", "key", "vector", part, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

        candidates = (
            dealt(in_cells, "vector_blocks", "query_blocks").groupBy(*group)
            .cogroup(dealt(visits, "query_blocks", "vector_blocks").groupBy(*group))
            .applyInArrow(compare, result)
        )
        merged = candidates.groupBy("query_id", "key").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(best))
        return checkpointed(merged.filter(F.col("rank") <= k))

    placed_type = T.StructType([T.StructField("cell", T.StringType()), *base.schema])
    placed = lambda df, count: df.mapInArrow(place(count), placed_type)
    # Without cells, vectors are dealt to blocks by their key, and a query visits all blocks.
    parts = -(-size // BLOCK_VECTORS)
    in_blocks = base.select(F.pmod(F.xxhash64("key"), F.lit(parts)).cast("string").alias("cell"), "key", "vector")
    all_blocks = lambda df: df.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<string>")).alias("cell"), "key", "vector")
    found = searched(placed(base, 0), placed(asked, probes))
    if not size:
        return found.select("query_id", "rank", F.col("key").alias(key), "score")
    for wider in (lambda df: (placed(base, 0), placed(df, len(hashed.steps))), lambda df: (in_blocks, all_blocks(df))):
        full = found.groupBy(F.col("query_id").alias("key")).count().filter(F.col("count") >= k)
        short = checkpointed(asked.join(full, "key", "left_anti"))
        if short.isEmpty():
            break
        again = searched(*wider(short))
        found = found.join(again.select("query_id").distinct(), "query_id", "left_anti").unionByName(again)
    return found.select("query_id", "rank", F.col("key").alias(key), "score")
