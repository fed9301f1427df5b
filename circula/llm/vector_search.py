"""Exact nearest vectors by inner product, from an index whose postings are ordered by impact.

The impact of a component is the number of binary digits of its size. An index
block holds some thousand vectors and, for each impact and dimension, one
posting segment: which vectors have such a component there, and its value. A
search adds up segments by falling impact. What is still missing from a sum is
at most the product of the two remaining lengths (Cauchy-Schwarz), so it can
stop as soon as only a few vectors can be members of the result. These are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from circula.session import run_dir, shared_dir
from circula.sources.tables import table_path

# Vectors of an index block and queries of one pass: their sums fill 32 MB.
BLOCK_VECTORS = 2048
PASS_QUERIES = 2048
# A search stops when at most this many times k vectors of a block are possible members.
MEMBERS = 8
# Sums are tested once the segments still to come hold at most this share of the
# squared lengths; before that a test costs more than it can save.
TESTED_REST = 0.01

POSTINGS = "block long, impact int, dimension int, places binary, parts binary"


def whole_units(vector: Column, units: int = 256) -> Column:
    """Components as whole numbers of 1/`units`, rounded down.

    NULL for vectors that are NULL or hold a NULL, NaN or infinite component.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * units)))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(sizes), max(sizes, default=0)), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _impacts(vectors: np.ndarray) -> np.ndarray:
    return np.frexp(np.abs(vectors).astype(float))[1]


def _postings(ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple]:
    """The vectors themselves, then their posting segments by falling impact."""
    yield -1, vectors.shape[1], ids.tobytes(), vectors.tobytes()
    place, dimension = np.nonzero(vectors)
    part = vectors[place, dimension]
    impact = _impacts(part)
    order = np.lexsort((place, dimension, -impact))
    place, dimension, part, impact = place[order].astype(np.int32), dimension[order], part[order], impact[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(impact) != 0) | (np.diff(dimension) != 0)]) if len(order) else []
    for start, end in zip(starts, [*starts[1:], len(order)]):
        yield int(impact[start]), int(dimension[start]), place[start:end].tobytes(), part[start:end].tobytes()


def index_vectors(vectors: DataFrame, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The index of `vectors(vec_id, vector)`, stored with the session's checkpoints.

    `vector` is an array of whole numbers. Rows without an id or a vector are
    left out. A partition keeps its vectors, so nothing is shuffled.
    """
    shared_dir(vectors.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, block_vectors):
                part = batch.slice(at, block_vectors)
                rows = [(block, *r) for r in _postings(part["vec_id"].to_numpy(), _matrix(part["vector"]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()])],
                    ["block", "impact", "dimension", "places", "parts"])
                block += 1

    known = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")).where("vec_id is not null and vector is not null")
    return known.mapInArrow(run, POSTINGS).checkpoint()


def _members(postings: list[tuple], query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """`(query, vector id, score)` of every vector of a block that may be among a query's best.

    `least` is the score that a member must reach, as far as it is known.
    """
    (_, width, ids, vectors), *segments = postings
    ids = np.frombuffer(ids, np.int64)
    vectors = np.frombuffer(vectors, np.int64).reshape(len(ids), width)
    queries = np.pad(queries, ((0, 0), (0, max(0, width - queries.shape[1]))))[:, :width]
    lengths, impacts = np.sqrt((queries.astype(float) ** 2).sum(1)), _impacts(vectors)
    squares = vectors.astype(float) ** 2
    waiting, found = np.arange(len(queries)), []
    sums = np.where(ids[:, None] == query_ids, -np.inf, 0.0)
    levels = [(impact, list(group)) for impact, group in groupby(segments, key=lambda s: s[0])] or [(0, [])]
    for impact, group in levels:
        for _, dimension, places, parts in group:
            sums[np.frombuffer(places, np.int32)] += np.frombuffer(parts, np.int64)[:, None] * queries[waiting, dimension].astype(float)
        rest = np.where(impacts < impact, squares, 0).sum(1)
        last = impact == levels[-1][0]
        if rest.sum() > TESTED_REST * squares.sum() and not last:
            continue
        slack = np.sqrt(rest)[:, None] * lengths[waiting] * (1 + 1e-9)
        bound = least[waiting]
        if len(ids) >= k:
            bound = np.maximum(bound, np.partition(sums - slack, len(ids) - k, axis=0)[len(ids) - k])
        possible = (sums + slack >= bound) & (sums > -np.inf)
        proven = (possible.sum(0) <= MEMBERS * k) | last
        place, query = np.nonzero(possible & proven)
        query = waiting[query]
        found.append((query, ids[place], np.einsum("ij,ij->i", vectors[place], queries[query])))
        waiting, sums = waiting[~proven], sums[:, ~proven]
        if not len(waiting):
            break
    return tuple(np.concatenate(c) for c in zip(*found))


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Keeps each query's k best over all index blocks of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.empty(0, np.int64),) * 3
        least = np.full(len(queries), -np.inf)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, block in groupby(rows, key=lambda r: r[0]):
            new = _members([r[1:] for r in block], query_ids, queries, least, k)
            query, ids, score = (np.concatenate(c) for c in zip(best, new))
            order = np.lexsort((ids, -score, query))
            query, ids, score = query[order], ids[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            least[query[rank == k - 1]] = score[rank == k - 1]
            best = query[rank < k], ids[rank < k], score[rank < k]
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "vec_id", "score"])

    return run


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, pass_queries: int = PASS_QUERIES) -> DataFrame:
    """`(query_id, rank, vec_id, score)`: the k vectors with the largest inner product for every query.

    `queries` has the columns of the indexed table. A vector is no result of a
    query with its own id; equal scores go to the smaller id. Repeated indexed
    rows are results of their own. Of queries that share an id the largest
    vector asks, and queries without an id or a vector are left out. Vectors of
    unequal length are compared as if filled up with zeros. Scores are exact
    below 2^53.

    The queries are taken in passes of about `pass_queries`, which the tasks of
    a pass all receive; each pass reads the index once and shuffles only the
    best of each task.
    """
    spark = queries.sparkSession
    folder = run_dir(spark, "nearest")
    asked = (queries.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")).where("vec_id is not null and vector is not null")
             .groupBy("vec_id").agg(F.max("vector").alias("vector")).checkpoint())
    passes = max(1, -(-asked.count() // pass_queries))
    for i in range(passes):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow().combine_chunks()
        ids = block["vec_id"].to_numpy()
        vectors = _matrix(pa.concat_arrays(block["vector"].chunks)) if len(ids) else np.empty((0, 0), np.int64)
        found = index.mapInArrow(_search(ids, vectors, k), "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one, in units of 1/256."""
    table = spark.read.parquet(table_path(location, "embeddings"))
    vectors = table.select("vec_id", whole_units(F.col("embedding")).alias("vector"))
    return nearest(index_vectors(vectors), vectors.where("vec_id % 50 = 0"))
