"""Find each query's nearest vectors with a permutation index.

Pivots are a few vectors drawn from the table, and every vector is represented by its
nearest pivots in order. Vectors that see the pivots in a like order are likely near.
The index is a stored table of vectors with their orders. It is dealt into blocks, and
each block posts its vectors in one inverted file per pivot. A query reads the files of
its own pivots, which add up to the footrule distance between its order and every
vector's. The part of a block that is nearest by footrule is then compared by inner
product.

Nearness is the largest inner product of the original vectors in double precision,
and ties go to the smaller id. To order pivots for inner products, shorter vectors
get one more component that lifts all to the length of the longest.

Equal vectors are indexed once. A vector that is null, empty or all zeros, or that
holds a null, NaN or infinite number takes no part. Vectors of different lengths
aren't compared. An id that is stored several times counts once, with the least of
its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.staging import staged

NEAREST = 20
SAMPLE = 1024  # rows that pivots are drawn from
PIVOTS = 256
APART = 0.6  # the greatest cosine between two pivots
ORDERED = 64  # how many of its nearest pivots represent a vector
COMPARED = 8  # one in so many vectors of a block is compared by inner product
INDEX_BLOCK, QUERY_BLOCK, LEAST_BLOCKS = 16_384, 4_096, 8


def rows_by_width(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of all vectors of each length."""
    widths = pc.list_value_length(column).to_numpy()
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        flat = pc.list_flatten(column.take(pa.array(own))).to_numpy(zero_copy_only=False)
        yield own, flat.astype(np.float64).reshape(-1, width)


def of_one_length(x: np.ndarray, longest: float) -> np.ndarray:
    """The vectors over the longest length, with a last component that makes each one 1 long."""
    x = x / longest
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))])


def pivots_for(sample: list[list[float]], width: int, longest: float) -> np.ndarray:
    """Sampled vectors of this length that lie apart from each other; random directions take the place of missing ones.

    Pivots from a crowd would fill the lists of all vectors near it, and tell them apart from nothing else.
    """
    drawn = of_one_length(np.array([x for x in sample if len(x) == width], np.float64).reshape(-1, width), longest)
    chosen = np.zeros((0, width + 1))
    for x in drawn:
        if len(chosen) < PIVOTS and (chosen @ x < APART).all():
            chosen = np.vstack([chosen, x])
    others = np.random.default_rng(width).standard_normal((PIVOTS - len(chosen), width + 1))
    return np.concatenate([chosen, others / np.linalg.norm(others, axis=1, keepdims=True)])


def ordered(vectors: DataFrame, longest: float) -> DataFrame:
    """Every vector with its nearest pivots, nearest first: once for the index, and for queries once more as a query."""
    # By hash, so that any part of the table may give pivots.
    drawn = vectors.select("vector", F.xxhash64("vector").alias("draw")).orderBy("draw").limit(SAMPLE)
    sample = [row.vector for row in drawn.collect()]
    pivots = {width: pivots_for(sample, width, longest) for width in {len(x) for x in sample}}

    def listed(rows: pa.RecordBatch, nearness: np.ndarray, asks: bool) -> pa.RecordBatch:
        nearest = np.argsort(-nearness, axis=1, kind="stable")[:, :ORDERED].astype(np.int16)
        ends = pa.array(np.arange(len(rows) + 1) * ORDERED, pa.int32())
        orders = pa.ListArray.from_arrays(ends, pa.array(nearest.ravel()))
        columns = [rows["node"], rows["vector"], pa.array(np.full(len(rows), asks)), orders]
        return pa.RecordBatch.from_arrays(columns, ["node", "vector", "asks", "pivots"])

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, x in rows_by_width(batch["vector"]):
                width = x.shape[1]
                own_pivots = pivots[width] if width in pivots else pivots_for([], width, longest)
                rows = batch.take(pa.array(own))
                yield listed(rows, of_one_length(x, longest) @ own_pivots.T, False)
                asks = np.flatnonzero(rows["asks"].to_numpy(zero_copy_only=False))
                # A query is as near to all vectors of its direction, so it gets no further component.
                yield listed(rows.take(pa.array(asks)), x[asks] @ own_pivots[:, :-1].T, True)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(order, f"{kinds}, pivots array<smallint>")


class InvertedFiles:
    """One list per pivot of the vectors that have it among their nearest, and at which place."""

    def __init__(self, orders: np.ndarray):
        self.vectors = len(orders)
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.bounds = np.searchsorted(orders.ravel()[by_pivot], np.arange(PIVOTS + 1))
        self.vector, self.place = by_pivot // ORDERED, (by_pivot % ORDERED).astype(np.int32)

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """For every vector, how much its order agrees with this one.

        Footrule distance adds up how far apart each pivot's two places are, where a pivot that isn't
        listed stands right behind the last place. It is a constant less twice this sum.
        """
        total = np.zeros(self.vectors, np.int32)
        for place, pivot in enumerate(order.tolist()):
            own = slice(self.bounds[pivot], self.bounds[pivot + 1])
            total[self.vector[own]] += ORDERED - np.maximum(self.place[own], place)
        return total


def block_answers(cell: pa.Table, k: int) -> pa.Table:
    """The `k` best vectors of one index block for each query of one query block."""
    cell = cell.combine_chunks()
    nodes = cell["node"].combine_chunks()
    rank = np.empty(len(nodes), np.int64)
    rank[pc.sort_indices(nodes).to_numpy()] = np.arange(len(nodes))
    asks, orders = cell["asks"].to_numpy(), pc.list_flatten(cell["pivots"]).to_numpy().reshape(-1, ORDERED)
    query, found, scores = [], [], []
    for own, x in rows_by_width(cell["vector"].combine_chunks()):
        queries, held = np.flatnonzero(asks[own]), np.flatnonzero(~asks[own])
        if not len(queries) or not len(held):
            continue
        files, base = InvertedFiles(orders[own[held]]), x[held]
        share = max(8 * k, math.ceil(len(held) / COMPARED))
        for q in queries:
            near = np.arange(len(held))
            if share < len(held):
                near = np.argpartition(-files.agreement(orders[own[q]]), share)[:share]
            score = (base[near] * x[q]).sum(axis=1)
            if len(near) > k:
                close = score >= np.partition(score, -k)[-k]
                near, score = near[close], score[close]
            best = np.lexsort((rank[own[held[near]]], -score))[:k]
            query.append(np.full(len(best), own[q]))
            found.append(own[held[near[best]]])
            scores.append(score[best])
    query, found, scores = (np.concatenate(x) if x else np.zeros(0) for x in (query, found, scores))
    ends = [nodes.take(pa.array(x.astype(np.int64))) for x in (query, found)]
    return pa.table([*ends, pa.array(scores, pa.float64())], ["query", "node", "score"])


def nearest_vectors(
    vectors: DataFrame, asking: Column, k: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The `k` nearest other vectors found for each row that `asking` holds for, nearest first.

    Queries and index meet in blocks, each pair of blocks in a task of its own, so no task holds more than two.
    """
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(~bad & F.exists(vector, lambda v: v != 0), F.lit(False))
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), vector.alias("vector"), F.coalesce(asking, F.lit(False)).alias("asks"))
    once = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    key = F.struct(F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2"))
    once = staged(once.withColumn("key", key))

    one_each = once.groupBy("key").agg(F.min("id").alias("node"), F.first("vector").alias("vector"), F.max("asks").alias("asks"))
    one_each = staged(one_each)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double")))
    held, asked, longest = one_each.agg(F.count("*"), F.count_if("asks"), F.max(length)).first()
    index = staged(ordered(one_each.select("node", "vector", "asks"), longest or 1.0))

    blocks, query_blocks = max(LEAST_BLOCKS, math.ceil(held / INDEX_BLOCK)), max(1, math.ceil(asked / QUERY_BLOCK))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("node"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    columns = ("node", "vector", "pivots")
    queries = index.where("asks").select(*columns, F.lit(True).alias("asks"), dealt(query_blocks).alias("i"), each(blocks).alias("j"))
    postings = index.where("not asks").select(*columns, F.lit(False).alias("asks"), each(query_blocks).alias("i"), dealt(blocks).alias("j"))
    kind = index.schema["node"].dataType.simpleString()
    # One more than asked for, since a query may find itself.
    cells = queries.union(postings).groupBy("i", "j")
    found = cells.applyInArrow(lambda cell: block_answers(cell, k + 1), f"query {kind}, node {kind}, score double")

    def best(df: DataFrame, by: str, order: list[Column], count: int) -> DataFrame:
        ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
        return ranked.where(F.col("rank") <= count)

    nearest = best(found, "query", [F.desc("score"), F.asc("node")], k + 1).drop("rank")
    copies = best(once.select("key", "id"), "key", [F.asc("id")], k + 1).select("key", "id")
    copies = copies.join(one_each.select("key", "node"), "key").select("node", "id")
    order = [F.desc("score"), F.asc("vec_id")]
    listed = best(nearest.join(copies, "node").select("query", F.col("id").alias("vec_id"), "score"), "query", order, k + 1)
    askers = once.where("asks").join(one_each.select("key", F.col("node").alias("query")), "key").select("query", F.col("id").alias("query_id"))
    others = askers.join(listed.drop("rank"), "query").where("query_id <> vec_id")
    return best(others, "query_id", order, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector of the `embeddings` table."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
