"""Find near-copies among embedding vectors by sorted random projections.

A pass gives each vector a string of bits, one for the side of each of many random
planes it lies on, and sorts all vectors by these strings. Close vectors get
strings that start alike, so most close pairs stand near each other. Each vector is
compared exactly with a bounded window of neighbours. Passes with other planes
find the pairs that one pass misses; the number of passes follows the number of
vectors and the wanted recall.

Where vectors crowd together, strings start alike for more than a window's rows. So
each pass also measures how alike strings must be to meet, for every vector. Vectors
that could still miss a partner go through further passes among themselves, with wider
windows, and when those no longer help, all that are left are compared with each other.
Verified pairs are then united into components, and inside each component every link
is counted, block by block.

Equal vectors count as one until the end. A vector that is null, empty or all
zeros, or that holds a null, NaN or infinite number, links with nothing. Vectors of
different lengths never link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected
from stratus.llm.staging import staged

COSINE = 0.95
WINDOW, WIDEST_WINDOW = 256, 2048
RECALL = 0.9995
BITS = 60
LEAST_BLOCK, LARGEST_BLOCK = 256, 32_768


def passes_for(vectors: int, cosine: float = COSINE, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes after which a pair just at the threshold has met with the wanted chance, among evenly spread vectors.

    A pair meets in a pass if it lies on the same side of about the first
    log2(vectors / window) planes; one more plane is counted for uneven data.
    """
    same_side = 1 - math.acos(cosine) / math.pi
    meets = same_side ** (1 + max(0.0, math.log2(max(vectors, 1) / window)))
    return max(4, math.ceil(math.log(1 - recall) / math.log(1 - meets)))


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def by_width(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batch's rows, split by the length of their vectors."""
    widths = batch[column].value_lengths().to_numpy()
    for width in np.unique(widths).tolist():
        yield width, batch.filter(pa.array(widths == width)) if (widths != width).any() else batch


def planes(turn: int, width: int) -> np.ndarray:
    """The planes of one pass, as columns."""
    return np.random.default_rng([turn, width]).standard_normal((width, BITS))


def projected(vectors: DataFrame, turns: range) -> DataFrame:
    """Every vector once per pass, with the bits that the pass sorts by."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows in by_width(batch, "vector"):
                x = unit_rows(rows["vector"], width)
                for k in turns:
                    bits = (x @ planes(k, width) > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                    turn = pa.array(np.full(len(rows), k, np.int32))
                    columns = [turn, pa.array(bits), rows["node"], rows["vector"]]
                    yield pa.RecordBatch.from_arrays(columns, ["turn", "bits", "node", "vector"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("node", "vector").mapInArrow(
        project, f"turn int, bits bigint, node {kinds['node']}, vector {kinds['vector']}"
    )


def united(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, the first row in reach, when links from rows `a` to rows `b` are added to those behind `root`."""
    a, b = root[a], root[b]
    a, b = a[a != b], b[a != b]
    up = np.arange(len(root))
    while len(a):
        low = np.minimum(up[a], up[b])
        before = up.copy()
        np.minimum.at(up, a, low)
        np.minimum.at(up, b, low)
        up = up[up]
        if (up == before).all():
            break
    return up[root]


def smallest_links(x: np.ndarray, cosine: float, window: int) -> np.ndarray:
    """For each row, the first row that a chain of links among window neighbours leads to."""
    at, to = [np.zeros(0, int)], [np.zeros(0, int)]
    for start in range(0, len(x), window):
        a, b = np.nonzero(x[start : start + window] @ x[start : start + 2 * window].T >= cosine)
        near = (b > a) & (b - a <= window)
        at.append(a[near] + start)
        to.append(b[near] + start)
    return united(np.arange(len(x)), np.concatenate(at), np.concatenate(to))


def moved_rows(rows: pa.RecordBatch, root: np.ndarray) -> list[pa.Array]:
    """The nodes of all rows that links lead away from, and the nodes they lead to."""
    moved = np.flatnonzero(root != np.arange(len(root)))
    return [rows["node"].take(pa.array(i)) for i in (moved, root[moved])]


def bits_to_meet(rows: pa.RecordBatch, at: np.ndarray, window: int) -> np.ndarray:
    """How many leading bits another vector must share with each of the rows `at` to be surely in its window.

    Past the first and last row others may follow, so a window that is cut off there counts as ending there.
    """
    bits, turn = rows["bits"].to_numpy(), rows["turn"].to_numpy()
    needed = np.zeros(len(at), int)
    for end in (np.maximum(at - window, 0), np.minimum(at + window, len(rows) - 1)):
        shared = BITS - np.frexp((bits[at] ^ bits[end]).astype(float))[1]
        needed = np.maximum(needed, np.where(turn[at] == turn[end], np.minimum(shared + 1, BITS), 0))
    return needed


def chances_to_meet(rows: pa.RecordBatch, at: np.ndarray, cosine: float, window: int) -> np.ndarray:
    """For each of the rows `at`, the chance that this pass shows it a vector just at the threshold.

    The nearer a vector lies to a plane, the likelier the plane parts it from such a partner.
    """
    distances = np.linspace(0, 8, 2001)
    slope = cosine / math.sqrt(2 * max(1 - cosine * cosine, 1e-12))
    same_side = np.log([(1 + math.erf(d * slope)) / 2 for d in distances])
    needed, chances = bits_to_meet(rows, at, window), np.zeros(len(at))
    turn, widths = rows["turn"].to_numpy()[at], rows["vector"].value_lengths().to_numpy()[at]
    for k, width in sorted(set(zip(turn.tolist(), widths.tolist()))):
        own = np.flatnonzero((turn == k) & (widths == width))
        x = unit_rows(rows["vector"].take(pa.array(at[own])), width)
        logs = np.cumsum(np.interp(np.abs(x @ planes(k, width)), distances, same_side), axis=1)
        chances[own] = np.exp(np.where(needed[own] > 0, logs[np.arange(len(own)), needed[own] - 1], 0))
    return chances


def neighbour_links(sorted_rows: DataFrame, cosine: float, window: int) -> DataFrame:
    """Links that join all vectors which verified pairs of neighbours connect.

    Rows without `b` say how surely the pass showed `a` its partners: minus the log of the chance to miss one.
    """

    def sureness(rows: pa.RecordBatch, start: int, end: int) -> pa.RecordBatch:
        chances = chances_to_meet(rows, np.arange(start, end), cosine, window)
        sure = pa.array(-np.log1p(-np.minimum(chances, 1 - 1e-9)), pa.float32())
        nodes = rows["node"].slice(start, end - start)
        return pa.RecordBatch.from_arrays([nodes, pa.nulls(len(nodes), nodes.type), sure], ["a", "b", "sure"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: pa.RecordBatch | None = None
        told = 0
        for batch in batches:
            rows = pa.concat_batches([rows, batch]) if rows is not None else batch
            for turn in np.unique(rows["turn"].to_numpy()).tolist():
                own = rows.filter(pa.array(rows["turn"].to_numpy() == turn))
                for width, alike in by_width(own, "vector"):
                    ends = moved_rows(alike, smallest_links(unit_rows(alike["vector"], width), cosine, window))
                    yield pa.RecordBatch.from_arrays([*ends, pa.nulls(len(ends[0]), pa.float32())], ["a", "b", "sure"])
            ready = max(told, len(rows) - window)
            yield sureness(rows, told, ready)
            cut = max(0, len(rows) - 2 * window)
            rows, told = rows.slice(cut), ready - cut
        if rows is not None:
            yield sureness(rows, told, len(rows))

    kind = sorted_rows.schema["node"].dataType.simpleString()
    return sorted_rows.mapInArrow(compare, f"a {kind}, b {kind}, sure float")


def all_links(vectors: DataFrame, count: int, cosine: float) -> DataFrame:
    """Links that join all vectors which any pairs connect.

    The vectors are dealt into blocks, and each pair of blocks is a task of its own.
    """
    blocks = math.ceil(max(count, 1) / min(max(count // 32, LEAST_BLOCK), LARGEST_BLOCK))
    own, other = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = vectors.select("node", "vector", own.alias("own"), other.alias("other"))
    cells = dealt.select("node", "vector", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(cell: pa.Table) -> pa.Table:
        rows = cell.combine_chunks().to_batches()[0]
        i, j = rows["i"][0].as_py(), rows["j"][0].as_py()
        found = []
        for width, alike in by_width(rows, "vector"):
            x, block = unit_rows(alike["vector"], width), alike["own"].to_numpy()
            first, second = np.flatnonzero(block == i), np.flatnonzero(block == j)
            root, against = np.arange(len(x)), x[second].T
            for start in range(0, len(first), WINDOW):
                some = first[start : start + WINDOW]
                a, b = np.nonzero(x[some] @ against >= cosine)
                root = united(root, some[a], second[b])
            found.append(pa.table(moved_rows(alike, root), ["a", "b"]))
        return pa.concat_tables(found)

    kind = vectors.schema["node"].dataType.simpleString()
    return cells.groupBy("i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def joining_links(vectors: DataFrame, cosine: float, window: int) -> DataFrame:
    """Links that join all vectors which similar pairs connect, with at least the wanted recall for every vector."""
    left, count, turn = vectors, vectors.count(), 0
    before, links = 2 * count, []
    while count and 2 * count <= before:
        turns = range(turn, turn + passes_for(count, cosine, window))
        ordered = projected(left, turns).repartitionByRange("turn", "bits", "node").sortWithinPartitions("turn", "bits", "node")
        found = staged(neighbour_links(ordered, cosine, window))
        links.append(found.where("b is not null").select("a", "b"))
        sure = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("sure").alias("sure"))
        unsure = sure.where(F.col("sure") < -math.log(1 - RECALL))
        left = staged(left.join(unsure, "node", "left_semi"))
        before, count, turn = count, left.count(), turns.stop
        window = max(window, min(4 * window, WIDEST_WINDOW))
    return reduce(DataFrame.union, links, all_links(left, count, cosine))


def counted_links(members: DataFrame, cosine: float) -> DataFrame:
    """Per node: linked vectors inside its component, its own copies left out.

    A large component is cut into blocks, which grow with it up to a fixed size. Pairs of
    blocks spread over all tasks, and no more than two blocks are held at once.
    """
    block = F.greatest(F.lit(LEAST_BLOCK), F.least(F.lit(LARGEST_BLOCK), F.count("*") / 32))
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = members.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    as_row = placed.select("root", F.col("own").alias("i"), other.alias("j"), F.lit(True).alias("row"), "node", "copies", "vector")
    as_column = placed.where("blocks > 1").select(
        "root", other.alias("i"), F.col("own").alias("j"), F.lit(False).alias("row"), "node", "copies", "vector"
    ).where("i <> j")

    def count(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        x = unit_rows(cell["vector"].combine_chunks(), len(cell["vector"][0]))
        row = cell["row"].to_numpy()
        first, second = np.flatnonzero(row), np.flatnonzero(row if cell["i"][0] == cell["j"][0] else ~row)
        nodes, copies, against = cell["node"].to_numpy(), cell["copies"].to_numpy()[second], x[second].T
        found = [np.zeros(0, np.int64)]
        for start in range(0, len(first), WINDOW):
            some = first[start : start + WINDOW]
            linked = (x[some] @ against >= cosine) & (nodes[some][:, None] != nodes[second])
            found.append(linked @ copies)
        return pa.table({"node": cell["node"].filter(cell["row"]), "links": pa.array(np.concatenate(found), pa.int64())})

    kind = members.schema["node"].dataType.simpleString()
    cells = as_row.union(as_column).repartition("root", "i", "j").groupBy("root", "i", "j")
    return cells.applyInArrow(count, f"node {kind}, links bigint").groupBy("node").agg(F.sum("links").alias("links"))


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE, window: int = WINDOW
) -> DataFrame:
    """One row per vector: its number of links, and the smallest id that links lead to."""
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    some = F.exists(vector, lambda v: v != 0)
    usable = F.coalesce(~bad & some, F.lit(False))
    key = F.when(usable, F.struct(F.xxhash64(vector).alias("k1"), F.xxhash64(F.lit(1), vector).alias("k2")))
    rows = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"), key.alias("key"))
    one_each = staged(
        rows.where("key is not null").groupBy("key").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")
        )
    )
    roots = staged(connected(joining_links(one_each, cosine, window)))
    members = one_each.join(roots, "node").select("root", "node", "copies", "vector")
    groups = (
        one_each.select("key", "node", "copies")
        .join(roots, "node", "left")
        .join(staged(counted_links(members, cosine)), "node", "left")
        .select(
            "key",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
    )
    return rows.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and component of every vector of the `embeddings` table; one vector of each component is kept."""
    found = similar_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
