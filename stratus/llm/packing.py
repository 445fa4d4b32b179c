"""Pack tokenized documents into as few fixed-length training sequences as possible.

A document's tokens and an end token form one piece. Only longer documents are cut,
into full-length pieces with the shorter rest first. All that matters for packing
is how many pieces have each length, so the plan is made from that small table
whatever the size of the corpus:

1. For the longest piece left, the reduction looks for one to three pieces that
   dominate every other way to fill its sequence: any other filling could be
   swapped for them without needing more sequences. Such sequences are fixed.
2. Pieces that no such set settles are packed best-fit, longest first.

Both steps act on whole groups of equal lengths. Pieces then get their places by
their rank among pieces of the same length.

A null or empty text is one piece that holds just the end token. Equal documents
are packed separately. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.byte_pairs import Vocabulary, default_tokenizer
from stratus.llm.staging import staged
from stratus.llm.text_blocks import text_blocks

CAPACITY = 1024
END_TOKEN = 2
RANK_GROUPS = 64
ROWS_PER_GROUP = 1_000_000


def dominating_fill(lengths: list[int], left: dict[int, int], room: int) -> tuple[int, ...] | None:
    """At most two pieces that fill the room beside a piece at least as well as any others, or None.

    `lengths` are the sorted lengths that still have pieces, `left` their numbers.
    """

    def smallest(n: int, start: int = 0) -> int:
        """The summed length of the n smallest pieces from this position on; too much if there are fewer."""
        few = [x for x in lengths[start : start + n] for _ in range(min(left[x], n))][:n]
        return sum(few) if len(few) == n else room + 1

    fits = bisect_right(lengths, room)
    if not fits:
        return ()
    best = lengths[fits - 1]
    if best == room or smallest(2) > room:
        return (best,)
    if smallest(3) <= room:
        return None
    beside = bisect_right(lengths, room - best)
    if beside and lengths[beside - 1] == best and left[best] == 1:
        beside -= 1
    # Any other two pieces have one no longer than `best`, and one no longer than its partner
    # unless two pieces longer than the partner fit together.
    if not beside or smallest(2, beside) <= room:
        return None
    return best, lengths[beside - 1]


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Kinds of sequences: how often each occurs, and its pieces by length.

    `counts` has the number of pieces of each length. The plan has at most a few
    kinds per length, since each one uses up a length or a group of open sequences.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    plan: list[tuple[int, dict[int, int]]] = []

    def use(length: int, n: int) -> None:
        if length not in left:
            lengths.insert(bisect_left(lengths, length), length)
        left[length] = left.get(length, 0) - n
        if not left[length]:
            del left[length]
            lengths.pop(bisect_left(lengths, length))

    reduced = True
    while reduced:
        reduced = False
        for longest in sorted(left, reverse=True):
            while longest in left:
                use(longest, 1)
                fill = dominating_fill(lengths, left, capacity - longest)
                use(longest, -1)
                if fill is None:
                    break
                kind = {x: (longest, *fill).count(x) for x in (longest, *fill)}
                # Using pieces up only narrows the other choices, so this one stays right while it lasts.
                times = min(left[x] // n for x, n in kind.items())
                for x, n in kind.items():
                    use(x, n * times)
                plan.append((times, kind))
                reduced = True
    return plan + best_fit(list(left.items()), capacity)


def best_fit(pieces: list[tuple[int, int]], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Pack groups of equal pieces, longest first, each into the fullest sequence with room."""
    open_by_room: dict[int, list[tuple[int, dict[int, int]]]] = {}
    rooms: list[int] = []

    def put(room: int, times: int, kind: dict[int, int]) -> None:
        if room not in open_by_room:
            rooms.insert(bisect_left(rooms, room), room)
        open_by_room.setdefault(room, []).append((times, kind))

    for length, n in sorted(pieces, reverse=True):
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, n)
                put(capacity - each * length, n // each, {length: each})
                n -= n // each * each
                continue
            room = rooms[at]
            times, kind = open_by_room[room].pop()
            if not open_by_room[room]:
                del open_by_room[room], rooms[at]
            each = min(room // length, n)
            used = min(times, n // each)
            if used < times:
                put(room, times - used, kind)
            put(room - each * length, used, kind | {length: kind.get(length, 0) + each})
            n -= used * each
    return [group for groups in open_by_room.values() for group in groups]


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """The pieces of all documents, with a checksum of their ids as little-endian 32-bit numbers."""
    vocabulary = Vocabulary.load(tokenizer or default_tokenizer())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                ids, bounds = vocabulary.encode(block)
                ids = np.insert(ids, bounds[1:], end_token).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(block)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # The first piece is the shorter one, so piece k ends a whole number of sequences before the end.
                end = sizes[doc] - capacity * (pieces[doc] - 1 - piece)
                start = np.maximum(end - capacity, 0)
                at = bounds[doc]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((at + start).tolist(), (at + end).tolist())]
                columns = [
                    batch["doc_id"].slice(block.first, len(block)).take(pa.array(doc)),
                    *(pa.array(x, t) for x, t in ((piece, pa.int32()), (start, pa.int64()), (end - start, pa.int64()), (sums, pa.int64()))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def ranked(pieces: DataFrame) -> DataFrame:
    """The pieces with their rank among pieces of the same length, counted from 0.

    Each length is split into groups that are ranked apart and then shifted, so a
    very common length spreads over many tasks.
    """
    groups = max(RANK_GROUPS, pieces.count() // ROWS_PER_GROUP)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    return dealt.withColumn("own", own).join(shifts, ["length", "part"]).withColumn("rank", F.col("own") - 1 + F.col("shift")).drop("own", "part", "shift")


def placed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Each piece with its sequence and its place in it."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    first_rank, first_sequence = dict.fromkeys(counts, 0), 0
    for times, kind in packing_plan(counts, capacity):
        offset = 0
        for length, each in kind.items():
            slots.setdefault(length, []).append((first_rank[length], first_sequence, each, offset))
            first_rank[length] += times * each
            offset += length * each
        first_sequence += times
    table = {length: np.array(rows, np.int64).T for length, rows in slots.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for size in np.unique(length).tolist():
                own = length == size
                ranks, sequences, each, offsets = table[size]
                at = np.searchsorted(ranks, rank[own], side="right") - 1
                turn = rank[own] - ranks[at]
                sequence[own] = sequences[at] + turn // each[at]
                offset[own] = offsets[at] + turn % each[at] * size
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked(pieces).select(*pieces.columns, "rank").mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")


def packed(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: document, span, checksum, and where it lies in which sequence."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return placed(staged(token_pieces(rows, tokenizer, capacity)), capacity)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All of `documents`, packed into sequences of at most 1024 tokens."""
    return packed(spark.read.parquet(f"{source_dir}/documents.parquet"))
