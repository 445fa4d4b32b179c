"""Find documents whose sets of word n-grams overlap by a Jaccard similarity of 0.8 or more.

The join is exact. All sets follow one order of n-grams, rare ones first, and two
similar sets always share an n-gram within their first fifth. An index maps each
such n-gram to its sets by size, and n-grams with equal lists are one entry. Sets whose sizes, or the number of leading n-grams
they share, rule out enough overlap are skipped. So are sets whose sketches differ in
too many bits: a sketch says for each of some buckets whether it holds an odd number
of the set's n-grams, so two sketches never differ in more places than their sets.

Sets that are alike have the same answers, and each step uses that. First each
block of similar sizes in a list is compared only with its smallest set, which joins
large groups of copies at a cost that grows with the group, not its square. Sets still
outside a list's largest component then meet a few of its members per list. Lists
whose sets are all joined are skipped. Among the rest, each set's likeliest
partners come first, and a pair that their links have joined isn't compared any
more, since a further link inside a component can't change it. Equal sets count as
one throughout.

A document with fewer than five words has its whole word sequence as its only
n-gram. One without words, or with a null text, has an empty set and links with
nothing. Repeated rows belong to one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.components import connected
from stratus.llm.language_model import frequent_words
from stratus.llm.staging import staged
from stratus.llm.text_blocks import TextBlock, mixed, text_blocks, window_hashes

WORDS = 5
PERCENT = 80
COUNTED_AT_ONCE = 4_000_000
COMMON = 16
MOST_COMMON = 1_000_000
PARTNERS = 4
MEMBERS = 4
REMEMBERED = 8
SPOTS = 1 << 26

SKETCH_BITS = 2048
SKETCH = [f"bits{k}" for k in range(SKETCH_BITS // 64)]

SET = ["key", "size", *SKETCH]

_COMMON_BIT = np.uint64(1 << 63)


def text_sets(block: TextBlock, words: int, common: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram hashes, common n-grams last."""
    block = block.lowered()
    bounds, hashes = block.word_bounds, block.word_hashes
    grams = window_hashes(hashes, words) >> np.uint64(1)
    if len(common) and len(grams):
        near = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        grams = np.where(common[near] == grams, grams | _COMMON_BIT, grams)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= words:
            own = np.sort(grams[start : end - words + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            yield window_hashes(hashes[start:end], end - start) >> np.uint64(1) if end > start else grams[:0]


def set_key(grams: np.ndarray) -> int:
    """A hash of the whole set that doesn't depend on which n-grams are common."""
    return int(mixed(np.append(mixed((grams & ~_COMMON_BIT) + np.uint64(77)).sum(dtype=np.uint64), np.uint64(0)))[0].view(np.int64))


def sketch(grams: np.ndarray) -> np.ndarray:
    """For each bucket of n-grams one bit: whether the set has an odd number of them."""
    counts = np.bincount((grams % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts % 2 == 1).view(np.int64)


def common_grams(docs: DataFrame, words: int) -> np.ndarray:
    """The most common n-grams of all documents, up to a fixed number.

    Each task counts its documents in a few large portions and passes on what a portion
    holds more than once. An n-gram in more documents than there are portions is thus
    always met. Common n-grams only decide the order of n-grams. Any choice gives the same
    links; a good one keeps passages that many documents quote out of the index.
    """

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams[n > 1].view(np.int64)), pa.array(n[n > 1])], ["hash", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for block in text_blocks(batch["text"]):
                held.extend(text_sets(block, words, np.zeros(0, np.uint64)))
                if sum(map(len, held)) > COUNTED_AT_ONCE:
                    yield repeated(held)
                    held = []
        if held:
            yield repeated(held)

    found = docs.select("text").mapInArrow(count, "hash bigint, n bigint")
    counts = staged(found.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON))
    return frequent_words(counts, MOST_COMMON)[0].astype(np.uint64)


def document_sets(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document: its set's key, size and sketch, and the first n-grams that a similar set must meet."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                sets = list(text_sets(block, words, common))
                sizes = np.array([len(s) for s in sets])
                heads = [s[: len(s) + 1 + (-percent * len(s) // 100)] if len(s) else s for s in sets]
                ends = np.append(0, np.cumsum([len(h) for h in heads]))
                first = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(heads).view(np.int64), pa.int64())
                )
                keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
                ids = batch["doc_id"].slice(block.first, len(block))
                bits = [pa.array(column) for column in np.array([sketch(s) for s in sets]).T]
                columns = [ids, keys, pa.array(sizes), first, *bits]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "size", "first", *SKETCH])

    bits = ", ".join(f"{c} bigint" for c in SKETCH)
    return docs.mapInArrow(measure, f"doc_id {kind}, key bigint, size bigint, first array<bigint>, {bits}")


def _sizes_match(percent: int) -> Column:
    return 100 * F.least("x_size", "y_size") >= percent * F.greatest("x_size", "y_size")


def _bits_apart() -> Column:
    """In how many bits the sketches of sets x and y differ."""
    return reduce(add, (F.bit_count(F.col(f"x_{c}").bitwiseXOR(F.col(f"y_{c}"))) for c in SKETCH))


def _sketches_match(percent: int) -> Column:
    """Whether sets x and y can be similar although they differ wherever their sketches do."""
    return (100 + percent) * _bits_apart() <= (100 - percent) * (F.col("x_size") + F.col("y_size"))


def _can_overlap(percent: int) -> Column:
    """Whether sets x and y can overlap enough, given how many of their first n-grams they share.

    Past the end of whichever first part ends sooner, they share at most what is left of that set.
    """
    larger = F.greatest("x_size", "y_size")
    rest = F.ceil(percent * larger / 100) - 1
    return (100 + percent) * (F.col("met") + rest) >= percent * (F.col("x_size") + F.col("y_size"))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents with these ids.

    Each id marks one of a fixed number of spots. The marks are small enough for every task, which drops the texts
    of unmarked spots where it reads them, so only those needed, and a few more, are shuffled for the exact join.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(SPOTS))
    row, bit = F.shiftright(spot, 6), (spot % 64).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = ids.groupBy(row.alias("row")).agg(F.bit_or(mark).alias("marks"))
    near = docs.withColumn("row", row).join(F.broadcast(marks), "row").where(F.getbit("marks", bit) == 1)
    # An inner join, since a semi join would be moved below the one with the marks.
    return near.select("doc_id", "text").join(ids.distinct(), "doc_id").select("text")


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of set keys whose sets are similar, counted on the whole sets."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    holders = sets.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(needed, "key", "left_semi").select("doc_id")
    texts = texts_of(docs, staged(holders))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                found = [s for s in text_sets(block, words, np.zeros(0, np.uint64)) if len(s)]
                keys = pa.array([set_key(s) for s in found], pa.int64())
                yield pa.RecordBatch.from_arrays([keys, pa.array([s.tobytes() for s in found], pa.binary())], ["key", "grams"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(len(batch), bool)
            for k, (a, b) in enumerate(zip(batch["a_grams"], batch["b_grams"])):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                good[k] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    held = staged(texts.mapInArrow(whole, "key bigint, grams binary").dropDuplicates(["key"]))
    a, b = (held.select(F.col("key").alias(c), F.col("grams").alias(f"{c}_grams")) for c in "ab")
    return staged(pairs.join(a, "a").join(b, "b").select("a", "b", "a_grams", "b_grams").mapInArrow(similar, "a bigint, b bigint"))


def different_lists(sets: DataFrame) -> DataFrame:
    """The index: for each of the sets' first n-grams that several sets have, these sets.

    Sets that quote one passage share all its n-grams, which then have equal lists. One n-gram stands for all with
    its list, and `grams` tells how many those are. `before` holds the set's last few lists before this one.
    """
    index = sets.select("key", F.explode("first").alias("gram"))
    same_gram = Window.partitionBy("gram")
    marks = [F.bit_xor(F.xxhash64(F.lit(k), "key")).over(same_gram).alias(f"mark{k}") for k in range(2)]
    listed = staged(index.select("*", F.count("*").over(same_gram).alias("length"), *marks).where("length > 1"))
    alike = listed.groupBy("mark0", "mark1", "length").agg(F.min("gram").alias("gram"), F.count("*").alias("entries"))
    chosen = alike.select("gram", (F.col("entries") / F.col("length")).cast("bigint").alias("grams"))
    in_set = Window.partitionBy("key").orderBy("gram").rowsBetween(-REMEMBERED, -1)
    return listed.select("gram", "key").join(chosen, "gram").withColumn("before", F.collect_list("gram").over(in_set))


def mixed_lists(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """The index lists that hold sets of several components, with each set's component and the list's most common one."""
    rooted = shared.join(joined, shared.key == joined.node, "left")
    rooted = rooted.select("gram", "before", "class", *SET, F.coalesce("root", "key").alias("root"))
    several = rooted.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.mode("root").alias("most"))
    return staged(rooted.join(several.where("low <> high").select("gram", "most"), "gram"))


def pairs_with_members(lists: DataFrame, percent: int) -> DataFrame:
    """Each set outside its lists' most common components with the nearest few of some members per list and size class."""
    picked = F.min_by(F.struct(*SET), F.xxhash64("gram", "key")).alias("member")
    share = F.pmod(F.xxhash64("key"), F.lit(MEMBERS))
    members = lists.where("root = most").groupBy("gram", "class", share).agg(picked)
    members = members.select("gram", "class", *(F.col(f"member.{c}").alias(f"x_{c}") for c in SET))
    outside = lists.where("root <> most").select("gram", "class", *(F.col(c).alias(f"y_{c}") for c in SET))
    near = outside.join(members, ["gram", "class"]).where(_sketches_match(percent))
    near = near.select(F.col("x_key").alias("a"), F.col("y_key").alias("b"), _bits_apart().alias("apart")).distinct()
    ordered = near.withColumn("place", F.row_number().over(Window.partitionBy("b").orderBy("apart", "a")))
    few = ordered.where(F.col("place") <= PARTNERS)
    return staged(few.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def with_shared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of set keys with both sizes and the number `met` of first n-grams that the two sets share."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    held = staged(sets.select("key", "size", "first").join(needed, "key", "left_semi"))
    x, y = (
        held.select(F.col("key").alias(k), F.col("size").alias(f"{c}_size"), F.col("first").alias(f"{c}_first"))
        for k, c in ("ax", "by")
    )
    met = F.size(F.array_intersect("x_first", "y_first")).alias("met")
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x_size", "y_size", met)


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: its number of n-grams, and the smallest id that links lead to."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sets = staged(document_sets(docs, words, percent, common_grams(docs, words)))
    one_each = sets.where("key is not null").select(*SET, "first").dropDuplicates(["key"])
    size_class = F.floor(F.log(F.col("size")) / F.log(F.lit(100 / percent)))
    shared = staged(different_lists(one_each).join(one_each.select(*SET, size_class.alias("class")), "key"))

    # Sets of about one size under one n-gram: the smallest stands for the rest.
    heads = shared.groupBy("gram", "class").agg(F.min(F.struct("size", "key", *SKETCH)).alias("head"))
    heads = heads.select("gram", "class", *(F.col(f"head.{c}").alias(f"x_{c}") for c in SET))
    members = shared.select("gram", "class", "grams", *(F.col(c).alias(f"y_{c}") for c in SET))
    stars = members.join(heads, ["gram", "class"]).where("x_key <> y_key").where(_sketches_match(percent))
    met = stars.groupBy(F.col("x_key").alias("a"), F.col("y_key").alias("b")).agg(
        F.sum("grams").alias("met"), F.first("y_size").alias("size")
    )
    likely = met.where(F.col("met") * 400 >= (100 - percent) * F.col("size"))
    tried = staged(likely.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = verified(tried, sets, docs, words, percent)
    joined = staged(connected(links))

    lists = mixed_lists(shared, joined)
    nearest = pairs_with_members(lists, percent).join(tried, ["a", "b"], "left_anti")
    links = links.union(verified(nearest, sets, docs, words, percent))
    joined = staged(connected(links))
    tried = tried.union(nearest)

    # Every other pair that could match. Each has an end outside its list's largest component.
    # Sets that share one of the lists before this one have met there.
    lists = mixed_lists(lists.drop("root", "most"), joined)
    x = lists.where("root <> most").select("gram", *(F.col(c).alias(f"x_{c}") for c in (*SET, "root", "before")))
    y = lists.select("gram", "most", *(F.col(c).alias(f"y_{c}") for c in (*SET, "root", "before")))
    across = x.join(y, "gram").where("x_root <> y_root and (y_root = most or x_key < y_key)").where(
        _sizes_match(percent) & ~F.arrays_overlap("x_before", "y_before") & _sketches_match(percent)
    )
    pairs = across.select(F.least("x_key", "y_key").alias("a"), F.greatest("x_key", "y_key").alias("b")).distinct()
    untried = staged(pairs.join(tried, ["a", "b"], "left_anti"))
    open_pairs = staged(with_shared(untried, one_each).where(_can_overlap(percent)).select("a", "b", "met"))

    # Likeliest pairs first, a few for each set: the links they give settle most of the others.
    partners = PARTNERS
    while not open_pairs.isEmpty():
        likeliest = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("met"), "a"))
        ordered = open_pairs.withColumn("place", likeliest)
        chosen = staged(ordered.where(F.col("place") <= partners).select("a", "b"))
        links = links.union(verified(chosen, sets, docs, words, percent))
        joined = staged(connected(links))
        roots = [joined.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"]
        left = open_pairs.join(chosen, ["a", "b"], "left_anti").join(roots[0], "a", "left").join(roots[1], "b", "left")
        apart = F.coalesce("a_root", "a") != F.coalesce("b_root", "b")
        open_pairs = staged(left.where(apart).select("a", "b", "met"))
        partners *= 64

    placed = sets.join(joined, sets.key == joined.node, "left").select("doc_id", "size", F.coalesce("root", "key").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component, the one with the smallest id, with all its columns.

    Each row is judged by its own text, also where rows share an id or have none. A row
    without an id is kept only if its whole component has none.
    """
    number = "_row_number"
    rows = staged(docs.withColumn(number, F.monotonically_increasing_id()))
    groups = similar_documents(rows, number, text_col).select(F.col("doc_id").alias(number), "component_id")
    smallest = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), number)).alias("row")
    kept = groups.join(rows.select(number, id_col), number).groupBy("component_id").agg(smallest)
    return rows.join(kept.select(f"row.{number}"), number, "left_semi").select(*docs.columns)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-copy component of every document of the `documents` table."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
