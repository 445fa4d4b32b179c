"""Rank documents by the words they share with given items, rarest words first.

A first pass turns every text into its counted terms and gathers the corpus
statistics. Documents are then searched where they lie, some thousands at a time.
An item's terms are taken from the rarest to the most common. Each gives its
documents an accumulator, until the terms still to come can't lift a new document
to the k-th best partial score. From then on, accumulators are only brought up to
date, so the common terms' long lists never make new ones. The best of each
group of documents compete for the item's final ranks. Results are exact.

Terms are runs of digits, letters and all non-ASCII characters; only A-Z is
lower-cased. Null and empty texts have no terms and are neither found nor counted.
Items that share an id count as one item with all their terms, and an item without
terms finds nothing. Repeated documents are ranked as often as they are stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.staging import staged
from stratus.llm.text_blocks import LOWER, TextBlock, text_blocks

BEST = 10
WANTED_BITS = 1 << 20
SEARCHED_TERMS = 2_000_000  # item terms that are sent to the tasks of one search; more items take more searches
GROUP_DOCS, GROUP_TERMS = 1 << 16, 1 << 22

IN_TERM = np.zeros(256, bool)
IN_TERM[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


class TermBlock(TextBlock):
    """Texts whose words are terms."""

    @cached_property
    def solid(self) -> np.ndarray:
        return IN_TERM[self.data]


def term_counts(texts: DataFrame, id_col: str, text_col: str, wanted: np.ndarray | None = None) -> DataFrame:
    """One row per text: its number of terms, and its different terms with their counts.

    `wanted` marks by hash which terms to list; `length` counts all of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                block = TermBlock(block.first, LOWER[block.data], block.offsets)
                terms, text = block.word_hashes, block.word_text
                if wanted is not None:
                    listed = wanted[terms & np.uint64(WANTED_BITS - 1)]
                    terms, text = terms[listed], text[listed]
                order = np.lexsort((terms, text))
                terms, text = terms[order], text[order]
                new = np.ones(len(terms), bool)
                new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                ends = pa.array(np.searchsorted(text[first], np.arange(len(block) + 1)), pa.int32())
                columns = [
                    batch["id"].slice(block.first, len(block)),
                    pa.array(np.diff(block.word_bounds), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(terms[first].view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(np.diff(np.append(first, len(terms))), pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "length", "terms", "counts"])

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, length bigint, terms array<bigint>, counts array<bigint>")


class Postings:
    """The listed terms of some documents, by term."""

    def __init__(self, docs: pa.Table, known: np.ndarray, documents: int, total_length: int):
        docs = docs.combine_chunks()
        self.ids = docs["id"].combine_chunks() if docs.num_rows else docs["id"]
        self.place = np.empty(len(self.ids), np.int64)
        self.place[pc.sort_indices(self.ids).to_numpy()] = np.arange(len(self.ids))
        sizes = pc.list_value_length(docs["terms"]).to_numpy()
        doc = np.repeat(np.arange(len(sizes)), sizes)
        terms, counts = (pc.list_flatten(docs[c]).to_numpy() for c in ("terms", "counts"))
        code = np.searchsorted(known, terms)
        found = np.flatnonzero(known[np.minimum(code, len(known) - 1)] == terms)
        found = found[np.argsort(code[found], kind="stable")]
        self.doc, counts = doc[found], counts[found]
        longer = 100 - 90 + 90 * docs["length"].to_numpy() * documents // total_length
        self.value = 1_000_000_000 * counts // (1000 * counts + 8 * longer[self.doc])
        self.bounds = np.searchsorted(code[found], np.arange(len(known) + 1))
        self.most = np.zeros(len(known), np.int64)
        held = np.flatnonzero(np.diff(self.bounds))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.value, self.bounds[held])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The `k` best documents for terms given from the rarest on, and their scores."""
        held = (self.most[terms] > 0) & (weights > 0)
        terms, weights = terms[held], weights[held]
        to_come = np.append(np.cumsum((weights * self.most[terms])[::-1])[::-1], 0)[1:]
        scores = np.zeros(len(self.ids), np.int64)
        survivors = None
        for term, weight, rest in zip(terms.tolist(), weights.tolist(), to_come.tolist()):
            own = slice(self.bounds[term], self.bounds[term + 1])
            docs, gains = self.doc[own], weight * self.value[own]
            if survivors is None:
                scores[docs] += gains
                if len(scores) > k and rest < scores.max():
                    least = np.partition(scores, -k)[-k]
                    if rest < least:
                        survivors = np.flatnonzero(scores + rest >= least)
            else:
                at = np.minimum(np.searchsorted(docs, survivors), len(docs) - 1)
                hit = docs[at] == survivors
                scores[survivors[hit]] += gains[at[hit]]
        found = np.flatnonzero(scores) if survivors is None else survivors
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        found = found[np.lexsort((self.place[found], -scores[found]))][:k]
        return found, scores[found]


def grouped_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches' documents, as many at a time as fit the bounds on documents and terms."""
    held: list[pa.RecordBatch] = []
    docs = terms = 0
    for batch in batches:
        held.append(batch)
        docs, terms = docs + len(batch), terms + len(pc.list_flatten(batch["terms"]))
        if docs >= GROUP_DOCS or terms >= GROUP_TERMS:
            yield pa.Table.from_batches(held)
            held, docs, terms = [], 0, 0
    if docs:
        yield pa.Table.from_batches(held)


def searched(counted: DataFrame, items: pa.Table, documents: int, total_length: int, k: int) -> DataFrame:
    """The best documents of each group of documents for `items`, rows of (item, term, weight) from the rarest term on."""
    known, code = np.unique(items["term"].to_numpy(), return_inverse=True)
    names = items["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    item, weights = names.indices.to_numpy(), items["weight"].to_numpy()
    order = np.argsort(item, kind="stable")
    ends = np.searchsorted(item[order], np.arange(len(names.dictionary) + 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in grouped_docs(batches) if len(known) else ():
            postings = Postings(docs, known, documents, total_length)
            found = []
            for start, end in zip(ends, ends[1:]):
                own = order[start:end]
                found.append(postings.best(code[own], weights[own], k))
            sizes = [len(rows) for rows, _ in found]
            rows, scores = (np.concatenate(x).astype(np.int64) for x in zip(*found))
            asked = names.dictionary.take(pa.array(np.repeat(np.arange(len(found)), sizes)))
            yield pa.RecordBatch.from_arrays([asked, postings.ids.take(pa.array(rows)), pa.array(scores)], ["item", "id", "score"])

    kind = counted.schema["id"].dataType.simpleString()
    item_kind = {"int64": "bigint", "int32": "int"}.get(str(names.dictionary.type), "string")
    return counted.mapInArrow(search, f"item {item_kind}, id {kind}, score bigint")


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = BEST,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Each item's `k` best documents with a score above 0, best first; ties go to the smaller document id."""
    asked = staged(term_counts(items, item_col, item_text_col).select(F.col("id").alias("item"), F.explode("terms").alias("term")).distinct())
    slots = asked.select(F.expr(f"term & {WANTED_BITS - 1}").alias("slot")).distinct().toArrow()["slot"].to_numpy()
    wanted = np.zeros(WANTED_BITS, bool)
    wanted[slots] = True

    counted = staged(term_counts(docs, id_col, text_col, wanted).where("length > 0"))
    documents, total_length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held_by = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs"))
    rarity = F.lit(2.0 * documents + 2) / (2 * F.col("docs") + 1)
    weighted = staged(asked.join(held_by, "term").select("item", "term", "docs", F.floor(1000 * F.log(rarity)).alias("weight")))

    searches = max(1, math.ceil(weighted.count() / SEARCHED_TERMS))
    found = []
    for turn in range(searches):
        own = weighted.where(F.pmod(F.xxhash64("item"), F.lit(searches)) == turn).toArrow()
        own = own.sort_by([("docs", "ascending"), ("term", "ascending")])
        found.append(searched(counted, own, documents, total_length, k))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that share most with each item of the `benchmark` table."""
    docs, items = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_documents(docs, items)
