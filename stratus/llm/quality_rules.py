"""Reject low-quality documents by a short-circuit cascade of cheap text rules.

Each rule marks the texts it rejects. A small sample shows what a rule costs and
how much it rejects; rules then run by rejection per cost, and a text that one
rule rejects doesn't reach the next. The order never changes a verdict, since a
text is kept only if no rule rejects it.

Two base rules always count: fewer than 50 words, and more than half of the
words in repeated three-word windows. A null or empty text has no words and is
rejected. Repeated rows are judged alike, and other columns are left alone.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text_blocks import TextBlock, mixed, span_hashes, text_blocks, window_hashes

SYMBOL = np.zeros(256, bool)
SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
NEWLINE = ord("\n")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SAMPLE_ROWS, SAMPLE_CHARS = 400, 20_000


class TextMeasures:
    """Per-text counts of one block, each computed when a rule first asks for it."""

    def __init__(self, block: TextBlock):
        self.block = block

    @cached_property
    def words(self) -> np.ndarray:
        return np.diff(self.block.word_bounds)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: each has one byte that doesn't continue another."""
        return self.block.count(self.block.solid & ((self.block.data & 0xC0) != 0x80))

    @cached_property
    def symbols(self) -> np.ndarray:
        return self.block.count(SYMBOL[self.block.data])

    @cached_property
    def capitals(self) -> np.ndarray:
        return self.block.count((self.block.data >= ord("A")) & (self.block.data <= ord("Z")))

    @cached_property
    def small_letters(self) -> np.ndarray:
        return self.block.count((self.block.data >= ord("a")) & (self.block.data <= ord("z")))

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word, and those among them that equal an earlier line of the text."""
        block, size = self.block, len(self.block.data)
        if not size:
            return np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
        breaks = np.flatnonzero(block.data == NEWLINE)
        filled = block.offsets[:-1] < block.offsets[1:]
        starts = np.union1d(block.offsets[:-1][filled], breaks + 1)
        starts = starts[starts < size]
        ends = np.append(starts[1:], size)
        ends = ends - (block.data[ends - 1] == NEWLINE)
        first = np.searchsorted(block.word_spans[0], starts)
        some = np.append(first[1:], len(block.word_spans[0])) > first
        starts, ends = starts[some], ends[some]
        text = np.searchsorted(block.offsets, starts, side="right") - 1
        keys = mixed(span_hashes(block.data, starts, ends) + text.astype(np.uint64))
        _, kept = np.unique(keys, return_index=True)
        total = np.bincount(text, minlength=len(block))
        return total, total - np.bincount(text[kept], minlength=len(block))

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """Words inside a three-word window that the text holds at least twice."""
        block, same = self.block, self.block.within(3)
        keys = window_hashes(block.word_hashes, 3)[same]
        at = np.flatnonzero(same)
        keys = mixed(keys + block.word_text[at].astype(np.uint64))
        order = np.argsort(keys)
        ranked = keys[order]
        twin = np.zeros(len(keys) + 1, bool)
        twin[1:-1] = ranked[1:] == ranked[:-1]
        at = at[order[twin[:-1] | twin[1:]]]
        inside = np.zeros(len(block.word_text), bool)
        for k in range(3):
            inside[at + k] = True
        return np.bincount(block.word_text[inside], minlength=len(block))


@dataclass(frozen=True)
class Rule:
    """`rejects` takes a block's measures and marks the texts that fail."""

    name: str
    rejects: Callable[[TextMeasures], np.ndarray]


def _too_short(m: TextMeasures) -> np.ndarray:
    return m.words < MIN_WORDS


def _repeated_phrases(m: TextMeasures) -> np.ndarray:
    return 100 * m.repeated_words > MAX_REPEATED_PERCENT * m.words


def _symbol_noise(m: TextMeasures) -> np.ndarray:
    return 100 * m.symbols > 20 * m.words


def _shouting(m: TextMeasures) -> np.ndarray:
    return 100 * m.capitals > 40 * (m.capitals + m.small_letters)


def _repeated_lines(m: TextMeasures) -> np.ndarray:
    total, copies = m.lines
    return 100 * copies > 50 * total


BASE_RULES = (Rule("too_short", _too_short), Rule("repeated_phrases", _repeated_phrases))
RULES = (
    *BASE_RULES,
    Rule("symbol_noise", _symbol_noise),
    Rule("shouting", _shouting),
    Rule("repeated_lines", _repeated_lines),
)


def cascade_order(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules by falling rejection per second on a few hundred texts of bounded length."""
    text = F.col(text_col)
    rows = docs.where(F.length(text) <= SAMPLE_CHARS).select(text.alias("text")).take(SAMPLE_ROWS)
    blocks = list(text_blocks(pa.array([r.text for r in rows], pa.string())))

    def gain(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sum(int(rule.rejects(TextMeasures(TextBlock(b.first, b.data, b.offsets))).sum()) for b in blocks)
        return rejected / (time.perf_counter() - began + 1e-9)

    return sorted(rules, key=gain, reverse=True)


def survivors(measures: TextMeasures, rules: Sequence[Rule]) -> np.ndarray:
    """The positions of the texts that pass every rule.

    Once less than half of a block's bytes are left, the rest is packed into a
    smaller block, so later rules work on survivors only. Until then sharing
    the counts already made is cheaper.
    """
    block = measures.block
    at, alive = np.arange(len(block)), np.ones(len(block), bool)
    for rule in rules:
        alive &= ~rule.rejects(measures)
        sizes = np.diff(block.offsets)
        left = int(sizes[alive].sum())
        if 2 * left < len(block.data):
            data, offsets = block.data[np.repeat(alive, sizes)], np.append(0, np.cumsum(sizes[alive]))
            block = TextBlock(0, data, offsets)
            at, alive, measures = at[alive], np.ones(int(alive.sum()), bool), TextMeasures(block)
    return at[alive]


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its counts, whether a base rule fails it, and whether it is kept."""
    order = [r for r in cascade_order(docs, text_col, rules) if r not in BASE_RULES]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                m = TextMeasures(block)
                failed = _too_short(m) | _repeated_phrases(m)
                kept = np.zeros(len(block), bool)
                kept[survivors(m, order)] = True
                values = (m.words, m.word_chars, m.symbols, m.lines[1], m.repeated_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first, len(block)),
                        *(pa.array(v, pa.int64()) for v in values),
                        pa.array(failed),
                        pa.array(kept & ~failed),
                    ],
                    ["doc_id", *counts, "base_failed", "kept"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} bigint" for c in counts)
    return rows.mapInArrow(judge, f"doc_id {kind}, {columns}, base_failed boolean, kept boolean")


def passing(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that every rule lets through, with all their columns."""
    order = cascade_order(docs, text_col, rules)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b.first + survivors(TextMeasures(b), order) for b in text_blocks(batch.column(at))]
            if found:
                yield batch.take(pa.array(np.concatenate(found), pa.int64()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document of the `documents` table."""
    return judged(spark.read.parquet(f"{source_dir}/documents.parquet"))
