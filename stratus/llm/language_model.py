"""Score texts by their probability under a subword model that sums over all segmentations.

The pieces are the byte strings of an existing tokenizer's vocabulary. A word, with
the space before it, can be cut into pieces in many ways; each way has the product
of its pieces' probabilities, and a forward recursion in log space adds up all of
them. Every word of the training texts is also a piece of its own, which adds one more
way. A text's probability is the product over its words and one end mark.

Piece probabilities are learned by expectation maximisation over the different words
of the training texts, each pass one distributed job. Every word counts once there,
because pieces have to spell mostly new and rare words.

For comparison, each text also gets its score under add-one smoothed word
frequencies. Both scores need the counts of all training words. Those of the most
frequent words, up to a fixed number, go to every task; all other words are looked up
by a join, so no word is left out.

A-Z counts as a-z. A null or empty text is just the end mark. Repeated rows are
counted and scored like any others. With no training text, pieces are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.byte_pairs import Vocabulary, default_tokenizer
from stratus.llm.staging import staged
from stratus.llm.text_blocks import LOWER, SPACE, SpanHasher, TextBlock, span_hashes, spread, text_blocks

LONGEST_PIECE = 16
SHORT_WORD = 16
HASH_BITS = 20
PASSES = 2
SMOOTHING = 0.1
FREQUENT_WORDS = 300_000
HELD_WORDS = 1_000_000
REMEMBERED_WORDS = 600_000


def log_sum(x: np.ndarray) -> np.ndarray:
    """log(sum(exp(x))) of each row; minus infinity where a row has nothing else."""
    top = x.max(axis=1)
    safe = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return safe + np.log(np.exp(x - safe[:, None]).sum(axis=1))


@dataclass
class PieceModel:
    """Pieces by sorted hash with their natural log probabilities; `log_p` ends with minus infinity for "no piece"."""

    hashes: np.ndarray
    log_p: np.ndarray

    @classmethod
    def untrained(cls, vocabulary: Vocabulary) -> PieceModel:
        data, starts = vocabulary.token_bytes, vocabulary.token_starts
        sizes = np.diff(starts)
        inner_space = np.append(0, np.cumsum(SPACE[data]))
        later = inner_space[starts[1:]] - inner_space[np.minimum(starts[:-1] + 1, starts[1:])]
        usable = (sizes > 0) & (sizes <= LONGEST_PIECE) & (later == 0)
        hashes = np.unique(span_hashes(data, starts[:-1][usable], starts[1:][usable]))
        return cls(hashes, np.append(np.full(len(hashes), -np.log(len(hashes))), -np.inf))

    def learned(self, expected: np.ndarray) -> PieceModel:
        """The model that fits the expected number of each piece."""
        counts = expected + SMOOTHING
        return PieceModel(self.hashes, np.append(np.log(counts / counts.sum()), -np.inf))

    def pieces(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Row k holds, for each position, the piece of k + 1 bytes that starts there, or -1."""
        hasher, at = SpanHasher(data), np.arange(len(data))
        room = np.repeat(np.cumsum(lengths), lengths) - at
        found = np.full((LONGEST_PIECE, len(data)), -1, np.int32)
        # Most spans are no pieces, and a look at some bits of their hashes rules most of these out.
        mask = self.hashes.dtype.type((1 << HASH_BITS) - 1)
        possible = np.zeros(1 << HASH_BITS, bool)
        possible[self.hashes & mask] = True
        for size in range(1, LONGEST_PIECE + 1):
            at = at[room[at] >= size]
            keys = hasher(at, at + size)
            some = np.flatnonzero(possible[keys & mask])
            keys = keys[some]
            near = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
            found[size - 1, at[some]] = np.where(self.hashes[near] == keys, near, -1)
        return found

    def word_scores(self, data: np.ndarray, lengths: np.ndarray, counts: np.ndarray | None = None):
        """The log probability of each word, and with `counts` the expected number of each piece.

        The words lie one after the other in `data`, each with its leading space.
        Words of similar length go through the recursion together. Short ones, whose
        probabilities can't underflow, do so without logarithms, which takes less time.
        """
        scores, expected = np.zeros(len(lengths)), np.zeros(len(self.hashes) + 1)
        begins, pieces = np.cumsum(lengths) - lengths, self.pieces(data, lengths)
        steps = np.arange(1, LONGEST_PIECE + 1)
        classes = np.maximum(4, np.ceil(np.log2(np.maximum(lengths, 1))).astype(int))
        for one in np.unique(classes).tolist():
            own = np.flatnonzero(classes == one)
            own = own[np.argsort(-lengths[own], kind="stable")]
            size, start = lengths[own], begins[own]
            reach = np.searchsorted(-size, -np.arange(size[0] + 1), side="right")  # words at least so long
            if size[0] <= SHORT_WORD:
                scores[own] = self.short_scores(pieces, start, size, reach, None if counts is None else counts[own], expected)
                continue
            ahead = np.full((len(own), size[0] + 1), -np.inf)
            ahead[:, 0] = 0
            for t in range(1, size[0] + 1):
                n, back = reach[t], steps[: min(t, LONGEST_PIECE)]
                piece = pieces[back - 1, start[:n, None] + (t - back)]
                ahead[:n, t] = log_sum(ahead[:n, t - back] + self.log_p[piece])
            scores[own] = ahead[np.arange(len(own)), size]
            if counts is None:
                continue
            behind = np.full((len(own), size[0] + 1 + LONGEST_PIECE), -np.inf)
            behind[np.arange(len(own)), size] = 0
            for t in range(size[0] - 1, -1, -1):
                n = reach[t + 1]
                piece = pieces[:, start[:n] + t].T
                paths = self.log_p[piece] + behind[:n, t + steps]
                behind[:n, t] = log_sum(paths)
                share = np.exp(paths + (ahead[:n, t] - scores[own[:n]])[:, None]) * counts[own[:n], None]
                expected += np.bincount(piece.ravel() % len(expected), share.ravel(), len(expected))
        return scores, expected[:-1]

    def short_scores(
        self, pieces: np.ndarray, start: np.ndarray, size: np.ndarray, reach: np.ndarray, counts: np.ndarray | None, expected: np.ndarray
    ) -> np.ndarray:
        """The log probabilities of short words, longest first; with `counts`, adds to the expected number of each piece."""
        p, steps, rows = np.exp(self.log_p), np.arange(1, LONGEST_PIECE + 1), np.arange(len(size))
        ahead = np.zeros((len(size), size[0] + 1))
        ahead[:, 0] = 1
        for t in range(1, size[0] + 1):
            n, back = reach[t], steps[: min(t, LONGEST_PIECE)]
            piece = pieces[back - 1, start[:n, None] + (t - back)]
            ahead[:n, t] = (ahead[:n, t - back] * p[piece]).sum(axis=1)
        total = ahead[rows, size]
        if counts is not None:
            behind = np.zeros((len(size), size[0] + 1 + LONGEST_PIECE))
            behind[rows, size] = 1
            weight = np.divide(counts, total, out=np.zeros(len(size)), where=total > 0)
            for t in range(size[0] - 1, -1, -1):
                n = reach[t + 1]
                piece = pieces[:, start[:n] + t].T
                paths = p[piece] * behind[:n, t + steps]
                behind[:n, t] = paths.sum(axis=1)
                share = paths * (ahead[:n, t] * weight[:n])[:, None]
                expected += np.bincount(piece.ravel() % len(expected), share.ravel(), len(expected))
        with np.errstate(divide="ignore"):
            return np.log(total)


def spaced_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words one after the other, each with a space before it, and their lengths."""
    lengths = ends - starts + 1
    out = data[np.maximum(spread(starts - 1, lengths), 0)]
    out[np.cumsum(lengths) - lengths] = ord(" ")
    return out, lengths


def word_counts(texts: DataFrame) -> DataFrame:
    """Each different word of the column `text` and how often it occurs."""

    def merged(parts: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(parts).combine_chunks()
        hashes, counts = table["hash"].to_numpy(), table["n"].to_numpy()
        order = np.argsort(hashes)
        first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
        found = table.take(pa.array(order[first]))
        return found.set_column(1, "n", pa.array(np.add.reduceat(counts[order], first)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for batch in batches:
            for block in text_blocks(batch["text"]):
                block = block.lowered()
                starts, ends = block.word_spans
                if not len(starts):
                    continue
                hashes, first, counts = np.unique(block.word_hashes.view(np.int64), return_index=True, return_counts=True)
                sizes = (ends - starts)[first]
                bytes_ = pa.py_buffer(block.data[spread(starts[first], sizes)])
                offsets = pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32))
                words = pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, bytes_])
                parts.append(pa.table({"hash": hashes, "n": counts, "word": words}))
                if sum(map(len, parts)) > HELD_WORDS:
                    parts = [merged(parts)]
                    if len(parts[0]) > HELD_WORDS // 2:
                        yield from parts.pop().to_batches()
        if parts:
            yield from merged(parts).to_batches()

    found = texts.select("text").mapInArrow(count, "hash bigint, n bigint, word binary")
    return found.groupBy("hash").agg(F.sum("n").alias("n"), F.first("word").alias("word"))


def expected_pieces(words: DataFrame, model: PieceModel) -> np.ndarray:
    """How often each piece occurs in the different words, over all segmentations by their probability."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(model.hashes))
        for batch in batches:
            for block in text_blocks(batch["word"].cast(pa.large_binary()).view(pa.large_string())):
                data, lengths = spaced_words(block.data, block.offsets[:-1], block.offsets[1:])
                total += model.word_scores(data, lengths, np.ones(len(block)))[1]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "n"])

    sums = words.select("word").mapInArrow(expect, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    found = sums.toArrow()  # at most one row per vocabulary piece
    out = np.zeros(len(model.hashes))
    out[found["piece"].to_numpy()] = found["n"].to_numpy()
    return out


def frequent_words(words: DataFrame, most: int = FREQUENT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of all words at least as frequent as some count, at most `most`.

    Counts from 16,384 on are told apart by their highest bit only, which bounds the number of size classes.
    """
    size = F.expr("if(n < 16384, n, shiftleft(1L, length(bin(n)) - 1))")
    sizes = sorted(((r["n"], r["count"]) for r in words.groupBy(size.alias("n")).count().collect()), reverse=True)
    least, total = None, 0
    for n, count in sizes:
        total += count
        if total > most:
            break
        least = n
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = words.where(F.col("n") >= least).select("hash", "n").toArrow()
    order = np.argsort(found["hash"].to_numpy())
    return found["hash"].to_numpy()[order], found["n"].to_numpy()[order]


class WordScorer:
    """Log probabilities of words by hash; a bounded number of them is remembered."""

    def __init__(self, model: PieceModel):
        self.model, self.hashes, self.scores = model, np.zeros(0, np.int64), np.zeros(0)

    def __call__(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Scores for sorted hashes, whose words stand at the given spans."""
        if len(self.hashes) > REMEMBERED_WORDS:
            self.__init__(self.model)
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, [0])[at] != hashes
        new |= at == len(self.hashes)
        if new.any():
            scores = self.model.word_scores(*spaced_words(data, starts[new], ends[new]))[0]
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.scores = np.insert(self.scores, at[new], scores)
        return self.scores[np.searchsorted(self.hashes, hashes)]


def scored(docs: DataFrame, training: Column, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: token counts and both base-10 log scores, learned from rows where `training` holds."""
    learn = docs.where(training).select(F.col(text_col).alias("text"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    words = staged(word_counts(learn))
    texts = learn.count()
    distinct, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, distinct = tokens + texts, distinct + (texts > 0)
    model = PieceModel.untrained(Vocabulary.load(tokenizer or default_tokenizer()))
    for _ in range(PASSES if texts else 0):
        model = model.learned(expected_pieces(words, model))
    frequent, counts = frequent_words(words)
    unseen = -np.log10(tokens + distinct + 1)
    # Each different word was new once, so that is how likely the next one is spelled from pieces.
    draws = tokens + distinct + 2
    log_whole = np.log(np.maximum(counts, 1) / draws)
    log_spelled = np.log((distinct + 1) / draws)
    log_end = np.log((texts + 1) / draws)

    names = ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare", "times", "spelled"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, row = WordScorer(model), TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in text_blocks(batch["text"]):
                found = block_scores(block.lowered(), scorer, frequent, counts, log_whole, log_spelled)
                n, known, base, total, rare, times, spelled = found
                size = len(block)
                columns = [
                    pa.array(np.arange(row, row + size)),
                    batch["doc_id"].slice(block.first, size),
                    pa.array(n + 1),
                    pa.array(known + (texts > 0)),
                    pa.array(base + np.log10(texts + 1) + (n + 1) * unseen),
                    pa.array((total + log_end) / np.log(10)),
                    rare,
                    times,
                    spelled,
                ]
                row += size
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = staged(
        rows.mapInArrow(
            score,
            f"row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, base double, score double, "
            "rare array<bigint>, times array<bigint>, spelled array<double>",
        )
    )
    looked_up = found.select("row", F.explode(F.arrays_zip("rare", "times", "spelled")).alias("w")).select("row", "w.*")
    seen = words.select(F.col("hash").alias("rare"), "n")
    whole = F.log(F.col("n") / F.lit(float(draws)))
    both_ways = F.greatest(whole, "spelled") + F.log1p(F.exp(-F.abs(whole - F.col("spelled"))))
    more = looked_up.join(seen, "rare", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_base"),
        F.sum(F.col("times") * F.when(F.col("n").isNull(), F.col("spelled")).otherwise(both_ways)).alias("more_score"),
    )
    return found.join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0)) / F.lit(float(np.log(10)))).alias("score"),
    )


def block_scores(
    block: TextBlock, scorer: WordScorer, frequent: np.ndarray, counts: np.ndarray, log_whole: np.ndarray, log_spelled: float
):
    """Per text: words, frequent words, their summed log10 counts and log probabilities.

    Then all other words, with their numbers and the log probabilities of spelling them.
    """
    size, text = len(block), block.word_text
    starts, ends = block.word_spans
    hashes, first, codes = np.unique(block.word_hashes.view(np.int64), return_index=True, return_inverse=True)
    at = np.searchsorted(frequent, hashes)
    count = np.where(np.append(frequent, 0)[at] == hashes, np.append(counts, 0)[at], 0)
    whole = np.where(count > 0, np.append(log_whole, 0)[at], -np.inf)
    spelled = log_spelled + scorer(hashes, block.data, starts[first], ends[first])
    scores = np.logaddexp(whole, spelled)
    count = count[codes]
    known, rare = count > 0, np.flatnonzero(count == 0)
    pairs, times = np.unique(text[rare] * len(hashes) + codes[rare], return_counts=True)
    bounds = pa.array(np.searchsorted(pairs, np.arange(size + 1) * max(len(hashes), 1)), pa.int32())
    others = pairs % max(len(hashes), 1)
    return (
        np.diff(block.word_bounds),
        np.bincount(text[known], minlength=size),
        np.bincount(text, np.log10(count + 1), size),
        np.bincount(text[known], scores[codes[known]], size),
        pa.ListArray.from_arrays(bounds, pa.array(hashes[others])),
        pa.ListArray.from_arrays(bounds, pa.array(times)),
        pa.ListArray.from_arrays(bounds, pa.array(spelled[others])),
    )


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed seventh of the ids that the model doesn't learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both scores of every document of `documents`, with the model learned from those not held out."""
    found = scored(spark.read.parquet(f"{source_dir}/documents.parquet"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), *found.columns[1:])
