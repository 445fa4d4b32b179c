"""Encode texts to byte-pair token ids, many words at once, and decode them again.

Texts are cut into words by character class, and each different word of a block is
encoded once. The symbols of all new words lie in one flat array. In each round,
binary search over the sorted merge pairs ranks every neighbouring pair, every word
merges its lowest-ranked pair wherever it occurs, and finished words drop out.
Encoded words are remembered up to a fixed number.

The vocabulary comes from a byte-level tokenizer file in the JSON form of the
`tokenizers` library. The ids equal that library's with `add_special_tokens=False`;
a special token's string in a text gives that token's id. A null or empty text has
no ids. Repeated rows are encoded alike. Which characters are letters or numbers is
asked of that library too, since Unicode tables differ by version.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from stratus.llm.text_blocks import TextBlock, span_hashes, spread, text_blocks

TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_WORDS = 600_000
NO_RANK = np.iinfo(np.int64).max
LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
_remembered: dict[str, dict[str, np.ndarray]] = {}  # a worker's encoded words, by vocabulary
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@cache
def character_classes() -> np.ndarray:
    """The class of each code point."""
    valid = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        runs = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(valid)
        classes[[ord(c) for run, _ in runs for c in run]] = kind
    return classes


@cache
def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Merge pairs sorted by key, with their ranks and results, and the bytes of each token."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    token_bytes: np.ndarray
    token_starts: np.ndarray
    special: dict[bytes, int]
    classes: np.ndarray
    name: str

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        ids, of = spec["model"]["vocab"], byte_characters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(of[c] for c in t) for t, i in ids.items() if t.encode() not in special}
        tokens |= {i: t for t, i in special.items()}
        texts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        return cls(
            byte_ids=np.array([ids[c] for c, _ in sorted(of.items(), key=lambda x: x[1])], np.int64),
            pairs=keys[order],
            ranks=order.astype(np.int64),
            merged=np.array([ids[a + b] for a, b in merges], np.int64)[order],
            token_bytes=np.frombuffer(b"".join(texts), np.uint8),
            token_starts=np.append(0, np.cumsum([len(t) for t in texts])),
            special=special,
            classes=character_classes(),
            name=hashlib.sha256(keys.tobytes()).hexdigest(),
        )

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's rank (NO_RANK if it never merges) and merged symbol."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return np.where(found, self.ranks[at], NO_RANK), self.merged[at]

    def merge_words(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that lie one after the other in `data`, and how many each word has."""
        symbols, word = self.byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        rank, result = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], result[inner] = self.look_up(symbols[inner], symbols[inner + 1])
        done_ids, done_words = [], []
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            ended = lowest == NO_RANK
            if ended.any():
                done_ids.append(symbols[ended])
                done_words.append(word[ended])
                symbols, word, rank, result, lowest = (x[~ended] for x in (symbols, word, rank, result, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == lowest)
            run = np.append(True, np.diff(at) != 1)
            begin = np.maximum.accumulate(np.where(run, at, 0))
            at = at[(at - begin) % 2 == 0]  # of overlapping pairs like "aaa", the left one merges
            symbols[at] = result[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))
            symbols, word, rank, result = (x[stay] for x in (symbols, word, rank, result))
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            changed[at[at > 0] - 1] = True
            near = np.flatnonzero(changed)
            rank[near] = NO_RANK
            near = near[near + 1 < len(word)]
            near = near[word[near] == word[near + 1]]
            rank[near], result[near] = self.look_up(symbols[near], symbols[near + 1])
        if not done_ids:
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        ids, words = np.concatenate(done_ids), np.concatenate(done_words)
        return ids[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))

    def special_spans(self, block: TextBlock) -> np.ndarray:
        """Start, end and id of each special token's string, in order; none reaches over the end of a text."""
        longest_first = sorted(self.special, key=len, reverse=True)
        pattern, data = re.compile(b"|".join(map(re.escape, longest_first))), block.data.tobytes()
        if not self.special or not pattern.search(data):
            return np.zeros((0, 3), np.int64)
        texts = zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())
        spans = [(*m.span(), self.special[m[0]]) for text in texts for m in pattern.finditer(data, *text)]
        return np.array(spans, np.int64).reshape(-1, 3)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block; text k has those from entry k up to entry k + 1."""
        if not len(block.data):
            return np.zeros(0, np.int64), np.zeros(len(block.offsets), np.int64)
        spans = self.special_spans(block)
        cuts = spans[:, :2].ravel()
        starts = word_starts(block.data, np.union1d(block.offsets, cuts), self.classes)
        if len(spans):
            inside = np.searchsorted(cuts, starts, side="right") % 2 == 1
            starts = starts[~inside | np.isin(starts, cuts[::2])]
        ends = np.append(starts[1:], len(block.data))
        codes, words = pd.factorize(span_hashes(block.data, starts, ends))
        sample = np.zeros(len(words), np.int64)
        sample[codes[::-1]] = np.arange(len(codes))[::-1]
        begin, count, store = self.ids_of(words, block.data, starts[sample], ends[sample])
        lengths, special = count[codes], np.searchsorted(starts, spans[:, 0])
        lengths[special] = 1
        total = np.append(0, np.cumsum(lengths))
        ids = store[spread(begin[codes], lengths)]
        ids[total[special]] = spans[:, 2]
        return ids, total[np.searchsorted(starts, block.offsets)]

    def ids_of(self, words, data, starts, ends) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's ids begin in a store, how many there are, and the store."""
        none = np.zeros(0, np.int64)
        known = _remembered.get(self.name) or {"words": none.astype(np.uint64), "begin": none, "count": none, "store": none}
        at = np.searchsorted(known["words"], words)
        new = np.ones(len(words), bool)
        if len(known["words"]):
            new = known["words"][np.minimum(at, len(known["words"]) - 1)] != words
        if new.any():
            if len(known["words"]) > REMEMBERED_WORDS:
                known = {"words": none.astype(np.uint64), "begin": none, "count": none, "store": none}
                new[:] = True
            lengths = (ends - starts)[new]
            ids, counts = self.merge_words(data[spread(starts[new], lengths)], lengths)
            begin = len(known["store"]) + np.cumsum(counts) - counts
            order = np.argsort(words[new])
            place = np.searchsorted(known["words"], words[new][order])
            own = {"words": words[new][order], "begin": begin[order], "count": counts[order]}
            known = {k: np.insert(known[k], place, v) for k, v in own.items()} | {
                "store": np.concatenate([known["store"], ids])
            }
            _remembered[self.name] = known
            at = np.searchsorted(known["words"], words)
        return known["begin"][at], known["count"][at], known["store"]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; broken characters are replaced."""
        lengths = np.diff(self.token_starts)[ids]
        return self.token_bytes[spread(self.token_starts[ids], lengths)].tobytes().decode("utf-8", "replace")


def word_starts(data: np.ndarray, edges: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where words begin: runs of letters, numbers or other signs, each with one space before it.

    White space before a word keeps its last character apart; if that is a plain
    space, it belongs to the word. English contractions are words of their own.
    No word crosses an edge.
    """
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind, size = classes[points], len(points)
    edge = np.zeros(size + 1, bool)
    edge[np.searchsorted(lead, edges)] = True
    edge[[0, -1]] = True
    begins = edge[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    space, ends = kind == SPACE, np.append(begins[1:], True)
    last = space & ends & ~edge[1:]
    begins |= last
    joined = np.flatnonzero(last & (points == 0x20)) + 1
    begins[joined] = False
    for quote in np.flatnonzero((points == ord("'")) & begins & ends).tolist():
        text = points[quote : quote + 3].tolist()
        for short in CONTRACTIONS:
            if text[: len(short)] == list(short) and not edge[quote + 1 : quote + len(short)].any():
                begins[quote + 1 : quote + len(short)] = False
                if quote + len(short) < size:
                    begins[quote + len(short)] |= not space[quote + len(short)] or begins[quote + len(short)]
                break
    return lead[begins]


def encoded(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its token ids and the text decoded from them."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    vocabulary = Vocabulary.load(tokenizer or default_tokenizer())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                ids, bounds = vocabulary.encode(block)
                texts = [vocabulary.decode(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                own = batch["doc_id"].slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([own, lists, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def digested(docs: DataFrame) -> DataFrame:
    """The encoded documents as hashes: of the ids as little-endian 32-bit numbers, and of the decoded text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = batch["ids"].flatten().to_numpy().astype("<u4"), np.cumsum(batch["ids"].value_lengths())
            starts = np.append(0, ends[:-1])
            hashes = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(starts, ends)]
            columns = [batch["doc_id"], pa.array(ends - starts, pa.int64()), pa.array(hashes, pa.string()), batch["decoded_sha256"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "ids", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
    return found.mapInArrow(digest, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and hashes of the ids and of the decoded text for every document of `documents`."""
    return digested(encoded(spark.read.parquet(f"{source_dir}/documents.parquet")))
