"""Score document quality with a classifier learned from positives and unlabelled text.

Only good documents are trusted as labels. The rest of the corpus counts as a
mixture of good and bad with an estimated share of good ones (the class prior),
and the fit minimises the non-negative unbiased risk: the loss of positives as
positives, plus the loss of unlabelled text as negatives less the part that its
hidden positives explain, which is never let below zero.

The model is logistic over a dozen measures of the text alone. At most
`MAX_POSITIVES` labelled documents, chosen by a hash of their id, are learned from.
The unlabelled part of the risk and the class prior cover every document: measures
are stored once, and each step of the fit adds up its sums over all of them. A null
or empty text is scored like any other (as a text without words). With no positives
to learn from, every score is 0.5 and no document is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.quality_rules import TextMeasures
from stratus.llm.staging import staged
from stratus.llm.text_blocks import TextBlock, text_blocks

MAX_POSITIVES = 6_000
THRESHOLD = 0.7
STEPS, DECAY, CLOSE = 20, 1e-4, 1e-7


def text_features(block: TextBlock) -> np.ndarray:
    """One row of measures per text: shares, each bent so that small amounts already show."""
    m = TextMeasures(block)
    words = np.maximum(m.words, 1)
    letters = np.maximum(m.capitals + m.small_letters, 1)
    lines, copies = m.lines
    digits = block.count((block.data >= ord("0")) & (block.data <= ord("9")))
    marks = block.count((block.data == ord("!")) | (block.data == ord("?")))
    shares = np.column_stack(
        [
            m.symbols / words,
            m.capitals / letters,
            marks / words,
            digits / np.maximum(m.word_chars, 1),
            m.repeated_words / words,
            copies / np.maximum(lines, 1),
        ]
    )
    lengths = np.column_stack([np.log1p(m.words) / 10, m.word_chars / words / 20, lines / words])
    return np.hstack([shares, shares / (shares + 0.1), lengths, np.ones((len(block), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Logistic weights over `text_features`, and the share of good text they were fitted with."""

    weights: np.ndarray
    prior: float

    @property
    def learned(self) -> bool:
        return bool(self.weights.any())

    def score(self, features: np.ndarray) -> np.ndarray:
        if not self.learned:
            return np.full(len(features), 0.5)
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def measured(docs: DataFrame) -> DataFrame:
    """The measures of every document, stored once for all steps of a fit."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                x = text_features(block).astype(np.float32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, len(block)), lists], ["doc_id", "x"])

    return staged(docs.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<float>"))


def summed(measures: DataFrame, sums: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """`sums` of all rows of measures: taken batch by batch and added up."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += sums(batch["x"].flatten().to_numpy().astype(float).reshape(len(batch), -1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "part"])

    parts = measures.select("x").mapInArrow(add, "place bigint, part double")
    total = np.zeros(size)
    for row in parts.groupBy("place").agg(F.sum("part").alias("total")).collect():
        total[row.place] = row.total
    return total


def minimised_risk(positive: np.ndarray, unlabelled: DataFrame, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk under the logistic loss, by Newton steps.

    While the loss of hidden negatives isn't below zero, the risk is convex. A step that
    would bring it below zero, or raise the risk, is halved.
    """
    size = positive.shape[1]
    kept, step, least = np.zeros(size), np.zeros(size), np.inf
    for _ in range(STEPS):
        w = kept + step

        def sums(x: np.ndarray, w: np.ndarray = w) -> np.ndarray:
            z = x @ w
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            return np.concatenate([[len(x), np.logaddexp(0, z).sum()], x.T @ p, ((x.T * (p * (1 - p))) @ x).ravel()])

        found = summed(unlabelled, sums, 2 + size + size * size)
        found /= max(found[0], 1)
        as_negative = found[1] - prior * np.logaddexp(0, positive @ w).mean()
        risk = found[1] - prior * (positive @ w).mean() + DECAY / 2 * w @ w
        if as_negative < 0 or risk > least:
            step = step / 2
            continue
        slope = found[2 : 2 + size] - prior * positive.mean(axis=0) + DECAY * w
        kept, least = w, risk
        step = -np.linalg.solve(found[2 + size :].reshape(size, size) + DECAY * np.eye(size), slope)
        if -slope @ step < CLOSE:
            break
    return kept


def class_prior(positive: np.ndarray, unlabelled: DataFrame) -> float:
    """The share of positives in unlabelled text.

    Above any score, unlabelled text holds at least its positives. So the smallest
    ratio of the two groups' shares above a score bounds the prior, and it is close
    where the scores are purest. The positives' scores come from a half that the fit didn't see.
    """
    w = minimised_risk(positive[::2], unlabelled, 0.5)
    p = np.sort(positive[1::2] @ w)
    if not len(p):
        return 0.5
    cuts = np.quantile(p, np.linspace(0, 0.9, 91))
    above_p = 1 - np.searchsorted(p, cuts) / len(p)

    def sums(x: np.ndarray) -> np.ndarray:
        return np.append(len(x) - np.searchsorted(np.sort(x @ w), cuts), len(x))

    *above, count = summed(unlabelled, sums, len(cuts) + 1)
    above_u = np.array(above) / count
    slack = np.sqrt(1 / len(p)) + np.sqrt(1 / count)
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.98))


def fitted(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from the rows of `docs` and the ids that `labels` marks with quality 1."""
    measures = measured(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    good = labels.where("quality = 1").select(F.col(id_col).alias("doc_id")).distinct()
    chosen = measures.join(good, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "x").limit(MAX_POSITIVES)
    positive = np.array([r.x for r in chosen.collect()])
    if not len(positive):
        return QualityModel(np.zeros(1), 0.5)
    prior = class_prior(positive, measures)
    return QualityModel(minimised_risk(positive, measures, prior), prior)


def scored(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the score of its text, from 0 to 1."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                ids = batch["doc_id"].slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(model.score(text_features(block)))], ["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def passing(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents scored at or above the threshold, with all their columns; all of them if nothing was learned."""
    if not model.learned:
        return docs
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(text_features(b)) >= threshold for b in text_blocks(batch.column(at))]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the ids, kept out of learning so that the model can be judged on it."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, from a model that saw no held-out document or label."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fitted(docs.where(~held_out()), labels.where(~held_out()))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
