"""Toxicity severity by ordinal regression on the words of a text.

One weight per hashed word is shared by all grades; ordered thresholds cut the
score into grades (a cumulative-link model with the logistic link).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from valora.session import shared_dir
from valora.shipping import ship_by_value

DIMENSIONS = 1 << 22
#: A term is frequent in a text if at least one word in this many has it.
FREQUENT = 150
WORD = re.compile(r"\w+")
#: Labelled documents that a model is fitted on, at most: those with the lowest hash of their id.
SAMPLE_SIZE = 8_000
#: A word is a feature if toxic and other documents differ in it by at least this many standard errors.
LEAST_Z = 5.0


@dataclass(frozen=True)
class SeverityModel:
    """Word weights, and the ascending thresholds above which the next grade begins."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade from 1 on, one row per score."""
        return _logistic(scores[:, None] - self.thresholds[None, :])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def word_ids(text: str) -> np.ndarray:
    """Sorted ids of a text's features.

    Terms are the lower-cased words and the beginnings of longer ones (5 to 7
    letters, which hold across endings and compounds).  Each term gives up to
    four features: it occurs, it occurs again, it is frequent for the length
    of the text, or both.
    """
    words = Counter(WORD.findall(text.lower()))
    if not words:
        return np.zeros(0, np.int64)
    terms = [(term, n) for word, n in words.items() for term in {word, word[:5], word[:6], word[:7]}]
    hashes = np.fromiter((xxhash.xxh32_intdigest(term.encode("utf-8", "replace")) for term, _ in terms),
                         np.int64, len(terms))
    ids, at = np.unique(hashes, return_inverse=True)
    counts = np.bincount(at, np.fromiter((n for _, n in terms), np.int64, len(terms)))
    again, often = counts >= 2, counts * FREQUENT >= words.total()
    return np.unique(np.concatenate([ids * 4, ids[again] * 4 + 1, ids[often] * 4 + 2, ids[again & often] * 4 + 3])
                     % DIMENSIONS)


def _sketch(ids: np.ndarray) -> bytes:
    """Minima of the ids under four hashes: near copies mostly share all of them, other texts hardly ever."""
    mixed = [(ids * factor % 2_147_483_647).min(initial=2_147_483_647) for factor in (48_271, 69_621, 39_373, 16_807)]
    return np.array(mixed, np.int64).tobytes()


def telling_words(columns: np.ndarray, owners: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Word ids whose share of documents differs between toxic and other ones by LEAST_Z standard errors."""
    words, at = np.unique(columns, return_inverse=True)
    n, n_toxic = len(toxic), toxic.sum()
    if not 0 < n_toxic < n:
        return words[:0]
    seen, seen_toxic = np.bincount(at, minlength=len(words)), np.bincount(at, toxic[owners], len(words))
    share = seen / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_toxic + 1 / (n - n_toxic)))
    apart = np.abs(seen_toxic / n_toxic - (seen - seen_toxic) / (n - n_toxic))
    return words[(seen >= 5) & (apart >= LEAST_Z * spread)]


def fit(rows: list[np.ndarray], grades: np.ndarray, penalty: float = 1e-4, steps: int = 2000) -> SeverityModel:
    """Fit on the word ids of each document and its grade from 0 on, by accelerated gradient steps.

    Words that tell toxic documents from others are chosen first; ``penalty``
    (ridge) bounds the weights of words that only toxic documents have.  Of
    copies and near copies one is used: many copies of one toxic text would
    make all of its words look toxic.
    """
    first = {_sketch(ids) + bytes((int(grade),)): i for i, (ids, grade) in reversed([*enumerate(zip(rows, grades))])}
    rows, grades = [rows[i] for i in sorted(first.values())], grades[sorted(first.values())]
    n, top = len(rows), max(1, int(grades.max(initial=0)))
    columns = np.concatenate([*rows, np.zeros(0, np.int64)])
    owners = np.repeat(np.arange(n), [len(r) for r in rows])
    used = telling_words(columns, owners, grades > 0)
    kept = np.isin(columns, used)
    columns, owners = np.searchsorted(used, columns[kept]), owners[kept]
    reached = grades[:, None] > np.arange(top)[None, :]
    share = np.clip(reached.sum(axis=0) / max(n, 1), 0.5 / (n + 10), 1 - 0.5 / (n + 10))
    bounds = np.log(1 / share - 1)
    if len(used):
        in_row = np.bincount(owners, minlength=n)
        stride = 1 / (0.25 * top * (np.bincount(columns, in_row[owners]).max() / n + 1) + penalty)
        w = ahead = np.zeros(len(used))
        momentum = 1.0
        for _ in range(steps):
            scores = np.bincount(owners, ahead[columns], n)
            error = _logistic(scores[:, None] - bounds[None, :]) - reached
            slope = np.bincount(columns, error.sum(axis=1)[owners], len(used)) / n
            new = (ahead - stride * slope) / (1 + stride * penalty)
            bounds = np.maximum.accumulate(bounds + stride * error.mean(axis=0))
            faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
            ahead, w, momentum = new + (momentum - 1) / faster * (new - w), new, faster
    weights = np.zeros(DIMENSIONS)
    if len(used):
        weights[used] = w
    return SeverityModel(weights, bounds)


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grades from two yes/no labels: 0 not toxic, 1 toxic, 2 toxic in a text of low quality as well.

    A null ``toxic`` gives no grade and drops the label; a null ``quality`` counts as not low.
    """
    low = F.coalesce(F.col("quality") == 0, F.lit(False))
    return labels.where(F.col("toxic").isNotNull()).select(
        "doc_id", F.when(F.col("toxic") == 0, 0).when(low, 2).otherwise(1).alias("grade"))


def train(docs: DataFrame, grades: DataFrame, sample_size: int = SAMPLE_SIZE) -> SeverityModel:
    """Fit on at most ``sample_size`` graded documents, those with the lowest hash of their id.

    Of a doc_id with several grades the highest counts, of one with several
    texts the lowest.  Without any graded document the model gives every text
    severity near zero.
    """
    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([word_ids(_as_text(text)) for text in texts], pa.list_(pa.int32()))

    shared_dir(docs.sparkSession)
    chosen = (grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id", "grade").agg(F.min("text").alias("text")).checkpoint())
    sample = texts.orderBy("doc_id").select(ids_of(F.col("text").cast("binary")).alias("ids"), "grade").toArrow()
    return fit([np.asarray(ids.values, np.int64) for ids in sample["ids"]], np.array(sample["grade"].to_pylist(), np.int64))


def _as_text(value: pa.Scalar) -> str:
    return (value.as_py() or b"").decode("utf-8", "replace")


def severity(text: Column, model: SeverityModel) -> Column:
    """Struct of ``expected`` (mean grade) and ``p_toxic`` (probability of grade 1 or more); null texts count as empty."""
    used = np.flatnonzero(model.weights)
    small = SeverityModel(model.weights[used], model.thresholds)

    @F.arrow_udf("struct<expected:double,p_toxic:double>")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = np.zeros(len(texts))
            for i, text in enumerate(texts):
                scores[i] = small.weights[np.isin(used, word_ids(_as_text(text)), assume_unique=True)].sum()
            reach = small.at_least(scores)
            yield pa.StructArray.from_arrays([pa.array(reach.sum(axis=1)), pa.array(reach[:, 0])],
                                             ["expected", "p_toxic"])

    return of_texts(text.cast("binary"))


ship_by_value(__name__)
