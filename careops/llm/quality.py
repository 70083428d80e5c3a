"""Quality grades of documents by ordinal regression on rated examples.

Ratings are ordered grades 0, 1, ..., K. One weight per hashed text feature
gives a document a score, and ordered thresholds t1 < t2 < ... turn the score
into P(grade >= k) = sigmoid(score - tk). All grades share the weights, so few
ratings go far. Features are the distinct words and symbol runs of the whole
text, and coarse shares (repeated words, capitals, symbols).

The fit uses a bounded sample of rated documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm import textarrays as ta

BITS = 20
RATED = 12_000  # documents that the fit reads at most, chosen by a hash of their ids
LEAST_DOCS = 4  # documents that a feature must occur in, and one more for each 1,000 of the sample
KEEP = 0.3  # least chance of the highest grade: on held-out ratings it keeps over 99 % of good documents

#: 0 for white space, 1 for letters, digits and all beyond ASCII, 2 for other symbols.
_CLASS = np.full(256, 2, np.int8)
_CLASS[ta.SPACE] = 0
_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every word, symbol run and share; words may repeat."""
    data, bounds = ta.flat(texts)
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, j in ta.runs_of_rows(bounds, 1 << 20):
        part, edge = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        kind = np.concatenate([[0], _CLASS[part], [0]]).astype(np.int8)
        change = kind[1:] != kind[:-1]
        change[edge] = True
        at = np.flatnonzero(change)
        starts, ends = at[:-1], at[1:]
        filled = kind[starts + 1] != 0
        starts, ends = starts[filled], ends[filled]
        keys = ta.word_hashes(ta.LOWER[part], starts, ends)
        row = np.searchsorted(edge, starts, "right") - 1
        n = np.maximum(np.bincount(row, minlength=j - i), 1)
        again = np.zeros(len(keys), bool)
        again[1:] = (keys[1:] == keys[:-1]) & (row[1:] == row[:-1])
        capital = (part[starts] >= 65) & (part[starts] <= 90) & (part[ends - 1] >= 65) & (part[ends - 1] <= 90)
        rows.append(i + row)
        found.append((keys >> np.uint64(64 - BITS)).astype(np.int64))
        for name, which in enumerate((again, capital, kind[starts + 1] == 2)):
            share = np.bincount(row, weights=which, minlength=j - i) / n
            rows.append(np.arange(i, j))
            found.append(name * 16 + np.ceil(10 * share).astype(np.int64))
    return np.concatenate(rows), np.concatenate(found)


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) of every text, a column for each k from 1. Features are held for about 1 MB of text at a time."""
        scores = np.zeros(len(texts))
        for i, j in ta.runs_of_rows(ta.flat(texts)[1], 1 << 20):
            row, feature = features(texts[i:j])
            known = self.weights[feature] != 0
            pairs = np.unique(row[known] << BITS | feature[known])
            scores[i:j] = np.bincount(pairs >> BITS, weights=self.weights[pairs & (1 << BITS) - 1], minlength=j - i)
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(pairs: list[np.ndarray], grades: np.ndarray, top: int, rounds: int = 150, rate: float = 0.1, decay: float = 2e-4) -> GradeModel:
    """Fits weights and thresholds to the distinct features of rated documents, by full gradients.

    Grades that are rarer weigh more, so that each counts alike. Without
    ratings all weights are zero and every grade is as likely.
    """
    weights = np.zeros(1 << BITS)
    if not len(grades):
        return GradeModel(weights.astype(np.float32), np.linspace(-1, 1, top) if top > 1 else np.zeros(1))
    row = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    feature, column = np.unique(np.concatenate(pairs), return_inverse=True)
    held = np.bincount(column) >= min(LEAST_DOCS + len(grades) // 1000, len(grades))
    row, column = row[held[column]], (np.cumsum(held) - 1)[column[held[column]]]
    feature = feature[held]
    share = np.bincount(grades, minlength=top + 1)
    each = 1 / (share[grades] * (share > 0).sum())
    above = grades[:, None] >= np.arange(1, top + 1)
    # thresholds are a first value and positive steps
    values = np.concatenate([np.zeros(len(feature)), [-1.0], np.full(top - 1, 0.5)])
    m, v, n = np.zeros_like(values), np.zeros_like(values), len(feature)
    for t in range(1, rounds + 1):
        score = np.bincount(row, weights=values[column], minlength=len(grades))
        steps = np.exp(values[n + 1:])
        thresholds = values[n] + np.concatenate([[0], np.cumsum(steps)])
        # the likelihood of grade k is P(>= k) - P(>= k + 1)
        tail = np.concatenate([np.ones((len(grades), 1)), _sigmoid(score[:, None] - thresholds), np.zeros((len(grades), 1))], 1)
        slope = tail * (1 - tail)
        at = np.arange(len(grades))
        chance = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-9)
        low, high = slope[at, grades] / chance * each, slope[at, grades + 1] / chance * each
        by_threshold = np.bincount(grades, weights=low, minlength=top + 2)[1:top + 1] - np.bincount(grades + 1, weights=high, minlength=top + 2)[1:top + 1]
        slopes = np.concatenate([np.bincount(column, weights=(high - low)[row], minlength=n) + decay * values[:n], [by_threshold.sum()],
                                 [by_threshold[k:].sum() * steps[k - 1] for k in range(1, top)]])
        m, v = 0.9 * m + 0.1 * slopes, 0.999 * v + 0.001 * slopes**2
        values -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    weights[feature] = values[:n]
    return GradeModel(weights.astype(np.float32), values[n] + np.concatenate([[0], np.cumsum(np.exp(values[n + 1:]))]))


def learn_grades(docs: DataFrame, ratings: DataFrame, top: int, id: str = "doc_id", text: str = "text", most: int = RATED) -> GradeModel:
    """Fits a model to at most ``most`` of the rated documents; ``ratings`` is (id, grade from 0 to ``top``).

    Null ids and null grades are left out; ids without a document too.
    """
    sample = (ratings.select(F.col(ratings.columns[0]).alias("id"), F.col(ratings.columns[1]).cast("int").alias("grade"))
              .where("id is not null and grade is not null").orderBy(F.xxhash64("id"), "id").limit(most))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, feature = features(batch["text"])
            pairs = np.unique(row << BITS | feature)
            cut = np.searchsorted(pairs, np.arange(len(batch) + 1) << BITS)
            found = (pairs & (1 << BITS) - 1).astype(np.int32)
            yield pa.record_batch([batch["grade"], pa.array([found[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())], names=["grade", "features"])

    rows = (docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).join(F.broadcast(sample), "id")
            .select("grade", "text").mapInArrow(read, "grade int, features binary").toArrow())
    return fit([np.frombuffer(x, np.int32).astype(np.int64) for x in rows["features"].to_pylist()], np.asarray(rows["grade"], np.int64), top)


def _graded(docs: DataFrame, model: GradeModel, text: str) -> DataFrame:
    """(row, graded): all columns of ``docs`` as a struct, so that each text is carried once, and its grades."""
    @F.arrow_udf("expected_grade double, top_probability double")
    def grade(texts: pa.Array) -> pa.Array:
        tails = model.tails(texts)
        return pa.StructArray.from_arrays([pa.array(tails.sum(1)), pa.array(tails[:, -1])], ["expected_grade", "top_probability"])

    return docs.select(F.struct("*").alias("row")).select("row", grade(F.col("row").getField(text).cast("string")).alias("graded"))


def grade_documents(docs: DataFrame, model: GradeModel, text: str = "text") -> DataFrame:
    """The columns of ``docs`` with ``expected_grade`` and ``top_probability``, the chance of the highest grade.

    Input columns of these names are replaced. A null text is graded as an
    empty one.
    """
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("expected_grade", "top_probability")]
    return _graded(docs, model, text).select(*kept, "graded.*")


def select_good(docs: DataFrame, model: GradeModel, text: str = "text", least: float = KEEP) -> DataFrame:
    """The rows of ``docs`` whose chance of the highest grade is ``least`` at least, with their own columns."""
    return _graded(docs, model, text).where(F.col("graded.top_probability") >= least).select("row.*")


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from the two labels: 0 for toxic, 1 for poor, 2 for good documents."""
    grade: Column = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its expected grade and the decision to keep it, by a model fitted to ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_grades(docs, ratings(spark.read.parquet(f"{folder}/labels.parquet")), top=2)
    return grade_documents(docs, model).select("doc_id", "expected_grade", "top_probability", (F.col("top_probability") >= KEEP).alias("kept"))
