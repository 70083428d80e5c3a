"""Draws documents that resemble a target set, by importance resampling of hashed n-grams.

All texts are counted in hashed buckets, the corpus and the target apart. A
bucket's gain is the logarithm of how much more common it is in the target,
a document's weight is the mean gain of its n-grams, and weights plus Gumbel
noise order the documents: the highest scores are a draw without replacement
in proportion to the weights. The noise depends on the document's id and a
seed only, so a task that runs again gives the same score.

Words are cut from the UTF-8 bytes: one table turns A-Z into a-z and all
separators into blanks, and ``bytes.split`` does the rest.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careops.session import materialize

BUCKETS = 10_000
#: a-z, 0-9 and all bytes beyond ASCII stay, A-Z turn into a-z, all else into blanks.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or bytes([b]).isalnum() else 32 for b in range(256))
PART_BYTES = 1 << 20


def hashed_runs(text: bytes, most: int) -> Iterator[tuple[int, list[int]]]:
    """CRC-32 of all runs of 1 to ``most`` words joined by a blank, and the number of words, for a part of the text at a time.

    The hash of a run is the seed for the run that is one word longer.
    """
    text = text.translate(TABLE)
    at, last = 0, []
    while at < len(text):
        end = text.find(b" ", at + PART_BYTES)
        end = len(text) if end < 0 else end
        words = last + text[at:end].split()
        runs = list(map(crc32, words))
        found = runs[len(last):]
        joined = [b" " + w for w in words] if most > 1 else []
        for k in range(1, most):
            runs = list(map(crc32, joined[k:], runs))
            found += runs[max(0, len(last) - k):]  # runs that end in a new word
        yield len(words) - len(last), found
        at, last = end, words[max(0, len(words) - most + 1):] if most > 1 else []


def _texts(column: pa.Array) -> Iterator[bytes]:
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def count_buckets(texts: DataFrame, text: str = "text", most: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n): how many runs of 1 to ``most`` words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for value in _texts(batch["text"]):
                for _, runs in hashed_runs(value, most):
                    for run, n in Counter(runs).items():
                        total[run % buckets] += n
        yield pa.record_batch([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], names=["bucket", "n"])

    return texts.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket floor(1000 ln(share in the target / share in the corpus)), each count raised by one.

    Both frames come from ``count_buckets``; one row for each bucket reaches the driver.
    """
    s, t = np.zeros(buckets), np.zeros(buckets)
    for counts, into in ((corpus, s), (target, t)):
        for r in counts.collect():
            into[r["bucket"]] = r["n"]
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, id: str = "doc_id", text: str = "text", most: int = 1) -> DataFrame:
    """(id, n_words, n_features, weight, score) of every row of ``docs``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in _texts(batch["text"]):
                words = features = total = 0
                for n, runs in hashed_runs(value, most):
                    words, features = words + n, features + len(runs)
                    total += int(gains[np.array(runs, np.int64) % len(gains)].sum())
                rows.append((words, features, total // features if features else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch["id"], *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight"])

    kind = docs.select(F.col(f"`{id}`").alias("id")).schema["id"].dataType.simpleString()
    found = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(
        weigh, f"id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return found.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def draw(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3, ... for the drawn rows by falling score, null for all others.

    Drawn are ``percent`` % (rounded down) of the rows with ``least_words``
    words or more; of equal scores, the smaller id goes first. The noise
    spreads rows over thousands of scores, so rows are ranked score by score,
    and only the numbers of rows per score come together in one task.
    """
    scored = materialize(scored)
    able = F.col("n_words") >= least_words
    sizes = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    all_rows = Window.orderBy(F.desc("score"))
    sizes = sizes.select("score", (F.sum("n").over(all_rows) - F.col("n")).alias("before"),
                         F.floor(F.sum("n").over(all_rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * percent / 100).alias("drawn"))
    reached = materialize(sizes.where("before < drawn"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last()))
    ranked = scored.where(able).join(reached, "score").withColumn("rank", place)
    ranked = ranked.select(*scored.columns, F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).cast("long").alias("rank"))
    rest = scored.where(able).join(reached, "score", "left_anti").unionByName(scored.where(~able))
    return ranked.unionByName(rest.withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             most: int = 1, buckets: int = BUCKETS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its weight towards ``target``, its score and its rank in the draw.

    Both frames have a column ``text``; ``id`` names the documents, and other
    columns are not read. Columns: id, n_words, n_features, weight, score and
    rank (null if not drawn). A null text has no words, weight 0 and is never
    drawn unless ``least_words`` is 0. A null id counts as an empty one in the
    noise. Repeated rows are ranked one by one. Without any documents the
    result is empty; without a target all weights follow from the corpus alone.
    """
    gains = bucket_gains(count_buckets(docs, text, most, buckets), count_buckets(target, text, most, buckets), buckets)
    return draw(score_documents(docs, gains, seed, id, text, most), percent, least_words)


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents`` with their rank in a draw of a tenth that resembles the texts of ``benchmark``."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
