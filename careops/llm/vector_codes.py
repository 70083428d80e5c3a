"""Compresses vectors to short codes by product quantisation with integer codebooks.

A vector is cut into equal parts. Each part position has a codebook, and a
part is stored as the number of its nearest entry. Codebooks are learned by
rounds of assigning all parts and moving each entry to the mean of its parts.
Components are integers, so that sums, means and ties come out the same
however the rows are dealt over the cluster.

The nearest entry is found by equal-average search. For parts of d components
whose sums differ by g, the squared distance is g * g / d at least. Entries
are sorted by their sums, and the search goes outwards from a part's own sum
until that bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.session import materialize

SCALE = 1024
LARGEST = 1 << 24  # of an integer component: sums of up to 64 of them, squared, then fit 64 bits


def whole_vectors(vectors: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Which rows have components, all of them finite, and these rows as lists of integers: floor(1024 x)."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    held = lengths > 0
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    row = np.repeat(np.arange(len(held)), lengths)
    held[row[~np.isfinite(values)]] = False
    values = np.clip(values[held[row]], -LARGEST, LARGEST).astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(lengths[held])]).astype(np.int32)
    return held, pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and its squared distance, by equal-average search; of equal ones, the lowest."""
    size, wide = entries.shape
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    sums, entries = sums[order], entries[order]
    own = parts.sum(1)
    best = np.full(len(parts), np.iinfo(np.int64).max // wide)
    code = np.full(len(parts), size)
    right = np.searchsorted(sums, own)
    for at, step in ((right, 1), (right - 1, -1)):
        rows = np.arange(len(parts))
        while True:
            inside = (at >= 0) & (at < size)
            rows, at = rows[inside], at[inside]
            gap = sums[at] - own[rows]
            near = gap * gap <= best[rows] * wide
            rows, at = rows[near], at[near]
            if not len(rows):
                break
            apart = parts[rows] - entries[at]
            far, entry = np.einsum("ij,ij->i", apart, apart), order[at]
            better = (far < best[rows]) | (far == best[rows]) & (entry < code[rows])
            best[rows[better]], code[rows[better]] = far[better], entry[better]
            at = at + step
    return code, best


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) after one round over all rows."""
    parts, entries, wide = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's sums: for each entry its components, then the number of parts."""
        total = np.zeros((parts * entries, wide + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"])
            for p in range(parts):
                part = vectors[:, p * wide:(p + 1) * wide]
                code, _ = nearest(part, books[p])
                np.add.at(total, p * entries + code, np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        slot = np.flatnonzero(total)
        yield pa.record_batch([pa.array(slot), pa.array(total.ravel()[slot])], names=["slot", "total"])

    total = np.zeros(parts * entries * (wide + 1), np.int64)
    for r in rows.select("vector").mapInArrow(add, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect():
        total[r["slot"]] = r["total"]
    total = total.reshape(parts, entries, wide + 1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id: str = "vec_id", vector: str = "embedding",
             also: list[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as integers by part, entry and component.

    The frame has ``id``, the columns named by ``also``, ``code`` (the number
    of each part's entry, a byte each) and ``error`` (the squared distance
    between the vector and what its code stands for, in integer units).

    Codebooks start as the parts of the vectors with the smallest ids; equal
    ids follow their components. With fewer vectors than ``entries`` they are
    shorter. Left out are rows whose vector is null, empty or has null or
    non-finite components, and those whose length is not that of the first
    vector; that length must be a multiple of ``parts``. Components beyond
    2**14 count as 2**14. Repeated rows stay. Without vectors the result and the codebooks
    are empty. Only codebooks and their sums reach the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    named = F.struct(F.col(f"`{id}`").alias("id"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(also)])
    source = vectors.select(named.alias("row"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, found = whole_vectors(batch["vector"])
            yield pa.record_batch([batch["row"].filter(pa.array(held)), found], names=["row", "vector"])

    kind = source.schema["row"].dataType.simpleString()
    rows = materialize(source.mapInArrow(clean, f"row {kind}, vector array<int>"))
    in_order = F.col("row.id").asc_nulls_last(), "vector"
    long = sum(len(r["vector"]) for r in rows.orderBy(*in_order).select("vector").limit(1).collect())
    if long % parts:
        raise ValueError(f"vectors of {long} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == long)
    start = [r["vector"] for r in rows.orderBy(*in_order).select("vector").limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, long // parts).transpose(1, 0, 2)
    for _ in range(rounds if start else 0):
        books = _moved(rows, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(part, book) for part, book in zip(np.split(_matrix(batch["vector"]), parts, 1), books)] if len(batch) else []
            codes = np.array([c for c, _ in found], np.uint8).reshape(-1, len(batch)).T
            error = np.sum([e for _, e in found], 0, np.int64) if found else np.zeros(0, np.int64)
            yield pa.record_batch([batch["row"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], names=["row", "code", "error"])

    coded = rows.mapInArrow(encode, f"row {kind}, code binary, error long")
    return coded.select(F.col("row.id").alias(id), *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(also)], "code", "error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and component, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of every usable row of ``embeddings``, with the total error of its label."""
    coded, books = compress(spark.read.parquet(f"{folder}/embeddings.parquet"), also=["label"])
    coded = materialize(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
