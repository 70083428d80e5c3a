"""Which parts of a corpus occur more than once, found block by block.

Documents are dealt over *blocks* of bounded size. Each block posts the
distinct 64-bit keys of its parts, those it holds several times as such, in
slices by key range (a row for each slice that it has keys for, so there are never more rows than keys);
a slice is tallied over all blocks; and each block gets one mark per posted key back. A key that a third of all documents share is thus sent once
per block, not once per document, and no list of recurring keys is ever
gathered in one place. Both the posting and the reading of the marks derive
the keys from the documents, so that a lost task is simply run again.

Keys are hashes: two different parts count as equal with a chance of one in
2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 10 << 20
POSTED = "block int, slice int, posted binary"


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks of about ``block_bytes`` of text. The text is measured: Spark's estimates are far off behind a join or for texts that compress well."""
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`").cast("string")).cast("long"))).first()[0] or 0
    return int(min(max(1, -(-size // block_bytes)), 1 << 24))


def in_blocks(docs: DataFrame, text: str, blocks: int, also: list[str] = ()) -> DataFrame:
    """(block, row, text): ``row`` holds the columns named by ``also``; equal rows share a block."""
    named = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(also)]
    return docs.select(F.struct(F.lit(0).alias("none"), *named).alias("row"), F.col(f"`{text}`").cast("string").alias("text")).select(
        F.pmod(F.xxhash64("row", "text"), F.lit(blocks)).cast("int").alias("block"), "row", "text")


def with_row(placed: DataFrame, rest: str) -> StructType:
    """The schema of ``row`` as it is in ``placed``, then the columns that ``rest`` declares."""
    return StructType([placed.schema["row"], *StructType.fromDDL(rest).fields])


def unpacked(found: DataFrame, also: list[str]) -> DataFrame:
    """Restores the columns that ``in_blocks`` packed into ``row``, before the other columns."""
    rest = [c for c in found.columns if c != "row"]
    return found.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(also)], *rest)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and which of them occur more than once."""
    keys = np.sort(keys)
    first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:])
    at = np.flatnonzero(first)
    return keys[at], np.diff(np.append(at, len(keys))) > 1


def slices(keys: np.ndarray, count: int) -> np.ndarray:
    """The count + 1 bounds, among ordered keys, of equal ranges of the key space."""
    edges = np.array([(i << 64) // count for i in range(1, count)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def planes(keys: np.ndarray) -> bytes:
    """Ordered keys as the bytes of their differences, highest bytes of all first: those are mostly zero, and shuffles compress them away."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype(">u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def ordered(posted: bytes, n: int) -> np.ndarray:
    """The n keys that ``planes`` put at the start of ``posted``."""
    steps = np.frombuffer(posted, np.uint8, n * 8).reshape(8, n).T.copy().view(">u8").ravel()
    return np.cumsum(steps, dtype=np.uint64)


def bits(posted: bytes, n: int, offset: int) -> np.ndarray:
    """n packed bits that start at a byte of ``posted``."""
    return np.unpackbits(np.frombuffer(posted, np.uint8, offset=offset), count=n).astype(bool)


def post(block: int, keys: np.ndarray, count: int) -> pa.Table:
    """Rows of POSTED: per slice the distinct keys, then bits for those that the block holds twice."""
    keys, twice = distinct(keys)
    at = slices(keys, count)
    full = np.flatnonzero(np.diff(at))
    return pa.table({
        "block": pa.array(np.full(len(full), block, np.int32)), "slice": pa.array(full.astype(np.int32)),
        "posted": pa.array([planes(keys[at[i]:at[i + 1]]) + np.packbits(twice[at[i]:at[i + 1]]).tobytes() for i in full], pa.binary())})


def opened(posted: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and bits of one value that ``post`` made."""
    n = len(posted) * 8 // 65
    return ordered(posted, n), bits(posted, n, n * 8)


def tally(posted: pa.Table) -> pa.Table:
    """For all posts of one slice: a bit per key, set if the key occurs again anywhere."""
    values = posted["posted"].to_pylist()
    parts = [opened(v) for v in values]
    keys = np.concatenate([k for k, _ in parts] + [k[t] for k, t in parts])
    known, again = distinct(keys)
    known = known[again]
    marks = [np.packbits(np.isin(k, known, assume_unique=True)).tobytes() for k, _ in parts]
    return pa.table({"block": posted["block"], "slice": posted["slice"], "posted": pa.array(marks, pa.binary())})


def count(posted: pa.Table) -> pa.Table:
    """For all posts of one slice: a byte per key, in how many blocks it occurs (one more where a block holds it twice), 255 at most."""
    parts = [opened(v) for v in posted["posted"].to_pylist()]
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    total = np.minimum(np.bincount(place, weights=1 + np.concatenate([t for _, t in parts]), minlength=len(keys)), 255).astype(np.uint8)[place]
    ends = np.cumsum([0, *(len(t) for _, t in parts)])
    return pa.table({"block": posted["block"], "slice": posted["slice"],
                     "posted": pa.array([total[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())})


def counted(keys: np.ndarray, slices_: int, counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A block's distinct keys in order, and how often ``count`` saw each."""
    keys, _ = distinct(keys)
    at = slices(keys, slices_)
    found = np.zeros(len(keys), np.uint8)
    for i, seen in zip(counts["slice"].to_pylist(), counts["posted"].to_pylist()):
        found[at[i]:at[i + 1]] = np.frombuffer(seen, np.uint8)
    return keys, found


def recurring(keys: np.ndarray, count: int, marks: pa.Table) -> np.ndarray:
    """Of a block's keys, the distinct ones marked as occurring again, in order."""
    keys, _ = distinct(keys)
    at = slices(keys, count)
    found = np.zeros(len(keys), bool)
    for i, bits in zip(marks["slice"].to_pylist(), marks["posted"].to_pylist()):
        n = at[i + 1] - at[i]
        found[at[i]:at[i + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
    return keys[found]


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in the ordered array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def marks_of(placed: DataFrame, keys_of: Callable[[pa.Table], np.ndarray], count: int, judge: Callable[[pa.Table], pa.Table] = tally) -> DataFrame:
    """Posts the keys of every block of ``placed`` and judges them by slice, by ``tally`` or ``count``: (block, slice, posted)."""
    def posts(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        return post(key[0].as_py(), keys_of(docs), count)

    return placed.groupBy("block").applyInArrow(posts, POSTED).groupBy("slice").applyInArrow(judge, POSTED)
