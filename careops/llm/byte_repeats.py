"""Removal of byte strings that occur more than once in a corpus, by refining suffix buckets.

Each place in a text begins a suffix. Suffixes fall into buckets by their first
8 bytes, and a bucket is refined by the bucket of the suffix some bytes later:
equal identifiers at i and at i + 8 make equal first 16 bytes, and those
identifiers refine the next round, up to the full string length. As only the
members of a bucket matter here, not the order between buckets, identifiers
are 64-bit names made from the two they join, the same on every machine.

Only few suffixes need to meet those of other documents. Every string of full
length contains a string of half its length whose name is smallest, its
*anchor*, and equal strings have equal anchors. So a run of neighbouring
strings that share an anchor is posted as one pair: anchor and whole run.

1. An anchor that occurs once settles its run: nothing recurs. Runs that
   recur whole are settled too.
2. Runs whose anchor recurs in other surroundings post the name of each of
   their full-length strings, next to one holder of every run they may match.

The posts are counted over the corpus in slices (see ``recurrence``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm import recurrence as rec
from careops.llm import textarrays as ta
from careops.llm.passages import _spans

_A, _B = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(0xFFFFFFFF)
#: What is known of a run: nothing recurs; all of it recurs; ask for each string; all recurs, and others ask.
NONE, ALL, ASK, SHOW = range(4)


def _refine(names: np.ndarray, later: int) -> np.ndarray:
    """Names of longer strings, from the names here and ``later`` bytes on."""
    found = names[:-later] * _A
    found += names[later:]
    found ^= found >> np.uint64(31)
    found *= _B
    found ^= found >> np.uint64(29)
    return found


def _names(data: np.ndarray, half: int, full: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the strings of ``half`` and ``full`` bytes from each place."""
    names = np.empty(len(data) - 7, np.uint64)
    for k in range(min(8, len(names))):
        names[k::8] = data[k:k + (len(data) - k) // 8 * 8].view(np.uint64)
    names *= _B
    names ^= names >> np.uint64(32)
    length = 8
    while length < half:
        later = min(length, half - length)
        names, length = _refine(names, later), length + later
    return names, _refine(names, full - half)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class _Runs:
    """The runs of some texts: first string, number of strings, anchor and name of each."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, full: int):
        self.data, self.bounds = data, bounds
        count = np.maximum(np.diff(bounds) - full + 1, 0)
        at = ta.ragged(bounds[:-1], count)
        self.anchors = self.runs = np.zeros(0, np.uint64)
        self.first = self.count = np.zeros(0, np.int64)
        if not len(at):
            self.full = self.anchors
            return
        half = (full + 1) // 2
        names, self.full = _names(data, half, full)
        least = _least((names & ~_PLACE) | np.arange(len(names), dtype=np.uint64), full - half + 1)
        anchor = (least[at] & _PLACE).astype(np.int64)
        new = np.ones(len(at), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
        begin = np.flatnonzero(new)
        self.first, self.count = at[begin], np.diff(np.append(begin, len(at)))
        last, anchor = self.first + self.count - 1, anchor[begin]
        self.anchors = names[anchor]
        shape = (self.count << 32 | anchor - self.first).astype(np.uint64)
        self.runs = ta.mix((self.full[self.first] * _A + self.full[last]) * _B + shape)

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """The places of the strings of chosen runs."""
        return ta.ragged(self.first[chosen], self.count[chosen])


def _parts(texts: pa.ChunkedArray, full: int) -> list[_Runs]:
    data, bounds = ta.flat(texts)
    return [_Runs(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i], full) for i, j in ta.runs_of_rows(bounds, 1 << 18)]


def _pairs(parts: list[_Runs]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (anchor, run) pairs in order, whether each occurs twice, and the pair of every run."""
    # anchors are the least of many names; mixed once more, they spread evenly over the slices
    anchors = ta.mix(np.concatenate([np.zeros(0, np.uint64), *(x.anchors for x in parts)]))
    runs = np.concatenate([np.zeros(0, np.uint64), *(x.runs for x in parts)])
    order = np.lexsort((runs, anchors))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(anchors[order]) != 0) | (np.diff(runs[order]) != 0)
    at = np.flatnonzero(new)
    pair = np.empty(len(order), np.int64)
    pair[order] = np.cumsum(new) - 1
    return anchors[order][at], runs[order][at], np.diff(np.append(at, len(order))) > 1, pair


def _judge(posted: pa.Table) -> pa.Table:
    """For all posts of one slice of anchors: one of NONE, ALL, ASK and SHOW per pair.

    Of several blocks that hold a run, the lowest shows it. Posts arrive in any order, and they are judged
    twice: for what the blocks ask, and for reading the answers.
    """
    values = posted["posted"].to_pylist()
    sizes = [len(v) * 8 // 129 for v in values]  # per pair two keys of 64 bits and a bit
    anchors = np.concatenate([rec.ordered(v, n) for v, n in zip(values, sizes)])
    runs = np.concatenate([np.frombuffer(v, np.uint64, n, n * 8) for v, n in zip(values, sizes)])
    twice = np.concatenate([rec.bits(v, n, n * 16) for v, n in zip(values, sizes)])
    order = np.lexsort((np.repeat(np.asarray(posted["block"]), sizes), runs, anchors))
    new_anchor, new = np.ones(len(order), bool), np.ones(len(order), bool)
    new_anchor[1:] = np.diff(anchors[order]) != 0
    new[1:] = new_anchor[1:] | (np.diff(runs[order]) != 0)
    anchor, run = np.cumsum(new_anchor) - 1, np.cumsum(new) - 1
    again = np.bincount(run, weights=1 + twice[order])[run] > 1
    mixed = np.bincount(anchor, weights=new)[anchor] > 1
    codes = np.empty(len(order), np.uint8)
    codes[order] = np.where(again, np.where(mixed & new, SHOW, ALL), np.where(mixed, ASK, NONE))
    ends = np.cumsum([0, *sizes])
    return pa.table({"block": posted["block"], "slice": posted["slice"],
                     "posted": pa.array([codes[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())})


def _codes(anchors: np.ndarray, pair: np.ndarray, blocks: int, judged: pa.Table) -> np.ndarray:
    """The code of every run of a block."""
    at = rec.slices(anchors, blocks)
    codes = np.zeros(len(anchors), np.uint8)
    for i, code in zip(judged["slice"].to_pylist(), judged["posted"].to_pylist()):
        codes[at[i]:at[i + 1]] = np.frombuffer(code, np.uint8)
    return codes[pair]


def _coded(texts: pa.ChunkedArray, full: int, blocks: int, judged: pa.Table) -> list[tuple[_Runs, np.ndarray]]:
    parts = _parts(texts, full)
    anchors, _, _, pair = _pairs(parts)
    codes = _codes(anchors, pair, blocks, judged)
    ends = np.cumsum([0, *(len(x.first) for x in parts)])
    return [(x, codes[i:j]) for x, i, j in zip(parts, ends, ends[1:])]


def _asked(coded: list[tuple[_Runs, np.ndarray]]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(x.full[x.strings(code >= ASK)] for x, code in coded)])


def remove_repeated_bytes(docs: DataFrame, text: str = "text", length: int = 200, keep: list[str] | None = None,
                          blocks: int | None = None) -> DataFrame:
    """Documents without any byte of a string of ``length`` bytes that also starts elsewhere.

    Texts are read as UTF-8; strings never cross documents, and overlapping
    occurrences count. Returns the columns ``keep`` (default: all but
    ``text``), then ``kept`` (the remaining bytes, which need not be valid
    UTF-8), ``n_bytes``, ``n_removed`` and ``spans`` (maximal removed runs as
    [first byte, byte after the last]). Input columns of these names are left
    out. A null text counts as empty. Rows that repeat are further occurrences.
    ``length`` is 16 at least.
    """
    if length < 16:
        raise ValueError("length must be 16 at least")
    own = {"kept", "n_bytes", "n_removed", "spans"}
    keep = [c for c in (keep if keep is not None else docs.columns) if c.lower() not in own | {text.lower()}]
    blocks = blocks or rec.block_count(docs, text)
    placed = rec.in_blocks(docs, text, blocks, keep)

    def runs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        anchors, names, twice, _ = _pairs(_parts(table["text"], length))
        at = rec.slices(anchors, blocks)
        full = np.flatnonzero(np.diff(at))
        return pa.table({
            "block": pa.array(np.full(len(full), key[0].as_py(), np.int32)), "slice": pa.array(full.astype(np.int32)),
            "posted": pa.array([rec.planes(anchors[at[i]:at[i + 1]]) + names[at[i]:at[i + 1]].tobytes()
                                + np.packbits(twice[at[i]:at[i + 1]]).tobytes() for i in full], pa.binary())})

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table, judged: pa.Table) -> pa.Table:
        return rec.post(key[0].as_py(), _asked(_coded(table["text"], length, blocks, judged)), blocks)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        final = np.asarray(answers["final"]).astype(bool)
        coded = _coded(table["text"], length, blocks, answers.filter(pa.array(~final)))
        again = rec.recurring(_asked(coded), blocks, answers.filter(pa.array(final)))
        kept, sizes, removed, spans = [], [], [], []
        for x, code in coded:
            asking = x.strings(code == ASK)
            starts = np.concatenate([x.strings((code == ALL) | (code == SHOW)), asking[rec.among(x.full[asking], again)]])
            gone = ta.covered(starts, length, len(x.data))
            left = np.concatenate([[0], np.cumsum(~gone)])[x.bounds]
            kept.append(ta.column(x.data[~gone], left, binary=True))
            sizes.append(np.diff(x.bounds))
            removed.append(np.diff(x.bounds) - np.diff(left))
            spans.append(_spans(gone, x.bounds))
        return pa.table({"row": table["row"], "kept": pa.chunked_array(kept, pa.binary()),
                         "n_bytes": pa.chunked_array(sizes, pa.int64()), "n_removed": pa.chunked_array(removed, pa.int64()),
                         "spans": pa.chunked_array(spans, pa.list_(pa.list_(pa.int64())))})

    judged = placed.groupBy("block").applyInArrow(runs, rec.POSTED).groupBy("slice").applyInArrow(_judge, rec.POSTED)
    marks = (placed.groupBy("block").cogroup(judged.groupBy("block")).applyInArrow(ask, rec.POSTED)
             .groupBy("slice").applyInArrow(rec.tally, rec.POSTED))
    answers = judged.withColumn("final", F.lit(False)).unionByName(marks.withColumn("final", F.lit(True)))
    out = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, rec.with_row(placed, "kept binary, n_bytes bigint, n_removed bigint, spans array<array<bigint>>"))
    return rec.unpacked(out, keep)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Strings of 200 bytes that occur again anywhere in ``documents``, removed: counts and a digest per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_bytes(docs, keep=["doc_id"]).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
