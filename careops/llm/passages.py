"""Removal of word passages that occur more than once in a corpus.

Every window of ``window`` neighbouring words gets a Rabin-Karp hash, built
from word hashes by prefix sums. The windows are counted over the whole corpus
(see ``recurrence``), and the windows that recur merge into the longest
stretches of words to remove. Every occurrence goes, the first one too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm import recurrence as rec
from careops.llm import textarrays as ta


def _windows(texts: pa.ChunkedArray, window: int):
    """Per run of rows: its rows, its bytes, bounds, words, and the starts and hashes of its windows."""
    data, bounds = ta.flat(texts)
    for i, j in ta.runs_of_rows(bounds):
        part, edge = data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        starts, ends, first = ta.words(part, edge)
        full = np.diff(first) - window + 1
        at = ta.ragged(first[:-1], np.maximum(full, 0))
        keys = ta.window_hashes(ta.word_hashes(part, starts, ends), at, window) if len(at) else np.zeros(0, np.uint64)
        yield part, edge, (starts, ends, first), at, keys


def _kept(part, edge, words, gone):
    """The words that stay, joined by one blank: bytes, bounds."""
    starts, ends, first = words
    stay = np.flatnonzero(~gone)
    row = np.searchsorted(first, stay, "right") - 1
    later = np.zeros(len(stay), bool)
    later[1:] = row[1:] == row[:-1]
    begin = starts[stay] - later  # the white space before a word that follows another becomes its blank
    part = part.copy()
    part[begin[later]] = 0x20
    step = np.zeros(len(part) + 1, np.int8)
    step[begin] += 1
    np.subtract.at(step, ends[stay], 1)
    keep = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    return part[keep], np.concatenate([[0], np.cumsum(keep)])[edge]


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = 35, keep: list[str] | None = None,
                             blocks: int | None = None) -> DataFrame:
    """Documents without the words of any window that also starts elsewhere, in the same document or another.

    Returns the columns ``keep`` (default: all but ``text``), then ``kept_text``
    (the words that stay, joined by one blank), ``n_words``, ``n_removed`` and
    ``spans`` (maximal removed runs as [first word, word after the last]).
    Input columns of these names are left out. A null or empty text has no
    words and an empty ``kept_text``. Rows that repeat count as further
    occurrences. Windows are judged on the input, never on what is left.
    """
    own = {"kept_text", "n_words", "n_removed", "spans"}
    keep = [c for c in (keep if keep is not None else docs.columns) if c.lower() not in own | {text.lower()}]
    blocks = blocks or rec.block_count(docs, text)
    placed = rec.in_blocks(docs, text, blocks, keep)

    def keys_of(table: pa.Table) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(keys for *_, keys in _windows(table["text"], window))])

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        found = list(_windows(table["text"], window))
        again = rec.recurring(np.concatenate([np.zeros(0, np.uint64), *(x[-1] for x in found)]), blocks, marks)
        texts, counts, removed, spans = [], [], [], []
        for part, edge, words, at, keys in found:
            first, n = words[2], len(words[0])
            gone = ta.covered(at[rec.among(keys, again)], window, n)
            texts.append(ta.column(*_kept(part, edge, words, gone)))
            counts.append(np.diff(first))
            removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[first]))
            spans.append(_spans(gone, first))
        return pa.table({
            "row": table["row"], "kept_text": pa.chunked_array(texts, pa.string()),
            "n_words": pa.chunked_array(counts, pa.int64()), "n_removed": pa.chunked_array(removed, pa.int64()),
            "spans": pa.chunked_array(spans, pa.list_(pa.list_(pa.int64())))})

    marks = rec.marks_of(placed, keys_of, blocks)
    out = placed.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(
        cut, rec.with_row(placed, "kept_text string, n_words bigint, n_removed bigint, spans array<array<bigint>>"))
    return rec.unpacked(out, keep)


def _spans(gone: np.ndarray, first: np.ndarray) -> pa.Array:
    """Maximal removed runs per row, counted from the row's first place."""
    edge = np.zeros(len(gone) + 1, bool)
    edge[first] = True
    before = np.concatenate([[False], gone[:-1]])
    after = np.concatenate([gone[1:], [False]])
    begins = np.flatnonzero(gone & (~before | edge[:-1]))
    ends = np.flatnonzero(gone & (~after | edge[1:])) + 1
    at = np.searchsorted(begins, first)
    base = np.repeat(first[:-1], np.diff(at))
    pairs = np.stack([begins - base, ends - base], 1).ravel()
    inner = pa.ListArray.from_arrays(pa.array(np.arange(len(begins) + 1) * 2, pa.int32()), pa.array(pairs, pa.int64()))
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), inner)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 35 words that occur again anywhere in ``documents``, removed: counts and a digest per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_passages(docs, keep=["doc_id"]).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), F.size("spans").alias("n_spans"))
