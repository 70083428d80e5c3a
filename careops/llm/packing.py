"""Packing of documents into training sequences of one length with little padding.

A document of n tokens is cut into full sequences and one tail. Only tails need
packing, and there are less than ``length`` different ones, so the plan is made
from their histogram, whatever the number of documents:

1. enumerate combinations of two and three tail lengths that fill a sequence,
2. find by non-negative least squares how often to use each, so that the
   combinations use up the histogram, and round down,
3. pack what is left greedily, longest first.

Each document then looks up its own place: its tail is the r-th of its length,
and the plan says where the r-th tail of that length goes. ``sequences`` brings
the pieces of each sequence together, puts them one after the other and pads them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careops.llm import pieces
from careops.llm import textarrays as ta
from careops.llm.token_files import checksum
from careops.session import stored

PATTERNS = 8192  # combinations that the least squares choose from; all other tails are packed greedily


def combinations(histogram: np.ndarray, most: int = PATTERNS) -> np.ndarray:
    """Rows of up to three lengths (0: unused) that fill a sequence: pairs, then threes with the commonest lengths first.

    Long tails fit in pairs only, so pairs have the first claim on the short ones.
    """
    length = len(histogram)
    lengths = np.arange(1, length)
    pairs = np.stack([lengths, length - lengths, 0 * lengths], 1)[: length // 2]
    a, b = np.meshgrid(lengths, lengths, indexing="ij", sparse=True)
    c = length - a - b
    a, b = np.nonzero((a <= b) & (b <= c))
    triples = np.stack([a + 1, b + 1, length - a - b - 2], 1)
    found = np.concatenate([pairs, triples])
    counts = np.append(histogram[1:], 0)[found - 1]  # the unused place reads the appended 0
    counts[found == 0] = np.iinfo(np.int64).max
    rarest = counts.min(1)
    order = np.argsort(np.where(found[:, 2] == 0, -np.inf, -rarest), kind="stable")[:most]
    return found[order[rarest[order] > 0]]


def repeats(histogram: np.ndarray, combos: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Non-negative least squares by coordinate descent: how often each combination is used."""
    left = histogram.astype(float).tolist()
    left[0] = 0.0
    used = [0.0] * len(combos)
    parts = [[x for x in row if x] for row in combos.tolist()]
    norms = [sum(row.count(x) for x in row) for row in parts]
    for _ in range(sweeps):
        moved = 0.0
        for i, row in enumerate(parts):
            step = max(sum(left[x] for x in row) / norms[i], -used[i])
            if step:
                used[i] += step
                moved += abs(step)
                for x in row:
                    left[x] -= step
        if moved < 0.001 * len(parts):
            break
    return np.array(used)


def plan(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths in a sequence, how many such sequences) so that each tail of the histogram is used once.

    ``histogram[n]`` is the number of tails of n tokens; its size is the sequence length.
    """
    left = histogram.copy()
    left[0] = 0
    combos = combinations(left)
    found = []
    for row, times in zip(combos.tolist(), repeats(left, combos)):
        row = [x for x in row if x]
        times = min([int(times + 1e-6), *(int(left[x]) // row.count(x) for x in row)])
        if times > 0:
            found.append((row, times))
            for x in row:
                left[x] -= times
    while left.any():
        room, row = len(left), []
        spare = left.copy()
        while room and (fits := np.flatnonzero(spare[:room + 1])).size:
            x = int(fits[-1])
            n = min(room // x, int(spare[x]))
            row += [x] * n
            spare[x] -= n
            room -= n * x
        times = min(int(left[x]) // row.count(x) for x in set(row))
        found.append((row, times))
        for x in row:
            left[x] -= times
    return found


def _slots(planned: list[tuple[list[int], int]]) -> np.ndarray:
    """Per length and combination: length, rank of its first tail, first sequence, tails in a sequence, first offset."""
    rows, rank, sequence = [], {}, 0
    for row, times in planned:
        offset = 0
        for x in sorted(set(row), reverse=True):
            n = row.count(x)
            rows.append((x, rank.get(x, 0), sequence, n, offset))
            rank[x] = rank.get(x, 0) + n * times
            offset += n * x
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _ids(column: pa.Array, count: int) -> np.ndarray:
    """``count`` token ids in all, from rows that hold them as unsigned integers of 16 or 32 bits."""
    data, _ = ta.flat(column)
    return data.view(f"<u{len(data) // count}")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text", length: int = 2048) -> DataFrame:
    """One row per piece of a document: where it starts, and its sequence and offset there.

    Columns: ``id``, ``start``, ``length``, ``ids_crc32`` (of the piece's ids,
    to check a sequence that was put together), ``doc_tokens``,
    ``sequence_id``, ``offset``, ``ids`` (the piece's token ids as little-endian unsigned integers, of 16 bits
    if the vocabulary allows, else of 32). Each document ends with ``end_id``; a null or
    empty text is that id alone. Rows that repeat are packed each for itself,
    null ids too; other columns are left out. Sequences below 2**40 hold tails,
    the others one full piece.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = pieces.byte_pieces(tokenizer), TaskContext.get().partitionId()
        seen, full = np.zeros(length, np.int64), 0
        for batch in batches:
            data, bounds = ta.flat(batch["text"])
            for i, j in ta.runs_of_rows(bounds, 8 << 20):
                ids, ends = encode(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                ids = np.insert(ids.astype(np.promote_types(ids.dtype, np.min_scalar_type(end_id))), ends[1:], end_id)
                counts = np.diff(ends) + 1
                ends = np.concatenate([[0], np.cumsum(counts)])
                tail = counts % length
                order = np.argsort(tail, kind="stable")
                rank = np.empty(len(tail), np.int64)
                rank[order] = np.arange(len(tail)) - np.searchsorted(tail[order], tail[order])
                rank += seen[tail]
                seen += np.bincount(tail, minlength=length)
                wholes = np.cumsum(counts // length)
                yield pa.record_batch({
                    "id": batch["id"].slice(i, j - i), "part": pa.array(np.full(j - i, part)), "n": pa.array(counts), "tail": pa.array(tail),
                    "rank": pa.array(rank), "whole": pa.array(full + wholes - counts // length),
                    "ids": ta.column(ids.view(np.uint8), ids.itemsize * ends, binary=True)})
                full += int(wholes[-1])

    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    measured = stored(rows.mapInArrow(measure, "id long, part long, n long, tail long, rank long, whole long, ids binary"))
    counts = measured.groupBy("tail", "part").agg(F.count("*").alias("n_tails"))
    histogram = np.zeros(length, np.int64)
    for tail, n in counts.groupBy("tail").agg(F.sum("n_tails")).collect():  # less than ``length`` rows
        histogram[tail] = n
    slots = _slots(plan(histogram))
    keys = slots[:, 0] << 44 | slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in ta.runs_of_rows(ta.flat(batch["ids"])[1], 8 << 20):
                n, tail, rank, whole, part = (np.asarray(batch[c].slice(i, j - i)) for c in ("n", "tail", "rank", "whole", "part"))
                wholes = n // length
                count = wholes + (tail > 0)
                row = np.repeat(np.arange(len(n)), count)
                k = ta.ragged(np.zeros(len(n), np.int64), count)
                last = k == wholes[row]
                sequence, offset = (part[row] + 1 << 40) + whole[row] + k, np.zeros(len(row), np.int64)
                at = row[last]
                if len(at):
                    x, first, base, many, begin = slots[np.searchsorted(keys, tail[at] << 44 | rank[at], "right") - 1].T
                    sequence[last] = base + (rank[at] - first) // many
                    offset[last] = begin + (rank[at] - first) % many * x
                size, ids = np.where(last, tail[row], length), _ids(batch["ids"].slice(i, j - i), int(n.sum()))
                ends = np.concatenate([[0], np.cumsum(size)])
                yield pa.record_batch({
                    "id": batch["id"].slice(i, j - i).take(pa.array(row)), "start": pa.array(k * length), "length": pa.array(size),
                    "ids_crc32": pa.array([checksum(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64()),
                    "doc_tokens": pa.array(n[row]), "sequence_id": pa.array(sequence), "offset": pa.array(offset),
                    "ids": ta.column(ids.view(np.uint8), ids.itemsize * ends, binary=True)})

    def by_tail(table: pa.Table) -> pa.Table:
        before = np.zeros(length, np.int64)
        before[np.asarray(table["tail"])] = np.asarray(table["before"])
        return pa.table({"part": table["part"][:1], "before": pa.array([before])})

    before = counts.select("tail", "part", (F.sum("n_tails").over(Window.partitionBy("tail").orderBy("part")) - F.col("n_tails")).alias("before"))
    # one row per part of the input: small beside the texts, which stay where they are
    before = before.groupBy("part").applyInArrow(by_tail, "part long, before array<long>")
    return (measured.join(F.broadcast(before), "part").withColumn("rank", F.col("rank") + F.get("before", F.col("tail").cast("int")))
            .select("id", "part", "n", "tail", "rank", "whole", "ids")
            .mapInArrow(place, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"))


def sequences(packed: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """The training sequences that the pieces of ``pack_documents`` make.

    Columns: ``sequence_id``, ``n_tokens`` (without padding), ``ids`` and
    ``pieces`` (id, start, length, doc_tokens and offset of each, in order).
    ``ids`` are padded to ``length``, but a sequence whose number of tokens is a
    power of two stays as it is.
    """
    def whole(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sequence, size = np.asarray(rows["sequence_id"]), np.asarray(rows["length"])
        first = np.flatnonzero(np.diff(sequence, prepend=-1))
        held = np.add.reduceat(size, first)
        first = np.append(first, len(sequence))
        for i, j in ta.runs_of_rows(np.concatenate([[0], np.cumsum(held)]), 2 << 20):
            a, b, n = first[i], first[j], held[i:j]
            ends = np.concatenate([[0], np.cumsum(np.where(n & n - 1, length, n))])
            ids = np.full(ends[-1], pad_id, np.int32)
            ids[ta.ragged(ends[:-1], n)] = _ids(rows["ids"].slice(a, b - a), int(n.sum()))
            names = ["offset", "id", "start", "length", "doc_tokens"]
            pieces = pa.StructArray.from_arrays([rows[c].slice(a, b - a) for c in names], names)
            yield pa.record_batch({
                "sequence_id": pa.array(sequence[first[i:j]]), "n_tokens": pa.array(n),
                "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                "pieces": pa.ListArray.from_arrays(pa.array(first[i:j + 1] - a, pa.int32()), pieces)})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = []
        for batch in batches:
            if batch.num_rows:
                batch = pa.concat_batches([*rest, batch])
                sequence = np.asarray(batch["sequence_id"])
                last = int(np.searchsorted(sequence, sequence[-1]))  # the last sequence may go on in the next batch
                if last:
                    yield from whole(batch.slice(0, last))
                rest = [batch.slice(last)]
        for batch in rest:
            yield from whole(batch)

    return packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(
        join, "sequence_id long, n_tokens long, ids array<int>, "
              "pieces array<struct<offset: long, id: long, start: long, length: long, doc_tokens: long>>")


def piece_digests(found: DataFrame) -> DataFrame:
    """One row per piece of ``sequences``, with the checksum of its ids as they stand there."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = batch["ids"], batch["pieces"]
            row, held = np.asarray(pieces.value_parent_indices()), pieces.flatten()
            first = np.asarray(ids.offsets)[row] + np.asarray(held.field("offset"))
            last = first + np.asarray(held.field("length"))
            values = np.asarray(ids.values).astype("<u4")
            sums = [checksum(values[a:b]) for a, b in zip(first.tolist(), last.tolist())]
            yield pa.record_batch({
                "id": held.field("id"), "start": held.field("start"), "length": held.field("length"), "ids_crc32": pa.array(sums, pa.int64()),
                "doc_tokens": held.field("doc_tokens"), "sequence_id": batch["sequence_id"].take(pa.array(row)), "offset": held.field("offset")})

    return found.mapInArrow(read, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` packed into sequences of 2,048 tokens, read back piece by piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=1)
    return piece_digests(sequences(packed, pad_id=0)).withColumnRenamed("id", "doc_id")
