"""Token ids of a corpus in binary files of equal-length sequences.

A corpus becomes a folder of Arrow files. Every file holds record batches of
fixed-size lists: ``ids``, sequences of ``length`` token ids, and ``mask``,
true where an id belongs to a document. The buffers are stored as they lie in
memory, so a reader maps a file and takes any sequence without a copy. The
documents of one file follow one another without gaps, in ascending order of
their ids; only a file's last sequence is padded. ``index`` beside the files, a
Parquet table, tells where each document lies.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careops.llm import pieces
from careops.llm import textarrays as ta
from careops.session import new_run_dir

BATCH = 512  # sequences in a record batch


def _uri(folder: str) -> str:
    """The folder as Arrow names it; Spark's names for S3 are unknown there."""
    return re.sub("^s3[an]://", "s3://", folder)


def _file(folder: str, part: int) -> tuple[fs.FileSystem, str]:
    store, path = fs.FileSystem.from_uri(_uri(folder))
    return store, f"{path}/part-{part:06d}.arrow"


class _Writer:
    """Writes one file under another name first, so that a lost task leaves no half file behind."""

    def __init__(self, folder: str, part: int, length: int, kind: np.dtype):
        self.store, self.path = _file(folder, part)
        self.length, self.rest = length, np.zeros(0, kind)
        self.new = f"{self.path}.{uuid.uuid4().hex}"
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)})
        self.sink = self.store.open_output_stream(self.new)
        self.out = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids])
        step = BATCH * self.length
        full = len(ids) // step * step
        for i in range(0, full, step):
            self._batch(ids[i:i + step], step)
        self.rest = ids[full:]

    def _batch(self, ids: np.ndarray, used: int) -> None:
        self.out.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < used), self.length)], schema=self.schema))

    def close(self) -> None:
        if len(self.rest):
            self._batch(np.pad(self.rest, (0, -len(self.rest) % self.length)), len(self.rest))
        self.out.close()
        self.sink.close()
        self.store.move(self.new, self.path)


class TokenFile:
    """Ids and masks of one file; a local file is mapped, not read."""

    def __init__(self, folder: str, part: int):
        store, path = _file(folder, part)
        local = isinstance(store, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.length = self._file.schema.field("ids").type.list_size
        self._at, self._batch = -1, None

    def _of(self, i: int) -> pa.RecordBatch:
        if i != self._at:
            self._at, self._batch = i, self._file.get_batch(i)
        return self._batch

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the i-th sequence."""
        batch, i = self._of(i // BATCH), i % BATCH
        return batch["ids"][i].values.to_numpy(), batch["mask"][i].values.to_numpy(zero_copy_only=False)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids of the file from ``start`` up to ``end``, over the bounds of sequences."""
        step, found = BATCH * self.length, []
        while start < end:
            i, first = divmod(start, step)
            found.append(self._of(i)["ids"].values.to_numpy()[first:first + end - start])
            start += len(found[-1])
        return found[0] if len(found) == 1 else np.concatenate(found or [np.zeros(0, np.uint16)])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text",
                      length: int = 2048) -> None:
    """Encodes every text, appends ``end_id``, and writes the ids to ``folder``.

    ``folder`` is new and on storage that all executors share. A null or empty
    text is its end id alone; rows with a null id come first; rows that share
    an id follow one another, ordered by a hash of their text. Other columns
    are left out.
    """
    store, path = fs.FileSystem.from_uri(_uri(folder))
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, out, before = pieces.byte_pieces(tokenizer), TaskContext.get().partitionId(), None, 0
        for batch in batches:
            data, bounds = ta.flat(batch["text"])
            for i, j in ta.runs_of_rows(bounds, 8 << 20):
                ids, ends = encode(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                ids = np.insert(ids, ends[1:], end_id)
                out = out or _Writer(folder, part, length, ids.dtype)
                out.add(ids)
                counts = np.diff(ends) + 1
                starts = before + np.cumsum(counts) - counts
                before += len(ids)
                yield pa.record_batch({"id": batch["id"].slice(i, j - i), "part": pa.array(np.full(j - i, part)),
                                       "start": pa.array(starts), "n_tokens": pa.array(counts)})
        if out:
            out.close()

    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    (rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), F.xxhash64("text"))
     .mapInArrow(write, "id long, part long, start long, n_tokens long").write.parquet(f"{folder}/index"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies: (id, part, start in the part, n_tokens, corpus_start)."""
    index = spark.read.parquet(f"{folder}/index")
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row for each file
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return index.join(before, "part").select("id", "part", "start", "n_tokens", (F.col("before") + F.col("start")).alias("corpus_start"))


def map_documents(index: DataFrame, folder: str, function, schema: str) -> DataFrame:
    """``function`` of the ids of each document in the files: (id, corpus_start, n_tokens, and ``schema``'s one column)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, file = None, None
        for batch in batches:
            found = []
            for at, start, n in zip(*(batch[c].to_pylist() for c in ("part", "start", "n_tokens"))):
                if at != part:
                    part, file = at, TokenFile(folder, at)
                found.append(function(file.ids(start, start + n)))
            yield pa.record_batch([batch["id"], batch["corpus_start"], batch["n_tokens"], pa.array(found)],
                                  names=["id", "corpus_start", "n_tokens", schema.split()[0]])

    return index.select("id", "part", "start", "n_tokens", "corpus_start").mapInArrow(read, f"id long, corpus_start long, n_tokens long, {schema}")


def checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``documents`` as token files and reads them back: place, length and checksum of each document."""
    files = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=2)
    return map_documents(token_index(spark, files), files, checksum, "ids_crc32 long").select(
        F.col("id").alias("doc_id"), F.col("corpus_start").alias("start"), "n_tokens", "ids_crc32")
