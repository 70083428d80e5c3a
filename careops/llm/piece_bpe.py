"""SentencePiece byte-pair encoding and decoding of many texts at once.

All new words of a batch are encoded together. Their characters form one flat
array of symbols; in each round every word finds its best pair of neighbours
(the least rank, the leftmost of equals), the pairs found merge at once, the
array is compacted, and finished words leave it, until no pair remains. Where
no piece that contains the merged one has a better rank, all pairs of the best
rank in a word merge in the same round, so long words take few rounds.
Characters outside the vocabulary become byte pieces.

Covers models of type BPE with byte fallback, the identity normalisation and a
blank put before each text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm import textarrays as ta
from careops.llm.pieces import Pieces, _Places

BLANK = "▁"
_NEVER = np.int64(1 << 30)


class PieceModel:
    """A SentencePiece BPE model read from its file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size, self.end_id = model.vocab_size(), model.eos_id()
        names = [model.id_to_piece(i) for i in range(self.size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(self.size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        known = {p: i for i, (p, s) in enumerate(zip(names, special)) if not s}
        self._symbol = np.full(0x110000, -1, np.int32)  # of each character: its piece, or a number of its own
        for i, char in enumerate(sorted({c for p in known for c in p})):
            self._symbol[ord(char)] = known.get(char, self.size + i)
        self._symbol[0x20] = self._symbol[ord(BLANK)]
        #: Rank of each piece; pieces of one score share it.
        scores = np.array([model.get_score(i) for i in range(self.size)])
        self._rank = np.searchsorted(np.unique(-scores), -scores)
        left, right, whole = [], [], []
        of = lambda p: int(self._symbol[ord(p)]) if len(p) == 1 else known.get(p, -1)
        for piece, i in known.items():
            for k in range(1, len(piece)):
                a, b = of(piece[:k]), of(piece[k:])
                if a >= 0 and b >= 0:
                    left.append(a), right.append(b), whole.append(i)
        left, right, self._whole = np.array(left), np.array(right), np.array(whole, np.int64)
        self._pairs = _Places()
        self._pairs.add(self._key(left, right))
        #: Pieces that may take part in a merge no worse than the one that made them.
        self._eager = np.zeros(self.size, bool)
        for part in (left, right):
            inner = part < self.size
            better = inner.copy()
            better[inner] = self._rank[self._whole[inner]] <= self._rank[part[inner]]
            self._eager[part[better]] = True
        self._bytes = [b"" if s else p.replace(BLANK, " ").encode() for p, s in zip(names, special)]
        for b, i in enumerate(self.byte_ids.tolist()):
            self._bytes[i] = bytes([b])
        #: The longest piece of blanks if all shorter ones exist with the same score and no piece of other characters is worse.
        blanks = sorted(len(p) for p in known if len(p) > 1 and not p.strip(BLANK))
        even = blanks == list(range(2, len(blanks) + 2)) and {self._rank[known[BLANK * n]] for n in blanks} == {self._rank.max()}
        self._blanks = len(blanks) + 1 if even else 0
        self._model = model
        self._pieces = Pieces(self._encode, self._cut)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ta.mix((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64))

    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Starts of words: blanks that follow no other blank.

        Equally good pieces of 2, 3, ... blanks fill a long row of blanks from
        the left with the longest of them, so such a row is cut there too.
        """
        blank = data == 0x20
        cut = np.zeros(len(data), bool)
        cut[1:] = blank[1:] & ~blank[:-1]
        at = np.flatnonzero(cut)
        cut[at[(at > 1) & (data[at - 1] == 0x81) & (data[at - 2] == 0x96)]] = False  # a blank written as its mark
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        if self._blanks > 1 and blank.any():
            starts = np.flatnonzero(blank & (cut | np.concatenate([[True], ~blank[:-1]])))
            other = np.append(np.flatnonzero(~blank | cut), len(data))
            size = other[np.searchsorted(other, starts, "right")] - starts
            more = np.maximum((size - self._blanks - 1) // self._blanks, 0)
            cut[np.repeat(starts, more) + (ta.ragged(np.zeros(len(more), np.int64), more) + 1) * self._blanks] = True
        return np.flatnonzero(cut)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of all words until no pair remains; ``word`` numbers the word of each symbol."""
        done, place = [], np.arange(len(symbols))
        while len(symbols):
            inner = np.flatnonzero(word[1:] == word[:-1])
            found = self._pairs.find(self._key(symbols[inner], symbols[inner + 1]))
            inner, found = inner[found >= 0], found[found >= 0]
            whole = self._whole[found]
            rank = self._rank[whole]
            first = np.ones(len(inner), bool)
            owner = word[inner]
            first[1:] = owner[1:] != owner[:-1]
            begin = np.flatnonzero(first)
            active = np.zeros(int(word[-1]) + 1, bool)
            active[owner] = True
            stay = active[word]
            done.append((place[~stay], symbols[~stay]))
            if not len(inner):
                break
            group = np.cumsum(first) - 1
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), begin)
            lead = best & 0xFFFFFFFF
            chosen = (rank == (best >> 32)[group]) & ~self._eager[whole]
            # neighbours that share a symbol merge in turn, from the left
            run = np.flatnonzero(chosen)
            fresh = np.ones(len(run), bool)
            fresh[1:] = (inner[run][1:] != inner[run][:-1] + 1)
            start = np.maximum.accumulate(np.where(fresh, np.arange(len(run)), 0))
            chosen[run[(np.arange(len(run)) - start) % 2 == 1]] = False
            mixed = np.zeros(len(begin), bool)  # words where an equally good pair is eager: one merge only
            mixed[group[(rank == (best >> 32)[group]) & self._eager[whole]]] = True
            chosen &= ~mixed[group]
            chosen[lead[mixed]] = True
            at = inner[chosen]
            symbols[at] = whole[chosen]
            stay[at + 1] = False
            symbols, word, place = symbols[stay], word[stay], place[stay]
        order = np.concatenate([np.zeros(0, np.int64), *(p for p, _ in done)])
        values = np.concatenate([np.zeros(0, np.int64), *(v for _, v in done)])
        sort = np.argsort(order)
        return order[sort], values[sort]

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = ta.flat(pieces)
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        word = np.searchsorted(bounds, begins, "right") - 1
        symbols = self._symbol[points].astype(np.int64)
        unknown = symbols < 0
        symbols[unknown] = self.size + 0x110000 + points[unknown]
        place, symbols = self._merge(symbols, word)
        # a symbol that is no piece becomes the bytes of its character
        size = np.diff(np.append(begins, len(data)))[place]
        counts = np.where(symbols < self.size, 1, size)
        at = ta.ragged(begins[place], counts)
        ids = self.byte_ids[data[at]]
        single = np.repeat(symbols < self.size, counts)
        ids[single] = symbols[symbols < self.size]
        return ids.astype(np.uint16 if self.size <= 1 << 16 else np.uint32), np.bincount(word[place], weights=counts, minlength=len(bounds) - 1).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, without an end id, and the texts' bounds; null counts as empty."""
        data, bounds = ta.flat(texts)
        full = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][full], 0x20)
        return self._pieces(data, bounds + np.concatenate([[0], np.cumsum(full)]))

    def decode(self, ids: list[int]) -> str:
        """The text of ids; control ids stand for nothing."""
        data = b"".join(map(self._bytes.__getitem__, ids))
        try:
            return (data[1:] if data[:1] == b" " and ids[0] != self.byte_ids[0x20] else data).decode()
        except UnicodeDecodeError:  # bytes that make no character: the library says what stands for them
            return self._model.decode(ids)


@cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, kept for later batches of the same Python worker."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text", function=None, schema: str = "ids array<int>") -> DataFrame:
    """(id, ids): the ids of each text with the end id last.

    A null or empty text is the end id alone; each row is encoded for itself,
    so repeated rows and ids do no harm. Other columns are left out.
    ``function(model, ids)``, if given, turns each list of ids into the columns
    that ``schema`` declares, in the same pass.
    """
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            _, bounds = ta.flat(batch["text"])
            for i, j in ta.runs_of_rows(bounds, 4 << 20):
                ids, ends = pieces.encode(batch["text"].slice(i, j - i))
                rows = [ids[a:b].tolist() + [pieces.end_id] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                columns = list(zip(*(function(pieces, x) for x in rows))) if function else [rows]
                yield pa.record_batch([batch["id"].slice(i, j - i), *(pa.array(c, pa.list_(pa.int32()) if not function else None) for c in columns)],
                                      names=["id", *names])

    return docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(
        run, f"id {docs.schema[id].dataType.simpleString()}, {schema}")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """(id, text) of the rows that ``encode_pieces`` gives; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            yield pa.record_batch([batch["id"], pa.array([pieces.decode(x or []) for x in batch["ids"].to_pylist()], pa.string())], names=["id", "text"])

    return encoded.select("id", "ids").mapInArrow(run, f"id {encoded.schema['id'].dataType.simpleString()}, text string")


_DECIMAL = [b"%d" % i for i in range(1 << 16)]


def _digest(model: PieceModel, ids: list[int]) -> tuple[int, str, str]:
    return (len(ids), hashlib.sha256(b" ".join(map(_DECIMAL.__getitem__, ids))).hexdigest(), hashlib.sha256(model.decode(ids).encode()).hexdigest())


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` encoded and decoded again: number of ids, and digests of the ids and of the decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", function=_digest,
                         schema="n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", "doc_id")
