"""Token ids of many texts at once, by encoding each distinct piece of text once.

Merges of a byte-pair vocabulary never reach over the start of a run of white
space, so a text may be cut there and its pieces encoded by themselves. Most
pieces are words that come again and again: each batch encodes its new distinct
pieces only and looks the others up. What is known stays with the Python
worker for later batches and tasks, up to a set number of pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa

from careops.llm import textarrays as ta

#: Last bytes of white space beyond ASCII in UTF-8, and the bytes before them.
_WIDE_LAST = np.zeros(256, bool)
_WIDE_LAST[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_WIDE_BEFORE = np.zeros(256, bool)
_WIDE_BEFORE[[0xC2, 0x80, 0x81, 0x9A]] = True
KNOWN_PIECES = 1_000_000


def before_space(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Starts of pieces: of each row that isn't empty, and of white space that follows something else."""
    space = ta.SPACE[data]
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        cut[1:] = space[1:] & ~space[:-1]
        at = np.flatnonzero(cut)
        at = at[data[at - 1] >= 0x80]
        cut[at[_WIDE_LAST[data[at - 1]] & _WIDE_BEFORE[data[at - 2]]]] = False
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


class _Places:
    """Numbers 0, 1, 2, ... of 64-bit keys, in open addressing."""

    def __init__(self):
        self.count = 0
        self._keys, self._places = np.zeros(1 << 16, np.uint64), np.full(1 << 16, -1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, -1 if it has none."""
        mask = np.uint64(len(self._keys) - 1)
        found = np.full(len(keys), -1, np.int32)
        rest, slot = np.arange(len(keys)), (keys & mask).astype(np.int64)
        while len(rest):
            place = self._places[slot]
            hit = self._keys[slot] == keys[rest]
            found[rest[hit]] = place[hit]
            on = ~hit & (place >= 0)
            rest, slot = rest[on], (slot[on] + 1) & int(mask)
        return found

    def add(self, keys: np.ndarray) -> None:
        """Numbers new, distinct keys in their order."""
        if 2 * (self.count + len(keys)) > len(self._keys):
            held = self._places >= 0
            old, places = self._keys[held], self._places[held]
            size = 1 << int(4 * (self.count + len(keys))).bit_length()
            self._keys, self._places = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
            self._put(old, places)
        self._put(keys, np.arange(self.count, self.count + len(keys), dtype=np.int32))
        self.count += len(keys)

    def _put(self, keys: np.ndarray, places: np.ndarray) -> None:
        mask = len(self._keys) - 1
        slot = (keys & np.uint64(mask)).astype(np.int64)
        while len(keys):
            free = np.flatnonzero(self._places[slot] < 0)
            self._places[slot[free]] = places[free]  # of several for one slot, the last stays
            self._keys[slot[free]] = keys[free]
            out = self._places[slot] != places
            keys, places, slot = keys[out], places[out], (slot[out] + 1) & mask


class Pieces:
    """Encodes texts piece by piece.

    ``encode`` gives, for new pieces in a binary array, their ids end to end
    and the number of ids of each. Pieces are told apart by 64-bit hashes.
    ``kind`` is the type that ids have.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
                 cut: Callable[[np.ndarray, np.ndarray], np.ndarray] = before_space, most: int = KNOWN_PIECES, kind: type = np.uint16):
        self._encode, self._cut, self._most, self._kind = encode, cut, most, kind
        self._forget()

    def _forget(self) -> None:
        self._places = _Places()
        self._ids, self._ends = np.zeros(0, self._kind), np.zeros(1, np.int64)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows end to end, and the rows' n + 1 bounds among them."""
        ids, counts = [np.zeros(0, self._kind)], [np.zeros(1, np.int64)]
        for i, j in ta.runs_of_rows(bounds, 1 << 20):
            found, ends = self._some(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
            ids.append(found)
            counts.append(np.diff(ends))
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def _some(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._cut(data, bounds)
        if not len(starts):
            return np.zeros(0, self._kind), np.zeros(len(bounds), np.int64)
        edges = np.append(starts, len(data))
        keys = ta.word_hashes(data, starts, edges[1:])
        place = self._places.find(keys)
        if (place < 0).any():
            if self._places.count > self._most:
                self._forget()
                place[:] = -1
            unknown = np.flatnonzero(place < 0)
            fresh, first = np.unique(keys[unknown], return_index=True)
            pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
                None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]).take(pa.array(unknown[first]))
            ids, counts = self._encode(pieces)
            self._places.add(fresh)
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
            place = self._places.find(keys)
        begin = self._ends[place]
        counts = self._ends[place + 1] - begin
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self._ids[ta.ragged(begin, counts)], ends[np.searchsorted(starts, bounds)]


@cache
def byte_pieces(path: str) -> Pieces:
    """An encoder by a byte-level vocabulary file of the tokenizers library, without special tokens added."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokens = tokenizer.get_vocab()
    kind = np.uint16 if max(tokens.values()) < 1 << 16 else np.uint32
    size = np.zeros(max(tokens.values()) + 1, np.int64)
    for token, i in tokens.items():
        size[i] = len(token)  # a token has one character for each of its bytes

    def ids_of(texts: list[str]) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(np.array(x.ids, kind) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False))])

    def encode(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pieces are joined for few calls, those first that begin with white space and end otherwise."""
        data, bounds = ta.flat(pieces)
        joins = ta.SPACE[data[bounds[:-1]]] & ~ta.SPACE[data[bounds[1:] - 1]]
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        texts = pieces.take(pa.array(order)).cast(pa.large_string()).to_pylist()
        n = int(joins.sum())
        found = ids_of(["".join(texts[i:min(i + 500, n)]) for i in range(0, n, 500)] + texts[n:])
        ends = np.cumsum(np.diff(bounds)[order])
        cut = np.concatenate([[0], np.searchsorted(np.cumsum(size[found]), ends, "right")])
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        counts = np.diff(cut)[back]
        return found[ta.ragged(cut[:-1][back], counts)], counts

    return Pieces(encode, kind=kind)
