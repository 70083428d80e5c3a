"""Near copies of documents: a similarity join on shingle sets by T-occurrence search.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold. Then a document of n shingles shares at least T of them
with the other, so its partners are those that occur T times or more in the
inverted lists of its shingles.

1. Shingles that occur in one document only have no use in a list (see
   ``recurrence``). Documents left with less than T shingles link with nothing.
2. Equal sets are linked at once; one of them takes part in the search and
   counts for all its copies.
3. Documents that share one of their rarest shingles (as many as leave T - 1
   others) may link; common passages and lines come last and join nothing. The groups that this makes
   are dealt over tasks; a large group is cut into parts, and each pair of
   parts is a task of its own.
4. In a task, DivideSkip finds the partners of each document: its short lists
   are merged and the occurrences counted; in its T - 1 longest, only the
   documents found so are looked up, by binary search. Where these are so many
   that reading the long lists is cheaper, they are read. Every pair is checked.
   What leaves a task is not all pairs, but for each document the number of its
   links and one document that it is connected with.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.llm import recurrence as rec
from careops.llm import textarrays as ta
from careops.functions.components import components
from careops.session import materialize

PART = 2000  # documents in one part of a large group
LOOKUP = 16  # a binary search takes as long as reading about so many places of a list


def shingle_sets(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, in order within each, and the texts' bounds among them."""
    data, bounds = ta.flat(texts)
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for i, j in ta.runs_of_rows(bounds):
        part, edge = ta.LOWER[data[bounds[i]:bounds[j]]], bounds[i:j + 1] - bounds[i]
        starts, ends, first = ta.words(part, edge)
        n = np.diff(first)
        number = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        at, length = ta.ragged(first[:-1], number), np.repeat(np.minimum(n, size), number)
        found = ta.window_hashes(ta.word_hashes(part, starts, ends), at, length) if len(at) else keys[0]
        row = np.repeat(np.arange(j - i), number)
        order = np.lexsort((found, row))
        found, row = found[order], row[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
        keys.append(found[new])
        counts.append(np.bincount(row[new], minlength=j - i))
    return np.concatenate(keys), np.cumsum(np.concatenate(counts))


def _least(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest shingles that a set of this size shares with a similar one."""
    return -(-size * percent // 100)


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    up = parent[at]
    while (up != (above := parent[up])).any():
        up = above
    return up


def search(sets: list[np.ndarray], sizes: np.ndarray, copies: np.ndarray, percent: int, side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set the copies of all similar sets, and the first set that links lead to.

    ``sets`` are ordered arrays of the shingles that recur, ``sizes`` the sizes
    of the whole sets. Two sets link when 100 * shared >= percent * union; with
    ``side``, only links between side 0 and side 1 are looked for.
    """
    flat = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keys, lists = np.unique(flat, return_inverse=True)
    order = np.argsort(lists, kind="stable")
    posted, begin = owner[order], np.concatenate([[0], np.cumsum(np.bincount(lists, minlength=len(keys)))])
    places = lists[order] * len(sets) + posted  # in order: by list, then by set
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    earlier = np.zeros(len(keys), np.int64)  # how many sets before this one are in each list
    linked, parent = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for i in range(len(sets)):
        own = lists[bounds[i]:bounds[i + 1]]
        length = earlier[own]
        earlier[own] += 1
        short = len(own) - int(_least(int(sizes[i]), percent)) + 1  # the others are the T - 1 longest: a partner is in a short one too
        if short < 1:
            continue
        by_length = np.argsort(length, kind="stable")
        own, length = own[by_length], length[by_length]
        shared = np.bincount(posted[ta.ragged(begin[own[:short]], length[:short])], minlength=i)
        found = np.flatnonzero(shared)
        if side is not None:
            found = found[side[found] != side[i]]
        needed = -(-percent * (sizes[i] + sizes[found]) // (100 + percent))
        may = (shared[found] + len(own) - short >= needed) & (np.minimum(sizes[found], len(own)) >= needed)
        found, needed = found[may], needed[may]
        if not len(found):
            continue
        own, length = own[short:], length[short:]
        if len(found) * len(own) * LOOKUP < length.sum():
            sought = own[:, None] * len(sets) + found
            at = np.minimum(np.searchsorted(places, sought), len(places) - 1)
            more = (places[at] == sought).sum(axis=0)
        else:
            more = np.bincount(posted[ta.ragged(begin[own], length)], minlength=i)[found]
        found = found[shared[found] + more >= needed]
        if len(found):
            linked[i] += copies[found].sum()
            linked[found] += copies[i]
            roots = _roots(parent, found)
            parent[roots] = parent[found] = parent[i] = roots.min()
    return linked, _roots(parent, np.arange(len(sets)))


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80,
                blocks: int | None = None, part: int = PART) -> DataFrame:
    """(id, n_shingles, component_id, n_links): documents connected by links of at least ``percent`` % Jaccard similarity.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a
    text with fewer words than ``shingle`` has them all as its one shingle.
    ``component_id`` is the least id that links lead to, the document's own
    included (null ids are above all others); ``n_links`` is the number of other
    rows that the document itself is similar to. Null texts and texts without
    words link with nothing. Each row has its result, repeated rows and ids
    too; other columns are left out.
    """
    blocks = blocks or rec.block_count(docs, text)
    placed = rec.in_blocks(docs, text, blocks, [id])

    def keys_of(table: pa.Table) -> np.ndarray:
        return shingle_sets(table["text"], shingle)[0]

    def sets_of(table: pa.Table, marks: pa.Table) -> pa.Table:
        keys, bounds = shingle_sets(table["text"], shingle)
        known, seen = rec.counted(keys, blocks, marks)
        often = seen[np.searchsorted(known, keys)]
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.lexsort((keys, often, row))  # in each set, the rarest shingles first
        rarest, again = keys[order], often[order] > 1
        n, held = np.diff(bounds), np.diff(np.concatenate([[0], np.cumsum(again)])[bounds])
        may = (n > 0) & (held >= _least(n, percent))
        found = [rarest[a:b][again[a:b]].tobytes() if ok else None for a, b, ok in zip(bounds[:-1].tolist(), bounds[1:].tolist(), may.tolist())]
        return pa.table({"row": table["row"], "n": pa.array(n), "shingles": pa.array(found, pa.binary()),
                         "digest": pa.array([hashlib.blake2b(keys[a:b].tobytes(), digest_size=16).digest() if ok else None
                                             for a, b, ok in zip(bounds[:-1].tolist(), bounds[1:].tolist(), may.tolist())], pa.binary())})

    measured = placed.groupBy("block").cogroup(rec.marks_of(placed, keys_of, blocks, rec.count).groupBy("block")).applyInArrow(
        sets_of, rec.with_row(placed, "n long, shingles binary, digest binary"))
    measured = materialize(measured.select(F.monotonically_increasing_id().alias("node"), F.col("row.c0").alias("id"), "n", "shingles", "digest"))
    may = measured.where("shingles is not null").select("node", "n", "shingles", "digest")
    first = materialize(may.groupBy("digest").agg(F.min("node").alias("lead"), F.count("*").alias("copies")))
    equal = may.join(first, "digest").select("node", "lead", "copies", "n", "shingles")
    searched = materialize(_searched(equal.where("node = lead").select("node", "copies", "n", "shingles"), percent, part))
    links = equal.where("node <> lead").select(F.col("node").alias("a"), F.col("lead").alias("b")).unionByName(searched.select("a", "b"))
    others = searched.groupBy(F.col("a").alias("lead")).agg(F.sum("linked").alias("linked"))
    counted = may.select("node", "digest").join(first.join(others, "lead", "left"), "digest").select(
        "node", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    joined = materialize(measured.select("node", "id", "n").join(components(links).hint("merge"), "node", "left").join(counted, "node", "left").select(
        "id", "n", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    least = materialize(joined.groupBy("component").agg(F.min("id").alias("component_id")))
    return joined.join(least, "component").select("id", F.col("n").alias("n_shingles"), "component_id", "n_links")


def _searched(sets: DataFrame, percent: int, part: int) -> DataFrame:
    """(a, b, linked) for (node, copies, n, shingles): links that connect the similar ones, and the copies of all sets similar to a.

    The rows of one ``a`` add up: each pair of sets is counted in one task only.
    """
    def first_keys(batches):
        for batch in batches:
            node, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, n, held in zip(*(batch[c].to_pylist() for c in ("node", "n", "shingles"))):
                held = np.frombuffer(held, np.int64)
                keys.append(held[:len(held) - _least(n, percent) + 1])
                node.append(np.full(len(keys[-1]), i))
            yield pa.record_batch([pa.array(np.concatenate(node)), pa.array(np.concatenate(keys))], names=["node", "key"])

    listed = materialize(sets.mapInArrow(first_keys, "node long, key long"))
    heads = materialize(listed.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("size")).where("size > 1"))
    groups = components(listed.join(heads, "key").select(F.col("node").alias("a"), "b").distinct())
    sizes = groups.groupBy("component").count()
    # small groups share a task; of a large one, each pair of its parts has a task
    parts = F.ceil(F.col("count") / part)
    own = F.pmod(F.xxhash64("node"), parts)
    dealt = (sets.join(groups.join(materialize(sizes).hint("merge"), "component").hint("merge"), "node").withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("node", "copies", "n", "shingles", F.when(F.col("parts") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(509))).alias("task"),
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own"))

    def find(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        sets = [np.sort(np.frombuffer(x, np.uint64)) for x in table["shingles"].to_pylist()]
        side = np.asarray(table["own"]) if key[1].as_py() != key[2].as_py() else None
        linked, root = search(sets, np.asarray(table["n"]), np.asarray(table["copies"]), percent, side)
        node, some = np.asarray(table["node"]), np.flatnonzero(linked)
        return pa.table({"a": node[some], "b": node[root[some]], "linked": linked[some]})

    return dealt.groupBy("task", "low", "high").applyInArrow(find, "a long, b long, linked long")


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group that ``near_copies`` finds: the one of least id, a null id being above all others.

    Rows that share an id are told apart by their texts, and of a row that is
    stored twice one stays. Rows without words always stay.
    """
    own = F.col(f"`{id}`")
    name = F.struct(own.isNull().alias("none"), own.alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("mark"))
    found = materialize(near_copies(docs.select(name.alias("name"), F.col(f"`{text}`").alias("text")), "name", "text", shingle, percent).where("n_shingles > 0"))
    gone = found.where("id <> component_id").select("id").distinct()
    twice = materialize(found.where("id = component_id").groupBy("id").count().where("count > 1").select("id"))
    kept = docs.join(gone, name == gone["id"], "left_anti")
    if twice.isEmpty():
        return kept
    return kept.join(twice, name == twice["id"], "left_anti").unionByName(docs.join(twice, name == twice["id"], "left_semi").dropDuplicates([id, text]))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` connected by 85 % similarity of their sets of four-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_copies(docs, shingle=4, percent=85).withColumnRenamed("id", "doc_id")
