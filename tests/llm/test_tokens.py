"""Token files, packing and piece encoding against the tokenizer libraries, text by text."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from careops.llm import packing, piece_bpe, token_files
from careops.session import new_run_dir

BYTES = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
PIECES = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
#: Made-up texts with what trips an encoder: blanks of all kinds, marks, bytes beyond the vocabulary.
TEXTS = ["", None, " ", "a", "  a   b ", "\n\nx\ty\n", "▁a ▁ b▁▁ c", "日本語 テキスト", "ab" * 400, "x" + " " * 70 + "y", "<s> </s>", "é\x00z 😀",
         "q 　\n k", "don't it's 12ab!!", "word " * 3000]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "a", 0), (3, "a", 0)], "doc_id long, text string, part int")


@pytest.fixture(scope="module")
def expected():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTES)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in [*enumerate(TEXTS), (None, "a")]}


def test_token_files(spark, docs, expected):
    folder = new_run_dir(spark, "tokens-test")
    token_files.write_token_files(docs, folder, BYTES, end_id=2, length=64)
    found = token_files.map_documents(token_files.token_index(spark, folder), folder, token_files.checksum, "sum long").collect()
    at = 0
    for r in sorted(found, key=lambda r: r["corpus_start"]):
        ids = expected[r["id"]] + [2]
        assert (r["corpus_start"], r["n_tokens"], r["sum"]) == (at, len(ids), crc(ids))
        at += len(ids)
    assert len(found) == len(TEXTS) + 2
    ids, mask = token_files.TokenFile(folder, 0).sequence(0)
    assert len(ids) == len(mask) == 64 and mask.any()


def test_store_of_a_folder():
    """A made-up bucket: Spark's names for S3 lead to Arrow's S3 store."""
    uri = token_files._uri("s3a://corpus/ids?region=us-east-1")
    assert uri == token_files._uri("s3n://corpus/ids?region=us-east-1") == "s3://corpus/ids?region=us-east-1"
    assert token_files._uri("file:///data/s3a://ids") == "file:///data/s3a://ids"


def test_packing(spark, docs, expected):
    rows = packing.pack_documents(docs, BYTES, end_id=1, length=128).collect()
    sequences = {}
    for r in rows:
        ids = expected[r["id"]] + [1]
        assert r["doc_tokens"] == len(ids) and r["ids_crc32"] == crc(ids[r["start"]:r["start"] + r["length"]])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
    assert sum(r["length"] for r in rows) == sum(len(expected[i]) + 1 for i in [*range(len(TEXTS)), None, 3])


def test_packed_sequences_hold_all_ids(spark, docs, expected):
    found = packing.sequences(packing.pack_documents(docs, BYTES, end_id=1, length=128), pad_id=0, length=128).collect()
    held = {}
    for r in found:
        n = r["n_tokens"]
        assert len(r["ids"]) == (n if n & (n - 1) == 0 else 128) and not any(r["ids"][n:])
        assert sum(p["length"] for p in r["pieces"]) == n
        for p in r["pieces"]:
            ids = r["ids"][p["offset"]:p["offset"] + p["length"]]
            assert ids == (expected[p["id"]] + [1])[p["start"]:p["start"] + p["length"]]
            held[p["id"]] = held.get(p["id"], 0) + len(ids)
    rows = [*range(len(TEXTS)), None, 3]
    assert held == {i: rows.count(i) * (len(expected[i]) + 1) for i in rows}


def test_packing_moves_ids_once(spark, docs):
    """Token ids are the bulk of the data: one shuffle brings them to their sequences, and no other step sends them."""
    found = packing.sequences(packing.pack_documents(docs, BYTES, end_id=1, length=128), pad_id=0, length=128)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    moves = [line for line in plan.splitlines() if "RepartitionByExpression" in line or "Join" in line]
    assert len(moves) == 2 and "RepartitionByExpression [sequence_id" in moves[0] and "rightHint=(strategy=broadcast)" in moves[1]
    assert plan.count("place(") == 1


def test_sequences_that_go_on_in_the_next_batch(spark, docs, expected):
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = packing.sequences(packing.pack_documents(docs, BYTES, end_id=1, length=128), pad_id=0, length=128).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert len({r["sequence_id"] for r in found}) == len(found)
    assert sum(r["n_tokens"] for r in found) == sum(len(expected[i]) + 1 for i in [*range(len(TEXTS)), None, 3])


def test_plan_uses_every_tail_once_with_little_padding():
    rnd = np.random.default_rng(5)
    histogram = np.bincount(rnd.integers(1, 512, 20000), minlength=512)
    left = histogram.copy()
    planned = packing.plan(histogram)
    for row, times in planned:
        assert sum(row) <= 512
        np.subtract.at(left, row, times)
    assert not left.any()
    assert sum(times for _, times in planned) * 512 < 1.01 * (histogram * np.arange(512)).sum()


def test_pieces_equal_the_library():
    import sentencepiece

    library, own = sentencepiece.SentencePieceProcessor(model_file=PIECES), piece_bpe.PieceModel(PIECES)
    rnd = random.Random(4)
    texts = [t or "" for t in TEXTS] + ["".join(rnd.choice(" ▁abeht\né") for _ in range(rnd.randrange(60))) for _ in range(500)]
    ids, bounds = own.encode(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == library.encode(texts)
    assert [own.decode(x) for x in found] == [library.decode(x) for x in found]
    loose = [[rnd.choice([35, 3 + rnd.randrange(256), rnd.randrange(3000)]) for _ in range(6)] for _ in range(500)]
    assert [own.decode(x) for x in loose] == [library.decode(x) for x in loose]


def test_encode_and_decode_frames(spark, docs):
    back = piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs, PIECES), PIECES).collect()
    assert sorted(r["text"] for r in back) == sorted((t or "").replace("▁", " ") for t in [*TEXTS, "a", "a"])


def test_empty_table(spark, docs):
    none = docs.where("false")
    assert packing.pack_documents(none, BYTES, end_id=1).count() == 0
    assert piece_bpe.encode_pieces(none, PIECES).count() == 0
