"""Long words of a regular build: sums of powers modulo 2**64 give both the same hash."""

import os

import pyarrow as pa

from careops.llm import near_copies, passages, piece_bpe, pieces
from careops.llm import textarrays as ta

#: Two made-up words of 2,048 letters, each the other with a and b exchanged.
PAIR = ["".join("ab"[(i.bit_count() + k) % 2] for i in range(2048)) for k in (0, 1)]


def test_hashes_differ():
    data, bounds = ta.flat(pa.array(PAIR))
    one, other = ta.word_hashes(data, bounds[:-1], bounds[1:])
    assert one != other


def test_token_ids_are_their_own():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = f"{folder}/byte_bpe_50k.json"
    ids, bounds = pieces.byte_pieces(path)(*ta.flat(pa.array(PAIR)))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in PAIR]
    path = f"{folder}/piece_bpe_32k.model"
    ids, bounds = piece_bpe.PieceModel(path).encode(pa.array(PAIR))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == SentencePieceProcessor(model_file=path).encode(PAIR)


def test_texts_are_not_copies(spark):
    docs = spark.createDataFrame([(i, " ".join([word] * 40)) for i, word in enumerate(PAIR)], "doc_id long, text string")
    assert {r["component_id"] for r in near_copies.near_copies(docs, shingle=4, percent=85).collect()} == {0, 1}
    single = spark.createDataFrame([(i, " ".join([f"w{k}" for k in range(34)] + [word])) for i, word in enumerate(PAIR)], "doc_id long, text string")
    kept = passages.remove_repeated_passages(single, window=35)
    assert sorted(r["n_removed"] for r in kept.collect()) == [0, 0]
