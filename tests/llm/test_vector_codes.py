"""Vector codes against codebooks learned by comparing every part with every entry."""

import numpy as np

from careops.llm import vector_codes

rnd = np.random.default_rng(2)


def plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks; ``vectors`` are integers in order of their ids."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for last in [*[False] * rounds, True]:
        far = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        code = far.argmin(2)
        if last:
            return code, far.min(2).sum(1), books
        for p in range(parts):
            for e in range(books.shape[1]):
                if (code[:, p] == e).any():
                    books[p, e] = cut[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()


def test_codes_equal_a_full_comparison(spark):
    vectors = np.round(rnd.normal(0, 0.3, (400, 8)), 1).astype(np.float32)  # rounded, so that many distances tie
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [1.0, float("inf")] * 4, 1), (904, [], 1), (905, [1.0] * 4, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code int").repartition(5)
    coded, books = vector_codes.compress(frame, parts=4, entries=20, rounds=3)
    code, error, expected = plain(np.floor(1024 * vectors.astype(np.float64)).astype(np.int64), 4, 20, 3)
    assert (books == expected).all()
    got = sorted(coded.collect())
    assert [r["vec_id"] for r in got] == list(range(400))
    assert [list(r["code"]) for r in got] == code.tolist() and [r["error"] for r in got] == error.tolist()


def test_search_stops_early_but_never_too_early():
    for wide, spread in ((2, 3), (16, 400), (5, 1 << 24)):
        parts, entries = rnd.integers(-spread, spread, (300, wide)), rnd.integers(-spread, spread, (50, wide))
        far = ((parts[:, None] - entries[None]) ** 2).sum(2)
        code, best = vector_codes.nearest(parts, entries)
        assert (code == far.argmin(1)).all() and (best == far.min(1)).all()


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0]), (3, [1.0, 2.0]), (3, [1.0, 2.0])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress(frame, parts=2)
    assert [r["error"] for r in coded.collect()] == [0, 0, 0] and books.shape == (2, 3, 1)
    coded, books = vector_codes.compress(frame.where("false"))
    assert coded.count() == 0 and books.size == 0
