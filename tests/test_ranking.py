"""Distributed ranking equals SQL RANK() computed by brute force."""

import random

from careops.operators.ranking import rank_desc


def test_rank_desc_with_ties_and_nulls(spark):
    rng = random.Random(7)
    values = [rng.choice([None] + list(range(40))) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["rank"] for r in rank_desc(df, "v", ranges=5).collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i] == len(non_null) + 1
        else:
            assert got[i] == 1 + sum(1 for w in non_null if w > v)


def test_rank_desc_single_value(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "id int, v int")
    assert sorted(r["rank"] for r in rank_desc(df, "v").collect()) == [1, 1, 1]


def test_number_rows_across_many_ranges(spark):
    from careops.operators.ids import number_rows
    rng = random.Random(3)
    seqs = rng.sample(range(10_000), 700)
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    base = spark.createDataFrame([(41,)], "_m bigint")
    got = {r["seq"]: r["new_id"] for r in number_rows(df, base, width=7).collect()}
    assert got == {s: 41 + i for i, s in enumerate(sorted(seqs), start=1)}
