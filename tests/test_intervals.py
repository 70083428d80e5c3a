"""Overlap joins against a comparison of all pairs, with visits from zero minutes to thousands of years."""

import datetime as dt
import random

from careops.operators.intervals import overlap_join


def _made_up(seed, count):
    rnd, rows = random.Random(seed), []
    for i in range(count):
        start = dt.datetime(2026, 6, 1) + dt.timedelta(minutes=15 * rnd.randrange(4 * 24 * 20))
        end = start + dt.timedelta(minutes=rnd.choice([0, 15, 30, 60, 61, 600, 10_000, 200_000, 30_000_000, -45]))
        rows.append((i, rnd.randrange(3), start, end))
    return rows + [(count, 0, dt.datetime(1, 1, 2), dt.datetime(9999, 12, 30)), (count + 1, 1, dt.datetime(2026, 6, 3), dt.datetime(9999, 12, 30))]


def test_overlaps_of_any_length_match_all_pairs(spark):
    left, right = _made_up(1, 150), _made_up(2, 150)
    a = spark.createDataFrame(left, "l long, k long, ls timestamp_ntz, le timestamp_ntz")
    b = spark.createDataFrame(right, "r long, k long, rs timestamp_ntz, re timestamp_ntz")
    pairs = sorted((x[0], y[0]) for x in left for y in right if x[1] == y[1] and x[2] < y[3] and y[2] < x[3])
    found = overlap_join(a, b, "k", "ls", "le", "rs", "re")
    assert sorted((x.l, x.r) for x in found.select("l", "r").collect()) == pairs
    some = overlap_join(a, b, "k", "ls", "le", "rs", "re", how="left_semi")
    assert {x.l for x in some.select("l").collect()} == {i for i, _ in pairs}
    none = overlap_join(a.where("false"), b, "k", "ls", "le", "rs", "re")
    assert none.count() == 0
