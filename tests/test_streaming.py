"""Streaming admission equals batch admission, across a stop and a restart."""

import os

from pyspark.sql import functions as F

from careops.operators import admission
from careops.sources.tables import Tables
from careops.streaming import appointment_requests as stream


def _write_parts(log, folder, parts):
    """Write the log as ``parts`` files in seq order, each its own commit of the folder."""
    bounds = log.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    lo = None
    for i, hi in enumerate(bounds + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > lo)
        if hi is not None:
            cond = cond & (F.col("seq") <= hi)
        log.where(cond).coalesce(1).write.parquet(f"{folder}/part{i}")
        lo = hi


def test_stream_survives_restart(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    tables = Tables.at(spark, path)
    log = tables.raw("form_request")
    staged = f"{scratch}/staged"
    _write_parts(log, staged, 4)
    source = f"{scratch}/source"
    os.makedirs(source)
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def publish(i):
        # Move one staged file into the watched folder, as an upstream writer would.
        for f in os.listdir(f"{staged}/part{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{staged}/part{i}/{f}", f"{source}/part{i}.parquet")

    publish(0)
    publish(1)
    q = stream.run(tables, source, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    first = stream.results(spark, out).count()
    publish(2)
    publish(3)
    q = stream.run(tables, source, out, ck, max_files_per_trigger=1)
    q.awaitTermination()

    got = {r["seq"]: tuple(r) for r in stream.results(spark, out).collect()}
    expected = {r["seq"]: tuple(r) for r in admission.admit_strict(tables).collect()}
    assert 0 < first < len(expected)
    assert got == expected
    accepted = spark.read.parquet(f"{out}/accepted")
    n_ok = sum(1 for r in expected.values() if r[-1] is None)
    assert accepted.count() == n_ok
    assert accepted.select("appt_id").distinct().count() == n_ok
    assert spark.read.parquet(f"{out}/audit").count() == n_ok


def test_replayed_batch_overwrites_its_own_output(spark, data_dir, scratch):
    # A micro-batch interrupted after writing is replayed with the same id on restart.
    tables = Tables.at(spark, f"{data_dir}/sf0.001")
    log = tables.raw("form_request")
    out = f"{scratch}/out"
    process = stream._writer(tables, out, "strict", "2026-06-15 12:00:00")
    first, second = log.where(F.col("seq") % 2 == 0), log.where(F.col("seq") % 2 == 1)
    process(first, 0)
    process(second, 1)
    before = {r["seq"]: tuple(r) for r in stream.results(spark, out).collect()}
    process(second, 1)
    after = stream.results(spark, out)
    assert after.count() == len(before)
    assert {r["seq"]: tuple(r) for r in after.collect()} == before
    acc = spark.read.parquet(f"{out}/accepted")
    assert acc.count() == acc.select("appt_id").distinct().count()
