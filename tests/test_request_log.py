"""The request log applied, saved and streamed."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from careops.operators.replay import replay
from careops.plans.request_log import apply_log
from careops.sources.saved import SavedTables
from careops.sources.tables import Tables
from careops.streaming import audit_log


@pytest.fixture(scope="module")
def practice(spark, data_dir):
    return Tables.at(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def whole(practice):
    """The outcome of the whole log at once."""
    return replay(practice)


def test_stops_and_batches_do_not_matter(spark, practice, whole, scratch):
    log = practice.raw("form_request")
    source = f"{scratch}/requests"
    os.mkdir(source)

    def deliver(name, rows):
        rows.coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        shutil.copy(f"{scratch}/{name}/{part}", f"{source}/{name}.parquet")

    def run():
        audit_log.run(practice, source, f"{scratch}/saved", f"{scratch}/checkpoint", files_per_batch=1).awaitTermination()
        return SavedTables(spark, f"{scratch}/saved")

    middle = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    deliver("a", log.where(F.col("seq") <= middle))
    saved = run()
    first = saved.read("audit_log").count()
    files = saved.parts["audit_log"]
    # the job stopped after saving the batch but before the stream noted it: the batch comes again
    apply_log(saved, practice, log.where(F.col("seq") <= middle), batch=0)
    assert saved.number == 1
    deliver("b", log.where(F.col("seq") > middle))
    saved = run()
    assert files.items() < saved.parts["audit_log"].items()
    got = [tuple(r) for r in saved.read("audit_log").orderBy("log_id").collect()]
    assert got == [tuple(r) for r in whole.audit_log.orderBy("log_id").collect()]
    assert [r[0] for r in got] == list(range(1, len(got) + 1)) and len(got) > first > 0
    for name in ("appointment", "billing"):
        assert saved.read(name).exceptAll(whole.tables[name]).isEmpty() and whole.tables[name].exceptAll(saved.read(name)).isEmpty()
