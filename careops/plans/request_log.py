"""The whole request log as a job: applied in order, and the outcome saved.

Each run goes on from the tables saved before, and its outcome is saved in one
version: the changed tables, the new audit rows behind the old ones, and how
far the log is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careops.operators.common import DEFAULT_NOW
from careops.operators.replay import replay
from careops.sources.saved import SavedTables
from careops.sources.tables import Tables


def apply_log(saved: SavedTables, first: Tables, log: DataFrame, now: str = DEFAULT_NOW, batch: int | None = None) -> None:
    """Applies ``log`` to the tables saved last (at the beginning, those of ``first``) and saves the outcome.

    ``batch`` numbers the parts of a stream; one that is saved already is
    skipped. New ids follow all those ever given, also in earlier runs, so the
    result does not depend on how a log is cut.
    """
    if batch is not None and batch <= saved.notes.get("batch", -1):
        return
    before = saved.over(first)
    before.given = saved.notes.get("given", {})
    done = replay(before, log, now)
    with saved.save() as save:
        for name in sorted(done.tables.replaced):
            save.write(name, done.tables[name])
        save.append("audit_log", done.audit_log)
        save.notes["given"] = before.given | {r["table_name"]: r["largest"] for r in done.given.collect()}
        if batch is not None:
            save.notes["batch"] = batch


def request_log_audit(spark: SparkSession, path: str) -> DataFrame:
    """The audit-log rows that the request log of a folder adds, numbered behind the stored log."""
    return replay(Tables.at(spark, path)).audit_log
