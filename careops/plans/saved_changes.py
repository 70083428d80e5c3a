"""Jobs that change tables and save them: one kind of request at a time, bills month by month, or the merge of repeated patients."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators import audit, changes, people
from careops.operators.changes import Delta, Result
from careops.operators.common import DEFAULT_NOW
from careops.operators.ids import largest_key, number_rows
from careops.operators.replay import change_bills
from careops.operators.requests import appointment_requests, patient_requests
from careops.schema import spec
from careops.session import materialize, new_run_dir, stored
from careops.sources.saved import SavedTables
from careops.sources.tables import Tables


def _book(tables: Tables, log: DataFrame, now: str) -> Result:
    return changes.schedule_appointments(tables, now=now, requests=appointment_requests(log))


#: Request paths without their ids, and what applies them to (tables, log, now).
KINDS = {
    "/add_patient": lambda t, log, now: changes.add_patients(t, patient_requests(log)),
    "/add_appointment": _book,
    "sp_schedule_appointment": _book,
    "/add_bill": lambda t, log, now: changes.add_bills(t, now, log),
    "sp_create_billing_for_appt": lambda t, log, now: changes.bill_appointments(t, now, log),
    "/edit_bill": lambda t, log, now: changes.update_bills(t, log),
    "sp_mark_billing_paid": lambda t, log, now: changes.mark_bills_paid(t, log),
    "/add_medication": lambda t, log, now: changes.add_medications(t, log),
    "/assign_medication": lambda t, log, now: changes.prescribe(t, now, log),
    "/add_room": lambda t, log, now: changes.add_rooms(t, log),
    "/assign_room": lambda t, log, now: changes.assign_rooms(t, log),
    "/delete_patient": lambda t, log, now: changes.delete_patients(t, log),
    "/delete_appointment": lambda t, log, now: changes.delete_appointments(t, now, log),
    "/delete_bill": lambda t, log, now: changes.delete_bills(t, now, log),
    "/delete_medication": lambda t, log, now: changes.delete_medications(t, now, log),
    "/delete_room": lambda t, log, now: changes.delete_rooms(t, log),
}


def _settled(name: str, delta: Delta, table: DataFrame) -> Delta | None:
    """The delta decided once and for all; None if it leaves the table as it is.

    The removed keys are kept as a table, whose size Spark knows: where they are
    few, they are sent to the rows, and the table itself is not shuffled.
    """
    removed = added = None
    if delta.removed is not None:
        removed = stored(delta.removed.select(delta.key).distinct())
        if table.join(removed, delta.key, "left_semi").isEmpty():
            removed = None
    if delta.added is not None:
        added = materialize(delta.added.select(*spec(name).column_names))
        if added.isEmpty():
            added = None
    return None if removed is None and added is None else Delta(delta.key, removed, added)


def save_kind(saved: SavedTables, first: Tables, kind: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Applies the requests of one kind, in order, and saves the changed tables and the new audit rows.

    ``first`` holds the request log and the tables in their first state; those
    saved earlier are read from ``saved``. Changed tables are written whole
    and the audit log gets its new rows behind the old ones, all in one
    version: if anything fails, nothing is saved. Tables that no request
    changed keep their files.

    Returns table_name, rows_before and rows_after for each table that the
    kind can change.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown kind of request {kind!r}; known are {', '.join(KINDS)}")
    before = saved.over(first)
    log = first.raw("form_request").where((F.col("path") == kind) | F.col("path").startswith(f"{kind}/"))
    result = KINDS[kind](before, log, now)
    changed = {name: _settled(name, d, before[name]) for name, d in result.deltas.items()}
    rows = audit.audit_rows(result.changes, now)
    with saved.save() as save:
        for name, delta in changed.items():
            if delta is not None:
                save.write(name, delta.apply(name, before[name]))
        if rows is not None and any(changed.values()):
            rows = number_rows(rows, largest_key(before, "audit_log"), "log_id", seq="_seq", then=["_part", "entity_id", "details"])
            save.append("audit_log", rows.select(*spec("audit_log").column_names))
    after = saved.over(first)
    names = [*changed, *(["audit_log"] if rows is not None else [])]
    return reduce(DataFrame.unionByName, [_sizes(n, before[n], after[n]) for n in names])


def _sizes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    both = before.select(F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(after.select(F.lit(0).alias("b"), F.lit(1).alias("a")))
    return both.agg(
        F.lit(name).alias("table_name"), F.coalesce(F.sum("b"), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("a"), F.lit(0)).alias("rows_after"))


def save_changes(spark: SparkSession, path: str, kind: str = "/delete_appointment", now: str = DEFAULT_NOW, into: str | None = None) -> DataFrame:
    """Applies one kind of request to the tables of a folder and saves the outcome.

    ``into`` is the folder of saved tables; later calls go on from what is
    there. By default it is a new one under the session's checkpoint folder.
    """
    saved = SavedTables(spark, into or new_run_dir(spark, "saved"))
    return save_kind(saved, Tables.at(spark, path), kind, now)


def merge_patients(spark: SparkSession, path: str, into: str | None = None) -> DataFrame:
    """Merges people registered twice and saves appointment and patient; returns the ids given up.

    Further calls on the same folder ``into`` go on from what is saved there.
    """
    saved = SavedTables(spark, into or new_run_dir(spark, "saved"))
    merge = people.merge_patients(saved.over(Tables.at(spark, path)))
    output = materialize(merge.output)
    if not output.isEmpty():
        with saved.save() as save:
            for name in ("appointment", "patient"):
                save.write(name, merge.tables[name])
    return output


def update_bill_months(spark: SparkSession, path: str, into: str | None = None) -> DataFrame:
    """Applies edits, payments and deletions of bills, kept by month, and writes only the months that change.

    Bills are saved in one part for each month of ``billing_date`` and one for
    those without a date. All months change together or, if the job fails, not
    at all. One row for each part that held a bill before: month, bills_before,
    bills_after, billed_after and whether it was ``rewritten``, which it is
    only if a row really differs afterwards.
    """
    saved = SavedTables(spark, into or new_run_dir(spark, "bills"))
    first = Tables.at(spark, path)
    month = F.coalesce(F.date_format("billing_date", "yyyy-MM"), F.lit("undated"))
    if "billing" not in saved.parts:
        months = [r[0] for r in first["billing"].select(month).distinct().collect()]
        with saved.save() as save:
            save.write_parts("billing", first["billing"].withColumn("month", month), "month", months)
    before = saved.read("billing")
    bills = change_bills(first.replace(billing=before), first.raw("form_request"))
    named = materialize(bills.named.withColumn("month", month))
    changed = [r["month"] for r in named.where("not same").select("month").distinct().collect()]
    if changed:
        kept = bills.others.withColumn("month", month).where(F.col("month").isin(changed))
        with saved.save() as save:
            save.write_parts("billing", kept.unionByName(named.where("gone is null").where(F.col("month").isin(changed)).select(*kept.columns)), "month", changed)
    held = before.groupBy(month.alias("month")).agg(F.count("*").alias("bills_before"))
    now = (saved.read("billing") if saved.parts["billing"] else before.where("false")).groupBy(month.alias("month")).agg(
        F.count("*").alias("bills_after"), F.sum("amount").cast("decimal(20,2)").alias("billed_after"))
    return held.join(now, "month", "left").select(
        "month", "bills_before", F.coalesce("bills_after", F.lit(0)).cast("bigint").alias("bills_after"),
        F.coalesce("billed_after", F.lit(0).cast("decimal(20,2)")).alias("billed_after"), F.col("month").isin(changed).alias("rewritten"))
