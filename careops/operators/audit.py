"""Audit trail: audit-log rows derived from change feeds.

A change feed has one row per changed row of one table: ``seq`` (the request
that made the change), ``action`` (INSERT, UPDATE or DELETE), and ``before``
and ``after`` structs holding the row's columns (NULL where not applicable).
Each operator here is a stateless projection of such a feed to the audit-log
columns, so it runs unchanged on a batch or a streaming DataFrame. As in the
database's triggers, numbers print in full, decimals with two places, and one
NULL part makes the whole ``details`` NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.operators.common import DEFAULT_NOW, ts_lit

AUDIT_COLUMNS = ["entity_name", "entity_id", "action", "performed_at", "details"]


def _text(c: Column) -> Column:
    return c.cast("string")


def _audit(changes: DataFrame, entity: str, action: str, image: str, key: str,
           details: Column, now: str) -> DataFrame:
    return (changes.where(F.col("action") == action)
            .select(F.lit(entity).alias("entity_name"),
                    F.col(f"{image}.{key}").cast("bigint").alias("entity_id"),
                    F.lit(action).alias("action"),
                    ts_lit(now).alias("performed_at"),
                    details.alias("details"),
                    F.col("seq").alias("_seq")))


def _done(df: DataFrame, keep_seq: bool) -> DataFrame:
    return df if keep_seq else df.drop("_seq")


def audit_appointment_insert(changes: DataFrame, now: str = DEFAULT_NOW, keep_seq=False) -> DataFrame:
    d = F.concat(F.lit("patient="), _text(F.col("after.patient_id")),
                 F.lit(",doctor="), _text(F.col("after.doctor_id")))
    return _done(_audit(changes, "appointment", "INSERT", "after", "appt_id", d, now), keep_seq)


def audit_appointment_update(changes: DataFrame, now: str = DEFAULT_NOW, keep_seq=False) -> DataFrame:
    d = F.concat(F.lit("status:"), F.col("before.status"), F.lit("->"), F.col("after.status"))
    return _done(_audit(changes, "appointment", "UPDATE", "after", "appt_id", d, now), keep_seq)


def audit_appointment_delete(changes: DataFrame, now: str = DEFAULT_NOW, keep_seq=False) -> DataFrame:
    d = F.concat(F.lit("deleted appointment for patient="), _text(F.col("before.patient_id")))
    return _done(_audit(changes, "appointment", "DELETE", "before", "appt_id", d, now), keep_seq)


def audit_billing_insert(changes: DataFrame, now: str = DEFAULT_NOW, keep_seq=False) -> DataFrame:
    d = F.concat(F.lit("amount="), _text(F.col("after.amount")),
                 F.lit(",status="), F.col("after.payment_status"))
    return _done(_audit(changes, "billing", "INSERT", "after", "bill_id", d, now), keep_seq)


def audit_billing_update(changes: DataFrame, now: str = DEFAULT_NOW, keep_seq=False) -> DataFrame:
    d = F.concat(F.lit("status:"), F.col("before.payment_status"), F.lit("->"),
                 F.col("after.payment_status"))
    return _done(_audit(changes, "billing", "UPDATE", "after", "bill_id", d, now), keep_seq)


def audit_billing_delete(changes: DataFrame, now: str = DEFAULT_NOW, keep_seq=False) -> DataFrame:
    d = F.concat(F.lit("deleted billing for appt="), _text(F.col("before.appt_id")))
    return _done(_audit(changes, "billing", "DELETE", "before", "bill_id", d, now), keep_seq)


def audit_prescription_insert(changes: DataFrame, now: str = DEFAULT_NOW, keep_seq=False) -> DataFrame:
    d = F.concat(F.lit("variant="), _text(F.col("after.variant_id")),
                 F.lit(",quantity="), _text(F.col("after.quantity")))
    return _done(_audit(changes, "prescription", "INSERT", "after", "rx_id", d, now), keep_seq)


def audit_prescription_update(changes: DataFrame, now: str = DEFAULT_NOW, keep_seq=False) -> DataFrame:
    d = F.concat(F.lit("quantity:"), _text(F.col("before.quantity")), F.lit("->"),
                 _text(F.col("after.quantity")))
    return _done(_audit(changes, "prescription", "UPDATE", "after", "rx_id", d, now), keep_seq)


def audit_prescription_delete(changes: DataFrame, now: str = DEFAULT_NOW, keep_seq=False) -> DataFrame:
    d = F.concat(F.lit("deleted prescription for appt="), _text(F.col("before.appt_id")))
    return _done(_audit(changes, "prescription", "DELETE", "before", "rx_id", d, now), keep_seq)


def feed(rows: DataFrame, action: str, image: str, columns: list[str]) -> DataFrame:
    """A change feed from rows holding ``seq`` and a table's columns.

    ``image`` is ``after`` for inserts and ``before`` for deletes.
    """
    row = F.struct(*[F.col(c) for c in columns])
    typed_null = F.lit(None).cast(rows.select(row.alias("r")).schema["r"].dataType)
    return rows.select(F.col("seq").cast("bigint").alias("seq"), F.lit(action).alias("action"),
                       (row if image == "before" else typed_null).alias("before"),
                       (row if image == "after" else typed_null).alias("after"))


AUDITS = {
    ("appointment", "INSERT"): audit_appointment_insert,
    ("appointment", "UPDATE"): audit_appointment_update,
    ("appointment", "DELETE"): audit_appointment_delete,
    ("billing", "INSERT"): audit_billing_insert,
    ("billing", "UPDATE"): audit_billing_update,
    ("billing", "DELETE"): audit_billing_delete,
    ("prescription", "INSERT"): audit_prescription_insert,
    ("prescription", "UPDATE"): audit_prescription_update,
    ("prescription", "DELETE"): audit_prescription_delete,
}


def audit_rows(changes: dict[str, DataFrame], now: str = DEFAULT_NOW,
               order: tuple[str, ...] = ("billing", "prescription", "appointment")) -> DataFrame | None:
    """All audit rows of a change set, ordered by request and then by table in ``order``.

    Adds ``_seq`` and ``_part`` so an appender can number them in log order.
    """
    parts = []
    for i, table in enumerate(order):
        if table not in changes:
            continue
        for (t, action), fn in AUDITS.items():
            if t == table:
                parts.append(fn(changes[table], now, keep_seq=True).withColumn("_part", F.lit(i)))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
