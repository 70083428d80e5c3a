"""Dashboard figures and table row counts.

Each table is scanned once: all figures over ``appointment`` come from one
conditional aggregate, and the one-row results are combined at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.text import folded_equals
from careops.operators.common import DEFAULT_NOW, today_lit
from careops.operators.rooms import available_rooms
from careops.schema import SPECS
from careops.sources.tables import Tables

MAIN_TABLES = ("patient", "doctor", "appointment", "billing")


def table_row_counts(tables: Tables, names: list[str] | tuple[str, ...] = MAIN_TABLES) -> DataFrame:
    """Rows stored per table (exact repeats included); an unknown name fails."""
    parts = []
    for name in names:
        if name not in SPECS or not tables.has(name):
            raise ValueError(f"unknown table {name!r}")
        parts.append(tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
                     .select(F.lit(name).alias("table_name"), "cnt"))
    return reduce(DataFrame.unionByName, parts)


def dashboard_kpis(tables: Tables, now: str = DEFAULT_NOW) -> DataFrame:
    """One row of dashboard figures; completion_rate is a percentage with one decimal."""
    today = today_lit(now)
    lo, hi = today.cast("timestamp_ntz"), F.date_add(today, 1).cast("timestamp_ntz")
    appt = tables["appointment"].agg(
        F.count(F.lit(1)).alias("total_appointments"),
        F.count_if((F.col("starts_at") >= lo) & (F.col("starts_at") < hi)).alias("today_appointments"),
        F.count_if(folded_equals("status", "scheduled")).alias("scheduled_count"),
        F.count_if(folded_equals("status", "completed")).alias("completed_count"),
    )

    def count(name, alias):
        return tables[name].agg(F.count(F.lit(1)).alias(alias))

    free = available_rooms(tables, now).agg(F.count(F.lit(1)).alias("available_rooms"))
    unpaid = tables["billing"].agg(
        F.count_if(folded_equals("payment_status", "unpaid")).alias("unpaid_bills"))
    one_row = [count("patient", "total_patients"), appt, free, count("medication", "total_medications"),
               count("doctor", "total_doctors"), count("clinic_room", "total_rooms"), unpaid]
    row = reduce(lambda a, b: a.crossJoin(b), one_row)
    rate = F.bround(F.try_divide(F.col("completed_count") * 100.0, F.col("total_appointments")), 1)
    cols = ["total_patients", "total_appointments", "today_appointments", "scheduled_count",
            "completed_count", "available_rooms", "total_medications", "total_doctors",
            "total_rooms", "unpaid_bills"]
    return row.select(*[F.col(c).cast("bigint").alias(c) for c in cols],
                      rate.alias("completion_rate"))


# Check SQL (DuckDB, tables registered as views under their names).

TABLE_ROW_COUNTS_SQL = """
SELECT 'patient' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM patient
UNION ALL SELECT 'doctor', count(*) FROM doctor
UNION ALL SELECT 'appointment', count(*) FROM appointment
UNION ALL SELECT 'billing', count(*) FROM billing
"""

DASHBOARD_KPIS_SQL = """
WITH c AS (
  SELECT (SELECT count(*) FROM patient) AS total_patients,
         (SELECT count(*) FROM appointment) AS total_appointments,
         (SELECT count(*) FROM appointment WHERE starts_at >= TIMESTAMP '2026-06-15 00:00:00'
            AND starts_at < TIMESTAMP '2026-06-16 00:00:00') AS today_appointments,
         (SELECT count(*) FROM appointment WHERE strip_accents(lower(status)) = 'scheduled') AS scheduled_count,
         (SELECT count(*) FROM appointment WHERE strip_accents(lower(status)) = 'completed') AS completed_count,
         (SELECT count(*) FROM clinic_room WHERE room_id NOT IN (
            SELECT ar.room_id FROM appointment_room ar JOIN appointment a ON a.appt_id = ar.appt_id
            WHERE a.starts_at >= TIMESTAMP '2026-06-15 00:00:00'
              AND a.starts_at < TIMESTAMP '2026-06-16 00:00:00')) AS available_rooms,
         (SELECT count(*) FROM medication) AS total_medications,
         (SELECT count(*) FROM doctor) AS total_doctors,
         (SELECT count(*) FROM clinic_room) AS total_rooms,
         (SELECT count(*) FROM billing WHERE strip_accents(lower(payment_status)) = 'unpaid') AS unpaid_bills)
SELECT CAST(total_patients AS BIGINT) AS total_patients, CAST(total_appointments AS BIGINT) AS total_appointments,
       CAST(today_appointments AS BIGINT) AS today_appointments, CAST(scheduled_count AS BIGINT) AS scheduled_count,
       CAST(completed_count AS BIGINT) AS completed_count, CAST(available_rooms AS BIGINT) AS available_rooms,
       CAST(total_medications AS BIGINT) AS total_medications, CAST(total_doctors AS BIGINT) AS total_doctors,
       CAST(total_rooms AS BIGINT) AS total_rooms, CAST(unpaid_bills AS BIGINT) AS unpaid_bills,
       CASE WHEN total_appointments > 0
            THEN round_even(completed_count * 100.0 / total_appointments, 1) END AS completion_rate
FROM c
"""
