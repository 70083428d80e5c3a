"""Billing reports: revenue per patient and doctor, rankings, receivables, monthly revenue.

Revenue is the amount billed, paid or not, whatever the appointment's status.
Bills are aggregated per appointment before they meet appointments, and per
patient or doctor before names are attached, so every join sees one row per
key and the shuffles carry partial aggregates rather than raw bills.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.text import folded_equals
from careops.operators.common import money, zero_money
from careops.operators.ranking import rank_desc
from careops.sources.tables import Tables, dealt


def _bills_per_appointment(tables: Tables) -> DataFrame:
    """Distinct billing rows summed per appt_id (one shuffle on appt_id)."""
    return (tables.distinct("billing", "appt_id")
            .groupBy("appt_id")
            .agg(F.sum("amount").alias("_amount"), F.count(F.lit(1)).alias("_bills")))


def _bills_per(tables: Tables, key: str) -> DataFrame:
    appt = dealt(tables["appointment"].select("appt_id", key), "appt_id").distinct()
    return (_bills_per_appointment(tables).join(appt, "appt_id")
            .groupBy(key)
            .agg(F.sum("_amount").alias("_amount"), F.sum("_bills").alias("_bills")))


def _with_totals(people: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    return (people.join(totals, key, "left")
            .select(key, "full_name",
                    money(F.coalesce(F.col("_amount"), zero_money())).alias("total_billed"),
                    F.coalesce(F.col("_bills"), F.lit(0)).cast("bigint").alias("invoices_count")))


def billing_per_patient(tables: Tables) -> DataFrame:
    """Total billed and number of bills for every distinct (patient_id, full_name); zeros when unbilled."""
    people = tables["patient"].select("patient_id", "full_name").distinct()
    return _with_totals(people, _bills_per(tables, "patient_id"), "patient_id")


def billing_per_doctor(tables: Tables) -> DataFrame:
    """Total billed and number of bills for every doctor; zeros when unbilled."""
    people = tables["doctor"].select("doctor_id", "full_name").distinct()
    return _with_totals(people, _bills_per(tables, "doctor_id"), "doctor_id")


def doctor_billing_rank(tables: Tables) -> DataFrame:
    """Doctors ranked by total billed; ties share a rank and leave gaps (1, 2, 2, 4)."""
    ranked = rank_desc(billing_per_doctor(tables), "total_billed", "billing_rank")
    return (ranked.select("doctor_id", "full_name", "total_billed", "billing_rank")
            .orderBy("billing_rank", "doctor_id"))


def top_patients(tables: Tables, n: int = 10) -> DataFrame:
    """The n patients with the largest total billed (ties broken by id, then name)."""
    return (billing_per_patient(tables)
            .orderBy(F.desc("total_billed"), "patient_id", "full_name").limit(n))


def top_doctors(tables: Tables, n: int = 5) -> DataFrame:
    """The n doctors with the largest total billed (ties broken by id)."""
    return (billing_per_doctor(tables)
            .orderBy(F.desc("total_billed"), "doctor_id").limit(n))


def patients_billed_over(tables: Tables, amount: Decimal | float | int = 300) -> DataFrame:
    """Patients whose total billed is strictly above ``amount``."""
    return billing_per_patient(tables).where(
        F.col("total_billed") > F.lit(Decimal(str(amount))))


def high_volume_doctors(tables: Tables, invoices: int = 3,
                        amount: Decimal | float | int = 500) -> DataFrame:
    """Doctors strictly above both an invoice count and a revenue threshold."""
    return (billing_per_doctor(tables)
            .where((F.col("invoices_count") > invoices)
                   & (F.col("total_billed") > F.lit(Decimal(str(amount)))))
            .select("doctor_id", "full_name", "invoices_count", "total_billed"))


def billing_summary(tables: Tables) -> DataFrame:
    """One row: everything billed, the paid part and the unpaid part (zeros on empty input)."""
    b = tables.distinct("billing")
    paid = folded_equals("payment_status", "paid")
    unpaid = folded_equals("payment_status", "unpaid")
    return b.agg(
        money(F.coalesce(F.sum("amount"), zero_money())).alias("total"),
        money(F.coalesce(F.sum(F.when(paid, F.col("amount"))), zero_money())).alias("paid"),
        money(F.coalesce(F.sum(F.when(unpaid, F.col("amount"))), zero_money())).alias("unpaid"),
    )


def accounts_receivable(tables: Tables) -> DataFrame:
    """Patients owing money: unpaid bill count and total due, largest debt first."""
    unpaid = (dealt(tables["billing"].where(folded_equals("payment_status", "unpaid")), "appt_id").distinct()
              .groupBy("appt_id")
              .agg(F.sum("amount").alias("_amount"), F.count(F.lit(1)).alias("_bills")))
    appt = dealt(tables["appointment"].select("appt_id", "patient_id"), "appt_id").distinct()
    per_patient = (unpaid.join(appt, "appt_id").groupBy("patient_id")
                   .agg(F.sum("_amount").alias("_amount"), F.sum("_bills").alias("_bills")))
    people = tables["patient"].select("patient_id", "full_name").distinct()
    return (per_patient.join(people, "patient_id")
            .where(F.col("_amount") > 0)
            .select("patient_id", "full_name",
                    F.col("_bills").cast("bigint").alias("unpaid_count"),
                    money(F.col("_amount")).alias("total_due"))
            .orderBy(F.desc("total_due"), "patient_id"))


def _monthly(b: DataFrame) -> DataFrame:
    return (b.groupBy(F.date_format("billing_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("invoices_count"),
                 money(F.sum("amount")).alias("total_revenue")))


def monthly_revenue(tables: Tables, year: int = 2026) -> DataFrame:
    """Bills and amount billed per month of one year; months without bills are absent.

    The year is a date range on billing_date, so the filter reaches the Parquet scan.
    """
    lo, hi = _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    b = (tables["billing"]
         .where((F.col("billing_date") >= F.lit(lo)) & (F.col("billing_date") < F.lit(hi)))
         .distinct())
    return _monthly(b).orderBy("month")


def recent_monthly_revenue(tables: Tables, n: int = 12) -> DataFrame:
    """The n latest months that have bills, across years, newest first."""
    b = tables["billing"].where(F.col("billing_date").isNotNull()).distinct()
    return _monthly(b).orderBy(F.desc("month")).limit(n)


def patients_per_plan(tables: Tables) -> DataFrame:
    """Patients per insurance plan with the plan's provider.

    Counts distinct patient ids per plan. When the ``insurance_plan`` table is
    available every plan appears, unused ones with zero; otherwise the plans
    are those named by patients and the provider is unknown (NULL).
    """
    counts = (tables["patient"].where(F.col("plan_id").isNotNull())
              .groupBy("plan_id")
              .agg(F.count_distinct("patient_id").cast("bigint").alias("patients_count")))
    plans = tables["insurance_plan"].select("plan_id", "provider_name").distinct()
    if tables.has("insurance_plan"):
        out = plans.join(counts, "plan_id", "left")
    else:
        out = counts.join(plans, "plan_id", "left")
    return (out.select("plan_id", "provider_name",
                       F.coalesce("patients_count", F.lit(0)).cast("bigint").alias("patients_count"))
            .orderBy("plan_id"))


# Check SQL (DuckDB, tables registered as views under their names) stating
# what the reports return; the tests compare the operators with it.

_BILLS_PER = """
WITH b AS (SELECT DISTINCT * FROM billing),
     a AS (SELECT DISTINCT appt_id, {key} FROM appointment),
     t AS (SELECT a.{key}, sum(b.amount) AS s, count(*) AS n
           FROM b JOIN a ON a.appt_id = b.appt_id GROUP BY a.{key})
"""

BILLING_PER_PATIENT_SQL = _BILLS_PER.format(key="patient_id") + """
SELECT p.patient_id, p.full_name,
       CAST(coalesce(t.s, 0) AS DECIMAL(20,2)) AS total_billed,
       CAST(coalesce(t.n, 0) AS BIGINT) AS invoices_count
FROM (SELECT DISTINCT patient_id, full_name FROM patient) p
LEFT JOIN t ON t.patient_id = p.patient_id
"""

BILLING_PER_DOCTOR_SQL = _BILLS_PER.format(key="doctor_id") + """
SELECT d.doctor_id, d.full_name,
       CAST(coalesce(t.s, 0) AS DECIMAL(20,2)) AS total_billed,
       CAST(coalesce(t.n, 0) AS BIGINT) AS invoices_count
FROM (SELECT DISTINCT doctor_id, full_name FROM doctor) d
LEFT JOIN t ON t.doctor_id = d.doctor_id
"""

DOCTOR_BILLING_RANK_SQL = f"""
SELECT doctor_id, full_name, total_billed,
       CAST(rank() OVER (ORDER BY total_billed DESC) AS INTEGER) AS billing_rank
FROM ({BILLING_PER_DOCTOR_SQL}) x
ORDER BY billing_rank, doctor_id
"""

TOP_PATIENTS_SQL = f"""
SELECT * FROM ({BILLING_PER_PATIENT_SQL}) x
ORDER BY total_billed DESC, patient_id, full_name LIMIT 10
"""

TOP_DOCTORS_SQL = f"""
SELECT * FROM ({BILLING_PER_DOCTOR_SQL}) x ORDER BY total_billed DESC, doctor_id LIMIT 5
"""

PATIENTS_BILLED_OVER_SQL = f"SELECT * FROM ({BILLING_PER_PATIENT_SQL}) x WHERE total_billed > 300"

HIGH_VOLUME_DOCTORS_SQL = f"""
SELECT doctor_id, full_name, invoices_count, total_billed FROM ({BILLING_PER_DOCTOR_SQL}) x
WHERE invoices_count > 3 AND total_billed > 500
"""

BILLING_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT * FROM billing)
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total,
       CAST(coalesce(sum(amount) FILTER (WHERE strip_accents(lower(payment_status)) = 'paid'), 0)
            AS DECIMAL(20,2)) AS paid,
       CAST(coalesce(sum(amount) FILTER (WHERE strip_accents(lower(payment_status)) = 'unpaid'), 0)
            AS DECIMAL(20,2)) AS unpaid
FROM b
"""

ACCOUNTS_RECEIVABLE_SQL = """
WITH b AS (SELECT DISTINCT * FROM billing WHERE strip_accents(lower(payment_status)) = 'unpaid'),
     a AS (SELECT DISTINCT appt_id, patient_id FROM appointment),
     t AS (SELECT a.patient_id, count(*) AS n, sum(b.amount) AS s
           FROM b JOIN a ON a.appt_id = b.appt_id GROUP BY a.patient_id)
SELECT p.patient_id, p.full_name, CAST(t.n AS BIGINT) AS unpaid_count,
       CAST(t.s AS DECIMAL(20,2)) AS total_due
FROM t JOIN (SELECT DISTINCT patient_id, full_name FROM patient) p ON p.patient_id = t.patient_id
WHERE t.s > 0
ORDER BY total_due DESC, patient_id
"""

MONTHLY_REVENUE_SQL = """
SELECT strftime(billing_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS invoices_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM billing) b
WHERE billing_date >= DATE '2026-01-01' AND billing_date < DATE '2027-01-01'
GROUP BY 1 ORDER BY 1
"""

RECENT_MONTHLY_REVENUE_SQL = """
SELECT strftime(billing_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS invoices_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM billing) b
WHERE billing_date IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC LIMIT 12
"""

PATIENTS_PER_PLAN_SQL = """
SELECT plan_id, provider_name, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients_count
FROM (SELECT DISTINCT plan_id, provider_name FROM insurance_plan) LEFT JOIN patient USING (plan_id)
GROUP BY plan_id, provider_name ORDER BY plan_id
"""
