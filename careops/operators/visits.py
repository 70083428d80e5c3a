"""Visit lists and visit statistics: details, searches, agendas, gaps and durations.

Visit lists join appointments to patient and doctor names (``visits``) and
return distinct rows, newest first. Anti-joins (``left_anti``) express the
"has no bill / prescription / room" lists, which Spark plans as a plain
shuffle or broadcast join rather than a null-aware subquery.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.text import fold, folded_contains, min_spelling
from careops.operators.common import DEFAULT_NOW, exact_mean, today_lit, ts_lit, visits
from careops.sources.tables import Tables

_LIST = ["appt_id", "patient_name", "doctor_name", "starts_at", "status"]


def appointment_details(tables: Tables) -> DataFrame:
    """Every visit with patient, doctor, times, status and reason, newest first."""
    return (visits(tables)
            .select("appt_id", "patient_name", "doctor_name", "starts_at", "ends_at", "status",
                    "reason")
            .distinct()
            .orderBy(F.desc("starts_at"), "appt_id"))


def search_appointments_by_doctor(tables: Tables, term: str = "ka") -> DataFrame:
    """Visits whose doctor's name contains ``term`` (case and accents ignored), newest first."""
    doctors = (tables["doctor"].where(folded_contains("full_name", term))
               .select("doctor_id", F.col("full_name").alias("doctor_name")).distinct())
    patients = (tables["patient"].select("patient_id", F.col("full_name").alias("patient_name"))
                .distinct())
    return (tables["appointment"].join(doctors, "doctor_id").join(patients, "patient_id")
            .select(*_LIST).distinct()
            .orderBy(F.desc("starts_at"), "appt_id"))


def search_appointments_by_date(tables: Tables, day: str = "2026-06-15") -> DataFrame:
    """Visits starting on one calendar date, newest first; a blank or invalid date gives no rows.

    The date becomes a half-open timestamp range, which Parquet can prune on.
    """
    text = (day or "").strip()
    try:
        d = _dt.date.fromisoformat(text) if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text) else None
    except ValueError:
        d = None
    appt = tables["appointment"]
    if d is None:
        appt = appt.where(F.lit(False))
    else:
        lo = ts_lit(_dt.datetime(d.year, d.month, d.day))
        hi = ts_lit(_dt.datetime(d.year, d.month, d.day) + _dt.timedelta(days=1))
        appt = appt.where((F.col("starts_at") >= lo) & (F.col("starts_at") < hi))
    return (visits(tables, appt).select(*_LIST).distinct()
            .orderBy(F.desc("starts_at"), "appt_id"))


def upcoming_appointments(tables: Tables, now: str = DEFAULT_NOW, days: int = 7) -> DataFrame:
    """Visits with now <= starts_at < now + days, any status, earliest first."""
    start = ts_lit(now)
    end = start + F.make_dt_interval(F.lit(days))
    appt = tables["appointment"].where((F.col("starts_at") >= start) & (F.col("starts_at") < end))
    return (visits(tables, appt)
            .select("appt_id", "patient_name", "doctor_name", "starts_at", "ends_at", "status")
            .distinct()
            .orderBy("starts_at", "appt_id"))


def upcoming_agenda(tables: Tables, now: str = DEFAULT_NOW, days: int = 7, n: int = 20) -> DataFrame:
    """The first n visits dated from today through today + days (both inclusive)."""
    today = today_lit(now)
    lo = today.cast("timestamp_ntz")
    hi = F.date_add(today, days + 1).cast("timestamp_ntz")
    appt = tables["appointment"].where((F.col("starts_at") >= lo) & (F.col("starts_at") < hi))
    return (visits(tables, appt)
            .select("appt_id", "starts_at", "patient_name", "doctor_name", "reason", "status")
            .distinct()
            .orderBy("starts_at", "appt_id", "patient_name", "doctor_name")
            .limit(n)
            .select("starts_at", "patient_name", "doctor_name", "reason", "status"))


def _without(tables: Tables, child: str) -> DataFrame:
    linked = tables[child].select("appt_id")
    appt = tables["appointment"].join(linked, "appt_id", "left_anti")
    return (visits(tables, appt)
            .select("appt_id", "patient_name", "doctor_name", "starts_at").distinct()
            .orderBy(F.desc("starts_at"), "appt_id"))


def unbilled_appointments(tables: Tables) -> DataFrame:
    """Visits with no bill at all, newest first."""
    return _without(tables, "billing")


def unprescribed_appointments(tables: Tables) -> DataFrame:
    """Visits with no prescription, newest first."""
    return _without(tables, "prescription")


def unroomed_appointments(tables: Tables) -> DataFrame:
    """Visits with no room link, newest first."""
    return _without(tables, "appointment_room")


def idle_doctors(tables: Tables) -> DataFrame:
    """Doctors named by no appointment row, whatever its status."""
    return (tables["doctor"].join(tables["appointment"].select("doctor_id").distinct(), "doctor_id", "left_anti")
            .select("doctor_id", "full_name").distinct())


def avg_duration_per_doctor(tables: Tables) -> DataFrame:
    """Mean whole minutes per visit, per doctor, over visits with an end; longest first.

    Minutes are truncated toward zero; the mean is a decimal with four places,
    rounded half up (sum and count are exact integers).
    """
    appt = (tables["appointment"].where(F.col("ends_at").isNotNull())
            .select("appt_id", "doctor_id", "starts_at", "ends_at").distinct())
    per_doctor = (appt.groupBy("doctor_id").agg(
        F.sum(F.timestamp_diff("MINUTE", "starts_at", "ends_at")).alias("_min"),
        F.count(F.lit(1)).alias("_n")))
    avg = exact_mean(F.col("_min"), F.col("_n"), 4)
    doctors = tables["doctor"].select("doctor_id", "full_name").distinct()
    return (per_doctor.join(doctors, "doctor_id")
            .select("doctor_id", "full_name", avg.cast("decimal(24,4)").alias("avg_duration_min"))
            .orderBy(F.desc("avg_duration_min"), "doctor_id"))


def doctors_with_long_visits(tables: Tables, minutes: int = 20) -> DataFrame:
    """Doctors whose average visit is strictly longer than ``minutes``."""
    return avg_duration_per_doctor(tables).where(F.col("avg_duration_min") > minutes)


def lab_tests_by_status(tables: Tables) -> DataFrame:
    """Lab tests per status (case and accents ignored): count and first and last test date."""
    t = tables["lab_test"].select("test_id", "status", "test_date").distinct()
    return (t.groupBy(fold("status").alias("_k"))
            .agg(min_spelling("status").alias("status"),
                 F.count(F.lit(1)).cast("bigint").alias("tests_count"),
                 F.min("test_date").alias("earliest_test"),
                 F.max("test_date").alias("latest_test"))
            .select("status", "tests_count", "earliest_test", "latest_test")
            .orderBy("status"))


def lab_tests_without_results(tables: Tables) -> DataFrame:
    """Lab tests with no result row, with patient, doctor, test name and date; newest first.

    Whatever the test's status. With no ``lab_test_result`` table every test
    qualifies.
    """
    tests = (tables["lab_test"]
             .join(tables["lab_test_result"].select("test_id"), "test_id", "left_anti"))
    appt = tables["appointment"].select("appt_id", "patient_id", "doctor_id")
    return (visits(tables, tests.join(appt, "appt_id"))
            .select("test_id", "patient_name", "doctor_name", "test_name", "test_date")
            .distinct()
            .orderBy(F.desc_nulls_last("test_date"), "test_id"))


def bill_ledger(tables: Tables) -> DataFrame:
    """Every bill with its visit, patient and doctor; newest bill first, NULL dates last."""
    appt = tables["appointment"].select("appt_id", "patient_id", "doctor_id", "starts_at")
    bills = tables["billing"].join(appt, "appt_id")
    return (visits(tables, bills)
            .select("bill_id", "appt_id", "patient_name", "doctor_name", "starts_at", "amount",
                    "payment_status", "payment_method", "billing_date")
            .distinct()
            .orderBy(F.desc_nulls_last("billing_date"), F.desc("bill_id")))


def _chosen_bills(tables: Tables, bills) -> DataFrame:
    b = tables["billing"]
    if bills is None:
        return b
    if isinstance(bills, DataFrame):
        keys = bills.select("bill_id")
    else:
        keys = tables.spark.createDataFrame([(int(x),) for x in bills], "bill_id bigint")
    return b.join(keys, "bill_id", "left_semi")


def _bill_context(tables: Tables, bills) -> DataFrame:
    appt = tables["appointment"].select("appt_id", "patient_id", "doctor_id", "starts_at", "reason")
    patients = tables["patient"].select("patient_id", F.col("full_name").alias("patient_name"),
                                        "email", "phone", "address").distinct()
    doctors = tables["doctor"].select("doctor_id", F.col("full_name").alias("doctor_name"),
                                      F.col("email").alias("doctor_email")).distinct()
    return (_chosen_bills(tables, bills).join(appt, "appt_id")
            .join(patients, "patient_id").join(doctors, "doctor_id"))


def invoices(tables: Tables, bills=None) -> DataFrame:
    """Printable invoices for chosen bills (a list or DataFrame of bill_id; all when None).

    status is PAID when payment_status is paid (case and accents ignored), else PENDING.
    """
    paid = fold("payment_status") == F.lit("paid")
    return (_bill_context(tables, bills)
            .select("bill_id", "appt_id", "patient_id", "patient_name", "email", "phone", "address",
                    "doctor_name", "doctor_email", "starts_at", "reason", "amount",
                    "payment_method", "billing_date",
                    F.when(paid, "PAID").otherwise("PENDING").alias("status"))
            .distinct())


def bill_records(tables: Tables, bills=None) -> DataFrame:
    """The edit form's record for chosen bills, with the raw payment status."""
    return (_bill_context(tables, bills)
            .select("bill_id", "appt_id", "patient_id", "patient_name", "email", "phone",
                    "doctor_name", "starts_at", "reason", "amount", "payment_status",
                    "payment_method", "billing_date")
            .distinct())


# Check SQL (DuckDB, tables registered as views under their names) stating
# what the reports return; the tests compare the operators with it.

_VISITS = """
WITH v AS (
  SELECT a.*, p.full_name AS patient_name, d.full_name AS doctor_name
  FROM appointment a
  JOIN (SELECT DISTINCT patient_id, full_name FROM patient) p ON p.patient_id = a.patient_id
  JOIN (SELECT DISTINCT doctor_id, full_name FROM doctor) d ON d.doctor_id = a.doctor_id)
"""

APPOINTMENT_DETAILS_SQL = _VISITS + """
SELECT DISTINCT appt_id, patient_name, doctor_name, starts_at, ends_at, status, reason FROM v
ORDER BY starts_at DESC, appt_id
"""

SEARCH_APPOINTMENTS_BY_DOCTOR_SQL = _VISITS + """
SELECT DISTINCT appt_id, patient_name, doctor_name, starts_at, status FROM v
WHERE strip_accents(lower(doctor_name)) LIKE '%ka%' ESCAPE '\\'
ORDER BY starts_at DESC, appt_id
"""

SEARCH_APPOINTMENTS_BY_DATE_SQL = _VISITS + """
SELECT DISTINCT appt_id, patient_name, doctor_name, starts_at, status FROM v
WHERE starts_at >= TIMESTAMP '2026-06-15 00:00:00' AND starts_at < TIMESTAMP '2026-06-16 00:00:00'
ORDER BY starts_at DESC, appt_id
"""

UPCOMING_APPOINTMENTS_SQL = _VISITS + """
SELECT DISTINCT appt_id, patient_name, doctor_name, starts_at, ends_at, status FROM v
WHERE starts_at >= TIMESTAMP '2026-06-15 12:00:00' AND starts_at < TIMESTAMP '2026-06-22 12:00:00'
ORDER BY starts_at, appt_id
"""

UPCOMING_AGENDA_SQL = _VISITS + """
SELECT starts_at, patient_name, doctor_name, reason, status FROM (
  SELECT DISTINCT appt_id, starts_at, patient_name, doctor_name, reason, status FROM v
  WHERE CAST(starts_at AS DATE) BETWEEN DATE '2026-06-15' AND DATE '2026-06-22')
ORDER BY starts_at, appt_id, patient_name, doctor_name LIMIT 20
"""

_WITHOUT = _VISITS + """
SELECT DISTINCT appt_id, patient_name, doctor_name, starts_at FROM v
WHERE appt_id NOT IN (SELECT appt_id FROM {child} WHERE appt_id IS NOT NULL)
ORDER BY starts_at DESC, appt_id
"""
UNBILLED_APPOINTMENTS_SQL = _WITHOUT.format(child="billing")
UNPRESCRIBED_APPOINTMENTS_SQL = _WITHOUT.format(child="prescription")
UNROOMED_APPOINTMENTS_SQL = _WITHOUT.format(child="appointment_room")

IDLE_DOCTORS_SQL = """
SELECT DISTINCT doctor_id, full_name FROM doctor
WHERE doctor_id NOT IN (SELECT doctor_id FROM appointment WHERE doctor_id IS NOT NULL)
"""

AVG_DURATION_PER_DOCTOR_SQL = """
WITH a AS (SELECT DISTINCT * FROM appointment WHERE ends_at IS NOT NULL),
     m AS (SELECT doctor_id,
                  sum(CAST(trunc((epoch_us(ends_at) - epoch_us(starts_at)) / 60000000.0) AS BIGINT)) AS s,
                  count(*) AS n
           FROM a GROUP BY doctor_id)
SELECT d.doctor_id, d.full_name,
       CAST(CAST(sign(m.s) * ((abs(m.s) * 20000 + m.n) // (2 * m.n)) AS DECIMAL(30,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(24,4)) AS avg_duration_min
FROM m JOIN (SELECT DISTINCT doctor_id, full_name FROM doctor) d ON d.doctor_id = m.doctor_id
ORDER BY avg_duration_min DESC, doctor_id
"""

DOCTORS_WITH_LONG_VISITS_SQL = f"SELECT * FROM ({AVG_DURATION_PER_DOCTOR_SQL}) x WHERE avg_duration_min > 20"

LAB_TESTS_BY_STATUS_SQL = """
SELECT min(status) AS status, CAST(count(*) AS BIGINT) AS tests_count,
       min(test_date) AS earliest_test, max(test_date) AS latest_test
FROM (SELECT DISTINCT * FROM lab_test) t
GROUP BY strip_accents(lower(status))
"""

BILL_LEDGER_SQL = _VISITS + """
SELECT DISTINCT b.bill_id, b.appt_id, v.patient_name, v.doctor_name, v.starts_at, b.amount,
       b.payment_status, b.payment_method, b.billing_date
FROM billing b JOIN v ON v.appt_id = b.appt_id
ORDER BY billing_date DESC NULLS LAST, bill_id DESC
"""

_BILL_CONTEXT = """
WITH c AS (
  SELECT b.*, a.patient_id, a.starts_at, a.reason, p.full_name AS patient_name, p.email, p.phone,
         p.address, d.full_name AS doctor_name, d.email AS doctor_email
  FROM billing b
  JOIN appointment a ON a.appt_id = b.appt_id
  JOIN (SELECT DISTINCT patient_id, full_name, email, phone, address FROM patient) p
    ON p.patient_id = a.patient_id
  JOIN (SELECT DISTINCT doctor_id, full_name, email FROM doctor) d ON d.doctor_id = a.doctor_id)
"""

INVOICES_SQL = _BILL_CONTEXT + """
SELECT DISTINCT bill_id, appt_id, patient_id, patient_name, email, phone, address, doctor_name,
       doctor_email, starts_at, reason, amount, payment_method, billing_date,
       CASE WHEN strip_accents(lower(payment_status)) = 'paid' THEN 'PAID' ELSE 'PENDING' END AS status
FROM c
"""

BILL_RECORDS_SQL = _BILL_CONTEXT + """
SELECT DISTINCT bill_id, appt_id, patient_id, patient_name, email, phone, doctor_name, starts_at,
       reason, amount, payment_status, payment_method, billing_date
FROM c
"""
