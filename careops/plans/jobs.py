"""Jobs over a folder of practice tables.

Every function here takes a ``SparkSession`` and the folder holding the
tables (one Parquet file or directory per table) and returns the lazy
DataFrame of one report, check or change; nothing is collected. They are thin
compositions of ``careops.operators``, meant for schedulers and for ad-hoc
runs. Keyword arguments go to the operator of the same name::

    from careops.plans import jobs
    jobs.billing_per_doctor(spark, "/data/practice").show()
    jobs.monthly_revenue(spark, "/data/practice", year=2025).show()
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from careops.operators import (admission, audit, billing, changes, dashboard, directory, ids,
                               intervals, medications, people, quality, rooms, visits)
from careops.sources.tables import Tables
from careops.streaming.appointment_requests import stream_appointment_requests

__all__ = ["stream_appointment_requests"]


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables.at(spark, path)


def billing_per_patient(spark: SparkSession, path: str, **options) -> DataFrame:
    """Total billed and number of bills for every distinct (patient_id, full_name); zeros when unbilled."""
    return billing.billing_per_patient(_t(spark, path), **options)


def billing_per_doctor(spark: SparkSession, path: str, **options) -> DataFrame:
    """Total billed and number of bills for every doctor; zeros when unbilled."""
    return billing.billing_per_doctor(_t(spark, path), **options)


def doctor_billing_rank(spark: SparkSession, path: str, **options) -> DataFrame:
    """Doctors ranked by total billed; ties share a rank and leave gaps (1, 2, 2, 4)."""
    return billing.doctor_billing_rank(_t(spark, path), **options)


def top_patients(spark: SparkSession, path: str, **options) -> DataFrame:
    """The n patients with the largest total billed (ties broken by id, then name)."""
    return billing.top_patients(_t(spark, path), **options)


def top_doctors(spark: SparkSession, path: str, **options) -> DataFrame:
    """The n doctors with the largest total billed (ties broken by id)."""
    return billing.top_doctors(_t(spark, path), **options)


def patients_billed_over(spark: SparkSession, path: str, **options) -> DataFrame:
    """Patients whose total billed is strictly above ``amount``."""
    return billing.patients_billed_over(_t(spark, path), **options)


def high_volume_doctors(spark: SparkSession, path: str, **options) -> DataFrame:
    """Doctors strictly above both an invoice count and a revenue threshold."""
    return billing.high_volume_doctors(_t(spark, path), **options)


def billing_summary(spark: SparkSession, path: str, **options) -> DataFrame:
    """One row: everything billed, the paid part and the unpaid part (zeros on empty input)."""
    return billing.billing_summary(_t(spark, path), **options)


def accounts_receivable(spark: SparkSession, path: str, **options) -> DataFrame:
    """Patients owing money: unpaid bill count and total due, largest debt first."""
    return billing.accounts_receivable(_t(spark, path), **options)


def monthly_revenue(spark: SparkSession, path: str, **options) -> DataFrame:
    """Bills and amount billed per month of one year; months without bills are absent."""
    return billing.monthly_revenue(_t(spark, path), **options)


def recent_monthly_revenue(spark: SparkSession, path: str, **options) -> DataFrame:
    """The n latest months that have bills, across years, newest first."""
    return billing.recent_monthly_revenue(_t(spark, path), **options)


def patients_per_plan(spark: SparkSession, path: str, **options) -> DataFrame:
    """Patients per insurance plan with the plan's provider."""
    return billing.patients_per_plan(_t(spark, path), **options)


def appointment_details(spark: SparkSession, path: str, **options) -> DataFrame:
    """Every visit with patient, doctor, times, status and reason, newest first."""
    return visits.appointment_details(_t(spark, path), **options)


def search_appointments_by_doctor(spark: SparkSession, path: str, **options) -> DataFrame:
    """Visits whose doctor's name contains ``term`` (case and accents ignored), newest first."""
    return visits.search_appointments_by_doctor(_t(spark, path), **options)


def search_appointments_by_date(spark: SparkSession, path: str, **options) -> DataFrame:
    """Visits starting on one calendar date, newest first; a blank or invalid date gives no rows."""
    return visits.search_appointments_by_date(_t(spark, path), **options)


def upcoming_appointments(spark: SparkSession, path: str, **options) -> DataFrame:
    """Visits with now <= starts_at < now + days, any status, earliest first."""
    return visits.upcoming_appointments(_t(spark, path), **options)


def upcoming_agenda(spark: SparkSession, path: str, **options) -> DataFrame:
    """The first n visits dated from today through today + days (both inclusive)."""
    return visits.upcoming_agenda(_t(spark, path), **options)


def unbilled_appointments(spark: SparkSession, path: str, **options) -> DataFrame:
    """Visits with no bill at all, newest first."""
    return visits.unbilled_appointments(_t(spark, path), **options)


def unprescribed_appointments(spark: SparkSession, path: str, **options) -> DataFrame:
    """Visits with no prescription, newest first."""
    return visits.unprescribed_appointments(_t(spark, path), **options)


def unroomed_appointments(spark: SparkSession, path: str, **options) -> DataFrame:
    """Visits with no room link, newest first."""
    return visits.unroomed_appointments(_t(spark, path), **options)


def idle_doctors(spark: SparkSession, path: str, **options) -> DataFrame:
    """Doctors named by no appointment row, whatever its status."""
    return visits.idle_doctors(_t(spark, path), **options)


def avg_duration_per_doctor(spark: SparkSession, path: str, **options) -> DataFrame:
    """Mean whole minutes per visit, per doctor, over visits with an end; longest first."""
    return visits.avg_duration_per_doctor(_t(spark, path), **options)


def doctors_with_long_visits(spark: SparkSession, path: str, **options) -> DataFrame:
    """Doctors whose average visit is strictly longer than ``minutes``."""
    return visits.doctors_with_long_visits(_t(spark, path), **options)


def lab_tests_by_status(spark: SparkSession, path: str, **options) -> DataFrame:
    """Lab tests per status (case and accents ignored): count and first and last test date."""
    return visits.lab_tests_by_status(_t(spark, path), **options)


def lab_tests_without_results(spark: SparkSession, path: str, **options) -> DataFrame:
    """Lab tests with no result row, with patient, doctor, test name and date; newest first."""
    return visits.lab_tests_without_results(_t(spark, path), **options)


def bill_ledger(spark: SparkSession, path: str, **options) -> DataFrame:
    """Every bill with its visit, patient and doctor; newest bill first, NULL dates last."""
    return visits.bill_ledger(_t(spark, path), **options)


def invoices(spark: SparkSession, path: str, **options) -> DataFrame:
    """Printable invoices for chosen bills (a list or DataFrame of bill_id; all when None)."""
    return visits.invoices(_t(spark, path), **options)


def bill_records(spark: SparkSession, path: str, **options) -> DataFrame:
    """The edit form's record for chosen bills, with the raw payment status."""
    return visits.bill_records(_t(spark, path), **options)


def patient_directory(spark: SparkSession, path: str, **options) -> DataFrame:
    """Distinct (patient_id, full_name, email, phone) as stored, by patient_id."""
    return directory.patient_directory(_t(spark, path), **options)


def doctor_directory(spark: SparkSession, path: str, **options) -> DataFrame:
    """Distinct (doctor_id, full_name) as stored, by doctor_id."""
    return directory.doctor_directory(_t(spark, path), **options)


def uninsured_patients(spark: SparkSession, path: str, **options) -> DataFrame:
    """Patients stored with no insurance plan."""
    return directory.uninsured_patients(_t(spark, path), **options)


def search_patients(spark: SparkSession, path: str, **options) -> DataFrame:
    """Directory rows whose name contains ``term``, ignoring case and accents, by name."""
    return directory.search_patients(_t(spark, path), **options)


def prescriptions_per_medication(spark: SparkSession, path: str, **options) -> DataFrame:
    """Prescriptions per medication across its variants; zeros kept, highest first."""
    return medications.prescriptions_per_medication(_t(spark, path), **options)


def medications_prescribed_over(spark: SparkSession, path: str, **options) -> DataFrame:
    """Medications prescribed strictly more than ``count`` times."""
    return medications.medications_prescribed_over(_t(spark, path), **options)


def top_medications(spark: SparkSession, path: str, **options) -> DataFrame:
    """The n most prescribed medication names; names equal up to case and accents count together."""
    return medications.top_medications(_t(spark, path), **options)


def medication_catalog(spark: SparkSession, path: str, **options) -> DataFrame:
    """One row per medication variant with form and strength; medications without variants kept."""
    return medications.medication_catalog(_t(spark, path), **options)


def default_variants(spark: SparkSession, path: str, **options) -> DataFrame:
    """Per medication, its lowest variant_id and that variant's strength (NULL when none)."""
    return medications.default_variants(_t(spark, path), **options)


def room_utilization(spark: SparkSession, path: str, **options) -> DataFrame:
    """Per room: room links and mean whole minutes of the linked visits that have an end."""
    return rooms.room_utilization(_t(spark, path), **options)


def room_overview(spark: SparkSession, path: str, **options) -> DataFrame:
    """Room columns, number of room links, and Free (no link) or In Use; by room_id."""
    return rooms.room_overview(_t(spark, path), **options)


def available_rooms(spark: SparkSession, path: str, **options) -> DataFrame:
    """Rooms with no visit of any status starting today."""
    return rooms.available_rooms(_t(spark, path), **options)


def appointments_with_rooms(spark: SparkSession, path: str, **options) -> DataFrame:
    """One row per room link with both names and the room; earliest n visits."""
    return rooms.appointments_with_rooms(_t(spark, path), **options)


def room_schedule(spark: SparkSession, path: str, **options) -> DataFrame:
    """Visits per room, newest first; the room name is Unknown when the room is missing."""
    return rooms.room_schedule(_t(spark, path), **options)


def table_row_counts(spark: SparkSession, path: str, **options) -> DataFrame:
    """Rows stored per table (exact repeats included); an unknown name fails."""
    return dashboard.table_row_counts(_t(spark, path), **options)


def dashboard_kpis(spark: SparkSession, path: str, **options) -> DataFrame:
    """One row of dashboard figures; completion_rate is a percentage with one decimal."""
    return dashboard.dashboard_kpis(_t(spark, path), **options)


def overlapping_appointments(spark: SparkSession, path: str, **options) -> DataFrame:
    """Pairs of visits of one doctor whose times overlap (double bookings)."""
    return intervals.overlapping_appointments(_t(spark, path), **options)


def admit_strict(spark: SparkSession, path: str, **options) -> DataFrame:
    """Booking requests decided by the strict trigger: both times, end after start, no overlap."""
    return admission.admit_strict(_t(spark, path), **options)


def admit_open_ended(spark: SparkSession, path: str, **options) -> DataFrame:
    """Booking requests decided by the open-ended trigger, where a visit without an end blocks all others."""
    return admission.admit_open_ended(_t(spark, path), **options)


def admit_future_only(spark: SparkSession, path: str, **options) -> DataFrame:
    """Booking requests decided by the future-only trigger, which refuses times before ``now``."""
    return admission.admit_future_only(_t(spark, path), **options)


def allocate_ids(spark: SparkSession, path: str, **options) -> DataFrame:
    """seq and new_id for rows with distinct seq, numbered after the table's largest key."""
    return ids.allocate_ids(_t(spark, path), **options)


def apply_defaults(spark: SparkSession, path: str, **options) -> DataFrame:
    """Complete rows with every declared column in declared order and type."""
    return quality.apply_defaults(_t(spark, path), **options)


def check_rules(spark: SparkSession, path: str, **options) -> DataFrame:
    """Rows breaking a CHECK rule, one row per distinct (table, key, rule)."""
    return quality.check_rules(_t(spark, path), **options)


def orphan_appointment_patients(spark: SparkSession, path: str, **options) -> DataFrame:
    """patient_id of each distinct appointment row whose patient is missing."""
    return quality.orphan_appointment_patients(_t(spark, path), **options)


def orphan_appointment_doctors(spark: SparkSession, path: str, **options) -> DataFrame:
    """doctor_id of each distinct appointment row whose doctor is missing."""
    return quality.orphan_appointment_doctors(_t(spark, path), **options)


def duplicate_patients(spark: SparkSession, path: str, **options) -> DataFrame:
    """(patient_id, full_name) groups stored more than once, exact repeats included."""
    return quality.duplicate_patients(_t(spark, path), **options)


def check_columns(spark: SparkSession, path: str) -> DataFrame:
    """NULLs in NOT NULL columns and over-long text, over every table of the folder."""
    t = _t(spark, path)
    names = [n for n in quality.SPECS if t.has(n)]
    return reduce(DataFrame.unionByName, [quality.check_columns(t, n) for n in names])


def misfit_values(spark: SparkSession, path: str) -> DataFrame:
    """Submitted text that does not fit the declared type of its column."""
    return quality.misfit_values(_t(spark, path))


def patient_record(spark: SparkSession, path: str, **options) -> DataFrame:
    """All items of each patient's visits in order of time, one row each."""
    return people.patient_record(_t(spark, path), **options)


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    """Primary and unique keys held by more than one distinct row, over every table."""
    t = _t(spark, path)
    names = [n for n in quality.SPECS if t.has(n)]
    return reduce(DataFrame.unionByName, [quality.check_unique(t, n) for n in names])


def check_foreign_keys(spark: SparkSession, path: str, **options) -> DataFrame:
    """Rows whose foreign keys name a missing parent, over every table."""
    return quality.check_foreign_keys(_t(spark, path), **options)


def prepare_bills(spark: SparkSession, path: str, **options) -> DataFrame:
    """Bill requests through the billing insert trigger: date today, refuse negative amounts."""
    return changes.prepare_bills(_t(spark, path), **options)


def schedule_appointments(spark: SparkSession, path: str, **options) -> DataFrame:
    """Booking requests accepted under the strict policy, as new visits with fresh ids."""
    return changes.schedule_appointments(_t(spark, path), **options).output


def add_patients(spark: SparkSession, path: str, **options) -> DataFrame:
    """Add-patient requests with their new ids or errors."""
    return changes.add_patients(_t(spark, path), **options).output


def add_bills(spark: SparkSession, path: str, **options) -> DataFrame:
    """Add-bill requests with their new bill ids or errors."""
    return changes.add_bills(_t(spark, path), **options).output


def bill_appointments(spark: SparkSession, path: str, **options) -> DataFrame:
    """Create-billing procedure calls with their new bill ids or errors."""
    return changes.bill_appointments(_t(spark, path), **options).output


def update_bills(spark: SparkSession, path: str, **options) -> DataFrame:
    """Edit-bill requests with their outcome."""
    return changes.update_bills(_t(spark, path), **options).output


def mark_bills_paid(spark: SparkSession, path: str, **options) -> DataFrame:
    """Mark-paid procedure calls with their outcome."""
    return changes.mark_bills_paid(_t(spark, path), **options).output


def add_medications(spark: SparkSession, path: str, **options) -> DataFrame:
    """Add-medication requests with the new medication, form and variant ids."""
    return changes.add_medications(_t(spark, path), **options).output


def prescribe(spark: SparkSession, path: str, **options) -> DataFrame:
    """Prescribing requests with their new prescription ids or errors."""
    return changes.prescribe(_t(spark, path), **options).output


def add_rooms(spark: SparkSession, path: str, **options) -> DataFrame:
    """Add-room requests with their new room ids or errors."""
    return changes.add_rooms(_t(spark, path), **options).output


def assign_rooms(spark: SparkSession, path: str, **options) -> DataFrame:
    """Room assignment requests with their outcome."""
    return changes.assign_rooms(_t(spark, path), **options).output


def delete_patients(spark: SparkSession, path: str, **options) -> DataFrame:
    """Delete-patient requests with their outcome and rows removed."""
    return changes.delete_patients(_t(spark, path), **options).output


def delete_appointments(spark: SparkSession, path: str, **options) -> DataFrame:
    """Delete-visit requests with their outcome and the children removed."""
    return changes.delete_appointments(_t(spark, path), **options).output


def delete_bills(spark: SparkSession, path: str, **options) -> DataFrame:
    """Delete-bill requests with their outcome and rows removed."""
    return changes.delete_bills(_t(spark, path), **options).output


def delete_medications(spark: SparkSession, path: str, **options) -> DataFrame:
    """Delete-medication requests with the variants and prescriptions removed."""
    return changes.delete_medications(_t(spark, path), **options).output


def delete_rooms(spark: SparkSession, path: str, **options) -> DataFrame:
    """Delete-room requests with their outcome and links removed."""
    return changes.delete_rooms(_t(spark, path), **options).output


def audit_appointment_insert(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows of the visits booked from the request log (strict policy)."""
    r = changes.schedule_appointments(_t(spark, path))
    return audit.audit_appointment_insert(r.changes["appointment"], r.now)


def audit_appointment_delete(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows of the visits removed by the delete-visit requests."""
    r = changes.delete_appointments(_t(spark, path))
    return audit.audit_appointment_delete(r.changes["appointment"], r.now)


def audit_billing_insert(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows of the bills added by the add-bill form and the create-billing procedure."""
    t = _t(spark, path)
    a, b = changes.add_bills(t), changes.bill_appointments(t)
    return (audit.audit_billing_insert(a.changes["billing"], a.now)
            .unionByName(audit.audit_billing_insert(b.changes["billing"], b.now)))


def audit_billing_update(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows of bill updates, edit-bill and mark-paid requests taken together."""
    r = changes.bill_updates(_t(spark, path))
    return audit.audit_billing_update(r.changes["billing"], r.now)


def audit_billing_delete(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows of bills removed by delete-bill requests and by deleted visits."""
    t = _t(spark, path)
    a, b = changes.delete_bills(t), changes.delete_appointments(t)
    return (audit.audit_billing_delete(a.changes["billing"], a.now)
            .unionByName(audit.audit_billing_delete(b.changes["billing"], b.now)))


def audit_prescription_insert(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows of the prescriptions added by prescribing requests."""
    r = changes.prescribe(_t(spark, path))
    return audit.audit_prescription_insert(r.changes["prescription"], r.now)


def audit_prescription_delete(spark: SparkSession, path: str) -> DataFrame:
    """Audit rows of prescriptions removed by deleted visits and deleted medications."""
    t = _t(spark, path)
    a, b = changes.delete_appointments(t), changes.delete_medications(t)
    return (audit.audit_prescription_delete(a.changes["prescription"], a.now)
            .unionByName(audit.audit_prescription_delete(b.changes["prescription"], b.now)))


def bulk_insert(spark: SparkSession, path: str) -> DataFrame:
    """The stored visits loaded afresh, in appt_id order, through every insert rule.

    The appointment table is emptied and its distinct rows are inserted again
    with their own keys, so each row meets the booking trigger (against the
    rows loaded before it), NOT NULL, length, CHECK, key and foreign-key rules.
    The result lists every row with the first rule it breaks (NULL when loaded).
    """
    from pyspark.sql import functions as F

    t = _t(spark, path)
    stored = t.distinct("appointment")
    rows = stored.withColumn("seq", F.col("appt_id"))  # distinct visits have distinct ids
    empty = t.replace(appointment=stored.where(F.lit(False)))
    return changes.bulk_insert(empty, "appointment", rows).output


def request_log_audit(spark: SparkSession, path: str) -> DataFrame:
    """Audit-log rows appended when the whole request log is applied, kind by kind."""
    from careops.plans.request_log import request_log_audit as run

    return run(spark, path)
