"""Typed views of the change-request log.

The request log holds web-form submissions and stored-procedure calls in
processing order ``seq``, every field as raw text. Each function selects one
kind of request by its path and parses the fields it needs; values that do
not parse become NULL so that validation can report them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.parse import decimal_amount, form_time, path_id, whole_number

APPOINTMENT_PATHS = ("/add_appointment", "sp_schedule_appointment")


def _by_path(log: DataFrame, *paths: str) -> DataFrame:
    return log.where(F.col("path").isin(list(paths)))


def _by_prefix(log: DataFrame, prefix: str) -> DataFrame:
    return log.where(F.col("path").startswith(prefix))


def appointment_requests(log: DataFrame) -> DataFrame:
    """Booking requests: seq, patient_id, doctor_id, starts_at, ends_at, reason (as sent)."""
    return _by_path(log, *APPOINTMENT_PATHS).select(
        F.col("seq").cast("bigint").alias("seq"),
        whole_number("patient_id").alias("patient_id"),
        whole_number("doctor_id").alias("doctor_id"),
        form_time("starts_at").alias("starts_at"),
        form_time("ends_at").alias("ends_at"),
        F.col("reason"))


def patient_requests(log: DataFrame) -> DataFrame:
    return _by_path(log, "/add_patient").select(
        F.col("seq").cast("bigint").alias("seq"), "full_name", "email", "phone")


def bill_requests(log: DataFrame, *paths: str) -> DataFrame:
    """Bill requests with appt_id and amount parsed and the other fields as sent."""
    return _by_path(log, *paths).select(
        F.col("seq").cast("bigint").alias("seq"), "path",
        whole_number("appt_id").alias("appt_id"),
        decimal_amount("amount").alias("amount"),
        "payment_status", "payment_method")


def bill_edit_requests(log: DataFrame) -> DataFrame:
    """Edit-bill requests; the bill id comes from the path."""
    return _by_prefix(log, "/edit_bill/").select(
        F.col("seq").cast("bigint").alias("seq"),
        path_id("path").alias("bill_id"),
        decimal_amount("amount").alias("amount"),
        "payment_status", "payment_method")


def mark_paid_requests(log: DataFrame) -> DataFrame:
    return _by_path(log, "sp_mark_billing_paid").select(
        F.col("seq").cast("bigint").alias("seq"),
        whole_number("bill_id").alias("bill_id"),
        "payment_method")


def medication_requests(log: DataFrame) -> DataFrame:
    return _by_path(log, "/add_medication").select(
        F.col("seq").cast("bigint").alias("seq"), "med_name", "form_type", "strength", "notes")


def prescription_requests(log: DataFrame) -> DataFrame:
    """Prescribing requests; the medication id comes from the path."""
    return _by_prefix(log, "/assign_medication/").select(
        F.col("seq").cast("bigint").alias("seq"),
        path_id("path").alias("med_id"),
        whole_number("appt_id").alias("appt_id"),
        "dosage", "route", "frequency", "instructions",
        whole_number("quantity").alias("quantity"))


def room_requests(log: DataFrame) -> DataFrame:
    return _by_path(log, "/add_room").select(
        F.col("seq").cast("bigint").alias("seq"), "room_name", "room_type", "notes")


def room_link_requests(log: DataFrame) -> DataFrame:
    """Room assignment requests; the room id comes from the path."""
    return _by_prefix(log, "/assign_room/").select(
        F.col("seq").cast("bigint").alias("seq"),
        path_id("path").alias("room_id"),
        whole_number("appt_id").alias("appt_id"))


def delete_requests(log: DataFrame, prefix: str, id_col: str) -> DataFrame:
    """Delete requests such as ``/delete_bill/<id>``: seq and the id at the end of the path."""
    return _by_prefix(log, prefix).select(
        F.col("seq").cast("bigint").alias("seq"), path_id("path").alias(id_col))
