"""Front-desk directories: patients, doctors, uninsured patients and name search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.text import folded_contains
from careops.sources.tables import Tables


def patient_directory(tables: Tables) -> DataFrame:
    """Distinct (patient_id, full_name, email, phone) as stored, by patient_id."""
    return (tables["patient"].select("patient_id", "full_name", "email", "phone").distinct()
            .orderBy("patient_id", "full_name", "email", "phone"))


def doctor_directory(tables: Tables) -> DataFrame:
    """Distinct (doctor_id, full_name) as stored, by doctor_id."""
    return (tables["doctor"].select("doctor_id", "full_name").distinct()
            .orderBy("doctor_id", "full_name"))


def uninsured_patients(tables: Tables) -> DataFrame:
    """Patients stored with no insurance plan."""
    return (tables["patient"].where(F.col("plan_id").isNull())
            .select("patient_id", "full_name").distinct())


def search_patients(tables: Tables, term: str = "ven") -> DataFrame:
    """Directory rows whose name contains ``term``, ignoring case and accents, by name.

    ``%`` and ``_`` in the term are wildcards and a backslash escapes the next
    character; a blank term gives no rows.
    """
    return (tables["patient"].where(folded_contains("full_name", term))
            .select("patient_id", "full_name", "email", "phone").distinct()
            .orderBy("full_name", "patient_id", "email", "phone"))


# Check SQL (DuckDB, tables registered as views under their names).

PATIENT_DIRECTORY_SQL = """
SELECT DISTINCT patient_id, full_name, email, phone FROM patient
ORDER BY patient_id, full_name, email, phone
"""

DOCTOR_DIRECTORY_SQL = "SELECT DISTINCT doctor_id, full_name FROM doctor ORDER BY doctor_id, full_name"

UNINSURED_PATIENTS_SQL = "SELECT DISTINCT patient_id, full_name FROM patient WHERE plan_id IS NULL"

SEARCH_PATIENTS_SQL = """
SELECT DISTINCT patient_id, full_name, email, phone FROM patient
WHERE strip_accents(lower(full_name)) LIKE '%ven%' ESCAPE '\\'
ORDER BY full_name, patient_id, email, phone
"""
