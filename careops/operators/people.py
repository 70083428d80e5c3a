"""Patients as persons: several registrations of one person, and all that a person's visits hold."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions.components import components
from careops.functions.text import fold
from careops.session import materialize
from careops.sources.tables import Tables


@dataclass
class Merge:
    """``output`` has a row for each patient_id given up; ``tables`` are patient and appointment after the merge."""

    output: DataFrame
    tables: Tables


def same_person(patients: DataFrame) -> DataFrame:
    """(patient_id, kept_id) for each id whose person is also registered under a smaller one.

    Two ids are one person if rows of theirs share the date of birth and the
    name, ignoring case, accents and surplus spaces, and if both are the same
    person as a third. Each group of equal rows is tied to its least id only,
    so a name that many share costs one link for each id.
    """
    name = F.regexp_replace(F.trim(fold("full_name")), " +", " ")
    known = patients.select("patient_id", "dob", name.alias("name")).where("patient_id is not null and dob is not null and name <> ''").distinct()
    least = known.groupBy("dob", "name").agg(F.min("patient_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    links = known.join(least, ["dob", "name"]).select(F.col("patient_id").alias("a"), "b").where("a <> b").distinct()
    return components(links).where("node <> component").select(F.col("node").alias("patient_id"), F.col("component").alias("kept_id"))


def merge_patients(tables: Tables) -> Merge:
    """Gives each person the smallest of their patient ids, on their visits too.

    Output: patient_id (given up), kept_id and visits_moved, the number of
    distinct appointment rows that named it. Rows of ids given up leave the
    patient table; all other rows stay as stored.
    """
    given_up = materialize(same_person(tables["patient"]))
    visits = tables["appointment"]
    moved = visits.join(given_up.select("patient_id"), "patient_id", "left_semi").distinct().groupBy("patient_id").agg(F.count("*").alias("visits_moved"))
    output = given_up.join(moved, "patient_id", "left").select("patient_id", "kept_id", F.coalesce("visits_moved", F.lit(0)).cast("bigint").alias("visits_moved"))
    after = visits.join(given_up, "patient_id", "left").select(
        *[F.coalesce("kept_id", "patient_id").alias(c) if c == "patient_id" else F.col(c) for c in visits.columns])
    return Merge(output, tables.replace(appointment=after, patient=tables["patient"].join(given_up, "patient_id", "left_anti").select(*tables["patient"].columns)))


def patient_record(tables: Tables, patients: Iterable[int] | None = None) -> DataFrame:
    """All visits, prescriptions, bills, lab tests and results of each patient, in order of time.

    One row for each item: patient_id, starts_at and appt_id of its visit, the
    kind of item, its id and a detail (reason, medication, amount, test or
    result). ``patients`` are the ids wanted, all by default. The items are put
    under one another before they meet the visits, so those of one visit never
    multiply, and one shuffle by visit serves both the join and the removal of
    repeated rows.
    """
    known = tables["patient"].select("patient_id").distinct()
    visits = tables["appointment"].select("patient_id", "starts_at", "appt_id", "reason")
    if patients is not None:
        wanted = F.col("patient_id").isin(list(patients))
        known, visits = known.where(wanted), visits.where(wanted)
    visits = visits.join(known, "patient_id", "left_semi").repartition("appt_id").distinct()

    variants = tables["medication_variant"].select("variant_id", "med_id").distinct()
    drugs = variants.join(tables["medication"].select("med_id", "med_name").distinct(), "med_id", "left").select("variant_id", "med_name")
    tests = tables["lab_test"].select("test_id", "appt_id").distinct()

    def items(kind: str, rows: DataFrame, key: str, detail: str) -> DataFrame:
        return rows.select("appt_id", F.lit(kind).alias("item"), F.col(key).alias("item_id"), F.col(detail).cast("string").alias("detail"))

    children = reduce(DataFrame.unionByName, [
        items("prescription", tables["prescription"].select("rx_id", "appt_id", "variant_id").join(drugs, "variant_id", "left"), "rx_id", "med_name"),
        items("bill", tables["billing"], "bill_id", "amount"),
        items("lab_test", tables["lab_test"], "test_id", "test_name"),
        items("result", tables["lab_test_result"].join(tests, "test_id"), "result_id", "result_detail")]).repartition("appt_id").distinct()
    columns = ["patient_id", "starts_at", "appt_id", "item", "item_id", "detail"]
    own = visits.select("patient_id", "starts_at", "appt_id", F.lit("visit").alias("item"), F.col("appt_id").alias("item_id"), F.col("reason").alias("detail"))
    theirs = visits.select("patient_id", "starts_at", "appt_id").distinct().join(children, "appt_id").select(*columns)
    return own.unionByName(theirs).orderBy(*columns[:5])


# Check SQL (DuckDB, tables registered as views under their names).

PATIENT_RECORD_SQL = """
WITH v AS (SELECT DISTINCT patient_id, starts_at, appt_id, reason FROM appointment WHERE patient_id IN (SELECT patient_id FROM patient)),
i AS (
  SELECT appt_id, 'prescription' AS item, rx_id AS item_id, med_name AS detail
  FROM prescription LEFT JOIN medication_variant USING (variant_id) LEFT JOIN medication USING (med_id)
  UNION SELECT appt_id, 'bill', bill_id, CAST(amount AS VARCHAR) FROM billing
  UNION SELECT appt_id, 'lab_test', test_id, test_name FROM lab_test
  UNION SELECT appt_id, 'result', result_id, result_detail FROM lab_test_result JOIN lab_test USING (test_id))
SELECT patient_id, starts_at, appt_id, 'visit' AS item, appt_id AS item_id, reason AS detail FROM v
UNION SELECT patient_id, starts_at, appt_id, item, item_id, detail FROM v JOIN i USING (appt_id)
"""
