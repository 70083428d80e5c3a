"""Merged patients and patient records on made-up rows; the record's stored rows are compared with SQL elsewhere."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from careops.operators.people import merge_patients, patient_record
from careops.plans import saved_changes
from careops.sources.saved import SavedTables
from tests.helpers import rows, tables, ts

BORN, OTHER = dt.date(1980, 1, 2), dt.date(1990, 1, 2)
AT = ts("2026-05-01 09:00")


def patient(i, name, dob=BORN, email=None):
    return (i, name, dob, email, None, None, None)


def visit(appt, who, reason=None):
    return (appt, who, 1, AT, None, "completed", reason)


def test_chains_are_one_person(spark):
    made = tables(spark, patient=[
        patient(9, "Émile  Noël "), patient(5, "emile noel"), patient(5, "E. Noel", OTHER), patient(3, " e. NOEL", OTHER), patient(9, "Émile  Noël ", email="x"),
        patient(2, "emile noel", None), patient(1, None), patient(4, None), patient(6, " "), patient(7, ""), patient(8, "emile-noel"), patient(None, "emile noel")],
        appointment=[visit(101, 9), visit(101, 9), visit(102, 9), visit(103, 5), visit(104, 2), visit(105, 77)])
    merge = merge_patients(made)
    assert rows(merge.output) == [(5, 3, 1), (9, 3, 2)]
    assert sorted((r["appt_id"], r["patient_id"]) for r in merge.tables["appointment"].collect()) == [(101, 3), (101, 3), (102, 3), (103, 3), (104, 2), (105, 77)]
    assert {r["patient_id"] for r in merge.tables["patient"].collect()} == {3, 2, 1, 4, 6, 7, 8, None}
    assert rows(merge_patients(merge.tables).output) == []


def test_merge_is_saved_and_final(spark, data_dir, scratch):
    gone = saved_changes.merge_patients(spark, f"{data_dir}/odd", into=scratch)
    ids = {r["patient_id"] for r in gone.collect()}
    assert ids and not ids & {r["kept_id"] for r in gone.collect()}
    saved = SavedTables(spark, scratch)
    for name in ("patient", "appointment"):
        assert saved.read(name).where(F.col("patient_id").isin(ids)).isEmpty()
    assert saved_changes.merge_patients(spark, f"{data_dir}/odd", into=scratch).isEmpty()


def test_items_do_not_multiply(spark):
    rx = [(1000 + i, 101, 1 + i % 2, "x", "oral", "daily", None, 1) for i in range(3)]
    bills = [(b, 101, Decimal(150), "paid", "cash", BORN) for b in (2001, 2002)]
    made = tables(spark, patient=[patient(1, "a"), patient(1, "b"), patient(2, "c")], appointment=[visit(101, 1, "flu"), visit(101, 1, "flu"), visit(102, 2), visit(103, 3)],
                  prescription=rx + rx + [(1009, 999, 1, None, None, None, None, None)], billing=bills + bills[:1], medication_variant=[(1, 1, 1, "5 mg")],
                  medication=[(1, "aspirin", None)], lab_test=[(7, 101, None, "pending", None), (8, 103, "x", "pending", None)],
                  lab_test_result=[(70, 7, "fine"), (71, 99, "lost"), (72, 8, "not a patient")])
    expected = [(1, AT, 101, *item) for item in [
        ("bill", 2001, "150.00"), ("bill", 2002, "150.00"), ("lab_test", 7, None), ("prescription", 1000, "aspirin"), ("prescription", 1001, None),
        ("prescription", 1002, "aspirin"), ("result", 70, "fine"), ("visit", 101, "flu")]]
    assert [tuple(r) for r in patient_record(made).collect()] == [*expected, (2, AT, 102, "visit", 102, None)]
    assert [tuple(r) for r in patient_record(made, patients=[1, 3]).collect()] == expected
