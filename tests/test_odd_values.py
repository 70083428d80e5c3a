"""Values that a form lets through: early and far years, accents written apart, other date notations."""

import pytest
from pyspark.sql import functions as F

from careops.functions.text import fold_text
from careops.operators import admission, directory, visits
from careops.operators.common import DEFAULT_NOW as NOW
from careops.operators.requests import appointment_requests
from careops.plans import jobs
from careops.sources import load_tables
from tests.helpers import requests, tables, ts


PATIENTS = [(1, "V\u00e9nus", None, None, None, None, None), (2, "Ve\u0301nus", None, None, None, None, None)]


@pytest.mark.parametrize("policy", ["strict", "open_ended", "future_only"])
def test_any_year_gives_one_decision_per_request(spark, policy):
    t = tables(spark, patient=PATIENTS, doctor=[(1, "Dr One", None, None)],
               appointment=[(1, 1, 1, ts("2026-06-20 09:00:00"), ts("2026-06-20 10:00:00"), None, None)])
    log = requests(spark, *[dict(seq=i, path="/add_appointment", patient_id="1", doctor_id="1",
                                 starts_at=f"{year}-06-20T09:30", ends_at=f"{year}-06-20T10:30")
                            for i, year in enumerate(("0001", "0202", "2026", "9999"))])
    out = admission.admit_requests(appointment_requests(log), t["appointment"], t["patient"], t["doctor"], policy, NOW)
    assert sorted(r["seq"] for r in out.collect()) == [0, 1, 2, 3]


def test_accents_written_apart(spark):
    assert fold_text("Ve\u0301n") == "ven"
    t = tables(spark, patient=PATIENTS)
    for term in ("ven", "v\u00e9n", "ve\u0301n"):
        assert directory.search_patients(t, term).count() == 2


def test_week_dates_are_no_dates(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    assert visits.search_appointments_by_date(t, "2026-W25-1").count() == 0


def test_bulk_insert_returns_every_visit_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    stored = load_tables(spark, folder)["appointment"].select("appt_id").distinct()
    out = jobs.bulk_insert(spark, folder).select("appt_id", "error").cache()
    assert out.count() == stored.count() == out.select("appt_id").distinct().count()
    assert out.where(F.col("error") == "duplicate key").count() == 0
