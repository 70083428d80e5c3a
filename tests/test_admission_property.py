"""Property test: random request batches admitted by Spark equal the row-by-row model."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from careops.operators import admission
from careops.operators.requests import appointment_requests
from tests import models
from tests.helpers import requests, tables

BASE = dt.datetime(2026, 6, 15, 8, 0)
PATIENTS = [(1, "P", None, None, None, None, None)]
DOCTORS = [(1, "D1", None, None), (2, "D2", None, None)]


def _fmt(t):
    return None if t is None else t.strftime("%Y-%m-%dT%H:%M")


interval = st.tuples(
    st.integers(0, 2),                         # doctor; 0 is unknown
    st.integers(-2, 40),                       # start, in 15-minute steps from BASE
    st.one_of(st.none(), st.integers(-1, 8)),  # length in steps; None is open-ended
)


def _when(steps):
    return BASE + dt.timedelta(minutes=15 * steps)


@pytest.mark.parametrize("policy", admission.POLICIES)
@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reqs=st.lists(interval, min_size=1, max_size=12),
       stored=st.lists(interval, max_size=4))
def test_random_batches(spark, policy, reqs, stored):
    log = []
    parsed = []
    for i, (doc, start, length) in enumerate(reqs, start=1):
        s = _when(start)
        e = None if length is None else _when(start + length)
        log.append({"seq": i * 3, "path": "/add_appointment", "patient_id": "1",
                    "doctor_id": str(doc), "starts_at": _fmt(s), "ends_at": _fmt(e) or ""})
        parsed.append(dict(seq=i * 3, patient_id=1, doctor_id=doc, starts_at=s, ends_at=e,
                           reason=None))
    stored_rows = []
    for j, (doc, start, length) in enumerate(stored, start=1):
        s = _when(start)
        e = None if length is None else _when(start + length)
        stored_rows.append((100 + j, 1, doc, s, e, "scheduled", None))
    t = tables(spark, patient=PATIENTS, doctor=DOCTORS, appointment=stored_rows)
    req = appointment_requests(requests(spark, *log))
    got = {r["seq"]: r["error"] for r in admission.admit_requests(
        req, t["appointment"], t["patient"], t["doctor"], policy, "2026-06-15 08:30:00").collect()}
    expected = models.admit(parsed, [(r[2], r[3], r[4]) for r in stored_rows], {1}, {1, 2}, policy,
                            dt.datetime(2026, 6, 15, 8, 30))
    assert got == expected
