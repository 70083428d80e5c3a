"""Ordered admission equals taking the requests one at a time in seq order."""

import datetime as dt
import random

import duckdb
import pytest

from careops.operators import admission
from careops.operators.requests import appointment_requests
from tests import models
from tests.helpers import requests, tables, ts

PATIENTS = [(1, "Ana", None, None, None, None, None), (2, "Ben", None, None, None, None, None)]
DOCTORS = [(1, "Dr One", None, None), (2, "Dr Two", None, None)]


def _book(*times, doctor="1", patient="1", reason="x"):
    out = []
    for i, (s, e) in enumerate(times, start=1):
        out.append({"seq": i, "path": "/add_appointment", "patient_id": patient, "doctor_id": doctor,
                    "starts_at": s, "ends_at": e, "reason": reason})
    return out


def _decide(spark, reqs, stored=(), policy="strict", now="2026-06-15 12:00:00"):
    t = tables(spark, patient=PATIENTS, doctor=DOCTORS, appointment=list(stored))
    req = appointment_requests(requests(spark, *reqs))
    out = admission.admit_requests(req, t["appointment"], t["patient"], t["doctor"], policy, now)
    return {r["seq"]: r["error"] for r in out.collect()}


def test_touching_visits_do_not_conflict(spark):
    got = _decide(spark, _book(("2026-07-01T09:00", "2026-07-01T09:30"),
                               ("2026-07-01T09:30", "2026-07-01T10:00")))
    assert got == {1: None, 2: None}


def test_chain_accepts_first_and_third(spark):
    # A overlaps B and B overlaps C, but A and C are apart: A and C are accepted.
    got = _decide(spark, _book(("2026-07-01T09:00", "2026-07-01T10:00"),
                               ("2026-07-01T09:30", "2026-07-01T10:30"),
                               ("2026-07-01T10:15", "2026-07-01T11:00")))
    assert got == {1: None, 2: admission.DOCTOR_BUSY, 3: None}


def test_cancelled_visit_still_blocks(spark):
    stored = [(10, 1, 1, ts("2026-07-01 09:00"), ts("2026-07-01 10:00"), "cancelled", None)]
    got = _decide(spark, _book(("2026-07-01 09:30:00", "2026-07-01 09:45:00")), stored)
    assert got == {1: admission.DOCTOR_BUSY}


def test_zero_length_request(spark):
    reqs = _book(("2026-07-01T09:00", "2026-07-01T09:00"))
    assert _decide(spark, reqs) == {1: admission.END_AFTER_START}
    assert _decide(spark, reqs, policy="open_ended") == {1: None}


def test_stored_open_ended_visit(spark):
    stored = [(10, 1, 1, ts("2026-01-01 09:00"), None, "scheduled", None)]
    reqs = _book(("2026-07-01T09:00", "2026-07-01T09:30"))
    assert _decide(spark, reqs, stored) == {1: None}
    assert _decide(spark, reqs, stored, "open_ended") == {1: admission.OVERLAPPING}


def test_open_ended_request_blocks_later_ones(spark):
    reqs = _book(("2026-07-01T09:00", ""), ("2026-08-01T09:00", "2026-08-01T09:30"))
    assert _decide(spark, reqs, policy="open_ended") == {1: None, 2: admission.OVERLAPPING}


def test_past_and_now(spark):
    reqs = _book(("2026-06-15 12:00:00", "2026-06-15 12:30:00"), ("2026-06-15T11:00", "2026-06-15T11:30"))
    assert _decide(spark, reqs, policy="future_only") == {1: None, 2: admission.IN_THE_PAST}


def test_rejected_requests_never_block(spark):
    reqs = _book(("2026-07-01T09:00", "2026-07-01T10:00"), patient="99")
    reqs += [dict(r, seq=2, patient_id="1") for r in reqs]
    assert _decide(spark, reqs) == {1: admission.UNKNOWN_PATIENT, 2: None}


def test_overlap_reported_before_unknown_patient(spark):
    reqs = _book(("2026-07-01T09:00", "2026-07-01T10:00"))
    reqs.append(dict(reqs[0], seq=2, patient_id="99"))
    assert _decide(spark, reqs) == {1: None, 2: admission.DOCTOR_BUSY}


def test_bad_times_and_padding(spark):
    reqs = _book(("tomorrow 9am", "2026-07-01T10:00"), ("2026-02-30T09:00", "2026-02-30T10:00"),
                 (" 2026-07-01T09:00 ", "2026-07-01 10:00"), doctor=" 1 ")
    assert _decide(spark, reqs) == {1: admission.TIMES_REQUIRED, 2: admission.TIMES_REQUIRED, 3: None}


def test_visit_across_midnight(spark):
    stored = [(10, 1, 1, ts("2026-07-01 23:30"), ts("2026-07-02 00:30"), "scheduled", None)]
    got = _decide(spark, _book(("2026-07-02T00:15", "2026-07-02T00:45"),
                               ("2026-07-01T22:00", "2026-07-02T03:00"),
                               ("2026-07-02T00:30", "2026-07-02T01:00")), stored)
    assert got == {1: admission.DOCTOR_BUSY, 2: admission.DOCTOR_BUSY, 3: None}


def _model_inputs(folder):
    con = duckdb.connect()
    raw = con.sql(f"SELECT seq, patient_id, doctor_id, starts_at, ends_at, reason "
                  f"FROM '{folder}/form_request.parquet' "
                  f"WHERE path IN ('/add_appointment', 'sp_schedule_appointment')").fetchall()
    reqs = [dict(seq=r[0], patient_id=models.whole(r[1]), doctor_id=models.whole(r[2]),
                 starts_at=models.form_time(r[3]), ends_at=models.form_time(r[4]), reason=r[5])
            for r in raw]
    stored = con.sql(f"SELECT DISTINCT doctor_id, starts_at, ends_at FROM '{folder}/appointment.parquet'").fetchall()
    pats = {r[0] for r in con.sql(f"SELECT patient_id FROM '{folder}/patient.parquet'").fetchall()}
    docs = {r[0] for r in con.sql(f"SELECT doctor_id FROM '{folder}/doctor.parquet'").fetchall()}
    return reqs, stored, pats, docs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("policy", admission.POLICIES)
def test_matches_row_by_row_model(spark, data_dir, folder, policy):
    from careops.sources.tables import Tables

    path = f"{data_dir}/{folder}"
    reqs, stored, pats, docs = _model_inputs(path)
    expected = models.admit(reqs, stored, pats, docs, policy)
    fn = {"strict": admission.admit_strict, "open_ended": admission.admit_open_ended,
          "future_only": admission.admit_future_only}[policy]
    got = {r["seq"]: r["error"] for r in fn(Tables.at(spark, path)).collect()}
    assert got == expected


def test_decade_long_stored_visit_still_blocks(spark):
    stored = [(10, 1, 1, ts("2020-01-01 09:00"), ts("2030-01-01 09:00"), "scheduled", None),
              (11, 1, 2, ts("2026-07-02 10:00"), ts("2026-07-01 10:00"), "scheduled", None)]
    got = _decide(spark, _book(("2026-07-01T09:00", "2026-07-01T09:30")) +
                  [{"seq": 5, "path": "/add_appointment", "patient_id": "1", "doctor_id": "2",
                    "starts_at": "2026-07-01T09:00", "ends_at": "2026-07-03T09:00"}], stored)
    assert got == {1: admission.DOCTOR_BUSY, 5: admission.DOCTOR_BUSY}


def test_large_islands_match_the_model(spark):
    base = dt.datetime(2026, 7, 1, 8, 0)
    reqs, parsed = [], []
    for i in range(200):
        # The same slot requested 200 times, then a chain where each request overlaps the next.
        s, e = (base, base + dt.timedelta(minutes=30)) if i < 100 else (
            base + dt.timedelta(days=1, minutes=10 * i), base + dt.timedelta(days=1, minutes=10 * i + 15))
        fmt = "%Y-%m-%dT%H:%M"
        reqs.append({"seq": 1000 - i, "path": "/add_appointment", "patient_id": "1", "doctor_id": "1",
                     "starts_at": s.strftime(fmt), "ends_at": e.strftime(fmt)})
        parsed.append(dict(seq=1000 - i, patient_id=1, doctor_id=1, starts_at=s, ends_at=e, reason=None))
    got = _decide(spark, reqs)
    assert got == models.admit(parsed, [], {1, 2}, {1, 2})
    assert sum(v is None for v in got.values()) == 1 + 50


def test_one_long_request_links_many(spark):
    """A request over a whole year makes one island of all others; those that come before it win."""
    day = dt.datetime(2027, 1, 1)
    rows = [(i, 1, day + dt.timedelta(minutes=10 * (i * 7919 % 50_000)), day + dt.timedelta(minutes=10 * (i * 7919 % 50_000) + 10))
            for i in range(50_000)]
    rows.append((50_000, 1, day, day + dt.timedelta(days=365)))
    cands = spark.createDataFrame(rows, "seq long, doctor_id long, starts_at timestamp_ntz, ends_at timestamp_ntz")
    kept = admission.ordered_fold(cands)
    assert kept.count() == 50_000 and kept.agg({"seq": "max"}).first()[0] == 49_999


@pytest.mark.parametrize("block_minutes", [30, 24 * 60])
def test_fold_equals_taking_requests_one_by_one(spark, block_minutes):
    """Random requests of very different lengths, some empty, many for the same times, some before 1970."""
    rnd = random.Random(8)
    rows = []
    for seq in rnd.sample(range(5000), 700):
        start = dt.datetime(1969, 12, 31, 12) + dt.timedelta(minutes=5 * rnd.randrange(600))
        length = rnd.choice([0, 5, 15, 15, 30, 60]) if rnd.random() < 0.97 else rnd.choice([600, 5000, 10 ** 6])
        rows.append((seq, rnd.choice([1, 1, 2]), start, start + dt.timedelta(minutes=length)))
    kept = []
    for seq, doctor, start, end in sorted(rows):
        if not any(d == doctor and s < end and start < e for _, d, s, e in kept):
            kept.append((seq, doctor, start, end))
    cands = spark.createDataFrame(rows, "seq long, doctor_id long, starts_at timestamp_ntz, ends_at timestamp_ntz")
    got = [r[0] for r in admission.ordered_fold(cands, block_minutes=block_minutes).collect()]
    assert sorted(got) == [k[0] for k in kept]
    assert admission.ordered_fold(cands.where("false")).count() == 0
