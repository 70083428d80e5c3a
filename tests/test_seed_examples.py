"""Worked examples on a ten-visit practice with results derived by hand.

Names and contact details are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from careops.operators import (billing, changes, dashboard, ids, medications, rooms, visits)
from careops.sources.tables import Tables
from tests.helpers import requests, rows, table

NOW = "2025-11-05 12:00:00"
VISITS = [  # appt, patient, doctor, day, hh:mm, minutes, status, room
    (101, 1, 1, 5, "09:00", 20, "scheduled", 1), (102, 2, 2, 6, "10:00", 15, "scheduled", 2),
    (103, 3, 3, 7, "11:30", 20, "scheduled", 3), (104, 1, 2, 8, "14:00", 30, "scheduled", 2),
    (105, 4, 1, 9, "08:30", 15, "completed", 1), (106, 5, 3, 10, "16:00", 20, "scheduled", 3),
    (107, 2, 4, 11, "10:30", 15, "completed", 1), (108, 6, 5, 12, "13:00", 15, "cancelled", 1),
    (109, 3, 1, 13, "09:30", 20, "scheduled", 3), (110, 4, 2, 14, "11:00", 25, "completed", 2)]
RX = [(1001, 101, 1), (1002, 101, 2), (1003, 103, 3), (1004, 104, 5), (1005, 105, 1),
      (1006, 106, 4), (1007, 107, 6), (1008, 109, 2), (1009, 109, 3), (1010, 110, 5)]


@pytest.fixture(scope="module")
def seed(spark):
    appt = []
    for a, p, d, day, hm, mins, status, _ in VISITS:
        start = dt.datetime.fromisoformat(f"2025-11-{day:02d} {hm}")
        appt.append((a, p, d, start, start + dt.timedelta(minutes=mins), status, None))
    day = {a: dt.date(2025, 11, d) for a, _, _, d, *_ in VISITS}
    data = dict(
        patient=[(i, f"Patient {i}", None, f"p{i}@mail.example", None, None, [1, 2, 3][(i - 1) % 3])
                 for i in range(1, 7)],
        doctor=[(i, f"Doctor {i}", None, None) for i in range(1, 6)],
        clinic_room=[(i, f"Room {i}", "General", "No notes") for i in range(1, 4)],
        medication_form=[(1, "tablet"), (2, "syrup")],
        medication=[(i, f"Med {i}", None) for i in range(1, 7)],
        medication_variant=[(i, i, 1 + i % 2, "500 mg") for i in range(1, 7)],
        appointment=appt,
        appointment_room=[(a, r) for a, *_, r in VISITS],
        prescription=[(r, a, v, "1 tab", "oral", "daily", None, 10) for r, a, v in RX],
        billing=[(2001, 101, Decimal("350.00"), "paid", "card", day[101]),
                 (2002, 102, Decimal("150.00"), "unpaid", "cash", day[102]),
                 (2003, 103, Decimal("600.00"), "paid", "card", day[103])],
        lab_test=[(3001, 103, "CBC", "completed", day[103]), (3002, 106, "Lipids", "completed", day[106])],
    )
    frames = {k: table(spark, k, v) for k, v in data.items()}
    frames["form_request"] = requests(spark, {"seq": 1, "path": "/delete_appointment/101"},
                                      {"seq": 2, "path": "/delete_appointment/103"},
                                      {"seq": 3, "path": "/delete_medication/1"})
    return Tables.of(spark, **frames)


def test_row_counts(seed):
    assert rows(dashboard.table_row_counts(seed)) == sorted(
        [("patient", 6), ("doctor", 5), ("appointment", 10), ("billing", 3)])


def test_billing_and_rank(seed):
    totals = {r[0]: (r[2], r[3]) for r in rows(billing.billing_per_doctor(seed))}
    assert totals == {1: (Decimal("350.00"), 1), 2: (Decimal("150.00"), 1), 3: (Decimal("600.00"), 1),
                      4: (Decimal("0.00"), 0), 5: (Decimal("0.00"), 0)}
    ranks = {r[0]: r[3] for r in rows(billing.doctor_billing_rank(seed))}
    assert ranks == {3: 1, 1: 2, 2: 3, 4: 4, 5: 4}
    assert rows(billing.billing_summary(seed)) == [(Decimal("1100.00"), Decimal("950.00"), Decimal("150.00"))]
    assert rows(billing.accounts_receivable(seed)) == [(2, "Patient 2", 1, Decimal("150.00"))]
    assert rows(billing.monthly_revenue(seed, 2025)) == [("2025-11", 3, Decimal("1100.00"))]


def test_durations_and_counts(seed):
    avg = {r[0]: r[2] for r in rows(visits.avg_duration_per_doctor(seed))}
    assert avg == {1: Decimal("18.3333"), 2: Decimal("23.3333"), 3: Decimal("20.0000"),
                   4: Decimal("15.0000"), 5: Decimal("15.0000")}
    per_med = {r[0]: r[2] for r in rows(medications.prescriptions_per_medication(seed))}
    assert per_med == {1: 2, 2: 2, 3: 2, 4: 1, 5: 2, 6: 1}
    util = {r[0]: (r[2], r[3]) for r in rows(rooms.room_utilization(seed))}
    assert util == {1: (4, Decimal("16.2500")), 2: (3, Decimal("23.3333")), 3: (3, Decimal("20.0000"))}
    assert rows(visits.lab_tests_by_status(seed)) == [
        ("completed", 2, dt.date(2025, 11, 7), dt.date(2025, 11, 10))]


def test_dashboard(seed):
    got = rows(dashboard.dashboard_kpis(seed, NOW))[0]
    assert got == (6, 10, 1, 6, 3, 2, 6, 5, 3, 1, 30.0)


def test_agendas_and_gaps(seed):
    assert [r[0] for r in rows(visits.upcoming_appointments(seed, NOW))] == [102, 103, 104, 105, 106, 107]
    assert len(rows(visits.upcoming_agenda(seed, NOW))) == 8
    assert [r[0] for r in rows(visits.unbilled_appointments(seed))] == list(range(104, 111))
    assert [r[0] for r in rows(visits.unprescribed_appointments(seed))] == [102, 108]
    assert [r[0] for r in rows(rooms.available_rooms(seed, NOW))] == [2, 3]


def test_next_ids(seed):
    nxt = {}
    for name in ["patient", "appointment", "billing", "prescription", "medication",
                 "medication_variant", "clinic_room"]:
        nxt[name] = ids.largest_key(seed, name).first()[0] + 1
    assert nxt == {"patient": 7, "appointment": 111, "billing": 2004, "prescription": 1011,
                   "medication": 7, "medication_variant": 7, "clinic_room": 4}


def test_cascading_deletes(seed):
    r = changes.delete_appointments(seed, NOW)
    assert rows(r.output) == [(1, 101, "deleted", 1, 2, 1), (2, 103, "has lab tests", 0, 0, 0)]
    assert r.audit().count() == 4
    m = changes.delete_medications(seed, NOW)
    assert rows(m.output) == [(3, 1, "deleted", 1, 2)]
    assert sorted(r[0] for r in m.tables["prescription"].collect()) == [
        1002, 1003, 1004, 1006, 1007, 1008, 1009, 1010]
