"""Batch changes: outcomes, new tables and change feeds on small hand-built tables."""

import datetime as dt
from decimal import Decimal

from careops.operators import audit, changes, ids, visits
from careops.sources.tables import Tables
from tests.helpers import requests, rows, table, ts

D = dt.date(2025, 11, 5)


def _base(spark, log, **extra):
    data = dict(
        patient=[(1, "Ana", None, "a@x.io", None, None, None), (2, "Ben", None, None, None, None, None)],
        doctor=[(1, "Dr One", None, None)],
        appointment=[(101, 1, 1, ts("2025-11-05 09:00"), ts("2025-11-05 09:20"), "scheduled", None),
                     (103, 2, 1, ts("2025-11-07 11:30"), ts("2025-11-07 11:50"), "scheduled", None)],
        billing=[(2001, 101, Decimal("350.00"), "paid", "card", D),
                 (2001, 101, Decimal("350.00"), "paid", "card", D),
                 (2002, 103, Decimal("150.00"), "unpaid", "cash", D)],
        prescription=[(1001, 101, 1, None, "oral", None, None, 2), (1002, 101, 2, None, "oral", None, None, 1),
                      (1003, 103, 1, None, "oral", None, None, 1)],
        appointment_room=[(101, 1), (103, 3)],
        lab_test=[(3001, 103, "CBC", "completed", D)],
        medication=[(1, "Analgin", None), (2, "Betacor", None), (3, "Cefo", None)],
        medication_variant=[(1, 1, 1, "500 mg"), (2, 2, 1, "5 mg"), (4, 3, 2, "1%"), (3, 3, 1, "2%")],
        medication_form=[(1, "tablet"), (2, "cream")],
        clinic_room=[(1, "Room 1", "General", "No notes"), (3, "Room 3", "General", "No notes")],
    )
    data.update(extra)
    frames = {k: table(spark, k, v) for k, v in data.items()}
    frames["form_request"] = requests(spark, *log)
    return Tables.of(spark, **frames)


def test_delete_appointments_cascades_and_refuses_lab_tests(spark):
    t = _base(spark, [{"seq": 1, "path": "/delete_appointment/101"},
                      {"seq": 2, "path": "/delete_appointment/103"},
                      {"seq": 3, "path": "/delete_appointment/101"},
                      {"seq": 4, "path": "/delete_appointment/999"}])
    r = changes.delete_appointments(t)
    assert rows(r.output) == [(1, 101, "deleted", 2, 2, 1), (2, 103, "has lab tests", 0, 0, 0),
                              (3, 101, "not found", 0, 0, 0), (4, 999, "not found", 0, 0, 0)]
    assert [x[0] for x in rows(r.tables["appointment"])] == [103]
    assert [x[0] for x in rows(r.tables["billing"])] == [2002]
    assert [x[0] for x in rows(r.tables["prescription"])] == [1003]
    a = r.audit()
    assert sorted(x["details"] for x in a.collect()) == [
        "deleted appointment for patient=1", "deleted billing for appt=101",
        "deleted billing for appt=101", "deleted prescription for appt=101",
        "deleted prescription for appt=101"]


def test_audit_texts(spark):
    """Each kind of change prints its values as the database's triggers do; one NULL part voids the text."""
    visit = lambda status: (7, 1, 2, ts("2025-11-05 09:00"), None, status, None)
    bill = lambda amount, status: (8, 7, amount, status, "card", D)
    rx = lambda quantity: (9, 7, 3, None, "oral", None, None, quantity)

    def texts(name, fn, *pairs):
        row = table(spark, name, []).schema.simpleString()
        action = "UPDATE" if pairs[0][0] else "INSERT"
        feed = spark.createDataFrame([(i, action, b, a) for i, (b, a) in enumerate(pairs)],
                                     f"seq long, action string, before {row}, after {row}")
        got = fn(feed, "2026-06-15 12:00:00", keep_seq=True).orderBy("_seq").collect()
        assert {(r["entity_name"], r["action"], r["performed_at"]) for r in got} == {(name, action, ts("2026-06-15 12:00"))}
        return [(r["entity_id"], r["details"]) for r in got]

    assert texts("appointment", audit.audit_appointment_update, (visit("scheduled"), visit("completed")), (visit(None), visit("completed"))) == [
        (7, "status:scheduled->completed"), (7, None)]
    assert texts("billing", audit.audit_billing_insert, (None, bill(Decimal("1250.5"), "unpaid")), (None, bill(None, "paid"))) == [
        (8, "amount=1250.50,status=unpaid"), (8, None)]
    assert texts("prescription", audit.audit_prescription_insert, (None, rx(2)), (None, rx(None))) == [(9, "variant=3,quantity=2"), (9, None)]
    assert texts("prescription", audit.audit_prescription_update, (rx(-2), rx(2)), (rx(None), rx(1))) == [(9, "quantity:-2->2"), (9, None)]


def test_lab_tests_without_results(spark):
    t = _base(spark, [], lab_test=[(1, 101, "CBC", "completed", D), (2, 103, "X-ray", "pending", None), (3, 103, "MRI", None, D),
                                   (3, 103, "MRI", None, D), (4, 101, "ECG", "pending", dt.date(2025, 12, 1)), (5, 999, "CT", "pending", D)],
              lab_test_result=[(50, 1, "ok")])
    assert [tuple(r) for r in visits.lab_tests_without_results(t).collect()] == [
        (4, "Ana", "Dr One", "ECG", dt.date(2025, 12, 1)), (3, "Ben", "Dr One", "MRI", D), (2, "Ben", "Dr One", "X-ray", None)]


def test_delete_medications_removes_variants_and_prescriptions(spark):
    t = _base(spark, [{"seq": 5, "path": "/delete_medication/1"}, {"seq": 6, "path": "/delete_medication/7"}])
    r = changes.delete_medications(t)
    assert rows(r.output) == [(5, 1, "deleted", 1, 2), (6, 7, "not found", 0, 0)]
    assert [x[0] for x in rows(r.tables["prescription"])] == [1002]
    assert rows(r.tables["medication_form"]) == rows(t["medication_form"])


def test_delete_patients_refuses_patients_with_visits(spark):
    t = _base(spark, [{"seq": 1, "path": "/delete_patient/1"}, {"seq": 2, "path": "/delete_patient/5"}])
    assert rows(changes.delete_patients(t).output) == [(1, 1, "has appointments", 0), (2, 5, "not found", 0)]


def test_update_bills_last_wins_and_audits_every_update(spark):
    t = _base(spark, [
        {"seq": 1, "path": "/edit_bill/2002", "amount": "160", "payment_status": "Paid", "payment_method": "card"},
        {"seq": 2, "path": "/edit_bill/2002", "amount": "-1", "payment_status": "paid", "payment_method": "card"},
        {"seq": 3, "path": "/edit_bill/2002", "amount": " 1e2 ", "payment_status": "unpaid", "payment_method": "cash"},
        {"seq": 4, "path": "/edit_bill/77", "amount": "5", "payment_status": "paid", "payment_method": "cash"},
        {"seq": 5, "path": "/edit_bill/2002", "amount": "5", "payment_status": "Pending", "payment_method": "cash"}])
    r = changes.update_bills(t)
    assert [x[-1] for x in rows(r.output)] == ["updated", "chk_billing_amount", "updated", "no such bill",
                                               "chk_billing_status"]
    new = {x[0]: x for x in rows(r.tables["billing"])}
    assert new[2002][2:5] == (Decimal("100.00"), "unpaid", "cash")
    details = [x["details"] for x in audit.audit_billing_update(r.changes["billing"]).orderBy("details").collect()]
    assert details == ["status:Paid->unpaid", "status:unpaid->Paid"]


def test_mark_paid_keeps_amount(spark):
    t = _base(spark, [{"seq": 1, "path": "sp_mark_billing_paid", "bill_id": " 2002 ", "payment_method": "online"}])
    r = changes.mark_bills_paid(t)
    assert rows(r.output) == [(1, 2002, "online", "updated")]
    new = {x[0]: x for x in rows(r.tables["billing"])}
    assert new[2002][2:5] == (Decimal("150.00"), "paid", "online")


def test_add_bills_and_procedure(spark):
    t = _base(spark, [
        {"seq": 1, "path": "/add_bill", "appt_id": "101", "amount": "0", "payment_status": "paid"},
        {"seq": 2, "path": "/add_bill", "appt_id": "101", "amount": "-1.00"},
        {"seq": 3, "path": "/add_bill", "appt_id": "555", "amount": "10"},
        {"seq": 4, "path": "sp_create_billing_for_appt", "appt_id": "555", "amount": "10"},
        {"seq": 5, "path": "/add_bill", "appt_id": "103", "amount": "abc"},
        {"seq": 6, "path": "/add_bill", "appt_id": "103", "amount": "12.345", "payment_method": "bitcoin"},
        {"seq": 7, "path": "/add_bill", "appt_id": "103", "amount": "12.345"}])
    a = {x[0]: x for x in rows(changes.add_bills(t, "2026-06-15 12:00:00").output)}
    assert a[1][1] == 2003 and a[1][7] is None and a[1][4:6] == ("paid", "cash")
    assert a[2][7] == changes.NEGATIVE_AMOUNT
    assert a[3][7] == "Unknown appointment"
    assert a[5][7] == "Invalid amount"
    assert a[6][7] == "chk_billing_method"
    assert a[7][1] == 2004 and a[7][3] == Decimal("12.35") and a[7][6] == dt.date(2026, 6, 15)
    b = rows(changes.bill_appointments(t).output)
    assert b == [(4, None, 555, Decimal("10.00"), "unpaid", None, dt.date(2026, 6, 15),
                  "Appointment does not exist")]


def test_add_medications_reuses_forms_by_folded_name(spark):
    t = _base(spark, [
        {"seq": 1, "path": "/add_medication", "med_name": "Zed", "form_type": "Tablet", "strength": "5 mg"},
        {"seq": 2, "path": "/add_medication", "med_name": "Yar", "form_type": "Lozenge", "strength": "1 mg"},
        {"seq": 3, "path": "/add_medication", "med_name": "Xi", "form_type": "lozenge", "strength": "2 mg"},
        {"seq": 4, "path": "/add_medication", "med_name": "Wu", "form_type": "tablet", "strength": ""}])
    r = changes.add_medications(t)
    assert rows(r.output) == [(1, 4, 1, 5, False, None), (2, 5, 3, 6, True, None),
                              (3, 6, 3, 7, False, None), (4, None, None, None, None, "chk_mv_strength")]
    assert (3, "Lozenge") in rows(r.tables["medication_form"])


def test_prescribe_uses_lowest_variant(spark):
    t = _base(spark, [
        {"seq": 1, "path": "/assign_medication/3", "appt_id": "101", "quantity": "2", "route": "Oral"},
        {"seq": 2, "path": "/assign_medication/9", "appt_id": "101", "quantity": "2"},
        {"seq": 3, "path": "/assign_medication/3", "appt_id": "101", "quantity": "-3"},
        {"seq": 4, "path": "/assign_medication/3", "appt_id": "101", "quantity": "1", "route": "IV"}])
    out = {x[0]: x for x in rows(changes.prescribe(t).output)}
    assert out[1][1:4] == (1004, 101, 3) and out[1][7] == "" and out[1][9] is None
    assert out[2][9] == "Medication has no variant"
    assert out[3][9] == "chk_rx_quantity"
    assert out[4][9] == "chk_rx_route"


def test_allocate_ids_is_gap_free_over_sparse_seq(spark):
    t = _base(spark, [])
    seqs = spark.createDataFrame([(s,) for s in (5, 70000, 3, 10 ** 9, 65535, 65536)], "seq bigint")
    got = rows(ids.allocate_ids(t, "billing", seqs, width=65536))
    assert got == [(3, 2003), (5, 2004), (65535, 2005), (65536, 2006), (70000, 2007), (10 ** 9, 2008)]
    empty = t.replace(billing=t["billing"].limit(0))
    assert rows(ids.allocate_ids(empty, "billing", seqs.limit(1)))[0][1] == 2001


def test_schedule_appointments_numbers_accepted_only(spark):
    t = _base(spark, [
        {"seq": 1, "path": "/add_appointment", "patient_id": "1", "doctor_id": "1",
         "starts_at": "2026-07-01T09:00", "ends_at": "2026-07-01T09:30", "reason": ""},
        {"seq": 2, "path": "sp_schedule_appointment", "patient_id": "1", "doctor_id": "1",
         "starts_at": "2026-07-01 09:15:00", "ends_at": "2026-07-01 09:45:00"},
        {"seq": 3, "path": "sp_schedule_appointment", "patient_id": "2", "doctor_id": "1",
         "starts_at": "2026-07-01 09:30:00", "ends_at": "2026-07-01 09:45:00"}])
    r = changes.schedule_appointments(t)
    assert [(x[0], x[1], x[7]) for x in rows(r.output)] == [(1, 104, ""), (3, 105, None)]
    assert rows(r.rejected) == [(2, "This doctor already has an appointment during the selected time range")]
    assert sorted(x["details"] for x in r.audit().collect()) == ["patient=1,doctor=1", "patient=2,doctor=1"]
    assert r.tables["appointment"].count() == 4


def test_bulk_insert_rejects_rows_singly(spark):
    t = _base(spark, [])
    batch = spark.createDataFrame(
        [(1, 2003, 101, Decimal("10.00"), None, None, None),
         (2, 2003, 101, Decimal("11.00"), "paid", "card", D),
         (3, 2001, 101, Decimal("12.00"), "paid", "card", D),
         (4, 2004, 999, Decimal("13.00"), "paid", "card", D),
         (5, 2005, 103, Decimal("-1.00"), "paid", "card", D),
         (6, 2006, 103, Decimal("1.00"), "Pending", "card", D)],
        "seq bigint, bill_id bigint, appt_id bigint, amount decimal(10,2), payment_status string, "
        "payment_method string, billing_date date")
    r = changes.bulk_insert(t, "billing", batch, "2026-06-15 12:00:00")
    got = {x[0]: x[-1] for x in rows(r.output)}
    assert got == {1: None, 2: "duplicate key", 3: "duplicate key", 4: "fk:appt_id->appointment",
                   5: changes.NEGATIVE_AMOUNT, 6: "chk_billing_status"}
    first = [x for x in rows(r.output) if x[0] == 1][0]
    assert first[6] == dt.date(2026, 6, 15)
    assert r.tables["billing"].count() == 4
    assert [x["details"] for x in r.audit().collect()] == [None]


def test_defaults_apply_to_omitted_columns_only(spark):
    t = _base(spark, [])
    rows_df = spark.createDataFrame([(7, 101, 1)], "rx_id bigint, appt_id bigint, variant_id bigint")
    from careops.operators.quality import apply_defaults
    got = rows(apply_defaults(t, "prescription", rows_df))
    assert got == [(7, 101, 1, None, "oral", "once daily", None, 0)]
    with_null = spark.createDataFrame([(7, None)], "rx_id bigint, route string")
    assert rows(apply_defaults(t, "prescription", with_null))[0][4] is None


def test_views_and_writes(spark, scratch):
    from careops.sources import register_views, write_tables
    t = _base(spark, [])
    names = register_views(t, ["billing", "appointment", "doctor"])
    assert "vw_billing_per_doctor" in names
    got = spark.sql("SELECT doctor_id, total_billed FROM vw_billing_per_doctor").collect()
    assert [(r[0], r[1]) for r in got] == [(1, Decimal("500.00"))]
    write_tables(t, f"{scratch}/out", ["billing"])
    assert spark.read.parquet(f"{scratch}/out/billing.parquet").count() == 3


def test_request_log_can_be_passed_explicitly(spark):
    t = _base(spark, [{"seq": 1, "path": "/delete_bill/2001"}])
    other = requests(spark, {"seq": 9, "path": "/delete_bill/2002"})
    assert rows(changes.delete_bills(t, log=other).output) == [(9, 2002, "deleted", 1)]
    assert rows(changes.delete_bills(t).output) == [(1, 2001, "deleted", 2)]


def test_foreign_keys_of_candidate_rows(spark):
    from careops.operators.quality import check_foreign_keys
    t = _base(spark, [])
    cand = table(spark, "billing", [(9, 999, Decimal("1.00"), "paid", "cash", D),
                                    (8, 101, Decimal("1.00"), "paid", "cash", D)])
    assert rows(check_foreign_keys(t, "billing", cand)) == [("billing", "9", "fk:appt_id->appointment")]


def test_tables_round_trip_through_other_formats(spark, data_dir, scratch):
    from careops.operators import billing
    from careops.sources import load_tables, write_tables
    t = load_tables(spark, f"{data_dir}/sf0.001")
    names = ["patient", "doctor", "appointment", "billing"]
    expected = rows(billing.billing_per_doctor(t))
    for fmt in ("parquet", "orc"):
        write_tables(t, f"{scratch}/{fmt}", names, format=fmt)
        again = load_tables(spark, f"{scratch}/{fmt}", fmt)
        assert rows(billing.billing_per_doctor(again)) == expected
