"""The set-based replay equals applying the requests one by one."""

import random

import pytest
from pyspark.sql import functions as F

from careops.operators.replay import replay
from careops.schema import spec
from careops.sources.tables import Tables
from tests.helpers import REQUEST_COLUMNS, requests
from tests.replay_model import replayed

NAMES = ["patient", "doctor", "appointment", "billing", "prescription", "medication", "medication_variant", "medication_form", "lab_test", "clinic_room", "appointment_room"]


def compare(tables, log):
    stored = {n: [r.asDict() for r in tables[n].select(*spec(n).column_names).collect()] for n in NAMES}
    expected, audit = replayed(stored, [r.asDict() for r in log.collect()])
    got = replay(tables, log)
    assert [tuple(r) for r in got.audit_log.orderBy("log_id").select("log_id", "entity_name", "entity_id", "action", "details").collect()] == audit
    key = lambda r: tuple((x is not None, x) for x in r)
    for name in NAMES:
        assert sorted(map(tuple, got.tables[name].collect()), key=key) == sorted(expected[name], key=key), name
    return audit


def made_up_log(rnd, n, top):
    """Requests of all kinds over few ids, stored and new, so that most depend on earlier ones."""
    log = []
    for seq in range(n):
        number = lambda name: str(top[name] + rnd.randrange(-6, 12))
        hour = rnd.randrange(8, 20)
        r = {c: None for c in REQUEST_COLUMNS} | {"seq": seq, "appt_id": number("appt_id"), "bill_id": number("bill_id"), "amount": str(rnd.randrange(-1, 50))}
        r["path"] = rnd.choice(["/add_patient", "/delete_patient/" + number("patient_id"), "/add_appointment", "/add_appointment", "sp_schedule_appointment",
                                "/delete_appointment/" + number("appt_id"), "/add_bill", "/add_bill", "sp_create_billing_for_appt", "/edit_bill/" + number("bill_id"),
                                "sp_mark_billing_paid", "/delete_bill/" + number("bill_id"), "/add_medication", "/delete_medication/" + number("med_id"),
                                "/assign_medication/" + number("med_id"), "/assign_medication/" + number("med_id"),
                                "/add_room", "/assign_room/" + number("room_id"), "/assign_room/" + number("room_id"), "/delete_room/" + number("room_id")])
        r |= {"full_name": "made up", "patient_id": number("patient_id"), "doctor_id": "1", "starts_at": f"2027-01-01T{hour:02}:00", "ends_at": f"2027-01-01T{hour + rnd.randrange(1, 4):02}:00",
              "payment_status": rnd.choice(["paid", "unpaid", None, "late"]), "med_name": "m", "form_type": rnd.choice(["tablet", "Gel", "gel"]), "strength": "5 mg", "quantity": "1",
              "room_name": "r"}
        log.append(r)
    return log


@pytest.mark.parametrize("seed", range(2))
def test_made_up_log(spark, data_dir, seed):
    tables = Tables.at(spark, f"{data_dir}/sf0.001")
    top = {k: tables[n].agg(F.max(k)).first()[0] for n, k in (("patient", "patient_id"), ("appointment", "appt_id"), ("billing", "bill_id"), ("medication", "med_id"), ("clinic_room", "room_id"))}
    audit = compare(tables, requests(spark, *made_up_log(random.Random(seed), 300, top)))
    assert len({(entity, action) for _, entity, _, action, _ in audit}) == 7


def test_stored_log(spark, data_dir):
    tables = Tables.at(spark, f"{data_dir}/odd")
    compare(tables, tables.raw("form_request"))
