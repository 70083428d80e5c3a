"""Patients, rooms and room links from forms, and column and key checks, with values worked out by hand."""

from careops.operators import changes, quality
from tests.helpers import rows, tables
from tests.test_changes import _base


def test_added_patients_get_the_next_id(spark):
    r = changes.add_patients(_base(spark, [{"seq": 1, "path": "/add_patient", "full_name": "Cy", "email": "no address"},
                                           {"seq": 2, "path": "/add_patient", "full_name": "Dee", "email": "d@x.io"}]))
    assert rows(r.output) == [(1, None, "Cy", "no address", None, "chk_patient_email"), (2, 3, "Dee", "d@x.io", None, None)]


def test_rooms_are_added_linked_and_deleted(spark):
    t = _base(spark, [{"seq": 1, "path": "/add_room", "room_name": "Lab", "room_type": "Tests"},
                      {"seq": 2, "path": "/add_room", "room_type": "Tests"},
                      {"seq": 3, "path": "/assign_room/3", "appt_id": "101"},
                      {"seq": 4, "path": "/assign_room/3", "appt_id": "101"},
                      {"seq": 5, "path": "/assign_room/1", "appt_id": "101"},
                      {"seq": 6, "path": "/assign_room/1", "appt_id": "999"},
                      {"seq": 7, "path": "/assign_room/9", "appt_id": "101"},
                      {"seq": 8, "path": "/delete_room/1"}, {"seq": 9, "path": "/delete_room/1"}])
    assert rows(changes.add_rooms(t).output) == [(1, 4, "Lab", "Tests", "", None), (2, None, None, "Tests", "", "not_null:room_name")]
    assert rows(changes.assign_rooms(t).output) == [
        (3, 101, 3, None), (4, 101, 3, "duplicate link"), (5, 101, 1, "duplicate link"),
        (6, 999, 1, "Unknown appointment"), (7, 101, 9, "Unknown room")]
    r = changes.delete_rooms(t)
    assert rows(r.output) == [(8, 1, "deleted", 1), (9, 1, "not found", 0)]
    assert rows(r.tables["appointment_room"]) == [(103, 3)]


def test_column_and_key_checks(spark):
    t = tables(spark, patient=[(1, "Ana", None, None, None, None, None), (1, "Anna", None, None, None, None, None),
                               (2, "Ben", None, None, "1" * 31, None, None), (2, "Ben", None, None, "1" * 31, None, None)])
    assert rows(quality.check_columns(t, "patient")) == [("patient", "2", "too_long:phone")]
    assert rows(quality.check_unique(t, "patient")) == [("patient", "1", "pk", 2)]
