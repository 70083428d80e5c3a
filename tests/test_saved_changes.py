"""Saving one kind of change: whole or not at all, and nothing the second time."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from careops.plans.saved_changes import save_changes, save_kind, update_bill_months
from careops.sources.saved import SavedTables
from careops.sources.tables import Tables
from tests.helpers import requests, rows, tables, ts

VISIT = (ts("2026-05-01 09:00"), ts("2026-05-01 10:00"), "completed", None)


@pytest.fixture
def practice(spark):
    """Made-up visits: 101 is stored twice with two bills, 102 has a lab test, 103 nothing."""
    day = ts("2026-05-01").date()
    made = tables(
        spark, appointment=[(a, 1, 1, *VISIT) for a in (101, 101, 102, 103)],
        billing=[(b, 101, Decimal(5), "paid", "cash", day) for b in (2001, 2002)] + [(2003, 102, Decimal(5), "paid", "cash", day)],
        prescription=[(1001, 101, 1, "x", "oral", "daily", None, 1)], appointment_room=[(101, 1), (103, 1)],
        lab_test=[(1, 102, "blood", "pending", None)], audit_log=[])
    return made.replace(form_request=requests(spark, *[
        {"seq": i, "path": p} for i, p in enumerate(["/delete_appointment/102", "/delete_appointment/101", "/delete_bill/2003", "/delete_appointment/101"])]))


def sizes(df):
    return {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in df.collect()}


def test_one_kind_is_saved_once(spark, practice, scratch):
    saved = SavedTables(spark, scratch)
    assert sizes(save_kind(saved, practice, "/delete_appointment")) == {
        "appointment": (4, 2), "billing": (3, 1), "prescription": (1, 0), "appointment_room": (2, 1), "audit_log": (0, 5)}
    log = SavedTables(spark, scratch).read("audit_log").orderBy("log_id").collect()
    assert [(r["log_id"], r["entity_name"], r["entity_id"]) for r in log] == [
        (1, "billing", 2001), (2, "billing", 2002), (3, "prescription", 1001), (4, "appointment", 101), (5, "appointment", 101)]
    again = SavedTables(spark, scratch)
    assert all(a == b for a, b in sizes(save_kind(again, practice, "/delete_appointment")).values()) and again.number == 1

    files = again.parts["audit_log"]
    assert sizes(save_kind(again, practice, "/delete_bill")) == {"billing": (1, 0), "audit_log": (5, 6)}
    assert again.number == 2 and files.items() < again.parts["audit_log"].items()
    assert again.parts["appointment"] == saved.parts["appointment"]


def test_a_failed_save_leaves_nothing(spark, practice, scratch):
    saved = SavedTables(spark, scratch)
    with pytest.raises(Exception, match="stop here"):
        with saved.save() as save:
            save.write("appointment", practice["appointment"])
            save.write("billing", practice["billing"].where(F.raise_error(F.lit("stop here")).isNull()))
    assert SavedTables(spark, scratch).number == 0 and os.listdir(f"{scratch}/data") == []
    with pytest.raises(ValueError, match="unknown kind"):
        save_kind(saved, practice, "/delete_everything")


def test_of_two_saves_at_once_one_fails(spark, practice, scratch):
    one, other = SavedTables(spark, scratch), SavedTables(spark, scratch)
    with one.save() as save:
        save.write("appointment", practice["appointment"])
    with pytest.raises(Exception, match="exist"):
        with other.save() as save:
            save.write("appointment", practice["appointment"].limit(0))
    assert SavedTables(spark, scratch).read("appointment").count() == 4


@pytest.mark.parametrize("kind", ["/delete_appointment", "/edit_bill", "sp_schedule_appointment"])
def test_stored_practice(spark, data_dir, scratch, kind):
    path = f"{data_dir}/odd"
    found = sizes(save_changes(spark, path, kind, into=scratch))
    saved = SavedTables(spark, scratch)
    assert found["audit_log"][0] == 0 < found["audit_log"][1] == saved.read("audit_log").agg(F.max("log_id")).first()[0]
    if kind == "/delete_appointment":
        gone = Tables.at(spark, path)["appointment"].exceptAll(saved.read("appointment"))
        assert gone.count() == found["appointment"][0] - found["appointment"][1]
        assert rows(saved.read("appointment").exceptAll(Tables.at(spark, path)["appointment"])) == []


def test_only_changed_months_are_written(spark, scratch):
    import datetime as dt

    source, into = f"{scratch}/source", f"{scratch}/saved"
    day = lambda m: dt.date(2026, m, 3)
    bills = [(1, 9, Decimal(5), "unpaid", "cash", day(1)), (1, 9, Decimal(5), "unpaid", "cash", day(1)), (2, 9, Decimal(7), "paid", "card", day(2)),
             (3, 9, Decimal(9), "unpaid", "cash", day(3)), (4, 9, Decimal(1), None, None, None)]
    tables(spark, billing=bills)["billing"].write.parquet(f"{source}/billing.parquet")
    log = [("/edit_bill/1", {"amount": "6", "payment_status": "unpaid", "payment_method": "cash"}), ("/edit_bill/2", {"amount": "7", "payment_status": "paid", "payment_method": "card"}),
           ("/delete_bill/3", {}), ("/edit_bill/3", {"amount": "2", "payment_status": "paid"}), ("sp_mark_billing_paid", {"bill_id": "1", "payment_method": "late"})]
    requests(spark, *[{"seq": i, "path": p} | sent for i, (p, sent) in enumerate(log)]).write.parquet(f"{source}/form_request.parquet")
    got = {r["month"]: tuple(r)[1:] for r in update_bill_months(spark, source, into).collect()}
    assert got == {"2026-01": (2, 2, Decimal(12), True), "2026-02": (1, 1, Decimal(7), False), "2026-03": (1, 0, Decimal(0), True), "undated": (1, 1, Decimal(1), False)}
    saved = SavedTables(spark, into)
    kept = saved.parts["billing"]
    assert saved.number == 2 and set(kept) == {"2026-01", "2026-02", "undated"} and kept["2026-01"].split("/")[1] != kept["2026-02"].split("/")[1]
    assert not any(r["rewritten"] for r in update_bill_months(spark, source, into).collect()) and SavedTables(spark, into).parts["billing"] == kept
