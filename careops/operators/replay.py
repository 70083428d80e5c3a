"""Requests of all kinds applied in the order in which they came.

A request sees the tables as all earlier ones left them: a visit can be booked
into the time of one deleted before, a bill deleted since can no longer be
edited, a patient can go once the last visit is gone. Rows therefore get a
life: ``born`` is the request that added them (-1 if stored) and ``gone`` the
one that removed them (null if none did). Each request is then joined with the
rows alive at its ``seq``, all requests at once.

Most of it is settled in one go, table by table. Only bookings go in a circle:
a patient's deletion depends on their visits, a visit on its patient, on
other visits and on their deletion, and deletions name visits by ids that
depend on what was booked before. That circle is worked out in rounds. Each
takes the bookings of the round before as given and decides all anew. A
request depends on earlier ones only, so what is settled stays so, and when a
round changes nothing, every decision is right. The first guess, bookings in
order without any deletion, is nearly always a round or two away.

A new row's id follows the largest one stored and those given before, also if
rows were deleted in between.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.operators import audit, changes
from careops.operators.admission import ordered_fold
from careops.operators.common import DEFAULT_NOW
from careops.operators.ids import largest_key, number_rows
from careops.operators.intervals import overlap_join
from careops.operators.medications import default_variants
from careops.operators.requests import (appointment_requests, bill_requests, delete_requests, patient_requests,
                                        prescription_requests, room_link_requests)
from careops.schema import key_column, spec
from careops.session import materialize
from careops.sources.tables import Tables

STORED = -1


@dataclass
class Replay:
    """``tables`` after all requests, the audit rows that they add, numbered behind the stored log,
    and ``given``: the largest id that a request got, per table (table_name, largest)."""

    tables: Tables
    audit_log: DataFrame
    given: DataFrame


def _alive(at: str = "seq", born: str = "born", gone: str = "gone"):
    return (F.col(born) < F.col(at)) & (F.col(gone).isNull() | (F.col(gone) > F.col(at)))


def _first_after(rows: DataFrame, events: DataFrame, key: str, row: str) -> DataFrame:
    """(row, at): the first of the events (key, seq) that names a row after it was born."""
    events = events.select(F.col(key).alias("_key"), F.col("seq").alias("_at"))
    return (rows.select(row, key, "born").join(events, (F.col(key) == F.col("_key")) & (F.col("_at") > F.col("born")))
            .groupBy(row).agg(F.min("_at").alias("at")))


def _with_gone(rows: DataFrame, row: str, *ends: DataFrame) -> DataFrame:
    """Adds ``gone``, the earliest of the ends (row, at) of each row."""
    at = reduce(DataFrame.unionByName, ends).groupBy(row).agg(F.min("at").alias("gone"))
    return rows.join(at, row, "left")


class _Visits:
    """Bookings and deletions of visits, and deletions of patients, settled together."""

    def __init__(self, tables: Tables, log: DataFrame):
        self.tables = tables
        deletes = materialize(delete_requests(log, "/delete_appointment/", "appt_id").where("appt_id is not null"))
        asked = deletes.select("appt_id").distinct()
        tested = tables["lab_test"].select("appt_id").join(asked, "appt_id", "left_semi").distinct()
        stored = tables["appointment"].select("appt_id").join(asked, "appt_id", "left_semi").distinct()
        self.untested = deletes.join(tested, "appt_id", "left_anti")
        #: (appt_id, gone) of stored visits
        self.deleted = materialize(self.untested.join(stored, "appt_id", "left_semi").groupBy("appt_id").agg(F.min("seq").alias("gone")))
        self.refusable = deletes.join(tested, "appt_id", "left_semi").join(stored, "appt_id", "left_anti")

        joined = changes.add_patients(tables, patient_requests(log))
        self.new_patients = materialize(joined.deltas["patient"].added.join(
            joined.output.select("patient_id", F.col("seq").alias("born")), "patient_id"))
        self.leaving = materialize(self._leaving(log))
        self.able = materialize(self._able(log))
        self.booked, self.left = self._settle()

    def _leaving(self, log: DataFrame) -> DataFrame:
        """Deletions of patients (patient_id, seq) that no stored visit stands against."""
        leaving = delete_requests(log, "/delete_patient/", "patient_id").where("patient_id is not null")
        visits = self.tables["appointment"].select("appt_id", "patient_id").join(leaving.select("patient_id").distinct(), "patient_id", "left_semi")
        until = visits.join(self.deleted, "appt_id", "left").groupBy("patient_id").agg(
            F.max(F.coalesce("gone", F.lit(1 << 62))).alias("until"))
        born = self.new_patients.select("patient_id", "born")
        return (leaving.join(until, "patient_id", "left").join(born, "patient_id", "left")
                .where("(until is null or until < seq) and (born is null or born < seq)").select("patient_id", "seq"))

    def _able(self, log: DataFrame) -> DataFrame:
        """Booking requests that only a patient's deletion or another booking can still stand against."""
        req = appointment_requests(log).where((F.col("ends_at") > F.col("starts_at")) & (F.coalesce(F.char_length("reason"), F.lit(0)) <= 255))
        ids = lambda name, key: self.tables[name].select(key).join(req.select(key).distinct(), key, "left_semi").distinct()
        patients = ids("patient", "patient_id").withColumn("born", F.lit(STORED).cast("bigint")).unionByName(self.new_patients.select("patient_id", "born"))
        req = req.join(ids("doctor", "doctor_id"), "doctor_id", "left_semi").join(patients, "patient_id").where("born < seq").drop("born")
        stored = self.tables["appointment"].where("ends_at is not null").select(
            "appt_id", "doctor_id", F.col("starts_at").alias("s_start"), F.col("ends_at").alias("s_end")).distinct()
        hits = overlap_join(req.select("seq", "doctor_id", "starts_at", "ends_at"), stored.join(self.deleted, "appt_id", "left").drop("appt_id"),
                            "doctor_id", "starts_at", "ends_at", "s_start", "s_end", how="left_semi", extra=F.col("gone").isNull() | (F.col("gone") > F.col("seq")))
        return req.join(hits.select("seq").distinct(), "seq", "left_anti")

    def _settle(self) -> tuple[DataFrame, DataFrame]:
        """The new visits with their lives, and (patient_id, seq) of the patients deleted."""
        chosen = materialize(ordered_fold(self.able.select("seq", "doctor_id", "starts_at", "ends_at")))
        while True:
            rows = number_rows(self.able.join(chosen, "seq", "left_semi"), largest_key(self.tables, "appointment"), "appt_id").withColumnRenamed("seq", "born")
            booked = materialize(_with_gone(rows, "appt_id", _first_after(rows, self.untested, "appt_id", "appt_id")))
            theirs = booked.select("patient_id", "born", "gone")
            left = materialize(self.leaving.join(theirs, (self.leaving["patient_id"] == theirs["patient_id"]) & _alive(), "left_anti")
                               .groupBy("patient_id").agg(F.min("seq").alias("left")))
            able = self.able.join(left, "patient_id", "left").where("left is null or left > seq").drop("left")
            taken = booked.select("doctor_id", F.col("starts_at").alias("s_start"), F.col("ends_at").alias("s_end"), "born", "gone")
            hits = overlap_join(able.select("seq", "doctor_id", "starts_at", "ends_at"), taken, "doctor_id", "starts_at", "ends_at", "s_start", "s_end",
                                how="left_semi", extra=_alive())
            after = materialize(able.join(hits.select("seq").distinct(), "seq", "left_anti").select("seq"))
            if chosen.join(after, "seq", "left_anti").isEmpty() and after.join(chosen, "seq", "left_anti").isEmpty():
                return booked.withColumn("status", F.lit("scheduled")), left
            chosen = after

    def alive(self, requests: DataFrame) -> DataFrame:
        """Adds ``_appt``: whether the visit that a request names exists at that moment."""
        asked = requests.select("appt_id").distinct()
        stored = self.tables["appointment"].select("appt_id").join(asked, "appt_id", "left_semi").distinct().join(self.deleted, "appt_id", "left")
        lives = stored.withColumn("born", F.lit(STORED).cast("bigint")).unionByName(self.booked.select("appt_id", "gone", "born"))
        return requests.join(lives, "appt_id", "left").withColumn("_appt", F.coalesce(_alive(), F.lit(False))).drop("born", "gone")

    def emptied(self) -> DataFrame:
        """Deletions (appt_id, seq) that take a visit's bills and prescriptions: all but those refused for a lab test."""
        born = self.booked.select("appt_id", "born")
        return self.untested.unionByName(self.refusable.join(born, "appt_id", "left").where("born is null or born > seq").drop("born"))


def _feed(rows: DataFrame, columns: list[str], at: str, action: str, image: str) -> DataFrame:
    return audit.feed(rows.where(F.col(at) >= 0).withColumn("seq", F.col(at)), action, image, columns)


def _lives(name: str, tables: Tables, new: DataFrame, named: list[tuple[DataFrame, str]], ends: list[tuple[DataFrame, str]]) -> tuple[DataFrame, DataFrame]:
    """Rows of a table that requests add or name, with their lives and a number ``_row`` each, and all other stored rows.

    ``named`` and ``ends`` are pairs of requests and the key by which they name rows; ``ends`` remove them.
    """
    cols, flags = spec(name).column_names, []
    stored = tables[name]
    for i, (requests, key) in enumerate(named):
        flags.append(f"_named{i}")
        stored = stored.join(requests.select(key).distinct().withColumn(flags[-1], F.lit(True)), key, "left")
    touched = F.coalesce(*flags, F.lit(False))
    rows = stored.where(touched).select(*cols, F.lit(STORED).cast("bigint").alias("born")).unionByName(new.select(*cols, F.col("seq").alias("born")))
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    return materialize(_with_gone(rows, "_row", *[_first_after(rows, events, key, "_row") for events, key in ends])), stored.where(~touched).select(*cols)


@dataclass
class Bills:
    """``named``: bills that requests add or name, as they are in the end or were when removed (``gone``),
    and whether a stored one is still the ``same``; ``others``: all other rows; ``edits``: values before and after each edit."""

    named: DataFrame
    others: DataFrame
    edits: DataFrame


def change_bills(tables: Tables, log: DataFrame, new: DataFrame | None = None, ends: Sequence[tuple[DataFrame, str]] = ()) -> Bills:
    """Edits, payments and deletions of bills in order, each to the bills that exist then.

    ``new`` are bills added by requests (``seq``), ``ends`` further requests that remove bills, with their key.
    """
    cols = spec("billing").column_names
    if new is None:
        new = tables["billing"].where("false").withColumn("seq", F.lit(0))
    edits = materialize(changes.asked_bill_edits(log).where("refused is null and bill_id is not null"))
    ends = [(delete_requests(log, "/delete_bill/", "bill_id"), "bill_id"), *ends]
    rows, others = _lives("billing", tables, new, [(edits, "bill_id"), *ends], ends)
    effective = edits.select("seq", "bill_id", F.struct("set_amount", "amount", "payment_status", "payment_method").alias("new"))
    edited = materialize(changes.bill_history(rows.join(effective, "bill_id").where(_alive()), "_row", cols))
    last = edited.groupBy("_row").agg(F.max_by("after", "seq").alias("last"))
    same = F.col("gone").isNull() & (F.col("last").isNull() | F.struct(*cols).eqNullSafe(F.col("last")))
    named = rows.join(last, "_row", "left").select("gone", same.alias("same"), *[
        F.when(F.col("last").isNotNull(), F.col(f"last.{c}")).otherwise(F.col(c)).alias(c) for c in cols])
    return Bills(named, others, edited)


def _removed(added: DataFrame, ends: DataFrame, key: str) -> DataFrame:
    """(key, gone) for each id, stored or ``added`` (key, born), that one of the ``ends`` removes while it exists."""
    stored = ends.groupBy(key).agg(F.min("seq").alias("gone")).join(added, key, "left_anti")
    return materialize(stored.unionByName(_first_after(added, ends, key, key).withColumnRenamed("at", "gone")))


def _room_links(tables: Tables, visits: _Visits, asked: DataFrame, rooms: DataFrame, ends: list[tuple[DataFrame, str]]) -> DataFrame:
    """Room assignments (appt_id, room_id, seq) that make a new link.

    The visit and the room must exist and not be linked yet. A link lasts until
    its visit or room is next deleted, so of the assignments between two such
    deletions the first one counts, unless a stored link lasts till then.
    """
    asked = visits.alive(asked).where("_appt").drop("_appt").join(rooms, "room_id").where(_alive()).select("seq", "appt_id", "room_id")
    since = [asked.join(events.select(F.col(key).alias("_key"), F.col("seq").alias("_at")), (F.col(key) == F.col("_key")) & (F.col("_at") < F.col("seq")))
             .select("seq", "_at") for events, key in ends]
    last = since[0].unionByName(since[1]).groupBy("seq").agg(F.max("_at").alias("since"))
    stored = tables["appointment_room"].select("appt_id", "room_id").join(asked.select("appt_id", "room_id").distinct(), ["appt_id", "room_id"], "left_semi")
    first = F.row_number().over(Window.partitionBy("appt_id", "room_id", "since").orderBy("seq"))
    return (asked.join(last, "seq", "left").join(stored.distinct().withColumn("linked", F.lit(True)), ["appt_id", "room_id"], "left")
            .where("since is not null or linked is null").withColumn("first", first).where("first = 1").select("seq", "appt_id", "room_id"))


def replay(tables: Tables, log: DataFrame | None = None, now: str = DEFAULT_NOW) -> Replay:
    """Applies all requests, each to the tables as earlier ones left them."""
    log = log if log is not None else tables.raw("form_request")
    visits = _Visits(tables, log)
    emptied = materialize(visits.emptied())
    after, feeds, added_rows = {}, {}, {"patient": visits.new_patients, "appointment": visits.booked}

    cols = spec("appointment").column_names
    gone = tables["appointment"].join(visits.deleted, "appt_id")
    new = visits.booked
    after["appointment"] = tables["appointment"].join(visits.deleted, "appt_id", "left_anti").unionByName(new.where("gone is null").select(*cols))
    feeds["appointment"] = [_feed(new, cols, "born", "INSERT", "after"), _feed(new, cols, "gone", "DELETE", "before"), _feed(gone, cols, "gone", "DELETE", "before")]

    left, joined = visits.left, visits.new_patients
    after["patient"] = tables["patient"].unionByName(joined.drop("born")).join(left, "patient_id", "left_anti").select(*spec("patient").column_names)

    # medications: a deletion takes the variants that exist then, and their prescriptions
    drugs = changes.add_medications(tables, log)
    added = drugs.output.where("error is null").select("med_id", F.col("seq").alias("born"))
    ends = materialize(delete_requests(log, "/delete_medication/", "med_id").where("med_id is not null"))
    removed = _removed(added, ends, "med_id")
    for name in ("medication", "medication_variant"):
        after[name] = drugs.tables[name].join(removed, "med_id", "left_anti").select(*spec(name).column_names)
    after["medication_form"] = drugs.tables["medication_form"]
    without = materialize(drugs.tables["medication_variant"].join(removed, "med_id").groupBy("variant_id").agg(F.min("gone").alias("seq")))

    cols = spec("prescription").column_names
    asked = prescription_requests(log)
    usual = default_variants(drugs.tables, asked.select("med_id").distinct()).select("med_id", "variant_id")
    usual = usual.join(added, "med_id", "left").join(removed, "med_id", "left").withColumn("born", F.coalesce("born", F.lit(STORED)))
    asked = asked.join(usual, "med_id", "left").withColumn("variant_id", F.when(_alive(), F.col("variant_id"))).drop("born", "gone")
    new = changes.decided_prescriptions(visits.alive(asked)).where("error is null")
    new = added_rows["prescription"] = number_rows(new, largest_key(tables, "prescription"), "rx_id")
    rows, others = _lives("prescription", tables, new, [(emptied, "appt_id"), (without, "variant_id")], [(emptied, "appt_id"), (without, "variant_id")])
    after["prescription"] = others.unionByName(rows.where("gone is null").select(*cols))
    feeds["prescription"] = [_feed(rows, cols, "born", "INSERT", "after"), _feed(rows, cols, "gone", "DELETE", "before")]

    cols = spec("billing").column_names
    asked = [changes.decided_bills(visits.alive(bill_requests(log, path)), now, procedure)
             for path, procedure in (("/add_bill", False), ("sp_create_billing_for_appt", True))]
    new = added_rows["billing"] = number_rows(asked[0].unionByName(asked[1]).where("error is null"), largest_key(tables, "billing"), "bill_id")
    bills = change_bills(tables, log, new, [(emptied, "appt_id")])
    after["billing"] = bills.others.unionByName(bills.named.where("gone is null").select(*cols))
    feeds["billing"] = [audit.feed(new, "INSERT", "after", cols), bills.edits.select("seq", F.lit("UPDATE").alias("action"), "before", "after"),
                        _feed(bills.named, cols, "gone", "DELETE", "before")]

    made = changes.add_rooms(tables, log)
    added = made.output.where("error is null").select("room_id", F.col("seq").alias("born"))
    closed = materialize(delete_requests(log, "/delete_room/", "room_id").where("room_id is not null"))
    removed = _removed(added, closed, "room_id")
    after["clinic_room"] = made.tables["clinic_room"].join(removed, "room_id", "left_anti").select(*spec("clinic_room").column_names)
    asked = room_link_requests(log)
    rooms = (made.tables["clinic_room"].select("room_id").join(asked.select("room_id").distinct(), "room_id", "left_semi").distinct()
             .join(added, "room_id", "left").join(removed, "room_id", "left").withColumn("born", F.coalesce("born", F.lit(STORED))))
    ends = [(emptied, "appt_id"), (closed, "room_id")]
    rows, others = _lives("appointment_room", tables, _room_links(tables, visits, asked, rooms, ends), ends, ends)
    after["appointment_room"] = others.unionByName(rows.where("gone is null").select(*others.columns))

    found = audit.audit_rows({name: reduce(DataFrame.unionByName, parts) for name, parts in feeds.items()}, now)
    found = number_rows(found, largest_key(tables, "audit_log"), "log_id", seq="_seq", then=["_part", "entity_id", "details"])
    added_rows |= {name: drugs.deltas[name].added for name in ("medication", "medication_variant", "medication_form")} | {"clinic_room": made.deltas["clinic_room"].added}
    given = reduce(DataFrame.unionByName, [rows.agg(F.lit(name).alias("table_name"), F.max(key_column(name)).alias("largest")) for name, rows in added_rows.items()])
    return Replay(tables.replace(**after), found.select(*spec("audit_log").column_names), given.where("largest is not null"))
