"""Batch changes: inserts, updates and cascading deletes from the request log.

Each operator takes the requests of one kind in ``seq`` order (from the
``form_request`` table, or from the request log passed as ``log``) and returns a
``Result``: one output row per request (its outcome), the tables after the
change, the rejected requests with their error, and a change feed per
audited table. The outcome equals applying the requests one at a time, each
all or nothing. Plain files have no UPDATE or DELETE, so every change is a
join that yields the new table: anti-joins remove rows, unions append them,
and an update joins the last effective request per key onto the stored rows.
Keys affected by a batch are decided once and every output derives from
them, so the tables stay consistent with each other.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careops.functions.text import fold, folded_in
from careops.operators import audit
from careops.operators.admission import admit_requests
from careops.operators.common import DEFAULT_NOW, today_lit
from careops.operators.ids import largest_key, number_rows
from careops.operators.medications import default_variants
from careops.operators.requests import (appointment_requests, bill_edit_requests, bill_requests,
                                        delete_requests, mark_paid_requests, medication_requests,
                                        patient_requests, prescription_requests, room_link_requests,
                                        room_requests)
from careops.schema import PAYMENT_METHODS, PAYMENT_STATUSES, ROUTES, spec
from careops.sources.tables import Tables

NEGATIVE_AMOUNT = "Billing amount cannot be negative"


@dataclass
class Delta:
    """What a change does to one table: rows whose ``key`` is among ``removed``
    go, then ``added`` rows are appended. Both are small next to the table."""

    key: str | None = None
    removed: DataFrame | None = None
    added: DataFrame | None = None

    def apply(self, name: str, table: DataFrame) -> DataFrame:
        out = table
        if self.removed is not None:
            out = out.join(self.removed.select(self.key), self.key, "left_anti").select(*table.columns)
        if self.added is not None:
            out = out.unionByName(self.added.select(*spec(name).column_names))
        return out


@dataclass
class Result:
    """Outcome of a batch change; every member is a lazy DataFrame.

    ``tables`` are the tables after the change; ``deltas`` say per table what
    changed, so a chain of changes can persist the deltas instead of whole tables.
    """

    output: DataFrame
    tables: Tables
    rejected: DataFrame
    changes: dict[str, DataFrame] = field(default_factory=dict)
    now: str = DEFAULT_NOW
    deltas: dict[str, Delta] = field(default_factory=dict)

    def audit(self) -> DataFrame | None:
        rows = audit.audit_rows(self.changes, self.now)
        return None if rows is None else rows.drop("_part")


def _log(tables: Tables, log: DataFrame | None) -> DataFrame:
    """The request log to read: the one given, else the tables' ``form_request``."""
    return log if log is not None else tables.raw("form_request")


def _result(tables: Tables, output: DataFrame, rejected: DataFrame, deltas: dict[str, Delta],
            changes: dict[str, DataFrame] | None = None, now: str = DEFAULT_NOW) -> Result:
    after = tables.replace(**{n: d.apply(n, tables[n]) for n, d in deltas.items()})
    return Result(output, after, rejected, changes or {}, now, deltas)


def _first_error(*rules: tuple[Column, str | Column]) -> Column:
    expr = None
    for cond, msg in rules:
        m = F.lit(msg) if isinstance(msg, str) else msg
        expr = F.when(cond, m) if expr is None else expr.when(cond, m)
    return expr


def _too_long(col: str, n: int, label: str | None = None) -> tuple[Column, str]:
    return (F.coalesce(F.char_length(col) > n, F.lit(False)), f"too_long:{label or col}")


def _not_in(col: str, values) -> Column:
    return F.col(col).isNotNull() & ~folded_in(col, values)


def _asked(rows: DataFrame, req: DataFrame, key: str) -> DataFrame:
    """The stored rows whose ``key`` a request names; the rest of the table is neither counted nor grouped."""
    return rows.join(req.select(key).distinct(), key, "left_semi")


def _known(df: DataFrame, ids: DataFrame, key: str, flag: str, req: DataFrame | None = None) -> DataFrame:
    """Adds whether ``ids`` holds the key. ``req`` holds the same keys as ``df`` with fewer steps behind it."""
    marked = _asked(ids.select(key), df if req is None else req, key).distinct().withColumn(flag, F.lit(True))
    return df.join(marked, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _rejected(out: DataFrame, err: str = "error") -> DataFrame:
    return out.where(F.col(err).isNotNull()).select("seq", F.col(err).alias("error"))


def _numbered(out: DataFrame, tables: Tables, name: str, id_col: str, err: str = "error") -> DataFrame:
    """Number accepted rows after the table's largest key; rejected rows get NULL."""
    ok = number_rows(out.where(F.col(err).isNull()).select("seq"), largest_key(tables, name), id_col)
    return out.join(ok, "seq", "left")


# --------------------------------------------------------------------------- appointments

def schedule_appointments(tables: Tables, policy: str = "strict", now: str = DEFAULT_NOW,
                          requests: DataFrame | None = None) -> Result:
    """Book accepted appointment requests as scheduled visits with fresh ids."""
    req = requests if requests is not None else appointment_requests(_log(tables, None))
    stored = tables["appointment"].select("doctor_id", "starts_at", "ends_at")
    decided = admit_requests(req, stored, tables["patient"].select("patient_id"),
                             tables["doctor"].select("doctor_id"), policy, now)
    decided = decided.join(req.select("seq", "reason"), "seq")
    out = _numbered(decided, tables, "appointment", "appt_id")
    accepted = (out.where(F.col("error").isNull())
                .select("seq", "appt_id", "patient_id", "doctor_id", "starts_at", "ends_at",
                        F.lit("scheduled").alias("status"), "reason"))
    cols = spec("appointment").column_names
    return _result(tables, accepted, _rejected(out), {"appointment": Delta(added=accepted)},
                   {"appointment": audit.feed(accepted, "INSERT", "after", cols)}, now)


# --------------------------------------------------------------------------- patients

def add_patients(tables: Tables, requests: DataFrame | None = None) -> Result:
    """Register patients from the add-patient form with fresh ids."""
    req = requests if requests is not None else patient_requests(_log(tables, None))
    err = _first_error(
        (F.col("full_name").isNull(), "not_null:full_name"),
        (F.col("email").isNotNull() & ~F.col("email").like("%@%.%"), "chk_patient_email"),
        _too_long("full_name", 150), _too_long("email", 255), _too_long("phone", 30))
    out = _numbered(req.withColumn("error", err), tables, "patient", "patient_id")
    out = out.select("seq", "patient_id", "full_name", "email", "phone", "error")
    new = out.where(F.col("error").isNull()).select(
        "patient_id", "full_name", F.lit(None).cast("date").alias("dob"), "email", "phone",
        F.lit(None).cast("string").alias("address"), F.lit(None).cast("bigint").alias("plan_id"))
    return _result(tables, out, _rejected(out), {"patient": Delta(added=new)})


# --------------------------------------------------------------------------- bills

def prepare_bills(tables: Tables, now: str = DEFAULT_NOW, requests: DataFrame | None = None) -> DataFrame:
    """The billing insert trigger over bill requests: missing dates become today and
    negative amounts are refused (zero passes)."""
    req = requests if requests is not None else bill_requests(
        _log(tables, None), "/add_bill", "sp_create_billing_for_appt")
    return req.select("seq", "appt_id", "amount", today_lit(now).alias("billing_date"),
                      F.when(F.col("amount") < 0, NEGATIVE_AMOUNT).alias("error"))


def decided_bills(req: DataFrame, now: str, procedure: bool) -> DataFrame:
    """Bill requests completed and judged; ``_appt`` says whether the visit exists."""
    if procedure:
        req = req.withColumn("payment_status", F.lit("unpaid"))
    else:
        req = (req.withColumn("payment_status", F.coalesce("payment_status", F.lit("unpaid")))
               .withColumn("payment_method", F.coalesce("payment_method", F.lit("cash"))))
    rules = [(F.col("amount") < 0, NEGATIVE_AMOUNT),
             (F.col("amount").isNull(), "Invalid amount"),
             (_not_in("payment_status", PAYMENT_STATUSES), "chk_billing_status"),
             (_not_in("payment_method", PAYMENT_METHODS), "chk_billing_method"),
             (~F.col("_appt"), "Unknown appointment")]
    if procedure:
        rules.insert(0, (~F.col("_appt"), "Appointment does not exist"))
    return req.withColumn("billing_date", today_lit(now)).withColumn("error", _first_error(*rules))


def _bills(tables: Tables, req: DataFrame, now: str, procedure: bool) -> Result:
    req = decided_bills(_known(req, tables["appointment"].select("appt_id"), "appt_id", "_appt"), now, procedure)
    out = _numbered(req, tables, "billing", "bill_id").select(
        "seq", "bill_id", "appt_id", "amount", "payment_status", "payment_method", "billing_date",
        "error")
    new = out.where(F.col("error").isNull())
    cols = spec("billing").column_names
    return _result(tables, out, _rejected(out), {"billing": Delta(added=new)},
                   {"billing": audit.feed(new, "INSERT", "after", cols)}, now)


def add_bills(tables: Tables, now: str = DEFAULT_NOW, log: DataFrame | None = None) -> Result:
    """Bills from the add-bill form, dated today; status defaults to unpaid, method to cash."""
    return _bills(tables, bill_requests(_log(tables, log), "/add_bill"), now, False)


def bill_appointments(tables: Tables, now: str = DEFAULT_NOW, log: DataFrame | None = None) -> Result:
    """The create-billing procedure: bill an existing appointment as unpaid."""
    req = bill_requests(_log(tables, log), "sp_create_billing_for_appt")
    return _bills(tables, req, now, True)


def asked_bill_edits(log: DataFrame, kinds: tuple[str, ...] = ("edit", "paid")) -> DataFrame:
    """Requests that set bill values: seq, bill_id, set_amount, amount, payment_status,
    payment_method, and the first rule broken as ``refused``."""
    parts = []
    if "edit" in kinds:
        parts.append(bill_edit_requests(log).select(
            "seq", "bill_id", F.lit(True).alias("set_amount"), "amount", "payment_status", "payment_method",
            _first_error((F.col("amount").isNull(), "Invalid amount"),
                         (F.col("amount") < 0, "chk_billing_amount"),
                         (_not_in("payment_status", PAYMENT_STATUSES), "chk_billing_status"),
                         (_not_in("payment_method", PAYMENT_METHODS), "chk_billing_method")).alias("refused")))
    if "paid" in kinds:
        parts.append(mark_paid_requests(log).select(
            "seq", "bill_id", F.lit(False).alias("set_amount"), F.lit(None).cast("decimal(10,2)").alias("amount"),
            F.lit("paid").alias("payment_status"), "payment_method",
            _first_error((_not_in("payment_method", PAYMENT_METHODS), "chk_billing_method")).alias("refused")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _bill_edits(tables: Tables, kinds: tuple[str, ...], log: DataFrame | None = None) -> DataFrame:
    """``asked_bill_edits`` with their ``outcome``."""
    asked = asked_bill_edits(_log(tables, log), kinds)
    return _known(asked, tables["billing"].select("bill_id"), "bill_id", "_bill").withColumn(
        "outcome", F.coalesce("refused", F.when(~F.col("_bill"), "no such bill"), F.lit("updated")))


def bill_history(edits: DataFrame, row: str, columns: list[str]) -> DataFrame:
    """The values of bills before and after each edit, one row per edit: seq, ``row``, before and after.

    ``edits`` has the edits joined with the rows they change: ``seq``, ``row``
    (which tells the changed rows apart), ``new`` (the edit's values) and the
    bill's ``columns``. An edit that sets no amount keeps the last one.
    """
    before = Window.partitionBy(row).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(row).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    first = F.lag("seq").over(Window.partitionBy(row).orderBy("seq")).isNull()
    amount = F.when(F.col("new.set_amount"), F.col("new.amount"))
    was = {c: F.when(first, F.col(c)).otherwise(F.lag(f"new.{c}").over(Window.partitionBy(row).orderBy("seq"))) for c in ("payment_status", "payment_method")}
    was["amount"] = F.coalesce(F.last(amount, ignorenulls=True).over(before), "amount")
    now = {c: F.col(f"new.{c}") for c in ("payment_status", "payment_method")}
    now["amount"] = F.coalesce(F.last(amount, ignorenulls=True).over(upto), "amount")
    image = lambda values: F.struct(*[values.get(c, F.col(c)).alias(c) for c in columns])
    return edits.select("seq", row, image(was).alias("before"), image(now).alias("after"))


def _apply_bill_edits(tables: Tables, edits: DataFrame) -> tuple["Delta", DataFrame]:
    """The billing delta and the UPDATE change feed for the 'updated' edits, one row per edit and distinct stored row."""
    cols = spec("billing").column_names
    upd = edits.where(F.col("outcome") == "updated").select("seq", "bill_id", F.struct("set_amount", "amount", "payment_status", "payment_method").alias("new"))
    ids = upd.select("bill_id").distinct()
    stored = tables["billing"].join(ids, "bill_id", "left_semi").distinct().withColumn("_row", F.struct(*cols))
    done = bill_history(stored.join(upd, "bill_id"), "_row", cols)
    last = done.groupBy("_row").agg(F.max_by("after", "seq").alias("_after")).select("_after.*")
    return Delta("bill_id", ids, last), done.select("seq", F.lit("UPDATE").alias("action"), "before", "after")


def _bill_update_result(tables: Tables, kinds: tuple[str, ...], cols: list[str],
                        log: DataFrame | None = None) -> Result:
    edits = _bill_edits(tables, kinds, log)
    new, changes = _apply_bill_edits(tables, edits)
    out = edits.select(*cols)
    rej = out.where(F.col("outcome") != "updated").select("seq", F.col("outcome").alias("error"))
    return _result(tables, out, rej, {"billing": new}, {"billing": changes})


def update_bills(tables: Tables, log: DataFrame | None = None) -> Result:
    """Edit-bill requests: set amount, status and method of existing bills."""
    return _bill_update_result(tables, ("edit",), ["seq", "bill_id", "amount", "payment_status",
                                                   "payment_method", "outcome"], log)


def mark_bills_paid(tables: Tables, log: DataFrame | None = None) -> Result:
    """The mark-paid procedure: set bills to paid with the given method; amount unchanged."""
    return _bill_update_result(tables, ("paid",), ["seq", "bill_id", "payment_method", "outcome"], log)


def bill_updates(tables: Tables, log: DataFrame | None = None) -> Result:
    """Edit-bill and mark-paid requests applied together in seq order."""
    return _bill_update_result(tables, ("edit", "paid"), ["seq", "bill_id", "amount",
                                                          "payment_status", "payment_method",
                                                          "outcome"], log)


# --------------------------------------------------------------------------- medications

def add_medications(tables: Tables, log: DataFrame | None = None) -> Result:
    """New medications from the form: always a new medication, its form found by
    name (case and accents ignored) or created by its first request, and one variant."""
    req = medication_requests(_log(tables, log)).withColumn(
        "notes", F.coalesce("notes", F.lit("")))
    err = _first_error(
        (F.col("med_name").isNull(), "not_null:med_name"),
        (F.col("form_type").isNull(), "not_null:form_type"),
        (F.col("strength").isNull(), "not_null:strength"),
        (F.col("strength") == "", "chk_mv_strength"),
        _too_long("med_name", 150), _too_long("form_type", 50), _too_long("strength", 50),
        _too_long("notes", 255))
    req = req.withColumn("error", err).withColumn("_fk", fold("form_type"))
    forms = (tables["medication_form"].groupBy(fold("form_name").alias("_fk"))
             .agg(F.min("form_id").alias("_stored_form")))
    ok = req.where(F.col("error").isNull()).join(forms, "_fk", "left")
    creators = (ok.where(F.col("_stored_form").isNull()).groupBy("_fk")
                .agg(F.min("seq").alias("seq")))
    new_forms = number_rows(creators, largest_key(tables, "medication_form"), "_new_form")
    ok = (ok.join(new_forms.select("_fk", "_new_form"), "_fk", "left")
          .join(new_forms.select(F.col("seq").alias("_creator")), F.col("seq") == F.col("_creator"),
                "left")
          .withColumn("form_id", F.coalesce("_stored_form", "_new_form"))
          .withColumn("new_form", F.col("_creator").isNotNull()))
    ok = number_rows(ok, largest_key(tables, "medication"), "med_id")
    ok = number_rows(ok, largest_key(tables, "medication_variant"), "variant_id")
    out = req.join(ok.select("seq", "med_id", "form_id", "variant_id", "new_form"), "seq", "left")
    out = out.select("seq", "med_id", "form_id", "variant_id", "new_form", "error")
    forms_new = (new_forms.join(req.select("seq", "form_type"), "seq")
                 .select(F.col("_new_form").alias("form_id"), F.col("form_type").alias("form_name")))
    meds_new = ok.select("med_id", "med_name", "notes")
    variants_new = ok.select("variant_id", "med_id", "form_id", "strength")
    return _result(tables, out, _rejected(out), {"medication": Delta(added=meds_new),
                                                 "medication_form": Delta(added=forms_new),
                                                 "medication_variant": Delta(added=variants_new)})


def prescribe(tables: Tables, now: str = DEFAULT_NOW, log: DataFrame | None = None) -> Result:
    """Prescriptions from the form against the medication's default variant."""
    req = prescription_requests(_log(tables, log))
    req = req.join(default_variants(tables).select("med_id", "variant_id"), "med_id", "left")
    req = _known(req, tables["appointment"].select("appt_id"), "appt_id", "_appt")
    out = _numbered(decided_prescriptions(req), tables, "prescription", "rx_id").select(
        "seq", "rx_id", "appt_id", "variant_id", "dosage", "route", "frequency", "instructions",
        "quantity", "error")
    new = out.where(F.col("error").isNull())
    cols = spec("prescription").column_names
    return _result(tables, out, _rejected(out), {"prescription": Delta(added=new)},
                   {"prescription": audit.feed(new, "INSERT", "after", cols)}, now)


def decided_prescriptions(req: DataFrame) -> DataFrame:
    """Prescribing requests judged; they carry the default ``variant_id``, and ``_appt`` says whether the visit exists."""
    req = (req.withColumn("instructions", F.coalesce("instructions", F.lit("")))
           .withColumn("quantity", F.col("quantity").try_cast("int")))
    err = _first_error(
        (F.col("variant_id").isNull(), "Medication has no variant"),
        (F.col("quantity").isNull(), "Invalid quantity"),
        (F.col("quantity") < 0, "chk_rx_quantity"),
        (_not_in("route", ROUTES), "chk_rx_route"),
        (~F.col("_appt"), "Unknown appointment"),
        _too_long("dosage", 100), _too_long("route", 50), _too_long("frequency", 100),
        _too_long("instructions", 255))
    return req.withColumn("error", err)


# --------------------------------------------------------------------------- rooms

def add_rooms(tables: Tables, log: DataFrame | None = None) -> Result:
    """Rooms from the form; omitted notes become ''."""
    req = room_requests(_log(tables, log)).withColumn("notes", F.coalesce("notes", F.lit("")))
    err = _first_error((F.col("room_name").isNull(), "not_null:room_name"),
                       _too_long("room_name", 50), _too_long("room_type", 100),
                       _too_long("notes", 255))
    out = _numbered(req.withColumn("error", err), tables, "clinic_room", "room_id").select(
        "seq", "room_id", "room_name", "room_type", "notes", "error")
    new = out.where(F.col("error").isNull())
    return _result(tables, out, _rejected(out), {"clinic_room": Delta(added=new)})


def assign_rooms(tables: Tables, log: DataFrame | None = None) -> Result:
    """Room links from the assignment form. Only the keys are checked, so a room may be
    booked twice at one time; a link that exists already (stored or earlier) is refused."""
    req = room_link_requests(_log(tables, log))
    req = _known(req, tables["appointment"].select("appt_id"), "appt_id", "_appt")
    req = _known(req, tables["clinic_room"].select("room_id"), "room_id", "_room")
    stored = (tables["appointment_room"].select("appt_id", "room_id").distinct()
              .withColumn("_linked", F.lit(True)))
    req = req.join(stored, ["appt_id", "room_id"], "left")
    base = _first_error((~F.col("_appt"), "Unknown appointment"), (~F.col("_room"), "Unknown room"),
                        (F.coalesce(F.col("_linked"), F.lit(False)), "duplicate link"))
    req = req.withColumn("error", base)
    first = (req.where(F.col("error").isNull()).groupBy("appt_id", "room_id")
             .agg(F.min("seq").alias("_first")))
    req = (req.join(first, ["appt_id", "room_id"], "left")
           .withColumn("error", F.coalesce(F.col("error"), F.when(F.col("seq") != F.col("_first"),
                                                                  "duplicate link"))))
    out = req.select("seq", "appt_id", "room_id", "error")
    new = out.where(F.col("error").isNull())
    return _result(tables, out, _rejected(out), {"appointment_room": Delta(added=new)})


# --------------------------------------------------------------------------- deletes

def _first_request(req: DataFrame, key: str, eligible: Column | None = None) -> DataFrame:
    """Marks ``_first``: the earliest request per key among eligible ones."""
    cand = req if eligible is None else req.where(eligible)
    first = cand.groupBy(key).agg(F.min("seq").alias("_fseq"))
    return (req.join(first, key, "left")
            .withColumn("_first", F.coalesce(F.col("seq") == F.col("_fseq"), F.lit(False))))


def _with_count(df: DataFrame, rows: DataFrame, key: str, name: str, req: DataFrame) -> DataFrame:
    """Adds how many stored rows hold the key, one of those in ``req``; NULL where none does."""
    return df.join(_asked(rows.select(key), req, key).groupBy(key).agg(F.count(F.lit(1)).alias(name)), key, "left")


def delete_patients(tables: Tables, log: DataFrame | None = None) -> Result:
    """Delete patients; a patient named by any appointment is refused."""
    asked = delete_requests(_log(tables, log), "/delete_patient/", "patient_id")
    req = _known(asked, tables["appointment"].select("patient_id"), "patient_id", "_busy")
    req = _first_request(req, "patient_id", ~F.col("_busy"))
    req = _with_count(req, tables["patient"], "patient_id", "_n", asked)
    removes = F.col("_first") & F.col("_n").isNotNull()
    out = req.select("seq", "patient_id",
                     F.when(F.col("_busy"), "has appointments").when(removes, "deleted")
                     .otherwise("not found").alias("outcome"),
                     F.when(removes, F.col("_n")).otherwise(0).cast("bigint").alias("rows_deleted"))
    gone = out.where(F.col("outcome") == "deleted").select("patient_id")
    rej = out.where(F.col("outcome") == "has appointments").select(
        "seq", F.col("outcome").alias("error"))
    return _result(tables, out, rej, {"patient": Delta("patient_id", gone)})


def _removed_rows(rows: DataFrame, owners: DataFrame, key: str) -> DataFrame:
    """Stored rows whose ``key`` is claimed by an effective request (adds its ``seq``)."""
    return rows.join(owners.select(key, "seq"), key).select("seq", *rows.columns)


def delete_appointments(tables: Tables, now: str = DEFAULT_NOW, log: DataFrame | None = None) -> Result:
    """Delete visits with their bills, prescriptions and room links; a visit that has
    lab tests is refused whole."""
    asked = delete_requests(_log(tables, log), "/delete_appointment/", "appt_id")
    req = _known(asked, tables["appointment"].select("appt_id"), "appt_id", "_exists")
    req = _known(req, tables["lab_test"].select("appt_id"), "appt_id", "_lab", asked)
    req = req.withColumn("_refused", F.col("_exists") & F.col("_lab"))
    req = _first_request(req, "appt_id", ~F.col("_refused"))
    for name in ("billing", "prescription", "appointment_room"):
        req = _with_count(req, tables[name], "appt_id", f"_{name}", asked)

    def n(c):
        return F.when(F.col("_first"), F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("bigint")

    out = req.select("seq", "appt_id",
                     F.when(F.col("_refused"), "has lab tests")
                     .when(F.col("_first") & F.col("_exists"), "deleted")
                     .otherwise("not found").alias("outcome"),
                     n("_billing").alias("bills_deleted"),
                     n("_prescription").alias("prescriptions_deleted"),
                     n("_appointment_room").alias("rooms_unlinked"))
    owners = req.where(F.col("_first")).select("appt_id", "seq")
    new, changes = {}, {}
    for name in ("billing", "prescription", "appointment_room", "appointment"):
        t = tables[name]
        new[name] = Delta("appt_id", owners)
        if name != "appointment_room":
            cols = spec(name).column_names
            changes[name] = audit.feed(_removed_rows(t, owners, "appt_id"), "DELETE", "before", cols)
    rej = out.where(F.col("outcome") == "has lab tests").select("seq", F.col("outcome").alias("error"))
    return _result(tables, out, rej, new, changes, now)


def delete_bills(tables: Tables, now: str = DEFAULT_NOW, log: DataFrame | None = None) -> Result:
    """Delete bills by id; every stored row of the id is removed."""
    asked = delete_requests(_log(tables, log), "/delete_bill/", "bill_id")
    req = _first_request(asked, "bill_id")
    req = _with_count(req, tables["billing"], "bill_id", "_n", asked)
    removes = F.col("_first") & F.col("_n").isNotNull()
    out = req.select("seq", "bill_id", F.when(removes, "deleted").otherwise("not found").alias("outcome"),
                     F.when(removes, F.col("_n")).otherwise(0).cast("bigint").alias("rows_deleted"))
    owners = req.where(F.col("_first")).select("bill_id", "seq")
    b = tables["billing"]
    changes = {"billing": audit.feed(_removed_rows(b, owners, "bill_id"), "DELETE", "before",
                                     spec("billing").column_names)}
    rej = out.where(F.col("outcome") == "not found").select("seq", F.col("outcome").alias("error"))
    return _result(tables, out, rej, {"billing": Delta("bill_id", owners)}, changes, now)


def delete_medications(tables: Tables, now: str = DEFAULT_NOW, log: DataFrame | None = None) -> Result:
    """Delete medications with their variants and every prescription of those variants.

    A prescription whose variant id belongs to several deleted medications is
    removed (and counted) by the earliest of those requests.
    """
    asked = delete_requests(_log(tables, log), "/delete_medication/", "med_id")
    req = _first_request(asked, "med_id")
    owners = req.where(F.col("_first")).select("med_id", "seq")
    variants = tables["medication_variant"]
    claim = (variants.select("variant_id", "med_id").join(owners, "med_id")
             .groupBy("variant_id").agg(F.min("seq").alias("seq")))
    rx = tables["prescription"]
    rx_removed = rx.join(claim, "variant_id")
    rx_counts = rx_removed.groupBy("seq").agg(F.count(F.lit(1)).alias("_rx"))
    req = _with_count(req, variants, "med_id", "_variants", asked)
    req = _with_count(req, tables["medication"], "med_id", "_meds", asked)
    req = req.join(rx_counts, "seq", "left")

    def n(c):
        return F.when(F.col("_first"), F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("bigint")

    out = req.select("seq", "med_id",
                     F.when(F.col("_first") & F.col("_meds").isNotNull(), "deleted")
                     .otherwise("not found").alias("outcome"),
                     n("_variants").alias("variants_deleted"), n("_rx").alias("prescriptions_deleted"))
    new = dict(prescription=Delta("variant_id", claim),
               medication_variant=Delta("med_id", owners),
               medication=Delta("med_id", owners))
    changes = {"prescription": audit.feed(rx_removed, "DELETE", "before",
                                          spec("prescription").column_names)}
    rej = out.where(F.col("outcome") == "not found").select("seq", F.col("outcome").alias("error"))
    return _result(tables, out, rej, new, changes, now)


def delete_rooms(tables: Tables, log: DataFrame | None = None) -> Result:
    """Delete rooms and their room links; the appointments stay."""
    asked = delete_requests(_log(tables, log), "/delete_room/", "room_id")
    req = _first_request(asked, "room_id")
    req = _with_count(req, tables["clinic_room"], "room_id", "_n", asked)
    req = _with_count(req, tables["appointment_room"], "room_id", "_links", asked)
    out = req.select("seq", "room_id",
                     F.when(F.col("_first") & F.col("_n").isNotNull(), "deleted")
                     .otherwise("not found").alias("outcome"),
                     F.when(F.col("_first"), F.coalesce("_links", F.lit(0))).otherwise(0)
                     .cast("bigint").alias("links_deleted"))
    owners = req.where(F.col("_first")).select("room_id")
    new = dict(clinic_room=Delta("room_id", owners), appointment_room=Delta("room_id", owners))
    rej = out.where(F.col("outcome") == "not found").select("seq", F.col("outcome").alias("error"))
    return _result(tables, out, rej, new)


# Check SQL (DuckDB, tables registered as views under their names).

PREPARE_BILLS_SQL = """
WITH r AS (
  SELECT seq,
         CASE WHEN regexp_matches(trim(appt_id), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(appt_id) AS BIGINT) END
           AS appt_id,
         TRY_CAST(round(TRY_CAST(trim(amount) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS amount
  FROM form_request WHERE path IN ('/add_bill', 'sp_create_billing_for_appt'))
SELECT seq, appt_id, amount, DATE '2026-06-15' AS billing_date,
       CASE WHEN amount < 0 THEN 'Billing amount cannot be negative' END AS error
FROM r
"""


# --------------------------------------------------------------------------- bulk load

def bulk_insert(tables: Tables, name: str, rows: DataFrame, now: str = DEFAULT_NOW) -> Result:
    """Append rows carrying their own keys to any table, after defaults, triggers and constraints.

    ``rows`` holds ``seq`` (distinct, the load order) and some of the table's
    columns; omitted columns take their declared defaults. Each row gets the
    first error that applies, in the database's order: the insert trigger
    (appointments: the strict booking rules; bills: a missing date becomes
    today and a negative amount is refused), then NOT NULL, length, CHECK,
    key and foreign-key rules. A key already stored, or repeated at a later
    seq, is refused. Bad rows are refused one by one and the rest are appended.
    """
    from careops.operators.quality import apply_defaults, rule_test
    from careops.schema import CHECK_RULES

    s = spec(name)
    df = apply_defaults(tables, name, rows, now, keep=["seq"])
    rules: list[tuple[Column, str | Column]] = []
    if name == "billing":
        df = df.withColumn("billing_date", F.coalesce("billing_date", today_lit(now)))
        rules.append((F.col("amount") < 0, NEGATIVE_AMOUNT))
    if name == "appointment":
        req = df.select("seq", "patient_id", "doctor_id", "starts_at", "ends_at", "reason")
        decided = admit_requests(req, tables["appointment"], tables["patient"],
                                 tables["doctor"], "strict", now)
        df = df.join(decided.select("seq", F.col("error").alias("_trigger")), "seq")
        rules.append((F.col("_trigger").isNotNull(), F.col("_trigger")))
    for c in s.columns:
        if c.not_null:
            rules.append((F.col(c.name).isNull(), f"not_null:{c.name}"))
    for c in s.columns:
        if c.max_len is not None:
            rules.append(_too_long(c.name, c.max_len))
    for r in CHECK_RULES:
        if r.table == name:
            rules.append((F.coalesce(rule_test(r), F.lit(False)), r.name))
    pk = list(s.primary_key)
    first = df.groupBy(*pk).agg(F.min("seq").alias("_first"))
    stored_keys = tables[name].select(*pk).distinct().withColumn("_stored", F.lit(True))
    df = df.join(first, pk, "left").join(stored_keys, pk, "left")
    rules.append((F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("seq") != F.col("_first")),
                  "duplicate key"))
    for i, fk in enumerate(s.foreign_keys):
        if not tables.has(fk.parent):
            continue
        flag = f"_fk{i}"
        parent = (tables[fk.parent].select(*[F.col(p).alias(c) for c, p in zip(fk.columns, fk.parent_columns)])
                  .distinct().withColumn(flag, F.lit(True)))
        df = df.join(parent, list(fk.columns), "left")
        missing = F.col(flag).isNull()
        for c in fk.columns:
            missing = missing & F.col(c).isNotNull()
        rules.append((missing, f"fk:{','.join(fk.columns)}->{fk.parent}"))
    df = df.withColumn("error", _first_error(*rules))
    out = df.select("seq", *s.column_names, "error")
    new = out.where(F.col("error").isNull())
    changes_ = {name: audit.feed(new, "INSERT", "after", s.column_names)} if s.audited else {}
    return _result(tables, out, _rejected(out), {name: Delta(added=new)}, changes_, now)
