"""The request log applied one request at a time with plain lists, as the forms and procedures do."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal, InvalidOperation

from careops.schema import PAYMENT_METHODS, PAYMENT_STATUSES, ROUTES, spec
from tests.models import form_time, whole

TODAY = dt.date(2026, 6, 15)


def fold(text):
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def listed(value, allowed):
    return value is None or fold(value) in allowed


def amount(text):
    try:
        value = Decimal((text or "").strip(" ")).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        return value if abs(value) < 10**8 else None
    except InvalidOperation:
        return None


class Practice:
    """``tables`` maps names to lists of dicts; ``log`` gathers (seq, part, entity, id, action, details)."""

    def __init__(self, tables):
        self.t, self.log = tables, []
        self.top = {n: max([spec(n).id_floor, *(r[k] or 0 for r in rows)]) for n, k in (
            ("patient", "patient_id"), ("appointment", "appt_id"), ("billing", "bill_id"), ("prescription", "rx_id"), ("medication", "med_id"),
            ("medication_variant", "variant_id"), ("medication_form", "form_id"), ("clinic_room", "room_id")) for rows in [tables[n]]}

    def has(self, name, **key):
        return key and all(v is not None for v in key.values()) and any(all(r[k] == v for k, v in key.items()) for r in self.t[name])

    def add(self, seq, name, key, row, part=None, details=None):
        self.top[name] += 1
        self.t[name].append({c: row.get(c) for c in spec(name).column_names} | {key: self.top[name]})
        if part is not None:
            self.log.append((seq, part, name, self.top[name], "INSERT", details))
        return self.top[name]

    def remove(self, seq, name, gone, part=None, key=None, details=None):
        for r in [r for r in self.t[name] if gone(r)]:
            self.t[name].remove(r)
            if part is not None:
                self.log.append((seq, part, name, r[key], "DELETE", details(r)))

    def apply(self, r):
        kind, _, tail = r["path"].rpartition("/") if r["path"].startswith(("/edit", "/assign", "/delete")) else (r["path"], "", None)
        seq, own = r["seq"], whole(tail)
        if kind == "/add_patient":
            if r["full_name"] is not None and (r["email"] is None or "@" in r["email"] and "." in r["email"].split("@", 1)[1]) and all(
                    len(r[c] or "") <= n for c, n in (("full_name", 150), ("email", 255), ("phone", 30))):
                self.add(seq, "patient", "patient_id", r)
        elif kind == "/delete_patient":
            if not self.has("appointment", patient_id=own):
                self.remove(seq, "patient", lambda x: x["patient_id"] == own)
        elif kind in ("/add_appointment", "sp_schedule_appointment"):
            s, e, who, doctor = form_time(r["starts_at"]), form_time(r["ends_at"]), whole(r["patient_id"]), whole(r["doctor_id"])
            busy = s and e and any(v["doctor_id"] == doctor and v["ends_at"] and v["starts_at"] < e and v["ends_at"] > s for v in self.t["appointment"])
            if s and e and e > s and not busy and self.has("patient", patient_id=who) and self.has("doctor", doctor_id=doctor) and len(r["reason"] or "") <= 255:
                self.add(seq, "appointment", "appt_id", {"patient_id": who, "doctor_id": doctor, "starts_at": s, "ends_at": e, "status": "scheduled", "reason": r["reason"]},
                         2, f"patient={who},doctor={doctor}")
        elif kind == "/delete_appointment":
            if self.has("appointment", appt_id=own) and self.has("lab_test", appt_id=own):
                return
            if own is not None:
                self.remove(seq, "billing", lambda x: x["appt_id"] == own, 0, "bill_id", lambda x: f"deleted billing for appt={own}")
                self.remove(seq, "prescription", lambda x: x["appt_id"] == own, 1, "rx_id", lambda x: f"deleted prescription for appt={own}")
                self.remove(seq, "appointment_room", lambda x: x["appt_id"] == own)
                self.remove(seq, "appointment", lambda x: x["appt_id"] == own, 2, "appt_id",
                            lambda x: f"deleted appointment for patient={x['patient_id']}")
        elif kind in ("/add_bill", "sp_create_billing_for_appt"):
            a, status, method = amount(r["amount"]), r["payment_status"], r["payment_method"]
            status, method = ("unpaid", method) if kind[0] == "s" else (status if status is not None else "unpaid", method if method is not None else "cash")
            appt = whole(r["appt_id"])
            if a is not None and a >= 0 and listed(status, PAYMENT_STATUSES) and listed(method, PAYMENT_METHODS) and self.has("appointment", appt_id=appt):
                self.add(seq, "billing", "bill_id", {"appt_id": appt, "amount": a, "payment_status": status, "payment_method": method, "billing_date": TODAY},
                         0, f"amount={a},status={status}")
        elif kind in ("/edit_bill", "sp_mark_billing_paid"):
            edit = kind == "/edit_bill"
            a, status, bill = amount(r["amount"]), r["payment_status"] if edit else "paid", own if edit else whole(r["bill_id"])
            if (not edit or a is not None and a >= 0) and listed(status, PAYMENT_STATUSES) and listed(r["payment_method"], PAYMENT_METHODS) and bill is not None:
                for x in self.t["billing"]:
                    if x["bill_id"] == bill:
                        old = x["payment_status"]
                        self.log.append((seq, 0, "billing", bill, "UPDATE", None if old is None or status is None else f"status:{old}->{status}"))
                        x |= {"payment_status": status, "payment_method": r["payment_method"]} | ({"amount": a} if edit else {})
        elif kind == "/delete_bill":
            self.remove(seq, "billing", lambda x: own is not None and x["bill_id"] == own, 0, "bill_id", lambda x: f"deleted billing for appt={x['appt_id']}")
        elif kind == "/add_medication":
            if None not in (r["med_name"], r["form_type"], r["strength"]) and r["strength"] and all(
                    len(r[c] or "") <= n for c, n in (("med_name", 150), ("form_type", 50), ("strength", 50), ("notes", 255))):
                form = min((f["form_id"] for f in self.t["medication_form"] if fold(f["form_name"]) == fold(r["form_type"])), default=None)
                form = form or self.add(seq, "medication_form", "form_id", {"form_name": r["form_type"]})
                med = self.add(seq, "medication", "med_id", r | {"notes": r["notes"] or ""})
                self.add(seq, "medication_variant", "variant_id", {"med_id": med, "form_id": form, "strength": r["strength"]})
        elif kind == "/delete_medication":
            variants = {v["variant_id"] for v in self.t["medication_variant"] if v["med_id"] == own and own is not None}
            self.remove(seq, "prescription", lambda x: x["variant_id"] in variants, 1, "rx_id", lambda x: f"deleted prescription for appt={x['appt_id']}")
            for name in ("medication_variant", "medication"):
                self.remove(seq, name, lambda x: own is not None and x["med_id"] == own)
        elif kind == "/assign_medication":
            variant = min((v["variant_id"] for v in self.t["medication_variant"] if v["med_id"] == own), default=None) if self.has("medication", med_id=own) else None
            n, appt = whole(r["quantity"]), whole(r["appt_id"])
            if variant is not None and n is not None and 0 <= n < 2**31 and listed(r["route"], ROUTES) and self.has("appointment", appt_id=appt) and all(
                    len(r[c] or "") <= m for c, m in (("dosage", 100), ("route", 50), ("frequency", 100), ("instructions", 255))):
                self.add(seq, "prescription", "rx_id", r | {"appt_id": appt, "variant_id": variant, "quantity": n, "instructions": r["instructions"] or ""},
                         1, f"variant={variant},quantity={n}")
        elif kind == "/add_room":
            if r["room_name"] is not None and all(len(r[c] or "") <= n for c, n in (("room_name", 50), ("room_type", 100), ("notes", 255))):
                self.add(seq, "clinic_room", "room_id", r | {"notes": r["notes"] or ""})
        elif kind == "/assign_room":
            appt = whole(r["appt_id"])
            if self.has("appointment", appt_id=appt) and self.has("clinic_room", room_id=own) and not self.has("appointment_room", appt_id=appt, room_id=own):
                self.t["appointment_room"].append({"appt_id": appt, "room_id": own})
        elif kind == "/delete_room" and own is not None:
            for name in ("appointment_room", "clinic_room"):
                self.remove(seq, name, lambda x: x["room_id"] == own)


def replayed(tables, requests):
    """The tables as lists of tuples after all requests, and the numbered audit log."""
    practice = Practice(tables)
    for r in sorted(requests, key=lambda r: r["seq"]):
        practice.apply(r)
    log = sorted(practice.log, key=lambda x: (x[0], x[1], x[3], x[5] is not None, x[5]))
    return ({n: [tuple(r.values()) for r in rows] for n, rows in practice.t.items()},
            [(i, entity, key, action, details) for i, (_, _, entity, key, action, details) in enumerate(log, 1)])
