"""Row-by-row models used to test the set-based operators.

These follow the rules literally, one request at a time, with plain Python
over small inputs; the Spark operators must produce the same outcome.
"""

from __future__ import annotations

import datetime as dt
import re

_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?$")
_WHOLE = re.compile(r"^[+-]?[0-9]+$")


def trim(s):
    return None if s is None else s.strip(" ")


def whole(s):
    t = trim(s)
    if t is None or not _WHOLE.match(t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def form_time(s):
    t = trim(s)
    if t is None or not _TIME.match(t):
        return None
    t = t.replace("T", " ")
    fmt = "%Y-%m-%d %H:%M:%S" if len(t) == 19 else "%Y-%m-%d %H:%M"
    try:
        return dt.datetime.strptime(t, fmt)
    except ValueError:
        return None


def admit(requests, stored, patients, doctors, policy="strict", now=dt.datetime(2026, 6, 15, 12)):
    """requests: dicts with seq, patient_id, doctor_id, starts_at, ends_at, reason (parsed).
    stored: (doctor_id, start, end) tuples. Returns {seq: error}."""
    booked = {}
    for d, s, e in stored:
        booked.setdefault(d, []).append((s, e))
    out = {}
    for r in sorted(requests, key=lambda x: x["seq"]):
        s, e, d = r["starts_at"], r["ends_at"], r["doctor_id"]
        err = None
        if policy == "strict":
            if s is None or e is None:
                err = "Start time and end time are required"
            elif e <= s:
                err = "End time must be after the start time"
            elif any(be is not None and bs < e and be > s for bs, be in booked.get(d, [])):
                err = "This doctor already has an appointment during the selected time range"
        else:
            if policy == "future_only" and s is not None and s < now:
                out[r["seq"]] = "Cannot schedule appointment in the past"
                continue

            def clash(bs, be):
                if be is None or e is None:
                    return True
                if s is None:
                    return False
                return not (be <= s or bs >= e)

            if any(clash(bs, be) for bs, be in booked.get(d, [])):
                err = "Overlapping appointment for this doctor"
            elif s is None:
                err = "Missing start time"
            elif e is not None and e < s:
                err = "chk_appt_time"
        if err is None:
            if r["patient_id"] is None or r["patient_id"] not in patients:
                err = "Unknown patient"
            elif d is None or d not in doctors:
                err = "Unknown doctor"
            elif r["reason"] is not None and len(r["reason"]) > 255:
                err = "too_long:reason"
        out[r["seq"]] = err
        if err is None:
            booked.setdefault(d, []).append((s, e))
    return out
