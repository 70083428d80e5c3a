"""Parsing of raw form fields into typed values.

Change requests arrive as text exactly as submitted. These helpers turn them
into typed columns with built-in expressions only; anything that does not
parse becomes NULL instead of failing the job (``try_cast``), which matters
because Spark runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+$"
# Web forms send 2026-06-20T09:30, procedures 2026-06-20 09:30:00.
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """The trimmed field read as a whole number (bigint), else NULL."""
    t = F.trim(_c(c))
    return F.when(t.rlike(_WHOLE), t.try_cast("bigint"))


def decimal_amount(c: Column | str) -> Column:
    """The trimmed field as a decimal (plain or exponent notation), half-up to 2 places.

    NULL when blank, not a number, or beyond ``decimal(10,2)``. Exponents
    under -999 count as -999, as the cast would write out all their zeros.
    """
    t = F.regexp_replace(F.trim(_c(c)), r"[eE]-0*[1-9][0-9]{3,}\z", "e-999")
    d = t.try_cast("decimal(38,18)")
    return F.round(d, 2).try_cast("decimal(10,2)")


def fits_amount(c: Column | str) -> Column:
    """Whether the trimmed field is a number (plain or exponent notation) that fits ``decimal(10,2)`` when rounded half up.

    Decided on the digits as text, so that no exponent, however large, is ever
    worked out.
    """
    t = F.trim(_c(c))
    number = t.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z")
    whole, part = F.regexp_extract(t, "^[+-]?([0-9]*)", 1), F.regexp_extract(t, "[.]([0-9]*)", 1)
    digits = F.regexp_replace(F.concat(whole, part), "^0+", "")
    exponent = F.regexp_extract(t, "[eE]([+-]?[0-9]+)", 1)
    beyond = F.when(exponent.startswith("-"), -(1 << 40)).otherwise(1 << 40)  # no text has so many digits
    exponent = F.when(exponent == "", 0).otherwise(F.coalesce(exponent.try_cast("int"), beyond))
    before_point = F.char_length(whole) - (F.char_length(whole) + F.char_length(part) - F.char_length(digits)) + exponent
    largest = F.rpad(F.substring(digits, 1, 11), 11, "0") < "99999999995"  # 99,999,999.995 would round to nine digits
    return number & ((digits == "") | (before_point < 8) | ((before_point == 8) & largest))


def form_time(c: Column | str) -> Column:
    """The trimmed field as ``yyyy-MM-ddTHH:mm`` or ``yyyy-MM-dd HH:mm[:ss]``, else NULL.

    Impossible dates and times (Feb 30th, hour 24, the zero date) become NULL.
    """
    t = F.trim(_c(c))
    return F.when(t.rlike(_TIME), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def path_id(path: Column | str) -> Column:
    """The number at the end of a request path such as ``/delete_bill/42``."""
    tail = F.regexp_extract(_c(path), r"/([^/]*)$", 1)
    return whole_number(tail)
