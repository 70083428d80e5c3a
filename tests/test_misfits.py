"""Values that do not fit their type, against what the type allows."""

from decimal import Decimal, InvalidOperation

import pytest

from careops.functions.parse import decimal_amount
from careops.operators.quality import misfit_values
from careops.sources.tables import Tables
from tests.helpers import requests
from tests.models import form_time, whole

WHOLE = {"5": True, " -7 ": True, "+3": True, "2.5": False, "ten": False, "": False, "  ": False, "9223372036854775807": True, "9223372036854775808": False,
         "1e3": False, "٣": False}
AMOUNT = {"150": True, "1.5e2": True, "-.5": True, "5.": True, "99999999.994": True, "99999999.995": False, "-99999999.995": False, "1e8": False, "0.1E9": False,
          "0e999999999999": True, "1e-2000000000": True, "1e2000000000": False, "1e99999999999": False, "000000000012": True, "0.000000001e16": True, "0.00000001e16": False,
          "abc": False, "1,5": False, "1.5.2": False, "NaN": False, "1d": False, ".": False, "": False, "99999999.99499999999999999999999999999999999999999999": True}
TIMES = {"2026-02-28T10:00": True, "2026-02-30T10:00": False, " 2026-06-20 09:30:59 ": True, "2026-06-20T24:00": False, "2026-06-20": False,
         "0000-00-00 00:00:00": False, "tomorrow 9am": False, "2026-6-2 9:30": False}


def test_values_worked_out_by_hand(spark):
    sent = [(field, value, fits) for names, values in ((("patient_id", "quantity"), WHOLE), (("amount",), AMOUNT), (("starts_at",), TIMES))
            for field in names for value, fits in values.items()]
    sent.append(("quantity", "2147483648", False))
    log = requests(spark, *[{"seq": i, "path": "/any", field: value} for i, (field, value, _) in enumerate(sent)], {"seq": 999, "path": "/any"})
    got = {(r["seq"], r["field"], r["value"]) for r in misfit_values(Tables.of(spark), log).collect()}
    expected = {(i, f, v) for i, (f, v, fits) in enumerate(sent) if not fits} | {(i, "quantity", v) for i, (f, v, fits) in enumerate(sent) if f == "quantity" and fits and abs(int(v)) >= 2**31}
    assert got == expected


def test_tiny_amounts_are_zero(spark):
    frame = spark.createDataFrame([("7e-2000000000",), ("1.25e-1",), ("12",)], "amount string")
    assert [r[0] for r in frame.select(decimal_amount("amount")).collect()] == [Decimal("0.00"), Decimal("0.13"), Decimal(12)]


def fits_amount(text):
    try:
        return abs(Decimal(text.strip(" ")).quantize(Decimal("0.01"), "ROUND_HALF_UP")) < 10**8
    except InvalidOperation:
        return False


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_log(spark, data_dir, folder):
    tables = Tables.at(spark, f"{data_dir}/{folder}")
    fits = {"bigint": lambda v: whole(v) is not None, "int": lambda v: whole(v) is not None and abs(whole(v)) < 2**31,
            "decimal(10,2)": fits_amount, "timestamp": lambda v: form_time(v) is not None}
    kinds = {"patient_id": "bigint", "doctor_id": "bigint", "appt_id": "bigint", "bill_id": "bigint", "quantity": "int", "amount": "decimal(10,2)",
             "starts_at": "timestamp", "ends_at": "timestamp"}
    expected = sorted((r["seq"], f, kind, r[f]) for r in tables.raw("form_request").collect() for f, kind in kinds.items() if r[f] is not None and not fits[kind](r[f]))
    assert sorted(map(tuple, misfit_values(tables).collect())) == expected and expected
