"""Data-quality operators: defaults, column checks, CHECK rules, keys and orphans.

The database refuses one bad row at a time with an error. Here a whole table
(or a batch of rows about to be inserted) is checked in one pass and the
violations come back as data: ``table_name, row_key, rule``, one row per
violation. Rules follow SQL: a rule whose test is NULL passes, and listed
values compare ignoring case and accents but not blanks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careops.functions.parse import fits_amount, form_time, whole_number
from careops.functions.text import fold, folded_in
from careops.operators.common import DEFAULT_NOW, today_lit, ts_lit
from careops.schema import CHECK_RULES, SPECS, CheckRule, spec
from careops.sources.tables import Tables, dealt

VIOLATIONS = "table_name string, row_key string, rule string"
#: Large parents that few rows each refer to, so that rows spread evenly by these keys.
EVEN_PARENTS = {"appointment", "lab_test"}


def row_key(name: str) -> Column:
    """A row's primary key as text; composite keys are joined with commas."""
    pk = spec(name).primary_key
    return F.concat_ws(",", *[F.col(c).cast("string") for c in pk])


def apply_defaults(tables: Tables, name: str = "appointment", rows: DataFrame | None = None,
                   now: str = DEFAULT_NOW, keep: list[str] | None = None) -> DataFrame:
    """Complete rows with every declared column in declared order and type.

    A column absent from ``rows`` takes its declared default (NULL when it has
    none); a NULL that is present stays NULL. Without ``rows`` the stored
    appointments' key, patient, doctor and start are completed. Columns named
    in ``keep`` (such as a request ``seq``) are passed through in front.
    """
    s = spec(name)
    if rows is None:
        rows = tables["appointment"].select("appt_id", "patient_id", "doctor_id", "starts_at")
    present = set(rows.columns)
    cols = [F.col(k) for k in keep or []]
    for c in s.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.default_now:
            cols.append(ts_lit(now).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    return rows.select(*cols)


def _violations(df: DataFrame, name: str, tests: list[tuple[str, Column]]) -> DataFrame:
    if not tests:
        return df.sparkSession.createDataFrame([], VIOLATIONS)
    found = F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(rule))
                                      for rule, bad in tests]))
    return (df.select(row_key(name).alias("row_key"), F.explode(found).alias("rule"))
            .select(F.lit(name).alias("table_name"), "row_key", "rule"))


def check_columns(tables: Tables, name: str, rows: DataFrame | None = None) -> DataFrame:
    """NULLs in NOT NULL columns (rule ``not_null:<col>``) and text longer than declared
    (``too_long:<col>``), in one scan of the table."""
    df = rows if rows is not None else tables[name]
    tests = []
    for c in spec(name).columns:
        if c.not_null:
            tests.append((f"not_null:{c.name}", F.col(c.name).isNull()))
        if c.max_len is not None:
            tests.append((f"too_long:{c.name}", F.char_length(c.name) > c.max_len))
    return _violations(df, name, tests).distinct()


def rule_test(rule: CheckRule) -> Column:
    c = F.col(rule.column)
    if rule.kind == "email":
        return ~c.like("%@%.%")
    if rule.kind == "non_empty":
        return F.char_length(c) < 1
    if rule.kind == "in":
        return ~folded_in(c, rule.values)
    if rule.kind == "non_negative":
        return c < 0
    if rule.kind == "end_after_start":
        return F.col("ends_at") < F.col("starts_at")
    raise ValueError(rule.kind)


#: Request fields that are not text, by declared type, and what a value must be to fit.
TYPED_FIELDS = {
    "bigint": (("patient_id", "doctor_id", "appt_id", "bill_id"), lambda c: whole_number(c).isNotNull()),
    "int": (("quantity",), lambda c: whole_number(c).try_cast("int").isNotNull()),
    "decimal(10,2)": (("amount",), fits_amount),
    "timestamp": (("starts_at", "ends_at"), lambda c: form_time(c).isNotNull()),
}


def misfit_values(tables: Tables, log: DataFrame | None = None) -> DataFrame:
    """Submitted text that does not fit the type of its column: seq, field, declared_type, value as sent.

    A load would stop at the first of these. A field that was not sent fits,
    an empty or blank one does not. The log is read once, and each request
    gives a row for each misfit.
    """
    log = log if log is not None else tables.raw("form_request")
    found = [F.when(F.col(name).isNotNull() & ~F.coalesce(fits(F.col(name)), F.lit(False)),
                    F.struct(F.lit(name).alias("field"), F.lit(kind).alias("declared_type"), F.col(name).alias("value")))
             for kind, (names, fits) in TYPED_FIELDS.items() for name in names]
    return (log.select(F.col("seq").cast("bigint").alias("seq"), F.explode(F.array_compact(F.array(*found))).alias("misfit"))
            .select("seq", "misfit.*"))


def check_rules(tables: Tables, future_dob: bool = False, now: str = DEFAULT_NOW,
                names: list[str] | None = None) -> DataFrame:
    """Rows breaking a CHECK rule, one row per distinct (table, key, rule).

    With ``future_dob`` a birth date after today also counts (rule chk_patient_dob).
    """
    parts = []
    for name in names or list(SPECS):
        tests = [(r.name, rule_test(r)) for r in CHECK_RULES if r.table == name]
        if name == "patient" and future_dob:
            tests.append(("chk_patient_dob", F.col("dob") > today_lit(now)))
        if tests and tables.has(name):
            parts.append(_violations(tables[name], name, tests))
    if not parts:
        return tables.spark.createDataFrame([], VIOLATIONS)
    return reduce(DataFrame.unionByName, parts).distinct()


def check_unique(tables: Tables, name: str, rows: DataFrame | None = None) -> DataFrame:
    """Keys held by more than one distinct row.

    Covers the primary key (rule ``pk``) and the unique keys (``unique:<cols>``);
    text in unique keys compares ignoring case and accents. ``cnt`` is the
    number of distinct rows sharing the key.
    """
    df = (rows if rows is not None else tables[name]).distinct()
    s = spec(name)
    text = {c.name for c in s.columns if isinstance(c.dtype, T.StringType)}
    parts = []
    keys = [("pk", list(s.primary_key))] + [("unique:" + ",".join(u), list(u)) for u in s.unique]
    for rule, cols in keys:
        exprs = [fold(c).alias(c) if rule != "pk" and c in text else F.col(c) for c in cols]
        g = (df.select(*exprs).groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt"))
             .where(F.col("cnt") > 1))
        parts.append(g.select(F.lit(name).alias("table_name"),
                              F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("row_key"),
                              F.lit(rule).alias("rule"), F.col("cnt").cast("bigint").alias("cnt")))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: Tables, name: str | None = None,
                       rows: DataFrame | None = None) -> DataFrame:
    """Rows whose foreign key names no parent row (a NULL key passes).

    Rule ``fk:<column>-><parent>``; one row per distinct offending row and key.
    ``rows`` checks candidate rows of table ``name`` instead of the stored ones.
    Keys into a table the folder does not hold are skipped.
    """
    parts = []
    for n in [name] if name else list(SPECS):
        if rows is None and not tables.has(n):
            continue
        for fk in spec(n).foreign_keys:
            if not tables.has(fk.parent):
                continue
            child = (rows if rows is not None else tables[n]).where(reduce(lambda a, b: a & b,
                                           [F.col(c).isNotNull() for c in fk.columns]))
            parent = tables[fk.parent].select(
                *[F.col(p).alias(c) for c, p in zip(fk.columns, fk.parent_columns)])
            if fk.parent in EVEN_PARENTS:
                child, parent = dealt(child, *fk.columns), dealt(parent, *fk.columns)
            bad = child.join(parent, list(fk.columns), "left_anti")
            rule = f"fk:{','.join(fk.columns)}->{fk.parent}"
            parts.append(bad.select(F.lit(n).alias("table_name"), row_key(n).alias("row_key"),
                                    F.lit(rule).alias("rule")))
    if not parts:
        return tables.spark.createDataFrame([], VIOLATIONS)
    return reduce(DataFrame.unionByName, parts).distinct()


def orphan_appointment_patients(tables: Tables) -> DataFrame:
    """patient_id of each distinct appointment row whose patient is missing."""
    return (tables["appointment"].select("appt_id", "patient_id").distinct()
            .where(F.col("patient_id").isNotNull())
            .join(tables["patient"].select("patient_id"), "patient_id", "left_anti")
            .select("patient_id"))


def orphan_appointment_doctors(tables: Tables) -> DataFrame:
    """doctor_id of each distinct appointment row whose doctor is missing."""
    return (tables["appointment"].select("appt_id", "doctor_id").distinct()
            .where(F.col("doctor_id").isNotNull())
            .join(tables["doctor"].select("doctor_id"), "doctor_id", "left_anti")
            .select("doctor_id"))


def duplicate_patients(tables: Tables) -> DataFrame:
    """(patient_id, full_name) groups stored more than once, exact repeats included."""
    return (tables["patient"].groupBy("patient_id", "full_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
            .where(F.col("cnt") > 1))


# Check SQL (DuckDB, tables registered as views under their names).

ORPHAN_APPOINTMENT_PATIENTS_SQL = """
SELECT patient_id FROM (SELECT DISTINCT * FROM appointment) a
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)
"""

ORPHAN_APPOINTMENT_DOCTORS_SQL = """
SELECT doctor_id FROM (SELECT DISTINCT * FROM appointment) a
WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctor WHERE doctor_id IS NOT NULL)
"""

DUPLICATE_PATIENTS_SQL = """
SELECT patient_id, full_name, CAST(count(*) AS BIGINT) AS cnt FROM patient
GROUP BY patient_id, full_name HAVING count(*) > 1
"""

APPLY_DEFAULTS_SQL = """
SELECT appt_id, patient_id, doctor_id, starts_at, CAST(NULL AS TIMESTAMP) AS ends_at,
       'scheduled' AS status, CAST(NULL AS VARCHAR) AS reason
FROM appointment
"""

_IN = "strip_accents(lower({c})) NOT IN ({v})"
CHECK_RULES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'patient' AS table_name, CAST(patient_id AS VARCHAR) AS row_key, 'chk_patient_email' AS rule
    FROM patient WHERE NOT (email LIKE '%@%.%')
  UNION ALL SELECT 'doctor', CAST(doctor_id AS VARCHAR), 'chk_doctor_email'
    FROM doctor WHERE NOT (email LIKE '%@%.%')
  UNION ALL SELECT 'medication_variant', CAST(variant_id AS VARCHAR), 'chk_mv_strength'
    FROM medication_variant WHERE length(strength) < 1
  UNION ALL SELECT 'appointment', CAST(appt_id AS VARCHAR), 'chk_appt_status'
    FROM appointment WHERE strip_accents(lower(status)) NOT IN ('scheduled', 'completed', 'cancelled')
  UNION ALL SELECT 'appointment', CAST(appt_id AS VARCHAR), 'chk_appt_time'
    FROM appointment WHERE ends_at < starts_at
  UNION ALL SELECT 'prescription', CAST(rx_id AS VARCHAR), 'chk_rx_quantity'
    FROM prescription WHERE quantity < 0
  UNION ALL SELECT 'prescription', CAST(rx_id AS VARCHAR), 'chk_rx_route'
    FROM prescription WHERE strip_accents(lower(route)) NOT IN
      ('oral', 'intravenous', 'intramuscular', 'topical', 'inhalation', 'subcutaneous')
  UNION ALL SELECT 'billing', CAST(bill_id AS VARCHAR), 'chk_billing_amount'
    FROM billing WHERE amount < 0
  UNION ALL SELECT 'billing', CAST(bill_id AS VARCHAR), 'chk_billing_status'
    FROM billing WHERE strip_accents(lower(payment_status)) NOT IN ('paid', 'unpaid')
  UNION ALL SELECT 'billing', CAST(bill_id AS VARCHAR), 'chk_billing_method'
    FROM billing WHERE strip_accents(lower(payment_method)) NOT IN
      ('cash', 'card', 'insurance', 'check', 'online')
  UNION ALL SELECT 'lab_test', CAST(test_id AS VARCHAR), 'chk_test_status'
    FROM lab_test WHERE strip_accents(lower(status)) NOT IN ('pending', 'completed')
) x
"""

_ORPHANS = """
  SELECT '{t}' AS table_name, {k} AS row_key, 'fk:{c}->{p}' AS rule FROM {t}
  WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
_FKS = [("appointment", "CAST(appt_id AS VARCHAR)", "patient_id", "patient", "patient_id"),
        ("appointment", "CAST(appt_id AS VARCHAR)", "doctor_id", "doctor", "doctor_id"),
        ("appointment_room", "concat_ws(',', appt_id, room_id)", "appt_id", "appointment", "appt_id"),
        ("appointment_room", "concat_ws(',', appt_id, room_id)", "room_id", "clinic_room", "room_id"),
        ("prescription", "CAST(rx_id AS VARCHAR)", "appt_id", "appointment", "appt_id"),
        ("prescription", "CAST(rx_id AS VARCHAR)", "variant_id", "medication_variant", "variant_id"),
        ("billing", "CAST(bill_id AS VARCHAR)", "appt_id", "appointment", "appt_id"),
        ("lab_test", "CAST(test_id AS VARCHAR)", "appt_id", "appointment", "appt_id"),
        ("medication_variant", "CAST(variant_id AS VARCHAR)", "med_id", "medication", "med_id"),
        ("medication_variant", "CAST(variant_id AS VARCHAR)", "form_id", "medication_form", "form_id"),
        ("patient", "CAST(patient_id AS VARCHAR)", "plan_id", "insurance_plan", "plan_id"),
        ("doctor_specialty", "concat_ws(',', doctor_id, specialty_id)", "doctor_id", "doctor", "doctor_id"),
        ("doctor_specialty", "concat_ws(',', doctor_id, specialty_id)", "specialty_id", "specialty", "specialty_id"),
        ("lab_test_result", "CAST(result_id AS VARCHAR)", "test_id", "lab_test", "test_id")]
CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    _ORPHANS.format(t=t, k=k, c=c, p=p, pc=pc) for t, k, c, p, pc in _FKS) + ") x"
