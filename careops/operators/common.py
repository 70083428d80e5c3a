"""Building blocks shared by the report operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.sources.tables import Tables

DEFAULT_NOW = "2026-06-15 12:00:00"


def ts_lit(value: str | _dt.datetime | None = None) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``), independent of the session time zone."""
    if value is None:
        value = DEFAULT_NOW
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")  # pads years before 1000
    return F.lit(str(value)).cast("timestamp_ntz")


def today_lit(now: str | _dt.datetime | None = None) -> Column:
    return F.to_date(ts_lit(now))


def names(tables: Tables, table: str, alias: str) -> DataFrame:
    """Distinct (id, full_name) pairs of patients or doctors.

    An id stored under two names yields two rows, one per name. The pairs are
    distributed by both columns, so the join on the id shuffles them once more
    and Spark can split the visits of a patient who has very many.
    """
    key = "patient_id" if table == "patient" else "doctor_id"
    return (tables[table].select(key, F.col("full_name").alias(alias))
            .distinct())


def visits(tables: Tables, appointments: DataFrame | None = None) -> DataFrame:
    """Appointments joined to their patient and doctor names.

    Appointments whose patient or doctor is missing drop out; an id with
    several names gives one row per name. Callers project and de-duplicate.
    """
    appt = appointments if appointments is not None else tables["appointment"]
    return (appt.join(names(tables, "patient", "patient_name"), "patient_id")
            .join(names(tables, "doctor", "doctor_name"), "doctor_id"))


def money(c: Column, precision: int = 20) -> Column:
    return c.cast(f"decimal({precision},2)")


def zero_money(precision: int = 20) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")


def exact_mean(total: Column, count: Column, scale: int = 4) -> Column:
    """total / count rounded half up (away from zero) to ``scale`` places, exactly.

    Integer arithmetic on ``decimal(38,0)`` avoids the double rounding of a
    decimal division followed by ``round``.
    """
    q = F.abs(total).cast("decimal(38,0)") * F.lit(10 ** scale).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    r = F.floor((q * 2 + n) / (n * 2)).cast("decimal(38,0)")
    signed = F.when(total < 0, -r).otherwise(r)
    return (signed / F.lit(10 ** scale).cast("decimal(38,0)")).cast(f"decimal(24,{scale})")
