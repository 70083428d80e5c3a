"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from careops.schema import spec
from careops.sources.tables import Tables


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    return round(v, 6) if isinstance(v, float) else v


def _key(r):
    return tuple((1, "", 0) if x is None else (0, type(x).__name__, x) for x in r)


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def same_as_sql(df, con, sql):
    exp = sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)
    assert list(df.columns) == con.sql(sql).columns
    got = rows(df)
    assert len(got) == len(exp)
    assert got == exp


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def table(spark, name, data):
    """A DataFrame of a declared table from tuples in declared column order."""
    return spark.createDataFrame(data, spec(name).struct)


def tables(spark, **data) -> Tables:
    return Tables.of(spark, **{k: table(spark, k, v) for k, v in data.items()})


REQUEST_COLUMNS = ["seq", "submitted_at", "path", "full_name", "email", "phone", "patient_id",
                   "doctor_id", "starts_at", "ends_at", "reason", "appt_id", "bill_id", "amount",
                   "payment_status", "payment_method", "med_name", "form_type", "strength", "notes",
                   "dosage", "route", "frequency", "quantity", "instructions", "room_name",
                   "room_type"]


def requests(spark, *reqs: dict):
    """A request log; each dict gives seq, path and the fields sent (others are NULL)."""
    schema = ", ".join(f"{c} {'bigint' if c == 'seq' else 'timestamp_ntz' if c == 'submitted_at' else 'string'}"
                       for c in REQUEST_COLUMNS)
    data = [tuple(r.get(c, dt.datetime(2026, 6, 1) if c == "submitted_at" else None)
                  for c in REQUEST_COLUMNS) for r in reqs]
    return spark.createDataFrame(data, schema)
