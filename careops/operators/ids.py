"""Gap-free key allocation for new rows.

The application numbers a new row as the largest stored key plus one. For a
batch, row i (by ``seq``) gets ``m + i``. A global ``row_number`` would run
in one task and ``monotonically_increasing_id`` leaves gaps, so rows are
grouped into fixed-width ``seq`` ranges: each range is numbered by a window
bounded by the range width, and offset by the number of rows in the ranges
before it, computed over one row per non-empty range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careops.operators.requests import APPOINTMENT_PATHS
from careops.schema import key_column, spec
from careops.sources.tables import Tables

RANGE_WIDTH = 1 << 16


def largest_key(tables: Tables, name: str) -> DataFrame:
    """One row ``_m``: the table's largest key, or its floor when the table is empty.

    A larger key that is known to have been given before counts as well.
    """
    largest = F.coalesce(F.max(key_column(name)), F.lit(spec(name).id_floor))
    return tables[name].agg(F.greatest(largest, F.lit(tables.given.get(name))).cast("bigint").alias("_m"))


def number_rows(rows: DataFrame, base: DataFrame, out: str = "new_id", seq: str = "seq",
                width: int = RANGE_WIDTH, then: list[str] | None = None) -> DataFrame:
    """Add ``out`` = base + rank of ``seq`` (1 for the smallest); ``base`` is a one-row ``_m`` frame.

    Rows sharing a ``seq`` are numbered consecutively in the order of ``then``.
    """
    r = rows.withColumn("_r", F.floor(F.col(seq) / F.lit(width)).cast("bigint"))
    sizes = r.groupBy("_r").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    within = Window.partitionBy("_r").orderBy(seq, *(then or []))
    return (r.join(offsets, "_r")
            .crossJoin(F.broadcast(base))
            .withColumn(out, (F.col("_m") + F.col("_off") + F.row_number().over(within))
                        .cast("bigint"))
            .drop("_r", "_off", "_m"))


def allocate_ids(tables: Tables, name: str = "appointment", rows: DataFrame | None = None,
                 width: int = RANGE_WIDTH) -> DataFrame:
    """seq and new_id for rows with distinct seq, numbered after the table's largest key.

    Without ``rows``, the booking requests of the request log are numbered for
    ``appointment``.
    """
    if rows is None:
        rows = tables.raw("form_request").where(F.col("path").isin(list(APPOINTMENT_PATHS)))
    return number_rows(rows.select(F.col("seq").cast("bigint").alias("seq")),
                       largest_key(tables, name), width=width)


# Check SQL (DuckDB, tables registered as views under their names).

ALLOCATE_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(appt_id), 100) FROM appointment)
            + row_number() OVER (ORDER BY seq) AS new_id
FROM form_request WHERE path IN ('/add_appointment', 'sp_schedule_appointment')
"""
