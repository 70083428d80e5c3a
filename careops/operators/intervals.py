"""Interval logic on visit times: bucketed overlap joins and double-booking detection.

Two visits of one doctor overlap when ``start1 < end2`` and ``start2 < end1``.
A plain self-join on ``doctor_id`` with that predicate is quadratic per
doctor and puts a busy doctor in a single task. Instead time is cut into
buckets of several widths, each 16 times the one before. An interval is at
home at the narrowest width at which it touches two buckets at most, however
long it is, and a pair meets in the buckets of the wider of its two homes: an
equi-join on doctor and bucket plus the range predicate. A pair is kept only
on the bucket holding the later of the two starts, which lies in both
intervals whenever the predicate holds, so each pair appears exactly once
without a ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.sources.tables import Tables

# The narrowest bucket width, about the length of a visit: the pairs compared
# inside a bucket are visits of one doctor running in the same hour, which for
# a real calendar is close to the number of true overlaps.
BUCKET_MINUTES = 60
STEP = 16
ALL_TIME = 10_000 * 366 * 24 * 60  # minutes; no two timestamps are further apart


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def bucket_of(ts: Column, width_minutes: int | Column = BUCKET_MINUTES) -> Column:
    """Index of the bucket holding a wall-clock timestamp."""
    return F.floor(F.timestamp_diff("MINUTE", _epoch(), ts) / F.lit(width_minutes)).cast("bigint")


def _home(start: str, end: str, width_minutes: int) -> Column:
    """The narrowest width at which an interval touches at most two buckets."""
    widths = [width_minutes]
    while widths[-1] < ALL_TIME:
        widths.append(widths[-1] * STEP)
    lo, hi = F.least(start, end), F.greatest(start, end)
    return F.coalesce(*[F.when(bucket_of(hi, w) - bucket_of(lo, w) <= 1, F.lit(w).cast("bigint")) for w in widths])


def _in_buckets(df: DataFrame, start: str, end: str, meets: list[tuple[int, str, Column]], out: str) -> DataFrame:
    """One row per bucket that an interval touches, for each (width, role, condition) that holds for it."""
    found = []
    for width, role, holds in meets:
        first, last = bucket_of(F.least(start, end), width), bucket_of(F.greatest(start, end), width)
        for bucket, there in ((first, holds), (last, holds & (last > first))):
            found.append(F.when(there, F.struct(F.lit(width).cast("bigint").alias("width"), F.lit(role).alias("role"),
                                                bucket.alias("bucket"))))
    return df.withColumn(out, F.explode(F.array_compact(F.array(*found))))


def overlap_join(left: DataFrame, right: DataFrame, key: str, l_start: str, l_end: str,
                 r_start: str, r_end: str, how: str = "inner", extra: Column | None = None,
                 width_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Join rows of one ``key`` whose intervals overlap (``l_start < r_end`` and ``r_start < l_end``).

    Both sides must have non-NULL endpoints. ``how`` may be ``inner`` (each
    pair once) or ``left_semi`` (left rows with a partner, which may repeat).
    Column names of the two sides must not collide except for ``key``. A first
    small job finds which widths are in use, ten at most; a usual calendar
    needs one or two.
    """
    left = left.withColumn("_lw", _home(l_start, l_end, width_minutes))
    right = right.withColumn("_rw", _home(r_start, r_end, width_minutes))
    widths = sorted(w for w, in left.select("_lw").union(right.select("_rw")).distinct().collect()) or [width_minutes]
    l_home, r_home = F.col("_lw"), F.col("_rw")
    # Roles keep two intervals from meeting at widths where neither is at home.
    l_meets = [(w, "left home", l_home == w) for w in widths] + [(w, "right home", l_home < w) for w in widths[1:]]
    r_meets = [(w, "left home", r_home <= w) for w in widths] + [(w, "right home", r_home == w) for w in widths[1:]]
    lb = _in_buckets(left, l_start, l_end, l_meets, "_lb").drop("_lw")
    rb = _in_buckets(right, r_start, r_end, r_meets, "_rb").drop("_rw")
    cond = ((lb[key] == rb[key]) & (lb["_lb"] == rb["_rb"])
            & (lb[l_start] < rb[r_end]) & (rb[r_start] < lb[l_end]))
    if extra is not None:
        cond = cond & extra
    if how == "inner":
        later = F.greatest(lb[l_start], rb[r_start])
        cond = cond & (lb["_lb"]["bucket"] == bucket_of(later, lb["_lb"]["width"]))
        return lb.join(rb, cond, "inner").drop("_lb", "_rb").drop(rb[key])
    return lb.join(rb, cond, how).drop("_lb")


def overlapping_appointments(tables: Tables, width_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Pairs of visits of one doctor whose times overlap (double bookings).

    Half-open intervals: visits that only touch do not overlap, and open-ended
    visits never match. Any status. Ordered by doctor name, then start1,
    appt1, appt2.
    """
    appt = (tables["appointment"]
            .where(F.col("ends_at").isNotNull())
            .select("appt_id", "doctor_id", "starts_at", "ends_at")
            .distinct())
    a1 = appt.select(F.col("appt_id").alias("appt1"), "doctor_id",
                     F.col("starts_at").alias("start1"), F.col("ends_at").alias("end1"))
    a2 = appt.select(F.col("appt_id").alias("appt2"), "doctor_id",
                     F.col("starts_at").alias("start2"), F.col("ends_at").alias("end2"))
    pairs = overlap_join(a1, a2, "doctor_id", "start1", "end1", "start2", "end2",
                         extra=F.col("appt1") < F.col("appt2"), width_minutes=width_minutes)
    doctors = tables["doctor"].select("doctor_id", "full_name").distinct()
    return (pairs.join(doctors, "doctor_id")
            .select("appt1", "appt2", "doctor_id", "full_name", "start1", "end1", "start2", "end2")
            .orderBy("full_name", "start1", "appt1", "appt2"))


# Check SQL (DuckDB, tables registered as views under their names).

OVERLAPPING_APPOINTMENTS_SQL = """
WITH a AS (SELECT DISTINCT appt_id, doctor_id, starts_at, ends_at FROM appointment
           WHERE ends_at IS NOT NULL)
SELECT a1.appt_id AS appt1, a2.appt_id AS appt2, a1.doctor_id, d.full_name,
       a1.starts_at AS start1, a1.ends_at AS end1, a2.starts_at AS start2, a2.ends_at AS end2
FROM a a1 JOIN a a2 ON a1.doctor_id = a2.doctor_id AND a1.appt_id < a2.appt_id
  AND a1.starts_at < a2.ends_at AND a2.starts_at < a1.ends_at
JOIN (SELECT DISTINCT doctor_id, full_name FROM doctor) d ON d.doctor_id = a1.doctor_id
ORDER BY full_name, start1, appt1, appt2
"""
