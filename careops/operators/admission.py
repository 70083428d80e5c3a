"""Ordered admission of appointment requests under the three booking policies.

A booking trigger looks at one request at a time and only sees the visits
stored before it, including requests accepted earlier in the same batch. To
reproduce that outcome for a whole batch without a row-by-row loop:

1. Requests failing a rule other than overlap never block anyone, so only
   *candidates* (passing every other rule) take part in ordering.
2. Candidates overlapping a stored visit are rejected by a bucketed interval
   semi-join (``intervals.overlap_join``).
3. Of the remaining candidates for one doctor and the same times only the first
   counts, so a slot that thousands ask for is one row from here on.
4. Time is cut into days, and each doctor's day is decided by itself in ``seq``
   order. A request that runs past its day stays open, and so does every later
   request that depends on it. Open requests are decided the same way in blocks
   16 times as long, and so on; few requests get that far, and a doctor's
   calendar is never gathered in one task unless its requests hang together.
5. Every other request gets its first error in the policy's order, checking
   overlaps against stored visits and against accepted requests with a
   smaller ``seq``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careops.operators.common import DEFAULT_NOW, ts_lit
from careops.operators.intervals import ALL_TIME, BUCKET_MINUTES, STEP, bucket_of, overlap_join
from careops.operators.requests import appointment_requests
from careops.session import materialize
from careops.sources.tables import Tables

DAY_MINUTES = 24 * 60

TIMES_REQUIRED = "Start time and end time are required"
END_AFTER_START = "End time must be after the start time"
DOCTOR_BUSY = "This doctor already has an appointment during the selected time range"
OVERLAPPING = "Overlapping appointment for this doctor"
MISSING_START = "Missing start time"
BAD_TIME_ORDER = "chk_appt_time"
IN_THE_PAST = "Cannot schedule appointment in the past"
UNKNOWN_PATIENT = "Unknown patient"
UNKNOWN_DOCTOR = "Unknown doctor"
REASON_TOO_LONG = "too_long:reason"

POLICIES = ("strict", "open_ended", "future_only")
OUTPUT = ["seq", "patient_id", "doctor_id", "starts_at", "ends_at", "error"]


def _with_flag(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    marked = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(marked, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _seq_flag(df: DataFrame, hits: DataFrame, flag: str) -> DataFrame:
    return (df.join(hits.select("seq").distinct().withColumn(flag, F.lit(True)), "seq", "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _row_errors(req: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """Adds ``_other``: the first of the unknown-patient, unknown-doctor and reason-length errors."""
    r = _with_flag(req, patients, "patient_id", "_p")
    r = _with_flag(r, doctors, "doctor_id", "_d")
    return r.withColumn(
        "_other",
        F.when(~F.col("_p"), UNKNOWN_PATIENT)
        .when(~F.col("_d"), UNKNOWN_DOCTOR)
        .when(F.char_length("reason") > 255, REASON_TOO_LONG))


def _in_seq_order(rows: Column) -> Column:
    """Lists ``kept`` and ``open`` from one block's requests, taken in seq order.

    A request that meets a kept one is refused. One that meets an open one, or
    is ``late`` behind a longer request still undecided, is open itself. All
    others are kept.
    """
    def take(state: Column, row: Column) -> Column:
        kept, still_open = state["kept"], state["open"]

        def meets(held: Column) -> Column:
            return F.exists(held, lambda h: (h["starts_at"] < row["ends_at"]) & (row["starts_at"] < h["ends_at"]))

        return (F.when(meets(kept), state)
                .when(row["late"] | meets(still_open),
                      F.struct(kept.alias("kept"), F.concat(still_open, F.array(row)).alias("open")))
                .otherwise(F.struct(F.concat(kept, F.array(row)).alias("kept"), still_open.alias("open"))))

    nothing = F.slice(rows, 1, 0)
    return F.aggregate(F.array_sort(rows), F.struct(nothing.alias("kept"), nothing.alias("open")), take)


def ordered_fold(cands: DataFrame, width_minutes: int = BUCKET_MINUTES, block_minutes: int = DAY_MINUTES) -> DataFrame:
    """The seq of every candidate kept when candidates are taken one by one in seq order,
    each kept only if it overlaps no candidate kept before it.

    ``cands`` holds seq, doctor_id, starts_at, ends_at with non-NULL times and
    ends_at >= starts_at. Of requests for the same times only the first can be
    kept; requests of no length do not meet each other, so all of them share
    the first one's fate.
    """
    times = ["doctor_id", "starts_at", "ends_at"]
    left = materialize(cands.groupBy(*times).agg(F.min("seq").cast("bigint").alias("seq")))
    chosen, block_width, more = [], block_minutes, True
    while more:
        block, fits = F.lit(0).cast("bigint"), F.lit(True)
        if block_width <= ALL_TIME:
            block = bucket_of(F.col("starts_at"), block_width)
            last_moment = F.greatest("starts_at", F.col("ends_at") - F.expr("INTERVAL '0.000001' SECOND"))
            fits = block == bucket_of(last_moment, block_width)
        near, far = left.where(fits), left.where(~fits)
        more = not far.isEmpty()
        near = (_seq_flag(near, _hits_earlier(near, far, width_minutes), "late") if more
                else near.withColumn("late", F.lit(False)))
        decided = (near.groupBy("doctor_id", block.alias("block"))
                   .agg(F.collect_list(F.struct("seq", "starts_at", "ends_at", "late")).alias("rows"))
                   .select("doctor_id", _in_seq_order(F.col("rows")).alias("state")))
        if more:
            decided = materialize(decided)
        kept, still_open = (decided.select("doctor_id", F.explode(f"state.{part}").alias("r"))
                            .select("doctor_id", "r.starts_at", "r.ends_at", "r.seq") for part in ("kept", "open"))
        chosen.append(kept)
        if more:
            far = far.join(_hits_earlier(far, kept, width_minutes), "seq", "left_anti")
            left = materialize(still_open.unionByName(far))
            more = not left.isEmpty()
        block_width *= STEP
    first = reduce(DataFrame.unionByName, chosen)
    no_length = F.col("starts_at") == F.col("ends_at")
    same = (cands.where(no_length).join(first.where(no_length).withColumnRenamed("seq", "first"), times)
            .where(F.col("seq") != F.col("first")))
    return first.select("seq").union(same.select(F.col("seq").cast("bigint")))


def _closed(df: DataFrame) -> DataFrame:
    return df.where(F.col("starts_at").isNotNull() & F.col("ends_at").isNotNull())


def _stored(stored: DataFrame) -> DataFrame:
    return stored.select("doctor_id", F.col("starts_at").alias("s_start"),
                         F.col("ends_at").alias("s_end")).distinct()


def _in_range(stored_closed: DataFrame, req: DataFrame) -> DataFrame:
    """Stored intervals that can meet a request at all.

    Only a stored visit ending after the earliest request time and starting
    before the latest one can overlap; the two bounds (one small row) become
    literals, so the filter reaches the Parquet scan and skips row groups of
    past visits.
    """
    b = req.agg(F.min(F.least("starts_at", "ends_at")).alias("lo"),
                F.max(F.greatest("starts_at", "ends_at")).alias("hi")).first()
    if b is None or b["lo"] is None:
        return stored_closed.where(F.lit(False))
    lo, hi = ts_lit(b["lo"]), ts_lit(b["hi"])
    s_, e_ = F.col("s_start"), F.col("s_end")
    return stored_closed.where(((s_ > lo) | (e_ > lo)) & ((s_ < hi) | (e_ < hi)))


def _hits_stored(req: DataFrame, stored_closed: DataFrame, width: int) -> DataFrame:
    r = _closed(req).select("seq", "doctor_id", "starts_at", "ends_at")
    return overlap_join(r, _in_range(stored_closed, r), "doctor_id", "starts_at", "ends_at", "s_start", "s_end",
                        how="left_semi", width_minutes=width).select("seq")


def _hits_earlier(req: DataFrame, others: DataFrame, width: int) -> DataFrame:
    """The seq of requests that overlap one of ``others`` with a smaller seq."""
    r = _closed(req).select("seq", "doctor_id", "starts_at", "ends_at")
    a = _closed(others).select(F.col("seq").alias("a_seq"), "doctor_id",
                                 F.col("starts_at").alias("a_start"),
                                 F.col("ends_at").alias("a_end"))
    return overlap_join(r, a, "doctor_id", "starts_at", "ends_at", "a_start", "a_end",
                        how="left_semi", extra=F.col("a_seq") < F.col("seq"),
                        width_minutes=width).select("seq")


def admit_requests(req: DataFrame, stored: DataFrame, patients: DataFrame, doctors: DataFrame,
                   policy: str = "strict", now: str = DEFAULT_NOW,
                   width_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Decide parsed appointment requests against stored visits under one policy.

    ``req``: seq, patient_id, doctor_id, starts_at, ends_at, reason.
    ``stored``: appointment rows (doctor_id, starts_at, ends_at at least).
    ``patients`` / ``doctors``: frames holding the known ids.
    Returns one row per request with ``error`` NULL when accepted.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    req = _row_errors(req, patients, doctors)
    if policy == "strict":
        return _admit_strict(req, stored, width_minutes).select(*OUTPUT)
    if policy == "open_ended":
        return _admit_open(req, stored, width_minutes).select(*OUTPUT)
    past = F.coalesce(F.col("starts_at") < ts_lit(now), F.lit(False))
    late = req.where(past).withColumn("error", F.lit(IN_THE_PAST))
    rest = _admit_open(req.where(~past), stored, width_minutes)
    return late.select(*OUTPUT).unionByName(rest.select(*OUTPUT))


def _admit_strict(req: DataFrame, stored: DataFrame, width: int) -> DataFrame:
    time_err = (F.when(F.col("starts_at").isNull() | F.col("ends_at").isNull(), TIMES_REQUIRED)
                .when(F.col("ends_at") <= F.col("starts_at"), END_AFTER_START))
    req = req.withColumn("_time", time_err)
    valid = req.where(F.col("_time").isNull())
    s = _stored(stored).where(F.col("s_end").isNotNull())
    req = materialize(_seq_flag(req, _hits_stored(valid, s, width), "_stored"))
    cands = (req.where(F.col("_time").isNull() & ~F.col("_stored") & F.col("_other").isNull())
             .select("seq", "doctor_id", "starts_at", "ends_at"))
    accepted = materialize(cands.join(ordered_fold(cands, width), "seq", "left_semi"))
    req = _seq_flag(req, accepted, "_ok")
    rest = req.where(F.col("_time").isNull() & ~F.col("_stored") & ~F.col("_ok"))
    req = _seq_flag(req, _hits_earlier(rest, accepted, width), "_acc")
    return req.withColumn("error", F.coalesce(
        F.col("_time"), F.when(F.col("_stored") | F.col("_acc"), DOCTOR_BUSY), F.col("_other")))


def _admit_open(req: DataFrame, stored: DataFrame, width: int) -> DataFrame:
    s = _stored(stored)
    open_docs = s.where(F.col("s_end").isNull()).select("doctor_id")
    req = _with_flag(req, open_docs, "doctor_id", "_s_open")
    req = _with_flag(req, s.select("doctor_id"), "doctor_id", "_s_any")
    req = _seq_flag(req, _hits_stored(req, s.where(F.col("s_end").isNotNull()), width), "_s_hit")
    req = req.withColumn("_stored", F.col("_s_open") | (F.col("ends_at").isNull() & F.col("_s_any"))
                         | F.col("_s_hit"))
    row_err = (F.when(F.col("starts_at").isNull(), MISSING_START)
               .when(F.col("ends_at") < F.col("starts_at"), BAD_TIME_ORDER))
    req = materialize(req.withColumn("_row", F.coalesce(row_err, F.col("_other"))))
    cands = (req.where(~F.col("_stored") & F.col("_row").isNull())
             .select("seq", "doctor_id", "starts_at", "ends_at"))
    # The first candidate of a doctor is always accepted; if it is open-ended
    # it blocks every later request of that doctor.
    first = (cands.groupBy("doctor_id")
             .agg(F.min(F.struct("seq", F.col("ends_at").isNull().alias("open"))).alias("_f"))
             .select("doctor_id", F.col("_f.seq").alias("_fseq"), F.col("_f.open").alias("_fopen")))
    c = cands.join(first, "doctor_id")
    open_acc = c.where(F.col("_fopen") & (F.col("seq") == F.col("_fseq"))).select(
        "seq", "doctor_id", "starts_at", "ends_at")
    closed = c.where(~F.col("_fopen") & F.col("ends_at").isNotNull()).select(
        "seq", "doctor_id", "starts_at", "ends_at")
    closed_acc = closed.join(ordered_fold(closed, width), "seq", "left_semi")
    accepted = materialize(open_acc.unionByName(closed_acc))
    open_acc = accepted.join(open_acc.select("seq"), "seq", "left_semi")
    closed_acc = accepted.join(open_acc.select("seq"), "seq", "left_anti")
    req = _seq_flag(req, accepted, "_ok")
    # Conflicts with accepted requests of smaller seq.
    acc_open = open_acc.select("doctor_id", F.col("seq").alias("_open_seq"))
    acc_first = accepted.groupBy("doctor_id").agg(F.min("seq").alias("_min_seq"))
    rest = req.where(~F.col("_stored") & ~F.col("_ok"))
    rest = (rest.join(acc_open, "doctor_id", "left").join(acc_first, "doctor_id", "left"))
    by_open = rest.where(
        (F.col("_open_seq") < F.col("seq"))
        | (F.col("ends_at").isNull() & (F.col("_min_seq") < F.col("seq")))).select("seq")
    by_closed = _hits_earlier(rest.select("seq", "doctor_id", "starts_at", "ends_at"),
                               closed_acc, width)
    req = _seq_flag(req, by_open.unionByName(by_closed), "_acc")
    return req.withColumn("error", F.coalesce(
        F.when(F.col("_stored") | F.col("_acc"), OVERLAPPING), F.col("_row")))


def _decide(tables: Tables, policy: str, now: str, width_minutes: int) -> DataFrame:
    req = appointment_requests(tables.raw("form_request"))
    stored = tables["appointment"].select("doctor_id", "starts_at", "ends_at")
    return admit_requests(req, stored, tables["patient"].select("patient_id"),
                          tables["doctor"].select("doctor_id"), policy, now, width_minutes)


def admit_strict(tables: Tables, width_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Booking requests decided by the strict trigger: both times required, end after
    start, no overlap with a stored visit (closed ones, any status) or an earlier
    accepted request; then known patient and doctor and a reason of at most 255 characters."""
    return _decide(tables, "strict", DEFAULT_NOW, width_minutes)


def admit_open_ended(tables: Tables, width_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Booking requests decided by the open-ended trigger, where a visit without an end
    blocks its doctor's whole calendar and zero-length visits pass."""
    return _decide(tables, "open_ended", DEFAULT_NOW, width_minutes)


def admit_future_only(tables: Tables, now: str = DEFAULT_NOW,
                      width_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Booking requests decided by the future-only trigger: requests starting before
    ``now`` are refused, the rest follow the open-ended rules."""
    return _decide(tables, "future_only", now, width_minutes)
