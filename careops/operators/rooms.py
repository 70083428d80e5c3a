"""Room reports: utilisation, overview, free rooms, room schedules and visits with rooms.

Room links are aggregated per room before the small room table is attached,
so the hot room of a skewed link table becomes one partial-aggregate row per
task rather than one oversized join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.operators.common import DEFAULT_NOW, exact_mean, today_lit, visits
from careops.sources.tables import Tables


def room_utilization(tables: Tables) -> DataFrame:
    """Per room: room links and mean whole minutes of the linked visits that have an end.

    Open-ended visits count but are left out of the mean; an unused room gives 0 and NULL.
    Links and visits are read as sets of distinct rows. Busiest first.
    """
    links = tables["appointment_room"].select("appt_id", "room_id").distinct()
    timed = (tables["appointment"].where(F.col("ends_at").isNotNull())
             .select("appt_id", "starts_at", "ends_at").repartition("appt_id").distinct()
             .select("appt_id", F.timestamp_diff("MINUTE", "starts_at", "ends_at").alias("_m")))
    per_room = (links.join(timed, "appt_id", "left")
                .groupBy("room_id")
                .agg(F.count(F.lit(1)).alias("_links"), F.sum("_m").alias("_min"),
                     F.count("_m").alias("_timed")))
    rooms = tables["clinic_room"].select("room_id", "room_name")
    return (rooms.join(per_room, "room_id", "left")
            .select("room_id", "room_name",
                    F.coalesce("_links", F.lit(0)).cast("bigint").alias("appointments_count"),
                    F.when(F.col("_timed") > 0, exact_mean(F.col("_min"), F.col("_timed"), 4))
                    .alias("avg_duration_min"))
            .orderBy(F.desc("appointments_count"), "room_id"))


def room_overview(tables: Tables) -> DataFrame:
    """Room columns, number of distinct room links, and Free (no link) or In Use; by room_id."""
    per_room = (tables["appointment_room"].distinct()
                .groupBy("room_id").agg(F.count(F.lit(1)).alias("_n")))
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    return (tables["clinic_room"].join(per_room, "room_id", "left")
            .select("room_id", "room_name", "room_type", "notes", n.alias("appointments_count"),
                    F.when(n == 0, "Free").otherwise("In Use").alias("status"))
            .orderBy("room_id"))


def available_rooms(tables: Tables, now: str = DEFAULT_NOW) -> DataFrame:
    """Rooms with no visit of any status starting today."""
    today = today_lit(now)
    lo, hi = today.cast("timestamp_ntz"), F.date_add(today, 1).cast("timestamp_ntz")
    todays = (tables["appointment"].where((F.col("starts_at") >= lo) & (F.col("starts_at") < hi))
              .select("appt_id"))
    busy = tables["appointment_room"].join(todays, "appt_id", "left_semi").select("room_id")
    return (tables["clinic_room"].join(busy, "room_id", "left_anti")
            .select("room_id", "room_name", "room_type", "notes")
            .orderBy("room_id"))


def appointments_with_rooms(tables: Tables, n: int = 20) -> DataFrame:
    """One row per room link with both names and the room; earliest n visits."""
    links = tables["appointment_room"].join(tables["clinic_room"].select("room_id", "room_name"),
                                            "room_id")
    appt = tables["appointment"].join(links, "appt_id")
    return (visits(tables, appt)
            .select("appt_id", "patient_name", "doctor_name", "room_name", "starts_at", "ends_at")
            .distinct()
            .orderBy("starts_at", "appt_id", "room_name", "patient_name", "doctor_name")
            .limit(n))


def room_schedule(tables: Tables, rooms=None) -> DataFrame:
    """Visits per room, newest first; the room name is Unknown when the room is missing.

    ``rooms`` chooses rooms (a list or DataFrame of room_id; all when None).
    """
    links = tables["appointment_room"].select("appt_id", "room_id")
    if rooms is not None:
        keys = (rooms.select("room_id") if isinstance(rooms, DataFrame)
                else tables.spark.createDataFrame([(int(x),) for x in rooms], "room_id bigint"))
        links = links.join(keys, "room_id", "left_semi")
    room_names = tables["clinic_room"].select("room_id", "room_name")
    appt = tables["appointment"].join(links, "appt_id")
    return (visits(tables, appt)
            .join(room_names, "room_id", "left")
            .select("room_id", F.coalesce("room_name", F.lit("Unknown")).alias("room_name"),
                    "appt_id", "patient_name", "doctor_name", "starts_at", "ends_at", "status")
            .distinct()
            .orderBy("room_id", F.desc("starts_at"), "appt_id"))


# Check SQL (DuckDB, tables registered as views under their names).

ROOM_UTILIZATION_SQL = """
WITH l AS (SELECT DISTINCT appt_id, room_id FROM appointment_room),
     a AS (SELECT DISTINCT appt_id, starts_at, ends_at FROM appointment WHERE ends_at IS NOT NULL),
     j AS (SELECT l.room_id,
                  CAST(trunc((epoch_us(a.ends_at) - epoch_us(a.starts_at)) / 60000000.0) AS BIGINT) AS m
           FROM l LEFT JOIN a ON a.appt_id = l.appt_id),
     g AS (SELECT room_id, count(*) AS n, sum(m) AS s, count(m) AS c FROM j GROUP BY room_id)
SELECT r.room_id, r.room_name, CAST(coalesce(g.n, 0) AS BIGINT) AS appointments_count,
       CASE WHEN g.c > 0 THEN CAST(CAST(sign(g.s) * ((abs(g.s) * 20000 + g.c) // (2 * g.c)) AS DECIMAL(30,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(24,4)) END AS avg_duration_min
FROM clinic_room r LEFT JOIN g ON g.room_id = r.room_id
ORDER BY appointments_count DESC, room_id
"""

ROOM_OVERVIEW_SQL = """
WITH g AS (SELECT room_id, count(*) AS n FROM (SELECT DISTINCT * FROM appointment_room) l GROUP BY room_id)
SELECT r.room_id, r.room_name, r.room_type, r.notes, CAST(coalesce(g.n, 0) AS BIGINT) AS appointments_count,
       CASE WHEN coalesce(g.n, 0) = 0 THEN 'Free' ELSE 'In Use' END AS status
FROM clinic_room r LEFT JOIN g ON g.room_id = r.room_id
ORDER BY room_id
"""

AVAILABLE_ROOMS_SQL = """
SELECT room_id, room_name, room_type, notes FROM clinic_room
WHERE room_id NOT IN (
  SELECT ar.room_id FROM appointment_room ar JOIN appointment a ON a.appt_id = ar.appt_id
  WHERE a.starts_at >= TIMESTAMP '2026-06-15 00:00:00' AND a.starts_at < TIMESTAMP '2026-06-16 00:00:00')
ORDER BY room_id
"""

_ROOM_VISITS = """
WITH v AS (
  SELECT a.*, p.full_name AS patient_name, d.full_name AS doctor_name
  FROM appointment a
  JOIN (SELECT DISTINCT patient_id, full_name FROM patient) p ON p.patient_id = a.patient_id
  JOIN (SELECT DISTINCT doctor_id, full_name FROM doctor) d ON d.doctor_id = a.doctor_id)
"""

ROOM_SCHEDULE_SQL = _ROOM_VISITS + """
SELECT DISTINCT ar.room_id, coalesce(r.room_name, 'Unknown') AS room_name, v.appt_id, v.patient_name,
       v.doctor_name, v.starts_at, v.ends_at, v.status
FROM v JOIN appointment_room ar ON ar.appt_id = v.appt_id
LEFT JOIN clinic_room r ON r.room_id = ar.room_id
"""

APPOINTMENTS_WITH_ROOMS_SQL = _ROOM_VISITS + """
SELECT DISTINCT v.appt_id, v.patient_name, v.doctor_name, r.room_name, v.starts_at, v.ends_at
FROM v JOIN appointment_room ar ON ar.appt_id = v.appt_id JOIN clinic_room r ON r.room_id = ar.room_id
ORDER BY starts_at, appt_id, room_name, patient_name, doctor_name LIMIT 20
"""
