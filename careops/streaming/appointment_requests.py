"""Streaming admission of appointment requests.

The request log is read as a file stream. Each micro-batch is admitted with
the strict booking rules against the stored visits plus every visit accepted
by earlier micro-batches, numbered after the largest appointment id seen so
far, and written to three tables under one output folder, each partitioned
by micro-batch id:

* ``results/``  - one row per booking request: seq, ids, times and error;
* ``accepted/`` - the new visits with their appt_id (appointment columns);
* ``audit/``    - one audit row per new visit.

Progress is kept in the stream's checkpoint. A micro-batch that was running
when the job stopped is replayed with the same id after a restart and
overwrites its own partitions, and later micro-batches only read accepted
visits of smaller ids, so no request is lost or repeated and visits accepted
before a stop keep blocking later requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators import audit
from careops.operators.admission import OUTPUT, admit_requests
from careops.operators.common import DEFAULT_NOW
from careops.operators.ids import number_rows
from careops.operators.requests import appointment_requests
from careops.schema import spec
from careops.session import new_run_dir
from careops.sources.tables import Tables, _exists

APPOINTMENT_COLUMNS = spec("appointment").column_names


def _earlier(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")
    return spark.createDataFrame([], schema)


def _writer(tables: Tables, out: str, policy: str, now: str, stored_max: int | None = None):
    spark = tables.spark
    if stored_max is None:
        stored_max = _stored_max(tables)
    appt_schema = "seq bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in spec("appointment").struct.fields)

    def process(batch: DataFrame, batch_id: int) -> None:
        req = appointment_requests(batch)
        earlier = _earlier(spark, f"{out}/accepted", batch_id, appt_schema)
        stored = (tables["appointment"].select(*APPOINTMENT_COLUMNS)
                  .unionByName(earlier.select(*APPOINTMENT_COLUMNS)))
        decided = admit_requests(req, stored.select("doctor_id", "starts_at", "ends_at"),
                                 tables["patient"].select("patient_id"),
                                 tables["doctor"].select("doctor_id"), policy, now)
        base = earlier.agg(F.greatest(F.max("appt_id"), F.lit(stored_max)).cast("bigint").alias("_m"))
        ok = decided.where(F.col("error").isNull()).join(req.select("seq", "reason"), "seq")
        accepted = (number_rows(ok, base, "appt_id")
                    .select("seq", "appt_id", "patient_id", "doctor_id", "starts_at", "ends_at",
                            F.lit("scheduled").alias("status"), "reason"))
        decided.select(*OUTPUT).write.mode("overwrite").parquet(f"{out}/results/batch_id={batch_id}")
        accepted.write.mode("overwrite").parquet(f"{out}/accepted/batch_id={batch_id}")
        acc = spark.read.parquet(f"{out}/accepted/batch_id={batch_id}")
        audit.audit_appointment_insert(audit.feed(acc, "INSERT", "after", APPOINTMENT_COLUMNS),
                                       now).write.mode("overwrite").parquet(
            f"{out}/audit/batch_id={batch_id}")

    return process


def _stored_max(tables: Tables) -> int:
    """Largest stored appt_id (or the table's floor), read once when the stream starts."""
    row = tables["appointment"].agg(F.max("appt_id").alias("m")).first()
    return row["m"] if row["m"] is not None else spec("appointment").id_floor


def run(tables: Tables, source: str, out: str, checkpoint: str, policy: str = "strict",
        now: str = DEFAULT_NOW, max_files_per_trigger: int | None = None,
        available_now: bool = True, fmt: str = "parquet", schema=None):
    """Start (or resume) the stream of ``source`` into ``out``; returns the query.

    ``schema`` is the request log's schema (default: that of the tables'
    ``form_request``). With ``available_now`` the query processes what is
    there and stops; the caller waits with ``awaitTermination()``.
    """
    spark = tables.spark
    schema = schema if schema is not None else tables.raw("form_request").schema
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.load(source).writeStream
              .foreachBatch(_writer(tables, out, policy, now))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def results(spark: SparkSession, out: str) -> DataFrame:
    """Decisions written so far: one row per request."""
    return spark.read.parquet(f"{out}/results").select(*OUTPUT)


def appointments_after(tables: Tables, out: str) -> DataFrame:
    """The appointment table with the visits accepted by the stream appended."""
    acc = tables.spark.read.parquet(f"{out}/accepted").select(*APPOINTMENT_COLUMNS)
    return tables["appointment"].unionByName(acc)


def stream_appointment_requests(spark: SparkSession, path: str, policy: str = "strict",
                                now: str = DEFAULT_NOW) -> DataFrame:
    """Stream the request log of a folder through strict admission and return the decisions.

    Output folders and the stream checkpoint go to a fresh folder under the
    session's checkpoint location.
    """
    run_dir = new_run_dir(spark, "appointment_requests")
    tables = Tables.at(spark, path)
    # A file stream needs a directory or a pattern; the pattern matches the one file.
    source = f"{path.rstrip('/')}/form_request.parque[t]"
    q = run(tables, source, f"{run_dir}/out", f"{run_dir}/checkpoint", policy, now)
    q.awaitTermination()
    return results(spark, f"{run_dir}/out")
