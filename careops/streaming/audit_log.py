"""The numbered audit log, kept up to date while change requests arrive.

The request log is read as a file stream. Each batch is applied to the tables
as earlier batches left them, and the changed tables, the new audit rows and
the number of the batch are saved in one version. If the job stops between
that and the stream's own note of its progress, the batch comes again after
the restart, is recognised by its number and left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careops.operators.common import DEFAULT_NOW
from careops.plans.request_log import apply_log
from careops.session import materialize, new_run_dir
from careops.sources.saved import SavedTables
from careops.sources.tables import Tables


def run(tables: Tables, source: str, into: str, checkpoint: str, now: str = DEFAULT_NOW, files_per_batch: int | None = None):
    """Starts or resumes the stream of request files in ``source``; returns the query.

    Saved tables and the audit log go to ``into``. The query applies what is
    there and stops; the caller waits with ``awaitTermination()``.
    """
    spark = tables.spark

    def apply(batch: DataFrame, number: int) -> None:
        apply_log(SavedTables(spark, into), tables, materialize(batch), now, number)

    reader = spark.readStream.schema(tables.raw("form_request").schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_audit_log(spark: SparkSession, path: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Streams the request log of a folder and returns the audit log; everything goes to a new folder under the checkpoint folder."""
    folder = new_run_dir(spark, "audit_log")
    # A file stream needs a directory or a pattern; the pattern matches the one file.
    run(Tables.at(spark, path), f"{path.rstrip('/')}/form_request.parque[t]", f"{folder}/saved", f"{folder}/checkpoint", now).awaitTermination()
    return SavedTables(spark, f"{folder}/saved").read("audit_log")
