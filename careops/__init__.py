"""careops: outpatient-practice reporting, data-quality checks and batch changes on Spark.

The package works on the tables of an outpatient practice (patients, doctors,
appointments, rooms, medications, prescriptions, bills and lab tests) and
expresses every report, rule and change as DataFrame operations, so that the
work is planned by Catalyst and spread over the cluster by Spark.

Layout:

* ``careops.schema`` - declared columns, types, keys, defaults and CHECK rules.
* ``careops.sources`` - loading, writing and registering tables (``Tables``).
* ``careops.functions`` - column helpers: case/accent folding, request parsing, audit text.
* ``careops.operators`` - reports, checks, interval logic, admission, ids, changes, audit.
* ``careops.plans`` - runnable jobs of ``(spark, path)`` built from the operators.
* ``careops.streaming`` - streaming admission of appointment requests.
"""

from careops.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
