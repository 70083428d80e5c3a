"""Reading, writing and registering the practice tables.

``Tables`` is an immutable name-to-DataFrame mapping. Tables are read lazily
with their declared schema (never inferred), so Catalyst prunes columns and
pushes filters into the Parquet scan. Optional tables that a folder does not
hold (for example ``insurance_plan`` or ``lab_test_result``) come back empty
with their declared schema, so reports that read them still run.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.schema import SPECS, spec


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Where a table lives in a folder: ``<name>.parquet`` for Parquet, ``<name>`` otherwise."""
    folder = folder.rstrip("/")
    return f"{folder}/{name}.parquet" if fmt == "parquet" else f"{folder}/{name}"


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Cast the stored columns to the declared types, in declared order."""
    s = spec(name)
    present = set(df.columns)
    cols = []
    for c in s.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """The rows hash-partitioned on ``keys`` over all of the session's shuffle partitions.

    As their number is given, adaptive execution does not merge them into few
    large ones, whose distinct rows would fill a task's memory. Sides dealt on
    the same key join without another shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


class Tables(Mapping):
    """Immutable mapping of table name to DataFrame.

    Built from a folder (``Tables.at``) or from DataFrames (``Tables.of``).
    ``replace`` returns a new mapping with some tables swapped, which is how
    batch changes hand back the tables they produce.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 path: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self._frames = dict(frames or {})
        self._path = path
        self._fmt = fmt
        self._placeholders: set[str] = set()
        # Largest ids ever given, where those rows may be gone again.
        self.given: dict[str, int] = {}
        # Names swapped in by ``replace`` (the tables a change produced).
        self.replaced: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, path: str, fmt: str = "parquet") -> "Tables":
        return cls(spark, path=path.rstrip("/"), fmt=fmt)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames)

    def _file(self, name: str) -> str:
        return table_path(self._path, name, self._fmt)

    def _load(self, name: str) -> DataFrame:
        if self._path is not None:
            p = self._file(name)
            if _exists(self.spark, p):
                return self.spark.read.format(self._fmt).load(p)
        if name in SPECS:
            self._placeholders.add(name)
            return self.spark.createDataFrame([], spec(name).struct)
        raise KeyError(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self._load(name)
            self._frames[name] = _conform(df, name) if name in SPECS else df
        return self._frames[name]

    def raw(self, name: str) -> DataFrame:
        """A table as stored in the folder, not conformed (request logs, foreign tables)."""
        if name in self._frames:
            return self._frames[name]
        df = self._load(name)
        self._frames[name] = df
        return df

    def has(self, name: str) -> bool:
        """True when the table holds stored or supplied data (not an empty stand-in)."""
        if name in self._placeholders:
            return False
        if name in self._frames:
            return True
        return self._path is not None and _exists(self.spark, self._file(name))

    def distinct(self, name: str, key: str | list[str] | None = None) -> DataFrame:
        """The table as a set of distinct rows.

        With ``key``, rows are first hash-partitioned on it, so the duplicate
        removal and a following join or aggregate on that key share one shuffle.
        Use it only for keys without hot values (ids that repeat a handful of
        times at most): every row of one key lands in one task.
        """
        df = self[name]
        if key is not None:
            keys = [key] if isinstance(key, str) else list(key)
            df = dealt(df, *keys)
        return df.distinct()

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        out = Tables(self.spark, merged, self._path, self._fmt)
        out._placeholders = self._placeholders - set(frames)
        out.given = self.given
        out.replaced = set(frames)
        return out

    def __iter__(self) -> Iterator[str]:
        names = set(self._frames)
        names.update(SPECS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(set(self._frames) | set(SPECS))


def load_tables(spark: SparkSession, path: str, format: str = "parquet") -> Tables:
    """Tables of one folder, read lazily with their declared columns and types."""
    return Tables.at(spark, path, format)


def write_tables(tables: Tables, path: str, names: list[str] | None = None,
                 mode: str = "errorifexists", audit_mode: str = "append",
                 format: str = "parquet") -> None:
    """Persist tables to a new folder, one directory per table, readable by ``load_tables``.

    ``audit_log`` is appended to, never overwritten; the other tables are
    written whole. Never point ``path`` at the folder the tables are read from.
    """
    for name in names or [n for n in SPECS if tables.has(n)]:
        df = tables[name]
        m = audit_mode if name == "audit_log" else mode
        df.write.mode(m).format(format).save(table_path(path, name, format))


def register_views(tables: Tables, names: list[str] | None = None) -> list[str]:
    """Register the tables and the seven summary views as temporary views for SQL."""
    from careops.operators import billing, medications, rooms, visits

    views = {
        "vw_billing_per_patient": billing.billing_per_patient,
        "vw_billing_per_doctor": billing.billing_per_doctor,
        "vw_avg_duration_per_doctor": visits.avg_duration_per_doctor,
        "vw_prescriptions_per_medication": medications.prescriptions_per_medication,
        "vw_patients_per_plan": billing.patients_per_plan,
        "vw_lab_tests_by_status": visits.lab_tests_by_status,
        "vw_room_utilization": rooms.room_utilization,
    }
    done = []
    for name in names or list(SPECS):
        if tables.has(name):
            tables[name].createOrReplaceTempView(name)
            done.append(name)
    for view, fn in views.items():
        fn(tables).createOrReplaceTempView(view)
        done.append(view)
    return done
