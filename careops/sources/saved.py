"""Tables saved in versions, so that a change of several tables shows whole or not at all.

A folder of saved tables holds ``data``, where every save writes new files, and
``versions``, one small file for each save that lists the data folders of each
table. Readers use the last version. A save first writes its data and then
puts its version in place by one rename, which fails if another save took the
number: until then nobody sees the new files, and a save that fails removes them.

A table may consist of named parts, such as the months of bills. A save
replaces or adds only the parts it wrote and keeps the files of all others.
A version also holds ``notes``, where a job keeps how far it has come.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from careops.sources.tables import Tables

WHOLE = "all"


class SavedTables:
    """The last version under ``root`` at the time of the call; ``save`` makes the next one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.number, self.parts, self.notes = 0, {}, {}
        versions = self._path("versions")
        fs = versions.getFileSystem(self._conf)
        if fs.exists(versions):
            names = [f.getPath().getName() for f in fs.listStatus(versions)]
            self.number = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)
        if self.number:
            text = spark.read.text(f"{self.root}/versions/{self.number}.json", wholetext=True).first()[0]
            self.parts, self.notes = json.loads(text)

    def _path(self, inside: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{inside}")

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A saved table, or only some of its parts."""
        held = self.parts[name]
        return self.spark.read.parquet(*[f"{self.root}/{held[p]}" for p in (held if parts is None else parts)])

    def over(self, tables: Tables) -> Tables:
        """``tables``, with those saved here in place of their first state."""
        return tables.replace(**{name: self.read(name) for name in self.parts})

    def save(self) -> "Save":
        return Save(self)


class Save:
    """One save, used in a ``with`` block: what is written inside shows when the block ends well."""

    def __init__(self, saved: SavedTables):
        self._saved, self._folder = saved, f"data/{uuid.uuid4().hex}"
        self._parts = {name: dict(parts) for name, parts in saved.parts.items()}
        self.notes = dict(saved.notes)

    def __enter__(self) -> "Save":
        return self

    def write(self, name: str, df: DataFrame) -> None:
        """Replaces a whole table."""
        self._parts[name] = {WHOLE: self._written(name, df)}

    def append(self, name: str, df: DataFrame) -> None:
        """Adds rows as a part of their own; files written before stay."""
        self._parts.setdefault(name, {})[f"{self._saved.number + 1}"] = self._written(name, df)

    def write_parts(self, name: str, df: DataFrame, by: str, parts: Iterable[str]) -> None:
        """Replaces the named parts by the rows of ``df`` whose column ``by`` names them; a part without rows goes."""
        folder, held = self._written(name, df, by), self._parts.setdefault(name, {})
        path = self._saved._path(folder)
        found = {f.getPath().getName() for f in path.getFileSystem(self._saved._conf).listStatus(path)}
        for part in parts:
            held.pop(part, None)
            if f"{by}={part}" in found:
                held[part] = f"{folder}/{by}={part}"

    def _written(self, name: str, df: DataFrame, by: str | None = None) -> str:
        folder = f"{self._folder}/{name}"
        writer = df.write if by is None else df.hint("rebalance", by).write.partitionBy(by)
        writer.parquet(f"{self._saved.root}/{folder}")
        return folder

    def __exit__(self, failed, *_) -> None:
        saved = self._saved
        if failed is None and (self._parts, self.notes) != (saved.parts, saved.notes):
            try:
                self._publish()
            except Exception:
                self._remove()
                raise
            saved.number, saved.parts, saved.notes = saved.number + 1, self._parts, self.notes
        elif failed is not None:
            self._remove()

    def _publish(self) -> None:
        saved, jvm = self._saved, self._saved._jvm
        draft = saved._path(f"{self._folder}/version")
        fs = draft.getFileSystem(saved._conf)
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps([self._parts, self.notes]).encode()))
        out.close()
        target = saved._path(f"versions/{saved.number + 1}.json")
        fs.mkdirs(target.getParent())
        plain = saved.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), saved._conf)
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), plain)

    def _remove(self) -> None:
        """Removes the data folder of this very save, if it came to that."""
        folder = self._saved._path(self._folder)
        folder.getFileSystem(self._saved._conf).delete(folder, True)
