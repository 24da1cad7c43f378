"""Tables that are kept as versions.

New rows always go to new folders.  A version is a small file that names, for each table, the
folders that make it up.  It appears at once and under the next free number, so readers see
whole versions only, a write that fails halfway leaves the latest one in place, and of two
writers one fails.  Any version can be read, and restored, for as long as its folders are kept.

Many small additions would make reads slow.  Folders therefore have a level, and as soon as
a table has ``FANOUT`` folders of one level they are merged into one of the next.  A table
of n additions has at most ``FANOUT`` folders for each of its log(n) levels, and each row is
rewritten once per level.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from .files import create_text, delete_own, names_in, read_text

FANOUT = 8


class VersionConflict(RuntimeError):
    """Another writer added a version first; nothing of this write became visible."""


@dataclass(frozen=True)
class Version:
    number: int = 0
    tables: dict[str, list] = field(default_factory=dict)  # table: [[folder, level], ...]
    notes: dict = field(default_factory=dict)              # what the writer wants to know next time


class VersionedTables:
    """The versions of a set of tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._made: list[str] = []     # folders and files written through this object
        self._pending: list[str] = []  # those of them that no version names yet

    # ------------------------------------------------------------ reading

    def numbers(self) -> list[int]:
        """Numbers of all versions, oldest first."""
        return [int(name[:-5]) for name in names_in(self.spark, f"{self.folder}/_versions")
                if name.endswith(".json") and name[:-5].isdigit()]

    def get(self, number: int) -> Version:
        text = read_text(self.spark, self._file(number))
        return Version(number, **json.loads(text))

    def latest(self) -> Version:
        """The newest version; number 0 and no tables before the first."""
        numbers = self.numbers()
        return self.get(numbers[-1]) if numbers else Version()

    def read(self, name: str, schema: T.StructType, version: Version | None = None) -> DataFrame:
        """A table as of ``version``, by default the latest."""
        folders = [f for f, _ in (version or self.latest()).tables.get(name, [])]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self._rows(name, folders, schema)

    def _rows(self, name: str, folders: list[str], schema: T.StructType, *more: Column) -> DataFrame:
        """The rows in some folders of a table, which Spark takes for partitions by ``piece``."""
        return (self.spark.read.schema(schema).option("basePath", f"{self.folder}/{name}")
                .parquet(*[f"{self.folder}/{f}" for f in folders]).select(*schema.fieldNames(), *more))

    # ------------------------------------------------------------ writing

    def write(self, df: DataFrame, name: str, by: list[str] = ()) -> str:
        """Store rows in a new folder, which no version names yet; returns the folder."""
        folder = f"{name}/piece=p{uuid.uuid4().hex}"
        self._made.append(folder)
        self._pending.append(folder)
        writer = df.write.partitionBy(*by) if by else df.write
        writer.parquet(f"{self.folder}/{folder}")
        return folder

    def commit(self, base: Version, tables: dict[str, list], notes: dict) -> Version:
        """Make ``tables`` the version after ``base``; tables not named stay as they are."""
        new = Version(base.number + 1, {**base.tables, **tables}, notes)
        text = json.dumps({"tables": new.tables, "notes": new.notes})
        if not create_text(self.spark, self._file(new.number), text):
            raise VersionConflict(f"version {new.number} of {self.folder} exists already")
        self._made.append(self._file(new.number)[len(self.folder) + 1:])
        self._pending.clear()
        return new

    def discard(self) -> None:
        """Delete what was written for a version that will not come."""
        for folder in self._pending:
            delete_own(self.spark, f"{self.folder}/{folder}")
        self._pending.clear()

    def extended(self, base: Version, name: str, df: DataFrame, by: list[str] = (), parts: list | None = None
                 ) -> list:
        """The folders of a table of ``base``, or ``parts``, with the rows of ``df`` added, merged
        where there are many; for ``commit``."""
        parts = [*(base.tables.get(name, []) if parts is None else parts), [self.write(df, name, by), 0]]
        level = 0
        while len(same := [f for f, at in parts if at == level]) >= FANOUT:
            merged = self.write(self._rows(name, same, df.schema).hint("rebalance", *by), name, by)
            parts = [p for p in parts if p[1] != level] + [[merged, level + 1]]
            level += 1
        return parts

    def without(self, base: Version, name: str, schema: T.StructType, gone: DataFrame, key: str,
                by: list[str] = ()) -> list:
        """The folders of a table of ``base`` without the rows whose ``key`` is in ``gone``; for
        ``commit``.  Only folders that have such rows are written again."""
        parts = base.tables.get(name, [])
        if not parts:
            return parts
        piece = F.regexp_extract("_metadata.file_path", "/piece=([^/]+)", 1).alias("piece")
        rows = self._rows(name, [f for f, _ in parts], schema, piece)
        gone = gone.select(key).distinct()
        hit = {r.piece for r in rows.join(gone, key, "left_semi").select("piece").distinct().collect()}
        touched = [p for p in parts if p[0].rsplit("=", 1)[1] in hit]
        if not touched:
            return parts
        left = self._rows(name, [f for f, _ in touched], schema).join(gone, key, "left_anti")
        rewritten = self.write(left.hint("rebalance", *by), name, by)
        return [p for p in parts if p not in touched] + [[rewritten, max(level for _, level in touched)]]

    def restore(self, number: int) -> Version:
        """Make the tables what they were in version ``number``, as a new version."""
        old = self.get(number)
        latest = self.latest()
        gone = {name: [] for name in latest.tables}
        return self.commit(latest, {**gone, **old.tables}, old.notes)

    def remove_old(self, keep: int) -> list[str]:
        """Remove all but the ``keep`` latest versions, and the folders that only they use.

        Only what was written through this object is deleted.  What earlier runs left is
        returned, as paths below the folder, for whoever looks after the storage.
        """
        numbers = self.numbers()
        old, kept = numbers[:-keep], numbers[-keep:]
        used = {f for n in kept for parts in self.get(n).tables.values() for f, _ in parts}
        unused = {f for n in old for parts in self.get(n).tables.values() for f, _ in parts} - used
        unused |= {self._file(n)[len(self.folder) + 1:] for n in old}
        for path in unused & set(self._made):
            delete_own(self.spark, f"{self.folder}/{path}")
        return sorted(unused - set(self._made))

    def _file(self, number: int) -> str:
        return f"{self.folder}/_versions/{number:09}.json"
