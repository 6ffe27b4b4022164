"""Published tables, made visible together by one commit row.

A job first stages what it publishes: new folders that no reader looks at. Then it
appends one small row that names the current folders of *all* tables and the marks
that belong to them. A reader starts from the latest such row, so it never finds new silver beside
an old fact, and a job that stops midway has changed nothing. Going back to an earlier
state is one more row, with the earlier row's content.

A table can also grow or change by a delta: a folder with new rows only or, if the table has
a key, with new and replaced rows and those taken out. Deltas are merged when the table is
read; once there are more than a few, they are written into one new folder. One job at a
time may publish below a root.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.operators.dedup import latest_per_key
from lakeloom.operators.joins import broadcast_if_bounded, is_bounded

COMMIT = (
    "position long, run_ts timestamp, folders map<string, array<string>>, "
    "schemas map<string, string>, marks map<string, timestamp>"
)
#: Column of a delta that is true for a row taken out of the table.
REMOVED = "_removed"
#: Deltas a table may have before they are merged into one folder.
MOST_DELTAS = 8


@dataclass(frozen=True)
class Layout:
    """Key columns of a table that takes deltas, and the date column whose month partitions its files."""

    keys: tuple[str, ...] = ()
    month_of: str | None = None


@dataclass(frozen=True)
class Staged:
    """Rows written for a table but not yet visible."""

    name: str
    folder: str
    rows: DataFrame


@dataclass(frozen=True)
class Commit:
    """What is published: each table's folders (a whole one, then deltas) and the marks."""

    position: int = 0
    run_ts: datetime | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    marks: dict[str, datetime] = field(default_factory=dict)


def _utc(value: datetime | None) -> datetime | None:
    """A collected instant (naive, in the process's zone) as an aware one."""
    return None if value is None else value.astimezone(timezone.utc)


def newest_rows(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """The rows of all ``parts``, without those whose key a later part holds too.

    Only the keys are grouped. The rows stay where they are, unless too many were replaced to tell every task.
    """
    rows = reduce(DataFrame.unionByName, [part.withColumn("_part", F.lit(i)) for i, part in enumerate(parts)])
    last = rows.where("_part > 0").groupBy(*keys).agg(F.max("_part").alias("_last"))
    if is_bounded(last):
        last = F.broadcast(last)
    else:  # most of these keys are new ones, which replace nothing
        ends = rows.groupBy(*keys).agg(F.max("_part").alias("_last"), F.min("_part").alias("_first"))
        last = broadcast_if_bounded(ends.where("_first < _last").drop("_first"))
    return rows.join(last, keys, "left").where("_last is null or _part = _last").drop("_part", "_last")


class Warehouse:
    """The published tables below ``root``. ``layouts`` names the tables that take deltas or are kept by month."""

    def __init__(self, spark: SparkSession, root: str, layouts: dict[str, Layout] | None = None):
        self.spark, self.root, self.layouts = spark, root.rstrip("/"), layouts or {}

    def _layout(self, name: str) -> Layout:
        return self.layouts.get(name, Layout())

    def commits(self) -> list[Commit]:
        """All commits, oldest first: one small row for each run."""
        try:
            rows = self.spark.read.schema(COMMIT).parquet(f"{self.root}/_commits").orderBy("position").collect()
        except AnalysisException:  # nothing was published yet
            return []
        return [
            Commit(r["position"], _utc(r["run_ts"]), r["folders"], r["schemas"], {k: _utc(v) for k, v in r["marks"].items()})
            for r in rows
        ]

    def current(self) -> Commit:
        """The latest commit; an empty one before the first."""
        return (self.commits() or [Commit()])[-1]

    def stage(self, name: str, rows: DataFrame, few_months: bool = False) -> Staged:
        """Write rows for the table ``name``; readers see them once they are committed.

        Rows of ``few_months`` are written by the tasks that hold them, without a shuffle, in a file for each month.
        """
        folder = f"{name}/{uuid.uuid4().hex[:12]}"
        month_of = self._layout(name).month_of
        if month_of:
            # A task writes a contiguous slice of a few months, and a large month is spread over several tasks.
            rows = rows.drop("order_month").withColumn("order_month", F.trunc(month_of, "month"))
            by_month = rows if few_months else rows.repartitionByRange("order_month", *self._layout(name).keys)
            by_month.write.option("compression", "zstd").partitionBy("order_month").parquet(f"{self.root}/{folder}")
        else:
            rows.write.option("compression", "zstd").parquet(f"{self.root}/{folder}")
        return Staged(name, folder, self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}"))

    def commit(
        self,
        run_ts: datetime,
        tables: list[Staged] | None = None,
        deltas: list[Staged] | None = None,
        marks: dict[str, datetime] | None = None,
    ) -> Commit:
        """Make staged rows visible, all at once: ``tables`` replace theirs, ``deltas`` add to them or change them
        by key (and begin those that don't exist yet). Other tables and marks stay."""
        now = self.current()
        folders, schemas = dict(now.folders), dict(now.schemas)
        begun = [staged for staged in deltas or [] if staged.name not in folders]
        for staged in [*(tables or []), *begun]:
            folders[staged.name] = [staged.folder]
            schemas[staged.name] = staged.rows.drop(REMOVED).schema.json()
        for staged in deltas or []:
            if staged not in begun:
                folders[staged.name] = [*folders[staged.name], staged.folder]
        after = replace(now, run_ts=run_ts, folders=folders, schemas=schemas, marks=now.marks | (marks or {}))
        for name, parts in folders.items():
            if len(parts) > MOST_DELTAS:
                folders[name] = [self.stage(name, self.read(name, after)).folder]
        return self._append(after, now.position + 1)

    def _append(self, commit: Commit, position: int) -> Commit:
        commit = replace(commit, position=position)
        row = (commit.position, commit.run_ts, commit.folders, commit.schemas, commit.marks)
        self.spark.createDataFrame([row], COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return commit

    def return_to(self, run_ts: datetime) -> Commit:
        """Put all tables and marks back, together, to how the run at ``run_ts`` left them."""
        commits = self.commits()
        wanted = [c for c in commits if c.run_ts == run_ts]
        if not wanted:
            raise ValueError(f"no run at {run_ts} has published below {self.root}")
        same = replace(wanted[-1], position=commits[-1].position) == commits[-1]
        return commits[-1] if same else self._append(wanted[-1], commits[-1].position + 1)

    def schema(self, name: str, commit: Commit) -> StructType | None:
        """Columns of the table as ``commit`` left it; None before it was first published."""
        return StructType.fromJson(json.loads(commit.schemas[name])) if name in commit.schemas else None

    def read(self, name: str, commit: Commit | None = None, columns: list[str] | None = None) -> DataFrame | None:
        """The table as ``commit`` (the latest by default) left it; None before it was first published.

        With ``columns`` only these and the key are read. They are about as small as the keys, so
        deltas are then merged by moving them; whole rows are left in place.
        """
        commit = commit or self.current()
        if name not in commit.folders:
            return None
        schema = self.schema(name, commit)
        keys = list(self._layout(name).keys)
        if columns is not None:
            schema = StructType([f for f in schema.fields if f.name in {*keys, *columns}])
        with_removed = StructType([*schema.fields]).add(REMOVED, "boolean")
        whole, *deltas = [
            self.spark.read.schema(with_removed if keys else schema).parquet(f"{self.root}/{folder}") for folder in commit.folders[name]
        ]
        if not keys:
            return reduce(DataFrame.unionByName, deltas, whole)
        if deltas and columns is None:
            whole = newest_rows([whole, *deltas], keys)
        elif deltas:
            numbered = [rows.withColumn("_delta", F.lit(i)) for i, rows in enumerate(deltas)]
            changed = latest_per_key(reduce(DataFrame.unionByName, numbered), keys, ["_delta"]) if deltas[1:] else deltas[0]
            # Deltas are small beside the table, so their keys are usually broadcast and the table is not shuffled.
            whole = whole.join(changed.select(*keys), keys, "left_anti").unionByName(changed.select(*whole.columns))
        return whole.where(~F.coalesce(REMOVED, F.lit(False))).select(*schema.names)
