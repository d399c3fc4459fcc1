"""Atomic, crash-safe upserts on plain Parquet.

Overwriting a partition in place deletes its files before the new ones are committed. Instead,
Spark writes the changed partitions to a new folder, and a small pointer file then maps each
partition to its folder::

    hourly_series/
      _pointers/00000/00/000000007.json         {"2024-03-07": "5f2c", ...}
      5f2c/part=2024-03-07/part-00000.parquet

Until that file exists, readers see the previous snapshot. Files are never deleted, so a DataFrame
stays pinned to the snapshot it was read from; `superseded` lists what a retention policy may drop.
Pointer files are nested 100 per folder, so finding the latest does not require a full listing.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from datetime import timedelta
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourcast.functions.clock import Period
from hourcast.operators import merge
from hourcast.session import materialize
from hourcast.sources.files import Folder

UNPARTITIONED = "'all'"

_POINTER_GLOBS = ("[0-9]*", "[0-9]*", "*.json")


class WriteConflictError(RuntimeError):
    """A concurrent write changed the same partitions. Nothing was committed; retry the job."""


class Table:
    """A Parquet table with a declared schema, key and partitioning.

    `partition` is a SQL expression over key columns, whose values must be safe as folder names.
    Every write casts its rows to the schema and drops extra columns. Each file is sorted by
    the columns in `order`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition: str = UNPARTITIONED,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self._partition, self._order = partition, order

    def partitions(self) -> list[str]:
        return sorted(self._current()[1])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partition names for the rows in `df`, including partitions not yet written."""
        names_df = df.selectExpr(self._partition).distinct()
        return [name for (name,) in names_df.collect()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. An unwritten table reads as empty."""
        return self._scan(self._current()[1], partitions)

    def overwrite(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the table, or only the given partitions, which must cover every row in `df`."""
        self._write(df, self._current()[1], partitions)

    def merge(
        self,
        updates: DataFrame,
        insert: bool = True,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Merge `updates` using `merge_rows`, rewriting only the affected partitions.

        Pass the affected `partitions`, if known, to avoid an extra scan of the updates.
        """
        snapshot = self._current()[1]
        if partitions is None and snapshot:
            updates = materialize(updates)
            partitions = self.partitions_of(updates)
        merged_df = merge.merge_rows(
            self._scan(snapshot, partitions), updates, self.key, insert
        )
        self._write(merged_df, snapshot, partitions)

    def preview(self, updates: DataFrame, insert: bool = True) -> DataFrame:
        """Return the changes that `merge` would make, without writing them."""
        snapshot = self._current()[1]
        updates = materialize(updates)
        existing_df = self._scan(snapshot, self.partitions_of(updates))
        return merge.preview_merge(existing_df, updates, self.key, insert)

    def replace_groups(
        self,
        groups: DataFrame,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        prepartitioned: bool = False,
    ) -> None:
        """Replace the rows of `groups` with `df`, whose rows must belong to those groups.

        Set `prepartitioned` to skip the shuffle if each table partition already spans few tasks.
        """
        snapshot = self._current()[1]
        if partitions is None and snapshot:
            partitions = self.partitions_of(groups)
        existing_df = self._scan(snapshot, partitions)
        updated_df = merge.replace_groups(existing_df, groups, self._conform(df))
        self._write(updated_df, snapshot, partitions, prepartitioned)

    def superseded(self) -> list[str]:
        """List unreferenced partition folders, including those of writes still in progress."""
        referenced_paths = {
            self._location(*entry) for entry in self._current()[1].items()
        }
        all_paths = (
            self._location(partition, folder)
            for folder in Folder(self.spark, self.path).names()
            if not folder.startswith("_")
            for partition in self._partitions_in(folder)
        )
        return sorted(set(all_paths) - referenced_paths)

    def old_pointers(self) -> list[str]:
        """List the obsolete pointer files, that is, all but the latest."""
        pointers = self._pointers()
        names = list(pointers.descending(*_POINTER_GLOBS))
        return [f"{pointers.path}/{name}" for name in reversed(names[1:])]

    def _scan(
        self, snapshot: dict[str, str], partitions: Collection[str] | None
    ) -> DataFrame:
        selected = (
            snapshot.keys() if partitions is None else snapshot.keys() & set(partitions)
        )
        paths = [
            self._location(partition, snapshot[partition])
            for partition in sorted(selected)
        ]
        if not paths:
            return self._conform(self.spark.range(1).select().filter("false"))
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = df.columns
        return df.selectExpr(
            *(
                f"CAST({field.name if field.name in input_columns else 'NULL'} "
                f"AS {field.dataType.simpleString()}) AS {field.name}"
                for field in StructType.fromDDL(self.schema)
            )
        )

    def _write(
        self,
        df: DataFrame,
        base_snapshot: dict[str, str],
        partitions: Collection[str] | None,
        prepartitioned: bool = False,
    ) -> None:
        folder = uuid.uuid4().hex
        output_df = self._conform(df).withColumn("part", F.expr(self._partition))
        is_multi_partition = self._partition != UNPARTITIONED and (
            partitions is None or len(partitions) > 1
        )
        if (is_multi_partition or self._order) and not prepartitioned:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            output_df = output_df.hint("rebalance", "part")
        if self._order:
            output_df = output_df.sortWithinPartitions("part", *self._order)
        # A single model row can be megabytes, so page size checks must start with the first rows.
        writer = output_df.write.option("parquet.page.size.row.check.min", 2)
        writer.partitionBy("part").parquet(f"{self.path}/{folder}")

        written = dict.fromkeys(self._partitions_in(folder), folder)
        replaced = {*base_snapshot, *written} if partitions is None else set(partitions)
        if unexpected := written.keys() - replaced:
            raise ValueError(
                f"rows fall outside the partitions being replaced: {sorted(unexpected)}"
            )
        self._commit(base_snapshot, replaced, written)

    def _commit(
        self, base_snapshot: dict[str, str], replaced: set[str], written: dict[str, str]
    ) -> None:
        """Write the next pointer file, preserving concurrent commits to other partitions."""
        while True:
            version, snapshot = self._current()
            if any(snapshot.get(name) != base_snapshot.get(name) for name in replaced):
                raise WriteConflictError(self.path)
            retained = {
                name: folder
                for name, folder in snapshot.items()
                if name not in replaced
            }
            pointer = json.dumps({**retained, **written}, sort_keys=True)
            digits = f"{version + 1:09d}"
            if self._pointers().create_text(
                f"{digits[:5]}/{digits[5:7]}/{digits}.json", pointer
            ):
                return

    def _current(self) -> tuple[int, dict[str, str]]:
        """Return the latest version number and its snapshot, a partition-to-folder mapping."""
        pointers = self._pointers()
        name = next(pointers.descending(*_POINTER_GLOBS), None)
        if name is None:
            return 0, {}
        return int(PurePosixPath(name).stem), json.loads(pointers.read_text(name))

    def _pointers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_pointers")

    def _partitions_in(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def _location(self, partition: str, folder: str) -> str:
        return f"{self.path}/{folder}/part={partition}"


class HourlyTable(Table):
    """A table keyed by process and hour, and partitioned by day."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(
            spark, path, schema, ("series_id", "ts"), "CAST(to_date(ts) AS STRING)"
        )

    def partitions_in(self, period: Period) -> list[str]:
        """Return the existing partitions that overlap `period`."""
        lower_bound = period.start.date().isoformat() if period.start else ""
        upper_bound = (
            (period.end - timedelta.resolution).isoformat()
            if period.end
            else "9999-12-31"
        )
        return [
            name for name in self.partitions() if lower_bound <= name <= upper_bound
        ]

    def read_period(self, period: Period) -> DataFrame:
        return self.read(self.partitions_in(period)).filter(period.covers())

    def merge_period(self, updates: DataFrame, period: Period) -> None:
        """Upsert `updates`, which must all fall within the bounded `period`."""
        self.merge(updates, partitions=[day.isoformat() for day in period.days()])

    def overwrite_period(self, df: DataFrame, period: Period) -> None:
        """Replace all rows in `period` with `df`, whose rows must fall within that period."""
        df = materialize(df)
        partitions = {*self.partitions_in(period), *self.partitions_of(df)}
        retained_df = self.read(partitions).filter(~period.covers())
        self.overwrite(retained_df.unionByName(self._conform(df)), partitions)
