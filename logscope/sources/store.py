"""Transactional Parquet tables, updated incrementally in batches.

Each batch writes only its changes to new directories, then publishes a small commit file listing
the directories of every table. Readers use the latest commit, so batches are atomic across tables
and an interrupted job never exposes partial writes. Committed batches are tracked by name and
never applied twice. Existing files are never overwritten or deleted.

    <folder>/<table>/<commit number>-<id>/[_partition=<number>/]*.parquet
    <folder>/_commits/<commit number>.json
    <folder>/_batches/<hash of a committed batch's name>

A store supports only one writer at a time.
"""

import copy
import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from logscope.functions.times import DAY_MS
from logscope.operators.joins import having_keys
from logscope.sources.paths import Location, literal_pattern
from logscope.sources.tables import empty_table
from logscope.workspace import scratch_scope

# Number of directories with the same batch count that are compacted into one. This keeps both a
# table's directory count and its write amplification logarithmic in the number of batches.
MERGE_FAN_IN = 16

_PARTITION = "_partition"
_PARTITION_NUMBER = "_partition_number"

# Maps each table to its active directories, oldest first, and the number of batches in each.
Parts = dict[str, dict[str, int]]


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    Attributes:
        key: Optional upsert key. The rows a batch writes for a key replace all earlier rows with
            that key. Without a key, rows are appended.
        partition: Optional SQL expression for an integer partition value, such as `by_day` or
            `by_bucket`, used for partition pruning. The value must never change for a given key.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    partition: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partition values of `rows`, bounded by the day or bucket count."""
        return {
            partition
            for (partition,) in rows.selectExpr(self.partition).distinct().collect()
        }

    def since(self, rows: DataFrame, column: str, lower_bound: Column) -> Column:
        """Build the predicate `column >= min(lower_bound)`, with one bound per partition of `rows`.

        Unlike with a table-wide bound, a very late row only triggers a rescan of its own partition.
        """
        partition_bounds = (
            rows.groupBy(expr(self.partition)).agg(F.min(lower_bound)).toArrow()
        )
        predicate = lit(False)
        for partition, min_value in zip(*partition_bounds.to_pydict().values()):
            predicate |= (col(_PARTITION_NUMBER) == partition) & (
                col(column) >= min_value
            )
        return predicate


def by_day(epoch_ms: str) -> str:
    """Return a `Table.partition` expression for the UTC day of an epoch-millisecond timestamp."""
    return f"{epoch_ms} DIV {DAY_MS}"


def by_bucket(column: str, num_buckets: int = 16) -> str:
    """Return a `Table.partition` expression that hashes a key column into buckets."""
    return f"pmod(xxhash64({column}), {num_buckets})"


class Snapshot:
    """A view of a store's tables at a specific version."""

    def __init__(self, spark: SparkSession, root: Location, commit: dict):
        self.spark = spark
        self.root = root
        self.version: int = commit["version"]
        self.parts: Parts = commit["tables"]
        # The active partitions in each directory of a partitioned table.
        self._live: dict[str, list[int]] = commit["partitions"]

    def read(
        self,
        table: Table,
        matching: DataFrame | None = None,
        where: Column | bool = True,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table's current rows. All filters apply before superseded rows are dropped.

        Args:
            matching: Keep only rows with a match in this DataFrame. Its columns must be immutable
                for a given key and determine the partition, as other partitions are pruned.
            where: A predicate that, once true for a key, stays true in later versions. It is pushed
                down to the Parquet scan to skip old files.
            partitions: Read only these partitions.
        """
        df = self.changes(table, matching, partitions, where)
        if len(self.folders(table)) > 1:
            df = _keep_latest_versions(df, table)
        return df.filter("NOT _deleted").select(*table.columns)

    def changes(
        self,
        table: Table,
        matching: DataFrame | None = None,
        partitions: Collection[int] | None = None,
        where: Column | bool = True,
    ) -> DataFrame:
        """Like `read`, but include superseded rows, tombstones, `_version` and `_deleted`."""
        parts = list(self.parts.get(table.name, {}))
        if parts and table.partition and matching is not None and partitions is None:
            partitions = table.partitions_of(matching)
        df = self._scan(table, parts, partitions).filter(lit(where))
        return df if matching is None else having_keys(df, matching)

    def folders(self, table: Table) -> list[str]:
        """Return the table's Parquet directories, oldest first."""
        return [f"{self.root}/{part}" for part in self.parts.get(table.name, {})]

    def partitions(self, table: Table) -> set[int]:
        """Return the table's non-empty partitions."""
        return {
            partition
            for part in self.parts.get(table.name, {})
            for partition in self._live[part]
        }

    def _paths(self, part: str, partitions: Collection[int] | None = None) -> list[str]:
        if part not in self._live:
            return [f"{self.root}/{part}"]
        selected = [
            p for p in self._live[part] if partitions is None or p in partitions
        ]
        return [
            f"{self.root}/{part}/{_PARTITION}={partition}" for partition in selected
        ]

    def _scan(
        self,
        table: Table,
        parts: Sequence[str],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        schema = f"{table.schema}, _version bigint, _deleted boolean, {_PARTITION_NUMBER} bigint"
        paths = [
            literal_pattern(path)
            for part in parts
            for path in self._paths(part, partitions)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class Batch(Snapshot):
    """An uncommitted batch. It may write each table once, and its reads include its own writes."""

    def write(
        self,
        table: Table,
        rows: DataFrame,
        deleted: Column | bool = False,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append or upsert `rows`. Rows where `deleted` is true become tombstones for their key.

        Each file is sorted by `order` to enable data skipping. Returns the written rows, read back
        from storage so that downstream steps don't recompute them.
        """
        metadata = {
            "_version": lit(self.version).cast("bigint"),
            "_deleted": lit(deleted),
        }
        part = self._save(
            table,
            rows.withColumns(metadata).select(*table.columns, *metadata),
            1,
            order,
        )
        written_rows = (
            self._scan(table, [part]).filter("NOT _deleted").select(*table.columns)
        )
        self._merge_newest(table, order)
        return written_rows

    def rewrite(
        self, table: Table, keys_to_delete: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Delete the keys in `keys_to_delete`, then upsert `rows`."""
        changes = rows.withColumn("_gone", lit(False)).unionByName(
            keys_to_delete.withColumn("_gone", lit(True)), allowMissingColumns=True
        )
        return self.write(table, changes, deleted=col("_gone"))

    def overwrite(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table with `rows`."""
        self.parts[table.name] = {}
        return self.write(table, rows)

    def replace(self, table: Table) -> str:
        """Return a new directory for the caller to write to, replacing the table's contents."""
        self.parts[table.name] = {}
        return f"{self.root}/{self._add_part(table, batches=1)}"

    def compact(self, table: Table) -> None:
        """Rewrite the table's current rows, leaving all of its older directories unreferenced."""
        self.overwrite(table, self.read(table))

    def drop_partitions(self, table: Table, partitions: Collection[int]) -> None:
        """Drop partitions from the table, leaving their directories unreferenced."""
        for part in self.parts.get(table.name, {}):
            self._live[part] = [p for p in self._live[part] if p not in partitions]

    def _add_part(self, table: Table, batches: int) -> str:
        part = f"{table.name}/{self.version:010d}-{uuid.uuid4().hex[:12]}"
        self.parts.setdefault(table.name, {})[part] = batches
        return part

    def _save(
        self, table: Table, rows: DataFrame, batches: int, order: Sequence[str]
    ) -> str:
        part = self._add_part(table, batches)
        folder = self.root / part
        if table.partition is None:
            (rows.sortWithinPartitions(*order) if order else rows).write.parquet(
                str(folder)
            )
            return part
        # Also store the partition value in the files, for predicates that span it and data columns.
        partition_value = expr(table.partition).cast("bigint")
        (
            rows.withColumns(
                {_PARTITION: partition_value, _PARTITION_NUMBER: partition_value}
            )
            .hint("rebalance", _PARTITION)
            .sortWithinPartitions(_PARTITION, *order)
            .write.parquet(str(folder), partitionBy=_PARTITION)
        )
        self._live[part] = [
            int(name.split("=")[1]) for name in folder.names() if "=" in name
        ]
        return part

    def _merge_newest(self, table: Table, order: Sequence[str]) -> None:
        parts = self.parts[table.name]
        latest_parts = list(parts)[-MERGE_FAN_IN:]
        if (
            len(latest_parts) < MERGE_FAN_IN
            or parts[latest_parts[0]] > parts[latest_parts[-1]]
        ):
            return
        merged_rows = _keep_latest_versions(self._scan(table, latest_parts), table)
        self._save(
            table, merged_rows, sum(parts.pop(part) for part in latest_parts), order
        )
        self._merge_newest(table, order)


class Store(Snapshot):
    """A directory of tables as of its latest commit. The first batch creates the directory."""

    def __init__(self, spark: SparkSession, folder: str):
        root = Location(spark, folder)
        self._commit = {"version": 0, "batch": "", "tables": {}, "partitions": {}}
        if commit_files := (root / "_commits").names():
            self._commit = json.loads(
                (root / f"_commits/{commit_files[-1]}").read_text()
            )
        super().__init__(spark, root, self._commit)

    @property
    def finished_batches(self) -> list[str]:
        """The names of all committed batches, oldest first. Reads every commit file."""
        commit_log = self.root / "_commits"
        return [
            json.loads((commit_log / name).read_text())["batch"]
            for name in commit_log.names()
        ]

    def apply(self, batch_fn: Callable[[Batch], object], name: str = "") -> bool:
        """Run `batch_fn` and commit its writes, unless batch `name` has already been committed."""
        # Each commit records its batch name. Write the marker before that commit can be superseded.
        if (
            self._commit["batch"]
            and not (marker := self._marker(self._commit["batch"])).exists()
        ):
            marker.write_text(self._commit["batch"])
        if name and self._marker(name).exists():
            return False

        commit = copy.deepcopy(self._commit) | {
            "version": self.version + 1,
            "batch": name,
        }
        with scratch_scope():
            batch_fn(Batch(self.spark, self.root, commit))
        active_parts = {part for parts in commit["tables"].values() for part in parts}
        commit["partitions"] = {
            p: values for p, values in commit["partitions"].items() if p in active_parts
        }
        staged_commit = self.root / f"_drafts/{uuid.uuid4().hex}"
        staged_commit.write_text(json.dumps(commit))
        staged_commit.publish_as(self.root / f"_commits/{commit['version']:010d}.json")
        self._commit = commit
        super().__init__(self.spark, self.root, commit)
        return True

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's unreferenced directories, which are safe to delete while no job runs."""
        unused = []
        for name in (self.root / table.name).names():
            part = f"{table.name}/{name}"
            folder = self.root / part
            if part not in self.parts.get(table.name, {}):
                unused.append(str(folder))
            elif part in self._live:
                partition_paths = {
                    f"{folder}/{name}" for name in folder.names() if "=" in name
                }
                unused += sorted(partition_paths.difference(self._paths(part)))
        return unused

    def _marker(self, name: str) -> Location:
        return self.root / f"_batches/{hashlib.sha256(name.encode()).hexdigest()}"


def _keep_latest_versions(changes: DataFrame, table: Table) -> DataFrame:
    if not table.key:
        return changes
    latest_version = F.max("_version").over(Window.partitionBy(*table.key))
    return (
        changes.withColumn("_newest", latest_version)
        .filter("_version = _newest")
        .drop("_newest")
    )
