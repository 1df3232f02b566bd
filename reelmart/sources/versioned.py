"""A versioned output directory with atomic multi-table commits.

Overwriting a directory in place deletes the old rows before the new ones are durable. Instead,
every write goes to a new subdirectory, and a small manifest, written last, lists the
subdirectories that make up each table:

    <root>/_versions/00000002.json
    <root>/payment/v1-3f9c01ab/part=2022-01/      still current: version 2 did not modify January
    <root>/payment/v2-77d0e4c2/part=2022-02/

If a job fails midway, the previous version stays current. Only one job may write to a directory at
a time. Files are never deleted; `unused_folders` lists what a retention job can safely remove.

Upserts spread across all customers or inventory items would rewrite every file of a table. They
are therefore written to separate subdirectories and merged with the base rows on read. `upkeep`
defines when they are compacted.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelmart.operators.joins import can_broadcast, anti_join_keys, bloom_anti_join_keys
from reelmart.operators.rows import union_all
from reelmart.operators.versions import get_latest_records
from reelmart.session import run_concurrently
from reelmart.sources import folders, upkeep
from reelmart.sources.tables import LazyTables, Tables

# Tombstone column: an upserted row with this set to true deletes its key.
REMOVED = "removed"

# Compaction thresholds: upsert directories per table, and appended directories per partition.
UPSERTS_PER_FOLD = 16
MAX_PIECES_PER_PART = 64

_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""
_UPSERT_NUMBER_COLUMN = "upsert_number"


class NotPublishedError(LookupError):
    """Raised when a requested table has no committed version."""


class Snapshot:
    """A view of the tables under `root` at a specific version."""

    def __init__(self, spark: SparkSession, root: str, version: int, contents: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.contents = contents

    def __contains__(self, name: str) -> bool:
        return name in self.contents["tables"]

    @property
    def notes(self) -> dict:
        """Metadata committed with the tables, such as the last applied batch ID."""
        return self.contents["notes"]

    def started_in(self, name: str) -> int:
        """Return the version of a table's last full overwrite, or -1 if the table doesn't exist."""
        return self._entry(name).get("started_in", 0) if name in self else -1

    def parts(self, name: str) -> list[str]:
        """Return the partition values, such as months, for which a table has base rows."""
        return sorted(self._entry(name)["parts"])

    def locations(self, name: str, parts: Iterable[str] | None = None) -> list[str]:
        """Return a table's base data directories, optionally limited to the given partitions."""
        partition_dirs = self._entry(name)["parts"]
        selected = (
            partition_dirs
            if parts is None
            else sorted(partition_dirs.keys() & set(parts))
        )
        return [
            f"{self.root}/{folder}"
            for part in selected
            for folder in partition_dirs[part]
        ]

    def upsert_locations(self, name: str) -> list[str]:
        """Return the directories of upserts not yet compacted into the table's base data."""
        return [f"{self.root}/{folder}" for folder in self._entry(name)["upserts"]]

    def read(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a table. If `parts` is given, other partitions are pruned before file listing."""
        base_df = self._settled(name, parts)
        upserts_df = self._upserts(name, parts)
        if upserts_df is None:
            return base_df
        keys_df = upserts_df.select(self._entry(name)["keys"])
        sizes = [
            folders.size(self.spark, folder) for folder in self.upsert_locations(name)
        ]
        if can_broadcast(self.spark, sum(sizes), row_bytes=1):
            unchanged_df = anti_join_keys(base_df, keys_df)
        else:
            unchanged_df = bloom_anti_join_keys(base_df, keys_df, keys_df.count())
        # A single upsert directory has one version per key, so skip the deduplication shuffle.
        changed_df = (
            self._net(name, upserts_df)
            if len(sizes) > 1
            else self._present(name, upserts_df)
        )
        return unchanged_df.unionByName(changed_df)

    def upserted_keys(self, name: str) -> DataFrame | None:
        """Return the keys of upserts not yet compacted into the base data, or None if none exist."""
        upserts_df = self._upserts(name)
        return (
            None if upserts_df is None else upserts_df.select(self._entry(name)["keys"])
        )

    def find(
        self,
        name: str,
        key_filter: Callable[[DataFrame], DataFrame],
        parts: Sequence[str] | None = None,
    ) -> DataFrame:
        """Look up rows by key columns, applying `key_filter` before any shuffle.

        If given, `parts` must include every base partition that the filter could match.
        """
        base_df = self._settled(name, parts)
        upserts_df = self._upserts(name)
        if upserts_df is None:
            return key_filter(base_df)
        return self._net(name, key_filter(union_all([base_df, upserts_df])))

    def tables(self) -> Tables:
        return LazyTables(self.contents["tables"], self.read)

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise NotPublishedError(f"{self.root} holds no complete version of {name}")
        return self.contents["tables"][name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def _settled(self, name: str, parts: Sequence[str] | None) -> DataFrame:
        schema = self._schema(name)
        locations = self.locations(name, parts)
        if locations:
            return self.spark.read.schema(schema).parquet(*locations)
        null_struct = lit(None).cast(schema.toNullable()).alias("row")
        return (
            self.spark.range(1).filter(lit(False)).select(null_struct).select("row.*")
        )

    def _upserts(
        self, name: str, parts: Sequence[str] | None = None, first: int = 0
    ) -> DataFrame | None:
        locations = self.upsert_locations(name)[first:]
        if not locations:
            return None
        metadata_fields = StructType.fromDDL(
            f"{REMOVED} boolean, {_UPSERT_NUMBER_COLUMN} int, {_PARTITION_COLUMN} string"
        )
        schema = StructType([*self._schema(name), *metadata_fields])
        upserts_df = self.spark.read.schema(schema).parquet(*locations)
        return (
            upserts_df
            if parts is None
            else upserts_df.filter(col(_PARTITION_COLUMN).isin(list(parts)))
        )

    def _net(self, name: str, versions_df: DataFrame) -> DataFrame:
        latest_df = get_latest_records(
            versions_df,
            self._entry(name)["keys"],
            [_UPSERT_NUMBER_COLUMN],
            with_ties=True,
        )
        return self._present(name, latest_df)

    def _present(self, name: str, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter(~col(REMOVED).eqNullSafe(True)).select(
            self._schema(name).names
        )


class Transaction(Snapshot):
    """The uncommitted next version. Reads include the transaction's own writes.

    `part` is a low-cardinality partition expression with plain string values, such as a month.
    """

    def clear(self, name: str, schema: StructType) -> None:
        entry = {"schema": schema.jsonValue(), "parts": {}, "upserts": []}
        self.contents["tables"][name] = {**entry, "started_in": self.version}

    def drop(self, name: str) -> None:
        self.contents["tables"].pop(name, None)

    def replace(self, name: str, df: DataFrame, part: Column | None = None) -> None:
        self.clear(name, df.schema)
        self.append(name, df, part)

    def replace_parts(
        self, name: str, df: DataFrame, part: Column | None, parts: Iterable[str]
    ) -> None:
        """Overwrite the given partitions with `df`, leaving other partitions' files untouched."""
        for partition in parts:
            self._entry(name)["parts"].pop(partition, None)
        self.append(name, df, part)

    def append(self, name: str, df: DataFrame, part: Column | None = None) -> None:
        """Append rows, then compact any partition that spans too many directories."""
        if name not in self:
            self.clear(name, df.schema)
        partition_dirs = self._entry(name)["parts"]
        for value, folder in self._write(name, df, part).items():
            partition_dirs.setdefault(value, []).append(folder)
        fragmented = [
            value
            for value, dirs in partition_dirs.items()
            if len(dirs) > MAX_PIECES_PER_PART
        ]
        if fragmented:
            self.replace_parts(name, self.read(name, fragmented), part, fragmented)

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str], part: Column | None = None
    ) -> DataFrame:
        """Upsert `df`, replacing all stored rows with matching keys, and return the written rows.

        Cost scales with the size of `df`, not the table. For a partitioned table, `part` must
        depend only on the key. Don't mix upserts with `append` or `replace_parts` on one table.
        """
        entry = self._entry(name)
        upsert_number = entry.get("last_upsert", len(entry["upserts"])) + 1
        if len(entry["upserts"]) >= UPSERTS_PER_FOLD:
            self._merge_upserts(name, part)
        metadata_columns = {
            _UPSERT_NUMBER_COLUMN: lit(upsert_number),
            _PARTITION_COLUMN: lit(_UNPARTITIONED) if part is None else part,
        }
        entry["upserts"] += self._write(
            name, df.withColumns(metadata_columns), part=None
        ).values()
        entry.update(keys=list(keys), last_upsert=upsert_number)
        return self.spark.read.schema(df.schema).parquet(
            self.upsert_locations(name)[-1]
        )

    def _write(self, name: str, df: DataFrame, part: Column | None) -> dict[str, str]:
        """Write `df` to a new directory and return the relative path of each partition."""
        folder = f"{name}/v{self.version}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{folder}"
        codec = folders.parquet_codec(self.spark)
        if part is None:
            df.write.parquet(path, compression=codec)
            return {_UNPARTITIONED: folder}
        df.withColumn(_PARTITION_COLUMN, part).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path, compression=codec)
        values = folders.list_partition_values(self.spark, path, _PARTITION_COLUMN)
        return {value: f"{folder}/{_PARTITION_COLUMN}={value}" for value in values}

    def _merge_upserts(self, name: str, part: Column | None) -> None:
        entry = self._entry(name)
        sizes = [
            folders.size(self.spark, folder) for folder in self.upsert_locations(name)
        ]
        start_index = upkeep.find_compaction_start(sizes)
        remaining_df = (
            self._upserts(name, first=start_index)
            if start_index
            else self._fold_upserts(name, part)
        )
        del entry["upserts"][start_index:]
        if remaining_df is not None:
            merged_df = get_latest_records(
                remaining_df, entry["keys"], [_UPSERT_NUMBER_COLUMN], with_ties=True
            )
            entry["upserts"] += self._write(name, merged_df, part=None).values()

    def _fold_upserts(self, name: str, part: Column | None) -> DataFrame | None:
        """Compact partitions that reach the compaction ratio and return any remaining upserts.

        An unpartitioned table counts as one partition, and is partitioned by `part` on compaction.
        """
        is_unpartitioned = part is None or _UNPARTITIONED in self.parts(name)
        upserts_df = self._upserts(name)
        partition_expr = lit(_UNPARTITIONED) if is_unpartitioned else part
        upsert_counts = upkeep.count_rows_by_partition(upserts_df, partition_expr)
        base_counts = upkeep.count_rows_by_partition(
            self._settled(name, list(upsert_counts)), partition_expr
        )
        to_compact = [
            value
            for value, count in upsert_counts.items()
            if count >= upkeep.COMPACTION_RATIO * base_counts.get(value, 0)
        ]
        if to_compact:
            compacted_df = upkeep.repartition_for_write(
                self.read(name, None if is_unpartitioned else to_compact), part
            )
            self.replace_parts(name, compacted_df, part, to_compact)
        return (
            upserts_df.filter(~partition_expr.isin(to_compact))
            if len(to_compact) < len(upsert_counts)
            else None
        )


class VersionedFolder(Snapshot):
    """The latest snapshot of the tables under `root`, with methods to commit new versions."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root.rstrip("/"), 0, {"tables": {}, "notes": {}})
        files = folders.list_folder(spark, f"{self.root}/_versions")
        versions = [
            int(name.removesuffix(".json")) for name in files if name.endswith(".json")
        ]
        if versions:
            self.version = max(versions)
            self.contents = self.as_of(self.version).contents

    def as_of(self, version: int) -> Snapshot:
        contents = json.loads(folders.read_first_line(self.spark, self._file(version)))
        return Snapshot(self.spark, self.root, version, contents)

    @contextmanager
    def revise(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an exception."""
        txn = Transaction(
            self.spark, self.root, self.version + 1, copy.deepcopy(self.contents)
        )
        yield txn
        folders.create_file(
            self.spark, self._file(txn.version), json.dumps(txn.contents)
        )
        self.version, self.contents = txn.version, txn.contents

    def replace(self, /, **tables: DataFrame) -> None:
        """Overwrite the given tables in a single transaction."""
        with self.revise() as txn:
            writes = [partial(txn.replace, name, df) for name, df in tables.items()]
            run_concurrently(self.spark, writes)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return its stored rows."""
        self.replace(**{name: df})
        return self.read(name)

    def create_if_absent(
        self, name: str, start: DataFrame | StructType, part: Column | None = None
    ) -> None:
        """Create a table from initial rows, or empty from a schema, unless it already exists."""
        is_schema = isinstance(start, StructType)
        if name in self:
            if self._schema(name).names != (
                start.names if is_schema else start.columns
            ):
                raise ValueError(
                    f"{self.root} already holds a {name} with other columns"
                )
            return
        with self.revise() as txn:
            if is_schema:
                txn.clear(name, start)
            else:
                txn.replace(name, upkeep.repartition_for_write(start, part), part)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed writes. Call only when no job is writing."""
        unused = []
        for name in self.contents["tables"]:
            in_use = self.locations(name) + self.upsert_locations(name)
            for child in folders.list_folder(self.spark, f"{self.root}/{name}"):
                folder = f"{self.root}/{name}/{child}"
                if not any(location.startswith(folder) for location in in_use):
                    unused.append(folder)
        return unused

    def _file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"


def open_output_folder(
    spark: SparkSession, out_dir: str | None, label: str
) -> VersionedFolder:
    """Open `out_dir` for a job's output, defaulting to a new directory on shared cluster storage."""
    return VersionedFolder(spark, out_dir or folders.new_shared_folder(spark, label))
