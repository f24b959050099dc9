"""Parquet tables with upserts, deletes and atomic multi-table commits.

A transaction writes only the changed rows to a new folder, then publishes a manifest that lists
each table's folders. Readers use the latest manifest and take the latest row for each key
(merge-on-read). A job that fails before committing publishes nothing, so it is safe to retry.
A store supports one writer at a time.

Cost scales with batch size: large folders are bucketed by key so that lookups can prune buckets,
and small folders are compacted with each other rather than into large ones.
"""

from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kithlex.settings import BUCKET_BYTES
from kithlex.storage import files
from kithlex.storage.scratch import scratch_scope

# A table's newest folders are compacted when its folder count exceeds this limit.
MAX_FOLDERS = 8

MAX_BUCKETS = 1 << 16

# Number of commits a writer retains its own folders for after compaction replaces them.
KEPT_VERSIONS = 16


@dataclass(frozen=True)
class Table:
    """The name and schema of a stored table. A table without a key is append-only.

    Lookups use the first `n_lookup_columns` key columns, or the full key by default.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    n_lookup_columns: int | None = None

    def bucket(self, n_buckets: int) -> Column:
        """Return an expression that hashes the lookup columns to a bucket ID."""
        schema = StructType.fromDDL(self.schema)
        cols = (
            F.col(c).cast(schema[c].dataType) for c in self.key[: self.n_lookup_columns]
        )
        return F.pmod(F.xxhash64(*cols), F.lit(n_buckets))


class _Folder(NamedTuple):
    path: str
    n_bytes: int
    n_buckets: int


@dataclass
class _Manifest:
    version: int = 0
    batch_id: int = -1
    folders: dict[str, list[_Folder]] = field(default_factory=dict)
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)


class Store:
    """A transactional store for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest = _Manifest(
            **files.read_latest_record(spark, f"{self.root}/manifests")
        )
        self._pending: dict[Table, _Folder] | None = None
        self._written: dict[_Folder, files.ManagedFolder] = {}
        self._merged_away: deque[tuple[int, files.ManagedFolder]] = deque()

    def reopened(self) -> "Store":
        """Return a new instance at the latest version, including another writer's commits."""
        return Store(self.spark, self.root)

    def table(self, name: str) -> Table:
        """Return the table definition (schema and key) recorded in the manifest."""
        if name not in self._manifest.tables:
            raise ValueError(
                f"{self.root} has no table {name}, only {list(self._manifest.tables)}"
            )
        metadata = self._manifest.tables[name]
        return Table(**metadata | {"key": tuple(metadata["key"])})

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in the store."""
        return table.name in self._manifest.folders

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch_id <= self._manifest.batch_id

    def read(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Read committed rows, optionally filtered by a semi-join with `among`.

        `among` must contain the lookup columns. The returned snapshot remains valid for at
        least the next `KEPT_VERSIONS` commits.
        """
        return self._live(self._newest(table, self._folders(table), among))

    @contextmanager
    def change(self, batch_id: int | None = None) -> Iterator[None]:
        """Commit all writes in the `with` block atomically, unless the block raises.

        Reads inside the block see the pre-transaction snapshot. Scratch tables are dropped on exit.
        """
        self._pending = {}
        try:
            with scratch_scope(self.spark):
                yield
            staged = self._pending
        finally:
            self._pending = None
        self._publish(
            {t: [*self._folders(t), folder] for t, folder in staged.items()}, batch_id
        )
        for table in staged:
            if len(self._folders(table)) > MAX_FOLDERS:
                self._merge_folders(table)

    def write(self, table: Table, df: DataFrame, delete_if: str = "false") -> DataFrame:
        """Upsert `df`, deleting the keys of rows that match the SQL predicate `delete_if`.

        Returns the upserted rows, read back from storage to avoid recomputation.
        """
        if self._pending is None or table in self._pending:
            raise RuntimeError(
                f"write {table.name} once, inside a `with store.change()` block"
            )
        versioned = df.select(
            *(
                F.col(col.name).cast(col.dataType)
                for col in StructType.fromDDL(table.schema)
            ),
            F.lit(self._manifest.version + 1).cast("long").alias("_version"),
            F.expr(delete_if).eqNullSafe(True).alias("_deleted"),
        )
        folder = unbucketed = self._new_folder(table, versioned, n_buckets=1)
        if (n_buckets := self._bucket_count(table, unbucketed.n_bytes)) > 1:
            folder = self._new_folder(table, self._scan(table, [unbucketed]), n_buckets)
            self._written.pop(unbucketed).remove()
        self._pending[table] = folder
        return self._live(self._scan(table, [folder]))

    def _folders(self, table: Table) -> list[_Folder]:
        return [
            _Folder(*folder) for folder in self._manifest.folders.get(table.name, [])
        ]

    def _bucket_count(self, table: Table, n_bytes: int) -> int:
        n_buckets = 1 << (n_bytes // BUCKET_BYTES.get(self.spark)).bit_length()
        return min(n_buckets, MAX_BUCKETS) if table.key else 1

    def _merge_folders(self, table: Table) -> None:
        """Run size-tiered compaction on the table's newest folders.

        Compaction starts at the first folder that is at most twice the total size of all newer
        ones. If there is none, the last two folders are compacted.
        """
        folders = self._folders(table)
        sizes = [folder.n_bytes for folder in folders]
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= 2 * sum(sizes[i + 1 :])
        )
        start = next(candidates, len(folders) - 2)
        df = self._newest(table, folders[start:]).where(
            "NOT _deleted" if start == 0 else "true"
        )
        n_buckets = self._bucket_count(table, sum(sizes[start:]))
        compacted = self._new_folder(table, df.hint("rebalance"), n_buckets)
        self._publish({table: [*folders[:start], compacted]})
        stale = (
            self._written.pop(folder)
            for folder in folders[start:]
            if folder in self._written
        )
        self._merged_away.extend((self._manifest.version, folder) for folder in stale)

    def _new_folder(self, table: Table, df: DataFrame, n_buckets: int) -> _Folder:
        label = f"{self._manifest.version + 1:010d}"
        output_dir = files.ManagedFolder(self.spark, f"{self.root}/{table.name}", label)
        if n_buckets == 1:
            df.write.parquet(output_dir.path)
        else:
            df = df.withColumn("bucket", table.bucket(n_buckets)).hint(
                "rebalance", "bucket"
            )
            df.write.partitionBy("bucket").parquet(output_dir.path)
            for bucket in range(n_buckets):
                files.make_folder(self.spark, f"{output_dir.path}/bucket={bucket}")
        path = output_dir.path.removeprefix(f"{self.root}/")
        folder = _Folder(path, files.size(self.spark, output_dir.path), n_buckets)
        self._written[folder] = output_dir
        return folder

    def _newest(
        self, table: Table, folders: list[_Folder], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key without sorting the oldest (largest) folder."""
        if not table.key or len(folders) < 2:
            return self._scan(table, folders, among)
        base, deltas = (
            self._scan(table, subset, among) for subset in (folders[:1], folders[1:])
        )
        row_num = F.row_number().over(
            Window.partitionBy(*table.key).orderBy(F.desc("_version"))
        )
        latest_deltas = (
            deltas.withColumn("_age", row_num).where("_age = 1").drop("_age")
        )
        return latest_deltas.unionByName(
            base.join(deltas, list(table.key), "left_anti")
        )

    def _scan(
        self, table: Table, folders: list[_Folder], among: DataFrame | None = None
    ) -> DataFrame:
        max_buckets = max((folder.n_buckets for folder in folders), default=1)
        buckets = range(max_buckets)
        if among is not None and max_buckets > 1:
            buckets = [
                r[0]
                for r in among.select(table.bucket(max_buckets)).distinct().collect()
            ]
        paths = {
            f"{self.root}/{path}"
            + (f"/bucket={bucket % n_buckets}" if n_buckets > 1 else "")
            for path, _, n_buckets in folders
            for bucket in buckets
        }
        reader = self.spark.read.schema(
            f"{table.schema}, _version BIGINT, _deleted BOOLEAN"
        )
        df = reader.parquet(*sorted(paths))
        if among is not None:
            df = df.join(among, among.columns, "left_semi").select(df.columns)
        return df if paths else df.limit(0)

    @staticmethod
    def _live(df: DataFrame) -> DataFrame:
        return df.where("NOT _deleted").drop("_version", "_deleted")

    def _publish(
        self, folders: dict[Table, list[_Folder]], batch_id: int | None = None
    ) -> None:
        manifest = _Manifest(
            version=self._manifest.version + 1,
            batch_id=self._manifest.batch_id if batch_id is None else batch_id,
            folders=self._manifest.folders
            | {table.name: folders[table] for table in folders},
            tables=self._manifest.tables
            | {table.name: asdict(table) for table in folders},
        )
        path = f"{self.root}/manifests/{manifest.version:010d}.json"
        files.write_record(self.spark, path, asdict(manifest))
        self._manifest = manifest
        while (
            self._merged_away
            and self._merged_away[0][0] + KEPT_VERSIONS <= manifest.version
        ):
            self._merged_away.popleft()[1].remove()
