"""A versioned Parquet table with crash-safe updates, compatible with any Parquet reader.

Spark's overwrite modes delete before they write, so a job that fails in between loses the table.
Here each change is fully staged, committed with an atomic rename, and only then moved into place::

    readings/year_month=2020-03/...         current rows only
    readings/year_month=2020-04/...
    readings/_versions/2/manifest.json      table state as of the second commit
    readings/_versions/2/new/...            that commit's staged data, until it is moved into place
    readings/_versions/2/old/...            the data it replaced, unless the same run wrote it

After a failure at any point, this class reads either the old or the new version, and the next
write completes the move. External readers ignore ``_versions``; during a move they may miss rows,
but never see both a row and its replacement. Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fevertrace.sources import folders

CombineFn = Callable[[DataFrame], DataFrame]
# Pending deltas are compacted into a single delta once there are this many.
MAX_PENDING = 32
# Run ID that tags the data this process writes. A process may only delete its own data.
THIS_RUN = uuid.uuid4().hex


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version.

    ``entries`` holds the files or partition directories in the table directory, and ``pending``
    the versions whose deltas are not yet compacted into them; both map to the writer's run ID.
    ``retired`` lists the previous version's entries that this version replaced.
    """

    version: int = 0
    entries: dict[str, str] = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)
    pending: dict[str, str] = field(default_factory=dict)
    schema: dict | None = None
    last_batch: int = -1
    properties: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``path``, optionally partitioned by a non-null, low-cardinality column.

    Setting ``max_pending_share`` enables merge-on-read: merges are stored as pending deltas and
    compacted once they exceed that fraction of the table size. Merge cost is then proportional to
    the size of the changes, but external readers see the table as of the last compaction.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    max_pending_share: float = 0.0

    def manifest(self) -> Manifest:
        """Return the latest manifest, or version 0 if nothing has been committed yet."""
        names = folders.list_folder(self.spark, f"{self.path}/_versions")
        latest_version = max((int(name) for name in names if name.isdigit()), default=0)
        if latest_version == 0:
            return Manifest()
        manifest_json = folders.read_text_file(
            self.spark, f"{self._version(latest_version)}/manifest.json"
        )
        return Manifest(**json.loads(manifest_json))

    def read(
        self,
        partitions: Collection[str] | None = None,
        combine: CombineFn | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all). The result is valid until the next write.

        ``combine`` is required if the table has pending deltas.
        """
        current = self.manifest()
        base_df = self._read_entries(current, partitions)
        if not current.pending:
            return base_df
        if combine is None:
            raise ValueError(
                f"{self.path} has pending changes, and no way to combine them"
            )
        pending_df = self._read_pending(current)
        if partitions is not None:
            pending_df = pending_df.where(col(self.partition_by).isin(list(partitions)))
        return combine(base_df.unionByName(pending_df))

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        **properties: int,
    ) -> None:
        """Overwrite the given partitions (default: the whole table) with ``rows``.

        ``properties`` are stored in the manifest.
        """
        current = self._settled()
        if current.pending and partitions is not None:
            raise ValueError(f"fold in the pending changes of {self.path} first")
        self._commit(
            replace(current, properties=current.properties | properties),
            rows,
            partitions,
        )

    def update(
        self, transform: CombineFn, partitions: Collection[str] | None = None
    ) -> None:
        """Rewrite partitions (default: all) with ``transform``. Fails on a concurrent write."""
        current = self._settled()
        self._commit(current, transform(self.read(partitions)), partitions)

    def merge(
        self, changes: DataFrame, combine: CombineFn, batch_id: int | None = None
    ) -> list[str] | None:
        """Upsert ``changes`` and return the rewritten partitions (None for the whole table).

        ``combine`` reduces the union of existing rows and changes to one row per key. If it is not
        idempotent (e.g. a sum), pass an increasing ``batch_id`` so replayed batches are skipped.
        """
        current = self._settled()
        if batch_id is not None:
            if batch_id <= current.last_batch:
                return []
            current = replace(current, last_batch=batch_id)
        if current.version == 0:
            result = self._commit(current, combine(changes), None)
            return (
                list(map(_parse_partition_value, result.entries))
                if self.partition_by
                else None
            )
        if self.max_pending_share:
            current = self._defer(current, changes, combine)
            return self.fold_pending(combine) if self._is_due(current) else []
        with folders.scratch_folder(self.spark, "changes") as temp_dir:
            changes.write.parquet(f"{temp_dir}/rows")
            result = self.spark.read.schema(changes.schema).parquet(f"{temp_dir}/rows")
            return self._fold(current, result, combine)

    def fold_pending(self, combine: CombineFn) -> list[str] | None:
        """Compact pending deltas so external readers see them; return the rewritten partitions."""
        current = self._settled()
        return self._fold(current, None, combine) if current.pending else []

    def _fold(
        self, base: Manifest, changes: DataFrame | None, combine: CombineFn
    ) -> list[str] | None:
        if base.pending:
            pending_df = self._read_pending(base)
            changes = pending_df if changes is None else pending_df.unionByName(changes)
        affected_partitions = None
        if self.partition_by:
            partitions_df = changes.select(self.partition_by).distinct()
            affected_partitions = [str(row[0]) for row in partitions_df.collect()]
        self._commit(
            base,
            combine(self._read_entries(base, affected_partitions).unionByName(changes)),
            affected_partitions,
        )
        return affected_partitions

    def _defer(
        self, base: Manifest, changes: DataFrame, combine: CombineFn
    ) -> Manifest:
        version, retained = base.version + 1, base.pending
        if len(retained) >= MAX_PENDING:
            changes = combine(self._read_pending(base).unionByName(changes))
            retained = {}
        pending = retained | {str(version): THIS_RUN}
        manifest = replace(base, version=version, retired=[], pending=pending)
        with folders.publishing(self.spark, self._version(version)) as staging_dir:
            changes.to(StructType.fromJson(base.schema)).write.parquet(
                f"{staging_dir}/pending"
            )
            folders.write_text_file(
                self.spark, f"{staging_dir}/manifest.json", json.dumps(asdict(manifest))
            )
        self._expire(base, manifest)
        return manifest

    def _is_due(self, manifest: Manifest) -> bool:
        def get_total_bytes(paths: list[str]) -> int:
            return sum(folders.get_size_in_bytes(self.spark, path) for path in paths)

        table_bytes = get_total_bytes(
            [f"{self.path}/{name}" for name in manifest.entries]
        )
        return (
            get_total_bytes(self._pending_folders(manifest.pending))
            > self.max_pending_share * table_bytes
        )

    def _commit(
        self,
        base: Manifest,
        rows: DataFrame,
        replaced_partitions: Collection[str] | None,
    ) -> Manifest:
        if untracked := set(self._entries_in(self.path)) - base.entries.keys():
            raise FileExistsError(
                f"{self.path} holds {min(untracked)}, which another writer made"
            )
        with folders.publishing(
            self.spark, self._version(base.version + 1)
        ) as staging_dir:
            rows.write.parquet(f"{staging_dir}/new", partitionBy=self.partition_by)
            added = dict.fromkeys(self._entries_in(f"{staging_dir}/new"), THIS_RUN)
            retired = {
                *_within(base.entries, replaced_partitions),
                *(added.keys() & base.entries.keys()),
            }
            retained = {
                name: run_id
                for name, run_id in base.entries.items()
                if name not in retired
            }
            manifest = replace(
                base,
                version=base.version + 1,
                entries=retained | added,
                retired=sorted(retired),
                pending={},
                schema=rows.schema.toNullable().jsonValue(),
            )
            folders.write_text_file(
                self.spark, f"{staging_dir}/manifest.json", json.dumps(asdict(manifest))
            )
        self._move_into_place(manifest)
        self._expire(base, manifest)
        return manifest

    def _settled(self) -> Manifest:
        """Complete any interrupted file moves and return the latest manifest."""
        current = self.manifest()
        self._move_into_place(current)
        return current

    def _move_into_place(self, manifest: Manifest) -> None:
        version_dir = self._version(manifest.version)
        staged = set(self._entries_in(f"{version_dir}/new"))
        for name in set(manifest.retired).intersection(self._entries_in(self.path)):
            if name in staged or name not in manifest.entries:
                folders.move(
                    self.spark, f"{self.path}/{name}", f"{version_dir}/old/{name}"
                )
        for name in sorted(staged):
            folders.move(self.spark, f"{version_dir}/new/{name}", f"{self.path}/{name}")

    def _expire(self, base: Manifest, manifest: Manifest) -> None:
        """Delete replaced entries and compacted deltas, but only those written by this run."""
        old_dir = f"{self._version(manifest.version)}/old"
        entry_paths = [
            f"{old_dir}/{name}"
            for name in manifest.retired
            if base.entries[name] == THIS_RUN
        ]
        compacted = base.pending.items() - manifest.pending.items()
        delta_paths = self._pending_folders(
            [version for version, run_id in compacted if run_id == THIS_RUN]
        )
        for path in entry_paths + delta_paths:
            folders.delete_own(self.spark, path)

    def _read_entries(
        self, manifest: Manifest, partitions: Collection[str] | None
    ) -> DataFrame:
        if manifest.version == 0:
            raise FileNotFoundError(f"no table has been stored in {self.path}")
        schema = StructType.fromJson(manifest.schema)
        version_dir = self._version(manifest.version)
        selected = set(_within(manifest.entries, partitions))
        staged = selected.intersection(self._entries_in(f"{version_dir}/new"))
        df = self.spark.range(0).select(
            [lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        for base_path, names in [
            (self.path, selected - staged),
            (f"{version_dir}/new", staged),
        ]:
            if names:
                reader = self.spark.read.schema(schema).option("basePath", base_path)
                entries_df = reader.parquet(
                    *[f"{base_path}/{name}" for name in sorted(names)]
                )
                df = df.unionByName(entries_df)
        return df

    def _read_pending(self, manifest: Manifest) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*self._pending_folders(manifest.pending))

    def _pending_folders(self, versions: Collection[str]) -> list[str]:
        return [f"{self._version(version)}/pending" for version in versions]

    def _version(self, version: int | str) -> str:
        return f"{self.path}/_versions/{version}"

    def _entries_in(self, directory: str) -> list[str]:
        names = folders.list_folder(self.spark, directory)
        return [name for name in names if not name.startswith(("_", "."))]


def _parse_partition_value(entry: str) -> str:
    return unquote(entry.partition("=")[2])


def _within(entries: Collection[str], partitions: Collection[str] | None) -> list[str]:
    partition_values = set(partitions or ())
    return [
        name
        for name in entries
        if partitions is None or _parse_partition_value(name) in partition_values
    ]
