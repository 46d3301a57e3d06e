"""A versioned Parquet table that applies an ordered series of atomic appends and patches.

The table's original (base) files are never rewritten. A change writes new files under ``<path>.versions/data``
and then commits a manifest, which lists all change ids so far and the files that make up the resulting
version. Patches are copy-on-write: only files that contain a patched row are replaced in the manifest.
New files of a partitioned table use the same partition columns, so partition pruning stays as effective.

A commit renames a staging directory to the next version number, so an interrupted run leaves nothing visible
to readers. Concurrency is optimistic: if two writers race, one wins and the other retries on top of the winner's
version. On object stores, where renames are not atomic, use a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    substring_index,
    unix_millis,
)
from pyspark.sql.types import IntegralType, StructType

from foldwise.functions.columns import quoted
from foldwise.operators.checks import DataCheckError
from foldwise.operators.cleaning import patch_cells
from foldwise.operators.joins import semi_join
from foldwise.operators.reshape import union_all
from foldwise.sources.filesystem import (
    exists,
    list_directory,
    literal_path,
    resolve_hadoop_path,
    read_bytes,
    rename,
    write_bytes,
)

_DATA_DIR = ".versions/data"
# Each write to a partitioned table goes to a Hive-style partition of this column, so one scan can read all writes.
_WRITE_ID_COLUMN = "__write"


def _parse_partition_columns(file: str) -> tuple[str, ...]:
    names = (
        unquote(segment.partition("=")[0])
        for segment in file.split("/")[:-1]
        if "=" in segment
    )
    return tuple(name for name in names if name != _WRITE_ID_COLUMN)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. File paths are stored as suffixes of the table path.

    ``base`` holds the size and modification time of every tracked base file, including replaced ones. The first
    change pins the schema in ``columns``, since Spark would otherwise re-infer partition column types per file set.
    """

    changes: list[str] = field(default_factory=list)
    base: dict[str, str] = field(default_factory=dict)
    files: list[str] = field(default_factory=list)
    columns: dict | None = None


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``, which may be a file, an optionally partitioned directory, or not exist yet.

    If ``schema`` is omitted, it is inferred from the files. ``partition_by`` applies only to a table with no
    files; otherwise the existing partitioning is kept.

    Files that external writers add to the directory are visible immediately. If a base file tracked by a commit
    is modified or deleted, the commits no longer match the base, and reads fail rather than return inconsistent data.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: Sequence[str] = ()

    @property
    def commits(self) -> str:
        return f"{self.path}.versions/commits"

    def changes(self) -> list[str]:
        """Return the ids of the applied changes in commit order."""
        return self._manifest().changes

    def read(self, after: str | int | None = None) -> DataFrame:
        """Read the current table, or the version committed by the change with id ``after``."""
        latest = self._manifest()
        if after is not None and str(after) not in latest.changes:
            raise KeyError(f"{self.path} has had no change {after}.")
        if not latest.changes:
            return self._reader(latest).parquet(self.path)
        current = self._with_arrivals(latest)
        requested = (
            current
            if after is None
            else self._manifest(latest.changes.index(str(after)) + 1)
        )
        return self._scan(current, requested.files)

    def append(self, change_id: str | int, rows: DataFrame) -> bool:
        """Append rows that have the table's columns. Like every change, returns whether ``change_id`` was new."""

        def apply_append(manifest: Manifest) -> Manifest:
            schema = (self._schema(manifest) or rows.schema).toNullable()
            if sorted(rows.columns) != sorted(schema.names):
                raise DataCheckError(
                    f"The rows and the table differ in {sorted({*rows.columns} ^ {*schema.names})}."
                )
            files = manifest.files + self._write(manifest, rows.to(schema))
            return replace(manifest, files=files, columns=schema.jsonValue())

        return self._commit(str(change_id), apply_append)

    def patch(self, change_id: str | int, key: str, patches: DataFrame) -> bool:
        """Update cells using ``patch_cells``. Patches for rows not currently in the table are ignored.

        Updating a partition column moves the row to its new partition.
        """

        def apply_patch(manifest: Manifest) -> Manifest:
            if not (affected_files := self._files_with(manifest, key, patches)):
                return manifest
            rows = patch_cells(self._scan(manifest, affected_files), key, patches).drop(
                "n_patched"
            )
            return replace(
                manifest,
                files=sorted({*manifest.files} - {*affected_files})
                + self._write(manifest, rows),
            )

        return self._commit(str(change_id), apply_patch)

    def _commit(
        self, change_id: str, apply_change: Callable[[Manifest], Manifest]
    ) -> bool:
        is_new = False
        # If another writer commits this version number first, its manifest stays in place and the loop retries.
        while change_id not in (latest := self._manifest()).changes:
            current = self._with_arrivals(latest)
            staging_dir = f"{self.path}.versions/staged/{uuid.uuid4().hex}"
            if current.files and not current.columns:
                current = replace(
                    current,
                    columns=self._scan(current, current.files).schema.jsonValue(),
                )
            manifest = replace(
                apply_change(current), changes=[*current.changes, change_id]
            )
            write_bytes(
                self.spark,
                f"{staging_dir}/manifest.json",
                json.dumps(asdict(manifest)).encode(),
            )
            rename(
                self.spark, staging_dir, f"{self.commits}/{len(manifest.changes):08d}"
            )
            is_new = True
        return is_new

    def _manifest(self, number: int | None = None) -> Manifest:
        if not (number := number or len(list_directory(self.spark, self.commits))):
            return Manifest()
        return Manifest(
            **json.loads(
                read_bytes(
                    self.spark, f"{self.commits}/{number:08d}/manifest.json", 1 << 30
                )
            )
        )

    def _with_arrivals(self, manifest: Manifest) -> Manifest:
        base = self._list("")
        if modified := sorted(
            name
            for name, fingerprint in manifest.base.items()
            if base.get(name) != fingerprint
        ):
            raise DataCheckError(
                f"{self.path}{modified[0]} was altered or removed after change {manifest.changes[-1]}."
            )
        files = manifest.files + sorted(base.keys() - manifest.base.keys())
        if len(layouts := {*map(_parse_partition_columns, files)}) > 1:
            raise DataCheckError(
                f"The files of {self.path} are partitioned in different ways: {sorted(layouts)}."
            )
        return replace(manifest, base=base, files=files)

    def _list(self, subpath: str) -> dict[str, str]:
        """Return the size and modification time of each file at or under ``subpath``, including partitions."""
        if not exists(self.spark, self.path + subpath):
            return {}
        fs, hadoop_path = resolve_hadoop_path(self.spark, self.path + subpath)
        files = self.spark.read.load(literal_path(self.path + subpath), "binaryFile")
        depth = 1 + len(
            files.drop("path", "modificationTime", "length", "content").columns
        )
        relative_path = concat(lit(f"{subpath}/"), substring_index("path", "/", -depth))
        name = relative_path if fs.isDirectory(hadoop_path) else lit(subpath)
        return dict(
            files.select(
                name, concat_ws(" ", "length", unix_millis("modificationTime"))
            ).collect()
        )

    def _files_with(
        self, manifest: Manifest, key: str, lookup_df: DataFrame
    ) -> list[str]:
        """Return the files that contain any key in ``lookup_df``.

        Only the key column is read. For integer keys, a range filter lets Parquet skip data using min/max statistics.
        """
        if not manifest.files:
            return []
        depth = 1 + len(_parse_partition_columns(manifest.files[0]))
        path_suffix = substring_index("_metadata.file_path", "/", -depth).alias(
            "__file"
        )
        keys = union_all(
            scan.select(key, path_suffix)
            for scan in self._scans(manifest, manifest.files)
        )
        if all(
            isinstance(df.schema[key].dataType, IntegralType)
            for df in (keys, lookup_df)
        ):
            keys = keys.filter(
                col(key).between(*lookup_df.agg(F.min(key), F.max(key)).first())
            )
        # Spark returns these paths percent-encoded.
        matched = {
            unquote(file)
            for (file,) in semi_join(keys, lookup_df, key)
            .select("__file")
            .distinct()
            .collect()
        }
        return [
            name
            for name in manifest.files
            if "/".join((self.path + name).split("/")[-depth:]) in matched
        ]

    def _write(self, manifest: Manifest, rows: DataFrame) -> list[str]:
        subpath = f"{_DATA_DIR}/{uuid.uuid4().hex}"
        if partition_cols := (
            _parse_partition_columns(manifest.files[0])
            if manifest.files
            else self.partition_by
        ):
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            rows = rows.hint("rebalance", *partition_cols)
            subpath = f"{_DATA_DIR}/{_WRITE_ID_COLUMN}=w{uuid.uuid4().hex}"
        rows.write.parquet(
            self.path + subpath, partitionBy=list(partition_cols) or None
        )
        return sorted(self._list(subpath))

    def _schema(self, manifest: Manifest) -> StructType | None:
        return self.schema or (
            StructType.fromJson(manifest.columns) if manifest.columns else None
        )

    def _reader(self, manifest: Manifest) -> DataFrameReader:
        return (
            self.spark.read.schema(schema)
            if (schema := self._schema(manifest))
            else self.spark.read
        )

    def _scans(self, manifest: Manifest, files: list[str]) -> list[DataFrame]:
        """Return a single scan of the files or, if partitioned, separate scans of the base and non-base files."""

        def read_files(names: list[str], **options: str) -> DataFrame:
            reader = self._reader(manifest).options(**options)
            return reader.parquet(*[literal_path(self.path + name) for name in names])

        if not (files and _parse_partition_columns(files[0])):
            return [read_files(files)]
        files_by_root = {
            root: [name for name in files if name.startswith(f"{root}/")]
            for root in ("", _DATA_DIR)
        }
        return [
            read_files(names, basePath=self.path + root)
            for root, names in files_by_root.items()
            if names
        ]

    def _scan(self, manifest: Manifest, files: list[str]) -> DataFrame:
        scans = self._scans(manifest, files)
        columns = (self._schema(manifest) or scans[0].schema).names
        return union_all(scan.select(*map(quoted, columns)) for scan in scans)
