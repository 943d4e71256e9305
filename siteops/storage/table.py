"""A Parquet table with atomic commits.

Spark can neither merge into plain Parquet nor overwrite it safely. Each write therefore goes to a
new directory, and is then committed by a numbered manifest listing the table's current paths::

    silver/daily_equipment/data/<write id>/part=202406/*.parquet
    silver/daily_equipment/manifests/0000000007.json

An interrupted write creates no manifest, so readers continue to see the previous revision. Files
are never overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, coalesce, col, lit, pmod, shiftright
from pyspark.sql.types import StructType

from siteops.functions.columns import quoted
from siteops.functions.dates import month_key
from siteops.operators.unions import union_by_name, union_with_label
from siteops.storage.files import Files
from siteops.storage.scratch import cached

APPENDS_PER_COMPACTION = 48

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = 0
_IS_EARLIER_COLUMN = "_is_earlier"
_APPENDED_PREFIX = "data/appended-"
_ORDERED_PREFIX = "data/ordered-"
_MANAGED_PREFIXES = (_APPENDED_PREFIX, _ORDERED_PREFIX)

CommitMetadata = Mapping[str, Any]


class SchemaMismatch(ValueError):
    """A batch's column names or types don't match the table schema."""


class TableNotFound(LookupError):
    """Nothing has been written to the table yet."""


@dataclass(frozen=True)
class TableSpec:
    """A table's warehouse location and storage layout.

    Rows are sorted by ``key``. ``partition`` builds the expression for each row's integer partition
    ID. Updates rewrite only the affected partitions, and the partition count must be small enough
    to list, as with monthly partitions. ``unpublished`` columns are internal to the table's job.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partition: Callable[[], Column] | None = None
    unpublished: tuple[str, ...] = ()

    @property
    def address(self) -> tuple[str, str]:
        return self.layer, self.name


def partition_by_month(column: str) -> Callable[[], Column]:
    return lambda: month_key(column)


def partition_by_id_range(
    column: str, bits: int = 15, num_partitions: int = 1024
) -> Callable[[], Column]:
    """Partition by ranges of 2^``bits`` IDs. The modulo caps the partition count for sparse IDs."""
    return lambda: pmod(shiftright(column, bits), lit(num_partitions))


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    schema: dict | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def _flatten_partition_paths(partition_paths: Mapping[str, list[str]]) -> list[str]:
    return [path for paths in partition_paths.values() for path in paths]


class Table:
    """A manifest-backed Parquet table.

    Write methods accept ``metadata``: small values, such as a job's read offset, that are committed
    atomically with the data so the two always stay consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        after_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._files = Files(spark, folder)
        self._after_commit = after_commit

    def exists(self) -> bool:
        return self._manifest().schema is not None

    def note(self, name: str, default: Any = None) -> Any:
        return self._manifest().notes.get(name, default)

    def revision(self) -> int:
        """Return the current revision, which equals the number of commits."""
        manifest_name = self._files.last_name(f"{self.folder}/manifests/*.json")
        return int(manifest_name.removesuffix(".json")) if manifest_name else 0

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        manifest = self._manifest()
        selected_paths = [
            path
            for partition, paths in manifest.parts.items()
            for path in paths
            if partitions is None
            or int(partition) in partitions
            or not path.startswith(_MANAGED_PREFIXES)
        ]
        df = self._load(self._schema(manifest), selected_paths)
        if partitions is None or all(
            path.startswith(_MANAGED_PREFIXES) for path in selected_paths
        ):
            return df
        # External data registered by ``adopt`` may contain rows from any partition.
        return df.filter(self._part().isin(list(partitions)))

    def published(self) -> DataFrame:
        """Read the table without the columns that its writer marked as unpublished."""
        return self.read().drop(*self.note("unpublished", []))

    def read_as_of(self, revision: int) -> DataFrame:
        """Read the table snapshot at the given revision."""
        return self._load(
            self._schema(self._manifest()),
            _flatten_partition_paths(self._manifest(revision).parts),
        )

    def read_since(self, revision: int) -> DataFrame:
        """Read data written or registered after the given revision, scanning no other files."""
        manifest = self._manifest()
        previous_paths = set(_flatten_partition_paths(self._manifest(revision).parts))
        added_paths = [
            path
            for path in _flatten_partition_paths(manifest.parts)
            if path not in previous_paths
        ]
        return self._load(self._schema(manifest), added_paths)

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition IDs of the rows in ``df``."""
        return {row[0] for row in df.select(self._part()).distinct().collect()}

    def parts(self) -> set[int]:
        """Return the IDs of the stored partitions."""
        return set(map(int, self._manifest().parts))

    def last_batch(self) -> int:
        """Return the last batch ID committed under the "batch" metadata key, or -1 if none."""
        return self.note("batch", -1)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this is a retry of the last batch. Older IDs raise ``ValueError``."""
        last_batch_id = self.last_batch()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.folder} is past batch {batch_id}; was its checkpoint lost?"
            )
        return batch_id == last_batch_id

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self._commit(_Manifest(), schema, {}, None)

    def adopt(
        self,
        schema: StructType,
        external_path: str,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Register external Parquet data in place, unless it is already registered.

        Columns missing from the data at ``external_path`` are read as null.
        """
        manifest = self._manifest()
        path = Files(self.spark, external_path).absolute(external_path)
        if path not in _flatten_partition_paths(manifest.parts):
            schema = self._aligned(self._load(schema, []), manifest).schema
            updated_paths = {
                str(_DEFAULT_PARTITION): [
                    *manifest.parts.get(str(_DEFAULT_PARTITION), []),
                    path,
                ]
            }
            self._commit(manifest, schema, manifest.parts | updated_paths, metadata)

    def append(
        self, df: DataFrame, metadata: CommitMetadata | None = None, gather: bool = True
    ) -> DataFrame:
        """Append rows, matching columns by name, and read back only the appended rows.

        The first write sets the table schema. ``gather`` shuffles rows by table partition; without
        it, each task writes a file to every partition it has rows for.
        """
        manifest = self._manifest()
        df = self._aligned(df, manifest)
        written_paths = self._write(df, ordered=False, gather=gather)
        updated_paths = {
            partition: manifest.parts.get(partition, []) + paths
            for partition, paths in written_paths.items()
        }
        self._commit(manifest, df.schema, manifest.parts | updated_paths, metadata)
        return self._load(df.schema, _flatten_partition_paths(written_paths))

    def append_once(
        self, df: DataFrame, batch_id: int, metadata: CommitMetadata | None = None
    ) -> None:
        """Append a batch idempotently, skipping a retry of the last committed batch."""
        if not self.has_applied(batch_id):
            self.compact()
            self.append(df, {**(metadata or {}), "batch": batch_id})

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge appends into one sorted write for partitions that reach the compaction threshold.

        Compacted data is skipped, so each row is rewritten only once however long a stream runs.
        """
        manifest = self._manifest()
        appended_paths = {
            partition: [path for path in paths if path.startswith(_APPENDED_PREFIX)]
            for partition, paths in manifest.parts.items()
        }
        paths_to_compact = {
            partition: paths
            for partition, paths in appended_paths.items()
            if len(paths) >= APPENDS_PER_COMPACTION
        }
        if not paths_to_compact:
            return
        schema = StructType.fromJson(manifest.schema)
        written_paths = self._write(
            transform(self._load(schema, _flatten_partition_paths(paths_to_compact))),
            ordered=True,
        )
        partition_paths = dict(manifest.parts)
        for partition, old_paths in paths_to_compact.items():
            partition_paths[partition] = [
                path for path in partition_paths[partition] if path not in old_paths
            ] + written_paths.get(partition, [])
        self._commit(manifest, schema, partition_paths, None)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the table's data and schema with ``df``."""
        self._commit(
            self._manifest(), df.schema, self._write(df, ordered=True), metadata
        )

    def replace_parts(
        self,
        partitions: Collection[int],
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        earlier: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other partitions unchanged.

        Rows from ``earlier`` are also written if their key isn't present in ``df``.
        """
        manifest = self._manifest()
        if self.spec.partition and not all(
            path.startswith(_MANAGED_PREFIXES)
            for path in _flatten_partition_paths(manifest.parts)
        ):
            raise ValueError(
                "adopted history holds rows of any part, so none can be replaced"
            )
        df = self._aligned(df, manifest)
        unchanged_paths = {
            partition: paths
            for partition, paths in manifest.parts.items()
            if int(partition) not in partitions
        }
        written_paths = (
            self._write(df, ordered=True, earlier=earlier) if partitions else {}
        )
        if unexpected_partitions := sorted(
            partition for partition in written_paths if int(partition) not in partitions
        ):
            raise ValueError(
                f"rows fall outside the parts being replaced: {unexpected_partitions}"
            )
        self._commit(manifest, df.schema, unchanged_paths | written_paths, metadata)

    def upsert(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Upsert by key: replace matching rows, insert new ones and keep the rest.

        Keys must be unique in ``df``, and a row's key must determine its partition.
        """
        key_columns = self.spec.key
        if not key_columns:
            raise ValueError(f"{self.spec.name} has no key to upsert by")
        if not self.exists():
            self.replace(df, metadata)
            return
        with cached(self._aligned(df, self._manifest())) as batch_df:
            partitions = (
                self.parts_of(batch_df) if self.spec.partition else {_DEFAULT_PARTITION}
            )
            self.replace_parts(
                partitions, batch_df, metadata, earlier=self.read(partitions)
            )

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes for a retention job to delete."""
        paths = _flatten_partition_paths(self._manifest().parts)
        referenced_dirs = {
            path.split("/")[1] for path in paths if path.startswith(_MANAGED_PREFIXES)
        }
        data_dirs = self._files.names(f"{self.folder}/data/*")
        return [
            f"{self.folder}/data/{name}"
            for name in data_dirs
            if name not in referenced_dirs
        ]

    def _part(self) -> Column:
        default = lit(_DEFAULT_PARTITION)
        return (
            coalesce(self.spec.partition(), default) if self.spec.partition else default
        )

    def _aligned(self, df: DataFrame, manifest: _Manifest) -> DataFrame:
        if manifest.schema is None:
            return df
        table_types = _get_column_types(StructType.fromJson(manifest.schema))
        batch_types = _get_column_types(df.schema)
        if table_types != batch_types:
            raise SchemaMismatch(
                f"{self.spec.name} has {table_types}, but the batch has {batch_types}"
            )
        return df.select(*map(quoted, table_types))

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            empty_df = self.spark.range(0).limit(0)
            return empty_df.select(lit(None).cast(schema).alias("row")).select("row.*")
        # Read each external path separately, as it may have a different partition layout.
        managed_paths = [
            f"{self.folder}/{path}"
            for path in paths
            if path.startswith(_MANAGED_PREFIXES)
        ]
        external_path_groups = [
            [path] for path in paths if not path.startswith(_MANAGED_PREFIXES)
        ]
        reader = self.spark.read.schema(schema)
        df = union_by_name(
            reader.parquet(*group)
            for group in [managed_paths, *external_path_groups]
            if group
        )
        return df.select(*map(quoted, schema.names))

    def _write(
        self,
        df: DataFrame,
        ordered: bool,
        gather: bool = True,
        earlier: DataFrame | None = None,
    ) -> dict[str, list[str]]:
        """Write to a new directory and return the output paths by partition."""
        path = (_ORDERED_PREFIX if ordered else _APPENDED_PREFIX) + uuid.uuid4().hex
        partition_columns = [_PARTITION_COLUMN] if self.spec.partition else []
        if earlier is not None:
            if not self.spec.key:
                raise ValueError(f"{self.spec.name} has no key to supersede rows by")
            df = union_with_label(_IS_EARLIER_COLUMN, {False: df, True: earlier})
        if partition_columns:
            df = df.withColumn(_PARTITION_COLUMN, self._part())
        if ordered and self.spec.key:
            sort_columns = [*partition_columns, *map(quoted, self.spec.key)]
            df = df.repartitionByRange(*sort_columns)
            if earlier is not None:
                df = _drop_superseded_rows(df, sort_columns)
            df = df.sortWithinPartitions(*sort_columns)
        elif partition_columns and gather:
            # Rebalance so that each task doesn't write a small file to every partition.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.partitionBy(partition_columns).parquet(f"{self.folder}/{path}")
        if not partition_columns:
            return {str(_DEFAULT_PARTITION): [path]}
        partition_dirs = self._files.names(
            f"{self.folder}/{path}/{_PARTITION_COLUMN}=*"
        )
        return {name.partition("=")[2]: [f"{path}/{name}"] for name in partition_dirs}

    def _manifest(self, revision: int | None = None) -> _Manifest:
        revision = self.revision() if revision is None else revision
        if not revision:
            return _Manifest()
        return _Manifest(
            **json.loads(self._files.read_text(self._manifest_path(revision)))
        )

    def _manifest_path(self, revision: int) -> str:
        return f"{self.folder}/manifests/{revision:010d}.json"

    def _schema(self, manifest: _Manifest) -> StructType:
        if manifest.schema is None:
            raise TableNotFound(f"there is no table at {self.folder}")
        return StructType.fromJson(manifest.schema)

    def _commit(
        self,
        base_manifest: _Manifest,
        schema: StructType,
        partition_paths: dict[str, list[str]],
        metadata: CommitMetadata | None,
    ) -> None:
        metadata = {
            "unpublished": self.spec.unpublished,
            **base_manifest.notes,
            **(metadata or {}),
        }
        new_manifest = _Manifest(
            base_manifest.number + 1,
            schema.toNullable().jsonValue(),
            partition_paths,
            metadata,
        )
        self._files.create_text(
            self._manifest_path(new_manifest.number), json.dumps(asdict(new_manifest))
        )
        self._after_commit()


def _drop_superseded_rows(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Drop existing rows whose key has a new row.

    The input is already range-partitioned by key, so the window needs no extra shuffle.
    """
    has_new_row = bool_or(~col(_IS_EARLIER_COLUMN)).over(
        Window.partitionBy(*key_columns)
    )
    flagged_df = df.withColumn("_superseded", col(_IS_EARLIER_COLUMN) & has_new_row)
    return flagged_df.filter("NOT _superseded").drop(_IS_EARLIER_COLUMN, "_superseded")


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
