"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be overwritten while it is being read, and an interrupted append leaves partial
output. So each write goes to a new directory and becomes visible only once a manifest under
`versions/` lists it. Files are never overwritten or deleted: readers get snapshot isolation, and a
failed write leaves only orphan files. A table supports one writer at a time.

Upserts are merge-on-read: updated rows are written as a separate patch, so an upsert costs only its
own rows. Readers anti-join the patches until they are compacted, either by `compact` or
automatically once they grow too large.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, isnotnull, lit, xxhash64
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from starloom.filesystem import FileSystem
from starloom.operators.keyed import (
    SchemaDriftError,
    anti_join,
    select_non_null,
    detect_schema_drift,
    union_by_name,
)
from starloom.operators.sizing import estimate_size_bytes, is_broadcastable
from starloom.scratch import materialize, materialize_with_count, write_with_metrics

# Patches too large to broadcast are compacted once they exceed this fraction of the base data.
MAX_PATCH_FRACTION = 0.25
# Hash keys make up much of a table, and unlike Snappy, zstd compresses hex strings by half.
COMPRESSION = "zstd"
# Materialize a batch to measure its size only if its estimate is within this fraction of the table.
_MAX_PROBED_FRACTION = 0.25
_PATCH_NO_FIELD = StructField("_patch_no", LongType())

Scan = Callable[[SparkSession, StructType, Sequence[str]], DataFrame]


def scan_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet from `paths`. With no paths, return a relation the optimizer knows is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return spark.range(0).select(inline(lit(None).cast(ArrayType(schema)))).limit(0)


def scan_converted(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Like `scan_parquet`, but cast each column to its type in `schema`; failed casts are null."""
    columns = [
        col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]
    dfs = [spark.read.parquet(path).select(*columns) for path in paths]
    return union_by_name(dfs) if dfs else scan_parquet(spark, schema, paths)


class Batch(NamedTuple):
    """A writer ID and its increasing batch number. A table applies each batch at most once."""

    writer: str
    number: int


class Version(NamedTuple):
    """A table snapshot, including the last batch committed by each writer."""

    number: int
    schema: StructType | None
    key: list[str] = []
    paths: list[str] = []
    patches: list[str] = []
    batches: dict[str, int] = {}
    last_patch_no: int = 0
    is_compaction: bool = False

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        if batch is None or batch.writer not in self.batches:
            return False
        return batch.number <= self.batches[batch.writer]

    def written_only_by(self, writer: str) -> bool:
        """Return whether the table is empty or every write was a batch from `writer`."""
        return not self.paths or set(self.batches) == {writer}

    def rows(self, spark: SparkSession, scan: Scan = scan_parquet) -> DataFrame:
        """Read this snapshot with its patches applied."""
        if not self.patches:
            return scan(spark, self.schema, self.paths)
        return union_by_name(self.parts(spark, scan))

    def parts(
        self, spark: SparkSession, scan: Scan = scan_parquet
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unpatched base rows and the rows from each patched key's latest patch."""
        patch_df = self.patch_rows(spark)
        unpatched_df = anti_join(
            scan(spark, self.schema, self.paths), patch_df, self.key
        )
        if len(self.patches) > 1:
            patch_df = _filter_latest_patch(patch_df, self.key)
        return unpatched_df, patch_df.select(*self.schema.names)

    def patch_rows(self, spark: SparkSession) -> DataFrame:
        """Read all patch rows, including superseded ones, with their patch numbers."""
        return scan_parquet(
            spark, StructType([*self.schema, _PATCH_NO_FIELD]), self.patches
        )

    def file_schema(self, spark: SparkSession) -> StructType:
        """Return the physical schema of the data files, which may differ from the declared one."""
        return spark.read.parquet(*self.paths).drop(_PATCH_NO_FIELD.name).schema


class Table:
    """A versioned table at `location`. If `schema` is omitted, the first write determines it."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self.key = list(key)
        self._seen_number = 0

    def version(self, number: int | None = None) -> Version:
        """Return a snapshot, by default the latest. Version 0 precedes the first write."""
        number = self._last_number() if number is None else number
        if not number:
            return Version(0, self.schema, self.key)
        manifest = json.loads(self._files.read_text(self._version_file(number)))
        for field in ("paths", "patches"):
            listed_paths = manifest.get(field, [])
            manifest[field] = [
                path if ":/" in path else f"{self._root}/{path}"
                for path in listed_paths
            ]
        manifest["schema"] = StructType.fromJson(manifest["schema"])
        return Version(**{"key": self.key, **manifest})

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the result."""
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.location}")
        return version.rows(self.spark)

    def changes(self, after: int, until: Version) -> Version | None:
        """Return the appends and patches since version `after`, or None after a full overwrite."""
        if not after:
            return until
        paths, patches = [], []
        for previous, current in pairwise(
            map(self.version, range(after, until.number + 1))
        ):
            if current.is_compaction:
                continue
            if current.paths[: len(previous.paths)] != previous.paths:
                return None
            paths += current.paths[len(previous.paths) :]
            patches += current.patches[len(previous.patches) :]
        return until._replace(paths=paths, patches=patches)

    def ensure(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        version = self.version()
        if not version.number:
            self._publish(version)

    def start_from(self, source: Version) -> None:
        """Create the table as a shallow clone of a snapshot or of unpartitioned Parquet data.

        Data files are immutable, so the clone shares them and its cost is independent of data size.
        """
        version = self.version()
        if version.number:
            raise FileExistsError(f"There is a table at {self.location} already")
        paths = [self._files.qualify(path) for path in source.paths]
        cloned_fields = {
            "paths": paths,
            "patches": source.patches,
            "last_patch_no": source.last_patch_no,
        }
        self._publish(_record_batch(version, None)._replace(**cloned_fields))

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with `rows`."""
        version = _validate_or_adopt_schema(
            self.version()._replace(schema=self.schema), rows
        )
        if not version.includes(batch):
            self._replace(_record_batch(version, batch), rows)

    def append(
        self, rows: DataFrame, batch: Batch | None = None, label: str = "rows"
    ) -> None:
        """Append `rows`, whose keys must be new, without reading or rewriting existing data."""
        self._update(self.version(), rows, None, batch, label)

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, new: DataFrame | None = None
    ) -> None:
        """Upsert `rows`, replacing all existing rows with the same keys without reading them.

        `new` holds rows whose keys are known to be new; they are appended in the same commit.
        Raises `SchemaDriftError` before writing anything if the schema differs from the table's.
        """
        self._update(self.version(), new, rows, batch)

    def appended_as(self, label: str) -> DataFrame:
        """Read the rows appended with `label`. Labels are lost when the table is compacted."""
        version = self.version()
        paths = [
            path
            for path in version.paths
            if posixpath.basename(path).startswith(f"{label}-")
        ]
        return scan_parquet(self.spark, version.schema, paths)

    def look_up(self, rows: DataFrame, how: str, *columns: Column) -> DataFrame:
        """Join `rows`, which must be unique by key, to the table's `columns` on the table key.

        Only those columns and the key are scanned, and a large table is not shuffled for a small
        batch. A large batch keeps its partitioning, so one just grouped by key is not reshuffled.
        """
        target_df = self.read().select(*self.key, *columns)
        is_small_batch = estimate_size_bytes(
            rows
        ) <= _MAX_PROBED_FRACTION * estimate_size_bytes(target_df)
        if not is_broadcastable(target_df) and (
            is_small_batch or is_broadcastable(rows.select(*self.key))
        ):
            rows = materialize(rows)
            if is_broadcastable(keys_df := rows.select(*self.key)):
                target_df = target_df.join(keys_df, self.key, "left_semi")
        return rows.join(target_df, self.key, how)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table yet. `rows` must be unique by key."""
        return self.look_up(rows, "left_anti")

    def insert_if_absent(self, rows: DataFrame) -> None:
        """Append the rows whose key is not in the table yet. See `unseen`."""
        self.append(self.unseen(rows))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Replace the rows matching a key in `changes_df` with `merge_fn(matched_df, changes_df)`.

        `merge_fn` must return rows for every key it receives, because a small table is passed to it
        in full.
        """
        version = self.version()
        if version.includes(batch):
            return
        target_df = version._replace(schema=version.schema or changes_df.schema).rows(
            self.spark
        )
        if not version.paths or is_broadcastable(target_df):
            merged_df = merge_fn(target_df, changes_df)
            self._replace(
                _record_batch(_validate_or_adopt_schema(version, merged_df), batch),
                merged_df,
            )
        else:
            changes_df = materialize(changes_df)
            matched_df = target_df.join(changes_df, self.key, "left_semi").select(
                *target_df.columns
            )
            self._update(
                version, None, merge_fn(materialize(matched_df), changes_df), batch
            )

    def compact(self) -> None:
        """Merge patches into the base data and rebalance file sizes after many small writes."""
        version = self.version()
        rebalanced_df = version.rows(self.spark).hint("rebalance")
        self._replace(version._replace(is_compaction=True), rebalanced_df)

    def unused_folders(self) -> list[str]:
        """List data directories the latest snapshot does not reference, for retention cleanup."""
        version = self.version()
        data_dir = f"{self.location}/data"
        referenced_dirs = set(map(posixpath.basename, version.paths + version.patches))
        return [
            f"{data_dir}/{name}"
            for name in self._files.names(data_dir)
            if name not in referenced_dirs
        ]

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.location)

    @cached_property
    def _root(self) -> str:
        return self._files.qualify(self.location)

    def _version_file(self, number: int) -> str:
        return f"{self.location}/versions/{number:010}.json"

    def _last_number(self) -> int:
        """Find the latest version by exponential search; gapless numbering avoids a listing."""
        number, step = self._seen_number, 1
        while step:
            found = self._files.exists(self._version_file(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        self._seen_number = number
        return number

    def _replace(self, version: Version, rows: DataFrame) -> None:
        paths = self._write(rows.select(*version.schema.names), "rows")
        self._publish(version._replace(paths=paths, patches=[]))

    def _update(
        self,
        version: Version,
        new: DataFrame | None,
        upserts_df: DataFrame | None,
        batch: Batch | None,
        label: str = "rows",
    ) -> None:
        for df in (new, upserts_df):
            version = version if df is None else _validate_or_adopt_schema(version, df)
        if version.includes(batch):
            return
        column_names = version.schema.names
        paths = []
        patches = []
        if new is not None:
            paths += self._write(new.select(*column_names), label)
        if upserts_df is not None and version.paths:
            patches += self._write_patch(version, upserts_df)
        elif upserts_df is not None:
            paths += self._write(upserts_df.select(*column_names), label)

        next_version = _record_batch(version, batch)._replace(
            paths=version.paths + paths,
            patches=version.patches + patches,
            last_patch_no=version.last_patch_no + len(patches),
        )
        if paths or patches or batch or not version.number:
            self._publish(next_version)
        if patches and self._has_heavy_patches(next_version):
            self._fold_patches()

    def _fold_patches(self) -> None:
        """Compact the patches by rewriting the table, unless they contain mostly new keys.

        In that case the patch files are promoted to base files, and one small patch resolves the
        overlapping keys.
        """
        version = self.version()._replace(is_compaction=True)
        patch_df = version.patch_rows(self.spark)
        base_df = scan_parquet(self.spark, version.schema, version.paths)
        combined_df = union_by_name(
            [base_df.withColumn(_PATCH_NO_FIELD.name, lit(0)), patch_df]
        )
        key_hash = xxhash64(*version.key)
        overlap_hashes_df, overlap_count = materialize_with_count(
            select_non_null(combined_df, *version.key, _PATCH_NO_FIELD.name)
            .groupBy(key_hash.alias("_hash"))
            .agg(
                (F.min(_PATCH_NO_FIELD.name) < F.max(_PATCH_NO_FIELD.name)).alias(
                    "_in_several"
                )
            )
            .filter("_in_several")
        )
        if overlap_count and (
            not is_broadcastable(overlap_hashes_df)
            or overlap_count > MAX_PATCH_FRACTION * patch_df.count()
        ):
            self._replace(version, version.rows(self.spark))
            return

        patches = []
        if overlap_count:
            # Hash collisions are harmless: a colliding key is just patched with its own rows.
            join_condition = [key_hash == col("_hash"), *map(isnotnull, version.key)]
            overlap_df = materialize(
                combined_df.join(overlap_hashes_df, join_condition, "left_semi")
            )
            patches = self._write_patch(
                version, _filter_latest_patch(overlap_df, version.key)
            )
        self._publish(
            version._replace(
                paths=version.paths + version.patches,
                patches=patches,
                last_patch_no=version.last_patch_no + len(patches),
            )
        )

    def _write_patch(self, version: Version, rows: DataFrame) -> list[str]:
        patch_no = (
            lit(version.last_patch_no + 1).cast("long").alias(_PATCH_NO_FIELD.name)
        )
        return self._write(rows.select(*version.schema.names, patch_no), "patch")

    def _has_heavy_patches(self, version: Version) -> bool:
        patch_df = scan_parquet(self.spark, version.schema, version.patches)
        if is_broadcastable(patch_df):
            return False
        base_df = scan_parquet(self.spark, version.schema, version.paths)
        return estimate_size_bytes(patch_df) > MAX_PATCH_FRACTION * estimate_size_bytes(
            base_df
        )

    def _write(self, rows: DataFrame, label: str) -> list[str]:
        """Write a new data directory and return its path in a list, or `[]` if it has no rows."""
        output_dir = f"{self._root}/data/{label}-{uuid.uuid4().hex}"

        def write_parquet(observed_df: DataFrame) -> DataFrame:
            observed_df.write.parquet(output_dir, compression=COMPRESSION)
            return scan_parquet(self.spark, rows.schema, [output_dir])

        _, metrics = write_with_metrics(rows, write_parquet, row_count=count("*"))
        return [output_dir] if metrics["row_count"] else []

    def _publish(self, version: Version) -> None:
        """Commit `version` under the next number; fails if another writer committed it first."""
        manifest = version._replace(number=version.number + 1)._asdict()
        manifest["schema"] = version.schema.jsonValue()
        # Store the table's own files as relative paths so that it can be moved or copied.
        for field in ("paths", "patches"):
            manifest[field] = [
                path.removeprefix(f"{self._root}/") for path in manifest[field]
            ]
        self._files.create_text(
            self._version_file(manifest["number"]), json.dumps(manifest)
        )


def _filter_latest_patch(patch_df: DataFrame, key: Sequence[str]) -> DataFrame:
    latest_df = patch_df.groupBy(*key).agg(
        F.max(_PATCH_NO_FIELD.name).alias(_PATCH_NO_FIELD.name)
    )
    return patch_df.join(latest_df, latest_df.columns, "left_semi")


def _record_batch(version: Version, batch: Batch | None) -> Version:
    """Return `version` with the write recorded. Writes with no batch share one anonymous writer."""
    writer, batch_number = batch or ("", version.number)
    return version._replace(
        batches={**version.batches, writer: batch_number}, is_compaction=False
    )


def _validate_or_adopt_schema(version: Version, rows: DataFrame) -> Version:
    """Return `version` after checking `rows` for schema drift; adopt their schema if unset."""
    if version.schema is None:
        return version._replace(schema=rows.schema)
    if drifts := detect_schema_drift(version.schema, rows.schema):
        raise SchemaDriftError(drifts)
    return version
