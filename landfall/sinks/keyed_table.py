"""Upserts and deletes on plain Parquet, for jobs that update a table incrementally.

Layout under the table's folder::

    rows/<label>.<attempt>/_bucket=<n>/   data files for one bucket of one write
    versions/<number>.json                manifest of each bucket's writes after a batch

A merge writes its changes and compacts only the buckets that have accumulated too many, and a
lookup reads only the buckets for its keys. The cost of a batch therefore scales with the data it
touches rather than with the table size.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from landfall.operators.joins import broadcast_if_small, join_skewed
from landfall.operators.ordered import get_latest_per_key
from landfall.sinks.folders import Folder, create_empty_df
from landfall.sinks.scratch import stage

_INITIAL_BUCKETS = 8
_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class _Version:
    """A table snapshot. ``layers`` maps each bucket to its writes and byte sizes, oldest first."""

    number: int = -1
    batch: int = -1
    buckets: int = _INITIAL_BUCKETS
    layers: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    note: Any = None

    def size(self) -> int:
        return sum(size for writes in self.layers.values() for size in writes.values())


@dataclass(frozen=True)
class KeyedTable:
    """A persistent table with one row per key, updated by batches with increasing ids.

    A batch is committed when its version file is published, so merges are atomic and idempotent.
    Rows are bucketed by ``bucket_by``, which defaults to the full key. The bucket count grows when
    the average bucket size exceeds ``bucket_bytes``, and a bucket is compacted once it has more
    than ``max_change_sets`` change sets. Concurrent writers are not supported.
    """

    folder: Folder
    schema: str
    key: Sequence[str]
    bucket_by: Sequence[str] = ()
    max_change_sets: int = 16
    bucket_bytes: int = 128 << 20

    def _version_file(self, number: int) -> Folder:
        return self.folder / "versions" / f"{number}.json"

    def _load(self, number: int) -> _Version:
        if number < 0:
            return _Version()
        return _Version(**json.loads(self._version_file(number).read()))

    def _version(self, before: int | None = None) -> _Version:
        """Return the latest version, or the latest one preceding batch ``before``.

        Uses binary search to avoid a directory listing.
        """
        low, high = -1, 0
        while self._version_file(high).exists():
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            if self._version_file(mid).exists():
                low = mid
            else:
                high = mid
        version = self._load(low)
        while before is not None and version.number >= 0 and version.batch >= before:
            version = self._load(version.number - 1)
        return version

    def note(self) -> Any:
        """Return the metadata committed with the latest batch, or None before the first merge."""
        return self._version().note

    def _path(self, write_id: str, bucket: str) -> str:
        return (self.folder / "rows" / write_id / f"_bucket={bucket}").path

    def superseded_paths(self) -> list[str]:
        """List folders not needed by readers or a replay of the last batch, for retention jobs."""

        def get_referenced_paths(numbers: Iterable[int]) -> set[str]:
            layers = (
                item for number in numbers for item in self._load(number).layers.items()
            )
            return {
                self._path(write_id, bucket)
                for bucket, writes in layers
                for write_id in writes
            }

        latest = self._version().number
        return sorted(
            get_referenced_paths(range(latest))
            - get_referenced_paths([latest - 1, latest])
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        """Cast columns to the table's schema, since a key's hash depends on its data types."""
        types = {
            column.name: column.dataType for column in StructType.fromDDL(self.schema)
        }
        return df.withColumns(
            {c: df[c].cast(types[c]) for c in df.columns if c in types}
        )

    def _bucket(self, num_buckets: int) -> str:
        return f"pmod(xxhash64({', '.join(self.bucket_by or self.key)}), {num_buckets}) AS _bucket"

    def read(
        self, before: int | None = None, *, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``.

        The table is empty until the first merge. ``matching`` filters rows by a subset of the key
        columns. If that subset includes all bucket columns, non-matching buckets are pruned.
        """
        version = self._version(before)
        if matching is None or not version.layers:
            return self._read(version.layers)
        keys_df = stage(self._typed(matching).distinct())
        layers = version.layers
        if set(self.bucket_by or self.key) <= set(keys_df.columns):
            bucket_rows = (
                keys_df.selectExpr(self._bucket(version.buckets)).distinct().collect()
            )
            matched_buckets = {str(bucket) for (bucket,) in bucket_rows}
            layers = {
                bucket: writes
                for bucket, writes in layers.items()
                if bucket in matched_buckets
            }
        return self._read(layers, broadcast_if_small(keys_df))

    def _read(
        self, layers: Mapping[str, Mapping[str, int]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        bucket_paths = [
            [self._path(write_id, bucket) for write_id in layers[bucket]]
            for bucket in layers
        ]
        if not bucket_paths:
            return create_empty_df(spark, self.schema)

        def scan(paths: list[str]) -> DataFrame:
            reader = spark.read.schema(
                f"{self.schema}, _batch bigint, _deleted boolean"
            )
            df = reader.parquet(*paths)
            if keys_df is None:
                return df
            return join_skewed(df, keys_df, keys_df.columns, "left_semi")

        df = scan([paths[0] for paths in bucket_paths])
        if change_paths := [path for paths in bucket_paths for path in paths[1:]]:
            changes_df = scan(change_paths)
            if max(map(len, bucket_paths)) > 2:
                changes_df = get_latest_per_key(changes_df, self.key, ["_batch"])
            df = apply_upserts(df, changes_df, self.key)
        return df.where("NOT _deleted").drop("_batch", "_deleted")

    def _write(
        self, label: str, df: DataFrame, num_buckets: int
    ) -> dict[str, dict[str, int]]:
        bucketed_df = self._typed(df).selectExpr("*", self._bucket(num_buckets))
        rebalanced_df = bucketed_df.hint("rebalance", "_bucket")
        path = (self.folder / "rows").write(
            label, rebalanced_df, partition_by=["_bucket"]
        )
        write_dir = Folder(self.folder.spark, path)
        buckets = [
            bucket_path.rpartition("=")[2]
            for bucket_path in write_dir.glob("_bucket=*")
        ]
        write_id = path.rpartition("/")[2]
        return {
            bucket: {write_id: (write_dir / f"_bucket={bucket}").size()}
            for bucket in buckets
        }

    def _compacted(self, version: _Version) -> _Version:
        num_buckets = version.buckets
        while version.size() > num_buckets * self.bucket_bytes:
            num_buckets *= _GROWTH_FACTOR
        layers_to_compact = {
            bucket: writes
            for bucket, writes in version.layers.items()
            if num_buckets > version.buckets or len(writes) > 1 + self.max_change_sets
        }
        if not layers_to_compact:
            return version
        df = self._read(layers_to_compact).selectExpr(
            "*", f"{version.batch}L AS _batch", "false AS _deleted"
        )
        unchanged_layers = {
            bucket: writes
            for bucket, writes in version.layers.items()
            if bucket not in layers_to_compact
        }
        compacted_layers = self._write(f"compacted_{version.batch}", df, num_buckets)
        return replace(
            version, buckets=num_buckets, layers=unchanged_layers | compacted_layers
        )

    def merge(
        self,
        batch_id: int,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        note: Any = None,
    ) -> None:
        """Apply ``upserts`` and delete the keys in ``deletes``. A key must not appear in both.

        ``note`` is any small JSON value. It is committed with the batch, so it can track progress.
        """
        latest = self._version()
        if batch_id <= latest.batch:
            if self._version(before=batch_id + 1).batch == batch_id:
                return
            raise ValueError(
                f"Batch {batch_id} is older than the last one in {self.folder.path}"
            )
        changes_df = upserts.selectExpr(
            "*", f"{batch_id}L AS _batch", "false AS _deleted"
        )
        if deletes is not None:
            tombstones_df = deletes.selectExpr(
                *self.key, f"{batch_id}L AS _batch", "true AS _deleted"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        layers = dict(latest.layers)
        for bucket, new_layer in self._write(
            f"changes_{batch_id}", changes_df, latest.buckets
        ).items():
            layers[bucket] = {**layers.get(bucket, {}), **new_layer}
        version = self._compacted(
            _Version(latest.number + 1, batch_id, latest.buckets, layers, note)
        )
        self._version_file(version.number).publish(json.dumps(asdict(version)).encode())

    def merge_next(
        self, upserts: DataFrame, deletes: DataFrame | None = None, note: Any = None
    ) -> None:
        """Merge as the next batch. Skip if the table exists and there are no changes or note."""
        latest = self._version()
        if latest.number >= 0 and note is None:
            upserts = stage(upserts)
            deletes = deletes and stage(deletes)
            if upserts.isEmpty() and (deletes is None or deletes.isEmpty()):
                return
        self.merge(latest.batch + 1, upserts, deletes, note)

    def synchronize(
        self,
        source_df: DataFrame,
        *,
        matching: DataFrame | None = None,
        note: Any = None,
    ) -> None:
        """Sync the table, or its ``matching`` rows, with ``source_df`` by merging only the diff."""
        if not self._version().layers:
            self.merge_next(source_df, note=note)
            return
        source_df = stage(source_df)
        existing_df = self.read(matching=matching)
        self.merge_next(
            join_skewed(source_df, existing_df, existing_df.columns, "left_anti"),
            join_skewed(existing_df, source_df, self.key, "left_anti"),
            note,
        )


def apply_upserts(df: DataFrame, upserts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``df`` with ``upserts`` added, replacing existing rows that have the same key."""
    return join_skewed(df, upserts, key, "left_anti").unionByName(upserts)
