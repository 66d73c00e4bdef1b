"""A merge-on-read Parquet table whose upsert cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from creditloom.operators.joins import ROW_OVERHEAD_BYTES, skew_aware_join
from creditloom.operators.rows import latest_per_key
from creditloom.sources import files
from creditloom.sources.key_ranges import paths_holding, write_range_partitioned
from creditloom.sources.versions import (
    find_first_published,
    publish,
    list_version_folders,
)

FOLD_EVERY = 8
LAYOUT_FILE = "_layout.json"


class KeyedTable:
    """A table that keeps the row with the highest ``order`` values per key, breaking ties by the latest write.

    Each upsert publishes its rows as a new part, and parts are merged on read. Every 8th part compacts the previous 7,
    every 64th the previous 63, and so on, so the number of active parts grows logarithmically with the upsert count.
    If ``ranged_by`` names a bigint column, files are range-partitioned by it so that lookups can skip most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
        ranged_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.order = order
        self.ranged_by = ranged_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._after_last_upsert: dict[int, str] | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table using the metadata stored under ``path``."""
        parts = _list_active_parts(spark, path)
        if not parts:
            raise FileNotFoundError(f"No table is stored in {path}")
        metadata = files.read_json(spark, f"{parts[max(parts)]}/{LAYOUT_FILE}")
        return cls(spark, path, StructType.fromJson(metadata.pop("schema")), **metadata)

    @property
    def upserts(self) -> int:
        return max(self._parts(), default=0)

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed. Batch ids start at 0, with one upsert per batch."""
        return batch_id < self.upserts

    def live_folders(self) -> list[str]:
        """Return the active part folders, oldest first. All others have been compacted and can be deleted."""
        return list(self._parts().values())

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``changes``, which must have unique keys. A micro-batch that is already committed is skipped."""
        parts = self._parts()
        next_version = max(parts, default=0) + 1
        if batch_id is not None and batch_id + 1 < next_version:
            return
        retained_parts = {
            version: folder
            for version, folder in parts.items()
            if version <= next_version - _count_upserts_in_part(next_version)
        }
        parts_to_compact = [
            self._scan([folder])
            for version, folder in parts.items()
            if version not in retained_parts
        ]
        merged_df = self._merge([*parts_to_compact, changes.select(*self.schema.names)])
        metadata = dict(
            schema=self.schema.jsonValue(),
            keys=self.keys,
            order=self.order,
            ranged_by=self.ranged_by,
        )
        self._after_last_upsert = None
        with publish(self.spark, self.path, next_version) as folder:
            if self.ranged_by:
                write_range_partitioned(merged_df, folder, self.ranged_by, self.keys)
            else:
                merged_df.write.parquet(folder)
            files.write_json(self.spark, f"{folder}/{LAYOUT_FILE}", metadata)
        self._after_last_upsert = retained_parts | {next_version: folder}

    def read(self) -> DataFrame:
        return self._merge([self._scan([folder]) for folder in self.live_folders()])

    def read_matching(self, lookup_keys: DataFrame, num_keys: int) -> DataFrame:
        """Return the current rows whose ``ranged_by`` value is in the single-column DataFrame ``lookup_keys``.

        The ``ranged_by`` value must never change for a given primary key. Only files whose range covers a lookup key
        are read. If the lookup keys fit within the broadcast threshold, rows are filtered during the scan and only
        matches are shuffled.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            size_bytes = num_keys * ROW_OVERHEAD_BYTES
            return skew_aware_join(
                df,
                lookup_keys,
                self.ranged_by,
                identity=self.keys[0],
                how="left_semi",
                table_bytes=size_bytes,
            )

        candidate_paths = paths_holding(
            lookup_keys.select(self.ranged_by), self.live_folders()
        )
        return self._merge(
            [self._scan(paths) for paths in candidate_paths if paths], filter_by_keys
        )

    def _parts(self) -> dict[int, str]:
        """Return the active parts, from cache after a successful upsert and from storage otherwise.

        Caching is safe because the table has a single writer.
        """
        return self._after_last_upsert or _list_active_parts(self.spark, self.path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _merge(
        self,
        parts: list[DataFrame],
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        if not parts:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        df = reduce(
            DataFrame.unionByName,
            (part.withColumn("_part", lit(i)) for i, part in enumerate(parts)),
        )
        if row_filter:
            df = row_filter(df)
        if len(parts) > 1:
            df = latest_per_key(df, self.keys, [*self.order, "_part"])
        return df.select(*self.schema.names)


def _list_active_parts(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the active part folders by version, oldest first, using one listing and skipping compacted parts."""
    folders = list_version_folders(spark, path)
    parts = {}
    version = next(
        (
            candidate
            for candidate in reversed(folders)
            if find_first_published(spark, folders[candidate])
        ),
        0,
    )
    while version:
        parts[version] = find_first_published(spark, folders.get(version, []))
        if not parts[version]:
            raise FileNotFoundError(f"Part {version} of the table in {path} is gone")
        version -= _count_upserts_in_part(version)
    return dict(reversed(parts.items()))


def _count_upserts_in_part(number: int) -> int:
    """Return how many upserts the part with this version number contains."""
    return (
        1
        if number % FOLD_EVERY
        else FOLD_EVERY * _count_upserts_in_part(number // FOLD_EVERY)
    )
