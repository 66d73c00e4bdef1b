"""Shared sources, sinks and configuration for the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditloom.session import PARTITIONS_PER_CORE, SHUFFLE_PARTITIONS_KEY
from creditloom.sources.files import find_first_existing
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import SCHEMAS
from creditloom.sources.tables import table_path
from creditloom.sources.workspace import generate_unique_path, is_local

BATCH_BYTES_PER_CORE = 512 * 2**20
STATE_PARTITIONS_SETTING = "spark.creditloom.streaming.statePartitions"
MIN_CLUSTER_STATE_PARTITIONS = 200
ANY_FILE_AGE = "36500d"  # By default Spark ignores files more than a week older than the newest file.

# State never expires, so store it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema, capping micro-batch size based on cluster cores."""
    find_first_existing(spark, [table_path(data_dir, name)])
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The file source rejects a plain path to a single file, but accepts a glob matching a file or a directory.
    path_glob = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=ANY_FILE_AGE
    )
    return reader.parquet(path_glob)


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side combine, so every duplicate of a hot key would be shuffled to one
    task. Each Arrow batch is deduplicated first to limit this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~batch.select(keys).to_pandas().duplicated()))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def build_append_writer(rows: DataFrame, path: str) -> DataStreamWriter:
    """Build a stream writer that appends to a Parquet table with exactly-once semantics."""
    return rows.writeStream.format("parquet").option("path", path)


def get_state_partitions(spark: SparkSession) -> int:
    """Return the state partition count for a new query. Spark fixes it for the lifetime of the checkpoint.

    ``spark.creditloom.streaming.statePartitions`` takes precedence. If unset, a cluster uses at least 200
    partitions, because it may have only a few executors when the query first starts.
    """
    if configured_partitions := spark.conf.get(STATE_PARTITIONS_SETTING, None):
        return int(configured_partitions)
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) or cores)
    if is_local(spark):
        return shuffle_partitions
    return max(
        shuffle_partitions, PARTITIONS_PER_CORE * cores, MIN_CLUSTER_STATE_PARTITIONS
    )


def run(
    spark: SparkSession, output_dir: str, every: str | None, **sinks: DataStreamWriter
) -> None:
    """Run the sinks concurrently until available input is processed or, if ``every`` is set, until any query stops."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = {
        name: spark.conf.get(name, default) for name, default in STATE_SETTINGS.items()
    }
    queries = []
    try:
        with _override_startup_conf(
            spark, settings | {SHUFFLE_PARTITIONS_KEY: get_state_partitions(spark)}
        ):
            for name, sink in sinks.items():
                checkpoint_dir = f"{output_dir}/checkpoints/{name}"
                queries.append(
                    sink.option("checkpointLocation", checkpoint_dir)
                    .trigger(**trigger)
                    .start()
                )
        should_stop = any if every else all
        while not should_stop([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def upsert_streaming_aggregation(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    name: str,
    output_dir: str | None,
    every: str | None,
    quarantine_df: DataFrame | None = None,
) -> DataFrame:
    """Materialize a streaming aggregation as table ``name`` by upserting each micro-batch's changed rows."""
    spark = aggregated_df.sparkSession
    output_dir = output_dir or generate_unique_path(spark, name)
    table = KeyedTable(spark, f"{output_dir}/{name}", aggregated_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            # The batch was written before a restart, but Spark only commits its state if it is recomputed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    sinks = {
        name: aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    }
    if quarantine_df is not None:
        sinks["quarantine"] = build_append_writer(
            quarantine_df, f"{output_dir}/quarantine"
        )
    run(spark, output_dir, every, **sinks)
    return table.read()


@contextmanager
def _override_startup_conf(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily override the session configuration, which a streaming query copies at startup."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
