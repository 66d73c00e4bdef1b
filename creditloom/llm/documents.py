"""Shared Spark helpers for the corpus operators: row keys, staged tables with size metrics and Arrow text UDFs."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.llm import sieve
from creditloom.llm.words import iter_block_slices
from creditloom.operators.joins import (
    ROW_OVERHEAD_BYTES,
    fits_broadcast,
    skew_aware_join,
)
from creditloom.sources.workspace import stage_with_metrics

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**23


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches in the DataFrame's session to a few megabytes, unless the user already set a size."""
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return df


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return configure_arrow_batch_size(docs).select(
        col("doc_id").cast("long"), col("text").cast("string")
    )


def row_key() -> Column:
    """Build a composite key of ID and text hash that identifies documents even when IDs are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


@dataclass(frozen=True)
class StagedTable:
    """A materialized table and its measured size, which determines the join strategy."""

    table: DataFrame
    rows: int
    size_bytes: int

    @classmethod
    def stage(cls, df: DataFrame, row_bytes: Column | int = 0) -> StagedTable:
        """Materialize and measure ``df``. ``row_bytes`` is the size of a row's strings and arrays."""
        total_bytes = F.sum(lit(row_bytes).cast("long") + ROW_OVERHEAD_BYTES)
        staged_df, metrics = stage_with_metrics(df, rows=count("*"), size=total_bytes)
        return cls(staged_df, metrics["rows"], metrics["size"] or 0)

    def join_to(
        self, fact_df: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join with a broadcast if this table is small, otherwise with a shuffle that splits skewed keys."""
        return skew_aware_join(
            fact_df, self.table, join_key, how=how, table_bytes=self.size_bytes
        )

    def join_to_texts(
        self, text_df: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        """Join like ``join_to``, for rows that are more expensive to shuffle than to rescan.

        If this table is too large to broadcast but its keys fit a Bloom filter, rows it rules out skip the shuffle.
        """
        if fits_broadcast(self.size_bytes) or self.rows > sieve.MAX_SIFTED_KEYS:
            return self.join_to(text_df, join_key, how)
        candidate_df, unmatched_df = sieve.split_by_bloom_filter(
            text_df, self.table, join_key, self.rows
        )
        joined = self.join_to(candidate_df, join_key, how)
        return (
            joined
            if how in ("inner", "left_semi")
            else joined.unionByName(unmatched_df, allowMissingColumns=True)
        )

    def renamed(self, **column_mapping: str) -> StagedTable:
        return StagedTable(
            self.table.withColumnsRenamed(column_mapping), self.rows, self.size_bytes
        )


@dataclass(frozen=True)
class _PickleByValue:
    value: Any

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(df: DataFrame, value: Any) -> Broadcast:
    """Broadcast a value of bounded size, along with its class definition, using the DataFrame's Spark context."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(value))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def make_block_udf(
    func: Callable[[pa.Array], Mapping[str, Any]], schema_ddl: str
) -> Callable[[Column | str], Column]:
    """Create a struct-valued Arrow UDF from a function that maps a block of texts to one array per column."""
    schema = arrow_schema(schema_ddl)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(dict(func(texts[block])), schema).to_struct_array()
            for block in iter_block_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

    return arrow_udf(process_batch, StructType.fromDDL(schema_ddl))
