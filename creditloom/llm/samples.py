"""Size-bounded training samples that keep the fitted model small enough to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    log2,
    octet_length,
    xxhash64,
)

from creditloom.functions.draws import uniform
from creditloom.llm.documents import StagedTable, configure_arrow_batch_size
from creditloom.llm.words import ROW_BYTES
from creditloom.sources.workspace import stage

LEVELS_PER_HALVING = 32


@dataclass(frozen=True)
class Sample:
    """Distinct sampled ``(label, text)`` pairs and the number of distinct texts per label before sampling."""

    texts: DataFrame
    population: dict


def text_sizes(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``text_hash``, ``size`` and the given columns for each non-null text."""
    size = octet_length("text").cast("long") + ROW_BYTES
    non_null_docs = docs.where(col("text").isNotNull())
    return non_null_docs.select(
        xxhash64("text").alias("text_hash"), size.alias("size"), *columns
    )


def sample_within_budget(
    docs: DataFrame, labelled_sizes: DataFrame, max_bytes: int
) -> Sample:
    """Sample whole, distinct texts totalling at most ``max_bytes``, with an equal budget for each label.

    ``labelled_sizes`` is the output of ``text_sizes`` with a ``label`` column, for the rows eligible for training. If
    a label's texts fit its budget, all of them are included. Sampling depends only on the texts. Their hashes are
    bucketed into levels of decreasing width, so only one total per level and label is sorted, and only the sampled
    texts are shuffled.
    """
    level = floor(-log2(1 - uniform("sample", "text_hash")) * LEVELS_PER_HALVING)
    distinct = (
        labelled_sizes.dropna(subset="label")
        .groupBy("label", "text_hash")
        .agg(F.max("size").alias("size"))
    )
    distinct = stage(distinct.withColumn("level", level))
    population = dict(distinct.groupBy("label").count().collect())
    label_budget = max_bytes // max(len(population), 1)

    eligible = distinct.where(col("size") <= label_budget)
    cumulative_size = F.sum("size").over(
        Window.partitionBy("label").orderBy(desc("level"))
    )
    levels = (
        eligible.groupBy("label", "level")
        .agg(F.sum("size").alias("size"))
        .withColumn("spent", cumulative_size)
    )
    cutoffs = (
        levels.where(col("spent") <= label_budget)
        .groupBy("label")
        .agg(F.min("level").alias("lowest"))
    )
    sampled = eligible.join(broadcast(cutoffs), "label").where(
        col("level") >= col("lowest")
    )
    hashed_docs = configure_arrow_batch_size(docs).select(
        xxhash64("text").alias("text_hash"), "text"
    )
    texts = StagedTable.stage(sampled.select("text_hash", "label")).join_to_texts(
        hashed_docs, "text_hash"
    )
    return Sample(stage(texts.select("label", "text").distinct()), population)
