"""Document sharding over a hierarchy of regions, racks and shards, using only built-in Spark functions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from creditloom.functions.json_documents import nested_literal
from creditloom.operators.ranking import add_row_numbers

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Its expected fraction of the rows equals its fraction of the total weight."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order."""
    racks = [shard // shards_per_rack for shard in range(num_shards)]
    return [
        Shard(rack // racks_per_region, rack, shard) for shard, rack in enumerate(racks)
    ]


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], output_col: str = "shard", seed: int = 0
) -> DataFrame:
    """Add or replace a column with each document's shard, determined only by ``doc_id``, the tree and the seed.

    Applies weighted rendezvous hashing at each level, starting from the root. Every child gets an exponentially
    distributed score, with its weight as the rate, from the hash of the id and the child. The lowest score is
    selected, with ties broken by the lower child number. Scores are independent between children, so a row only moves
    into or out of a subtree whose weight changed. Adding a shard in a new region therefore moves rows only to that
    shard; adding one to an existing rack also moves some rows to its neighbours.

    Requires no shuffle. Rows with the same id share a shard, as do all rows with a null id, and duplicate rows are
    preserved. Text is not read, so null, empty and long values have no effect. Other columns are preserved regardless
    of their names, and empty input produces empty output.
    """
    if not tree or len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("A tree needs at least one shard, and each shard only once")
    if not all(0 < leaf.weight < math.inf for leaf in tree):
        raise ValueError("Shard weights must be positive and finite")
    assigned = docs.select(struct("*").alias("row"), lit(0).alias("node"))
    for depth, level in enumerate(LEVELS):
        hash_cols = [
            lit(seed),
            lit(level),
            col("row.doc_id").cast("long"),
            *LEVELS[:depth],
        ]
        assigned = assigned.withColumn(
            "child",
            _select_child(_children_by_parent(tree, depth)[col("node")], hash_cols),
        )
        assigned = assigned.withColumns(
            {level: col("child.number"), "node": col("child.node")}
        )
    return assigned.select(_with_field(output_col, col("shard"))).select("row.*")


def assign_slots(sharded: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Add or replace ``slot``, a contiguous zero-based row number within each ``shard``, ordered by the id's hash.

    Hash ordering mixes sources and time periods for training. A range sort spreads each shard across many tasks. Rows
    with equal or null ids get consecutive slots, ordered by a hash of their ``tie_breakers`` columns.
    """
    sort_keys = {
        "draw": xxhash64(lit("slot"), "doc_id"),
        "tie": xxhash64(lit("tie"), *tie_breakers),
        # Allows range partitioning to split a large group of identical rows.
        "origin": spark_partition_id(),
    }
    keyed = sharded.select(
        struct("*").alias("row"),
        "shard",
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    return (
        add_row_numbers(keyed, list(sort_keys), ["shard"])
        .select(_with_field("slot", col("place")))
        .select("row.*")
    )


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], path: str, seed: int = 0
) -> None:
    """Write documents to a new Parquet directory partitioned by shard. Each file holds a contiguous slot range."""
    numbered = assign_slots(assign_shards(docs, tree, seed=seed), ["text"])
    numbered.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _children_by_parent(tree: Sequence[Shard], depth: int) -> Column:
    """Return a level's nodes grouped by parent, with their ``number``, total ``weight`` and index (``node``)."""
    weights: dict[tuple, float] = defaultdict(float)
    for *path, weight in sorted(map(astuple, tree)):
        weights[tuple(path[: depth + 1])] += weight
    children = defaultdict(list)
    for node, (path, weight) in enumerate(weights.items()):
        children[path[:-1]].append({"number": path[-1], "weight": weight, "node": node})
    return nested_literal(
        list(children.values()),
        "array<array<struct<number int, weight double, node int>>>",
    )


def _select_child(children: Column, hash_cols: Sequence[Column | str]) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(*hash_cols, child["number"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (-log(uniform) / child["weight"]).alias("wait"), child.alias("child")
        )

    return array_min(transform(children, score_child))["child"]


def _with_field(name: str, value: Column) -> Column:
    return col("row").withField(f"`{name}`", value).alias("row")
