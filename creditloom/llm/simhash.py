"""Near-duplicate detection using SimHash fingerprints and pivot-based similarity search.

By the triangle inequality, two fingerprints within Hamming distance k differ by at most k in their distance to any
pivot. Pairs that exceed this bound for any pivot are pruned, and the remaining candidates are verified exactly.

Pivot distances also provide the blocking keys for candidate generation. One pivot is zero, and 32 *grid pivots* each
set a disjoint pair of bits. Flipping a bit changes the distance to all of them by the same amount, except for the
pivot that sets that bit. So, relative to their distance to zero, near-duplicate fingerprints differ in at most k grid
coordinates. The coordinates are assigned round-robin to bands, and each way of omitting k bands yields a bucket, or
*cell*. Near-duplicate fingerprints share at least one cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from creditloom.llm.components import (
    find_connected_components,
    replace_with_roots,
    union_sets,
)
from creditloom.llm.documents import (
    StagedTable,
    make_block_udf,
    select_id_and_text,
    to_keyed_rows,
    row_key,
)
from creditloom.llm.words import ODD_MULTIPLIER, expand_ranges, list_array, split_words
from creditloom.sources.workspace import stage

SHINGLE_SEED = 42
GRID_PIVOTS = 32
SCATTERED_PIVOTS = 31
PIVOTS = np.array(
    [
        0,
        *(0b11 << 2 * i for i in range(GRID_PIVOTS)),
        *(xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(SCATTERED_PIVOTS)),
    ],
    np.uint64,
)
BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
# Cells with more fingerprints than this are not scanned; their members are rebucketed into midpoint cells instead.
CELL_ROWS = 1024
SWEEP_ROWS = 50_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shared_bands: int = 4,
) -> DataFrame:
    """Return each document's ``fingerprint`` (bigint) and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; no such pair is missed. Raising
    ``shared_bands`` produces more, smaller cells and only affects performance. Four is suitable for up to a few
    billion distinct texts.

    Returns one row per input row, including duplicates. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null texts and texts without words have fingerprint zero and are matched like any other; tied bit votes
    resolve to 0. Rows with null ids are also matched, and ``component_id`` is null only if every id in the component
    is null. Other columns are ignored, and empty input produces empty output.
    """
    members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, shared_bands
    )
    component = coalesce("leader.doc_id", "key.doc_id").alias("component_id")
    return representatives.join_to(members, "group", "left").select(
        "key.doc_id", "fingerprint", component
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shared_bands: int = 4,
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` component, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Rows with the same id and text are deduplicated to one.
    """
    members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, shared_bands
    )
    key_counts = (
        representatives.join_to(members, "group")
        .groupBy("key", (col("key") == col("leader")).alias("leads"))
        .count()
    )
    duplicate_keys = StagedTable.stage(
        key_counts.where(~col("leads") | (col("count") > 1)).select("key", "leads")
    )
    deduplicated = duplicate_keys.join_to_texts(to_keyed_rows(docs), "key", "left_anti")
    duplicated_representatives = StagedTable.stage(duplicate_keys.table.where("leads"))
    if duplicated_representatives.rows:
        copies = duplicated_representatives.join_to_texts(
            to_keyed_rows(docs), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            copies.groupBy("key").agg(
                min_by("row", xxhash64(to_json("row"))).alias("row")
            )
        )
    return deduplicated.select("row.*")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, shared_bands: int
) -> tuple[DataFrame, StagedTable]:
    """Return ``key, fingerprint, group`` per row, and the representative key (``leader``) of each multi-row group."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    simhash_udf = make_block_udf(
        lambda texts: {
            "bits": compute_fingerprints(texts, shingle_words).view(np.int64)
        },
        "bits bigint",
    )
    fingerprints = stage(
        select_id_and_text(docs).select(
            row_key(), simhash_udf("text")["bits"].alias("fingerprint")
        )
    )
    roots = find_connected_components(
        find_near_duplicate_edges(
            stage(fingerprints.select("fingerprint").distinct()),
            max_distance,
            shared_bands,
        )
    )
    members = replace_with_roots(
        fingerprints.withColumn("group", col("fingerprint")), "group", roots
    )
    representative = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    groups = members.groupBy("group").agg(
        representative.alias("leader"), F.count("*").alias("rows")
    )
    return members, StagedTable.stage(groups.where(col("rows") > 1).drop("rows"))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    widths = np.repeat(widths, shingle_counts)
    tokens = words.values.take(
        expand_ranges(expand_ranges(words.offsets[:-1], shingle_counts), widths)
    )
    shingles = pc.binary_join(
        list_array(tokens, widths), pa.scalar(b" ", tokens.type)
    ).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
        "<u8",
        len(shingles),
    )

    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    byte_lanes = hashes.view(np.uint8).reshape(-1, 8).T
    votes = [
        np.bincount(bin_offsets + lane, minlength=256 * len(texts)).reshape(-1, 256)
        @ BYTE_BITS
        for lane in byte_lanes
    ]
    return (
        np.packbits(
            2 * np.hstack(votes) > shingle_counts[:, None], axis=1, bitorder="little"
        )
        .view("<u8")
        .ravel()
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, shared_bands: int = 4
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within ``max_distance`` bits.
    """
    if (
        max_distance < 0
        or shared_bands < 1
        or max_distance + shared_bands > GRID_PIVOTS
    ):
        raise ValueError(
            f"Distance and shared bands must be at least 0 and 1, and together at most {GRID_PIVOTS}"
        )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in _iter_cell_ids(
                compute_pivot_distances(batch["fingerprint"].to_numpy()),
                max_distance,
                shared_bands,
            ):
                yield pa.record_batch(
                    {"cell": cells, "fingerprint": batch["fingerprint"]}
                )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, members in _rebatch_by_cell(batches):
            yield _link_cell_members(cells, members, max_distance)

    bucketed = fingerprints.mapInArrow(assign_cells, "cell bigint, fingerprint bigint")
    skewed_cells = StagedTable.stage(
        bucketed.groupBy("cell").count().where(col("count") > CELL_ROWS).select("cell")
    )
    if skewed_cells.rows:
        skewed_members = (
            skewed_cells.join_to(bucketed, "cell", "left_semi")
            .select("fingerprint")
            .distinct()
        )
        bucketed = skewed_cells.join_to(bucketed, "cell", "left_anti").unionByName(
            _expand_to_midpoint_cells(skewed_members, max_distance)
        )
    return (
        bucketed.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(build_edges, "a bigint, b bigint")
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint to each pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).view(
        np.int8
    )


def _iter_cell_ids(
    table: np.ndarray, max_distance: int, shared_bands: int
) -> Iterator[np.ndarray]:
    """Yield cell ids for each band combination, hashed from its index and the grid coordinates in those bands."""
    coordinates = (table[:, 1 : GRID_PIVOTS + 1] - table[:, :1]) // 2 + 1
    packed = (
        coordinates.astype(np.uint64)
        << np.arange(0, 2 * GRID_PIVOTS, 2, dtype=np.uint64)
    ).sum(axis=1)
    num_bands = max_distance + shared_bands
    for combination_id, bands in enumerate(
        combinations(range(num_bands), shared_bands)
    ):
        mask = sum(
            0b11 << 2 * coordinate
            for coordinate in range(GRID_PIVOTS)
            if coordinate % num_bands in bands
        )
        yield (
            (packed & np.uint64(mask)) * ODD_MULTIPLIER + np.uint64(combination_id)
        ).view(np.int64)


def _expand_to_midpoint_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to a cell for every point within half of ``max_distance``, rounded up.

    Near-duplicate pairs share at least one such cell, and the radius bounds the size of each cell.
    """
    radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(64), size)
    ]
    exploded = fingerprints.withColumn(
        "flip", explode(lit(np.array(flip_masks, np.uint64).view(np.int64)))
    )
    return exploded.select(
        col("fingerprint").bitwiseXOR(col("flip")).alias("cell"), "fingerprint"
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by cell into two-row ``[cells, fingerprints]`` arrays without splitting any cell."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if buffer.shape[1] >= SWEEP_ROWS:
            complete, buffer = np.hsplit(
                buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
            )
            yield complete
    yield buffer


def _link_cell_members(
    cells: np.ndarray, members: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare cell members with similar first-pivot distances and return edges from members to their component root."""
    fingerprints, members = np.unique(members, return_inverse=True)
    distances = compute_pivot_distances(fingerprints)
    order = np.lexsort([distances[members, 0], cells])
    cells, members = cells[order], members[order]
    popcounts = distances[members, 0]
    roots = np.arange(len(fingerprints))
    active = np.arange(len(cells))
    for gap in count(1):
        active = active[active + gap < len(cells)]
        active = active[
            (cells[active + gap] == cells[active])
            & (popcounts[active + gap] - popcounts[active] <= max_distance)
        ]
        if not len(active):
            break
        pairs = np.stack([members[active], members[active + gap]])
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        left, right = pairs[
            :,
            np.abs(distances[pairs[0]] - distances[pairs[1]]).max(axis=1)
            <= max_distance,
        ]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        union_sets(roots, left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )
