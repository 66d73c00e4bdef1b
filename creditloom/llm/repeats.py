"""Exact substring deduplication of a corpus using partitioned suffix arrays.

A *window* is a substring of the minimum match length, identified by its start offset. Its *anchor* is its minimizer,
the position whose next eight bytes have the lowest hash, and its *core* is the third of the window that starts at the
anchor. Equal windows have equal cores, and adjacent windows usually share an anchor, so a text splits into a small
number of runs of windows.

1. Count cores by hash. A run whose core occurs once contains no duplicates, so its text is never shuffled.
2. Extract the remaining runs as *pieces* and deduplicate them. When too many distinct pieces share a core, split them
   into shorter runs with longer cores until no core is skewed.
3. Partition the pieces by core to co-locate equal windows. Each task adds its pieces batch by batch to a
   log-structured set of suffix arrays (``suffix_index``), which compares the actual bytes.

Each step emits the windows it has proved unique. All remaining windows are duplicates, so no result has to be joined
back to the many copies of a piece.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from creditloom.llm.documents import (
    ARROW_BATCH_BYTES,
    StagedTable,
    arrow_schema,
    select_id_and_text,
    row_key,
)
from creditloom.llm.suffix_index import IndexFamily
from creditloom.llm.words import (
    ODD_MULTIPLIER,
    iter_block_slices,
    lengths_to_offsets,
    sliding_window_starts,
    flatten_text_bytes,
)
from creditloom.session import get_shuffle_partitions
from creditloom.sources.workspace import stage

MIN_BYTES = 200
ANCHOR_BYTES = 8
CHUNK_WINDOWS = 2**16
# Cores with more distinct pieces than this are split. Each pass shrinks the anchor offset segments by SPLIT_FACTOR.
CORE_PIECES = 512
SPLIT_FACTOR = 6
BATCH_BYTES = 2**19
TASK_BYTES = 2**23
RUN_COLUMNS = "doc_id bigint, text_hash bigint, start int, end int, core bigint"
PIECE_COLUMNS = "doc_id bigint, text_hash bigint, start int, lead int, piece binary"
RANGE_COLUMNS = "doc_id bigint, text_hash bigint, start int, end int"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed byte ``spans`` and remaining bytes (``kept``).

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position, in
    any text. Overlapping occurrences count and all occurrences are removed, so no tie-breaking is needed. Spans are
    maximal, zero-based and end-exclusive. They may split a character, which is why ``kept`` is binary. Each task
    indexes about ``task_bytes`` of text and uses roughly 12 times that in memory; raise it to run fewer tasks on
    large executors.

    Returns one row per input row, including rows with null ids; duplicate rows count as copies of each other. Null
    text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_bytes < 3 * ANCHOR_BYTES:
        raise ValueError(f"Repeats must be at least {3 * ANCHOR_BYTES} bytes long")
    texts = select_id_and_text(docs).select(
        row_key(), coalesce("text", lit("")).cast("binary").alias("data")
    )
    size = length("data")
    eligible_texts = texts.where(size >= min_bytes)
    all_windows = eligible_texts.select(
        "key", lit(0).alias("start"), (size - min_bytes + 1).alias("end")
    )

    candidates = _subtract_ranges(
        all_windows, _find_runs_with_unique_cores(eligible_texts, min_bytes)
    )
    unique = _find_unique_windows(
        _extract_pieces(candidates.join_to_texts(texts, "key"), min_bytes),
        min_bytes,
        task_bytes,
    )
    duplicates = _subtract_ranges(
        candidates.table.select("key", inline("ranges")), unique
    )

    spans = _to_byte_spans(coalesce("ranges", array()), min_bytes)
    with_spans = duplicates.join_to_texts(texts, "key", "left").select(
        "key.doc_id", "data", spans.alias("spans")
    )
    gaps = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", size),
        lambda start, end: substring("data", start + 1, end - start),
    )
    # Casting between string and binary preserves the bytes.
    remaining_bytes = array_join(gaps.cast("array<string>"), "").cast("binary")
    return with_spans.select(
        "doc_id",
        size.cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def _subtract_ranges(ranges: DataFrame, parts: DataFrame) -> StagedTable:
    """Subtract disjoint ``parts`` from non-touching ``ranges`` and return the maximal remaining ranges per key.

    A remaining range starts at a range start or a part end, unless a range also ends or a part also starts there.
    """
    bounds = ranges.select(
        "key", col("start").alias("opens"), col("end").alias("closes")
    ).union(parts.select(struct("doc_id", "text_hash"), "end", "start"))
    bounds_by_key = bounds.groupBy("key").agg(
        *(collect_set(name).alias(name) for name in ("opens", "closes"))
    )
    starts = sort_array(array_except("opens", "closes"))
    ends = sort_array(array_except("closes", "opens"))
    remaining = bounds_by_key.select(
        "key", arrays_zip(starts.alias("start"), ends.alias("end")).alias("ranges")
    )
    return StagedTable.stage(
        remaining.where(F.size("ranges") > 0), 32 * F.size("ranges")
    )


def _to_byte_spans(ranges: Column, width: int) -> Column:
    """Merge sorted window ranges into the maximal byte spans they cover."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] + width - 1 < right["start"], lit(True))

    first_ranges = F.filter(
        ranges, lambda current, i: has_gap(get(ranges, i - 1), current)
    )
    last_ranges = F.filter(
        ranges, lambda current, i: has_gap(current, get(ranges, i + 1))
    )
    return zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: first.withField("end", last["end"] + width - 1),
    )


def iter_anchor_runs(
    data: bytes, start: int, end: int, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split a window range into runs that share an anchor, yielding ``(starts, ends, anchors)`` for each chunk."""
    num_offsets = _num_anchor_offsets(width)
    for chunk_start in range(start, end, CHUNK_WINDOWS):
        chunk_end = min(chunk_start + CHUNK_WINDOWS, end)
        positions = np.arange(chunk_start, chunk_end + num_offsets - 1, dtype=np.uint64)
        hashes = (
            np.ndarray(len(positions), "<u8", data, chunk_start, strides=1)
            * ODD_MULTIPLIER
        )
        minima = hashes & np.uint64(0xFFFFFFFF00000000) | positions
        covered = 1
        while covered < num_offsets:
            step = min(covered, num_offsets - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        bounds = np.concatenate(
            [
                [chunk_start],
                chunk_start + 1 + np.flatnonzero(minima[1:] != minima[:-1]),
                [chunk_end],
            ]
        )
        yield bounds[:-1], bounds[1:], minima[bounds[:-1] - chunk_start].astype(
            np.uint32
        )


def _num_anchor_offsets(width: int) -> int:
    """Return the number of possible anchor offsets within a window."""
    return width - width // 3 + 1


def _build_keyed_batch(
    source: pa.RecordBatch, rows: np.ndarray | list, columns: dict, schema: pa.Schema
) -> pa.RecordBatch:
    keys = {
        name: source[name].take(pa.array(rows, pa.int64()))
        for name in ("doc_id", "text_hash")
    }
    return pa.record_batch(keys | columns, schema)


def _find_runs_with_unique_cores(texts: DataFrame, width: int) -> DataFrame:
    schema = arrow_schema(RUN_COLUMNS)
    core_bytes = width // 3

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["data"], BATCH_BYTES)
        ):
            runs = []
            for row, data in enumerate(block["data"].to_pylist()):
                for starts, ends, anchors in iter_anchor_runs(
                    data, 0, len(data) - width + 1, width
                ):
                    cores = [
                        xxhash.xxh3_64_intdigest(data[pos : pos + core_bytes])
                        for pos in anchors.tolist()
                    ]
                    runs.append(
                        (
                            np.full(len(starts), row),
                            starts,
                            ends,
                            np.array(cores, np.uint64),
                        )
                    )
            rows, starts, ends, cores = map(np.concatenate, zip(*runs))
            yield _build_keyed_batch(
                block,
                rows,
                {"start": starts, "end": ends, "core": cores.view(np.int64)},
                schema,
            )

    run_aggs = (
        F.max(name).alias(name) for name in ("doc_id", "text_hash", "start", "end")
    )
    runs_by_core = (
        texts.select("key.*", "data")
        .mapInArrow(extract_runs, RUN_COLUMNS)
        .groupBy("core")
    )
    return runs_by_core.agg(count("*").alias("runs"), *run_aggs).where(col("runs") == 1)


def _extract_pieces(candidate_texts: DataFrame, width: int) -> DataFrame:
    """Extract the bytes of each run in the candidate ``ranges``, with the anchor's offset into them as ``lead``."""
    schema = arrow_schema(PIECE_COLUMNS)

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row, (data, ranges) in enumerate(
            zip(batch["data"].to_pylist(), batch["ranges"].to_pylist())
        ):
            for window_range in ranges:
                for runs in iter_anchor_runs(
                    data, window_range["start"], window_range["end"], width
                ):
                    for start, end, anchor in zip(
                        *(values.tolist() for values in runs)
                    ):
                        yield row, start, anchor - start, data[start : end + width - 1]

    def build_piece_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for records in batched(
                iter_pieces(batch), 1 + ARROW_BATCH_BYTES // (2 * width)
            ):
                rows, starts, anchor_offsets, pieces = zip(*records)
                yield _build_keyed_batch(
                    batch,
                    rows,
                    {"start": starts, "lead": anchor_offsets, "piece": pieces},
                    schema,
                )

    return candidate_texts.select("key.*", "data", "ranges").mapInArrow(
        build_piece_batches, PIECE_COLUMNS
    )


def _split_pieces_by_segment(
    pieces: DataFrame, segment_size: int, width: int
) -> DataFrame:
    """Split pieces where their windows' anchor offsets cross a segment boundary, deduplicate, and add ``core``.

    The core consists of the bytes shared by all windows with an anchor offset in that segment. Duplicated pieces get
    a null ``start``, since none of their windows is unique.
    """
    anchor_offset = col("lead")
    last_offset = anchor_offset - (length("piece") - width)
    segment_ids = sequence(
        floor(last_offset / segment_size).cast("int"),
        floor(anchor_offset / segment_size).cast("int"),
    )
    min_offset = greatest(col("number") * segment_size, last_offset)
    max_offset = least(col("number") * segment_size + segment_size - 1, anchor_offset)
    parts = pieces.withColumn("number", explode(segment_ids)).withColumns(
        {
            "piece": substring(
                "piece", anchor_offset - max_offset + 1, max_offset - min_offset + width
            ),
            "start": col("start") + anchor_offset - max_offset,
            "lead": max_offset,
        }
    )
    start = when(count("*") == 1, F.max("start")).alias("start")
    deduplicated = parts.groupBy("piece", "lead").agg(
        start, *(F.max(name).alias(name) for name in ("doc_id", "text_hash"))
    )
    segment_start = anchor_offset - anchor_offset % segment_size
    num_offsets = least(lit(segment_size), _num_anchor_offsets(width) - segment_start)
    return deduplicated.withColumn(
        "core",
        xxhash64(
            segment_start,
            substring(
                "piece", anchor_offset - segment_start + 1, width - num_offsets + 1
            ),
        ),
    )


def _find_candidate_pieces(pieces: DataFrame, width: int) -> tuple[DataFrame, int]:
    """Return the distinct pieces that need comparing, split until no core is skewed, and their total size in bytes.

    Cores whose pieces are all duplicated are skipped, since all of their windows are known duplicates.
    """
    candidate_dfs = []
    total_bytes = 0
    segment_size = _num_anchor_offsets(width)
    while True:
        pieces = stage(_split_pieces_by_segment(pieces, segment_size, width))
        core_stats = pieces.groupBy("core").agg(
            (count("start") > 0).alias("undecided"),
            ((count("*") > CORE_PIECES) & lit(segment_size > 1)).alias("crowded"),
            F.sum(length("piece")).alias("size"),
        )
        core_stats = StagedTable.stage(core_stats.where("undecided"))
        bytes_by_skew = dict(core_stats.table.groupBy("crowded").sum("size").collect())
        pieces = core_stats.join_to_texts(pieces, "core")
        candidate_dfs.append(pieces.where("not crowded"))
        total_bytes += bytes_by_skew.get(False, 0)
        if True not in bytes_by_skew:
            return functools.reduce(DataFrame.unionByName, candidate_dfs), total_bytes
        pieces = pieces.where("crowded")
        segment_size = math.ceil(segment_size / SPLIT_FACTOR)


def _find_unique_windows(pieces: DataFrame, width: int, task_bytes: int) -> DataFrame:
    """Return the ranges of windows in ``pieces`` that occur exactly once."""
    schema = arrow_schema(RANGE_COLUMNS)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = IndexFamily(width)
        metadata = []
        sizes = []
        for block in (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["piece"], BATCH_BYTES)
        ):
            data, offsets = flatten_text_bytes(block["piece"])
            index.add(data, sliding_window_starts(offsets, width)[0])
            metadata.append(block.select(["doc_id", "text_hash", "start"]))
            sizes.append(np.diff(offsets))
        if not metadata:
            return
        metadata = pa.concat_batches(metadata)
        offsets = lengths_to_offsets(np.concatenate(sizes))
        is_window_start = np.zeros(offsets[-1], bool)
        is_window_start[sliding_window_starts(offsets, width)[0]] = True
        starts, ends = (
            np.flatnonzero(np.diff(is_window_start & ~index.matched(), prepend=False))
            .reshape(-1, 2)
            .T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        doc_offsets = metadata["start"].fill_null(-1).to_numpy()[rows]
        shifts = doc_offsets - offsets[rows]
        yield _build_keyed_batch(
            metadata, rows, {"start": starts + shifts, "end": ends + shifts}, schema
        ).filter(doc_offsets >= 0)

    pieces, size_bytes = _find_candidate_pieces(pieces, width)
    num_partitions = max(
        get_shuffle_partitions(pieces.sparkSession), math.ceil(size_bytes / task_bytes)
    )
    return pieces.repartition(num_partitions, "core").mapInArrow(
        search_partition, RANGE_COLUMNS
    )
