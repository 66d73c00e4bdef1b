"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document containing
a fraction t of a set of n shingles must contain one of the first n - ceil(t * n) + 1. For exact containment, that
prefix is the single rarest shingle, so only those shingles are joined and common benchmark phrases add no work. Length
and position filters prune candidates where the window would be out of bounds; the rest are verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from creditloom.llm.documents import (
    StagedTable,
    make_block_udf,
    broadcast,
    select_id_and_text,
    configure_arrow_batch_size,
    to_keyed_rows,
    row_key,
)
from creditloom.llm.sieve import BloomFilter
from creditloom.llm.words import (
    Words,
    iter_block_slices,
    byte_class,
    expand_ranges,
    hash_windows,
    list_array,
    split_words,
)
from creditloom.sources.workspace import stage

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
WINDOW_COLUMNS = (
    "windows array<struct<phrase string, width int, shingles array<bigint>>>"
)
PROBE_COLUMNS = "n_words bigint, probes array<struct<shingle bigint, position int, lead int, context string>>"


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and matched word ``spans`` per document.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id, text``), or the entire item if it is
    shorter. A word counts as a hit if it is part of any window match. Spans are zero-based and end-exclusive.

    The corpus is scanned twice and never shuffled, and the benchmark can be any size. Returns one row per input row,
    including null ids and duplicate rows. Null texts have no words, and items without words have no windows. Items
    with a null id produce hits but are omitted from ``item_ids``, which is deduplicated. Shingle frequency ties are
    broken by the earliest offset. Other columns are ignored. An empty corpus produces no rows, and an empty benchmark
    produces no hits.
    """
    word_counts, hits = _find_window_matches(docs, benchmark, window_words)
    hit = col("hit")
    hit_ends = transform("hit", lambda position: position + 1)
    spans = arrays_zip(
        array_except(hit, hit_ends).alias("start"),
        array_except(hit_ends, hit).alias("end"),
    )
    stats = hits.select(
        "key", size(hit).cast("long").alias("n_hit"), "item_ids", spans.alias("spans")
    )
    stats = StagedTable.stage(
        stats,
        octet_length(to_json("item_ids")) + 32 * (size("item_ids") + size("spans")),
    )
    return stats.join_to(word_counts, "key", "left").select(
        "key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that match a benchmark window, preserving all columns. See ``benchmark_overlap``."""
    _, hits = _find_window_matches(docs, benchmark, window_words)
    return (
        StagedTable.stage(hits.select("key"))
        .join_to_texts(to_keyed_rows(docs), "key", "left_anti")
        .select("row.*")
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``key, n_words`` for every row, and the ``hit`` positions and ``item_ids`` for each matched key."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    window_udf = make_block_udf(
        lambda texts: _build_item_windows(_tokenize(texts), window_words),
        WINDOW_COLUMNS,
    )
    windows = configure_arrow_batch_size(benchmark).select(
        "item_id", inline(window_udf(col("text").cast("string"))["windows"])
    )
    windows = StagedTable.stage(
        windows,
        octet_length(concat_ws(" ", "item_id", "phrase")) + 8 * size("shingles"),
    )
    lengths = windows.table.agg(
        collect_set(least("width", lit(SHINGLE_WORDS)))
    ).first()[0]
    prefixes = _select_prefix_shingles(docs, windows, lengths)

    bloom_bc = broadcast(docs, BloomFilter.of(prefixes.table, "shingle", prefixes.rows))
    probe_udf = make_block_udf(
        lambda texts: _build_probes(
            _tokenize(texts), bloom_bc.value, lengths, window_words
        ),
        PROBE_COLUMNS,
    )
    probes = stage(
        select_id_and_text(docs)
        .select(row_key(), probe_udf("text").alias("found"))
        .select("key", "found.*")
    )

    candidates = prefixes.join_to(
        probes.select("key", "n_words", inline("probes")), "shingle"
    )
    start = col("position") - col("offset")
    width = col("width")
    in_bounds = (
        (width <= col("n_words")) & (start >= 0) & (start + width <= col("n_words"))
    )
    candidate_words = F.slice(
        split("context", " "), col("lead") - col("offset") + 1, width
    )
    matches = candidates.where(
        when(in_bounds, array_join(candidate_words, " ") == col("phrase"))
    )

    window_hits = matches.groupBy("key", "phrase").agg(
        _union_positions(sequence(start, start + width - 1)).alias("hit")
    )
    item_ids = array_sort(collect_set("item_id")).alias("item_ids")
    hits = (
        windows.join_to(window_hits, "phrase")
        .groupBy("key")
        .agg(_union_positions(col("hit")).alias("hit"), item_ids)
    )
    return probes.select("key", "n_words"), hits


def _select_prefix_shingles(
    docs: DataFrame, windows: StagedTable, lengths: Sequence[int]
) -> StagedTable:
    """For each distinct window, select the ``shingle`` with the lowest corpus frequency and its ``offset``."""
    distinct_windows = windows.table.select("phrase", "width", "shingles").distinct()
    window_shingles = distinct_windows.select(
        "phrase", "width", posexplode("shingles").alias("offset", "shingle")
    )
    bloom_bc = broadcast(
        docs, BloomFilter.of(window_shingles, "shingle", 2 * windows.rows)
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                _, candidates = _filter_shingles(
                    _tokenize(batch["text"][block]), bloom_bc.value, lengths
                )
                yield pa.record_batch(
                    list(np.unique(candidates, return_counts=True)),
                    names=["shingle", "n"],
                )

    counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_shingles, "shingle bigint, n bigint")
    )
    counts = StagedTable.stage(counts.groupBy("shingle").agg(F.sum("n").alias("n")))
    rarest = F.min(struct(coalesce("n", lit(0)).alias("n"), "offset", "shingle")).alias(
        "rarest"
    )
    rarest_per_window = (
        counts.join_to(window_shingles, "shingle", "left")
        .groupBy("phrase", "width")
        .agg(rarest)
    )
    prefixes = rarest_per_window.select(
        "phrase", "width", "rarest.offset", "rarest.shingle"
    )
    return StagedTable.stage(prefixes, octet_length("phrase"))


def _union_positions(positions: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(positions))))


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), WORD_BYTES)


def _build_phrases(words: Words, starts: np.ndarray, widths: np.ndarray) -> pa.Array:
    return pc.binary_join(
        list_array(
            words.values.take(expand_ranges(starts, widths)).cast(pa.string()), widths
        ),
        " ",
    )


def _build_item_windows(words: Words, window_words: int) -> dict:
    widths = np.minimum(words.counts, window_words)
    window_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = expand_ranges(words.offsets[:-1], window_counts)
    widths = np.repeat(widths, window_counts)
    lengths = np.minimum(widths, SHINGLE_WORDS)
    shingle_counts = widths - lengths + 1
    positions = expand_ranges(starts, shingle_counts)
    lengths = np.repeat(lengths, shingle_counts)
    word_hashes = words.hashes()
    shingles = np.empty(len(positions), np.int64)
    for length in np.unique(lengths).tolist():
        shingles[lengths == length] = hash_windows(word_hashes, length).view(np.int64)[
            positions[lengths == length]
        ]
    fields = [
        _build_phrases(words, starts, widths),
        widths.astype(np.int32),
        list_array(shingles, shingle_counts),
    ]
    return {
        "windows": list_array(
            pa.StructArray.from_arrays(fields, ["phrase", "width", "shingles"]),
            window_counts,
        )
    }


def _filter_shingles(
    words: Words, bloom_filter: BloomFilter, lengths: Sequence[int]
) -> np.ndarray:
    """Apply the Bloom filter to shingles of the given lengths. Return sorted positions (row 0) and hashes (row 1)."""
    word_hashes = words.hashes()
    candidates = [np.empty((2, 0), np.int64)]
    for length in lengths:
        shingles = hash_windows(word_hashes, length).view(np.int64)
        starts = bloom_filter.passing(shingles)
        starts = starts[
            starts + length
            <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
        ]
        candidates.append(np.stack([starts, shingles[starts]]))
    candidates = np.hstack(candidates)
    return candidates[:, np.argsort(candidates[0], kind="stable")]


def _build_probes(
    words: Words, bloom_filter: BloomFilter, lengths: Sequence[int], window_words: int
) -> dict:
    """Return each text's candidate prefix shingles, with the surrounding words needed to verify a window match."""
    positions, shingles = _filter_shingles(words, bloom_filter, lengths)
    doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
    starts = np.maximum(
        positions - max(window_words - SHINGLE_WORDS, 0), words.offsets[doc_indices]
    )
    ends = np.minimum(positions + window_words, words.offsets[doc_indices + 1])
    fields = {
        "shingle": shingles,
        "position": (positions - words.offsets[doc_indices]).astype(np.int32),
        "lead": (positions - starts).astype(np.int32),
        "context": _build_phrases(words, starts, ends - starts),
    }
    probes = list_array(
        pa.record_batch(fields).to_struct_array(),
        np.bincount(doc_indices, minlength=len(words.counts)),
    )
    return {"n_words": words.counts, "probes": probes}
