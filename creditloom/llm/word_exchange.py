"""Evaluate a function once per distinct word in a corpus and join the results back to every occurrence.

1. Each block of texts is dictionary-encoded into its distinct words and an index for every word position.
2. The words are shuffled into hash buckets, where each is evaluated once for the whole corpus.
3. The results are shuffled back to their block, joined to the positions and reassembled into documents.

Words are deduplicated per block before the shuffle, so frequent words do not become hot keys. All words for a given
block and bucket are packed into one compressed row, which also carries an equal chunk of the block's position data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from creditloom.llm.documents import ARROW_BATCH_BYTES, arrow_schema, select_id_and_text
from creditloom.llm.words import (
    Words,
    binary_array,
    iter_block_slices,
    hash_strings,
    list_array,
    lengths_to_offsets,
    segment_sums,
    flatten_text_bytes,
)
from creditloom.session import get_shuffle_partitions

PARCEL_COLUMNS = (
    "block bigint, bucket int, lengths binary, content binary, positions binary"
)
COMPRESSION_LEVEL = 3
# With more buckets, a row would hold too few of a block's words to be worth compressing.
MAX_BUCKETS = 8192


def map_distinct_words(
    docs: DataFrame,
    split: Callable[[pa.Array], Words],
    new_evaluator: Callable[[], Callable[[bytes], Sequence[int]]],
    finish: Callable[[pa.ListArray], Mapping[str, Any]],
    columns: str,
    route: Callable[[pa.Array], np.ndarray] = hash_strings,
) -> DataFrame:
    """Evaluate distinct words and return one row per input row: ``doc_id`` and the ``columns`` built by ``finish``.

    ``new_evaluator`` is called once per bucket. The evaluator maps a word to 32-bit integers and should cache its
    results. ``finish`` receives one list per document, with the results for its words concatenated in order. Words
    with the same ``route`` hash go to the same bucket.
    """
    num_buckets = min(get_shuffle_partitions(docs.sparkSession), MAX_BUCKETS)
    columns = f"doc_id bigint, {columns}"
    shuffle_schema = arrow_schema(PARCEL_COLUMNS)
    result_schema = arrow_schema(columns)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[block]
            for batch in batches
            for block in iter_block_slices(batch["text"], ARROW_BATCH_BYTES)
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            bucket_rows = _partition_block(
                block["doc_id"], split(block["text"]), route, num_buckets
            )
            yield pa.RecordBatch.from_pylist(
                [{"block": block_id, **row} for row in bucket_rows], shuffle_schema
            )

    def evaluate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evaluate = new_evaluator()
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(_evaluate_bucket_rows(batch.to_pylist(), evaluate)), shuffle_schema
            )

    def reassemble(bucket_rows: pa.Table) -> pa.Table:
        ids, doc_results = _reassemble_block(bucket_rows.sort_by("bucket").to_pylist())
        return pa.table({"doc_id": ids, **finish(doc_results)}, result_schema)

    # Sort so that a retried task produces the same blocks regardless of input row order.
    words_df = (
        select_id_and_text(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(partition_batches, PARCEL_COLUMNS)
    )
    results_df = words_df.repartitionById(num_buckets, "bucket").mapInArrow(
        evaluate_bucket, PARCEL_COLUMNS
    )
    return results_df.groupBy("block").applyInArrow(reassemble, columns)


class _BlockLayout(NamedTuple):
    """Metadata needed to reassemble a block. Distinct words are ranked from 1 by descending frequency.

    ``ranks`` holds the rank of the word at each position. Words that occur once rank last, in text order, so they are
    all encoded as 0 and decoded sequentially. ``homes`` holds the bucket id for each rank.
    """

    id_halves: np.ndarray
    id_is_null: np.ndarray
    words_per_text: np.ndarray
    ranks: np.ndarray
    homes: np.ndarray

    def packed(self) -> bytes:
        return _pack(np.concatenate([list(map(len, self)), *self], dtype=np.int32))

    @classmethod
    def unpacked(cls, packed: bytes) -> _BlockLayout:
        field_lengths, field_data = np.split(_unpack(packed), [len(cls._fields)])
        return cls(*np.split(field_data, np.cumsum(field_lengths)[:-1]))

    def ids(self) -> pa.Array:
        return pa.array(
            self.id_halves.copy().view(np.int64), mask=self.id_is_null.astype(bool)
        )

    def answer_rows(self) -> np.ndarray:
        """Return each position's index into the block's distinct words, sorted by bucket and rank."""
        word_indices = self.ranks - 1
        singleton_positions = np.flatnonzero(self.ranks == 0)
        word_indices[singleton_positions] = np.arange(
            len(self.homes) - len(singleton_positions), len(self.homes)
        )
        return _invert_permutation(np.argsort(self.homes, kind="stable"))[word_indices]


def _partition_block(
    ids: pa.Array,
    words: Words,
    route: Callable[[pa.Array], np.ndarray],
    num_buckets: int,
) -> Iterator[dict]:
    """Partition a block into rows, each holding one bucket's words and a chunk of the serialized block layout."""
    distinct_words, word_indices = words.distinct()
    frequencies = np.bincount(word_indices, minlength=len(distinct_words))
    frequency_order = np.argsort(-frequencies, kind="stable")
    bucket_ids = (route(distinct_words) % np.uint64(num_buckets)).astype(np.int64)[
        frequency_order
    ]
    packed_layout = _BlockLayout(
        id_halves=ids.fill_null(0).to_numpy().view(np.int32),
        id_is_null=ids.is_null().to_numpy(zero_copy_only=False),
        words_per_text=words.counts,
        ranks=np.where(frequencies > 1, _invert_permutation(frequency_order) + 1, 0)[
            word_indices
        ],
        homes=bucket_ids,
    ).packed()

    data, offsets = flatten_text_bytes(
        distinct_words.take(frequency_order[np.argsort(bucket_ids, kind="stable")])
    )
    used_buckets, bucket_sizes = (
        np.unique(bucket_ids, return_counts=True) if len(bucket_ids) else ([0], [0])
    )
    chunk_size = -(-len(packed_layout) // len(used_buckets))
    for index, (start, end) in enumerate(pairwise(lengths_to_offsets(bucket_sizes))):
        yield {
            "bucket": int(used_buckets[index]),
            "lengths": _pack(np.diff(offsets[start : end + 1])),
            "content": zstandard.compress(
                data[offsets[start] : offsets[end]].tobytes(), COMPRESSION_LEVEL
            ),
            "positions": packed_layout[index * chunk_size : (index + 1) * chunk_size],
        }


def _evaluate_bucket_rows(
    bucket_rows: list[dict], evaluate: Callable[[bytes], Sequence[int]]
) -> Iterator[dict]:
    """Yield the input rows with each word replaced by its evaluation result."""
    word_arrays = [
        binary_array(
            zstandard.decompress(row["content"]),
            lengths_to_offsets(_unpack(row["lengths"])),
        )
        for row in bucket_rows
    ]
    words = pa.concat_arrays(word_arrays).dictionary_encode()
    results = pa.array(
        map(evaluate, words.dictionary.to_numpy(zero_copy_only=False)),
        pa.list_(pa.int32()),
    )
    for row, (start, end) in zip(
        bucket_rows, pairwise(lengths_to_offsets([len(array) for array in word_arrays]))
    ):
        row_results = results.take(words.indices[start:end])
        lengths = pc.list_value_length(row_results).to_numpy()
        values = row_results.flatten().to_numpy()
        yield row | {"lengths": _pack(lengths), "content": _pack(values)}


def _reassemble_block(bucket_rows: list[dict]) -> tuple[pa.Array, pa.ListArray]:
    """Rebuild a block's document ids and per-document results from its evaluated rows, sorted by bucket."""
    layout = _BlockLayout.unpacked(b"".join(row["positions"] for row in bucket_rows))
    lengths = np.concatenate([_unpack(row["lengths"]) for row in bucket_rows])
    results = list_array(
        np.concatenate([_unpack(row["content"]) for row in bucket_rows]), lengths
    )
    result_indices = layout.answer_rows()
    values_per_text = segment_sums(
        lengths[result_indices], lengths_to_offsets(layout.words_per_text)
    )
    return layout.ids(), list_array(
        results.take(result_indices).flatten(), values_per_text
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers, grouping bytes of equal significance, and compress them."""
    byte_planes = values.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), COMPRESSION_LEVEL
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(list(byte_planes), axis=1).ravel().view("<i4")
