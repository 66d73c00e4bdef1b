from __future__ import annotations

import subprocess
import sys
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.command_line import main
from creditloom.llm import jobs, word_exchange
from creditloom.llm.documents import broadcast
from creditloom.llm.segments import NullModel
from creditloom.llm.words import iter_block_slices, split_letter_words, split_words
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("a é\n\0", max_size=40), max_size=12),
    st.integers(1, 400),
)
def test_blocks_cover_each_text_once_and_words_respect_text_boundaries(
    texts, block_bytes
):
    column, actual = pa.array(texts, pa.string()), []
    for block in iter_block_slices(column, block_bytes):
        words = split_words(column[block])
        actual += (
            words.values[start:end].to_pylist()
            for start, end in pairwise(words.offsets)
        )
    assert actual == [(text or "").encode().split() for text in texts]


def test_split_letter_words_lowercases_across_unicode_scripts():
    words = split_letter_words(pa.array(["«Où?» ДА—нет 12x हिन्दी"]))
    assert [word.decode() for word in words.values.to_pylist()] == [
        "où",
        "да",
        "нет",
        "x",
        "हिन्दी",
    ]


def test_map_distinct_words_preserves_word_order_across_blocks(odd_docs, monkeypatch):
    monkeypatch.setattr(word_exchange, "ARROW_BATCH_BYTES", 200)
    bytes_df = word_exchange.map_distinct_words(
        odd_docs.coalesce(1),
        split_words,
        lambda: list,
        lambda values: {"bytes": values},
        "bytes array<int>",
    )
    assert to_multiset(bytes_df) == to_multiset(
        (id_, list(b"".join((text or "").encode().split())))
        for id_, text in EDGE_CASE_ROWS
    )


def test_broadcast_model_unpickles_without_importing_creditloom(spark):
    broadcast_model = broadcast(spark.range(1), NullModel(1.0, 2.0))
    script = "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb')).decay, 'creditloom' in sys.modules)"
    assert (
        subprocess.check_output(
            [sys.executable, "-I", "-c", script, broadcast_model._path], text=True
        )
        == "2.0 False\n"
    )


def test_cli_runs_corpus_job(spark, sample_dir, output):
    assert (
        main(
            [
                "shard_documents",
                sample_dir("sf0.001"),
                "--shards",
                "3",
                "--result",
                output,
            ],
            jobs.SECTIONS,
        )
        == 0
    )
    assert {row.shard for row in spark.read.parquet(output).collect()} == {0, 1, 2}
