from __future__ import annotations

import hashlib
import struct
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from creditloom.llm import bpe, jobs
from creditloom.llm.word_exchange import map_distinct_words
from creditloom.llm.words import split_words
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_documents


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(jobs.resolve_tokenizer_path(jobs.BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_cases_match_tiktoken_and_round_trip(odd_docs, ranks, library):
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(bpe.decode(bpe.encode(odd_docs, ranks), ranks)) == to_multiset(
        expected
    )


def test_job_returns_token_id_and_text_digests(spark, corpus_dir, corpus_rows, library):
    def compute_digests(text):
        token_ids = library.encode_ordinary(text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert to_multiset(jobs.bpe_round_trip(spark, corpus_dir)) == to_multiset(
        (doc_id, *compute_digests(text)) for doc_id, text in corpus_rows
    )


@settings(deadline=None)
@given(word=st.text("aehnrtü漢", min_size=1, max_size=60))
def test_merge_bytes_matches_tiktoken(ranks, library, word):
    assert bpe.merge_bytes(ranks, word.encode()) == library.encode_ordinary(word)


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_unicode_character_classes_match_tiktoken(pattern):
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    reference_encoding = tiktoken.Encoding(
        "own",
        pat_str=pattern.rstrip("+"),
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    words = bpe.pre_tokenize(pa.array([text]), pattern, bpe.unassigned_class())
    assert b"".join(words.values.to_pylist()) == bytes(
        reference_encoding.encode_ordinary(text)
    )


def test_new_unicode_letters_and_digits_match_tiktoken(spark, ranks, library):
    # A Han character, a Latin letter and a digit added in Unicode 17, plus the replacement character.
    rows = list(
        enumerate(
            f"the{char}'s 1{char}2 {char}... {char}"
            for char in "\U000323b0\ua7ce\U00011de0\ufffd"
        )
    )
    expected = [
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in rows
    ]
    assert to_multiset(
        bpe.decode(bpe.encode(create_documents(spark, rows), ranks), ranks)
    ) == to_multiset(expected)


def test_each_distinct_word_is_evaluated_once_across_partitions(spark):
    call_count = spark.sparkContext.accumulator(0)

    def get_word_length(word):
        call_count.add(1)
        return [len(word)]

    docs_df = create_documents(
        spark,
        [(doc_id, f"the the word{doc_id % 5}") for doc_id in range(60)],
        partitions=6,
    )
    result_df = map_distinct_words(
        docs_df,
        split_words,
        lambda: get_word_length,
        lambda lengths: {"sizes": lengths},
        "sizes array<int>",
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, [3, 3, 5]) for doc_id in range(60)
    )
    assert call_count.value == 6


def test_round_trip_handles_empty_input_and_null_text(spark, no_docs, ranks):
    assert bpe.decode(bpe.encode(no_docs, ranks), ranks).collect() == []
    assert to_multiset(
        bpe.decode(bpe.encode(create_documents(spark, [(1, None)]), ranks), ranks)
    ) == to_multiset([(1, [], b"")])


def test_decode_accepts_null_arrays_and_rejects_unknown_token_ids(spark, ranks):
    assert (
        bpe.decode(spark.sql("select cast(null as array<int>) token_ids"), ranks)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PythonException, match="999999 is not in the vocabulary"):
        bpe.decode(spark.sql("select array(1, 999999) token_ids"), ranks).collect()


def test_encode_rejects_vocabulary_with_missing_bytes(no_docs):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(no_docs, {b"a": 0})
