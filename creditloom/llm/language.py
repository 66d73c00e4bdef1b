"""Language identification by word frequencies, with backoff to shorter character n-grams for unknown words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from creditloom.llm.documents import make_block_udf, broadcast, select_id_and_text
from creditloom.llm.samples import sample_within_budget, text_sizes
from creditloom.llm.words import (
    expand_ranges,
    hash_windows,
    hash_strings,
    split_letter_words,
    lengths_to_offsets,
    sliding_window_starts,
    flatten_text_bytes,
)

UNDETERMINED = "und"
SAMPLE_BYTES = 16 * 2**20
MAX_NGRAM_LENGTH = 4
# Pseudo-count for a feature unseen in a language, relative to the language with the most training data.
SMOOTHING_COUNT = 0.1
# Words are not independent evidence, so a text's logits scale with its word count raised to this power.
TEMPERING_EXPONENT = 0.5
COUNT_COLUMNS = "label string, length int, feature bigint, n bigint"


@dataclass(frozen=True)
class LanguageModel:
    """A sparse matrix of log-frequency gains over the unseen baseline, by feature (hashed word or n-gram) and language.

    The entries of feature i span ``offsets[i]:offsets[i + 1]``. Languages are sorted by descending frequency.
    """

    languages: list[str]
    features: pd.Index
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = split_letter_words(texts)
        (vocab, word_ids), doc_idx = words.distinct(), words.owners
        totals = np.stack(
            [
                np.bincount(doc_idx, gains[word_ids], len(texts))
                for gains in self.word_gains(vocab).T
            ],
            axis=1,
        )
        logits = totals / np.maximum(words.counts, 1)[:, None] ** (
            1 - TEMPERING_EXPONENT
        )
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        labels = pa.array(self.languages).take(logits.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, labels, UNDETERMINED),
            "score": pc.if_else(has_letter, confidence, 0),
        }

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return each word's gain per language, backing off to the mean gain of its longest known n-grams."""
        gains, is_known = self._mean_gains(
            hash_strings(words), np.arange(len(words)), len(words)
        )
        oov_idx = np.flatnonzero(~is_known)
        for length in range(MAX_NGRAM_LENGTH, 0, -1):
            gains[oov_idx], is_known = self._mean_gains(
                *hash_char_ngrams(words.take(oov_idx), length), len(oov_idx)
            )
            oov_idx = oov_idx[~is_known]
        return gains

    def _mean_gains(
        self, hashes: np.ndarray, word_idx: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        feature_idx = self.features.get_indexer(hashes.view(np.int64))
        feature_idx, word_idx = (
            feature_idx[feature_idx >= 0],
            word_idx[feature_idx >= 0],
        )
        entry_counts = self.offsets[feature_idx + 1] - self.offsets[feature_idx]
        num_langs = len(self.languages)
        entry_idx = expand_ranges(self.offsets[feature_idx], entry_counts)
        flat_idx = (
            np.repeat(word_idx, entry_counts) * num_langs
            + self.entry_languages[entry_idx]
        )
        sums = np.bincount(
            flat_idx, self.entry_gains[entry_idx], num_words * num_langs
        ).reshape(num_words, num_langs)
        match_counts = np.bincount(word_idx, minlength=num_words)
        return sums / np.maximum(match_counts, 1)[:, None], match_counts > 0


def fit_language_model(
    docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Fit a model on documents that have both ``text`` and ``lang``, deduplicating texts within each language.

    Samples at most ``sample_bytes`` of whole texts, split evenly across languages. This limits the model to five
    entries per sampled character.
    """
    sample = sample_within_budget(
        docs, text_sizes(docs, col("lang").cast("string").alias("label")), sample_bytes
    )
    counts = sample.texts.mapInArrow(_count_features, COUNT_COLUMNS).groupBy(
        "label", "length", "feature"
    )
    counts = (
        counts.agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("feature")
        .to_pandas(strings_to_categorical=True)
    )
    totals = counts.groupby(["label", "length"], observed=True)["n"].transform("sum")
    unseen_freq = SMOOTHING_COUNT / totals.groupby(counts["length"]).transform("max")
    languages = sorted(
        sample.population, key=lambda language: (-sample.population[language], language)
    )
    features, entry_counts = np.unique(counts["feature"], return_counts=True)
    return LanguageModel(
        languages,
        pd.Index(features),
        lengths_to_offsets(entry_counts),
        pd.Categorical(counts["label"], languages).codes,
        np.log(counts["n"] / totals / unseen_freq).to_numpy(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each text's language from all its words, without a shuffle. Return ``doc_id, lang_pred, score``.

    The score is the top language's normalized tempered likelihood. Returns one row per input row, including null IDs
    and duplicates. The result is 'und' with score 0 if the text is null or has no letters, or if the model is empty.
    Ties are broken by most training texts, then by language name. Other columns are ignored, and empty input gives
    an empty result.
    """
    broadcast_model = broadcast(docs, model)
    predict_udf = make_block_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", predict_udf("text").alias("found"))
        .select("doc_id", "found.*")
    )


def hash_char_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and their word indices. For n > 1, space padding marks word boundaries."""
    padding = pa.scalar(b" " if length > 1 else b"", words.type)
    separator = pa.scalar(b"", words.type)
    padded = pc.binary_join_element_wise(padding, words, padding, separator)
    code_points = np.frombuffer(
        flatten_text_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    starts, word_idx = sliding_window_starts(
        lengths_to_offsets(pc.utf8_length(padded.view(pa.large_string())).to_numpy()),
        length,
    )
    return hash_windows(code_points, length)[starts], word_idx


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and n-grams per language in each batch. Whole words are emitted with length 0."""
    for batch in batches:
        for label in batch["label"].unique():
            vocab, word_ids = split_letter_words(
                batch["text"].filter(pc.equal(batch["label"], label))
            ).distinct()
            word_counts = np.bincount(word_ids, minlength=len(vocab))
            for length in range(MAX_NGRAM_LENGTH + 1):
                hashes, vocab_idx = (
                    hash_char_ngrams(vocab, length)
                    if length
                    else (hash_strings(vocab), slice(None))
                )
                features, feature_idx = np.unique(
                    hashes.view(np.int64), return_inverse=True
                )
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(features)),
                        "length": np.full(len(features), length, np.int32),
                        "feature": features,
                        "n": np.bincount(feature_idx, word_counts[vocab_idx]).astype(
                            np.int64
                        ),
                    }
                )
