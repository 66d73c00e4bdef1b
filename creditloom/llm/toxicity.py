"""Detect toxic passages as maximal-scoring segments of word log odds, and score documents by their significance.

Each passage is tested against the extreme value distribution for clean texts of the same length. This keeps short
insults from being diluted by surrounding text and corrects for multiple comparisons in long texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from creditloom.llm.documents import (
    StagedTable,
    make_block_udf,
    broadcast,
    select_id_and_text,
    configure_arrow_batch_size,
)
from creditloom.llm.samples import Sample, sample_within_budget, text_sizes
from creditloom.llm.segments import NullModel, find_maximal_segments
from creditloom.llm.words import (
    Words,
    iter_block_slices,
    hash_strings,
    split_letter_words,
    list_array,
    sliding_window_starts,
)

SAMPLE_BYTES = 96 * 2**20
THRESHOLD = 0.3
STEM_BYTES = (4, 5, 6, 7)
# Strength of each Dirichlet prior, as a document pseudo-count.
PRIOR_DOCUMENTS = 4.0
MIN_CLASS_PROBABILITY = 1e-6
# Per-word penalty in nats, so that neutral words terminate a passage.
WORD_COST = 1.0
# E-value threshold: a passage is significant if its expected count in a clean text of equal length is below this.
SIGNIFICANCE = 0.1
# Above this surprisal in nats, evidence grows logarithmically so that outliers do not distort the calibration curve.
EVIDENCE_SCALE = 8.0
# Scores are integer thousandths of a nat, so sums do not depend on how texts are batched.
FIXED_POINT_SCALE = 1000
SCORE_COLUMNS = "score double, passages array<struct<first_word int, end_word int, log_odds double, e_value double>>"


@dataclass(frozen=True)
class Lexicon:
    """Clean and toxic document frequencies per hashed word and stem. A final row of zeros covers unseen features."""

    features: pd.Index
    counts: np.ndarray
    toxic_share: float

    def log_odds(self, words: Words, held_out_label: int | None = None) -> np.ndarray:
        """Return each word's toxicity log odds ratio minus ``WORD_COST``, scaled by ``FIXED_POINT_SCALE``.

        A word's toxic document rate is smoothed with a Dirichlet prior centered on the rate of the other words sharing
        its longest stem. That rate backs off to the next shorter stem, and so on to the overall rate, so unseen forms
        of an insult are recognized. Consecutive repeats of a word add no evidence. For leave-one-out scoring of
        training texts, pass their label as ``held_out_label`` to subtract each text's own counts.
        """
        distinct_words, word_indices = words.distinct()
        backoff_counts = np.stack(
            [
                self.counts[self.features.get_indexer(hashes)]
                for hashes in _hash_stems_and_words(distinct_words)
            ]
        )
        if held_out_label is not None:
            backoff_counts[:, :, held_out_label] -= 1
        toxic_rate = self.toxic_share
        for counts in -np.diff(backoff_counts, axis=0, append=0):
            toxic_rate = (counts[:, 1] + PRIOR_DOCUMENTS * toxic_rate) / (
                counts.sum(axis=1) + PRIOR_DOCUMENTS
            )
        toxic_rate = np.clip(
            toxic_rate, MIN_CLASS_PROBABILITY, 1 - MIN_CLASS_PROBABILITY
        )
        evidence = np.log(
            toxic_rate / (1 - toxic_rate) * (1 - self.toxic_share) / self.toxic_share
        )[word_indices]
        bigram_starts, _ = sliding_window_starts(words.offsets, 2)
        evidence[
            bigram_starts[
                word_indices[bigram_starts] == word_indices[bigram_starts + 1]
            ]
            + 1
        ] = 0
        return np.rint((evidence - WORD_COST) * FIXED_POINT_SCALE).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an extreme value null model for clean texts, and a logistic calibration from evidence to score."""

    lexicon: Lexicon
    chance: NullModel
    intercept: float = 0.0
    slope: float = 1.0

    def predict(self, texts: pa.Array) -> dict:
        words = split_letter_words(texts)
        evidence, passages = self.weigh(words)
        score = 1 / (1 + np.exp(-self.intercept - self.slope * evidence))
        return {"score": np.where(words.counts > 0, score, 0.0), "passages": passages}

    def weigh(
        self, words: Words, held_out_label: int | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's evidence and significant passages.

        Evidence grows with the total surprisal of the passages, as in the sum statistic for multiple high-scoring
        segments. Texts with no significant passage use the surprisal of their best segment.
        """
        lengths = words.counts
        min_scores = (
            self.chance.score_for(lengths, -math.log(SIGNIFICANCE)) * FIXED_POINT_SCALE
        )
        segments, best_scores = find_maximal_segments(
            self.lexicon.log_odds(words, held_out_label), words.offsets, min_scores
        )
        text_indices, starts, ends, scores = (
            np.array(segments, np.int64).reshape(-1, 4).T
        )
        surprisals = self.chance.surprise(
            lengths[text_indices], scores / FIXED_POINT_SCALE
        )
        passage_counts = np.bincount(text_indices, minlength=len(lengths))
        surprisal_sums = np.bincount(text_indices, surprisals, len(lengths))
        evidence = np.arcsinh(
            np.where(
                passage_counts,
                surprisal_sums,
                self.chance.surprise(lengths, best_scores / FIXED_POINT_SCALE),
            )
            / EVIDENCE_SCALE
        )
        fields = [
            starts.astype(np.int32),
            ends.astype(np.int32),
            scores / FIXED_POINT_SCALE,
            np.exp(-surprisals),
        ]
        passages = pa.StructArray.from_arrays(
            fields, ["first_word", "end_word", "log_odds", "e_value"]
        )
        return evidence, list_array(passages, passage_counts)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Fit a model on documents labeled 0 or 1 in ``labels`` (``doc_id, toxic``); other labels are ignored.

    Ids with conflicting labels are treated as toxic, and texts are deduplicated per label. At most ``sample_bytes`` of
    full texts are read, half per class, and the model has at most five entries per sampled word. Both calibration
    steps use leave-one-out scores. A model trained on a single class predicts that class for all texts, and one
    trained on no data predicts 0.
    """
    valid_labels = labels.where(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    doc_labels = StagedTable.stage(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("label")
        )
    )
    sample = sample_within_budget(
        docs, doc_labels.join_to(text_sizes(docs, "doc_id"), "doc_id"), sample_bytes
    )
    lexicon = _fit_lexicon(sample.texts)
    if len(sample.population) < 2:
        return ToxicityModel(
            lexicon,
            NullModel(1.0, 1.0),
            math.inf if 1 in sample.population else -math.inf,
            0.0,
        )
    broadcast_lexicon = broadcast(docs, lexicon)

    def compute_best_scores(words: Words, label: int) -> np.ndarray:
        min_scores = np.full(len(words.counts), np.inf)
        return (
            find_maximal_segments(
                broadcast_lexicon.value.log_odds(words, label),
                words.offsets,
                min_scores,
            )[1]
            / FIXED_POINT_SCALE
        )

    _, lengths, best_scores = _collect_text_statistics(
        sample.texts.where(col("label") == 0), compute_best_scores
    )
    null_model = NullModel.fit(lengths, best_scores)
    sample_labels, _, evidence = _collect_text_statistics(
        sample.texts,
        lambda *args: ToxicityModel(broadcast_lexicon.value, null_model).weigh(*args)[
            0
        ],
    )
    broadcast_lexicon.unpersist()
    return ToxicityModel(
        lexicon, null_model, *_fit_platt_scaling(evidence, sample_labels, sample)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score full texts without a shuffle, returning ``doc_id``, ``score`` (0 to 1) and all significant ``passages``.

    Passage bounds are zero-based, end-exclusive word indices, where a word is a run of letters. Ties go to the
    shortest passage. Returns one row per input row, including null ids and duplicates. Texts that are null or have no
    letters score 0. Other columns are ignored, and empty input produces empty output.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", _prediction_column(docs, model).alias("found"))
        .select("doc_id", "found.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return configure_arrow_batch_size(docs).where(
        _prediction_column(docs, model)["score"] < threshold
    )


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = broadcast(docs, model)
    return make_block_udf(
        lambda texts: broadcast_model.value.predict(texts), SCORE_COLUMNS
    )("text")


def _hash_stems_and_words(words: pa.Array) -> list[np.ndarray]:
    """Return one hash array per stem length, followed by the hashes of the full words."""
    stem_hashes = [
        hash_strings(pc.binary_slice(words, 0, length)).view(np.int64) ^ length
        for length in STEM_BYTES
    ]
    return [*stem_hashes, hash_strings(words).view(np.int64)]


def _words_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, int]]:
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            yield from (
                (split_letter_words(texts[block]), label)
                for block in iter_block_slices(texts)
            )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for words, label in _words_by_label(batches):
        distinct_words, word_indices = words.distinct()
        for hashes in _hash_stems_and_words(distinct_words):
            features, feature_indices = np.unique(hashes, return_inverse=True)
            text_feature_keys = pd.unique(
                words.owners * len(features) + feature_indices[word_indices]
            )
            doc_counts = np.bincount(
                text_feature_keys % max(len(features), 1), minlength=len(features)
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "clean": doc_counts * (1 - label),
                    "toxic": doc_counts * label,
                }
            )


def _fit_lexicon(texts: DataFrame) -> Lexicon:
    partial_counts = texts.mapInArrow(
        _count_document_frequencies, "feature bigint, clean bigint, toxic bigint"
    )
    features, *counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("feature")
        .sum("clean", "toxic")
        .toArrow()
        .columns
    )
    counts = np.vstack([np.stack(counts, axis=1), [0, 0]]).astype(np.int32)
    return Lexicon(
        pd.Index(features), counts, (counts[:, 1].sum() + 1) / (counts.sum() + 2)
    )


def _collect_text_statistics(texts: DataFrame, statistic_fn) -> list[np.ndarray]:
    """Collect each sampled text's label, word count and statistic, sorted by all three for a deterministic order."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, label in _words_by_label(batches):
            values = statistic_fn(words, label)
            yield pa.record_batch(
                {
                    "label": np.full(len(values), label),
                    "words": words.counts,
                    "value": values,
                }
            )

    stats = texts.mapInArrow(
        compute_statistics, "label bigint, words bigint, value double"
    ).toArrow()
    return [
        column.to_numpy()
        for column in stats.sort_by(
            [(name, "ascending") for name in stats.column_names]
        ).columns
    ]


def _fit_platt_scaling(
    evidence: np.ndarray, labels: np.ndarray, sample: Sample
) -> list[float]:
    """Fit Platt scaling with Newton's method, reweighting classes to their proportions among all labeled texts."""
    class_counts = np.maximum(np.bincount(labels, minlength=2), 1)
    weights = (np.array([sample.population[0], sample.population[1]]) / class_counts)[
        labels
    ]
    targets = np.where(labels, 1 - 1 / (class_counts[1] + 2), 1 / (class_counts[0] + 2))
    inputs = np.stack([np.ones(len(evidence)), evidence])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-coefficients @ inputs))
        hessian = inputs * (
            weights * probabilities * (1 - probabilities)
        ) @ inputs.T + 0.1 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs @ (weights * (targets - probabilities))
        )
    return coefficients.tolist()
