"""Quality scoring by weak supervision: labeling rules vote or abstain, and their accuracies are learned without labels.

A single negative vote does not automatically reject a document. Expectation-maximization estimates each rule's accuracy
from agreement between rules across the corpus, and each document is scored by its posterior probability of being good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, struct, try_divide, when

from creditloom.llm.documents import make_block_udf, select_id_and_text
from creditloom.llm.words import (
    Words,
    byte_class,
    sliding_window_starts,
    segment_sums,
    split_words,
)
from creditloom.sources.workspace import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Limits the table of distinct vote patterns used to fit the accuracies to 3 ** MAX_RULES rows.
MAX_RULES = 13
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 5
MAX_ITERATIONS = 500
TOLERANCE = 1e-9

LINE_BYTES = byte_class(rb"[^\n]")
SYMBOL = r"[#*$%&|<>]"
NON_ALPHANUMERIC = r"[^\pL\pM\pN]"
# Each of these signals counts the words that contain a match of its pattern.
WORD_SIGNAL_PATTERNS = {
    "n_letterless_words": r"^\PL*$",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "n_decorated_words": r"[!?#*$%&|<>=~^_+]{2}",
    "n_unusual_words": r"""\pL\p{Lu}|[^\pL\pM\pN\pP]|[#*%&@_]|[!?]{2}""",
}
SIGNALS = [
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *(
        "n_lines",
        "n_unfinished_lines",
        "n_signs",
        "n_stuttered_words",
        *WORD_SIGNAL_PATTERNS,
    ),
]


@dataclass(frozen=True)
class LabelingRule:
    """Votes on the ratio of two signals: good (1) up to one threshold, bad (-1) above another, otherwise abstain (0)."""

    name: str
    counted: str
    per: str
    good_up_to: float
    bad_above: float

    def vote(self) -> Column:
        ratio = try_divide(self.counted, self.per)
        return (
            when(ratio > self.bad_above, -1)
            .when(ratio <= self.good_up_to, 1)
            .otherwise(0)
        )


RULES = (
    LabelingRule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    LabelingRule("signs", "n_signs", "word_chars", 0.06, 0.12),
    LabelingRule("letterless_words", "n_letterless_words", "n_words", 0.1, 0.2),
    LabelingRule("shouting", "n_shouted_words", "n_words", 0.05, 0.25),
    LabelingRule("decoration", "n_decorated_words", "n_words", 0.02, 0.1),
    LabelingRule("unusual_words", "n_unusual_words", "n_words", 0.1, 0.25),
    LabelingRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    LabelingRule("repeated_phrases", "n_repeat_words", "n_words", 0.15, 0.3),
    LabelingRule("stutter", "n_stuttered_words", "n_words", 0.05, 0.15),
    LabelingRule("unfinished_lines", "n_unfinished_lines", "n_lines", 0.2, 0.45),
    LabelingRule("word_length", "word_chars", "n_words", 7, 10),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's per-class accuracy when it does not abstain."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good document, and the weights of each rule's good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        logit, good_weights, bad_weights = self.log_odds()
        for vote, good_weight, bad_weight in zip(
            votes, good_weights.tolist(), bad_weights.tolist()
        ):
            logit += (
                when(vote > 0, good_weight).when(vote < 0, bad_weight).otherwise(0.0)
            )
        return 1 / (1 + exp(-logit))


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Score documents, returning ``doc_id``, the ``SIGNALS``, ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    A text fails the base checks if it has fewer than 50 words or over half of them are in repeated word trigrams.
    Otherwise it is kept if ``p_good >= threshold``. Texts are read once and never shuffled.

    Every input row is used in fitting and gives one output row, including null IDs and duplicates. Null or blank texts
    have all-zero signals, get no votes and fail. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    signals_udf = make_block_udf(
        text_signals, ", ".join(f"{name} bigint" for name in SIGNALS)
    )
    signals = (
        select_id_and_text(docs)
        .select("doc_id", signals_udf("text").alias("signals"))
        .select("doc_id", "signals.*")
    )
    votes_df = stage(
        signals.withColumn(
            "votes",
            struct(*(rule.vote().cast("byte").alias(rule.name) for rule in rules)),
        )
    )
    votes = [col("votes")[rule.name] for rule in rules]
    *patterns, doc_counts = (
        column.to_numpy()
        for column in votes_df.groupBy(*votes).count().toArrow().columns
    )
    order = np.lexsort(patterns)
    model = fit_label_model(np.stack(patterns, axis=1)[order], doc_counts[order])
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = votes_df.withColumns(
        {"p_good": model.posterior(votes), "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= threshold)
    )


def fit_label_model(patterns: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
    """Estimate rule accuracies by expectation-maximization from distinct vote patterns and their document counts.

    Initialization halves ``p_good`` for each bad vote, which breaks the symmetry between the two classes.
    Pseudo-counts keep every estimate away from 0 and 1.
    """
    good_votes, bad_votes = patterns > 0, patterns < 0

    def accuracy(weights: np.ndarray, is_correct: np.ndarray) -> np.ndarray:
        return (weights @ is_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            weights @ (good_votes | bad_votes) + PRIOR_VOTES
        )

    p_good = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(MAX_ITERATIONS):
        n_good = doc_counts * p_good
        n_bad = doc_counts * (1 - p_good)
        model = LabelModel(
            (n_good.sum() + 1) / (doc_counts.sum() + 2),
            accuracy(n_good, good_votes),
            accuracy(n_bad, bad_votes),
        )
        prior, good_weights, bad_weights = model.log_odds()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-(prior + good_votes @ good_weights + bad_votes @ bad_weights))
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < TOLERANCE:
            break
    return model


def text_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    vocab, word_ids = words.distinct()
    vocab = vocab.view(pa.large_string())
    word_signals = {
        name: pc.match_substring_regex(vocab, pattern)
        for name, pattern in WORD_SIGNAL_PATTERNS.items()
    }
    word_signals["word_chars"] = pc.utf8_length(vocab)
    word_signals["n_symbols"] = pc.count_substring_regex(vocab, SYMBOL)
    word_signals["n_signs"] = pc.count_substring_regex(vocab, NON_ALPHANUMERIC)
    signals = {
        name: segment_sums(
            values.cast(pa.int32()).take(word_ids).to_numpy(), words.offsets
        )
        for name, values in word_signals.items()
    }
    starts, doc_idx = sliding_window_starts(words.offsets, 2)
    signals["n_stuttered_words"] = np.bincount(
        doc_idx[word_ids[starts] == word_ids[starts + 1]], minlength=len(texts)
    )
    return (
        signals
        | {
            "n_words": words.counts,
            "n_repeat_words": _count_repeated_words(words, word_ids),
        }
        | _compute_line_signals(texts)
    )


def _count_repeated_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    starts, group_ids = sliding_window_starts(words.offsets, 3)
    for offset in range(3):
        group_ids = _factorize_pairs(group_ids, word_ids[starts + offset])
        # A trigram can only repeat if its prefix does, so prune unique prefixes early.
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return segment_sums(is_covered, words.offsets)


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = split_words(texts, LINE_BYTES)
    is_nonblank = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    doc_idx = lines.owners[is_nonblank]
    nonblank_lines = lines.values.filter(is_nonblank).view(pa.large_string())
    _, first_idx = np.unique(
        _factorize_pairs(doc_idx, lines.distinct()[1][is_nonblank]), return_index=True
    )
    last_characters = pc.utf8_slice_codeunits(
        pc.utf8_rtrim_whitespace(nonblank_lines), -1
    )
    has_end_punct = pc.match_substring_regex(
        last_characters, r"""[.!?:"')…。！？”»।؟]"""
    ).to_numpy(zero_copy_only=False)
    n_lines = np.bincount(doc_idx, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(doc_idx[first_idx], minlength=len(texts)),
        "n_unfinished_lines": np.bincount(
            doc_idx[~has_end_punct], minlength=len(texts)
        ),
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer ID to each distinct pair of 31-bit integers."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )
