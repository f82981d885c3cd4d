"""Classify text quality using two fixed rules, then boosted trees over full-text statistics."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterdock.llm.batches import (
    offsets_to_parent_indices,
    to_valid_utf8,
    texts_to_bytes,
    with_arrow_columns,
)
from rosterdock.llm.boosting import BoostingParams, Forest, fit_forest
from rosterdock.llm.samples import MAX_EXAMPLES, sample_labelled_docs
from rosterdock.llm.words import (
    TextSegments,
    splitmix64_finalize,
    split_words,
    window_hashes,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)
_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)

# Model features, as (numerator, denominator) pairs of statistics.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "length": ("n_words", None),
}
# All else being equal, more symbols or repetition never raise the score, and more words never lower it.
MONOTONIC_CONSTRAINTS = {
    "symbols_per_word": -1,
    "repeat_share": -1,
    "dup_line_share": -1,
    "length": 1,
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, replacing any with the same name. All are zero for null or empty text.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts
    those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more than
    once in the text, including its first occurrence.
    """
    return with_arrow_columns(
        docs, _compute_statistics, _STATISTICS_SCHEMA, to_valid_utf8("text")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    monotonic: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a classifier for the ``quality`` label (1 = good) on the statistics of at most ``max_examples`` documents.

    ``monotonic`` maps names in ``FEATURES`` to a constraint on the score: 1 for non-decreasing, -1 for non-increasing.
    If there are no labelled documents, the model accepts everything.
    """
    if unknown := set(monotonic) - set(FEATURES):
        raise ValueError(f"Unknown features: {sorted(unknown)}")
    sample = (
        with_text_statistics(
            sample_labelled_docs(docs, labels, "quality", max_examples)
        )
        .drop("text")
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    columns = {name: sample[name].to_numpy() for name in sample.column_names}
    return fit_forest(
        _build_features(columns),
        columns["label"],
        [monotonic.get(name, 0) for name in FEATURES],
        settings,
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add the ``with_text_statistics`` columns, ``quality_score``, and the ``base_failed`` and ``kept`` flags.

    A text fails the base rules if it is null, has fewer than 50 words, or has more than half its words in repeated
    trigrams. Other texts are marked ``kept`` if they score at least ``min_score``. Rows are scored independently
    without a shuffle, so duplicate rows get identical results and empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> dict:
        stats = _compute_statistics(texts)
        score = model.probability(_build_features(stats))
        n_words = stats["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return {
            **stats,
            "quality_score": score,
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
        }

    schema = (
        f"{_STATISTICS_SCHEMA}, quality_score double, base_failed boolean, kept boolean"
    )
    return with_arrow_columns(docs, score_batch, schema, to_valid_utf8("text"))


def _build_features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = [
        stats[numerator] / np.maximum(stats.get(denominator, 1), 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.column_stack(ratios)


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    def count_per_text(
        owners: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(owners, weights, len(texts)).astype(np.int64)

    words = split_words(texts)
    lines = TextSegments.of(pc.split_pattern(texts, "\n"))
    _, first_occurrences = np.unique(
        lines.owners * len(lines.distinct) + lines.codes, return_index=True
    )
    return {
        "n_words": count_per_text(words.owners),
        "word_chars": count_per_text(
            words.owners, pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_lines": count_per_text(lines.owners),
        "n_dup_lines": count_per_text(np.delete(lines.owners, first_occurrences)),
        "n_repeat_words": count_per_text(words.owners[_flag_repeated_words(words)]),
        **_count_characters(texts),
    }


def _flag_repeated_words(words: TextSegments) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    ngram_hashes = window_hashes(words.codes.astype(np.uint64), REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.owners[: len(ngram_hashes)] == words.owners[REPEAT_WINDOW - 1 :]
    )
    keys = ngram_hashes[starts] + splitmix64_finalize(
        words.owners[starts].astype(np.uint64)
    )
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = texts_to_bytes(texts)
    n_classes = len(_CHARACTER_CLASSES) + 1
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * n_classes + byte_to_class[data],
        minlength=len(texts) * n_classes,
    )
    return dict(zip(_CHARACTER_CLASSES, counts.reshape(-1, n_classes).T[1:]))
