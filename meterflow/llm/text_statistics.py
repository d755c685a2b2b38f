"""Exact character, word and line counts per text, used by the quality rules and classifiers."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.llm.ragged import run_offsets, segment_sums
from meterflow.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    build_byte_class_table,
    classify_bytes,
    split_words,
    get_text_buffer,
    iter_text_slices,
)

# Byte classes for the character counts. UTF-8 continuation bytes are excluded so that each code point counts once.
_COUNTED_BYTE_CLASSES = {
    "word_chars": build_byte_class_table(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": build_byte_class_table(rb"[#*$%&|<>]"),
    "n_letters": build_byte_class_table(rb"[A-Za-z\xC0-\xFF]"),
    "n_capitals": build_byte_class_table(rb"[A-Z]"),
    "n_digits": build_byte_class_table(rb"[0-9]"),
    "n_pauses": build_byte_class_table(rb"[.,;:]"),
    "n_exclamations": build_byte_class_table(rb"[!?]"),
}
_WORD_COUNT_FIELDS = ("n_words", "n_top_word", "n_stutters", "n_repeat_words")
_LINE_COUNT_FIELDS = ("n_lines", "n_dup_lines")
STATISTIC_FIELDS = (*_COUNTED_BYTE_CLASSES, *_WORD_COUNT_FIELDS, *_LINE_COUNT_FIELDS)

_LINE_BYTE_CLASSES = build_byte_class_table(rb"[^\n]")


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Words are case-sensitive and split on ASCII whitespace.

    - ``word_chars``: code points in words, including ``n_symbols`` (``#*$%&|<>``), ``n_letters``, ``n_capitals``,
      ``n_digits``, ``n_pauses`` (``.,;:``) and ``n_exclamations`` (``!?``)
    - ``n_words``: total words, and ``n_top_word``: occurrences of the most frequent word
    - ``n_stutters``: words equal to the previous word
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
    - ``n_lines``: non-blank lines, and ``n_dup_lines``: those that duplicate an earlier line
    """

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in STATISTIC_FIELDS)}>")
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            data, offsets = get_text_buffer(texts)
            char_counts = [
                segment_sums(classify_bytes(data, classes), offsets)
                for classes in _COUNTED_BYTE_CLASSES.values()
            ]
            word_counts = _word_counts(split_words(texts, NON_SPACE, lower=False))
            line_counts = _line_counts(
                split_words(texts, _LINE_BYTE_CLASSES, lower=False)
            )
            yield pa.StructArray.from_arrays(
                [*char_counts, *word_counts, *line_counts], STATISTIC_FIELDS
            )

    return compute_statistics(text)


def ratio(statistics: Column, numerator: str, denominator: str) -> Column:
    """Divide one count field by another, returning 0 when both are 0."""
    return statistics[numerator] / F.greatest(statistics[denominator], F.lit(1))


def _word_counts(words: TokenizedTexts) -> list[np.ndarray]:
    text_indices = words.owners
    radix = len(words.vocabulary) + 1
    text_word_keys = text_indices * radix + words.ids
    sorted_keys = np.sort(text_word_keys)
    run_bounds = run_offsets(sorted_keys)
    run_text_indices = sorted_keys[run_bounds[:-1]] // radix
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, run_text_indices, np.diff(run_bounds))
    adjacent_repeats = np.bincount(
        text_indices[1:][text_word_keys[1:] == text_word_keys[:-1]],
        minlength=len(top_word_counts),
    )

    # Factorize the bigrams first so that a collision-free trigram key fits in 64 bits.
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids, _ = pd.factorize(text_word_keys[starts] * radix + words.ids[starts + 1])
    trigram_ids, _ = pd.factorize(bigram_ids * radix + words.ids[starts + 2])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeat = np.zeros(len(text_indices), bool)
    is_repeat[repeat_starts] = is_repeat[repeat_starts + 1] = is_repeat[
        repeat_starts + 2
    ] = True
    return [
        words.counts,
        top_word_counts,
        adjacent_repeats,
        segment_sums(is_repeat, words.offsets),
    ]


def _line_counts(lines: TokenizedTexts) -> list[np.ndarray]:
    data, offsets = get_text_buffer(lines.vocabulary)
    has_word = (segment_sums(classify_bytes(data, NON_SPACE), offsets) > 0)[lines.ids]
    is_duplicate = pd.Index(
        lines.owners * len(lines.vocabulary) + lines.ids
    ).duplicated()
    return [
        segment_sums(has_word, lines.offsets),
        segment_sums(has_word & is_duplicate, lines.offsets),
    ]
