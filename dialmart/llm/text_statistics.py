"""Language-agnostic text quality features: symbols, capitalization, repetition and length."""

from functools import cache

import numpy as np
import pyarrow as pa

from dialmart.llm.ragged import Ragged
from dialmart.llm.words import (
    SEPARATOR,
    categories,
    code_point_blocks,
    letter_alphabet,
    shingle_hashes,
    spaced_alphabet,
    word_hashes,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
    "distinct_words",
    "stutters",
    "repeated_phrases",
)

_LETTER, _SPACE, _CAPITAL, _DIGIT, _SENTENCE_MARK, _SYMBOL, _LINE_BREAK = _KINDS = (
    range(7)
)
_PUNCTUATION = ".,;:?'\"()-。，、"
_PHRASE_WORDS = 3
# Pseudocounts added to each text's length, so that very short texts don't get extreme ratios.
_ASSUMED_WORDS, _ASSUMED_CHARACTERS = 3, 15


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``STATISTICS`` per text. All but the first two are square-rooted ratios."""
    char_counts = np.zeros((len(texts), len(_KINDS)))
    for rows, block in code_point_blocks(texts):
        bins = block.row_numbers() * len(_KINDS) + _char_class_table().take(
            block.values
        )
        char_counts[rows] += np.bincount(bins, None, len(rows) * len(_KINDS)).reshape(
            len(rows), -1
        )

    words = word_hashes(texts, spaced_alphabet())
    shingles = shingle_hashes(words, _PHRASE_WORDS)
    n_repeated_shingles = shingles.lengths - shingles.as_sets().lengths
    repetition_counts = [
        words.as_sets().lengths,
        _count_consecutive_repeats(words),
        n_repeated_shingles,
    ]
    n_chars = char_counts.sum(axis=1) + _ASSUMED_CHARACTERS
    n_words = words.lengths + _ASSUMED_WORDS
    return np.column_stack(
        [
            np.log1p(words.lengths),
            np.log(n_chars / n_words),
            np.sqrt(char_counts[:, _CAPITAL:] / n_chars[:, None]),
            np.sqrt(np.column_stack(repetition_counts) / n_words[:, None]),
        ]
    )


def _count_consecutive_repeats(words: Ragged) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    is_repeat = np.zeros(len(words.values) + 1, bool)
    is_repeat[1:-1] = words.values[1:] == words.values[:-1]
    is_repeat[words.offsets] = False
    return words.where(is_repeat[:-1]).lengths


@cache
def _char_class_table() -> np.ndarray:
    lowercase = letter_alphabet()
    classes = np.where(
        lowercase == np.arange(len(lowercase)), _LETTER, _CAPITAL
    ).astype(np.uint8)
    classes[lowercase == SEPARATOR] = _SYMBOL
    classes[categories() == "N"] = _DIGIT
    classes[(categories() == "Z") | (spaced_alphabet() == SEPARATOR)] = _SPACE
    classes[list(map(ord, _PUNCTUATION))] = _SENTENCE_MARK
    classes[ord("\n")] = _LINE_BREAK
    return classes
