"""Extract characters, words and word shingles from a batch of texts as numpy arrays.

An *alphabet* is a lookup table that defines word splitting. It maps every code point to its
normalized form, or to ``SEPARATOR`` if it delimits words. Words and shingles are 64-bit hashes.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from dialmart.llm.ragged import Ragged, concat_ranges

SEPARATOR = 0
# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_CHARACTERS = 2**15

_WHITE_SPACE = " \t\n\v\f\r"
_NEXT_SPACE = re.compile(f"[{_WHITE_SPACE}]")
_CODE_POINT_BITS = 21


@cache
def spaced_alphabet() -> np.ndarray:
    """Return an alphabet that splits only on ASCII whitespace and lowercases only A to Z."""
    alphabet = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    alphabet[SEPARATOR] = sys.maxunicode + 1
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet[list(map(ord, _WHITE_SPACE))] = SEPARATOR
    return alphabet


@cache
def letter_alphabet(digits: bool = True) -> np.ndarray:
    """Return a lowercasing alphabet of Unicode letters, combining marks and, optionally, digits."""
    alphabet = np.where(
        np.isin(categories(), list("LMN" if digits else "LM")),
        _all_code_points(),
        SEPARATOR,
    )
    for uppercase in np.flatnonzero(
        np.strings.isupper(_all_code_points().view("U1"))
    ).tolist():
        alphabet[uppercase] = alphabet[ord(chr(uppercase).lower()[0])]
    return alphabet


@cache
def categories() -> np.ndarray:
    """Return the first letter of each code point's Unicode category."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(len(_all_code_points()))
        ],
        "U1",
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers. Multiplying by any of them is bijective on uint64."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def code_point_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield blocks of row indices and their code points, with a space appended to each row.

    Long texts are split across blocks at whitespace. Nulls are treated as empty strings.
    """
    rows = []
    chunks = []
    remaining_chars = BLOCK_CHARACTERS
    for row, text in enumerate(texts.to_pylist()):
        for chunk in _pieces(text or ""):
            rows.append(row)
            chunks.append(chunk)
            remaining_chars -= len(chunk) + 1
            if remaining_chars <= 0:
                yield np.array(rows), _code_points(chunks)
                rows = []
                chunks = []
                remaining_chars = BLOCK_CHARACTERS
    if rows:
        yield np.array(rows), _code_points(chunks)


def word_hashes(
    texts: pa.Array, alphabet: np.ndarray, stems: Sequence[int] = ()
) -> Ragged:
    """Hash each text's words in order, each followed by its prefixes of the ``stems`` lengths."""
    counts = np.zeros(len(texts), np.int64)
    hashes = [np.empty(0, np.uint64)]
    for rows, block in code_point_blocks(texts):
        symbols = alphabet.take(block.values)
        in_word = symbols != SEPARATOR
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, lengths = boundaries[::2], boundaries[1::2] - boundaries[::2]
        counts[rows] += np.diff(np.searchsorted(starts, block.offsets))

        # Hash each character with its position in the word, then sum the hashes per word.
        positions = concat_ranges(np.zeros_like(starts), lengths).view(np.uint64)
        prefix_sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(
            mix64(positions << _CODE_POINT_BITS | symbols[in_word]), out=prefix_sums[1:]
        )
        word_offsets = lengths.cumsum() - lengths
        ends = np.column_stack(
            [word_offsets + lengths.clip(max=stem) for stem in (None, *stems)]
        )
        hashes.append(
            mix64(prefix_sums[ends] - prefix_sums[word_offsets, None]).ravel()
        )
    return Ragged.of_lengths(np.concatenate(hashes), counts * (1 + len(stems)))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` words, in order.

    A row with fewer words is padded to one shingle, and an empty row produces none.
    """
    pad_lengths = np.where(words.lengths > 0, (width - words.lengths).clip(min=0), 0)
    padded_values = np.insert(
        words.values, np.repeat(words.offsets[1:], pad_lengths), 0
    )
    padded = Ragged.of_lengths(padded_values, words.lengths + pad_lengths)

    sums = np.zeros(max(len(padded_values) - width + 1, 0), np.uint64)
    for position, multiplier in enumerate(odd_multipliers(width)):
        sums += padded_values[position : position + len(sums)] * multiplier
    counts = (padded.lengths - width + 1).clip(min=0)
    return Ragged.of_lengths(
        mix64(sums[concat_ranges(padded.offsets[:-1], counts)]), counts
    )


def split_words(text: str, alphabet: np.ndarray) -> list[str]:
    """Split ``text`` into normalized word strings. Expects a ``letter_alphabet``."""
    symbols = alphabet.take(_code_points([text]).values)
    return symbols.tobytes().decode("utf-32-le").replace(chr(SEPARATOR), " ").split()


def _all_code_points() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32)


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while match := _NEXT_SPACE.search(text, start + BLOCK_CHARACTERS):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def _code_points(chunks: list[str]) -> Ragged:
    code_points = np.frombuffer(" ".join([*chunks, ""]).encode("utf-32-le"), np.uint32)
    return Ragged.of_lengths(code_points, [len(chunk) + 1 for chunk in chunks])
