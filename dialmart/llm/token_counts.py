"""Vectorized byte-pair encoding (BPE) token counting.

Each batch of texts is split into words, and only the distinct words are processed. The tokenizer
file's normalizer and pre-tokenizer convert them to pre-tokens, which are stored in one ragged
array. Each pass merges the lowest-ranked pair in every pre-token until no merge applies, and the
remaining symbols are the tokens. No shuffle is needed, and the file only has to be readable on the
driver.

Counts match those of the ``tokenizers`` library without added special tokens, truncation or
padding. A special token's string inside a text counts as one token. Null or empty text has zero
bytes and zero tokens. Each row is counted in full and independently, regardless of its id and other
columns. Empty input produces empty output.
"""

import json
import os
import re
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from dialmart.llm.ragged import Ragged, find_indices
from dialmart.llm.runtime import select_columns, apply_text_udf

# Words are deduplicated per slice, so larger slices repeat less work.
_SLICE_BYTES = 16 * 2**20
_WORDS_PER_BATCH = 50_000
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
# Maximum number of symbols needed to encode one of ``_PLAIN_LETTERS``.
_MAX_SYMBOLS_PER_LETTER = 3
_NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
_UNSUPPORTED_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class Merges(NamedTuple):
    """BPE merge table: sorted symbol ``pairs``, their ``ranks``, and each rank's merged symbol."""

    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = find_indices(self.pairs, _pack_pair(left, right))
        return np.where(indices >= 0, self.ranks[indices], _NO_MERGE)


class Speller(NamedTuple):
    """Encodes text as pre-tokens, each a list of symbol ids before any merges are applied."""

    symbols: dict[str, int]
    word_end: str
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer

    def spell(self, text: str) -> list[list[int]]:
        normalized = self.normalizer.normalize_str(text) if self.normalizer else text
        pre_tokens = (
            pre_token
            for pre_token, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
        )
        suffixed = (
            [*pre_token[:-1], pre_token[-1] + self.word_end] for pre_token in pre_tokens
        )
        return [
            [self.symbols[char] for char in chars if char in self.symbols]
            for chars in suffixed
        ]


class Vocabulary(NamedTuple):
    """A loaded BPE tokenizer. See ``_build_letter_table`` for the ``plain_letters`` table."""

    speller: Speller
    plain_letters: np.ndarray
    merges: Merges
    special_strings: re.Pattern


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a BPE ``tokenizers`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The pre-tokenizer must split between a visible character and a space, a letter and a period or
    comma, and a line break and a letter. Unsupported options that would change the counts raise
    ``ValueError``.
    """
    raw_json = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    config = json.loads(raw_json)
    tokenizer = Tokenizer.from_str(raw_json)
    model = config["model"]
    special_tokens = config["added_tokens"]
    unsupported_options = [model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS]
    unsupported_options += [
        token[option]
        for token in special_tokens
        for option in _UNSUPPORTED_SPECIAL_TOKEN_OPTIONS
    ]
    if (
        model["type"] != "BPE"
        or any(unsupported_options)
        or not tokenizer.pre_tokenizer
    ):
        raise ValueError(f"{name} is not a plain byte-pair tokenizer")

    special_strings = sorted(
        (token["content"] for token in special_tokens), key=len, reverse=True
    )
    word_suffix = model.get("end_of_word_suffix") or ""
    encoder = Speller(
        model["vocab"], word_suffix, tokenizer.normalizer, tokenizer.pre_tokenizer
    )
    return Vocabulary(
        encoder,
        _build_letter_table(encoder),
        _build_merges(model["vocab"], model["merges"]),
        re.compile("|".join(map(re.escape, special_strings)) or "(?!)"),
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(count_in_texts(texts, broadcast_vocabulary.value))

    return select_columns(docs, "doc_id", "text").select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        apply_text_udf(
            docs.sparkSession, count_batch_tokens, "long", slice_bytes=_SLICE_BYTES
        ).alias("n_tokens"),
    )


def count_in_texts(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    words, offsets = _split_into_words(texts)
    distinct_words = words.dictionary
    counts = np.zeros(len(distinct_words), np.int64)
    is_plain = np.array(
        pc.match_substring_regex(distinct_words, f"^ ?[{_PLAIN_LETTERS}]+$"), bool
    )
    for mask, count_func in (
        (is_plain, _count_in_plain_words),
        (~is_plain, _count_in_words),
    ):
        for indices in np.array_split(
            np.flatnonzero(mask), mask.sum() // _WORDS_PER_BATCH + 1
        ):
            counts[indices] = count_func(
                distinct_words.take(indices).to_pylist(), vocabulary
            )
    prefix_sums = np.concatenate([[0], counts[words.indices.to_numpy()].cumsum()])
    return np.diff(prefix_sums[offsets])


def count_symbols_after_merges(sequences: Ragged, merges: Merges) -> np.ndarray:
    """Count the symbols left in each sequence after applying all possible merges."""
    counts = sequences.lengths
    active = np.flatnonzero(counts)
    symbols = sequences.values.copy()
    # The rank of the pair that starts at each symbol.
    ranks = merges.rank(symbols, np.roll(symbols, -1))
    while len(active):
        lengths = counts[active]
        ends = lengths.cumsum()
        ranks[ends - 1] = _NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, ends - lengths)
        repeated_min_ranks = np.repeat(min_ranks, lengths)
        keep_mask = repeated_min_ranks != _NO_MERGE
        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero(keep_mask & (ranks == repeated_min_ranks))
        )

        symbols[merge_idx] = symbols[merge_idx + 1] = merges.products[ranks[merge_idx]]
        ranks[merge_idx] = merges.rank(
            symbols[merge_idx], symbols.take(merge_idx + 2, mode="wrap")
        )
        ranks[merge_idx - 1] = merges.rank(symbols[merge_idx - 1], symbols[merge_idx])
        keep_mask[merge_idx + 1] = False
        counts[active] -= np.diff(np.searchsorted(merge_idx, ends), prepend=0)
        active = active[min_ranks != _NO_MERGE]
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
    return counts


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), leftmost first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and each text's word offset. The split is zero-copy."""
    contiguous = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets_buffer, data_buffer = contiguous.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(contiguous) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _ends_pre_token(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _ends_pre_token(data: np.ndarray) -> np.ndarray:
    """Return whether each byte except the last is guaranteed to end a pre-token.

    Only boundaries at spaces, periods, commas and line breaks are detected.
    """
    is_visible = (data >= ord("!")) & (data <= ord("~"))
    # A two-byte UTF-8 character can only be whitespace if its lead byte is 0xC2.
    is_visible[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_end = (
        is_visible[:-1] & (data[1:] == ord(" ")) | is_letter[:-1] & is_punctuation[1:]
    )
    is_end[1:] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return is_end


def _count_in_words(words: list[str], vocabulary: Vocabulary) -> np.ndarray:
    counts = np.zeros(len(words), np.int64)
    word_indices = []
    encoded = []
    for index, word in enumerate(words):
        parts = vocabulary.special_strings.split(word)
        counts[index] = len(parts) - 1
        for part in parts:
            encoded += vocabulary.speller.spell(part)
        word_indices += [index] * (len(encoded) - len(word_indices))

    pre_tokens = Ragged.of_lengths(
        np.fromiter(chain(*encoded), np.int32), list(map(len, encoded))
    )
    np.add.at(
        counts,
        np.array(word_indices, np.intp),
        count_symbols_after_merges(pre_tokens, vocabulary.merges),
    )
    return counts


def _count_in_plain_words(words: list[str], vocabulary: Vocabulary) -> np.ndarray:
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    letters = Ragged.of_lengths(codes, list(map(len, words)))
    is_last = np.zeros(len(codes), np.intp)
    is_last[letters.offsets[1:] - 1] = 1
    padded = Ragged(
        vocabulary.plain_letters[is_last, codes].ravel(),
        _MAX_SYMBOLS_PER_LETTER * letters.offsets,
    )
    return count_symbols_after_merges(
        padded.where(padded.values >= 0), vocabulary.merges
    )


def _build_letter_table(encoder: Speller) -> np.ndarray:
    """Build a symbol lookup table for plain letters (mid-word and word-final) and a leading space.

    Most words contain only these letters, so they form one pre-token and can bypass the encoder.
    """
    if len(encoder.spell(f" {_PLAIN_LETTERS}")) != 1 or [
        *map(len, encoder.spell("a."))
    ] != [1, 1]:
        raise ValueError("the tokenizer doesn't make one pre-token of a run of letters")
    encodings = {(0, " "): encoder.spell(" a")[0][:-1]}
    for letter in _PLAIN_LETTERS:
        encodings[0, letter] = encoder.spell(f"a{letter}a")[0][1:-1]
        encodings[1, letter] = encoder.spell(f"a{letter}")[0][1:]
    table = np.full((2, 256, _MAX_SYMBOLS_PER_LETTER), -1, np.int32)
    for (is_last, letter), symbols in encodings.items():
        table[is_last, ord(letter), : len(symbols)] = symbols
    return table


def _build_merges(symbol_ids: dict[str, int], rules: list) -> Merges:
    pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
    triples = [
        (symbol_ids[left], symbol_ids[right], symbol_ids[left + right])
        for left, right in pairs
    ]
    left, right, merged_ids = np.array(triples, np.int32).T
    ranks = np.arange(len(merged_ids), dtype=np.int32)

    # Merging all occurrences at once is only correct if no merge creates a higher-priority pair.
    creation_ranks = np.full(max(symbol_ids.values()) + 1, -1)
    np.maximum.at(creation_ranks, merged_ids, ranks)
    if (np.maximum(creation_ranks[left], creation_ranks[right]) > ranks).any():
        raise ValueError("a merge uses a symbol that a later merge makes")
    order = np.argsort(_pack_pair(left, right))
    return Merges(_pack_pair(left, right)[order], ranks[order], merged_ids)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
