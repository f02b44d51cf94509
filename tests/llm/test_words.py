import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dialmart.llm import words
from dialmart.llm.words import (
    letter_alphabet,
    shingle_hashes,
    spaced_alphabet,
    word_hashes,
)
from tests.llm.corpus import to_string_array


def get_reference_shingles(text: str | None, width: int) -> list[tuple]:
    tokens = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return [
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    ]


@given(st.lists(st.none() | st.text("aAbÉé\0 😀 \n", max_size=30)), st.integers(1, 4))
def test_hashes_match_if_and_only_if_shingles_match(texts, width):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "BLOCK_CHARACTERS", 8)
        hashes = shingle_hashes(
            word_hashes(to_string_array(*texts), spaced_alphabet()), width
        )
    expected = [get_reference_shingles(text, width) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    assert hashes.as_sets().lengths.tolist() == [
        len(set(shingles)) for shingles in expected
    ]
    pairs = set(zip(hashes.values.tolist(), sum(expected, []), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({shingle for _, shingle in pairs})


def test_letter_tokenization_ignores_case_and_punctuation_across_scripts():
    tokens = words.split_words("“ÉTÉ”—Мир, x2 हिन्दी!", letter_alphabet())
    assert tokens == ["été", "мир", "x2", "हिन्दी"]


def test_words_with_same_prefix_share_stem_hash():
    hashes = word_hashes(
        to_string_array("Walking walkers wall"), letter_alphabet(), stems=[4]
    ).values
    assert hashes[0] != hashes[2] and hashes[1] == hashes[3] != hashes[5] == hashes[4]
