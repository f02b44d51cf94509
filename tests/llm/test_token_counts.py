import json
import os
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialmart.llm import queries
from dialmart.llm.token_counts import count_in_texts, count_tokens, load_vocabulary
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    generate_text,
    fetch_sql_rows,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
    *"'s 'LL aaaaaaa !!!!! ΟΔΟΣ İ ß É ÿ µ × . ,; 1234 😀 日本語 the".split(),
    *(" ", "  ", "\n", " ", " ", "\x1c", "\x85", "é", " ́", "\0"),
]


def get_reference_token_counts(name: str, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_on_arbitrary_text(name):
    vocabulary = load_vocabulary(name)
    text_strategy = st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=12
    ).map("".join)

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.none() | text_strategy, min_size=40, max_size=40))
    def assert_counts_match(texts):
        counts = count_in_texts(to_string_array("left out", *texts)[1:], vocabulary)
        assert counts.tolist() == get_reference_token_counts(name, texts)

    assert_counts_match()


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(1), 100_000)
    texts = [
        None,
        "",
        " \n",
        long_text,
        long_text[:20_000].replace(" ", ""),
        "a" * 100_001,
        "twice",
        "twice",
    ]
    rows = list(zip([None, 1, 2, 3, 4, 5, 6, 6], texts, strict=True))
    docs = create_df(spark, rows, TEXTS_SCHEMA)
    vocabulary = load_vocabulary(WORD_TOKENIZER_FILE)
    assert collect_rows(count_tokens(with_conflicting_columns(docs), vocabulary)) == [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(
            rows, get_reference_token_counts(WORD_TOKENIZER_FILE, texts), strict=True
        )
    ]
    assert count_tokens(docs.limit(0), vocabulary).isEmpty()


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE).read_text("utf-8")
    )
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-pair"):
        load_vocabulary("other.json", str(tmp_path))


def test_query_matches_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir), strict=True
    )
    assert collect_rows(queries.token_counts(spark, sample_dir)) == [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(
            doc_ids,
            texts,
            get_reference_token_counts(WORD_TOKENIZER_FILE, texts),
            strict=True,
        )
    ]
