import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dialmart.llm import queries, statements
from dialmart.llm.exact_dedup import drop_exact_duplicates, mark_duplicates
from dialmart.llm.radix_trie import Claim, RadixTrie
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    create_texts_df,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, create_df, collect_rows, settings


def deduplicate_brute_force(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )


@given(st.lists(st.tuples(st.text("ab\0", max_size=6), st.integers(0, 3))))
def test_trie_deduplicates_keys_and_keeps_min_id(entries):
    trie, ids_by_key = RadixTrie(), defaultdict(list)
    for text, doc_id in entries:
        trie.insert(text.encode(), Claim(doc_id, 1, 1))
        ids_by_key[text.encode()].append(doc_id)
    expected = [
        (key, (min(ids), ids.count(min(ids)), len(ids)))
        for key, ids in ids_by_key.items()
    ]
    assert sorted(trie.spill()) == sorted(expected)
    assert trie.size == 0


def test_partial_spill_evicts_only_largest_subtree():
    trie = RadixTrie()
    for key in (b"a" * 5000, b"ab" * 5000, b"b", b"c"):
        trie.insert(key, Claim(1, 1, 1))
    assert {key[:1] for key, _ in trie.spill(down_to=trie.size // 2)} == {b"a"}
    assert {key for key, _ in trie.spill()} == {b"b", b"c"}


@pytest.mark.parametrize("trie_bytes, session", [(2**20, {}), (500, LARGE_TABLE_CONF)])
def test_duplicates_match_brute_force_with_and_without_spilling(
    spark, trie_bytes, session
):
    rng = Random(1)
    long_text = generate_text(Random(2), 200_000)
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \r\n b",
        "a\vb",
        " a b",
        "a b",
        "A b",
        "é",
        "é",
    ]
    texts += [
        long_text,
        long_text + "x",
        long_text.replace(" ", "\n"),
        *["hot text"] * 500,
    ]
    texts += [generate_text(rng, 1) for _ in range(800)]
    rng.shuffle(texts)
    with settings(spark, session):
        assert collect_rows(
            mark_duplicates(create_texts_df(spark, texts), trie_bytes)
        ) == deduplicate_brute_force(texts)


def test_keeps_one_row_per_text_with_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (None, "a"),
        *[(None, "b")] * 2,
        (1, "c"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, TEXTS_SCHEMA))
    assert collect_rows(
        mark_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *[(None, None, 2, True)] * 2,
        (None, 1, 4, False),
        (1, 1, 1, True),
        *[(1, 1, 4, True)] * 2,
        (2, 1, 4, False),
        (3, 3, 1, True),
    ]
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df) == collect_rows(
        docs_df.where("doc_id IN (1, 3) OR text = 'b'").distinct()
    )


def test_empty_input_returns_empty_result(spark):
    assert mark_duplicates(create_texts_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(statements.EXACT_DUPLICATES, sample_dir)
    assert collect_rows(queries.exact_dedup(spark, sample_dir)) == expected
