from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from dialmart.llm import jaccard_join, queries, statements
from dialmart.llm.count_tree import CountTree
from dialmart.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_documents,
)
from dialmart.llm.signatures import generate_signatures
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    apply_random_edits,
    create_texts_df,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.llm.test_words import get_reference_shingles
from tests.support import LARGE_TABLE_CONF, create_df, collect_rows, settings


def jaccard_join_brute_force(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [
        set(get_reference_shingles(text, similarity.shingle_words)) for text in texts
    ]
    components, degrees = list(range(len(texts))), [0] * len(texts)
    threshold = similarity.exact_threshold
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            min_label, max_label = sorted((components[left], components[right]))
            components = [
                min_label if label == max_label else label for label in components
            ]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), components, degrees, strict=True)
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate star- and chain-shaped clusters of near-duplicates at various text lengths.

    Also includes exact duplicates and texts that consist mostly of one shared passage.
    """
    rng = Random(1)
    texts = [None, "", " \n", "one", "ONE", "one two", "two one", "É", "é"]
    texts += ["a b a b a b", "b a b a b a"]
    for num_words in (8, 30, 62, 70, 90, 200, 400):
        base_text = chain_text = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 1 + num_words // 25))
            for _ in range(35)
        ]
        for _ in range(20):
            texts.append(
                chain_text := apply_random_edits(rng, chain_text, 1 + num_words // 150)
            )
    passage = generate_text(rng, 100)
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 40))}" for _ in range(80)]
    texts += [generate_text(rng, rng.randint(1, 300)) for _ in range(80)] + [
        texts[40]
    ] * 60
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (50, 75, 80, 90, 100)]
)
def test_sets_at_threshold_share_enough_signatures(threshold):
    rng = np.random.default_rng(1)
    for union_size in range(1, 700):
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        diff_size = int(union_size * (1 - threshold))
        for left_only_count in {0, diff_size // 2}:
            pair = (
                tokens[: union_size - diff_size + left_only_count],
                tokens[left_only_count:],
            )
            left, right = (
                {
                    level: (slack, set(signatures))
                    for level, slack, signatures in generate_signatures(
                        sorted_tokens, threshold
                    )
                }
                for sorted_tokens in map(np.sort, pair)
            )
            assert any(
                len(left[level][1] - right[level][1])
                <= left[level][0]
                < len(left[level][1])
                and len(right[level][1] - left[level][1]) <= right[level][0]
                for level in left.keys() & right.keys()
            )


def test_count_tree_returns_exactly_the_pairs_satisfying_overlap_bound():
    points = np.random.default_rng(1).poisson(3, (700, 6))
    sizes = points.sum(axis=1)
    bounds = np.minimum(points[:, None], points).sum(axis=2)
    expected = np.argwhere(5 * bounds >= 4 * (sizes[:, None] + sizes - bounds))
    actual = np.column_stack(
        CountTree(points, sizes).search(points, sizes, Fraction(4, 5))
    )
    assert sorted(actual.tolist()) == expected.tolist()


@pytest.mark.parametrize(
    "similarity, count_links, seats, session",
    [
        (SimilarityConfig(), True, 512, {}),
        (SimilarityConfig(3, 0.9), True, 6, LARGE_TABLE_CONF),
        (SimilarityConfig(3, 0.8), False, 6, {}),
        (SimilarityConfig(2, 0.6), False, 6, LARGE_TABLE_CONF),
    ],
)
def test_join_matches_brute_force(
    spark, texts, similarity, count_links, seats, session
):
    with settings(spark, session):
        docs_df = create_texts_df(spark, texts)
        result_df = find_similar_documents(
            docs_df, similarity, count_links=count_links, seats_per_tile=seats
        )
    assert collect_rows(result_df) == [
        row[: 3 + count_links] for row in jaccard_join_brute_force(texts, similarity)
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_links = jaccard_join._links
    link_counts = []

    def spy_on_links(*args):
        link_counts.append(original_links(*args).count())
        return original_links(*args)

    monkeypatch.setattr(jaccard_join, "_links", spy_on_links)
    template = generate_text(Random(2), 100)
    docs_df = create_texts_df(spark, [f"{template} page{n}" for n in range(3000)])
    result_df = find_similar_documents(docs_df, count_links=False, seats_per_tile=32)
    assert collect_rows(result_df, "component_id") == [(0,)] * 3000
    assert link_counts[0] < 3000


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(100_004))
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, None),
        (5, None),
    ]
    rows += [(6, long_text), (7, f"{long_text} end")]
    docs_df = with_conflicting_columns(create_df(spark, rows, TEXTS_SCHEMA))
    assert collect_rows(find_similar_documents(docs_df)) == [
        (None, 1, None, 0),
        *[(1, 1, 1, 2)] * 2,
        (2, 1, 1, 1),
        (2, 1, 1, 2),
        (3, 1, 1, 1),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
        (6, 100_000, 6, 1),
        (7, 100_001, 6, 1),
    ]
    expected_df = docs_df.where("doc_id IS NULL OR doc_id NOT IN (2, 3, 7)")
    assert collect_rows(drop_near_duplicates(docs_df)) == collect_rows(expected_df)
    assert find_similar_documents(docs_df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(statements.JACCARD_COMPONENTS, sample_dir)
    assert collect_rows(queries.jaccard_join(spark, sample_dir)) == expected
