import re
from pathlib import Path
from random import Random

import pytest

from dialmart.llm import queries
from dialmart.llm.decontamination import SearchConfig, drop_contaminated, find_leaks
from dialmart.scratch import get_checkpoint_dir
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    TEXTS_SCHEMA,
    collect_by_id,
    apply_random_edits,
    create_texts_df,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, create_df, collect_rows, settings


def get_shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def find_leaks_brute_force(
    docs: list[tuple], items: list[tuple], threshold: float
) -> dict:
    item_shingles = {item_id: get_shingles(text) for item_id, text in items}
    leaks = {}
    for doc_id, text in docs:
        doc_shingles = get_shingles(text)
        containments = [
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles.items()
        ]
        leaks[doc_id] = [leak for leak in containments if leak[1] >= threshold]
    return leaks


@pytest.mark.parametrize("threshold, block_bytes", [(0.8, 2**20), (0.5, 50_000)])
def test_exact_edited_and_split_leaks_match_brute_force(spark, threshold, block_bytes):
    rng = Random(1)
    items = [generate_text(rng, rng.choice((5, 9, 14, 30, 60, 300))) for _ in range(40)]
    texts = []
    for item in items * 8:
        words = apply_random_edits(rng, item, rng.randint(0, 3)).split()
        split_at = rng.choice((0, rng.randrange(len(words))))
        filler = [generate_text(rng, rng.choice((0, 30, 2000))) for _ in range(3)]
        texts.append(
            " ".join(
                [filler[0], *words[:split_at], filler[1], *words[split_at:], filler[2]]
            )
        )
    benchmark_df = create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    result_df = find_leaks(
        create_texts_df(spark, texts),
        benchmark_df,
        SearchConfig(threshold),
        block_bytes,
    )
    expected = find_leaks_brute_force(
        list(enumerate(texts)), list(enumerate(items)), threshold
    )
    assert collect_by_id(result_df, "leaks") == expected
    assert 0.2 < sum(map(bool, expected.values())) / len(texts) < 0.8


def test_handles_edge_case_rows(spark):
    question = "Which river flows through the old city of Émar?"
    long_text = generate_text(Random(2), 200_000)
    items = [
        *[(1, question)] * 2,
        (None, "just three words"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    rows = [
        (None, "So: JUST three\nwords."),
        (1, None),
        *[(2, "just three more words")] * 2,
        (3, long_text),
        (4, f"{long_text} “{question.upper()}”"),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, TEXTS_SCHEMA))
    benchmark_df = with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA))
    expected = [
        (None, [(None, 1.0)]),
        (1, []),
        (2, []),
        (2, []),
        (3, []),
        (4, [(1, 1.0)]),
        (5, []),
    ]
    assert collect_rows(find_leaks(docs_df, benchmark_df)) == expected
    assert collect_rows(drop_contaminated(docs_df, benchmark_df)) == collect_rows(
        docs_df.where("doc_id != 4")
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()


@pytest.mark.parametrize(
    "session", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"]
)
def test_multi_block_benchmark_checkpoints_only_matches(spark, session):
    def get_checkpoint_bytes() -> int:
        checkpoint_dir = Path(get_checkpoint_dir(spark).path.removeprefix("file:"))
        return sum(file.stat().st_size for file in checkpoint_dir.rglob("part-*"))

    rng = Random(3)
    items = [generate_text(rng, 20) for _ in range(8)]
    clean_rows = [(n, generate_text(rng, 2000)) for n in range(100)] + [
        (None, None),
        (100, ""),
    ]
    contaminated_rows = [
        (None, " ".join(items)),
        *[(0, items[0])] * 2,
        *enumerate(items, 200),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, clean_rows + contaminated_rows, TEXTS_SCHEMA)
    )
    benchmark_df = create_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    get_checkpoint_dir(spark)
    bytes_before = get_checkpoint_bytes()
    with settings(spark, session):
        clean_df = drop_contaminated(docs_df, benchmark_df, block_bytes=6000)
        assert clean_df.columns == docs_df.columns
        assert collect_rows(clean_df, "doc_id", "text") == collect_rows(
            create_df(spark, clean_rows, TEXTS_SCHEMA)
        )
    assert get_checkpoint_bytes() - bytes_before < len(clean_rows[0][1])


def test_query_matches_brute_force(spark, sample_dir):
    docs = fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    leaks = find_leaks_brute_force(
        docs, fetch_sql_rows("FROM benchmark", sample_dir), 0.8
    )
    assert any(leaks.values())
    result_df = queries.decontamination(spark, sample_dir)
    assert collect_rows(result_df, "doc_id", "contaminated", "items") == [
        (doc_id, bool(doc_leaks), ",".join(str(item_id) for item_id, _ in doc_leaks))
        for doc_id, doc_leaks in leaks.items()
    ]
