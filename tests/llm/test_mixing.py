import math
from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from dialmart.llm import queries
from dialmart.llm.mixing import (
    ADDED_COLUMNS,
    MixConfig,
    mix_sources,
    compute_source_weights,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import LARGE_TABLE_CONF, create_df, collect_rows, settings

SCHEMA = "doc_id bigint, text string, source string"
MAX_DOC_TOKENS = 30


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["web"] * 3000 + ["books"] * 600 + [None] * 300 + ["wiki"] * 100
    return [
        (n, "w\t" * rng.randint(1, MAX_DOC_TOKENS), source)
        for n, source in enumerate(sources)
    ]


def collect_source_weights(spark, config: MixConfig, *token_counts: int):
    sources_df = create_df(spark, enumerate(token_counts), "source int, tokens bigint")
    return sorted(compute_source_weights(sources_df, config).collect())


def test_exponent_achieves_target_entropy(spark):
    sources = collect_source_weights(
        spark, MixConfig(1, 0.9, most_epochs=1000), 10**12, 10**11, 10**10
    )
    entropy = -sum(source.weight * math.log(source.weight) for source in sources)
    assert entropy / math.log(3) == pytest.approx(0.9, abs=1e-8)
    assert sources[0].weight / sources[1].weight == pytest.approx(
        10 ** sources[0].exponent
    )


def test_epoch_limit_takes_precedence_over_target_entropy(spark):
    sources = collect_source_weights(
        spark, MixConfig(1, 0.99, most_epochs=3), 10**9, 10**8, 10**6, 0
    )
    assert [source.budget for source in sources[2:]] == [3 * 10**6, 0]
    assert sum(source.weight for source in sources) == pytest.approx(1)


def test_preserves_source_proportions_when_target_entropy_is_already_met(spark):
    assert [
        source.budget
        for source in collect_source_weights(spark, MixConfig(0.5, 0.5), 600, 400)
    ] == [300, 200]


def test_each_source_fills_token_budget_with_full_epochs_and_permuted_blocks(
    spark, rows
):
    config = MixConfig(budget_share=1.0, target_entropy=0.9)
    sampled_rows = (
        mix_sources(create_df(spark, rows, SCHEMA), config)
        .orderBy("position")
        .collect()
    )
    total_tokens = sum(len(text.split()) for _, text, _ in rows)
    rows_by_source = defaultdict(list)
    for row in sampled_rows:
        rows_by_source[row.source].append(row)

    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(
                sum(row.n_tokens for row in source_rows)
                - source_rows[0].weight * total_tokens
            )
            <= MAX_DOC_TOKENS / 2 + 1
        )
        counts_by_id = Counter(row.doc_id for row in source_rows)
        sample_counts = [
            counts_by_id[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert (
            max(sample_counts) - min(sample_counts) <= 1
            and max(sample_counts) <= config.most_epochs
        )
        assert 0.3 < sum(row.position for row in source_rows) / len(source_rows) < 0.7
    block_order = [
        key
        for key, _ in groupby((row.epoch, row.block) for row in rows_by_source["wiki"])
    ]
    epoch0_blocks, epoch1_blocks = (
        [block for epoch, block in block_order if epoch == target_epoch]
        for target_epoch in (0, 1)
    )
    assert epoch0_blocks != epoch1_blocks and sorted(epoch0_blocks) == sorted(
        epoch1_blocks
    ) == list(range(10))


def test_sampling_depends_on_seed_but_not_query_plan(spark, rows):
    docs = create_df(spark, rows, SCHEMA)
    baseline_rows = collect_rows(mix_sources(docs), "doc_id", "epoch", "position")
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            collect_rows(
                mix_sources(docs.repartition(5)), "doc_id", "epoch", "position"
            )
            == baseline_rows
        )
    assert (
        collect_rows(
            mix_sources(docs, MixConfig(seed=1)), "doc_id", "epoch", "position"
        )
        != baseline_rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (1, None, None),
        *[(2, "w " * 200_000, "")] * 2,
        (3, "", "mute"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    sampled_df = mix_sources(docs, MixConfig(budget_share=2, target_entropy=0))
    assert sampled_df.columns == [*docs.drop(*ADDED_COLUMNS).columns, *ADDED_COLUMNS]
    assert Counter(collect_rows(sampled_df, "doc_id", "n_tokens", "count")) == {
        (None, 2, "own count"): 2,
        (1, 0, "own count"): 2,
        (2, 200_000, "own count"): 4,
    }
    assert mix_sources(docs.limit(0)).isEmpty()
    assert mix_sources(docs, tokens=F.lit(None)).isEmpty()
    with pytest.raises(ValueError, match="budget"):
        mix_sources(docs, MixConfig(budget_share=5))


def test_query_avoids_python_udfs_and_text_shuffles(spark, sample_dir, capsys):
    sampled_df = queries.source_mixing(spark, sample_dir)
    sampled_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Python" not in plan and "Arrow" not in plan and "hashpartitioning" not in plan
    )
    assert not sampled_df.isEmpty()
