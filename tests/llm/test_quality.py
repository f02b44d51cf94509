from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialmart.llm import queries
from dialmart.llm.quality import (
    QualityModel,
    fit_quality,
    extract_host,
    rate_quality,
    extract_section,
)
from dialmart.llm.text_statistics import STATISTICS
from dialmart.sources.tables import read_table
from tests.llm.corpus import (
    LABELS_SCHEMA,
    collect_by_id,
    create_texts_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, create_df, collect_rows, settings

PAGES_SCHEMA = "doc_id bigint, text string, url string"
GOOD = "word " * 99
DOUBTFUL = "word " * 9
BAD = "word"
# Scores text by word count only, with the decision boundary (probability 0.5) at nine words.
LENGTH_ONLY_MODEL = QualityModel(
    2.0 * (np.array(STATISTICS) == "log_words"), -2 * np.log(10), 0.5
)


def rate_pages(spark, rows, model=LENGTH_ONLY_MODEL):
    docs = with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    return rate_quality(docs, model, extract_host("url"), extract_section("url"))


@pytest.mark.parametrize("session", [{}, LARGE_TABLE_CONF])
def test_borderline_text_uses_site_prior_weighted_by_sample_size(spark, session):
    rng = Random(1)
    site_specs = {
        f"h{n}.test/{p}": (n % 2 * 0.6 + p * 0.1, 30)
        for n in range(20)
        for p in range(4)
    }
    site_specs |= {"good.test/a": (0.95, 200), "good.test/spam": (0.05, 200)}
    site_specs |= {
        "good.test/b": (0.95, 900),
        "bad.test/a": (0.05, 200),
        "tiny.test/a": (0.0, 1),
    }
    test_sites = "www.good.test/a good.test/new new.test/a tiny.test/a bad.test/new good.test/spam"
    pages = [(DOUBTFUL, site) for site in test_sites.split()]
    for site, (good_fraction, page_count) in site_specs.items():
        pages += [
            (GOOD if rng.random() < good_fraction else BAD, site)
            for _ in range(page_count)
        ]
    rows = [(n, text, f"https://{site}/{n}") for n, (text, site) in enumerate(pages)]
    with settings(spark, session):
        result = sorted(rate_pages(spark, rows).collect())

    good_path, good_host, unknown_host, tiny_host, bad_host, bad_path = (
        row.quality for row in result[:6]
    )
    assert good_path > good_host > unknown_host > tiny_host > bad_host
    assert bad_path < 0.15 and good_path > 0.85 and tiny_host > 0.35
    assert unknown_host == pytest.approx(np.mean([row.text_quality for row in result]))


def test_site_scores_shrink_to_corpus_mean_when_differences_are_noise(spark):
    rng = Random(2)
    texts = rng.choices((GOOD, BAD), k=3000)
    rows = [
        (n, text, f"http://h{n % 200}.test/{n % 3}/") for n, text in enumerate(texts)
    ]
    assert (
        np.std(list(collect_by_id(rate_pages(spark, rows), "site_quality").values()))
        < 0.03
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(3), 150_000)
    rows = [
        (None, GOOD, None),
        (1, None, "::"),
        (2, " ", ""),
        *[(3, long_text, "http://a.test")] * 2,
    ]
    expected = [(None, True), (1, False), (2, False), (3, True), (3, True)]
    assert collect_rows(rate_pages(spark, rows), "doc_id", "keep") == expected
    assert collect_rows(rate_pages(spark, rows[1:2]), "quality") == [(0.0,)]
    assert rate_pages(spark, []).isEmpty()


@pytest.mark.parametrize(
    "labels, quality", [([(0, None, 1)], 1 / 2), ([(0, 1, 1)], 2 / 3)]
)
def test_uninformative_labels_yield_smoothed_base_rate(spark, labels, quality):
    model = fit_quality(
        create_texts_df(spark, [GOOD]), create_df(spark, labels, LABELS_SCHEMA)
    )
    result = rate_pages(spark, [(0, GOOD, None), (1, BAD, "http://a.test")], model)
    assert (
        collect_rows(result, "keep", "quality") == [(True, pytest.approx(quality))] * 2
    )


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs, labels.where("doc_id % 3 > 0"))
    predictions = collect_by_id(
        rate_quality(docs, model, F.col("source"), F.col("lang")), "keep"
    )
    true_labels = collect_by_id(labels.where("doc_id % 3 = 0"), "quality")
    assert (
        np.mean([predictions[doc_id] for doc_id in true_labels if true_labels[doc_id]])
        > 0.97
    )
    assert (
        np.mean(
            [predictions[doc_id] for doc_id in true_labels if not true_labels[doc_id]]
        )
        < 0.1
    )


def test_query_scores_every_document(spark, sample_dir):
    quality = collect_by_id(queries.quality(spark, sample_dir), "quality")
    assert len(quality) == read_table(spark, sample_dir, "documents").count()
    assert 0 <= min(quality.values()) < 0.1 and 0.9 < max(quality.values()) <= 1
