from random import Random

import numpy as np
import pytest

from dialmart.llm import queries
from dialmart.llm.ordinal import SparseRows, fit_ordinal
from dialmart.llm.runtime import labelled_sample
from dialmart.llm.toxicity import fit_toxicity, grade_toxicity
from dialmart.sources.tables import read_table
from tests.llm.corpus import (
    LABELS_SCHEMA,
    TEXTS_SCHEMA,
    collect_by_id,
    create_texts_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

# Synthetic insults, indexed by toxicity grade.
INSULTS = [[""], ["plonk", "gumph"], ["zurgle", "krawp"], ["vuxxor", "qwomby"]]


def generate_labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = Random(seed)
    grades = rng.choices(range(4), [5, 1, 1, 1], k=count)
    return [
        f"{generate_text(rng, 40)} {rng.choice(INSULTS[grade])}" for grade in grades
    ], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_labelled_texts(1, 800)
    labels = [(doc_id, None, grade) for doc_id, grade in enumerate(grades)]
    labels += [(None, 1, 3), (5, 1, None), (10**6, 1, 3), *labels[:5]]
    docs = with_conflicting_columns(create_texts_df(spark, [*texts, None]))
    return fit_toxicity(
        docs, with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA))
    )


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-1, 0.5, 3]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_model = fit_ordinal(
        SparseRows.of_dense(features), np.array([0, 1, 2, 5])[levels], penalty=0.1
    )
    assert fitted_model.grades.tolist() == [0, 1, 2, 5]
    assert fitted_model.weights == pytest.approx(weights, abs=0.1)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_predicts_grade_of_unseen_texts(spark, model):
    texts, grades = generate_labelled_texts(2, 400)
    predictions = collect_rows(grade_toxicity(create_texts_df(spark, texts), model))
    assert (
        np.mean(
            [row[3] == grade for row, grade in zip(predictions, grades, strict=True)]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                abs(row[2] - grade)
                for row, grade in zip(predictions, grades, strict=True)
            ]
        )
        < 0.1
    )
    assert all(is_toxic == (grade > 0) for _, is_toxic, _, grade in predictions)


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(Random(3), 150_000)
    rows = [
        (None, "VUXXORS!"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} vuxxor"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, TEXTS_SCHEMA))
    expected = [(None, True), (1, False), (2, False), (2, False), (3, False), (4, True)]
    assert collect_rows(grade_toxicity(docs, model), "doc_id", "toxic") == expected
    assert grade_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels, grade", [([], 0), ([(0, 1, 2), (1, 1, 2)], 2)])
def test_uninformative_labels_yield_constant_grade(spark, labels, grade):
    docs = create_texts_df(spark, ["one", "two"])
    predictions_df = grade_toxicity(
        docs, fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert collect_rows(predictions_df) == [
        (0, False, grade, grade),
        (1, False, grade, grade),
    ]


def test_sample_respects_row_limit_with_duplicate_ids(spark):
    docs = create_df(spark, [(n % 500, f"text {n}") for n in range(2000)], TEXTS_SCHEMA)
    labels = create_df(spark, [(n, 1, 0) for n in range(500)], LABELS_SCHEMA)
    assert 70 < labelled_sample(docs, labels, "toxic", 100).count() <= 100


def test_predicts_held_out_labels(spark, sample_dir):
    """Recall is limited because about one in fifteen texts labelled toxic contains no insult."""
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs, labels = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    predictions = collect_by_id(
        grade_toxicity(docs, fit_toxicity(docs, labels.where("doc_id % 3 > 0"))),
        "toxic",
    )
    true_labels = collect_by_id(labels.where("doc_id % 3 = 0"), "toxic")
    assert (
        np.mean([predictions[doc_id] for doc_id in true_labels if true_labels[doc_id]])
        > 0.85
    )
    assert (
        np.mean(
            [predictions[doc_id] for doc_id in true_labels if not true_labels[doc_id]]
        )
        < 0.01
    )


def test_query_grades_every_document(spark, sample_dir):
    severity = collect_by_id(queries.toxicity(spark, sample_dir), "severity")
    assert len(severity) == read_table(spark, sample_dir, "documents").count()
    assert 0 <= min(severity.values()) < 0.1 and 0.9 < max(severity.values()) <= 1
