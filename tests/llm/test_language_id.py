from random import Random
from zlib import crc32

import pytest

from dialmart.llm import queries
from dialmart.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    TEXTS_SCHEMA,
    collect_by_id,
    create_texts_df,
    generate_text,
    fetch_sql_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, create_df, collect_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(200)
    ]
    rows += [(None, "dd"), ("no label", None), ("", "aa"), *rows[:3]]
    return fit_languages(
        with_conflicting_columns(create_df(spark, rows, LABELLED_SCHEMA)),
        rows_per_language=100,
    )


def test_predicts_language_of_unseen_texts(spark, model):
    rng, languages = Random(2), list(SYLLABLES) * 50
    docs = create_texts_df(
        spark,
        [generate_text(rng, 6, language).title() + "?!" for language in languages],
    )
    assert collect_by_id(identify_languages(docs, model), "lang_pred") == dict(
        enumerate(languages)
    )


def test_prediction_uses_full_text_regardless_of_batch_position(spark, model):
    long_text = (
        generate_text(Random(3), 20_000, "aa")
        + " "
        + generate_text(Random(4), 200_000, "bb")
    )
    rows = [
        (0, "ein the"),
        (1, long_text),
        (2, "ein the"),
        (None, "ein the"),
        (2, "ein the"),
    ]
    predictions = identify_languages(
        create_df(spark, rows, TEXTS_SCHEMA).coalesce(1), model
    ).collect()
    assert predictions[1].lang_pred == "bb"
    assert len({row[1:] for row in predictions if row.doc_id != 1}) == 1 and len(
        predictions
    ) == len(rows)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        create_texts_df(spark, [None, "", " ", "12 + 3", "😀", "́"]), model
    )
    assert set(collect_rows(predictions_df, "lang_pred", "score")) == {("und", 0.0)}


def test_filter_rejects_unknown_scripts_and_unselected_languages(spark, model):
    texts = [
        generate_text(Random(5), 30, "aa"),
        generate_text(Random(5), 30, "bb"),
        "这是一段编造的文字。" * 5,
        "42",
        None,
    ]
    docs = with_conflicting_columns(create_texts_df(spark, texts))
    assert collect_rows(filter_by_language(docs, model)) == collect_rows(
        docs.where("doc_id < 2")
    )
    assert collect_column(filter_by_language(docs, model, ["bb"]), "doc_id") == [1]


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_languages(
        create_df(spark, [("same", "zz"), ("same", "yy")], LABELLED_SCHEMA)
    )
    assert collect_by_id(
        identify_languages(create_texts_df(spark, ["same"]), tied_model), "lang_pred"
    ) == {0: "yy"}


def test_handles_empty_inputs(spark, model):
    assert identify_languages(create_texts_df(spark, []), model).isEmpty()
    empty_model = fit_languages(create_df(spark, [], LABELLED_SCHEMA))
    assert collect_rows(
        identify_languages(create_texts_df(spark, ["text"]), empty_model)
    ) == [(0, "und", 0.0)]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = dict(fetch_sql_rows("SELECT doc_id, lang FROM documents", sample_dir))
    rows = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(true_labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
