"""Language identification by multinomial naive Bayes over hashed character n-grams.

Text is lowercased, and each run of non-letters is collapsed into one separator. Tasks count
n-grams per language, and Spark aggregates the counts. The log-probability matrix (one megabyte
per language) is broadcast, so scoring needs no shuffle.

Null texts and texts without letters are predicted as ``und`` with score 0, as are all texts if
there is no labelled data. Ties go to the language that sorts first. Each prediction depends only
on the row's full text, not on its id or other columns. Empty input produces empty output.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.llm.ragged import Ragged
from dialmart.llm.runtime import (
    select_columns,
    apply_text_udf,
    struct_array,
    uniform_hash,
)
from dialmart.llm.words import SEPARATOR, code_point_blocks, letter_alphabet
from dialmart.schema import require_columns
from dialmart.shipping import ship_library

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
SMOOTHING = 0.1
# Caps the broadcast size. Exceeding it raises an error instead of dropping languages.
MAX_LANGUAGES = 512

_NUM_BUCKETS = 2**BUCKET_BITS
# Zero-weight padding bucket for n-grams that would extend past the end of a text.
_NO_NGRAM = _NUM_BUCKETS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Naive Bayes model parameters.

    ``log_odds`` has one row per language, holding each bucket's log-likelihood ratio against a
    uniform distribution.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_odds: np.ndarray


def fit_languages(
    labelled_docs: DataFrame, rows_per_language: int = 20_000
) -> LanguageModel:
    """Fit the model on rows where both ``text`` and ``lang`` are non-null.

    Priors use all such rows. N-gram counts use up to roughly ``rows_per_language`` rows per
    language, sampled by a hash of the text.
    """
    ship_library(labelled_docs.sparkSession)
    train_df = select_columns(labelled_docs, "text", "lang").dropna()
    lang_counts = dict(
        train_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    ngram_counts = np.full((len(lang_counts), _NUM_BUCKETS), SMOOTHING, np.float32)
    row_counts = np.array(list(lang_counts.values()), float)
    if lang_counts:
        lang_index = (
            F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1
        ).cast("int")
        sample_fraction = F.get(
            F.lit((rows_per_language / row_counts).tolist()), lang_index
        )
        totals = (
            train_df.where(uniform_hash("text") < sample_fraction)
            .select(
                F.make_valid_utf8("text").alias("text"), lang_index.alias("language")
            )
            .mapInArrow(_count_ngrams, "language int, bucket int, count long")
            .groupBy("language", "bucket")
            .sum("count")
            .toArrow()
        )
        language, bucket, count = (column.to_numpy() for column in totals.columns)
        ngram_counts[language, bucket] += count
    log_odds = np.log(ngram_counts / ngram_counts.mean(axis=1, keepdims=True))
    return LanguageModel(
        list(lang_counts),
        np.log(row_counts / row_counts.sum()),
        np.pad(log_odds, [(0, 0), (0, 1)]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability, ``score``, for each row.

    Scores are normalized over the trained languages plus a background class with uniform n-gram
    probabilities. That class is never predicted, but lowers the scores of gibberish and unknown
    scripts.
    """
    prediction = _predict_language(docs.sparkSession, model).alias("guess")
    return (
        select_columns(docs, "doc_id", "text")
        .select("doc_id", prediction)
        .select("doc_id", "guess.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to every language in the model. All columns are preserved.
    """
    allowed = F.lit(list(model.languages if languages is None else languages)).cast(
        "array<string>"
    )
    prediction = _predict_language(docs.sparkSession, model)
    return require_columns(docs, ["text"]).where(
        F.array_contains(allowed, prediction["lang_pred"])
        & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_language(texts: pa.Array) -> pa.Array:
        return _classify(texts, broadcast_model.value)

    return apply_text_udf(spark, predict_language, "lang_pred string, score double")


def _classify(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    log_likelihoods = np.zeros((len(model.languages), len(texts)))
    for rows, ngrams in _ngram_buckets(texts):
        for total, log_odds in zip(log_likelihoods, model.log_odds, strict=True):
            total[rows] += np.add.reduceat(
                log_odds.take(ngrams.values), ngrams.offsets[:-1]
            )

    # Every n-gram length covers the same characters, so average over lengths to avoid overcounting.
    log_joint = log_likelihoods / MAX_NGRAM_LENGTH + model.log_priors[:, None]
    log_normalizer = np.logaddexp.reduce(log_joint, axis=0, initial=0)
    score = np.exp(log_joint.max(axis=0, initial=-np.inf) - log_normalizer)
    has_letter = np.array(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    best_index = log_joint.argmax(axis=0) + 1 if model.languages else 0
    return struct_array(
        lang_pred=pa.array([UNDETERMINED, *model.languages]).take(
            best_index * has_letter
        ),
        score=score * has_letter,
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1, np.int64))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for _, ngrams in _ngram_buckets(texts):
                np.add.at(counts[language], ngrams.values, 1)
    for language, count in counts.items():
        buckets = np.flatnonzero(count[:_NUM_BUCKETS]).astype(np.int32)
        languages = np.full_like(buckets, language)
        yield pa.record_batch(
            {"language": languages, "bucket": buckets, "count": count[buckets]}
        )


def _ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield row indices and their n-gram hash buckets for each block and n-gram length."""
    for rows, block in code_point_blocks(texts):
        symbols = letter_alphabet(digits=False).take(block.values)
        keep_mask = symbols != SEPARATOR
        keep_mask[1:] |= symbols[:-1] != SEPARATOR
        words = Ragged(symbols, block.offsets).where(keep_mask)
        # Prepend a separator to each text so that its first word also has a leading boundary.
        prefixed = np.insert(words.values, words.offsets[:-1], SEPARATOR)
        text = Ragged.of_lengths(prefixed, words.lengths + 1)

        padded = np.append(
            text.values, np.zeros(MAX_NGRAM_LENGTH, np.uint32)
        ) + np.uint32(1)
        hashes = np.zeros(len(text.values), np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                hashes ^ hashes >> 15 ^ padded[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            buckets = (hashes >> 32 - BUCKET_BITS).astype(np.intp)
            buckets[(text.offsets[1:, None] - 1 - np.arange(offset)).clip(min=0)] = (
                _NO_NGRAM
            )
            yield rows, Ragged(buckets, text.offsets)
