"""Toxicity scoring with cumulative-link ordinal regression on sparse word features.

Features are binary indicators of words and word stems, so an insult has the same weight in long and
short texts. Spark selects the features associated with higher grades in a bounded sample of
labelled documents. The model is fitted on those features and broadcast, so scoring needs no
shuffle.

Null or empty text is scored like any text with none of the selected features. If all labels have
the same grade, every text gets that grade; with no labels, every text gets grade 0. Each row is
scored independently on its full text, regardless of its id and other columns. Empty input produces
empty output.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from dialmart.llm.ragged import Ragged, find_indices
from dialmart.llm.runtime import (
    select_columns,
    labelled_sample,
    apply_text_udf,
    struct_array,
)
from dialmart.llm.words import letter_alphabet, shingle_hashes, word_hashes
from dialmart.scratch import scratch_tables

STEM_LENGTHS = (3, 5, 7)
# Feature selection thresholds: the minimum odds ratio for toxicity, and the minimum
# log-likelihood ratio supporting that association.
LEAST_ODDS_RATIO, LEAST_EVIDENCE = 3.0, 7.0

_SHINGLE_WORDS = 5
_FILTER_MASK = 2**20 - 1


class ToxicityModel(NamedTuple):
    """The sorted hashes of the selected features, and the regression fitted on them."""

    features: np.ndarray
    regression: OrdinalModel


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_rows: int = 50_000,
    max_features: int = 10_000,
    penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a toxicity model on the integer grades in the ``label_col`` column of ``labels``.

    Args:
        max_rows: Maximum number of labelled documents to sample; see ``labelled_sample``.
        max_features: Maximum number of features to select.
        penalty: L1 (lasso) regularization strength.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as materialize:
        sample = materialize(
            _deduplicate_sample(labelled_sample(docs, labels, label_col, max_rows))
        )
        features = _select_features(sample, max_features)

        def vectorize_batch(texts: pa.Array) -> pa.Array:
            return _feature_indices(texts, features).to_arrow()

        feature_indices = apply_text_udf(spark, vectorize_batch, "array<long>").alias(
            "columns"
        )
        rows = (
            sample.select("doc_id", "label", feature_indices)
            .toArrow()
            .sort_by("doc_id")
        )
    matrix = _build_feature_matrix(Ragged.of_arrow(rows["columns"]), len(features))
    grades = rows["label"].to_numpy()
    return ToxicityModel(features, fit_ordinal(matrix, grades, penalty, lasso=True))


def grade_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return each row's ``doc_id``, ``toxic``, ``severity`` (expected grade) and median ``grade``.

    A text is ``toxic`` if its probability of exceeding the lowest grade is at least ``threshold``.
    The default is below 0.5 because keeping a toxic text does more harm than dropping a clean one.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        features, regression = broadcast_model.value
        exceedance_probs = regression.exceeding(
            _build_feature_matrix(_feature_indices(texts, features), len(features))
        )
        return struct_array(
            toxic=exceedance_probs[:, 0] >= threshold,
            severity=regression.expected_grade(exceedance_probs),
            grade=regression.median_grade(exceedance_probs),
        )

    scores = apply_text_udf(
        docs.sparkSession, score_batch, "toxic boolean, severity double, grade long"
    )
    texts = select_columns(docs, "doc_id", "text")
    return texts.select("doc_id", scores.alias("graded")).select("doc_id", "graded.*")


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one text per label and MinHash.

    Otherwise every word in a heavily duplicated toxic text would appear predictive of toxicity.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingles = shingle_hashes(word_hashes(texts, letter_alphabet()), _SHINGLE_WORDS)
        return pa.array(
            [row.view(np.int64).min(initial=2**63 - 1) for row in shingles.rows()]
        )

    hashed = sample.withColumn(
        "sketch", apply_text_udf(sample.sparkSession, compute_minhash, "long")
    )
    first_doc_aggs = [
        F.min("doc_id").alias("doc_id"),
        F.min_by("text", "doc_id").alias("text"),
    ]
    return hashed.groupBy("label", "sketch").agg(*first_doc_aggs)


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    min_label_row = sample.groupBy("label").count().orderBy("label").first()
    base_rate = 1 - min_label_row["count"] / sample.count() if min_label_row else 0
    if not base_rate:
        return np.zeros(0, np.uint64)

    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        return _extract_features(texts).as_sets().to_arrow()

    feature = F.explode(
        apply_text_udf(sample.sparkSession, extract_distinct_features, "array<long>")
    )
    toxic_rate = F.avg((F.col("label") > min_label_row.label).cast("int"))
    class_rates = ((toxic_rate, base_rate), (1 - toxic_rate, 1 - base_rate))
    kl_divergence = sum(
        F.zeroifnull(observed * F.log(observed / expected))
        for observed, expected in class_rates
    )
    meets_odds_ratio = toxic_rate * (1 - base_rate) >= LEAST_ODDS_RATIO * base_rate * (
        1 - toxic_rate
    )
    top_features = (
        sample.select("label", feature.alias("feature"))
        .groupBy("feature")
        .agg(F.when(meets_odds_ratio, F.count("*") * kl_divergence).alias("evidence"))
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .take(max_features)
    )
    return np.sort(
        np.array([row.feature for row in top_features], np.int64).view(np.uint64)
    )


def _extract_features(texts: pa.Array) -> Ragged:
    return word_hashes(texts, letter_alphabet(), STEM_LENGTHS)


def _feature_indices(texts: pa.Array, features: np.ndarray) -> Ragged:
    """Return the indices of the ``features`` present in each text."""
    prefilter = np.zeros(_FILTER_MASK + 1, bool)
    prefilter[features & _FILTER_MASK] = True
    extracted = _extract_features(texts)
    candidates = extracted.where(
        prefilter.take((extracted.values & _FILTER_MASK).view(np.int64))
    )
    indices = find_indices(features, candidates.values)
    return Ragged(indices, candidates.offsets).where(indices >= 0).as_sets()


def _build_feature_matrix(indices: Ragged, n_features: int) -> SparseRows:
    return SparseRows(
        indices.row_numbers(), indices.values, 1.0, (len(indices.lengths), n_features)
    )
