"""Quality scoring by hierarchical empirical Bayes, combining text features with a site prior.

A logistic classifier scores each text from a few statistics. The scores of *all* documents are then
summed by host and path in one grouped aggregation. Each host's rate is shrunk towards the corpus
rate, and each path's towards its host's, by an amount estimated from the variance between hosts and
between paths. Small sites are shrunk more than large ones. The path's leave-one-out rate is the
prior, which is updated with the classifier's likelihood ratio.

Null or blank texts get quality 0 and don't affect their site's rate. A null host or path is treated
as its own group. If there are no labels or only one class, all other texts get the smoothed base
rate. Each input row produces one output row, and duplicates are counted separately. Other columns
are ignored.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.llm.ordinal import SparseRows, fit_ordinal
from dialmart.llm.ragged import Ragged
from dialmart.llm.runtime import labelled_sample, apply_text_udf
from dialmart.llm.text_statistics import STATISTICS, text_statistics
from dialmart.operators.copies import SALT
from dialmart.operators.lookup import lookup
from dialmart.schema import require_columns
from dialmart.scratch import checkpoint

# Lower and upper bounds on prior strength, as pseudo-counts of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e12
# Clip rates this far from 0 and 1, so that text evidence can always outweigh a site's prior.
_EPSILON = 1e-4


class QualityModel(NamedTuple):
    """Logistic model with log-odds ``statistics @ weights + bias`` at class prior ``base_rate``."""

    weights: np.ndarray
    bias: float
    base_rate: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = 50_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit the model on at most ``max_rows`` labelled documents. Labels above 0 mark good ones."""

    def extract_features(texts: pa.Array) -> pa.Array:
        lengths = np.full(len(texts), len(STATISTICS))
        return Ragged.of_lengths(text_statistics(texts).ravel(), lengths).to_arrow()

    features_col = apply_text_udf(docs.sparkSession, extract_features, "array<double>")
    sample = labelled_sample(docs, labels, label_col, max_rows)
    rows = (
        sample.select("doc_id", "label", features_col.alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_positive = rows["label"].to_numpy() > 0
    base_rate = (int(is_positive.sum()) + 1) / (len(is_positive) + 2)
    if is_positive.all() or not is_positive.any():
        return QualityModel(np.zeros(len(STATISTICS)), _log_odds(base_rate), base_rate)

    features = Ragged.of_arrow(rows["values"]).values.reshape(len(is_positive), -1)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    fitted = fit_ordinal(
        SparseRows.of_dense((features - mean) / scale), is_positive, penalty
    )
    weights = fitted.weights / scale
    return QualityModel(
        weights, float(-fitted.thresholds[0] - mean @ weights), base_rate
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, without a leading ``www.`` or ``m.``."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def extract_section(url: Column | str) -> Column:
    """Return the first directory in a URL path."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def rate_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Return ``doc_id``, ``keep``, ``quality``, ``text_quality`` and ``site_quality`` for each row.

    ``quality`` is the probability that the document is good, and ``keep`` is true if it is at least
    0.5. ``text_quality`` estimates that probability from the text alone, and ``site_quality`` from
    the site's other documents alone.
    """

    def predict_log_odds(texts: pa.Array) -> pa.Array:
        features = text_statistics(texts)
        is_blank = features[:, STATISTICS.index("log_words")] == 0
        return pa.array(
            (features * model.weights).sum(axis=1) + model.bias, mask=is_blank
        )

    scored_docs = checkpoint(
        require_columns(docs, ["doc_id", "text"]).select(
            "doc_id",
            F.to_json(F.array(host.cast("string"))).alias("host"),
            F.to_json(F.array(host.cast("string"), path.cast("string"))).alias("path"),
            apply_text_udf(docs.sparkSession, predict_log_odds, "double").alias(
                "log_odds"
            ),
        )
    ).withColumn("rating", _sigmoid(F.col("log_odds")))

    prior = F.col("site_quality")
    log_likelihood_ratio = F.col("log_odds") - _log_odds(model.base_rate)
    quality = F.zeroifnull(_sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior))))
    return _with_site_quality(scored_docs).select(
        "doc_id",
        (F.round(quality, 9) >= 0.5).alias("keep"),
        quality.alias("quality"),
        F.zeroifnull("rating").alias("text_quality"),
        prior,
    )


def _with_site_quality(scored_docs: DataFrame) -> DataFrame:
    rating = F.col("rating")
    path_stats = checkpoint(
        scored_docs.groupBy("host", "path").agg(
            F.count("*").alias("count"),
            F.count(rating).alias("path_docs"),
            F.zeroifnull(F.sum(rating)).alias("path_sum"),
            F.zeroifnull(F.sum(rating**2)).alias("squares"),
        )
    )
    host_stats = checkpoint(
        path_stats.groupBy("host").agg(
            F.sum("path_docs").alias("host_docs"), F.sum("path_sum").alias("host_sum")
        )
    )
    site_stats = checkpoint(lookup(path_stats, host_stats, "host"))
    corpus_rate, host_strength, path_strength = _estimate_priors(site_stats, host_stats)

    # Leave-one-out priors: a path uses its host's other paths, and a document uses the other
    # documents in its path.
    path_docs = F.col("path_docs")
    path_sum = F.col("path_sum")
    host_rate = (F.col("host_sum") - path_sum + host_strength * corpus_rate) / (
        F.col("host_docs") - path_docs + host_strength
    )
    path_rate = (path_sum - F.zeroifnull(rating) + path_strength * host_rate) / (
        path_docs - rating.isNotNull().cast("int") + path_strength
    )
    salted = scored_docs.withColumn(SALT, F.xxhash64("doc_id"))
    return lookup(
        salted, site_stats.drop("host"), "path", key_counts=site_stats
    ).withColumn(
        "site_quality",
        F.least(F.greatest(path_rate, F.lit(_EPSILON)), F.lit(1 - _EPSILON)),
    )


def _estimate_priors(
    site_stats: DataFrame, host_stats: DataFrame
) -> tuple[float, float, float]:
    """Return the corpus rate and the host and path prior strengths, as document pseudo-counts.

    A prior's strength is the within-path variance divided by its level's variance component. Both
    are estimated by the method of moments in a nested analysis of variance (ANOVA).
    """

    def collect_sums(df: DataFrame, *columns: Column) -> list[float]:
        return list(
            df.agg(*(F.zeroifnull(F.sum(column)) for column in columns)).first()
        )

    one = F.lit(1)
    path_docs = F.col("path_docs")
    host_docs = F.col("host_docs")
    (
        n_paths,
        n_docs,
        rating_sum,
        doc_sum_sq,
        path_sum_sq,
        weighted_path_size,
        path_size_sq,
    ) = collect_sums(
        site_stats.where(path_docs > 0),
        one,
        path_docs,
        F.col("path_sum"),
        F.col("squares"),
        F.col("path_sum") ** 2 / path_docs,
        path_docs**2 / host_docs,
        path_docs**2,
    )
    n_hosts, host_sum_sq, host_size_sq = collect_sums(
        host_stats.where(host_docs > 0),
        one,
        F.col("host_sum") ** 2 / host_docs,
        host_docs**2,
    )
    if not n_docs:
        return 0.5, STRONGEST_PRIOR, STRONGEST_PRIOR

    within_var = _variance(doc_sum_sq - path_sum_sq, n_docs - n_paths)
    excess_sum_sq = path_sum_sq - host_sum_sq - (n_paths - n_hosts) * within_var
    path_var = _variance(excess_sum_sq, n_docs - weighted_path_size)
    excess_sum_sq = host_sum_sq - rating_sum**2 / n_docs - (n_hosts - 1) * within_var
    excess_sum_sq -= (weighted_path_size - path_size_sq / n_docs) * path_var
    host_var = _variance(excess_sum_sq, n_docs - host_size_sq / n_docs)
    return (
        rating_sum / n_docs,
        _prior_strength(within_var, host_var),
        _prior_strength(within_var, path_var),
    )


def _variance(sum_sq: float, degrees_of_freedom: float) -> float:
    return max(sum_sq, 0) / degrees_of_freedom if degrees_of_freedom > 0.5 else 0.0


def _prior_strength(within_var: float, between_var: float) -> float:
    return min(
        max(within_var / between_var if between_var else math.inf, WEAKEST_PRIOR),
        STRONGEST_PRIOR,
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
