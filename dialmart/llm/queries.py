"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.llm.decontamination import find_leaks
from dialmart.llm.exact_dedup import mark_duplicates
from dialmart.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from dialmart.llm.jaccard_join import SimilarityConfig, find_similar_documents
from dialmart.llm.language_id import fit_languages, identify_languages
from dialmart.llm.mixing import ADDED_COLUMNS, mix_sources
from dialmart.llm.quality import fit_quality, rate_quality
from dialmart.llm.secret_scan import PLAIN_KINDS, scan_secrets
from dialmart.llm.token_counts import count_tokens, load_vocabulary
from dialmart.llm.toxicity import fit_toxicity, grade_toxicity
from dialmart.sources.tables import read_table

CONTEXT_TOKENS = 2048


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return mark_duplicates(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` spans.

    Also returns per-kind counts and a SHA-256 digest of the spans for ``PLAIN_KINDS``.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PLAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, load_vocabulary("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected toxicity, on the scale of the ``toxic`` labels."""
    docs = read_table(spark, data_dir, "documents")
    return grade_toxicity(
        docs, fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host and ``lang`` as the path."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return rate_quality(docs, model, host=F.col("source"), path=F.col("lang"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_extractor(label_by_markup(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their maximum containment score."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.zeroifnull(F.array_max("leaks.containment")).alias("containment"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix: one row per sampled document occurrence, with its position."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", *ADDED_COLUMNS)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by 3-word shingle Jaccard similarity >= 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return find_similar_documents(
        docs, SimilarityConfig(shingle_words=3, threshold=0.9), count_links=False
    )
