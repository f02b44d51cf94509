"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The CRF is trained on a bounded sample of labelled pages and broadcast. Each page is then split into
blocks and Viterbi-decoded within its partition, without a shuffle.

The main text is the content blocks in document order, one per line. Null, empty and
boilerplate-only pages produce empty text. Malformed markup is parsed as far as a browser would
parse it. Each row is processed in full and independently, regardless of its id, URL and other
columns. Empty input produces empty output.
"""

from difflib import SequenceMatcher
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.llm.block_features import LANDMARK, block_features, assign_zones
from dialmart.llm.crf import ChainModel, fit_chain
from dialmart.llm.dom import extract_leaf_blocks
from dialmart.llm.ordinal import SparseRows
from dialmart.llm.page_layouts import generate_synthetic_pages
from dialmart.llm.runtime import batch_udf, select_columns, apply_text_udf, uniform_hash
from dialmart.scratch import checkpoint

# Limits on the training sample. They do not affect which pages are extracted.
MAX_TRAINING_PAGES = 500
MAX_TRAINING_PAGE_BLOCKS = 500

_EXAMPLE_TYPE = pa.struct(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Return ``html`` and ``main_text`` for sampled pages whose markup identifies the main text.

    These weak labels replace manual annotation: the main text is everything inside an ``article``
    or ``main`` element, excluding elements marked as boilerplate.
    """
    marked_text = apply_text_udf(
        pages.sparkSession, _extract_marked_texts, "string", "html"
    )
    labelled = _sample_pages(select_columns(pages, "html"), max_pages).withColumn(
        "main_text", marked_text
    )
    return checkpoint(labelled).where(F.col("main_text") != "")


def fit_extractor(
    labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES, penalty: float = 0.3
) -> ChainModel:
    """Train the CRF on synthetic pages and on ``labelled``, which has ``html`` and ``main_text``.

    At most ``max_pages`` pages are sampled from ``labelled``. Sampled pages with a null value or
    more than ``MAX_TRAINING_PAGE_BLOCKS`` blocks are skipped.
    """
    return_type = "features array<array<string>>, labels array<boolean>"
    text_columns = map(F.make_valid_utf8, ("html", "main_text"))
    example = batch_udf(labelled.sparkSession, _examples, return_type)(*text_columns)
    sample = _sample_pages(
        select_columns(labelled, "html", "main_text"), max_pages
    ).dropna()
    sampled_examples = (
        sample.select(example).toArrow().column(0).cast(_EXAMPLE_TYPE).chunks
    )
    synthetic_examples = _examples(
        *map(pa.array, zip(*generate_synthetic_pages(), strict=True))
    )
    features, labels = pa.concat_arrays(
        [synthetic_examples, *sampled_examples]
    ).flatten()

    blocks = features.flatten()
    feature_names = blocks.flatten().dictionary_encode()
    coordinates = (
        blocks.value_parent_indices().to_numpy(),
        feature_names.indices.to_numpy(),
    )
    return fit_chain(
        SparseRows(*coordinates, 1.0, (len(blocks), len(feature_names.dictionary))),
        feature_names.dictionary.to_pylist(),
        np.array(labels.flatten()),
        labels.value_lengths().to_numpy(),
        penalty,
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted ``text`` for each row."""
    model_bc = pages.sparkSession.sparkContext.broadcast(model)

    def extract_batch(htmls: pa.Array) -> pa.Array:
        texts = [main_text(html or "", model_bc.value) for html in htmls.to_pylist()]
        return pa.array(texts, pa.string())

    text = apply_text_udf(pages.sparkSession, extract_batch, "string", "html").alias(
        "text"
    )
    return select_columns(pages, "page_id", "url", "html").select(
        "page_id", "url", text
    )


def main_text(html: str, model: ChainModel) -> str:
    blocks = extract_leaf_blocks(html)
    return "\n".join(
        block.text for block in compress(blocks, model.decode(block_features(blocks)))
    )


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    sample = pages.where(
        uniform_hash("html") < max_pages / max(pages.count(), 1)
    ).distinct()
    return sample.orderBy(uniform_hash("html"), *pages.columns).limit(max_pages)


def _extract_marked_texts(htmls: pa.Array) -> pa.Array:
    def extract_marked_text(html: str | None) -> str:
        blocks = extract_leaf_blocks(html or "")
        in_landmark = [zone == LANDMARK for zone in assign_zones(blocks)]
        return "\n".join(block.text for block in compress(blocks, in_landmark))

    return pa.array(list(map(extract_marked_text, htmls.to_pylist())), pa.string())


def _examples(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_build_example, htmls.to_pylist(), main_texts.to_pylist())),
        _EXAMPLE_TYPE,
    )


def _build_example(html: str, text: str) -> tuple[list[list[str]], list[bool]]:
    """Return the features and labels of a page's blocks.

    Labels come from sequence alignment because a line of ``text`` may also appear in a menu.
    """
    blocks = extract_leaf_blocks(html)
    if len(blocks) > MAX_TRAINING_PAGE_BLOCKS:
        return [], []
    lines = [" ".join(line.split()) for line in text.splitlines()]
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], lines, autojunk=False
    )
    labels = [False] * len(blocks)
    for start, _, length in matcher.get_matching_blocks():
        labels[start : start + length] = [True] * length
    return block_features(blocks), labels
