"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

An item has *leaked* into a document that contains at least ``threshold`` of its distinct word
shingles. Words are runs of letters and digits; matching ignores case, punctuation and layout.

A short item and a long document have near-zero Jaccard similarity, even when one contains the
other. Following Zhu et al., "LSH Ensemble" (2016), items are therefore partitioned by size, and
each partition converts the containment threshold into its own Jaccard threshold. For each
partition, documents are sketched in windows at least as long as its largest item. Each partition
uses enough hash functions to keep the false negative probability below ``miss_chance``, wherever
the shared shingles occur. Candidates are verified on their words, so there are no false positives.

The benchmark is split by estimated size into bounded blocks for broadcasting, and the corpus is
scanned once per block. Earlier passes persist only their matches, which the final pass joins back
by text digest.

An item with fewer words than a shingle must match in full. Null texts and texts without words match
nothing. Duplicate items are reported once. Each corpus row is searched in full and independently,
regardless of its id and other columns. An empty benchmark produces no leaks.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.llm.ragged import Ragged, concat_ranges
from dialmart.llm.runtime import (
    select_columns,
    apply_text_udf,
    unpack_row_struct,
    with_row_struct,
)
from dialmart.llm.words import (
    letter_alphabet,
    odd_multipliers,
    shingle_hashes,
    split_words,
    word_hashes,
)
from dialmart.operators.copies import SALT
from dialmart.operators.lookup import lookup
from dialmart.scratch import checkpoint, scratch_tables

BLOCK_BYTES = 128 * 2**20
# An item is a candidate if at least this many of its MinHash values occur in a document's windows.
MIN_MATCHING_MINHASHES = 2

# Upper bound on the index space used by one item's MinHash values.
_SKETCH_BYTES = 2048
_MIN_WINDOW_SIZE = 32
_FILTER_MASK = 2**22 - 1
_LEAKS_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "containment": pa.float64()}))


class SearchConfig(NamedTuple):
    """Containment threshold, shingle size and maximum false negative rate at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6


DEFAULT_SEARCH_CONFIG = SearchConfig()


class _IndexPartition(NamedTuple):
    """Sorted MinHash values for the items in one size class, across all hash functions."""

    width: int
    window: int
    hash_functions: int
    minima: np.ndarray
    items: np.ndarray


class _MinHashIndex(NamedTuple):
    """Benchmark index. ``may_occur`` prefilters on the low MinHash bits to skip most lookups."""

    benchmark: pa.Table
    partitions: list[_IndexPartition]
    may_occur: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, a sorted array of ``(item_id, containment)``."""
    texts = select_columns(docs, "doc_id", "text")
    leaks = F.array_sort(F.array_distinct("leaks")).alias("leaks")
    return _with_leaks(texts, benchmark, config, block_bytes).select("doc_id", leaks)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows that contain a leaked benchmark item, preserving all columns."""
    with_leaks = _with_leaks(
        with_row_struct(docs, "text"), benchmark, config, block_bytes
    )
    return unpack_row_struct(with_leaks.where(F.size("leaks") == 0))


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig, block_bytes: int
) -> DataFrame:
    if not 0 < config.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    valid_items = select_columns(benchmark, "item_id", "text").dropna(subset="text")
    items = valid_items.withColumn("item_id", F.col("item_id").cast("long")).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + _SKETCH_BYTES)).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    spark = docs.sparkSession
    item_block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)

    def broadcast_index(block_id: int) -> Broadcast:
        block_items = items.where(item_block_id == block_id).toArrow()
        return spark.sparkContext.broadcast(_build_index(block_items, config))

    first_block_leaks = _search_column(spark, broadcast_index(0), config)
    if num_blocks == 1:
        return docs.withColumn("leaks", first_block_leaks)
    contaminated = _find_contaminated_texts(
        docs, map(broadcast_index, range(1, num_blocks)), config
    )
    salt = F.xxhash64(F.struct(*docs.columns).cast("string"))
    joined = lookup(
        docs.withColumns({"digest": _digest(), SALT: salt}), contaminated, "digest"
    )
    leaks = F.concat(first_block_leaks, F.coalesce("leaks", F.array()))
    return joined.select(*docs.columns, leaks.alias("leaks"))


def _find_contaminated_texts(
    docs: DataFrame, indexes: Iterable[Broadcast], config: SearchConfig
) -> DataFrame:
    """Return ``digest`` and ``leaks`` per contaminated text. Tasks load one index at a time."""
    with scratch_tables(docs.sparkSession) as materialize:
        pass_results = []
        for index in indexes:
            leak = F.explode(_search_column(docs.sparkSession, index, config))
            pass_results.append(
                materialize(docs.select(_digest().alias("digest"), leak.alias("leak")))
            )
            index.destroy()
        matches = reduce(DataFrame.union, pass_results).distinct()
        return checkpoint(
            matches.groupBy("digest").agg(F.collect_list("leak").alias("leaks"))
        )


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _search_column(
    spark: SparkSession, index_bc: Broadcast, config: SearchConfig
) -> Column:
    def find_batch_leaks(texts: pa.Array) -> pa.Array:
        leaks = [[] for _ in range(len(texts))]
        for row, item_indices in _find_candidates(texts, index_bc.value).items():
            leaks[row] += _verify_candidates(
                texts[row].as_py(), index_bc.value.benchmark.take(item_indices), config
            )
        return pa.array(leaks, _LEAKS_TYPE)

    return apply_text_udf(
        spark, find_batch_leaks, "array<struct<item_id: long, containment: double>>"
    )


def _build_index(benchmark: pa.Table, config: SearchConfig) -> _MinHashIndex:
    words = word_hashes(benchmark["text"].combine_chunks(), letter_alphabet())
    widths = words.lengths.clip(max=config.shingle_words)
    partitions = []
    may_occur = np.zeros(_FILTER_MASK + 1, bool)
    for width in np.unique(widths[widths > 0]).tolist():
        sets = shingle_hashes(words, width).as_sets()
        size_classes = np.ceil(np.log2(sets.lengths.clip(min=1)))
        for size_class in np.unique(size_classes[widths == width]):
            item_indices = np.flatnonzero(
                (widths == width) & (size_classes == size_class)
            )
            partitions.append(_build_partition(sets, item_indices, width, config))
            may_occur[partitions[-1].minima & _FILTER_MASK] = True
    return _MinHashIndex(benchmark, partitions, may_occur)


def _build_partition(
    sets: Ragged, item_indices: np.ndarray, width: int, config: SearchConfig
) -> _IndexPartition:
    sizes = sets.lengths[item_indices]
    window_size = max(int(sizes.max()), min(2 * int(sizes.min()), _MIN_WINDOW_SIZE))
    # Every shingle in the union of an item and a window is equally likely to have the minimum hash.
    min_jaccard = config.threshold * sizes.min() / (sizes.min() + window_size)
    num_hashes = _num_hash_functions(min_jaccard, config.miss_chance)

    shingles = sets.values[concat_ranges(sets.offsets[item_indices], sizes)]
    minhashes = np.concatenate(
        list(_compute_minhashes(shingles, sizes.cumsum() - sizes, num_hashes))
    )
    order = minhashes.argsort()
    minhash_items = np.tile(item_indices.astype(np.int32), num_hashes)[order]
    return _IndexPartition(
        width, window_size, num_hashes, minhashes[order], minhash_items
    )


def _num_hash_functions(jaccard: float, false_negative_rate: float) -> int:
    def miss_probability(trials: int) -> float:
        return sum(
            math.comb(trials, matches)
            * jaccard**matches
            * (1 - jaccard) ** (trials - matches)
            for matches in range(MIN_MATCHING_MINHASHES)
        )

    return next(
        n
        for n in count(MIN_MATCHING_MINHASHES)
        if miss_probability(n) <= false_negative_rate
    )


def _compute_minhashes(
    shingles: np.ndarray, starts: np.ndarray, num_hashes: int
) -> Iterator[np.ndarray]:
    """Yield the minimum hash of each segment of shingles, one array per hash function."""
    hashes = np.empty_like(shingles)
    for multiplier in odd_multipliers(num_hashes):
        yield np.minimum.reduceat(np.multiply(shingles, multiplier, out=hashes), starts)


def _find_candidates(texts: pa.Array, index: _MinHashIndex) -> dict[int, list[int]]:
    """Return the indices of candidate benchmark items, keyed by row index."""
    words = word_hashes(texts, letter_alphabet())
    widths = {partition.width for partition in index.partitions}
    shingles = {width: shingle_hashes(words, width) for width in widths}
    candidates = defaultdict(list)
    for partition in index.partitions:
        matches = np.concatenate(
            list(_find_minhash_matches(shingles[partition.width], partition, index))
        )
        rows, positions = np.unique(matches, axis=0).T
        pairs, match_counts = np.unique(
            [rows, partition.items[positions]], axis=1, return_counts=True
        )
        for row, item in pairs.T[match_counts >= MIN_MATCHING_MINHASHES].tolist():
            candidates[row].append(item)
    return candidates


def _find_minhash_matches(
    shingles: Ragged, partition: _IndexPartition, index: _MinHashIndex
) -> Iterator[np.ndarray]:
    """Yield (row, index position) pairs where a window's MinHash matches an indexed value."""
    window_counts = -(-shingles.lengths // partition.window)
    rows = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = (
        shingles.offsets[rows]
        + concat_ranges(np.zeros_like(window_counts), window_counts) * partition.window
    )
    for minhashes in _compute_minhashes(
        shingles.values, starts, partition.hash_functions
    ):
        candidates = np.flatnonzero(
            index.may_occur.take((minhashes & _FILTER_MASK).view(np.int64))
        )
        match_starts = np.searchsorted(partition.minima, minhashes[candidates])
        match_counts = (
            np.searchsorted(partition.minima, minhashes[candidates], "right")
            - match_starts
        )
        yield np.column_stack(
            [
                np.repeat(rows[candidates], match_counts),
                concat_ranges(match_starts, match_counts),
            ]
        )


def _verify_candidates(
    text: str, items: pa.Table, config: SearchConfig
) -> Iterator[tuple[int, float]]:
    words = split_words(text, letter_alphabet())
    doc_shingles = {}
    for item in items.to_pylist():
        item_words = split_words(item["text"], letter_alphabet())
        width = min(len(item_words), config.shingle_words)
        if width not in doc_shingles:
            doc_shingles[width] = _shingle_set(words, width)
        item_shingles = _shingle_set(item_words, width)
        containment = Fraction(
            len(item_shingles & doc_shingles[width]), len(item_shingles)
        )
        if containment >= Fraction(str(config.threshold)):
            yield item["item_id"], float(containment)


def _shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[start:] for start in range(width)), strict=False))
