"""Exact deduplication: compare full texts in Patricia tries and keep the smallest id per text.

Each map task pre-aggregates its texts in a trie and spills the largest subtrees to the shuffle when
the trie is full, so even a text with a billion duplicates is emitted about once per task. The
shuffle partitions texts by length and content hash. Spark's external sort streams each partition,
subtree by subtree, into a reduce-side trie that picks the id to keep, while pending subtrees stay
on disk. Only results for duplicated texts are joined back to the documents, keyed by SHA-256.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null texts are
treated as empty, and null ids sort last. Rows with the same id and text each count toward the group
size and get the same result. Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.llm.radix_trie import Claim, RadixTrie
from dialmart.llm.runtime import (
    ROW,
    SLICE_BYTES,
    select_columns,
    prompt_shuffle_cleanup,
    release_memory,
    unpack_row_struct,
    with_row_struct,
)
from dialmart.operators.copies import SALT
from dialmart.operators.lookup import lookup
from dialmart.scratch import checkpoint
from dialmart.shipping import ship_library

TRIE_BYTES = 64 * 2**20

_ENTRY_SCHEMA = "key binary, keep_id long, keeper_rows long, group_size long"
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "keep_id": pa.int64(),
        "keeper_rows": pa.int64(),
        "group_size": pa.int64(),
    }
)

Entries = Iterable[tuple[bytes, Claim]]
Batches = Iterable[pa.RecordBatch]


def mark_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row."""
    digests = select_columns(docs, "doc_id", "text").select("doc_id", _digest())
    return _with_keep_flag(digests, find_duplicate_groups(docs, trie_bytes)).select(
        "doc_id",
        F.coalesce("keep_id", F.col("doc_id").cast("long")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per distinct text, preserving all columns."""
    groups = find_duplicate_groups(docs, trie_bytes)
    rows = with_row_struct(docs, "doc_id", "text").select("doc_id", _digest(), ROW)
    retained_rows = _with_keep_flag(rows, groups).where("kept")
    has_duplicate_id = F.coalesce("keeper_rows", F.lit(1)) > 1
    if groups.where(has_duplicate_id).isEmpty():
        return unpack_row_struct(retained_rows)
    first_row = F.min_by(ROW, F.col(ROW).cast("string")).alias(ROW)
    deduplicated = (
        retained_rows.where(has_duplicate_id).groupBy("text_sha256").agg(first_row)
    )
    return unpack_row_struct(retained_rows.where(~has_duplicate_id)).union(
        unpack_row_struct(deduplicated)
    )


def find_duplicate_groups(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return one row per duplicated text, using about ``trie_bytes`` of trie memory per task.

    Columns: ``text_sha256``, ``keep_id``, ``keeper_rows`` (rows with that id) and ``group_size``.
    """
    ship_library(docs.sparkSession)
    initial_count = F.lit(1).cast("long")
    entries = select_columns(docs, "doc_id", "text").select(
        _normalized_text(), F.col("doc_id").cast("long"), initial_count, initial_count
    )
    partition_keys = [F.length("key"), F.xxhash64("key")]
    groups = (
        entries.toDF(*_ARROW_ENTRY_SCHEMA.names)
        .mapInArrow(partial(_combine, trie_bytes), _ENTRY_SCHEMA)
        .repartition(*partition_keys)
        .sortWithinPartitions("key")
        .mapInArrow(partial(_reduce, trie_bytes), _ENTRY_SCHEMA)
    )
    digest = F.lower(F.hex("key")).alias("text_sha256")
    with prompt_shuffle_cleanup(docs.sparkSession):
        return checkpoint(groups.select(digest, *groups.columns[1:]))


def _normalized_text() -> Column:
    """Collapse whitespace and encode as UTF-8. Skipping single spaces avoids most replacements."""
    text = F.coalesce("text", F.lit(""))
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ").cast(
        "binary"
    )


def _digest() -> Column:
    return F.sha2(_normalized_text(), 256).alias("text_sha256")


def _with_keep_flag(rows: DataFrame, groups: DataFrame) -> DataFrame:
    group_sizes = groups.select("text_sha256", F.col("group_size").alias("count"))
    salted = rows.withColumn(SALT, F.xxhash64("doc_id"))
    should_keep = F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    return lookup(salted, groups, "text_sha256", key_counts=group_sizes).withColumn(
        "kept", should_keep
    )


def _combine(trie_bytes: int, batches: Batches) -> Batches:
    trie = RadixTrie()
    for text, stats in _batches_to_entries(batches):
        trie.insert(text, stats)
        if trie.size > trie_bytes:
            yield from _entries_to_batches(trie.spill(down_to=trie_bytes // 2))
    yield from _entries_to_batches(trie.spill())
    release_memory()


def _reduce(trie_bytes: int, batches: Batches) -> Batches:
    """Merge entries by text. Input is sorted in trie order, so flushing between texts is safe."""
    trie, previous_text = RadixTrie(), None
    for text, stats in _batches_to_entries(batches):
        if trie.size > trie_bytes and text != previous_text:
            yield from _entries_to_batches(_flush_duplicate_groups(trie))
        trie.insert(text, stats)
        previous_text = text
    yield from _entries_to_batches(_flush_duplicate_groups(trie))
    release_memory()


def _flush_duplicate_groups(trie: RadixTrie) -> Entries:
    return (
        (sha256(text).digest(), stats) for text, stats in trie.spill() if stats.rows > 1
    )


def _batches_to_entries(batches: Batches) -> Entries:
    for batch in batches:
        keys, *stat_columns = (column.to_pylist() for column in batch.columns)
        yield from zip(keys, map(Claim, *stat_columns), strict=True)


def _entries_to_batches(entries: Entries) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for key, stats in entries:
        rows.append((key, *stats))
        batch_bytes += len(key)
        if batch_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*rows, strict=True)), _ARROW_ENTRY_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), _ARROW_ENTRY_SCHEMA)
