"""Exact self-join of a corpus on the Jaccard similarity of word shingles.

Similar pairs (links) are found with R-trees of count vectors (``count_tree``). A single tree over
the corpus would neither fit in a task nor prune well, so Spark first co-locates candidate sets,
using steps that introduce no false negatives:

1. Generate signatures for every set (``generate_signatures``). A set with too many unshared
   signatures cannot have a match, which prunes most of the corpus in a single aggregation.
2. Deduplicate the remaining sets.
3. Cluster near-duplicates. Two similar sets share one of their rarest signatures, so the minimum
   set id is propagated through those signatures for a few passes. Clusters that still share a
   signature are neighbours.
4. Partition the clusters into ``tiles`` and build a tree for each pair of neighbouring tiles. Each
   tile pair emits one edge and one count per member rather than every matching pair.
5. Merge the edges into connected components.

Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a shingle
forms one shingle. Null or blank texts have no shingles and match nothing. Rows with a null id also
match nothing and get a null component. Rows that share an id each produce an output row but form
one node, linked through any of their texts. Other columns are ignored, and empty input produces
empty output.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmart.llm.count_tree import component_labels, find_similar_pairs
from dialmart.llm.ragged import Ragged
from dialmart.llm.runtime import (
    ROW,
    batch_udf,
    select_columns,
    apply_text_udf,
    prompt_shuffle_cleanup,
    struct_array,
    unpack_row_struct,
    with_row_struct,
)
from dialmart.llm.signatures import LEVEL_MASK, generate_signatures
from dialmart.llm.tiles import Tiling
from dialmart.llm.words import shingle_hashes, spaced_alphabet, word_hashes
from dialmart.operators.copies import SALT
from dialmart.operators.graph import connected_components
from dialmart.operators.lookup import broadcast_if_small, lookup
from dialmart.scratch import Materialize, checkpoint, scratch_tables

SLOTS_PER_TILE = 512
# Clustering only affects where sets are compared, not whether, so merging need not converge.
MERGE_PASSES = 2

_SIGNATURES_TYPE = "array<struct<level: long, slack: long, signatures: array<long>>>"


class SimilarityConfig(NamedTuple):
    """Shingle size in words and the minimum Jaccard similarity for two texts to be linked."""

    shingle_words: int = 5
    threshold: float = 0.8

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_similar_documents(
    docs: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    *,
    count_links: bool = True,
    seats_per_tile: int = SLOTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    ``component_id`` is the smallest id in the row's connected component. ``n_links`` is the number
    of other rows directly linked to it.

    Args:
        count_links: Whether to return ``n_links``, which requires comparing all pairs of
            near-duplicates. Computing only components skips sets already known to be connected,
            so the cost of a very large near-duplicate group is linear in its size.
    """
    if not 0 < config.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    threshold = config.exact_threshold
    texts = select_columns(docs, "doc_id", "text").withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    with prompt_shuffle_cleanup(spark), scratch_tables(spark) as materialize:
        rows = materialize(
            _with_shingles(
                texts, materialize(_find_candidate_ids(texts, config)), config
            )
        )
        sets = materialize(_distinct_sets(rows))
        clusters, neighbours = _build_clusters(
            materialize(_rarest_shared_signatures(sets, threshold, materialize)),
            materialize,
        )
        members = materialize(sets.join(clusters, "set_id"))

        tiling = Tiling.of(members, seats_per_tile, materialize)
        edges = rows.select("doc_id", F.col("doc_id").alias("root")).limit(0)
        if not count_links and not tiling.clusters.where("tiles > 1").isEmpty():
            cores = materialize(_find_cluster_cores(tiling, threshold))
            members, neighbours = _split_off_cores(members, neighbours, cores)
            tiling, edges = Tiling.of(
                members, seats_per_tile, materialize
            ), cores.select(*edges.columns)
        links = materialize(_links(tiling, neighbours, threshold))

        doc_stats = materialize(_with_set_stats(rows, sets, links, materialize))
        for df in (links, doc_stats):
            edges = edges.union(df.select(*edges.columns))
        components = connected_components(edges.dropna()).toDF("doc_id", "component_id")
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        with_components = doc_stats.join(
            broadcast_if_small(components), "doc_id", "left"
        )
        result = with_components.select("doc_id", "n_shingles", component_id, "n_links")
        return checkpoint(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Drop documents whose connected component contains a smaller id, preserving all columns."""
    components = find_similar_documents(docs, config, count_links=False)
    ids_to_drop = components.where("doc_id != component_id").select("doc_id")
    rows = with_row_struct(docs, "doc_id")
    return unpack_row_struct(
        rows.join(broadcast_if_small(ids_to_drop), "doc_id", "left_anti").select(ROW)
    )


def _find_candidate_ids(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ids of documents with at most ``slack`` unshared signatures at some level."""

    def compute_text_signatures(batch: pa.Array) -> pa.Array:
        return _compute_signatures(
            _shingle_sets(batch, config.shingle_words), config.exact_threshold
        )

    texts_with_id = texts.dropna(subset="doc_id")
    level_signatures = apply_text_udf(
        texts.sparkSession, compute_text_signatures, _SIGNATURES_TYPE
    )
    # The level is never a real signature, so use it as a sentinel to seed the balance with slack.
    signature = F.explode(F.array_append("signatures", F.col("level"))).alias(
        "signature"
    )
    is_sentinel = F.col("signature") == F.col("level")
    remaining_slack = (
        texts_with_id.select("doc_id", F.inline(level_signatures))
        .select("doc_id", "level", "slack", signature)
        .groupBy("signature", F.when(is_sentinel, F.col("doc_id")))
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.sum(F.when(is_sentinel, F.col("slack")).otherwise(-1)).alias("balance"),
        )
        .where("balance >= -1")
        .groupBy("doc_id", _signature_level())
        .agg(F.sum("balance").alias("balance"))
    )
    # Rows that share an id have their balances combined, so they cannot be pruned safely.
    duplicate_ids = (
        texts_with_id.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    return (
        remaining_slack.where("balance >= 0")
        .select("doc_id")
        .union(duplicate_ids)
        .distinct()
    )


def _with_shingles(
    texts: DataFrame, candidate_ids: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute ``n_shingles`` for all rows, plus ``shingles`` and ``fingerprint`` for candidates."""

    def compute_shingles(batch: pa.Array, candidate_flags: pa.Array) -> pa.Array:
        sets = _shingle_sets(batch, config.shingle_words)
        pairs = zip(sets.rows(), candidate_flags.to_pylist(), strict=True)
        packed = [
            row.tobytes() if is_candidate and len(row) else None
            for row, is_candidate in pairs
        ]
        return struct_array(
            n_shingles=sets.lengths, shingles=pa.array(packed, pa.binary())
        )

    shingle_udf = batch_udf(
        texts.sparkSession, compute_shingles, "n_shingles long, shingles binary"
    )
    return (
        texts.join(
            broadcast_if_small(candidate_ids.withColumn("wanted", F.lit(True))),
            "doc_id",
            "left",
        )
        .select("doc_id", shingle_udf(F.make_valid_utf8("text"), "wanted").alias("set"))
        .select(
            "doc_id", "set.*", F.unhex(F.sha2("set.shingles", 256)).alias("fingerprint")
        )
    )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Return each distinct set with its minimum ``doc_id``, ``copies`` count and a ``set_id``.

    ``set_id`` is nondeterministic, so the result must be materialized.
    """
    return (
        rows.dropna(subset="fingerprint")
        .groupBy("fingerprint", "n_shingles", "shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _rarest_shared_signatures(
    sets: DataFrame, threshold: Fraction, materialize: Materialize
) -> DataFrame:
    """Return shared signatures among each set's ``slack + 1`` rarest, with an initial ``cluster``."""

    def compute_set_signatures(packed: pa.Array) -> pa.Array:
        return _compute_signatures(_unpack_sets(packed), threshold)

    level_signatures = batch_udf(
        sets.sparkSession, compute_set_signatures, _SIGNATURES_TYPE
    )("shingles")
    set_signatures = sets.select("set_id", F.inline(level_signatures)).select(
        "set_id", "slack", F.explode("signatures").alias("signature")
    )
    aggregations = [F.count("*").alias("count"), F.min("set_id").alias("first_holder")]
    shared_counts = materialize(
        set_signatures.groupBy("signature").agg(*aggregations).where("count > 1")
    )

    set_window = Window.partitionBy("set_id")
    rarity_window = Window.partitionBy("set_id", _signature_level()).orderBy(
        "count", "signature"
    )
    return (
        lookup(
            set_signatures.withColumn(SALT, F.col("set_id")),
            shared_counts,
            "signature",
            key_counts=shared_counts,
        )
        .repartition("set_id")
        .withColumn("rank", F.row_number().over(rarity_window))
        .where("rank <= slack + 1 AND count IS NOT NULL")
        .select(
            "set_id",
            "signature",
            F.min("first_holder").over(set_window).alias("cluster"),
        )
    )


def _build_clusters(
    rarest_signatures: DataFrame, materialize: Materialize
) -> tuple[DataFrame, DataFrame]:
    """Return each set's ``cluster`` and the distinct candidate cluster pairs, including self-pairs.

    A large near-duplicate group starts as many clusters. To avoid comparing all of them pairwise,
    each cluster is merged into the lowest-id cluster that it shares a signature with.
    """
    members = rarest_signatures.select("set_id", "cluster").distinct()
    postings = materialize(rarest_signatures.select("signature", "cluster").distinct())
    for _ in range(MERGE_PASSES):
        min_clusters = postings.groupBy("signature").agg(
            F.min("cluster").alias("least")
        )
        merge_candidates = postings.join(min_clusters, "signature").where(
            "least < cluster"
        )
        cluster_mapping = materialize(
            merge_candidates.groupBy("cluster").agg(F.min("least").alias("least"))
        )
        if cluster_mapping.isEmpty():
            break
        members = _reassign_clusters(members, cluster_mapping)
        postings = materialize(_reassign_clusters(postings, cluster_mapping).distinct())
    pairs = postings.join(
        postings.toDF("signature", "other_cluster"), "signature"
    ).drop("signature")
    return members, pairs.where("cluster <= other_cluster").distinct()


def _reassign_clusters(rows: DataFrame, cluster_mapping: DataFrame) -> DataFrame:
    cluster = F.coalesce("least", "cluster")
    return (
        lookup(rows, cluster_mapping, "cluster")
        .withColumn("cluster", cluster)
        .select(*rows.columns)
    )


def _find_cluster_cores(tiling: Tiling, threshold: Fraction) -> DataFrame:
    """Return the members of each large cluster linked to its first tile's largest component."""
    tile_pairs = tiling.meetings_with_first_tile()
    return tile_pairs.applyInArrow(
        lambda members: _TilePair(members).in_core(threshold),
        "set_id long, doc_id long, root long",
    )


def _split_off_cores(
    members: DataFrame, neighbours: DataFrame, cores: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Move the core of cluster ``c`` to cluster ``~c``, with the same neighbours but no self-pair."""
    cluster = F.col("cluster")
    other_cluster = F.col("other_cluster")
    core = F.bitwise_not(cluster)
    other_core = F.bitwise_not(other_cluster)
    with_roots = members.join(
        broadcast_if_small(cores.drop("doc_id")), "set_id", "left"
    )
    reassigned = with_roots.withColumn(
        "cluster", F.when(F.isnull("root"), cluster).otherwise(core)
    )
    cross_cluster_pairs = neighbours.where(cluster != other_cluster)
    return reassigned.drop("root"), (
        neighbours.union(neighbours.select(cluster, other_core))
        .union(cross_cluster_pairs.select(core, other_cluster))
        .union(cross_cluster_pairs.select(core, other_core))
    )


def _links(tiling: Tiling, neighbours: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked member's link count and minimum connected id within each tile pair."""
    return tiling.meetings_of(neighbours).applyInArrow(
        lambda members: _TilePair(members).linked(threshold),
        "set_id long, doc_id long, root long, n_links long",
    )


def _with_set_stats(
    rows: DataFrame, sets: DataFrame, links: DataFrame, materialize: Materialize
) -> DataFrame:
    """Return each row's ``n_links`` and ``root``, the minimum id with the same shingle set."""
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    set_stats = materialize(
        sets.join(link_counts, "set_id", "left").select(
            "fingerprint",
            F.col("copies").alias("count"),
            F.col("doc_id").alias("root"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    salted = rows.drop("shingles").withColumn(SALT, F.xxhash64("doc_id"))
    return lookup(salted, set_stats, "fingerprint", key_counts=set_stats).select(
        "doc_id", "n_shingles", "root", F.zeroifnull("n_links").alias("n_links")
    )


def _signature_level() -> Column:
    return F.col("signature").bitwiseAND(LEVEL_MASK)


def _shingle_sets(texts: pa.Array, width: int) -> Ragged:
    return shingle_hashes(word_hashes(texts, spaced_alphabet()), width).as_sets()


def _unpack_sets(packed: pa.Array | pa.ChunkedArray) -> Ragged:
    rows = packed.to_pylist()
    return Ragged.of_lengths(
        np.frombuffer(b"".join(rows), np.uint64), [len(r) // 8 for r in rows]
    )


def _compute_signatures(sets: Ragged, threshold: Fraction) -> pa.Array:
    entries_by_set = [
        list(generate_signatures(tokens, threshold)) for tokens in sets.rows()
    ]
    entries = [entry for set_entries in entries_by_set for entry in set_entries]
    hashes = [np.zeros(0, np.int64), *(signatures for _, _, signatures in entries)]
    levels = struct_array(
        level=np.array([level for level, _, _ in entries], np.int64),
        slack=np.array([slack for _, slack, _ in entries], np.int64),
        signatures=Ragged.of_lengths(
            np.concatenate(hashes), list(map(len, hashes[1:]))
        ).to_arrow(),
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, entries_by_set)], dtype=np.int32), levels
    )


class _TilePair:
    """Members of a tile pair, sorted by id. ``hosts`` and ``guests`` hold each tile's row indices.

    ``guests`` is ``None`` for a tile paired with itself, which differs from an empty second tile.
    """

    def __init__(self, members: pa.Table) -> None:
        self.members = members.sort_by(
            [("doc_id", "ascending"), ("set_id", "ascending")]
        )
        self.sets = _unpack_sets(self.members["shingles"])
        pair_key = members["meeting"][0].as_py()
        in_second_tile = self.members["guest"].to_numpy()
        self.hosts = np.flatnonzero(~in_second_tile)
        self.guests = (
            None if pair_key[:2] == pair_key[2:] else np.flatnonzero(in_second_tile)
        )

    def linked(self, threshold: Fraction) -> pa.Table:
        left, right = find_similar_pairs(self.sets, self.hosts, self.guests, threshold)
        copies = self.members["copies"].to_numpy()
        link_counts = np.zeros(len(self.members), np.int64)
        np.add.at(link_counts, np.append(left, right), copies[np.append(right, left)])
        with_roots = self._with_roots(component_labels(len(link_counts), left, right))
        return with_roots.append_column("n_links", pa.array(link_counts)).filter(
            link_counts > 0
        )

    def in_core(self, threshold: Fraction) -> pa.Table:
        """Return the first tile's largest component, or the second tile's members linked to it.

        The component depends only on the first tile, so it is the same in all of that tile's pairs.
        """
        pairs = find_similar_pairs(self.sets, self.hosts, None, threshold)
        labels = component_labels(len(self.members), *pairs)[self.hosts]
        core_label = np.bincount(labels, minlength=1).argmax()
        core = self.hosts[labels == core_label]
        if self.guests is not None:
            core = np.unique(
                find_similar_pairs(self.sets, core, self.guests, threshold)[1]
            )
        return self._with_roots(np.full(len(self.members), core_label)).take(core)

    def _with_roots(self, rows: np.ndarray) -> pa.Table:
        roots = self.members["doc_id"].take(rows)
        return self.members.select(["set_id", "doc_id"]).append_column("root", roots)
