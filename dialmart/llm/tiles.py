"""Tiling for pairwise comparison of arbitrarily large clusters in groups of bounded size.

Each cluster is hash-partitioned into *tiles*. A *tile pair* (the ``meeting`` column) is one tile
paired with itself or with another, and a task holds at most one pair at a time. Any two members of
neighbouring clusters appear together in exactly one tile pair.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dialmart.operators.copies import SALT
from dialmart.operators.lookup import lookup
from dialmart.scratch import Materialize

# A set with more tokens occupies multiple slots, up to a whole tile.
TOKENS_PER_SLOT = 512

_TILE_PAIR_KEYS = ("cluster", "tile", "other_cluster", "other_tile")


class Tiling(NamedTuple):
    """``members`` with their ``cluster`` and ``tile``, and ``clusters`` with a ``tiles`` count."""

    members: DataFrame
    clusters: DataFrame

    @classmethod
    def of(
        cls, members: DataFrame, slots_per_tile: int, materialize: Materialize
    ) -> "Tiling":
        """Assign tiles to materialized ``members`` (``set_id``, ``cluster``, ``n_shingles``)."""
        n_slots = F.least(
            F.ceil(F.col("n_shingles") / TOKENS_PER_SLOT), F.lit(slots_per_tile)
        )
        n_tiles = F.ceil(F.sum(n_slots) / slots_per_tile).alias("tiles")
        clusters = materialize(
            members.groupBy("cluster").agg(n_tiles, F.count("*").alias("count"))
        )
        salted = members.withColumn(SALT, F.xxhash64("set_id"))
        joined = lookup(salted, clusters, "cluster", key_counts=clusters)
        return cls(
            joined.select(*members.columns, F.pmod(SALT, "tiles").alias("tile")),
            clusters,
        )

    def meetings_of(self, cluster_pairs: DataFrame) -> GroupedData:
        """Group members by tile pair for the given unique ``cluster``, ``other_cluster`` pairs."""
        tile_counts = self.clusters.select("cluster", "tiles")
        pairs = cluster_pairs.join(tile_counts, "cluster").join(
            tile_counts.toDF("other_cluster", "other_tiles"), "other_cluster"
        )
        start_tile = F.when(
            F.col("cluster") == F.col("other_cluster"), F.col("tile")
        ).otherwise(0)
        return self._seated(
            pairs.withColumn("tile", _explode_range(F.lit(0), "tiles")).withColumn(
                "other_tile", _explode_range(start_tile, "other_tiles")
            )
        )

    def meetings_with_first_tile(self) -> GroupedData:
        """Group members by tile pair, pairing tile 0 with every tile of each multi-tile cluster."""
        multi_tile_clusters = self.clusters.where("tiles > 1")
        first_tile = F.lit(0).cast("long")
        return self._seated(
            multi_tile_clusters.select(
                "cluster", first_tile, "cluster", _explode_range(first_tile, "tiles")
            ).toDF(*_TILE_PAIR_KEYS)
        )

    def _seated(self, tile_pairs: DataFrame) -> GroupedData:
        """Group members by tile pair. ``guest`` flags the second tile's members, if it differs."""

        def build_side(cluster_col: str, tile_col: str, is_second_tile: bool) -> Column:
            side = F.struct(cluster_col, tile_col, F.lit(is_second_tile))
            return side.cast("struct<cluster: long, tile: long, guest: boolean>")

        sides = F.array(
            build_side("cluster", "tile", False),
            build_side("other_cluster", "other_tile", True),
        )
        is_self_pair = F.array("cluster", "tile") == F.array(
            "other_cluster", "other_tile"
        )
        exploded_pairs = tile_pairs.select(
            F.array(*_TILE_PAIR_KEYS).alias("meeting"),
            F.inline(F.slice(sides, 1, F.when(is_self_pair, 1).otherwise(2))),
        )
        return self.members.join(exploded_pairs, ["cluster", "tile"]).groupBy("meeting")


def _explode_range(start: Column, end_col: str) -> Column:
    return F.explode(F.sequence(start, F.col(end_col) - 1))
