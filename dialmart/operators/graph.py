"""Connected components and PageRank, implemented as joins and aggregations over an edge table.

Each iteration is written to a scratch table. A checkpoint would inherit the preceding join's size
estimate, and repeatedly squaring that estimate soon takes longer than the joins themselves.
"""

from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dialmart.operators.lookup import lookup, size_bytes_agg
from dialmart.scratch import Materialize, checkpoint, scratch_tables


class _Iteration(NamedTuple):
    """An iteration's materialized table and the metrics observed while writing it."""

    table: DataFrame
    rows: int
    size: int
    total: float


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns, with any names. The edges are rewired until every component
    is a star, using the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never increases, and the number of steps is
    logarithmic in the path length.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns), F.least(*edges.columns)
    ).toDF("node", "root")
    with scratch_tables(edges.sparkSession) as materialize:
        state = _write(oriented_edges.where("node != root"), F.lit(0), materialize)
        steps, unchanged_steps = cycle((_large_star, _small_star)), 0
        while unchanged_steps < 2:
            rewired = next(steps)(state.table.select("node", "root"), state.size)
            deduplicated = rewired.groupBy("node", "root").agg(
                F.count_if("moved").alias("moves")
            )
            state = _write(deduplicated, F.col("moves"), materialize)
            unchanged_steps = 0 if state.total else unchanged_steps + 1
        return checkpoint(state.table.drop("moves"))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank from ``source``, ``target``, ``weight`` edges, one row per pair.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. The scores of dangling nodes
    (those without outgoing edges) are redistributed evenly across all nodes, so scores sum to 1.
    """
    weight = F.col("weight")
    score = F.col("score")
    zero = F.lit(0)
    weight_sums = [F.sum(name).alias(name) for name in ("weight_in", "weight_out")]
    dangling_score = F.when(F.col("weight_out") == 0, score)
    contrib_columns = [
        F.col("target").alias("node"),
        (score * weight / F.col("weight_out")).alias("score"),
    ]
    # Scores are initialized to 1 and normalized to sum to 1 at the end.
    next_score = (1 - damping + damping * F.sum(score)).alias("score")
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(edges.withColumnRenamed("source", "node"))
        endpoints = edges.select("target", weight, zero).union(
            edges.select("node", zero, weight)
        )
        nodes = (
            endpoints.toDF("node", "weight_in", "weight_out")
            .groupBy("node")
            .agg(*weight_sums)
        )
        state = _write(
            nodes.withColumn("score", F.lit(1.0)), dangling_score, materialize
        )
        for _ in range(iterations if state.rows else 0):
            edge_contribs = lookup(
                edges, state.table, "node", table_bytes=state.size
            ).select(contrib_columns)
            dangling_contribs = state.table.withColumn(
                "score", F.lit(state.total / state.rows)
            )
            contribs = dangling_contribs.unionByName(
                edge_contribs, allowMissingColumns=True
            )
            state = _write(
                contribs.groupBy("node").agg(*weight_sums, next_score),
                dangling_score,
                materialize,
            )
        return checkpoint(
            state.table.withColumn("score", F.try_divide(score, F.lit(state.rows)))
        )


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    return lookup(
        edges, _smallest_neighbours(edges, "root"), "root", table_bytes=size
    ).select(
        "node",
        F.coalesce("smallest", "root").alias("root"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    """Rewire each node and its smaller neighbours to the smallest of those neighbours."""
    is_rewired = F.col("root") != F.col("smallest")
    return lookup(
        edges, _smallest_neighbours(edges, "node"), "node", table_bytes=size
    ).select(
        F.when(is_rewired, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("smallest").alias("root"),
        is_rewired.alias("moved"),
    )


def _smallest_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return each node's smallest neighbour: a subset of ``edges``, so bounded by its size."""
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "smallest")


def _write(df: DataFrame, sum_column: Column, materialize: Materialize) -> _Iteration:
    observation = Observation()
    metrics = {
        "rows": F.count("*"),
        "size": size_bytes_agg(df),
        "total": F.sum(sum_column),
    }
    materialized = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return _Iteration(
        materialized, **{name: observation.get[name] or 0 for name in metrics}
    )
