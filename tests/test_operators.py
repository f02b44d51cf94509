"""Test distributed replacements for single-task built-ins against brute force and under skew."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmart.operators import constraints, graph, ordered, profiling
from dialmart.operators.constraints import KeyConstraint
from dialmart.operators.copies import (
    DUPLICATES_PER_CHUNK,
    SALT,
    repeat_rows,
    with_file_salt,
    with_salt,
)
from dialmart.operators.lookup import BROADCAST_SETTING, lookup
from dialmart.operators.ordered import SortedGroups, number_by_time, number_rows
from dialmart.operators.quantiles import quantile, quantiles
from dialmart.schema import RAW_SCHEMA
from tests.support import (
    collect_column,
    create_df,
    make_raw_record,
    collect_rows,
    settings,
)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        collect_column(df.withColumn("part", F.spark_partition_id()), "part")
    )
    return max(sizes.values()) / sizes.total()


class TestQuantiles:
    SHARES = (0, 0.1, 0.5, 0.8, 1)
    COLUMNS = {
        "one value": [7.0],
        "one to four": [1.0, 2.0, 3.0, 4.0],
        "mostly one value": [0.0] * 900 + [-0.0, -5.0, 5.0] * 30,
        "money": [round(Random(n).lognormvariate(5, 1), 2) for n in range(5000)],
        "adjacent doubles": [1 + n * 2**-52 for n in range(3000)] + [1.001],
        "every size": [
            sign * 10.0**power for power in range(-320, 308, 3) for sign in (1, -1)
        ],
    }

    @pytest.mark.parametrize("name", COLUMNS)
    def test_matches_numpy_quantiles(self, spark, name):
        values = self.COLUMNS[name]
        df = create_df(
            spark, [(value,) for value in [*values, None, math.nan]], "x double"
        )
        count, actual = quantiles(df, ["x"], self.SHARES)["x"]
        assert count == len(values)
        assert actual == pytest.approx(
            np.quantile(values, self.SHARES), rel=1e-12, abs=0
        )

    def test_median_is_exact_for_adjacent_doubles(self, spark):
        values = self.COLUMNS["adjacent doubles"]
        assert (
            quantile(create_df(spark, zip(values), "x double"), "x", 0.5)
            == values[1500]
        )

    def test_handles_infinities_and_all_null_columns(self, spark):
        rows = [(value, None) for value in (-math.inf, 0, 1, math.inf, math.inf)]
        actual = quantiles(
            create_df(spark, rows, "x double, y int"), ["x", "y"], (0.1, 0.5, 0.6)
        )
        assert actual == {
            "x": (5, (-math.inf, 1, math.inf)),
            "y": (0, (None, None, None)),
        }

    def test_rejects_out_of_range_probability(self, spark):
        with pytest.raises(ValueError, match="between 0 and 1"):
            quantile(spark.range(3), "id", 80)


@pytest.mark.usefixtures("as_if_large")
class TestNumbering:
    def test_row_numbers_follow_sort_order_without_gaps(self, spark):
        words = [f"{Random(n).random():.6f}" for n in range(500)] + [
            "",
            "Ａ",
            "\U0001f4de",
        ]
        df = create_df(spark, zip(words), "word string").repartition(5)
        numbered_df = number_rows(df, [F.desc("word")], "n", start=11)
        assert collect_rows(numbered_df) == list(
            enumerate(sorted(words, reverse=True), 11)
        )

    def test_large_duplicate_group_is_spread_across_partitions(self, spark):
        df = spark.range(0, 30_000, 1, 1).select(
            F.expr("if(id % 2 = 0, 500, id)").alias("x")
        )
        numbered_df = number_rows(df, ["x"], "n")
        assert collect_rows(numbered_df) == list(enumerate(collect_column(df, "x"), 1))
        assert get_max_partition_fraction(numbered_df) < 0.25

    @pytest.mark.parametrize("at_one_instant", [0, 1500])
    def test_number_by_time_balances_partitions(
        self, spark, monkeypatch, at_one_instant
    ):
        monkeypatch.setattr(ordered, "SMALLEST_SLICE", 1)
        rng, start = Random(1), datetime(1969, 12, 30)
        timestamps = [
            start + timedelta(rng.choice([0, 1, 2, 9]), rng.randrange(86400))
            for _ in range(1500)
        ]
        rows = [
            (ts, rng.randrange(1000)) for ts in timestamps + [start] * at_one_instant
        ]
        numbered_df = number_by_time(
            create_df(spark, rows, "at timestamp_ntz, x int"), "at", ["x"], "n"
        )
        assert collect_rows(numbered_df) == [
            (n, *row) for n, row in enumerate(sorted(rows), 1)
        ]
        assert get_max_partition_fraction(numbered_df) < 0.25


@pytest.mark.usefixtures("as_if_large")
class TestSortedGroups:
    @pytest.fixture
    def table(self, spark):
        """Build skewed rows (half hot key, a quarter null key) with long runs of null values."""
        rng = Random(2)
        rows = [
            (
                rng.choice(["hot", "hot", None, f"cold{n % 7}"]),
                n,
                rng.randint(-9, 9 + n),
            )
            for n in range(600)
        ]
        rows = [(key, n, None if n < 50 or 200 < n < 450 else x) for key, n, x in rows]
        return create_df(spark, rows, "key string, n int, x int")

    @pytest.mark.parametrize("keys", [["key"], []])
    def test_matches_builtin_window_functions(self, table, keys):
        groups = (
            SortedGroups.of(table, keys, ["n"])
            .with_running_sum("sum", "x")
            .with_running_max("max", "x")
            .with_max_before("max_before", "x")
            .with_previous("previous", ["x"])
            .with_group_sum("total", "x")
        )
        group_window = Window.partitionBy(*keys)
        running_window = group_window.orderBy("n")
        expected_df = table.withColumns(
            {
                "sum": F.sum("x").over(running_window),
                "max": F.max("x").over(running_window),
                "max_before": F.max("x").over(
                    running_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "previous": F.lag(F.struct("x")).over(running_window),
                "total": F.sum("x").over(group_window),
            }
        )
        assert collect_rows(groups.rows) == collect_rows(expected_df)
        assert (
            get_max_partition_fraction(SortedGroups.of(table, keys, ["n"]).rows) < 0.2
        )

    def test_groups_are_sliced_only_if_one_is_too_large_for_a_task(self, spark):
        uniform_df = spark.range(100_000).withColumn("key", F.col("id") % 1000)
        skewed_df = uniform_df.withColumn("key", F.least("key", F.lit(667)))
        for df, expect_sliced, last_sum in (
            (uniform_df, False, 999 * 100),
            (skewed_df, True, 667 * 33_300),
        ):
            groups = SortedGroups.of(df, ["key"], ["id"], keys_like=df)
            assert (groups.slices is not None) == expect_sliced
            sums_df = groups.with_running_sum("sum", "key").rows
            assert collect_column(sums_df.where("id = 99999"), "sum") == [last_sum]


class TestLookup:
    @pytest.fixture(params=["computed", "stored"])
    def rows(self, spark, store, request):
        """Build skewed rows: a third share one hot key and a third have a null key."""
        key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END"
        df = spark.range(600_000, numPartitions=1).select(F.expr(key_expr).alias("key"))
        return (
            with_file_salt(store.save("rows", df)) if request.param == "stored" else df
        )

    @pytest.fixture
    def table(self, spark):
        return spark.range(1, 600_000, 2).select(
            F.col("id").alias("key"), (-F.col("id")).alias("x")
        )

    def test_join_above_broadcast_threshold_is_balanced_and_complete(
        self, spark, rows, table
    ):
        no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        with settings(spark, {BROADCAST_SETTING: "1", **no_coalesce_conf}):
            joined_df = lookup(rows, table, "key").withColumn(
                "part", F.spark_partition_id()
            )
            sizes = collect_column(joined_df.groupBy("part").count(), "count")
        assert sum(sizes) == 600_000
        assert max(sizes) < 150_000
        assert (
            joined_df.drop("part").exceptAll(rows.join(table, "key", "left")).count()
            == 0
        )

    def test_join_within_broadcast_threshold_avoids_shuffle(self, rows, table, capsys):
        lookup(rows, table, "key").explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_salts_are_independent_of_input_row_order(spark):
    values = [1, 2, 2, None, 3, 2]
    salted_dfs = [
        with_salt(create_df(spark, zip(order), "x int").coalesce(1))
        for order in (values, values[::-1])
    ]
    assert collect_rows(salted_dfs[0]) == collect_rows(salted_dfs[1])
    assert len(set(collect_column(salted_dfs[0], SALT))) == len(values)


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts = {
        "none": 0,
        "one": 1,
        "chunk": DUPLICATES_PER_CHUNK,
        "many": 30 * DUPLICATES_PER_CHUNK + 1,
    }
    repeated_df = repeat_rows(
        create_df(spark, counts.items(), "name string, n bigint"), F.col("n")
    )
    assert dict(repeated_df.groupBy("name").count().collect()) == +Counter(counts)
    assert get_max_partition_fraction(repeated_df) < 0.35


class TestGraph:
    def test_connected_components_of_long_chains_and_large_stars(self, spark):
        rng = Random(3)
        nodes = rng.sample(range(10_000), 1500)
        chain = sorted(nodes[:300]) + nodes[300:600]
        star = nodes[600:1000]
        other_nodes = nodes[1000:]
        edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
        edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(300)]

        components = {node: {node} for node in nodes}
        for left, right in edges:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
        expected = [(node, min(components[node])) for node in sorted(nodes)]

        actual_df = graph.connected_components(
            create_df(spark, [*edges, (1, None)], "a int, b int")
        )
        assert collect_rows(actual_df) == [
            (node, root) for node, root in expected if node != root
        ]

    def test_page_rank_with_dangling_node(self, spark):
        edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("d", "a", 5)]
        out_weights = {"a": 4, "b": 2, "d": 5}
        scores = dict.fromkeys("abcd", 0.25)
        for _ in range(4):
            contributions = defaultdict(float)
            for source, target, weight in edges:
                contributions[target] += scores[source] * weight / out_weights[source]
            scores = {
                node: 0.15 / 4 + 0.85 * (contributions[node] + scores["c"] / 4)
                for node in scores
            }

        ranked_df = graph.page_rank(
            create_df(spark, edges, "source string, target string, weight bigint"), 4
        )
        assert dict(collect_rows(ranked_df, "node", "score")) == pytest.approx(
            scores, rel=1e-12
        )


class TestConstraints:
    def test_nulls_violate_only_primary_keys(self, spark):
        df = create_df(spark, [(1, 1), (None, 1), (None, 1), (2, 2)], "a int, b int")
        key_constraints = [
            KeyConstraint("primary", df, ["a"], primary=True),
            KeyConstraint("unique", df, ["a", "b"]),
            KeyConstraint("repeated", df, ["b"]),
        ]
        assert collect_rows(constraints.key_report(key_constraints)) == [
            ("primary", 4, 2, 0, 0, False),
            ("repeated", 4, 0, 1, 2, False),
            ("unique", 4, 2, 0, 0, True),
        ]

    def test_surrogate_key_stats_count_distinct_keys_exactly(self, spark):
        keys_df = create_df(
            spark, zip([-65, -1, 0, 63, 64, 64, 127, 2**40, None]), "k bigint"
        )
        stats_df = constraints.surrogate_key_stats(
            {"some": keys_df, "none": keys_df.limit(0)}
        )
        assert collect_rows(stats_df) == [
            ("none", 0, 0, None, None),
            ("some", 9, 7, -65, 2**40),
        ]


class TestProfiling:
    def test_value_counts_skip_missing_columns_and_sort_by_frequency(self, spark):
        df = create_df(spark, [("a", 1), ("b", 1), ("b", None)], "word string, n int")
        counts_df = profiling.value_counts(df, ["word", "absent", "n"])
        assert list(map(tuple, counts_df.collect())) == [
            ("n", "1", 2),
            ("word", "b", 2),
            ("word", "a", 1),
        ]
        assert profiling.value_counts(df, ["absent"]).isEmpty()

    @pytest.mark.parametrize(("missing_cells", "percent"), [(13, 0.12), (39, 0.38)])
    def test_missing_percentage_rounds_half_to_even(
        self, spark, missing_cells, percent
    ):
        rows = [make_raw_record(roaming=None)] * missing_cells + [make_raw_record()] * (
            800 - missing_cells
        )
        report_df = profiling.quality_report(create_df(spark, rows, RAW_SCHEMA))
        assert report_df.first().missing_pct == percent
