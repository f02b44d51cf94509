"""Primary, unique and foreign keys as jobs, because Parquet tables can't enforce them."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.operators.summary import create_literal_df, summary_rows


class KeyViolationError(RuntimeError):
    """A table breaks one of its keys."""


class KeyConstraint(NamedTuple):
    """Columns that must be unique in a table. A primary key must not hold nulls either."""

    name: str
    table: DataFrame
    columns: Sequence[str]
    primary: bool = False


def key_report(keys: Iterable[KeyConstraint]) -> DataFrame:
    """One row per key: rows checked, null keys, repeated keys, surplus rows and ``passed``."""
    return reduce(DataFrame.union, map(_check_key, keys))


def require_keys(keys: Iterable[KeyConstraint]) -> None:
    """Raise if any of the keys is broken."""
    broken = [
        check.asDict() for check in key_report(keys).collect() if not check.passed
    ]
    if broken:
        raise KeyViolationError(f"broken keys: {broken}")


def find_key_violations(table: DataFrame, key: str) -> DataFrame:
    """The values that break a primary key, and whether their rows are copies or disagree."""
    missing = F.col(key).isNull()
    return (
        table.groupBy(*table.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(key)
        .agg(
            F.when(missing, "missing").otherwise("repeated").alias("violation"),
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )
        .where(missing | (F.col("row_count") > 1))
    )


def unpivot_constraint_values(
    table: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """A row of ``constraint_name`` and ``value`` for each row and each of the named values."""
    named = table.select(*(value.alias(name) for name, value in values.items()))
    return named.unpivot([], list(values), "constraint_name", "value")


def foreign_key_report(
    table: DataFrame, foreign_keys: Mapping[str, Column], members: Iterable[DataFrame]
) -> DataFrame:
    """One row per foreign key of ``table``, counting the rows and values that point nowhere.

    All keys share one scan and one aggregation, in which values meet their members without a
    join. A null passes.

    Args:
        foreign_keys: The value that each constraint tests, all of one type.
        members: The values that exist, as ``constraint_values`` gives them.
    """
    used = unpivot_constraint_values(table, foreign_keys).withColumn(
        "is_member", F.lit(False)
    )
    known = (values.withColumn("is_member", F.lit(True)) for values in members)
    is_null = F.col("value").isNull()
    per_value = (
        reduce(DataFrame.union, known, used)
        .groupBy("constraint_name", "value")
        .agg(
            F.count_if(~F.col("is_member")).alias("uses"),
            (~F.bool_or("is_member") & ~is_null).alias("is_orphan"),
        )
    )

    def uses(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("uses"))), F.lit(0))

    def report(name: str) -> dict[str, Column]:
        own = F.col("constraint_name") == name
        orphan = own & F.col("is_orphan")
        return {
            "constraint_name": F.lit(name),
            "checked_rows": uses(own),
            "null_rows": uses(own & is_null),
            "orphan_rows": uses(orphan),
            "orphan_values": F.count_if(orphan),
        }

    return summary_rows(per_value, [report(name) for name in foreign_keys])


def surrogate_key_stats(keys: Mapping[str, DataFrame]) -> DataFrame:
    """For each named column of whole numbers: rows, distinct non-null keys, least and greatest.

    Keys are counted as bits, 64 to a word. Surrogate keys lie in runs, so this shuffles a small
    fraction of what grouping by key would.
    """
    key = F.col("key")
    columns = (
        column.toDF("key").select(F.lit(name).alias("table_name"), key.cast("bigint"))
        for name, column in keys.items()
    )
    words = (
        reduce(DataFrame.union, columns)
        .groupBy("table_name", F.shiftright(key, 6))
        .agg(
            F.count("*").alias("rows"),
            F.bit_count(F.bit_or(F.expr("1L << int(key & 63)"))).alias("keys"),
            F.min(key).alias("least"),
            F.max(key).alias("greatest"),
        )
    )
    # An empty table has no words, and would go unreported without a blank one.
    blanks = [(name, 0, 0) for name in keys]
    blank_words = create_literal_df(
        words.sparkSession, blanks, "table_name string, rows int, keys int"
    )
    return (
        words.unionByName(blank_words, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("keys").alias("distinct_keys"),
            F.min("least").alias("min_key"),
            F.max("greatest").alias("max_key"),
        )
    )


def _check_key(key: KeyConstraint) -> DataFrame:
    has_null = reduce(or_, map(F.isnull, key.columns))
    rows = F.col("rows")
    null_keys = F.coalesce(F.sum(F.when(has_null, rows)), F.lit(0))
    repeated_keys = F.count_if(~has_null & (rows > 1))
    return (
        key.table.groupBy(*key.columns)
        .agg(F.count("*").alias("rows"))
        .agg(
            F.lit(key.name).alias("check_name"),
            F.coalesce(F.sum(rows), F.lit(0)).alias("checked_rows"),
            null_keys.alias("null_keys"),
            repeated_keys.alias("repeated_keys"),
            F.coalesce(F.sum(F.when(~has_null, rows - 1)), F.lit(0)).alias(
                "surplus_rows"
            ),
            ((repeated_keys == 0) & ((null_keys == 0) | F.lit(not key.primary))).alias(
                "passed"
            ),
        )
    )
