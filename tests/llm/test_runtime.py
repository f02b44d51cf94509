import pyarrow as pa
import pytest

from dialmart.llm import queries, statements
from dialmart.llm.runtime import apply_text_udf
from tests.llm.corpus import create_texts_df, fetch_sql_rows
from tests.support import collect_column, collect_rows


def test_udf_receives_slices_of_bounded_size(spark):
    def count_slice_rows(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    docs = create_texts_df(spark, ["x" * 100] * 300).coalesce(1)
    sizes_df = docs.select(
        apply_text_udf(spark, count_slice_rows, "long", slice_bytes=1000).alias("rows")
    )
    assert collect_column(sizes_df, "rows") == [10] * 300


def test_invalid_utf8_is_replaced_without_failing_job(spark):
    def round_trip_texts(texts: pa.Array) -> pa.Array:
        return pa.array(texts.to_pylist())

    # Synthetic input with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert collect_rows(
        docs.select(apply_text_udf(spark, round_trip_texts, "string"))
    ) == [("a�b",)]


@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, statements.EXACT_DUPLICATES),
        (queries.jaccard_join, statements.JACCARD_COMPONENTS),
    ],
    ids=["exact_dedup", "jaccard_join"],
)
def test_lost_shuffle_output_does_not_change_results(spark, sample_dir, query, sql):
    assert collect_rows(query(spark, sample_dir)) == fetch_sql_rows(sql, sample_dir)
