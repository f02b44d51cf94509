"""Extract stage: parse CSV exports with headers into raw records and rejected lines.

``spark.read.csv`` applies one file's header to every file in a directory, silently repairs
malformed quoting and doesn't expose line numbers. Column order varies between exports and every
rejected line must be traceable, so files are read as text and parsed with native expressions.
Records never span multiple lines, which keeps files of any size splittable.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmart.files import Location
from dialmart.operators.lookup import lookup
from dialmart.schema import MEASURES, RECORD_COLUMNS
from dialmart.scratch import checkpoint

LINE_COLUMNS = ("file_name", "line_no", "line_text")

# Case-sensitive tokens that are parsed as null, whether quoted or not.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Statuses of lines that are not rejected. Every other status is a rejection reason.
ACCEPTED = "accepted"
HEADER = "header"
EMPTY = "empty"

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_QUOTED_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as one row per line: ``file_name``, ``line_no``, ``line_text``."""
    _pin_file_splits(spark)
    text_df = spark.read.text(Location(spark, path).require().path)
    if text_df.isEmpty():
        raise FileNotFoundError(f"nothing has landed at {path}, not even a header")
    return number_lines(with_file_metadata(text_df))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line from Spark's text source with its file path and split ``offset``."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add line numbers to the output of ``with_file_metadata`` without shuffling the lines.

    A first pass counts the lines in each file split to derive its line number range. It also
    stores each file's first line, so selecting the headers doesn't rescan the files.
    """
    row_id = F.col("serial")
    indexed_lines = lines.withColumns(
        {
            "split": F.xxhash64("file_name", "offset"),
            "serial": F.monotonically_increasing_id(),
        }
    )
    running_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("offset")
    )
    splits = checkpoint(
        indexed_lines.groupBy("split", "file_name", "offset")
        .agg(
            F.count("*").alias("lines"),
            F.max(row_id).alias("last_serial"),
            F.min_by(F.when(F.col("offset") == 0, F.col("line_text")), row_id).alias(
                "line_text"
            ),
        )
        .withColumn("last_line", running_line_count)
    )
    lines_from_end = F.col("last_serial") - row_id
    is_in_range = lines_from_end.between(0, F.col("lines") - 1)
    file_changed_error = F.raise_error("an input file changed while it was being read")
    data_lines = (
        lookup(
            indexed_lines,
            splits.select("split", "lines", "last_serial", "last_line"),
            "split",
        )
        .withColumn(
            "line_no",
            F.when(is_in_range, F.col("last_line") - lines_from_end).otherwise(
                file_changed_error
            ),
        )
        .where(F.col("line_no") != 1)
    )
    header_lines = splits.where("offset = 0").withColumn("line_no", F.lit(1))
    return header_lines.select(*LINE_COLUMNS).union(data_lines.select(*LINE_COLUMNS))


def has_line_columns(df: DataFrame) -> bool:
    return set(LINE_COLUMNS) <= set(df.columns)


def usable_headers(lines: DataFrame) -> DataFrame:
    """Return the column layout of each file whose header lists every record column exactly once."""
    names = F.col("names")
    required_names = F.lit(list(RECORD_COLUMNS))
    positions = F.transform(
        required_names, lambda name: F.array_position(names, name).cast("int") - 1
    )
    return (
        lines.where((F.col("line_no") == 1) & _is_well_quoted(F.col("line_text")))
        .withColumn("names", F.transform(_split_fields(F.col("line_text")), _unquote))
        .where(
            F.forall(
                required_names,
                lambda name: F.size(F.filter(names, lambda n: n == name)) == 1,
            )
        )
        .select("file_name", F.size(names).alias("width"), positions.alias("positions"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into the record columns and assign it a ``status``.

    A line is rejected as ``unusable_header``, ``file_refused`` (its file's header is unusable),
    ``bad_quoting``, ``too_many_fields`` or ``bad_number``. Only rejected lines keep their text.
    Short lines are padded with nulls, and whitespace is not trimmed.
    """
    text, fields, positions, width = map(
        F.col, ("line_text", "fields", "positions", "width")
    )
    null_tokens = [F.lit(token) for token in MISSING_TOKENS]
    field_exprs = {
        name: _unquote(F.get(fields, positions[i]))
        for i, name in enumerate(RECORD_COLUMNS)
    }
    status = (
        F.when(
            F.col("line_no") == 1,
            F.when(width.isNull(), "unusable_header").otherwise(HEADER),
        )
        .when(text == "", EMPTY)
        .when(width.isNull(), "file_refused")
        .when(~_is_well_quoted(text), "bad_quoting")
        .when(F.size(fields) > width, "too_many_fields")
        .when(
            reduce(or_, (~F.col(name).rlike(_NUMBER_PATTERN) for name in MEASURES)),
            "bad_number",
        )
        .otherwise(ACCEPTED)
    )
    return (
        lookup(
            lines.select(*LINE_COLUMNS), checkpoint(usable_headers(lines)), "file_name"
        )
        .withColumn("fields", _split_fields(text))
        .withColumns(field_exprs)
        .withColumns(
            {
                name: F.when(~F.col(name).isin(null_tokens), F.col(name))
                for name in field_exprs
            }
        )
        # The explode blocks predicate pushdown. A pushed-down status filter would split the line
        # again for every field that the status expression references.
        .withColumn("status", F.explode(F.array(status)))
        .withColumn("line_text", F.when(is_rejected(), text))
        .withColumns({name: F.col(name).try_cast("double") for name in MEASURES})
        .select(*LINE_COLUMNS, "status", *RECORD_COLUMNS)
    )


def is_rejected() -> Column:
    return ~F.col("status").isin(ACCEPTED, HEADER, EMPTY)


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the accepted raw records, with their source file and line number."""
    return parsed.where(F.col("status") == ACCEPTED).select(
        "file_name", "line_no", *RECORD_COLUMNS
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their reason, including lines from files with unusable headers."""
    return parsed.where(is_rejected()).select(
        *LINE_COLUMNS, F.col("status").alias("reason")
    )


def _is_well_quoted(line: Column) -> Column:
    return ~line.contains('"') | line.rlike(_WELL_QUOTED_LINE_PATTERN)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a plain comma split."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _pin_file_splits(spark: SparkSession) -> None:
    """Keep file split boundaries stable across scans. By default they vary with executor count."""
    config_key = "spark.sql.files.minPartitionNum"
    if not spark.conf.get(config_key, None):
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
