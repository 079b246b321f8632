"""Read review exports: CSV files whose headers may differ from file to file.

Spark's CSV source applies one column order to all files, cannot distinguish records with too few fields from those
with too many, and rewrites line endings inside quotes. The files are therefore read as text and parsed with built-in
expressions.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wishlens.functions.expressions import evaluate_once, nested_literal
from wishlens.scaling.scratch import materialize
from wishlens.sources.csv_pieces import FIELD, RECORD, SPLIT_BYTES, read_pieces
from wishlens.sources.inputs import RAW_REVIEW_TYPES

# Field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Maximum column lengths in the raw table, in code points.
TEXT_LIMITS = {"review_text": 5000, "review_title": 500, "product_name": 500}

_NUMBER_FORMATS = {"int": r"\A(-?\d+)(?:\.0+)?\z", "double": r"\A(-?\d+(?:\.\d+)?)\z"}


def read_reviews_csv(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all CSV records in a directory or glob as strings, regardless of file name or size.

    Returns ``file_name``, the record's position (``place``), the raw ``record_text``, the field counts
    ``header_fields`` and ``record_fields``, ``is_rejected`` (true if the record has more fields than the header), and
    the raw review columns, resolved by header name. Columns missing from the file or record are null.
    """
    header = F.transform(_split_fields(F.get("records", 0)), _unquote_field)
    exprs = {
        name: F.expr(f"get(fields, int(array_position(header, '{name}')) - 1)")
        for name in RAW_REVIEW_TYPES
    }
    return (
        read_pieces(spark, path, split_bytes)
        .withColumn("records", F.regexp_extract_all("text", F.lit(RECORD), 0))
        .withColumns({"header": header, "in_piece": F.size("records") - 1})
        .selectExpr(
            "*", "posexplode(slice(records, 2, size(records))) AS (index, record_text)"
        )
        .withColumn("fields", evaluate_once(_split_fields(F.col("record_text"))))
        .select(
            "file_name",
            F.struct("start", "index", "in_piece").alias("place"),
            "record_text",
            F.size("header").alias("header_fields"),
            F.size("fields").alias("record_fields"),
            F.expr("size(fields) > size(header) AS is_rejected"),
            *(expr.alias(name) for name, expr in exprs.items()),
        )
        .withColumns({name: _unquote_field(F.col(name)) for name in exprs})
    )


def get_accepted_reviews(records_df: DataFrame) -> DataFrame:
    """Return the accepted records from :func:`read_reviews_csv`, conformed to the raw review schema."""
    return conform_reviews(records_df.filter("NOT is_rejected"))


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the rejected records from :func:`read_reviews_csv` with their 1-based ``record_number`` in the file."""
    detail_cols = ["header_fields", "record_fields", "record_text"]
    is_last_in_chunk = "place.index + 1 = place.in_piece"
    rejected_or_last_df = materialize(
        records_df.filter(f"is_rejected OR {is_last_in_chunk}").select(
            "file_name", "place", *detail_cols
        )
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("place.start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_offsets_df = rejected_or_last_df.filter(is_last_in_chunk).select(
        "file_name",
        "place.start",
        F.zeroifnull(F.sum("place.in_piece").over(preceding_window)).alias("earlier"),
    )
    return (
        rejected_or_last_df.filter("record_fields > header_fields")
        .select("*", "place.start")
        .join(chunk_offsets_df, ["file_name", "start"])
        .selectExpr(
            "file_name", "earlier + place.index + 1 AS record_number", *detail_cols
        )
    )


def conform_reviews(records_df: DataFrame) -> DataFrame:
    """Conform string records to the raw review schema.

    Extra columns are dropped. Missing columns and invalid numbers become null.
    """
    existing_cols = set(records_df.columns)
    strings_df = records_df.selectExpr(
        *(
            f"string({name if name in existing_cols else 'NULL'}) AS {name}"
            for name in RAW_REVIEW_TYPES
        )
    )
    numeric_casts = {
        name: F.regexp_extract(name, _NUMBER_FORMATS[data_type], 1).try_cast(data_type)
        for name, data_type in RAW_REVIEW_TYPES.items()
        if data_type in _NUMBER_FORMATS
    }
    return truncate_text(normalize_missing(strings_df, RAW_REVIEW_TYPES)).withColumns(
        numeric_casts
    )


def normalize_missing(
    df: DataFrame, columns: Iterable[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in the given columns."""
    missing_tokens = nested_literal(tokens, "array<string>")
    exprs = {name: F.col(name) for name in columns}
    return df.withColumns(
        {
            name: F.when(~F.array_contains(missing_tokens, expr), expr)
            for name, expr in exprs.items()
        }
    )


def truncate_text(df: DataFrame, limits: Mapping[str, int] = TEXT_LIMITS) -> DataFrame:
    """Truncate string columns to their maximum lengths."""
    return df.withColumns(
        {name: F.substring(name, 1, limit) for name, limit in limits.items()}
    )


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
