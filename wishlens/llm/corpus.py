"""Schemas and a reader for the corpus tables, plus column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Processing runs of ASCII characters is several times faster than ``translate``."""
    runs = F.regexp_extract_all(text, F.lit(r"\p{ASCII}+|\P{ASCII}+"), 0)
    lowered = F.array_join(
        F.transform(
            runs, lambda run: F.when(run < "\x80", F.lower(run)).otherwise(run)
        ),
        "",
    )
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        lowered
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
