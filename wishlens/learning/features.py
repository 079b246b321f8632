"""Feature extraction helpers for the text models."""

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName, nested_literal
from wishlens.scaling.sizes import repartition_if_small


def get_distinct_desire_texts(facts: DataFrame) -> DataFrame:
    """Return each distinct desire text with its ``text_id``, theme and ``review_count``."""
    texts = (
        facts.filter("desire_flag")
        .groupBy("review_text", "desire_category")
        .agg(F.count("*").alias("review_count"))
    )
    return repartition_if_small(
        texts.withColumn("text_id", F.md5("review_text")), "text_id"
    )


def distinct_words(text: ColumnOrName) -> Column:
    """Extract the distinct lowercased words of two or more letters."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,}+"), 0)
    )


def stop_words(also: Iterable[str] = ()) -> Column:
    """Return an array literal of the default English stop words plus those in ``also``."""
    return nested_literal(
        [*StopWordsRemover.loadDefaultStopWords("english"), *also], "array<string>"
    )
