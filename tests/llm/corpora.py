"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "WORD",
    "Éa éA İ ß ẞ K",
    "no break\x00 and\x1fcontrol \x0b\x0c marks",
    "日本語のテキスト 😀😀 1234 !!!",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row digest keep_id group_size kept words start position fingerprint bucket score label key spans node "
    "component_id shingles n_words n_tokens token_ids host layout blocks part count _rank _salt"
).split()


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents(spark, list(enumerate(texts)), partitions)


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(partitions)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def prose(seed: int, length: int, vocabulary: int = 50_000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]
