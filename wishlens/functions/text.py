"""Text tokenization, hashing, parsing and normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName


def words(text: ColumnOrName) -> Column:
    """Split the text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def word_ngrams(tokens_col: str, n: int) -> Column:
    """Return the space-separated n-grams of the array column named ``tokens_col``."""
    ngram_count = F.expr(f"greatest(size(`{tokens_col}`) - {n - 1}, 0)")
    ngrams = F.slice(tokens_col, 1, ngram_count)
    for start in range(2, n + 1):
        ngrams = F.zip_with(
            ngrams,
            F.slice(tokens_col, start, ngram_count),
            lambda a, b: F.concat_ws(" ", a, b),
        )
    return ngrams


def sentences(text: ColumnOrName) -> Column:
    """Split the text on line breaks and after sentence-ending punctuation. May produce empty strings."""
    return F.split(text, r"[\r\n]+| (?<=[.!?] ) *")


def lines(text: ColumnOrName) -> Column:
    """Split the text on LF or CRLF. A standalone CR is preserved."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def fingerprint(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest, so comparisons do not need to shuffle the full text."""
    return F.unhex(F.sha2(text, 256))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string. Return null if it is not a valid calendar date."""
    date = text.try_cast("date")
    return F.when(F.year(date) > 0, date)


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and strip its accents, whitespace and punctuation.

    Spark has no Unicode normalization, so that step runs in an Arrow UDF. Apply it to distinct names only.
    """

    @F.arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    return F.array_join(words(decompose(name)), "")
