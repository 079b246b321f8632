"""Builders for small test tables. All reviews, brands and pages are synthetic."""

import datetime
import itertools
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wishlens import BrandRules, TermRules
from wishlens.operators import staging, star
from wishlens.sources.inputs import SCHEMAS

TERMS = TermRules(
    complaint=("doesn.t work", "rash", "sting"),
    desire=("hope", "lack", "need", "want", "wish"),
    themes=(
        ("Sun", ("spf", "sunscreen")),
        ("Scent", ("fragrance.free", "smells")),
        ("Sensitive", ("rash", "sting")),
        ("Wear", ("fade", "longer lasting")),
        ("Packaging", ("bottle", "pump")),
        ("Price", ("cheaper", "expensive")),
    ),
    quote_keywords={"Packaging": ("leaks", "messy", "pump broke"), "Price": ("$",)},
    categories=(("Serum", ("serum",)), ("Moisturizer", ("cream",))),
)
BRANDS = BrandRules(
    focal=("maison", "maïson"), divisions={"maison": "Luxe", "dermix": "Dermatological"}
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_authors = itertools.count(1)


def build_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(build_arrow_table(schema, rows), schema)


def review(text: str | None = "Fine.", rating: int | None = 5, **fields) -> dict:
    """Build a raw review of a focal product, with a unique author ID unless one is provided."""
    return {
        "author_id": f"author{next(_authors)}",
        "product_id": "P1",
        "product_name": "Day Cream",
        "brand_name": "Maison",
        "price_usd": 30.0,
        "submission_time": "2024-03-05",
        "review_text": text,
        "rating": rating,
        **fields,
    }


def make_review_arrival(arrival_id: int, hours: float, row: Mapping, **fields) -> dict:
    """Build a review arrival record timestamped ``hours`` after the start of 2026."""
    return {
        **row,
        **fields,
        "arrival_id": arrival_id,
        "arrived_at": timestamp_at_hour(hours),
    }


def timestamp_at_hour(hours: float) -> datetime.datetime:
    return datetime.datetime(2026, 1, 1) + datetime.timedelta(hours=hours)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def build_star_schema(
    spark: SparkSession, reviews: Iterable[Mapping]
) -> tuple[DataFrame, DataFrame]:
    """Build the review fact table and the staged products from raw reviews."""
    raw_df = table(spark, "raw_reviews", reviews)
    products_df = staging.stg_products(raw_df)
    return (
        star.fct_reviews(staging.stg_reviews(raw_df), products_df, TERMS, BRANDS),
        products_df,
    )


def snapshots(spark: SparkSession, *pages: tuple[str, str, str]) -> DataFrame:
    """Create a snapshots DataFrame from (source, date, content) tuples."""
    rows = [(source, day(date), content) for source, date, content in pages]
    return table(spark, "source string, snapshot_date date, content string", rows)


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write text files to a directory, preserving line endings."""
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def values(df: DataFrame, column) -> list:
    """Collect a column or expression into a list, preserving row order."""
    return [row[0] for row in df.select(column).collect()]
