"""Dashboard datasets: publish six small extracts, or unpivot any panel to long format."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from wishlens.jobs.warehouse import write_tables_concurrently
from wishlens.operators import evidence, insights
from wishlens.sources.tables import read_table

# SQL expression for the number of reviews that one row of each extract represents.
_REVIEW_COUNTS_BY_EXTRACT = {
    "kpis": "total_reviews",
    "ratings": "cnt",
    "months": "review_count",
    "themes": "desire_count",
    "evidence": "1",
    "brands": "review_count",
}


def publish_extracts(
    spark: SparkSession, warehouse_path: str, target: str
) -> DataFrame:
    """Overwrite the extracts under ``target`` from the warehouse tables, each sorted in display order.

    Returns one row per extract with its row count and the number of reviews it covers.
    """

    def load_table(name: str) -> DataFrame:
        return read_table(spark, f"{warehouse_path}/{name}")

    facts = load_table("fct_reviews")
    extracts = {
        "kpis": insights.headline_kpis(facts),
        "ratings": insights.rating_distribution(facts).orderBy(
            F.asc_nulls_last("rating")
        ),
        "months": load_table("sentiment_over_time").orderBy("review_month"),
        "themes": load_table("whitespace_summary").orderBy(
            *insights.largest_theme_first()
        ),
        "evidence": evidence.evidence_sample(
            evidence.desire_evidence(facts, load_table("dim_products"))
        ),
        "brands": load_table("competitor_benchmarks").orderBy(
            F.desc("review_count"), "brand_name"
        ),
    }
    extract_stats = (
        df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.expr(
                f"zeroifnull(sum({_REVIEW_COUNTS_BY_EXTRACT[name]})) AS reviews_covered"
            ),
        )
        for name, df in write_tables_concurrently(extracts, target).items()
    )
    return functools.reduce(DataFrame.unionByName, extract_stats)


def unpivot_panel(panel: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Unpivot non-key columns to (panel, item, field, number_value, text_value). ``item`` is the pipe-delimited key."""

    def build_cell(field: StructField) -> Column:
        value = F.col(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        return F.struct(
            F.lit(field.name).alias("field"),
            (value if is_numeric else F.lit(None)).cast("double").alias("number_value"),
            (F.lit(None) if is_numeric else value).cast("string").alias("text_value"),
        )

    row_key = F.concat_ws(
        "|", *(F.expr(f"coalesce(string({name}), '')") for name in key_cols)
    )
    cells = F.array(
        *(build_cell(field) for field in df.schema if field.name not in key_cols)
    )
    return df.select(
        F.lit(panel).alias("panel"), row_key.alias("item"), F.inline(cells)
    )
