"""Exact deduplication that avoids shuffling large duplicate groups.

A Misra-Gries summary identifies candidate heavy-hitter digests. These are counted exactly and the id to keep for each
is broadcast, so their duplicates are resolved map-side. Only the remaining digests are shuffled, and none of those has
more rows than an average task.

Texts are duplicates if they are identical after lower-casing A-Z. Null text is treated as empty.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wishlens.llm.corpus import lower_ascii, text_or_empty
from wishlens.scaling.ranking import first_per_group
from wishlens.scaling.scratch import materialize
from wishlens.scaling.sizes import get_shuffle_partitions

MIN_COUNTERS = 1024

# Number of summaries merged per task.
FAN_IN = 16


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for each row, keeping the largest id per duplicate group.

    Identical rows are each counted and get the same result. Null ids rank last, null text is treated as empty, and
    long texts are compared in full. Other columns are ignored, and empty input produces an empty result.

    ``counters`` sets the summary size and bounds the broadcast; it affects the query plan but never the result.
    """
    digests = materialize(docs.select("doc_id", _text_digest()))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return infrequent_rows.unionByName(
        digests.join(heavy_hitters, "digest")
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest id. Ties are broken arbitrarily."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _text_digest())
    heavy_hitters = F.broadcast(
        find_heavy_hitters(materialize(rows.drop("row")), counters)
    )
    candidates = rows.join(heavy_hitters, "digest", "left").filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    return first_per_group(
        candidates, ["digest"], [F.desc_nulls_last("doc_id")]
    ).select("row.*")


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return (digest, keep_id, group_size) for exactly the digests found in more than 1 / (counters + 1) of the rows.

    ``counters`` defaults to the number of shuffle partitions, with a minimum of ``MIN_COUNTERS``.
    """
    counters = counters or max(
        MIN_COUNTERS, get_shuffle_partitions(digests.sparkSession)
    )
    row_count = digests.count()
    candidates = misra_gries(digests, row_count, counters)
    return materialize(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > row_count // (counters + 1))
    )


def misra_gries(digests: DataFrame, row_count: int, counters: int) -> DataFrame:
    """Return up to ``counters`` (digest, weight) rows. Weights undercount by at most row_count / (counters + 1).

    Rows are distributed evenly across blocks, whose summaries are merged in a tree as in Agarwal et al., "Mergeable
    Summaries": sum the weights per digest, then subtract the (counters + 1)-th largest weight from all of them.
    """
    num_blocks = max(1, math.ceil(row_count / (FAN_IN * counters)))
    block_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_blocks))
    summaries = _summarize(
        digests.select(block_id.alias("block"), "digest", F.lit(1).alias("weight")),
        counters,
    )
    while num_blocks > 1:
        num_blocks = math.ceil(num_blocks / FAN_IN)
        summaries = _summarize(
            summaries.withColumn("block", F.col("block") % num_blocks), counters
        )
    return summaries.drop("block")


def _summarize(weights: DataFrame, counters: int) -> DataFrame:
    by_weight_desc = Window.partitionBy("block").orderBy(F.desc("weight"))
    block_window = by_weight_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.zeroifnull(F.nth_value("weight", counters + 1).over(block_window))
    summed_weights = (
        weights.repartition("block")
        .groupBy("block", "digest")
        .agg(F.sum("weight").alias("weight"))
    )
    return summed_weights.withColumn("weight", F.col("weight") - decrement).filter(
        "weight > 0"
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(lower_ascii(text_or_empty()), 256)).alias("digest")
