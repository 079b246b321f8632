"""Cluster near-duplicate documents using one-permutation MinHash, LSH banding and star-topology candidate pairs.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no extra work.
2. Pair each node in a bucket only with the bucket's hub (its most central node), giving n - 1 pairs for n nodes.
3. Verify candidate pairs on their full shingle sets, then compute connected components over the resulting edges.
4. The star topology misses nodes that are similar to each other but not to the hub. For buckets that still span
   multiple components, an exact prefix filter recovers those edges without an all-pairs comparison.

Skewed join keys (shingle sets, buckets or hubs with too many rows for one task) are sharded before joining.
"""

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wishlens.llm import arrays
from wishlens.llm.corpus import text_or_empty
from wishlens.llm.minhash import MinHash
from wishlens.operators.graphs import connected_components
from wishlens.scaling.joins import join_in_blocks
from wishlens.scaling.ranking import first_per_group
from wishlens.scaling.scratch import materialize, materialize_with_totals, release
from wishlens.scaling.skew import (
    SHARD_ROWS,
    find_hot_keys,
    hot_keys_from_counts,
    join_sharded,
)

_PREFIX_DETAILS = ("node", "component", "size", "reach", "rarer")


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, kept) for each input row.

    The smallest doc_id in a component is its ``component_id``, and that document is marked as ``kept``.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two documents match if the Jaccard similarity of their
    shingle sets is at least ``minhash.percent`` (inclusive). Null texts and texts with no words never match. Rows
    with a null ID never match either; they are kept with a null component. Duplicate rows get the same result, and
    different texts that share an ID may inherit each other's matches. Texts are never truncated, extra columns are
    ignored, and empty input produces empty output.

    Groups of up to ``shard_rows`` rows are never split across tasks. This affects the plan but not the result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    signatures = materialize(
        texts.mapInArrow(
            functools.partial(_compute_signatures, minhash=minhash), schema
        )
    )
    valid_nodes = signatures.filter("digest IS NOT NULL").withColumnRenamed(
        "doc_id", "node"
    )
    components = _find_duplicate_components(
        texts,
        first_per_group(valid_nodes, ["digest"], [F.col("node")]),
        minhash,
        shard_rows,
    )
    digest_components = materialize(
        valid_nodes.groupBy("digest")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
        .join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "coalesce(component, node) AS component")
    )
    return (
        join_sharded(
            signatures,
            digest_components,
            "digest",
            find_hot_keys(signatures, "digest", shard_rows),
            "left",
            "doc_id",
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` marks as kept, with all input columns."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_duplicate_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, shard_rows: int
) -> DataFrame:
    """Return (node, component) for each node with at least one near duplicate."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets, totals = materialize_with_totals(
        node_buckets.groupBy("bucket").count().filter("count > 1"),
        members=F.zeroifnull(F.sum("count")),
    )
    hot_buckets = hot_keys_from_counts(shared_buckets, totals["members"], shard_rows)
    hub_pairs = materialize(
        _pair_with_bucket_hubs(node_buckets, shared_buckets, hot_buckets)
    )
    candidate_ids = hub_pairs.selectExpr(
        "explode(array(node, other)) AS doc_id"
    ).distinct()
    candidates = texts.join(candidate_ids, "doc_id", "left_semi")
    schema = "node bigint, shingles array<bigint>"
    shingle_sets = materialize(
        candidates.mapInArrow(
            functools.partial(_compute_shingles, minhash=minhash), schema
        )
    )

    components = connected_components(
        _verify_candidate_pairs(hub_pairs, shingle_sets, minhash.percent, shard_rows)
    )
    unresolved_nodes = materialize(
        _find_unresolved_nodes(hub_pairs, components, hot_buckets).join(
            shingle_sets, "node"
        )
    )
    prefix_index = materialize(_build_prefix_index(unresolved_nodes, minhash.percent))
    missed_edges = materialize(
        _verify_candidate_pairs(
            _find_prefix_candidates(prefix_index),
            shingle_sets,
            minhash.percent,
            shard_rows,
        )
    )
    release(shared_buckets, hub_pairs, shingle_sets, unresolved_nodes, prefix_index)
    if missed_edges.isEmpty():
        return components
    return connected_components(
        missed_edges.unionByName(components.withColumnRenamed("component", "other"))
    )


def _pair_with_bucket_hubs(
    node_buckets: DataFrame, shared_buckets: DataFrame, hot_buckets: DataFrame
) -> DataFrame:
    """Pair each node in a bucket with the bucket's hub and return (bucket, node, other).

    The hub is the node whose shared buckets have the largest total size. Among variants of a text, this is the one
    closest to the original, so it matches the most variants.
    """
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = materialize(
        join_sharded(node_buckets, shared_buckets, "bucket", hot_buckets).select(
            "bucket", "node", centrality
        )
    )
    hubs = materialize(
        members.groupBy("bucket").agg(
            F.expr("max_by(node, struct(company, node)) AS other")
        )
    )
    return join_sharded(members.drop("company"), hubs, "bucket", hot_buckets).filter(
        "node != other"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int, shard_rows: int
) -> DataFrame:
    """Return the distinct (node, other) pairs whose exact Jaccard similarity meets the threshold."""
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles")).cast(
        "bigint"
    )
    total_size = F.size("shingles").cast("bigint") + F.size("other_shingles")
    distinct_pairs = materialize(pairs.select("node", "other").distinct())
    hot_hubs = find_hot_keys(distinct_pairs, "other", shard_rows)
    other_sets = shingle_sets.toDF("other", "other_shingles")
    return (
        join_sharded(
            distinct_pairs.join(shingle_sets, "node"),
            other_sets,
            "other",
            hot_hubs,
            spread_by="node",
        )
        .filter((100 + threshold_pct) * intersection_size >= threshold_pct * total_size)
        .select("node", "other")
    )


def _find_unresolved_nodes(
    hub_pairs: DataFrame, components: DataFrame, hot_buckets: DataFrame
) -> DataFrame:
    """Return (node, component) for non-hub nodes that share a bucket with a non-hub node in another component."""
    assignments = hub_pairs.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    mixed_buckets = (
        assignments.groupBy("bucket")
        .agg(F.expr("min(component) != max(component) AS mixed"))
        .filter("mixed")
    )
    return (
        join_sharded(assignments, materialize(mixed_buckets), "bucket", hot_buckets)
        .select("node", "component")
        .distinct()
    )


def _build_prefix_index(unresolved_nodes: DataFrame, threshold_pct: int) -> DataFrame:
    """Index the shingles that could be the rarest one a node shares with a near duplicate in another component.

    The overlap with such a duplicate is at most ``remaining`` (this shingle plus the more frequent ones), which gives
    the upper bound ``reach`` on the duplicate's size. Shingles that occur in only one component are excluded. Most
    nodes therefore have no index entries, including those that share only boilerplate.
    """
    nodes_with_size = unresolved_nodes.withColumn(
        "size", F.size("shingles").cast("bigint")
    )
    postings = nodes_with_size.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("min(component) != max(component) AS crosses"),
        F.count("*").alias("frequency"),
        F.min("size").alias("least_size"),
        F.expr("min_by(component, xxhash64(node, shingle)) AS usual_component"),
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    return (
        postings.join(materialize(shingle_stats.filter("crosses")), "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("bigint"))
        .withColumn("rarer", F.lead("shingle").over(frequency_window))
        .withColumn(
            "reach",
            F.expr(f"({100 + threshold_pct} * remaining) DIV {threshold_pct} - size"),
        )
        .filter("reach >= greatest(least_size, remaining)")
        .select(
            "shingle",
            *_PREFIX_DETAILS,
            F.expr("component != usual_component AS outsider"),
        )
    )


def _find_prefix_candidates(prefix_index: DataFrame) -> DataFrame:
    """Return candidate (node, other) pairs from different components.

    Only ``outsider`` rows probe the index, which avoids self-joining a large component. Pairs with the same next
    ``rarer`` shingle are skipped because that shingle already generates them.
    """
    others = prefix_index.select("shingle", F.struct(*_PREFIX_DETAILS).alias("other"))
    return (
        join_in_blocks(prefix_index.filter("outsider"), others, ["shingle"])
        .filter(
            "component != other.component AND size <= other.reach AND other.size <= reach"
        )
        .filter("(rarer = other.rarer) IS NOT TRUE")
        .selectExpr(
            "greatest(node, other.node) AS node", "least(node, other.node) AS other"
        )
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        shingle_sets = minhash.shingle_sets(batch["text"])
        digests = [
            (
                hashlib.blake2b(shingles, digest_size=16).digest()
                if len(shingles) and doc_id is not None
                else None
            )
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": pa.array(digests, pa.binary()),
                "buckets": arrays.to_list_array(
                    minhash.buckets(shingle_sets).ravel(),
                    np.arange(len(shingle_sets) + 1) * minhash.bands,
                ),
            }
        )


def _compute_shingles(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        shingle_sets = pa.array(
            minhash.shingle_sets(batch["text"]), pa.list_(pa.int64())
        )
        yield pa.record_batch({"node": batch["doc_id"], "shingles": shingle_sets})
