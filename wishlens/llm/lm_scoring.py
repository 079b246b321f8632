"""Train a context-mixing language model on a corpus, and score documents in bits per byte.

Spark counts every n-gram in the training texts. These exact counts form the model: a distributed table that grows with
the corpus. It is sharded by the last bytes of each n-gram's context, so all counts for a given long context are in the
same shard. The counts for the shortest contexts, whose number is bounded by the alphabet, are sent to every task.

Each shard trains its own mixer online, and the mixers are averaged. The fitted model is frozen, so a document's score
is independent of the other scored documents and of partitioning. The bit cost of each distinct n-gram is computed once,
in its shard. Costs of the most frequent n-grams come from a lookup table sent to every task, and the rest are joined.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wishlens.llm import arrays, context_mixing
from wishlens.llm.context_mixing import (
    ORDER,
    PREDICTORS,
    ContextCounts,
    Mixer,
    NgramCostTable,
)
from wishlens.llm.corpus import text_or_empty
from wishlens.scaling.scratch import materialize
from wishlens.scaling.sizes import get_shuffle_partitions

# Maximum number of n-grams in the cost lookup table sent to each task (24 MiB). Does not affect the scores.
MAX_FREQUENT_NGRAMS = 2**20
NGRAMS_PER_SHARD = 2**18

# Number of trailing bytes of an n-gram's context used as the shard key.
_SHARD_BYTES = 3


class ContextModel(NamedTuple):
    """A fitted model: materialized (gram, count) rows, counts for the short contexts spanning shards, and the mixer."""

    grams: DataFrame
    short_contexts: list[ContextCounts]
    mixer: Mixer


def fit_context_model(docs: DataFrame) -> ContextModel:
    """Fit the model on the full text of every row. Null text is treated as empty, and rows are not deduplicated.

    With empty input, the model assigns 8 bits to every byte. Its count table persists until the application ends.
    """
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        _count_ngrams, "gram bigint, count bigint"
    )
    ngram_counts = materialize(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    short_contexts = _count_short_contexts(ngram_counts)
    return ContextModel(
        ngram_counts, short_contexts, _fit_averaged_mixer(ngram_counts, short_contexts)
    )


def score_documents(
    docs: DataFrame,
    model: ContextModel,
    max_frequent_ngrams: int = MAX_FREQUENT_NGRAMS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score each row's full text independently, returning (doc_id, n_bytes, bits, bits_per_byte, score).

    Text is normalized to words with A-Z lowercased, a space after each word, and an end marker; ``n_bytes`` is the
    normalized length. Null or blank text is just the end marker. ``score`` is the log10 probability of the whole
    sequence. IDs are passed through even if null or duplicated, followed by the columns in ``keep``. Other columns
    are dropped, and empty input gives empty output.
    """
    frequent_costs = compute_ngram_costs(
        _select_frequent_ngrams(model.grams, max_frequent_ngrams), model
    ).toArrow()
    cost_table = NgramCostTable(
        frequent_costs["gram"].to_numpy(),
        frequent_costs["bits"].to_numpy(),
        max_frequent_ngrams,
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), *keep, text_or_empty())
    schema = f"{texts.drop('text').schema.toDDL()}, n_bytes bigint, frequent_bits double, rare array<bigint>"
    partial_scores = texts.mapInArrow(
        functools.partial(_score_batches, prices=cost_table), schema
    )
    indexed_docs = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_ngrams = indexed_docs.select("row", F.explode("rare").alias("gram"))
    rare_costs = materialize(
        compute_ngram_costs(rare_ngrams.select("gram").distinct(), model)
    )
    rare_totals = (
        rare_ngrams.join(rare_costs, "gram")
        .groupBy("row")
        .agg(F.sum("bits").alias("rare_bits"))
    )
    bits = F.col("frequent_bits") + F.zeroifnull("rare_bits")
    scored = indexed_docs.join(rare_totals, "row", "left").select(
        "doc_id", *keep, "n_bytes", bits.alias("bits")
    )
    return scored.withColumns(
        {
            "bits_per_byte": F.expr("bits / n_bytes"),
            "score": -F.col("bits") * math.log10(2),
        }
    )


def compute_ngram_costs(ngrams: DataFrame, model: ContextModel) -> DataFrame:
    """Return (gram, bits) for every row: the bit cost of the n-gram's last byte, including for unseen n-grams."""
    short_contexts = model.short_contexts
    mixer = model.mixer

    def compute_shard_costs(shard: pa.Table) -> pa.Table:
        query_ngrams = shard["gram"].to_numpy()[shard["count"].to_numpy() == 0]
        bits = context_mixing.compute_bit_costs(
            short_contexts + _count_long_contexts(shard), mixer, query_ngrams
        )
        return pa.table({"gram": query_ngrams, "bits": bits.astype(np.float32)})

    # A count of 0 distinguishes the query n-grams from the training n-grams in the union.
    combined = model.grams.union(ngrams.select("gram", F.lit(0)))
    num_shards = max(
        math.ceil(combined.count() / NGRAMS_PER_SHARD),
        get_shuffle_partitions(ngrams.sparkSession),
    )
    return _group_by_shard(combined, num_shards).applyInArrow(
        compute_shard_costs, "gram bigint, bits float"
    )


def _group_by_shard(ngrams: DataFrame, num_shards: int) -> GroupedData:
    context_suffix = F.expr(
        f"(gram >> {8 * (ORDER - _SHARD_BYTES)}) & {256**_SHARD_BYTES - 1}"
    )
    shard_id = F.pmod(F.xxhash64(context_suffix), F.lit(num_shards)).cast("int")
    return (
        ngrams.withColumn("shard", shard_id)
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
    )


def _count_short_contexts(ngram_counts: DataFrame) -> list[ContextCounts]:
    ngram_suffix = F.col("gram").bitwiseAND(-(256 ** (PREDICTORS - _SHARD_BYTES)))
    counts = (
        ngram_counts.groupBy(ngram_suffix.alias("gram"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    return context_mixing.count_contexts(
        counts["gram"].to_numpy(), counts["count"].to_numpy(), range(_SHARD_BYTES)
    )


def _count_long_contexts(shard: pa.Table) -> list[ContextCounts]:
    orders = range(_SHARD_BYTES, PREDICTORS)
    return context_mixing.count_contexts(
        shard["gram"].to_numpy(), shard["count"].to_numpy(), orders
    )


def _fit_averaged_mixer(
    ngram_counts: DataFrame, short_contexts: list[ContextCounts]
) -> Mixer:
    def fit_shard_mixer(shard: pa.Table) -> pa.Table:
        contexts = short_contexts + _count_long_contexts(shard)
        mixer = context_mixing.fit_mixer(
            contexts, shard["gram"].to_numpy(), shard["count"].to_numpy()
        )
        params = np.concatenate(mixer, axis=None)
        return pa.table({"place": np.arange(len(params)), "value": params})

    initial_mixer = context_mixing.init_mixer()
    num_shards = math.ceil(ngram_counts.count() / NGRAMS_PER_SHARD)
    if not num_shards:
        return initial_mixer
    shard_params = _group_by_shard(ngram_counts, num_shards).applyInArrow(
        fit_shard_mixer, "place bigint, value float"
    )
    means = np.array(
        [
            mean
            for _, mean in sorted(shard_params.groupBy("place").avg("value").collect())
        ],
        np.float32,
    )
    weights, corrections = np.split(means, [initial_mixer.weights.size])
    return Mixer(weights.reshape(initial_mixer.weights.shape), corrections)


def _select_frequent_ngrams(ngram_counts: DataFrame, most: int) -> DataFrame:
    """Return the most frequent n-grams, taking as many whole log-scale count buckets as fit within ``most`` rows."""
    count_bucket = F.floor(8 * F.log2("count"))
    for bucket, bucket_size in sorted(
        ngram_counts.groupBy(count_bucket).count().collect(), reverse=True
    ):
        most -= bucket_size
        if most < 0:
            return ngram_counts.filter(count_bucket > bucket)
    return ngram_counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return arrays.compute_partial_counts(
        (
            context_mixing.extract_ngrams(batch["text"])[0]
            for batch in arrays.split_text_batches(batches)
        ),
        "gram",
    )


def _score_batches(
    batches: Iterator[pa.RecordBatch], prices: NgramCostTable
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches):
        ngrams, offsets = context_mixing.extract_ngrams(batch["text"])
        bits, rare_indices = prices.look_up(ngrams)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.column_names if name != "text"},
                "n_bytes": np.diff(offsets),
                "frequent_bits": np.add.reduceat(bits, offsets[:-1], dtype=np.float64),
                "rare": arrays.to_list_array(
                    ngrams[rare_indices], np.searchsorted(rare_indices, offsets)
                ),
            }
        )
