"""Exact unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores.

The vocabulary grows with the corpus and stays distributed. Only a bounded set of frequent words is sent to the tasks
for map-side lookup. The remaining words are resolved with a join, and none of them can be a hot key in the training set.
"""

import functools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wishlens.llm import arrays
from wishlens.llm.corpus import text_or_empty
from wishlens.scaling.scratch import materialize, materialize_with_totals

# A frequent word accounts for at least 1 / MAX_FREQUENT_WORDS of all tokens, which caps the lookup table at this many
# entries (100 MB in the worst case).
MAX_FREQUENT_WORDS = 2**21
MAX_FREQUENT_WORD_BYTES = 32

# Bytes of text per batch for word counting and lookup, respectively.
_COUNTED_BYTES = 12 * 2**20
_LOOKED_UP_BYTES = 2 * 2**20


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score each row of ``docs`` independently and return (doc_id, n_tokens, n_known, train_tokens, base_score).

    Each text is tokenized into ASCII-lowercased words plus an end-of-sequence (EOS) token; null text has only the EOS
    token. Given N training tokens and vocabulary size V, a token with count c scores log10((c + 1) / (N + V + 1)) and
    is known if c > 0. Training rows are not deduplicated. If the training set is empty, every score is 0.
    Columns in ``keep`` are passed through after ``doc_id``.
    """
    partial_counts = train_docs.select(text_or_empty()).mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts, totals = materialize_with_totals(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        words=F.zeroifnull(F.sum("count")),
        distinct=F.count("*"),
    )
    eos_count = train_docs.count()
    total_tokens = totals["words"] + eos_count
    vocab_size = totals["distinct"] + (eos_count > 0)
    is_frequent = f"count >= {math.ceil(total_tokens / max_frequent_words)} AND octet_length(word) <= {MAX_FREQUENT_WORD_BYTES}"

    look_up = functools.partial(
        _look_up_frequent_words,
        frequent=counts.filter(is_frequent).toArrow().combine_chunks(),
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), *keep, text_or_empty())
    lookup_schema = (
        "n_words bigint, n_frequent bigint, frequent_logs double, rare array<string>"
    )
    lookup_results = texts.mapInArrow(
        look_up, f"{texts.drop('text').schema.toDDL()}, {lookup_schema}"
    )
    indexed_docs = materialize(
        lookup_results.withColumn("row", F.monotonically_increasing_id())
    )
    rare_word_stats = (
        indexed_docs.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.expr("sum(log10(count + 1)) AS rare_logs"))
    )
    log_count_sum = (
        F.col("frequent_logs") + F.zeroifnull("rare_logs") + math.log10(eos_count + 1)
    )
    return indexed_docs.join(rare_word_stats, "row", "left").select(
        "doc_id",
        *keep,
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_frequent") + F.zeroifnull("n_rare") + int(eos_count > 0)).alias(
            "n_known"
        ),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            log_count_sum
            - (F.col("n_words") + 1) * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _tokenize(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    texts = arrays.to_text_buffer(pc.ascii_lower(strings))
    words = arrays.find_words(texts)
    word_buffer = arrays.TextBuffer(
        texts.data[arrays.non_whitespace_mask(texts.data)],
        arrays.sizes_to_offsets(words.stops - words.starts),
    )
    return arrays.to_binary(word_buffer).view(pa.string()), words.bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, _COUNTED_BYTES):
        words = pa.chunked_array(
            _tokenize(sub_batch["text"])[0]
            for sub_batch in arrays.split_text_batches([batch])
        )
        yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "count"])


def _look_up_frequent_words(
    batches: Iterator[pa.RecordBatch], frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1), 0)
    for batch in arrays.split_text_batches(batches, _LOOKED_UP_BYTES):
        words, offsets = _tokenize(batch["text"])
        lookup_indices = (
            pc.index_in(words, frequent["word"].cast(pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        rare_indices = np.flatnonzero(lookup_indices < 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.column_names if name != "text"},
                "n_words": np.diff(offsets),
                "n_frequent": np.diff(offsets - rare_offsets),
                "frequent_logs": np.bincount(
                    arrays.offsets_to_segment_ids(offsets),
                    log_counts[lookup_indices],
                    len(batch),
                ).astype(np.float64),
                "rare": arrays.to_list_array(words.take(rare_indices), rare_offsets),
            }
        )
